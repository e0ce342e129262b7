"""Small synthetic corpora for tests."""

import random
import re

from tests.building import make_df

DOCS_SCHEMA = "doc_id bigint, text string"

# Edge cases for each way of splitting text into words.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r ",
    "one",
    "One two",
    "  leading and trailing  ",
    "tabs\tand\r\nline\n\nbreaks\x0bof\x0call kinds",
    "no break space\u0085inside\x1cwords",
    "ÀÉÎ ΟΔΟΣ İstanbul straße é ́ 漢字 かな 😀👍🏽",
    "nul\x00inside and \x7f",
    "it's we're they'll ''s 'tis 1234567 3.14 $#*!",
    "<|endoftext|> in the <|startoftext|>middle",
    "x" * 5000,
    "ha " * 400,
    "same line\nsame line\n\n \nsame line \nsame line",
]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def generate_text(seed, n_words, vocabulary=5000):
    """Generate a text of ``n_words`` words sampled uniformly from ``vocabulary`` distinct words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def make_documents_df(spark, texts):
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, DOCS_SCHEMA, list(enumerate(texts)))


def add_conflicting_columns(df, *names):
    """Add a constant string column for each name, to test for column name collisions."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in names))

import random

import pytest

from tallyhouse.llm import plans, plans_sql
from tallyhouse.llm.substring_dedup import (
    ShardingConfig,
    mark_duplicate_spans,
    remove_duplicate_spans,
)
from tests.building import make_df
from tests.comparing import (
    assert_matches_sql,
    assert_rows,
    assert_same_rows,
    executed_plan,
)
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
    words_of,
)


def reference_substring_dedup(rows, window):
    def extract_ngrams(text):
        words = words_of(text)
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_ids.update(dict.fromkeys(extract_ngrams(text), doc_id))
    for doc_id, text in rows:
        starts = [
            start
            for start, ngram in enumerate(extract_ngrams(text))
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(window)
        }
        words = words_of(text)
        yield doc_id, len(words), len(removed_indices), [
            word for i, word in enumerate(words) if i not in removed_indices
        ]


@pytest.fixture(scope="module")
def tangled_rows():
    """Return spliced texts (a third share one passage), duplicated edge-case texts, and edge-case IDs as rows."""
    rng = random.Random(1)
    texts = [
        generate_text(seed, 60, vocabulary=rng.choice([2, 3, 500]))
        for seed in range(30)
    ]
    for i in range(90):
        fragments = [
            words_of(rng.choice(texts))[rng.randrange(30) :][: rng.randrange(40)]
            for _ in range(3)
        ]
        texts.append(
            " ".join(sum(fragments, []))
            + (f"\n{generate_text('hot', 15)} {i}" if i % 3 == 0 else "")
        )
    texts += 2 * EDGE_CASE_TEXTS + [
        generate_text("long", 30_000),
        generate_text("long", 20_000),
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    return [
        *rows,
        rows[40],
        (rows[41][0], texts[3]),
        (None, texts[5]),
        (None, None),
        (2**62, texts[6]),
    ]


@pytest.mark.parametrize(
    ("window", "sharding"),
    [
        (13, ShardingConfig()),
        (13, ShardingConfig(2, 4000, 20_000, crowd=3)),
        (4, ShardingConfig(shard_bytes=9000)),
        (1, ShardingConfig()),
    ],
)
def test_matches_brute_force_across_sharding_configs(
    spark, tangled_rows, window, sharding
):
    marked_rows = mark_duplicate_spans(
        make_df(spark, DOCS_SCHEMA, tangled_rows), window, sharding
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, words_of(row.text))
        for row in marked_rows
    ]
    assert_same_rows(actual, reference_substring_dedup(tangled_rows, window))


def test_keeps_only_first_occurrence_across_many_shards(spark):
    marked_df = mark_duplicate_spans(
        make_documents_df(spark, ["a b c"] * 40),
        3,
        ShardingConfig(block_bytes=10, shard_bytes=1),
    )
    assert_rows(marked_df.filter("n_removed = 0").select("doc_id"), [(0,)])


def test_heavily_duplicated_rows_get_identical_results(either_spark):
    rows = [(1, "a b")] + [(2, "a b c"), (2, None), (None, "a b")] * 10
    deduped_df = remove_duplicate_spans(
        add_conflicting_columns(
            make_df(either_spark, DOCS_SCHEMA, rows), "digest", "given"
        ),
        2,
    )
    assert_rows(
        deduped_df,
        [
            (doc_id, "c" if text == "a b c" else text, "mine", "mine")
            for doc_id, text in rows
        ],
    )


def test_preserves_text_outside_removed_spans(spark):
    docs_df = make_documents_df(
        spark, ["a b c d", " x\ta  b c\n\ny  z\n", "a b\nc", None, "B c d"]
    )
    assert_rows(
        mark_duplicate_spans(docs_df, 3).selectExpr(
            "text", "removed_spans.start", "removed_spans.end"
        ),
        [
            ("a b c d", [], []),
            (" x\ty  z\n", [1], [4]),
            ("", [0], [3]),
            (None, [], []),
            ("B c d", [], []),
        ],
    )


def test_drops_fully_duplicated_documents_and_preserves_other_columns(spark):
    conflicting_columns = ["block", "row", "n_words", "anchor"]
    deduped_df = remove_duplicate_spans(
        add_conflicting_columns(
            make_documents_df(spark, ["a b", "a b", "", "c a b"]), *conflicting_columns
        ),
        2,
    )
    assert deduped_df.columns == ["doc_id", "text", *conflicting_columns]
    assert_rows(
        deduped_df,
        [(0, "a b", *["mine"] * 4), (2, "", *["mine"] * 4), (3, "c ", *["mine"] * 4)],
    )


def test_preserves_columns_with_other_types_or_duplicate_names(spark):
    extra_columns = [
        "TIMESTAMP '2025-04-01 12:00:00' AS x",
        "map('a', array(1.5BD)) AS x",
        "NULL AS `a.b`",
    ]
    docs_df = make_documents_df(spark, ["a"]).selectExpr("*", *extra_columns)
    assert remove_duplicate_spans(docs_df).dtypes == docs_df.dtypes
    assert_rows(remove_duplicate_spans(docs_df), docs_df.collect())


def test_empty_input_returns_empty_result(spark):
    assert_rows(mark_duplicate_spans(make_documents_df(spark, [])), [])


def test_plan_matches_sql_and_scans_input_once(spark, sample_dir):
    result_df = plans.repeated_passages(spark, sample_dir)
    assert executed_plan(result_df).count("FileScan") == 1
    assert_matches_sql(result_df, plans_sql.REPEATED_PASSAGES, sample_dir)

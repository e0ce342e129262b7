import hashlib
import random
import sys

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import plans
from tallyhouse.llm.byte_bpe import Vocabulary
from tallyhouse.llm.chunked_encoding import (
    ChunkingConfig,
    decode_documents,
    encode_documents,
    encode_pre_tokens,
    pre_token_lengths,
    merge_chunk_lengths,
)
from tallyhouse.llm.corpus import BYTE_RANKS_FILE, get_tokenizer_path
from tests.building import make_df
from tests.comparing import assert_rows
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
)

FRAGMENTS = ["'", "s", "re", "ll", " ", "  ", "\n", " ", "é", "7", "!", "😀", "aaaa"]
EDGE_CASE_TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS)).map("".join)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file(get_tokenizer_path(BYTE_RANKS_FILE))


def encode_texts(texts, vocabulary):
    return encode_pre_tokens(
        pa.array(texts), list(map(pre_token_lengths, texts)), vocabulary
    ).to_pylist()


@settings(max_examples=1000, deadline=None)
@given(
    EDGE_CASE_TEXT_STRATEGY,
    st.builds(ChunkingConfig, st.integers(1, 9), st.integers(0, 9)),
)
def test_chunked_pre_tokenization_matches_unchunked(text, chunking):
    lengths_per_chunk = list(map(pre_token_lengths, chunking.chunks(text)))
    assert (
        merge_chunk_lengths(text, lengths_per_chunk, chunking).tolist()
        == pre_token_lengths(text).tolist()
    )


@settings(deadline=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(), min_size=1))
def test_bpe_merges_match_tiktoken(vocabulary, library_encoding, texts):
    assert encode_texts(texts, vocabulary) == list(
        map(library_encoding.encode_ordinary, texts)
    )


def test_character_classes_match_tiktoken(vocabulary, library_encoding):
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode // 4)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(f"{char}'s  {char}" for char in characters[i : i + 64])
        for i in range(0, len(characters), 64)
    ]
    for text, token_ids in zip(texts, encode_texts(texts, vocabulary)):
        assert token_ids == library_encoding.encode_ordinary(text), hex(ord(text[0]))


@pytest.mark.parametrize("chunking", [ChunkingConfig(), ChunkingConfig(50, 8)])
def test_document_encoding_matches_tiktoken_and_round_trips(
    spark, vocabulary, library_encoding, chunking
):
    letters = "".join(random.Random(5).choices("abcdefghijklmnopqrstuvwxyz", k=3000))
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, generate_text(1, 15_000), " " * 700 + "end", letters]
        )
    )
    rows += [
        rows[-3],
        rows[4],
        (rows[-3][0], generate_text(2, 7000)),
        (None, generate_text(3, 7000)),
        (None, None),
    ]
    docs_df = add_conflicting_columns(
        make_df(spark, DOCS_SCHEMA, rows), "token_ids", "digest", "number"
    )
    encoded_df = encode_documents(docs_df, vocabulary, chunking)
    expected = [
        (doc_id, library_encoding.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert_rows(decode_documents(encoded_df, vocabulary), expected)


def test_out_of_vocabulary_ids_decode_to_null(spark, vocabulary):
    rows = [(None,), ([],), ([64, 65],), ([64, None],), ([50_256],), ([-1],), ([127],)]
    decoded_df = decode_documents(
        make_df(spark, "token_ids array<int>", rows).coalesce(1), vocabulary
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        None,
        b"",
        b"ab",
        None,
        None,
        None,
        b"\xc3",
    ]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert_rows(
        decode_documents(
            encode_documents(make_documents_df(spark, []), vocabulary), vocabulary
        ),
        [],
    )


def test_bpe_round_trip_digests_match_tiktoken(spark, sample_dir, library_encoding):
    expected = []
    for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        token_ids = library_encoding.encode_ordinary(row["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, token_ids)), row["text"])
        )
        expected.append((row["doc_id"], len(token_ids), *digests))
    assert_rows(plans.bpe_round_trip(spark, sample_dir), expected)

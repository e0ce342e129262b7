import struct
import zlib
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import plans
from tallyhouse.llm.corpus import WORD_TOKENIZER_FILE, get_tokenizer_path
from tallyhouse.llm.token_store import (
    StorageLayout,
    read_token_range,
    read_tokens,
    write_tokens,
)
from tallyhouse.llm.word_encoder import WordEncoder
from tests.building import make_df
from tests.comparing import assert_rows, executed_plan
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text("long", 20_000),
    *(generate_text(seed, 100) for seed in range(300)),
]
SMALL_LAYOUT_OPTIONS = {
    "n_shards": 3,
    "row_group_bytes": 20_000,
    "page_bytes": 1000,
    "page_rows": 4,
}


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER_FILE))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.fixture(scope="module")
def forgetful_encoder():
    return WordEncoder(
        Path(get_tokenizer_path(WORD_TOKENIZER_FILE)).read_text(), max_bytes=300
    )


@pytest.fixture(scope="module", params=["dictionary", "delta"])
def store(request, spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("store") / request.param
    docs_df = add_conflicting_columns(
        make_documents_df(spark, TEXTS), "shard", "offset", "tie"
    ).repartition(5)
    write_tokens(
        docs_df,
        str(path),
        get_tokenizer_path(WORD_TOKENIZER_FILE),
        2,
        StorageLayout(encoding=request.param, **SMALL_LAYOUT_OPTIONS),
    )
    return path


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text()
        | st.text("aΣ'sé́ \n\x0b .1<|>")
        | st.sampled_from(EDGE_CASE_TEXTS[1:13])
    )
)
def test_per_word_encoding_matches_whole_text_encoding(
    forgetful_encoder, ids_of, texts
):
    assert forgetful_encoder.by_word
    ids, offsets = forgetful_encoder.encode(pa.array(texts, pa.string()))
    assert [[*ids[start:end], 2] for start, end in pairwise(offsets)] == list(
        map(ids_of, texts)
    )


def test_encodes_whole_texts_when_tokenizer_preserves_whitespace():
    tokenizer_json = Path(get_tokenizer_path("byte_bpe_50k.json")).read_text()
    ids, _ = WordEncoder(tokenizer_json).encode(pa.array(["two  spaces\n"]))
    assert (
        ids.tolist() == Tokenizer.from_str(tokenizer_json).encode("two  spaces\n").ids
    )


def test_stored_ids_match_reference_tokenizer_in_document_order(store, ids_of):
    rows = [
        row
        for file in sorted(store.glob("tokens/*.parquet"))
        for row in pq.read_table(file).to_pylist()
    ]
    assert [(row["doc_id"], row["token_ids"]) for row in rows] == list(
        enumerate(map(ids_of, TEXTS))
    )


def test_parquet_files_use_configured_layout(store):
    footers = [pq.read_metadata(file) for file in store.glob("tokens/*.parquet")]
    row_groups = [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]
    assert len(footers) == 3 and len(row_groups) > 3
    assert all(
        "DELTA_BINARY_PACKED" in group.column(0).encodings for group in row_groups
    )
    assert all(
        group.column(0).has_column_index and group.column(4).has_offset_index
        for group in row_groups
    )
    assert any(
        "RLE_DICTIONARY" in group.column(4).encodings for group in row_groups
    ) == (store.name == "dictionary")


def test_read_uses_column_pruning_and_predicate_pushdown(spark, store):
    plan = executed_plan(
        read_tokens(spark, str(store)).filter("doc_id = 40").select("start")
    )
    assert "EqualTo(doc_id,40)" in plan and "token_ids" not in plan


@pytest.mark.parametrize(
    ("start", "stop"),
    [(0, 3), (500, 150_000), (200_000, 10**9), (7, 7), (10**9, 10**10)],
)
def test_reads_arbitrary_token_ranges(spark, store, ids_of, start, stop):
    rows = read_token_range(spark, str(store), start, stop).orderBy("start").collect()
    assert (
        sum((row.token_ids for row in rows), [])
        == sum(map(ids_of, TEXTS), [])[start:stop]
    )


def test_sorts_null_ids_first_keeps_duplicates_and_handles_empty_input(spark, tmp_path):
    for name, rows, expected in [
        (
            "odd",
            [(1, "a"), (None, "b"), (1, "a")],
            [(None, 0, 2), (1, 2, 2), (1, 4, 2)],
        ),
        ("empty", [], []),
    ]:
        write_tokens(
            make_df(spark, DOCS_SCHEMA, rows),
            str(tmp_path / name),
            get_tokenizer_path(WORD_TOKENIZER_FILE),
            2,
        )
        assert_rows(
            read_token_range(spark, str(tmp_path / name), 0, 99).drop("token_ids"),
            expected,
        )


def test_plan_reports_offset_and_checksum_per_document(spark, sample_dir, ids_of):
    expected, start = [], 0
    for row in (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = ids_of(row["text"])
        expected.append(
            (
                row["doc_id"],
                start,
                len(ids),
                zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
            )
        )
        start += len(ids)
    assert_rows(plans.stored_tokens(spark, sample_dir), expected)

import shutil

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyhouse.sources.stored import StoredTable
from tests.building import add_file, make_df
from tests.comparing import assert_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, add_conflicting_columns

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PLANTED = 1_000_000


@pytest.fixture(scope="module")
def fresh_prose(sample_dir):
    """Return high-quality sample texts with each line's word order reversed to avoid duplicating the sample."""
    labels = pq.read_table(
        f"{sample_dir}/labels.parquet", filters=[("quality", "=", 1)]
    )
    docs = (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .join(labels, "doc_id", join_type="inner")
        .sort_by("doc_id")
    )
    lines = dict.fromkeys(
        line
        for text in docs["text"].to_pylist()
        for line in text.split("\n")
        if len(line) > 200
    )
    reversed_lines = [" ".join(reversed(line.split())) for line in lines]
    return ["\n".join(reversed_lines[start : start + 6]) for start in range(0, 30, 6)]


def test_each_stage_removes_its_injected_defects(
    spark, sample_dir, tmp_path, fresh_prose, library_encoding
):
    clean_text, source_text, target_text, text_to_contaminate, _ = fresh_prose
    benchmark_item = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"][0].as_py()
    passage = " ".join(source_text.split()[:60])
    # Inject synthetic spam, an exact duplicate, a whitespace variant, a duplicated passage and a benchmark item.
    injected_texts = [
        clean_text,
        source_text,
        "BUY!! " * 90,
        clean_text,
        clean_text.replace(" ", "  ", 3),
        f"{passage}\n{target_text}",
    ]
    injected_texts.append(
        f"{text_to_contaminate}\n{' '.join(benchmark_item.split()[:11])}"
    )
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    rows += [
        (PLANTED + i, text, None, None, len(text))
        for i, text in enumerate(injected_texts)
    ]
    add_file(tmp_path, "documents", rows, DOCUMENTS_SCHEMA)
    for name in ("labels", "benchmark"):
        shutil.copy(f"{sample_dir}/{name}.parquet", tmp_path)

    encoded_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    stage_dfs = [
        StoredTable(spark, f"{tmp_path}/out/{name}").read()
        for name, _ in corpus_pipeline.STAGES
    ]
    retained_ids = [
        sorted(row.doc_id - PLANTED for row in df.collect() if row.doc_id >= PLANTED)
        for df in stage_dfs
    ]
    assert retained_ids == [
        [0, 1, 3, 4, 5, 6],
        [0, 1, 5, 6],
        [0, 1, 5, 6],
        [0, 1, 5],
        [0, 1, 5],
    ]
    assert all(
        df.dtypes == make_df(spark, DOCUMENTS_SCHEMA, []).dtypes
        for df in stage_dfs[:-1]
    )
    assert_rows(stage_dfs[3].filter("n_chars != length(text)"), [])
    assert_rows(
        encoded_df.filter(f"doc_id >= {PLANTED}").select("token_ids"),
        [
            (library_encoding.encode_ordinary(text),)
            for text in (clean_text, source_text, target_text)
        ],
    )
    assert (
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").inputFiles()
        == encoded_df.inputFiles()
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_edge_case_rows_conflicting_columns_and_empty_input(
    spark, sample_dir, fresh_prose, stage
):
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()[:400]
    rows += [
        (PLANTED + 1 + i, text, None, None, None)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        rows[0],
        (None, fresh_prose[1], None, None, None),
        (PLANTED, fresh_prose[0], None, None, None),
    ]
    conflicting_columns = [
        "score",
        "quality",
        "fingerprint",
        "n_words",
        "block",
        "token_ids",
    ]
    docs_df = add_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows), *conflicting_columns
    )
    (clean_row,) = (
        stage(spark, docs_df, sample_dir).filter(f"doc_id = {PLANTED}").collect()
    )
    if stage is not corpus_pipeline.encode:
        assert (clean_row.text, clean_row[5:]) == (fresh_prose[0], ("mine",) * 6)
    assert_rows(stage(spark, make_df(spark, DOCUMENTS_SCHEMA, []), sample_dir), [])

import random
import re

import pytest

from tallyhouse.llm import plans, plans_sql
from tallyhouse.llm.decontamination import (
    BLOCK_BYTES,
    decontaminate,
    find_longest_matches,
    mark_contamination,
)
from tests.building import make_df
from tests.comparing import assert_matches_sql, assert_rows, assert_same_rows
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    lower_ascii,
    generate_text,
    add_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def extract_terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def common_run_lengths(doc_words, item_words):
    """Map each matching (document position, item position) pair to the length of the match starting there."""
    run_lengths = {}
    for doc_pos in reversed(range(len(doc_words))):
        for item_pos, word in enumerate(item_words):
            if word == doc_words[doc_pos]:
                run_lengths[doc_pos, item_pos] = 1 + run_lengths.get(
                    (doc_pos + 1, item_pos + 1), 0
                )
    return run_lengths


@pytest.fixture(scope="module")
def case():
    rng = random.Random(2)
    items = [
        (i, generate_text(i, rng.choice([3, 9, 10, 25]), vocabulary=40))
        for i in range(14)
    ]
    items += [
        (100, "HA, ha"),
        (101, "漢字"),
        (102, "..."),
        (103, None),
        (None, "One; two"),
    ]
    items += [items[2], (9, items[3][1])]
    texts = [
        " ".join(
            [
                generate_text(f"d{i}", 8, 40),
                *rng.choice(items[:14])[1].upper().split()[i % 3 :],
                "end.",
            ]
        )
        for i in range(40)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        ",".join(text for _, text in items[:14]),
        generate_text("long", 3000, 40),
    ]
    return [*enumerate(texts), (0, texts[0]), (None, texts[1])], items


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 700])
def test_hits_match_brute_force_across_block_sizes(spark, case, block_bytes):
    rows, items = case
    expected = []
    for doc_id, text in rows:
        hit_positions, matched_ids = set(), set()
        for item_id, item_text in items:
            for (start, _), length in common_run_lengths(
                extract_terms(text), extract_terms(item_text)
            ).items():
                if length >= min(10, len(extract_terms(item_text))):
                    hit_positions |= set(range(start, start + length))
                    matched_ids.add(str(item_id))
        n_spans = sum(pos - 1 not in hit_positions for pos in hit_positions)
        expected.append(
            (
                doc_id,
                len(extract_terms(text)),
                len(hit_positions),
                n_spans,
                sorted(matched_ids - {"None"}),
                bool(hit_positions),
            )
        )
    marked_df = mark_contamination(
        make_df(spark, DOCS_SCHEMA, rows),
        make_df(spark, ITEMS_SCHEMA, items),
        block_bytes=block_bytes,
    )
    columns = [
        "doc_id",
        "n_words",
        "n_hit",
        "size(hit_spans)",
        "item_ids",
        "contaminated",
    ]
    assert_same_rows(marked_df.selectExpr(*columns).collect(), expected)


def test_finds_first_occurrence_of_longest_match_per_item(spark, case):
    rows, items = case
    best_matches = {}
    for item_id, item_text in items:
        for doc_id, text in rows[:-1]:
            for positions, length in common_run_lengths(
                extract_terms(text), extract_terms(item_text)
            ).items():
                best_matches[item_id] = min(
                    best_matches.get(item_id, (0,)), (-length, doc_id, *positions)
                )
    expected = [
        (None if key is None else str(key), -match[0], *match[1:])
        for key, match in best_matches.items()
    ]
    assert_rows(
        find_longest_matches(
            make_df(spark, DOCS_SCHEMA, rows),
            make_df(spark, ITEMS_SCHEMA, items),
            block_bytes=900,
        ),
        expected,
    )


def test_matches_do_not_cross_document_boundaries(spark):
    docs_df = add_conflicting_columns(
        make_documents_df(spark, ["x a", "b y", "a b"]), "n_hit", "row", "digest"
    ).coalesce(1)
    clean_df = decontaminate(docs_df, make_df(spark, ITEMS_SCHEMA, [(1, "a b")]))
    assert_rows(
        clean_df,
        [(0, "x a", "mine", "mine", "mine"), (1, "b y", "mine", "mine", "mine")],
    )


def test_handles_empty_documents_or_items_table(spark):
    assert_rows(
        decontaminate(
            make_documents_df(spark, ["a", None]), make_df(spark, ITEMS_SCHEMA, [])
        ),
        [(0, "a"), (1, None)],
    )
    assert_rows(
        mark_contamination(
            make_documents_df(spark, []), make_df(spark, ITEMS_SCHEMA, [(1, "a")])
        ),
        [],
    )
    assert_rows(
        find_longest_matches(
            make_documents_df(spark, ["a"]), make_df(spark, ITEMS_SCHEMA, [])
        ),
        [],
    )


def test_benchmark_hits_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        plans.benchmark_hits(spark, sample_dir), plans_sql.BENCHMARK_HITS, sample_dir
    )

import random
from itertools import combinations, pairwise

import pytest
import xxhash

from tallyhouse.llm import plans
from tallyhouse.llm.components import find_connected_components
from tallyhouse.llm.simhash import (
    MultiIndex,
    drop_near_duplicates,
    find_near_duplicate_groups,
    plan_segments,
    split_bits,
)
from tests.building import add_file, make_df
from tests.comparing import assert_rows
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    lower_ascii,
    generate_text,
    add_conflicting_columns,
    words_of,
)


def simhash(text):
    words = words_of(lower_ascii(text))
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def test_plan_matches_all_pairs_comparison(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, generate_text("long", 20_000)]
    for seed in range(12):
        texts += [generate_text(seed, 300)] * (seed % 3) + [
            generate_text(seed, 300 + 3 * i).upper() for i in range(8)
        ]
    add_file(tmp_path, "documents", list(enumerate(texts)), DOCS_SCHEMA)
    fingerprints = list(map(simhash, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    roots = reference_connected_components(range(len(texts)), edges)
    assert any(
        (fingerprints[node] ^ fingerprints[root]).bit_count() > 4
        for node, root in roots.items()
    )
    assert_rows(
        plans.simhash_groups(spark, str(tmp_path)),
        [(n, f"{fingerprints[n]:016x}", roots[n]) for n in roots],
    )


@pytest.mark.parametrize(("n_segments", "tile_size"), [(2, 512), (3, 2), (5, 7)])
def test_multi_index_matches_brute_force_across_segment_counts_and_tile_sizes(
    spark, n_segments, tile_size
):
    rng = random.Random(3)

    def sample_bitmask(bits, count):
        return sum(1 << bit for bit in rng.sample(bits, count))

    # Dense clusters with sparsely connected outliers, plus isolated pairs at and just above the Hamming threshold.
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    isolated = [rng.getrandbits(64) for _ in range(300)]
    fingerprints = {
        rng.choice(centres) ^ sample_bitmask([*range(0, 64, 3), 62], rng.randrange(8))
        for _ in range(900)
    }
    fingerprints = {
        value - 2**63
        for value in (
            *fingerprints,
            *isolated,
            *(value ^ sample_bitmask(range(64), 4 + value % 2) for value in isolated),
        )
    }
    edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= 4
    ]
    roots_df = MultiIndex(split_bits(n_segments, 4), 4, tile_size).roots(
        make_df(spark, "fingerprint bigint", zip(fingerprints))
    )
    assert_rows(
        roots_df,
        [
            (node, root)
            for node, root in reference_connected_components(
                fingerprints, edges
            ).items()
            if node != root
        ],
    )


def test_segment_length_grows_with_corpus_size():
    assert [len(plan_segments(count, 4)) for count in (10**3, 10**8, 10**11)] == [
        3,
        3,
        2,
    ]


def test_finds_connected_components_of_long_chain_star_and_random_edges(spark):
    rng = random.Random(4)
    nodes = rng.sample(range(-1000, 1000), 600)
    edges = [*pairwise(nodes[:200]), *((nodes[200], dst) for dst in nodes[200:400])]
    edges += [tuple(rng.sample(nodes[400:], 2)) for _ in range(80)]
    rng.shuffle(edges)
    adjacency_df = make_df(
        spark,
        "node bigint, neighbours array<bigint>",
        [(src, [dst]) for src, dst in edges],
    )
    expected = [
        (node, root)
        for node, root in reference_connected_components(nodes, edges).items()
        if node != root
    ]
    assert_rows(find_connected_components(adjacency_df.repartition(8)), expected)


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    long_text = generate_text(1, 2000)
    short_text = generate_text(2, 50)
    rows = [
        (7, long_text),
        (3, f"{long_text} more"),
        (None, long_text),
        (5, short_text),
        (5, short_text),
        (9, short_text),
        (1, None),
        (2, ""),
    ]
    conflicting_columns = ["fingerprint", "component_id", "row", "text_hash"]
    deduped_df = drop_near_duplicates(
        add_conflicting_columns(
            make_df(spark, DOCS_SCHEMA, [*rows, (None, "alone")]), *conflicting_columns
        )
    )
    assert_rows(
        deduped_df,
        [(*row, *["mine"] * 4) for row in [rows[1], rows[3], rows[6], (None, "alone")]],
    )


def test_handles_null_ids_duplicate_rows_and_empty_input(spark):
    groups_df = find_near_duplicate_groups(
        make_df(spark, DOCS_SCHEMA, [(None, "a"), (4, "A"), (4, "A"), (None, "b")])
    )
    assert_rows(
        groups_df.drop("fingerprint"), [(None, 4), (4, 4), (4, 4), (None, None)]
    )
    assert_rows(drop_near_duplicates(make_documents_df(spark, [])), [])

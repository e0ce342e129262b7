import numpy as np
import pytest
from pyspark.sql.functions import avg, col, when

from tallyhouse.llm import plans, plans_sql
from tallyhouse.llm.boosting import BoostingConfig, fit_boosted_trees
from tallyhouse.llm.corpus import is_held_out
from tallyhouse.llm.divergence import (
    LanguageReference,
    fit_references,
    jensen_shannon_distance,
    evaluate_divergence,
)
from tallyhouse.llm.quality_classifier import (
    fit_quality_model,
    filter_by_quality,
    score_quality,
)
from tallyhouse.sources.tables import read_with_inferred_schema
from tests.building import add_file, make_df
from tests.comparing import assert_matches_sql, assert_rows
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LABELS_SCHEMA = "doc_id bigint, quality int"


def test_base_counts_match_sql_on_sample_and_edge_case_texts(
    spark, sample_dir, tmp_path
):
    half_repeated = (
        f"{generate_text(1, 15)} {generate_text(2, 30)} {generate_text(1, 15)}"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 49),
        generate_text(1, 50),
        half_repeated,
        generate_text(3, 40_000, vocabulary=60),
    ]
    add_file(
        tmp_path,
        "documents",
        [(i, text, None) for i, text in enumerate(texts)],
        f"{DOCS_SCHEMA}, lang string",
    )
    for data_dir in (sample_dir, str(tmp_path)):
        assert_matches_sql(
            plans.divergence_verdicts(spark, data_dir).select(BASE_COLUMNS),
            plans_sql.BASE_COUNTS,
            data_dir,
        )


def test_jensen_shannon_distance_ranges_from_zero_to_one():
    distances = jensen_shannon_distance(
        np.array([[4, 0], [1, 1], [0, 9], [0, 0]]), np.array([7, 0])
    )
    assert distances == pytest.approx([0, 0.557923, 1, 1], abs=1e-6)


def test_references_aggregate_all_texts_per_language(spark):
    rows = [
        ("x", "b a. B É!"),
        ("x", "c a\n1"),
        (None, "z z z"),
        ("blank", " "),
        ("x", None),
    ]
    docs_df = make_df(spark, "lang string, text string", [*rows, ("rare", "one")])
    expected = LanguageReference(
        "x", (4, 2, 1, 4, 1, 1, 1, 0, 0, 0), {"a": 2, "b": 2}, 3
    )
    assert fit_references(docs_df, common_words=2, min_words=2) == [expected]
    assert [
        reference.common_words
        for reference in fit_references(docs_df.drop("lang"), 1, min_words=2)
    ] == [{"z": 3}]


def test_divergence_rules_keep_prose_and_drop_low_quality_text_missed_by_base_rules(
    spark, large_dir
):
    evaluated_df = plans.divergence_verdicts(spark, large_dir).filter("NOT base_failed")
    labelled_df = evaluated_df.join(
        read_with_inferred_schema(spark, large_dir, "labels"), "doc_id"
    )
    retention_rates = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] > 0.99 and retention_rates[0] < 0.05


def test_falls_back_to_base_rules_without_references(spark):
    empty_references = fit_references(make_df(spark, "lang string, text string", []))
    docs_df = add_conflicting_columns(
        make_df(
            spark, DOCS_SCHEMA, [(None, generate_text(1, 50)), (1, None), (1, None)]
        ),
        "kept",
        "other",
    )
    evaluated_df = evaluate_divergence(docs_df, empty_references).select(
        "kept", "other", "char_distance"
    )
    assert_rows(
        evaluated_df,
        [(True, "mine", None), (False, "mine", None), (False, "mine", None)],
    )
    assert_rows(evaluate_divergence(make_documents_df(spark, []), empty_references), [])


def test_boosted_trees_learn_interaction_and_match_row_by_row_traversal():
    rows = np.random.default_rng(1).normal(size=(3000, 4))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 2] > -0.3)).astype(int)
    model = fit_boosted_trees(
        rows[:2000], labels[:2000], BoostingConfig(trees=30, depth=3)
    )
    assert np.mean((model.probabilities(rows[2000:]) > 0.5) == labels[2000:]) > 0.97
    for row, probability in zip(rows[:20], model.probabilities(rows[:20])):
        margin = model.bias
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        assert probability == pytest.approx(1 / (1 + np.exp(-margin)))


def test_classifies_held_out_documents_accurately(spark, large_dir):
    scored_df = plans.quality_scores(spark, large_dir).filter("held_out")
    labelled_df = scored_df.join(
        read_with_inferred_schema(spark, large_dir, "labels"), "doc_id"
    )
    acceptance_rates = dict(labelled_df.groupBy("quality").avg("predicted").collect())
    assert acceptance_rates[1] > 0.98 and acceptance_rates[0] < 0.05


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    flipped_quality = when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels_df = read_with_inferred_schema(spark, sample_dir, "labels")
    labels_df.withColumn("quality", flipped_quality).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    read_with_inferred_schema(spark, sample_dir, "documents").repartition(
        3
    ).write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows(
        plans.quality_scores(spark, str(tmp_path)),
        plans.quality_scores(spark, sample_dir).collect(),
    )


def test_skips_invalid_labels_and_scores_edge_case_texts(spark):
    texts = [generate_text(seed, 80) if seed % 2 else "buy " * 80 for seed in range(60)]
    labels = [
        *((i, i % 2) for i in range(60)),
        (1, 1),
        (None, 0),
        (3, None),
        (5, 7),
        (999, 0),
    ]
    model = fit_quality_model(
        make_documents_df(spark, texts),
        make_df(spark, LABELS_SCHEMA, labels),
        max_rows=50,
    )
    rows = [(None, texts[1]), (1, texts[1]), (1, texts[1]), (2, texts[2])]
    docs_df = add_conflicting_columns(make_df(spark, DOCS_SCHEMA, rows), "score", "row")
    assert_rows(
        filter_by_quality(docs_df, model).drop("text"),
        [(None, "mine", "mine"), *[(1, "mine", "mine")] * 2],
    )
    scores = [
        row.score
        for row in score_quality(
            make_documents_df(spark, [*EDGE_CASE_TEXTS, generate_text(1, 50_000)]),
            model,
        ).collect()
    ]
    assert all(0 <= score <= 1 for score in scores) and scores[0] == scores[1]


def test_model_fitted_without_labels_returns_neutral_score(spark):
    model = fit_quality_model(
        make_documents_df(spark, []), make_df(spark, LABELS_SCHEMA, [])
    )
    assert_rows(
        score_quality(make_documents_df(spark, ["a"]), model), [(0, "a", 0.5, 0)]
    )
    assert_rows(filter_by_quality(make_documents_df(spark, []), model), [])

"""Test that the ordinal regression model recovers known parameters and grades held-out documents."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    has_passthrough_columns,
    generate_text,
    with_passthrough_columns,
)
from tickloom.llm import grading
from tickloom.llm.grading import GradeModel, TrainingConfig
from tickloom.llm.ordinal import FeatureSets, fit_cumulative_link
from tickloom.llm.queries import read_table
from tickloom.llm.spans import counts_to_offsets

RATINGS_SCHEMA = "doc_id long, grade int"
QUALITY_WORDS = ["clear", "sourced", "thorough", "balanced"]


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2, -1.5, 0.7, 0])
    thresholds = np.array([-1, 0.5, 2.5])
    feature_matrix = rng.random((20_000, len(weights))) < 0.4
    grades = np.searchsorted(
        thresholds, feature_matrix @ weights + rng.logistic(size=len(feature_matrix))
    )
    examples = FeatureSets(
        np.nonzero(feature_matrix)[1], counts_to_offsets(feature_matrix.sum(axis=1))
    )
    fitted_params = fit_cumulative_link(
        examples, grades, 4, len(weights), penalty=0.01, max_steps=100
    )
    assert np.concatenate(fitted_params) == pytest.approx(
        [*weights, *thresholds], abs=0.1
    )


def test_learns_five_grades_and_selects_by_tail_probability(spark):
    rng = random.Random(1)
    grades = [doc_id % 5 for doc_id in range(600)]
    docs_df = make_documents_df(
        spark,
        [
            " ".join([generate_text(n, 20), *rng.sample(QUALITY_WORDS, grade)])
            for n, grade in enumerate(grades)
        ],
    )
    model = GradeModel.fit(
        docs_df, spark.createDataFrame(list(enumerate(grades[:500])), RATINGS_SCHEMA), 5
    )
    assert list(model.thresholds) == sorted(model.thresholds)
    for row in model.grade(docs_df.filter("doc_id >= 500"), min_grade=3).collect():
        assert round(row.expected_grade) == grades[row.doc_id] and row.kept == (
            grades[row.doc_id] >= 3
        )


def test_frequent_stem_produces_additional_features():
    texts = [generate_text(1, 1000) + " spamming" * repeats for repeats in (1, 2, 10)]
    features_once, features_twice, features_frequent = (
        set(grading.hash_features(pa.array([text]), 30).features) for text in texts
    )
    assert features_once == features_twice < features_frequent


def test_classifies_held_out_documents(spark, data_root):
    docs_df, labels_df = (
        read_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    ratings_df = labels_df.select(
        "doc_id", (col("quality") * (2 - col("toxic"))).alias("grade")
    )
    model = GradeModel.fit(docs_df, ratings_df.filter("doc_id % 4 != 0"), 3)
    held_out_df = model.grade(
        docs_df.join(ratings_df.filter("doc_id % 4 = 0"), "doc_id")
    )
    keep_rates = dict(
        held_out_df.groupBy("grade").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[0] < 0.02 and keep_rates[1] < 0.2 and keep_rates[2] > 0.98


def test_training_sample_respects_document_and_feature_limits(spark):
    docs_df = make_documents_df(
        spark, [generate_text(seed, 50) for seed in range(100)] * 2, [*range(100)] * 2
    )
    ratings_df = spark.createDataFrame(
        [(doc_id, 1) for doc_id in range(1000)], RATINGS_SCHEMA
    )
    assert (
        len(
            grading._sample_training_data(
                docs_df, ratings_df, TrainingConfig(max_documents=30)
            )
        )
        == 30
    )
    sample = grading._sample_training_data(
        docs_df, ratings_df, TrainingConfig(max_features=1000)
    )
    all_examples = grading._sample_training_data(
        docs_df, ratings_df, TrainingConfig()
    ).to_pylist()
    num_within_limit = np.sum(
        np.cumsum([len(example["features"]) for example in all_examples]) <= 1000
    )
    assert (
        0 < num_within_limit < len(all_examples) == 100
        and sample.to_pylist() == all_examples[:num_within_limit]
    )


def test_handles_edge_case_rows_ratings_and_passthrough_columns(spark):
    texts = [
        f"{generate_text(doc_id, 10)} {'spam' if doc_id % 2 else ''}"
        for doc_id in range(200)
    ]
    edge_case_ratings = [(None, 1), (0, None), (1, 7), (2, 1), (2, 1), (999, 0)]
    ratings_df = spark.createDataFrame(
        [(doc_id, 1 - doc_id % 2) for doc_id in range(200)] + edge_case_ratings,
        RATINGS_SCHEMA,
    )
    model = GradeModel.fit(
        with_passthrough_columns(make_documents_df(spark, texts), "grade", "features"),
        with_passthrough_columns(ratings_df, "text"),
        2,
    )

    edge_case_df = make_documents_df(
        spark,
        [*EDGE_CASE_TEXTS, generate_text(1, 100_000) + " spam"],
        [None, 7, 7, *range(8)],
    )
    rows = model.grade(
        with_passthrough_columns(edge_case_df, "result", "score", "kept")
    ).collect()
    assert [row.kept for row in rows] == [False] * 4 + [True] * 6 + [
        False
    ] and has_passthrough_columns(rows, "result")
    assert all(0 <= row.tail_probability == row.expected_grade <= 1 for row in rows)


def test_model_trained_without_ratings_predicts_constant_grade(spark):
    model = GradeModel.fit(
        make_documents_df(spark, []), spark.createDataFrame([], RATINGS_SCHEMA), 3
    )
    assert model.grade(make_documents_df(spark, [])).count() == 0
    assert (
        model.grade(make_documents_df(spark, ["a", "b c"]))
        .select("expected_grade")
        .distinct()
        .count()
        == 1
    )

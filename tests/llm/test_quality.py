"""Tests for the compression-based quality classifier on held-out data."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, read_rows
from velocensus.llm import queries
from velocensus.llm.quality import fit_quality_model, quality_score
from velocensus.llm.tables import read_table


def shouting(seed, count):
    """Generate synthetic low-quality text: uppercase words with exclamation marks."""
    return prose(seed, count).upper().replace(" ", "!! ")


def labels(spark, pairs):
    return spark.createDataFrame(list(pairs), "doc_id long, quality int")


def scores(spark, model, texts):
    return [
        score
        for (score,) in documents(spark, texts).select(quality_score(model)).collect()
    ]


@pytest.fixture(scope="module")
def taught(spark):
    docs = documents(
        spark, [(prose if n % 3 else shouting)(n, 150) for n in range(240)]
    )
    return docs, [(n, int(n % 3 > 0)) for n in range(240)]


@pytest.fixture(scope="module")
def model(spark, taught):
    return fit_quality_model(taught[0], labels(spark, taught[1]))


def test_held_out_accuracy_and_calibration(spark, data_root):
    folder = str(data_root / "sf0.1")
    true_labels = {row["doc_id"]: row["quality"] for row in read_rows(folder, "labels")}
    rows = queries.quality_scores(spark, folder).collect()
    test_rows = [row for row in rows if row.held_out and row.doc_id in true_labels]
    for label in (0, 1):
        predictions = [
            row.predicted for row in test_rows if true_labels[row.doc_id] == label
        ]
        assert predictions.count(label) / len(predictions) > 0.93
    assert (
        sum((row.score - true_labels[row.doc_id]) ** 2 for row in test_rows)
        / len(test_rows)
        < 0.02
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)


def test_held_out_labels_do_not_leak_into_training(spark, medium_dir, tmp_path):
    flipped = F.when(queries.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df = read_table(spark, medium_dir, "labels").withColumn("quality", flipped)
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs = read_table(spark, medium_dir, "documents").repartition(5)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.quality_model(spark, str(tmp_path)) == queries.quality_model(
        spark, medium_dir
    )


def test_scores_long_texts_without_truncation(spark, model):
    clean_score, noisy_score = scores(
        spark, model, [prose(500, 40_000), prose(500, 3000) + shouting(1, 40_000)]
    )
    assert clean_score > 0.9 and noisy_score < 0.1


def test_handles_edge_case_and_duplicate_texts(spark, model):
    actual = scores(spark, model, EDGE_CASE_TEXTS * 2)
    assert all(0 <= score <= 1 for score in actual)
    assert (
        actual[0] == actual[1]
        and actual[: len(EDGE_CASE_TEXTS)] == actual[len(EDGE_CASE_TEXTS) :]
    )
    assert scores(spark, model, []) == []


def test_training_ignores_invalid_labels_duplicates_and_column_collisions(
    spark, taught, model
):
    docs, valid_labels = taught
    extra_docs = spark.createDataFrame(
        [(None, "no key"), (900, "disputed"), (901, None)], docs.schema
    )
    noisy_docs = (
        docs.union(docs)
        .union(extra_docs)
        .withColumns({"label": F.lit(0), "quality": F.lit(0)})
    )
    invalid_labels = [(None, 1), (900, 0), (900, 1), (901, None), (5, 7), (999, 1)]
    assert (
        fit_quality_model(noisy_docs, labels(spark, valid_labels * 2 + invalid_labels))
        == model
    )


def test_handles_empty_and_single_class_labels(spark):
    docs = documents(spark, EDGE_CASE_TEXTS)
    assert set(
        scores(spark, fit_quality_model(docs, labels(spark, [])), EDGE_CASE_TEXTS)
    ) == {0.5}
    positive_only_model = fit_quality_model(
        docs, labels(spark, [(n, 1) for n in range(len(EDGE_CASE_TEXTS))])
    )
    assert min(scores(spark, positive_only_model, ["", prose(0, 100)])) > 0.5

"""Tests for the shuffle volume of subject prediction when the model is too large to broadcast."""

import pytest

from quillmeter.models.subjects import predict_subjects
from quillmeter.operators import skew
from quillmeter.session import tuned
from tests.shuffles import count_shuffled_rows

CLUSTER_LIKE_CONF = {
    "spark.sql.shuffle.partitions": 16,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@pytest.mark.parametrize("subjects", ["fedcba", ""])
def test_prediction_shuffles_postings_once_and_breaks_ties_alphabetically(
    spark, tmp_path, monkeypatch, subjects
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    model_path = str(tmp_path / "model")
    predictions = []
    rows = [
        (word, subject, 1.0)
        for word in ["", *map(str, range(50))]
        for subject in subjects
    ]
    spark.createDataFrame(
        rows, "word string, subject string, evidence double"
    ).write.parquet(model_path)
    postings = spark.range(10_000).selectExpr(
        "string(id DIV 50) AS file_path", "string(id % 50) AS word", "1L AS occurrences"
    )
    with tuned(spark, CLUSTER_LIKE_CONF):
        shuffled_rows = count_shuffled_rows(
            spark,
            lambda: predictions.extend(
                predict_subjects(postings, model_path).collect()
            ),
        )
    assert sorted(predictions) == sorted(
        (str(i), 50, min(subjects, default=None)) for i in range(200)
    )
    assert shuffled_rows < 15_000

"""Shared training and scoring helpers for the linear trip models."""

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillmeter.scratch import materialize


def _categorical_features(feature_names: Sequence[str]) -> Column:
    """Encode features as tokens such as 'hour=18'. A null is its own category: the name alone."""
    return F.array(*[F.concat_ws("=", F.lit(name), name) for name in feature_names])


def train_and_save(
    cells_df: DataFrame,
    feature_names: Sequence[str],
    estimator: Estimator,
    prior_labels: Sequence[float],
    path: str,
) -> None:
    """Fit `estimator` on pre-aggregated rows and save the model to a new `path`.

    `cells_df` holds the categorical `feature_names`, `label` and `weight`. Each category gets its
    own coefficient. Each of `prior_labels` adds one pseudo-observation with all features null;
    these determine the predictions when there is no training data.
    """
    prior_df = cells_df.sparkSession.range(1, numPartitions=1).select(
        F.array(*map(F.lit, feature_names)),
        F.explode(F.lit(list(prior_labels))),
        F.lit(1),
    )
    training_df = cells_df.select(
        _categorical_features(feature_names).alias("traits"), "label", "weight"
    ).union(prior_df)
    pipeline = Pipeline(
        stages=[CountVectorizer(inputCol="traits", outputCol="features"), estimator]
    )
    pipeline.fit(materialize(training_df, "training_cells")).write().save(path)


def apply_saved_model(
    df: DataFrame, features: Mapping[str, Column], path: str
) -> DataFrame:
    """Add predictions from the model saved at `path`. Unseen categories are ignored."""
    features_df = df.withColumns(dict(features)).withColumn(
        "traits", _categorical_features(list(features))
    )
    return PipelineModel.load(path).transform(features_df)

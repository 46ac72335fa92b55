"""Helpers for training on historical data and scoring new data with the saved model."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def assemble_features(features: Mapping[str, Column]) -> Column:
    """Assemble named numeric or boolean features into an MLlib `features` vector column."""
    values = F.array(*[feature.cast("double") for feature in features.values()])
    return array_to_vector(values).alias("features")


def train_and_save(estimator: Estimator, train_df: DataFrame, path: str):
    """Fit a model, save it to a new path, and return the reloaded model."""
    model = estimator.fit(train_df)
    model.save(path)
    return type(model).load(path)


def evaluate_mse(
    scored_df: DataFrame, prediction: Column, baseline: Column
) -> DataFrame:
    """Return one row with the model and baseline mean squared errors over the labelled rows."""
    label = F.col("label")
    return scored_df.agg(
        F.count(label).alias("examples"),
        F.avg((prediction - label) ** 2).alias("model_error"),
        F.avg((baseline - label) ** 2).alias("baseline_error"),
    )

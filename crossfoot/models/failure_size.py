"""Forecast the number of bad rows when a check fails."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crossfoot.models.training import evaluate_mse, assemble_features, train_and_save
from crossfoot.operators.history import sum_daily_bad_rows
from crossfoot.operators.ledger import CHECK_DAY_KEY
from crossfoot.plans.workspace import Workspace
from crossfoot.sources.scratch import materialize


def build_size_examples(ledger: DataFrame) -> DataFrame:
    """Build one example per check and failure day, excluding each check's first failure.

    `features` use earlier days only. Counts span orders of magnitude, so `label` and all size
    features are log(1 + bad rows).
    """
    check_window = Window.partitionBy("failure_message").orderBy("cycle_date")
    previous_size = F.lag("label").over(check_window)
    mean_size = F.avg("label").over(
        check_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    failed_yesterday = (
        F.datediff("cycle_date", F.lag("cycle_date").over(check_window)) == 1
    )
    novelty = 1 / F.row_number().over(check_window)
    features = {
        "previous_size": previous_size,
        "usual_size": mean_size,
        "recent_mean": F.avg("label").over(check_window.rowsBetween(-3, -1)),
        "recent_median": F.percentile("label", 0.5).over(
            check_window.rowsBetween(-15, -1)
        ),
        "failed_yesterday": failed_yesterday,
        "lasting_excess": F.when(failed_yesterday, previous_size - mean_size).otherwise(
            0
        ),
        # These two features let the model give less weight to a short history.
        "novelty": novelty,
        "usual_size_if_new": mean_size * novelty,
    }
    return (
        sum_daily_bad_rows(ledger)
        .withColumn("label", F.log1p("bad_rows"))
        .withColumns(features)
        .dropna(subset="previous_size")
        .withColumn(
            "features", assemble_features({name: F.col(name) for name in features})
        )
        .select(*CHECK_DAY_KEY, "bad_rows", "label", "previous_size", "features")
    )


def forecast_sizes(
    workspace: Workspace, ledger: DataFrame, cutoff: dt.date
) -> DataFrame:
    """Train on the days before `cutoff` and predict `expected_rows` for failures on or after it.

    The `failure_size_error` table compares the model's error with a baseline that repeats the
    previous count. The forecast falls back to that baseline if there is no training data.
    """
    examples = materialize(build_size_examples(ledger))
    before_cutoff = F.col("cycle_date") < cutoff
    train_df = examples.filter(before_cutoff)
    test_df = examples.filter(~before_cutoff)

    log_size = F.col("previous_size")
    if not train_df.isEmpty():
        estimator = LinearRegression(regParam=0.001, solver="normal")
        model = train_and_save(
            estimator, train_df, workspace.new_model_path("failure_size")
        )
        test_df = model.transform(test_df)
        log_size = F.greatest("prediction", F.lit(0.0))

    workspace.save(
        "failure_size_error", evaluate_mse(test_df, log_size, F.col("previous_size"))
    )
    return test_df.select(
        *CHECK_DAY_KEY, "bad_rows", F.expm1(log_size).alias("expected_rows")
    )

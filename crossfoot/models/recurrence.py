"""Predict whether a failed check will fail again the next day."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crossfoot.functions.logic import is_true
from crossfoot.models.training import evaluate_mse, assemble_features, train_and_save
from crossfoot.operators.history import filter_dated_checks
from crossfoot.operators.ledger import CHECK_DAY_KEY, reported_count
from crossfoot.plans.workspace import Workspace
from crossfoot.sources.scratch import materialize

# Default number of days since the previous failure for a check that has never failed before.
NEVER_FAILED_DAYS = 365


def build_recurrence_examples(ledger: DataFrame) -> DataFrame:
    """Build one example per check and day, with `features` as of that day and a `recurred` flag.

    Status and ticket are excluded to avoid target leakage, since later runs write them.
    """
    daily_failures = (
        filter_dated_checks(ledger)
        .groupBy(*CHECK_DAY_KEY)
        .agg(F.count("*").alias("reports"), F.sum(reported_count()).alias("bad_rows"))
    )
    day = F.unix_date("cycle_date")
    check_window = Window.partitionBy("failure_message").orderBy(day)
    gap = F.col("gap")
    repeat_count = F.count_if(gap == 1).over(check_window)
    streak_start = F.max(F.when(gap > 1, day)).over(check_window)
    features = {
        "failed_yesterday": gap == 1,
        "skipped_one_day": gap == 2,
        "last_failed_a_week_ago": gap == 7,
        "days_since_failure": F.log(gap),
        "streak_length": F.log1p(day - streak_start),
        "past_odds_of_repeating": F.log(
            (repeat_count + 1) / (F.count("*").over(check_window) - repeat_count)
        ),
        "failures_in_a_week": F.count("*").over(check_window.rangeBetween(-6, 0)),
        "failures_in_four_weeks": F.count("*").over(check_window.rangeBetween(-27, 0)),
        "reports": F.log("reports"),
        "bad_rows": F.log1p(F.coalesce("bad_rows", F.lit(0))),
    }
    last_date = ledger.agg(F.max("cycle_date")).scalar()
    failed_next_day = is_true(F.lead(day).over(check_window) == day + 1)
    days_since_failure = F.coalesce(
        day - F.lag(day).over(check_window), F.lit(NEVER_FAILED_DAYS)
    )
    return (
        daily_failures.withColumn("gap", days_since_failure)
        .select(
            *CHECK_DAY_KEY,
            assemble_features(features),
            failed_next_day.alias("recurred"),
        )
        .withColumn(
            "recurred", F.when(F.col("cycle_date") < last_date, F.col("recurred"))
        )
        .withColumn("label", F.col("recurred").cast("double"))
    )


def predict_recurrence(
    workspace: Workspace, ledger: DataFrame, cutoff: dt.date
) -> DataFrame:
    """Train on days before `cutoff` and predict the recurrence `probability` of the other failures.

    The `recurrence_error` table compares the model's error with always predicting the training
    base rate. The prediction falls back to that rate if the training data has only one class.
    """
    examples = materialize(build_recurrence_examples(ledger))
    before_cutoff = F.col("cycle_date") < cutoff
    train_df = examples.filter(before_cutoff).dropna(subset="label")
    test_df = examples.filter(~before_cutoff)
    base_rate = train_df.agg(F.coalesce(F.avg("label"), F.lit(0.5))).first()[0]

    probability = F.lit(base_rate)
    if 0 < base_rate < 1 and not train_df.isEmpty():
        estimator = LogisticRegression(
            regParam=0.001, tol=1e-4, probabilityCol="chances"
        )
        model = train_and_save(
            estimator, train_df, workspace.new_model_path("recurrence")
        )
        test_df = model.transform(test_df)
        probability = vector_to_array(F.col("chances"))[1]

    workspace.save(
        "recurrence_error", evaluate_mse(test_df, probability, F.lit(base_rate))
    )
    return test_df.select(*CHECK_DAY_KEY, probability.alias("probability"), "recurred")

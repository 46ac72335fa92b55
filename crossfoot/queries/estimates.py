"""Approximate and model-based queries. Results have error bounds rather than exact values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crossfoot.models.failure_size import forecast_sizes
from crossfoot.models.linkage import link_records
from crossfoot.models.recurrence import predict_recurrence
from crossfoot.operators.changes import daily_lag_quantiles
from crossfoot.plans import audits
from crossfoot.plans.workspace import Workspace
from crossfoot.presets import ACTORS
from crossfoot.queries.context import CYCLE, Inputs

# Hold out the last month for model evaluation.
TRAINING_CUTOFF = CYCLE.shifted(-30).date


def approx_key_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct and missing key counts for source and target from two compact sketches."""
    return audits.estimate_key_overlap(
        Workspace.scratch(spark), Inputs(spark, sf_dir).actors()
    )


def approx_missing_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find missing keys using a Bloom filter of the target keys.

    Every returned key is missing, but a few missing keys may go undetected.
    """
    return audits.screen_missing_keys(
        Workspace.scratch(spark), Inputs(spark, sf_dir).actors()
    )


def sampled_mismatch_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the mismatch rate from a deterministic 10% sample of keys."""
    return audits.audit_sample(Workspace.scratch(spark), Inputs(spark, sf_dir).actors())


def approx_lag_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate daily replication lag percentiles.

    These indicate how long to wait before reporting a row as missing.
    """
    return daily_lag_quantiles(Inputs(spark, sf_dir)["actor_changes"])


def failure_recurrence_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return next-day recurrence probabilities and actual outcomes for last month's failures."""
    ledger = Inputs(spark, sf_dir).ledger()
    return predict_recurrence(Workspace.scratch(spark), ledger, TRAINING_CUTOFF)


def failure_size_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return predicted and reported bad row counts for last month's failures."""
    return forecast_sizes(
        Workspace.scratch(spark), Inputs(spark, sf_dir).ledger(), TRAINING_CUTOFF
    )


def learned_record_linkage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link each rekeyed or corrupted target row to its most likely source row."""
    inputs = Inputs(spark, sf_dir)
    return link_records(
        Workspace.scratch(spark), inputs["actor"], inputs["sub_actor"], ACTORS
    )

"""Tests for approximation error bounds and model performance against baselines on held-out data."""

from __future__ import annotations

import bisect
import math
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from crossfoot.models.failure_size import forecast_sizes
from crossfoot.models.linkage import link_records
from crossfoot.models.recurrence import predict_recurrence
from crossfoot.operators.compare import TablePair
from crossfoot.plans import audits
from crossfoot.presets import ACTORS
from crossfoot.queries import estimates
from crossfoot.queries.context import Inputs
from crossfoot.queries.context_sql import REPORTED_COUNT
from crossfoot.queries.differences_sql import MISMATCHED_ROWS
from crossfoot.queries.estimates import TRAINING_CUTOFF
from tests.support import (
    assert_matches_sql,
    timestamp_at_offset,
    date_at_offset,
    run_duckdb_query,
    make_dataframe,
    read_records,
    collect_sorted_rows,
)


def count_rows_by_key(folder: str, table: str) -> Counter:
    return Counter(
        row["actor_id"]
        for row in read_records(folder, table)
        if row["actor_id"] is not None
    )


def assert_overlap_is_close(estimated, source_keys: set, target_keys: set) -> None:
    estimated = dict(collect_sorted_rows(estimated))
    assert len(estimated) == 4
    for side, keys, other_keys in (
        ("source", source_keys, target_keys),
        ("target", target_keys, source_keys),
    ):
        assert estimated[f"{side}_keys"] == pytest.approx(len(keys), rel=0.03, abs=2)
        tolerance = max(2, len(source_keys | target_keys) / 100)
        assert estimated[f"{side}_only"] == pytest.approx(
            len(keys - other_keys), rel=0.1, abs=tolerance
        )


def get_table_size_bytes(workspace, table: str) -> int:
    return sum(
        path.stat().st_size for path in Path(workspace.path(table)).rglob("*.parquet")
    )


def test_approx_key_overlap_is_within_tolerance(spark, folder):
    source_keys = set(count_rows_by_key(folder, "actor"))
    target_keys = set(count_rows_by_key(folder, "sub_actor"))
    assert_overlap_is_close(
        estimates.approx_key_overlap(spark, folder), source_keys, target_keys
    )


def test_approx_missing_keys_reports_no_false_positives(spark, folder):
    target_keys = count_rows_by_key(folder, "sub_actor")
    missing = {
        item
        for item in count_rows_by_key(folder, "actor").items()
        if item[0] not in target_keys
    }
    detected = collect_sorted_rows(estimates.approx_missing_keys(spark, folder))
    assert set(detected) <= missing
    assert 0 <= len(missing) - len(detected) <= max(3, 0.02 * len(missing))


def test_key_sketch_and_filter_stay_compact_and_accurate_at_scale(spark, workspace):
    pair = TablePair(spark.range(1_000_000), spark.range(100_000, 1_020_000), ["id"])
    overlap_df = audits.estimate_key_overlap(workspace, pair)
    assert_overlap_is_close(
        overlap_df, set(range(1_000_000)), set(range(100_000, 1_020_000))
    )
    assert get_table_size_bytes(workspace, "source_sketch") < 1_000_000

    missing_df = audits.screen_missing_keys(workspace, pair)
    missing_count, max_key = missing_df.agg(F.count("*"), F.max("id")).first()
    assert missing_count > 99_900 and max_key < 100_000
    assert get_table_size_bytes(workspace, "target_key_filter") < 4 * 920_000


def test_sampled_mismatch_rate_is_within_sampling_error(spark, workspace, folder):
    keys = set(count_rows_by_key(folder, "actor"))
    mismatched_keys = set(
        run_duckdb_query(MISMATCHED_ROWS, folder)["actor_id"].to_pylist()
    ) - {None}
    sample_size, mismatch_count, sample_rate = audits.audit_sample(
        workspace, Inputs(spark, folder).actors()
    ).first()
    results_by_key = dict(collect_sorted_rows(workspace.table("sampled_keys").read()))

    assert estimates.sampled_mismatch_rate(spark, folder).collect() == [
        (sample_size, mismatch_count, sample_rate)
    ]
    assert set(results_by_key) <= keys and (sample_size, mismatch_count) == (
        len(results_by_key),
        len(mismatched_keys & set(results_by_key)),
    )
    assert abs(sample_size - len(keys) / 10) <= 1.5 * math.sqrt(len(keys)) + 1
    if sample_size:
        true_rate = len(mismatched_keys) / len(keys)
        assert (
            abs(sample_rate - true_rate)
            <= 5 * math.sqrt(true_rate * (1 - true_rate) / sample_size)
            + 2 / sample_size
        )
    else:
        assert sample_rate is None


def test_approx_lag_quantiles_are_within_rank_tolerance(spark, folder):
    lags_by_date = defaultdict(dict)
    for change in read_records(folder, "actor_changes"):
        if change["applied_at"]:
            seconds = (change["applied_at"] - change["changed_at"]).total_seconds()
            lags_by_date[change["changed_at"].date()][change["change_id"]] = max(
                0, int(seconds)
            )

    result = collect_sorted_rows(estimates.approx_lag_quantiles(spark, folder))
    assert [row[0] for row in result] == sorted(lags_by_date)
    for date, count, *quantiles, max_lag in result:
        sorted_lags = sorted(lags_by_date[date].values())
        assert (count, max_lag, quantiles) == (
            len(sorted_lags),
            sorted_lags[-1],
            sorted(quantiles),
        )
        for probability, lag in zip((0.5, 0.95, 0.99), quantiles):
            min_rank = bisect.bisect_left(sorted_lags, lag) + 1
            max_rank = bisect.bisect_right(sorted_lags, lag)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_recurrence_model_scores_all_holdout_failures(spark, folder):
    expected_sql = f"""
        WITH days AS (SELECT DISTINCT failure_message, cycle_date FROM reconciliation_failures)
        SELECT a.*, CASE WHEN a.cycle_date < (SELECT max(cycle_date) FROM days)
                         THEN b.cycle_date IS NOT NULL END AS recurred
        FROM days a LEFT JOIN days b
            ON a.failure_message = b.failure_message AND b.cycle_date = a.cycle_date + 1
        WHERE a.failure_message IS NOT NULL AND a.cycle_date >= '{TRAINING_CUTOFF}'"""
    scores = estimates.failure_recurrence_model(spark, folder).toArrow()
    assert_matches_sql(scores.drop("probability"), expected_sql, folder)
    assert all(
        0 <= probability <= 1 for probability in scores["probability"].to_pylist()
    )


def test_size_forecast_covers_all_holdout_failures_with_history(spark, folder):
    expected_sql = f"""
        SELECT failure_message, cycle_date, sum({REPORTED_COUNT})::BIGINT AS bad_rows
        FROM reconciliation_failures WHERE failure_message IS NOT NULL
        GROUP BY 1, 2 HAVING bad_rows IS NOT NULL
        QUALIFY cycle_date >= '{TRAINING_CUTOFF}'
            AND cycle_date > min(cycle_date) OVER (PARTITION BY failure_message)"""
    forecast = estimates.failure_size_forecast(spark, folder).toArrow()
    assert_matches_sql(forecast.drop("expected_rows"), expected_sql, folder)
    assert all(
        0 <= row_count < math.inf for row_count in forecast["expected_rows"].to_pylist()
    )


@pytest.mark.parametrize(
    ("model", "name", "prediction"),
    [
        (predict_recurrence, "recurrence", "probability"),
        (forecast_sizes, "failure_size", "expected_rows"),
    ],
)
def test_models_outperform_baselines_without_data_leakage(
    spark, workspace, sample_folder, model, name, prediction
):
    def get_predictions(ledger_df):
        scored_df = model(workspace, ledger_df, TRAINING_CUTOFF).filter(
            F.col("cycle_date") <= date_at_offset(-10)
        )
        return [
            row[-1]
            for row in collect_sorted_rows(
                scored_df, "failure_message", "cycle_date", prediction
            )
        ]

    ledger_df = Inputs(spark, sample_folder).ledger()
    full_ledger_predictions = get_predictions(ledger_df)
    metrics = workspace.table(f"{name}_error").read().first()
    assert (
        metrics.examples > 1000 and metrics.model_error < 0.9 * metrics.baseline_error
    )

    point_in_time_df = ledger_df.filter(
        F.col("cycle_date") <= date_at_offset(-10)
    ).drop("status", "ticket")
    assert get_predictions(point_in_time_df) == pytest.approx(
        full_ledger_predictions, rel=1e-6
    )
    assert len(list(Path(workspace.path(f"models/{name}")).iterdir())) == 2


def test_linkage_classifies_each_mismatched_target_row_once(spark, folder):
    links = estimates.learned_record_linkage(spark, folder).collect()
    source_keys = count_rows_by_key(folder, "actor")
    target_keys = count_rows_by_key(folder, "sub_actor")
    classified_ids = [link.target_id for link in links]
    assert len(classified_ids) == len(set(classified_ids)) and set(
        classified_ids
    ) >= set(target_keys) - set(source_keys)
    for link in links:
        if link.kind in ("damaged", "renumbered"):
            assert (
                link.source_id in {*source_keys, None} and 0.5 < link.probability <= 1
            )
        else:
            assert link.kind in ("ambiguous", "unlinked") and link.source_id is None


def test_every_distinct_source_row_can_be_linked(workspace):
    base_rows = [
        (n, f"Given{n}x{n}", f"Family{n}y{n}", timestamp_at_offset(minutes=n))
        for n in range(200)
    ]
    duplicate_value_rows = [
        (n, "Jo", "Same", timestamp_at_offset(days=-5)) for n in range(300, 320)
    ]
    duplicate_key_row = (7, "Earlier", "Rival", timestamp_at_offset(days=-1))
    null_key_row = (None, "Without", "Key", timestamp_at_offset(days=-2))
    shared_last_name_row = (400, "Bartholomew", "Same", timestamp_at_offset(days=-5))
    # Synthetic corruption: typos under the original keys for training, and copies under new keys.
    target_rows = [
        (n, first_name + "z" * (n % 9 == 0), *rest)
        for n, first_name, *rest in base_rows
    ]
    copied_values = [
        duplicate_key_row[1:],
        null_key_row[1:],
        ("Bartholomev", *shared_last_name_row[2:]),
        duplicate_value_rows[0][1:],
    ]
    target_rows += [
        *duplicate_value_rows,
        shared_last_name_row,
        *[(n, *values) for n, values in enumerate(copied_values, 1000)],
    ]
    source_df = make_dataframe(
        "actor",
        [
            *base_rows,
            *duplicate_value_rows,
            duplicate_key_row,
            null_key_row,
            shared_last_name_row,
        ],
    )
    links_df = link_records(
        workspace, source_df, make_dataframe("actor", target_rows), ACTORS
    )
    links = collect_sorted_rows(
        links_df, "target_id", "kind", "source_id", "source_first_name"
    )
    assert links[-4:] == [
        (1000, "renumbered", 7, "Earlier"),
        (1001, "renumbered", None, "Without"),
        (1002, "renumbered", 400, "Bartholomew"),
        (1003, "ambiguous", None, None),
    ]


def test_linkage_matches_rekeyed_rows_with_high_precision_and_recall(
    spark, workspace, sample_folder
):
    inputs = Inputs(spark, sample_folder)
    key_offset = 10**9
    source_df = inputs["actor"]
    target_df = inputs["sub_actor"]
    # Assign new keys to about 10% of the matching rows and corrupt the names in most of them.
    hash_bucket = F.pmod(F.hash("actor_id"), F.lit(50))
    first_name = F.col("first_name")
    last_name = F.col("last_name")
    first_name_variants = F.array(
        first_name,
        F.upper(first_name),
        last_name,
        F.concat(first_name, F.lit("x")),
        first_name,
    )
    last_name_variants = F.array(
        last_name,
        F.upper(last_name),
        first_name,
        last_name,
        F.left(last_name, F.lit(4)),
    )
    holdout_df = target_df.intersect(source_df).filter(hash_bucket < 5)
    rekeyed_df = holdout_df.withColumns(
        {
            "actor_id": F.col("actor_id") + key_offset,
            "first_name": F.get(first_name_variants, hash_bucket),
            "last_name": F.get(last_name_variants, hash_bucket),
        }
    )
    links_df = link_records(
        workspace, source_df, target_df.exceptAll(holdout_df).union(rekeyed_df), ACTORS
    )
    holdout_results = links_df.filter(F.col("target_id") > key_offset / 2).collect()
    predicted_links = [link for link in holdout_results if link.kind == "renumbered"]
    correct_links = [
        link
        for link in predicted_links
        if link.source_id == link.target_id - key_offset
    ]
    assert len(holdout_results) == holdout_df.count() > 500
    assert len(correct_links) > 0.99 * len(predicted_links) and len(
        correct_links
    ) > 0.9 * len(holdout_results)

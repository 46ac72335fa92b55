"""Streaming reconciliation of source rows against their replicated target rows."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Collection

from pyspark.sql import DataFrame

from crossfoot.functions.times import utc_date
from crossfoot.operators.arrivals import ArrivalSpec, classify_arrivals
from crossfoot.operators.compare import TablePair
from crossfoot.operators.constraints import get_valid_rows, not_null, get_rejected_rows
from crossfoot.operators.joins import semi_join, lookup
from crossfoot.plans.workspace import Workspace
from crossfoot.sources.stored import collect_distinct_dates
from crossfoot.streaming.job import UpsertTable, StreamJob, append_batch

_DAY = dt.timedelta(days=1)


def match_arrivals(
    workspace: Workspace, source: DataFrame, target: DataFrame, spec: ArrivalSpec
) -> StreamJob:
    """Track in `arrival_outcomes` whether each source row reached the target on time and unchanged.

    Spark's stream-stream outer join requires a watermark and would drop late rows. Instead, both
    sides are stored by day in `arrivals`, and each batch reclassifies the keys it contains, reading
    only the days in the match window. A row stays unmatched until its counterpart arrives, however
    late. Rows with a null key or timestamp are quarantined in `unmatchable_rows`.
    """
    arrivals = workspace.table("arrivals", date_column="day")
    outcomes = UpsertTable(workspace.table("arrival_outcomes"), spec.identity)
    quarantine = workspace.table("unmatchable_rows")
    constraints = [not_null(name) for name in (*spec.keys, spec.time)]

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(quarantine, get_rejected_rows(batch_df, constraints), batch_id)
        valid_df = spec.packed(get_valid_rows(batch_df, constraints), "in_source")
        valid_df = valid_df.withColumn("day", utc_date(spec.time))
        append_batch(arrivals, valid_df, batch_id)

        affected_days = _expand_to_match_window(
            collect_distinct_dates(valid_df, "day"), spec
        )
        candidates_df = semi_join(
            arrivals.read(_expand_to_match_window(affected_days, spec)),
            valid_df,
            spec.keys,
        )
        classified_df = classify_arrivals(candidates_df, spec).filter(
            utc_date(spec.time).isin(affected_days)
        )
        outcomes.upsert(classified_df, batch_id)

    def read_result() -> DataFrame:
        source_arrivals_df = arrivals.read().filter("in_source").select(*spec.identity)
        return lookup(source_arrivals_df, outcomes.read(), spec.identity, "inner").drop(
            "values"
        )

    combined_df = TablePair(source, target, spec.keys).stacked(source.columns)
    return StreamJob(
        combined_df, on_batch, workspace.path("checkpoints/arrivals"), read_result
    )


def _expand_to_match_window(
    days: Collection[dt.date], spec: ArrivalSpec
) -> set[dt.date]:
    max_offset = math.ceil(max(spec.early, spec.late) / _DAY)
    return {
        day + offset * _DAY
        for day in days
        for offset in range(-max_offset, max_offset + 1)
    }

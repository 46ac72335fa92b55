"""Check whether source rows arrive in the target, with what delay, and whether the values match."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crossfoot.functions.logic import first_matching_label
from crossfoot.functions.numbers import floor_div
from crossfoot.functions.times import seconds_between
from crossfoot.operators.joins import splittable_join
from crossfoot.sources.scratch import materialize

_MICROSECOND = dt.timedelta(microseconds=1)


@dataclass(frozen=True)
class ArrivalSpec:
    """Match criteria: equal `keys` and a `time` from `early` before to `late` after the source's."""

    keys: tuple[str, ...]
    values: tuple[str, ...]
    time: str
    early: dt.timedelta = dt.timedelta(minutes=5)
    late: dt.timedelta = dt.timedelta(hours=24)

    @property
    def identity(self) -> list[str]:
        """The columns of `packed` rows that together determine the outcome."""
        return [*self.keys, "values", self.time]

    def packed(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Pack the value columns into one struct, which makes joins on them null-safe."""
        return df.withColumn("values", F.struct(*self.values)).select(
            *self.identity, *extra_cols
        )


def classify_arrivals(df: DataFrame, spec: ArrivalSpec) -> DataFrame:
    """Classify each distinct source row as matched, differs or unmatched, with `delay_seconds`.

    `df` holds the packed rows of both sides, flagged by `in_source`, with no null keys or times.
    The delay is measured to the earliest key match in range, whether or not its values are equal.
    """
    distinct_rows = materialize(df.select(*spec.identity, "in_source").distinct())
    key_times = distinct_rows.drop("values").distinct()
    exact_matches = _join_earliest_match(
        distinct_rows, [*spec.keys, "values"], spec, "equal_at"
    )
    key_matches = _join_earliest_match(key_times, spec.keys, spec, "partner_at")
    outcomes = {"unmatched": F.isnull("partner_at"), "differs": F.isnull("equal_at")}
    return splittable_join(exact_matches, key_matches, [*spec.keys, spec.time]).select(
        *spec.identity,
        first_matching_label(outcomes, "matched").alias("outcome"),
        seconds_between(spec.time, "partner_at").alias("delay_seconds"),
    )


def _join_earliest_match(
    df: DataFrame, join_keys: Sequence[str], spec: ArrivalSpec, output_col: str
) -> DataFrame:
    """Return source rows with their earliest match time, using a window-based as-of join.

    No row pairs are generated. Both sides are partitioned by key and by time buckets as wide as the
    allowed span, so even for a hot key a window holds only the distinct times of two buckets. A
    row's matches fall in its bucket or the next, so target rows are also copied to the previous one.
    """
    span_micros = (spec.early + spec.late) // _MICROSECOND
    in_source = F.col("in_source")
    event_time = F.unix_micros(spec.time)
    adjusted_time = F.when(
        in_source, event_time - spec.early // _MICROSECOND
    ).otherwise(event_time)
    bucket = floor_div(adjusted_time, span_micros + 1)
    buckets = F.when(in_source, F.array(bucket)).otherwise(F.array(bucket, bucket - 1))
    lookahead_window = Window.partitionBy(*join_keys, "slot").orderBy(
        adjusted_time.desc()
    )
    arrival = F.col("arrival")
    match_time = F.when(
        arrival - adjusted_time <= span_micros, F.timestamp_micros(arrival)
    )
    return (
        df.withColumn("slot", F.explode(buckets))
        .withColumn(
            "arrival", F.min(F.when(~in_source, event_time)).over(lookahead_window)
        )
        .filter(in_source)
        .select(*join_keys, spec.time, match_time.alias(output_col))
    )

"""Tests that streaming results are unaffected by out-of-order data, batching and restarts."""

from __future__ import annotations

import random
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from crossfoot.operators import changes, tracker
from crossfoot.presets import ACTORS, FEE_ARRIVALS
from crossfoot.queries import streams_sql
from crossfoot.sources import stored
from crossfoot.sources.schemas import LEDGER_TABLE
from crossfoot.sources.sorted_copy import SortedCopy
from crossfoot.sources.tables import Tables
from crossfoot.streaming import arrivals, failures, job, replication
from tests.support import (
    Stopped,
    assert_matches_sql,
    make_dataframe,
    collect_sorted_rows,
)

NUM_BATCHES = 3


class MicroBatchFeeder:
    """Feeds a folder's tables to streaming sources as micro-batches of randomly ordered rows."""

    def __init__(self, spark, folder: str, landing_dir: Path) -> None:
        self.whole = Tables.in_folder(spark, folder)
        self.inbox = landing_dir
        self.streamed = set()

    def stream(self, name: str):
        self.streamed.add(name)
        (self.inbox / name).mkdir(parents=True, exist_ok=True)
        return Tables(self.whole.spark, {name: str(self.inbox / name)}).stream(name)

    def deliver(self, batch_index: int) -> None:
        for name in self.streamed:
            table = pq.read_table(self.whole.locations[name])
            shuffled_indices = random.Random(name).sample(range(len(table)), len(table))
            batch = table.take(shuffled_indices[batch_index::NUM_BATCHES])
            pq.write_table(batch, self.inbox / name / f"{batch_index}.parquet")


@pytest.fixture
def feed(spark, awkward_folder, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "MAX_FOLDERS", 2)
    return MicroBatchFeeder(spark, awkward_folder, tmp_path / "inbox")


def run_stream_with_restart(feeder: MicroBatchFeeder, stream_job: job.StreamJob):
    """Run a job over all micro-batches, failing once after a write so Spark replays that batch."""

    def write_then_fail(batch_df, batch_id):
        stream_job.on_batch(batch_df, batch_id)
        raise Stopped

    failing_job = replace(stream_job, on_batch=write_then_fail)
    stream_job.catch_up()
    for batch_index in range(NUM_BATCHES):
        feeder.deliver(batch_index)
        if batch_index == 1:
            with pytest.raises(StreamingQueryException, match="Stopped"):
                failing_job.catch_up()
        result_df = stream_job.catch_up()
    assert collect_sorted_rows(stream_job.catch_up()) == collect_sorted_rows(result_df)
    return result_df.toArrow()


def test_apply_changes_matches_batch_sql(workspace, feed, awkward_folder):
    changes_df = feed.stream("actor_changes")
    target_df = feed.whole["sub_actor"]
    result = run_stream_with_restart(
        feed, replication.apply_changes(workspace, changes_df, target_df, ACTORS)
    )
    assert_matches_sql(result, streams_sql.STREAM_APPLY_CHANGES, awkward_folder)
    invalid_rows = collect_sorted_rows(
        changes.invalid_changes(feed.whole["actor_changes"], ACTORS)
    )
    assert (
        invalid_rows
        and collect_sorted_rows(workspace.table("invalid_changes").read())
        == invalid_rows
    )


def test_check_changes_matches_batch_sql(workspace, feed, awkward_folder):
    changes_df = feed.stream("actor_changes")
    target_df = feed.whole["sub_actor"]
    result = run_stream_with_restart(
        feed, replication.check_changes(workspace, changes_df, target_df, ACTORS)
    )
    assert_matches_sql(result, streams_sql.STREAM_CHECK_CHANGES, awkward_folder)


def test_monitor_lag_matches_batch_sql(workspace, feed, awkward_folder):
    result = run_stream_with_restart(
        feed, replication.monitor_lag(workspace, feed.stream("actor_changes"))
    )
    assert_matches_sql(result, streams_sql.STREAM_LAG_WINDOWS, awkward_folder)


def test_match_arrivals_matches_batch_sql(workspace, feed, awkward_folder):
    source_df = feed.stream("fee_line")
    target_df = feed.stream("sub_fee_line")
    result = run_stream_with_restart(
        feed, arrivals.match_arrivals(workspace, source_df, target_df, FEE_ARRIVALS)
    )
    assert_matches_sql(result, streams_sql.STREAM_MATCH_FEE_LINES, awkward_folder)
    unmatchable_count = (
        workspace.table("unmatchable_rows").read().filter("in_source").count()
    )
    assert unmatchable_count == feed.whole["fee_line"].count() - len(result) > 0


def test_request_tickets_matches_batch_sql(workspace, feed, awkward_folder):
    catalog_df = feed.whole["rule_catalog"]
    pages_df = feed.whole["search_responses"]
    ledger_df = feed.stream(LEDGER_TABLE)
    result = run_stream_with_restart(
        feed, failures.request_tickets(workspace, ledger_df, catalog_df, pages_df)
    )
    deterministic_columns = ["summary", "cycle_date", "rule_ordinal"]
    sql = f"SELECT {', '.join(deterministic_columns)} FROM ({streams_sql.STREAM_TICKET_REQUESTS})"
    assert_matches_sql(result.select(deterministic_columns), sql, awkward_folder)


def test_monitor_deadlines_matches_batch_sql(workspace, feed, awkward_folder):
    ledger_df = feed.stream(LEDGER_TABLE)
    receipts_df = feed.stream("create_receipts")
    result = run_stream_with_restart(
        feed, failures.monitor_deadlines(workspace, ledger_df, receipts_df)
    )
    assert_matches_sql(result, streams_sql.STREAM_TICKET_DEADLINE, awkward_folder)


def test_register_failures_matches_batch_sql(workspace, feed, awkward_folder):
    result = run_stream_with_restart(
        feed, failures.register_failures(workspace, feed.stream(LEDGER_TABLE))
    )
    assert_matches_sql(result, streams_sql.STREAM_FAILURE_REGISTER, awkward_folder)


def test_index_issues_matches_batch_sql(workspace, feed, awkward_folder):
    result = run_stream_with_restart(
        feed, failures.index_issues(workspace, feed.stream("search_responses"))
    )
    issues = result.select(["issue_key", "summary", "issue_status", "page_no"])
    assert_matches_sql(issues, streams_sql.STREAM_ISSUE_INDEX, awkward_folder)
    unreadable_pages = collect_sorted_rows(
        tracker.unreadable_pages(feed.whole["search_responses"])
    )
    assert (
        unreadable_pages
        and collect_sorted_rows(workspace.table("failed_pages").read())
        == unreadable_pages
    )


def test_upsert_keeps_latest_value_before_and_after_compaction(workspace, monkeypatch):
    monkeypatch.setattr(stored, "MAX_FOLDERS", 2)
    upsert_table = job.UpsertTable(workspace.table("latest"), ["k"])
    upsert_table.create(make_dataframe("k int, n int", [(1, -1), (2, -1)]))
    for batch_id, expected_folder_count in enumerate([2, 1, 2]):
        upsert_table.upsert(make_dataframe("k int, n int", [(1, batch_id)]), batch_id)
        assert collect_sorted_rows(upsert_table.read()) == [(1, batch_id), (2, -1)]
        assert len(upsert_table.table.version().folders) == expected_folder_count


def test_small_upserts_do_not_rewrite_base_files(spark, workspace):
    upsert_table = job.UpsertTable(workspace.table("latest"), ["k"])
    upsert_table.create(spark.range(100).selectExpr("nullif(id, 0) AS k", "-1 AS n"))
    base_files = set(upsert_table.table.read().inputFiles())
    for batch_id in range(40):
        upsert_table.upsert(
            make_dataframe("k bigint, n int", [(batch_id % 3 or None, batch_id)]),
            batch_id,
        )
    assert base_files < set(upsert_table.table.read().inputFiles())
    assert len(upsert_table.table.version().folders) < 12
    assert collect_sorted_rows(upsert_table.read()) == [
        (None, 39),
        (1, 37),
        (2, 38),
        *zip(range(3, 100), [-1] * 97),
    ]


def test_sorted_copy_reads_only_key_ranges_matching_batch(spark):
    sorted_copy = SortedCopy(
        spark.range(0, 2000, 2).repartition(5), "id", rows_per_file=100
    )
    pruned_df = sorted_copy.around(
        make_dataframe("id bigint", [(-7,), (0,), (198,), (1001,), (None,)])
    )
    assert collect_sorted_rows(pruned_df) == [
        (key,) for key in [*range(0, 200, 2), *range(1000, 1200, 2)]
    ]
    assert sorted_copy.around(make_dataframe("id bigint", [])).isEmpty()


def test_missing_stream_path_fails_fast(spark, tmp_path):
    with pytest.raises(AnalysisException):
        Tables.in_folder(spark, str(tmp_path)).stream("actor_changes")

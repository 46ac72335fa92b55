"""Scalability tests for skew handling, join strategies, column pruning and predicate pushdown."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossfoot.operators.compare import TablePair, find_mismatched_rows
from crossfoot.operators.joins import lookup, splittable_join
from crossfoot.operators.ledger import filter_cycle
from crossfoot.operators.numbering import add_row_numbers, rank_within_groups
from crossfoot.queries.context import Inputs
from crossfoot.queries.registry import QUERIES
from crossfoot.session import scoped_settings
from tests.support import (
    collect_sorted_column,
    date_at_offset,
    make_dataframe,
    get_physical_plan,
    collect_sorted_rows,
)

NUM_ROWS = 240_000


@pytest.fixture
def large_table_plans(spark):
    """Disable broadcast joins and partition coalescing so small tables get large-table plans."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.shuffle.partitions": "24",
    }
    with scoped_settings(spark, settings):
        yield


def make_skewed_df(spark, hot_key) -> DataFrame:
    """Return a DataFrame in which a third of the rows have the key `hot_key`."""
    key = F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id"))
    return spark.range(NUM_ROWS, numPartitions=48).select(key.alias("key"))


def get_max_partition_fraction(df: DataFrame) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.usefixtures("large_table_plans")
class TestHotKeys:
    @pytest.mark.parametrize("hot_key", [4, None])
    def test_lookup_distributes_hot_key_across_partitions(self, spark, hot_key):
        lookup_df = spark.range(0, NUM_ROWS, 2).selectExpr("id AS key", "id AS value")
        assert (
            get_max_partition_fraction(
                lookup(make_skewed_df(spark, hot_key), lookup_df, ["key"])
            )
            < 0.12
        )

    @pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
    @pytest.mark.parametrize("hot_key", [4, 5, None])
    def test_salted_join_matches_plain_join_with_mixed_key_types(
        self, spark, how, hot_key
    ):
        skewed_df = make_skewed_df(spark, hot_key)
        lookup_df = spark.range(0, NUM_ROWS, 2).selectExpr(
            "int(id) AS key", "id AS value"
        )
        salted_df = lookup(skewed_df, lookup_df, ["key"], how)
        plain_df = skewed_df.join(lookup_df, "key", how)
        agg_exprs = [F.count("*"), F.sum(F.hash(*plain_df.columns))]
        assert salted_df.agg(*agg_exprs).first() == plain_df.agg(*agg_exprs).first()

    def test_skew_sample_is_cached_until_table_changes(
        self, spark, tmp_path, monkeypatch
    ):
        location = str(tmp_path / "rows")
        lookup_df = spark.range(0, NUM_ROWS, 2).selectExpr("id AS key", "id AS value")
        spark.range(NUM_ROWS).toDF("key").write.parquet(location)
        lookup(spark.read.parquet(location), lookup_df, ["key"])

        reloaded_df = spark.read.parquet(location)
        with monkeypatch.context() as patch:
            patch.setattr(
                type(reloaded_df), "collect", lambda _: pytest.fail("sampled twice")
            )
            assert "_salt" not in get_physical_plan(
                lookup(reloaded_df, lookup_df, ["key"], "anti")
            )

        make_skewed_df(spark, 4).write.mode("append").parquet(location)
        assert "_salt" in get_physical_plan(
            lookup(spark.read.parquet(location), lookup_df, ["key"])
        )

    def test_aqe_splits_skewed_join_between_aggregations(self, spark):
        skewed_df = spark.range(NUM_ROWS, numPartitions=8).selectExpr(
            "if(id % 3 = 0, 4, id) key", "id"
        )
        counts_df = spark.range(NUM_ROWS).groupBy(F.col("id").alias("key")).count()
        totals_df = (
            splittable_join(skewed_df, counts_df, ["key"])
            .groupBy("key")
            .agg(F.expr("sum(id * count)"))
        )
        skew_settings = {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
        with scoped_settings(spark, skew_settings):
            totals_df.collect()
        assert "skew=true" in get_physical_plan(totals_df)

    def test_row_numbers_are_consecutive_ordered_and_evenly_partitioned(self, spark):
        numbered_df = add_row_numbers(
            make_skewed_df(spark, 1000), ["key"], "n", after=7
        )
        sorted_rows = collect_sorted_rows(numbered_df, "n", "key")
        assert [n for n, _ in sorted_rows] == list(range(8, NUM_ROWS + 8))
        assert [key for _, key in sorted_rows] == collect_sorted_column(
            numbered_df, "key"
        )
        assert get_max_partition_fraction(numbered_df) < 0.12


def test_tables_bucketed_by_key_are_compared_without_a_shuffle(
    spark, large_table_plans, tmp_path
):
    bucketed_dfs = []
    for name in ("bucketed_source", "bucketed_target"):
        writer = spark.range(100, numPartitions=1).selectExpr("id", "id AS value").write
        writer.bucketBy(4, "id").saveAsTable(name, path=str(tmp_path / name))
        bucketed_dfs.append(spark.table(name))
    assert "Exchange" not in get_physical_plan(
        find_mismatched_rows(TablePair(*bucketed_dfs, ["id"], ["value"]))
    )


def test_source_keys_are_filtered_before_aggregation(
    spark, large_table_plans, sample_folder
):
    plan = get_physical_plan(QUERIES["approx_missing_keys"](spark, sample_folder))
    above_join, _, below_join = plan.partition("Join")
    assert (
        below_join.count("Exchange") == 2
        and "Aggregate" not in below_join
        and "Filter" in above_join
    )


def test_ranks_restart_in_each_group():
    df = make_dataframe("g string, k int", [("b", 5), ("a", 9), ("b", -1), ("b", 7)])
    expected = [("a", 9, 1, 1), ("b", -1, 1, 3), ("b", 5, 2, 3), ("b", 7, 3, 3)]
    assert collect_sorted_rows(rank_within_groups(df, ["g"], ["k"])) == expected


def test_daily_checks_share_one_join_and_prune_unused_columns(spark, sample_folder):
    plan = get_physical_plan(QUERIES["failure_record"](spark, sample_folder))
    assert len(re.findall(r"\w+Join ", plan)) == 1
    assert "last_update" not in plan


def test_date_filters_are_pushed_down(spark, sample_folder, workspace):
    report_df = QUERIES["cycle_report"](spark, sample_folder)
    assert "EqualTo(cycle_date,2024-01-09)" in get_physical_plan(report_df)
    workspace.ledger.create(Inputs(spark, sample_folder).ledger())
    stored_plan = get_physical_plan(
        filter_cycle(workspace.ledger.read(), date_at_offset(0))
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*cycle_date#\d+ = 2024-01-09", stored_plan
    )


@pytest.mark.parametrize(
    "name", ["mismatch_causes", "mismatches_ignoring_case_and_accents"]
)
def test_python_udf_runs_only_on_mismatched_rows(spark, sample_folder, name):
    plan = get_physical_plan(QUERIES[name](spark, sample_folder))
    assert plan.count("ArrowEvalPython") == 1
    assert plan.index("ArrowEvalPython") < plan.index("Join")


@pytest.mark.parametrize(
    "name", ["ticket_receipts", "existing_ticket", "create_retry_queue"]
)
def test_each_response_body_is_parsed_once(spark, sample_folder, name):
    assert (
        get_physical_plan(QUERIES[name](spark, sample_folder)).count("parseJson") == 1
    )


@pytest.mark.parametrize(
    "name", ["rule_lookup", "fuzzy_orphan_match", "bad_key_turnover"]
)
def test_searches_use_equi_joins_only(spark, sample_folder, name):
    plan = get_physical_plan(QUERIES[name](spark, sample_folder))
    assert not re.search("NestedLoop|Cartesian|Python", plan)

"""Group checks that fail together and are likely to share a root cause."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossfoot.operators.graph import contract_edges, connected_components
from crossfoot.operators.history import filter_dated_checks
from crossfoot.operators.joins import lookup, splittable_join
from crossfoot.operators.numbering import add_row_numbers
from crossfoot.operators.similar_sets import find_similar_pairs
from crossfoot.sources.scratch import materialize


def group_incidents(
    ledger: DataFrame, min_shared_days: int = 10, min_jaccard: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Return each check with its group name, group size and number of direct `links`.

    Two checks are linked if their failure dates meet the overlap and Jaccard thresholds, and each
    group is a connected component. Checks with identical dates are collapsed into one pattern
    with a count, which avoids comparing them pairwise.
    """
    failure_days = F.array_sort(F.collect_set(F.unix_date("cycle_date"))).alias(
        "members"
    )
    checks = materialize(
        filter_dated_checks(ledger).groupBy("failure_message").agg(failure_days)
    )
    patterns = (
        checks.filter(F.size("members") >= min_shared_days)
        .groupBy("members")
        .agg(
            F.min("failure_message").alias("first_check"), F.count("*").alias("checks")
        )
    )
    patterns = add_row_numbers(patterns, ["first_check"], "set_id")
    edges = materialize(
        contract_edges(
            find_similar_pairs(patterns, min_jaccard, min_shared_days, ["checks"])
        )
    )

    neighbour_counts = edges.groupBy(F.col("node").alias("set_id")).agg(
        F.sum("neighbour_weight").alias("similar_checks")
    )
    spanning_edges = edges.select("node", "root").distinct()
    components = connected_components(spanning_edges, "node", "root").toDF(
        "set_id", "component"
    )
    labelled_patterns = (
        patterns.join(components, "set_id", "left")
        .join(neighbour_counts, "set_id", "left")
        .withColumn("component", F.coalesce("component", "set_id"))
        .withColumn(
            "links", F.col("checks") - 1 + F.coalesce("similar_checks", F.lit(0))
        )
    )
    groups = labelled_patterns.groupBy("component").agg(
        F.min("first_check").alias("group_name"), F.sum("checks").alias("group_size")
    )
    return lookup(
        checks, splittable_join(labelled_patterns, groups, ["component"]), ["members"]
    ).select(
        "failure_message",
        F.coalesce("group_name", "failure_message").alias("group_name"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce("links", F.lit(0)).alias("links"),
    )

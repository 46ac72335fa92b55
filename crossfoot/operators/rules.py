"""Data quality checks that count bad rows: configured comparisons and user-defined SQL."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from crossfoot.functions.logic import any_of, is_true
from crossfoot.operators.compare import TablePair, join_source_to_target, values_differ
from crossfoot.operators.joins import lookup
from crossfoot.sources.frames import create_empty_df, create_small_df
from crossfoot.sources.schemas import SCHEMAS
from crossfoot.sources.scratch import materialize

# Every rule adds to the query plan, so large rule suites are evaluated in batches of this size.
RULES_PER_PLAN = 200

_OUTCOME_SCHEMA = (
    "rule_id bigint, failure_message string, outcome string, bad_rows bigint, "
    "failure_details string"
)


@dataclass(frozen=True, kw_only=True)
class Rule:
    """A check that fails on more than `threshold` bad rows. By default, one is tolerated."""

    rule_id: int
    message: str
    details_suffix: str = " row(s)"
    threshold: int = 1


@dataclass(frozen=True, kw_only=True)
class ComparisonRule(Rule):
    """Counts source rows that differ from any target row with the same key, or have no match.

    Strings are compared exactly unless a `collation` is given. Set `unique_target` if the join
    keys are the target's primary key, which skips an aggregation.
    """

    source: str
    target: str
    keys: tuple[str, ...]
    columns: tuple[str, ...] = ()
    include_missing: bool = True
    null_safe: bool = False
    collation: str | None = None
    unique_target: bool = False

    @property
    def text(self) -> str:
        """The SQL query that selects this rule's bad rows, for inclusion in tickets."""
        join_condition = " AND ".join(f"t.{key} = s.{key}" for key in self.keys)
        subquery = f"SELECT 1 FROM {self.target} t WHERE {join_condition}"
        op = "IS DISTINCT FROM" if self.null_safe else "<>"
        predicates = [f"NOT EXISTS ({subquery})"] if self.include_missing else []
        predicates += [
            f"EXISTS ({subquery} AND t.{name} {op} s.{name})" for name in self.columns
        ]
        header = f"-- text compared under {self.collation}\n" if self.collation else ""
        return f"{header}SELECT * FROM {self.source} s\nWHERE " + (
            "\n   OR ".join(predicates) or "FALSE"
        )


@dataclass(frozen=True, kw_only=True)
class SqlRule(Rule):
    """Counts the violations returned by a Spark SQL query.

    If the query aggregates them, as a duplicate check does, `weight_column` names the column that
    holds the number of violations each result row represents.
    """

    text: str
    weight_column: str | None = None


def evaluate_rules(
    spark: SparkSession, rules: Sequence[Rule], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per rule with its `outcome`, `bad_rows` and, on failure, `failure_details`.

    Comparisons with the same tables and join keys share one scan and one join.
    """
    if len(rules) > RULES_PER_PLAN:
        ordered = sorted(rules, key=_get_join_signature)
        batches = [
            ordered[n : n + RULES_PER_PLAN]
            for n in range(0, len(rules), RULES_PER_PLAN)
        ]
        batch_results = [
            materialize(evaluate_rules(spark, batch, tables)) for batch in batches
        ]
        return reduce(DataFrame.union, batch_results)
    outcomes = [create_empty_df(spark, _OUTCOME_SCHEMA)]
    rules_by_join = defaultdict(list)
    for rule in rules:
        if isinstance(rule, ComparisonRule):
            rules_by_join[_get_join_signature(rule)].append(rule)
        else:
            outcomes.append(
                _count_violations(rule, run_query(spark, rule.text, tables))
            )
    outcomes += [
        _evaluate_comparison_group(group, tables) for group in rules_by_join.values()
    ]
    return reduce(DataFrame.unionByName, outcomes)


def build_outcome_struct(rule: Rule, bad_rows: Column) -> Column:
    """Build a rule's `evaluate_rules` output row as a struct, given its bad row count."""
    failed = bad_rows > rule.threshold
    details = F.concat(bad_rows.cast("string"), F.lit(rule.details_suffix))
    return F.struct(
        F.lit(rule.rule_id).cast("long").alias("rule_id"),
        F.lit(rule.message).alias("failure_message"),
        F.when(failed, "failed").otherwise("passed").alias("outcome"),
        bad_rows.alias("bad_rows"),
        F.when(failed, details).alias("failure_details"),
    )


def build_failure_records(outcomes: DataFrame, cycle_date: dt.date) -> DataFrame:
    """Convert failed rule outcomes to ledger input, with `position` ordered by rule ID."""
    # There is only one row per rule, so an unpartitioned window is safe.
    position = F.row_number().over(Window.orderBy("rule_id"))
    return outcomes.filter(F.col("outcome") == "failed").select(
        position.alias("position"),
        "failure_message",
        "failure_details",
        F.lit(cycle_date).alias("cycle_date"),
    )


def build_rule_catalog(spark: SparkSession, rules: Sequence[Rule]) -> DataFrame:
    """Build the rule catalog. Each rule's text starts with its message so triage can find it."""
    return create_small_df(
        spark,
        SCHEMAS["rule_catalog"],
        ordinal=[rule.rule_id for rule in rules],
        rule_text=[f"/* {rule.message} */\n{rule.text}" for rule in rules],
    )


def run_query(
    spark: SparkSession, query: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run a SQL query against named DataFrames without modifying the session's views."""
    tokens = set(re.findall(r"\w+", query.lower()))
    table_refs = {
        f"table_{n}": name for n, name in enumerate(tables) if name.lower() in tokens
    }
    ctes = ", ".join(
        f"`{name}` AS (SELECT * FROM {{{ref}}})" for ref, name in table_refs.items()
    )
    if not table_refs:
        return spark.sql(f"SELECT * FROM (\n{query}\n)")
    escaped_query = query.replace("{", "{{").replace("}", "}}")
    dataframes = {ref: tables[name] for ref, name in table_refs.items()}
    return spark.sql(f"WITH {ctes} SELECT * FROM (\n{escaped_query}\n)", **dataframes)


def read_sql_rules(config_df: DataFrame) -> list[SqlRule]:
    """Read rules from a `sql_rules` table. A null suffix or threshold uses the default."""
    rules = []
    for row in config_df.orderBy("rule_id").collect():
        if None in (row.rule_id, row.failure_message, row.rule_text):
            raise ValueError(f"a SQL rule needs an id, a message and a text: {row}")
        optional_fields = ("details_suffix", "threshold", "weight_column")
        kwargs = {name: row[name] for name in optional_fields if row[name] is not None}
        rules.append(
            SqlRule(
                rule_id=row.rule_id,
                message=row.failure_message,
                text=row.rule_text,
                **kwargs,
            )
        )
    return rules


def read_rules(
    config_df: DataFrame,
    tables: Mapping[str, DataFrame],
    primary_keys: Mapping[str, str] | None = None,
) -> tuple[list[ComparisonRule], dict[int, str]]:
    """Read a `check_rules` table and return the valid rules and validation errors by rule ID.

    `primary_keys` optionally maps a table to a unique column, so comparisons can skip an
    aggregation.
    """
    columns = {name: set(tables[name].columns) for name in tables}
    rules, errors = [], {}
    for row in sorted(config_df.collect(), key=lambda row: row.rule_id):
        if error := _get_validation_error(row, columns):
            errors[row.rule_id] = error
            continue
        rules.append(
            ComparisonRule(
                rule_id=row.rule_id,
                message=row.failure_message,
                details_suffix=row.details_suffix,
                threshold=row.threshold,
                source=row.source_table,
                target=row.target_table,
                keys=tuple(row.key_columns),
                columns=tuple(row.compare_columns),
                include_missing=row.include_missing,
                null_safe=row.null_safe,
                unique_target=(primary_keys or {}).get(row.target_table)
                in row.key_columns,
            )
        )
    return rules, errors


def _get_validation_error(row: Row, columns: Mapping[str, set[str]]) -> str | None:
    for setting, value in row.asDict().items():
        if value is None:
            return f"{setting} is null"
    if not row.key_columns:
        return "no key column"
    for table in (row.source_table, row.target_table):
        if table not in columns:
            return f"unknown table {table}"
        for name in row.key_columns + row.compare_columns:
            if name not in columns[table]:
                return f"{table} has no column {name}"
    return None


def _get_join_signature(rule: Rule) -> tuple[str, ...]:
    if not isinstance(rule, ComparisonRule):
        return ()
    return rule.source, rule.target, rule.collation or "", *sorted(set(rule.keys))


def _count_violations(rule: SqlRule, violations: DataFrame) -> DataFrame:
    weight = F.lit(1) if rule.weight_column is None else F.col(rule.weight_column)
    return _aggregate_outcomes(
        violations, {rule: F.coalesce(F.sum(weight.cast("long")), F.lit(0))}
    )


def _evaluate_comparison_group(
    rules: list[ComparisonRule], tables: Mapping[str, DataFrame]
) -> DataFrame:
    keys = sorted(set(rules[0].keys))
    columns = sorted({name for rule in rules for name in rule.columns} - set(keys))
    pair = TablePair(tables[rules[0].source], tables[rules[0].target], keys, columns)
    pair = pair.collated(rules[0].collation)
    if all(rule.unique_target for rule in rules):
        joined, mismatch_fn = join_source_to_target(pair), values_differ
    else:
        joined, mismatch_fn = _join_target_min_max(pair), _differs_from_any_match

    def is_violation(rule: ComparisonRule) -> Column:
        compare_columns = [name for name in rule.columns if name in columns]
        when_missing = F.when(F.col("is_missing"), rule.include_missing)
        return when_missing.otherwise(mismatch_fn(compare_columns, rule.null_safe))

    return _aggregate_outcomes(
        joined, {rule: F.count_if(is_violation(rule)) for rule in rules}
    )


def _join_target_min_max(pair: TablePair) -> DataFrame:
    """Join each source row to the per-column min, max and null flag of its matching target rows.

    A value differs from some match if and only if it differs from the min or the max, so
    duplicate keys on both sides never cause join fan-out.
    """
    agg_fns = {
        "min": F.min,
        "max": F.max,
        "null": lambda name: F.bool_or(F.isnull(name)),
    }
    target_stats = pair.target.groupBy(*pair.keys).agg(
        F.lit(False).alias("is_missing"),
        *[
            agg_fn(name).alias(f"_{stat}_{name}")
            for name in pair.columns
            for stat, agg_fn in agg_fns.items()
        ],
    )
    joined = lookup(pair.source.select(*pair.content), target_stats, pair.keys)
    return joined.withColumn("is_missing", F.isnull("is_missing"))


def _differs_from_any_match(columns: Sequence[str], null_safe: bool) -> Column:
    predicates = []
    for name in columns:
        value = F.col(name)
        min_value = F.col(f"_min_{name}")
        max_value = F.col(f"_max_{name}")
        predicates.append(is_true((value != min_value) | (value != max_value)))
        if null_safe:
            has_null = F.col(f"_null_{name}")
            predicates.append(
                F.when(value.isNull(), min_value.isNotNull()).otherwise(has_null)
            )
    return any_of(predicates)


def _aggregate_outcomes(df: DataFrame, counts: Mapping[Rule, Column]) -> DataFrame:
    outcomes = [build_outcome_struct(rule, count) for rule, count in counts.items()]
    return df.agg(F.array(*outcomes).alias("outcomes")).select(F.inline("outcomes"))

"""Jobs that run checks and record their failures in the ledger."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossfoot.cycle import Cycle
from crossfoot.operators.ledger import (
    FAILURE_KEY,
    build_ledger_entries,
    resolve_cleared,
)
from crossfoot.operators.numbering import add_row_numbers
from crossfoot.operators.repair import TargetSpec
from crossfoot.operators.replay import compute_replay_counts
from crossfoot.operators.rules import (
    Rule,
    build_rule_catalog,
    evaluate_rules,
    build_failure_records,
    build_outcome_struct,
    read_rules,
)
from crossfoot.plans.workspace import Ledger, Workspace
from crossfoot.sources.frames import create_small_df
from crossfoot.sources.scratch import materialize_parquet


def run_cycle(
    ledger: Ledger,
    rules: Sequence[Rule],
    tables: Mapping[str, DataFrame],
    cycle: Cycle,
    match_on: Sequence[str] = FAILURE_KEY,
) -> None:
    """Evaluate the rules and record their outcomes with `record_cycle`."""
    record_cycle(
        ledger,
        materialize_parquet(evaluate_rules(ledger.spark, rules, tables)),
        cycle,
        match_on,
    )


def record_cycle(
    ledger: Ledger,
    outcomes: DataFrame,
    cycle: Cycle,
    match_on: Sequence[str] = FAILURE_KEY,
) -> None:
    """Overwrite the cycle's rows with its failures, and resolve prior-day ones that did not recur.

    Both dates are written atomically, so an interrupted run leaves the ledger unchanged.
    """
    current_entries = build_ledger_entries(
        build_failure_records(outcomes, cycle.date), ledger.last_id(), cycle.run_time
    )
    previous_date = cycle.shifted(-1).date
    previous_entries = resolve_cleared(
        ledger.read([previous_date]), current_entries, match_on
    ).drop("cleared")
    ledger.replace_dates(
        previous_entries.unionByName(current_entries), [previous_date, cycle.date]
    )


def run_rules(
    workspace: Workspace,
    suite: str,
    rules: Sequence[Rule],
    tables: Mapping[str, DataFrame],
    cycle: Cycle,
) -> DataFrame:
    """Add a suite's failures to the cycle, keeping those of other checks, and return its outcomes.

    A rerun replaces only the rows that this suite wrote earlier in the cycle: each row is tracked
    in `<suite>_entries` before it is written to the ledger. Rule texts are saved to the
    `<suite>_catalog` table so that triage can quote them.
    """
    workspace.save(f"{suite}_catalog", build_rule_catalog(workspace.spark, rules))
    outcomes = workspace.save(
        f"{suite}_outcomes", evaluate_rules(workspace.spark, rules, tables)
    )
    ledger = workspace.ledger
    tracking_table = workspace.table(f"{suite}_entries", "cycle_date")
    entries = build_ledger_entries(
        build_failure_records(outcomes, cycle.date), ledger.last_id(), cycle.run_time
    )
    # The id alone is not a safe key: another writer may reuse it if this run stops before its write.
    join_keys = ["id", *FAILURE_KEY, "cycle_date", "created_at"]
    other_entries = ledger.read([cycle.date])
    if tracking_table.exists():
        other_entries = other_entries.join(
            tracking_table.read([cycle.date]), join_keys, "anti"
        )
    tracking_table.append(entries.select(*join_keys))
    ledger.replace_dates(other_entries.unionByName(entries), [cycle.date])
    return outcomes


def run_configured_rules(
    workspace: Workspace,
    configuration: DataFrame,
    tables: Mapping[str, DataFrame],
    cycle: Cycle,
    primary_keys: Mapping[str, str] | None = None,
) -> DataFrame:
    """Call `run_rules` with the rules in a `check_rules` table. Invalid rules do not block the rest.

    A rule that fails validation against the tables gets the outcome `invalid`, and the reason is
    saved to the `invalid_rules` table.
    """
    rules, errors = read_rules(configuration, tables, primary_keys)
    errors_df = create_small_df(
        workspace.spark,
        "rule_id bigint, problem string",
        rule_id=[*errors],
        problem=[*errors.values()],
    )
    invalid_rules = workspace.save(
        "invalid_rules", configuration.join(errors_df, "rule_id")
    )
    return run_rules(workspace, "configured", rules, tables, cycle).unionByName(
        invalid_rules.select(
            "rule_id", "failure_message", F.lit("invalid").alias("outcome")
        ),
        allowMissingColumns=True,
    )


def replay_cycles(
    ledger: Ledger,
    changes: DataFrame,
    spec: TargetSpec,
    checks: tuple[Rule, Rule],
    first_cycle: Cycle,
    cycles: int,
) -> None:
    """Backfill past cycles of a completeness check and a value check from the change log.

    All replayed dates are overwritten in a single write, so a rerun creates no duplicates.
    """
    completeness_rule, value_rule = checks
    outcomes = F.array(
        build_outcome_struct(completeness_rule, F.col("missing")),
        build_outcome_struct(value_rule, F.col("bad")),
    )
    days_since_first = F.datediff("cycle_date", F.lit(first_cycle.date))
    run_time = F.lit(first_cycle.run_time) + F.make_dt_interval(days_since_first)
    failures = (
        compute_replay_counts(changes, spec, first_cycle, cycles)
        .select("cycle_date", run_time.alias("created_at"), F.inline(outcomes))
        .filter(F.col("outcome") == "failed")
    )
    numbered = add_row_numbers(failures, ["cycle_date", "rule_id"], "position")
    entries = build_ledger_entries(numbered, ledger.last_id(), first_cycle.run_time)
    dates = [first_cycle.shifted(days).date for days in range(cycles)]
    is_last_cycle = F.col("cycle_date") == dates[-1]
    earlier_entries = resolve_cleared(entries.filter(~is_last_cycle), entries).drop(
        "cleared"
    )
    ledger.replace_dates(
        earlier_entries.unionByName(entries.filter(is_last_cycle)), dates
    )

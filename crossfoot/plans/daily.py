"""The daily job: check the tables, update the ledger, and assign one ticket to each open failure.

Checks are defined as rules or as a user-supplied SQL script. In both cases `locations` maps input
names to Parquet or stored tables: the tables that the checks read, plus `search_responses` and
`create_receipts`. The workspace must contain a ledger. A failing step raises and aborts the job;
rerunning it creates no duplicate requests or comments.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossfoot.cycle import Cycle
from crossfoot.functions.documents import DEFAULT_TEMPLATE, TicketTemplate
from crossfoot.operators.rules import Rule, build_rule_catalog, evaluate_rules
from crossfoot.plans.checks import record_cycle
from crossfoot.plans.script import run_script
from crossfoot.plans.ticketing import process_create_responses, triage_cycle
from crossfoot.plans.workspace import Workspace
from crossfoot.sources.tables import Tables

log = logging.getLogger(__name__)


def run_daily_job(
    spark: SparkSession,
    locations: Mapping[str, str],
    workspace_root: str,
    rules: Sequence[Rule],
    cycle: Cycle | None = None,
    template: TicketTemplate = DEFAULT_TEMPLATE,
) -> DataFrame:
    """Run one cycle (today's by default) and return its ledger rows with their `route`.

    Rule failures overwrite the cycle's rows, and every rule's count is saved to `check_outcomes`.
    Tickets quote the `rule_catalog` table if it is in `locations`, otherwise the rules' own text.
    """

    def run_checks(workspace: Workspace, tables: Tables, cycle: Cycle) -> DataFrame:
        catalog = (
            tables["rule_catalog"]
            if "rule_catalog" in tables
            else build_rule_catalog(spark, rules)
        )
        outcomes = evaluate_rules(spark, rules, tables).withColumn(
            "cycle_date", F.lit(cycle.date)
        )
        workspace.check_outcomes.replace_dates(outcomes, [cycle.date])
        record_cycle(
            workspace.ledger, workspace.check_outcomes.read([cycle.date]), cycle
        )
        return catalog

    tables = Tables(spark, locations)
    workspace = Workspace(spark, workspace_root)
    return _run_checks_and_triage(workspace, tables, run_checks, cycle, template).drop(
        "rule_ordinal"
    )


def run_script_job(
    spark: SparkSession,
    locations: Mapping[str, str],
    workspace_root: str,
    script: str,
    cycle: Cycle | None = None,
    template: TicketTemplate = DEFAULT_TEMPLATE,
) -> DataFrame:
    """Run a SQL script atomically against the ledger, then triage the cycle's open failures.

    Returns those failures with their `route` and `rule_ordinal`. The ordinal identifies the first
    statement containing the failure message; that statement is quoted on a new ticket. To avoid
    duplicate failures on a rerun, the script should begin by deleting the cycle's rows.
    """

    def run_checks(workspace: Workspace, tables: Tables, cycle: Cycle) -> DataFrame:
        return run_script(workspace, script, tables, cycle).select(
            "ordinal", "rule_text"
        )

    tables = Tables(spark, locations)
    workspace = Workspace(spark, workspace_root)
    return _run_checks_and_triage(workspace, tables, run_checks, cycle, template)


def _run_checks_and_triage(
    workspace: Workspace,
    tables: Tables,
    run_checks: Callable[[Workspace, Tables, Cycle], DataFrame],
    cycle: Cycle | None,
    template: TicketTemplate,
) -> DataFrame:
    """Run the checks, then triage. `run_checks` must update the ledger and return its rule catalog."""
    cycle = cycle or Cycle.now()
    # Open these inputs first so that a bad location fails the job before anything is written.
    pages = tables["search_responses"]
    receipts = tables["create_receipts"]
    if not workspace.ledger.exists():
        raise FileNotFoundError(f"no ledger in {workspace.root}")

    log.info("%s: running the checks", cycle.date)
    catalog = run_checks(workspace, tables, cycle)
    log.info("%s: routing open failures", cycle.date)
    routed = triage_cycle(workspace, catalog, pages, cycle.date, template)
    log.info("%s: storing the keys of created tickets", cycle.date)
    process_create_responses(workspace, receipts, cycle.date)
    routes = routed.select("id", "route", "rule_ordinal")
    return workspace.ledger.read([cycle.date]).join(routes, "id")

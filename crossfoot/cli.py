"""The command line: `python -m crossfoot`, or this package's `__main__.py` under `spark-submit`."""

from __future__ import annotations

import argparse
import datetime as dt
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from crossfoot.cycle import Cycle
from crossfoot.functions.documents import DEFAULT_TEMPLATE, TicketTemplate
from crossfoot.operators.rules import Rule, read_rules, read_sql_rules
from crossfoot.operators.tracker import get_listed_issues
from crossfoot.plans.daily import run_daily_job, run_script_job
from crossfoot.plans.loads import Target
from crossfoot.plans.script import run_script
from crossfoot.plans.ticketing import resend_failed_creates
from crossfoot.plans.workspace import Workspace
from crossfoot.presets import ACTORS, DAILY_CHECKS
from crossfoot.queries.registry import QUERIES
from crossfoot.session import build_session
from crossfoot.sources.schemas import LEDGER_TABLE
from crossfoot.sources.tables import Tables

PREVIEW_ROWS = 50

_TARGET_STEPS = {
    "append-all": Target.append_all,
    "restore-missing": Target.restore_missing,
    "sync": Target.sync,
    "rebuild": Target.rebuild,
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. A failure raises, so the process ends with a non-zero status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("crossfoot").setLevel(logging.INFO)
    options.command(options)


def _init(options: argparse.Namespace) -> None:
    """Create the workspace's ledger, empty or from an export, unless it exists."""
    workspace = _workspace(options)
    if options.ledger:
        export = Tables(workspace.spark, {LEDGER_TABLE: options.ledger})
        workspace.ledger.create(export[LEDGER_TABLE])
    else:
        workspace.ledger.create_empty()


def _daily(options: argparse.Namespace) -> None:
    """Run the checks or a script, update the ledger and queue tickets."""
    tables = _load_tables(options)
    if options.script:
        job = run_script_job
        checks = options.script.read_text(encoding="utf-8")
    else:
        job = run_daily_job
        checks = _load_rules(tables, dict(options.primary_key))
    failures = job(
        tables.spark,
        tables.locations,
        options.workspace,
        checks,
        options.cycle,
        _build_ticket_template(options),
    )
    _write_or_show(failures.orderBy("id"), options)


def _script(options: argparse.Namespace) -> None:
    """Run a file of SQL statements against the ledger, as one unit, without queueing tickets."""
    script = options.file.read_text(encoding="utf-8")
    run_script(_workspace(options), script, _load_tables(options), options.cycle)


def _target(options: argparse.Namespace) -> None:
    """Create the workspace's own `sub_actor`, or load or repair it from the table `actor`."""
    target = Target(_workspace(options), "sub_actor", ACTORS)
    tables = _load_tables(options)
    if options.step != "create":
        _TARGET_STEPS[options.step](target, tables["actor"], options.cycle.run_time)
    elif "sub_actor" in tables:
        target.table.create(tables["sub_actor"])
    else:
        target.create_empty()


def _report(options: argparse.Namespace) -> None:
    """Give what the ledger holds for a cycle."""
    _write_or_show(
        _workspace(options).ledger.read([options.cycle.date]).orderBy("id"), options
    )


def _outbox(options: argparse.Namespace) -> None:
    """Give the create or comment requests that a sender has to deliver now."""
    workspace = _workspace(options)
    tables = _load_tables(options)
    if options.kind == "tickets":
        listed = get_listed_issues(tables["search_responses"])
        due = workspace.ticket_outbox.unanswered(tables["create_receipts"], done=listed)
    else:
        due = workspace.comment_outbox.unanswered(tables["comment_receipts"])
    _write_or_show(due, options)


def _resend(options: argparse.Namespace) -> None:
    """Offer again the create requests of open failures that met a timeout or an outage."""
    workspace = _workspace(options)
    tables = _load_tables(options)
    inputs = [
        tables[name] for name in ("rule_catalog", "search_responses", "create_receipts")
    ]
    offered = resend_failed_creates(
        workspace, workspace.ledger.read(), *inputs, _build_ticket_template(options)
    )
    _write_or_show(offered, options)


def _unused(options: argparse.Namespace) -> None:
    """List the folders and files that no table of the workspace uses any more."""
    for path in _workspace(options).unused_folders():
        print(path)


def _query(options: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of tables."""
    _write_or_show(QUERIES[options.name](build_session(), options.folder), options)


def _list(_options: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in QUERIES.items():
        print(f"{name}: {query.__doc__.splitlines()[0]}")


def _workspace(options: argparse.Namespace) -> Workspace:
    return Workspace(build_session(), options.workspace)


def _load_tables(options: argparse.Namespace) -> Tables:
    return Tables(build_session(), dict(options.table))


def _build_ticket_template(options: argparse.Namespace) -> TicketTemplate:
    return TicketTemplate(options.project_key, options.issue_type)


def _load_rules(tables: Tables, primary_keys: dict[str, str]) -> Sequence[Rule]:
    """The rules in `check_rules` and `sql_rules`, or without either table the shipped ones."""
    if "check_rules" not in tables and "sql_rules" not in tables:
        return DAILY_CHECKS
    rules: list[Rule] = (
        read_sql_rules(tables["sql_rules"]) if "sql_rules" in tables else []
    )
    if "check_rules" in tables:
        comparisons, problems = read_rules(tables["check_rules"], tables, primary_keys)
        if problems:
            raise SystemExit(f"these rules cannot run: {problems}")
        rules += comparisons
    if len({rule.rule_id for rule in rules}) < len(rules):
        raise SystemExit("every rule needs an id of its own")
    return rules


def _write_or_show(rows: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(PREVIEW_ROWS, truncate=100)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="crossfoot")
    commands = parser.add_subparsers(required=True)

    def add(command) -> argparse.ArgumentParser:
        added = commands.add_parser(command.__name__.lstrip("_"), help=command.__doc__)
        added.set_defaults(command=command)
        return added

    init, daily, script, target, report = map(
        add, (_init, _daily, _script, _target, _report)
    )
    outbox, resend, unused, query, _ = map(
        add, (_outbox, _resend, _unused, _query, _list)
    )
    pairs = {"type": _named, "action": "append", "default": []}
    for command in (init, daily, script, target, report, outbox, resend, unused):
        command.add_argument(
            "workspace", help="folder for the ledger, outboxes and reports"
        )
    for command in (daily, script, target, report):
        command.add_argument(
            "--run-time",
            dest="cycle",
            type=_cycle,
            default=Cycle.now(),
            help="ISO time of the run, in UTC unless it names a zone (default: now)",
        )
    for command in (daily, script, target, outbox, resend):
        command.add_argument("--table", metavar="NAME=LOCATION", **pairs)
    for command in (daily, report, outbox, resend, query):
        command.add_argument(
            "--output",
            help="new Parquet folder for the whole result (default: show a preview)",
        )
    for command in (daily, resend):
        command.add_argument("--project-key", default=DEFAULT_TEMPLATE.project_key)
        command.add_argument("--issue-type", default=DEFAULT_TEMPLATE.issue_type)
    init.add_argument(
        "--ledger", help="Parquet export of an existing ledger to start from"
    )
    daily.add_argument(
        "--script", type=Path, help="SQL statements to run instead of rules"
    )
    daily.add_argument("--primary-key", metavar="TABLE=COLUMN", **pairs)
    script.add_argument("file", type=Path)
    target.add_argument("step", choices=["create", *_TARGET_STEPS])
    outbox.add_argument("kind", choices=["tickets", "comments"])
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("folder", help="folder of <table>.parquet inputs")
    return parser


def _cycle(text: str) -> Cycle:
    run_time = dt.datetime.fromisoformat(text)
    return Cycle(run_time.replace(tzinfo=run_time.tzinfo or dt.timezone.utc))


def _named(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value

"""Run a user-supplied SQL script atomically against the stored ledger.

On Parquet, Spark does not support UPDATE, DELETE, or INSERT with generated ids. Each such statement
is therefore rewritten as a SELECT of the affected rows, which Spark parses and executes. This
module only rearranges clauses and never parses expressions.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossfoot.cycle import Cycle
from crossfoot.operators.joins import first_per_key
from crossfoot.operators.ledger import build_ledger_entries
from crossfoot.operators.numbering import add_row_numbers
from crossfoot.operators.rules import run_query
from crossfoot.plans.workspace import Ledger, Workspace
from crossfoot.sources.frames import create_empty_df, create_small_df
from crossfoot.sources.schemas import LEDGER_TABLE
from crossfoot.sources.scratch import materialize
from crossfoot.sources.stored import collect_distinct_dates, is_in_dates

_LITERAL = r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*\""""
_COMMENT = r"(?:--|#)[^\n]*|/\*.*?\*/"
_TODAY = r"\bCURRENT_DATE\b(?:\(\))?|\bCURDATE\(\)"
_NOW = r"\bCURRENT_TIMESTAMP\b(?:\(\))?|\bNOW\(\)"

# Statement patterns, matched against the output of `_mask_sql`. A space matches any whitespace.
_LEDGER = rf"`?{LEDGER_TABLE}\b`?"
_INSERT = rf"INSERT INTO {_LEDGER}\s*\[(?P<columns>#+)\](?P<query>.+)"
_DELETE = rf"DELETE FROM (?P<rows>{_LEDGER}.*)"
_UPDATE = (
    rf"UPDATE (?P<tables>{_LEDGER}(?: (?:AS )?(?!(?:SET|JOIN|INNER|LEFT)\b)(?P<alias>[\w`]+))?"
    r".*?) SET (?P<assignments>.+?)(?P<where> WHERE\b.+)?"
)
_CREATE = r"CREATE TEMPORARY TABLE (?P<if_absent>IF NOT EXISTS )?`?(?P<name>\w+)`? (?:AS\b)?(?P<query>.+)"
_DROP = (
    r"DROP (?P<temporary>TEMPORARY )?TABLE (?P<if_present>IF EXISTS )?`?(?P<name>\w+)`?"
)


def run_script(
    workspace: Workspace, script: str, tables: Mapping[str, DataFrame], cycle: Cycle
) -> DataFrame:
    """Execute the statements in order, each seeing earlier changes, and commit the result.

    A statement may insert into, update or delete from `reconciliation_failures`, or create or drop
    a temporary table. CURRENT_DATE and NOW() resolve to the cycle's date and run time. Failing
    statements are never skipped: the error is raised and the ledger is left unchanged.

    On success or failure, `script_outcomes` records each statement's `ordinal`, `rule_text`,
    `outcome` and `error`. That table is returned and can be used as the rule catalog for triage.
    """
    statements = split_script(script)

    def save_outcomes(outcomes: list[str], error: str | None = None) -> DataFrame:
        outcomes = outcomes + ["not_run"] * (len(statements) - len(outcomes))
        outcomes_df = create_small_df(
            workspace.spark,
            "ordinal bigint, rule_text string, outcome string, error string",
            ordinal=range(1, len(statements) + 1),
            rule_text=statements,
            outcome=outcomes,
            error=[error if outcome == "failed" else None for outcome in outcomes],
        )
        return workspace.save("script_outcomes", outcomes_df)

    staged_ledger = _StagedLedger(workspace.ledger, tables, cycle)
    for index, statement in enumerate(statements):
        try:
            staged_ledger.execute(statement)
        except Exception as error:
            save_outcomes(["rolled_back"] * index + ["failed"], str(error))
            error.add_note(f"in statement {index + 1} of the script:\n{statement}")
            raise
    workspace.ledger.replace_dates(staged_ledger.rows, staged_ledger.dates)
    return save_outcomes(["committed"] * len(statements))


def split_script(script: str) -> list[str]:
    """Split a script into statements, each with its leading comments."""
    return [
        part.strip()
        for part in _split_top_level(script, ";")
        if _mask_sql(part).strip()
    ]


class _StagedLedger:
    """A script's uncommitted ledger state: replacement `rows` for the `dates` it has modified."""

    def __init__(
        self, ledger: Ledger, tables: Mapping[str, DataFrame], cycle: Cycle
    ) -> None:
        self.cycle = cycle
        self.stored = ledger.read()
        self.last_id = ledger.last_id()
        self.tables = dict(tables)
        self.temporary: dict[str, DataFrame] = {}
        self.dates = set()
        self.rows = create_empty_df(ledger.spark, self.stored.schema)

    def execute(self, statement: str) -> None:
        sql = _replace_outside_literals(statement, _COMMENT, " ").strip()
        sql = _replace_outside_literals(sql, _TODAY, f"DATE'{self.cycle.date}'")
        sql = _replace_outside_literals(
            sql, _NOW, f"TIMESTAMP'{self.cycle.run_time.isoformat()}'"
        )
        handlers = {
            _INSERT: self._insert,
            _DELETE: self._delete,
            _UPDATE: self._update,
            _CREATE: self._create,
            _DROP: self._drop,
        }
        for pattern, handler in handlers.items():
            if match := re.fullmatch(
                pattern.replace(" ", r"\s+"), _mask_sql(sql), re.I | re.S
            ):
                handler(
                    **{
                        name: sql[slice(*match.span(name))]
                        for name in match.groupdict()
                    }
                )
                return
        raise ValueError("not a change to the ledger or a temporary table")

    def _insert(self, columns: str, query: str) -> None:
        column_names = [self._settable(name) for name in columns.split(",")]
        numbered = add_row_numbers(
            self._select(query).toDF(*column_names), column_names, "position"
        )
        entries = self._typed(
            build_ledger_entries(numbered, self.last_id, self.cycle.run_time)
        )
        self.last_id += entries.count()
        self._change(removed=entries.limit(0), added=entries)

    def _delete(self, rows: str) -> None:
        removed = materialize(self._select(f"SELECT id, cycle_date FROM {rows}"))
        self._change(removed, added=self.rows.limit(0))

    def _update(self, tables: str, alias: str, assignments: str, where: str) -> None:
        column_exprs = {
            name: f"{alias or LEDGER_TABLE}.{name}" for name in self.stored.columns
        }
        column_exprs["old_date"] = column_exprs["cycle_date"]
        for assignment in _split_top_level(assignments, ","):
            name, _, expr = assignment.partition("=")
            column_exprs[self._settable(name)] = expr
        select_list = ", ".join(
            f"{expr} AS {name}" for name, expr in column_exprs.items()
        )
        matches = self._select(f"SELECT {select_list} FROM {tables} {where}")
        # A join may match a row several times, so deduplicate by id to update it only once.
        updated = materialize(first_per_key(matches, ["id"], matches.columns))
        removed = updated.select("id", F.col("old_date").alias("cycle_date"))
        self._change(removed, added=self._typed(updated))

    def _create(self, if_absent: str, name: str, query: str) -> None:
        if name.lower() not in self.temporary:
            self.temporary[name.lower()] = materialize(self._select(query))
        elif not if_absent:
            raise ValueError(f"the temporary table {name} exists")

    def _drop(self, temporary: str, if_present: str, name: str) -> None:
        is_permanent = name.lower() in map(str.lower, [*self.tables, LEDGER_TABLE])
        missing_ok = if_present and (temporary or not is_permanent)
        if self.temporary.pop(name.lower(), None) is None and not missing_ok:
            raise ValueError(f"there is no temporary table {name}")

    def _change(self, removed: DataFrame, added: DataFrame) -> None:
        current_ledger = self._ledger()
        affected_dates = removed.select("cycle_date").union(added.select("cycle_date"))
        self.dates.update(collect_distinct_dates(affected_dates, "cycle_date"))
        retained_rows = current_ledger.filter(
            is_in_dates("cycle_date", self.dates)
        ).join(removed, "id", "anti")
        self.rows = materialize(retained_rows.unionByName(added).hint("rebalance"))

    def _ledger(self) -> DataFrame:
        return self.stored.filter(~is_in_dates("cycle_date", self.dates)).unionByName(
            self.rows
        )

    def _select(self, query: str) -> DataFrame:
        tables = {**self.tables, **self.temporary, LEDGER_TABLE: self._ledger()}
        return run_query(self.stored.sparkSession, query, tables)

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.select(
            *[F.col(name).cast(dtype) for name, dtype in self.stored.dtypes]
        )

    def _settable(self, column: str) -> str:
        name = column.rpartition(".")[2].strip().strip("`").lower()
        if name == "id" or name not in self.stored.columns:
            raise ValueError(f"a script cannot set the column {name}")
        return name


def _replace_outside_literals(sql: str, pattern: str, replacement: str) -> str:
    """Replace every match of a pattern outside string literals."""
    return re.sub(
        f"({_LITERAL})|{pattern}", lambda m: m[1] or replacement, sql, flags=re.I | re.S
    )


def _mask_sql(sql: str) -> str:
    """Blank out comments and mask literals and parenthesized text, preserving character offsets."""
    mask_pattern = re.compile(f"({_LITERAL})|{_COMMENT}", re.S)
    masked, num_replaced = (
        mask_pattern.sub(lambda m: ("#" if m[1] else " ") * len(m[0]), sql),
        1,
    )
    while num_replaced:
        masked, num_replaced = re.subn(
            r"\(([^()]*)\)", lambda m: f"[{'#' * len(m[1])}]", masked
        )
    return masked


def _split_top_level(sql: str, separator: str) -> list[str]:
    """Split on a separator character, ignoring it inside comments, literals and parentheses."""
    return [
        sql[slice(*part.span())]
        for part in re.finditer(f"[^{separator}]+", _mask_sql(sql))
    ]

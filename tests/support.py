"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import json
import os
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crossfoot.cycle import Cycle
from crossfoot.sources.schemas import LEDGER, SCHEMAS

RUN_TIME = dt.datetime(2024, 1, 9, 6, tzinfo=dt.timezone.utc)
TEST_CYCLE = Cycle(RUN_TIME)


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def get_test_data_dir(name: str) -> str:
    """Return the path to a directory of sample tables under `TEST_DATA_DIR`."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


def date_at_offset(offset: int) -> dt.date:
    """Return the date `offset` days after the test cycle."""
    return TEST_CYCLE.shifted(offset).date


def timestamp_at_offset(**offset: float) -> dt.datetime:
    """Return the test cycle's run time plus an offset given as `timedelta` keyword arguments."""
    return RUN_TIME + dt.timedelta(**offset)


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples, padding short ones with nulls. `schema` is DDL or a table name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_dataframe(schema: str, rows) -> DataFrame:
    """Build a DataFrame from the same arguments as `make_arrow_table`."""
    return SparkSession.active().createDataFrame(make_arrow_table(schema, rows))


def failure(
    row_id, message="Check", details="2 row(s)", on=0, status="Unresolved", ticket=None
):
    """Build a ledger row dated `on` days after the test cycle."""
    return (
        row_id,
        message,
        details,
        None if on is None else date_at_offset(on),
        status,
        RUN_TIME,
        ticket,
    )


def make_ledger_df(*failures) -> DataFrame:
    """Build a ledger DataFrame from `failure` rows."""
    return make_dataframe(LEDGER, failures)


def make_search_response_row(page_no: int, *issues: tuple[str, str, str]) -> tuple:
    """Build a successful `search_responses` row from (key, summary, status) issue tuples."""
    entries = [
        {"key": key, "fields": {"summary": summary, "status": {"name": status}}}
        for key, summary, status in issues
    ]
    return page_no, 200, json.dumps({"issues": entries}), RUN_TIME


def make_receipt_row(receipt_id: int, summary: str, key: str) -> tuple:
    """Build a successful `create_receipts` row."""
    return receipt_id, summary, 201, json.dumps({"key": key}), RUN_TIME


def write_tables(output_dir: Path, tables: dict[str, pa.Table]) -> str:
    """Write each table to `<name>.parquet` and return the output directory."""
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def read_records(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table as dictionaries for brute-force reference implementations."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def edit_distance(one: str, other: str) -> int:
    """Return the Levenshtein distance in code points."""
    costs = list(range(len(other) + 1))
    for i, char in enumerate(one, start=1):
        previous_costs, costs = costs, [i]
        for j, other_char in enumerate(other):
            substitution_cost = previous_costs[j] + (char != other_char)
            costs.append(
                min(substitution_cost, previous_costs[j + 1] + 1, costs[j] + 1)
            )
    return costs[-1]


def collect_sorted_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, with timestamps in UTC."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted(
        zip(*values), key=lambda row: [(value is not None, value) for value in row]
    )


def collect_sorted_column(df: DataFrame, column: str) -> list:
    """Collect a column's values as a sorted list."""
    return [value for (value,) in collect_sorted_rows(df, column)]


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def assert_matches_sql(actual: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that columns, types and rows (including duplicate counts) match the DuckDB result."""
    expected = run_duckdb_query(sql, data_dir)
    names = expected.column_names
    types = expected.schema.types
    assert actual.column_names == names, (actual.column_names, names)
    assert actual.schema.types == types, (actual.schema.types, types)
    actual_counts = Counter(collect_sorted_rows(actual))
    expected_counts = Counter(collect_sorted_rows(expected))
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        actual_counts == expected_counts
    ), f"{len(extra)} extra: {extra[:3]}; {len(missing)} lacking: {missing[:3]}"

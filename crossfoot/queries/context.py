"""The cycle, input tables and scratch workspaces shared by the queries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from crossfoot.cycle import Cycle
from crossfoot.operators import tracker
from crossfoot.operators.compare import TablePair
from crossfoot.plans.loads import Target
from crossfoot.plans.workspace import Workspace
from crossfoot.presets import ACTORS, FEE_KEYS, FEE_VALUES
from crossfoot.sources.schemas import LEDGER_TABLE
from crossfoot.sources.tables import Tables

CYCLE = Cycle(dt.datetime(2024, 1, 9, 6, tzinfo=dt.timezone.utc))


class Inputs:
    """Accessors that prepare the tables of one input folder for the queries."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.tables = Tables.in_folder(spark, folder)

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    def ledger(self) -> DataFrame:
        """Return the failure ledger."""
        return self[LEDGER_TABLE]

    def issues(self) -> DataFrame:
        """Return the issues listed in the tracker's search responses."""
        return tracker.get_listed_issues(self["search_responses"])

    def actors(self, with_stamp: bool = False) -> TablePair:
        """Pair `actor` with its target, comparing names and optionally the update timestamp."""
        columns = (*ACTORS.values, ACTORS.stamp) if with_stamp else ACTORS.values
        return TablePair(self["actor"], self["sub_actor"], [ACTORS.key], columns)

    def fee_lines(self) -> TablePair:
        """Pair `fee_line` with its target, comparing all value columns except `posted_at`."""
        return TablePair(self["fee_line"], self["sub_fee_line"], FEE_KEYS, FEE_VALUES)

    def workspace_with_ledger(self) -> Workspace:
        """Create a scratch workspace containing a copy of the ledger."""
        workspace = Workspace.scratch(self.spark)
        workspace.ledger.create(self.ledger())
        return workspace

    def target_copy(self, workspace: Workspace | None = None) -> Target:
        """Create a stored copy of `sub_actor`, by default in a scratch workspace."""
        target = Target(workspace or Workspace.scratch(self.spark), "sub_actor", ACTORS)
        target.table.create(self["sub_actor"])
        return target


def create_workspace_with_empty_ledger(spark: SparkSession) -> Workspace:
    """Create a scratch workspace with an empty ledger."""
    workspace = Workspace.scratch(spark)
    workspace.ledger.create_empty()
    return workspace

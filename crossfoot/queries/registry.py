"""Registry of built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from crossfoot.queries import (
    cycles,
    differences,
    estimates,
    failures,
    repairs,
    steps,
    streams,
    tickets,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: member
    for module in (
        cycles,
        differences,
        repairs,
        tickets,
        failures,
        streams,
        estimates,
        steps,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and inspect.getmodule(member) is module
    and name[0] != "_"
}

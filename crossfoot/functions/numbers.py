"""Exact integer arithmetic and order-independent checksums."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL_TYPE = "decimal(28,2)"


def trunc_div(value: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero without casting to double."""
    return F.call_function("div", value, F.lit(divisor))


def floor_div(value: Column, divisor: int) -> Column:
    """Floor-divide integers, so that negative keys also fall into equal-width buckets."""
    return trunc_div(value, divisor) - (value % divisor < 0).cast("long")


def sum_money(amount: Column) -> Column:
    """Return the exact decimal sum of the non-null amounts, or 0 if there are none."""
    return F.coalesce(F.sum(amount.cast(MONEY_TOTAL_TYPE)), F.lit(0)).cast(
        MONEY_TOTAL_TYPE
    )


def checksum(columns: Sequence[str]) -> Column:
    """Aggregate rows into an order-independent checksum that is sensitive to duplicates.

    Row hashes are summed because duplicate pairs would cancel out under XOR. Null flags are
    hashed as well, since Spark's hash functions skip null inputs.
    """
    row_hash = F.xxhash64(*columns, *[F.col(name).isNull() for name in columns])
    return F.sum(row_hash.cast("decimal(28,0)"))

"""Helpers for monetary amounts, which arrive as doubles and can be null, NaN or infinite."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

MONEY_DECIMALS = 4
ZERO_TOLERANCE = 1e-9


def _to_column(amount: Column | str) -> Column:
    return col(amount) if isinstance(amount, str) else amount


def is_finite(amount: Column | str = "amount") -> Column:
    """Check whether ``amount`` is finite. Uses a range check to allow Parquet predicate pushdown."""
    return _to_column(amount).between(-sys.float_info.max, sys.float_info.max)


def finite_or_null(amount: Column | str = "amount") -> Column:
    """Replace NaN and infinite amounts with null so they do not propagate into sums."""
    return when(is_finite(amount), _to_column(amount))


def amount_to_key(amount: Column | str = "amount") -> Column:
    """Convert ``amount`` to a lossless string key. Keys are equal if and only if the amounts are.

    Spark reshuffles for every operation that groups by a double, but reuses a partitioning on a string key.
    """
    return (_to_column(amount) + 0.0).cast("string")


def sum_where(condition: Column, amount: Column | str = "amount") -> Column:
    """Sum the amounts in rows matching ``condition``, returning 0 if there are none."""
    return coalesce(F.sum(when(condition, _to_column(amount))), lit(0.0))


def round_money(amount: Column | str) -> Column:
    """Round ``amount`` to ``MONEY_DECIMALS`` decimal places for reporting."""
    return F.round(amount, MONEY_DECIMALS)


def snap_to_zero(mean: Column | str) -> Column:
    """Set a near-zero mean to zero, removing floating-point error from offsetting charges and refunds."""
    return when(F.abs(mean) <= ZERO_TOLERANCE, 0.0).otherwise(_to_column(mean))

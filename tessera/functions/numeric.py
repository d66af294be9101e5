"""Numeric expressions with the rounding and division rules of the source system."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.text import col_


def round_money(c, scale: int = 2, precision: int = 18) -> Column:
    """Round half away from zero to ``scale`` places as ``decimal(precision, scale)``."""
    return F.round(col_(c), scale).cast(f"decimal({precision},{scale})")


def round_int(c) -> Column:
    """Round half away from zero to an integer (assignment of a numeric to an int)."""
    return F.round(col_(c), 0).cast("long")


def int_div(a, b) -> Column:
    """Integer division truncating toward zero, as ``integer / integer``."""
    b = b if isinstance(b, Column) else F.lit(b)
    return F.call_function("div", col_(a).cast("long"), b.cast("long"))


def fail_if(condition: Column, message: str) -> Column:
    """A column that raises ``message`` on any row where ``condition`` holds."""
    return F.when(condition, F.raise_error(F.lit(message)))


def exact_mean(c) -> Column:
    """Mean of a decimal column as exact decimal division of its sum by its count.

    Keeps 14 or more decimals, so rounding the result to cents matches
    rounding the exact quotient.
    """
    return F.sum(col_(c)) / F.count(col_(c)).cast("decimal(20,0)")

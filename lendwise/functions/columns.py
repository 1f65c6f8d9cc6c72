"""Null-safe scalar column helpers.

Spark's ``least``/``greatest`` skip nulls, so a naive clip turns a null into a
bound; every helper here keeps null as null. NaN and infinities are turned into
null at operator boundaries because ``NaN > 0`` is true in Spark.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_or_null(c: str | Column) -> Column:
    """The value when it is a finite double, else null."""
    x = col(c)
    return F.when(
        x.isNotNull() & ~F.isnan(x) & (x != F.lit(float("inf"))) & (x != F.lit(float("-inf"))), x
    )


def clip(c: str | Column, lower: float | None = None, upper: float | None = None) -> Column:
    """Clip to ``[lower, upper]``, leaving null as null."""
    x = col(c)
    out = x
    if lower is not None:
        out = F.greatest(out, F.lit(float(lower)))
    if upper is not None:
        out = F.least(out, F.lit(float(upper)))
    return F.when(x.isNotNull(), out)


def round_half_even(c: str | Column, places: int = 2) -> Column:
    """Round to ``places`` decimals with halves to even on the scaled value.

    This is the rule ``rint(x * 10**places) / 10**places``, which differs from
    Spark's decimal ``bround`` on values such as 1.015.
    """
    scale = float(10**places)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)


def as_flag(condition: Column) -> Column:
    """Boolean condition as a tinyint 1/0 flag; null stays null."""
    return condition.cast("byte")

"""Ordinal codes for loan category columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.operators.ranking import exact_rank

CATEGORY_COLUMNS = ["home_ownership", "purpose", "initial_list_status", "verification_status"]


def category_codes(fit_on: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column, value, code)``: each column's distinct non-null values in binary text order, coded 0, 1, ...

    One scan and one shuffle serve all columns. Codes are exact ranks over range partitions of the
    distinct values, so no task holds all of them.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])
    values = fit_on.select(F.inline(pairs)).filter("value is not null").distinct()
    return exact_rank(values, ["value"], groups=["column"], rank_col="_code").select("column", "value", F.col("_code").cast("int").alias("code"))


def encode_categories(rows: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS,
                      fit_on: DataFrame | None = None) -> DataFrame:
    """Replace each category column present by its code; null or unseen -> -1.

    The codes go to the rows, one per distinct value. Rows stay in their tasks, so a value that most
    of them share puts no task under load.
    """
    present = [c for c in columns if c in rows.columns]
    if not present:
        return rows
    codes = category_codes(rows if fit_on is None else fit_on, present)
    out = rows
    for c in present:
        own = codes.filter(F.col("column") == c).select(F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"_c_{c}"))
        out = out.join(F.broadcast(own), out[c] == F.col(f"_v_{c}"), "left").withColumn(
            c, F.coalesce(F.col(f"_c_{c}"), F.lit(-1))
        ).drop(f"_v_{c}", f"_c_{c}")
    return out

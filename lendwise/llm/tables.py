"""Intermediate tables, row numbers and running totals shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwise.session import new_run_dir

ROW = "__row"
SALTS = 16


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to the cluster's shared folder and read it back.

    Later steps then read only the columns they need, and a lost executor costs no more than
    its own unfinished tasks.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, purpose: str) -> DataFrame:
    """Store ``df`` with a unique row number in ``__row``.

    Document ids may be null or repeat; the number identifies a row all the same. It is written
    once, so every later read sees the same numbers. Rows that have one already keep it and aren't
    stored again.
    """
    if ROW in df.columns:
        return df
    return stored(df.withColumn(ROW, F.monotonically_increasing_id()), purpose)


def numbered_by_file(df: DataFrame, purpose: str) -> DataFrame:
    """Number the rows of ``df``, a plain read of Parquet files, by their file and place in it.

    The files then serve as the stored table, and no second copy is written. Rows from elsewhere are
    stored as :func:`numbered` does.
    """
    try:
        return df.withColumn(ROW, F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at")))
    except AnalysisException:
        return numbered(df, purpose)


def looked_up(rows: DataFrame, table: DataFrame, keys: Sequence[str], row_key: Sequence[str], how: str = "inner") -> DataFrame:
    """``rows`` joined to ``table``, which has one row per ``keys``, without a hot key.

    Each row of the table is repeated for a fixed number of salts, and a hash of ``row_key`` deals the rows
    over them, so a key that a third of all rows share is spread over many tasks.
    """
    salted = table.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    dealt = rows.withColumn("__salt", F.pmod(F.xxhash64(*row_key), F.lit(SALTS)).cast("int"))
    return dealt.join(salted, [*keys, "__salt"], how).drop("__salt")


def running_total(df: DataFrame, order: Sequence[str], value: str, total: str, purpose: str) -> DataFrame:
    """Add ``total``: the sum of ``value`` over all rows up to and including this one in ``order``.

    Rows are range partitioned on ``order``, which must be a total order, so no key gathers in one
    task. The stored ranges fix the cut points; one total per range (as many rows as there are
    partitions) carries the sum across them.
    """
    ranges = stored(df.repartitionByRange(*order).withColumn("__range", F.spark_partition_id()), purpose)
    sums = ranges.groupBy("__range").agg(F.sum(value).alias("__sum"))
    before = sums.select(
        "__range",
        F.coalesce(F.sum("__sum").over(Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("__before"),
    )
    here = Window.partitionBy("__range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        ranges.join(F.broadcast(before), "__range")
        .withColumn(total, F.col("__before") + F.sum(value).over(here))
        .drop("__range", "__before")
    )

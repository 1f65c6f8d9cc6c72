"""Tables kept as versions: each write adds a folder, and the newest complete one is current."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession


def _versions(spark: SparkSession, table: str) -> list[int]:
    """Numbers of the complete versions: those whose writer left its success marker."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(root)]
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return sorted(int(n[1:]) for n in names if re.fullmatch(r"v\d+", n) and fs.exists(path(f"{table}/{n}/_SUCCESS")))


def read_current(spark: SparkSession, table: str) -> DataFrame | None:
    """The current version of the table, or None before the first."""
    versions = _versions(spark, table)
    return spark.read.parquet(f"{table}/v{versions[-1]}") if versions else None


def write_version(df: DataFrame, table: str) -> DataFrame:
    """Write ``df`` as the next version and read it back.

    Earlier versions stay as they are, so ``df`` may read the current one. Of two writers at a time one
    fails, because a version is never overwritten.
    """
    spark = df.sparkSession
    path = f"{table}/v{max(_versions(spark, table), default=0) + 1}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)

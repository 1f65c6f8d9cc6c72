"""Exact order statistics of one column, computed without gathering its values.

Spark's exact ``percentile`` merges the counts of every distinct value in one
task. That only works when the number of distinct values is known to be small.
Here the values are first reduced to ``(value, count)`` with a map-side
combine, so a value held by a third of all rows becomes one row per map task.
The distinct values are then range partitioned. A count per range partition
(at most ``partitions`` rows) shows which partition holds each wanted
position. Only that partition gets a running count, and it is no larger than
any other task's input. The session sizes the range exchange unless a count is
given; adaptive coalescing merges neighboring ranges, which keeps their order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_order_statistics(df: DataFrame, value: str | Column,
                           positions: Sequence[int] | Callable[[int], Sequence[int]],
                           num_partitions: int | None = None) -> dict[int, float]:
    """Values at the given 0-based positions of the non-null ``value`` column in ascending order.

    ``positions`` may be a function of the non-null count ``n``, which is known
    only after the per-partition counts. Positions outside ``[0, n)`` are left
    out of the result.
    """
    v = F.col(value) if isinstance(value, str) else value
    counts = (
        df.select(v.cast("double").alias("_v"))
        .filter(F.col("_v").isNotNull())
        .groupBy("_v")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    ranged = counts.repartitionByRange(num_partitions, "_v") if num_partitions else counts.repartitionByRange("_v")
    ranged = (
        ranged.withColumn("_p", F.spark_partition_id())
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        sizes = sorted((r["_p"], r["n"]) for r in ranged.groupBy("_p").agg(F.sum("_n").alias("n")).collect())
        before, start = {}, 0
        for p, n in sizes:
            before[p] = (start, start + n)
            start += n
        if callable(positions):
            positions = positions(start)
        wanted = {k: p for k in positions for p, (lo, hi) in before.items() if lo <= k < hi}
        if not wanted:
            return {}
        chosen = sorted(set(wanted.values()))
        offset = F.lit(0).cast("long")
        for p in chosen:
            offset = F.when(F.col("_p") == p, F.lit(before[p][0])).otherwise(offset)
        w = Window.partitionBy("_p").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
        local = (
            ranged.filter(F.col("_p").isin(chosen))
            .withColumn("_end", offset + F.sum("_n").over(w))
            .withColumn("_start", F.col("_end") - F.col("_n"))
        )
        hit = None
        for k in wanted:
            cond = (F.col("_start") <= k) & (F.lit(k) < F.col("_end"))
            hit = cond if hit is None else hit | cond
        rows = local.filter(hit).select("_v", "_start", "_end").collect()
        return {k: r["_v"] for k in wanted for r in rows if r["_start"] <= k < r["_end"]}
    finally:
        ranged.unpersist()


def exact_median(df: DataFrame, value: str | Column, num_partitions: int | None = None) -> float | None:
    """Exact median of the non-null values: the middle value, or the mean of the two
    middle values for an even count. None when there are no values."""
    found = exact_order_statistics(df, value, lambda n: [(n - 1) // 2, n // 2], num_partitions)
    if not found:
        return None
    return (min(found.values()) + max(found.values())) / 2.0

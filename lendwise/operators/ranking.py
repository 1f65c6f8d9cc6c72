"""Distributed exact ranks.

An unpartitioned ``row_number`` moves every row into one task, and a window
partitioned by model gives only as many tasks as models. Here rows are range
partitioned on ``(group, order)`` -- Spark samples the composite key, so even a
heavily tied order value is split across tasks by the tie-breaking columns --
then sorted within each partition. A per-partition position comes from
``monotonically_increasing_id`` (partition index in the upper bits), and a
small table of per-``(partition, group)`` counts turns it into a global rank
within the group. The count table has at most ``partitions + groups`` rows.
Range partitions are sized by the session (see :func:`exact_rank`), so a cluster
sets the shuffle partition count, or the adaptive initial partition number, to
the data size instead of the code.

Spark seeds the range partitioner's sampling with the RDD id, so two
evaluations of the same range exchange may cut at different boundaries. The
sorted, range-partitioned frame is therefore persisted, and both the counts and
the positions are read from that one materialization; a lost block is rebuilt
from the same shuffle output, so it keeps its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwise.session import cut_lineage

_POS = "_rank_pos"
_PART = "_rank_part"


def exact_rank(df: DataFrame, order: Sequence[str | Column], groups: Sequence[str] = (),
               rank_col: str = "rank", num_partitions: int | None = None,
               small_groups: bool = True, count_non_null: str | None = None) -> DataFrame:
    """Add ``rank_col``: the 0-based position of each row in ``order`` within ``groups``.

    ``order`` should be a total order (add a unique tie-breaker such as ``id``)
    when the selected set must not depend on tie order. Also adds
    ``<rank_col>_n``: the row count of the group, and with ``count_non_null``
    also ``<rank_col>_valid``: the non-null count of that column in the group.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    keys = [F.col(g) for g in groups] + order_cols
    # Without a given count the session sizes the range exchange: the shuffle
    # partition count, or with adaptive execution its initial partition number
    # coalesced to the advisory size. Coalescing merges neighboring ranges, so
    # the order of partitions stays the order of keys.
    ranged = df.repartitionByRange(num_partitions, *keys) if num_partitions else df.repartitionByRange(*keys)
    tagged = (
        ranged
        .sortWithinPartitions(*keys)
        .withColumn(_POS, F.monotonically_increasing_id())
        .withColumn(_PART, F.shiftright(F.col(_POS), 33))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    extra = [F.count(count_non_null).alias("_seg_valid")] if count_non_null else []
    segments = tagged.groupBy(_PART, *groups).agg(
        F.min(_POS).alias("_seg_first"), F.count(F.lit(1)).alias("_seg_n"), *extra
    )
    w_before = Window.partitionBy(*groups).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.partitionBy(*groups)
    segments = segments.withColumn(
        "_seg_before", F.coalesce(F.sum("_seg_n").over(w_before), F.lit(0))
    ).withColumn(f"{rank_col}_n", F.sum("_seg_n").over(w_all))
    valid_cols = []
    if count_non_null:
        segments = segments.withColumn(f"{rank_col}_valid", F.sum("_seg_valid").over(w_all))
        valid_cols = [f"{rank_col}_valid"]
    renamed = segments.select(
        F.col(_PART).alias("_seg_part"),
        *[F.col(g).alias(f"_seg_g{i}") for i, g in enumerate(groups)],
        "_seg_first", "_seg_before", f"{rank_col}_n", *valid_cols,
    )
    seg_side = F.broadcast(renamed) if small_groups else renamed
    cond = F.col(_PART) == F.col("_seg_part")
    for i, g in enumerate(groups):
        cond = cond & tagged[g].eqNullSafe(F.col(f"_seg_g{i}"))
    joined = tagged.join(seg_side, on=cond, how="inner")
    return joined.withColumn(
        rank_col, F.col("_seg_before") + F.col(_POS) - F.col("_seg_first")
    ).drop(_POS, _PART, "_seg_part", "_seg_first", "_seg_before",
           *[f"_seg_g{i}" for i in range(len(groups))])


def running_sums(df: DataFrame, groups: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Add ``<value>_until`` for each of ``values``: its sum over the group up to and including this row in ``order``.

    ``groups`` and ``order`` together must tell all rows apart; nulls come first. Ranges of the composite
    key are written once, and one row of sums per range and group carries totals across them, so a large
    group is spread over many tasks.
    """
    ranged = cut_lineage(df.repartitionByRange(*groups, *order).withColumn(_PART, F.spark_partition_id()))
    before = Window.partitionBy(*groups).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy(_PART, *groups).agg(*[F.sum(v).alias(f"_sum_{v}") for v in values]).select(
        _PART, *groups, *[F.coalesce(F.sum(f"_sum_{v}").over(before), F.lit(0)).alias(f"_before_{v}") for v in values])
    here = Window.partitionBy(_PART, *groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return ranged.join(sums, [_PART, *groups]).withColumns(
        {f"{v}_until": F.col(f"_before_{v}") + F.sum(v).over(here) for v in values}).select(*df.columns, *[f"{v}_until" for v in values])

"""Splits and resampling of labeled loans.

Sizes are exact: rows are ordered by a total key (issue date then id for the
out-of-time cut, a seeded 64-bit hash then id for random splits) and cut at
exact ranks from :func:`exact_rank`. Randomness comes from hashing the seed with
the row id, so results do not depend on partitioning or task order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwise.operators.ranking import exact_rank

TRAIN_RATIO = 0.6
VAL_RATIO = 0.2
BLOCK_MONTHS = 3


def seeded_hash(seed: int | Column, key: str = "id") -> Column:
    """A 64-bit pseudo-random value fixed by ``seed`` and the row key."""
    return F.xxhash64(F.lit(seed).cast("long"), F.col(key))


def test_share(train: float = TRAIN_RATIO, val: float = VAL_RATIO) -> float:
    share = 1.0 - train - val
    if share <= 0:
        raise ValueError("train and validation ratios leave no test share")
    return share


def out_of_time_split(loans: DataFrame, train: float = TRAIN_RATIO, val: float = VAL_RATIO,
                      date_col: str = "issue_date") -> DataFrame:
    """Label the latest ``n_test`` rows by (date, id) 'test' and the rest 'pool'.

    ``n_test = max(1, floor(n * share))``, reset to ``max(1, n - 1)`` if it
    reaches ``n``.
    """
    share = test_share(train, val)
    ranked = exact_rank(loans, [date_col, "id"], rank_col="_r")
    n = F.col("_r_n")
    n_test = F.greatest(F.lit(1), F.floor(n * F.lit(share)).cast("long"))
    n_test = F.when(n_test >= n, F.greatest(F.lit(1), n - 1)).otherwise(n_test)
    return ranked.withColumn("split", F.when(F.col("_r") >= n - n_test, F.lit("test")).otherwise(F.lit("pool"))).drop(
        "_r", "_r_n"
    )


def cut_latest(loans: DataFrame, train: float = TRAIN_RATIO, val: float = VAL_RATIO,
               date_col: str = "issue_date") -> DataFrame:
    """The labels of :func:`out_of_time_split` for stored tables with many columns, which it would sort whole.

    Counts per date, of which there are few, tell where the cut falls; only the
    loans of that date are ranked, and all others stay where they are.
    """
    share = test_share(train, val)
    day = F.col(date_col)
    sizes = sorted(((r["_day"], r["_n"]) for r in loans.groupBy(day.alias("_day")).agg(F.count(F.lit(1)).alias("_n")).collect()),
                   key=lambda size: (size[0] is not None, size[0]))
    n = sum(size for _, size in sizes)
    if n == 0:
        return loans.withColumn("split", F.lit("pool"))
    n_test = max(1, math.floor(n * share))
    n_pool = n - (n_test if n_test < n else max(1, n - 1))
    for cut, size in sizes:
        if n_pool < size:
            break
        n_pool -= size

    def split(is_test: Column) -> Column:
        return F.when(is_test, F.lit("test")).otherwise(F.lit("pool")).alias("split")

    on_cut = day.eqNullSafe(F.lit(cut))
    ranked = exact_rank(loans.filter(on_cut), ["id"], rank_col="_r")
    return loans.filter(~on_cut).select("*", split(day.isNotNull() if cut is None else day > F.lit(cut))).unionByName(
        ranked.select(*loans.columns, split(F.col("_r") >= n_pool)))


def random_pool_split(pool: DataFrame, seed: int = 42, train: float = TRAIN_RATIO,
                      val: float = VAL_RATIO) -> DataFrame:
    """Split the pool into exactly ``floor(p * train/(train+val))`` 'train' rows
    (kept within [1, p-1]) and 'val' rows; with p < 2 every row is 'train'."""
    ratio = train / (train + val)
    ranked = exact_rank(pool.withColumn("_h", seeded_hash(seed)), ["_h", "id"], rank_col="_r")
    p = F.col("_r_n")
    n_train = F.least(F.greatest(F.floor(p * F.lit(ratio)).cast("long"), F.lit(1)), p - 1)
    split = F.when(p < 2, F.lit("train")).when(F.col("_r") < n_train, F.lit("train")).otherwise(F.lit("val"))
    return ranked.withColumn("split", split).drop("_h", "_r", "_r_n")


def train_val_test_split(loans: DataFrame, seed: int = 42, train: float = TRAIN_RATIO,
                         val: float = VAL_RATIO, date_col: str = "issue_date") -> DataFrame:
    """Out-of-time test set, then a seeded exact-size split of the pool."""
    tagged = out_of_time_split(loans, train, val, date_col).persist()
    test = tagged.filter(F.col("split") == "test")
    pool = tagged.filter(F.col("split") == "pool").drop("split")
    return test.unionByName(random_pool_split(pool, seed, train, val))


def stratified_split(pool: DataFrame, seed: int = 42, train: float = TRAIN_RATIO, val: float = VAL_RATIO,
                     class_col: str = "target", repeats: int | None = None) -> DataFrame:
    """Seeded 'train'/'val' split of the pool that keeps each class's share.

    The validation size ``v = ceil(p * val/(train+val))`` is shared among
    classes by largest remainder; when a class has fewer than two rows the
    split ignores classes. With ``repeats`` the pool is split that often in one pass, under the
    seeds ``seed``, ``seed + 1``, ...; each row then comes once per split, numbered in ``run``.
    """
    val_share = val / (train + val)
    counts = pool.groupBy(class_col).agg(F.count(F.lit(1)).alias("_nc"))
    stats = counts.agg(F.sum("_nc").alias("p"), F.min("_nc").alias("smallest")).first()
    p = int(stats["p"] or 0)
    v = int(math.ceil(p * val_share))
    runs = [] if repeats is None else ["run"]
    if runs:
        pool = pool.withColumn("run", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
    hashed = pool.withColumn("_h", seeded_hash(F.lit(seed) + F.col("run") if runs else seed))
    if p == 0:
        return hashed.withColumn("split", F.lit("train")).drop("_h")
    if int(stats["smallest"]) < 2:
        ranked = exact_rank(hashed, ["_h", "id"], groups=runs, rank_col="_r")
        return ranked.withColumn("split", F.when(F.col("_r") < v, F.lit("val")).otherwise(F.lit("train"))).drop(
            "_h", "_r", "_r_n"
        )
    exact = F.col("_nc").cast("double") * F.lit(float(v)) / F.lit(float(p))
    quotas = counts.withColumns({"_base": F.floor(exact).cast("long"), "_frac": exact - F.floor(exact)})
    w_all = Window.partitionBy(F.lit(1))
    w_order = Window.partitionBy(F.lit(1)).orderBy(F.col("_frac").desc(), F.col(class_col).asc())
    quotas = quotas.withColumn("_left", F.lit(v) - F.sum("_base").over(w_all)).withColumn(
        "_quota", F.col("_base") + (F.row_number().over(w_order) <= F.col("_left")).cast("long")
    ).select(class_col, "_quota", "_nc")
    return _lowest_hashes(hashed, quotas, [*runs, class_col], class_col)


def _lowest_hashes(hashed: DataFrame, quotas: DataFrame, groups: Sequence[str], class_col: str) -> DataFrame:
    """``split``: 'val' for the ``_quota`` rows of each group with the lowest ``_h``, ties by id, 'train' for the others.

    Hashes are even, so a quota ends near its share of their range. Only rows close to that place need
    their exact rank; counts show whether the place is there, and all rows are ranked if not.
    """
    share = F.col("_quota") / F.col("_nc")
    # Six standard deviations of the number of hashes below the place.
    spread = 6 * F.sqrt(share * (1 - share) / F.col("_nc")) + 1 / F.col("_nc")
    near = {name: F.least(F.greatest((place - 0.5) * 2.0**64, F.lit(-9.2e18)), F.lit(9.2e18)).cast("long")
            for name, place in (("_low", share - spread), ("_high", share + spread))}
    placed = hashed.join(F.broadcast(quotas.withColumns(near).drop("_nc")), class_col)
    counts = placed.groupBy(*groups, "_quota").agg(
        F.count_if(F.col("_h") < F.col("_low")).alias("_below"), F.count_if(F.col("_h") < F.col("_high")).alias("_until")).persist()
    if counts.filter("_quota < _below or _quota > _until").isEmpty():
        between = (F.col("_h") >= F.col("_low")) & (F.col("_h") < F.col("_high"))
        below = counts.select(*groups, "_below")
    else:
        between = F.lit(True)
        below = counts.select(*groups, F.lit(0).alias("_below"))

    def split(is_val: Column) -> Column:
        return F.when(is_val, F.lit("val")).otherwise(F.lit("train"))

    ranked = exact_rank(placed.filter(between), ["_h", "id"], groups=groups, rank_col="_r").join(F.broadcast(below), list(groups))
    kept = [c for c in hashed.columns if c != "_h"]
    return placed.filter(~between).select(*kept, split(F.col("_h") < F.col("_low")).alias("split")).unionByName(
        ranked.select(*kept, split(F.col("_below") + F.col("_r") < F.col("_quota")).alias("split")))


def month_cohorts(loans: DataFrame, date_col: str = "issue_date") -> DataFrame:
    """Issue-month cohorts in time order: month, ordinal, loans and loans before.

    The month table is bounded by the calendar span, so its window is cheap.
    """
    months = loans.groupBy(F.trunc(F.col(date_col), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_loans")
    ).filter(F.col("month").isNotNull())
    w = Window.orderBy("month")
    return months.select(
        "month",
        (F.row_number().over(w) - 1).cast("int").alias("ordinal"),
        "n_loans",
        (F.sum("n_loans").over(w.rowsBetween(Window.unboundedPreceding, 0)) - F.col("n_loans")).alias("rows_before"),
    )


def _draw_plan(month_sizes: Sequence[int], target: int, block: int, seed: int):
    """Moving-block draws over months for one seed.

    Returns ``(times, partial)``: how often each month ordinal is appended
    whole, and ``(ordinal, rows)`` for the month whose first rows end the cut
    block (or None).
    """
    m = len(month_sizes)
    times = [0] * m
    rng = np.random.default_rng(seed)
    taken = 0
    while taken < target:
        start = int(rng.integers(0, m - block + 1))
        for ordinal in range(start, start + block):
            size = month_sizes[ordinal]
            if taken + size <= target:
                times[ordinal] += 1
                taken += size
            else:
                return times, (ordinal, target - taken)
            if taken == target:
                return times, None
    return times, None


PLAN_SCHEMA = T.StructType([
    T.StructField("trial", T.IntegerType()), T.StructField("replicate", T.IntegerType()),
    T.StructField("ordinal", T.IntegerType()), T.StructField("times", T.LongType()),
    T.StructField("partial_rows", T.LongType()),
])


def bootstrap_bank(rows: DataFrame, trials: int = 10, replicates: int = 1, seed_base: int = 42,
                   target: int | None = None, block: int = BLOCK_MONTHS,
                   date_col: str = "issue_date") -> DataFrame:
    """Block-bootstrap resamples ``(trial, replicate, id, multiplicity)``.

    Seed ``seed_base + 1000 * trial + replicate`` fixes each resample, so all
    models can share the bank. With ``M`` months and block length ``B``: no
    months give nothing; ``M <= B`` draws single rows with replacement;
    otherwise whole blocks of ``B`` consecutive months are appended until the
    target is reached and the last block is cut in (month, id) order.

    Only the month-level draw plan (at most one row per calendar month and
    resample) is computed on the driver; rows never leave the executors.
    """
    spark = rows.sparkSession
    dated = rows.withColumn("_month", F.trunc(F.col(date_col), "month")).filter(F.col("_month").isNotNull())
    cohorts = month_cohorts(dated.select(F.col("_month").alias(date_col)), date_col)
    sizes_rows = cohorts.orderBy("ordinal").collect()
    sizes = [int(r["n_loans"]) for r in sizes_rows]
    m, n_rows = len(sizes), sum(sizes)
    goal = n_rows if target is None else int(target)
    out_schema = "trial int, replicate int, id bigint, multiplicity bigint"
    if m == 0 or goal <= 0:
        return spark.createDataFrame([], out_schema)
    seeds = [(t, b, seed_base + 1000 * t + b) for t in range(trials) for b in range(replicates)]
    with_ord = dated.join(
        F.broadcast(cohorts.select(F.col("month").alias("_month"), "ordinal")), "_month"
    )
    if m <= block:
        ranked = exact_rank(with_ord, ["ordinal", "id"], rank_col="_r")
        seed_tab = spark.createDataFrame(
            [(i, t, b, s) for i, (t, b, s) in enumerate(seeds)], "_k long, trial int, replicate int, _seed bigint"
        )
        draws = spark.range(len(seeds) * goal).select(
            (F.col("id") / F.lit(goal)).cast("long").alias("_k"), (F.col("id") % F.lit(goal)).alias("_j")
        ).join(F.broadcast(seed_tab), "_k")
        idx = draws.select(
            "trial", "replicate",
            F.pmod(F.xxhash64(F.col("_seed"), F.col("_j")), F.lit(n_rows)).alias("_r"),
        ).groupBy("trial", "replicate", "_r").agg(F.count(F.lit(1)).alias("multiplicity"))
        return idx.join(ranked.select("_r", "id"), "_r").select("trial", "replicate", "id", "multiplicity")
    plan_rows, cut_months = [], set()
    for t, b, s in seeds:
        times, partial = _draw_plan(sizes, goal, block, s)
        month, rest = partial or (None, 0)
        cut_months |= {month} - {None}
        plan_rows.extend((t, b, o, c, rest if o == month else 0) for o, c in enumerate(times) if c > 0 or o == month)
    # Only rows of a month that some resample cuts need their place in it; no drawn row is shuffled.
    in_cut = F.col("ordinal").isin(*sorted(cut_months)) if cut_months else F.lit(False)
    placed = with_ord.filter(~in_cut).select("id", "ordinal", F.lit(None).cast("long").alias("_r"))
    if cut_months:
        placed = placed.unionByName(exact_rank(with_ord.filter(in_cut), ["id"], groups=["ordinal"], rank_col="_r").select("id", "ordinal", "_r"))
    drawn = F.col("times") + F.coalesce(F.col("_r") < F.col("partial_rows"), F.lit(False)).cast("long")
    return placed.join(F.broadcast(spark.createDataFrame(plan_rows, PLAN_SCHEMA)), "ordinal").select(
        "trial", "replicate", "id", drawn.alias("multiplicity")).filter("multiplicity > 0")


def block_bootstrap(rows: DataFrame, seed: int = 42, target: int | None = None, block: int = BLOCK_MONTHS,
                    date_col: str = "issue_date") -> DataFrame:
    """One moving-block resample ``(id, multiplicity)``; equals the bank entry
    whose seed is ``seed``."""
    bank = bootstrap_bank(rows, trials=1, replicates=1, seed_base=seed, target=target, block=block,
                          date_col=date_col)
    return bank.select("id", "multiplicity")

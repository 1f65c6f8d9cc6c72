"""How far the distributions of many features differ between two groups of loans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.operators.ranking import running_sums


def feature_drift(rows: DataFrame, features: Sequence[str], side_col: str = "split",
                  sides: tuple[str, str] = ("pool", "test")) -> DataFrame:
    """Per feature, the share of missing values and the mean on both sides, and the two-sample distance ``ks``.

    ``ks`` is the greatest difference between the shares of both sides' values that are at most x, over all x. NaN counts
    as missing; a side without values gives null means and distances.

    All features go through one pass: each value becomes a count per side before the shuffle, so a
    value that most loans share is one row per task, and running counts over ranges of values give
    the distance without gathering a feature.
    """
    names = [f"{side}_{part}" for part in ("missing", "mean") for side in sides]
    if not features:
        return rows.sparkSession.createDataFrame([], "feature string, " + ", ".join(f"{n} double" for n in [*names, "ks"]))
    value = F.col("pair.value")
    counts = (
        rows.select(F.col(side_col).alias("side"), F.explode(F.array(*[
            F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])).alias("pair"))
        .groupBy(F.col("pair.feature").alias("feature"), F.when(~F.isnan(value), value).alias("value"))
        .agg(*[F.count_if(F.col("side") == side).alias(side) for side in sides])
    )
    known, ends = running_sums(counts, ["feature"], ["value"], sides), F.col("value").isNotNull()
    totals = known.groupBy("feature").agg(
        *[F.sum(side).alias(f"all_{side}") for side in sides],
        *[F.sum(F.when(ends, F.col(side))).alias(f"n_{side}") for side in sides],
        *[F.sum(F.when(ends & (F.col(side) > 0), F.col("value") * F.col(side))).alias(f"sum_{side}") for side in sides])
    # Nulls sort first, so the running counts of values start after them.
    shares = [F.try_divide(F.col(f"{side}_until") - F.col(f"all_{side}") + F.col(f"n_{side}"), F.col(f"n_{side}")) for side in sides]
    distance = known.join(F.broadcast(totals), "feature").groupBy("feature").agg(
        F.max(F.when(ends, F.abs(shares[0] - shares[1]))).alias("ks"))
    totals = totals.fillna(0, [f"n_{side}" for side in sides])
    out = [(1 - F.try_divide(f"n_{side}", f"all_{side}")).alias(f"{side}_missing") for side in sides]
    out += [F.try_divide(f"sum_{side}", f"n_{side}").alias(f"{side}_mean") for side in sides]
    return totals.join(distance, "feature").select("feature", *out, "ks")

"""Turning model scores into the default rates that loans with such scores really had."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.operators.ranking import running_sums
from lendwise.session import cut_lineage

BLOCKS = "model string, low double, high double, n long, total double"


def rising_rates(finished: DataFrame) -> DataFrame:
    """The never-falling function of ``prob`` closest to ``target`` in squares, per model, as blocks of one rate.

    Returns ``model``, ``place`` from 1, ``low`` and ``high`` (the block's least and greatest prob), ``rate``, and the next block's
    ``next_low`` and ``next_rate``. Loans are counted per prob; ranges of probs are pooled on their own, and
    then their blocks. That is exact, because what must be pooled within a range stays pooled in the
    whole. Rates of whole loans rise in few steps, about the cube root of the square of their number at
    most, so the last pass is small.
    """
    columns = ["low", "high", "n", "total"]

    def pooled(rows: Iterator[tuple]) -> list[list]:
        """Blocks ``[low, high, n, total]`` in order, neighbors joined until the mean rises from each to the next."""
        blocks: list[list] = []
        for low, high, n, total in rows:
            blocks.append([low, high, n, total])
            while len(blocks) > 1 and blocks[-2][3] * blocks[-1][2] >= blocks[-1][3] * blocks[-2][2]:
                _, high, n, total = blocks.pop()
                blocks[-1] = [blocks[-1][0], high, blocks[-1][2] + n, blocks[-1][3] + total]
        return blocks

    def within_ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for model, part in batch.groupby("model", sort=False):
                yield pd.DataFrame(pooled(part[columns].itertuples(index=False, name=None)), columns=columns).assign(model=model)[["model", *columns]]

    def over_ranges(blocks: pd.DataFrame) -> pd.DataFrame:
        out = pd.DataFrame(pooled(blocks.sort_values("low")[columns].itertuples(index=False, name=None)), columns=columns)
        out["rate"] = out["total"] / out["n"]
        return out.assign(model=blocks["model"].iloc[0], place=range(1, len(out) + 1), next_low=out["low"].shift(-1), next_rate=out["rate"].shift(-1))[
            ["model", "place", "low", "high", "rate", "next_low", "next_rate"]]

    counts = finished.groupBy("model", "prob").agg(F.count(F.lit(1)).alias("n"), F.sum("target").cast("double").alias("total"))
    ranged = counts.repartitionByRange("model", "prob").sortWithinPartitions("model", "prob").select(
        "model", F.col("prob").alias("low"), F.col("prob").alias("high"), "n", "total")
    return ranged.mapInPandas(within_ranges, BLOCKS).groupBy("model").applyInPandas(
        over_ranges, "model string, place long, low double, high double, rate double, next_low double, next_rate double")


def calibrate_scores(scores: DataFrame) -> DataFrame:
    """Add ``default_rate`` to scores of ``(model, id, prob, target)``, whose target is null for unfinished loans.

    Between two neighboring probs of finished loans the rate runs straight; beyond the outermost it
    is constant. It is null for a model without finished loans.
    """
    blocks = cut_lineage(rising_rates(scores.filter("target is not null")))
    # How many blocks begin at or below a prob tells which one it belongs to or follows.
    starts = blocks.select("model", F.col("low").alias("prob"), F.lit(0).alias("_kind"), F.lit(1).alias("_starts"))
    asked = scores.select("model", "prob").distinct().select("model", "prob", F.lit(1).alias("_kind"), F.lit(0).alias("_starts"))
    placed = running_sums(starts.unionByName(asked), ["model"], ["prob", "_kind"], ["_starts"]).filter("_kind = 1").select(
        "model", "prob", F.greatest("_starts_until", F.lit(1)).alias("place"))
    between = F.col("rate") + (F.col("next_rate") - F.col("rate")) * (F.col("prob") - F.col("high")) / (F.col("next_low") - F.col("high"))
    rate = F.when((F.col("prob") <= F.col("high")) | F.col("next_low").isNull(), F.col("rate")).otherwise(between)
    rates = placed.join(blocks, ["model", "place"]).select("model", "prob", rate.alias("default_rate"))
    return scores.join(rates, ["model", "prob"], "left")

"""Mixing sources to target weights with weighted fair queueing, in DataFrame functions only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise.llm.tables import ROW, numbered, running_total, stored
from lendwise.operators.ranking import exact_rank

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
BUDGET = 1.5
MAX_REPEATS = 2


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(rows: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``(source, source_size, target)`` for every source of ``rows`` (``source``, ``size``).

    Sources in code point order, null last, take the weights in turn and share ``budget`` times all
    words. No target exceeds ``max_repeats`` times its source; the excess goes to the others by weight.
    """
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = exact_rank(sizes, [F.col("source").isNull(), "source"], rank_col="place")
    turn = (F.col("place") % len(weights)).cast("int")
    sources = stored(
        ranked.select("source", "source_size", F.element_at(F.array(*map(F.lit, weights)), turn + 1).alias("weight")),
        "mix-sources",
    )
    cap = max_repeats * F.col("source_size")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    share, full = 0.0, -1
    while True:
        at_cap = cap <= share * F.col("weight")
        n, words, weight = sources.agg(
            F.count_if(at_cap), F.sum(F.when(at_cap, cap).otherwise(0)), F.sum(F.when(at_cap, 0.0).otherwise(F.col("weight")))
        ).first()
        if n == full or not weight:
            break
        full, share = n, max(share, (budget * total - words) / weight)
    return sources.select("source", "source_size", F.least(cap.cast("double"), share * F.col("weight")).alias("target"))


def fair_queue(rows: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET,
               max_repeats: int = MAX_REPEATS, seed: int = 17) -> DataFrame:
    """One row per row of ``rows`` (``__row``, ``source``, ``size``, ``shuffle``) with its place in the mix.

    Each source's documents queue in a random order that depends only on ``shuffle`` and ``seed``;
    a source may pass ``max_repeats`` times. A document's virtual finish time is the number of its
    source's words up to and including it, divided by the source's target. All documents are
    sorted by that time and taken until the total budget is reached. Adds ``source_size``,
    ``target``, ``copies`` (times taken) and ``taken`` (words taken).
    """
    targets = stored(source_targets(rows, weights, budget, max_repeats), "mix-targets")
    last = F.col("source").isNull()
    queue = running_total(
        rows.withColumns({"last": last, "place": F.xxhash64("shuffle", F.lit(seed))}),
        ["last", "source", "place", ROW], "size", "passed", "mix-queue",
    )
    ahead = running_total(targets.withColumn("last", last), ["last", "source"], "source_size", "until", "mix-ahead")
    timed = queue.join(ahead.select(F.col("source").alias("__source"), "source_size", "target", "until"),
                       F.col("source").eqNullSafe(F.col("__source"))).drop("__source")
    own = F.col("passed") - F.col("until") + F.col("source_size")
    turns = timed.select(
        ROW, "size", F.posexplode(F.transform(
            F.sequence(F.lit(0), F.lit(max_repeats - 1)),
            lambda again: (own + again * F.col("source_size")) / F.col("target"))).alias("turn", "finish"),
    ).filter("size > 0")
    limit = targets.agg(F.sum("target")).first()[0] or 0.0
    taken = (
        running_total(turns, ["finish", ROW, "turn"], "size", "sum", "mix-order")
        .filter(F.col("sum") <= limit)
        .groupBy(ROW).agg(F.count(F.lit(1)).alias("copies"))
    )
    return timed.join(taken, ROW, "left").select(
        *rows.columns, "source_size", "target", F.coalesce("copies", F.lit(0)).alias("copies"),
        (F.col("size") * F.coalesce("copies", F.lit(0))).alias("taken"))


def mix_sources(docs: DataFrame, text_col: str = "text", source_col: str = "source", id_col: str = "doc_id",
                weights: Sequence[float] = WEIGHTS, budget: float = BUDGET, max_repeats: int = MAX_REPEATS,
                seed: int = 17) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, each document as often as the mix takes it.

    Documents without words (null texts too) take no part and are left out; an empty table gives an
    empty mix. Repeated rows queue one by one; a null source is a source of its own.
    """
    base = numbered(docs, "mix")
    rows = stored(base.select(ROW, F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
                              F.xxhash64(id_col).alias("shuffle")), "mix-rows")
    chosen = fair_queue(rows, weights, budget, max_repeats, seed).filter("copies > 0").select(ROW, F.col("copies").alias("__copies"))
    return (
        base.join(chosen, ROW)
        .withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("__copies"))))
        .select(*[base[c] for c in docs.columns])
    )

"""Exact duplicates by distributed radix partitioning of the texts, most significant bytes first."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise.llm.tables import ROW, looked_up, numbered, stored
from lendwise.session import cut_lineage

SPACES = r"[\x20\x09-\x0D]+"
HEAD = 64
#: Where each run of bytes starts: the first is HEAD long, each next one four times the one before.
STARTS = [HEAD * (4**n - 1) // 3 for n in range(13)]


def normalized(text: Column) -> Column:
    """The text with each run of white space replaced by one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def _head(text: Column) -> Column:
    """The first ``HEAD`` characters of the normalized text, mostly without normalizing all of it."""
    start = normalized(F.substring(text, 1, 4 * HEAD))
    return F.when(F.length(start) > HEAD, F.substring(start, 1, HEAD)).otherwise(
        F.substring(normalized(text), 1, HEAD))


def exact_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """One row per document: its columns, ``keep_id``, ``group_size``, ``kept`` and a row number ``__row``.

    Texts are equal when they are identical after white space is normalized. Of equal texts, the row
    with the smallest id is kept (null ids last; of repeated rows exactly one). Groups are split by
    their first characters, then by successive runs of bytes, each four times as long as the one
    before, until a group is a single text or has ended. Equality is decided on the bytes
    themselves. Only rows that still share every byte so far take part in a step, one run of bytes
    at a time, and groups are counted before the shuffle, so a text that a third of all rows share
    is one counted row per task. A null text counts as empty; an empty table gives an empty result.
    Input columns named like a result are replaced by it.
    """
    base = numbered(docs, "exact-dedup")
    name = F.struct(F.col(id_col).isNull().alias("none"), F.col(id_col).alias("id"), F.col(ROW).alias("row"))

    heads = base.select(_head(F.col(text_col)).alias("head"), name.alias("name"))
    shared = heads.groupBy("head").agg(F.min("name.row").alias("group"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    starts = F.array(*[F.lit(n) for n in STARTS])
    digits = stored(
        base.select(_head(F.col(text_col)).alias("head"), name.alias("name"),
                    normalized(F.col(text_col)).cast("binary").alias("body"))
        .transform(looked_up, shared, ["head"], ["name"])
        .withColumn("start", F.explode(F.filter(starts, lambda n: n <= F.length("body"))))
        .select(F.col("name.row").alias("row"), "name", "group", "start",
                F.col("body").substr(F.col("start") + 1, 3 * F.col("start") + HEAD).alias("digit"),
                (F.length("body") < 4 * F.col("start") + HEAD).alias("ended")),
        "exact-dedup-digits",
    )
    finished, open_rows = [], digits.filter("start = 0").select("row", "group")
    for start in STARTS:
        if open_rows.isEmpty():
            break
        here = digits.filter(F.col("start") == start).drop("group").join(open_rows, "row")
        groups = here.groupBy("group", "digit").agg(F.min("name").alias("first"), F.count(F.lit(1)).alias("n"))
        split = cut_lineage(
            looked_up(here, groups.filter("n > 1"), ["group", "digit"], ["row"]).select("row", "first", "n", "ended"))
        finished.append(split.filter("ended").select(
            F.col("row").alias(ROW), F.col("first").alias("__first"), F.col("n").alias("__n")))
        open_rows = split.filter("not ended").select("row", F.col("first.row").alias("group"))
    if not finished:
        return base.withColumns({"keep_id": F.col(id_col), "group_size": F.lit(1).cast("long"), "kept": F.lit(True)})
    groups = reduce(DataFrame.unionByName, finished)
    return (
        base.join(groups, ROW, "left")
        .withColumns({
            "keep_id": F.when(F.col("__first").isNull(), F.col(id_col)).otherwise(F.col("__first.id")),
            "group_size": F.coalesce("__n", F.lit(1)).cast("long"),
            "kept": F.coalesce(F.col("__first.row") == F.col(ROW), F.lit(True)),
        })
        .drop("__first", "__n")
    )

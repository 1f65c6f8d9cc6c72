"""Repeated runs of lines, found by distributed prefix doubling in DataFrame functions only."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwise.llm.spans import LAST_ID, keyed_texts
from lendwise.llm.tables import stored

LEAST_CHARS = 40


PLACE = ("id", "print", "line")


def _named(windows: DataFrame, keys: list[str]) -> DataFrame:
    """Keep windows whose ``keys`` occur more than once and name each after its first occurrence."""
    groups = windows.groupBy(*keys).agg(F.min(F.struct(*PLACE)).alias("name"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    return windows.join(groups.drop("n"), keys)


def _shortest_windows(lines: DataFrame, least_chars: int) -> DataFrame:
    """Add ``windows``, pairs of ``line`` and ``lines``: the shortest run with ``least_chars`` characters that
    starts at each line and the shortest that ends there.

    Only the repeated lines are given, and no run reaches across a missing one. Together these
    windows cover exactly what all longer repeated runs cover.
    """
    document = Window.partitionBy("id", "print").orderBy("line")
    placed = lines.repartition("id", "print").dropDuplicates(PLACE).withColumns({
        "end": F.sum("chars").over(document), "block": F.col("line") - F.row_number().over(document)})
    block = Window.partitionBy("id", "print", "block")
    placed = placed.withColumn("start", F.col("end") - F.col("chars"))
    after = F.coalesce(
        F.min("line").over(block.orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, -least_chars)),
        F.when(F.max("end").over(block) - F.col("start") >= least_chars, F.max("line").over(block) + 1))
    before = F.coalesce(
        F.max("line").over(block.orderBy("end").rangeBetween(Window.unboundedPreceding, -least_chars)),
        F.when(F.col("end") - F.min("start").over(block) >= least_chars, F.min("line").over(block) - 1))
    return placed.withColumns({"after": after, "before": before}).select(*PLACE, "name", F.array_distinct(F.array(
        F.struct("line", (F.col("after") - F.col("line")).alias("lines")),
        F.struct((F.col("before") + 1).alias("line"), (F.col("line") - F.col("before")).alias("lines")))).alias("windows"))


def repeated_runs(texts: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """``(id, print, line, lines)``: runs of lines that also occur earlier and have ``least_chars`` characters.

    ``texts`` comes from ``keyed_texts``. Suffixes of the documents' line sequences are ranked by
    their first line, then by their first 2, 4, 8, ... lines: the rank of a longer beginning comes from
    the ranks of its two halves. A rank is the first place where the beginning occurs, so suffixes
    with one rank form an interval of the suffix array. A run of any length between two powers is
    ranked by the two beginnings that overlap in it. Beginnings that occur once drop out, and
    doubling ends when every run is ranked. The runs returned cover every line of all longer ones.
    """
    lines = texts.select("id", "print", F.posexplode(F.split("text", "\n")).alias("line", "words")).select(
        *PLACE, F.length("words").alias("chars"), F.xxhash64("words").alias("a"), F.crc32(F.col("words").cast("binary")).alias("b"))
    ranks = stored(_shortest_windows(_named(lines, ["a", "b"]), least_chars), "line-ranks")
    later = F.struct(*PLACE) > F.col("name")
    windows = ranks.select("id", "print", "name", F.explode("windows").alias("window")).select("id", "print", "name", "window.*")
    runs = [windows.filter((F.col("lines") == 1) & later).select(*PLACE, "lines")]
    wanted = stored(windows.filter("lines > 1").select(*PLACE, "lines").distinct(), "line-windows")
    longest = wanted.agg(F.max("lines")).first()[0] or 1
    level, size = ranks.select(*PLACE, "name"), 1

    def halves(starts: DataFrame) -> DataFrame:
        """Ranks ``a`` and ``b`` of the first and last ``size`` lines of windows."""
        last = level.select("id", "print", F.col("line").alias("last"), F.col("name").alias("b"))
        return (starts.join(level.withColumnRenamed("name", "a"), list(PLACE))
                .withColumn("last", F.col("line") + F.col("lines") - size).join(last, ["id", "print", "last"]).drop("last"))

    while size < longest:
        here = halves(wanted.filter((F.col("lines") > size) & (F.col("lines") <= 2 * size)))
        runs.append(stored(_named(here, ["a", "b", "lines"]).filter(later).select(*PLACE, "lines"), "line-runs"))
        if 2 * size < longest:
            doubled = halves(level.select(*PLACE, F.lit(2 * size).alias("lines")))
            level = stored(_named(doubled, ["a", "b"]).select(*PLACE, "name"), "line-ranks")
        size *= 2
    return reduce(DataFrame.unionByName, runs)


def line_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                    least_chars: int = LEAST_CHARS) -> DataFrame:
    """Documents without the runs of lines that occur earlier in the corpus.

    Earlier means in a document with a smaller id, or above in the same one. Runs of fewer than
    ``least_chars`` characters, such as blank lines or closing brackets, stay. Returns ``doc_id``, the
    remaining ``text``, ``n_lines`` and ``n_removed``. Rows without an id come last; of wholly equal rows
    with one id all are treated alike. Null and empty texts are one empty line.
    """
    texts = keyed_texts(docs, text_col, id_col)
    lines, until = F.split("text", "\n"), F.col("line") + F.col("lines")
    here = Window.partitionBy("id", "print").orderBy("line", "until")
    # Runs that touch or overlap become one span, so a document's spans never outnumber its lines.
    spans = repeated_runs(texts, least_chars).withColumn("until", until).select("id", "print", "line", "until").withColumn(
        "reached", F.max("until").over(here.rowsBetween(Window.unboundedPreceding, -1)))
    spans = spans.withColumn("span", F.count_if(F.col("reached").isNull() | (F.col("line") > F.col("reached"))).over(
        here.rowsBetween(Window.unboundedPreceding, 0)))
    removed = (
        spans.groupBy("id", "print", "span").agg(F.min("line").alias("line"), F.max("until").alias("until"))
        .groupBy("id", "print").agg(F.array_sort(F.collect_list(F.struct("line", "until"))).alias("removed"))
    )
    # What stays lies between the end of one span and the start of the next.
    ends = F.concat(F.array(F.lit(0)), F.col("removed.until"))
    starts = F.concat(F.col("removed.line"), F.array(F.size(lines)))
    kept = F.flatten(F.zip_with(ends, starts, lambda end, start: F.slice(lines, end + 1, start - end)))
    gone = F.aggregate("removed", F.lit(0), lambda n, span: n + span["until"] - span["line"])
    return texts.join(removed, ["id", "print"], "left").select(
        F.when(F.col("id") != LAST_ID, F.col("id")).alias("doc_id"),
        F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(gone, F.lit(0)).cast("long").alias("n_removed"),
    )

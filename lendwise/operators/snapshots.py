"""Latest-row selection: merging repeated and re-delivered snapshots.

The ``row_number() == 1`` window lets Spark insert a partial group limit before
the shuffle, so a key with many copies is reduced map-side and never lands in
one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first row by ``order`` (e.g. newest first)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def latest_loans(loans: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per loan ``id``: the snapshot with the greatest ``loaded_at``.

    Rows sharing ``id`` and ``loaded_at`` are copies, so no further tie rule is
    needed. ``columns`` prunes the row before the shuffle.
    """
    if columns is not None:
        keep = list(dict.fromkeys(["id", "loaded_at", *columns]))
        loans = loans.select(*keep)
    return latest_per_key(loans, ["id"], [F.col("loaded_at").desc()])


def yearly_versions(loans: DataFrame) -> DataFrame:
    """Every row that was its loan's newest at the start of some year, with the years ``known_from`` to ``known_to``.

    ``known_to`` is null for a loan's last row. Years begin at midnight UTC. One pass over the
    deliveries gives the loan table as it was known at every such date.
    """
    year = F.year(F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("loaded_at") / 86_400_000_000).cast("int")))
    newest = latest_per_key(loans.withColumn("_year", year), ["id", "_year"], [F.col("loaded_at").desc()])
    later = F.lead("_year").over(Window.partitionBy("id").orderBy("_year"))
    return newest.withColumns({"known_from": F.col("_year") + 1, "known_to": later}).drop("_year")


def _row_fingerprint(df: DataFrame, exclude: Sequence[str]) -> Column:
    cols = [c for c in df.columns if c not in exclude]
    parts: list[Column] = []
    for c in cols:
        parts.extend([F.col(c), F.col(c).isNull()])
    return F.xxhash64(*parts)


def latest_loan_snapshot(loans: DataFrame, uncompared: Sequence[str] = ()) -> DataFrame:
    """One current row per loan id, all columns unchanged; fails on conflicting copies.

    Different rows with the same id and time contradict each other, whether they are the newest or
    not, and the job raises. They show as two row fingerprints in one hash aggregate per id and
    time, which comes down to a single row with the first such id, so no loan moves for the check.
    The newest row comes from the window of :func:`latest_per_key`, which reduces an id with
    any number of deliveries before the shuffle; rows without a time come last, ties among them in
    the order of their fingerprints. Columns named in ``uncompared`` may differ between copies; the copy with
    the greatest values of them is taken.
    """
    tagged = loans.withColumn("_fp", _row_fingerprint(loans, exclude=uncompared))
    conflict = (
        tagged.filter(F.col("loaded_at").isNotNull()).groupBy("id", "loaded_at")
        .agg((F.min("_fp") != F.max("_fp")).alias("_differs")).filter("_differs")
        .agg(F.count(F.lit(1)).alias("_conflicts"), F.min("id").alias("_conflict_id"))
    )
    newest = latest_per_key(tagged, ["id"], [F.col("loaded_at").desc_nulls_last(), F.col("_fp"), *[F.col(c).desc_nulls_last() for c in uncompared]])
    message = F.concat(F.lit("conflicting snapshots for loan id "), F.coalesce(F.col("_conflict_id").cast("string"), F.lit("null")))
    checked = newest.crossJoin(F.broadcast(conflict)).withColumn(
        "_ok", F.when(F.col("_conflicts") > 0, F.raise_error(message)).otherwise(F.lit(True)))
    return checked.filter(F.col("_ok").isNotNull()).select(*loans.columns)


def upsert_latest(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge ``updates`` into ``current`` by id: a newer ``loaded_at`` replaces an
    older one, an older late arrival never does, and repeats change nothing.

    Columns that only one side has are kept, null in the other's rows. Rows of one id and time that
    differ in a shared column contradict each other, and the job fails.
    """
    shared = set(current.columns) & set(updates.columns)
    both = current.unionByName(updates, allowMissingColumns=True)
    return latest_loan_snapshot(both, uncompared=[c for c in both.columns if c not in shared])

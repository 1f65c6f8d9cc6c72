"""Yield series: cleaning, daily interpolation and the as-of risk-free rate.

Loans look up two series only. Their daily grid is bounded by calendar days (a
few thousand rows per series and decade), not by the loan count or the number of
other series, so it is broadcast to the loan side and the backward as-of lookup becomes an equi-join: a dense daily grid
holds a row for every day, and capping the issue date at the series' last day
makes "latest day not after the issue date" an exact key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwise.functions.parsing import term_series

DEFAULT_RATE = 0.02
SERIES_36 = "GS3"
SERIES_60 = "GS5"


def load_rate_series(observations: DataFrame, series_col: str = "series",
                     date_col: str = "observation_date", value_col: str = "value") -> DataFrame:
    """Clean long table ``(series, observation_date, rate)`` in percent.

    Values are trimmed and read as decimals; '.', empty or unparsable text is
    null. Rows without a series or a readable date are dropped. Exact repeats
    collapse; two different values for one series and date fail the job.
    """
    rows = observations.select(
        F.col(series_col).alias("series"),
        F.col(date_col).try_cast("date").alias("observation_date"),
        F.trim(F.col(value_col).cast("string")).try_cast("double").alias("rate"),
    ).filter(F.col("series").isNotNull() & F.col("observation_date").isNotNull())
    grouped = rows.groupBy("series", "observation_date").agg(
        F.min("rate").alias("rate"),
        F.max("rate").alias("_max"),
        F.count("rate").alias("_n_values"),
        F.count(F.lit(1)).alias("_n_rows"),
    )
    conflict = (F.col("rate") != F.col("_max")) | (
        (F.col("_n_values") > 0) & (F.col("_n_values") < F.col("_n_rows"))
    )
    checked = grouped.withColumn(
        "_ok",
        F.when(conflict, F.raise_error(F.concat(F.lit("conflicting yield values for "), F.col("series"),
                                                 F.lit(" on "), F.col("observation_date").cast("string"))))
        .otherwise(F.lit(True)),
    )
    return checked.filter(F.col("_ok").isNotNull()).select("series", "observation_date", "rate")


def read_rate_csv(spark: SparkSession, path: str, series: str, value_col: str | None = None) -> DataFrame:
    """A yield CSV as raw observations ``(series, observation_date, value)``.

    Headers are trimmed and lower-cased; the date column is ``observation_date``
    or ``date``; the value column is ``value_col`` when given, else the series
    name, else the first other column. Bad dates are dropped.
    """
    raw = spark.read.option("header", True).csv(path)
    renamed = raw.toDF(*[c.strip().lower() for c in raw.columns])
    date_name = next((c for c in renamed.columns if c in ("observation_date", "date")), None)
    if date_name is None:
        raise ValueError(f"no date column in {path}")
    wanted = (value_col or series).strip().lower()
    if wanted in renamed.columns:
        value_name = wanted
    else:
        others = [c for c in renamed.columns if c != date_name]
        if not others:
            raise ValueError(f"no value column in {path}")
        value_name = others[0]
    dated = renamed.select(
        F.lit(series).alias("series"),
        F.try_to_date(F.trim(F.col(date_name))).alias("observation_date"),
        F.col(value_name).alias("value"),
    )
    return dated.filter(F.col("observation_date").isNotNull())


def daily_rate_grid(series: DataFrame) -> DataFrame:
    """One row per series and calendar day from its first to last observation.

    Between consecutive non-null observations the rate is linear in days; days
    before the first non-null rate are null, and days after the last take it.
    """
    bounds = series.groupBy("series").agg(
        F.min("observation_date").alias("first_day"), F.max("observation_date").alias("last_day")
    )
    known = series.filter(F.col("rate").isNotNull())
    w = Window.partitionBy("series").orderBy("observation_date")
    segments = known.withColumn("next_day", F.lead("observation_date").over(w)).withColumn(
        "next_rate", F.lead("rate").over(w)
    ).join(bounds, "series")
    # Each known point covers the days up to the next known point (exclusive);
    # the last one covers the days up to the series' last day.
    seg_end = F.coalesce(F.date_sub(F.col("next_day"), 1), F.col("last_day"))
    filled = segments.select(
        "series", "observation_date", "rate", "next_day", "next_rate",
        F.explode(F.sequence(F.col("observation_date"), seg_end)).alias("day"),
    ).select(
        "series",
        "day",
        F.when(
            F.col("next_day").isNull(), F.col("rate")
        ).otherwise(
            F.col("rate")
            + (F.col("next_rate") - F.col("rate"))
            * F.datediff(F.col("day"), F.col("observation_date"))
            / F.datediff(F.col("next_day"), F.col("observation_date"))
        ).alias("rate"),
    )
    first_known = known.groupBy("series").agg(F.min("observation_date").alias("first_known"))
    leading = bounds.join(first_known, "series", "left").filter(
        F.col("first_known").isNull() | (F.col("first_known") > F.col("first_day"))
    ).select(
        "series",
        F.explode(F.sequence(
            F.col("first_day"),
            F.coalesce(F.date_sub(F.col("first_known"), 1), F.col("last_day")),
        )).alias("day"),
        F.col("first_known"),
    ).filter(F.col("first_known").isNull() | (F.col("day") < F.col("first_known"))).select(
        "series", "day", F.lit(None).cast("double").alias("rate")
    )
    return filled.unionByName(leading)


def asof_risk_free_rate(loans: DataFrame, series: DataFrame, issue_col: str = "issue_date",
                        term_col: str = "term", out_col: str = "risk_free_rate",
                        series_36: str = SERIES_36, series_60: str = SERIES_60,
                        default_rate: float = DEFAULT_RATE) -> DataFrame:
    """Add the term's yield on the issue date (backward as-of, inclusive), over 100.

    No series for the term, no date, a date before the series starts, or a
    null rate give ``default_rate``.
    """
    used = series.filter(F.col("series").isin(series_36, series_60))
    side = F.broadcast(daily_rate_grid(used))
    last_days = F.broadcast(used.groupBy("series").agg(F.max("observation_date").alias("_last_day")))
    keyed = loans.withColumn("_series", term_series(term_col, series_36, series_60)).join(
        last_days.withColumnRenamed("series", "_series"), "_series", "left"
    ).withColumn(
        "_day", F.when(F.col(issue_col).isNotNull(), F.least(F.col(issue_col), F.col("_last_day")))
    )
    looked = keyed.join(
        side.select(F.col("series").alias("_series"), F.col("day").alias("_day"), F.col("rate").alias("_rate")),
        ["_series", "_day"],
        "left",
    )
    return looked.withColumn(
        out_col, F.coalesce(F.col("_rate") / 100.0, F.lit(default_rate))
    ).drop("_series", "_day", "_rate", "_last_day")


def rate_spread(loans: DataFrame, rate_col: str = "int_rate", rf_col: str = "risk_free_rate",
                out_col: str = "int_rate_spread") -> DataFrame:
    """``int_rate - risk_free_rate``; the rate is first divided by 100 when its
    mean over all rows exceeds 1 (i.e. it is in percent)."""
    mean_rate = loans.select(F.avg(rate_col)).first()[0]
    in_percent = mean_rate is not None and mean_rate > 1
    r = F.col(rate_col) / 100.0 if in_percent else F.col(rate_col)
    return loans.withColumn(out_col, r - F.col(rf_col))

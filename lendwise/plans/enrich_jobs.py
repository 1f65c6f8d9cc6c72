"""Preprocessed loans enriched with rates, returns and weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.operators import cleaning, rates, returns
from lendwise.operators.categories import CATEGORY_COLUMNS, encode_categories
from lendwise.operators.portfolio import return_profile
from lendwise.operators.weights import cost_weights
from lendwise.plans.return_jobs import rate_series, refresh_store
from lendwise.session import stored_table
from lendwise.sources.tables import IRR_CACHE, read_loans, read_table


def enrich(processed: DataFrame, series: DataFrame, store: DataFrame) -> DataFrame:
    """Add ``risk_free_rate``, ``actual_irr``, ``int_rate_spread`` and ``sample_weight``.

    ``actual_irr`` is the stored value for the id when the store has a usable
    one, else the row's own realized IRR. No row is dropped. The rows with
    rates and returns are written once, as Parquet, before the table-wide
    scalars (mean rate, median amount, mean weight) are taken, so the costly
    return expression runs once and later reads take only their columns.
    """
    with_rf = rates.asof_risk_free_rate(processed, series)
    stored = returns.latest_irr_per_key(store).select("id", F.col("actual_irr").alias("_stored_irr"))
    # The stored value wins, so the root search runs only on rows without one.
    with_irr = returns.realized_irr(with_rf.join(stored, "id", "left"), prefer="_stored_irr").drop("_stored_irr")
    base = stored_table(with_irr, "enriched")
    spread = rates.rate_spread(base)
    return cost_weights(spread)


def enriched_loans(spark: SparkSession, folder: str, write_store: bool = True) -> DataFrame:
    """Preprocessed labeled loans, enriched and stored once in the shared folder.

    With ``write_store`` the IRR store is refreshed first, and its new version gives the returns, so
    none is solved twice.
    """
    store = refresh_store(spark, folder)[1] if write_store else read_table(spark, folder, IRR_CACHE)
    processed = cleaning.preprocess(read_loans(spark, folder))
    return enrich(processed, rate_series(spark, folder), store)


def enrich_loans_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned labeled loans with risk-free rate, realized IRR, spread and weight."""
    return enriched_loans(spark, folder).select(
        "id", "target", "issue_date", "risk_free_rate", "actual_irr", "int_rate_spread", "sample_weight"
    )


def cost_weights_job(spark: SparkSession, folder: str) -> DataFrame:
    """Default-penalizing training weights over the cleaned labeled loans."""
    processed = cleaning.preprocess(read_loans(spark, folder))
    return cost_weights(processed).select("id", "target", "sample_weight")


def irr_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the IRR store and profile realized IRR over the enriched loans."""
    enriched = enriched_loans(spark, folder)
    return return_profile(enriched, "actual_irr")


def encode_categories_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ordinal codes of the four loan category columns, fitted on all raw rows."""
    loans = read_loans(spark, folder)
    narrow = loans.select("id", "loaded_at", *CATEGORY_COLUMNS).distinct()
    return encode_categories(narrow, fit_on=loans.select(*CATEGORY_COLUMNS))

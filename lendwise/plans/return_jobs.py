"""Jobs for realized returns, the IRR store and yield series."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.functions.parsing import parse_month, parse_percent, parse_term
from lendwise.operators import monitoring, rates, returns
from lendwise.operators.portfolio import excess_return_by_group, return_profile
from lendwise.operators.snapshots import latest_loans
from lendwise.session import cut_lineage, new_run_dir, stored_table
from lendwise.sources.tables import IRR_CACHE, RATE_OBSERVATIONS, read_loans, read_table
from lendwise.sources.versions import read_current, write_version

IRR_INPUTS = ["loan_status", "issue_d", "last_pymnt_d", "funded_amnt", "installment", "total_pymnt"]


def current_loans(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    return latest_loans(read_loans(spark, folder), columns)


def rate_series(spark: SparkSession, folder: str) -> DataFrame:
    return rates.load_rate_series(read_table(spark, folder, RATE_OBSERVATIONS))


def cashflow_terms_job(spark: SparkSession, folder: str) -> DataFrame:
    """Months on book, cent-rounded amounts and eligibility of each current loan."""
    terms = returns.cashflow_terms(current_loans(spark, folder, IRR_INPUTS))
    return terms.select("id", "n_months", "principal", "installment", "total_paid", "eligible")


def realized_irr_job(spark: SparkSession, folder: str) -> DataFrame:
    """Annualized realized IRR of each current loan (null when not closed)."""
    loans = current_loans(spark, folder, IRR_INPUTS)
    return returns.realized_irr(loans).select("id", "actual_irr")


def irr_distinct_terms_job(spark: SparkSession, folder: str) -> DataFrame:
    """IRR solved once per distinct (principal, installment, months, total paid)."""
    terms = returns.cashflow_terms(current_loans(spark, folder, IRR_INPUTS))
    return returns.irr_distinct_terms(terms)


def loan_surrogate_key_job(spark: SparkSession, folder: str) -> DataFrame:
    """64-bit key per snapshot from the fields that fix its realized return."""
    keyed = returns.loan_surrogate_key(read_loans(spark, folder))
    return keyed.select("id", "loaded_at", "irr_key").distinct()


def latest_irr_per_key_job(spark: SparkSession, folder: str) -> DataFrame:
    """The stored IRR table reduced to one usable value per loan id."""
    return returns.latest_irr_per_key(read_table(spark, folder, IRR_CACHE))


def current_store(spark: SparkSession, folder: str, store: str) -> DataFrame:
    """The current version of the return store, or the delivered table before the first."""
    current = read_current(spark, store)
    return read_table(spark, folder, IRR_CACHE) if current is None else current


def refresh_store(spark: SparkSession, folder: str, force_recompute: bool = False,
                  store: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Compute per-loan IRRs with the store and write its next version.

    Returns ``(per_loan, new_version)``. ``store`` is the folder of the versions; a later refresh of the same
    store starts from this one's result. By default it is new, and the delivered table is read.
    """
    store = store or new_run_dir(spark, "irr_store")
    per_loan, new_store = returns.irr_with_store(
        current_loans(spark, folder, IRR_INPUTS), current_store(spark, folder, store), force_recompute)
    # The store keeps only non-null values, and Catalyst would push that filter
    # below the projection, running the root search once in the filter and again
    # in the projection. Reading the per-loan values from a persisted copy runs
    # it once; a lost block is recomputed from lineage.
    per_loan.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        written = write_version(new_store.withColumn("written_at", F.current_timestamp()), store)
    finally:
        per_loan.unpersist()
    return per_loan, written


def irr_store_refresh_job(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Fill IRRs from the store, compute the rest, write the new store and return it."""
    _per_loan, written = refresh_store(spark, folder, store=store)
    return written.select("id", "actual_irr")


def audit_irr_store_job(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Check every stored return against a fresh computation and write the corrected store as its next version."""
    store = store or new_run_dir(spark, "irr_store")
    loans = current_loans(spark, folder, IRR_INPUTS)
    audit = stored_table(returns.audit_irr_store(current_store(spark, folder, store), loans), "irr_audit")
    corrected = audit.filter("corrected_irr is not null").select("id", F.col("corrected_irr").alias("actual_irr"))
    write_version(corrected.withColumn("written_at", F.current_timestamp()), store)
    return audit


def load_rate_series_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw yield observations as a clean (series, observation_date, rate) table."""
    return rate_series(spark, folder)


def daily_rate_grid_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each yield series on a daily grid, linearly interpolated."""
    return rates.daily_rate_grid(rate_series(spark, folder))


def asof_risk_free_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each current loan's risk-free rate by backward as-of lookup on its issue date."""
    loans = current_loans(spark, folder, ["issue_d", "term"]).withColumn("issue_date", parse_month("issue_d"))
    out = rates.asof_risk_free_rate(loans, rate_series(spark, folder))
    return out.select("id", "risk_free_rate")


def rate_spread_job(spark: SparkSession, folder: str) -> DataFrame:
    """Interest rate over the risk-free rate for each current loan."""
    loans = current_loans(spark, folder, ["issue_d", "term", "int_rate"]).withColumns({
        "issue_date": parse_month("issue_d"),
        "int_rate": parse_percent("int_rate"),
    })
    with_rf = rates.asof_risk_free_rate(loans, rate_series(spark, folder))
    return rates.rate_spread(with_rf).select("id", "int_rate_spread")


def loan_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Per current loan: realized IRR, risk-free rate and amount invested
    (``loan_amnt``, else ``funded_amnt``)."""
    loans = current_loans(spark, folder, [*IRR_INPUTS, "term", "loan_amnt"])
    with_irr = returns.realized_irr(loans).withColumn("issue_date", parse_month("issue_d"))
    with_rf = rates.asof_risk_free_rate(with_irr, rate_series(spark, folder))
    out = with_rf.select(
        "id", "actual_irr", "risk_free_rate",
        F.coalesce(F.col("loan_amnt"), F.col("funded_amnt")).alias("amount"),
    )
    # Checkpointed: the IRR fold is the costly expression, and consumers
    # filter on it; reading the stored rows keeps those filters from re-running
    # it and keeps later plans small.
    return cut_lineage(out)


def return_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of realized IRR per grade over current loans."""
    loans = current_loans(spark, folder, [*IRR_INPUTS, "grade"])
    irr = returns.realized_irr(loans)
    return return_profile(irr, "actual_irr", group_cols=["grade"])


def vintage_pooled_return_job(spark: SparkSession, folder: str) -> DataFrame:
    """Money-weighted return of each issue month's whole book of current loans, total losses and open loans included."""
    return returns.vintage_pooled_return(current_loans(spark, folder, [*IRR_INPUTS, "out_prncp"]))


def approx_irr_quantiles_job(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate IRR percentiles per grade and term (mergeable sketches,
    rank error about 1/accuracy of the group size)."""
    loans = current_loans(spark, folder, [*IRR_INPUTS, "grade", "term"])
    irr = returns.realized_irr(loans).withColumn("term", parse_term("term"))
    qs = [0.05, 0.25, 0.50, 0.75, 0.95]
    agg = irr.groupBy("grade", "term").agg(
        F.count("actual_irr").alias("n"),
        F.percentile_approx("actual_irr", qs, accuracy).alias("_q"),
    ).filter(F.col("n") > 0)
    return agg.select("grade", "term", "n", *[F.col("_q")[i].alias(f"p{int(q * 100):02d}") for i, q in enumerate(qs)])


def vintage_excess_return_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per issue month and term of current loans: the realized return over the
    risk-free rate of the loan's term on its issue date -- the risk premium each
    vintage actually earned, with its spread, Sharpe ratio and the premium
    weighted by amount invested."""
    loans = current_loans(spark, folder, [*IRR_INPUTS, "term", "loan_amnt"])
    with_irr = returns.realized_irr(loans).withColumn("issue_date", parse_month("issue_d"))
    with_rf = rates.asof_risk_free_rate(with_irr, rate_series(spark, folder))
    rows = with_rf.select(
        F.trunc("issue_date", "month").alias("month"),
        parse_term("term").alias("term_months"),
        "actual_irr", "risk_free_rate",
        F.coalesce(F.col("loan_amnt"), F.col("funded_amnt")).alias("amount"),
    )
    return excess_return_by_group(rows, ["month", "term_months"])


def prepayment_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per issue month and term of current fully paid loans: how many were paid
    off before their term ended, and the mean months on book."""
    loans = current_loans(spark, folder, [*IRR_INPUTS, "term"])
    terms = returns.cashflow_terms(loans).withColumns({
        "issue_date": parse_month("issue_d"),
        "term_months": parse_term("term"),
    })
    return monitoring.prepayment_profile(terms)


def default_timing_job(spark: SparkSession, folder: str) -> DataFrame:
    """How the current loans of each grade and term default or pay off month by month, open loans included."""
    terms = returns.cashflow_terms(current_loans(spark, folder, [*IRR_INPUTS, "grade", "term"]))
    dated = terms.filter(parse_month("issue_d").isNotNull()).withColumn("term", parse_term("term"))
    return monitoring.default_timing(dated)


def reinvest_account_job(spark: SparkSession, folder: str) -> DataFrame:
    """Month by month, an account per grade that reinvests every payment in new loans of its grade."""
    return returns.reinvest_account(current_loans(spark, folder, [*IRR_INPUTS, "out_prncp", "grade"]))

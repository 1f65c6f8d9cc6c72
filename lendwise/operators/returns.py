"""Realized returns: cash-flow terms, the IRR job, and the stored-IRR table."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise.functions.columns import finite_or_null, round_half_even
from lendwise.functions.irr import annualized_irr, months_on_book, pooled_irr
from lendwise.functions.parsing import parse_month
from lendwise.operators.snapshots import latest_per_key

TERMINAL_STATUSES = ("Fully Paid", "Charged Off", "Default")
TERM_KEYS = ["principal", "installment", "n_months", "total_paid"]


def total_paid_column(loans: DataFrame):
    """``total_pymnt``; only when that column is absent, principal + interest +
    recoveries received, with nulls as 0."""
    if "total_pymnt" in loans.columns:
        return F.col("total_pymnt")
    parts = [F.coalesce(F.col(c), F.lit(0.0)) for c in ("total_rec_prncp", "total_rec_int", "recoveries")
             if c in loans.columns]
    if not parts:
        raise ValueError("no total_pymnt column and none of its parts")
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total


def cashflow_terms(loans: DataFrame, issue_col: str = "issue_d", last_col: str = "last_pymnt_d",
                   dates_parsed: bool = False) -> DataFrame:
    """Add ``n_months``, cent-rounded ``principal``/``installment``/``total_paid``
    and ``eligible`` (closed status, positive principal and total, non-negative
    installment, at least one month)."""
    issue = F.col(issue_col) if dates_parsed else parse_month(issue_col)
    last = F.col(last_col) if dates_parsed else parse_month(last_col)
    df = loans.withColumns({
        "n_months": months_on_book(issue, last),
        "principal": round_half_even("funded_amnt"),
        "_inst": round_half_even("installment"),
        "total_paid": round_half_even(total_paid_column(loans)),
    })
    eligible = (
        F.col("loan_status").isin(*TERMINAL_STATUSES)
        & (F.col("principal") > 0)
        & (F.col("_inst") >= 0)
        & (F.col("total_paid") > 0)
        & (F.col("n_months") > 0)
    )
    df = df.withColumn("eligible", F.coalesce(eligible, F.lit(False)))
    return df.drop("installment").withColumnRenamed("_inst", "installment") if "installment" in loans.columns \
        else df.withColumnRenamed("_inst", "installment")


def realized_irr(loans: DataFrame, out_col: str = "actual_irr", keep_terms: bool = False,
                 prefer: str | None = None, **terms_kwargs) -> DataFrame:
    """Add ``actual_irr``: annualized realized IRR of eligible loans, else null.

    With ``prefer``, a non-null value of that column is taken instead and the
    root search runs only on the other rows (a stored result is never solved
    again). The original ``installment`` column is replaced by its
    cent-rounded value only when ``keep_terms`` is set; otherwise the helper
    columns are dropped and the input columns are unchanged.
    """
    original = loans.columns
    with_terms = cashflow_terms(loans.withColumn("_orig_inst", F.col("installment")), **terms_kwargs)
    out = with_irr_columns(with_terms, out_col, prefer)
    if keep_terms:
        return out.drop("_orig_inst")
    out = out.drop("installment").withColumnRenamed("_orig_inst", "installment")
    return out.select(*[c for c in original if c != out_col], out_col)


def with_irr_columns(terms: DataFrame, out_col: str = "actual_irr", prefer: str | None = None) -> DataFrame:
    """Add the annualized IRR of eligible rows of a :func:`cashflow_terms` frame.

    With ``prefer``, ``coalesce(prefer, irr)`` in one expression: coalesce
    evaluates its arguments in order, so the fold runs only where ``prefer``
    is null.
    """
    irr = F.when(F.col("eligible"), annualized_irr("principal", "installment", "n_months", "total_paid"))
    value = irr if prefer is None else F.coalesce(F.col(prefer), irr)
    return terms.withColumn(out_col, value)


def return_with_total_losses(irr: str = "actual_irr") -> Column:
    """The realized return, and -1 for a defaulted loan that never paid, which has none of its own."""
    lost = F.col("loan_status").isin("Charged Off", "Default") & (F.col("total_pymnt") == 0)
    return F.coalesce(F.col(irr), F.when(lost, F.lit(-1.0)))


def pooled_payments(loans: DataFrame, *groups: str) -> DataFrame:
    """Payments of whole books: sums per ``groups``, issue ``month`` and months on book ``n``.

    ``loans`` has one row per loan with ``loan_status``, ``issue_d``, ``last_pymnt_d``, ``funded_amnt``, ``installment``,
    ``total_pymnt`` and ``out_prncp``. Every loan takes its principal in month 0, pays what it paid by the
    schedule of its realized return, and is worth its outstanding principal in its last month on book: ``installments`` in
    months 1 to n-1, ``balloons`` and ``worth`` in month n, ``levels`` in each of n months. Loans without an issue date or
    a principal, or with a missing or negative amount, are left out. The table has at most one row per group and pair of months.
    """
    amounts = {c: finite_or_null(c) for c in ("funded_amnt", "installment", "total_pymnt", "out_prncp")}
    terms = cashflow_terms(loans.withColumns(amounts)).select(
        *groups, F.trunc(parse_month("issue_d"), "month").alias("month"), F.greatest("n_months", F.lit(1)).alias("n"),
        "principal", "installment", "total_paid", F.col("out_prncp").alias("worth"),
    ).filter("month is not null and principal > 0 and installment >= 0 and total_paid >= 0 and worth >= 0")
    balloon = F.col("total_paid") - F.col("installment") * (F.col("n") - 1)
    return terms.groupBy(*groups, "month", "n").agg(
        F.count(F.lit(1)).alias("n_loans"), F.count_if((F.col("total_paid") == 0) & (F.col("worth") == 0)).alias("n_total_loss"),
        F.sum("principal").alias("invested"), F.sum("total_paid").alias("received"), F.sum("worth").alias("worth"),
        F.sum(F.when(balloon > 0, F.col("installment")).otherwise(0.0)).alias("installments"),
        F.sum(F.when(balloon > 0, balloon).otherwise(0.0)).alias("balloons"),
        F.sum(F.when(balloon > 0, 0.0).otherwise(F.col("total_paid") / F.col("n"))).alias("levels"),
    )


def vintage_pooled_return(loans: DataFrame) -> DataFrame:
    """Money-weighted return of each issue month's whole book, from the payments of :func:`pooled_payments`.

    Loans that never paid count as losses, and open loans count at what is still owed.
    """
    payments = F.array_sort(F.collect_list(F.struct("n", "installments", "balloons", "levels", "worth")))
    months = pooled_payments(loans).groupBy("month").agg(
        F.sum("n_loans").alias("n_loans"), F.sum("n_total_loss").alias("n_total_loss"), F.sum("invested").alias("invested"),
        F.sum("received").alias("received"), F.sum("worth").alias("outstanding"), payments.alias("payments"))
    return months.withColumn("pooled_irr", pooled_irr(F.col("invested"), F.col("payments"))).drop("payments")


def reinvest_account(loans: DataFrame, start: float = 1000.0, every: str = "buy_all") -> DataFrame:
    """Month by month, an account per grade that puts every payment into new loans of its grade, and one for all loans.

    An account starts with ``start`` dollars in the month of its first loan. Each month it receives its share of
    what its loans pay, then spends all its cash on the loans issued that month in proportion to their principal; without
    any the cash waits. Returns ``account``, ``month``, ``received``, ``invested`` and ``cash`` at the month's end, without gaps.

    Payments are summed per grade, issue month and month of payment first, so an account is replayed
    from one row per pair of months, however many loans there are.
    """
    sums = pooled_payments(loans, "grade").withColumn("account", F.explode(F.array("grade", F.lit(every))))
    month = F.year("month") * 12 + F.month("month") - 1
    last = F.col("after") == F.col("n")
    paid = F.col("levels") + F.when(last, F.col("balloons") + F.col("worth")).otherwise(F.col("installments"))
    due = sums.select("account", month.alias("issued"), "n", "levels", "balloons", "worth", "installments", F.explode(F.sequence(F.lit(1), "n")).alias("after"))
    flows = due.groupBy("account", "issued", "after").agg(F.sum(paid).alias("amount")).unionByName(
        sums.groupBy("account", month.alias("issued")).agg(F.sum("invested").alias("amount")).withColumn("after", F.lit(0)))

    def replay(rows: pd.DataFrame) -> pd.DataFrame:
        first, end = rows["issued"].min(), (rows["issued"] + rows["after"]).max()
        received, cash, out = np.zeros(end - first + 1), start, []
        issued = dict(iter(rows.groupby("issued")))
        for at in range(first, end + 1):
            cash += received[at - first]
            spent = 0.0
            if at in issued:
                after, amount = issued[at]["after"].to_numpy(), issued[at]["amount"].to_numpy()
                spent, cash = cash, 0.0
                later = after > 0
                received[at - first + after[later]] += spent / amount[~later][0] * amount[later]
            out.append((rows["account"].iloc[0], dt.date(at // 12, at % 12 + 1, 1), received[at - first], spent, cash))
        return pd.DataFrame(out, columns=["account", "month", "received", "invested", "cash"])

    return flows.groupBy("account").applyInPandas(replay, "account string, month date, received double, invested double, cash double")


def irr_distinct_terms(terms: DataFrame) -> DataFrame:
    """Solve once per distinct (principal, installment, months, total paid) of
    eligible rows. ``terms`` is the output of :func:`cashflow_terms`."""
    distinct = terms.filter(F.col("eligible")).select(*TERM_KEYS, "eligible").distinct()
    return with_irr_columns(distinct).drop("eligible")


def realized_irr_by_distinct_terms(loans: DataFrame) -> DataFrame:
    """Realized IRR via the distinct-terms table joined back on the four keys.

    Worth it only when many loans share terms: the distinct step and the join
    add two shuffles. Ineligible loans stay null.
    """
    terms = cashflow_terms(loans)
    solved = irr_distinct_terms(terms)
    return terms.join(solved, on=TERM_KEYS, how="left").withColumn(
        "actual_irr", F.when(F.col("eligible"), F.col("actual_irr"))
    )


def latest_irr_per_key(store: DataFrame, key: str = "id") -> DataFrame:
    """One usable stored value per key: finite values only, newest ``written_at``,
    then the greatest value."""
    usable = store.withColumn("actual_irr", finite_or_null("actual_irr")).filter(
        F.col("actual_irr").isNotNull()
    )
    return latest_per_key(usable, [key], [F.col("written_at").desc(), F.col("actual_irr").desc()]).select(
        key, "actual_irr", "written_at"
    )


def refresh_irr_store(loan_irr: DataFrame, store: DataFrame, force_recompute: bool = False) -> tuple[DataFrame, DataFrame]:
    """Fill loan IRRs from the store and build the new store.

    ``loan_irr`` has one row per ``id`` with a freshly computed ``actual_irr``.
    Returns ``(per_loan, new_store)``: per loan, the stored value when one
    exists (unless ``force_recompute``), else the computed one; the new store
    holds every loan id with a non-null value plus every stored id that is not
    a loan id, keeping its stored value.
    """
    stored = latest_irr_per_key(store).select("id", F.col("actual_irr").alias("_stored"))
    joined = loan_irr.select("id", F.col("actual_irr").alias("_computed")).join(stored, "id", "left")
    value = F.col("_computed") if force_recompute else F.coalesce(F.col("_stored"), F.col("_computed"))
    per_loan = joined.select("id", value.alias("actual_irr"))
    kept = stored.join(loan_irr.select("id"), "id", "left_anti").select("id", F.col("_stored").alias("actual_irr"))
    new_store = per_loan.filter(F.col("actual_irr").isNotNull()).unionByName(kept)
    return per_loan, new_store


def irr_with_store(loans: DataFrame, store: DataFrame, force_recompute: bool = False,
                   **terms_kwargs) -> tuple[DataFrame, DataFrame]:
    """Per-loan realized IRR that reuses the store, and the new store.

    ``loans`` has one row per ``id`` with the return inputs. A loan with a
    usable stored value keeps it (unless ``force_recompute``) and is not
    solved; the others are solved. Returns ``(per_loan, new_store)`` as
    :func:`refresh_irr_store` defines them.
    """
    stored = latest_irr_per_key(store).select("id", F.col("actual_irr").alias("_stored"))
    joined = loans.join(stored, "id", "left")
    prefer = None if force_recompute else "_stored"
    per_loan = realized_irr(joined, prefer=prefer, **terms_kwargs).select("id", "actual_irr")
    kept = stored.join(loans.select("id"), "id", "left_anti").select("id", F.col("_stored").alias("actual_irr"))
    new_store = per_loan.filter(F.col("actual_irr").isNotNull()).unionByName(kept)
    return per_loan, new_store


STALE_DIFFERENCE = 1e-6


def audit_irr_store(store: DataFrame, loans: DataFrame) -> DataFrame:
    """Every id of the store with its stored and its fresh return, a ``verdict`` and the ``corrected_irr``.

    The verdict is the first that holds: ``unusable`` (no finite value is stored), ``orphan`` (not among ``loans``, which
    have one row per id), ``unconfirmed`` (the loan has no return), ``stale`` (the two differ by more than 1e-6), ``valid``.
    Orphans keep their stored value; all others take the fresh one.
    """
    fresh = realized_irr(loans).select("id", F.col("actual_irr").alias("fresh_irr"), F.lit(True).alias("_known"))
    stored = latest_irr_per_key(store).select("id", F.col("actual_irr").alias("stored_irr"))
    verdict = (
        F.when(F.col("stored_irr").isNull(), "unusable").when(F.col("_known").isNull(), "orphan")
        .when(F.col("fresh_irr").isNull(), "unconfirmed")
        .when(F.abs(F.col("stored_irr") - F.col("fresh_irr")) > STALE_DIFFERENCE, "stale").otherwise("valid")
    )
    return store.select("id").distinct().join(stored, "id", "left").join(fresh, "id", "left").select(
        "id", "stored_irr", "fresh_irr", verdict.alias("verdict"),
        F.when(F.col("_known").isNull(), F.col("stored_irr")).otherwise(F.col("fresh_irr")).alias("corrected_irr"))


SURROGATE_KEY_FIELDS = ["issue_d", "last_pymnt_d", "funded_amnt", "installment", "loan_status", "total_pymnt"]


def loan_surrogate_key(loans: DataFrame, out_col: str = "irr_key") -> DataFrame:
    """A 64-bit key from the fields that fix a loan's realized return.

    Each field is hashed together with its null marker, so null equals null and
    differs from every value. Fields missing from the table are skipped; with
    none present this is an error.
    """
    present = [c for c in SURROGATE_KEY_FIELDS if c in loans.columns]
    if not present:
        raise ValueError("none of the surrogate key fields is present")
    parts = []
    for c in present:
        parts.extend([F.col(c).isNull(), F.col(c)])
    return loans.withColumn(out_col, F.xxhash64(*parts))

"""Row-wise cleaning of raw loans: labels, parsed fields, ratios, flags,
never-happened imputation and removal of leaking columns.

Every function here is a narrow transformation (no shuffle), so the whole
preprocessing step is one stage from scan to write.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.functions.columns import as_flag
from lendwise.functions.parsing import parse_emp_length, parse_iso_date, parse_month, parse_percent, parse_term

GOOD_STATUS = "Fully Paid"
BAD_STATUS = "Charged Off"
NEVER_FILL = 9999.0
NEVER_MARKER = "mths_since"

# Columns kept through cleaning because realized returns are computed from them.
PROTECTED_FINANCE_COLUMNS = [
    "id", "member_id", "loan_status", "issue_d", "term", "int_rate", "installment", "grade",
    "sub_grade", "funded_amnt", "funded_amnt_inv", "total_pymnt", "total_rec_prncp",
    "total_rec_int", "recoveries", "collection_recovery_fee", "last_pymnt_d",
]

# Candidate columns to remove before modelling: identifiers and free text,
# post-origination outcomes, internal grades, redundant income and debt
# measures, sparse co-borrower details, near-constant columns and hardship or
# settlement details. Protected finance columns are exempt.
LEAKAGE_COLUMNS = [
    # identifiers and text
    "id", "member_id", "url", "desc", "emp_title", "title", "zip_code", "addr_state",
    "policy_code", "pymnt_plan", "issue_d_parsed", "earliest_cr_line_parsed",
    # known only after origination
    "roi_pct", "last_fico_range_high", "last_fico_range_low",
    "total_pymnt_inv", "total_pymnt", "total_rec_prncp", "total_rec_int",
    "total_rec_late_fee", "recoveries", "collection_recovery_fee",
    "last_pymnt_amnt", "last_pymnt_d", "next_pymnt_d", "last_credit_pull_d",
    "debt_settlement_flag", "out_prncp", "out_prncp_inv",
    # internal grades
    "grade", "sub_grade",
    # redundant measures
    "funded_amnt", "funded_amnt_inv", "fico_range_high",
    "annual_inc", "annual_inc_joint", "dti_joint", "monthly_inc",
    # sparse co-borrower details
    "sec_app_fico_range_low", "sec_app_fico_range_high",
    "sec_app_inq_last_6mths", "sec_app_mort_acc",
    "sec_app_open_acc", "sec_app_revol_util",
    "sec_app_open_act_il", "sec_app_num_rev_accts",
    "sec_app_chargeoff_within_12_mths", "sec_app_collections_12_mths_ex_med",
    "revol_bal_joint",
    # near-constant
    "acc_now_delinq", "delinq_amnt", "chargeoff_within_12_mths",
    # hardship and settlement
    "hardship_flag", "hardship_type", "hardship_reason", "hardship_status",
    "deferral_term", "hardship_amount", "hardship_start_date", "hardship_end_date",
    "payment_plan_start_date", "hardship_length", "hardship_dpd",
    "hardship_loan_status", "orig_projected_additional_accrued_interest",
    "hardship_payoff_balance_amount", "hardship_last_payment_amount",
    "settlement_status", "settlement_date",
]

# Raw inputs of the risk flags, removed once the flags exist.
FLAG_SOURCE_COLUMNS = ["application_type", "tax_liens", "pub_rec"]


def leakage_drop_list(columns: Sequence[str], extra: Sequence[str] = ()) -> list[str]:
    """Columns of ``columns`` to drop: the leakage list (plus ``extra``) minus
    protected finance columns; names are matched exactly."""
    candidates = set(LEAKAGE_COLUMNS) | set(extra)
    return [c for c in columns if c in candidates and c not in PROTECTED_FINANCE_COLUMNS]


def label_outcome(loans: DataFrame, status_col: str = "loan_status") -> DataFrame:
    """Keep loans whose status is exactly 'Charged Off' (target 1) or 'Fully Paid' (0)."""
    s = F.col(status_col)
    return loans.filter(s.isin(GOOD_STATUS, BAD_STATUS)).withColumn(
        "target", (s == BAD_STATUS).cast("byte")
    )


def parse_months(loans: DataFrame) -> DataFrame:
    """Add ``issue_date``, ``earliest_cr_date`` and ``last_pymnt_date``."""
    return loans.withColumns({
        "issue_date": parse_month("issue_d"),
        "earliest_cr_date": parse_month("earliest_cr_line"),
        "last_pymnt_date": parse_month("last_pymnt_d"),
    })


def with_issue_date(loans: DataFrame, source: str = "issue_d") -> DataFrame:
    """Add ``issue_date`` by the one form of date that holds for the whole table.

    Month text ('Dec-2015') holds if at least one value reads so, else ISO dates do; values in the
    other form are no dates. One aggregate decides before anything is parsed.
    """
    by_month = loans.select(F.max(parse_month(source).isNotNull())).first()[0]
    return loans.withColumn("issue_date", parse_month(source) if by_month else parse_iso_date(source))


def parse_units(loans: DataFrame) -> DataFrame:
    """Replace ``term``, ``int_rate`` and ``revol_util`` text by numbers in place."""
    return loans.withColumns({
        "term": parse_term("term"),
        "int_rate": parse_percent("int_rate"),
        "revol_util": parse_percent("revol_util"),
    })


def add_emp_length(loans: DataFrame) -> DataFrame:
    return loans.withColumn("emp_length_int", parse_emp_length("emp_length"))


def effective_income(loans: DataFrame) -> DataFrame:
    """Joint income and debt-to-income where present, else the individual values."""
    return loans.withColumns({
        "effective_annual_inc": F.coalesce(F.col("annual_inc_joint"), F.col("annual_inc")),
        "effective_dti": F.coalesce(F.col("dti_joint"), F.col("dti")),
    })


def credit_history_years(loans: DataFrame, issue_col: str = "issue_date",
                         first_credit_col: str = "earliest_cr_date") -> DataFrame:
    """Days from the first credit line to issue over 365.25; null if a date is null."""
    return loans.withColumn(
        "credit_hist_years", F.datediff(F.col(issue_col), F.col(first_credit_col)) / F.lit(365.25)
    )


def affordability_ratios(loans: DataFrame) -> DataFrame:
    """Installment over monthly income + 1 and amount over yearly income + 1,
    on individual income; a zero denominator gives null."""
    inc = F.col("annual_inc")
    return loans.withColumns({
        "installment_ratio": F.try_divide(F.col("installment"), inc / 12 + 1),
        "lti_ratio": F.try_divide(F.col("loan_amnt"), inc + 1),
    })


def risk_flags(loans: DataFrame) -> DataFrame:
    """Joint application, tax liens and public records as 1/0 flags; null stays null."""
    return loans.withColumns({
        "is_joint_app": as_flag(F.col("application_type") == "Joint App"),
        "has_tax_liens": as_flag(F.col("tax_liens") > 0),
        "has_pub_rec": as_flag(F.col("pub_rec") > 0),
    })


def never_columns(columns: Sequence[str]) -> list[str]:
    return [c for c in columns if NEVER_MARKER in c and not c.startswith("is_never_")]


def impute_never(loans: DataFrame) -> DataFrame:
    """For every months-since column: a was-null flag, then fill with 9999."""
    cols = never_columns(loans.columns)
    flags = {f"is_never_{c}": F.col(c).isNull().cast("byte") for c in cols}
    fills = {c: F.coalesce(F.col(c).cast("double"), F.lit(NEVER_FILL)) for c in cols}
    return loans.withColumns(flags).withColumns(fills)


def drop_leakage(loans: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Remove leaking, textual, redundant and sparse columns where present."""
    return loans.drop(*leakage_drop_list(loans.columns, extra))


def preprocess(loans: DataFrame, is_train: bool = True) -> DataFrame:
    """Raw loans to the cleaned, labeled loan table (one narrow stage).

    With ``is_train`` false, no rows are filtered and no label is added.
    """
    df = label_outcome(loans) if is_train else loans
    df = (
        df.transform(parse_months)
        .transform(parse_units)
        .transform(add_emp_length)
        .transform(effective_income)
        .transform(credit_history_years)
        .transform(affordability_ratios)
        .transform(risk_flags)
        .transform(impute_never)
    )
    df = df.drop("earliest_cr_date", "last_pymnt_date")
    return drop_leakage(df, extra=FLAG_SOURCE_COLUMNS)


VALID_TERMS = (36, 60)


def validation_reason(loans: DataFrame) -> DataFrame:
    """Add ``reason``: the first failed key-field check, or null for a clean row."""
    term = parse_term("term")
    rate = parse_percent("int_rate")
    amount_bad = (
        F.col("funded_amnt").isNull() | F.col("installment").isNull() | (F.col("funded_amnt") <= 0)
    )
    reason = (
        F.when(F.col("loan_status").isNull(), F.lit("status_missing"))
        .when(parse_month("issue_d").isNull(), F.lit("issue_date_invalid"))
        .when(term.isNull() | ~term.isin(*VALID_TERMS), F.lit("term_invalid"))
        .when(rate.isNull(), F.lit("rate_invalid"))
        .when(amount_bad, F.lit("amount_invalid"))
    )
    return loans.withColumn("reason", reason)


def split_valid(loans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows without ``reason``, failing rows with ``reason``)."""
    tagged = validation_reason(loans)
    clean = tagged.filter(F.col("reason").isNull()).drop("reason")
    bad = tagged.filter(F.col("reason").isNotNull())
    return clean, bad

"""Monitoring cuts of the loan book: score calibration by vintage and
concentration by state.

Both reduce to a grouped aggregate whose keys have few values (model x month,
state x grade). The partial aggregate runs before the shuffle, so a hot month
or state adds one row per map task, not its loans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwise.operators.portfolio import latest_scores


def newest_known_scores(scores: DataFrame) -> DataFrame:
    """One ``(model, id, prob)`` per scored loan and model: the newest score,
    kept only when its probability is known."""
    return latest_scores(scores.select("model", "id", "prob", "scored_at")).filter(
        F.col("prob").isNotNull()).select("model", "id", "prob")


def score_drift(scores: DataFrame, labeled: DataFrame) -> DataFrame:
    """Per model and issue month: scored finished loans, mean predicted default
    probability, realized default rate, their gap and the Brier score.

    ``labeled`` holds one row per loan with ``id``, ``target`` (0/1) and
    ``issue_date``. A widening gap between predicted and realized defaults
    over recent vintages is the signal to refit a model.
    """
    loans = labeled.select("id", "target", F.trunc("issue_date", "month").alias("month"))
    target = F.col("target").cast("double")
    return newest_known_scores(scores).join(loans, "id").groupBy("model", "month").agg(
        F.count(F.lit(1)).alias("n_loans"),
        F.avg("prob").alias("mean_prob"),
        F.avg(target).alias("default_rate"),
        F.avg(F.pow(F.col("prob") - target, 2.0)).alias("brier"),
    ).withColumn("calibration_gap", F.col("mean_prob") - F.col("default_rate")).select(
        "model", "month", "n_loans", "mean_prob", "default_rate", "calibration_gap", "brier"
    )


def state_concentration(labeled: DataFrame) -> DataFrame:
    """Per borrower state and grade: loans, funded amount, its share of all
    funded amount, and the default rate.

    ``labeled`` holds one row per finished loan with ``addr_state``, ``grade``,
    ``funded_amnt`` and ``target``. Null state or grade is its own group; a
    null funded amount counts as nothing funded. The share is taken over the
    grouped table (states are two-letter codes), never over the loans.
    """
    funded = F.coalesce(F.col("funded_amnt"), F.lit(0.0))
    groups = labeled.groupBy("addr_state", "grade").agg(
        F.count(F.lit(1)).alias("n_loans"),
        F.sum(funded).alias("funded_amount"),
        F.avg(F.col("target").cast("double")).alias("default_rate"),
    )
    total = F.sum("funded_amount").over(Window.partitionBy())
    return groups.withColumn(
        "funded_share", F.when(total > 0, F.col("funded_amount") / total)
    ).select("addr_state", "grade", "n_loans", "funded_amount", "funded_share", "default_rate")


def loss_given_default(labeled: DataFrame) -> DataFrame:
    """Per issue month and grade of charged-off loans: defaults, exposure at
    charge-off, recoveries net of collection fees, and the share of exposure
    lost.

    ``labeled`` holds one row per finished loan with ``issue_date``, ``grade``,
    ``target``, ``funded_amnt``, ``total_rec_prncp``, ``recoveries`` and
    ``collection_recovery_fee``. Exposure is funded principal not repaid,
    never below 0; missing amounts count as 0. The loss share is
    ``(exposure - net recovery) / exposure`` over the group, null without
    exposure. Null grade is its own group.
    """
    def amount(c: str):
        return F.coalesce(F.col(c), F.lit(0.0))

    exposure = F.greatest(F.lit(0.0), amount("funded_amnt") - amount("total_rec_prncp"))
    net = amount("recoveries") - amount("collection_recovery_fee")
    groups = labeled.filter(F.col("target") == 1).groupBy(
        F.trunc("issue_date", "month").alias("month"), "grade"
    ).agg(
        F.count(F.lit(1)).alias("n_defaults"),
        F.sum(exposure).alias("exposure"),
        F.sum(net).alias("net_recovery"),
    )
    return groups.withColumn(
        "loss_given_default",
        F.when(F.col("exposure") > 0, (F.col("exposure") - F.col("net_recovery")) / F.col("exposure")),
    )


def prepayment_profile(terms: DataFrame) -> DataFrame:
    """Per issue month and term of fully paid loans: loans, loans paid off
    before their term ended, that share, and mean months on book.

    ``terms`` holds one row per loan with ``loan_status``, ``issue_date``,
    ``term_months`` and ``n_months`` (months on book, 0 when unknown). A loan
    whose months on book or term is unknown counts in ``n_paid`` only. Early
    payoff shortens a loan's cash flows, which is why realized returns differ
    from the quoted rate.
    """
    on_book = F.when(F.col("n_months") > 0, F.col("n_months"))
    early = on_book < F.col("term_months")
    paid = terms.filter((F.col("loan_status") == "Fully Paid") & F.col("issue_date").isNotNull())
    groups = paid.groupBy(F.trunc("issue_date", "month").alias("month"), "term_months").agg(
        F.count(F.lit(1)).alias("n_paid"),
        F.count(F.when(early, F.lit(True))).alias("n_prepaid"),
        F.count(early).alias("_known"),
        F.avg(on_book).alias("mean_months_on_book"),
    )
    return groups.select(
        "month", "term_months", "n_paid", "n_prepaid",
        F.when(F.col("_known") > 0, F.col("n_prepaid") / F.col("_known")).alias("prepaid_share"),
        "mean_months_on_book",
    )


#: How a loan has ended, by its status; loans of other statuses take no part.
ENDED_AS = {"Charged Off": "defaulted", "Default": "defaulted", "Fully Paid": "paid", "Current": "open", "In Grace Period": "open",
            "Late (16-30 days)": "open", "Late (31-120 days)": "open"}


def default_timing(terms: DataFrame) -> DataFrame:
    """How the loans of each grade and term end, month by month on book.

    ``terms`` has ``grade``, ``term``, ``loan_status`` and ``n_months``. ``cum_default`` and ``cum_paid`` are the shares that have defaulted
    or paid off by a month when both compete: each month's endings are set against the loans still observed then, so
    open loans count for as long as they were seen. Loans are counted per group and month first; what
    follows runs over one row per month.
    """
    ended = F.element_at(F.create_map(*[F.lit(x) for pair in ENDED_AS.items() for x in pair]), F.col("loan_status"))
    key = F.struct(F.col("grade"), F.col("term"))
    counts = terms.withColumn("_ended", ended).filter("_ended is not null").groupBy(key.alias("_key"), F.col("n_months").alias("month")).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("_ended") == "defaulted").alias("defaults"), F.count_if(F.col("_ended") == "paid").alias("payoffs"))
    gaps = counts.groupBy("_key").agg(F.max("month").alias("_last")).select("_key", F.explode(F.sequence(F.lit(0), "_last")).alias("month"))
    every = gaps.unionByName(counts, allowMissingColumns=True).groupBy("_key", "month").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("_n", "defaults", "payoffs")])
    months = Window.partitionBy("_key").orderBy("month")
    so_far, before = months.rowsBetween(Window.unboundedPreceding, 0), months.rowsBetween(Window.unboundedPreceding, -1)
    rows = every.withColumn("at_risk", F.sum("_n").over(months.rowsBetween(0, Window.unboundedFollowing)))
    rows = rows.withColumn("_left", F.coalesce(F.product(1 - (F.col("defaults") + F.col("payoffs")) / F.col("at_risk")).over(before), F.lit(1.0)))
    return rows.select(
        "_key.grade", "_key.term", "month", "at_risk", "defaults", "payoffs",
        *[F.sum(F.col("_left") * F.col(c) / F.col("at_risk")).over(so_far).alias(name) for c, name in (("defaults", "cum_default"), ("payoffs", "cum_paid"))])

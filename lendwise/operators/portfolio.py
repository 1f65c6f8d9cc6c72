"""Portfolio evaluation: aligning scores with outcomes, top-fraction metrics,
the approval sweep and the buy-everything benchmark.

"Top fraction k" means the ``floor(N * k)`` lowest-risk loans of a model, in
the order of ``(prob, id)``; ranks come from :func:`exact_rank`, which spreads
every model's rows over many tasks. Metrics are conditional aggregates over all
ranked rows, so each model gets a row even when nothing is selected.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwise.operators.ranking import exact_rank, running_sums
from lendwise.session import cut_lineage
from lendwise.operators.snapshots import latest_per_key

SWEEP_STEPS = 80
MIN_SELECTED = 10


def sweep_rates(steps: int = SWEEP_STEPS) -> list[float]:
    """Approval rates 0.01, 0.02, ... in double arithmetic, as the sweep uses them."""
    return [0.01 + i * 0.01 for i in range(steps)]


def latest_scores(scores: DataFrame) -> DataFrame:
    """Per (model, id), the score row with the greatest ``scored_at``; ties take
    the lower known probability."""
    return latest_per_key(scores, ["model", "id"], [F.col("scored_at").desc(), F.col("prob").asc_nulls_last()])


def align_predictions(scores: DataFrame, loan_returns: DataFrame) -> DataFrame:
    """Evaluation rows ``(model, id, prob, actual_irr, risk_free_rate, amount)``.

    Keeps ids with a non-null probability under every model present in
    ``scores`` and with a non-null return and amount in ``loan_returns`` (one row
    per id). The newest score per (id, model) is a ``max`` aggregate (ties on
    ``scored_at`` take the lower known probability), so an id scored any number
    of times is reduced map-side. The completeness count then sees at most one
    row per model and id, and its id partitioning is reused by the join to the
    loans.
    """
    n_models = scores.select(F.countDistinct("model")).first()[0]
    newest = scores.groupBy("id", "model").agg(
        F.max(F.struct(F.col("scored_at"), (-F.col("prob")).alias("neg_prob"))).alias("_newest")
    )
    scored = newest.select("model", "id", (-F.col("_newest.neg_prob")).alias("prob")).filter(
        F.col("prob").isNotNull()
    ).withColumn(
        "_models", F.count(F.lit(1)).over(Window.partitionBy("id"))
    ).filter(F.col("_models") == n_models)
    usable = loan_returns.filter(F.col("actual_irr").isNotNull() & F.col("amount").isNotNull()).select(
        "id", "actual_irr", "risk_free_rate", "amount"
    )
    return scored.join(usable, "id").select(
        "model", "id", "prob", "actual_irr", "risk_free_rate", "amount"
    )


def rank_by_risk(rows: DataFrame, group_cols: Sequence[str] = ("model",)) -> DataFrame:
    """Add ``rank`` (0-based, by prob then id) and ``rank_n`` (rows per group)."""
    return exact_rank(rows, ["prob", "id"], groups=list(group_cols))


def _selected(k: float) -> Column:
    return F.col("rank") < F.floor(F.col("rank_n") * F.lit(float(k)))


def _n_selected(k: float) -> Column:
    return F.floor(F.first("rank_n") * F.lit(float(k))).cast("long")


def topk_sharpe(ranked: DataFrame, k: float = 0.15, group_cols: Sequence[str] = ("model",),
                min_std: float = 1e-9) -> DataFrame:
    """Tuning objective per group: mean over sample deviation of excess return
    in the top fraction; 0.0 when under 10 finite rows or a deviation below 1e-9.
    Null returns are removed after the cut."""
    sel = _selected(k)
    excess = F.col("actual_irr") - F.col("risk_free_rate")
    agg = ranked.groupBy(*group_cols).agg(
        F.count(F.when(sel, excess)).alias("_n"),
        F.avg(F.when(sel, excess)).alias("_mean"),
        F.stddev_samp(F.when(sel, excess)).alias("_std"),
    )
    ok = (F.col("_n") >= MIN_SELECTED) & (F.col("_std") >= min_std)
    return agg.select(*group_cols, F.when(ok, F.col("_mean") / F.col("_std")).otherwise(F.lit(0.0)).alias("sharpe"))


def topk_portfolio(ranked: DataFrame, k: float = 0.15, group_cols: Sequence[str] = ("model",)) -> DataFrame:
    """Sharpe, profit, ROI, amount invested, count and realized approval rate
    of funding the top fraction ``k``. Null metrics under 10 selected rows."""
    sel = _selected(k)
    excess = F.col("actual_irr") - F.col("risk_free_rate")
    agg = ranked.groupBy(*group_cols).agg(
        F.first("rank_n").alias("_total"),
        _n_selected(k).alias("n_selected"),
        F.avg(F.when(sel, excess)).alias("_mean"),
        F.stddev_samp(F.when(sel, excess)).alias("_std"),
        F.sum(F.when(sel, F.col("actual_irr") * F.col("amount"))).alias("_profit"),
        F.sum(F.when(sel, F.col("amount"))).alias("_invested"),
    )
    enough = F.col("n_selected") >= MIN_SELECTED
    return agg.select(
        *group_cols,
        F.lit(float(k)).alias("k_input"),
        (F.col("n_selected") / F.col("_total")).alias("approval_rate"),
        "n_selected",
        F.when(enough, F.col("_invested")).alias("invested_amount"),
        F.when(enough & (F.col("_std") >= 1e-12), F.col("_mean") / F.col("_std")).alias("sharpe"),
        F.when(enough, F.col("_profit")).alias("total_profit"),
        F.when(enough & (F.col("_invested") > 1e-12), F.col("_profit") / F.col("_invested")).alias("roi"),
    )


def topk_return_stats(ranked: DataFrame, k: float = 0.15, group_cols: Sequence[str] = ("model",),
                      min_std: float = 1e-9) -> DataFrame:
    """Sharpe, mean and sample deviation of excess return and of IRR in the top
    fraction; all null under 10 selected, Sharpe null under a 1e-9 deviation."""
    sel = _selected(k)
    excess = F.col("actual_irr") - F.col("risk_free_rate")
    agg = ranked.groupBy(*group_cols).agg(
        _n_selected(k).alias("n_selected"),
        F.count(F.when(sel, excess)).alias("_n"),
        F.avg(F.when(sel, excess)).alias("_me"),
        F.stddev_samp(F.when(sel, excess)).alias("_se"),
        F.avg(F.when(sel, F.col("actual_irr"))).alias("_mi"),
        F.stddev_samp(F.when(sel, F.col("actual_irr"))).alias("_si"),
    )
    enough = F.col("_n") >= MIN_SELECTED
    return agg.select(
        *group_cols,
        "n_selected",
        F.when(enough & (F.col("_se") >= min_std), F.col("_me") / F.col("_se")).alias("sharpe"),
        F.when(enough, F.col("_me")).alias("mean_excess"),
        F.when(enough, F.col("_se")).alias("std_excess"),
        F.when(enough, F.col("_mi")).alias("mean_irr"),
        F.when(enough, F.col("_si")).alias("std_irr"),
    )


def approval_sweep(ranked: DataFrame, steps: int = SWEEP_STEPS, group_cols: Sequence[str] = ("model",)) -> DataFrame:
    """The approval curve: :func:`topk_portfolio` at every rate of :func:`sweep_rates`.

    One pass: each row is tagged with the first step whose cut-off includes it,
    rows are aggregated per (group, step), and prefix sums over the small
    (group, step) table give every point. Deviations use sums shifted by the
    group mean, and a running min/max pins a constant series to deviation 0.
    """
    rates = sweep_rates(steps)
    rate_arr = F.array(*[F.lit(r) for r in rates])
    # Cut-offs floor(N * k) per step; a row enters at the first step whose
    # cut-off exceeds its rank.
    entry_step = F.size(F.filter(rate_arr, lambda r: F.floor(F.col("rank_n") * r) <= F.col("rank")))
    excess = F.col("actual_irr") - F.col("risk_free_rate")
    tagged = ranked.withColumn("_step", entry_step).filter(F.col("_step") < steps)
    per_step = tagged.groupBy(*group_cols, "_step").agg(
        F.count(F.lit(1)).alias("_c"),
        F.sum(excess).alias("_sx"),
        F.coalesce(F.var_samp(excess) * (F.count(F.lit(1)) - 1), F.lit(0.0)).alias("_m2"),
        F.min(excess).alias("_mn"),
        F.max(excess).alias("_mx"),
        F.sum(F.col("actual_irr") * F.col("amount")).alias("_profit"),
        F.sum("amount").alias("_invested"),
    )
    groups = ranked.groupBy(*group_cols).agg(F.first("rank_n").alias("_total"))
    grid = groups.withColumn("_step", F.explode(F.sequence(F.lit(0), F.lit(steps - 1))))
    curve = grid.join(per_step, [*group_cols, "_step"], "left")
    w_all = Window.partitionBy(*group_cols)
    w_run = Window.partitionBy(*group_cols).orderBy("_step").rowsBetween(Window.unboundedPreceding, 0)
    curve = curve.withColumn("_shift", F.sum("_sx").over(w_all) / F.sum("_c").over(w_all))
    dev = F.col("_sx") / F.col("_c") - F.col("_shift")
    curve = curve.withColumns({
        "_s1": F.col("_sx") - F.col("_c") * F.col("_shift"),
        "_s2": F.col("_m2") + F.col("_c") * dev * dev,
    })
    run = curve.select(
        *group_cols, "_step", "_total",
        F.sum("_c").over(w_run).alias("_n"),
        F.sum("_sx").over(w_run).alias("_sum"),
        F.sum("_s1").over(w_run).alias("_s1"),
        F.sum("_s2").over(w_run).alias("_s2"),
        F.min("_mn").over(w_run).alias("_mn"),
        F.max("_mx").over(w_run).alias("_mx"),
        F.sum("_profit").over(w_run).alias("_profit"),
        F.sum("_invested").over(w_run).alias("_invested"),
    )
    k_input = F.lit(0.01) + F.col("_step").cast("double") * F.lit(0.01)
    n_sel = F.floor(F.col("_total") * k_input).cast("long")
    var = (F.col("_s2") - F.col("_s1") * F.col("_s1") / F.col("_n")) / (F.col("_n") - 1)
    std = F.when(F.col("_mn") == F.col("_mx"), F.lit(0.0)).otherwise(F.sqrt(F.greatest(var, F.lit(0.0))))
    mean = F.col("_sum") / F.col("_n")
    enough = n_sel >= MIN_SELECTED
    return run.select(
        *group_cols,
        F.col("_step").cast("int").alias("step"),
        k_input.alias("k_input"),
        (n_sel / F.col("_total")).alias("approval_rate"),
        n_sel.alias("n_selected"),
        F.when(enough, F.col("_invested")).alias("invested_amount"),
        F.when(enough & (std >= 1e-12), mean / std).alias("sharpe"),
        F.when(enough, F.col("_profit")).alias("total_profit"),
        F.when(enough & (F.col("_invested") > 1e-12), F.col("_profit") / F.col("_invested")).alias("roi"),
    )


def buy_all_benchmark(aligned: DataFrame, min_loans: int = MIN_SELECTED, min_std: float = 1e-9) -> DataFrame:
    """Metrics when every evaluated loan is funded, each loan once; all null below ``min_loans`` loans."""
    loans = aligned.select("id", "actual_irr", "risk_free_rate").dropDuplicates(["id"])
    excess = F.col("actual_irr") - F.col("risk_free_rate")
    agg = loans.agg(
        F.count(F.lit(1)).alias("n_loans"),
        F.avg(excess).alias("_me"),
        F.stddev_samp(excess).alias("_se"),
        F.avg("actual_irr").alias("_mi"),
        F.stddev_samp("actual_irr").alias("_si"),
    )
    enough = F.col("n_loans") >= min_loans
    return agg.select(
        F.when(enough, F.col("n_loans")).alias("n_loans"),
        F.when(enough & (F.col("_se") >= min_std), F.col("_me") / F.col("_se")).alias("sharpe"),
        F.when(enough, F.col("_me")).alias("mean_excess"),
        F.when(enough, F.col("_se")).alias("std_excess"),
        F.when(enough, F.col("_mi")).alias("mean_irr"),
        F.when(enough, F.col("_si")).alias("std_irr"),
    )


def excess_return_by_group(rows: DataFrame, group_cols: Sequence[str], min_loans: int = MIN_SELECTED,
                           min_std: float = 1e-9) -> DataFrame:
    """Realized return over the risk-free rate per group: loans with a return,
    mean return, mean risk-free rate, mean and sample deviation of the excess,
    its Sharpe ratio (null under ``min_loans`` loans or a deviation below
    ``min_std``) and the excess weighted by ``amount`` (null when the amounts
    sum to zero).

    Rows without a return are skipped by the aggregates rather than filtered
    out first, so a costly return expression upstream is not evaluated twice.
    Groups with no return are left out.
    """
    excess = F.col("actual_irr") - F.col("risk_free_rate")
    weight = F.when(excess.isNotNull(), F.col("amount"))
    agg = rows.groupBy(*group_cols).agg(
        F.count("actual_irr").alias("n_loans"),
        F.avg("actual_irr").alias("mean_irr"),
        F.avg(F.when(F.col("actual_irr").isNotNull(), F.col("risk_free_rate"))).alias("mean_risk_free_rate"),
        F.avg(excess).alias("mean_excess"),
        F.stddev_samp(excess).alias("std_excess"),
        F.try_divide(F.sum(excess * weight), F.sum(weight)).alias("amount_weighted_excess"),
    ).filter(F.col("n_loans") > 0)
    enough = (F.col("n_loans") >= min_loans) & (F.col("std_excess") >= min_std)
    return agg.select(
        *group_cols, "n_loans", "mean_irr", "mean_risk_free_rate", "mean_excess", "std_excess",
        F.when(enough, F.col("mean_excess") / F.col("std_excess")).alias("sharpe"),
        "amount_weighted_excess",
    )


# Sub-grades run A1 (safest) to G5: seven letters of five steps each.
SUB_GRADE_PATTERN = "^[A-G][1-5]$"
SUB_GRADE_STEPS = 35


def sub_grade_score(col: str = "sub_grade") -> Column:
    """Position of the sub-grade from A1 (0) to G5 (34) over 35, as a risk score
    in [0, 1); a missing or unknown sub-grade scores 1.0 and ranks last."""
    c = F.col(col)
    position = (F.ascii(F.substr(c, F.lit(1), F.lit(1))) - F.lit(65)) * 5 + F.substr(c, F.lit(2), F.lit(1)).try_cast("int") - 1
    return F.coalesce(F.when(c.rlike(SUB_GRADE_PATTERN), position / F.lit(float(SUB_GRADE_STEPS))), F.lit(1.0))


def grade_baseline_rows(aligned: DataFrame, loans: DataFrame, name: str = "sub_grade") -> DataFrame:
    """The evaluation loans of ``aligned`` (one row each) scored by their
    sub-grade from ``loans`` (one row per id), as rows of a model called
    ``name``: the ranking a lender gets with no model of its own."""
    evaluated = aligned.select("id", "actual_irr", "risk_free_rate", "amount").dropDuplicates(["id"])
    graded = loans.select("id", sub_grade_score().alias("prob"))
    return evaluated.join(graded, "id").select(
        F.lit(name).alias("model"), "id", "prob", "actual_irr", "risk_free_rate", "amount"
    )


def soft_vote(scores: DataFrame, members: Sequence[str] = ("gbt_large_leaf", "gbt_deep"),
              name: str = "soft_vote") -> DataFrame:
    """Unweighted mean probability over ids that every member scored (non-null)."""
    members = list(members)
    latest = latest_scores(scores.filter(F.col("model").isin(*members))).filter(F.col("prob").isNotNull())
    voted = latest.groupBy("id").agg(F.avg("prob").alias("prob"), F.count(F.lit(1)).alias("_n"))
    return voted.filter(F.col("_n") == len(members)).select(F.lit(name).alias("model"), "id", "prob")


def fund_within_limits(candidates: DataFrame, group_col: str = "addr_state", budget_share: float = 0.15,
                       group_share: float = 0.1) -> DataFrame:
    """Add ``invested``: what each loan gets when the safest are served first within a budget and a limit per group.

    ``candidates`` has one row per ``id`` with ``prob`` and ``amount``. The budget is ``floor(budget_share * all amounts)``, each
    group's limit ``floor(group_share * budget)``; null is a group of its own. A loan gets as much as its amount, the rest of its
    group's limit and the rest of the budget allow. Limits bind before the budget runs out, and nothing
    is spent after, so one running sum per group and one over all loans settle every share.
    """
    total = candidates.agg(F.sum("amount")).first()[0] or 0.0
    budget = float(math.floor(total * budget_share))
    limit = float(math.floor(budget * group_share))
    key = F.concat(F.when(F.col(group_col).isNull(), "null").otherwise("="), F.coalesce(group_col, F.lit("")))

    def within(most: float, value: str) -> Column:
        return F.greatest(F.lit(0.0), F.least(F.col(value), F.lit(most) - F.col(f"{value}_until") + F.col(value)))

    grouped = running_sums(candidates.withColumn("_group", key), ["_group"], ["prob", "id"], ["amount"])
    allowed = grouped.withColumn("_allowed", within(limit, "amount")).drop("amount_until", "_group")
    return running_sums(allowed, [], ["prob", "id"], ["_allowed"]).withColumn("invested", within(budget, "_allowed")).drop("_allowed", "_allowed_until")


RETURN_PERCENTILES = (0.01, 0.05, 0.25, 0.50, 0.75, 0.95, 0.99)


def _pct_name(q: float) -> str:
    return f"p{int(round(q * 100)):02d}"


def return_profile(rows: DataFrame, value_col: str = "actual_irr", group_cols: Sequence[str] = (),
                   percentiles: Sequence[float] = RETURN_PERCENTILES) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact percentiles (linear
    interpolation at position (n-1)q) of finite values, per group.

    Values are stored once, so a costly value expression is evaluated once, and
    missing ones are dropped. Percentiles come from distributed ranks: each row
    knows its rank and its group size, and the two ranks around every percentile
    position are picked by conditional aggregates. Equal values are told apart by
    a row number, so neither a group nor a value that many rows share is gathered
    into one task.
    """
    from lendwise.functions.columns import finite_or_null

    stored = cut_lineage(rows.select(*group_cols, finite_or_null(value_col).alias("_v")))
    vals = stored.filter(F.col("_v").isNotNull()).withColumn("_tie", F.monotonically_increasing_id())
    ranked = exact_rank(vals, ["_v", "_tie"], groups=list(group_cols), rank_col="_r",
                        count_non_null="_v")
    aggs = [
        F.count("_v").alias("n"),
        F.avg("_v").alias("mean"),
        F.stddev_samp("_v").alias("std"),
        F.min("_v").alias("min"),
    ]
    pos_exprs = []
    for q in percentiles:
        pos = (F.col("_r_valid") - 1) * F.lit(float(q))
        lo_v = F.max(F.when(F.col("_r") == F.floor(pos), F.col("_v"))).alias(f"_lo_{_pct_name(q)}")
        hi_v = F.max(F.when(F.col("_r") == F.ceil(pos), F.col("_v"))).alias(f"_hi_{_pct_name(q)}")
        aggs.extend([lo_v, hi_v])
        pos_exprs.append(q)
    aggs.append(F.max("_v").alias("max"))
    agg = ranked.groupBy(*group_cols).agg(*aggs).filter(F.col("n") > 0)
    outs = [*group_cols, "n", "mean", "std", "min"]
    for q in pos_exprs:
        name = _pct_name(q)
        pos = (F.col("n") - 1) * F.lit(float(q))
        frac = pos - F.floor(pos)
        lo, hi = F.col(f"_lo_{name}"), F.col(f"_hi_{name}")
        outs.append((lo + (hi - lo) * frac).alias(name))
    outs.append("max")
    return agg.select(*outs)

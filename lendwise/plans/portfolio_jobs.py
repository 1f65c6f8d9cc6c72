"""Jobs that evaluate externally produced risk scores against realized returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.functions.columns import finite_or_null
from lendwise.operators import cleaning, monitoring, portfolio, recommend, runs
from lendwise.operators.calibration import calibrate_scores
from lendwise.plans import model_jobs
from lendwise.plans.return_jobs import current_loans, loan_returns
from lendwise.plans.split_jobs import labeled_loans
from lendwise.session import cut_lineage
from lendwise.sources.tables import EVAL_RUNS, RISK_SCORES, read_table


def aligned_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluation rows; persisted because every curve job reuses them, and an
    empty result is an error."""
    aligned = portfolio.align_predictions(read_table(spark, folder, RISK_SCORES), loan_returns(spark, folder))
    aligned = cut_lineage(aligned)
    if aligned.isEmpty():
        raise ValueError("no loan is scored by every model with a known return and amount")
    return aligned


def align_predictions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Loans scored by every model, with realized return, risk-free rate and amount."""
    return aligned_predictions(spark, folder)


def ranked_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return portfolio.rank_by_risk(aligned_predictions(spark, folder))


def topk_sharpe_job(spark: SparkSession, folder: str, k: float = 0.15) -> DataFrame:
    """Sharpe ratio of the lowest-risk 15% per model (the tuning objective)."""
    return portfolio.topk_sharpe(ranked_predictions(spark, folder), k)


def topk_portfolio_job(spark: SparkSession, folder: str, k: float = 0.15) -> DataFrame:
    """Portfolio metrics of funding the lowest-risk 15% per model."""
    return portfolio.topk_portfolio(ranked_predictions(spark, folder), k)


def topk_return_stats_job(spark: SparkSession, folder: str, k: float = 0.15) -> DataFrame:
    """Return statistics of the lowest-risk 15% per model."""
    return portfolio.topk_return_stats(ranked_predictions(spark, folder), k)


def approval_sweep_job(spark: SparkSession, folder: str) -> DataFrame:
    """The approval curve per model at rates 1% to 80%."""
    return portfolio.approval_sweep(ranked_predictions(spark, folder))


def buy_all_benchmark_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return metrics of funding every evaluated loan."""
    return portfolio.buy_all_benchmark(aligned_predictions(spark, folder))


def soft_vote_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mean probability of the default vote members over loans all of them scored."""
    return portfolio.soft_vote(read_table(spark, folder, RISK_SCORES))


def curve_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The curve and every table derived from it, sharing one persisted curve."""
    aligned = aligned_predictions(spark, folder)
    curve = cut_lineage(portfolio.approval_sweep(portfolio.rank_by_risk(aligned)))
    scored = recommend.composite_score(curve)
    models = aligned.select("model").distinct()
    rec = recommend.recommend_per_model(scored, models)
    cross = recommend.cross_model_curve(scored)
    return {
        "approval_sweep": curve,
        "composite_score": scored,
        "recommend_per_model": rec,
        "cross_model_curve": cross,
        "recommend_global": recommend.recommend_global(cross),
        "curve_peaks": recommend.curve_peaks(curve, rec),
        "curve_snapshots": recommend.curve_snapshots(curve, scored),
    }


def composite_score_job(spark: SparkSession, folder: str) -> DataFrame:
    """In-band curve points scored by scaled Sharpe and ROI, with feasibility."""
    return curve_tables(spark, folder)["composite_score"]


def recommend_per_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each model's best in-band approval rate."""
    return curve_tables(spark, folder)["recommend_per_model"]


def cross_model_curve_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per approval step, how all models do together."""
    return curve_tables(spark, folder)["cross_model_curve"]


def recommend_global_job(spark: SparkSession, folder: str) -> DataFrame:
    """One approval rate for all models."""
    return curve_tables(spark, folder)["recommend_global"]


def curve_peaks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Peak metrics per model over the whole curve, beside the recommendation."""
    return curve_tables(spark, folder)["curve_peaks"]


def curve_snapshots_job(spark: SparkSession, folder: str) -> DataFrame:
    """Curve points nearest 5, 10, 15, 20 and 25 percent approval."""
    return curve_tables(spark, folder)["curve_snapshots"]


def eval_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, EVAL_RUNS)


def stability_leaderboard_job(spark: SparkSession, folder: str) -> DataFrame:
    """Models ranked by the stability of their run Sharpe ratios."""
    return runs.stability_leaderboard(eval_runs(spark, folder))


def run_summaries_job(spark: SparkSession, folder: str) -> DataFrame:
    """Spread across runs of run-level return statistics per model."""
    return runs.run_summaries(eval_runs(spark, folder))


def reshape_runs_wide_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run-by-model table of Sharpe ratios."""
    return runs.reshape_runs_wide(eval_runs(spark, folder))


#: Run-by-model tables beside the one of Sharpe ratios, and the column that each shows.
RUN_TABLES = {"excess_mean_runs": "mean_excess", "excess_std_runs": "std_excess", "irr_mean_runs": "mean_irr", "irr_std_runs": "std_irr"}


def write_report_tables_job(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Write the curve, recommendation, run and importance tables as CSV under a new run folder.

    Returns one row per written table with its row count, read back from the
    files.
    """
    from lendwise.session import new_run_dir
    from lendwise.sources.reports import write_report_tables

    tables = dict(curve_tables(spark, folder))
    runs_table = eval_runs(spark, folder)
    tables["stability_leaderboard"] = runs.stability_leaderboard(runs_table)
    tables["run_summaries"] = runs.run_summaries(runs_table)
    tables["reshape_runs_wide"] = runs.reshape_runs_wide(runs_table)
    for name, column in RUN_TABLES.items():
        tables[name] = runs.reshape_runs_wide(runs_table, column)
    frame, features = model_jobs.prepared_frame(spark, folder)
    tables |= model_jobs.importance_reports(spark, model_jobs.train_models(frame, features, model_jobs.STUDY))
    return write_report_tables(spark, tables, run_dir or new_run_dir(spark, "report_tables"))


def score_drift_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per model and issue month: mean predicted default probability against the
    realized default rate of finished loans, their gap and the Brier score, to
    see calibration drift over vintages."""
    scores = read_table(spark, folder, RISK_SCORES)
    return monitoring.score_drift(scores, labeled_loans(spark, folder).select("id", "target", "issue_date"))


def grade_baseline_sweep_job(spark: SparkSession, folder: str) -> DataFrame:
    """The approval curve at rates 1% to 80% when the evaluation loans are
    ranked by sub-grade (A1 first) instead of a model score: the baseline every
    model's curve should beat."""
    loans = current_loans(spark, folder, ["sub_grade"])
    rows = portfolio.grade_baseline_rows(aligned_predictions(spark, folder), loans)
    return portfolio.approval_sweep(portfolio.rank_by_risk(rows))


def fund_within_limits_job(spark: SparkSession, folder: str) -> DataFrame:
    """Spend a fixed budget on the safest loans by soft vote while no state takes more than a tenth of it."""
    votes = portfolio.soft_vote(read_table(spark, folder, RISK_SCORES)).select("id", "prob")
    loans = current_loans(spark, folder, ["addr_state", "loan_amnt", "funded_amnt"]).select(
        "id", "addr_state", F.coalesce(finite_or_null("loan_amnt"), finite_or_null("funded_amnt")).alias("amount"))
    chosen = votes.filter(~F.isnan("prob")).join(loans, "id").filter("amount > 0")
    return portfolio.fund_within_limits(cut_lineage(chosen)).select("id", "prob", "addr_state", "amount", "invested")


def calibrate_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each model's newest scores with the default rate that finished loans with such scores had."""
    newest = portfolio.latest_scores(read_table(spark, folder, RISK_SCORES)).filter(finite_or_null("prob").isNotNull())
    ended = cleaning.label_outcome(current_loans(spark, folder, ["loan_status"])).select("id", "target")
    scores = cut_lineage(newest.select("model", "id", "prob").join(ended, "id", "left"))
    return calibrate_scores(scores).select("model", "id", "prob", "default_rate")

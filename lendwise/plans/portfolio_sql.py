"""Reference SQL (DuckDB dialect) for the portfolio and run-summary jobs."""

from lendwise.plans.return_sql import LATEST_CTE, RATE_CTES, SOLVE_CTE, TERMS_CTE
from lendwise.plans.split_sql import LABELED_CTE

SOFT_VOTE_SQL = """
WITH latest_scores AS (
  SELECT * FROM risk_scores WHERE model IN ('gbt_large_leaf', 'gbt_deep')
  QUALIFY row_number() OVER (PARTITION BY model, id ORDER BY scored_at DESC) = 1
)
SELECT 'soft_vote' AS model, id, avg(prob) AS prob
FROM latest_scores WHERE prob IS NOT NULL
GROUP BY id HAVING count(*) = 2
"""

# Evaluation rows: ids scored (non-null, latest score) by every model, with a
# current loan row, a realized IRR and an amount.
ALIGNED_CTES = LATEST_CTE + "," + TERMS_CTE + "," + SOLVE_CTE + "," + RATE_CTES + """,
scores AS (
  SELECT * FROM risk_scores
  QUALIFY row_number() OVER (PARTITION BY model, id ORDER BY scored_at DESC) = 1
),
complete_ids AS (
  SELECT id FROM scores WHERE prob IS NOT NULL GROUP BY id
  HAVING count(*) = (SELECT count(DISTINCT model) FROM risk_scores)
),
loan_rows AS (
  SELECT l.id, i.actual_irr, r.risk_free_rate, coalesce(l.loan_amnt, l.funded_amnt) AS amount
  FROM latest l JOIN irr i USING (id) JOIN loan_rf r USING (id)
),
aligned AS (
  SELECT s.model, s.id, s.prob, lr.actual_irr, lr.risk_free_rate, lr.amount
  FROM scores s JOIN complete_ids USING (id) JOIN loan_rows lr USING (id)
  WHERE lr.actual_irr IS NOT NULL AND lr.amount IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY model ORDER BY prob, id) - 1 AS rnk,
    count(*) OVER (PARTITION BY model) AS n_rows
  FROM aligned
)"""

ALIGN_PREDICTIONS_SQL = "WITH" + ALIGNED_CTES + """
SELECT model, id, prob, actual_irr, risk_free_rate, amount FROM aligned
"""

BUY_ALL_BENCHMARK_SQL = "WITH" + ALIGNED_CTES + """,
loans AS (SELECT DISTINCT id, actual_irr, risk_free_rate FROM aligned),
agg AS (
  SELECT count(*) AS n_loans, avg(actual_irr - risk_free_rate) AS me, stddev_samp(actual_irr - risk_free_rate) AS se,
    avg(actual_irr) AS mi, stddev_samp(actual_irr) AS si
  FROM loans
)
SELECT CASE WHEN n_loans >= 10 THEN n_loans END AS n_loans,
  CASE WHEN n_loans >= 10 AND se >= 1e-9 THEN me / se END AS sharpe,
  CASE WHEN n_loans >= 10 THEN me END AS mean_excess,
  CASE WHEN n_loans >= 10 THEN se END AS std_excess,
  CASE WHEN n_loans >= 10 THEN mi END AS mean_irr,
  CASE WHEN n_loans >= 10 THEN si END AS std_irr
FROM agg
"""

TOPK_SHARPE_SQL = "WITH" + ALIGNED_CTES + """,
agg AS (
  SELECT model, count(*) AS n, avg(actual_irr - risk_free_rate) AS m, stddev_samp(actual_irr - risk_free_rate) AS s
  FROM ranked WHERE rnk < floor(n_rows * CAST(0.15 AS DOUBLE)) GROUP BY model
)
SELECT DISTINCT r.model,
  CASE WHEN a.n >= 10 AND a.s >= 1e-9 THEN a.m / a.s ELSE 0.0 END AS sharpe
FROM ranked r LEFT JOIN agg a USING (model)
"""

TOPK_PORTFOLIO_SQL = "WITH" + ALIGNED_CTES + """,
totals AS (SELECT model, max(n_rows) AS n_rows FROM ranked GROUP BY model),
agg AS (
  SELECT model, avg(actual_irr - risk_free_rate) AS m, stddev_samp(actual_irr - risk_free_rate) AS s,
    sum(actual_irr * amount) AS profit, sum(amount) AS invested
  FROM ranked WHERE rnk < floor(n_rows * CAST(0.15 AS DOUBLE)) GROUP BY model
),
sel AS (
  SELECT t.model, CAST(floor(t.n_rows * CAST(0.15 AS DOUBLE)) AS BIGINT) AS n_selected, t.n_rows, a.*
  FROM totals t LEFT JOIN agg a USING (model)
)
SELECT model, CAST(0.15 AS DOUBLE) AS k_input, n_selected / n_rows AS approval_rate, n_selected,
  CASE WHEN n_selected >= 10 THEN invested END AS invested_amount,
  CASE WHEN n_selected >= 10 AND s >= 1e-12 THEN m / s END AS sharpe,
  CASE WHEN n_selected >= 10 THEN profit END AS total_profit,
  CASE WHEN n_selected >= 10 AND invested > 1e-12 THEN profit / invested END AS roi
FROM sel
"""

TOPK_RETURN_STATS_SQL = "WITH" + ALIGNED_CTES + """,
totals AS (SELECT model, max(n_rows) AS n_rows FROM ranked GROUP BY model),
agg AS (
  SELECT model, count(*) AS n, avg(actual_irr - risk_free_rate) AS me, stddev_samp(actual_irr - risk_free_rate) AS se,
    avg(actual_irr) AS mi, stddev_samp(actual_irr) AS si
  FROM ranked WHERE rnk < floor(n_rows * CAST(0.15 AS DOUBLE)) GROUP BY model
)
SELECT t.model, CAST(floor(t.n_rows * CAST(0.15 AS DOUBLE)) AS BIGINT) AS n_selected,
  CASE WHEN a.n >= 10 AND a.se >= 1e-9 THEN a.me / a.se END AS sharpe,
  CASE WHEN a.n >= 10 THEN a.me END AS mean_excess,
  CASE WHEN a.n >= 10 THEN a.se END AS std_excess,
  CASE WHEN a.n >= 10 THEN a.mi END AS mean_irr,
  CASE WHEN a.n >= 10 THEN a.si END AS std_irr
FROM totals t LEFT JOIN agg a USING (model)
"""

# The sweep: at step i the rate is 0.01 + i * 0.01 in double arithmetic.
def sweep_ctes(ranked: str) -> str:
    """The approval-curve CTEs (ending in ``curve``) over a ranked CTE with
    ``model, rnk, n_rows, actual_irr, risk_free_rate, amount``."""
    return """
steps AS (
  SELECT CAST(i AS INTEGER) AS step, CAST(0.01 AS DOUBLE) + i * CAST(0.01 AS DOUBLE) AS k_input
  FROM range(0, 80) t(i)
),
totals AS (SELECT model, max(n_rows) AS n_rows FROM {ranked} GROUP BY model),
sweep_grid AS (
  SELECT t.model, s.step, s.k_input, t.n_rows, CAST(floor(t.n_rows * s.k_input) AS BIGINT) AS n_selected
  FROM totals t CROSS JOIN steps s
),
agg AS (
  SELECT g.model, g.step, avg(r.actual_irr - r.risk_free_rate) AS m,
    stddev_samp(r.actual_irr - r.risk_free_rate) AS s,
    sum(r.actual_irr * r.amount) AS profit, sum(r.amount) AS invested
  FROM sweep_grid g JOIN {ranked} r ON r.model = g.model AND r.rnk < g.n_selected
  GROUP BY g.model, g.step
),
curve AS (
  SELECT g.model, g.step, g.k_input, g.n_selected / g.n_rows AS approval_rate, g.n_selected,
    CASE WHEN g.n_selected >= 10 THEN a.invested END AS invested_amount,
    CASE WHEN g.n_selected >= 10 AND a.s >= 1e-12 THEN a.m / a.s END AS sharpe,
    CASE WHEN g.n_selected >= 10 THEN a.profit END AS total_profit,
    CASE WHEN g.n_selected >= 10 AND a.invested > 1e-12 THEN a.profit / a.invested END AS roi
  FROM sweep_grid g LEFT JOIN agg a USING (model, step)
)""".format(ranked=ranked)


SWEEP_CTES = ALIGNED_CTES + "," + sweep_ctes("ranked")

APPROVAL_SWEEP_SQL = "WITH" + SWEEP_CTES + """
SELECT model, step, k_input, approval_rate, n_selected, invested_amount, sharpe, total_profit, roi FROM curve
"""

COMPOSITE_CTES = SWEEP_CTES + """,
band AS (SELECT * FROM curve WHERE approval_rate >= 0.3 AND approval_rate <= 0.8),
scaled AS (
  SELECT *,
    CASE WHEN count(sharpe) OVER w = 0 OR max(sharpe) OVER w - min(sharpe) OVER w < 1e-12 THEN 0.0
         ELSE (sharpe - min(sharpe) OVER w) / (max(sharpe) OVER w - min(sharpe) OVER w) END AS sharpe_norm,
    CASE WHEN count(roi) OVER w = 0 OR max(roi) OVER w - min(roi) OVER w < 1e-12 THEN 0.0
         ELSE (roi - min(roi) OVER w) / (max(roi) OVER w - min(roi) OVER w) END AS roi_norm
  FROM band WINDOW w AS (PARTITION BY model)
),
scored AS (
  SELECT model, step, k_input, approval_rate, n_selected, sharpe, roi, total_profit,
    CASE WHEN sharpe IS NOT NULL THEN sharpe_norm END AS sharpe_norm,
    CASE WHEN roi IS NOT NULL THEN roi_norm END AS roi_norm,
    0.5 * CASE WHEN sharpe IS NOT NULL THEN sharpe_norm END + 0.5 * CASE WHEN roi IS NOT NULL THEN roi_norm END AS score,
    coalesce(sharpe >= 0.01 AND roi > 0 AND n_selected >= 10000, false) AS is_feasible
  FROM scaled
)"""

COMPOSITE_SCORE_SQL = "WITH" + COMPOSITE_CTES + """
SELECT * FROM scored
"""

RECOMMEND_CTES = COMPOSITE_CTES + """,
tiers AS (
  SELECT *,
    CASE WHEN bool_or(is_feasible) OVER (PARTITION BY model) THEN 1
         WHEN bool_or(coalesce(sharpe > 0 AND roi > 0, false)) OVER (PARTITION BY model) THEN 2
         ELSE 3 END AS tier
  FROM scored WHERE score IS NOT NULL
),
best AS (
  SELECT * FROM tiers
  WHERE (tier = 1 AND is_feasible) OR (tier = 2 AND coalesce(sharpe > 0 AND roi > 0, false)) OR tier = 3
  QUALIFY row_number() OVER (PARTITION BY model ORDER BY score DESC, approval_rate) = 1
),
rec AS (
  SELECT m.model, b.approval_rate AS recommended_k, b.sharpe AS recommended_sharpe,
    b.total_profit AS recommended_total_profit, b.roi AS recommended_roi,
    b.n_selected AS recommended_n_selected, b.score AS recommended_score,
    CASE b.tier WHEN 1 THEN 'feasible_score_max' WHEN 2 THEN 'fallback_positive_score_max'
                WHEN 3 THEN 'fallback_band_score_max' ELSE 'no_band_data' END AS method
  FROM (SELECT DISTINCT model FROM aligned) m LEFT JOIN best b USING (model)
),
cross_curve AS (
  SELECT k_input, avg(score) AS mean_score, min(score) AS min_score, avg(sharpe) AS mean_sharpe,
    avg(total_profit) AS mean_total_profit, avg(roi) AS mean_roi, avg(approval_rate) AS mean_approval_rate,
    count(*) FILTER (WHERE is_feasible) AS feasible_models, count(*) AS model_count,
    count(*) = (SELECT count(DISTINCT model) FROM scored) AS all_models_covered,
    count(*) FILTER (WHERE is_feasible) = (SELECT count(DISTINCT model) FROM scored) AS all_models_feasible
  FROM scored GROUP BY k_input
)"""

RECOMMEND_PER_MODEL_SQL = "WITH" + RECOMMEND_CTES + """
SELECT * FROM rec
"""

CROSS_MODEL_CURVE_SQL = "WITH" + RECOMMEND_CTES + """
SELECT * FROM cross_curve
"""

RECOMMEND_GLOBAL_SQL = "WITH" + RECOMMEND_CTES + """,
candidates AS (
  SELECT *, CASE WHEN all_models_covered AND all_models_feasible THEN 1 WHEN all_models_covered THEN 2 ELSE 3 END
    AS tier
  FROM cross_curve WHERE mean_score IS NOT NULL
),
chosen AS (
  SELECT * FROM candidates WHERE tier <= (SELECT min(tier) FROM candidates)
  QUALIFY row_number() OVER (ORDER BY mean_score DESC, k_input) = 1
)
SELECT k_input AS global_k_input, mean_approval_rate AS global_approval_rate_mean, mean_score AS global_mean_score,
  min_score AS global_min_score, mean_sharpe AS global_mean_sharpe, mean_total_profit AS global_mean_total_profit,
  mean_roi AS global_mean_roi, feasible_models, model_count,
  CASE (SELECT min(tier) FROM candidates) WHEN 1 THEN 'all_models_feasible_mean_score_max'
       WHEN 2 THEN 'all_models_covered_mean_score_max' ELSE 'fallback_mean_score_max' END AS method
FROM chosen
"""

CURVE_PEAKS_SQL = "WITH" + RECOMMEND_CTES + """,
peak_sharpe AS (
  SELECT model, sharpe AS max_sharpe, approval_rate AS k_at_max_sharpe FROM curve WHERE sharpe IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY model ORDER BY sharpe DESC, approval_rate) = 1
),
peak_profit AS (
  SELECT model, total_profit AS max_total_profit, approval_rate AS k_at_max_profit FROM curve
  WHERE total_profit IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY model ORDER BY total_profit DESC, approval_rate) = 1
),
peak_roi AS (
  SELECT model, roi AS max_roi, approval_rate AS k_at_max_roi FROM curve WHERE roi IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY model ORDER BY roi DESC, approval_rate) = 1
)
SELECT rec.model, recommended_k, recommended_sharpe, recommended_total_profit, recommended_roi,
  recommended_n_selected, recommended_score, method AS recommend_method,
  max_sharpe, k_at_max_sharpe, max_total_profit, k_at_max_profit, max_roi, k_at_max_roi
FROM rec
LEFT JOIN peak_sharpe USING (model) LEFT JOIN peak_profit USING (model) LEFT JOIN peak_roi USING (model)
"""

CURVE_SNAPSHOTS_SQL = "WITH" + RECOMMEND_CTES + """,
targets AS (SELECT CAST(t AS DOUBLE) AS k_target FROM (VALUES (0.05), (0.10), (0.15), (0.20), (0.25)) v(t)),
near_curve AS (
  SELECT c.model, t.k_target, c.approval_rate AS k_used, c.n_selected, c.invested_amount, c.sharpe,
    c.total_profit, c.roi
  FROM curve c CROSS JOIN targets t
  QUALIFY row_number() OVER (PARTITION BY c.model, t.k_target
                             ORDER BY abs(c.approval_rate - t.k_target), c.approval_rate) = 1
),
near_scored AS (
  SELECT s.model, t.k_target, s.score, s.is_feasible, s.approval_rate AS score_k
  FROM scored s CROSS JOIN targets t
  QUALIFY row_number() OVER (PARTITION BY s.model, t.k_target
                             ORDER BY abs(s.approval_rate - t.k_target), s.approval_rate) = 1
)
SELECT n.model, n.k_target, n.k_used, n.n_selected, n.invested_amount, n.sharpe, n.total_profit, n.roi,
  s.score, s.is_feasible, s.score_k
FROM near_curve n LEFT JOIN near_scored s USING (model, k_target)
"""

STABILITY_LEADERBOARD_SQL = """
WITH runs AS (SELECT DISTINCT * FROM eval_runs),
agg AS (
  SELECT model, avg(sharpe) AS mean, stddev_pop(sharpe) AS std, min(sharpe) AS min, max(sharpe) AS max,
    avg(mean_irr) AS mean_irr, stddev_pop(mean_irr) AS std_irr
  FROM runs GROUP BY model
)
SELECT CAST(row_number() OVER (ORDER BY mean - 0.5 * std DESC NULLS LAST, model) AS INTEGER) AS rank,
  model, mean - 0.5 * std AS score, mean, std, mean_irr, std_irr, min, max
FROM agg
"""

RUN_SUMMARIES_SQL = """
WITH runs AS (SELECT DISTINCT * FROM eval_runs)
SELECT model,
  avg(mean_excess) AS mean_excess_mean, stddev_pop(mean_excess) AS mean_excess_std,
  min(mean_excess) AS mean_excess_min, max(mean_excess) AS mean_excess_max,
  avg(std_excess) AS std_excess_mean, stddev_pop(std_excess) AS std_excess_std,
  avg(mean_irr) AS mean_irr_mean, stddev_pop(mean_irr) AS mean_irr_std,
  min(mean_irr) AS mean_irr_min, max(mean_irr) AS mean_irr_max,
  avg(std_irr) AS std_irr_mean, stddev_pop(std_irr) AS std_irr_std
FROM runs GROUP BY model
"""

RESHAPE_RUNS_WIDE_SQL = """
WITH runs AS (SELECT DISTINCT run, model, sharpe FROM eval_runs)
SELECT run,
  max(sharpe) FILTER (WHERE model = 'buy_all') AS buy_all,
  max(sharpe) FILTER (WHERE model = 'gbt_deep') AS gbt_deep,
  max(sharpe) FILTER (WHERE model = 'gbt_large_leaf') AS gbt_large_leaf,
  max(sharpe) FILTER (WHERE model = 'gbt_subsampled') AS gbt_subsampled,
  max(sharpe) FILTER (WHERE model = 'soft_vote') AS soft_vote
FROM runs GROUP BY run
"""

# Calibration per (model, issue month): newest known score of each finished loan.
SCORE_DRIFT_SQL = "WITH" + LATEST_CTE + "," + LABELED_CTE + """,
newest AS (
  SELECT model, id, prob FROM risk_scores
  QUALIFY row_number() OVER (PARTITION BY model, id ORDER BY scored_at DESC, prob ASC NULLS LAST) = 1
)
SELECT s.model, date_trunc('month', l.issue_date)::DATE AS month, count(*) AS n_loans,
  avg(s.prob) AS mean_prob, avg(CAST(l.target AS DOUBLE)) AS default_rate,
  avg(s.prob) - avg(CAST(l.target AS DOUBLE)) AS calibration_gap,
  avg(pow(s.prob - l.target, 2)) AS brier
FROM newest s JOIN labeled l USING (id)
WHERE s.prob IS NOT NULL
GROUP BY 1, 2
"""

# The same curve with loans ranked by sub-grade (A1 safest) on the evaluation loans.
GRADE_BASELINE_SWEEP_SQL = "WITH" + ALIGNED_CTES + """,
baseline AS (
  SELECT 'sub_grade' AS model, a.id,
    coalesce(CASE WHEN regexp_full_match(l.sub_grade, '[A-G][1-5]')
                  THEN ((ascii(substr(l.sub_grade, 1, 1)) - 65) * 5 + CAST(substr(l.sub_grade, 2, 1) AS INTEGER) - 1)
                       / CAST(35.0 AS DOUBLE) END, 1.0) AS prob,
    a.actual_irr, a.risk_free_rate, a.amount
  FROM (SELECT DISTINCT id, actual_irr, risk_free_rate, amount FROM aligned) a JOIN latest l USING (id)
),
ranked_baseline AS (
  SELECT *, row_number() OVER (PARTITION BY model ORDER BY prob, id) - 1 AS rnk,
    count(*) OVER (PARTITION BY model) AS n_rows
  FROM baseline
),""" + sweep_ctes("ranked_baseline") + """
SELECT model, step, k_input, approval_rate, n_selected, invested_amount, sharpe, total_profit, roi FROM curve
"""


# A loan gets what its amount, the rest of its state's limit and the rest of the budget allow, safest first.
FUND_WITHIN_LIMITS_SQL = "WITH" + LATEST_CTE + ", votes AS (" + SOFT_VOTE_SQL + """),
candidates AS (
  SELECT v.id, v.prob, l.addr_state,
    coalesce(CASE WHEN isfinite(l.loan_amnt) THEN l.loan_amnt END, CASE WHEN isfinite(l.funded_amnt) THEN l.funded_amnt END) AS amount
  FROM votes v JOIN latest l USING (id) WHERE NOT isnan(v.prob)
),
limits AS (SELECT floor(sum(amount) * 0.15) AS budget, floor(floor(sum(amount) * 0.15) * 0.1) AS state_limit FROM candidates WHERE amount > 0),
allowed AS (
  SELECT c.*, budget, greatest(0, least(amount, state_limit - sum(amount) OVER (PARTITION BY addr_state ORDER BY prob, id) + amount)) AS allowed
  FROM candidates c, limits WHERE amount > 0
)
SELECT id, prob, addr_state, amount, greatest(0, least(allowed, budget - sum(allowed) OVER (ORDER BY prob, id) + allowed)) AS invested FROM allowed
"""

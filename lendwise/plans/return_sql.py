"""Reference SQL (DuckDB dialect) for the return and yield jobs.

The common table expressions below are shared building blocks: the current
snapshot per loan, its cash-flow terms, its realized IRR (the same 60-step
bisection as the Spark job, written as a ``list_reduce`` fold), the clean
yield series, its daily grid and each loan's risk-free rate.
"""

LATEST_CTE = """
latest AS (
  SELECT * FROM loans_raw
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1
)"""

TERMS_CTE = """
dated AS (
  SELECT *,
    CASE WHEN regexp_full_match(issue_d, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}')
         THEN CAST(strptime(issue_d, '%b-%Y') AS DATE) END AS issue_date,
    CASE WHEN regexp_full_match(last_pymnt_d, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}')
         THEN CAST(strptime(last_pymnt_d, '%b-%Y') AS DATE) END AS last_pymnt_date
  FROM latest
),
terms AS (
  SELECT id,
    CAST(CASE WHEN issue_date IS NOT NULL AND last_pymnt_date IS NOT NULL
              THEN greatest(1.0, round_even(datediff('day', issue_date, last_pymnt_date) / 30.4375, 0))
              ELSE 0 END AS INTEGER) AS n_months,
    round_even(funded_amnt * 100.0, 0) / 100.0 AS principal,
    round_even(installment * 100.0, 0) / 100.0 AS installment,
    round_even(total_pymnt * 100.0, 0) / 100.0 AS total_paid,
    loan_status
  FROM dated
),
cash AS (
  SELECT id, n_months, principal, installment, total_paid,
    coalesce(loan_status IN ('Fully Paid', 'Charged Off', 'Default') AND principal > 0 AND installment >= 0
             AND total_paid > 0 AND n_months > 0, false) AS eligible
  FROM terms
)"""

# Present value of the implied schedule at the fixed bracket points -0.999,
# 5 and 5 * 1.5**20 (closed-form annuity factors; none is near zero), then the
# fold over the step widths 5.999 / 2**j, j = 1..60, which uses the cubic
# series of the annuity factor within 1e-6 of zero.
SOLVE_CTE = """
sched AS (
  SELECT *, CAST(n_months AS DOUBLE) AS n, total_paid - installment * (CAST(n_months AS DOUBLE) - 1) AS b
  FROM cash WHERE eligible
),
bracket AS (
  SELECT *,
    CASE WHEN b > 0 THEN installment * (1.0 - pow(1.0 + (-0.999), -(n - 1))) / (-0.999) + b * pow(1.0 + (-0.999), -n)
         ELSE (total_paid / n) * (1.0 - pow(1.0 + (-0.999), -n)) / (-0.999) END AS pv_low,
    CASE WHEN b > 0 THEN installment * (1.0 - pow(6.0, -(n - 1))) / 5.0 + b * pow(6.0, -n)
         ELSE (total_paid / n) * (1.0 - pow(6.0, -n)) / 5.0 END AS pv_high,
    CASE WHEN b > 0 THEN installment * (1.0 - pow(1.0 + 16626.283650398254, -(n - 1))) / 16626.283650398254
                         + b * pow(1.0 + 16626.283650398254, -n)
         ELSE (total_paid / n) * (1.0 - pow(1.0 + 16626.283650398254, -n)) / 16626.283650398254 END AS pv_top
  FROM sched
),
solved AS (
  SELECT id,
    CASE
      WHEN NOT coalesce(pv_low >= principal, false) THEN NULL
      WHEN pv_high > principal AND pv_top > principal THEN NULL
      WHEN pv_high > principal THEN 16626.283650398254
      ELSE list_reduce(
        list_transform(range(1, 61), lambda j: CAST(5.999 AS DOUBLE) / pow(2, j)),
        lambda lo, w: CASE WHEN (
          CASE WHEN b > 0 THEN
            installment * (CASE WHEN abs(lo + w) < 1e-6
              THEN (n - 1) * (1.0 - n / 2.0 * (lo + w) + n * (n + 1) / 6.0 * (lo + w) * (lo + w)
                              - n * (n + 1) * (n + 2) / 24.0 * (lo + w) * (lo + w) * (lo + w))
              ELSE (1.0 - pow(1.0 + (lo + w), -(n - 1))) / (lo + w) END)
            + b * pow(1.0 + (lo + w), -n)
          ELSE
            (total_paid / n) * (CASE WHEN abs(lo + w) < 1e-6
              THEN n * (1.0 - (n + 1) / 2.0 * (lo + w) + (n + 1) * (n + 2) / 6.0 * (lo + w) * (lo + w)
                        - (n + 1) * (n + 2) * (n + 3) / 24.0 * (lo + w) * (lo + w) * (lo + w))
              ELSE (1.0 - pow(1.0 + (lo + w), -n)) / (lo + w) END)
          END) > principal THEN lo + w ELSE lo END,
        CAST(-0.999 AS DOUBLE))
    END AS monthly
  FROM bracket
),
irr AS (
  SELECT c.id,
    CASE WHEN s.monthly IS NOT NULL
         THEN least(greatest(pow(1.0 + s.monthly, 12.0) - 1.0, -1.0), 3.0) END AS actual_irr
  FROM cash c LEFT JOIN solved s USING (id)
)"""

RATE_CTES = """
series_clean AS (
  SELECT DISTINCT series, observation_date, TRY_CAST(trim(value) AS DOUBLE) AS rate
  FROM rate_observations WHERE series IS NOT NULL AND observation_date IS NOT NULL
),
bounds AS (
  SELECT series, min(observation_date) AS first_day, max(observation_date) AS last_day
  FROM series_clean GROUP BY series
),
known AS (SELECT series, observation_date AS d, rate FROM series_clean WHERE rate IS NOT NULL),
days AS (
  SELECT series, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day
  FROM bounds
),
grid AS (
  SELECT days.series, days.day,
    CASE WHEN p.d IS NULL THEN NULL
         WHEN nx.d IS NULL OR nx.d = p.d THEN p.rate
         ELSE p.rate + (nx.rate - p.rate) * datediff('day', p.d, days.day) / datediff('day', p.d, nx.d)
    END AS rate
  FROM days
  ASOF LEFT JOIN known p ON days.series = p.series AND days.day >= p.d
  ASOF LEFT JOIN known nx ON days.series = nx.series AND days.day <= nx.d
),
loan_rf AS (
  SELECT l.id, coalesce(g.rate / 100.0, 0.02) AS risk_free_rate
  FROM (
    SELECT id,
      CASE WHEN term LIKE '%60%' THEN 'GS5' WHEN term LIKE '%36%' THEN 'GS3' END AS s,
      CASE WHEN regexp_full_match(issue_d, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}')
           THEN CAST(strptime(issue_d, '%b-%Y') AS DATE) END AS d
    FROM latest
  ) l
  LEFT JOIN bounds bd ON bd.series = l.s
  LEFT JOIN grid g ON g.series = l.s AND g.day = CASE WHEN l.d IS NOT NULL THEN least(l.d, bd.last_day) END
)"""

CASHFLOW_TERMS_SQL = "WITH" + LATEST_CTE + "," + TERMS_CTE + """
SELECT id, n_months, principal, installment, total_paid, eligible FROM cash
"""

REALIZED_IRR_SQL = "WITH" + LATEST_CTE + "," + TERMS_CTE + "," + SOLVE_CTE + """
SELECT id, actual_irr FROM irr
"""

IRR_DISTINCT_TERMS_SQL = "WITH" + LATEST_CTE + "," + TERMS_CTE + "," + SOLVE_CTE + """
SELECT DISTINCT c.principal, c.installment, c.n_months, c.total_paid, i.actual_irr
FROM cash c JOIN irr i USING (id)
WHERE c.eligible
"""

LATEST_IRR_PER_KEY_SQL = """
SELECT id, actual_irr, written_at::TIMESTAMP AS written_at FROM irr_cache
WHERE actual_irr IS NOT NULL AND isfinite(actual_irr)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY written_at DESC, actual_irr DESC) = 1
"""

IRR_STORE_REFRESH_SQL = "WITH" + LATEST_CTE + "," + TERMS_CTE + "," + SOLVE_CTE + """,
stored AS (
  SELECT id, actual_irr FROM irr_cache
  WHERE actual_irr IS NOT NULL AND isfinite(actual_irr)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY written_at DESC, actual_irr DESC) = 1
),
per_loan AS (
  SELECT i.id, coalesce(s.actual_irr, i.actual_irr) AS actual_irr FROM irr i LEFT JOIN stored s USING (id)
)
SELECT id, actual_irr FROM per_loan WHERE actual_irr IS NOT NULL
UNION ALL
SELECT id, actual_irr FROM stored WHERE id NOT IN (SELECT id FROM latest)
"""

LOAD_RATE_SERIES_SQL = "WITH" + RATE_CTES.split("bounds AS")[0].rstrip().rstrip(",") + """
SELECT series, observation_date, rate FROM series_clean
"""

DAILY_RATE_GRID_SQL = "WITH" + RATE_CTES.split("loan_rf AS")[0].rstrip().rstrip(",") + """
SELECT series, day, rate FROM grid
"""

ASOF_RISK_FREE_RATE_SQL = "WITH" + LATEST_CTE + "," + RATE_CTES + """
SELECT id, risk_free_rate FROM loan_rf
"""

RATE_SPREAD_SQL = "WITH" + LATEST_CTE + "," + RATE_CTES + """,
rates AS (SELECT id, TRY_CAST(trim(int_rate, ' %') AS DOUBLE) AS r FROM latest),
scale AS (SELECT avg(r) > 1 AS in_percent FROM rates)
SELECT rates.id,
  CASE WHEN (SELECT in_percent FROM scale) THEN rates.r / 100.0 ELSE rates.r END - loan_rf.risk_free_rate
    AS int_rate_spread
FROM rates JOIN loan_rf USING (id)
"""

RETURN_PROFILE_SQL = "WITH" + LATEST_CTE + "," + TERMS_CTE + "," + SOLVE_CTE + """
SELECT l.grade, count(*) AS n, avg(i.actual_irr) AS mean, stddev_samp(i.actual_irr) AS std,
  min(i.actual_irr) AS min,
  quantile_cont(i.actual_irr, 0.01) AS p01, quantile_cont(i.actual_irr, 0.05) AS p05,
  quantile_cont(i.actual_irr, 0.25) AS p25, quantile_cont(i.actual_irr, 0.5) AS p50,
  quantile_cont(i.actual_irr, 0.75) AS p75, quantile_cont(i.actual_irr, 0.95) AS p95,
  quantile_cont(i.actual_irr, 0.99) AS p99, max(i.actual_irr) AS max
FROM latest l JOIN irr i USING (id)
WHERE i.actual_irr IS NOT NULL
GROUP BY l.grade
"""

# Realized excess return per (issue month, term) of current loans with a return.
VINTAGE_EXCESS_RETURN_SQL = "WITH" + LATEST_CTE + "," + TERMS_CTE + "," + SOLVE_CTE + "," + RATE_CTES + """,
rows AS (
  SELECT
    CASE WHEN regexp_full_match(l.issue_d, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}')
         THEN CAST(strptime(l.issue_d, '%b-%Y') AS DATE) END AS month,
    TRY_CAST(trim(l.term, ' months') AS INTEGER) AS term_months,
    i.actual_irr, r.risk_free_rate, i.actual_irr - r.risk_free_rate AS excess,
    coalesce(l.loan_amnt, l.funded_amnt) AS amount
  FROM latest l JOIN irr i USING (id) JOIN loan_rf r USING (id)
),
agg AS (
  SELECT month, term_months, count(actual_irr) AS n_loans, avg(actual_irr) AS mean_irr,
    avg(CASE WHEN actual_irr IS NOT NULL THEN risk_free_rate END) AS mean_risk_free_rate,
    avg(excess) AS mean_excess, stddev_samp(excess) AS std_excess,
    CASE WHEN sum(CASE WHEN excess IS NOT NULL THEN amount END) <> 0
         THEN sum(excess * CASE WHEN excess IS NOT NULL THEN amount END)
              / sum(CASE WHEN excess IS NOT NULL THEN amount END) END AS amount_weighted_excess
  FROM rows GROUP BY 1, 2
)
SELECT month, term_months, n_loans, mean_irr, mean_risk_free_rate, mean_excess, std_excess,
  CASE WHEN n_loans >= 10 AND std_excess >= 1e-9 THEN mean_excess / std_excess END AS sharpe,
  amount_weighted_excess
FROM agg WHERE n_loans > 0
"""

# Early payoff per (issue month, term) of current fully paid loans.
PREPAYMENT_PROFILE_SQL = "WITH" + LATEST_CTE + "," + TERMS_CTE + """,
paid AS (
  SELECT d.issue_date AS month, TRY_CAST(trim(d.term, ' months') AS INTEGER) AS term_months,
    CASE WHEN t.n_months > 0 THEN t.n_months END AS on_book
  FROM dated d JOIN terms t ON d.id = t.id
  WHERE d.loan_status = 'Fully Paid' AND d.issue_date IS NOT NULL
),
groups AS (
  SELECT month, term_months, count(*) AS n_paid,
    count(*) FILTER (WHERE on_book < term_months) AS n_prepaid,
    count(on_book < term_months) AS known,
    avg(on_book) AS mean_months_on_book
  FROM paid GROUP BY 1, 2
)
SELECT month, term_months, n_paid, n_prepaid,
  CASE WHEN known > 0 THEN CAST(n_prepaid AS DOUBLE) / known END AS prepaid_share,
  mean_months_on_book
FROM groups
"""


# Stored returns against fresh ones; the fold of ``irr`` decides what is fresh.
AUDIT_IRR_STORE_SQL = "WITH" + LATEST_CTE + "," + TERMS_CTE + "," + SOLVE_CTE + """,
stored AS (
  SELECT id, actual_irr FROM irr_cache WHERE actual_irr IS NOT NULL AND isfinite(actual_irr)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY written_at DESC, actual_irr DESC) = 1
)
SELECT c.id, s.actual_irr AS stored_irr, i.actual_irr AS fresh_irr,
  CASE WHEN s.actual_irr IS NULL THEN 'unusable' WHEN i.id IS NULL THEN 'orphan' WHEN i.actual_irr IS NULL THEN 'unconfirmed'
       WHEN abs(s.actual_irr - i.actual_irr) > 1e-6 THEN 'stale' ELSE 'valid' END AS verdict,
  CASE WHEN i.id IS NULL THEN s.actual_irr ELSE i.actual_irr END AS corrected_irr
FROM (SELECT DISTINCT id FROM irr_cache) c LEFT JOIN stored s USING (id) LEFT JOIN irr i USING (id)
"""


# One row per group and month up to the group's last; competing endings as running sums and products.
DEFAULT_TIMING_SQL = "WITH" + LATEST_CTE + "," + TERMS_CTE + """,
ended AS (
  SELECT d.grade, TRY_CAST(trim(d.term, ' months') AS INTEGER) AS term, t.n_months AS month,
    CASE WHEN d.loan_status IN ('Charged Off', 'Default') THEN 'defaulted' WHEN d.loan_status = 'Fully Paid' THEN 'paid' ELSE 'open' END AS kind
  FROM dated d JOIN terms t USING (id)
  WHERE d.issue_date IS NOT NULL AND d.loan_status IN ('Charged Off', 'Default', 'Fully Paid', 'Current', 'In Grace Period',
                                                       'Late (16-30 days)', 'Late (31-120 days)')
),
months AS (SELECT grade, term, unnest(range(0, max(month) + 1)) AS month FROM ended GROUP BY grade, term),
counts AS (
  SELECT m.grade, m.term, m.month, count(e.kind) AS n, count(*) FILTER (WHERE e.kind = 'defaulted') AS defaults,
    count(*) FILTER (WHERE e.kind = 'paid') AS payoffs
  FROM months m LEFT JOIN ended e ON m.grade = e.grade AND m.term IS NOT DISTINCT FROM e.term AND m.month = e.month
  GROUP BY ALL
),
risk AS (
  SELECT *, sum(n) OVER (PARTITION BY grade, term ORDER BY month DESC) AS at_risk FROM counts
),
lasting AS (
  SELECT *, coalesce(product(1 - (defaults + payoffs) / at_risk) OVER (
    PARTITION BY grade, term ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS remaining
  FROM risk
)
SELECT grade, term, month::INTEGER AS month, at_risk::BIGINT AS at_risk, defaults::BIGINT AS defaults, payoffs::BIGINT AS payoffs,
  sum(remaining * defaults / at_risk) OVER w AS cum_default, sum(remaining * payoffs / at_risk) OVER w AS cum_paid
FROM lasting WINDOW w AS (PARTITION BY grade, term ORDER BY month)
"""

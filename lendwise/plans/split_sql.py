"""Reference SQL (DuckDB dialect) for the split, cohort and weight jobs."""

from lendwise.plans.return_sql import LATEST_CTE, SOLVE_CTE, TERMS_CTE

# Current labeled loans with an issue date, ranked by (issue date, id).
LABELED_CTE = """
labeled AS (
  SELECT id, grade, CAST(CASE WHEN loan_status = 'Charged Off' THEN 1 ELSE 0 END AS TINYINT) AS target,
    CAST(strptime(issue_d, '%b-%Y') AS DATE) AS issue_date
  FROM latest
  WHERE loan_status IN ('Charged Off', 'Fully Paid')
    AND regexp_full_match(issue_d, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}')
)"""

OUT_OF_TIME_SPLIT_SQL = "WITH" + LATEST_CTE + "," + LABELED_CTE + """,
ranked AS (
  SELECT id, issue_date, row_number() OVER (ORDER BY issue_date, id) - 1 AS r, count(*) OVER () AS n FROM labeled
),
sized AS (
  SELECT *, greatest(1, CAST(floor(n * (1.0 - 0.6 - 0.2)) AS BIGINT)) AS t0 FROM ranked
)
SELECT id, issue_date,
  CASE WHEN r >= n - CASE WHEN t0 >= n THEN greatest(1, n - 1) ELSE t0 END THEN 'test' ELSE 'pool' END AS split
FROM sized
"""

MONTH_COHORTS_SQL = "WITH" + LATEST_CTE + "," + LABELED_CTE + """,
months AS (SELECT date_trunc('month', issue_date)::DATE AS month, count(*) AS n_loans FROM labeled GROUP BY 1)
SELECT month, CAST(row_number() OVER (ORDER BY month) - 1 AS INTEGER) AS ordinal, n_loans,
  CAST(sum(n_loans) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - n_loans AS BIGINT)
    AS rows_before
FROM months
"""

VINTAGE_PERFORMANCE_SQL = "WITH" + LATEST_CTE + "," + TERMS_CTE + "," + SOLVE_CTE + "," + LABELED_CTE + """
SELECT date_trunc('month', l.issue_date)::DATE AS month, l.grade, count(*) AS n_loans,
  avg(CAST(l.target AS DOUBLE)) AS default_rate, count(i.actual_irr) AS n_irr, avg(i.actual_irr) AS mean_irr
FROM labeled l LEFT JOIN irr i USING (id)
GROUP BY 1, 2
"""

# Cost weights over the cleaned labeled rows (repeats kept).
COST_WEIGHTS_SQL = """
WITH rows AS (
  SELECT id, CAST(CASE WHEN loan_status = 'Charged Off' THEN 1 ELSE 0 END AS TINYINT) AS target,
    greatest(0.0, coalesce(loan_amnt, 0.0)) AS a
  FROM loans_raw WHERE loan_status IN ('Charged Off', 'Fully Paid')
),
med AS (SELECT CASE WHEN median(a) > 0 THEN median(a) ELSE 1.0 END AS m FROM rows),
raw AS (
  SELECT id, target,
    CASE WHEN target = 1 THEN 1.5 * least(greatest(ln(1 + a) / ln(1 + (SELECT m FROM med)), 0.5), 2.0)
         ELSE 1.0 END AS w
  FROM rows
)
SELECT id, target, w / (SELECT avg(w) FROM raw) AS sample_weight FROM raw
"""

# Funded amount and default rate per (state, grade) of current finished loans.
STATE_CONCENTRATION_SQL = "WITH" + LATEST_CTE + """,
finished AS (
  SELECT addr_state, grade, coalesce(funded_amnt, 0.0) AS funded,
    CASE WHEN loan_status = 'Charged Off' THEN 1.0 ELSE 0.0 END AS target
  FROM latest
  WHERE loan_status IN ('Charged Off', 'Fully Paid')
    AND regexp_full_match(issue_d, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}')
),
groups AS (
  SELECT addr_state, grade, count(*) AS n_loans, sum(funded) AS funded_amount, avg(target) AS default_rate
  FROM finished GROUP BY 1, 2
)
SELECT addr_state, grade, n_loans, funded_amount,
  CASE WHEN sum(funded_amount) OVER () > 0 THEN funded_amount / sum(funded_amount) OVER () END AS funded_share,
  default_rate
FROM groups
"""

# Exposure at charge-off, net recoveries and loss share per (issue month, grade).
LOSS_GIVEN_DEFAULT_SQL = "WITH" + LATEST_CTE + """,
defaulted AS (
  SELECT CAST(strptime(issue_d, '%b-%Y') AS DATE) AS month, grade,
    greatest(0.0, coalesce(funded_amnt, 0.0) - coalesce(total_rec_prncp, 0.0)) AS exposure,
    coalesce(recoveries, 0.0) - coalesce(collection_recovery_fee, 0.0) AS net
  FROM latest
  WHERE loan_status = 'Charged Off'
    AND regexp_full_match(issue_d, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}')
),
groups AS (
  SELECT month, grade, count(*) AS n_defaults, sum(exposure) AS exposure, sum(net) AS net_recovery
  FROM defaulted GROUP BY 1, 2
)
SELECT month, grade, n_defaults, exposure, net_recovery,
  CASE WHEN exposure > 0 THEN (exposure - net_recovery) / exposure END AS loss_given_default
FROM groups
"""

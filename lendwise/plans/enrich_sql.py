"""Reference SQL (DuckDB dialect) for the enrichment job and the IRR report.

The shared building blocks of :mod:`lendwise.plans.return_sql` key loans by
``id``; here every cleaned row gets its own key (``id``) and keeps the loan id
as ``loan_id``, so repeated rows are enriched one by one.
"""

from lendwise.plans.return_sql import RATE_CTES, SOLVE_CTE, TERMS_CTE

ENRICHED_CTES = """
latest AS (
  SELECT * REPLACE (CAST(row_number() OVER () AS BIGINT) AS id), id AS loan_id
  FROM loans_raw WHERE loan_status IN ('Charged Off', 'Fully Paid')
),""" + TERMS_CTE + "," + SOLVE_CTE + "," + RATE_CTES + """,
stored AS (
  SELECT id AS loan_id, actual_irr AS stored_irr FROM irr_cache
  WHERE actual_irr IS NOT NULL AND isfinite(actual_irr)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY written_at DESC, actual_irr DESC) = 1
),
base AS (
  SELECT l.loan_id, CAST(CASE WHEN l.loan_status = 'Charged Off' THEN 1 ELSE 0 END AS TINYINT) AS target,
    d.issue_date, r.risk_free_rate, coalesce(s.stored_irr, i.actual_irr) AS actual_irr,
    TRY_CAST(trim(l.int_rate, ' %') AS DOUBLE) AS int_rate, greatest(0.0, coalesce(l.loan_amnt, 0.0)) AS a
  FROM latest l
  JOIN dated d ON d.id = l.id
  JOIN loan_rf r ON r.id = l.id
  JOIN irr i ON i.id = l.id
  LEFT JOIN stored s ON s.loan_id = l.loan_id
),
scale AS (SELECT avg(int_rate) > 1 AS in_percent FROM base),
med AS (SELECT CASE WHEN median(a) > 0 THEN median(a) ELSE 1.0 END AS m FROM base),
weighted AS (
  SELECT *,
    CASE WHEN target = 1 THEN 1.5 * least(greatest(ln(1 + a) / ln(1 + (SELECT m FROM med)), 0.5), 2.0)
         ELSE 1.0 END AS w
  FROM base
),
enriched AS (
  SELECT loan_id AS id, target, issue_date, risk_free_rate, actual_irr,
    CASE WHEN (SELECT in_percent FROM scale) THEN int_rate / 100.0 ELSE int_rate END - risk_free_rate
      AS int_rate_spread,
    w / (SELECT avg(w) FROM weighted) AS sample_weight
  FROM weighted
)"""

ENRICH_LOANS_SQL = "WITH" + ENRICHED_CTES + """
SELECT id, target, issue_date, risk_free_rate, actual_irr, int_rate_spread, sample_weight FROM enriched
"""

IRR_REPORT_SQL = "WITH" + ENRICHED_CTES + """
SELECT count(*) AS n, avg(actual_irr) AS mean, stddev_samp(actual_irr) AS std, min(actual_irr) AS min,
  quantile_cont(actual_irr, 0.01) AS p01, quantile_cont(actual_irr, 0.05) AS p05,
  quantile_cont(actual_irr, 0.25) AS p25, quantile_cont(actual_irr, 0.5) AS p50,
  quantile_cont(actual_irr, 0.75) AS p75, quantile_cont(actual_irr, 0.95) AS p95,
  quantile_cont(actual_irr, 0.99) AS p99, max(actual_irr) AS max
FROM enriched WHERE actual_irr IS NOT NULL AND isfinite(actual_irr)
"""

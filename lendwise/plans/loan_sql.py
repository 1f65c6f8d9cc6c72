"""Reference SQL (DuckDB dialect) for the loan cleaning jobs.

Each constant states what a job in :mod:`lendwise.plans.loan_jobs` returns, over
tables registered as views under their names; tests compare the job with it.
Snapshot times are returned as plain ``TIMESTAMP`` values, as Spark returns them.
"""

# Month text such as 'Dec-2015' is matched against the twelve English
# three-letter month names and a four-digit year; anything else is null.

LABEL_OUTCOME_SQL = """
SELECT DISTINCT id, loaded_at::TIMESTAMP AS loaded_at,
       CAST(CASE WHEN loan_status = 'Charged Off' THEN 1 ELSE 0 END AS TINYINT) AS target
FROM loans_raw
WHERE loan_status IN ('Charged Off', 'Fully Paid')
"""

PARSE_MONTHS_SQL = """
SELECT DISTINCT id, loaded_at::TIMESTAMP AS loaded_at,
  CASE WHEN regexp_full_match(issue_d, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}')
       THEN CAST(strptime(issue_d, '%b-%Y') AS DATE) END AS issue_date,
  CASE WHEN regexp_full_match(earliest_cr_line, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}')
       THEN CAST(strptime(earliest_cr_line, '%b-%Y') AS DATE) END AS earliest_cr_date,
  CASE WHEN regexp_full_match(last_pymnt_d, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}')
       THEN CAST(strptime(last_pymnt_d, '%b-%Y') AS DATE) END AS last_pymnt_date
FROM loans_raw
"""

PARSE_UNITS_SQL = """
SELECT DISTINCT id, loaded_at::TIMESTAMP AS loaded_at,
  TRY_CAST(trim(term, ' months') AS INTEGER) AS term,
  TRY_CAST(trim(int_rate, ' %') AS DOUBLE) AS int_rate,
  TRY_CAST(trim(revol_util, ' %') AS DOUBLE) AS revol_util
FROM loans_raw
"""

PARSE_EMP_LENGTH_SQL = """
SELECT DISTINCT id, loaded_at::TIMESTAMP AS loaded_at,
  coalesce(TRY_CAST(nullif(regexp_extract(replace(replace(emp_length, '< 1 year', '0'), '10+ years', '10'),
                                          '([0-9]+)', 1), '') AS INTEGER), 0) AS emp_length_int
FROM loans_raw
"""

EFFECTIVE_INCOME_SQL = """
SELECT DISTINCT id, loaded_at::TIMESTAMP AS loaded_at,
  coalesce(annual_inc_joint, annual_inc) AS effective_annual_inc,
  coalesce(dti_joint, dti) AS effective_dti
FROM loans_raw
"""

CREDIT_HISTORY_YEARS_SQL = """
WITH parsed AS (
  SELECT id, loaded_at,
    CASE WHEN regexp_full_match(issue_d, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}')
         THEN CAST(strptime(issue_d, '%b-%Y') AS DATE) END AS issue_date,
    CASE WHEN regexp_full_match(earliest_cr_line, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}')
         THEN CAST(strptime(earliest_cr_line, '%b-%Y') AS DATE) END AS earliest_cr_date
  FROM loans_raw
)
SELECT DISTINCT id, loaded_at::TIMESTAMP AS loaded_at, datediff('day', earliest_cr_date, issue_date) / 365.25 AS credit_hist_years
FROM parsed
"""

AFFORDABILITY_RATIOS_SQL = """
SELECT DISTINCT id, loaded_at::TIMESTAMP AS loaded_at,
  CASE WHEN annual_inc / 12 + 1 <> 0 THEN installment / (annual_inc / 12 + 1) END AS installment_ratio,
  CASE WHEN annual_inc + 1 <> 0 THEN loan_amnt / (annual_inc + 1) END AS lti_ratio
FROM loans_raw
"""

RISK_FLAGS_SQL = """
SELECT DISTINCT id, loaded_at::TIMESTAMP AS loaded_at,
  CAST(application_type = 'Joint App' AS TINYINT) AS is_joint_app,
  CAST(tax_liens > 0 AS TINYINT) AS has_tax_liens,
  CAST(pub_rec > 0 AS TINYINT) AS has_pub_rec
FROM loans_raw
"""

IMPUTE_NEVER_COLUMNS_SQL = """
SELECT DISTINCT id, loaded_at::TIMESTAMP AS loaded_at,
  coalesce(mths_since_last_delinq, 9999) AS mths_since_last_delinq,
  CAST(mths_since_last_delinq IS NULL AS TINYINT) AS is_never_mths_since_last_delinq,
  coalesce(mths_since_last_record, 9999) AS mths_since_last_record,
  CAST(mths_since_last_record IS NULL AS TINYINT) AS is_never_mths_since_last_record,
  coalesce(mths_since_recent_inq, 9999) AS mths_since_recent_inq,
  CAST(mths_since_recent_inq IS NULL AS TINYINT) AS is_never_mths_since_recent_inq,
  coalesce(mths_since_last_major_derog, 9999) AS mths_since_last_major_derog,
  CAST(mths_since_last_major_derog IS NULL AS TINYINT) AS is_never_mths_since_last_major_derog
FROM loans_raw
"""

LATEST_LOAN_SNAPSHOT_SQL = """
SELECT id, loaded_at::TIMESTAMP AS loaded_at, loan_status, issue_d, last_pymnt_d, total_pymnt, funded_amnt, installment
FROM loans_raw
QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1
"""

# The streamed loan table ends equal to the latest snapshot per id.
LOAN_SNAPSHOT_STREAM_SQL = """
SELECT id, loaded_at::TIMESTAMP AS loaded_at, loan_status, total_pymnt, last_pymnt_d
FROM loans_raw
QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1
"""

VALIDATE_LOANS_RAW_SQL = """
WITH checked AS (
  SELECT DISTINCT id, loaded_at,
    CASE
      WHEN loan_status IS NULL THEN 'status_missing'
      WHEN NOT coalesce(regexp_full_match(issue_d, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}'), false)
        THEN 'issue_date_invalid'
      WHEN coalesce(TRY_CAST(trim(term, ' months') AS INTEGER) NOT IN (36, 60), true) THEN 'term_invalid'
      WHEN TRY_CAST(trim(int_rate, ' %') AS DOUBLE) IS NULL THEN 'rate_invalid'
      WHEN funded_amnt IS NULL OR installment IS NULL OR funded_amnt <= 0 THEN 'amount_invalid'
    END AS reason
  FROM loans_raw
)
SELECT id, loaded_at::TIMESTAMP AS loaded_at, reason FROM checked WHERE reason IS NOT NULL
"""

ENCODE_CATEGORIES_SQL = """
WITH ho AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS c
            FROM (SELECT DISTINCT home_ownership AS v FROM loans_raw WHERE home_ownership IS NOT NULL)),
     pu AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS c
            FROM (SELECT DISTINCT purpose AS v FROM loans_raw WHERE purpose IS NOT NULL)),
     il AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS c
            FROM (SELECT DISTINCT initial_list_status AS v FROM loans_raw WHERE initial_list_status IS NOT NULL)),
     vs AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS c
            FROM (SELECT DISTINCT verification_status AS v FROM loans_raw WHERE verification_status IS NOT NULL)),
     rows AS (SELECT DISTINCT id, loaded_at, home_ownership, purpose, initial_list_status, verification_status
              FROM loans_raw)
SELECT r.id, r.loaded_at::TIMESTAMP AS loaded_at,
  coalesce(ho.c, -1) AS home_ownership, coalesce(pu.c, -1) AS purpose,
  coalesce(il.c, -1) AS initial_list_status, coalesce(vs.c, -1) AS verification_status
FROM rows r
LEFT JOIN ho ON r.home_ownership = ho.v
LEFT JOIN pu ON r.purpose = pu.v
LEFT JOIN il ON r.initial_list_status = il.v
LEFT JOIN vs ON r.verification_status = vs.v
"""

# Restartable preprocessing ends with the cleaned rows of every labeled input row.
PREPROCESS_RESTARTABLE_SQL = """
SELECT id, CAST(CASE WHEN loan_status = 'Charged Off' THEN 1 ELSE 0 END AS TINYINT) AS target,
  CASE WHEN regexp_full_match(issue_d, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}')
       THEN CAST(strptime(issue_d, '%b-%Y') AS DATE) END AS issue_date,
  TRY_CAST(trim(term, ' months') AS INTEGER) AS term,
  TRY_CAST(trim(int_rate, ' %') AS DOUBLE) AS int_rate
FROM loans_raw
WHERE loan_status IN ('Charged Off', 'Fully Paid')
"""

# The cleaned, labeled loan table: one row per labeled input row (repeats
# kept), with the parsed fields, ratios, flags and never-imputed columns.
# The job also passes other raw columns through; this states the named ones.
PREPROCESS_LOANS_SQL = """
WITH labeled AS (
  SELECT *,
    CASE WHEN regexp_full_match(issue_d, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}')
         THEN CAST(strptime(issue_d, '%b-%Y') AS DATE) END AS issue_date,
    CASE WHEN regexp_full_match(earliest_cr_line, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}')
         THEN CAST(strptime(earliest_cr_line, '%b-%Y') AS DATE) END AS earliest_cr_date
  FROM loans_raw WHERE loan_status IN ('Charged Off', 'Fully Paid')
)
SELECT id, member_id, loan_status,
  CAST(CASE WHEN loan_status = 'Charged Off' THEN 1 ELSE 0 END AS TINYINT) AS target,
  issue_date,
  TRY_CAST(trim(term, ' months') AS INTEGER) AS term,
  TRY_CAST(trim(int_rate, ' %') AS DOUBLE) AS int_rate,
  installment, grade, sub_grade, funded_amnt, funded_amnt_inv, total_pymnt, total_rec_prncp, total_rec_int,
  recoveries, collection_recovery_fee, last_pymnt_d, loan_amnt,
  TRY_CAST(trim(revol_util, ' %') AS DOUBLE) AS revol_util,
  coalesce(TRY_CAST(nullif(regexp_extract(replace(replace(emp_length, '< 1 year', '0'), '10+ years', '10'),
                                          '([0-9]+)', 1), '') AS INTEGER), 0) AS emp_length_int,
  coalesce(annual_inc_joint, annual_inc) AS effective_annual_inc,
  coalesce(dti_joint, dti) AS effective_dti,
  datediff('day', earliest_cr_date, issue_date) / 365.25 AS credit_hist_years,
  CASE WHEN annual_inc / 12 + 1 <> 0 THEN installment / (annual_inc / 12 + 1) END AS installment_ratio,
  CASE WHEN annual_inc + 1 <> 0 THEN loan_amnt / (annual_inc + 1) END AS lti_ratio,
  CAST(application_type = 'Joint App' AS TINYINT) AS is_joint_app,
  CAST(tax_liens > 0 AS TINYINT) AS has_tax_liens,
  CAST(pub_rec > 0 AS TINYINT) AS has_pub_rec,
  coalesce(mths_since_last_delinq, 9999) AS mths_since_last_delinq,
  CAST(mths_since_last_delinq IS NULL AS TINYINT) AS is_never_mths_since_last_delinq,
  coalesce(mths_since_last_record, 9999) AS mths_since_last_record,
  CAST(mths_since_last_record IS NULL AS TINYINT) AS is_never_mths_since_last_record,
  coalesce(mths_since_recent_inq, 9999) AS mths_since_recent_inq,
  CAST(mths_since_recent_inq IS NULL AS TINYINT) AS is_never_mths_since_recent_inq,
  coalesce(mths_since_last_major_derog, 9999) AS mths_since_last_major_derog,
  CAST(mths_since_last_major_derog IS NULL AS TINYINT) AS is_never_mths_since_last_major_derog,
  home_ownership, purpose, verification_status, initial_list_status, dti, fico_range_low
FROM labeled
"""

"""Each job with an exact definition agrees with its reference SQL in DuckDB."""

import pytest

from lendwise.plans import (
    loan_jobs,
    loan_sql,
)
from tests.conftest import duck_rows, same_rows


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_preprocessed_named_columns_match_reference_sql(spark, sf001, odd, folder_name):
    folder = sf001 if folder_name == "sf0.01" else odd
    names, expected = duck_rows(folder, loan_sql.PREPROCESS_LOANS_SQL)
    df = loan_jobs.preprocess_loans_job(spark, folder).select(*names)
    same_rows([tuple(r) for r in df.collect()], expected, rel=1e-9, abs_tol=1e-12)
    leaking = {"url", "desc", "emp_title", "annual_inc", "out_prncp", "last_pymnt_amnt", "hardship_flag"}
    assert not leaking & set(loan_jobs.preprocess_loans_job(spark, folder).columns)

"""CSV sources: raw loans with quoted line breaks, yield files with either date header."""

import datetime as dt

from lendwise.operators import rates
from lendwise.sources.tables import read_loans_csv


def test_loan_csv_keeps_multiline_text_and_nulls_bad_numbers(spark, tmp_path):
    # Made-up loan rows; the description holds a quoted line break.
    path = tmp_path / "loans.csv"
    path.write_text(
        'id,loan_amnt,term,desc,loaded_at\n'
        '1,1000,36 months,"first line\nsecond ""quoted"" line",2020-01-01 00:00:00\n'
        '2,not a number, 60 months,,2020-02-01 00:00:00\n'
    )
    rows = {r["id"]: r for r in read_loans_csv(spark, str(path), multi_line=True).collect()}
    assert rows[1]["desc"] == 'first line\nsecond "quoted" line'
    assert rows[1]["loan_amnt"] == 1000.0
    assert rows[2]["loan_amnt"] is None
    assert rows[2]["loaded_at"] == dt.datetime(2020, 2, 1)


def test_rate_csv_headers_and_values(spark, tmp_path):
    # Made-up yield files in the two header styles.
    upper = tmp_path / "gs3.csv"
    upper.write_text("DATE,GS3\n2015-01-01, 1.5\n2015-02-01,.\nnot a date,2.0\n")
    lower = tmp_path / "gs5.csv"
    lower.write_text(" observation_date ,value\n2015-01-01,1.9\n")
    raw = rates.read_rate_csv(spark, str(upper), "GS3").unionByName(rates.read_rate_csv(spark, str(lower), "GS5"))
    got = sorted((r["series"], r["observation_date"], r["rate"]) for r in rates.load_rate_series(raw).collect())
    assert got == [("GS3", dt.date(2015, 1, 1), 1.5), ("GS3", dt.date(2015, 2, 1), None),
                   ("GS5", dt.date(2015, 1, 1), 1.9)]

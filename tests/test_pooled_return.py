"""Pooled vintage returns on small books built here, against a root search in plain Python."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lendwise.operators import returns
from lendwise.operators.snapshots import latest_loans
from lendwise.plans.return_jobs import vintage_pooled_return_job
from lendwise.sources.tables import read_loans

SCHEMA = ("loan_status string, issue_d string, last_pymnt_d string, funded_amnt double, installment double, "
          "total_pymnt double, out_prncp double")


def flows(row):
    """Payments of one loan by month, from 1."""
    _, issue, last, _, inst, total, worth = row
    months = {m: i for i, m in enumerate("Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split(), 1)}
    days = [dt.date(int(d[4:]), months[d[:3]], 1) for d in (issue, last or issue)]
    n = max(1, round((days[1] - days[0]).days / 30.4375)) if last else 1
    inst, total = round(inst, 2), round(total, 2)
    rest = total - inst * (n - 1)
    paid = [inst] * (n - 1) + [rest] if rest > 0 else [total / n] * n
    paid[-1] += worth
    return paid


def pooled(rows):
    invested, paid = sum(r[3] for r in rows), [flows(r) for r in rows]
    if not any(map(sum, paid)):
        return -1.0
    low, high = -0.9999, 50.0
    for _ in range(200):
        r = (low + high) / 2
        worth = sum(p / (1 + r) ** k for f in paid for k, p in enumerate(f, 1))
        low, high = (r, high) if worth > invested else (low, r)
    return min(3.0, max(-1.0, (1 + low) ** 12 - 1))


BOOK = [
    ("Fully Paid", "Jan-2015", "Jan-2018", 10000.0, 332.14, 11957.04, 0.0),
    ("Charged Off", "Jan-2015", "Jun-2015", 8000.0, 260.0, 1040.0, 0.0),
    ("Charged Off", "Jan-2015", None, 5000.0, 160.0, 0.0, 0.0),
    ("Current", "Jan-2015", "Dec-2016", 20000.0, 450.0, 10350.0, 12000.0),
    ("Current", "Jan-2015", "Dec-2016", 3000.0, 0.0, 0.0, 3000.0),
]


def test_book_against_a_root_search(spark):
    lost = [(*r[:1], "Feb-2015", *r[2:]) for r in BOOK[2:3] * 2]
    single = [(*r[:1], "Jan-2016", "Jan-2019", *r[3:]) for r in BOOK[:1]]
    left_out = [("Current", None, None, 1.0, 1.0, 1.0, 1.0), ("Current", "Jan-2015", None, 0.0, 1.0, 1.0, 1.0),
                ("Current", "Jan-2015", None, 5.0, None, 1.0, 1.0), ("Current", "Jan-2015", None, 5.0, 1.0, float("nan"), 1.0),
                ("Current", "Jan-2015", None, 5.0, 1.0, 1.0, -1.0)]
    loans = spark.createDataFrame(BOOK + lost + single + left_out, SCHEMA)
    rows = {str(r.month): r for r in returns.vintage_pooled_return(loans).collect()}
    assert set(rows) == {"2015-01-01", "2015-02-01", "2016-01-01"}
    book = rows["2015-01-01"]
    assert (book.n_loans, book.n_total_loss, book.invested, book.outstanding) == (5, 1, 46000.0, 15000.0)
    assert book.pooled_irr == pytest.approx(pooled(BOOK), abs=1e-9)
    assert rows["2015-02-01"].pooled_irr == -1.0 and rows["2015-02-01"].n_total_loss == 2
    alone = returns.realized_irr(spark.createDataFrame(single, SCHEMA)).first().actual_irr
    assert rows["2016-01-01"].pooled_irr == pytest.approx(alone, abs=1e-12)
    doubled = {str(r.month): r for r in returns.vintage_pooled_return(loans.union(loans)).collect()}
    assert all(doubled[m].pooled_irr == pytest.approx(r.pooled_irr, abs=1e-9) for m, r in rows.items())
    assert returns.vintage_pooled_return(loans.limit(0)).count() == 0


def test_accounts_reinvest_what_their_loans_pay(spark):
    book = [("A", *BOOK[0]), ("A", *BOOK[1]), ("A", *BOOK[3][:1], "Apr-2015", *BOOK[3][2:]), ("B", *BOOK[1][:1], "Mar-2015", *BOOK[1][2:]), ("B", *BOOK[4])]
    frame = spark.createDataFrame(book, "grade string, " + SCHEMA)
    found = {(r.account, str(r.month)[:7]): r for r in returns.reinvest_account(frame).collect()}
    for account in ("A", "B", "buy_all"):
        own = [r[1:] for r in book if account in (r[0], "buy_all")]
        issued = [dt.datetime.strptime(r[1], "%b-%Y") for r in own]
        at = [d.year * 12 + d.month - 1 for d in issued]
        cash, shares = 1000.0, {}
        last = max(m + len(flows(r)) for m, r in zip(at, own))
        for month in range(min(at), last + 1):
            received = sum(shares[m] * flows(r)[month - m - 1] for m, r in zip(at, own) if m < month <= m + len(flows(r)))
            cash += received
            new = sum(r[3] for m, r in zip(at, own) if m == month)
            spent = cash if new else 0.0
            shares[month], cash = spent / new if new else 0.0, cash - spent
            row = found.pop((account, f"{month // 12}-{month % 12 + 1:02d}"))
            assert (row.received, row.invested, row.cash) == pytest.approx((received, spent, cash))
    assert not found and returns.reinvest_account(frame.limit(0)).count() == 0


def test_months_of_the_loan_table(spark, sf0001):
    found = {str(r.month): r for r in vintage_pooled_return_job(spark, sf0001).collect()}
    columns = SCHEMA.replace(" double", "").replace(" string", "").split(", ")
    loans = latest_loans(read_loans(spark, sf0001)).filter(F.col("issue_d").rlike("^[A-Z][a-z]{2}-20[0-9]{2}$")).select(*columns).collect()
    whole = {m: r for m, r in found.items() if r.n_loans == sum(x.issue_d == dt.date.fromisoformat(m).strftime("%b-%Y") for x in loans)}
    assert len(whole) > len(found) // 2
    for month, row in whole.items():
        book = [tuple(x) for x in loans if x.issue_d == dt.date.fromisoformat(month).strftime("%b-%Y")]
        assert row.invested == pytest.approx(sum(b[3] for b in book)) and row.pooled_irr == pytest.approx(pooled(book), abs=1e-7)

"""Realized internal rate of return as a pure column expression.

A loan pays ``I`` in months 1..n-1 and the balloon ``B = T - I(n-1)`` in month n
when ``B > 0``; otherwise it pays ``T/n`` in each of n months. The monthly rate
``r`` makes the present value of those payments equal the principal ``P``.

Present value falls as ``r`` rises, so the root is unique. Newton's method finds it in a
few steps: the logarithm of the present value is a convex and nearly straight function of
``log(1 + r)``, so the steps can't run away. Where they end without the principal, a 60-step
bisection on [-0.999, 5] takes over, written as a fold over the step
widths: starting at the lower bound, a step is taken whenever the present value
there still exceeds ``P``. Roots above 5 per month annualize far above the clip
of 300%, so they only need the bracket check at ``5 * 1.5**20``; beyond it, and
below the lower bound, there is no root and the result is null.

Everything is a built-in expression (a higher-order ``aggregate``), so it runs in
the JVM with no Python UDF.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendwise.functions.columns import col

LOWER_BOUND = -0.999
UPPER_BOUND = 5.0
WIDEST_UPPER_BOUND = 5.0 * 1.5**20
BISECTION_STEPS = 60
NEWTON_STEPS = 8
# Newton's result holds when its present value is the principal but for this share.
NEWTON_TOLERANCE = 1e-12
# Below this |r| the annuity factor uses its Taylor series, which avoids the
# cancellation in 1 - (1+r)^-m near break-even.
SERIES_RADIUS = 1e-6
ANNUAL_MIN = -1.0
ANNUAL_MAX = 3.0
# Half-widths of the bisection: (upper - lower) / 2**j for j = 1..60.
STEP_WIDTHS = [(UPPER_BOUND - LOWER_BOUND) / 2.0**j for j in range(1, BISECTION_STEPS + 1)]


def annuity_factor(m: Column, r: Column) -> Column:
    """Present value of 1 paid at the end of each of ``m`` months at rate ``r``."""
    m = m.cast("double")
    series = m * (
        F.lit(1.0)
        - (m + 1) / 2 * r
        + (m + 1) * (m + 2) / 6 * r * r
        - (m + 1) * (m + 2) * (m + 3) / 24 * r * r * r
    )
    closed = (F.lit(1.0) - F.pow(F.lit(1.0) + r, -m)) / r
    return F.when(F.abs(r) < F.lit(SERIES_RADIUS), series).otherwise(closed)


def schedule_present_value(installment: Column, n_months: Column, total_paid: Column, r: Column) -> Column:
    """Present value at monthly rate ``r`` of the implied payment schedule."""
    n = n_months.cast("double")
    balloon = total_paid - installment * (n - 1)
    balloon_pv = installment * annuity_factor(n - 1, r) + balloon * F.pow(F.lit(1.0) + r, -n)
    level_pv = (total_paid / n) * annuity_factor(n, r)
    return F.when(balloon > 0, balloon_pv).otherwise(level_pv)


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), use)[0]


def newton_rate(principal: Column, installment: Column, n_months: Column, total_paid: Column) -> Column:
    """Monthly rate near the root, from steps that start at a rate of zero; null where they fail."""
    n = n_months.cast("double")
    balloon = total_paid - installment * (n - 1)
    # Level payments in months 1 to m, and a last one in month m + 1.
    terms = F.when(balloon > 0, F.array(installment, n - 1, balloon)).otherwise(F.array(total_paid / n, n, F.lit(0.0)))

    def steps(level: Column, m: Column, last: Column) -> Column:
        def step(r: Column, discount: Column, factor: Column) -> Column:
            end = last * F.try_divide(discount, 1 + r)
            slope = F.when(F.abs(r) < SERIES_RADIUS, -m * (m + 1) / 2).otherwise((m * F.try_divide(discount, 1 + r) - factor) / r)
            fall = (m + 1) * end - level * slope * (1 + r)
            return _named(level * factor + end, lambda value: (
                (1 + r) * F.exp(F.try_divide(F.log(F.try_divide(value, principal)) * value, fall)) - 1))

        return F.aggregate(
            F.array(*[F.lit(0)] * NEWTON_STEPS), F.lit(0.0),
            lambda r, _: _named(F.pow(1 + r, -m), lambda discount: _named(
                F.when(F.abs(r) < SERIES_RADIUS, m * (1 - (m + 1) / 2 * r)).otherwise((1 - discount) / r),
                lambda factor: step(r, discount, factor))))

    return _named(terms, lambda t: _named(t[0], lambda level: _named(t[1], lambda m: _named(t[2], lambda last: steps(level, m, last)))))


def _guarded_fold(principal: Column, installment: Column, n_months: Column, total_paid: Column,
                  finish) -> Column:
    p, i, n, t = principal, installment, n_months, total_paid

    def pv(r: Column) -> Column:
        return schedule_present_value(i, n, t, r)

    has_low = pv(F.lit(LOWER_BOUND)) >= p
    above_first = pv(F.lit(UPPER_BOUND)) > p
    beyond_all = pv(F.lit(WIDEST_UPPER_BOUND)) > p

    def done(lo: Column) -> Column:
        return (
            F.when(~has_low | has_low.isNull(), F.lit(None).cast("double"))
            .when(above_first & beyond_all, F.lit(None).cast("double"))
            .when(above_first, finish(F.lit(WIDEST_UPPER_BOUND)))
            .otherwise(finish(lo))
        )

    widths = F.array(*[F.lit(w) for w in STEP_WIDTHS])
    bisected = F.aggregate(
        widths,
        F.lit(LOWER_BOUND),
        lambda lo, w: F.when(pv(lo + w) > p, lo + w).otherwise(lo),
        done,
    )

    def settled(r: Column) -> Column:
        is_root = r.between(LOWER_BOUND, UPPER_BOUND) & (F.abs(F.try_divide(pv(r), p) - 1) < NEWTON_TOLERANCE)
        return F.when(is_root, finish(r)).otherwise(bisected)

    return _named(newton_rate(p, i, n, t), settled)


def monthly_irr(principal: str | Column, installment: str | Column, n_months: str | Column,
                total_paid: str | Column) -> Column:
    """Monthly rate whose discounted schedule equals the principal, or null.

    A root above the first bracket is reported as ``5 * 1.5**20``, a marker that
    annualizes above the clip.
    """
    return _guarded_fold(col(principal), col(installment), col(n_months), col(total_paid), lambda r: r)


def annualized_irr(principal: str | Column, installment: str | Column, n_months: str | Column,
                   total_paid: str | Column) -> Column:
    """``(1 + r)^12 - 1`` of :func:`monthly_irr`, clipped to [-1, 3]; null stays null.

    The whole computation is a single expression (guards and
    annualizing live in its lambdas), so a filter that the optimizer
    pushes below it copies one node rather than a tree of references.
    """
    return _guarded_fold(col(principal), col(installment), col(n_months), col(total_paid), _annualize_value)


def _annualize_value(r: Column) -> Column:
    annual = F.pow(F.lit(1.0) + r, F.lit(12.0)) - F.lit(1.0)
    return F.least(F.greatest(annual, F.lit(ANNUAL_MIN)), F.lit(ANNUAL_MAX))


def pooled_irr(invested: Column, payments: Column) -> Column:
    """Annualized return of many loans taken as one, clipped to [-1, 3]; -1 when nothing comes back.

    ``payments`` is an array of one struct per number of months ``n``: the summed ``installments``
    paid in months 1 to n-1, the ``balloons`` of month n, the ``levels`` paid in each of n months and
    the ``worth`` left in month n. Present values add up, so the rate is found by the bisection that
    solves one loan, and a pool of one loan has that loan's return.
    """
    def pv(r: Column) -> Column:
        def part(amount: Column, factor: Column) -> Column:
            # An absent payment counts nothing, however large its factor.
            return F.when(amount > 0, amount * factor).otherwise(F.lit(0.0))

        return F.aggregate(payments, F.lit(0.0), lambda total, s: (
            total + part(s["installments"], annuity_factor(s["n"] - 1, r)) + part(s["levels"], annuity_factor(s["n"], r))
            + part(s["balloons"] + s["worth"], F.pow(F.lit(1.0) + r, -s["n"].cast("double")))))

    return F.aggregate(F.array(*[F.lit(w) for w in STEP_WIDTHS]), F.lit(LOWER_BOUND),
                       lambda lo, w: F.when(pv(lo + w) > invested, lo + w).otherwise(lo), _annualize_value)


def months_on_book(issue_date: str | Column, last_payment_date: str | Column) -> Column:
    """``max(1, round(days / 30.4375))`` with halves to even; 0 if a date is null."""
    d0, d1 = col(issue_date), col(last_payment_date)
    months = F.greatest(F.lit(1.0), F.rint(F.datediff(d1, d0) / F.lit(30.4375)))
    return F.when(d0.isNotNull() & d1.isNotNull(), months).otherwise(F.lit(0.0)).cast("int")

"""Parsers for the loan platform's raw text formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendwise.functions.columns import col

# English three-letter month abbreviations, capitalised, followed by a
# hyphen and a four-digit year, as in 'Dec-2015'.
MONTH_TEXT_PATTERN = r"^(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}$"

# Characters stripped from both ends of the term text (' 36 months').
TERM_STRIP_CHARS = " months"
# Characters stripped from both ends of percent text (' 13.56%').
PERCENT_STRIP_CHARS = " %"


def parse_month(c: str | Column) -> Column:
    """'Dec-2015' -> 2015-12-01; anything else (two-digit years, ISO dates,
    'n/a', spaces, wrong case) -> null."""
    x = col(c)
    return F.when(x.rlike(MONTH_TEXT_PATTERN), F.try_to_date(x, "MMM-yyyy"))


ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_iso_date(c: str | Column) -> Column:
    """'2015-12-01' -> 2015-12-01; anything else -> null."""
    x = col(c)
    return F.when(x.rlike(ISO_DATE_PATTERN), F.try_to_date(x, "yyyy-MM-dd"))


def strip_chars(c: str | Column, chars: str) -> Column:
    """Remove any of ``chars`` from both ends (a character set, not a word)."""
    return F.btrim(col(c), F.lit(chars))


def parse_term(c: str | Column) -> Column:
    """' 36 months' -> 36 as an int; unparsable or null -> null."""
    return strip_chars(c, TERM_STRIP_CHARS).try_cast("int")


def parse_percent(c: str | Column) -> Column:
    """' 13.56%' -> 13.56 (still in percent); unparsable or null -> null."""
    return strip_chars(c, PERCENT_STRIP_CHARS).try_cast("double")


def parse_emp_length(c: str | Column) -> Column:
    """'< 1 year' -> 0, '10+ years' -> 10, else the first run of digits; text
    without digits and null -> 0."""
    x = F.replace(F.replace(col(c), F.lit("< 1 year"), F.lit("0")), F.lit("10+ years"), F.lit("10"))
    digits = F.regexp_extract(x, r"(\d+)", 1)
    return F.coalesce(F.when(digits != "", digits).try_cast("int"), F.lit(0))


def term_series(term: str | Column, series_36: str = "GS3", series_60: str = "GS5") -> Column:
    """Yield series for a loan term: text containing '60' -> 5-year series,
    else containing '36' -> 3-year series, else null."""
    t = col(term).cast("string")
    return F.when(t.contains("60"), F.lit(series_60)).when(t.contains("36"), F.lit(series_36))

"""Date readers for SAS day counts and compact digit-only date text."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.numbers import to_int_sql
from landfall.functions.sqlexpr import ident, raw_literal

SAS_EPOCH = _dt.date(1960, 1, 1)
# Day counts from 1960-01-01 that stay within years 1 to 9999.
SAS_MIN_DAYS = (_dt.date(1, 1, 1) - SAS_EPOCH).days
SAS_MAX_DAYS = (_dt.date(9999, 12, 31) - SAS_EPOCH).days

# Field readings in preference order: two-digit month and day before one
# digit; the year always has four digits.
_MONTH = r"(1[0-2]|0[1-9]|[1-9])"
_DAY = r"(3[01]|[12]\d|0[1-9]|[1-9])"
_YEAR = r"(\d{4})"

_LAYOUTS = {
    "ymd": (f"^{_YEAR}{_MONTH}{_DAY}\\z", "$1-$2-$3"),
    "mdy": (f"^{_MONTH}{_DAY}{_YEAR}\\z", "$3-$1-$2"),
}


def sas_date_sql(e: str) -> str:
    """A SAS day count (days since 1960-01-01, as float text) as a date.

    Counts outside years 1 to 9999 give NULL, and so does day 0: the exports
    use 1960-01-01 as a placeholder for "unknown".
    """
    return sas_date_from_days_sql(to_int_sql(e))


def lenient_date_sql(e: str, layout: str) -> str:
    """Digit-only date text in ``"ymd"`` (yyyyMMdd) or ``"mdy"`` (MMddyyyy) order.

    Month and day may have one or two digits; two-digit readings are preferred,
    the whole text must be used and an impossible date gives NULL, so
    ``"1012016"`` read as ``"mdy"`` is 2016-10-01 and ``"20160230"`` is NULL.

    One regular-expression pass rewrites a matching text to ``yyyy-M-d``, which
    is then cast with a ``T`` after it.  A text that does not match stays as it
    was and, with a ``T`` but no ``-``, is no date.  Year 0000 is rejected.
    """
    pattern, order = _LAYOUTS[layout]
    year_zero = f"startswith({e}, '0000')" if layout == "ymd" else f"endswith({e}, '0000')"
    iso = f"regexp_replace({e}, {raw_literal(pattern)}, '{order}')"
    return (
        f"(CASE WHEN instr({e}, '-') = 0 AND NOT {year_zero} "
        f"THEN try_cast(concat({iso}, 'T') AS DATE) END)"
    )


def sas_date_from_days_sql(days: str) -> str:
    """A date from an already-read SAS day count (see :func:`sas_date_sql`)."""
    return (
        f"(CASE WHEN {days} BETWEEN {SAS_MIN_DAYS} AND {SAS_MAX_DAYS} AND {days} <> 0 "
        f"THEN date_add(DATE'{SAS_EPOCH.isoformat()}', {days}) END)"
    )


def sas_date(name: str) -> Column:
    return F.expr(sas_date_sql(ident(name)))


def lenient_date(name: str, layout: str) -> Column:
    return F.expr(lenient_date_sql(ident(name), layout))

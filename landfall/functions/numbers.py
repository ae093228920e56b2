"""Lenient numeric readers for values exported as float text ("2016.0").

Each reader exists as SQL text (``*_sql``, taking an expression's text) and
as a ``Column`` (taking a column name).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.sqlexpr import ident, raw_literal

# A plain decimal number, optionally signed, with an optional exponent and
# surrounding white space.  Java's double parser also accepts hex floats and
# "d"/"f" suffixes, and "NaN"/"Infinity"; none of those is a decimal number.
DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def to_float_sql(e: str) -> str:
    """Text read as a decimal number, as a double; anything else is NULL."""
    return f"(CASE WHEN {e} RLIKE {raw_literal(DECIMAL_PATTERN)} THEN try_cast({e} AS DOUBLE) END)"


def to_int_sql(e: str) -> str:
    """Text read as a decimal number and truncated toward zero; NULL when
    unreadable or outside the 32-bit range, whatever the ANSI setting."""
    return f"try_cast({to_float_sql(e)} AS INT)"


def to_code_sql(e: str) -> str:
    """A numeric code in plain digits: ``"101.0"`` gives ``"101"``."""
    return f"CAST({to_int_sql(e)} AS STRING)"


def to_float(name: str) -> Column:
    return F.expr(to_float_sql(ident(name)))


def to_int(name: str) -> Column:
    """``"2016.0"`` gives 2016 and ``"-3.9"`` gives -3; junk gives NULL."""
    return F.expr(to_int_sql(ident(name)))


def to_code(name: str) -> Column:
    return F.expr(to_code_sql(ident(name)))

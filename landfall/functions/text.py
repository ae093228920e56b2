"""Text clean-up expressions for code lists and free-text labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.sqlexpr import ident, raw_literal

# Characters that count as white space around a value: the characters for
# which Python's str.isspace() is true.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_space_sql(e: str) -> str:
    """Remove surrounding white space, tabs and Unicode spaces included."""
    return f"btrim({e}, {raw_literal(WHITESPACE)})"


def delete_apostrophes_sql(e: str) -> str:
    """Delete every apostrophe, inner ones included."""
    return f"replace({e}, \"'\", '')"


def unquote_sql(e: str) -> str:
    """Delete every apostrophe, then strip surrounding white space.

    ``"\\t'COTE D'IVOIRE' "`` gives ``"COTE DIVOIRE"``; NULL stays NULL.
    """
    return strip_space_sql(delete_apostrophes_sql(e))


def blank_to_null_sql(e: str) -> str:
    """NULL for empty text, white space only, or NUL characters only."""
    return f"(CASE WHEN NOT {e} RLIKE {raw_literal(r'^[\s\x00]*$')} THEN {e} END)"


def split_first_comma_sql(e: str, piece: int) -> str:
    """Piece ``piece`` (0-based) of the text cut at every comma, NULL if absent."""
    return f"get(split({e}, ',', -1), {piece})"


def split_last_comma_sql(e: str) -> tuple[str, str]:
    """Cut once at the last comma: (before, after), nothing trimmed.

    Text without a comma gives itself and NULL.
    """
    after = f"substring_index({e}, ',', -1)"
    before = (
        f"(CASE WHEN instr({e}, ',') > 0 THEN substr({e}, 1, length({e}) - length({after}) - 1) "
        f"ELSE {e} END)"
    )
    return before, f"(CASE WHEN instr({e}, ',') > 0 THEN {after} END)"


def strip_space(name: str) -> Column:
    return F.expr(strip_space_sql(ident(name)))


def unquote(name: str) -> Column:
    return F.expr(unquote_sql(ident(name)))


def blank_to_null(name: str) -> Column:
    return F.expr(blank_to_null_sql(ident(name)))

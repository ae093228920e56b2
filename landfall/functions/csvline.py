"""Comma-separated text lines parsed with native regular expressions.

A field is either quoted (``"..."``, where ``""`` stands for one quote and
commas are literal) or unquoted (any text without a comma that does not
start with a quote).  A line that does not split into such fields, for
example one that leaves a quote open, is malformed.
"""

from __future__ import annotations

from landfall.functions.sqlexpr import raw_literal

_QUOTED = r'"(?:[^"]++|"")*+"'
_UNQUOTED = r'[^,"][^,]*+'
# A whole line of well-formed fields.  Possessive quantifiers keep the
# matcher linear and shallow even on very long lines.
WELL_FORMED_LINE = rf"^(?:{_QUOTED}|{_UNQUOTED})?(?:,(?:{_QUOTED}|{_UNQUOTED})?)*+\z"
# One field preceded by its comma; a comma is prepended to the line so that
# every field, the first and empty ones included, has one.
FIELD = r',("(?:[^"]++|"")*+"|[^,]*+)'


def well_formed_sql(line: str) -> str:
    """True when the line is non-empty and splits into well-formed fields."""
    return f"({line} <> '' AND {line} RLIKE {raw_literal(WELL_FORMED_LINE)})"


def csv_fields_sql(line: str) -> str:
    """The fields of a well-formed line as an array of strings.

    Quotes are removed from quoted fields and doubled quotes undone; empty
    fields become NULL.  The result is meaningless for malformed lines.
    """
    unquoted = (
        "CASE WHEN startswith(f, '\"') "
        "THEN regexp_replace(substr(f, 2, length(f) - 2), '\"\"', '\"') ELSE f END"
    )
    return (
        f"transform(regexp_extract_all(concat(',', {line}), {raw_literal(FIELD)}, 1), "
        f"f -> nullif({unquoted}, ''))"
    )


def header_names_sql(line: str) -> str:
    """Column names of a header line: the line cut at every comma."""
    return f"split({line}, ',', -1)"

"""Helpers for writing column expressions as Spark SQL text.

Expressions are composed as SQL text and handed to Spark in one call
(``F.expr`` or ``selectExpr``); Spark parses them into the same Catalyst
expressions the ``functions`` API builds, at a fraction of the driver-side
cost for wide projections.
"""

from __future__ import annotations


def ident(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def raw_literal(text: str) -> str:
    """A raw SQL string literal (no escape processing) holding ``text``."""
    if "'" in text:
        raise ValueError("raw literals cannot hold an apostrophe")
    return "r'" + text + "'"


def literal(text: str) -> str:
    """A SQL string literal holding ``text`` exactly."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

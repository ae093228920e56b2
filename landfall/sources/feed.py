"""Daily update files delivered as a table of text lines.

Every file starts with a header line naming its columns; files differ in
column order and set.  Data lines are bound to their own file's header by a
join on the file name against one header row per file, which is broadcast
after a size check (the header side grows with the number of files, not the
number of lines), so binding never shuffles the lines themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions import ident
from landfall.functions.csvline import csv_fields_sql, header_names_sql, well_formed_sql
from landfall.operators.cleaning import ARRIVAL_COLUMNS
from landfall.operators.joins import broadcast_if_small

LINEAGE = ("line_id", "file_name", "delivered_at")

# Files per load whose headers are shipped to every task.
MAX_BROADCAST_HEADERS = 200_000


def headers(feed_lines: DataFrame) -> DataFrame:
    """One row per file: the position of each arrival column in its header.

    A position of 0 means the file lacks that column.
    """
    head = feed_lines.where("line_no = 1").selectExpr(
        "file_name AS _h_file", f"{header_names_sql('line')} AS _names"
    )
    return head.selectExpr(
        "_h_file",
        "size(_names) AS _width",
        *[f"CAST(array_position(_names, '{c}') AS INT) AS _pos_{c}" for c in ARRIVAL_COLUMNS],
    )


def field_sql(name: str) -> str:
    """SQL text of one arrival column's raw value on a bound line."""
    pos = ident(f"_pos_{name}")
    return f"(CASE WHEN {pos} > 0 THEN try_element_at(_fields, {pos}) END)"


def bind_lines(feed_lines: DataFrame) -> DataFrame:
    """Data lines with their fields, their header's width and column positions."""
    data = feed_lines.where("line_no > 1").selectExpr(
        *LINEAGE,
        "line_no",
        "line",
        f"{well_formed_sql('line')} AS _well_formed",
        f"{csv_fields_sql('line')} AS _fields",
    )
    heads = broadcast_if_small(headers(feed_lines), MAX_BROADCAST_HEADERS)
    bound = data.join(heads, data["file_name"] == heads["_h_file"], "left")
    return bound.withColumn(
        "_malformed",
        F.expr("NOT coalesce(_well_formed AND size(_fields) = _width, false)"),
    )


def parsed_rows(bound: DataFrame) -> DataFrame:
    """Well-formed data lines as raw (string) arrival rows plus lineage."""
    ok = bound.where("NOT _malformed")
    return ok.selectExpr(*LINEAGE, *[f"{field_sql(c)} AS {c}" for c in ARRIVAL_COLUMNS])


def parse_feed_lines(feed_lines: DataFrame) -> DataFrame:
    """Each well-formed data line bound to its own file's header.

    Columns are ``line_id, file_name, delivered_at`` and the 28 arrival
    columns as text (NULL when the file lacks the column or the field is
    empty); extra header columns are dropped and malformed lines give no row.
    """
    return parsed_rows(bind_lines(feed_lines))

"""Headerless code-list text: one ``code <sep> label`` pair per line.

Lists arrive either as a table of lines (``file_name, line_no, line``) or as
plain text files; both end up as a frame with a ``line`` column that
:func:`split_pairs` cuts into raw (code, label) pieces.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.sqlexpr import raw_literal

COUNTRIES_FILE = "countries_codes.txt"
STATES_FILE = "us_states.txt"
PORTS_FILE = "ports.txt"
MODES_FILE = "modes.txt"
VISA_INTENTS_FILE = "visa_intents_types.txt"
VISA_TYPES_FILE = "visa_types.txt"
COUNTRIES_REVISION_FILE = "countries_codes_rev.txt"
STATES_REVISION_FILE = "us_states_rev.txt"
PORTS_REVISION_FILE = "ports_rev.txt"


def lines_of(code_list_lines: DataFrame, file_name: str) -> DataFrame:
    """The non-empty lines of one list file from a table of lines."""
    return code_list_lines.where(
        (F.col("file_name") == file_name) & (F.col("line") != "")
    ).select("line")


def read_code_list_file(spark: SparkSession, path: str) -> DataFrame:
    """The non-empty lines of code-list text files (UTF-8) at ``path``."""
    return spark.read.text(path, lineSep="\n").select(F.regexp_replace("value", "\r$", "").alias("line")).where("line <> ''")


def split_pairs(lines: DataFrame, sep: str = "=", carry: Sequence[str] = ()) -> DataFrame:
    """Cut each line at every ``sep``: ``code`` is piece 0, ``label`` piece 1.

    Later pieces are ignored and a line without ``sep`` has a NULL label.
    ``carry`` names columns passed through in front.
    """
    pieces = f"split(line, {raw_literal(_literal_regex(sep))}, -1)"
    return lines.selectExpr(*carry, f"get({pieces}, 0) AS code", f"get({pieces}, 1) AS label")


def _literal_regex(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)

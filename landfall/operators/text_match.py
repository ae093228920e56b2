"""Nearest names by edit distance, without comparing every pair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Distance allowed for each character of a name.
ALLOWED_SHARE = 4
# A name of L characters with L // ALLOWED_SHARE edits has that many pieces and
# one more, none of them longer than this.
_LONGEST_PIECE = ALLOWED_SHARE


def nearest_names(names: DataFrame, listed: DataFrame) -> DataFrame:
    """For each ``name``, the listed code whose name takes the fewest edits.

    ``names`` has one column ``name``; ``listed`` has ``code`` and ``listed_name``.
    Case is ignored, and a match may take at most one edit for every
    ``ALLOWED_SHARE`` characters of the name.  A name cut into one piece more
    than its edits keeps a piece whole in every match, so only names that share
    a piece are compared; none within the distance is missed.  Ties go to the
    least code, then name.  Returns ``name``, ``distance``, ``suggested_code``
    and ``suggested_name`` for the names that have a match.
    """
    cut = names.where("name IS NOT NULL").distinct().selectExpr("name", "lower(name) AS text").selectExpr(
        "name", "text", "char_length(text) AS size", f"CAST(char_length(text) DIV {ALLOWED_SHARE} AS INT) AS edits"
    )
    piece = "substring(text, CAST(i * size DIV (edits + 1) AS INT) + 1, CAST((i + 1) * size DIV (edits + 1) - i * size DIV (edits + 1) AS INT))"
    asked = cut.selectExpr("name", "text", "size", "edits", f"explode(array_distinct(transform(sequence(0, edits), i -> {piece}))) AS piece")
    known = listed.where("listed_name IS NOT NULL").distinct().selectExpr("code", "listed_name", "lower(listed_name) AS listed_text")
    # All stretches up to the longest piece, and the empty one for an empty name.
    grams = (
        f"flatten(transform(sequence(1, {_LONGEST_PIECE}), n -> transform(sequence(1, greatest(char_length(listed_text) - n + 1, 1)), "
        "at -> substring(listed_text, at, n))))"
    )
    offered = known.selectExpr("*", f"explode(array_distinct({grams})) AS piece")
    near = asked.join(offered, "piece").where("abs(char_length(listed_text) - size) <= edits")
    near = near.select("name", "text", "edits", "code", "listed_name", "listed_text").distinct()
    found = near.selectExpr("name", "edits", "levenshtein(text, listed_text) AS distance", "code", "listed_name").where("distance <= edits")
    best = found.groupBy("name").agg(F.min(F.struct("distance", "code", "listed_name")).alias("best"))
    return best.selectExpr("name", "best.distance", "best.code AS suggested_code", "best.listed_name AS suggested_name")

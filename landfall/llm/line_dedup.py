"""Removal of lines that a site repeats over many pages, and of recurring passages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.storage import written

BOILERPLATE_RATIO = 0.1
MIN_PAGES = 10
LONG_WORDS = 50

# The same result in DuckDB, from a view ``documents`` with distinct ``doc_id``.
LINE_DEDUP_SQL = """
WITH pages AS (
    SELECT doc_id, source, coalesce(text, '') AS page, string_split(coalesce(text, ''), chr(10)) AS split FROM documents
), lines AS (
    SELECT *, len(regexp_extract_all(line, '[^ \\t\\r]+')) AS words
    FROM (SELECT doc_id, source, page, unnest(split) AS line, unnest(range(len(split))) AS line_no FROM pages)
), site AS (
    SELECT source, count(DISTINCT page) AS pages FROM pages GROUP BY source
), boilerplate AS (
    SELECT l.source, l.line
    FROM (SELECT source, line, count(DISTINCT page) AS pages FROM lines WHERE words > 0 GROUP BY source, line) l
    JOIN site s ON l.source IS NOT DISTINCT FROM s.source
    WHERE l.pages >= 10 AND l.pages > 0.1 * s.pages
), judged AS (
    SELECT l.*, b.line IS NOT NULL AS framed, coalesce(max(l.words) FILTER (WHERE b.line IS NULL) OVER (PARTITION BY l.doc_id), 0) >= 50 AS holds
    FROM lines l LEFT JOIN boilerplate b ON l.source IS NOT DISTINCT FROM b.source AND l.line = b.line
), seen AS (
    SELECT *, words >= 50 AND NOT framed AND row_number() OVER (PARTITION BY line, framed ORDER BY doc_id, line_no) > 1 AS repeated,
        holds AND min(doc_id) OVER (PARTITION BY page, holds) < doc_id AS copied
    FROM judged
)
SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (WHERE NOT (framed OR repeated OR copied)), '') AS text,
       count(*) FILTER (WHERE framed OR repeated OR copied) AS n_dropped
FROM seen GROUP BY doc_id
"""

_LINES = "split(coalesce(text, ''), '\\n', -1)"


def _is_long(line: str) -> str:
    """SQL for whether a line has ``LONG_WORDS`` words; short ones are told by their size."""
    words = f"^[ \\t\\r]*+(?:[^ \\t\\r]++[ \\t\\r]++){{{LONG_WORDS - 1}}}[^ \\t\\r]"
    return f"(octet_length({line}) >= {2 * LONG_WORDS - 1} AND {line} rlike '{words}')"


def boilerplate_lines(pages: DataFrame, ratio: float, min_pages: int) -> DataFrame:
    """One row per site with the hashes of its boilerplate lines.

    ``pages`` has ``__site``, ``__page`` (a hash of the text) and ``__worded``
    (hashes of its distinct lines with a word).  A site has at most (mean lines of a
    page) / ``ratio`` boilerplate lines, however many pages it holds.  Copies
    of a page count as one page: its lines are text that was copied, not a
    frame around different texts.
    """
    totals = pages.groupBy(F.col("__site").alias("of")).agg(F.count_distinct("__page").alias("pages"))
    return (
        pages.selectExpr("__site AS site", "__page", "explode(__worded) AS line")
        .groupBy("site", "line").agg(F.count_distinct("__page").alias("holding"))
        .where(F.col("holding") >= min_pages)
        .join(totals, F.col("site").eqNullSafe(F.col("of")))
        .where(F.col("holding") > ratio * F.col("pages"))
        .groupBy("site").agg(F.collect_list("line").alias("lines"))
    )


def repeated_passages(pages: DataFrame, key: str) -> DataFrame:
    """Per row, the places of long lines that stand elsewhere before it.

    ``pages`` has ``__row`` and ``__long`` (place and hash of each long line,
    and of the whole text at place -1).  The first occurrence is that of least
    ``key``, and is not listed.
    """
    found = pages.selectExpr("__row", f"`{key}` AS id", "inline(__long)")
    first = "min(struct(id IS NULL AS unnamed, id, __row, place)) AS first"
    shared = found.groupBy("line").agg(F.count("*").alias("n"), F.expr(first)).where("n > 1")
    # Joined from a table, not from the grouping, so that Spark can split a passage with very many copies.
    return (
        found.join(written(shared.select("line", "first"), "shared"), "line")
        .where("NOT (__row = first.__row AND place = first.place)")
        .groupBy("__row").agg(F.collect_list("place").alias("__places"))
    )


def drop_boilerplate(
    docs: DataFrame, site: str = "source", ratio: float = BOILERPLATE_RATIO, min_pages: int = MIN_PAGES, key: str = "doc_id",
    copied_share: float = 1.0,
) -> DataFrame:
    """``docs`` without the lines a site repeats and the passages that recur.

    A line goes from all pages of a site if over ``ratio`` of them hold it.  A
    page counts once for a line however often it repeats it, copies of a page
    count as one, and a line on fewer than ``min_pages`` pages stays, so small
    sites keep their text.

    Of what is left, a line of ``LONG_WORDS`` words or more is a passage: of all
    its occurrences in ``docs``, on whatever site, only the first by ``key``
    stays.  A text that holds a passage and is a copy as a whole is emptied, and
    so is one with ``copied_share`` of its bytes or more in passages that stand
    elsewhere before it, so that no scraps are left of either.

    Lines are compared whole, by a 64-bit hash.  Blank lines stay.  Pages of a
    NULL site form one site; a NULL text becomes empty.  No row is dropped: a
    page without a line left keeps an empty text.  All columns return, ``text``
    cleaned, with ``n_dropped`` added (replacing a column of that name).
    """
    worded = f"array_distinct(transform(filter({_LINES}, l -> l rlike '[^ \\t\\r]'), l -> xxhash64(l)))"
    long = f"filter(transform({_LINES}, (l, i) -> if({_is_long('l')}, struct(i AS place, xxhash64(l) AS line), NULL)), p -> p IS NOT NULL)"
    pages = written(
        docs.selectExpr("*", f"`{site}` AS __site", "monotonically_increasing_id() AS __row", "xxhash64(coalesce(text, '')) AS __page",
                        f"{worded} AS __worded", f"{long} AS __long"),
        "pages",
    )
    known = written(boilerplate_lines(pages, ratio, min_pages), "boilerplate").selectExpr("site AS __of", "lines AS __lines")
    of_site = F.col("__site").eqNullSafe(F.col("__of"))
    left = "filter(__long, p -> NOT coalesce(array_contains(__lines, p.line), false))"
    whole = "array(struct(-1 AS place, xxhash64(text, 'whole') AS line))"
    passages = (
        pages.where("size(__long) > 0").select("__row", key, "text", "__site", "__long").join(known, of_site, "left")
        .selectExpr("__row", f"`{key}`", "text", f"{left} AS __left").where("size(__left) > 0")
        .selectExpr("__row", f"`{key}`", f"concat({whole}, __left) AS __long")
    )
    repeated = written(repeated_passages(passages, key), "passages")
    copied = f"aggregate(__places, 0L, (n, i) -> n + octet_length(get(__split, i))) >= {copied_share} * octet_length(text)"
    kept = (
        f"CASE WHEN array_contains(__places, -1) OR {copied} THEN array() WHEN __lines IS NULL AND __places IS NULL THEN __split "
        "ELSE filter(__split, (l, i) -> NOT coalesce(array_contains(__lines, xxhash64(l)), false) "
        "AND NOT coalesce(array_contains(__places, i), false)) END"
    )
    names = [f"`{c}`" if c != "text" else "array_join(__kept, '\\n') AS text" for c in docs.columns if c != "n_dropped"]
    return (
        pages.drop("__page", "__worded", "__long")
        .join(repeated, "__row", "left")
        .join(known, of_site, "left")
        .selectExpr("*", f"{_LINES} AS __split")
        .selectExpr("*", f"{kept} AS __kept")
        .selectExpr(*names, "CAST(size(__split) - size(__kept) AS BIGINT) AS n_dropped")
    )

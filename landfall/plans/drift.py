"""How far the mix of codes moves from one monthly export to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.plans.inputs import StarInputs
from landfall.plans.sql_text import with_star

CODE_COLUMNS = ("i94cit", "i94res", "i94port", "i94mode", "i94addr", "i94visa", "gender", "airline", "visatype")


def code_drift(fact: DataFrame, columns: tuple[str, ...] = CODE_COLUMNS) -> DataFrame:
    """Per code column and filing month, the change against the month before it.

    ``drift`` is half the summed difference of all values' shares: 0 for the
    same mix, 1 for no value in common.  NULL is a value, but no new or missing
    one.  The fact is read once and reduced to a count per value and month
    before the shuffle; months are compared through those counts alone.
    """
    values = ", ".join(f"struct('{c}' AS column_name, {c} AS value)" for c in columns)
    counts = (
        fact.where("i94yr IS NOT NULL AND i94mon IS NOT NULL").selectExpr("i94yr", "i94mon", f"inline(array({values}))")
        .groupBy("i94yr", "i94mon", "column_name", "value").agg(F.count("*").alias("n"))
    )
    # One row per month, whatever the number of arrivals.
    months = counts.where(F.col("column_name") == columns[0]).groupBy("i94yr", "i94mon").agg(F.sum("n").alias("arrivals"))
    months = months.selectExpr("*", "row_number() OVER (ORDER BY i94yr, i94mon) AS place")
    shares = counts.join(months, ["i94yr", "i94mon"]).selectExpr("column_name", "value", "place", "n / arrivals AS share")
    # Each share stands in its own month and, as the earlier one, in the next.
    both = shares.selectExpr("*", "0D AS earlier").unionAll(shares.selectExpr("column_name", "value", "place + 1", "0D", "share"))
    moved = both.groupBy("column_name", "value", "place").agg(F.sum("share").alias("share"), F.sum("earlier").alias("earlier"))
    first = "min(place) OVER (PARTITION BY column_name, value)"
    found = moved.selectExpr("*", f"{first} AS first").groupBy("column_name", "place").agg(
        (F.sum(F.abs(F.col("share") - F.col("earlier"))) / 2).alias("drift"),
        F.count_if(F.expr("value IS NOT NULL AND place = first")).alias("new_values"),
        F.count_if(F.expr("value IS NOT NULL AND share = 0")).alias("missing_values"),
    )
    return found.join(months.where("place > 1"), "place").select("column_name", "i94yr", "i94mon", "drift", "new_values", "missing_values")


def export_drift_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly exports whose codes are mixed unlike those of the month before."""
    return code_drift(StarInputs(spark, root).arrivals())


_VALUES = " UNION ALL ".join(f"SELECT '{c}' AS column_name, i94yr, i94mon, {c} AS v FROM f" for c in CODE_COLUMNS)
# The same by joining each month's values with those of the month before.
EXPORT_DRIFT_BY_MONTH_SQL = with_star(
    ", f AS (SELECT * FROM clean_arrivals WHERE i94yr IS NOT NULL AND i94mon IS NOT NULL), "
    "m AS (SELECT i94yr, i94mon, count(*) AS rows, row_number() OVER (ORDER BY i94yr, i94mon) AS k FROM f GROUP BY i94yr, i94mon), "
    f"s AS (SELECT column_name, v, k, count(*)::DOUBLE / any_value(rows) AS share FROM ({_VALUES}) JOIN m USING (i94yr, i94mon) GROUP BY ALL), "
    "p AS (SELECT coalesce(a.column_name, b.column_name) AS column_name, coalesce(a.k, b.k + 1) AS k, a.share AS now, b.share AS before, "
    "coalesce(a.v, b.v) AS v FROM s a FULL JOIN s b ON a.column_name = b.column_name AND a.v IS NOT DISTINCT FROM b.v AND a.k = b.k + 1), "
    "o AS (SELECT column_name, v, min(k) AS first FROM s GROUP BY ALL) "
    "SELECT p.column_name, i94yr, i94mon, sum(abs(coalesce(now, 0) - coalesce(before, 0))) / 2 AS drift, "
    "count(*) FILTER (WHERE k = first) AS new_values, "
    "count(*) FILTER (WHERE p.v IS NOT NULL AND now IS NULL) AS missing_values FROM p JOIN m USING (k) "
    "LEFT JOIN o ON o.column_name = p.column_name AND o.v = p.v WHERE k > 1 GROUP BY p.column_name, i94yr, i94mon",
    "clean_arrivals",
)

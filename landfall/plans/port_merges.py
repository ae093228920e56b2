"""Arrivals of ports still in use, with those filed under codes merged into them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions import unquote_sql
from landfall.plans import sql_text as duck
from landfall.plans.inputs import StarInputs
from landfall.plans.workspace import shared_root
from landfall.sources.code_lists import PORTS_FILE, split_pairs

# How a label names the code that took its port over.
_SUCCESSOR = r"(?i)^collapsed into (\\S+)"


def port_successors(lines: DataFrame) -> DataFrame:
    """Each listed port code and its successor, NULL where its label names none.

    ``lines`` holds ``line_no`` and ``line``; a code's last line counts.
    """
    listed = split_pairs(lines.where("line <> ''"), "=", ["line_no"]).selectExpr(
        "line_no", f"{unquote_sql('code')} AS code", f"{unquote_sql('label')} AS label"
    )
    last = listed.groupBy("code").agg(F.max_by(F.struct("label"), "line_no").alias("last"))
    return last.selectExpr("code", f"nullif(regexp_extract(last.label, '{_SUCCESSOR}', 1), '') AS successor")


def surviving_codes(successors: DataFrame) -> DataFrame:
    """Each code and the one at the end of its successors, NULL for circles.

    Every round doubles the distance followed, so chains of any length take as
    many rounds as their length has binary digits.
    """
    shared_root(successors.sparkSession)
    steps = successors = successors.checkpoint()
    total = steps.count()
    done = 1
    while done <= total:
        onward = steps.selectExpr("code AS successor", "successor AS next")
        # A code without a successor, or without a line, ends the chain.
        steps = steps.join(onward, "successor", "left").selectExpr("code", "coalesce(next, successor) AS successor").checkpoint()
        done *= 2
    ends = successors.where("successor IS NOT NULL").selectExpr("code AS successor", "true AS goes_on")
    return steps.join(ends, "successor", "left").selectExpr(
        "code", "CASE WHEN goes_on THEN NULL ELSE coalesce(successor, code) END AS survivor"
    )


def arrivals_per_survivor(fact: DataFrame, lines: DataFrame) -> DataFrame:
    """Own and merged arrivals of each surviving port code.

    The fact is reduced to a count per code before any join.  Codes in a circle
    share one row with a NULL ``port_code``.
    """
    codes = surviving_codes(port_successors(lines)).withColumn("listed", F.lit(1))
    filed = fact.where("i94port IS NOT NULL").groupBy(F.col("i94port").alias("code")).agg(F.count("*").alias("arrivals"))
    every = codes.join(filed, "code", "full").selectExpr(
        "code", "if(listed IS NULL, code, survivor) AS port_code", "coalesce(listed, 0) AS listed", "coalesce(arrivals, 0) AS arrivals"
    )
    own = "code <=> port_code"
    return every.groupBy("port_code").agg(
        F.expr(f"sum(if({own}, 0, listed))").alias("merged_codes"),
        F.expr(f"sum(if({own}, arrivals, 0))").alias("own_arrivals"),
        F.expr(f"sum(if({own}, 0, arrivals))").alias("merged_arrivals"),
    )


def arrivals_by_surviving_port(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per port in use, those under its former codes included."""
    star = StarInputs(spark, root)
    return arrivals_per_survivor(star.arrivals(), star.raw.code_list_lines.where(F.col("file_name") == PORTS_FILE))


_PORT_LINES_SQL = (
    f"SELECT line_no, {duck.unquote_sql("string_split(line, '=')[1]")} AS code, {duck.unquote_sql("string_split(line, '=')[2]")} AS label "
    f"FROM code_list_lines WHERE file_name = '{PORTS_FILE}' AND line <> ''"
)
# The same, following successors one by one for as many steps as there are codes.
ARRIVALS_BY_SURVIVING_PORT_SQL = (
    f"WITH RECURSIVE p AS (SELECT code, max({{'n': line_no, 'label': label}}).label AS label FROM ({_PORT_LINES_SQL}) GROUP BY code), "
    "n AS (SELECT code, nullif(regexp_extract(label, '(?i)^collapsed into ([^\\s]+)', 1), '') AS successor FROM p), "
    "w AS (SELECT code, code AS reached, 0 AS steps FROM p UNION ALL SELECT w.code, n.successor, w.steps + 1 "
    "FROM w JOIN n ON n.code = w.reached WHERE n.successor IS NOT NULL AND w.steps <= (SELECT count(*) FROM p)), "
    "s AS (SELECT code, CASE WHEN max(steps) <= (SELECT count(*) FROM p) THEN arg_max(reached, steps) END AS survivor FROM w GROUP BY code), "
    f"a AS (SELECT i94port AS code, count(*) AS n FROM ({duck.CLEAN_ARRIVALS_SQL}) WHERE i94port IS NOT NULL GROUP BY 1), "
    "e AS (SELECT code, survivor AS port_code, 1 AS listed FROM s UNION ALL SELECT code, code, 0 FROM a WHERE code NOT IN (SELECT code FROM s)) "
    "SELECT port_code, coalesce(sum(listed) FILTER (WHERE code IS DISTINCT FROM port_code), 0)::BIGINT AS merged_codes, "
    "coalesce(sum(n) FILTER (WHERE code = port_code), 0)::BIGINT AS own_arrivals, "
    "coalesce(sum(n) FILTER (WHERE code IS DISTINCT FROM port_code), 0)::BIGINT AS merged_arrivals "
    "FROM e LEFT JOIN a USING (code) GROUP BY port_code"
)

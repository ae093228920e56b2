"""Travellers as groups of admission numbers linked by shared service numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.graph import min_label_components
from landfall.plans.inputs import StarInputs
from landfall.plans.sql_text import with_star
from landfall.plans.workspace import shared_root


def link_admissions_by_service_number(spark: SparkSession, root: str) -> DataFrame:
    """One row per admission number with its group's least number and size.

    Two admission numbers are linked when records carrying them share a
    service number; groups are the transitive closure of those links.
    """
    shared_root(spark)
    fact = StarInputs(spark, root).arrivals().where(F.col("admnum").isNotNull())
    labels = min_label_components(fact.select("admnum", "insnum"), "admnum", "insnum")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(
        "admnum", F.col("label").alias("group_admnum"), "group_size"
    )


# Admission-number groups as a recursive transitive closure of shared
# service numbers.
LINK_ADMISSIONS_BY_SERVICE_NUMBER_SQL = with_star(
    "SELECT a AS admnum, min(b) AS group_admnum, count(DISTINCT b) AS group_size FROM ("
    "WITH RECURSIVE edges AS (SELECT DISTINCT admnum, insnum FROM clean_arrivals WHERE admnum IS NOT NULL), "
    "pairs AS (SELECT DISTINCT x.admnum AS a, y.admnum AS b FROM edges x JOIN edges y ON x.insnum = y.insnum "
    "WHERE x.insnum IS NOT NULL AND x.admnum <> y.admnum), "
    "reach(a, b) AS (SELECT admnum, admnum FROM edges UNION SELECT r.a, p.b FROM reach r JOIN pairs p ON r.b = p.a) "
    "SELECT a, b FROM reach) GROUP BY a",
    "clean_arrivals",
)

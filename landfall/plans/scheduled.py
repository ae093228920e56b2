"""The scheduled run: refresh the published star, check it, and answer from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.operators.ids import with_surrogate_id
from landfall.plans import analytics, quality
from landfall.plans.dimension_refresh import LINEAGE, refreshed_dimensions
from landfall.plans.inputs import StarInputs
from landfall.plans.loads import DailyRefresh
from landfall.plans.published import PublishedStar
from landfall.plans.star import FACT_TABLE, production_tables
from landfall.plans.workspace import job_dir

FILES_PER_COMMIT = 50
ANSWER_COLUMNS = ("i94cit", "i94addr", "city", "visatype")


def scheduled_star_run(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Bring the star up to date with all deliveries and answer the three queries.

    ``target`` keeps the star and the logs of applied files between runs, so
    each file is applied once.  The quality report of the published star is
    written beside it; the run fails when an answer is empty.
    """
    folder = (target or job_dir(spark, "scheduled_star")).rstrip("/")
    inputs = StarInputs(spark, root)
    facts = DailyRefresh(spark, f"{folder}/arrivals")
    facts.start(inputs.arrivals())
    facts.run(inputs.raw.feed_lines, files_per_commit=FILES_PER_COMMIT)
    refreshed = {name: table.drop(*LINEAGE) for name, table in refreshed_dimensions(spark, root, f"{folder}/dimensions").items()}
    refreshed[FACT_TABLE] = with_surrogate_id(facts.store.read(), "immigration_id")

    star = PublishedStar(spark, folder)
    version = star.publish(refreshed, production_tables(spark, root))
    tables = star.tables()
    quality.quality_report_frame(tables).write.parquet(f"{folder}/{version}/quality_report")
    fact, cities = tables[FACT_TABLE], tables["dim_cities_demographics_summary"]
    answers = {
        "top_origin_countries": analytics.arrivals_per_country(fact),
        "top_destination_cities": analytics.arrivals_per_destination_city(fact, cities),
        "visa_reason_by_country": analytics.arrivals_per_country_and_visa(fact),
    }
    analytics.report_row_counts(spark, answers)
    parts = None
    for name, answer in answers.items():
        columns = [c if c in answer.columns else f"CAST(NULL AS STRING) AS {c}" for c in ANSWER_COLUMNS]
        part = answer.selectExpr(f"'{name}' AS query_name", *columns, "arrivals")
        parts = part if parts is None else parts.unionByName(part)
    return parts

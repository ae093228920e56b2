"""Physical plans: native expressions only, pruned scans, bounded broadcasts."""

from __future__ import annotations

import re

import pytest

from landfall.plans import analytics, dimensions, feed, quality, revisions, star
from landfall.sources.tables import RawTables
from tests.conftest import data_root

FACT_QUERIES = [
    analytics.top_origin_countries,
    analytics.top_destination_cities,
    analytics.visa_reason_by_country,
    analytics.arrivals_by_port,
    analytics.arrival_star_view,
    analytics.reused_admission_numbers,
    dimensions.deduplicate_arrivals,
    feed.parse_feed_lines,
    feed.upsert_fact_rows,
    star.check_foreign_keys,
    revisions.upsert_ports,
]


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", FACT_QUERIES, ids=[q.__name__ for q in FACT_QUERIES])
def test_no_python_evaluation(spark, query):
    plan = executed(query(spark, data_root("sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_flagship_scan_reads_only_needed_columns(spark):
    plan = executed(analytics.top_origin_countries(spark, data_root("sf0.001")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all(set(n.split(":")[0] for n in s.split(",")) <= {"i94cit", "arrdate", "depdate"}
                           for s in schemas)
    assert "partial_count" in plan


def test_lookups_are_broadcast(spark):
    plan = executed(analytics.arrival_star_view(spark, data_root("sf0.001")))
    assert plan.count("BroadcastHashJoin") == 6
    assert "SortMergeJoin" not in plan


def test_dedup_reduces_before_shuffle(spark):
    plan = executed(dimensions.deduplicate_arrivals(spark, data_root("sf0.001")))
    assert "partial_max" in plan
    assert "Window" not in plan


def test_quality_report_reads_the_fact_once_for_each_kind_of_check(spark, scratch_dir):
    tables = star.production_tables(spark, data_root("sf0.001"))
    path = f"{scratch_dir}/fact_for_checks"
    tables[star.FACT_TABLE].write.parquet(path)
    plan = executed(quality.quality_report_frame(tables | {star.FACT_TABLE: spark.read.parquet(path)}))
    # Rows and NULLs; bitmaps of ids, twice planned and once run; crowded ids, most often none; references.
    scans = [s for s in re.findall(r"FileScan parquet \[[^\n]*", plan) if "fact_for_checks" in s]
    assert 0 < len(scans) <= 5


def test_repeated_ids_are_counted_through_bitmaps(spark):
    ids = [*range(70_000), 5, 5, 40_000, None, None, None, -1, -1, 2**40, 2**40]
    table = spark.createDataFrame([(i,) for i in ids], "id bigint")
    found, plain = quality.id_violations(table).first(), quality.group_violations(table, ["id"]).first()
    assert tuple(found) == tuple(plain) == (5, 7)


def test_generated_methods_stay_small_enough_to_be_compiled(spark):
    name = "spark.sql.codegen.hugeMethodLimit"
    spark.conf.unset(name)
    RawTables(spark, data_root("sf0.001"))
    assert spark.conf.get(name) == "8000"

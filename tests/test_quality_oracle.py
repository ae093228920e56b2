"""Gates, checks and profiles against SQL statements; the star build end to end."""

from __future__ import annotations

import pytest

from landfall.plans import star as ST
from landfall.plans import quality as QL
from tests.conftest import assert_same_rows, data_root, duck_for

CASES = [
    (ST.gate_tables_nonempty, ST.GATE_TABLES_NONEMPTY_SQL),
    (ST.gate_required_columns, ST.GATE_REQUIRED_COLUMNS_SQL),
    (ST.check_unique_keys, ST.CHECK_UNIQUE_KEYS_SQL),
    (ST.check_foreign_keys, ST.CHECK_FOREIGN_KEYS_SQL),
    (ST.check_fact_constraints, ST.CHECK_FACT_CONSTRAINTS_SQL),
    (ST.null_profile_arrivals, ST.NULL_PROFILE_ARRIVALS_SQL),
    (ST.describe_arrival_columns, ST.DESCRIBE_ARRIVAL_COLUMNS_SQL),
    (ST.check_column_constraints, ST.CHECK_COLUMN_CONSTRAINTS_SQL),
    (ST.quality_report, ST.QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_check_matches_sql(spark, scale, query, sql):
    root = data_root(scale)
    try:
        got = query(spark, root)
    except QL.GateFailed as failed:
        got = spark.createDataFrame([tuple(r.values()) for r in failed.report], list(failed.report[0]))
    assert_same_rows(got, duck_for(root), sql)


def test_null_profile_is_ordered(spark):
    root = data_root("odd")
    rows = ST.null_profile_arrivals(spark, root).collect()
    want = duck_for(root).execute(ST.NULL_PROFILE_ARRIVALS_SQL).fetchall()
    assert [r.column_name for r in rows] == [w[0] for w in want]


def test_surrogate_ids_are_gap_free(spark):
    root = data_root("odd")
    ids = ST.assign_immigration_ids(spark, root)
    stats = ids.selectExpr("count(*) AS n", "count(DISTINCT immigration_id) AS d", "min(immigration_id) AS lo",
                           "max(immigration_id) AS hi").first()
    assert stats.n == stats.d == stats.hi + 1 and stats.lo == 0
    fact_n = duck_for(root).execute(ST.GATE_TABLES_NONEMPTY_SQL).fetchall()
    assert dict((r[0], r[1]) for r in fact_n)["fact_immigration_events"] == stats.n
    again = ST.assign_immigration_ids(spark, root)
    assert ids.exceptAll(again).isEmpty()


def test_quality_report_rows(spark):
    root = data_root("sf0.01")
    report = ST.quality_report(spark, root)
    assert report.columns == ["table_name", "check_name", "column_name", "observed", "passed"]
    rows = report.collect()
    assert len(rows) == 9 + 8 + 8 + 4
    fk = {r.column_name: r.observed for r in rows if r.check_name == "foreign_key"}
    orphans = duck_for(root).execute(
        f"SELECT column_name, sum(fact_rows) FROM ({ST.CHECK_FOREIGN_KEYS_SQL}) GROUP BY 1").fetchall()
    for col, n in orphans:
        assert fk[col] == n


def test_star_build_publishes_gated_tables(spark, scratch_dir):
    root = data_root("sf0.01")
    first = {r.table_name: r.row_count for r in ST.build_star_schema(spark, root, target=scratch_dir + "/star").collect()}
    want = {r[0]: r[1] for r in duck_for(root).execute(ST.GATE_TABLES_NONEMPTY_SQL).fetchall()}
    assert first == want
    fact_cols = spark.table("production.fact_immigration_events").columns
    assert fact_cols[0] == "immigration_id" and len(fact_cols) == 29
    second = {r.table_name: r.row_count for r in ST.build_star_schema(spark, root, target=scratch_dir + "/star").collect()}
    assert second == first
    slots = [spark.read.parquet(f"{scratch_dir}/star/{slot}/fact_immigration_events") for slot in ("slot_a", "slot_b")]
    assert slots[0].exceptAll(slots[1].select(*slots[0].columns)).isEmpty()
    assert slots[1].count() == slots[0].count()
    published = {(r.table_name, r.check_name, r.column_name): (r.observed, r.passed)
                 for r in ST.quality_report_published(spark).collect()}
    rebuilt = {(r.table_name, r.check_name, r.column_name): (r.observed, r.passed)
               for r in ST.quality_report(spark, root).collect()}
    assert published == rebuilt
    from landfall.plans import analytics as AN
    frames, report = AN.run_published_analytics(spark)
    con = duck_for(root)
    assert_same_rows(frames["top_origin_countries"], con, AN.TOP_ORIGIN_COUNTRIES_SQL)
    assert_same_rows(frames["top_destination_cities"], con, AN.TOP_DESTINATION_CITIES_SQL)
    assert_same_rows(frames["visa_reason_by_country"], con, AN.VISA_REASON_BY_COUNTRY_SQL)
    assert {r.query_name for r in report.collect()} == set(frames)


def test_failed_gate_keeps_published_tables(spark, scratch_dir):
    import os
    import tempfile

    from pyspark.sql import functions as F

    good = data_root("sf0.001")
    target = tempfile.mkdtemp(dir=scratch_dir)
    ST.build_star_schema(spark, good, target=target, database="gated")
    before = spark.table("gated.dim_arrival_modes").count()
    assert before > 0
    # A copy of the raw tables whose mode list is missing, so one dimension is empty.
    broken = tempfile.mkdtemp(dir=scratch_dir)
    for name in ("i94_arrivals", "arrival_feed_lines", "city_demographics"):
        spark.read.parquet(os.path.join(good, f"{name}.parquet")).write.parquet(os.path.join(broken, f"{name}.parquet"))
    lines = spark.read.parquet(os.path.join(good, "code_list_lines.parquet"))
    lines.where(F.col("file_name") != "modes.txt").write.parquet(os.path.join(broken, "code_list_lines.parquet"))
    with pytest.raises(QL.GateFailed):
        ST.build_star_schema(spark, broken, target=target, database="gated")
    assert spark.table("gated.dim_arrival_modes").count() == before

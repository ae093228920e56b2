"""Dated dimension revisions against merges applied one file at a time."""

from __future__ import annotations

from landfall.plans import dimension_refresh as R
from landfall.plans import feed
from landfall.plans.inputs import StarInputs
from tests.conftest import data_root, duck_for, rows_of_spark


def test_refresh_equals_merging_file_by_file(spark, scratch_dir):
    star = StarInputs(spark, data_root("odd"))
    lines = star.raw.revision_lines
    refresh = R.DimensionRefresh(spark, f"{scratch_dir}/dimensions")
    refresh.run(star, lines.where("file_name < 'ports_201606'"))
    refresh.run(star, lines)
    refresh.run(star, lines)
    log = [r.file_name for r in refresh.applied().collect()]
    assert len(log) == len(set(log)) and not any((f or "").startswith("notes") for f in log)

    rows = lines.where("startswith(file_name, 'ports_') AND line <> ''")
    merged = [(None, *r) for r in star.ports().collect()]
    staged = sorted(R.cleaning.clean_ports(rows, R.LINEAGE).collect(), key=lambda r: (r.delivered_at, r.file_name))
    for name in dict.fromkeys(r.file_name for r in staged):
        new = [(name, r.port_code, r.port_city, r.port_state) for r in staged if r.file_name == name]
        merged = [r for r in merged if r[1] not in {n[1] for n in new}] + new
    got = refresh.tables()["dim_ports"].select("file_name", "port_code", "port_city", "port_state").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, merged))


def test_demographics_are_bound_by_their_header(spark):
    made_up = [
        ("a", 1, "city;race;count"), ("a", 2, "X;;5"), ("a", 3, "X;White"), ("a", 4, ""),
        ("b", 1, "count;city;race"), ("b", 2, "7;Y;Asian"),
    ]
    lines = spark.createDataFrame(made_up, "file_name string, line_no int, line string").selectExpr("*", "now() AS delivered_at")
    good, bad = R.demographic_lines(lines)
    assert rows_of_spark(good.select("city", "race", "count")) == [("X", None, "5"), ("Y", "Asian", "7")]
    assert {r.line_no for r in bad.collect()} == {3, 4}


def test_quality_is_compared_across_the_refresh(spark):
    # Tiny partitions, dealt anew each time a shuffled plan runs: no row may be lost.
    tiny = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in tiny}
    for key, value in tiny.items():
        spark.conf.set(key, value)
    root = data_root("sf0.001")
    try:
        rows = {(r.table_name, r.check_name, r.column_name): r for r in R.quality_after_refresh(spark, root).collect()}
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    con = duck_for(root)
    fact = f"({feed.INCREMENTAL_DAILY_REFRESH_SQL})"
    counted = con.execute(f"SELECT count(*) FROM {fact}").fetchone()[0]
    assert rows["fact_immigration_events", "nonempty", None].observed_after == counted
    assert rows["fact_immigration_events", "unique_key", "immigration_id"].observed_after == 0
    assert rows["fact_immigration_events", "no_nulls", "immigration_id"].observed_after == 0
    codes = [r.arrival_mode_code for r in StarInputs(spark, root).arrival_modes().collect()]
    orphans = con.execute(f"SELECT count(*) FROM {fact} WHERE NOT list_contains($1, i94mode)", [codes]).fetchone()[0]
    assert rows["fact_immigration_events", "foreign_key", "i94mode"].observed_after == orphans
    assert len(rows) == 9 + len(R.quality.REQUIRED_COLUMNS) + len(R.quality.PRIMARY_KEYS) + len(R.quality.FOREIGN_KEYS)
    for row in rows.values():
        assert row.newly_failed == (row.passed_before and not row.passed_after)
    assert rows["dim_cities_demographics_summary", "no_nulls", "state_code"].observed_before == 0

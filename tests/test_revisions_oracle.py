"""Dimension revisions equal delete-then-insert in SQL."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landfall.operators.merge import upsert
from landfall.plans import revisions as RV
from tests.conftest import assert_same_rows, data_root, duck_for

CASES = [
    (RV.upsert_countries, RV.UPSERT_COUNTRIES_SQL),
    (RV.upsert_ports, RV.UPSERT_PORTS_SQL),
    (RV.upsert_states, RV.UPSERT_STATES_SQL),
    (RV.upsert_city_summary, RV.UPSERT_CITY_SUMMARY_SQL),
    (RV.replace_city_race, RV.REPLACE_CITY_RACE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_revision_matches_sql(spark, scale, query, sql):
    root = data_root(scale)
    assert_same_rows(query(spark, root), duck_for(root), sql)


def test_group_replace_with_null_and_repeated_keys(spark):
    target = spark.createDataFrame(
        [("A", "1"), ("A", "2"), ("B", "3"), (None, "4")], "k string, v string"
    )
    staged = spark.createDataFrame(
        [("A", "9"), (None, "8"), ("C", "7"), ("C", "6")], "k string, v string"
    )

    def order(t):
        return (t[0] is None, t[0] or "", t[1])

    got = sorted((tuple(r) for r in upsert(target, staged, ["k"]).collect()), key=order)
    want = sorted(
        [("B", "3"), (None, "4"), ("A", "9"), (None, "8"), ("C", "7"), ("C", "6")], key=order
    )
    assert got == want


def test_upsert_is_idempotent_for_non_null_keys(spark):
    target = spark.createDataFrame([("A", "1"), ("B", "2")], "k string, v string")
    staged = spark.createDataFrame([("A", "9"), ("C", "3")], "k string, v string")
    once = upsert(target, staged, ["k"])
    twice = upsert(once, staged, ["k"])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


rows = st.lists(st.tuples(st.sampled_from(["A", "B", "C", None]), st.integers(0, 9)), max_size=8)


@settings(max_examples=40, deadline=None)
@given(rows, rows)
def test_upsert_equals_delete_then_insert(spark, target_rows, staged_rows):
    schema = "k string, v int"
    target = spark.createDataFrame(target_rows, schema)
    staged = spark.createDataFrame(staged_rows, schema)
    staged_keys = {k for k, _ in staged_rows if k is not None}
    want = [r for r in target_rows if r[0] is None or r[0] not in staged_keys] + list(staged_rows)

    def order(t):
        return (t[0] is None, t[0] or "", t[1])

    got = sorted((tuple(r) for r in upsert(target, staged, ["k"]).collect()), key=order)
    assert got == sorted(want, key=order)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_each_dimension_is_revised_if_it_passes(spark, scratch_dir, scale):
    import tempfile

    root, target = data_root(scale), tempfile.mkdtemp(dir=scratch_dir)
    got = RV.revise_dimensions(spark, root, target)
    assert_same_rows(got, duck_for(root), RV.REVISE_DIMENSIONS_SQL)
    paths = {row.table_name: row.path for row in spark.read.parquet(target + "/published").collect()}
    for row in got.collect():
        assert spark.read.parquet(paths[row.table_name]).count() == row.rows_after


def test_revisions_applied_to_published_star(spark, scratch_dir):
    import tempfile

    from landfall.plans import quality, star

    root = data_root("sf0.01")
    target = tempfile.mkdtemp(dir=scratch_dir)
    star.build_star_schema(spark, root, target=target + "/star", database="revised")
    lists = ("dim_countries", "dim_ports", "dim_states")
    first = RV.apply_revisions_to_published(spark, root, "revised", target + "/rev", tables=lists)
    assert_same_rows(first, duck_for(root), RV.APPLY_LIST_REVISIONS_TO_PUBLISHED_SQL)
    assert_same_rows(spark.table("revised.dim_ports"), duck_for(root), RV.UPSERT_PORTS_SQL)
    # Applying the same revisions again changes nothing for non-NULL keys.
    again = RV.apply_revisions_to_published(spark, root, "revised", target + "/rev", tables=lists)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first.collect()))
    # The demographics revision stages rows with a NULL state code, which the
    # NULL gate refuses: nothing is repointed.
    before = spark.table("revised.dim_cities_demographics_summary").count()
    with pytest.raises(quality.GateFailed):
        RV.apply_revisions_to_published(spark, root, "revised", target + "/rev")
    assert spark.table("revised.dim_cities_demographics_summary").count() == before
    assert_same_rows(spark.table("revised.dim_ports"), duck_for(root), RV.UPSERT_PORTS_SQL)

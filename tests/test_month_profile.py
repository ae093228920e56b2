"""The stored monthly profile against exact counts, and after a reload."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from landfall.operators.cleaning import ARRIVAL_COLUMNS, INT_COLUMNS
from landfall.plans import month_profile
from landfall.plans.sql_text import CLEAN_ARRIVALS_SQL
from tests.conftest import data_root, duck_for


def check_against(rows, fact):
    """Every row of the profile against the rows of the fact that it describes."""
    seen = {(r.all_months, r.i94yr, r.i94mon, r.column_name): r for r in rows}
    groups = {(False, *map(int, key)): part for key, part in fact.groupby(["i94yr", "i94mon"])} | {(True, None, None): fact}
    assert len(seen) == len(rows) == len(groups) * len(ARRIVAL_COLUMNS)
    for key, part in groups.items():
        for column in ARRIVAL_COLUMNS:
            row, values = seen[(*key, column)], part[column].dropna()
            assert (row.row_count, row.null_count) == (len(part), len(part) - len(values)), (key, column)
            assert abs(row.distinct_values - values.nunique()) <= 0.05 * values.nunique(), (key, column)
            if column in INT_COLUMNS and len(values):
                assert np.mean(values < row.median) <= 0.52 and np.mean(values > row.median) <= 0.52
            else:
                assert row.median is None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_profile_against_exact_figures(spark, scratch_dir, scale):
    root = data_root(scale)
    got = month_profile.profile_fact_by_month(spark, root, tempfile.mkdtemp(dir=scratch_dir))
    check_against(got.collect(), duck_for(root).execute(CLEAN_ARRIVALS_SQL).df())


def test_a_reloaded_month_replaces_its_own_summary(spark, scratch_dir):
    raw = spark.read.parquet(os.path.join(data_root("sf0.001"), "i94_arrivals.parquet"))
    store = month_profile.summary_store(spark, tempfile.mkdtemp(dir=scratch_dir))
    store.replace_all(month_profile.month_summaries(month_profile.clean_arrivals(raw)))
    before, name = store.versions(), raw.agg(F.min("source_file")).first()[0]
    first = {r[:4]: r for r in month_profile.profile(store.read_stored()).collect()}
    again = raw.where(F.col("source_file") == name)
    month_profile.reload_summaries(again.unionByName(again), store)
    after = store.versions()
    changed = {month for month in before if before[month] != after[month]}
    assert len(changed) == 1 and before.keys() == after.keys()
    (mon,) = {int(m.rpartition("=")[2]) for m in changed}
    for row in month_profile.profile(store.read_stored()).collect():
        old = first[row[:4]]
        if row.i94mon == mon:
            assert row.row_count == 2 * old.row_count and row.distinct_values == old.distinct_values
        elif row.all_months:
            assert row.row_count > old.row_count
        else:
            assert row == old


def test_a_fact_without_rows_has_a_profile(spark):
    raw = spark.read.parquet(os.path.join(data_root("odd"), "i94_arrivals.parquet")).limit(0)
    rows = month_profile.profile(month_profile.month_summaries(month_profile.clean_arrivals(raw))).collect()
    assert len(rows) == len(ARRIVAL_COLUMNS) and all(r.all_months and r.row_count == 0 and r.median is None for r in rows)

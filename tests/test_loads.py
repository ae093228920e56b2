"""Table-writing loads: monthly layout, reloads, staging budget, resumable refresh."""

from __future__ import annotations

import os
import tempfile

import pytest

from landfall.operators.cleaning import NATURAL_KEY
from landfall.operators.merge import delete_matching
from landfall.plans.dimensions import CLEAN_ARRIVALS_SQL
from landfall.plans.fact_store import FactStore
from landfall.plans.inputs import StarInputs
from tests.conftest import data_root


def fresh(base: str) -> str:
    return tempfile.mkdtemp(dir=base)


@pytest.fixture(scope="module")
def base(scratch_dir):
    path = os.path.join(scratch_dir, "loads")
    os.makedirs(path, exist_ok=True)
    return path


def test_replaced_folders_of_a_run_are_dropped(spark, base):
    fact = StarInputs(spark, data_root("odd")).arrivals().where("i94mon < 4")
    store = FactStore(spark, fresh(base) + "/fact")
    for _ in range(3):
        store.replace_all(fact)
    store.drop_replaced()
    assert [f"version={v}" for v in set(store.versions().values())] == os.listdir(store.path + "/data")
    assert store.read().count() == fact.count()
    store.replace_all(fact.limit(0))
    assert store.read().count() == 0 and store.read().schema == fact.schema


def test_months_with_many_keys_are_merged_apart_and_without_a_shuffle(spark, base):
    fact = StarInputs(spark, data_root("odd")).arrivals()
    store = FactStore(spark, fresh(base) + "/fact")
    store.replace_all(fact)
    staged = store.read().where("crc32(cicid) % 5 = 0")
    most = max(row["count"] for row in staged.groupBy("i94yr", "i94mon").count().collect())
    want = sorted(map(repr, delete_matching(store.read(), staged, NATURAL_KEY).collect()))
    for limit, shuffled in ((10**6, False), (most, False), (1, True)):
        frames = store.rows_without(staged, NATURAL_KEY, max_broadcast=limit)
        assert (len(frames) > 1) == (limit <= most)
        assert sorted(repr(row) for frame in frames for row in frame.collect()) == want
        plans = [frame._jdf.queryExecution().optimizedPlan().toString() for frame in frames]
        assert any("RebalancePartitions" in plan for plan in plans) == shuffled


def test_a_month_merged_alone_is_written_back_without_a_sort(spark, base):
    fact = StarInputs(spark, data_root("odd")).arrivals()
    store = FactStore(spark, fresh(base) + "/fact")
    store.replace_all(fact)
    staged = store.read().where("i94mon = 7 AND crc32(cicid) % 5 = 0")
    (kept,) = store.rows_without(staged, NATURAL_KEY)
    assert kept.count() > 0
    # The filing month is constant, so a write by month has nothing to sort.
    plan = kept._jdf.queryExecution().optimizedPlan().toString().splitlines()[0]
    assert "2016 AS i94yr" in plan and "7 AS i94mon" in plan

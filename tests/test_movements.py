"""Visitors, entry cities, record history and dashboard totals."""

from __future__ import annotations

from datetime import date

import pytest

from landfall.plans import movements as M
from landfall.plans.fact_store import FactStore
from tests.conftest import assert_same_rows, data_root, duck_for, rows_of_spark

CASES = [
    (M.visitors_present_by_day, M.VISITORS_PRESENT_BY_DAY_SQL),
    (M.arrivals_by_entry_city, M.ARRIVALS_BY_ENTRY_CITY_SQL),
    (M.arrival_record_history, M.ARRIVAL_RECORD_HISTORY_SQL),
    (M.refresh_dashboard_totals, M.REFRESH_DASHBOARD_TOTALS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=["present", "cities", "history", "dashboard"])
def test_query_matches_sql(spark, scale, query, sql):
    root = data_root(scale)
    assert_same_rows(query(spark, root), duck_for(root), sql)


def test_travellers_count_until_they_leave(spark):
    day = lambda n: date(2016, 1, n)
    rows = [("CA", date(2015, 12, 1), day(2)), ("CA", day(2), day(2)), (None, day(3), None), ("NY", date(2015, 1, 1), date(2015, 2, 1))]
    travellers = spark.createDataFrame(rows, "i94addr string, arrdate date, depdate date")
    got = {tuple(r) for r in M.present_by_day(travellers, "2016-01-01", "2016-01-04").collect()}
    assert got == {(day(1), "CA", 0, 0, 1), (day(2), "CA", 1, 2, 0), (day(3), None, 1, 0, 1), (day(4), None, 0, 0, 1)}


def test_dashboard_takes_up_each_file_once(spark, scratch_dir):
    root, target = data_root("sf0.001"), f"{scratch_dir}/dashboard"
    first = M.refresh_dashboard_totals(spark, root, target=target)
    again = M.refresh_dashboard_totals(spark, root, target=target)
    assert rows_of_spark(first) == rows_of_spark(again)
    log = M.DailyRefresh(spark, target).applied()
    assert log.count() == log.select("file_name").distinct().count()


def test_dashboard_reads_only_changed_months(spark, scratch_dir):
    fact = M.StarInputs(spark, data_root("odd")).arrivals()
    facts = FactStore(spark, f"{scratch_dir}/changed/fact")
    totals = M.MonthStore(spark, f"{scratch_dir}/changed/totals", [*M.TOTALS_COLUMNS, "counted_from"])
    facts.replace_all(fact)
    assert M.refresh_totals(facts, totals) == sorted(facts.versions()) and M.refresh_totals(facts, totals) == []
    facts.replace_months(facts.read().where("i94mon = 5").selectExpr("* EXCEPT (i94port)", "'NEW' AS i94port").limit(3))
    assert [m for m in M.refresh_totals(facts, totals) if not m.endswith("i94mon=5")] == []
    whole = M.dashboard_totals(facts.read()).select(*M.TOTALS_COLUMNS)
    assert rows_of_spark(totals.read_stored().select(*M.TOTALS_COLUMNS)) == rows_of_spark(whole)

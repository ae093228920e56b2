"""Withdrawn files, explained totals and the account of delivered records."""

from __future__ import annotations

import tempfile

import pytest

from landfall.plans import deliveries, feed
from landfall.plans.inputs import StarInputs
from tests.conftest import assert_same_rows, data_root, duck_for


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", [
    (deliveries.withdraw_update_file, deliveries.WITHDRAW_UPDATE_FILE_SQL),
    (deliveries.explain_revised_totals, deliveries.EXPLAIN_REVISED_TOTALS_SQL),
    (deliveries.reconcile_deliveries, deliveries.RECONCILE_DELIVERIES_SQL),
], ids=["withdraw", "explain", "reconcile"])
def test_against_sql(spark, scale, query, sql):
    root = data_root(scale)
    assert_same_rows(query(spark, root), duck_for(root), sql)


def test_missing_fact_rows_are_noticed(spark, scratch_dir):
    root = data_root("odd")
    star = StarInputs(spark, root)
    fact = feed.incremental_refresh_rows(spark, root)
    with pytest.raises(deliveries.UnaccountedRecords):
        deliveries.reconcile(star.raw.arrivals, star.raw.feed_lines, fact.where("i94mon <> 4"), tempfile.mkdtemp(dir=scratch_dir) + "/o")

"""Drift of the monthly exports against SQL, and on rows the test makes up."""

from __future__ import annotations

import pytest

from landfall.plans import drift
from tests.conftest import assert_same_rows, data_root, duck_for


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_drift_matches_sql(spark, scale):
    root = data_root(scale)
    assert_same_rows(drift.export_drift_by_month(spark, root), duck_for(root), drift.EXPORT_DRIFT_BY_MONTH_SQL)


def test_months_are_compared_with_the_last_one_that_has_rows(spark):
    rows = [(2016, 1, "a"), (2016, 1, None), (2016, 3, "b"), (2016, 3, None), (2017, 1, "a"), (None, 1, "z")]
    fact = spark.createDataFrame(rows, "i94yr int, i94mon int, gender string")
    got = {tuple(r)[1:] for r in drift.code_drift(fact, ("gender",)).collect()}
    assert got == {(2016, 3, 0.5, 1, 1), (2017, 1, 1.0, 0, 1)}

"""Former port codes are followed to the port in use."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from landfall.plans import port_merges
from tests.conftest import assert_same_rows, data_root, duck_for


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_arrivals_by_surviving_port(spark, scale):
    root = data_root(scale)
    assert_same_rows(port_merges.arrivals_by_surviving_port(spark, root), duck_for(root), port_merges.ARRIVALS_BY_SURVIVING_PORT_SQL)


def test_long_chains_and_circles(spark):
    chain = [f"'C{i}' = 'Collapsed into C{i + 1} (2003)'" for i in range(20)]
    lines = [
        *chain, "'C20' = 'OLD, NY'", "'C20' = 'NEW, NY'",
        "'R1' = 'collapsed into R2'", "'R2' = 'collapsed into R1'", "'R3' = 'collapsed into R1'", "'SELF' = 'Collapsed into SELF'",
        "'OUT' = 'collapsed into GONE'", "'BACK' = 'collapsed into C1'", "'BACK' = 'BACK, TX'", "", "'BARE'",
    ]
    table = spark.createDataFrame(list(enumerate(lines, 1)), "line_no int, line string")
    fact = spark.createDataFrame([("C0",), ("C7",), ("C20",), ("R3",), ("OUT",), ("NEW",), (None,)], "i94port string")
    rows = port_merges.arrivals_per_survivor(fact, table)
    got = {r.port_code: (r.merged_codes, r.own_arrivals, r.merged_arrivals) for r in rows.collect()}
    assert got == {
        "C20": (20, 1, 2), None: (4, 0, 1), "GONE": (1, 0, 1), "BACK": (0, 0, 0), "BARE": (0, 0, 0), "NEW": (0, 1, 0),
    }
    assert port_merges.arrivals_per_survivor(fact.limit(0), table.limit(0)).count() == 0
    assert rows.agg(F.sum(F.col("own_arrivals") + F.col("merged_arrivals"))).first()[0] == 6

"""Suggested codes against all pairs, and dated names against refreshes day by day."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from landfall.operators.text_match import nearest_names
from landfall.plans import code_names as C
from landfall.plans import dimension_refresh as R
from landfall.plans.inputs import StarInputs
from tests.conftest import assert_same_rows, data_root, duck_for


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_suggestions_equal_all_pairs(spark, scale):
    root = data_root(scale)
    assert_same_rows(C.suggest_codes_for_orphans(spark, root), duck_for(root), C.SUGGEST_CODES_FOR_ORPHANS_SQL)


def test_no_near_name_is_missed(spark):
    rng = random.Random(6)
    listed = [("".join(rng.choice("abé ") for _ in range(rng.randint(0, 14)))) for _ in range(120)] + [None]
    names = [("".join(rng.choice("ABÉ ") for _ in range(rng.randint(0, 14))),) for _ in range(400)] + [(None,)]
    known = spark.createDataFrame([(f"c{i:03}", n) for i, n in enumerate(listed)], "code string, listed_name string")
    asked = spark.createDataFrame(names, "name string")
    pairs = asked.distinct().crossJoin(known).selectExpr("name", "code", "listed_name", "levenshtein(lower(name), lower(listed_name)) AS distance")
    best = pairs.where("4 * distance <= char_length(name)").groupBy("name").agg(F.min(F.struct("distance", "code", "listed_name")).alias("b"))
    want = {tuple(r) for r in best.select("name", "b.*").collect()}
    assert len(want) > 20 and {tuple(r) for r in nearest_names(asked, known).collect()} == want


def test_arrivals_are_labelled_as_on_their_day(spark):
    root = data_root("odd")
    inputs = StarInputs(spark, root)
    got = C.label_arrivals_as_of_arrival(spark, root).cache()
    assert got.count() == inputs.arrivals().count()
    assert got.where("arrdate IS NULL AND coalesce(citizenship_country, port_city, port_state, state_name) IS NOT NULL").count() == 0
    lines = inputs.raw.revision_lines.where("line <> ''").withColumn("delivered_at", F.col("delivered_at").cast("timestamp_ntz"))
    days = [r.arrdate for r in got.where("arrdate IS NOT NULL").select("arrdate").distinct().orderBy("arrdate").collect()]
    blank = ("CAST(NULL AS STRING) AS file_name", "CAST(NULL AS TIMESTAMP_NTZ) AS delivered_at")
    for day in (days[0], days[len(days) // 2], days[-1]):
        for table, key, column, names in C.DATED_NAMES:
            how = R.REVISABLE[table]
            staged = how.clean(lines.where(F.col("file_name").startswith(how.prefix) & (F.to_date("delivered_at") <= day)), R.LINEAGE)
            rows = R.apply_in_order(inputs.dimension(table).selectExpr(*blank, "*"), staged, how.keys).collect()
            want = {}
            for row in rows:
                label = tuple(row[n] for n in names)
                if None not in label:
                    want[row[key]] = min(want.get(row[key], label), label)
            nothing = tuple(None for _ in names)
            for row in got.where(F.col("arrdate") == day).select(column, *names.values()).collect():
                assert tuple(row)[1:] == want.get(row[0], nothing), (day, table, row)

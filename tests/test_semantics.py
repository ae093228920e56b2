"""Documented behaviours on small hand-made frames."""

from __future__ import annotations

from landfall.operators import cleaning
from landfall.plans import analytics


def test_null_country_group_counts_zero(spark):
    fact = spark.createDataFrame([("101",), (None,), (None,)], "i94cit string")
    rows = {r.i94cit: r.arrivals for r in analytics.arrivals_per_country(fact).collect()}
    assert rows == {"101": 1, None: 0}


def test_each_city_gets_its_whole_state(spark):
    fact = spark.createDataFrame([("AA",), ("AA",), ("AA",), ("BB",)], "i94addr string")
    summary = spark.createDataFrame(
        [("AA", "North"), ("AA", "South"), ("CC", "Elsewhere")], "state_code string, city string"
    )
    rows = {(r.i94addr, r.city): r.arrivals for r in analytics.arrivals_per_destination_city(fact, summary).collect()}
    assert rows == {("AA", "North"): 3, ("AA", "South"): 3}


def test_float_text_parses_straight_to_double(spark):
    # A made-up demographic row.
    row = {
        "city": "Alpha", "median_age": "33.8", "male_population": "99548.0", "female_population": "n/a",
        "total_population": "3000000000", "number_of_veterans": "12", "foreign_born": "7.9",
        "average_household_size": "2.61", "state_code": "AA",
    }
    df = spark.createDataFrame([row])
    out = cleaning.typed_city_summary(df).first()
    assert out.median_age == 33.8 and out.avg_household_size == 2.61
    assert out.male_pop == 99548 and out.female_pop is None and out.total_pop is None
    assert out.foreign_born == 7


def test_summary_distinct_keeps_conflicting_rows(spark):
    rows = [
        {"city": "Alpha", "median_age": "30.0", "male_population": None, "female_population": None,
         "total_population": None, "number_of_veterans": None, "foreign_born": None,
         "average_household_size": None, "state_code": "AA"},
    ]
    same = rows * 3
    other = [dict(rows[0], median_age="31.0")]
    schema = ", ".join(f"{k} string" for k in rows[0])
    data = [tuple(r[k] for k in rows[0]) for r in same + other]
    out = cleaning.clean_city_summary(spark.createDataFrame(data, schema))
    assert out.count() == 2


def test_profiles_of_an_empty_table(spark):
    from landfall.plans import quality

    empty = spark.createDataFrame([], "a string, b string")
    rows = quality.null_profile(empty).collect()
    assert [(r.column_name, r.null_count, r.null_pct) for r in rows] == [("a", 0, None), ("b", 0, None)]
    counts = {r.table_name: r.passed for r in quality.table_row_counts({"t": empty}).collect()}
    assert counts == {"t": False}
    nulls = quality.required_column_nulls({"t": empty}, pairs=(("t", "a"),)).first()
    assert nulls.null_count == 0 and nulls.passed

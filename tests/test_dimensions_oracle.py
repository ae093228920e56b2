"""Builders of the fact and the dimensions equal their SQL statements."""

from __future__ import annotations

import pytest

from landfall.plans import dimensions as D
from tests.conftest import assert_same_rows, data_root, duck_for

CASES = [
    (D.clean_arrivals, D.CLEAN_ARRIVALS_SQL),
    (D.clean_countries, D.CLEAN_COUNTRIES_SQL),
    (D.clean_states, D.CLEAN_STATES_SQL),
    (D.clean_ports, D.CLEAN_PORTS_SQL),
    (D.clean_ports_last_comma, D.CLEAN_PORTS_LAST_COMMA_SQL),
    (D.clean_arrival_modes, D.CLEAN_ARRIVAL_MODES_SQL),
    (D.clean_visa_intents, D.CLEAN_VISA_INTENTS_SQL),
    (D.clean_visa_types, D.CLEAN_VISA_TYPES_SQL),
    (D.clean_city_summary, D.CLEAN_CITY_SUMMARY_SQL),
    (D.clean_city_race, D.CLEAN_CITY_RACE_SQL),
    (D.deduplicate_arrivals, D.DEDUPLICATE_ARRIVALS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_builder_matches_sql(spark, scale, query, sql):
    root = data_root(scale)
    assert_same_rows(query(spark, root), duck_for(root), sql)


def test_modes_and_intents_are_the_documented_codes(spark):
    root = data_root("sf0.01")
    modes = {tuple(r) for r in D.clean_arrival_modes(spark, root).collect()}
    assert modes == {("1", "Air"), ("2", "Sea"), ("3", "Land"), ("9", "Not reported")}
    intents = {tuple(r) for r in D.clean_visa_intents(spark, root).collect()}
    assert intents == {("1", "Business"), ("2", "Pleasure"), ("3", "Student")}

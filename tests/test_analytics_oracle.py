"""Each analytic query equals an independent SQL statement of it on DuckDB."""

from __future__ import annotations

import pytest

from landfall.plans import analytics as A
from tests.conftest import assert_same_rows, data_root, duck_for

CASES = [
    (A.top_origin_countries, A.TOP_ORIGIN_COUNTRIES_SQL),
    (A.top_destination_cities, A.TOP_DESTINATION_CITIES_SQL),
    (A.visa_reason_by_country, A.VISA_REASON_BY_COUNTRY_SQL),
    (A.top10_origin_countries, A.TOP10_ORIGIN_COUNTRIES_SQL),
    (A.top10_destination_cities, A.TOP10_DESTINATION_CITIES_SQL),
    (A.main_visa_reason_per_country, A.MAIN_VISA_REASON_PER_COUNTRY_SQL),
    (A.arrivals_by_port, A.ARRIVALS_BY_PORT_SQL),
    (A.monthly_arrivals_by_mode, A.MONTHLY_ARRIVALS_BY_MODE_SQL),
    (A.arrivals_per_resident_by_state, A.ARRIVALS_PER_RESIDENT_BY_STATE_SQL),
    (A.foreign_born_share_by_state, A.FOREIGN_BORN_SHARE_BY_STATE_SQL),
    (A.race_mix_by_state, A.RACE_MIX_BY_STATE_SQL),
    (A.stay_length_by_visa_type, A.STAY_LENGTH_BY_VISA_TYPE_SQL),
    (A.overstays_by_country, A.OVERSTAYS_BY_COUNTRY_SQL),
    (A.daily_arrivals_by_port, A.DAILY_ARRIVALS_BY_PORT_SQL),
    (A.late_filings_by_month, A.LATE_FILINGS_BY_MONTH_SQL),
    (A.departure_match_rate_by_month, A.DEPARTURE_MATCH_RATE_BY_MONTH_SQL),
    (A.age_profile_by_visa_intent, A.AGE_PROFILE_BY_VISA_INTENT_SQL),
    (A.residence_differs_by_country, A.RESIDENCE_DIFFERS_BY_COUNTRY_SQL),
    (A.reused_admission_numbers, A.REUSED_ADMISSION_NUMBERS_SQL),
    (A.arrival_star_view, A.ARRIVAL_STAR_VIEW_SQL),
    (A.analytics_report, A.ANALYTICS_REPORT_SQL),
    (A.city_demographics_lookup, A.CITY_DEMOGRAPHICS_LOOKUP_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, scale, query, sql):
    root = data_root(scale)
    assert_same_rows(query(spark, root), duck_for(root), sql)


def test_analytics_report_counts(spark):
    root = data_root("sf0.01")
    report = {r.query_name: r.row_count for r in A.analytics_report(spark, root).collect()}
    con = duck_for(root)
    assert report["top_origin_countries"] == len(con.execute(A.TOP_ORIGIN_COUNTRIES_SQL).fetchall())
    assert report["top_destination_cities"] == len(con.execute(A.TOP_DESTINATION_CITIES_SQL).fetchall())
    assert report["visa_reason_by_country"] == len(con.execute(A.VISA_REASON_BY_COUNTRY_SQL).fetchall())


def test_city_lookup_matches_exactly(spark):
    root = data_root("odd")
    con = duck_for(root)
    name = con.execute("SELECT min(city) FROM city_demographics").fetchall()[0][0]
    got = A.city_demographics_lookup(spark, root, name)
    assert_same_rows(got, con, f"SELECT * FROM city_demographics WHERE city = '{name}'")

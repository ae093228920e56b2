"""The scheduled run answers from the refreshed star, and again the same."""

from __future__ import annotations

from landfall.plans import feed, scheduled, star
from tests.conftest import data_root, duck_for, rows_of_duck, rows_of_spark


def test_scheduled_run_answers_from_the_published_star(spark, scratch_dir):
    root, target = data_root("sf0.001"), f"{scratch_dir}/scheduled"
    first = rows_of_spark(scheduled.scheduled_star_run(spark, root, target=target))
    assert first == rows_of_spark(scheduled.scheduled_star_run(spark, root, target=target))

    fact = f"({feed.INCREMENTAL_DAILY_REFRESH_SQL})"
    con = duck_for(root)
    expected = rows_of_duck(con, f"SELECT i94cit, count(i94cit) FROM {fact} GROUP BY 1")
    assert sorted(map(str, expected)) == sorted(str((r[1], r[5])) for r in first if r[0] == "top_origin_countries")

    tables = scheduled.PublishedStar(spark, target).tables()
    assert set(tables) == set(star.TABLE_NAMES)
    con.register("cities", tables["dim_cities_demographics_summary"].toPandas())
    expected = rows_of_duck(con, f"SELECT i94addr, city, count(city) FROM {fact} f JOIN cities ON i94addr = state_code GROUP BY ALL")
    assert sorted(map(str, expected)) == sorted(str((r[2], r[3], r[5])) for r in first if r[0] == "top_destination_cities")
    assert tables["dim_cities_demographics_summary"].where("state_code IS NULL").isEmpty()

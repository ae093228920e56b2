"""Grouped analytics over the arrival star.

Each query has a pure form taking cleaned frames and a job form taking
``(spark, root)``.  Aggregations are written so that Spark's partial
(map-side) aggregation collapses hot keys before the shuffle: one port, one
country or one state may carry a large share of all arrivals, and a plain
``groupBy(...).agg(...)`` sends only one partial row per key and task across
the network.  Lookups against dimensions are broadcast after a size check.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.operators.joins import broadcast_all_if_small, broadcast_if_small, lookup_first
from landfall.plans.inputs import StarInputs
from landfall.plans.sql_text import with_star

# ---------------------------------------------------------------- core three


def arrivals_per_country(fact: DataFrame) -> DataFrame:
    """Arrivals per country of citizenship.

    ``count(i94cit)`` skips NULLs, so the NULL group appears with 0 arrivals.
    """
    return fact.groupBy("i94cit").agg(F.count("i94cit").alias("arrivals"))


def arrivals_per_destination_city(fact: DataFrame, summary: DataFrame) -> DataFrame:
    """Arrivals attributed to cities through the state of address.

    Every (state, city) pair receives the arrival count of its whole state
    times the number of summary rows of that city; the query does not measure
    visits to the city itself.  The fact is reduced to one count per state
    before the join, so the join never fans out arrival rows.
    """
    per_state = (
        fact.where(F.col("i94addr").isNotNull())
        .groupBy("i94addr")
        .agg(F.count(F.lit(1)).alias("state_arrivals"))
    )
    per_city = (
        summary.where(F.col("state_code").isNotNull())
        .groupBy("state_code", "city")
        .agg(F.count(F.lit(1)).alias("summary_rows"))
    )
    joined = per_state.join(
        broadcast_if_small(per_city), per_state["i94addr"] == per_city["state_code"], "inner"
    )
    arrivals = F.when(
        F.col("city").isNotNull(), F.col("state_arrivals") * F.col("summary_rows")
    ).otherwise(F.lit(0))
    return joined.select("i94addr", "city", arrivals.cast("bigint").alias("arrivals"))


def arrivals_per_country_and_visa(fact: DataFrame) -> DataFrame:
    """Arrivals per (country, visa class); NULL visa classes count 0."""
    return fact.groupBy("i94cit", "visatype").agg(F.count("visatype").alias("arrivals"))


def top_origin_countries(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per country of citizenship over the whole fact."""
    return arrivals_per_country(StarInputs(spark, root).arrivals())


def top_destination_cities(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals attributed to destination cities via the state of address."""
    star = StarInputs(spark, root)
    return arrivals_per_destination_city(star.arrivals(), star.city_summary())


def visa_reason_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per country of citizenship and visa class."""
    return arrivals_per_country_and_visa(StarInputs(spark, root).arrivals())


TOP_ORIGIN_COUNTRIES_SQL = with_star(
    "SELECT i94cit, count(i94cit) AS arrivals FROM clean_arrivals GROUP BY i94cit",
    "clean_arrivals",
)
TOP_DESTINATION_CITIES_SQL = with_star(
    "SELECT a.i94addr, s.city, count(s.city) AS arrivals "
    "FROM clean_arrivals a JOIN clean_city_summary s ON a.i94addr = s.state_code "
    "GROUP BY a.i94addr, s.city",
    "clean_arrivals",
    "clean_city_summary",
)
VISA_REASON_BY_COUNTRY_SQL = with_star(
    "SELECT i94cit, visatype, count(visatype) AS arrivals FROM clean_arrivals GROUP BY i94cit, visatype",
    "clean_arrivals",
)


class EmptyResultError(ValueError):
    """Raised when an analytic query that must return rows returns none."""


def report_row_counts(spark: SparkSession, frames: dict[str, DataFrame]) -> DataFrame:
    """``query_name, row_count`` for named frames; fails when one is empty.

    The counts are computed in a single Spark job (a union of global
    counts) and only one number per frame reaches the driver.
    """
    counts = None
    for name, df in frames.items():
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("query_name"), "row_count"
        )
        counts = one if counts is None else counts.unionByName(one)
    rows = counts.collect()
    report = spark.createDataFrame(rows, "query_name string, row_count bigint")
    empty = sorted(r.query_name for r in rows if r.row_count == 0)
    if empty:
        report.show(truncate=False)
        raise EmptyResultError(f"analytic queries returned no rows: {', '.join(empty)}")
    return report


def analytics_report(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the three analytic queries; fails when one is empty."""
    parts = {
        "top_origin_countries": top_origin_countries(spark, root),
        "top_destination_cities": top_destination_cities(spark, root),
        "visa_reason_by_country": visa_reason_by_country(spark, root),
    }
    return report_row_counts(spark, parts)


# The three analytic queries as SQL over the published star; {db} is the
# database.  The city query counts arrivals per state before the join, so
# the join never multiplies arrival rows.
PUBLISHED_ANALYTICS_SQL = {
    "top_origin_countries": (
        "SELECT i94cit, count(i94cit) AS arrivals FROM {db}.fact_immigration_events GROUP BY i94cit"
    ),
    "top_destination_cities": (
        "SELECT f.i94addr, s.city, "
        "CAST(CASE WHEN s.city IS NULL THEN 0 ELSE f.n * s.m END AS BIGINT) AS arrivals "
        "FROM (SELECT i94addr, count(*) AS n FROM {db}.fact_immigration_events "
        "WHERE i94addr IS NOT NULL GROUP BY i94addr) f "
        "JOIN (SELECT state_code, city, count(*) AS m FROM {db}.dim_cities_demographics_summary "
        "WHERE state_code IS NOT NULL GROUP BY state_code, city) s ON f.i94addr = s.state_code"
    ),
    "visa_reason_by_country": (
        "SELECT i94cit, visatype, count(visatype) AS arrivals "
        "FROM {db}.fact_immigration_events GROUP BY i94cit, visatype"
    ),
}


def run_published_analytics(
    spark: SparkSession, database: str = "production", sql: dict[str, str] | None = None
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Run SQL analytics over the published star: (frames, row-count report).

    Raises :class:`EmptyResultError` when any query returns no rows.
    """
    frames = {
        name: spark.sql(text.format(db=database))
        for name, text in (sql or PUBLISHED_ANALYTICS_SQL).items()
    }
    return frames, report_row_counts(spark, frames)


# -------------------------------------------------------------------- top-k


def ranked_top(df: DataFrame, k: int, order: list) -> DataFrame:
    """The first ``k`` rows in ``order`` with a ``rank`` column from 1.

    ``orderBy(...).limit(k)`` is planned as a per-partition top-k followed by
    a merge of at most ``k`` rows per partition, so ranking never moves the
    whole input into one task; the window runs over the ``k`` survivors only.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top10_origin_countries(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` countries of citizenship with the most arrivals, with names."""
    star = StarInputs(spark, root)
    counts = arrivals_per_country(star.arrivals()).where(F.col("i94cit").isNotNull())
    top = ranked_top(counts, k, [F.desc("arrivals"), F.asc("i94cit")])
    names = lookup_first(star.countries(), "country_code", ["country_name"], "i94cit")
    out = top.join(broadcast_if_small(names), "i94cit", "left")
    return out.select("rank", "i94cit", "country_name", "arrivals").orderBy("rank")


def top10_destination_cities(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` (state, city) pairs with the highest attributed arrivals."""
    top = ranked_top(
        top_destination_cities(spark, root),
        k,
        [F.desc("arrivals"), F.asc_nulls_first("i94addr"), F.asc_nulls_first("city")],
    )
    return top.select("rank", "i94addr", "city", "arrivals").orderBy("rank")


def main_visa_reason_per_country(spark: SparkSession, root: str) -> DataFrame:
    """Each country's most common visa class and its share of the country.

    Runs on the (country, visa class) counts, which are bounded by the code
    sets, so the per-country window never sees arrival rows.
    """
    counts = arrivals_per_country_and_visa(StarInputs(spark, root).arrivals()).where(
        F.col("i94cit").isNotNull() & F.col("visatype").isNotNull()
    )
    by_country = Window.partitionBy("i94cit")
    ranked = counts.select(
        "i94cit",
        "visatype",
        "arrivals",
        F.row_number()
        .over(by_country.orderBy(F.desc("arrivals"), F.asc("visatype")))
        .alias("_rank"),
        F.sum("arrivals").over(by_country).alias("_total"),
    )
    return ranked.where(F.col("_rank") == 1).select(
        "i94cit", "visatype", "arrivals", (F.col("arrivals") / F.col("_total")).alias("share")
    )


TOP10_ORIGIN_COUNTRIES_SQL = with_star(
    "SELECT CAST(row_number() OVER (ORDER BY arrivals DESC, i94cit) AS INTEGER) AS rank, c.i94cit, "
    "(SELECT min(country_name) FROM clean_countries d WHERE d.country_code = c.i94cit) AS country_name, "
    "c.arrivals FROM (SELECT i94cit, count(*) AS arrivals FROM clean_arrivals WHERE i94cit IS NOT NULL "
    "GROUP BY i94cit) c ORDER BY arrivals DESC, i94cit LIMIT 10",
    "clean_arrivals",
    "clean_countries",
)
TOP10_DESTINATION_CITIES_SQL = with_star(
    "SELECT CAST(row_number() OVER (ORDER BY arrivals DESC, i94addr NULLS FIRST, city NULLS FIRST) AS INTEGER) AS rank, "
    "i94addr, city, arrivals FROM (SELECT a.i94addr, s.city, count(s.city) AS arrivals "
    "FROM clean_arrivals a JOIN clean_city_summary s ON a.i94addr = s.state_code GROUP BY a.i94addr, s.city) "
    "ORDER BY arrivals DESC, i94addr NULLS FIRST, city NULLS FIRST LIMIT 10",
    "clean_arrivals",
    "clean_city_summary",
)
MAIN_VISA_REASON_PER_COUNTRY_SQL = with_star(
    "SELECT i94cit, visatype, arrivals, arrivals / sum(arrivals) OVER (PARTITION BY i94cit) AS share "
    "FROM (SELECT i94cit, visatype, count(*) AS arrivals FROM clean_arrivals "
    "WHERE i94cit IS NOT NULL AND visatype IS NOT NULL GROUP BY ALL) "
    "QUALIFY row_number() OVER (PARTITION BY i94cit ORDER BY arrivals DESC, visatype) = 1",
    "clean_arrivals",
)

# ------------------------------------------------------------- port and mode


def arrivals_by_port(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per port of entry with its city, state and share of arrivals."""
    star = StarInputs(spark, root)
    counts = (
        star.arrivals()
        .where(F.col("i94port").isNotNull())
        .groupBy("i94port")
        .agg(F.count(F.lit(1)).alias("arrivals"))
    )
    # The total is a scalar subquery over the port counts: Spark evaluates it
    # once and uses it as a constant, with no single-partition step.
    total = counts.agg(F.sum("arrivals")).scalar()
    shares = counts.withColumn("share", F.col("arrivals") / total)
    ports = lookup_first(star.ports(), "port_code", ["port_city", "port_state"], "i94port")
    out = shares.join(broadcast_if_small(ports), "i94port", "left")
    return out.select("i94port", "port_city", "port_state", "arrivals", "share")


def monthly_arrivals_by_mode(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per filing month and travel mode, with the mode's label."""
    star = StarInputs(spark, root)
    counts = star.arrivals().groupBy("i94yr", "i94mon", "i94mode").agg(
        F.count(F.lit(1)).alias("arrivals")
    )
    modes = lookup_first(
        star.arrival_modes(), "arrival_mode_code", ["arrival_mode_type"], "i94mode"
    )
    out = counts.join(broadcast_if_small(modes), "i94mode", "left")
    return out.select("i94yr", "i94mon", "i94mode", "arrival_mode_type", "arrivals")


ARRIVALS_BY_PORT_SQL = with_star(
    "SELECT c.i94port, q.b.c AS port_city, q.b.s AS port_state, c.arrivals, "
    "c.arrivals / sum(c.arrivals) OVER () AS share "
    "FROM (SELECT i94port, count(*) AS arrivals FROM clean_arrivals WHERE i94port IS NOT NULL GROUP BY i94port) c "
    "LEFT JOIN (SELECT port_code, min({'c': port_city, 's': port_state}) AS b FROM clean_ports GROUP BY port_code) q "
    "ON q.port_code = c.i94port",
    "clean_arrivals",
    "clean_ports",
)
MONTHLY_ARRIVALS_BY_MODE_SQL = with_star(
    "SELECT c.i94yr, c.i94mon, c.i94mode, m.arrival_mode_type, c.arrivals FROM "
    "(SELECT i94yr, i94mon, i94mode, count(*) AS arrivals FROM clean_arrivals GROUP BY ALL) c "
    "LEFT JOIN (SELECT arrival_mode_code, min(arrival_mode_type) AS arrival_mode_type FROM clean_arrival_modes "
    "GROUP BY 1) m ON m.arrival_mode_code = c.i94mode",
    "clean_arrivals",
    "clean_arrival_modes",
)

# ------------------------------------------------------------ state and city


def arrivals_per_resident_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per thousand residents of the listed cities of each state."""
    star = StarInputs(spark, root)
    population = (
        star.city_summary()
        .where(F.col("state_code").isNotNull())
        .groupBy("state_code")
        .agg(F.sum("total_pop").cast("bigint").alias("population"))
        .where(F.col("population") > 0)
    )
    arrivals = (
        star.arrivals()
        .where(F.col("i94addr").isNotNull())
        .groupBy(F.col("i94addr").alias("state_code"))
        .agg(F.count(F.lit(1)).alias("arrivals"))
    )
    out = population.join(arrivals, "state_code", "left").fillna(0, ["arrivals"])
    return out.select(
        "state_code",
        "population",
        "arrivals",
        (F.lit(1000.0) * F.col("arrivals") / F.col("population")).alias("arrivals_per_1000"),
    )


def foreign_born_share_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Foreign-born share of the population of listed cities, per state."""
    summary = StarInputs(spark, root).city_summary().where(F.col("state_code").isNotNull())
    both = F.col("total_pop").isNotNull() & F.col("foreign_born").isNotNull()
    out = summary.groupBy("state_code").agg(
        F.count_distinct("city").alias("cities"),
        F.sum(F.when(both, F.col("total_pop"))).cast("bigint").alias("population"),
        F.sum(F.when(both, F.col("foreign_born"))).cast("bigint").alias("foreign_born"),
    )
    share = F.when(F.col("population") != 0, F.col("foreign_born") / F.col("population"))
    return out.select("state_code", "cities", "population", "foreign_born", share.alias("share"))


def race_mix_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Population per race summed over the listed cities of each state."""
    race = StarInputs(spark, root).city_race()
    return race.groupBy("state_code", "race").agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("population"),
        F.count_distinct("city").alias("cities"),
    )


def city_demographics_lookup(
    spark: SparkSession, root: str, city_name: str | None = None
) -> DataFrame:
    """Every raw demographic row of one city name, matched exactly.

    Without ``city_name`` the smallest city name in the data is looked up.
    """
    rows = StarInputs(spark, root).raw.demographics
    if city_name is None:
        city_name = rows.agg(F.min("city")).first()[0]
    return rows.where(F.col("city") == F.lit(city_name))


ARRIVALS_PER_RESIDENT_BY_STATE_SQL = with_star(
    "SELECT p.state_code, p.population, coalesce(a.arrivals, 0) AS arrivals, "
    "1000.0 * coalesce(a.arrivals, 0) / p.population AS arrivals_per_1000 FROM "
    "(SELECT state_code, CAST(sum(total_pop) AS BIGINT) AS population FROM clean_city_summary "
    "WHERE state_code IS NOT NULL GROUP BY 1 HAVING sum(total_pop) > 0) p LEFT JOIN "
    "(SELECT i94addr, count(*) AS arrivals FROM clean_arrivals GROUP BY 1) a ON a.i94addr = p.state_code",
    "clean_arrivals",
    "clean_city_summary",
)
FOREIGN_BORN_SHARE_BY_STATE_SQL = with_star(
    "SELECT state_code, count(DISTINCT city) AS cities, "
    "CAST(sum(total_pop) FILTER (WHERE total_pop IS NOT NULL AND foreign_born IS NOT NULL) AS BIGINT) AS population, "
    "CAST(sum(foreign_born) FILTER (WHERE total_pop IS NOT NULL AND foreign_born IS NOT NULL) AS BIGINT) AS foreign_born, "
    "CASE WHEN sum(total_pop) FILTER (WHERE total_pop IS NOT NULL AND foreign_born IS NOT NULL) <> 0 THEN "
    "sum(foreign_born) FILTER (WHERE total_pop IS NOT NULL AND foreign_born IS NOT NULL) / "
    "sum(total_pop) FILTER (WHERE total_pop IS NOT NULL AND foreign_born IS NOT NULL) END AS share "
    "FROM clean_city_summary WHERE state_code IS NOT NULL GROUP BY state_code",
    "clean_city_summary",
)
RACE_MIX_BY_STATE_SQL = with_star(
    "SELECT state_code, race, CAST(coalesce(sum(count), 0) AS BIGINT) AS population, "
    "count(DISTINCT city) AS cities FROM clean_city_race GROUP BY state_code, race",
    "clean_city_race",
)

# ----------------------------------------------------------- stays and dates


def _stays(fact: DataFrame) -> DataFrame:
    both = F.col("arrdate").isNotNull() & F.col("depdate").isNotNull()
    return fact.where(both).select(
        "visatype", F.datediff("depdate", "arrdate").alias("stay_days")
    )


def stay_length_by_visa_type(spark: SparkSession, root: str) -> DataFrame:
    """Trips and stay length (days) per visa class, for completed stays."""
    stays = _stays(StarInputs(spark, root).arrivals())
    return stays.groupBy("visatype").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("stay_days").alias("avg_stay_days"),
        F.min("stay_days").alias("min_stay_days"),
        F.max("stay_days").alias("max_stay_days"),
    )


def overstays_by_country(
    spark: SparkSession, root: str, as_of: _dt.date = _dt.date(2016, 12, 31)
) -> DataFrame:
    """Admitted travellers per country who left after, or are still present
    past, their admitted-until date as of ``as_of``.

    Rows without an admitted-until date (duration-of-status admissions
    included) are not counted.
    """
    fact = StarInputs(spark, root).arrivals().where(F.col("dtaddto").isNotNull())
    over = (F.col("depdate") > F.col("dtaddto")) | (
        F.col("depdate").isNull() & (F.col("dtaddto") < F.lit(as_of))
    )
    return fact.groupBy("i94cit").agg(
        F.count(F.lit(1)).alias("admitted"), F.count_if(over).alias("overstays")
    )


def daily_arrivals_by_port(spark: SparkSession, root: str) -> DataFrame:
    """Arrival series per port by real arrival day, late filings included."""
    fact = StarInputs(spark, root).arrivals()
    return (
        fact.where(F.col("arrdate").isNotNull() & F.col("i94port").isNotNull())
        .groupBy("arrdate", "i94port")
        .agg(F.count(F.lit(1)).alias("arrivals"))
    )


def late_filings_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per filing month, arrivals whose arrival day lies in another month."""
    fact = StarInputs(spark, root).arrivals()
    same = F.year("arrdate").eqNullSafe(F.col("i94yr")) & F.month("arrdate").eqNullSafe(
        F.col("i94mon")
    )
    late = F.col("arrdate").isNotNull() & ~same
    return fact.groupBy("i94yr", "i94mon").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.count_if(F.col("arrdate").isNull()).alias("no_arrival_date"),
    )


def departure_match_rate_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Share of arrivals per filing month with a matched departure record."""
    fact = StarInputs(spark, root).arrivals()
    out = fact.groupBy("i94yr", "i94mon").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("matflag") == "M").alias("matched"),
        F.count("depdate").alias("departed"),
    )
    return out.withColumn("match_rate", F.col("matched") / F.col("records"))


STAY_LENGTH_BY_VISA_TYPE_SQL = with_star(
    "SELECT visatype, count(*) AS trips, avg(depdate - arrdate) AS avg_stay_days, "
    "CAST(min(depdate - arrdate) AS INTEGER) AS min_stay_days, CAST(max(depdate - arrdate) AS INTEGER) AS max_stay_days "
    "FROM clean_arrivals WHERE arrdate IS NOT NULL AND depdate IS NOT NULL GROUP BY visatype",
    "clean_arrivals",
)
OVERSTAYS_BY_COUNTRY_SQL = with_star(
    "SELECT i94cit, count(*) AS admitted, "
    "count(*) FILTER (WHERE depdate > dtaddto OR (depdate IS NULL AND dtaddto < DATE '2016-12-31')) AS overstays "
    "FROM clean_arrivals WHERE dtaddto IS NOT NULL GROUP BY i94cit",
    "clean_arrivals",
)
DAILY_ARRIVALS_BY_PORT_SQL = with_star(
    "SELECT arrdate, i94port, count(*) AS arrivals FROM clean_arrivals "
    "WHERE arrdate IS NOT NULL AND i94port IS NOT NULL GROUP BY ALL",
    "clean_arrivals",
)
LATE_FILINGS_BY_MONTH_SQL = with_star(
    "SELECT i94yr, i94mon, count(*) AS rows, count(*) FILTER (WHERE arrdate IS NOT NULL AND "
    "(year(arrdate) IS DISTINCT FROM i94yr OR month(arrdate) IS DISTINCT FROM i94mon)) AS late_rows, "
    "count(*) FILTER (WHERE arrdate IS NULL) AS no_arrival_date FROM clean_arrivals GROUP BY ALL",
    "clean_arrivals",
)
DEPARTURE_MATCH_RATE_BY_MONTH_SQL = with_star(
    "SELECT i94yr, i94mon, count(*) AS records, count(*) FILTER (WHERE matflag = 'M') AS matched, "
    "count(depdate) AS departed, count(*) FILTER (WHERE matflag = 'M') / count(*) AS match_rate "
    "FROM clean_arrivals GROUP BY ALL",
    "clean_arrivals",
)

# ------------------------------------------------------ travellers and codes


def age_profile_by_visa_intent(spark: SparkSession, root: str) -> DataFrame:
    """Traveller count and mean age per visa intent and gender."""
    star = StarInputs(spark, root)
    counts = star.arrivals().groupBy("i94visa", "gender").agg(
        F.count(F.lit(1)).alias("travellers"), F.avg("i94bir").alias("avg_age")
    )
    intents = lookup_first(
        star.visa_intents(), "visa_intents_code", ["visa_intents_type"], "i94visa"
    )
    out = counts.join(broadcast_if_small(intents), "i94visa", "left")
    return out.select("i94visa", "visa_intents_type", "gender", "travellers", "avg_age")


def residence_differs_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Per country of citizenship, arrivals residing in another country."""
    fact = StarInputs(spark, root).arrivals().where(F.col("i94cit").isNotNull())
    elsewhere = F.col("i94res").isNotNull() & (F.col("i94res") != F.col("i94cit"))
    out = fact.groupBy("i94cit").agg(
        F.count(F.lit(1)).alias("arrivals"), F.count_if(elsewhere).alias("resident_elsewhere")
    )
    return out.withColumn("share", F.col("resident_elsewhere") / F.col("arrivals"))


def reused_admission_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Admission numbers on more than one record, with their date and
    citizenship spread.

    The distinct count is planned as an aggregation on (admnum, i94cit)
    followed by one on admnum, both with map-side partial aggregation, so a
    heavily reused number does not gather its rows in one task.
    """
    fact = StarInputs(spark, root).arrivals().where(F.col("admnum").isNotNull())
    out = fact.groupBy("admnum").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("i94cit").alias("citizenships"),
        F.min("arrdate").alias("first_arrival"),
        F.max("arrdate").alias("last_arrival"),
    )
    return out.where(F.col("records") > 1)


AGE_PROFILE_BY_VISA_INTENT_SQL = with_star(
    "SELECT c.i94visa, v.visa_intents_type, c.gender, c.travellers, c.avg_age FROM "
    "(SELECT i94visa, gender, count(*) AS travellers, avg(i94bir) AS avg_age FROM clean_arrivals GROUP BY ALL) c "
    "LEFT JOIN (SELECT visa_intents_code, min(visa_intents_type) AS visa_intents_type FROM clean_visa_intents "
    "GROUP BY 1) v ON v.visa_intents_code = c.i94visa",
    "clean_arrivals",
    "clean_visa_intents",
)
RESIDENCE_DIFFERS_BY_COUNTRY_SQL = with_star(
    "SELECT i94cit, count(*) AS arrivals, count(*) FILTER (WHERE i94res IS NOT NULL AND i94res <> i94cit) "
    "AS resident_elsewhere, count(*) FILTER (WHERE i94res IS NOT NULL AND i94res <> i94cit) / count(*) AS share "
    "FROM clean_arrivals WHERE i94cit IS NOT NULL GROUP BY i94cit",
    "clean_arrivals",
)
REUSED_ADMISSION_NUMBERS_SQL = with_star(
    "SELECT admnum, count(*) AS records, count(DISTINCT i94cit) AS citizenships, min(arrdate) AS first_arrival, "
    "max(arrdate) AS last_arrival FROM clean_arrivals WHERE admnum IS NOT NULL GROUP BY admnum HAVING count(*) > 1",
    "clean_arrivals",
)

# --------------------------------------------------------- denormalised view


def arrival_star_view(spark: SparkSession, root: str) -> DataFrame:
    """Every fact row with the labels of its country, port, mode, intent,
    state and visa class.

    Each dimension is joined by plain equality after a size check that lets
    it be broadcast, so the fact is scanned once and never shuffled.  A code
    stated twice in a dimension repeats the fact row once per match; a fact
    row without a match keeps NULL labels.
    """
    star = StarInputs(spark, root)
    fact = star.arrivals()
    lookups = [
        (star.countries().select(F.col("country_code").alias("_k"), F.col("country_name").alias("citizenship_country")), "i94cit"),
        (star.ports().select(F.col("port_code").alias("_k"), "port_city", "port_state"), "i94port"),
        (star.arrival_modes().select(F.col("arrival_mode_code").alias("_k"), "arrival_mode_type"), "i94mode"),
        (star.visa_intents().select(F.col("visa_intents_code").alias("_k"), "visa_intents_type"), "i94visa"),
        (star.states().select(F.col("state_code").alias("_k"), "state_name"), "i94addr"),
        (star.visa_types().select(F.col("visa_code").alias("_k"), "visa_type"), "visatype"),
    ]
    checked = broadcast_all_if_small([dim for dim, _ in lookups])
    out = fact
    for small, (_, code) in zip(checked, lookups):
        out = out.join(small, out[code] == small["_k"], "left").drop("_k")
    return out.select(
        "cicid", "i94yr", "i94mon", "arrdate", "depdate", "i94cit", "citizenship_country",
        "i94port", "port_city", "port_state", "i94mode", "arrival_mode_type", "i94visa",
        "visa_intents_type", "i94addr", "state_name", "visatype", "visa_type",
    )


ARRIVAL_STAR_VIEW_SQL = with_star(
    "SELECT a.cicid, a.i94yr, a.i94mon, a.arrdate, a.depdate, a.i94cit, c.country_name AS citizenship_country, "
    "a.i94port, p.port_city, p.port_state, a.i94mode, m.arrival_mode_type, a.i94visa, v.visa_intents_type, "
    "a.i94addr, s.state_name, a.visatype, t.visa_type FROM clean_arrivals a "
    "LEFT JOIN clean_countries c ON a.i94cit = c.country_code "
    "LEFT JOIN clean_ports p ON a.i94port = p.port_code "
    "LEFT JOIN clean_arrival_modes m ON a.i94mode = m.arrival_mode_code "
    "LEFT JOIN clean_visa_intents v ON a.i94visa = v.visa_intents_code "
    "LEFT JOIN clean_states s ON a.i94addr = s.state_code "
    "LEFT JOIN clean_visa_types t ON a.visatype = t.visa_code",
    "clean_arrivals", "clean_countries", "clean_ports", "clean_arrival_modes", "clean_visa_intents",
    "clean_states", "clean_visa_types",
)


# Row counts of the three analytic queries.
ANALYTICS_REPORT_SQL = (
    f"SELECT 'top_origin_countries' AS query_name, count(*) AS row_count FROM ({TOP_ORIGIN_COUNTRIES_SQL}) "
    f"UNION ALL SELECT 'top_destination_cities', count(*) FROM ({TOP_DESTINATION_CITIES_SQL}) "
    f"UNION ALL SELECT 'visa_reason_by_country', count(*) FROM ({VISA_REASON_BY_COUNTRY_SQL})"
)
# Every raw demographic row of the smallest city name.
CITY_DEMOGRAPHICS_LOOKUP_SQL = (
    "SELECT * FROM city_demographics WHERE city = (SELECT min(city) FROM city_demographics)"
)

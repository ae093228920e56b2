"""Who is in the country, where they entered, and how their records changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions import ident, strip_space_sql
from landfall.operators.cleaning import ARRIVAL_COLUMNS, NATURAL_KEY
from landfall.plans import feed
from landfall.plans.dimensions import DEDUPLICATE_ARRIVALS_SQL, deduplicate_arrivals
from landfall.plans.fact_store import MonthStore, month_folder_sql
from landfall.plans.inputs import StarInputs
from landfall.plans.loads import DailyRefresh
from landfall.plans.sql_text import strip_sql, with_star
from landfall.plans.workspace import job_dir
from landfall.sources.tables import RawTables

FIRST_DAY, LAST_DAY = "2016-01-01", "2016-12-31"
FILES_PER_COMMIT = 50
TOTALS_COLUMNS = ("i94yr", "i94mon", "breakdown", "code", "arrivals", "departed", "stay_days")


# ------------------------------------------------------------ visitors by day


def present_by_day(travellers: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Travellers present per day and state of address, with the day's moves.

    Every arrival adds one to the state's balance and every departure takes
    one away.  Moves before ``first_day`` only open the balance.  They are
    summed per state and day before the shuffle, so the running balance reads
    a row per day, however many travellers a state has.
    """
    first, last = f"DATE'{first_day}'", f"DATE'{last_day}'"
    moves = travellers.where(f"arrdate <= {last}").selectExpr(
        "i94addr", f"inline(array(struct(arrdate AS moved, 1 AS change), struct(depdate AS moved, -1 AS change)))"
    )
    daily = (
        moves.where(f"moved <= {last}")
        .groupBy("i94addr", F.expr(f"greatest(moved, {first})").alias("since"))
        .agg(
            F.expr(f"count_if(change = 1 AND moved >= {first})").alias("arrived"),
            F.expr(f"count_if(change = -1 AND moved >= {first})").alias("departed"),
            F.sum("change").alias("change"),
        )
    )
    balance = daily.selectExpr(
        "*",
        "sum(change) OVER (PARTITION BY i94addr ORDER BY since) AS present",
        f"lead(since, 1, date_add({last}, 1)) OVER (PARTITION BY i94addr ORDER BY since) AS next",
    )
    # A balance holds on every day until the state's next move.
    days = balance.selectExpr("*", "explode(sequence(since, date_sub(next, 1), INTERVAL 1 DAY)) AS day")
    return days.selectExpr(
        "day", "i94addr", "if(day = since, arrived, 0) AS arrived", "if(day = since, departed, 0) AS departed", "present"
    ).where("arrived > 0 OR departed > 0 OR present > 0")


def visitors_present_by_day(
    spark: SparkSession, root: str, first_day: str = FIRST_DAY, last_day: str = LAST_DAY
) -> DataFrame:
    """Travellers in the country on each day of a period, per state of address."""
    return present_by_day(deduplicate_arrivals(spark, root), first_day, last_day)


# The same by looking at every traveller on every day.
VISITORS_PRESENT_BY_DAY_SQL = (
    f"WITH t AS (SELECT i94addr, arrdate, depdate FROM ({DEDUPLICATE_ARRIVALS_SQL}) WHERE arrdate IS NOT NULL), "
    f"d AS (SELECT CAST(unnest(generate_series(DATE '{FIRST_DAY}', DATE '{LAST_DAY}', INTERVAL 1 DAY)) AS DATE) AS day) "
    "SELECT day, i94addr, count(*) FILTER (WHERE arrdate = day) AS arrived, "
    "count(*) FILTER (WHERE depdate = day) AS departed, "
    "count(*) FILTER (WHERE depdate IS NULL OR depdate > day) AS present "
    "FROM d JOIN t ON arrdate <= day GROUP BY day, i94addr HAVING arrived > 0 OR departed > 0 OR present > 0"
)


# ---------------------------------------------------------------- entry cities


def _same_place(column: str) -> str:
    return f"upper({strip_space_sql(column)})"


def arrivals_per_entry_city(fact: DataFrame, ports: DataFrame, summary: DataFrame) -> DataFrame:
    """Arrivals at the ports of each listed city, against its population.

    Cities match ports by name and state, ignoring case and outer white space.
    The fact is reduced to one count per port before any join.
    """
    cities = (
        summary.selectExpr(f"{_same_place('city')} AS city", f"{_same_place('state_code')} AS state_code", "total_pop")
        .groupBy("city", "state_code").agg(F.max("total_pop").alias("total_pop"))
    )
    own_ports = ports.selectExpr(
        f"{_same_place('port_city')} AS city", f"{_same_place('port_state')} AS state_code", "port_code"
    ).distinct()
    per_port = fact.groupBy(F.col("i94port").alias("port_code")).agg(F.count("*").alias("arrivals"))
    return (
        own_ports.join(per_port, "port_code", "left")
        .groupBy("city", "state_code")
        .agg(F.count("port_code").alias("ports"), F.coalesce(F.sum("arrivals"), F.lit(0)).alias("arrivals"))
        .join(cities, ["city", "state_code"])
        .selectExpr("city", "state_code", "ports", "arrivals", "total_pop", "try_divide(1000D * arrivals, total_pop) AS arrivals_per_1000")
    )


def arrivals_by_entry_city(spark: SparkSession, root: str) -> DataFrame:
    """Which listed cities travellers enter through, per thousand residents."""
    star = StarInputs(spark, root)
    return arrivals_per_entry_city(star.arrivals(), star.ports(), star.city_summary())


# The same, by looking up the arrivals of every city's ports.
ARRIVALS_BY_ENTRY_CITY_SQL = with_star(
    "SELECT *, 1000.0::DOUBLE * arrivals / nullif(total_pop, 0) AS arrivals_per_1000 FROM ("
    "SELECT c.city, c.state_code, count(DISTINCT p.port_code) AS ports, "
    "(SELECT count(*) FROM clean_arrivals a WHERE list_contains(list(DISTINCT p.port_code), a.i94port)) AS arrivals, "
    "max(c.total_pop) AS total_pop "
    f"FROM (SELECT upper({strip_sql('city')}) AS city, upper({strip_sql('state_code')}) AS state_code, total_pop FROM clean_city_summary) c "
    f"JOIN clean_ports p ON upper({strip_sql('p.port_city')}) = c.city AND upper({strip_sql('p.port_state')}) = c.state_code "
    "GROUP BY c.city, c.state_code)",
    "clean_arrivals", "clean_ports", "clean_city_summary",
)


# -------------------------------------------------------------- record history


def record_versions(filed: DataFrame, staged: DataFrame) -> DataFrame:
    """Every distinct state of each arrival record and when it was valid.

    ``filed`` has one row per record and ``staged`` the cleaned feed rows with
    their lineage.  A state that repeats the one before it is no version.
    """
    columns = [ident(c) for c in ARRIVAL_COLUMNS]
    keyed = " AND ".join(f"{c} IS NOT NULL" for c in NATURAL_KEY)
    updates = staged.where(keyed).selectExpr(*columns, "delivered_at AS valid_from", "file_name", "line_id")
    start = filed.selectExpr(*columns, *[f"CAST(NULL AS {updates.schema[c].dataType.simpleString()}) AS {c}" for c in ("valid_from", "file_name", "line_id")])
    # NULLs sort first, so the filed row leads its record.
    order = f"PARTITION BY {', '.join(NATURAL_KEY)} ORDER BY valid_from, file_name, line_id"
    state = f"struct({', '.join(columns)})"
    changed = start.unionByName(updates).selectExpr("*", f"NOT ({state} <=> lag({state}) OVER ({order})) AS changed").where("changed")
    return changed.selectExpr(
        *columns, f"row_number() OVER ({order}) AS version", "valid_from", f"lead(valid_from) OVER ({order}) AS valid_to",
        f"lead(line_id) OVER ({order}) IS NULL AS is_current", "file_name",
    )


def arrival_record_history(spark: SparkSession, root: str) -> DataFrame:
    """Full history of each arrival record across the exports and daily updates."""
    staged = feed.staged_rows(feed.checked_lines(RawTables(spark, root).feed_lines))
    return record_versions(deduplicate_arrivals(spark, root), staged)


_COLUMNS = ", ".join(ARRIVAL_COLUMNS)
_ORDER = "(PARTITION BY i94yr, i94mon, cicid ORDER BY valid_from NULLS FIRST, file_name NULLS FIRST, line_id NULLS FIRST)"
# The same from text digests of the states.
ARRIVAL_RECORD_HISTORY_SQL = (
    f"WITH s AS (SELECT {_COLUMNS}, NULL AS valid_from, NULL AS file_name, NULL AS line_id FROM ({DEDUPLICATE_ARRIVALS_SQL}) "
    f"UNION ALL SELECT {_COLUMNS}, delivered_at, file_name, line_id FROM ({feed.STAGED_FEED_SQL}) "
    "WHERE i94yr IS NOT NULL AND i94mon IS NOT NULL AND cicid IS NOT NULL), "
    f"t AS (SELECT *, CAST(row({_COLUMNS}) AS VARCHAR) AS state FROM s), "
    f"c AS (SELECT *, lag(state) OVER {_ORDER} AS earlier FROM t) "
    f"SELECT {_COLUMNS}, row_number() OVER {_ORDER} AS version, valid_from, lead(valid_from) OVER {_ORDER} AS valid_to, "
    f"lead(state) OVER {_ORDER} IS NULL AS is_current, file_name FROM c WHERE earlier IS NULL OR earlier <> state"
)


# ------------------------------------------------------------ dashboard totals


def dashboard_totals(fact: DataFrame) -> DataFrame:
    """Monthly totals of the fact, whole and by country, port, mode, intent and state.

    One scan: each row counts once in each breakdown, and Spark sums the
    shares of a code within every task before the shuffle.
    """
    breakdowns = {"country": "i94cit", "port": "i94port", "mode": "i94mode", "intent": "i94visa", "state": "i94addr"}
    shares = ["struct('all' AS breakdown, CAST(NULL AS STRING) AS code)"]
    shares += [f"struct('{name}' AS breakdown, {column} AS code)" for name, column in breakdowns.items()]
    return (
        fact.selectExpr(
            "i94yr", "i94mon", "depdate IS NOT NULL AS left", "datediff(depdate, arrdate) AS stay", f"inline(array({', '.join(shares)}))"
        )
        .groupBy("i94yr", "i94mon", "breakdown", "code")
        .agg(F.count("*").alias("arrivals"), F.count_if("left").alias("departed"), F.coalesce(F.sum("stay"), F.lit(0)).alias("stay_days"))
    )


def refresh_totals(facts: MonthStore, totals: MonthStore) -> list[str]:
    """Bring the stored totals up to date with the fact; returns the months read.

    Each month's totals name the version of the fact's month that they were
    counted from, so only months that changed since are read and replaced, all
    in one commit.  A run stopped before that leaves the earlier totals.
    """
    taken = {}
    if totals.exists():
        known = totals.read_stored().selectExpr(f"{month_folder_sql()} AS month", "counted_from").distinct()
        taken = {row.month: row.counted_from for row in known.collect()}  # one row per month
    changed = {month: version for month, version in facts.versions().items() if taken.get(month) != version}
    if changed:
        versions = F.broadcast(facts.spark.createDataFrame(list(changed.items()), "month string, counted_from string"))
        counted = dashboard_totals(facts.read_months(changed)).withColumn("month", F.expr(month_folder_sql()))
        totals.replace_months(counted.join(versions, "month"))
    return sorted(changed)


def refresh_dashboard_totals(
    spark: SparkSession, root: str, target: str | None = None, files_per_commit: int = FILES_PER_COMMIT
) -> DataFrame:
    """The dashboard's totals after taking up every update file not yet applied.

    ``target`` keeps the fact, the log of applied files and the dashboard table
    between runs.  A restated record's earlier row leaves the fact, and so the
    totals of its month, which are counted anew; other months are not read.
    """
    folder = (target or job_dir(spark, "dashboard")).rstrip("/")
    refresh = DailyRefresh(spark, folder)
    refresh.start(StarInputs(spark, root).arrivals())
    refresh.run(RawTables(spark, root).feed_lines, files_per_commit=files_per_commit)
    totals = MonthStore(spark, f"{folder}/totals", [*TOTALS_COLUMNS, "counted_from"])
    refresh_totals(refresh.store, totals)
    return totals.read_stored().select(*TOTALS_COLUMNS)


_TOTALS = "count(*) AS arrivals, count(depdate) AS departed, CAST(coalesce(sum(depdate - arrdate), 0) AS BIGINT) AS stay_days"
# The same, one grouped query for each breakdown.
REFRESH_DASHBOARD_TOTALS_SQL = f"WITH fact AS ({feed.INCREMENTAL_DAILY_REFRESH_SQL}) " + " UNION ALL ".join(
    f"SELECT i94yr, i94mon, '{name}' AS breakdown, {code} AS code, {_TOTALS} FROM fact GROUP BY ALL"
    for name, code in (
        ("all", "CAST(NULL AS VARCHAR)"), ("country", "i94cit"), ("port", "i94port"),
        ("mode", "i94mode"), ("intent", "i94visa"), ("state", "i94addr"),
    )
)

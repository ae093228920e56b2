"""The arrival star: nine production tables, built, gated and published.

A full reload builds every table from the raw inputs, writes it to a fresh
slot folder, runs both gates on the written copies, and only then points the
catalog tables at the new slot.  When a gate fails the job raises and the
previously published tables stay as they were.  Two slots alternate, so a
rerun overwrites the slot that is not being read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.cleaning import ARRIVAL_COLUMNS
from landfall.operators.ids import with_surrogate_id
from landfall.plans import quality
from landfall.plans.inputs import StarInputs
from landfall.plans.sql_text import STAR_CTES, with_star
from landfall.plans.workspace import job_dir, shared_root

FACT_TABLE = "fact_immigration_events"
TABLE_NAMES = (
    "fact_immigration_events",
    "dim_countries",
    "dim_states",
    "dim_cities_demographics_summary",
    "dim_cities_demographics_race",
    "dim_ports",
    "dim_arrival_modes",
    "dim_visa_intents_types",
    "dim_visa_types",
)
DEFAULT_DATABASE = "production"


def production_tables(
    spark: SparkSession, root: str, checked_only: bool = False
) -> dict[str, DataFrame]:
    """The nine production tables as plans over the raw tables at ``root``.

    With ``checked_only`` the fact has just the columns that the quality checks
    read, stored once, so that checks don't clean the exports again.
    """
    star = StarInputs(spark, root)
    fact = with_surrogate_id(stored_for_checks(star.arrivals()) if checked_only else star.arrivals(), "immigration_id")
    return {
        FACT_TABLE: fact,
        "dim_countries": star.countries(),
        "dim_states": star.states(),
        "dim_cities_demographics_summary": star.city_summary(),
        "dim_cities_demographics_race": star.city_race(),
        "dim_ports": star.ports(),
        "dim_arrival_modes": star.arrival_modes(),
        "dim_visa_intents_types": star.visa_intents(),
        "dim_visa_types": star.visa_types(),
    }


def stored_for_checks(fact: DataFrame) -> DataFrame:
    """The fact's columns that refer to dimensions, in a reliable checkpoint."""
    shared_root(fact.sparkSession)
    return fact.select(*(column for column, _, _ in quality.FOREIGN_KEYS)).checkpoint()


def _current_slot(spark: SparkSession, database: str) -> str | None:
    if not spark.catalog.tableExists(f"{database}.{FACT_TABLE}"):
        return None
    location = (
        spark.sql(f"DESCRIBE TABLE EXTENDED {database}.{FACT_TABLE}")
        .where(F.col("col_name") == "Location")
        .select("data_type")
        .first()
    )
    if location is None:
        return None
    parts = location[0].rstrip("/").split("/")
    return parts[-2] if len(parts) >= 2 else None


def build_star_schema(
    spark: SparkSession, root: str, target: str | None = None, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Full reload of the star from the raw tables at ``root``.

    Writes the nine tables under ``target`` (a shared folder; by default the
    session's workspace), gates them, and publishes them as catalog tables
    in ``database``.  Returns ``table_name, row_count`` per table, read from
    the published copies.  Raises :class:`quality.GateFailed` when a gate
    fails, leaving the published tables untouched.
    """
    target = (target or job_dir(spark, "star")).rstrip("/")
    slot = "slot_b" if _current_slot(spark, database) == "slot_a" else "slot_a"
    written: dict[str, DataFrame] = {}
    for name, df in production_tables(spark, root).items():
        path = f"{target}/{slot}/{name}"
        writer = df.write.mode("overwrite")
        if name == FACT_TABLE:
            cols = df.columns
            writer = df.hint("rebalance", "i94yr", "i94mon").write.mode("overwrite")
            writer.partitionBy("i94yr", "i94mon").parquet(path)
            written[name] = spark.read.parquet(path).select(*cols)
        else:
            writer.parquet(path)
            written[name] = spark.read.parquet(path)
    counts = quality.table_row_counts(written)
    quality.run_gate(spark, "gate_tables_nonempty", counts)
    quality.run_gate(spark, "gate_required_columns", quality.required_column_nulls(written))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in TABLE_NAMES:
        spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
        spark.catalog.createTable(f"{database}.{name}", path=f"{target}/{slot}/{name}", source="parquet")
        if name == FACT_TABLE:
            spark.sql(f"MSCK REPAIR TABLE {database}.{name}")
    return quality.table_row_counts(published_tables(spark, database)).select(
        "table_name", "row_count"
    )


# ----------------------------------------------------------- gates and checks


def gate_tables_nonempty(spark: SparkSession, root: str) -> DataFrame:
    """Row gate: every production table's row count; fails on an empty one."""
    # Numbering doesn't change how many rows there are.
    tables = production_tables(spark, root) | {FACT_TABLE: StarInputs(spark, root).arrivals()}
    return quality.run_gate(spark, "gate_tables_nonempty", quality.table_row_counts(tables))


def gate_required_columns(spark: SparkSession, root: str) -> DataFrame:
    """NULL gate on the required columns; an empty table passes."""
    return quality.run_gate(
        spark, "gate_required_columns", quality.required_column_nulls(production_tables(spark, root))
    )


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """How far each production table breaks its declared primary key."""
    return quality.key_violations(production_tables(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Fact codes missing from the dimension they refer to."""
    star = StarInputs(spark, root)
    dims = {
        "dim_countries": star.countries(),
        "dim_ports": star.ports(),
        "dim_arrival_modes": star.arrival_modes(),
        "dim_visa_intents_types": star.visa_intents(),
    }
    return quality.orphan_codes(star.arrivals(), dims)


def check_fact_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows breaking each required-column and code-length constraint."""
    return quality.fact_constraint_violations(StarInputs(spark, root).arrivals())


def null_profile_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Share of NULLs per column of the raw arrival exports, highest first."""
    return quality.null_profile(StarInputs(spark, root).raw.arrivals)


def describe_arrival_columns(spark: SparkSession, root: str) -> DataFrame:
    """Name, type and non-NULL count per column of the raw arrival exports."""
    return quality.describe_columns(StarInputs(spark, root).raw.arrivals)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Emptiness, NULL, key and reference checks over the star in one frame."""
    return quality.quality_report_frame(production_tables(spark, root, checked_only=True))


def published_tables(spark: SparkSession, database: str = DEFAULT_DATABASE) -> dict[str, DataFrame]:
    """The nine tables as last published by :func:`build_star_schema`."""
    return {name: spark.table(f"{database}.{name}") for name in TABLE_NAMES}


def quality_report_published(spark: SparkSession, database: str = DEFAULT_DATABASE) -> DataFrame:
    """The quality report over the published tables, read as stored.

    This is the form to schedule after a load: the checks scan the written
    parquet tables instead of rebuilding them from the raw inputs.
    """
    return quality.quality_report_frame(published_tables(spark, database))


def assign_immigration_ids(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned fact with a gap-free surrogate id from zero."""
    return with_surrogate_id(StarInputs(spark, root).arrivals(), "immigration_id")


# -------------------------------------------------------------- SQL statements

# Production tables as cleaned-table CTE names; the fact's ids come from a
# plain row_number, which any gap-free numbering must agree with in count.
_SQL_SOURCES = {
    "fact_immigration_events": "(SELECT row_number() OVER () - 1 AS immigration_id, * FROM clean_arrivals)",
    "dim_countries": "clean_countries",
    "dim_states": "clean_states",
    "dim_cities_demographics_summary": "clean_city_summary",
    "dim_cities_demographics_race": "clean_city_race",
    "dim_ports": "clean_ports",
    "dim_arrival_modes": "clean_arrival_modes",
    "dim_visa_intents_types": "clean_visa_intents",
    "dim_visa_types": "clean_visa_types",
}
_ALL_CTES = tuple(STAR_CTES)


def _count_sql(name: str) -> str:
    return f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {_SQL_SOURCES[name]}"


# Row count of each production table, passed when non-empty.
GATE_TABLES_NONEMPTY_SQL = with_star(
    "SELECT table_name, row_count, row_count > 0 AS passed FROM ("
    + " UNION ALL ".join(_count_sql(n) for n in TABLE_NAMES)
    + ")",
    *_ALL_CTES,
)
# NULL count of each required column.
GATE_REQUIRED_COLUMNS_SQL = with_star(
    "SELECT table_name, column_name, null_count, null_count = 0 AS passed FROM ("
    + " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count "
        f"FROM {_SQL_SOURCES[t]}"
        for t, c in quality.REQUIRED_COLUMNS
    )
    + ")",
    *_ALL_CTES,
)
# Duplicate keys and excess rows per declared primary key.
CHECK_UNIQUE_KEYS_SQL = with_star(
    " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{','.join(k)}' AS key_columns, "
        "count(*) FILTER (WHERE n > 1) AS duplicate_keys, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS excess_rows "
        f"FROM (SELECT count(*) AS n FROM {_SQL_SOURCES[t]} GROUP BY {', '.join(k)})"
        for t, k in quality.PRIMARY_KEYS
    ),
    *_ALL_CTES,
)
# Fact codes without a dimension row.
CHECK_FOREIGN_KEYS_SQL = with_star(
    " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c} AS code, count(*) AS fact_rows FROM clean_arrivals "
        f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {k} FROM {_SQL_SOURCES[d]} WHERE {k} IS NOT NULL) "
        f"GROUP BY {c}"
        for c, d, k in quality.FOREIGN_KEYS
    ),
    *_ALL_CTES,
)
# Rows breaking each fact constraint.
CHECK_FACT_CONSTRAINTS_SQL = with_star(
    " UNION ALL ".join(
        f"SELECT '{n}' AS constraint_name, count(*) FILTER (WHERE "
        + (f"{c} IS NULL" if kind == "not_null" else f"length({c}) > 3")
        + ") AS violating_rows FROM clean_arrivals"
        for n, c, kind in quality.FACT_CONSTRAINTS
    ),
    "clean_arrivals",
)
_RAW_ARRIVAL_COLUMNS = ("_c0",) + ARRIVAL_COLUMNS + ("source_file",)
# Share of NULLs per raw arrival column.
NULL_PROFILE_ARRIVALS_SQL = (
    "SELECT column_name, null_count, 100.0 * null_count / total AS null_pct FROM ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_count, count(*) AS total "
        "FROM i94_arrivals"
        for c in _RAW_ARRIVAL_COLUMNS
    )
    + ") ORDER BY null_pct DESC, column_name"
)
# Position, name, type and non-NULL count per raw arrival column.
DESCRIBE_ARRIVAL_COLUMNS_SQL = (
    " UNION ALL ".join(
        f"SELECT {i + 1} AS position, '{c}' AS column_name, 'string' AS data_type, "
        f"count(\"{c}\") AS non_null_count FROM i94_arrivals"
        for i, c in enumerate(_RAW_ARRIVAL_COLUMNS)
    )
)
# Row count of each production table after a full reload.
BUILD_STAR_SCHEMA_SQL = with_star(
    " UNION ALL ".join(_count_sql(n) for n in TABLE_NAMES),
    *_ALL_CTES,
)


def check_column_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each production table breaking its declared column constraints."""
    star = StarInputs(spark, root)
    tables = {
        FACT_TABLE: star.arrivals(),
        "dim_countries": star.countries(),
        "dim_states": star.states(),
        "dim_ports": star.ports(),
        "dim_arrival_modes": star.arrival_modes(),
        "dim_visa_intents_types": star.visa_intents(),
    }
    return quality.column_constraint_violations(tables)


# Rows breaking each declared column constraint of the production tables.
CHECK_COLUMN_CONSTRAINTS_SQL = with_star(
    " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{quality.constraint_name(c, k, n)}' AS constraint_name, "
        "count(*) FILTER (WHERE "
        + (f"{c} IS NULL" if k == "not_null" else f"length({c}) > {n}")
        + f") AS violating_rows FROM {_SQL_SOURCES[t]}"
        for t, c, k, n in quality.COLUMN_CONSTRAINTS
    ),
    *_ALL_CTES,
)
# The quality report: emptiness, NULL, key and reference checks in one table.
QUALITY_REPORT_SQL = (
    f"SELECT table_name, 'nonempty' AS check_name, CAST(NULL AS VARCHAR) AS column_name, row_count AS observed, passed "
    f"FROM ({GATE_TABLES_NONEMPTY_SQL}) "
    f"UNION ALL SELECT table_name, 'no_nulls', column_name, null_count, passed FROM ({GATE_REQUIRED_COLUMNS_SQL}) "
    f"UNION ALL SELECT table_name, 'unique_key', key_columns, excess_rows, excess_rows = 0 FROM ({CHECK_UNIQUE_KEYS_SQL}) "
    "UNION ALL SELECT 'fact_immigration_events', 'foreign_key', c.column_name, "
    "CAST(coalesce(o.n, 0) AS BIGINT), coalesce(o.n, 0) = 0 FROM (VALUES ('i94cit'), ('i94port'), ('i94mode'), ('i94visa')) "
    f"AS c(column_name) LEFT JOIN (SELECT column_name, sum(fact_rows) AS n FROM ({CHECK_FOREIGN_KEYS_SQL}) GROUP BY 1) o "
    "USING (column_name)"
)

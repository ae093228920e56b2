"""Jobs over files: routing delivered names, strict reload of dimension files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.cleaning import ARRIVAL_COLUMNS
from landfall.plans.inputs import StarInputs
from landfall.plans.star import FACT_TABLE, TABLE_NAMES, _count_sql, production_tables
from landfall.plans.sql_text import CLEAN_ARRIVALS_SQL, STAR_CTES, with_star
from landfall.plans.workspace import job_dir
from landfall.sources.files import load_tolerant, read_strict, write_delimited
from landfall.sources.routing import FACT_SUFFIX, ROUTES, route_files
from landfall.sources.tables import RawTables


def route_source_files(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered file name with the builder that reads it, or ``ignored``."""
    raw = RawTables(spark, root)
    names = (
        raw.arrivals.select(F.col("source_file").alias("file_name"))
        .unionByName(raw.feed_lines.select("file_name"))
        .unionByName(raw.demographics.select("file_name"))
        .unionByName(raw.code_list_lines.select("file_name"))
    )
    return route_files(names)


DIMENSION_TABLES = tuple(n for n in TABLE_NAMES if n != FACT_TABLE)


def strict_load_dimensions(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the dimensions as CSV files, then reload them strictly typed.

    Each file is read with its table's schema in fail-fast mode and every
    column is written to a staging table, so a value that does not fit its
    type anywhere in the file fails the job.  Returns the staged row counts.
    """
    folder = (target or job_dir(spark, "strict_load_dimensions")).rstrip("/")
    tables = production_tables(spark, root)
    counts = None
    for name in DIMENSION_TABLES:
        df = tables[name]
        write_delimited(df, f"{folder}/files/{name}")
        read_strict(spark, f"{folder}/files/{name}", df.schema).write.mode("overwrite").parquet(
            f"{folder}/staging/{name}"
        )
        one = spark.read.parquet(f"{folder}/staging/{name}").agg(
            F.count(F.lit(1)).alias("row_count")
        ).select(F.lit(name).alias("table_name"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    return counts


def _route_sql() -> str:
    cases = " ".join(f"WHEN file_name = '{k}' THEN '{v}'" for k, v in ROUTES.items())
    return (
        f"SELECT file_name, CASE WHEN ends_with(file_name, '{FACT_SUFFIX}') THEN 'fact' {cases} "
        "ELSE 'ignored' END AS route FROM (SELECT source_file AS file_name FROM i94_arrivals UNION "
        "SELECT file_name FROM arrival_feed_lines UNION SELECT file_name FROM city_demographics UNION "
        "SELECT file_name FROM code_list_lines) WHERE file_name IS NOT NULL"
    )


# Route of every distinct delivered file name.
ROUTE_SOURCE_FILES_SQL = _route_sql()
# Row counts of the dimension tables.
STRICT_LOAD_DIMENSIONS_SQL = with_star(
    " UNION ALL ".join(_count_sql(n) for n in DIMENSION_TABLES), *tuple(STAR_CTES)
)


# ------------------------------------------------------ fact export and load

# Fact columns that must be present, and text limits, for a loaded row.
FACT_REQUIRED = ("cicid", "i94yr", "i94mon")
FACT_MAX_LENGTHS = {"i94cit": 3, "i94res": 3, "i94port": 3}


def export_fact_files(fact: DataFrame, path: str, sep: str = "|") -> None:
    """Write the fact as delimited text files with a header, replacing ``path``."""
    write_delimited(fact, path, sep)


def load_fact_files(
    spark: SparkSession, path: str, schema, sep: str = "|", max_errors: int = 10
) -> tuple[DataFrame, DataFrame]:
    """Tolerant bulk load of exported fact files: (loaded rows, rejects).

    Blank and NUL-only text loads as NULL; rows missing a key part or with an
    over-long code are rejected; more than ``max_errors`` rejects fail the load.
    """
    return load_tolerant(
        spark, path, schema, sep=sep, max_errors=max_errors,
        required=FACT_REQUIRED, max_lengths=FACT_MAX_LENGTHS,
    )


def fact_file_round_trip(
    spark: SparkSession, root: str, target: str | None = None, max_errors: int = 10
) -> DataFrame:
    """The cleaned fact exported as pipe-separated files and bulk-loaded back.

    Exercises the text export and the tolerant load end to end; the loaded
    rows equal the fact with blank text read as NULL.  Lines rejected within
    the error budget are kept in the job's ``rejects`` table.
    """
    folder = (target or job_dir(spark, "fact_file_round_trip")).rstrip("/")
    fact = StarInputs(spark, root).arrivals()
    export_fact_files(fact, f"{folder}/files")
    loaded, rejects = load_fact_files(spark, f"{folder}/files", fact.schema, max_errors=max_errors)
    rejects.write.mode("overwrite").parquet(f"{folder}/rejects")
    return loaded


_TEXT_FACT_COLUMNS = tuple(
    c for c in ARRIVAL_COLUMNS
    if c not in ("i94yr", "i94mon", "i94bir", "count", "biryear", "arrdate", "depdate", "dtadfile", "dtaddto")
)


def _blank_null_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[ \t\n\r\f\v\x00]*') THEN NULL ELSE {c} END"


# The cleaned fact with blank text as NULL.
FACT_FILE_ROUND_TRIP_SQL = (
    "SELECT "
    + ", ".join(f"{_blank_null_sql(c)} AS {c}" if c in _TEXT_FACT_COLUMNS else c for c in ARRIVAL_COLUMNS)
    + f" FROM ({CLEAN_ARRIVALS_SQL})"
)

"""Dimension revisions applied as keyed upserts.

A revision file stages rows cleaned by the same rules as the full list;
staged rows replace every target row with the same key and are all
inserted, duplicates included.  Lines a rule drops stage nothing, so their
codes keep the target row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.operators import cleaning
from landfall.operators.merge import staged_keys, upsert
from landfall.plans import quality
from landfall.plans.inputs import DEMOGRAPHICS_FILE, DEMOGRAPHICS_REVISION_FILE, StarInputs
from landfall.plans.sql_text import (
    clean_city_race_sql,
    clean_city_summary_sql,
    clean_countries_sql,
    clean_ports_sql,
    clean_states_sql,
)
from landfall.plans.workspace import job_dir
from landfall.sources import code_lists


def _replaced(spark: SparkSession, name: str, merged: DataFrame) -> DataFrame:
    """Write a merged dimension as the table's new version and read it back."""
    path = f"{job_dir(spark, 'revised_dimensions')}/{name}"
    merged.write.parquet(path)
    return spark.read.parquet(path)


def upsert_countries(spark: SparkSession, root: str) -> DataFrame:
    """Country dimension with the country list revision applied by code."""
    star = StarInputs(spark, root)
    staged = cleaning.clean_countries(star.list_lines(code_lists.COUNTRIES_REVISION_FILE))
    return _replaced(spark, "countries", upsert(star.countries(), staged, ["country_code"]))


def upsert_ports(spark: SparkSession, root: str) -> DataFrame:
    """Port dimension with the port list revision applied by port code."""
    star = StarInputs(spark, root)
    staged = cleaning.clean_ports(star.list_lines(code_lists.PORTS_REVISION_FILE))
    return _replaced(spark, "ports", upsert(star.ports(), staged, ["port_code"]))


def upsert_states(spark: SparkSession, root: str) -> DataFrame:
    """State dimension with the state list revision applied by state code."""
    star = StarInputs(spark, root)
    staged = cleaning.clean_states(star.list_lines(code_lists.STATES_REVISION_FILE))
    return _replaced(spark, "states", upsert(star.states(), staged, ["state_code"]))


def upsert_city_summary(spark: SparkSession, root: str) -> DataFrame:
    """City summary with the demographics revision applied on (state, city)."""
    star = StarInputs(spark, root)
    staged = star.city_summary(DEMOGRAPHICS_REVISION_FILE)
    return _replaced(spark, "city_summary", upsert(star.city_summary(), staged, ["state_code", "city"]))


def replace_city_race(spark: SparkSession, root: str) -> DataFrame:
    """Race rows with the revision applied: a staged city replaces all its races."""
    star = StarInputs(spark, root)
    staged = star.city_race(DEMOGRAPHICS_REVISION_FILE)
    return _replaced(spark, "city_race", upsert(star.city_race(), staged, ["state_code", "city"]))


def _upsert_sql(target: str, staged: str, keys: list[str]) -> str:
    cond = " AND ".join(f"s.{k} = t.{k}" for k in keys)
    return (
        f"SELECT * FROM ({target}) t WHERE NOT EXISTS (SELECT 1 FROM ({staged}) s WHERE {cond}) "
        f"UNION ALL SELECT * FROM ({staged})"
    )


UPSERT_COUNTRIES_SQL = _upsert_sql(
    clean_countries_sql(), clean_countries_sql(code_lists.COUNTRIES_REVISION_FILE), ["country_code"]
)
UPSERT_PORTS_SQL = _upsert_sql(
    clean_ports_sql(), clean_ports_sql(code_lists.PORTS_REVISION_FILE), ["port_code"]
)
UPSERT_STATES_SQL = _upsert_sql(
    clean_states_sql(), clean_states_sql(code_lists.STATES_REVISION_FILE), ["state_code"]
)
UPSERT_CITY_SUMMARY_SQL = _upsert_sql(
    clean_city_summary_sql(), clean_city_summary_sql(DEMOGRAPHICS_REVISION_FILE), ["state_code", "city"]
)
REPLACE_CITY_RACE_SQL = _upsert_sql(
    clean_city_race_sql(), clean_city_race_sql(DEMOGRAPHICS_REVISION_FILE), ["state_code", "city"]
)


# ------------------------------------------------- revisions of the published star

# Published table, revision source, builder, and merge key of each revision.
_PUBLISHED_REVISIONS = (
    ("dim_countries", code_lists.COUNTRIES_REVISION_FILE, "list", cleaning.clean_countries, ["country_code"]),
    ("dim_ports", code_lists.PORTS_REVISION_FILE, "list", cleaning.clean_ports, ["port_code"]),
    ("dim_states", code_lists.STATES_REVISION_FILE, "list", cleaning.clean_states, ["state_code"]),
    ("dim_cities_demographics_summary", DEMOGRAPHICS_REVISION_FILE, "summary", None, ["state_code", "city"]),
    ("dim_cities_demographics_race", DEMOGRAPHICS_REVISION_FILE, "race", None, ["state_code", "city"]),
)


def _staged_revision(star: StarInputs, source: str, kind: str, builder) -> DataFrame:
    if kind == "list":
        return builder(star.list_lines(source))
    return star.city_summary(source) if kind == "summary" else star.city_race(source)


def revise_dimensions(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Apply the revision files to each dimension that still passes its gates.

    The dimensions are written under ``target``, then each is merged with its
    revision into a table of its own.  The merged table is published if it has
    rows and no NULL in its required columns; otherwise the earlier one stays,
    whatever happens to the others.  ``target``/published names the path of
    every table now in force.  Returns one row per table with its rows before,
    removed, inserted and after.
    """
    folder = (target or job_dir(spark, "revise_dimensions")).rstrip("/")
    star = StarInputs(spark, root)
    report, published = [], []
    for name, source, kind, builder, keys in _PUBLISHED_REVISIONS:
        paths = {step: f"{folder}/{name}/{step}" for step in ("earlier", "staged", "merged")}
        full = star.dimension(name) if kind == "list" else _staged_revision(star, DEMOGRAPHICS_FILE, kind, builder)
        full.write.parquet(paths["earlier"])
        _staged_revision(star, source, kind, builder).write.parquet(paths["staged"])
        earlier, staged = spark.read.parquet(paths["earlier"]), spark.read.parquet(paths["staged"])
        upsert(earlier, staged, keys).write.parquet(paths["merged"])
        missing = " OR ".join(f"{c} IS NULL" for t, c in quality.REQUIRED_COLUMNS if t == name) or "false"
        rows, nulls = spark.read.parquet(paths["merged"]).selectExpr("count(*)", f"count_if({missing})").first()
        before, inserted = earlier.count(), staged.count()
        removed = earlier.join(staged_keys(staged, keys), keys, "left_semi").count()
        passed = rows > 0 and nulls == 0
        report.append((name, before, removed, inserted, passed, rows if passed else before))
        published.append((name, paths["merged" if passed else "earlier"]))
    spark.createDataFrame(published, "table_name string, path string").coalesce(1).write.parquet(f"{folder}/published")
    return spark.createDataFrame(
        report,
        "table_name string, rows_before bigint, rows_removed bigint, rows_inserted bigint, published boolean, rows_after bigint",
    )


def _table_location(spark: SparkSession, qualified: str) -> str:
    row = (
        spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}")
        .where("col_name = 'Location'")
        .select("data_type")
        .first()
    )
    return row[0].rstrip("/")


def apply_revisions_to_published(
    spark: SparkSession,
    root: str,
    database: str = "production",
    target: str | None = None,
    tables: tuple[str, ...] | None = None,
) -> DataFrame:
    """Apply the revision files under ``root`` to the published dimensions.

    Each revised table is merged (delete by key, insert every staged row),
    written to the table's alternate revision folder, checked by the NULL
    gate for its required columns, and only then repointed; a failed gate
    leaves every published table as it was.  ``tables`` limits the run to
    some of the revisable tables.  Returns ``table_name, row_count`` of the
    revised tables.
    """
    base = (target or job_dir(spark, "published_revisions")).rstrip("/")
    star = StarInputs(spark, root)
    written = {}
    for name, source, kind, builder, keys in _PUBLISHED_REVISIONS:
        if tables is not None and name not in tables:
            continue
        staged = _staged_revision(star, source, kind, builder)
        qualified = f"{database}.{name}"
        current = spark.table(qualified)
        merged = upsert(current, staged, keys)
        slot = "rev_b" if _table_location(spark, qualified).endswith("/rev_a") else "rev_a"
        path = f"{base}/{name}/{slot}"
        merged.write.mode("overwrite").parquet(path)
        written[name] = (path, spark.read.parquet(path))
    pairs = [(t, c) for t, c in quality.REQUIRED_COLUMNS if t in written]
    quality.run_gate(
        spark,
        "gate_required_columns",
        quality.required_column_nulls({t: df for t, (_, df) in written.items()}, pairs),
    )
    for name, (path, _) in written.items():
        spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
        spark.catalog.createTable(f"{database}.{name}", path=path, source="parquet")
    return quality.table_row_counts(
        {name: spark.table(f"{database}.{name}") for name in written}
    ).select("table_name", "row_count")




def _revision_report_sql(name: str, clean_sql, source: str, keys: list[str]) -> str:
    target, staged = clean_sql(), clean_sql(source)
    cond = " AND ".join(f"s.{k} = t.{k}" for k in keys)
    missing = " OR ".join(f"{c} IS NULL" for t, c in quality.REQUIRED_COLUMNS if t == name) or "false"
    return (
        f"SELECT '{name}' AS table_name, b AS rows_before, r AS rows_removed, i AS rows_inserted, "
        "n = 0 AND b - r + i > 0 AS published, CASE WHEN n = 0 AND b - r + i > 0 THEN b - r + i ELSE b END AS rows_after "
        f"FROM (SELECT (SELECT count(*) FROM ({target})) AS b, (SELECT count(*) FROM ({staged})) AS i, "
        f"(SELECT count(*) FROM ({target}) t WHERE EXISTS (SELECT 1 FROM ({staged}) s WHERE {cond})) AS r, "
        f"(SELECT count(*) FROM ({_upsert_sql(target, staged, keys)}) WHERE {missing}) AS n)"
    )


# Rows of each dimension before and after its revision, and whether it passed.
REVISE_DIMENSIONS_SQL = " UNION ALL ".join(
    _revision_report_sql(*of)
    for of in (
        ("dim_countries", clean_countries_sql, code_lists.COUNTRIES_REVISION_FILE, ["country_code"]),
        ("dim_ports", clean_ports_sql, code_lists.PORTS_REVISION_FILE, ["port_code"]),
        ("dim_states", clean_states_sql, code_lists.STATES_REVISION_FILE, ["state_code"]),
        ("dim_cities_demographics_summary", clean_city_summary_sql, DEMOGRAPHICS_REVISION_FILE, ["state_code", "city"]),
        ("dim_cities_demographics_race", clean_city_race_sql, DEMOGRAPHICS_REVISION_FILE, ["state_code", "city"]),
    )
)
# Row counts of the revised code-list dimensions after a full build.
APPLY_LIST_REVISIONS_TO_PUBLISHED_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql})"
    for name, sql in (
        ("dim_countries", UPSERT_COUNTRIES_SQL),
        ("dim_ports", UPSERT_PORTS_SQL),
        ("dim_states", UPSERT_STATES_SQL),
    )
)

"""Dated revision files applied to the five revisable dimensions, resumably."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions import ident
from landfall.operators import cleaning
from landfall.operators.ids import with_surrogate_id
from landfall.plans import feed, quality
from landfall.plans.inputs import StarInputs
from landfall.plans.star import FACT_TABLE, production_tables, stored_for_checks
from landfall.plans.workspace import job_dir

LINEAGE = ("file_name", "delivered_at")
DEMOGRAPHICS_PREFIX = "us-cities-demographics_"
DEMOGRAPHIC_COLUMNS = (
    "city", "state", "median_age", "male_population", "female_population", "total_population",
    "number_of_veterans", "foreign_born", "average_household_size", "state_code", "race", "count",
)
ROW_COLUMNS = (
    "country_code string, country_name string, state_code string, state_name string, port_code string, "
    "port_city string, port_state string, city string, median_age double, male_pop int, female_pop int, "
    "total_pop int, num_vets int, foreign_born int, avg_household_size double, race string, count int"
)


@dataclass(frozen=True)
class Revisable:
    """A dimension, the files that revise it, how they are cleaned, and its key."""

    prefix: str
    clean: Callable[..., DataFrame]
    keys: tuple[str, ...]


REVISABLE = {
    "dim_countries": Revisable("countries_codes_", cleaning.clean_countries, ("country_code",)),
    "dim_states": Revisable("us_states_", cleaning.clean_states, ("state_code",)),
    "dim_ports": Revisable("ports_", cleaning.clean_ports, ("port_code",)),
    "dim_cities_demographics_summary": Revisable(DEMOGRAPHICS_PREFIX, cleaning.clean_city_summary, ("state_code", "city")),
    "dim_cities_demographics_race": Revisable(DEMOGRAPHICS_PREFIX, cleaning.clean_city_race, ("state_code", "city")),
}


def demographic_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, rejected lines) of semicolon-separated files.

    Line 1 of a file names its columns, in any order; a line with another
    number of fields is rejected.  Empty fields are NULL.
    """
    heads = lines.where("line_no = 1").selectExpr("file_name", "split(line, ';', -1) AS names")
    cut = lines.where("line_no > 1").selectExpr("*", "split(line, ';', -1) AS fields").join(heads, "file_name", "left")
    fits = "coalesce(size(fields) = size(names), false)"
    values = [f"nullif(get(fields, CAST(array_position(names, '{c}') AS INT) - 1), '') AS {ident(c)}" for c in DEMOGRAPHIC_COLUMNS]
    return cut.where(fits).selectExpr(*LINEAGE, *values), cut.where(f"NOT {fits}").select(*lines.columns)


def apply_in_order(current: DataFrame, staged: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """``current`` after every staged file has been merged in delivery order.

    Both sides carry the file that a row came from and its delivery, NULL for
    starting rows.  Each merge replaces the rows of its keys, so a key ends
    with the rows of the last file that holds it; a NULL key matches nothing,
    and its rows all stay.
    """
    rows = current.unionByName(staged)
    order = "struct(delivered_at, file_name)"
    last = rows.groupBy(*keys).agg(F.expr(f"max({order})").alias("last"))
    whole = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    winning = rows.where(whole).join(last.where(whole), list(keys)).where(f"{order} <=> last")
    return winning.select(*rows.columns).unionByName(rows.where(f"NOT ({whole})"))


class DimensionRefresh:
    """The five dimensions under ``folder``, with a log of applied files.

    A run applies all files that the log lacks, writes the tables to a new
    version, and then names the version and its files in the log in one
    commit.  A run stopped before that leaves the earlier version in force,
    and the next one takes up the same files again.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def applied(self) -> DataFrame:
        """Applied files; the row of the starting tables has no file name."""
        return self.spark.read.parquet(f"{self.folder}/applied_files")

    def tables(self) -> dict[str, DataFrame]:
        """The tables in force, each row with its file and delivery."""
        version = self.applied().agg(F.max_by("version", "applied_at")).first()[0]
        return {name: self.spark.read.parquet(f"{self.folder}/{version}/{name}") for name in REVISABLE}

    def run(self, star: StarInputs, revision_lines: DataFrame) -> None:
        """Apply every revision file that earlier runs have not."""
        known = " OR ".join(f"startswith(file_name, '{p}')" for p in sorted({r.prefix for r in REVISABLE.values()}))
        lines = revision_lines.where(known).withColumn("delivered_at", F.col("delivered_at").cast("timestamp_ntz"))
        try:
            done = self.applied().where("file_name IS NOT NULL").select("file_name")
            current, new = self.tables(), []
        except AnalysisException:
            start = {name: star.dimension(name) for name in ("dim_countries", "dim_states", "dim_ports")}
            start |= {"dim_cities_demographics_summary": star.city_summary(), "dim_cities_demographics_race": star.city_race()}
            blank = ("CAST(NULL AS STRING) AS file_name", "CAST(NULL AS TIMESTAMP_NTZ) AS delivered_at")
            current = {name: table.selectExpr(*blank, "*") for name, table in start.items()}
            done, new = self.spark.createDataFrame([], "file_name string"), ["CAST(NULL AS STRING)"]
        lines = lines.join(done, "file_name", "left_anti")
        if not new and lines.isEmpty():
            return
        version = f"version-{uuid.uuid4().hex}"
        demographics, rejected = demographic_lines(lines.where(f"startswith(file_name, '{DEMOGRAPHICS_PREFIX}')"))
        rejected.write.parquet(f"{self.folder}/{version}/rejected_lines")
        for name, how in REVISABLE.items():
            listed = lines.where(f"startswith(file_name, '{how.prefix}') AND line <> ''")
            staged = how.clean(demographics if how.prefix == DEMOGRAPHICS_PREFIX else listed, LINEAGE)
            apply_in_order(current[name], staged, how.keys).write.parquet(f"{self.folder}/{version}/{name}")
        files = lines.select("file_name").distinct()
        for value in new:
            files = files.union(self.spark.range(1).selectExpr(value))
        files.selectExpr("file_name", f"'{version}' AS version", "current_timestamp() AS applied_at").coalesce(1).write.mode(
            "append"
        ).parquet(f"{self.folder}/applied_files")


def refreshed_dimensions(spark: SparkSession, root: str, target: str | None = None) -> dict[str, DataFrame]:
    """The five dimensions after all revision files, kept under ``target``."""
    star = StarInputs(spark, root)
    refresh = DimensionRefresh(spark, target or job_dir(spark, "dimension_refresh"))
    refresh.run(star, star.raw.revision_lines)
    return refresh.tables()


def incremental_dimension_refresh(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """All rows of the refreshed dimensions with the file that inserted each.

    A run given the ``target`` of an earlier one applies only new files.
    """
    parts = None
    for name, table in refreshed_dimensions(spark, root, target).items():
        columns = [field.rsplit(" ", 1) for field in ROW_COLUMNS.split(", ")]
        values = [ident(c) if c in table.columns else f"CAST(NULL AS {kind}) AS {ident(c)}" for c, kind in columns]
        part = table.selectExpr(f"'{name}' AS table_name", "file_name AS revised_by", *values)
        parts = part if parts is None else parts.unionByName(part)
    return parts


def quality_after_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Every check of the star before and after all deliveries, side by side."""
    before = production_tables(spark, root, checked_only=True)
    # Merging shuffles the fact, so its rows are stored before they are numbered.
    fact = with_surrogate_id(stored_for_checks(feed.incremental_refresh_rows(spark, root)), "immigration_id")
    after = before | {FACT_TABLE: fact} | refreshed_dimensions(spark, root)
    reports = [
        quality.quality_report_frame(tables).selectExpr(f"'{when}' AS star", "*") for when, tables in (("before", before), ("after", after))
    ]
    sides = [f"max(if(star = '{when}', {c}, NULL)) AS {c}_{when}" for c in ("observed", "passed") for when in ("before", "after")]
    return (
        reports[0].unionByName(reports[1])
        .groupBy("table_name", "check_name", "column_name").agg(*[F.expr(s) for s in sides])
        .withColumn("newly_failed", F.expr("passed_before AND NOT passed_after"))
    )

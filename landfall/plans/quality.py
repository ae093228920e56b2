"""Data-quality gates and checks over the star and the raw exports.

Checks return a report frame; gates also raise :class:`GateFailed` after
the report is complete, so a failing run still shows every result.  Each
report is computed with one aggregation per table and only the report rows
(a handful per table) reach the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.joins import broadcast_if_small

# Columns that must never be NULL in the production tables.
REQUIRED_COLUMNS = (
    ("fact_immigration_events", "immigration_id"),
    ("dim_countries", "country_code"),
    ("dim_states", "state_name"),
    ("dim_cities_demographics_summary", "state_code"),
    ("dim_cities_demographics_race", "state_code"),
    ("dim_ports", "port_city"),
    ("dim_arrival_modes", "arrival_mode_type"),
    ("dim_visa_intents_types", "visa_intents_type"),
)
# Declared primary keys of the production tables.
PRIMARY_KEYS = (
    ("fact_immigration_events", ("immigration_id",)),
    ("dim_countries", ("country_code",)),
    ("dim_states", ("state_code",)),
    ("dim_cities_demographics_summary", ("state_code", "city")),
    ("dim_ports", ("port_code",)),
    ("dim_arrival_modes", ("arrival_mode_code",)),
    ("dim_visa_intents_types", ("visa_intents_code",)),
    ("dim_visa_types", ("visa_code",)),
)
# Fact columns that refer to a dimension key.
FOREIGN_KEYS = (
    ("i94cit", "dim_countries", "country_code"),
    ("i94port", "dim_ports", "port_code"),
    ("i94mode", "dim_arrival_modes", "arrival_mode_code"),
    ("i94visa", "dim_visa_intents_types", "visa_intents_code"),
)
# Constraints of the fact table: (name, column, kind).
FACT_CONSTRAINTS = (
    ("cicid_not_null", "cicid", "not_null"),
    ("i94yr_not_null", "i94yr", "not_null"),
    ("i94mon_not_null", "i94mon", "not_null"),
    ("i94cit_max_3", "i94cit", "max_3"),
    ("i94res_max_3", "i94res", "max_3"),
    ("i94port_max_3", "i94port", "max_3"),
)


class GateFailed(ValueError):
    """A quality gate found a violation; ``report`` holds every result row."""

    def __init__(self, gate: str, failures: list, report: list):
        super().__init__(f"{gate} failed: {failures}")
        self.failures = failures
        self.report = report


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _materialise(spark: SparkSession, report: DataFrame) -> tuple[DataFrame, list]:
    rows = report.collect()
    return spark.createDataFrame(rows, report.schema), rows


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, row_count, passed`` for every table; passed when non-empty."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    return _union(parts).withColumn("passed", F.col("row_count") > 0)


def required_column_nulls(
    tables: Mapping[str, DataFrame], pairs=REQUIRED_COLUMNS
) -> DataFrame:
    """``table_name, column_name, null_count, passed`` per required column."""
    parts = []
    for table, column in pairs:
        parts.append(
            tables[table]
            .agg(F.count_if(F.col(column).isNull()).alias("null_count"))
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "null_count")
        )
    return _union(parts).withColumn("passed", F.col("null_count") == 0)


def id_violations(ids: DataFrame) -> DataFrame:
    """``duplicate_keys`` and ``excess_rows`` of one column of 64-bit ids.

    Ids are marked in bitmaps of 32,768 within each task, so a bitmap instead
    of its ids is shuffled.  Only buckets with fewer marks than rows are looked
    at again, id by id; where there are none, adaptive execution drops that
    second scan.
    """
    ids = ids.toDF("id").selectExpr("id", "bitmap_bucket_number(id) AS bucket")
    seen = ids.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("ids"),
        F.expr("if(bucket IS NULL, 1, bitmap_count(bitmap_construct_agg(bitmap_bit_position(id))))").alias("different"),
    )
    crowded = seen.where("ids > different").select(F.col("bucket").alias("crowded"))
    repeated = ids.join(crowded, F.col("bucket").eqNullSafe(F.col("crowded"))).groupBy("id").count().where("count > 1")
    parts = seen.selectExpr("0L AS duplicate_keys", "ids - different AS excess_rows").unionAll(repeated.selectExpr("1L", "0L"))
    return parts.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("duplicate_keys", "excess_rows")])


def group_violations(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``duplicate_keys`` and ``excess_rows`` of a key of any columns."""
    return table.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).agg(
        F.count_if(F.col("_n") > 1).alias("duplicate_keys"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("excess_rows"),
    )


def key_violations(tables: Mapping[str, DataFrame], keys=PRIMARY_KEYS) -> DataFrame:
    """How far each table breaks its declared key; NULL equals NULL here."""
    parts = []
    for table, cols in keys:
        key = tables[table].select(*cols)
        found = id_violations(key) if [kind for _, kind in key.dtypes] == ["bigint"] else group_violations(key, cols)
        parts.append(
            found.select(F.lit(table).alias("table_name"), F.lit(",".join(cols)).alias("key_columns"), "duplicate_keys", "excess_rows")
        )
    return _union(parts)


def orphan_codes(fact: DataFrame, dims: Mapping[str, DataFrame], refs=FOREIGN_KEYS) -> DataFrame:
    """Fact codes with no row in their dimension, with their fact row counts.

    All checked columns are read in one scan of the fact: each row is
    unpivoted into (column, code) pairs and reduced to one count per pair
    with map-side partial aggregation, so the anti-join against the
    dimension keys compares small code sets, never arrival rows.
    """
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("code")) for c, _, _ in refs]
    )
    codes = (
        fact.select(F.explode(pairs).alias("_p"))
        .select("_p.column_name", "_p.code")
        .where(F.col("code").isNotNull())
        .groupBy("column_name", "code")
        .agg(F.count(F.lit(1)).alias("fact_rows"))
    )
    known = _union(
        [
            dims[dim].select(F.lit(column).alias("column_name"), F.col(key).alias("code"))
            for column, dim, key in refs
        ]
    ).where(F.col("code").isNotNull()).distinct()
    return codes.join(broadcast_if_small(known), ["column_name", "code"], "left_anti").select(
        "column_name", "code", "fact_rows"
    )


def fact_constraint_violations(fact: DataFrame, constraints=FACT_CONSTRAINTS) -> DataFrame:
    """One row per fact constraint with the number of rows breaking it."""
    aggs = []
    for name, column, kind in constraints:
        bad = F.col(column).isNull() if kind == "not_null" else F.char_length(F.col(column)) > 3
        aggs.append(F.count_if(bad).alias(name))
    wide = fact.agg(*aggs)
    return wide.unpivot([], [n for n, _, _ in constraints], "constraint_name", "violating_rows")


def null_profile(df: DataFrame) -> DataFrame:
    """Share of NULLs per column, highest first, from one pass over ``df``.

    Empty or blank text is not NULL.  Ties are ordered by column name.
    """
    cols = df.columns
    wide = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"n_{i}") for i, c in enumerate(cols)],
    )
    stacked = wide.select(
        "_rows",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n_{i}").alias("null_count")) for i, c in enumerate(cols)])
        ).alias("_c"),
    )
    out = stacked.select(
        "_c.column_name",
        "_c.null_count",
        F.try_divide(F.lit(100.0) * F.col("_c.null_count"), F.col("_rows")).alias("null_pct"),
    )
    return out.orderBy(F.desc("null_pct"), F.asc("column_name"))


def describe_columns(df: DataFrame) -> DataFrame:
    """Position, name, Spark type name and non-NULL count of every column."""
    cols = df.schema.fields
    wide = df.agg(*[F.count(F.col(f.name)).alias(f"n_{i}") for i, f in enumerate(cols)])
    entries = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"n_{i}").alias("non_null_count"),
        )
        for i, f in enumerate(cols)
    ]
    out = wide.select(F.explode(F.array(*entries)).alias("_c")).select("_c.*")
    return out.orderBy("position")


def run_gate(spark: SparkSession, name: str, report: DataFrame) -> DataFrame:
    """Materialise a gate report; raise :class:`GateFailed` if any row failed."""
    frame, rows = _materialise(spark, report)
    failures = [r.asDict() for r in rows if not r.passed]
    if failures:
        raise GateFailed(name, failures, [r.asDict() for r in rows])
    return frame


def quality_report_frame(tables: Mapping[str, DataFrame]) -> DataFrame:
    """All checks in one frame: ``table_name, check_name, column_name, observed, passed``.

    Each table is read once for its rows and NULLs and once for its key; the
    fact once more for all of its references together.
    """
    parts = []
    for name, table in tables.items():
        required = [c for t, c in REQUIRED_COLUMNS if t == name]
        checks = [("nonempty", "CAST(NULL AS STRING)", "row_count", "row_count > 0")]
        checks += [("no_nulls", f"'{c}'", f"nulls_{c}", f"nulls_{c} = 0") for c in required]
        checks = [f"struct('{check}' AS check_name, {c} AS column_name, {n} AS observed, {ok} AS passed)" for check, c, n, ok in checks]
        counts = table.agg(F.count(F.lit(1)).alias("row_count"), *[F.count_if(F.col(c).isNull()).alias(f"nulls_{c}") for c in required])
        parts.append(counts.selectExpr(f"'{name}' AS table_name", f"inline(array({', '.join(checks)}))"))
    parts.append(
        key_violations(tables).selectExpr(
            "table_name", "'unique_key' AS check_name", "key_columns AS column_name", "excess_rows AS observed", "excess_rows = 0 AS passed"
        )
    )
    # One row of no arrivals for each reference, so that a whole one is reported too.
    references = [f"'{column}'" for column, _, _ in FOREIGN_KEYS]
    orphans = orphan_codes(tables["fact_immigration_events"], tables).select("column_name", "fact_rows")
    listed = orphans.sparkSession.range(1).selectExpr(f"explode(array({', '.join(references)})) AS column_name", "0L AS fact_rows")
    parts.append(
        orphans.unionAll(listed).groupBy("column_name").agg(F.sum("fact_rows").alias("observed")).selectExpr(
            "'fact_immigration_events' AS table_name", "'foreign_key' AS check_name", "column_name", "observed", "observed = 0 AS passed"
        )
    )
    return _union(parts)


# Column constraints the loaded tables must meet: (table, column, kind, limit).
# Kinds: "not_null", or "max_length" with a character limit.
COLUMN_CONSTRAINTS = (
    ("fact_immigration_events", "cicid", "not_null", None),
    ("fact_immigration_events", "i94yr", "not_null", None),
    ("fact_immigration_events", "i94mon", "not_null", None),
    ("fact_immigration_events", "i94cit", "max_length", 3),
    ("fact_immigration_events", "i94res", "max_length", 3),
    ("fact_immigration_events", "i94port", "max_length", 3),
    ("dim_countries", "country_code", "not_null", None),
    ("dim_countries", "country_name", "not_null", None),
    ("dim_states", "state_code", "not_null", None),
    ("dim_ports", "port_code", "max_length", 3),
    ("dim_arrival_modes", "arrival_mode_type", "max_length", 12),
    ("dim_visa_intents_types", "visa_intents_type", "max_length", 8),
)


def constraint_name(column: str, kind: str, limit: int | None) -> str:
    return f"{column}_not_null" if kind == "not_null" else f"{column}_max_{limit}"


def column_constraint_violations(
    tables: Mapping[str, DataFrame], constraints=COLUMN_CONSTRAINTS
) -> DataFrame:
    """Rows breaking each column constraint, one aggregation per table.

    ``table_name, constraint_name, violating_rows``; a row may break several
    constraints and counts under each.  Lengths are in characters.
    """
    by_table: dict[str, list] = {}
    for table, column, kind, limit in constraints:
        by_table.setdefault(table, []).append((column, kind, limit))
    parts = []
    for table, checks in by_table.items():
        aggs = []
        for column, kind, limit in checks:
            bad = F.col(column).isNull() if kind == "not_null" else F.char_length(column) > limit
            aggs.append(F.count_if(bad).alias(constraint_name(column, kind, limit)))
        names = [constraint_name(c, k, n) for c, k, n in checks]
        parts.append(
            tables[table]
            .agg(*aggs)
            .unpivot([], names, "constraint_name", "violating_rows")
            .select(F.lit(table).alias("table_name"), "constraint_name", "violating_rows")
        )
    return _union(parts)

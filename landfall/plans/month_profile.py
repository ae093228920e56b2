"""A profile of every fact column per filing month, kept as small summaries.

A month's summary holds exact counts and two mergeable sketches per column: one
of its different values, one of the order of its numbers.  A reloaded month
replaces its own summary, and the profile over all months merges the stored
summaries without reading the fact again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions import ident
from landfall.operators.cleaning import ARRIVAL_COLUMNS, INT_COLUMNS, clean_arrivals
from landfall.plans.fact_store import PARTITION_COLUMNS, MonthStore
from landfall.plans.inputs import StarInputs
from landfall.plans.workspace import job_dir
from landfall.sources.tables import RawTables

SUMMARY_COLUMNS = (*PARTITION_COLUMNS, "column_name", "row_count", "null_count", "value_sketch", "order_sketch")
# HyperLogLog with 2^14 registers: distinct counts within 5% at six standard errors.
DISTINCT_BITS = 14
# KLL sketch whose ranks are off by less than 1%.
ORDER_K = 400


def month_summaries(fact: DataFrame) -> DataFrame:
    """One summary per filing month and column, from a single pass over ``fact``.

    Tasks sketch their own rows, so a row per task and month is shuffled.
    Values are sketched by a 64-bit hash, which also counts the empty text.
    """
    months = [ident(c) for c in PARTITION_COLUMNS]
    sketches, entries = [], []
    for i, name in enumerate(ARRIVAL_COLUMNS):
        column = ident(name)
        hashed = f"if({column} IS NULL, NULL, xxhash64({column}))"
        sketches += [f"count({column}) AS n{i}", f"hll_sketch_agg({hashed}, {DISTINCT_BITS}) AS v{i}"]
        if name in INT_COLUMNS:
            sketches.append(f"kll_sketch_agg_bigint(CAST({column} AS BIGINT), {ORDER_K}) AS o{i}")
        order = f"o{i}" if name in INT_COLUMNS else "CAST(NULL AS BINARY)"
        entries.append(
            f"struct('{name}' AS column_name, row_count, row_count - n{i} AS null_count, v{i} AS value_sketch, {order} AS order_sketch)"
        )
    per_month = fact.groupBy(*map(F.expr, months)).agg(F.count("*").alias("row_count"), *map(F.expr, sketches))
    return per_month.selectExpr(*months, f"inline(array({', '.join(entries)}))")


def profile(summaries: DataFrame) -> DataFrame:
    """The profile of each month and of all months, from their summaries."""
    names = ", ".join(f"'{name}'" for name in ARRIVAL_COLUMNS)
    columns = summaries.sparkSession.range(1).selectExpr(f"explode(array({names})) AS column_name")
    merged = summaries.groupBy("column_name").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("null_count").alias("null_count"),
        F.expr("hll_union_agg(value_sketch)").alias("value_sketch"),
        F.expr("kll_merge_agg_bigint(order_sketch)").alias("order_sketch"),
    )
    # Without any month, the columns still have a row each.
    overall = columns.join(merged, "column_name", "left").selectExpr(
        "true AS all_months", *[f"CAST(NULL AS INT) AS {c}" for c in PARTITION_COLUMNS], "column_name",
        "coalesce(row_count, 0) AS row_count", "coalesce(null_count, 0) AS null_count", "value_sketch", "order_sketch",
    )
    return summaries.selectExpr("false AS all_months", *SUMMARY_COLUMNS).unionByName(overall).selectExpr(
        "all_months", *PARTITION_COLUMNS, "column_name", "row_count", "null_count",
        "CAST(coalesce(hll_sketch_estimate(value_sketch), 0) AS DOUBLE) AS distinct_values",
        "CASE WHEN kll_sketch_get_n_bigint(order_sketch) > 0 "
        "THEN CAST(kll_sketch_get_quantile_bigint(order_sketch, 0.5D) AS DOUBLE) END AS median",
    )


def summary_store(spark: SparkSession, folder: str) -> MonthStore:
    """The stored summaries under ``folder``."""
    return MonthStore(spark, f"{folder.rstrip('/')}/summaries", SUMMARY_COLUMNS)


def reload_summaries(raw: DataFrame, store: MonthStore) -> None:
    """Replace the summaries of the months that ``raw`` export rows hold."""
    store.replace_months(month_summaries(clean_arrivals(raw)))


def profile_fact_by_month(
    spark: SparkSession, root: str, target: str | None = None, source_file: str | None = None
) -> DataFrame:
    """Rows, NULLs, different values and median of each fact column, by filing month.

    With the ``target`` of an earlier run and the ``source_file`` that was
    delivered again, only that export is read and its months are profiled anew.
    """
    store = summary_store(spark, target or job_dir(spark, "profile_fact_by_month"))
    if source_file is not None and store.exists():
        reload_summaries(RawTables(spark, root).arrivals.where(F.col("source_file") == source_file), store)
    else:
        store.replace_all(month_summaries(StarInputs(spark, root).arrivals()))
    return profile(store.read_stored())

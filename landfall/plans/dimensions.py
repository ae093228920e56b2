"""Dimension and fact builders as jobs over a raw root, plus the dedup rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.cleaning import ARRIVAL_COLUMNS, NATURAL_KEY, clean_arrivals as _clean
from landfall.functions import ident, to_int
from landfall.plans.inputs import StarInputs
from landfall.plans.sql_text import (
    CLEAN_ARRIVAL_MODES_SQL,
    CLEAN_ARRIVALS_SQL,
    CLEAN_CITY_RACE_SQL,
    CLEAN_CITY_SUMMARY_SQL,
    CLEAN_COUNTRIES_SQL,
    CLEAN_PORTS_LAST_COMMA_SQL,
    CLEAN_PORTS_SQL,
    CLEAN_STATES_SQL,
    CLEAN_VISA_INTENTS_SQL,
    CLEAN_VISA_TYPES_SQL,
    clean_arrivals_sql,
)


def clean_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Typed, cleaned arrival rows of all monthly exports."""
    return StarInputs(spark, root).arrivals()


def clean_countries(spark: SparkSession, root: str) -> DataFrame:
    """Country dimension from the country code list."""
    return StarInputs(spark, root).countries()


def clean_states(spark: SparkSession, root: str) -> DataFrame:
    """State dimension from the state code list."""
    return StarInputs(spark, root).states()


def clean_ports(spark: SparkSession, root: str) -> DataFrame:
    """Port dimension from the port code list, first-comma split."""
    return StarInputs(spark, root).ports()


def clean_ports_last_comma(spark: SparkSession, root: str) -> DataFrame:
    """Exploratory port split at the last comma."""
    return StarInputs(spark, root).ports_last_comma()


def clean_arrival_modes(spark: SparkSession, root: str) -> DataFrame:
    """Arrival mode dimension."""
    return StarInputs(spark, root).arrival_modes()


def clean_visa_intents(spark: SparkSession, root: str) -> DataFrame:
    """Visa intent dimension."""
    return StarInputs(spark, root).visa_intents()


def clean_visa_types(spark: SparkSession, root: str) -> DataFrame:
    """Visa class dimension from the pipe-separated list."""
    return StarInputs(spark, root).visa_types()


def clean_city_summary(spark: SparkSession, root: str) -> DataFrame:
    """City summary dimension from the full demographics export."""
    return StarInputs(spark, root).city_summary()


def clean_city_race(spark: SparkSession, root: str) -> DataFrame:
    """City race dimension from the full demographics export."""
    return StarInputs(spark, root).city_race()


def latest_per_key(cleaned: DataFrame, order_col: str) -> DataFrame:
    """One row per natural key: the row with the largest ``order_col``.

    Written as a grouped ``max`` over a struct that leads with the order
    value, so Spark reduces each key inside every map task before the
    shuffle; a key repeated across a large share of all rows therefore
    sends one partial row per task instead of all of its rows to one task.
    Ties on the order value are broken by the remaining columns, which makes
    the choice deterministic (tied rows are exact repeats in practice).
    """
    keyed = cleaned.where("i94yr IS NOT NULL AND i94mon IS NOT NULL AND cicid IS NOT NULL")
    rest = [c for c in ARRIVAL_COLUMNS if c not in NATURAL_KEY]
    best = f"max(struct({', '.join(ident(c) for c in [order_col] + rest)})) AS _best"
    out = keyed.groupBy(*NATURAL_KEY).agg(F.expr(best))
    return out.selectExpr(*[c if c in NATURAL_KEY else f"_best.{c} AS {c}" for c in ARRIVAL_COLUMNS])


def deduplicate_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """One fact row per (i94yr, i94mon, cicid): the latest row of the export.

    Exact repeats collapse, and a record restated later in its export keeps
    the restatement (largest row index).
    """
    raw = StarInputs(spark, root).raw.arrivals
    cleaned = _clean(raw.withColumn("_row_index", F.expr("try_cast(try_cast(_c0 AS DOUBLE) AS BIGINT)")), carry=("_row_index",))
    return latest_per_key(cleaned, "_row_index")


DEDUPLICATE_ARRIVALS_SQL = (
    "SELECT " + ", ".join(ARRIVAL_COLUMNS) + " FROM ("
    + clean_arrivals_sql(carry=("try_cast(trunc(try_cast(_c0 AS DOUBLE)) AS BIGINT) AS _row_index",))
    + ") WHERE i94yr IS NOT NULL AND i94mon IS NOT NULL AND cicid IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY i94yr, i94mon, cicid ORDER BY _row_index DESC) = 1"
)

__all__ = [
    "CLEAN_ARRIVALS_SQL",
    "CLEAN_COUNTRIES_SQL",
    "CLEAN_STATES_SQL",
    "CLEAN_PORTS_SQL",
    "CLEAN_PORTS_LAST_COMMA_SQL",
    "CLEAN_ARRIVAL_MODES_SQL",
    "CLEAN_VISA_INTENTS_SQL",
    "CLEAN_VISA_TYPES_SQL",
    "CLEAN_CITY_SUMMARY_SQL",
    "CLEAN_CITY_RACE_SQL",
    "DEDUPLICATE_ARRIVALS_SQL",
]

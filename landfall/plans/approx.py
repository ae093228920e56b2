"""Approximate one-pass summaries: distinct counts, quantiles, heavy hitters.

Each is a single aggregation whose per-task state is a fixed-size sketch
(HyperLogLog++, a quantile summary, a frequent-items sketch), merged after
the shuffle; no group's rows are gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.plans.inputs import StarInputs

# HyperLogLog++ relative standard deviation for distinct counts.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most 1/accuracy of the group.
QUANTILE_ACCURACY = 10_000
# Frequent-items sketch: items tracked for each item that can reach the share.
HEAVY_TRACKED = 50


def approx_distinct_admissions_by_port(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct admission numbers per port of entry."""
    fact = StarInputs(spark, root).arrivals()
    rows = fact.where(F.col("i94port").isNotNull() & F.col("admnum").isNotNull())
    return rows.groupBy("i94port").agg(
        F.approx_count_distinct("admnum", DISTINCT_RSD).cast("double").alias("distinct_admissions")
    )


def approx_stay_quantiles_by_visa(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median and 90th percentile of stay length per visa class."""
    fact = StarInputs(spark, root).arrivals()
    stays = fact.where(F.col("arrdate").isNotNull() & F.col("depdate").isNotNull()).select(
        "visatype", F.datediff("depdate", "arrdate").alias("stay_days")
    )
    q = F.percentile_approx("stay_days", [0.5, 0.9], QUANTILE_ACCURACY)
    out = stays.groupBy("visatype").agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
    return out.select(
        "visatype",
        "trips",
        F.col("_q")[0].cast("double").alias("median_stay_days"),
        F.col("_q")[1].cast("double").alias("p90_stay_days"),
    )


def heavy_hitters(values: DataFrame, column: str, min_share: float) -> DataFrame:
    """Values of ``column`` whose estimated share of non-NULL rows reaches
    ``min_share``, with that share, from one frequent-items sketch.

    At most ``1 / min_share`` values can reach the share, so the sketch reports
    that many and tracks a multiple of them: its count error stays a few
    hundredths of the share, whatever the share is.
    """
    most = int(1 / min_share) + 1
    rows = values.where(F.col(column).isNotNull())
    agg = rows.agg(
        F.expr(f"approx_top_k({column}, {2 * most}, {HEAVY_TRACKED * most})").alias("_top"),
        F.count(F.lit(1)).alias("_n"),
    )
    items = agg.select(F.explode("_top").alias("_t"), "_n")
    out = items.select(
        F.col("_t.item").alias(column), (F.col("_t.count") / F.col("_n")).alias("share")
    )
    return out.where(F.col("share") >= F.lit(min_share))


def approx_heavy_ports(spark: SparkSession, root: str, min_share: float = 0.0075) -> DataFrame:
    """Ports carrying at least about one percent of all arrivals.

    The cut at 0.75% sits between the share that must be reported (1%) and
    the share that must not (0.5%), leaving room for the sketch's error.
    """
    return heavy_hitters(StarInputs(spark, root).arrivals(), "i94port", min_share)

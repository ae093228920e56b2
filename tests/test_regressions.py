"""Cases where rows were once lost or overwritten, on rows made up here."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from landfall.plans import approx, dimensions
from landfall.streaming import feed_stream
from tests.conftest import data_root


def test_every_value_at_the_share_is_reported(spark):
    values = spark.range(20_000).select((F.col("id") % 1000).cast("string").alias("v"))
    assert approx.heavy_hitters(values, "v", 0.0009).count() == 1000


def test_the_later_row_wins_beyond_32_bits(spark):
    raw = spark.read.parquet(data_root("sf0.001") + "/i94_arrivals.parquet").where("i94addr IS NOT NULL")
    one = raw.where("depdate IS NULL").limit(1)
    folder = tempfile.mkdtemp()
    both = one.withColumn("_c0", F.lit("5")).union(one.withColumn("_c0", F.lit("3000000000")).withColumn("i94addr", F.lit("ZZ")))
    both.write.parquet(f"{folder}/i94_arrivals.parquet")
    assert [r.i94addr for r in dimensions.deduplicate_arrivals(spark, folder).collect()] == ["ZZ"]


def test_a_stream_reads_a_feed_stored_in_parts(spark):
    root, folder = data_root("sf0.01"), tempfile.mkdtemp()
    spark.read.parquet(f"{root}/arrival_feed_lines.parquet").repartition(3).write.parquet(f"{folder}/arrival_feed_lines.parquet")
    whole, parts = (sorted(map(tuple, feed_stream.stream_late_file_alerts(spark, r).collect())) for r in (root, folder))
    assert whole and whole == parts

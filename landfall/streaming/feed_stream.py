"""Streaming forms of the daily refresh, the daily counts and late-file alerts.

The update lines are read with Spark's file stream source from a folder
where update files land (``pathGlobFilter`` selects them).  Every file's
lines arrive in one micro-batch, since the file source reads whole files.
Progress lives in a checkpoint folder, so a restarted query resumes after
the last committed batch; each sink is written so that replaying a batch
(after a failure between the write and the commit) changes nothing.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.plans import feed as feedplans
from landfall.plans.inputs import StarInputs
from landfall.plans.loads import DailyRefresh
from landfall.plans.workspace import job_dir
from landfall.sources.tables import FEED_LINES

FEED_SCHEMA = (
    "line_id bigint, file_name string, line_no int, delivered_at timestamp_ntz, line string"
)


def read_feed_stream(
    spark: SparkSession, folder: str, glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Update lines landing as parquet files in ``folder`` (or one file), as a stream."""
    reader = spark.readStream.schema(FEED_SCHEMA).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _feed_path(root: str) -> str:
    """The feed table, one file or a folder of parts: a pattern matches both."""
    return f"{root}/{FEED_LINES}.{{parquet}}"


def _run(writer, checkpoint: str, available_now: bool):
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    query = w.start()
    if available_now:
        query.awaitTermination()
    return query


# ----------------------------------------------------------- refresh as a stream


def keep_fact_merged(
    lines: DataFrame, refresh: DailyRefresh, checkpoint: str, available_now: bool = True
):
    """Merge each micro-batch of update files into the stored fact.

    Files already recorded in the refresh log are skipped, so a batch
    replayed after a restart is not applied twice; the rest are applied in
    delivery order as one merge.  The fact stays readable between batches:
    each merge replaces only the months it touches, from a written copy.
    """

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        files = (
            batch.groupBy("file_name")
            .agg(F.min("delivered_at").alias("delivered_at"))
            .join(refresh.applied().select("file_name"), "file_name", "left_anti")
            .orderBy("delivered_at", "file_name")
            .collect()
        )
        if files:
            refresh.apply_files(batch, [r.file_name for r in files])

    return _run(lines.writeStream.foreachBatch(apply_batch), checkpoint, available_now)


def stream_feed_to_fact(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Fact table kept merged by a stream of the update lines under ``root``.

    This and the other jobs here continue where the last run with the same
    ``target`` stopped; without one they start anew.
    """
    folder = (target or job_dir(spark, "stream_feed_to_fact")).rstrip("/")
    refresh = DailyRefresh(spark, f"{folder}/state")
    refresh.start(StarInputs(spark, root).arrivals())
    lines = read_feed_stream(spark, _feed_path(root))
    keep_fact_merged(lines, refresh, f"{folder}/checkpoint")
    return refresh.store.read()


# ---------------------------------------------------------- daily counts


def count_staged_by_day(
    lines: DataFrame, folder: str, checkpoint: str, available_now: bool = True
):
    """Per batch, count staged rows per (delivery day, port) into ``folder``.

    Each batch's counts go to their own ``batch_id`` partition with dynamic
    overwrite, so a replayed batch replaces its own counts instead of
    adding to them.  :func:`daily_counts` sums the partitions.
    """

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        staged, _ = feedplans.stage(batch, feedplans.UNLIMITED)
        counts = staged.groupBy(
            F.to_date("delivered_at").alias("delivery_day"), "i94port"
        ).agg(F.count(F.lit(1)).alias("staged_rows"))
        (
            counts.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(folder)
        )

    return _run(lines.writeStream.foreachBatch(count_batch), checkpoint, available_now)


def daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows per delivery day and port, summed over all batches."""
    return (
        spark.read.parquet(folder)
        .groupBy("delivery_day", "i94port")
        .agg(F.sum("staged_rows").cast("bigint").alias("staged_rows"))
    )


def stream_feed_daily_counts(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Streaming count of staged update rows per delivery day and port."""
    folder = (target or job_dir(spark, "stream_feed_daily_counts")).rstrip("/")
    lines = read_feed_stream(spark, _feed_path(root))
    count_staged_by_day(lines, f"{folder}/counts", f"{folder}/checkpoint")
    return daily_counts(spark, f"{folder}/counts")


# ------------------------------------------------------------ late files


def named_day() -> Column:
    """The day in an update file's name, NULL where there is none."""
    digits = F.regexp_extract("file_name", r"i94_upd_(\d{8})", 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def late_files(lines: DataFrame) -> DataFrame:
    """One row per update file delivered more than a day after its named day.

    Only each file's header line (line 1) is looked at, so a file of any
    size contributes one row; ``dropDuplicates`` on the file name keeps one
    row per file in the query's state, which emits each late file once
    across batches and restarts, even if a file is delivered again.
    """
    files = (
        lines.where(F.col("line_no") == 1)
        .select("file_name", "delivered_at")
        .dropDuplicates(["file_name"])
    )
    out = files.select(
        "file_name",
        named_day().alias("named_day"),
        F.col("delivered_at"),
    ).withColumn("days_late", F.datediff(F.to_date("delivered_at"), F.col("named_day")))
    return out.where(F.col("days_late") > 1)


def stream_late_file_alerts(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Late update files, written once each by a stream to a parquet sink."""
    folder = (target or job_dir(spark, "stream_late_file_alerts")).rstrip("/")
    lines = read_feed_stream(spark, _feed_path(root))
    sink = f"{folder}/alerts"
    writer = late_files(lines).writeStream.format("parquet").option("path", sink)
    _run(writer.outputMode("append"), f"{folder}/checkpoint", True)
    return spark.read.parquet(sink).select("file_name", "named_day", "delivered_at", "days_late")


# --------------------------------------------------------- missing daily files

DEADLINE_HOUR = 7


def missing_days(deliveries: DataFrame, first_day: str, since: datetime | None, until: datetime) -> DataFrame:
    """Days without their file at the deadline, for deadlines from ``since`` up to before ``until``.

    A delivery counts from the first deadline that it meets.  One row per such
    day goes through the running maximum, so its single window stays as short
    as the calendar.
    """
    hour = f"make_interval(0, 0, 0, 0, {DEADLINE_HOUR})"
    first = f"DATE'{first_day}'"
    met = f"greatest({first}, date_add(CAST(delivered_at - {hour} AS DATE), if(date_trunc('DAY', delivered_at - {hour}) = delivered_at - {hour}, 0, 1)))"
    arrived = deliveries.selectExpr("named_day", f"{met} AS day")
    latest = arrived.groupBy("day").agg(F.max("named_day").alias("latest"))
    in_time = arrived.where("day <= named_day").select(F.col("named_day").alias("day")).distinct().withColumn("came", F.lit(True))
    last = f"CAST(TIMESTAMP_NTZ'{until}' AS DATE)"
    days = deliveries.sparkSession.range(1).selectExpr(
        f"explode(if({first} <= {last}, sequence({first}, {last}, INTERVAL 1 DAY), array())) AS day"
    )
    deadline = f"(CAST(day AS TIMESTAMP_NTZ) + {hour})"
    checked = (
        days.join(latest, "day", "left").join(in_time, "day", "left")
        .selectExpr("day", "max(latest) OVER (ORDER BY day) AS latest_day", "came")
        .where(f"came IS NULL AND {deadline} < TIMESTAMP_NTZ'{until}'")
    )
    if since is not None:
        checked = checked.where(f"{deadline} >= TIMESTAMP_NTZ'{since}'")
    return checked.select("day", "latest_day")


class MissingFileAlerts:
    """Alerts for days whose update file had not come by the deadline.

    Lines arrive in order of delivery.  Each batch writes its files and its
    alerts to partitions of its own, so a replayed batch replaces what it wrote.
    A deadline is judged once a later delivery shows that it has passed; the
    one that equals the last delivery is judged when :meth:`read` is called.
    """

    def __init__(self, spark: SparkSession, folder: str, first_day: str = "2016-01-01"):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.first_day = first_day

    def _deliveries(self) -> DataFrame:
        schema = "named_day date, delivered_at timestamp_ntz, batch_id bigint"
        return self.spark.read.schema(schema).parquet(f"{self.folder}/deliveries")

    def _write(self, rows: DataFrame, table: str, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.folder}/{table}/batch_id={batch_id}")

    def _check(self, batch: DataFrame, batch_id: int) -> None:
        files = batch.where("line_no = 1").select(named_day().alias("named_day"), "delivered_at").distinct()
        self._write(files, "deliveries", batch_id)
        seen = self._deliveries().where(F.col("batch_id") <= batch_id)
        before, now = seen.agg(F.max(F.when(F.col("batch_id") < batch_id, F.col("delivered_at"))), F.max("delivered_at")).first()
        if now is not None:
            self._write(missing_days(seen, self.first_day, before, now), "alerts", batch_id)

    def follow(self, lines: DataFrame, available_now: bool = True):
        """Check each micro-batch of update lines as it comes."""
        return _run(lines.writeStream.foreachBatch(self._check), f"{self.folder}/checkpoint", available_now)

    def read(self) -> DataFrame:
        """All alerts so far: the missing day and the latest day that had come."""
        try:
            seen = self._deliveries()
            last = seen.agg(F.max("delivered_at")).first()[0]
        except AnalysisException:
            last = None
        if last is None:
            return self.spark.createDataFrame([], "day date, latest_day date")
        told = self.spark.read.schema("day date, latest_day date").parquet(f"{self.folder}/alerts").select("day", "latest_day")
        return told.unionByName(missing_days(seen, self.first_day, last, last + timedelta(microseconds=1)))


def stream_missing_daily_files(
    spark: SparkSession, root: str, target: str | None = None, first_day: str = "2016-01-01"
) -> DataFrame:
    """Days whose update file had not come by seven in the morning."""
    alerts = MissingFileAlerts(spark, target or job_dir(spark, "stream_missing_daily_files"), first_day)
    alerts.follow(read_feed_stream(spark, _feed_path(root)))
    return alerts.read()


__all__ = [
    "MissingFileAlerts",
    "missing_days",
    "stream_missing_daily_files",
    "read_feed_stream",
    "keep_fact_merged",
    "count_staged_by_day",
    "daily_counts",
    "late_files",
    "stream_feed_to_fact",
    "stream_feed_daily_counts",
    "stream_late_file_alerts",
]


# -------------------------------------------------------------- SQL statements

# Staged rows per delivery day and port.
STREAM_FEED_DAILY_COUNTS_SQL = (
    "SELECT CAST(delivered_at AS DATE) AS delivery_day, i94port, count(*) AS staged_rows "
    f"FROM ({feedplans.STAGED_FEED_SQL}) GROUP BY ALL"
)
# Each update file with the day in its name.
_NAMED_FILES_SQL = (
    "SELECT file_name, min(delivered_at) AS delivered_at, "
    "try_cast(try_strptime(regexp_extract(file_name, 'i94_upd_([0-9]{8})', 1), '%Y%m%d') AS DATE) AS named_day "
    "FROM arrival_feed_lines GROUP BY file_name"
)
# Update files delivered more than a day after the day in their name.
STREAM_LATE_FILE_ALERTS_SQL = (
    "SELECT * FROM (SELECT file_name, named_day, delivered_at, "
    "CAST(CAST(delivered_at AS DATE) - named_day AS INTEGER) AS days_late FROM ("
    f"{_NAMED_FILES_SQL})) WHERE days_late > 1"
)
# Days whose deadline has passed and whose file, if any, came after it.
STREAM_MISSING_DAILY_FILES_SQL = (
    f"WITH f AS ({_NAMED_FILES_SQL}), d AS (SELECT CAST(unnest(generate_series(DATE '2016-01-01', "
    f"(SELECT CAST(max(delivered_at) AS DATE) FROM f), INTERVAL 1 DAY)) AS DATE) AS day), "
    f"t AS (SELECT day, day + INTERVAL {DEADLINE_HOUR} HOUR AS due FROM d) "
    "SELECT day, (SELECT max(named_day) FROM f WHERE delivered_at <= due) AS latest_day FROM t "
    "WHERE due <= (SELECT max(delivered_at) FROM f) "
    "AND NOT EXISTS (SELECT 1 FROM f WHERE named_day = day AND delivered_at <= due)"
)
STREAM_FEED_TO_FACT_SQL = feedplans.INCREMENTAL_DAILY_REFRESH_SQL

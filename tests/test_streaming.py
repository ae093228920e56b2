"""Streaming jobs: final state equals the batch result across restarts."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from landfall.plans.inputs import StarInputs
from landfall.streaming import feed_stream as FS
from tests.conftest import assert_same_rows, data_root, duck_for


def land_files(root: str, landing: str, names: list[str]) -> None:
    """Write the lines of each named update file as its own parquet file."""
    table = pq.read_table(os.path.join(root, "arrival_feed_lines.parquet"))
    rows = table.to_pandas()
    for i, name in enumerate(names):
        part = rows[rows.file_name == name]
        pq.write_table(
            table.from_pandas(part, schema=table.schema, preserve_index=False),
            os.path.join(landing, f"{name}.parquet"),
        )


def ordered_files(root: str) -> list[str]:
    con = duck_for(root)
    rows = con.execute(
        "SELECT file_name FROM arrival_feed_lines GROUP BY 1 ORDER BY min(delivered_at), file_name"
    ).fetchall()
    return [r[0] for r in rows]


@pytest.fixture(scope="module")
def workdir(scratch_dir):
    return tempfile.mkdtemp(dir=scratch_dir)


def test_daily_counts_survive_restart(spark, workdir):
    root = data_root("sf0.01")
    folder = tempfile.mkdtemp(dir=workdir)
    landing = os.path.join(folder, "landing")
    os.makedirs(landing)
    files = ordered_files(root)
    checkpoint, counts = os.path.join(folder, "checkpoint"), os.path.join(folder, "counts")
    land_files(root, landing, files[:1])
    FS.count_staged_by_day(FS.read_feed_stream(spark, landing, max_files_per_trigger=1), counts, checkpoint)
    land_files(root, landing, files[1:])
    FS.count_staged_by_day(FS.read_feed_stream(spark, landing, max_files_per_trigger=1), counts, checkpoint)
    assert_same_rows(FS.daily_counts(spark, counts), duck_for(root), FS.STREAM_FEED_DAILY_COUNTS_SQL)


@pytest.mark.parametrize("query,sql", [
    (FS.stream_feed_daily_counts, FS.STREAM_FEED_DAILY_COUNTS_SQL),
    (FS.stream_late_file_alerts, FS.STREAM_LATE_FILE_ALERTS_SQL),
    (FS.stream_feed_to_fact, FS.STREAM_FEED_TO_FACT_SQL),
], ids=["counts", "late", "fact"])
def test_registered_stream_queries(spark, workdir, query, sql):
    root = data_root("sf0.1") if query is FS.stream_late_file_alerts else data_root("sf0.01")
    got = query(spark, root, target=tempfile.mkdtemp(dir=workdir))
    assert_same_rows(got, duck_for(root), sql)


@pytest.mark.parametrize("scale,per_run", [("sf0.01", 25), ("odd", 2), ("odd", 1000)])
def test_each_missing_day_is_told_once_across_restarts(spark, workdir, scale, per_run):
    root = data_root(scale)
    folder = tempfile.mkdtemp(dir=workdir)
    landing = os.path.join(folder, "landing")
    os.makedirs(landing)
    files = ordered_files(root)
    for i in range(0, len(files), per_run):
        land_files(root, landing, files[i : i + per_run])
        # A new object each time stands for a restarted job.
        alerts = FS.MissingFileAlerts(spark, os.path.join(folder, "alerts"))
        alerts.follow(FS.read_feed_stream(spark, landing))
    assert_same_rows(alerts.read(), duck_for(root), FS.STREAM_MISSING_DAILY_FILES_SQL)


def test_a_file_delivered_on_the_deadline_is_in_time(spark, workdir):
    day = "i94_upd_2016010{}_0000.csv"
    batches = [[(2, "2016-01-02 07:00:00"), (1, "2016-01-01 07:00:01")], [(3, "2016-01-04 07:00:00")], [(4, "2016-01-04 07:00:00")]]
    alerts = FS.MissingFileAlerts(spark, tempfile.mkdtemp(dir=workdir))
    assert alerts.read().count() == 0
    told = []
    for i, batch in enumerate(batches):
        rows = [(i, day.format(n), 1, at, "") for n, at in batch]
        frame = spark.createDataFrame(rows, "line_id int, file_name string, line_no int, delivered_at string, line string")
        alerts._check(frame.withColumn("delivered_at", frame.delivered_at.cast("timestamp_ntz")), i)
        told.append(sorted((str(r.day), str(r.latest_day)) for r in alerts.read().collect()))
    first = [("2016-01-01", "None")]
    assert told == [first, [*first, ("2016-01-03", "2016-01-02"), ("2016-01-04", "2016-01-03")], [*first, ("2016-01-03", "2016-01-02")]]

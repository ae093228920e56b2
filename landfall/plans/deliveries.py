"""What became of delivered records: withdrawn files, changed totals, an account of every record."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.cleaning import NATURAL_KEY, ORDERED_TRAVEL_SQL, typed_arrivals
from landfall.operators.joins import broadcast_if_small
from landfall.operators.merge import MAX_BROADCAST_KEYS, staged_keys
from landfall.plans import feed
from landfall.plans.fact_store import PARTITION_COLUMNS, month_folder, month_folder_sql
from landfall.plans.inputs import StarInputs
from landfall.plans.loads import DailyRefresh
from landfall.plans.sql_text import clean_arrivals_sql
from landfall.plans.workspace import job_dir, shared_root
from landfall.sources.feed import parsed_rows
from landfall.sources.tables import RawTables

_KEY = list(NATURAL_KEY)
_ORDER = "struct(delivered_at, file_name)"
AS_OF = "2016-06-30"


# ------------------------------------------------------------ withdrawn files


class Withdrawals:
    """Takes update files back out of a refreshed fact.

    The file's rows leave the fact.  Records that they had replaced come back
    from the exports and all other applied files; all other rows stay as they
    are stored.  The months concerned are replaced in one commit.  The refresh's
    own log still names the file, so no later refresh applies it again.
    """

    def __init__(self, refresh: DailyRefresh):
        self.refresh = refresh
        self.path = f"{refresh.folder}/withdrawn_files"

    def files(self) -> DataFrame:
        """Withdrawn files and when each was taken back."""
        schema = "file_name string, withdrawn_at timestamp"
        try:
            return self.refresh.spark.read.schema(schema).parquet(self.path)
        except AnalysisException:
            return self.refresh.spark.createDataFrame([], schema)

    def withdraw(self, fact: DataFrame, feed_lines: DataFrame, file_name: str) -> bool:
        """Leave the fact as if ``file_name`` had never come; False if there is nothing to do.

        ``fact`` is the cleaned fact of the exports and ``feed_lines`` holds the
        lines of all update files.  The withdrawal is recorded after the commit:
        a run stopped in between is simply repeated.
        """
        refresh, named = self.refresh, F.col("file_name") == file_name
        applied = refresh.applied().select("file_name").join(self.files(), "file_name", "left_anti")
        if applied.where(named).isEmpty():
            return False
        own = F.col(refresh.LINEAGE_COLUMN).eqNullSafe(file_name)
        months = [month_folder(*month) for month in refresh.store.read_stored().where(own).select(*PARTITION_COLUMNS).distinct().collect()]
        if months:
            current = refresh.store.read_months(months)
            keys = broadcast_if_small(staged_keys(current.where(own), _KEY), MAX_BROADCAST_KEYS)
            others = feed_lines.join(applied.where(~named), "file_name", "left_semi")
            lineage = {refresh.LINEAGE_COLUMN: F.col("file_name"), refresh.DELIVERY_COLUMN: F.col("delivered_at").cast("timestamp_ntz")}
            # Stored once, so that the lines of all files are parsed once.
            shared_root(refresh.spark)
            staged = feed.staged_rows(feed.checked_lines(others)).join(keys, _KEY, "left_semi").withColumns(lineage).checkpoint()
            # Only these months are typed whole: the filter, unlike the join, is applied to the raw rows.
            filed = fact.where(F.expr(month_folder_sql()).isin(months)).join(keys, _KEY, "left_semi").withColumns(
                {refresh.LINEAGE_COLUMN: F.lit(None).cast("string"), refresh.DELIVERY_COLUMN: F.lit(None).cast("timestamp_ntz")}
            )
            restored = feed.merge_files_in_order(filed, staged, carry=tuple(lineage))
            refresh.store.replace_months(restored, months, [current.where(~own)])
        now = datetime.now(timezone.utc)
        refresh.spark.createDataFrame([(file_name, now)], "file_name string, withdrawn_at timestamp").write.mode("append").parquet(self.path)
        return True


def withdraw_update_file(
    spark: SparkSession, root: str, file_name: str | None = None, target: str | None = None
) -> DataFrame:
    """The refreshed fact after one update file is taken back, by default the first applied."""
    refresh = DailyRefresh(spark, target or job_dir(spark, "withdraw_update_file"))
    raw, fact = RawTables(spark, root), StarInputs(spark, root).arrivals()
    refresh.start(fact)
    refresh.run(raw.feed_lines, files_per_commit=1000)
    if file_name is None:
        file_name = raw.feed_lines.agg(F.expr(f"min({_ORDER}).file_name")).first()[0]
    if file_name is not None:
        Withdrawals(refresh).withdraw(fact, raw.feed_lines, file_name)
    return refresh.store.read()


# ------------------------------------------------------------- changed totals


def revised_totals(fact: DataFrame, staged: DataFrame, as_of: str) -> DataFrame:
    """Arrivals per filing month and country after ``as_of`` and now, and why they differ.

    Only records that a later file holds can differ, so just those are compared
    one by one; all others are counted in place.
    """
    late = F.to_date("delivered_at") > F.lit(as_of).cast("date")
    group = [*PARTITION_COLUMNS, "i94cit"]
    then = feed.merge_files_in_order(fact, staged.where(~late)).select(*_KEY, "i94cit")
    newer = staged.where(late)
    now = feed.merge_files_in_order(fact.limit(0), newer).select(*_KEY, "i94cit")
    replaced = then.join(newer.select(*_KEY).distinct(), _KEY, "left_semi")
    sides = replaced.withColumn("was", F.lit(1)).withColumn("is", F.lit(0)).unionByName(
        now.withColumn("was", F.lit(0)).withColumn("is", F.lit(1))
    )
    records = sides.groupBy(*_KEY, "i94cit").agg(F.sum("was").alias("was"), F.sum("is").alias("is"))
    known = records.selectExpr("*", f"sum(was) OVER (PARTITION BY {', '.join(_KEY)}) > 0 AS known")
    changes = known.groupBy(*group).agg(
        F.expr("sum(if(known, 0, `is`))").alias("added"),
        F.expr("sum(if(known, greatest(`is` - was, 0), 0))").alias("gained"),
        F.expr("sum(if(known, greatest(was - `is`, 0), 0))").alias("lost"),
    )
    counts = then.groupBy(*group).agg(F.count("*").alias("arrivals_then"))
    moves = ["added", "gained", "lost"]
    both = counts.selectExpr(*group, "arrivals_then", *[f"0L AS {m}" for m in moves]).unionByName(
        changes.selectExpr(*group, "0L AS arrivals_then", *moves)
    )
    totals = both.groupBy(*group).agg(*[F.sum(c).alias(c) for c in ("arrivals_then", *moves)])
    return totals.selectExpr(*group, "arrivals_then", "arrivals_then + added + gained - lost AS arrivals_now", *moves)


def explain_revised_totals(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """What records added or restated since a past day did to the published figures."""
    staged, _ = feed.stage(RawTables(spark, root).feed_lines, feed.UNLIMITED)
    return revised_totals(StarInputs(spark, root).arrivals(), staged, as_of)


# ----------------------------------------------------------- delivered records


class UnaccountedRecords(ValueError):
    """The outcomes of the delivered records don't add up to the fact."""


def record_outcomes(exports: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """The outcome of every export row and every data line of the update files.

    A record is replaced by the first file after its own that stages its key.
    """
    checked = feed.checked_lines(feed_lines)
    no_key = [f"CAST(NULL AS {kind}) AS {k}" for k, kind in zip(_KEY, ("INT", "INT", "STRING"))]
    rejected = feed.line_rejects(checked).selectExpr("file_name", *no_key, "'rejected' AS outcome", "CAST(NULL AS STRING) AS replaced_by")
    kept = f"if({ORDERED_TRAVEL_SQL}, 'in_fact', 'dropped') AS outcome"
    loadable = parsed_rows(checked.where("reason IS NULL"))
    lines = typed_arrivals(loadable, ["file_name", "delivered_at"]).selectExpr("file_name", "delivered_at", *_KEY, kept)
    filed = typed_arrivals(exports, ["source_file"]).selectExpr("source_file AS file_name", *_KEY, kept)
    has_key = " AND ".join(f"{k} IS NOT NULL" for k in _KEY)
    stagings = lines.where(f"outcome = 'in_fact' AND {has_key}").groupBy(*_KEY, "file_name").agg(F.min("delivered_at").alias("delivered_at"))
    by_key = f"PARTITION BY {', '.join(_KEY)} ORDER BY delivered_at, file_name"
    followed = stagings.selectExpr(*_KEY, "file_name", f"lead(file_name) OVER ({by_key}) AS next")
    firsts = stagings.groupBy(*_KEY).agg(F.expr(f"min({_ORDER}).file_name").alias("next"))
    told = "if(outcome = 'in_fact' AND next IS NOT NULL, 'replaced', outcome) AS outcome"
    by = "if(outcome = 'in_fact', next, NULL) AS replaced_by"
    columns = ["file_name", *_KEY, told, by]
    return (
        filed.join(firsts, _KEY, "left").selectExpr(*columns)
        .unionByName(lines.join(followed, [*_KEY, "file_name"], "left").selectExpr(*columns))
        .unionByName(rejected)
    )


def reconcile(exports: DataFrame, feed_lines: DataFrame, fact: DataFrame, path: str) -> DataFrame:
    """Write every record's outcome to ``path`` and count them by file.

    Raises :class:`UnaccountedRecords` unless all records delivered have an
    outcome and those in the fact are as many as its rows, in every month.
    """
    record_outcomes(exports, feed_lines).write.parquet(path)
    outcomes = fact.sparkSession.read.parquet(path)
    delivered = exports.count() + feed_lines.where("line_no > 1").count()
    told = outcomes.count()
    if told != delivered:
        raise UnaccountedRecords(f"{told} outcomes for {delivered} delivered records")
    months = [*PARTITION_COLUMNS]
    here = outcomes.where("outcome = 'in_fact'").selectExpr(*months, "1 AS n").unionByName(fact.selectExpr(*months, "-1 AS n"))
    wrong = here.groupBy(*months).agg(F.sum("n").alias("n")).where("n <> 0").first()
    if wrong:
        raise UnaccountedRecords(f"{wrong.n} more records than fact rows in month {wrong.i94mon} of {wrong.i94yr}")
    return outcomes.groupBy("file_name", "outcome", "replaced_by").agg(F.count("*").alias("records"))


def reconcile_deliveries(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Per delivered file: records in the refreshed fact, replaced, dropped or rejected."""
    folder = (target or job_dir(spark, "reconcile_deliveries")).rstrip("/")
    raw = RawTables(spark, root)
    refresh = DailyRefresh(spark, f"{folder}/state")
    refresh.start(StarInputs(spark, root).arrivals())
    refresh.run(raw.feed_lines, files_per_commit=1000)
    return reconcile(raw.arrivals, raw.feed_lines, refresh.store.read(), f"{folder}/outcomes")


# -------------------------------------------------------------- SQL statements


def refreshed_without_sql(condition: str) -> str:
    """The refreshed fact had the update lines meeting ``condition`` never come."""
    return (
        f"WITH arrival_feed_lines AS (SELECT * FROM main.arrival_feed_lines WHERE NOT ({condition})) "
        f"SELECT * FROM ({feed.INCREMENTAL_DAILY_REFRESH_SQL})"
    )


# The refreshed fact without the file that was applied first.
WITHDRAW_UPDATE_FILE_SQL = refreshed_without_sql(
    "file_name = (SELECT min({'d': delivered_at, 'f': file_name}).f FROM main.arrival_feed_lines)"
)
# Both states of the fact in full, compared record by record.
EXPLAIN_REVISED_TOTALS_SQL = (
    f"WITH r AS (SELECT i94yr, i94mon, cicid, i94cit, sum(was)::BIGINT AS was, sum(now)::BIGINT AS now FROM ("
    f"SELECT *, 1 AS was, 0 AS now FROM ({refreshed_without_sql(f"CAST(delivered_at AS DATE) > DATE '{AS_OF}'")}) "
    f"UNION ALL SELECT *, 0, 1 FROM ({feed.INCREMENTAL_DAILY_REFRESH_SQL})) GROUP BY ALL), "
    "k AS (SELECT *, sum(was) OVER (PARTITION BY i94yr, i94mon, cicid) > 0 AS known FROM r) "
    "SELECT i94yr, i94mon, i94cit, sum(was)::BIGINT AS arrivals_then, sum(now)::BIGINT AS arrivals_now, "
    "sum(CASE WHEN known THEN 0 ELSE now END)::BIGINT AS added, "
    "sum(CASE WHEN known AND now > was THEN now - was ELSE 0 END)::BIGINT AS gained, "
    "sum(CASE WHEN known AND was > now THEN was - now ELSE 0 END)::BIGINT AS lost FROM k GROUP BY i94yr, i94mon, i94cit"
)
_SAME_KEY = " AND ".join(f"s.{k} = r.{k}" for k in NATURAL_KEY)
# Every kept record with the first later staging of its key; dropped ones are what is left of a file.
RECONCILE_DELIVERIES_SQL = (
    f"WITH st AS (SELECT * FROM ({feed.STAGED_FEED_SQL})), rj AS (SELECT * FROM ({feed.FEED_LINE_REJECTS_SQL})), "
    "r AS (SELECT row_number() OVER () AS id, * FROM ("
    f"SELECT source_file AS file_name, NULL AS came, i94yr, i94mon, cicid FROM ({clean_arrivals_sql(carry=('source_file',))}) "
    "UNION ALL SELECT file_name, delivered_at, i94yr, i94mon, cicid FROM st)), "
    "o AS (SELECT r.id, any_value(r.file_name) AS file_name, min({'d': s.delivered_at, 'f': s.file_name}) "
    "FILTER (WHERE s.file_name IS NOT NULL) AS next FROM r LEFT JOIN st s "
    f"ON {_SAME_KEY} AND (r.came IS NULL OR s.delivered_at > r.came OR (s.delivered_at = r.came AND s.file_name > r.file_name)) GROUP BY r.id), "
    "d AS (SELECT source_file AS file_name, count(*) AS n FROM i94_arrivals GROUP BY 1 "
    "UNION ALL SELECT file_name, count(*) FROM arrival_feed_lines WHERE line_no > 1 GROUP BY 1), "
    "t AS (SELECT file_name, CASE WHEN next IS NULL THEN 'in_fact' ELSE 'replaced' END AS outcome, next.f AS replaced_by, count(*) AS records "
    "FROM o GROUP BY ALL UNION ALL SELECT file_name, 'rejected', NULL, count(*) FROM rj GROUP BY 1) "
    "SELECT * FROM t UNION ALL SELECT * FROM (SELECT d.file_name, 'dropped', NULL, (d.n - coalesce(sum(t.records), 0))::BIGINT AS records "
    "FROM d LEFT JOIN t USING (file_name) GROUP BY d.file_name, d.n) WHERE records > 0"
)

"""Daily update feed: quarantine, tolerant staging, and merges into the fact.

Update lines are parsed against their own file's header
(:mod:`landfall.sources.feed`), checked, and either rejected with a reason or
cleaned by the same rules as the monthly exports.  A load tolerates at most
``max_errors`` rejected lines; over budget it fails and stages nothing, and
the rejects are kept either way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions import to_code_sql, to_int_sql
from landfall.operators.cleaning import ARRIVAL_COLUMNS, NATURAL_KEY, clean_arrivals
from landfall.operators.joins import broadcast_if_small
from landfall.operators.merge import MAX_BROADCAST_KEYS, append, delete_matching, staged_keys, upsert
from landfall.plans import sql_text as duck
from landfall.plans.inputs import StarInputs
from landfall.sources.feed import LINEAGE, bind_lines, field_sql, parsed_rows
from landfall.sources.tables import RawTables

DEFAULT_MAX_ERRORS = 10
# A budget no load can exceed, for jobs that must never fail on rejects.
UNLIMITED = 2**62


class ErrorBudgetExceeded(ValueError):
    """More lines were rejected than the load's error budget allows."""

    def __init__(self, rejected: int, max_errors: int):
        super().__init__(f"{rejected} rejected lines exceed the error budget of {max_errors}")
        self.rejected = rejected
        self.max_errors = max_errors


def reject_reason_sql() -> str:
    """Why a bound line cannot be loaded, or NULL when it can.

    In order: ``malformed`` (empty, quote left open, or a field count other
    than the header's); ``missing_key`` (cicid, year or month NULL once
    read); ``too_long`` (a country or port code over three characters).
    """
    f = field_sql
    missing = (
        f"{f('cicid')} IS NULL OR {to_int_sql(f('i94yr'))} IS NULL "
        f"OR {to_int_sql(f('i94mon'))} IS NULL"
    )
    too_long = (
        f"char_length({to_code_sql(f('i94cit'))}) > 3 OR char_length({to_code_sql(f('i94res'))}) > 3 "
        f"OR char_length({f('i94port')}) > 3"
    )
    return (
        f"CASE WHEN _malformed THEN 'malformed' WHEN {missing} THEN 'missing_key' "
        f"WHEN {too_long} THEN 'too_long' END"
    )


def checked_lines(feed_lines: DataFrame) -> DataFrame:
    """Bound data lines with their reject reason (NULL when loadable)."""
    return bind_lines(feed_lines).withColumn("reason", F.expr(reject_reason_sql()))


def line_rejects(checked: DataFrame) -> DataFrame:
    """The quarantine: one row per rejected line, raw text kept."""
    return checked.where(F.col("reason").isNotNull()).select(
        "line_id", "file_name", "line_no", "reason", "line"
    )


def staged_rows(checked: DataFrame) -> DataFrame:
    """Loadable lines cleaned as the monthly exports are, lineage in front."""
    ok = parsed_rows(checked.where(F.col("reason").isNull()))
    return clean_arrivals(ok, carry=LINEAGE)


def stage(feed_lines: DataFrame, max_errors: int = DEFAULT_MAX_ERRORS) -> tuple[DataFrame, DataFrame]:
    """(staged rows, rejects) of a load within budget; raises over budget.

    Counting the rejects is the one action: only their number reaches the
    driver.  Over budget, :class:`ErrorBudgetExceeded` is raised and no
    staged frame is returned.
    """
    checked = checked_lines(feed_lines)
    rejects = line_rejects(checked)
    if max_errors < UNLIMITED:
        count = rejects.count()
        if count > max_errors:
            raise ErrorBudgetExceeded(count, max_errors)
    return staged_rows(checked), rejects


# ------------------------------------------------------------------ queries


def parse_feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every well-formed update line bound to its own file's header."""
    return parsed_rows(bind_lines(RawTables(spark, root).feed_lines))


def feed_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Update lines that cannot be loaded, with the reason for each."""
    return line_rejects(checked_lines(RawTables(spark, root).feed_lines))


def stage_feed_arrivals(
    spark: SparkSession, root: str, max_errors: int = DEFAULT_MAX_ERRORS
) -> DataFrame:
    """Typed staging rows of all update files; fails over the error budget."""
    staged, _ = stage(RawTables(spark, root).feed_lines, max_errors)
    return staged


def _all_staged(spark: SparkSession, root: str) -> DataFrame:
    staged, _ = stage(RawTables(spark, root).feed_lines, UNLIMITED)
    return staged


def append_feed_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows followed by every staged update row, duplicates kept."""
    fact = StarInputs(spark, root).arrivals()
    return append(fact, _all_staged(spark, root).select(*ARRIVAL_COLUMNS))


def upsert_fact_rows(spark: SparkSession, root: str) -> DataFrame:
    """The fact with every staged update merged on the natural key."""
    fact = StarInputs(spark, root).arrivals()
    return upsert(fact, _all_staged(spark, root).select(*ARRIVAL_COLUMNS), NATURAL_KEY)


def feed_changes_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Per update file: data lines, rejects, staged, restated and new records.

    A staged record restates a filed arrival when its natural key equals the
    key of some fact row; the fact side is reduced to its distinct keys (a
    semi-join), so no fact row is multiplied.
    """
    feed = RawTables(spark, root).feed_lines
    checked = checked_lines(feed)
    files = feed.groupBy("file_name").agg(
        F.min("delivered_at").alias("delivered_at"),
        F.count_if(F.col("line_no") > 1).alias("data_lines"),
    )
    rejected = line_rejects(checked).groupBy("file_name").agg(F.count(F.lit(1)).alias("rejected"))
    staged = staged_rows(checked).select("file_name", *NATURAL_KEY)
    fact_keys = StarInputs(spark, root).arrivals().select(*NATURAL_KEY)
    # Probe the fact against the (much smaller) staged keys first, so the
    # fact is filtered map-side and only matched keys are shuffled.
    probe = broadcast_if_small(staged_keys(staged, NATURAL_KEY), MAX_BROADCAST_KEYS)
    matched = fact_keys.join(probe, list(NATURAL_KEY), "left_semi").distinct()
    restated_rows = staged.join(matched, list(NATURAL_KEY), "left_semi")
    staged_n = staged.groupBy("file_name").agg(F.count(F.lit(1)).alias("staged"))
    restated_n = restated_rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("restated"))
    out = (
        files.join(rejected, "file_name", "left")
        .join(staged_n, "file_name", "left")
        .join(restated_n, "file_name", "left")
        .fillna(0, ["rejected", "staged", "restated"])
    )
    return out.select(
        "file_name",
        "delivered_at",
        "data_lines",
        "rejected",
        "staged",
        "restated",
        (F.col("staged") - F.col("restated")).alias("new_records"),
    )


def merge_files_in_order(
    fact: DataFrame, staged: DataFrame, carry: tuple[str, ...] = ()
) -> DataFrame:
    """The fact after applying each file's staged rows in delivery order.

    Applying files one by one as keyed upserts leaves, for every non-NULL
    key that some file holds, exactly that key's rows from the last file
    (by ``delivered_at``, then ``file_name``) holding it; NULL-keyed staged
    rows are all inserted; fact rows of untouched keys stay.  This computes
    that state for a whole batch of files in one plan: a grouped ``max`` of
    the delivery order per key picks the winning file, with map-side partial
    aggregation, and a join keeps only the winner's rows.  ``carry`` names
    extra columns present on both sides and kept in the output.
    """
    cols = list(ARRIVAL_COLUMNS) + list(carry)
    return delete_matching(fact, staged, NATURAL_KEY).select(*cols).unionByName(last_staged_rows(staged, carry))


def last_staged_rows(staged: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The rows that staged files leave in the fact once merged in delivery order."""
    cols = list(ARRIVAL_COLUMNS) + list(carry)
    has_key = F.col("i94yr").isNotNull() & F.col("i94mon").isNotNull() & F.col("cicid").isNotNull()
    order = F.struct(F.col("delivered_at"), F.col("file_name"))
    keyed = staged.where(has_key)
    winners = keyed.groupBy(*NATURAL_KEY).agg(F.max(order).alias("_winner"))
    latest = keyed.join(winners, list(NATURAL_KEY), "inner").where(
        F.struct(F.col("delivered_at"), F.col("file_name")) == F.col("_winner")
    )
    return latest.select(*cols).unionByName(staged.where(~has_key).select(*cols))


def incremental_refresh_rows(spark: SparkSession, root: str) -> DataFrame:
    """The fact after every update file has been applied in delivery order."""
    fact = StarInputs(spark, root).arrivals()
    return merge_files_in_order(fact, _all_staged(spark, root))


# -------------------------------------------------------------- SQL statements

_Q = r'"(?:[^"]|"")*"'
_U = r'[^,"][^,]*'
_BOUND_FEED_SQL = (
    "WITH h AS (SELECT file_name AS h_file, string_split(line, ',') AS names "
    "FROM arrival_feed_lines WHERE line_no = 1), "
    "d AS (SELECT line_id, file_name, delivered_at, line_no, line, "
    f"line <> '' AND regexp_full_match(line, '(?:{_Q}|{_U})?(?:,(?:{_Q}|{_U})?)*') AS wf, "
    f"list_transform(regexp_extract_all(',' || line, ',({_Q}|[^,]*)', 1), "
    "lambda f: CASE WHEN starts_with(f, '\"') THEN replace(f[2:-2], '\"\"', '\"') ELSE f END) AS fields "
    "FROM arrival_feed_lines WHERE line_no > 1) "
    "SELECT d.*, h.names, coalesce(wf AND len(fields) = len(names), false) AS ok "
    "FROM d LEFT JOIN h ON h.h_file = d.file_name"
)


def _pick(name: str) -> str:
    pos = f"coalesce(list_position(names, '{name}'), 0)"
    return f"(CASE WHEN {pos} > 0 THEN nullif(fields[{pos}], '') END)"


_PICKED = ", ".join(f"{_pick(c)} AS {c}" for c in ARRIVAL_COLUMNS)
_REASON = (
    "CASE WHEN NOT ok THEN 'malformed' "
    f"WHEN cicid IS NULL OR {duck.to_int_sql('i94yr')} IS NULL OR {duck.to_int_sql('i94mon')} IS NULL THEN 'missing_key' "
    f"WHEN length({duck.to_code_sql_text('i94cit')}) > 3 OR length({duck.to_code_sql_text('i94res')}) > 3 "
    "OR length(i94port) > 3 THEN 'too_long' END"
)
_CHECKED_FEED_SQL = (
    f"SELECT *, {_REASON} AS reason FROM (SELECT line_id, file_name, delivered_at, line_no, line, ok, {_PICKED} "
    f"FROM ({_BOUND_FEED_SQL}))"
)

# Well-formed update lines bound to their own file's header.
PARSE_FEED_LINES_SQL = (
    f"SELECT line_id, file_name, delivered_at, {', '.join(ARRIVAL_COLUMNS)} FROM ({_CHECKED_FEED_SQL}) WHERE ok"
)
# Rejected update lines with their reason.
FEED_LINE_REJECTS_SQL = (
    f"SELECT line_id, file_name, line_no, reason, line FROM ({_CHECKED_FEED_SQL}) WHERE reason IS NOT NULL"
)
# Loadable update lines cleaned as the monthly exports are.
STAGED_FEED_SQL = duck.clean_arrivals_sql(
    carry=LINEAGE, source=f"({_CHECKED_FEED_SQL}) WHERE reason IS NULL"
)
STAGE_FEED_ARRIVALS_SQL = STAGED_FEED_SQL
# Fact rows followed by all staged rows.
APPEND_FEED_ARRIVALS_SQL = (
    f"SELECT * FROM ({duck.clean_arrivals_sql()}) UNION ALL "
    f"SELECT {', '.join(ARRIVAL_COLUMNS)} FROM ({STAGED_FEED_SQL})"
)
_KEY_EQ = " AND ".join(f"s.{k} = f.{k}" for k in NATURAL_KEY)
# Fact merged with all staged rows on the natural key.
UPSERT_FACT_FROM_FEED_SQL = (
    f"SELECT * FROM ({duck.clean_arrivals_sql()}) f WHERE NOT EXISTS "
    f"(SELECT 1 FROM ({STAGED_FEED_SQL}) s WHERE {_KEY_EQ}) "
    f"UNION ALL SELECT {', '.join(ARRIVAL_COLUMNS)} FROM ({STAGED_FEED_SQL})"
)
# Per file: lines, rejects, staged rows, restated and new records.
FEED_CHANGES_BY_FILE_SQL = (
    "WITH fl AS (SELECT file_name, min(delivered_at) AS delivered_at, count(*) FILTER (WHERE line_no > 1) AS data_lines "
    "FROM arrival_feed_lines GROUP BY 1), "
    f"rj AS (SELECT file_name, count(*) AS n FROM ({FEED_LINE_REJECTS_SQL}) GROUP BY 1), "
    f"st AS (SELECT * FROM ({STAGED_FEED_SQL})), "
    f"fk AS (SELECT DISTINCT {', '.join(NATURAL_KEY)} FROM ({duck.clean_arrivals_sql()})), "
    "sn AS (SELECT file_name, count(*) AS n, count(*) FILTER (WHERE EXISTS (SELECT 1 FROM fk f WHERE "
    f"{_KEY_EQ})) AS r FROM st s GROUP BY 1) "
    "SELECT fl.file_name, fl.delivered_at, fl.data_lines, coalesce(rj.n, 0) AS rejected, coalesce(sn.n, 0) AS staged, "
    "coalesce(sn.r, 0) AS restated, coalesce(sn.n, 0) - coalesce(sn.r, 0) AS new_records "
    "FROM fl LEFT JOIN rj USING (file_name) LEFT JOIN sn USING (file_name)"
)
# The fact after applying update files in delivery order.
INCREMENTAL_DAILY_REFRESH_SQL = (
    f"WITH st AS (SELECT * FROM ({STAGED_FEED_SQL})), "
    "k AS (SELECT * FROM st WHERE i94yr IS NOT NULL AND i94mon IS NOT NULL AND cicid IS NOT NULL), "
    "w AS (SELECT i94yr, i94mon, cicid, max({'d': delivered_at, 'f': file_name}) AS win FROM k GROUP BY ALL) "
    f"SELECT * FROM ({duck.clean_arrivals_sql()}) f WHERE NOT EXISTS (SELECT 1 FROM k s WHERE {_KEY_EQ}) "
    f"UNION ALL SELECT {', '.join('k.' + c for c in ARRIVAL_COLUMNS)} FROM k JOIN w USING (i94yr, i94mon, cicid) "
    "WHERE {'d': k.delivered_at, 'f': k.file_name} = w.win "
    f"UNION ALL SELECT {', '.join(ARRIVAL_COLUMNS)} FROM st "
    "WHERE i94yr IS NULL OR i94mon IS NULL OR cicid IS NULL"
)

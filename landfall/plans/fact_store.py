"""Tables on shared storage kept by filing year and month, changed in one commit.

Each change writes the months it replaces to a folder of its own, and then adds
one small file to the table's log, which names the folder of every month in
force.  Until that file is there, readers see the table as it was, whole; a
change stopped before leaves only a folder that no one reads.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.operators.cleaning import ARRIVAL_COLUMNS
from landfall.operators.merge import MAX_BROADCAST_KEYS, staged_keys

PARTITION_COLUMNS = ("i94yr", "i94mon")
# How Spark names the folder of a NULL partition value.
_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"
_MONTH_FOLDER = re.compile("/(" + "/".join(f"{c}=[^/]+" for c in PARTITION_COLUMNS) + ")/[^/]+$")
# New keys up to which months are merged in one job; each of the others has its own.
MAX_SHARED_KEYS = 50_000
_LOG = "change bigint, month string, version string, schema string"


class MonthStore:
    """A parquet table at ``path`` with the given columns, filing month included."""

    def __init__(self, spark: SparkSession, path: str, columns: Sequence[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.stored_columns = list(columns)
        self._written: set[str] = set()

    def _log(self) -> DataFrame:
        return self.spark.read.schema(_LOG).parquet(f"{self.path}/log")

    def _state(self) -> tuple[int, StructType | None, dict[str, str]]:
        """The last change, the table's columns, and the version of each month."""
        try:
            months = self._log().groupBy("month").agg(F.max(F.struct("change", "version", "schema")).alias("last")).select("month", "last.*").collect()
        except AnalysisException:
            return 0, None, {}
        latest = max(months, key=lambda r: r.change)
        schema = StructType.fromJson(json.loads(latest.schema))
        return latest.change, schema, {r.month: r.version for r in months if r.version}

    def exists(self) -> bool:
        return self._state()[1] is not None

    def versions(self) -> dict[str, str]:
        """Which version of each month is in force, by the month's folder name."""
        return self._state()[2]

    def _read(self, only: Iterable[str] | None = None) -> DataFrame:
        _, schema, months = self._state()
        wanted = months if only is None else {m: months[m] for m in only if m in months}
        if not wanted:
            return self.spark.createDataFrame([], schema).select(*self.stored_columns)
        folders = [f"{self.path}/data/version={version}/{month}" for month, version in wanted.items()]
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        return reader.parquet(*folders).select(*self.stored_columns)

    def read_stored(self) -> DataFrame:
        """All columns of all months in force; other folders are not even listed."""
        return self._read()

    def read_months(self, folders: Iterable[str]) -> DataFrame:
        """All columns of some months, named as in :meth:`versions`."""
        return self._read(folders)

    def rows_in_months(self, months: DataFrame) -> DataFrame:
        """Stored rows of the given (i94yr, i94mon) pairs, NULL equal to NULL."""
        return self._read(month_folder(*row) for row in months.select(*PARTITION_COLUMNS).distinct().collect())

    def _change(self, df: DataFrame, emptied: Iterable[str] | None, kept: Iterable[DataFrame] = ()) -> None:
        """Write ``df`` and ``kept`` as the new months; those in ``emptied`` (None: all) go unless they hold them."""
        change, _, before = self._state()
        version = f"v{uuid.uuid4().hex}"
        folder = f"{self.path}/data/version={version}"
        # Rebalance by month before a month-partitioned write: each task then
        # writes one or two month folders instead of every month it read, and
        # adaptive execution splits a heavy month into right-sized files.
        rows = df.select(*self.stored_columns)
        rows.hint("rebalance", *PARTITION_COLUMNS).write.partitionBy(*PARTITION_COLUMNS).parquet(folder)
        for same in kept:
            same.write.mode("append").partitionBy(*PARTITION_COLUMNS).parquet(folder)
        files = self.spark.read.schema(rows.schema).parquet(folder).inputFiles()
        months = {found[1]: version for found in map(_MONTH_FOLDER.search, files) if found}
        months = dict.fromkeys(before if emptied is None else before.keys() & set(emptied)) | months
        schema = rows.schema.json()
        # An empty table still needs an entry for its columns.
        entries = [(change + 1, month, of, schema) for month, of in (months or {"": None}).items()]
        self.spark.createDataFrame(entries, _LOG).coalesce(1).write.mode("append").parquet(f"{self.path}/log")
        self._written.add(version)

    def replace_all(self, df: DataFrame) -> None:
        """Replace the whole table with ``df``."""
        self._change(df, None)

    def replace_months(self, df: DataFrame, emptied: Iterable[str] = (), kept: Iterable[DataFrame] = ()) -> None:
        """Replace the months present in ``df``, all at once; other months stay.

        Months in ``emptied``, named as in :meth:`versions`, are replaced even if
        ``df`` has no row of them.  ``df`` may be built from this table's own rows.
        Those that stay may come in ``kept``, as :meth:`rows_without` gives them.
        """
        self._change(df, emptied, kept)

    def rows_without(self, new: DataFrame, keys: Sequence[str], condition: str = "true", max_broadcast: int = MAX_BROADCAST_KEYS) -> list[DataFrame]:
        """Rows meeting ``condition`` in the months of ``new`` whose key equals none of its keys.

        ``keys`` include the filing month, so each frame takes as many months as
        have few keys together, or one month.  Its tasks write back the months that
        they read, and no stored row is shuffled unless one month has more keys than
        fit one broadcast.  Rows of one month are written without being sorted by it.
        """
        groups: list[tuple[list[tuple], int]] = []
        for *month, count in new.groupBy(*PARTITION_COLUMNS).count().orderBy(*PARTITION_COLUMNS).collect():
            if groups and groups[-1][1] + count <= min(MAX_SHARED_KEYS, max_broadcast):
                groups[-1] = ([*groups[-1][0], month], groups[-1][1] + count)
            else:
                groups.append(([month], count))
        frames = []
        for months, count in groups:
            folders = [month_folder(*month) for month in months]
            gone = staged_keys(new.where(F.expr(month_folder_sql()).isin(folders)), keys)
            few = count <= max_broadcast
            rows = self.read_months(folders).where(condition).join(F.broadcast(gone) if few else gone, list(keys), "left_anti").select(*self.stored_columns)
            rows = rows if few else rows.hint("rebalance", *PARTITION_COLUMNS)
            if len(months) == 1:
                # As constants they need no sort before the write.
                rows = rows.withColumns({c: F.lit(v).cast(rows.schema[c].dataType) for c, v in zip(PARTITION_COLUMNS, months[0])})
            frames.append(rows)
        return frames

    def drop_replaced(self) -> None:
        """Delete folders that this object wrote and has since replaced whole.

        Frames read from them before can't be evaluated any more.
        """
        for version in self._written - set(self.versions().values()):
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/data/version={version}")
            folder.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)
            self._written.remove(version)


class FactStore(MonthStore):
    """The fact table.

    ``extra`` names stored columns beyond the 28 fact columns (lineage such
    as the update file that inserted a row); :meth:`read` returns the fact
    columns only, :meth:`read_stored` everything.
    """

    def __init__(self, spark: SparkSession, path: str, extra: Sequence[str] = ()):
        super().__init__(spark, path, [*ARRIVAL_COLUMNS, *extra])

    def read(self) -> DataFrame:
        return self.read_stored().select(*ARRIVAL_COLUMNS)


def month_folder(*values: int | None) -> str:
    """The folder that Spark gives a filing year and month."""
    return "/".join(f"{c}={_NULL_FOLDER if v is None else v}" for c, v in zip(PARTITION_COLUMNS, values))


def month_folder_sql() -> str:
    """SQL for the folder name of a row's filing year and month."""
    return "concat_ws('/', " + ", ".join(f"concat('{c}=', coalesce(CAST({c} AS STRING), '{_NULL_FOLDER}'))" for c in PARTITION_COLUMNS) + ")"


def months_of(df: DataFrame) -> DataFrame:
    """Distinct (i94yr, i94mon) pairs of ``df``."""
    return df.select(*PARTITION_COLUMNS).distinct()

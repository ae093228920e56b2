"""Access to the raw input tables, stored as one parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ARRIVALS = "i94_arrivals"
FEED_LINES = "arrival_feed_lines"
DEMOGRAPHICS = "city_demographics"
CODE_LIST_LINES = "code_list_lines"
REVISION_LINES = "dimension_revision_lines"

RAW_TABLES = (ARRIVALS, FEED_LINES, DEMOGRAPHICS, CODE_LIST_LINES, REVISION_LINES)


# HotSpot never compiles a method of more bytecode than this.
_METHOD_LIMIT = ("spark.sql.codegen.hugeMethodLimit", "8000")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table under ``root``; Spark prunes columns and pushes filters."""
    return spark.read.parquet(table_path(root, name))


class RawTables:
    """The raw inputs of one load, all under a common root folder.

    Each table is opened once per instance (listing files and reading the
    parquet footer is a driver round trip); the frames are plans, so sharing
    them costs nothing at execution time.

    Reading and typing all 28 arrival columns in one generated method makes it
    too large to be compiled, and every row is then interpreted.  Unless the
    session was given a limit of its own, such methods are split.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._opened: dict[str, DataFrame] = {}
        name, limit = _METHOD_LIMIT
        if not spark.sparkContext.getConf().contains(name):
            spark.conf.set(name, limit)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = read_table(self.spark, self.root, name)
        return self._opened[name]

    @property
    def arrivals(self) -> DataFrame:
        return self[ARRIVALS]

    @property
    def feed_lines(self) -> DataFrame:
        return self[FEED_LINES]

    @property
    def demographics(self) -> DataFrame:
        return self[DEMOGRAPHICS]

    @property
    def code_list_lines(self) -> DataFrame:
        return self[CODE_LIST_LINES]

    @property
    def revision_lines(self) -> DataFrame:
        return self[REVISION_LINES]

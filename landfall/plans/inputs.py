"""The cleaned star tables as lazily built DataFrames over one raw root.

Every accessor returns a fresh plan; nothing is cached, so a query that
needs three columns of the fact reads three columns of the export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators import cleaning
from landfall.sources import code_lists
from landfall.sources.tables import RawTables

DEMOGRAPHICS_FILE = "us-cities-demographics.csv"
DEMOGRAPHICS_REVISION_FILE = "us-cities-demographics-rev.csv"

_LIST_BUILDERS = {
    "dim_countries": (code_lists.COUNTRIES_FILE, cleaning.clean_countries),
    "dim_states": (code_lists.STATES_FILE, cleaning.clean_states),
    "dim_ports": (code_lists.PORTS_FILE, cleaning.clean_ports),
    "dim_arrival_modes": (code_lists.MODES_FILE, cleaning.clean_arrival_modes),
    "dim_visa_intents_types": (code_lists.VISA_INTENTS_FILE, cleaning.clean_visa_intents),
    "dim_visa_types": (code_lists.VISA_TYPES_FILE, cleaning.clean_visa_types),
}


class StarInputs:
    """Cleaned fact and dimension frames built from the raw tables at ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.raw = RawTables(spark, root)
        self._built: dict[tuple, DataFrame] = {}

    def _memo(self, key: tuple, build) -> DataFrame:
        if key not in self._built:
            self._built[key] = build()
        return self._built[key]

    # fact
    def arrivals(self) -> DataFrame:
        return self._memo(("fact",), lambda: cleaning.clean_arrivals(self.raw.arrivals))

    # code-list dimensions
    def list_lines(self, file_name: str) -> DataFrame:
        return code_lists.lines_of(self.raw.code_list_lines, file_name)

    def dimension(self, table_name: str) -> DataFrame:
        file_name, builder = _LIST_BUILDERS[table_name]
        return self._memo((table_name,), lambda: builder(self.list_lines(file_name)))

    def countries(self) -> DataFrame:
        return self.dimension("dim_countries")

    def states(self) -> DataFrame:
        return self.dimension("dim_states")

    def ports(self) -> DataFrame:
        return self.dimension("dim_ports")

    def ports_last_comma(self) -> DataFrame:
        return cleaning.clean_ports_last_comma(self.list_lines(code_lists.PORTS_FILE))

    def arrival_modes(self) -> DataFrame:
        return self.dimension("dim_arrival_modes")

    def visa_intents(self) -> DataFrame:
        return self.dimension("dim_visa_intents_types")

    def visa_types(self) -> DataFrame:
        return self.dimension("dim_visa_types")

    # demographics
    def demographic_rows(self, file_name: str = DEMOGRAPHICS_FILE) -> DataFrame:
        return self.raw.demographics.where(F.col("file_name") == file_name)

    def city_summary(self, file_name: str = DEMOGRAPHICS_FILE) -> DataFrame:
        return self._memo(
            ("summary", file_name),
            lambda: cleaning.clean_city_summary(self.demographic_rows(file_name)),
        )

    def city_race(self, file_name: str = DEMOGRAPHICS_FILE) -> DataFrame:
        return self._memo(
            ("race", file_name), lambda: cleaning.clean_city_race(self.demographic_rows(file_name))
        )

"""Names for codes: those in force on a day, and suggestions for unlisted codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions import strip_space_sql, unquote_sql
from landfall.functions.sqlexpr import literal
from landfall.operators.cleaning import MEXICO_LABEL
from landfall.operators.text_match import nearest_names
from landfall.plans import star
from landfall.plans.dimension_refresh import LINEAGE, REVISABLE
from landfall.plans.inputs import StarInputs
from landfall.plans.sql_text import _pairs, strip_sql, with_star
from landfall.plans.sql_text import unquote_sql as duck_unquote
from landfall.sources import code_lists

# ------------------------------------------------------- suggestions for orphans


def _listed_names(star_inputs: StarInputs) -> DataFrame:
    """Every name that the code lists give a country or port code, unfiltered."""
    countries = code_lists.split_pairs(star_inputs.list_lines(code_lists.COUNTRIES_FILE)).selectExpr(
        "'i94cit' AS column_name", f"{strip_space_sql('code')} AS code",
        f"replace({unquote_sql('label')}, {literal(MEXICO_LABEL)}, 'MEXICO') AS label",
    )
    ports = code_lists.split_pairs(star_inputs.list_lines(code_lists.PORTS_FILE)).selectExpr(
        "'i94port' AS column_name", f"{unquote_sql('code')} AS code", f"{unquote_sql('label')} AS label"
    )
    bare = "regexp_replace(label, '^INVALID:', '')"
    name = f"if(column_name = 'i94port', substring_index({bare}, ',', 1), {bare})"
    return countries.unionAll(ports).selectExpr("column_name", "code", f"{strip_space_sql(name)} AS name")


def suggest_codes_for_orphans(spark: SparkSession, root: str) -> DataFrame:
    """For each country or port code without a dimension row, the listed code of nearest name.

    Codes that the lists don't name, or name like no listed one, have no suggestion.
    """
    inputs = StarInputs(spark, root)
    orphans = star.check_foreign_keys(spark, root).where("column_name IN ('i94cit', 'i94port')")
    names = _listed_names(inputs).groupBy("column_name", "code").agg(F.min("name").alias("name"))
    named = orphans.join(names, ["column_name", "code"], "left")
    known = {
        "i94cit": inputs.countries().selectExpr("country_code AS code", "country_name AS listed_name"),
        "i94port": inputs.ports().selectExpr("port_code AS code", "port_city AS listed_name"),
    }
    found = None
    for column, listed in known.items():
        one = nearest_names(named.where(F.col("column_name") == column).select("name"), listed).withColumn("column_name", F.lit(column))
        found = one if found is None else found.unionByName(one)
    return named.join(found, ["column_name", "name"], "left").select(
        "column_name", "code", "fact_rows", "name", "suggested_code", "suggested_name", "distance"
    )


def _names_sql(column: str, file_name: str, code: str, label: str, cut: str) -> str:
    bare = f"regexp_replace({label}, '^INVALID:', '')"
    return (
        f"SELECT '{column}' AS column_name, {code} AS code, min({strip_sql(cut.format(bare))}) AS name FROM ({_pairs(file_name, '=')}) GROUP BY ALL"
    )


# The same by comparing every name with every listed one.
SUGGEST_CODES_FOR_ORPHANS_SQL = with_star(
    f"SELECT o.column_name, o.code, o.fact_rows, n.name, b.best.code AS suggested_code, b.best.listed AS suggested_name, b.best.distance AS distance "
    f"FROM (SELECT * FROM ({star.CHECK_FOREIGN_KEYS_SQL}) WHERE column_name IN ('i94cit', 'i94port')) o LEFT JOIN ("
    + _names_sql("i94cit", "countries_codes.txt", strip_sql("code"), f"replace({duck_unquote('label')}, '{MEXICO_LABEL}', 'MEXICO')", "{}")
    + " UNION ALL "
    + _names_sql("i94port", "ports.txt", duck_unquote("code"), duck_unquote("label"), "string_split({}, ',')[1]")
    + ") n ON n.column_name = o.column_name AND n.code = o.code LEFT JOIN LATERAL ("
    "SELECT min({'distance': CAST(levenshtein(lower(n.name), lower(k.listed)) AS INTEGER), 'code': k.code, 'listed': k.listed}) AS best FROM ("
    "SELECT 'i94cit' AS column_name, country_code AS code, country_name AS listed FROM clean_countries "
    "UNION ALL SELECT 'i94port', port_code, port_city FROM clean_ports) k "
    "WHERE k.column_name = n.column_name AND 4 * levenshtein(lower(n.name), lower(k.listed)) <= length(n.name)) b ON true",
    *star._ALL_CTES,
)


# ------------------------------------------------------- names in force on a day

# Dimension, its code column, the fact's column, and the names to look up.
DATED_NAMES = (
    ("dim_countries", "country_code", "i94cit", {"country_name": "citizenship_country"}),
    ("dim_ports", "port_code", "i94port", {"port_city": "port_city", "port_state": "port_state"}),
    ("dim_states", "state_code", "i94addr", {"state_name": "state_name"}),
)


def dated_names(start: DataFrame, staged: DataFrame, key: str, names: list[str]) -> DataFrame:
    """Each code's names from the day they came into force; ``day`` is NULL at the start.

    ``staged`` holds cleaned revision rows with their lineage.  A file replaces
    all rows of a code; of several files on one day the last one counts, and of
    several rows of a file the least names.
    """
    least = F.min(F.struct(*names) if len(names) > 1 else F.when(F.col(names[0]).isNotNull(), F.struct(*names))).alias("names")
    first = start.groupBy(F.col(key).alias("code")).agg(least).selectExpr("code", "CAST(NULL AS DATE) AS day", "names")
    per_file = staged.groupBy(F.col(key).alias("code"), *LINEAGE).agg(least)
    per_day = per_file.groupBy("code", F.to_date("delivered_at").alias("day")).agg(
        F.max_by(F.struct("names"), F.struct("delivered_at", "file_name")).alias("last")
    )
    return first.unionAll(per_day.select("code", "day", "last.names")).where("code IS NOT NULL")


def names_on_days(asked: DataFrame, dated: DataFrame) -> DataFrame:
    """The names in force for each distinct ``code`` and ``day`` of ``asked``.

    Days asked for and days of change are lined up per code, and the last names
    are carried forward; no range of days is joined.
    """
    line = dated.selectExpr("code", "day", "false AS asked", "struct(names) AS held").unionByName(
        asked.where("code IS NOT NULL AND day IS NOT NULL").distinct().selectExpr("code", "day", "true AS asked"), allowMissingColumns=True
    )
    carried = "last(held, true) OVER (PARTITION BY code ORDER BY day, asked ROWS UNBOUNDED PRECEDING)"
    return line.selectExpr("code", "day", "asked", f"{carried} AS held").where("asked").select("code", "day", "held.names")


def label_arrivals_as_of_arrival(spark: SparkSession, root: str) -> DataFrame:
    """Every arrival with its country, port and state named as on its day of arrival.

    Names are looked up once for each code and day, so the arrivals themselves
    are only joined by equality, however many share a code.
    """
    inputs = StarInputs(spark, root)
    lines = inputs.raw.revision_lines.where("line <> ''").withColumn("delivered_at", F.col("delivered_at").cast("timestamp_ntz"))
    labelled = inputs.arrivals().select("cicid", "i94yr", "i94mon", "arrdate", "i94cit", "i94port", "i94addr")
    columns = ["cicid", "i94yr", "i94mon", "arrdate"]
    for table, key, column, names in DATED_NAMES:
        how = REVISABLE[table]
        staged = how.clean(lines.where(F.col("file_name").startswith(how.prefix)), LINEAGE)
        asked = inputs.arrivals().select(F.col(column).alias("code"), F.col("arrdate").alias("day"))
        found = names_on_days(asked, dated_names(inputs.dimension(table), staged, key, list(names)))
        found = found.selectExpr(f"code AS {column}", "day AS arrdate", *(f"names.{name} AS {out}" for name, out in names.items()))
        labelled = labelled.join(found, [column, "arrdate"], "left")
        columns += [column, *names.values()]
    return labelled.select(*columns)

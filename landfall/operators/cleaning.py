"""Table builders: raw rows in, typed and cleaned dimension or fact rows out.

Each builder is one projection plus at most one filter, written as SQL
expression text and handed to Spark in a single ``selectExpr``, so Catalyst
fuses it into the scan's code-generated stage and prunes the columns a later
query does not use.  None of them shuffles except :func:`clean_city_summary`,
whose whole-row ``distinct`` runs over a fixed-size demographics file.
``carry`` always names source columns, such as a file name, kept in front.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from landfall.functions import (
    ident,
    lenient_date_sql,
    literal,
    sas_date_from_days_sql,
    sas_date_sql,
    split_first_comma_sql,
    split_last_comma_sql,
    strip_space_sql,
    to_code_sql,
    to_float_sql,
    to_int_sql,
    unquote_sql,
)
from landfall.sources.code_lists import split_pairs

# The 28 fact columns, in table order.
ARRIVAL_COLUMNS = (
    "cicid", "i94yr", "i94mon", "i94cit", "i94res", "i94port", "arrdate",
    "i94mode", "i94addr", "depdate", "i94bir", "i94visa", "count", "dtadfile",
    "visapost", "occup", "entdepa", "entdepd", "entdepu", "matflag", "biryear",
    "dtaddto", "gender", "insnum", "airline", "admnum", "fltno", "visatype",
)
INT_COLUMNS = ("i94yr", "i94mon", "i94bir", "count", "biryear")
CODE_COLUMNS = ("i94cit", "i94res", "i94mode", "i94visa")
SAS_DATE_COLUMNS = ("arrdate", "depdate")
NATURAL_KEY = ("i94yr", "i94mon", "cicid")

# Country labels that mark unusable codes, matched ignoring case.
COUNTRY_BLOCKLIST = ("invalid", "no country", "collapsed")
# Port labels that mark unusable codes, matched ignoring case.
PORT_BLOCKLIST = ("collapsed", "no port", "unknown", "identifi")
# The long country label that the dimension shortens to MEXICO.
MEXICO_LABEL = "MEXICO Air Sea, and Not Reported (I-94, no land arrivals)"

# Kept rows: no departure, or a departure not before the arrival.  The test
# is three-valued, so a NULL arrival with a departure drops.
ORDERED_TRAVEL_SQL = "depdate IS NULL OR arrdate <= depdate"


def arrival_sql(name: str, source: str | None = None) -> str:
    """SQL text of one cleaned fact column, read from a raw string column.

    ``source`` is the text of the raw value; by default the column of the
    same name.
    """
    e = source if source is not None else ident(name)
    if name in INT_COLUMNS:
        return to_int_sql(e)
    if name in CODE_COLUMNS:
        return to_code_sql(e)
    if name in SAS_DATE_COLUMNS:
        return sas_date_sql(e)
    if name == "dtadfile":
        return lenient_date_sql(e, "ymd")
    if name == "dtaddto":
        return lenient_date_sql(e, "mdy")
    if name == "gender":
        return f"(CASE WHEN {e} = 'X' THEN 'NA' ELSE {e} END)"
    return e


NUMBER_COLUMNS = INT_COLUMNS + CODE_COLUMNS + SAS_DATE_COLUMNS


def _number(name: str) -> str:
    return ident(f"_n_{name}")


def _from_numbers(name: str) -> str:
    """Final text of a fact column once its number (if any) has been read."""
    n = _number(name)
    if name in INT_COLUMNS:
        return n
    if name in CODE_COLUMNS:
        return f"CAST({n} AS STRING)"
    if name in SAS_DATE_COLUMNS:
        return sas_date_from_days_sql(n)
    return arrival_sql(name)


def typed_arrivals(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Every raw arrival row with typed columns, departures before arrival included.

    Numbers are read once in a first projection and the typed columns are
    derived from them in a second, so no text is parsed twice per row.
    """
    kept = [ident(c) for c in carry]
    numbers = raw.selectExpr(
        *kept,
        *[
            f"{to_int_sql(ident(c))} AS {_number(c)}" if c in NUMBER_COLUMNS else ident(c)
            for c in ARRIVAL_COLUMNS
        ],
    )
    return numbers.selectExpr(
        *kept, *[f"{_from_numbers(c)} AS {ident(c)}" for c in ARRIVAL_COLUMNS]
    )


def clean_arrivals(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Fact builder: typed arrival rows, departures before arrival dropped.

    ``raw`` holds the 28 arrival columns as strings (other columns are
    ignored).  ``carry`` names raw columns passed through unchanged in front,
    for lineage such as a line id.  Every raw row gives at most one row;
    nothing is deduplicated.
    """
    return typed_arrivals(raw, carry).where(ORDERED_TRAVEL_SQL)


def _keep_labels_sql(label: str, terms: Sequence[str]) -> str:
    tests = " AND ".join(f"NOT contains(lower({label}), {literal(t)})" for t in terms)
    return f"{label} IS NOT NULL AND {tests}"


def clean_countries(lines: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Country dimension from ``code = 'NAME'`` lines.

    Names lose every apostrophe and surrounding space, the long Mexico label
    becomes ``MEXICO``, and labels marking invalid, missing or collapsed
    codes are dropped.  Repeated codes stay.
    """
    name = f"replace({unquote_sql('label')}, {literal(MEXICO_LABEL)}, 'MEXICO')"
    out = split_pairs(lines, "=", carry).selectExpr(
        *carry, f"{strip_space_sql('code')} AS country_code", f"{name} AS country_name"
    )
    return out.where(_keep_labels_sql("country_name", COUNTRY_BLOCKLIST))


def clean_states(lines: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """State dimension from ``'XX'='NAME'`` lines; quotes and padding removed."""
    return split_pairs(lines, "=", carry).selectExpr(
        *carry, f"{unquote_sql('code')} AS state_code", f"{unquote_sql('label')} AS state_name"
    )


def _port_pairs(lines: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    out = split_pairs(lines, "=", carry).selectExpr(
        *carry, f"{unquote_sql('code')} AS port_code", f"{unquote_sql('label')} AS label"
    )
    return out.where(_keep_labels_sql("label", PORT_BLOCKLIST))


def clean_ports(lines: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Port dimension: label cut at its first comma into city and state.

    Only two-character states stay, so labels without a comma, with a
    foreign country after it, or with the state in a later piece drop.
    """
    ports = _port_pairs(lines, carry).selectExpr(
        *carry,
        "port_code",
        f"{strip_space_sql(split_first_comma_sql('label', 0))} AS port_city",
        f"{strip_space_sql(split_first_comma_sql('label', 1))} AS port_state",
    )
    return ports.where("char_length(port_state) = 2")


def clean_ports_last_comma(lines: DataFrame) -> DataFrame:
    """Exploratory port split at the last comma, untrimmed and unfiltered."""
    city, state = split_last_comma_sql("label")
    return _port_pairs(lines).selectExpr("port_code", f"{city} AS port_city", f"{state} AS port_state")


def clean_arrival_modes(lines: DataFrame) -> DataFrame:
    """Arrival mode dimension; apostrophes are removed from the label only."""
    return split_pairs(lines, "=").selectExpr(
        f"{strip_space_sql('code')} AS arrival_mode_code",
        f"{unquote_sql('label')} AS arrival_mode_type",
    )


def clean_visa_intents(lines: DataFrame) -> DataFrame:
    """Visa intent dimension; values are stripped and apostrophes kept."""
    return split_pairs(lines, "=").selectExpr(
        f"{strip_space_sql('code')} AS visa_intents_code",
        f"{strip_space_sql('label')} AS visa_intents_type",
    )


def clean_visa_types(lines: DataFrame) -> DataFrame:
    """Visa class dimension from ``code | description`` lines."""
    return split_pairs(lines, "|").selectExpr(
        f"{strip_space_sql('code')} AS visa_code", f"{strip_space_sql('label')} AS visa_type"
    )


# Demographic columns: raw export column, cleaned name, reader.
SUMMARY_COLUMNS = (
    ("city", "city", None),
    ("median_age", "median_age", to_float_sql),
    ("male_population", "male_pop", to_int_sql),
    ("female_population", "female_pop", to_int_sql),
    ("total_population", "total_pop", to_int_sql),
    ("number_of_veterans", "num_vets", to_int_sql),
    ("foreign_born", "foreign_born", to_int_sql),
    ("average_household_size", "avg_household_size", to_float_sql),
    ("state_code", "state_code", None),
)


def typed_city_summary(demographics: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """The nine typed city-level columns of every demographic row."""
    exprs = []
    for raw, name, reader in SUMMARY_COLUMNS:
        e = ident(raw)
        exprs.append(f"{reader(e) if reader else e} AS {name}")
    return demographics.selectExpr(*carry, *exprs)


def clean_city_summary(demographics: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """City summary dimension: one row per distinct nine-column combination.

    The race rows of a city repeat its city-level values, so the whole-row
    ``distinct`` collapses them; when they disagree, several rows remain.
    """
    return typed_city_summary(demographics, carry).distinct()


def clean_city_race(demographics: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """City race dimension: one row per demographic row, repeats kept."""
    return demographics.selectExpr(
        *carry, "state_code", "city", "race", f"{to_int_sql(ident('count'))} AS `count`"
    )


__all__ = [
    "ARRIVAL_COLUMNS",
    "NATURAL_KEY",
    "arrival_sql",
    "clean_arrivals",
    "clean_countries",
    "clean_states",
    "clean_ports",
    "clean_ports_last_comma",
    "clean_arrival_modes",
    "clean_visa_intents",
    "clean_visa_types",
    "clean_city_summary",
    "clean_city_race",
    "typed_arrivals",
    "typed_city_summary",
]

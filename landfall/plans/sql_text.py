"""Plain-SQL statements of the cleaning rules, for checking the Spark jobs.

The expressions here restate the rules of :mod:`landfall.functions` and
:mod:`landfall.operators.cleaning` in portable SQL (DuckDB dialect) over
views named after the raw tables.  Query modules compose them into
independent statements of what each query returns; the test suite runs
those statements on DuckDB and compares the results with Spark's.
"""

from __future__ import annotations

from landfall.functions.text import WHITESPACE
from landfall.operators.cleaning import (
    ARRIVAL_COLUMNS,
    CODE_COLUMNS,
    COUNTRY_BLOCKLIST,
    INT_COLUMNS,
    MEXICO_LABEL,
    PORT_BLOCKLIST,
)

_DECIMAL = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"
_WS = WHITESPACE.replace("'", "''")


def to_float_sql(v: str) -> str:
    return f"(CASE WHEN regexp_full_match({v}, '{_DECIMAL}') THEN try_cast(trim({v}) AS DOUBLE) END)"


def to_int_sql(v: str) -> str:
    return f"try_cast(trunc({to_float_sql(v)}) AS INTEGER)"


def to_code_sql_text(v: str) -> str:
    return f"CAST({to_int_sql(v)} AS VARCHAR)"


def sas_date_sql(v: str) -> str:
    n = to_int_sql(v)
    return (
        f"(CASE WHEN {n} BETWEEN -715509 AND 2936549 AND {n} <> 0 "
        f"THEN CAST(DATE '1960-01-01' + {n} AS DATE) END)"
    )


def lenient_date_sql(v: str, layout: str) -> str:
    m, d, y = r"(1[0-2]|0[1-9]|[1-9])", r"(3[01]|[12]\d|0[1-9]|[1-9])", r"(\d{4})"
    if layout == "ymd":
        pat, yi, mi, di = f"^{y}{m}{d}$", 1, 2, 3
    else:
        pat, yi, mi, di = f"^{m}{d}{y}$", 3, 1, 2
    yy = f"regexp_extract({v}, '{pat}', {yi})"
    mm = f"regexp_extract({v}, '{pat}', {mi})"
    dd = f"trim(regexp_extract({v}, '{pat}', {di}))"
    return (
        f"(CASE WHEN regexp_full_match({v}, '{pat}') AND {yy} <> '0000' "
        f"THEN try_cast({yy} || '-' || lpad({mm}, 2, '0') || '-' || lpad({dd}, 2, '0') AS DATE) END)"
    )


def strip_sql(v: str) -> str:
    return f"trim({v}, '{_WS}')"


def unquote_sql(v: str) -> str:
    return strip_sql(f"replace({v}, '''', '')")


def arrival_sql(name: str) -> str:
    if name in INT_COLUMNS:
        return to_int_sql(name)
    if name in CODE_COLUMNS:
        return f"CAST({to_int_sql(name)} AS VARCHAR)"
    if name in ("arrdate", "depdate"):
        return sas_date_sql(name)
    if name == "dtadfile":
        return lenient_date_sql(name, "ymd")
    if name == "dtaddto":
        return lenient_date_sql(name, "mdy")
    if name == "gender":
        return "(CASE WHEN gender = 'X' THEN 'NA' ELSE gender END)"
    return name


def clean_arrivals_sql(carry: tuple[str, ...] = (), source: str = "i94_arrivals") -> str:
    cols = ", ".join(list(carry) + [f"{arrival_sql(c)} AS {c}" for c in ARRIVAL_COLUMNS])
    return (
        f"SELECT * FROM (SELECT {cols} FROM {source}) "
        "WHERE depdate IS NULL OR arrdate <= depdate"
    )


# The fact builder's output over the raw arrival exports.
CLEAN_ARRIVALS_SQL = clean_arrivals_sql()


def _pairs(file_name: str, sep: str) -> str:
    return (
        f"SELECT string_split(line, '{sep}')[1] AS code, "
        f"CASE WHEN len(string_split(line, '{sep}')) > 1 THEN string_split(line, '{sep}')[2] END AS label "
        f"FROM code_list_lines WHERE file_name = '{file_name}' AND line <> ''"
    )


def _blocked(label: str, terms) -> str:
    return " OR ".join(f"contains(lower({label}), '{t}')" for t in terms)


def clean_countries_sql(file_name: str = "countries_codes.txt") -> str:
    name = f"replace({unquote_sql('label')}, '{MEXICO_LABEL}', 'MEXICO')"
    return (
        f"SELECT * FROM (SELECT {strip_sql('code')} AS country_code, {name} AS country_name "
        f"FROM ({_pairs(file_name, '=')})) "
        f"WHERE country_name IS NOT NULL AND NOT ({_blocked('country_name', COUNTRY_BLOCKLIST)})"
    )


def clean_states_sql(file_name: str = "us_states.txt") -> str:
    return (
        f"SELECT {unquote_sql('code')} AS state_code, {unquote_sql('label')} AS state_name "
        f"FROM ({_pairs(file_name, '=')})"
    )


def _port_pairs_sql(file_name: str) -> str:
    return (
        f"SELECT * FROM (SELECT {unquote_sql('code')} AS port_code, {unquote_sql('label')} AS label "
        f"FROM ({_pairs(file_name, '=')})) "
        f"WHERE label IS NOT NULL AND NOT ({_blocked('label', PORT_BLOCKLIST)})"
    )


def clean_ports_sql(file_name: str = "ports.txt") -> str:
    city = strip_sql("string_split(label, ',')[1]")
    state = strip_sql("CASE WHEN len(string_split(label, ',')) > 1 THEN string_split(label, ',')[2] END")
    return (
        f"SELECT * FROM (SELECT port_code, {city} AS port_city, {state} AS port_state "
        f"FROM ({_port_pairs_sql(file_name)})) WHERE length(port_state) = 2"
    )


def clean_ports_last_comma_sql(file_name: str = "ports.txt") -> str:
    return (
        "SELECT port_code, "
        "CASE WHEN strpos(label, ',') > 0 THEN regexp_extract(label, '^(.*),([^,]*)$', 1) ELSE label END AS port_city, "
        "CASE WHEN strpos(label, ',') > 0 THEN regexp_extract(label, '^(.*),([^,]*)$', 2) END AS port_state "
        f"FROM ({_port_pairs_sql(file_name)})"
    )


CLEAN_COUNTRIES_SQL = clean_countries_sql()
CLEAN_STATES_SQL = clean_states_sql()
CLEAN_PORTS_SQL = clean_ports_sql()
CLEAN_PORTS_LAST_COMMA_SQL = clean_ports_last_comma_sql()
CLEAN_ARRIVAL_MODES_SQL = (
    f"SELECT {strip_sql('code')} AS arrival_mode_code, {unquote_sql('label')} AS arrival_mode_type "
    f"FROM ({_pairs('modes.txt', '=')})"
)
CLEAN_VISA_INTENTS_SQL = (
    f"SELECT {strip_sql('code')} AS visa_intents_code, {strip_sql('label')} AS visa_intents_type "
    f"FROM ({_pairs('visa_intents_types.txt', '=')})"
)
CLEAN_VISA_TYPES_SQL = (
    f"SELECT {strip_sql('code')} AS visa_code, {strip_sql('label')} AS visa_type "
    f"FROM ({_pairs('visa_types.txt', '|')})"
)


def city_summary_rows_sql(file_name: str = "us-cities-demographics.csv") -> str:
    return (
        f"SELECT city, {to_float_sql('median_age')} AS median_age, "
        f"{to_int_sql('male_population')} AS male_pop, {to_int_sql('female_population')} AS female_pop, "
        f"{to_int_sql('total_population')} AS total_pop, {to_int_sql('number_of_veterans')} AS num_vets, "
        f"{to_int_sql('foreign_born')} AS foreign_born, {to_float_sql('average_household_size')} AS avg_household_size, "
        f"state_code FROM city_demographics WHERE file_name = '{file_name}'"
    )


def clean_city_summary_sql(file_name: str = "us-cities-demographics.csv") -> str:
    return f"SELECT DISTINCT * FROM ({city_summary_rows_sql(file_name)})"


def clean_city_race_sql(file_name: str = "us-cities-demographics.csv") -> str:
    return (
        f"SELECT state_code, city, race, {to_int_sql('count')} AS count "
        f"FROM city_demographics WHERE file_name = '{file_name}'"
    )


CLEAN_CITY_SUMMARY_SQL = clean_city_summary_sql()
CLEAN_CITY_RACE_SQL = clean_city_race_sql()

# The cleaned star tables as common table expressions, for composing.
STAR_CTES = {
    "clean_arrivals": CLEAN_ARRIVALS_SQL,
    "clean_countries": CLEAN_COUNTRIES_SQL,
    "clean_states": CLEAN_STATES_SQL,
    "clean_ports": CLEAN_PORTS_SQL,
    "clean_arrival_modes": CLEAN_ARRIVAL_MODES_SQL,
    "clean_visa_intents": CLEAN_VISA_INTENTS_SQL,
    "clean_visa_types": CLEAN_VISA_TYPES_SQL,
    "clean_city_summary": CLEAN_CITY_SUMMARY_SQL,
    "clean_city_race": CLEAN_CITY_RACE_SQL,
}


def with_star(body: str, *names: str) -> str:
    """``body`` preceded by the named cleaned tables as CTEs."""
    ctes = ",\n".join(f"{n} AS ({STAR_CTES[n]})" for n in names)
    return f"WITH {ctes}\n{body}"

"""Column rules on hand-made edge cases and against Python's own parsers."""

from __future__ import annotations

import csv
import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from landfall.functions import lenient_date, sas_date, to_code, to_int, unquote
from landfall.functions.csvline import csv_fields_sql, well_formed_sql
from landfall.operators import cleaning


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr).collect()]


def test_lenient_integers(spark):
    got = one_col(spark, ["2016.0", "2016.7", "-3.9", "abc", "", "NaN", "3000000000", None, " 12 "], to_int("v"))
    assert got == [2016, 2016, -3, None, None, None, None, None, 12]
    assert one_col(spark, ["101.0", "7d", "0x10"], to_code("v")) == ["101", None, None]


def test_sas_dates(spark):
    got = one_col(spark, ["20545.0", "0.0", "3000000", "-715509", "2936549.0", "-715510"], sas_date("v"))
    assert got == [dt.date(2016, 4, 1), None, None, dt.date(1, 1, 1), dt.date(9999, 12, 31), None]


def test_year_first_dates(spark):
    got = one_col(spark, ["20160401", "201641", "20160230", "20160401.0", "00000101", "2016-4-1"],
                  lenient_date("v", "ymd"))
    assert got == [dt.date(2016, 4, 1), dt.date(2016, 4, 1), None, None, None, None]


def test_month_first_dates(spark):
    got = one_col(spark, ["10292016", "1012016", "12319999", "D/S", "00000000", "02302016", "1 52016"],
                  lenient_date("v", "mdy"))
    assert got == [dt.date(2016, 10, 29), dt.date(2016, 10, 1), dt.date(9999, 12, 31), None, None, None, None]


def _strptime(text: str, fmt: str):
    if " " in text:  # Python takes a blank for a leading zero
        return None
    try:
        return dt.datetime.strptime(text, fmt).date()
    except ValueError:
        return None


digit_text = st.text(alphabet="0123456789 ", min_size=5, max_size=9)


@settings(max_examples=60, deadline=None)
@given(st.lists(digit_text, min_size=1, max_size=40))
def test_lenient_dates_agree_with_strptime(spark, values):
    ymd = one_col(spark, values, lenient_date("v", "ymd"))
    mdy = one_col(spark, values, lenient_date("v", "mdy"))
    assert ymd == [_strptime(v, "%Y%m%d") for v in values]
    assert mdy == [_strptime(v, "%m%d%Y") for v in values]


def test_unquote_strips_tabs_and_inner_apostrophes(spark):
    got = one_col(spark, ["\t'COTE D'IVOIRE' ", None, "  'A' "], unquote("v"))
    assert got == ["COTE DIVOIRE", None, "A"]


def test_ports_and_countries_edge_cases(spark):
    # Made-up code-list lines.
    lines = spark.createDataFrame(
        [("'ALC' = 'ALCAN , AK  '",), ("'NOC' = 'NOCOMMA'",), ("'RIO' = 'RIO, BRAZIL'",),
         ("'TER' = 'A, TERMINAL, AB'",), ("'UNK' = 'UNKNOWN, AA'",)], "line string")
    ports = [tuple(r) for r in cleaning.clean_ports(lines).collect()]
    assert ports == [("ALC", "ALCAN", "AK")]
    last = {r.port_code: (r.port_city, r.port_state) for r in cleaning.clean_ports_last_comma(lines).collect()}
    assert last["TER"] == ("A, TERMINAL", " AB") and last["NOC"] == ("NOCOMMA", None)
    countries = spark.createDataFrame(
        [("  101 = 'ALBANIA'",), ("582 =  'MEXICO Air Sea, and Not Reported (I-94, no land arrivals)'",),
         ("999 = 'INVALID: X'",), ("998 = 'Collapsed (Y)'",), ("997 = 'No Country Code (997)'",)], "line string")
    got = sorted(tuple(r) for r in cleaning.clean_countries(countries).collect())
    assert got == [("101", "ALBANIA"), ("582", "MEXICO")]
    intents = spark.createDataFrame([("1 = 'Business'",)], "line string")
    assert cleaning.clean_visa_intents(intents).first().visa_intents_type == "'Business'"


def test_departure_order_filter(spark):
    rows = [("1.0", "2.0"), ("2.0", "2.0"), ("1.0", None), (None, None), ("3.0", "2.0"), (None, "2.0")]
    raw = spark.createDataFrame(rows, "arrdate string, depdate string")
    for c in cleaning.ARRIVAL_COLUMNS:
        if c not in raw.columns:
            raw = raw.withColumn(c, F.lit("1.0" if c in ("i94yr", "i94mon", "cicid") else None).cast("string"))
    kept = cleaning.clean_arrivals(raw).count()
    assert kept == 4


line_field = st.one_of(
    st.text(alphabet='ab ,"x', max_size=6),
    st.text(alphabet="ab x", max_size=5),
)


@settings(max_examples=80, deadline=None)
@given(st.lists(st.lists(line_field, min_size=1, max_size=5), min_size=1, max_size=20))
def test_csv_lines_agree_with_python_csv(spark, table):
    lines = []
    for fields in table:
        parts = []
        for f in fields:
            parts.append('"' + f.replace('"', '""') + '"' if ("," in f or '"' in f) else f)
        lines.append(",".join(parts))
    df = spark.createDataFrame([(ln,) for ln in lines], "line string")
    got = df.select(
        F.expr(well_formed_sql("line")).alias("ok"), F.expr(csv_fields_sql("line")).alias("f")
    ).collect()
    for ln, fields, r in zip(lines, table, got):
        if ln == "":
            assert not r.ok
            continue
        assert r.ok, ln
        want = next(csv.reader([ln], strict=True))
        assert [v if v is not None else "" for v in r.f] == want == fields


def test_malformed_lines(spark):
    # Made-up broken update lines: open quote, text after a closing quote, empty.
    bad = ['1.0,"2016.0,8.0', '"a"b,c', ""]
    good = ['a"b,c', '"",x']
    df = spark.createDataFrame([(v,) for v in bad + good], "line string")
    flags = [r[0] for r in df.select(F.expr(well_formed_sql("line"))).collect()]
    assert flags == [False, False, False, True, True]


def test_very_long_quoted_field(spark):
    # A made-up update line whose middle field is several hundred thousand characters.
    field = "x, \"\"y\"\" " * 50000
    line = "a,\"" + field + "\",b"
    row = spark.createDataFrame([(line,)], "line string").select(
        F.expr(well_formed_sql("line")).alias("ok"), F.expr(csv_fields_sql("line")).alias("f")
    ).first()
    assert row.ok and row.f[0] == "a" and row.f[2] == "b"
    assert row.f[1] == field.replace('""', '"')

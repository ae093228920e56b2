"""File round trips: exports by header, demographics, sinks, tolerant and strict loads."""

from __future__ import annotations

import os
import tempfile

import pytest

from landfall.plans import file_loads as FL
from landfall.sources.code_lists import split_pairs
from tests.conftest import assert_same_rows, data_root, duck_for


@pytest.fixture()
def tmp(scratch_dir):
    return tempfile.mkdtemp(dir=scratch_dir)


def write_text(path: str, text: str) -> str:
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def _bad_lines(n: int) -> str:
    good = "".join(f"{i}.0|2016|ABC\n" for i in range(5))
    bad = "".join(f"{i}.0|notanumber|ABC\n" for i in range(n))
    return "cicid|i94yr|i94port\n" + good + bad + "|2016|ABC\n" + "1.0|2016|ABCD\n"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_route_source_files(spark, scale):
    root = data_root(scale)
    assert_same_rows(FL.route_source_files(spark, root), duck_for(root), FL.ROUTE_SOURCE_FILES_SQL)


def test_strict_load_dimensions(spark, tmp):
    root = data_root("odd")
    got = FL.strict_load_dimensions(spark, root, target=tmp)
    assert_same_rows(got, duck_for(root), FL.STRICT_LOAD_DIMENSIONS_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fact_file_round_trip(spark, tmp, scale):
    root = data_root(scale)
    got = FL.fact_file_round_trip(spark, root, target=tmp)
    assert_same_rows(got, duck_for(root), FL.FACT_FILE_ROUND_TRIP_SQL)

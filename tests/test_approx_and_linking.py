"""Approximate summaries within their error bounds; linking against union-find."""

from __future__ import annotations

import pytest

from landfall.plans import approx as AP
from landfall.plans.linking import LINK_ADMISSIONS_BY_SERVICE_NUMBER_SQL, link_admissions_by_service_number
from landfall.plans.sql_text import CLEAN_ARRIVALS_SQL
from tests.conftest import assert_same_rows, data_root, duck_for


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_admissions_within_five_percent(spark, scale):
    root = data_root(scale)
    exact = dict(duck_for(root).execute(
        f"SELECT i94port, count(DISTINCT admnum) FROM ({CLEAN_ARRIVALS_SQL}) "
        "WHERE i94port IS NOT NULL AND admnum IS NOT NULL GROUP BY 1").fetchall())
    got = {r.i94port: r.distinct_admissions for r in AP.approx_distinct_admissions_by_port(spark, root).collect()}
    assert set(got) == set(exact)
    for port, n in exact.items():
        assert abs(got[port] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stay_quantiles_within_bounds(spark, scale):
    root = data_root(scale)
    stays = duck_for(root).execute(
        f"SELECT visatype, depdate - arrdate FROM ({CLEAN_ARRIVALS_SQL}) "
        "WHERE arrdate IS NOT NULL AND depdate IS NOT NULL").fetchall()
    groups: dict = {}
    for v, d in stays:
        groups.setdefault(v, []).append(d)
    got = {r.visatype: r for r in AP.approx_stay_quantiles_by_visa(spark, root).collect()}
    assert set(got) == set(groups)
    for v, values in groups.items():
        values.sort()
        n = len(values)
        assert got[v].trips == n
        for q, est in ((0.5, got[v].median_stay_days), (0.9, got[v].p90_stay_days)):
            exact_rank = next(i for i in range(n) if (i + 1) >= q * n)
            exact = values[exact_rank]
            ranks = [i for i, x in enumerate(values) if x == est]
            assert ranks, (v, q, est)
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1
            assert abs(est - exact) <= 0.1 * abs(exact) + 1e-9 or est == exact


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_ports_bounds(spark, scale):
    root = data_root(scale)
    rows = duck_for(root).execute(
        f"SELECT i94port, count(*) / sum(count(*)) OVER () FROM ({CLEAN_ARRIVALS_SQL}) "
        "WHERE i94port IS NOT NULL GROUP BY 1").fetchall()
    exact = dict(rows)
    got = {r.i94port: r.share for r in AP.approx_heavy_ports(spark, root).collect()}
    for port, share in exact.items():
        if share >= 0.01:
            assert port in got
        if share < 0.005:
            assert port not in got
    for port, share in got.items():
        assert abs(share - exact[port]) <= 0.002


def union_find_groups(pairs):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_ins = {}
    for adm, ins in pairs:
        parent.setdefault(adm, adm)
        if ins is not None:
            if ins in by_ins:
                a, b = find(adm), find(by_ins[ins])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                by_ins[ins] = adm
    groups = {}
    for a in parent:
        groups.setdefault(find(a), []).append(a)
    out = {}
    for members in groups.values():
        least = min(members)
        for m in members:
            out[m] = (least, len(members))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_linking_matches_union_find(spark, scale):
    root = data_root(scale)
    pairs = duck_for(root).execute(
        f"SELECT admnum, insnum FROM ({CLEAN_ARRIVALS_SQL}) WHERE admnum IS NOT NULL").fetchall()
    want = union_find_groups(pairs)
    got = {r.admnum: (r.group_admnum, r.group_size) for r in link_admissions_by_service_number(spark, root).collect()}
    assert got == want
    assert any(size > 1 for _, size in want.values())


def test_linking_chain_of_made_up_numbers(spark):
    # Made-up admission and service numbers forming one long chain.
    rows = [(f"A{i:03d}", f"S{i // 2}") for i in range(40)] + [(f"A{i:03d}", f"S{(i + 1) // 2}") for i in range(40)]
    from landfall.operators.graph import min_label_components
    labels = min_label_components(spark.createDataFrame(rows, "admnum string, insnum string"), "admnum", "insnum")
    assert {r.label for r in labels.collect()} == {"A000"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_linking_matches_sql(spark, scale):
    root = data_root(scale)
    assert_same_rows(link_admissions_by_service_number(spark, root), duck_for(root),
                     LINK_ADMISSIONS_BY_SERVICE_NUMBER_SQL)

"""Update-feed parsing, rejects, staging and merges against SQL statements."""

from __future__ import annotations

import pytest

from landfall.plans import feed as FD
from tests.conftest import assert_same_rows, data_root, duck_for

CASES = [
    (FD.parse_feed_lines, FD.PARSE_FEED_LINES_SQL),
    (FD.feed_line_rejects, FD.FEED_LINE_REJECTS_SQL),
    (lambda s, r: FD.stage_feed_arrivals(s, r, max_errors=FD.UNLIMITED), FD.STAGE_FEED_ARRIVALS_SQL),
    (FD.append_feed_arrivals, FD.APPEND_FEED_ARRIVALS_SQL),
    (FD.upsert_fact_rows, FD.UPSERT_FACT_FROM_FEED_SQL),
    (FD.feed_changes_by_file, FD.FEED_CHANGES_BY_FILE_SQL),
    (FD.incremental_refresh_rows, FD.INCREMENTAL_DAILY_REFRESH_SQL),
]
IDS = ["parse", "rejects", "stage", "append", "upsert", "changes", "refresh"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_feed_query_matches_sql(spark, scale, query, sql):
    root = data_root(scale)
    assert_same_rows(query(spark, root), duck_for(root), sql)


def test_budget_is_enforced(spark):
    root = data_root("sf0.01")
    n = duck_for(root).execute(f"SELECT count(*) FROM ({FD.FEED_LINE_REJECTS_SQL})").fetchall()[0][0]
    assert n > 0
    FD.stage_feed_arrivals(spark, root, max_errors=n)
    with pytest.raises(FD.ErrorBudgetExceeded):
        FD.stage_feed_arrivals(spark, root, max_errors=n - 1)

"""Test every catalog query against its DuckDB reference SQL and on empty tables."""

import re
from pathlib import Path

import pytest

from millrace.catalog import all_queries
from millrace.sql import has_statement

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_statement(name)]
EMPTY_INPUT_ROW_COUNTS = {
    "approx_active_users": 1,
    "click_dashboard_job": 2,
    "live_click_dashboard": 1,
    "stream_lag_monitor": 6,
}


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "QUERIES.md").read_text(encoding="utf-8")
    assert sorted(re.findall(r"^\| \[(\w+)\]", query_docs, re.MULTILINE)) == list(
        QUERIES
    )

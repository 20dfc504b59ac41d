"""Test the exact corpus queries against their reference SQL."""

from __future__ import annotations

import pytest

from tests.compare import assert_matches_sql
from tripledger.llm import expected, queries

EXPECTED_SQL_BY_QUERY = {
    queries.near_copy_groups: expected.NEAR_COPY_GROUPS_SQL,
    queries.repeated_passages: expected.REPEATED_PASSAGES_SQL,
    queries.common_lines: expected.COMMON_LINES_SQL,
}


@pytest.mark.parametrize(
    "query", EXPECTED_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(spark, sample_data, query):
    sql = f"WITH documents AS (FROM '{sample_data}/documents.parquet') FROM ({EXPECTED_SQL_BY_QUERY[query]})"
    assert_matches_sql(query(spark, sample_data), sample_data, sql)

"""Check that each query with a reference SQL statement returns the same rows as that SQL."""

import sys

import pytest

from leadloom.cli import get_available_queries
from tests.helpers import assert_matches_sql, configured

QUERIES_WITH_SQL = {
    name: (query, sql)
    for name, query in get_available_queries().items()
    if (sql := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None))
}


@pytest.mark.parametrize("folder", ["odd", "small"], indirect=True)
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, name, folder):
    query, sql = QUERIES_WITH_SQL[name]
    assert_matches_sql(query(spark, folder), folder, sql)


@pytest.mark.parametrize("name", ["user_scores", "metro_lookup"])
def test_query_matches_reference_sql_with_auto_broadcast_disabled(spark, odd, name):
    query, sql = QUERIES_WITH_SQL[name]
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_sql(query(spark, odd), odd, sql)

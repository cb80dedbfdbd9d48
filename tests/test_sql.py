"""Ad-hoc SQL: placeholders, query-only execution, Spark's errors."""

from __future__ import annotations

import pytest

from ledgerflow import jobs
from ledgerflow.plans.sql import QueryError, adhoc_sql, bind_placeholders


def test_placeholders_become_view_names():
    assert bind_placeholders("SELECT * FROM delta_scan('{transactions}')") == "SELECT * FROM transactions"
    assert bind_placeholders("FROM '{accounts}' a JOIN {transactions} t") == "FROM accounts a JOIN transactions t"
    assert bind_placeholders("SELECT '{x}'") == "SELECT '{x}'"


def test_example_query_keeps_its_order(spark, small):
    rows = jobs.adhoc_sql(spark, small).collect()
    totals = [r.total for r in rows if r.total is not None]
    assert totals == sorted(totals)


def test_only_queries_run(spark, small):
    jobs.register_cleansed_views(spark, small)
    with pytest.raises(QueryError):
        adhoc_sql(spark, "DROP VIEW transactions")
    assert adhoc_sql(spark, "SELECT count(*) AS n FROM {transactions};").first().n > 0


def test_engine_errors_keep_the_message(spark, small):
    jobs.register_cleansed_views(spark, small)
    with pytest.raises(QueryError, match="no_such_column"):
        adhoc_sql(spark, "SELECT no_such_column FROM transactions")


def test_ctes_and_joins(spark, small):
    jobs.register_cleansed_views(spark, small)
    df = adhoc_sql(spark, """
        WITH spend AS (SELECT account_id, sum(amount) AS s FROM {transactions} GROUP BY account_id)
        SELECT a.name, s.s FROM spend s JOIN {accounts} a ON a.id = s.account_id ORDER BY s.s LIMIT 3""")
    assert len(df.collect()) == 3


def test_sql_functions(spark, small):
    from ledgerflow.plans.sql import AMOUNT_BAND_FUNCTION, define_sql_function

    jobs.register_cleansed_views(spark, small)
    define_sql_function(spark, AMOUNT_BAND_FUNCTION)
    bands = {r.b for r in adhoc_sql(spark, "SELECT DISTINCT amount_band(amount) AS b FROM transactions").collect()}
    assert bands <= {"0-10", "10-50", "50-200", "200-1000", "1000+", None}
    with pytest.raises(QueryError):
        define_sql_function(spark, "DROP VIEW transactions")

"""Ad-hoc Spark SQL over the ``transactions`` and ``accounts`` views.

Users may write table placeholders: ``{transactions}`` and ``{accounts}``,
bare, quoted, or as the argument of a scan call such as
``delta_scan('{transactions}')``; each becomes the view name.  The text runs
as a subquery, so only queries run: ordering and common table expressions
are kept, while statements such as ``DROP`` or ``INSERT`` fail to parse.
Engine errors come back as :class:`QueryError` with Spark's message.  There
is no row cap; the caller decides how many rows to fetch or writes them out.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

VIEW_NAMES = ("transactions", "accounts")
_NAMES = "|".join(VIEW_NAMES)
_SCAN_CALL = re.compile(r"\b[A-Za-z_][A-Za-z0-9_]*\(\s*'\{(" + _NAMES + r")\}'\s*\)")
_PLACEHOLDER = re.compile(r"'?\{(" + _NAMES + r")\}'?")


class QueryError(Exception):
    """A user query that Spark rejected; the message is Spark's."""


def bind_placeholders(sql: str) -> str:
    """Replace table placeholders (and scan calls around them) by view names."""
    return _PLACEHOLDER.sub(r"\1", _SCAN_CALL.sub(r"\1", sql))


def adhoc_sql(spark: SparkSession, sql: str, args: dict | None = None) -> DataFrame:
    """Run a user's query; raise :class:`QueryError` with Spark's message."""
    text = bind_placeholders(sql).strip()
    while text.endswith(";"):
        text = text[:-1].rstrip()
    try:
        df = spark.sql(f"SELECT * FROM (\n{text}\n) AS user_query", args=args)
        df.schema
        return df
    except PySparkException as err:
        raise QueryError(str(err)) from err


_CREATE_FUNCTION = re.compile(r"^\s*CREATE\s+(OR\s+REPLACE\s+)?TEMPORARY\s+FUNCTION\s", re.IGNORECASE)


def define_sql_function(spark: SparkSession, ddl: str) -> None:
    """Register a reusable SQL function (a macro) for later ad-hoc queries.

    Only ``CREATE [OR REPLACE] TEMPORARY FUNCTION ... RETURN ...`` is run;
    any other statement is refused.
    """
    text = ddl.strip().rstrip(";")
    if not _CREATE_FUNCTION.match(text):
        raise QueryError("only CREATE [OR REPLACE] TEMPORARY FUNCTION statements are accepted")
    try:
        spark.sql(text)
    except PySparkException as err:
        raise QueryError(str(err)) from err


class SqlFunction(NamedTuple):
    """A function that a user defines: its name, its arguments with types, and a SQL expression."""

    name: str
    arguments: str
    expression: str


def query_with_functions(spark: SparkSession, sql: str, functions: list[SqlFunction]) -> DataFrame:
    """Run a user's query that may call ``functions``; each of these may call those before it.

    ``spark`` should be a session of its own, as the functions last as long as
    the session does.
    """
    for function in functions:
        define_sql_function(
            spark, f"CREATE OR REPLACE TEMPORARY FUNCTION {function.name}({function.arguments}) RETURN {function.expression}")
    return adhoc_sql(spark, sql)


SAVED_SHARE = SqlFunction("saved_share", "inflow DOUBLE, outflow DOUBLE", "(inflow + outflow) / nullif(inflow, 0)")

SAVINGS_BY_MONTH_EXAMPLE = """
SELECT month, inflow, outflow, saved_share(inflow, outflow) AS saved
FROM (
  SELECT CAST(trunc(date, 'month') AS DATE) AS month,
         CAST(coalesce(sum(CAST(amount AS DECIMAL(38,12))) FILTER (WHERE amount >= 0), 0) AS DOUBLE) AS inflow,
         CAST(coalesce(sum(CAST(amount AS DECIMAL(38,12))) FILTER (WHERE amount < 0), 0) AS DOUBLE) AS outflow
  FROM {transactions} WHERE date IS NOT NULL GROUP BY 1
)
"""

# A reusable band of absolute amounts, as a SQL function users can call.
AMOUNT_BAND_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION amount_band(a DOUBLE) RETURNS STRING
RETURN CASE WHEN abs(a) >= 1000 THEN '1000+' WHEN abs(a) >= 200 THEN '200-1000'
            WHEN abs(a) >= 50 THEN '50-200' WHEN abs(a) >= 10 THEN '10-50'
            WHEN abs(a) >= 0 THEN '0-10' END
"""

# Example queries, in the dialect users write.
SPENDING_BY_CATEGORY_EXAMPLE = """
SELECT category, SUM(amount) AS total
FROM delta_scan('{transactions}')
GROUP BY category
ORDER BY total
"""

TRANSACTIONS_WITH_ACCOUNT_NAME_EXAMPLE = """
SELECT t.date, t.description, t.amount, t.category, a.name AS account_name
FROM {transactions} t JOIN {accounts} a ON t.account_id = a.id
"""

# Reference SQL (DuckDB, after the cleansed common table expressions): the
# CSV export of TRANSACTIONS_WITH_ACCOUNT_NAME_EXAMPLE, read back as text.
EXPORT_QUERY_CSV_SQL = r"""
SELECT strftime(t.date, '%Y-%m-%d') AS date, t.description,
       regexp_replace(regexp_replace(CAST(CAST(t.amount AS DECIMAL(38,10)) AS VARCHAR), '0+$', ''), '\.$', '')
         AS amount,
       t.category, a.name AS account_name
FROM transactions t JOIN accounts a ON t.account_id = a.id
"""

# Reference SQL (DuckDB, after the cleansed common table expressions): the savings of SAVINGS_BY_MONTH_EXAMPLE.
QUERY_WITH_OWN_FUNCTIONS_SQL = """
, months AS (
  SELECT CAST(date_trunc('month', date) AS DATE) AS month,
         CAST(coalesce(sum(CAST(amount AS DECIMAL(38,12))) FILTER (WHERE amount >= 0), 0) AS DOUBLE) AS inflow,
         CAST(coalesce(sum(CAST(amount AS DECIMAL(38,12))) FILTER (WHERE amount < 0), 0) AS DOUBLE) AS outflow
  FROM transactions WHERE date IS NOT NULL GROUP BY 1
)
SELECT *, CASE WHEN inflow <> 0 THEN (inflow + outflow) / inflow END AS saved FROM months
"""

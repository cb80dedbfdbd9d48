"""Every version of each fetched transaction, kept from run to run.

Banks revise transactions: a pending one is posted, an amount or description
changes.  The history table holds one row for each version, written by the run
in which the version begins.  Adding a run compares its transactions with the
versions in force and appends only what is new, so it costs as much as the run
and the table's ids, whatever the number of versions.  Nothing is rewritten: a
version ends where the next one of its id begins.

A run that is added again finds its own versions in force and appends nothing.
That also finishes a run whose first attempt was cut off halfway.  Runs must be
added in the order of their start.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.plans.refresh import FETCHED_TRANSACTIONS_CTE_SQL

# What makes a version: a change in any of these begins a new one.
TRACKED = {
    "account_id": "string", "date": "date", "amount": "double", "description": "string", "category": "string",
    "type": "string", "status": "string",
}
_STORED = ", ".join(["id string", *(f"{name} {kind}" for name, kind in TRACKED.items()), "changed array<string>", "valid_from string"])


def stored_versions(spark: SparkSession, path: str) -> DataFrame:
    """The versions written so far, each with the run in which it begins."""
    try:
        return spark.read.schema(_STORED).parquet(path)
    except AnalysisException:  # no run has been added yet
        return spark.createDataFrame([], _STORED)


def add_run(fetched: DataFrame, path: str, run: str) -> None:
    """Append the versions that begin in ``run``.

    ``fetched`` has the run's transactions with ``page`` and ``position``.  Of
    several rows for an id the one on the highest page, then position, then
    account counts; rows without id are left out.
    """
    tracked = F.struct(*TRACKED)
    newest = (
        fetched.where("id is not null").groupBy("id")
        .agg(F.max(F.struct("page", "position", "account_id", tracked.alias("now")))["now"].alias("now")))
    in_force = (
        stored_versions(fetched.sparkSession, path).where(F.col("valid_from") <= run).groupBy("id")
        .agg(F.max(F.struct("valid_from", tracked.alias("before")))["before"].alias("before")))
    differs = lambda name: F.when(~F.col(f"now.{name}").eqNullSafe(F.col(f"before.{name}")), F.lit(name))
    changed = F.when(F.col("before").isNull(), F.array().cast("array<string>")).otherwise(
        F.array_compact(F.array(*map(differs, sorted(TRACKED)))))
    (newest.join(in_force, "id", "left").withColumn("changed", changed)
     .where(F.col("before").isNull() | (F.size("changed") > 0))
     .select("id", "now.*", "changed", F.lit(run).alias("valid_from"))
     .write.mode("append").partitionBy("valid_from").parquet(path))


def transaction_history(spark: SparkSession, path: str) -> DataFrame:
    """All versions with the runs in which they begin (``valid_from``) and end (``valid_to``, null while in force)."""
    next_of_id = F.lead("valid_from").over(Window.partitionBy("id").orderBy("valid_from"))
    return stored_versions(spark, path).select("id", "valid_from", next_of_id.alias("valid_to"), *TRACKED, "changed")


# Reference SQL (DuckDB, after the cleansed common table expressions).
TRANSACTION_HISTORY_SQL = FETCHED_TRANSACTIONS_CTE_SQL + """
, once AS (
  SELECT * FROM fetched WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY run_started_at, id ORDER BY page DESC, position DESC, account_id DESC) = 1
), compared AS (
  SELECT *, lag(run_started_at) OVER w IS NULL AS is_first, list_filter([
    CASE WHEN account_id IS DISTINCT FROM lag(account_id) OVER w THEN 'account_id' END,
    CASE WHEN amount IS DISTINCT FROM lag(amount) OVER w THEN 'amount' END,
    CASE WHEN category IS DISTINCT FROM lag(category) OVER w THEN 'category' END,
    CASE WHEN date IS DISTINCT FROM lag(date) OVER w THEN 'date' END,
    CASE WHEN description IS DISTINCT FROM lag(description) OVER w THEN 'description' END,
    CASE WHEN status IS DISTINCT FROM lag(status) OVER w THEN 'status' END,
    CASE WHEN type IS DISTINCT FROM lag(type) OVER w THEN 'type' END], lambda x: x IS NOT NULL) AS differences
  FROM once WINDOW w AS (PARTITION BY id ORDER BY run_started_at)
)
SELECT id, run_started_at AS valid_from, lead(run_started_at) OVER (PARTITION BY id ORDER BY run_started_at) AS valid_to,
       account_id, date, amount, description, category, type, status,
       CASE WHEN is_first THEN CAST([] AS VARCHAR[]) ELSE differences END AS changed
FROM compared WHERE is_first OR len(differences) > 0
"""

"""Account-level views: joins of transactions to accounts, and rankings.

Transactions are aggregated per account *before* they meet the accounts
table, so joins see one row per account on both sides.  The one join that
keeps transaction rows (:func:`transactions_with_account`) is a plain
equi-join: Spark broadcasts the accounts side only when its measured size
is under the broadcast threshold, and adaptive execution splits the
partition of a hot account otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.config import checkpoint_dir
from ledgerflow.functions.columns import MONEY_DECIMAL, money_sum


def transactions_with_account(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each transaction paired with every account row of its account id."""
    acc = accounts.where(F.col("id").isNotNull()).select(
        F.col("id").alias("_acc_id"),
        F.col("name").alias("account_name"),
        F.col("type").alias("account_type"),
        "subtype",
        "owner",
    )
    tx = transactions.where(F.col("account_id").isNotNull()).select("id", "date", "amount", "category", "account_id")
    return tx.join(acc, tx["account_id"] == acc["_acc_id"]).select(
        "id", "date", "amount", "category", "account_id", "account_name", "account_type", "subtype", "owner"
    )


def _account_ids(accounts: DataFrame) -> DataFrame:
    return accounts.where(F.col("id").isNotNull()).select(F.col("id").alias("account_id")).distinct()


def account_activity(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every account with its transaction count, first/last date and net."""
    activity = transactions.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        money_sum("amount").alias("net"),
    )
    return _account_ids(accounts).join(activity, "account_id", "left").select(
        "account_id",
        F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions"),
        "first_date",
        "last_date",
        "net",
    )


def dormant_accounts(transactions: DataFrame, accounts: DataFrame, since: dt.date | str | None = None) -> DataFrame:
    """Accounts with no transaction on or after ``since`` (or none at all)."""
    per_account = transactions.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.max("date").alias("last_date"),
        (F.max(F.col("date") >= F.lit(dt.date.fromisoformat(str(since)))) if since is not None
         else F.lit(True)).alias("_active"),
    )
    joined = _account_ids(accounts).join(per_account, "account_id", "left")
    return joined.where(F.coalesce(F.col("_active"), F.lit(False)) == F.lit(False)).select("account_id", "last_date")


def daily_balance_history(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """End-of-day balance of each bank account on each day it moved.

    Worked back from the current balance: the end of day ``d`` is the balance
    minus everything dated after ``d``.  Only BANK accounts whose rows agree
    on one non-NULL balance qualify.
    """
    banks = (
        accounts.where((F.col("type") == "BANK") & F.col("balance").isNotNull() & F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min("balance").alias("_lo"), F.max("balance").alias("_hi"))
        .where(F.col("_lo") == F.col("_hi"))
        .select(F.col("id").alias("account_id"), F.col("_lo").cast(MONEY_DECIMAL).alias("_balance"))
    )
    daily = (
        transactions.where(F.col("date").isNotNull() & F.col("account_id").isNotNull())
        .groupBy("account_id", "date")
        .agg(F.coalesce(F.sum(F.col("amount").cast(MONEY_DECIMAL)), F.lit(0).cast(MONEY_DECIMAL)).alias("_net"))
    )
    later = Window.partitionBy("account_id").orderBy("date").rowsBetween(1, Window.unboundedFollowing)
    return (
        daily.join(banks, "account_id")
        .withColumn("_after", F.coalesce(F.sum("_net").over(later), F.lit(0).cast("decimal(28,6)")))
        .select(
            "account_id",
            "date",
            F.col("_net").cast("double").alias("day_net"),
            (F.col("_balance") - F.col("_after")).cast("double").alias("end_balance"),
        )
    )


def global_positions(df: DataFrame, order: list[Column]) -> DataFrame:
    """Add ``_pos``: the 1-based position of each row in a total order.

    A distributed sort (range partitioning) is materialized once with a
    reliable checkpoint; row offsets come from per-partition counts (one row
    per partition, a bounded table that is broadcast).  No single task ever
    sees all rows, unlike a window without a partition key.
    """
    checkpoint_dir(df.sparkSession)
    sorted_df = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), 33)
    counts = sorted_df.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
        F.sum("_n").over(Window.partitionBy(F.lit(1))).alias("_total"),
    )
    local = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    return (
        sorted_df.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn("_pos", F.coalesce(F.col("_off"), F.lit(0)) + local + 1)
        .drop("_mid", "_part", "_off")
    )


def account_spend_quartiles(transactions: DataFrame) -> DataFrame:
    """Accounts in four equal-rank groups by total spend, with percent rank."""
    a = F.col("amount")
    spend = transactions.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.coalesce(F.sum(F.when(a < 0, -a.cast(MONEY_DECIMAL))), F.lit(0).cast(MONEY_DECIMAL))
        .cast("double").alias("spend")
    )
    positioned = global_positions(spend, [F.col("spend").desc(), F.col("account_id").asc()])
    first_of_tie = positioned.groupBy("spend").agg(F.min("_pos").alias("_rank"))
    n = F.col("_total")
    return positioned.join(first_of_tie, "spend").select(
        "account_id",
        "spend",
        (1 + F.floor(4 * (F.col("_pos") - 1) / n)).cast("int").alias("quartile"),
        F.when(n == 1, F.lit(0.0)).otherwise((F.col("_rank") - 1) / (n - 1)).cast("double").alias("percent_rank"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the cleansed ``transactions`` and ``accounts``.

TRANSACTIONS_WITH_ACCOUNT_SQL = """
SELECT t.id, t.date, t.amount, t.category, t.account_id, a.name AS account_name, a.type AS account_type,
       a.subtype, a.owner
FROM transactions t JOIN accounts a ON t.account_id = a.id
"""

ACCOUNT_ACTIVITY_SQL = """
, ids AS (SELECT DISTINCT id FROM accounts WHERE id IS NOT NULL)
SELECT ids.id AS account_id, count(t.account_id) AS transactions, min(t.date) AS first_date,
       max(t.date) AS last_date, CAST(sum(CAST(t.amount AS DECIMAL(18,6))) AS DOUBLE) AS net
FROM ids LEFT JOIN transactions t ON t.account_id = ids.id
GROUP BY ids.id
"""

DORMANT_ACCOUNTS_SQL = """
, ids AS (SELECT DISTINCT id FROM accounts WHERE id IS NOT NULL)
SELECT ids.id AS account_id, (SELECT max(date) FROM transactions t WHERE t.account_id = ids.id) AS last_date
FROM ids
WHERE NOT EXISTS (SELECT 1 FROM transactions t WHERE t.account_id = ids.id AND t.date >= DATE '2024-04-01')
"""

DAILY_BALANCE_HISTORY_SQL = """
, banks AS (
  SELECT id, min(balance) AS balance FROM accounts
  WHERE type = 'BANK' AND balance IS NOT NULL AND id IS NOT NULL
  GROUP BY id HAVING min(balance) = max(balance)
), daily AS (
  SELECT account_id, date, coalesce(sum(CAST(amount AS DECIMAL(18,6))), 0) AS net
  FROM transactions WHERE date IS NOT NULL AND account_id IS NOT NULL GROUP BY 1, 2
)
SELECT d.account_id, d.date, CAST(d.net AS DOUBLE) AS day_net,
       CAST(CAST(b.balance AS DECIMAL(18,6)) - coalesce(sum(d.net) OVER (PARTITION BY d.account_id ORDER BY d.date
            ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0) AS DOUBLE) AS end_balance
FROM daily d JOIN banks b ON b.id = d.account_id
"""

ACCOUNT_SPEND_QUARTILES_SQL = """
, spend AS (
  SELECT account_id,
         CAST(coalesce(sum(-CAST(amount AS DECIMAL(18,6))) FILTER (WHERE amount < 0), 0) AS DOUBLE) AS spend
  FROM transactions WHERE account_id IS NOT NULL GROUP BY account_id
), ranked AS (
  SELECT account_id, spend,
         row_number() OVER (ORDER BY spend DESC, account_id) AS rn,
         rank() OVER (ORDER BY spend DESC) AS rk,
         count(*) OVER () AS n
  FROM spend
)
SELECT account_id, spend, CAST(1 + floor(4 * (rn - 1) / n) AS INTEGER) AS quartile,
       CASE WHEN n = 1 THEN 0.0 ELSE (rk - 1) / (n - 1) END AS percent_rank
FROM ranked
"""

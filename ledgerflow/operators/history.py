"""Per-account history: running totals, trailing windows, gaps, ranks.

One busy account may own a large share of all transactions, so a window
partitioned by account over raw rows would put that share into one task.
These operators first aggregate to one row per (account, day) with
map-side combine -- an account then has at most one row per calendar day --
and run windows over that day grain.  Where a result is needed per
transaction, the day-level answer is joined back on (account, date), a key
that spreads even the busiest account over all its days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.columns import MONEY_DECIMAL, money_avg, week_start


def _dated(transactions: DataFrame) -> DataFrame:
    return transactions.where(F.col("date").isNotNull() & F.col("account_id").isNotNull())


def _day_number(c: str = "date") -> Column:
    return F.datediff(F.col(c), F.lit("1970-01-01").cast("date"))


def running_net(transactions: DataFrame) -> DataFrame:
    """Per (account, day): the day's net and the running net through it."""
    daily = _dated(transactions).groupBy("account_id", "date").agg(
        F.coalesce(F.sum(F.col("amount").cast(MONEY_DECIMAL)), F.lit(0).cast(MONEY_DECIMAL)).alias("_net")
    )
    w = Window.partitionBy("account_id").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "account_id",
        "date",
        F.col("_net").cast("double").alias("day_net"),
        F.sum("_net").over(w).cast("double").alias("running_net"),
    )


def trailing_seven_day_spend(transactions: DataFrame, days: int = 7) -> DataFrame:
    """Per (account, active day): spend and rows of the trailing ``days`` days."""
    a = F.col("amount")
    daily = _dated(transactions).groupBy("account_id", "date").agg(
        F.coalesce(F.sum(F.when(a < 0, -a.cast(MONEY_DECIMAL))), F.lit(0).cast(MONEY_DECIMAL)).alias("_spend"),
        F.count(F.lit(1)).alias("_rows"),
    )
    w = Window.partitionBy("account_id").orderBy(_day_number()).rangeBetween(-(days - 1), 0)
    return daily.select(
        "account_id",
        "date",
        F.sum("_spend").over(w).cast("double").alias("spend_7d"),
        F.sum("_rows").over(w).cast("bigint").alias("rows_7d"),
    )


def days_between_transactions(transactions: DataFrame) -> DataFrame:
    """Per (account, day): rows that day, previous active day and the gap."""
    daily = _dated(transactions).groupBy("account_id", "date").agg(F.count(F.lit(1)).alias("transactions"))
    prev = F.lag("date").over(Window.partitionBy("account_id").orderBy("date"))
    return daily.select(
        "account_id",
        "date",
        "transactions",
        prev.alias("previous_date"),
        F.datediff(F.col("date"), prev).alias("gap_days"),
    )


def newest_per_account(transactions: DataFrame) -> DataFrame:
    """The newest row of each account (ties: smallest id, NULL ids last).

    A ``min`` over a struct whose first field orders newest-first is an
    ordinary aggregate, so it combines map-side like a sum.
    """
    key = F.struct(
        (-_day_number()).alias("neg_day"),
        F.col("id").isNull().alias("id_missing"),
        F.col("id").alias("id"),
        F.col("date").alias("date"),
        F.col("amount").alias("amount"),
        F.col("description").alias("description"),
    )
    picked = _dated(transactions).groupBy("account_id").agg(F.min(key).alias("_k"))
    return picked.select("account_id", "_k.date", "_k.id", "_k.amount", "_k.description")


def largest_debits_per_account(transactions: DataFrame, k: int = 3) -> DataFrame:
    """Debits whose rank by absolute amount within the account is <= ``k``.

    ``rank`` is exactly 1 + the number of strictly larger debits.  Spark plans
    a rank filter as a per-partition group limit *before* the shuffle, so
    each task ships at most its own top ``k`` (plus ties) per account.
    """
    debits = transactions.where(
        (F.col("type") == "DEBIT") & F.col("amount").isNotNull() & F.col("account_id").isNotNull()
    ).withColumn("_size", F.abs("amount"))
    w = Window.partitionBy("account_id").orderBy(F.col("_size").desc())
    return (
        debits.withColumn("rank", F.rank().over(w))
        .where(F.col("rank") <= k)
        .select("account_id", "id", "date", "amount", F.col("rank").cast("int").alias("rank"))
    )


def above_account_mean(transactions: DataFrame) -> DataFrame:
    """Rows whose amount is above the mean amount of their account.

    The mean is a grouped aggregate joined back on the account (one row per
    account on the build side), not a window over each account's rows.
    """
    rows = transactions.where(F.col("account_id").isNotNull())
    means = rows.groupBy("account_id").agg(money_avg("amount").alias("account_mean"))
    return (
        rows.where(F.col("amount").isNotNull())
        .join(means, "account_id")
        .where(F.col("amount") > F.col("account_mean"))
        .select("id", "account_id", "date", "amount", "account_mean")
    )


def _debit_rows(transactions: DataFrame) -> DataFrame:
    return _dated(transactions).where(F.col("type") == "DEBIT").select("id", "account_id", "date", "amount")


def debits_near_credits(transactions: DataFrame, days: int = 3) -> DataFrame:
    """For each debit: credits of its account within ``days`` days either side.

    Credits are counted per (account, day); a range window over each
    account's active days sums them for every day with a debit, and the
    answer is joined back to the debit rows on (account, date).
    """
    dated = _dated(transactions)
    per_day = dated.groupBy("account_id", "date").agg(
        F.count(F.when(F.col("type") == "CREDIT", 1)).alias("_credits"),
        F.max(F.col("type") == "DEBIT").alias("_has_debit"),
    )
    w = Window.partitionBy("account_id").orderBy(_day_number()).rangeBetween(-days, days)
    near = (
        per_day.withColumn("credits_near", F.sum("_credits").over(w))
        .where(F.col("_has_debit"))
        .select("account_id", "date", "credits_near")
    )
    return _debit_rows(transactions).join(near, ["account_id", "date"]).select(
        "id", "account_id", "date", "amount", F.col("credits_near").cast("bigint").alias("credits_near")
    )


def latest_credit_before_debit(transactions: DataFrame) -> DataFrame:
    """For each debit: the account's latest credit date on or before it."""
    dated = _dated(transactions)
    per_day = dated.groupBy("account_id", "date").agg(
        F.max(F.col("type") == "CREDIT").alias("_has_credit"),
        F.max(F.col("type") == "DEBIT").alias("_has_debit"),
    )
    w = Window.partitionBy("account_id").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = (
        per_day.withColumn("credit_date", F.max(F.when(F.col("_has_credit"), F.col("date"))).over(w))
        .where(F.col("_has_debit"))
        .select("account_id", "date", "credit_date")
    )
    return _debit_rows(transactions).join(latest, ["account_id", "date"]).select(
        "id",
        "account_id",
        "date",
        "amount",
        "credit_date",
        F.datediff("date", "credit_date").alias("days_since_credit"),
    )


def weekly_churn(transactions: DataFrame) -> DataFrame:
    """(week, account) pairs active in that week and not in the next one.

    A set difference: active pairs minus active pairs shifted back a week.
    """
    active = _dated(transactions).select(week_start("date").alias("week_start"), "account_id").distinct()
    next_week_active = active.select(F.date_sub("week_start", 7).alias("week_start"), "account_id")
    return active.subtract(next_week_active)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the cleansed ``transactions``.

_DATED = "date IS NOT NULL AND account_id IS NOT NULL"

RUNNING_NET_SQL = f"""
, daily AS (
  SELECT account_id, date, coalesce(sum(CAST(amount AS DECIMAL(18,6))), 0) AS net
  FROM transactions WHERE {_DATED} GROUP BY 1, 2
)
SELECT account_id, date, CAST(net AS DOUBLE) AS day_net,
       CAST(sum(net) OVER (PARTITION BY account_id ORDER BY date) AS DOUBLE) AS running_net
FROM daily
"""

TRAILING_SEVEN_DAY_SPEND_SQL = f"""
, days AS (SELECT DISTINCT account_id, date FROM transactions WHERE {_DATED})
SELECT d.account_id, d.date,
       CAST(coalesce(sum(-CAST(t.amount AS DECIMAL(18,6))) FILTER (WHERE t.amount < 0), 0) AS DOUBLE) AS spend_7d,
       count(*) AS rows_7d
FROM days d JOIN transactions t
  ON t.account_id = d.account_id AND t.date BETWEEN d.date - INTERVAL 6 DAY AND d.date
GROUP BY 1, 2
"""

DAYS_BETWEEN_TRANSACTIONS_SQL = f"""
, daily AS (SELECT account_id, date, count(*) AS transactions FROM transactions WHERE {_DATED} GROUP BY 1, 2)
SELECT account_id, date, transactions,
       lag(date) OVER (PARTITION BY account_id ORDER BY date) AS previous_date,
       CAST(date - lag(date) OVER (PARTITION BY account_id ORDER BY date) AS INTEGER) AS gap_days
FROM daily
"""

LARGEST_DEBITS_PER_ACCOUNT_SQL = """
, ranked AS (
  SELECT account_id, id, date, amount, rank() OVER (PARTITION BY account_id ORDER BY abs(amount) DESC) AS rank
  FROM transactions WHERE type = 'DEBIT' AND amount IS NOT NULL AND account_id IS NOT NULL
)
SELECT account_id, id, date, amount, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 3
"""

ABOVE_ACCOUNT_MEAN_SQL = """
, means AS (
  SELECT account_id, CAST(avg(CAST(amount AS DECIMAL(18,6))) AS DOUBLE) AS account_mean
  FROM transactions WHERE account_id IS NOT NULL GROUP BY account_id
)
SELECT t.id, t.account_id, t.date, t.amount, m.account_mean
FROM transactions t JOIN means m USING (account_id)
WHERE t.amount IS NOT NULL AND t.amount > m.account_mean
"""

DEBITS_NEAR_CREDITS_SQL = f"""
, d AS (SELECT id, account_id, date, amount FROM transactions WHERE {_DATED} AND type = 'DEBIT'),
  c AS (SELECT account_id, date FROM transactions WHERE {_DATED} AND type = 'CREDIT')
SELECT d.id, d.account_id, d.date, d.amount,
       (SELECT count(*) FROM c WHERE c.account_id = d.account_id
          AND c.date BETWEEN d.date - INTERVAL 3 DAY AND d.date + INTERVAL 3 DAY) AS credits_near
FROM d
"""

LATEST_CREDIT_BEFORE_DEBIT_SQL = f"""
, d AS (SELECT id, account_id, date, amount FROM transactions WHERE {_DATED} AND type = 'DEBIT'),
  c AS (SELECT account_id, date FROM transactions WHERE {_DATED} AND type = 'CREDIT'),
  x AS (
    SELECT d.id, d.account_id, d.date, d.amount,
           (SELECT max(c.date) FROM c WHERE c.account_id = d.account_id AND c.date <= d.date) AS credit_date
    FROM d
  )
SELECT id, account_id, date, amount, credit_date, CAST(date - credit_date AS INTEGER) AS days_since_credit FROM x
"""

WEEKLY_CHURN_SQL = f"""
, active AS (
  SELECT DISTINCT CAST(date_trunc('week', date) AS DATE) AS week_start, account_id
  FROM transactions WHERE {_DATED}
)
SELECT a.week_start, a.account_id FROM active a
WHERE NOT EXISTS (SELECT 1 FROM active b WHERE b.account_id = a.account_id
                  AND b.week_start = a.week_start + INTERVAL 7 DAY)
"""

NEWEST_PER_ACCOUNT_SQL = f"""
SELECT account_id, date, id, amount, description FROM transactions WHERE {_DATED}
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY date DESC, id ASC NULLS LAST) = 1
"""

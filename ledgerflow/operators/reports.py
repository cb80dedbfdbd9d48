"""Grouped reports over cleansed transactions and accounts.

Every report is one ``groupBy``/``rollup`` with partial (map-side)
aggregation, so a category, account or merchant holding a large share of
the rows is pre-aggregated on every partition before the shuffle and never
piles up in one task.  Money is summed exactly in whole units and
micro-units (see :func:`ledgerflow.functions.columns.money_sum`), so totals
are independent of row order.  Distinct counts use Spark's two-level distinct aggregation,
which also combines map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.columns import (
    MONEY_DECIMAL,
    default_currency,
    money_avg,
    money_sum,
    money_sum_where,
    week_start,
)


def category_counts(transactions: DataFrame) -> DataFrame:
    """Rows per exact category text (NULL a group), largest first."""
    return (
        transactions.groupBy("category")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc())
    )


def spending_by_category(transactions: DataFrame) -> DataFrame:
    """Signed net amount per category, smallest first, NULL totals last."""
    return (
        transactions.groupBy("category")
        .agg(money_sum("amount").alias("total"))
        .orderBy(F.col("total").asc_nulls_last())
    )


def distinct_categories(transactions: DataFrame) -> DataFrame:
    """Distinct non-NULL category texts (exact)."""
    return transactions.where(F.col("category").isNotNull()).select("category").distinct()


def category_type_rollup(transactions: DataFrame) -> DataFrame:
    """Counts and totals per (type, category), per type, and overall.

    One ``rollup`` (a single Expand + aggregate) instead of three scans.
    """
    g = F.grouping_id("type", "category")
    return (
        transactions.rollup("type", "category")
        .agg(F.count(F.lit(1)).alias("transactions"), money_sum("amount").alias("total"), g.alias("_g"))
        .select(
            F.when(F.col("_g") == 0, F.lit("detail")).when(F.col("_g") == 1, F.lit("type"))
            .otherwise(F.lit("all")).alias("level"),
            "type",
            "category",
            "transactions",
            "total",
        )
    )


def _value_bin(value: Column) -> Column:
    """Order-preserving bin of a double: 32 bins per power of two, by sign.

    Bins are contiguous value ranges, ordered like the values they hold;
    a group spans at most a few thousand of them whatever its size.
    """
    magnitude = F.floor(F.log2(F.abs(value)) * 32)
    return (
        F.when(value > 0, F.lit(2_000_000) + magnitude)
        .when(value < 0, F.lit(-2_000_000) - magnitude)
        .otherwise(F.lit(0))
        .cast("bigint")
    )


def exact_median(df: DataFrame, group: str, value: str) -> DataFrame:
    """Exact median of ``value`` per ``group``, safe for a group of any size.

    Rows are counted per (group, value) with map-side combine.  A running
    count over value *bins* (a few thousand per group at most) finds the bin
    holding each middle rank; only the distinct values of those bins are
    then ranked exactly.  No task ever orders all the values of a group.
    """
    counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_c")).withColumn("_bin", _value_bin(F.col(value)))
    bins = counts.groupBy(group, "_bin").agg(F.sum("_c").alias("_bc"))
    by_bin = Window.partitionBy(group).orderBy("_bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked_bins = (
        bins.withColumn("_cum", F.sum("_bc").over(by_bin))
        .withColumn("_n", F.sum("_bc").over(Window.partitionBy(group)))
        .withColumn("_prev", F.col("_cum") - F.col("_bc"))
    )
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1

    def holds(rank: Column) -> Column:
        return (F.col("_prev") < rank) & (rank <= F.col("_cum"))

    targets = ranked_bins.where(holds(lo) | holds(hi)).select(
        F.col(group).alias("_g"), F.col("_bin").alias("_tbin"), "_prev", lo.alias("_lo"), hi.alias("_hi")
    )
    # NULL is a group of its own, so the group key matches null-safely
    in_bins = counts.join(
        targets, counts[group].eqNullSafe(targets["_g"]) & (counts["_bin"] == targets["_tbin"])
    ).drop("_g", "_tbin")
    within = Window.partitionBy(group, "_bin").orderBy(value).rowsBetween(Window.unboundedPreceding,
                                                                         Window.currentRow)
    ranked = in_bins.withColumn("_cum", F.col("_prev") + F.sum("_c").over(within)).withColumn(
        "_first", F.col("_cum") - F.col("_c")
    )

    def at(rank: str) -> Column:
        return F.max(F.when((F.col("_first") < F.col(rank)) & (F.col(rank) <= F.col("_cum")), F.col(value)))

    return ranked.groupBy(group).agg(((at("_lo") + at("_hi")) / 2).alias("median"))


def category_spend_stats(transactions: DataFrame) -> DataFrame:
    """Count, mean, median, sample stddev, min and max of amounts per category."""
    rows = transactions.where(F.col("amount").isNotNull()).select("category", "amount")
    stats = rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"),
        money_avg("amount").alias("mean"),
        F.stddev_samp("amount").alias("stddev"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
    )
    medians = exact_median(rows, "category", "amount")
    return stats.join(medians, stats["category"].eqNullSafe(medians["category"]), "left").select(
        stats["category"], "n", "mean", "median", "stddev", "min_amount", "max_amount"
    )


def category_type_pivot(transactions: DataFrame) -> DataFrame:
    """Per category: rows and net amount of credits and of debits."""
    is_credit = F.col("type") == "CREDIT"
    is_debit = F.col("type") == "DEBIT"
    return transactions.groupBy("category").agg(
        F.count(F.when(is_credit, 1)).alias("credit_rows"),
        money_sum(F.when(is_credit, F.col("amount"))).alias("credit_total"),
        F.count(F.when(is_debit, 1)).alias("debit_rows"),
        money_sum(F.when(is_debit, F.col("amount"))).alias("debit_total"),
    )


# Band labels and their lower bounds on the absolute amount, in order.
AMOUNT_BANDS = [("0-10", 0), ("10-50", 10), ("50-200", 50), ("200-1000", 200), ("1000+", 1000)]


def amount_band(amount: str | Column) -> Column:
    a = F.abs(F.col(amount) if isinstance(amount, str) else amount)
    expr = None
    for label, lower in reversed(AMOUNT_BANDS):
        expr = (F.when(a >= lower, F.lit(label)) if expr is None else expr.when(a >= lower, F.lit(label)))
    return expr


def amount_bands(transactions: DataFrame) -> DataFrame:
    """Rows and totals per (band of absolute amount, type)."""
    return (
        transactions.withColumn("band", amount_band("amount"))
        .groupBy("band", "type")
        .agg(F.count(F.lit(1)).alias("transactions"), money_sum("amount").alias("total"))
    )


def operation_status_summary(transactions: DataFrame) -> DataFrame:
    """Rows, active accounts, total and oldest date per (operation, status)."""
    return transactions.groupBy("operation_type", "status").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.countDistinct("account_id").alias("accounts"),
        money_sum("amount").alias("total"),
        F.min("date").alias("oldest_date"),
    )


def _flows(amount: str = "amount") -> list[Column]:
    a = F.col(amount)
    return [
        money_sum_where(a >= 0, a).alias("inflow"),
        money_sum_where(a < 0, a).alias("outflow"),
        F.coalesce(money_sum(a), F.lit(0.0)).alias("net"),
    ]


def currency_mix(transactions: DataFrame) -> DataFrame:
    """Rows, net, inflow and outflow per currency (missing code = default)."""
    a = F.col("amount")
    return (
        transactions.withColumn("currency", default_currency("currency_code"))
        .groupBy("currency")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            money_sum(a).alias("net"),
            money_sum_where(a >= 0, a).alias("inflow"),
            money_sum_where(a < 0, a).alias("outflow"),
        )
    )


def merchant_spend(transactions: DataFrame) -> DataFrame:
    """Rows, accounts, total and (consistent) CNPJ per merchant name."""
    name = F.col("merchant.name")
    cnpj = F.col("merchant.cnpj")
    return (
        transactions.where(F.col("merchant").isNotNull() & name.isNotNull())
        .select(name.alias("merchant_name"), cnpj.alias("cnpj"), "account_id", "amount")
        .groupBy("merchant_name")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.countDistinct("account_id").alias("accounts"),
            money_sum("amount").alias("total"),
            F.when(
                (F.count("cnpj") == F.count(F.lit(1))) & (F.min("cnpj") == F.max("cnpj")), F.min("cnpj")
            ).alias("cnpj"),
        )
    )


def installment_plans(transactions: DataFrame) -> DataFrame:
    """Per card account: installment purchases and what is still to come."""
    meta = F.col("credit_card_metadata")
    total_n = meta.getField("totalInstallments")
    number = meta.getField("installmentNumber")
    remaining = F.greatest(total_n - number, F.lit(0))
    return (
        transactions.where(meta.isNotNull() & (total_n > 1) & number.isNotNull())
        .select("account_id", remaining.alias("_rem"), "amount")
        .groupBy("account_id")
        .agg(
            F.count(F.lit(1)).alias("plans"),
            F.sum("_rem").cast("bigint").alias("remaining_installments"),
            F.coalesce(
                F.sum((F.abs(F.col("amount")).cast(MONEY_DECIMAL) * F.col("_rem")).cast("decimal(38,6)")),
                F.lit(0).cast("decimal(38,6)"),
            ).cast("double").alias("remaining_amount"),
        )
    )


def account_balances(accounts: DataFrame) -> DataFrame:
    """Accounts and total balance per (type, subtype, currency)."""
    return (
        accounts.withColumn("currency", default_currency("currency_code"))
        .groupBy("type", "subtype", "currency")
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            F.countDistinct("id").alias("distinct_accounts"),
            money_sum("balance").alias("total_balance"),
        )
    )


def sign_type_mismatch(transactions: DataFrame) -> DataFrame:
    """Rows whose amount sign disagrees with CREDIT/DEBIT, per operation."""
    a = F.col("amount")
    t = F.col("type")
    mismatch = ((t == "CREDIT") & (a < 0)) | ((t == "DEBIT") & (a > 0))
    return (
        transactions.where(a.isNotNull() & t.isin("CREDIT", "DEBIT"))
        .groupBy("operation_type")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(mismatch, 1)).alias("mismatches"),
            F.countDistinct(F.when(mismatch, F.col("account_id"))).alias("accounts"),
        )
    )


def weekly_inflow_outflow(transactions: DataFrame) -> DataFrame:
    """Per Monday-to-Sunday week: rows, active accounts, inflow, outflow, net."""
    return (
        transactions.where(F.col("date").isNotNull())
        .withColumn("week_start", week_start("date"))
        .groupBy("week_start")
        .agg(F.count(F.lit(1)).alias("transactions"), F.countDistinct("account_id").alias("accounts"), *_flows())
        .select("week_start", "transactions", "accounts", "inflow", "outflow", "net")
    )


def monthly_cashflow(transactions: DataFrame) -> DataFrame:
    """Per account and calendar month: rows, inflow, outflow, net."""
    return (
        transactions.where(F.col("date").isNotNull() & F.col("account_id").isNotNull())
        .withColumn("month", F.trunc("date", "month"))
        .groupBy("account_id", "month")
        .agg(F.count(F.lit(1)).alias("transactions"), *_flows())
    )


def gap_free_daily_spend(transactions: DataFrame) -> DataFrame:
    """Daily rows, inflow and outflow over every day of the covered range.

    The calendar is generated from the aggregated min/max date (no driver
    round trip) and joined to the day totals; both sides have one row per day.
    """
    dated = transactions.where(F.col("date").isNotNull())
    a = F.col("amount")
    daily = dated.groupBy("date").agg(
        F.count(F.lit(1)).alias("transactions"),
        money_sum_where(a >= 0, a).alias("inflow"),
        money_sum_where(a < 0, a).alias("outflow"),
    )
    calendar = dated.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date")
    )
    return calendar.join(daily, "date", "left").select(
        "date",
        F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions"),
        F.coalesce("inflow", F.lit(0.0)).alias("inflow"),
        F.coalesce("outflow", F.lit(0.0)).alias("outflow"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the reports above, over the cleansed
# ``transactions`` / ``accounts`` common table expressions.

MONEY = "DECIMAL(18,6)"

CATEGORY_COUNTS_SQL = "SELECT category, count(*) AS count FROM transactions GROUP BY category"

SPENDING_BY_CATEGORY_SQL = f"""
SELECT category, CAST(sum(CAST(amount AS {MONEY})) AS DOUBLE) AS total FROM transactions GROUP BY category
"""

DISTINCT_CATEGORIES_SQL = "SELECT DISTINCT category FROM transactions WHERE category IS NOT NULL"

CATEGORY_TYPE_ROLLUP_SQL = f"""
SELECT CASE grouping(type, category) WHEN 0 THEN 'detail' WHEN 1 THEN 'type' ELSE 'all' END AS level,
       type, category, count(*) AS transactions, CAST(sum(CAST(amount AS {MONEY})) AS DOUBLE) AS total
FROM transactions GROUP BY ROLLUP (type, category)
"""

CATEGORY_SPEND_STATS_SQL = f"""
SELECT category, count(*) AS n, CAST(avg(CAST(amount AS {MONEY})) AS DOUBLE) AS mean,
       quantile_cont(amount, 0.5) AS median, stddev_samp(amount) AS stddev,
       min(amount) AS min_amount, max(amount) AS max_amount
FROM transactions WHERE amount IS NOT NULL GROUP BY category
"""

CATEGORY_TYPE_PIVOT_SQL = f"""
SELECT category,
       count(*) FILTER (WHERE type = 'CREDIT') AS credit_rows,
       CAST(sum(CAST(amount AS {MONEY})) FILTER (WHERE type = 'CREDIT') AS DOUBLE) AS credit_total,
       count(*) FILTER (WHERE type = 'DEBIT') AS debit_rows,
       CAST(sum(CAST(amount AS {MONEY})) FILTER (WHERE type = 'DEBIT') AS DOUBLE) AS debit_total
FROM transactions GROUP BY category
"""

AMOUNT_BANDS_SQL = f"""
SELECT CASE WHEN abs(amount) >= 1000 THEN '1000+' WHEN abs(amount) >= 200 THEN '200-1000'
            WHEN abs(amount) >= 50 THEN '50-200' WHEN abs(amount) >= 10 THEN '10-50'
            WHEN abs(amount) >= 0 THEN '0-10' END AS band,
       type, count(*) AS transactions, CAST(sum(CAST(amount AS {MONEY})) AS DOUBLE) AS total
FROM transactions GROUP BY ALL
"""

OPERATION_STATUS_SUMMARY_SQL = f"""
SELECT operation_type, status, count(*) AS transactions, count(DISTINCT account_id) AS accounts,
       CAST(sum(CAST(amount AS {MONEY})) AS DOUBLE) AS total, min(date) AS oldest_date
FROM transactions GROUP BY operation_type, status
"""

CURRENCY_MIX_SQL = f"""
SELECT CASE WHEN currency_code IS NULL OR currency_code = '' THEN 'BRL' ELSE currency_code END AS currency,
       count(*) AS transactions,
       CAST(sum(CAST(amount AS {MONEY})) AS DOUBLE) AS net,
       CAST(coalesce(sum(CAST(amount AS {MONEY})) FILTER (WHERE amount >= 0), 0) AS DOUBLE) AS inflow,
       CAST(coalesce(sum(CAST(amount AS {MONEY})) FILTER (WHERE amount < 0), 0) AS DOUBLE) AS outflow
FROM transactions GROUP BY 1
"""

MERCHANT_SPEND_SQL = f"""
SELECT merchant.name AS merchant_name, count(*) AS transactions, count(DISTINCT account_id) AS accounts,
       CAST(sum(CAST(amount AS {MONEY})) AS DOUBLE) AS total,
       CASE WHEN count(merchant.cnpj) = count(*) AND min(merchant.cnpj) = max(merchant.cnpj)
            THEN min(merchant.cnpj) END AS cnpj
FROM transactions WHERE merchant IS NOT NULL AND merchant.name IS NOT NULL GROUP BY 1
"""

INSTALLMENT_PLANS_SQL = f"""
SELECT account_id, count(*) AS plans,
       CAST(sum(greatest(credit_card_metadata.totalInstallments - credit_card_metadata.installmentNumber, 0)) AS BIGINT)
         AS remaining_installments,
       CAST(coalesce(sum(abs(CAST(amount AS {MONEY})) * greatest(credit_card_metadata.totalInstallments
            - credit_card_metadata.installmentNumber, 0)), 0) AS DOUBLE) AS remaining_amount
FROM transactions
WHERE credit_card_metadata IS NOT NULL AND credit_card_metadata.totalInstallments > 1
  AND credit_card_metadata.installmentNumber IS NOT NULL
GROUP BY account_id
"""

ACCOUNT_BALANCES_SQL = f"""
SELECT type, subtype,
       CASE WHEN currency_code IS NULL OR currency_code = '' THEN 'BRL' ELSE currency_code END AS currency,
       count(*) AS accounts, count(DISTINCT id) AS distinct_accounts,
       CAST(sum(CAST(balance AS {MONEY})) AS DOUBLE) AS total_balance
FROM accounts GROUP BY 1, 2, 3
"""

SIGN_TYPE_MISMATCH_SQL = """
SELECT operation_type, count(*) AS rows,
       count(*) FILTER (WHERE (type = 'CREDIT' AND amount < 0) OR (type = 'DEBIT' AND amount > 0)) AS mismatches,
       count(DISTINCT account_id) FILTER (WHERE (type = 'CREDIT' AND amount < 0) OR (type = 'DEBIT' AND amount > 0))
         AS accounts
FROM transactions WHERE amount IS NOT NULL AND type IN ('CREDIT', 'DEBIT') GROUP BY operation_type
"""

_FLOWS_SQL = f"""
       CAST(coalesce(sum(CAST(amount AS {MONEY})) FILTER (WHERE amount >= 0), 0) AS DOUBLE) AS inflow,
       CAST(coalesce(sum(CAST(amount AS {MONEY})) FILTER (WHERE amount < 0), 0) AS DOUBLE) AS outflow,
       CAST(coalesce(sum(CAST(amount AS {MONEY})), 0) AS DOUBLE) AS net"""

WEEKLY_INFLOW_OUTFLOW_SQL = f"""
SELECT CAST(date_trunc('week', date) AS DATE) AS week_start, count(*) AS transactions,
       count(DISTINCT account_id) AS accounts,{_FLOWS_SQL}
FROM transactions WHERE date IS NOT NULL GROUP BY 1
"""

MONTHLY_CASHFLOW_SQL = f"""
SELECT account_id, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS transactions,{_FLOWS_SQL}
FROM transactions WHERE date IS NOT NULL AND account_id IS NOT NULL GROUP BY 1, 2
"""

GAP_FREE_DAILY_SPEND_SQL = f"""
, daily AS (
  SELECT date, count(*) AS transactions,
         CAST(coalesce(sum(CAST(amount AS {MONEY})) FILTER (WHERE amount >= 0), 0) AS DOUBLE) AS inflow,
         CAST(coalesce(sum(CAST(amount AS {MONEY})) FILTER (WHERE amount < 0), 0) AS DOUBLE) AS outflow
  FROM transactions WHERE date IS NOT NULL GROUP BY date
), calendar AS (
  SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM daily
)
SELECT c.date, coalesce(d.transactions, 0) AS transactions, coalesce(d.inflow, 0.0) AS inflow,
       coalesce(d.outflow, 0.0) AS outflow
FROM calendar c LEFT JOIN daily d USING (date)
"""

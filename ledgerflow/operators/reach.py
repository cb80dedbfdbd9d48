"""Merchants per category in any range of dates, from small stored summaries; merchants that go together.

A summary holds, for one category and day, the number of transactions and a
sketch of the merchant names.  Sketches of any days can be merged, and the
merged one estimates the number of different names to about one percent.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# 2^14 registers estimate within 0.7 % (one standard error); sketches of few names are much smaller.
SKETCH_BITS = 14
_SUMMARY = "category string, date date, transactions long, merchants binary, added timestamp"


def stored_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The summaries of each day, as last added."""
    try:
        every = spark.read.schema(_SUMMARY).parquet(path)
    except AnalysisException:  # nothing has been added yet
        return spark.createDataFrame([], _SUMMARY)
    return every.join(every.groupBy("date").agg(F.max("added").alias("added")), ["date", "added"], "left_semi")


def add_new_days(transactions: DataFrame, path: str) -> None:
    """Summarise the days that are new, or have got more or fewer transactions since they were added."""
    rows = transactions.where("date is not null")
    known = stored_summaries(transactions.sparkSession, path).groupBy("date").agg(F.sum("transactions").alias("n"))
    changed = rows.groupBy("date").agg(F.count("*").alias("n")).join(known, ["date", "n"], "left_anti").select("date")
    (rows.join(changed, "date", "left_semi").groupBy("category", "date").agg(
        F.count("*").alias("transactions"), F.hll_sketch_agg("merchant.name", SKETCH_BITS).alias("merchants"))
     .withColumn("added", F.current_timestamp()).write.mode("append").parquet(path))


def merchants_between(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """Transactions and estimated merchants of each category from day ``first`` to day ``last``."""
    return summaries.where(F.col("date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))).groupBy("category").agg(
        F.sum("transactions").alias("transactions"), F.hll_sketch_estimate(F.hll_union_agg("merchants")).alias("merchants"))


def merchants_by_month(summaries: DataFrame, months: int = 12) -> DataFrame:
    """For each category and month with transactions: the month's merchants, and those of the ``months`` that end with it."""
    by_month = summaries.groupBy("category", F.trunc("date", "month").alias("own")).agg(
        F.sum("transactions").alias("transactions"), F.hll_union_agg("merchants").alias("merchants"))
    counted = by_month.withColumn("month", F.explode(F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda k: F.add_months("own", k))))
    this = F.col("own") == F.col("month")
    return counted.groupBy("category", "month").agg(
        F.max(F.when(this, F.col("transactions"))).alias("transactions"),
        F.max(F.when(this, F.hll_sketch_estimate("merchants"))).alias("merchants"),
        F.hll_sketch_estimate(F.hll_union_agg("merchants")).alias("merchants_year")).where("transactions is not null")


def merchants_used_together(transactions: DataFrame, least_accounts: int = 3, one_in: int = 50) -> DataFrame:
    """Sets of merchants that the same accounts use, and how much more often than by chance (``lift``).

    A set needs ``least_accounts`` accounts, and one in ``one_in`` of all that use
    any merchant.  Merchants below that can't be in one, so an account's basket
    holds common merchants only.
    """
    used = transactions.select("account_id", F.col("merchant.name").alias("merchant")).where(
        "account_id is not null and merchant is not null").distinct()
    total = used.select("account_id").distinct().count()
    least = max(least_accounts, -(-total // one_in))
    common = used.groupBy("merchant").agg(F.count("*").alias("users")).where(F.col("users") >= least)
    baskets = used.join(common, "merchant").groupBy("account_id").agg(F.collect_list("merchant").alias("items"))
    # Just under the wanted number of accounts, as the share is rounded up to a number again.
    support = min(1.0, (least - 0.5) / max(baskets.count(), 1))
    sets = FPGrowth(minSupport=support, itemsCol="items").fit(baskets).freqItemsets.where(F.size("items") > 1).select(
        F.array_sort("items").alias("merchants"), F.col("freq").alias("accounts"))
    shares = common.select("merchant", (F.col("users") / total).alias("share"))
    return sets.withColumn("merchant", F.explode("merchants")).join(shares, "merchant").groupBy("merchants", "accounts").agg(
        F.product("share").alias("chance")).select("merchants", "accounts", (F.col("accounts") / total / F.col("chance")).alias("lift"))

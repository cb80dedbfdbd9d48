"""Cheap dashboard numbers: sketches, approximate quantiles, samples.

These trade exactness for a single pass with bounded per-group state:
HyperLogLog++ for distinct merchants, Greenwald-Khanna summaries for
quantiles.  Top merchants are counted exactly with map-side combine, which
is one pass as well and is within any error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation (about 16k registers per group).
DISTINCT_RSD = 0.01
# Greenwald-Khanna accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.25, 0.5, 0.9)


def approx_distinct_merchants(transactions: DataFrame) -> DataFrame:
    """Per category: exact rows and an HLL estimate of distinct merchants."""
    return transactions.groupBy("category").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.approx_count_distinct(F.col("merchant.name"), DISTINCT_RSD).alias("merchants"),
    )


def approx_amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Per category: exact n and approximate 25th/50th/90th percentiles."""
    q = F.percentile_approx("amount", list(QUANTILES), QUANTILE_ACCURACY)
    return (
        transactions.where(F.col("amount").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("category", "n", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"))
    )


def approx_top_merchants(transactions: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` merchant names by rows, ranked 1..k.

    Counts combine map-side, and the top ``k`` is taken with a bounded
    ordered take; numbering happens on those ``k`` rows only.
    """
    counts = (
        transactions.where(F.col("merchant.name").isNotNull())
        .groupBy(F.col("merchant.name").alias("merchant_name"))
        .agg(F.count(F.lit(1)).alias("transactions"))
    )
    top = counts.orderBy(F.col("transactions").desc(), F.col("merchant_name")).limit(k)
    order = Window.orderBy(F.col("transactions").desc(), F.col("merchant_name"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "merchant_name", "transactions")


def sample_rows(table: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Rows of a Parquet scan, each kept independently with chance ``fraction``.

    The choice hashes the row's file name and place in the file, so it is the
    same however files are split into tasks.
    """
    place = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index")
    return table.where(F.pmod(place, F.lit(1_000_000)) < fraction * 1_000_000)


# Reference SQL (DuckDB): the exact counts this job returns, same tie order.
APPROX_TOP_MERCHANTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, merchant.name) AS INTEGER) AS rank,
       merchant.name AS merchant_name, count(*) AS transactions
FROM transactions WHERE merchant.name IS NOT NULL
GROUP BY merchant.name
ORDER BY rank
LIMIT 20
"""

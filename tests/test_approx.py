"""Approximate answers stay within their stated error of the exact ones."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ledgerflow import jobs


def test_distinct_merchants_within_bounds(spark, data_root):
    folder = f"{data_root}/sf0.01"
    tx = jobs.transactions(spark, folder)
    exact = {r.category: r.n for r in tx.groupBy("category").agg(
        F.countDistinct("merchant.name").alias("n")).collect()}
    for r in jobs.approx_distinct_merchants(spark, folder).collect():
        e = exact[r.category]
        assert abs(r.merchants - e) <= (2 if e < 40 else 0.05 * e)


def test_quantiles_are_members_within_rank_error(spark, odd):
    tx = jobs.transactions(spark, odd).where(F.col("amount").isNotNull())
    groups = {}
    for r in tx.select("category", "amount").collect():
        groups.setdefault(r.category, []).append(r.amount)
    for r in jobs.approx_amount_quantiles(spark, odd).collect():
        values = sorted(groups[r.category])
        n = len(values)
        assert r.n == n
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, "estimate must be an amount of the group"
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_top_merchants_exact_counts(spark, odd):
    tx = jobs.transactions(spark, odd).where(F.col("merchant.name").isNotNull())
    exact = {r.name: r["count"] for r in tx.groupBy(F.col("merchant.name").alias("name")).count().collect()}
    top = jobs.approx_top_merchants(spark, odd).collect()
    assert [r.rank for r in top] == list(range(1, min(20, len(exact)) + 1))
    kth = sorted(exact.values(), reverse=True)[len(top) - 1]
    for r in top:
        assert r.transactions == exact[r.merchant_name] and exact[r.merchant_name] >= kth


def test_sample_is_reproducible_and_sized(spark, data_root):
    folder = f"{data_root}/sf0.1"
    n = jobs.transactions(spark, folder).count()
    a = jobs.sample_transactions(spark, folder)
    rows = a.collect()
    assert abs(len(rows) - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)
    assert sorted(map(str, rows)) == sorted(map(str, jobs.sample_transactions(spark, folder).collect()))


def test_category_model_holdout_accuracy(spark, data_root):
    from ledgerflow.operators.classify import categorize_uncategorized

    result = categorize_uncategorized(jobs.transactions(spark, f"{data_root}/sf0.01"))
    assert result.holdout_accuracy >= 0.75
    preds = result.predictions
    holdout_ids = preds.where("holdout").select("id").collect()
    assert all(r.id.endswith("0") for r in holdout_ids)
    nulls = jobs.transactions(spark, f"{data_root}/sf0.01").where("category IS NULL").count()
    assert preds.where("NOT holdout").count() == nulls

"""Streaming jobs equal their batch answers, also across a restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ledgerflow.sources.tables import TableStore
from ledgerflow.streaming import pages as streams


def split_pages(spark, small, scratch):
    pages = spark.read.parquet(os.path.join(small, "transaction_pages.parquet"))
    folder = os.path.join(scratch, "incoming")
    runs = sorted(r[0] for r in pages.select("run_started_at").distinct().collect())
    for i, run in enumerate(runs):
        pages.where(F.col("run_started_at") == run).coalesce(1).write.parquet(os.path.join(folder, f"batch={i}"))
    return pages, folder, runs


def test_streams_go_on_where_they_stopped(spark, small, scratch):
    pages, folder, runs = split_pages(spark, small, scratch)
    arrived = os.path.join(scratch, "arrived")
    ok = pages.where(F.col("run_started_at") == runs[0])
    ok.coalesce(1).write.parquet(arrived)
    streams.latest_transactions(spark, streams.page_stream(spark, arrived, pages.schema), scratch + "/latest")
    read_first = spark.read.parquet(scratch + "/latest/records").count()
    pages.where(F.col("run_started_at") != runs[0]).write.mode("append").parquet(arrived)
    latest = streams.latest_transactions(spark, streams.page_stream(spark, arrived, pages.schema), scratch + "/latest")
    expected = (
        streams.page_records(pages).where(F.col("id").isNotNull())
        .groupBy("id").agg(F.max(F.struct("requested_at", "request_id", "position", "status")).alias("k"))
        .select("id", "k.status", "k.requested_at")
    )
    assert sorted(latest.select("id", "status", "requested_at").collect()) == sorted(expected.collect())
    # the second call read the new pages only
    kept = spark.read.parquet(scratch + "/latest/records")
    assert kept.where(F.col("_k.run_started_at") == runs[0]).count() == read_first

    seen = streams.first_seen(spark, streams.page_stream(spark, arrived, pages.schema), scratch + "/first")
    assert seen.count() == expected.count()
    assert seen.groupBy("id").count().where("count > 1").count() == 0


def test_category_totals_restart_gives_same_totals(spark, small, scratch):
    pages, folder, _ = split_pages(spark, small, scratch)
    store = TableStore(spark, os.path.join(scratch, "wh"))
    ckpt = os.path.join(scratch, "ckpt-totals")
    stream = streams.page_stream(spark, folder + "/*", pages.schema)
    streams.category_totals(spark, store, stream, ckpt)
    again = streams.category_totals(spark, store, streams.page_stream(spark, folder + "/*", pages.schema), ckpt)
    batch = streams.page_records(pages).groupBy("run_started_at", "category").agg(F.count(F.lit(1)).alias("n"))
    assert sorted(((r.run_started_at, r.category, r.records) for r in again.collect()), key=str) == sorted(
        ((r.run_started_at, r.category, r.n) for r in batch.collect()), key=str)

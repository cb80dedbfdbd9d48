"""Spells of failures over several batches, at the edge of the gap, and behind the delay."""

from __future__ import annotations

import datetime as dt

from ledgerflow.sources.tables import TableStore
from ledgerflow.streaming import outages
from ledgerflow.streaming import pages as streams

START = dt.datetime(2024, 7, 1, 6)
SCHEMA = "endpoint string, key string, status int, requested_at timestamp"


def _request(seconds, status=500, key="k", endpoint="accounts"):
    return endpoint, key, status, START + dt.timedelta(seconds=seconds)


def _follow(spark, scratch, rows, delay=None):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(scratch + "/requests")
    table = spark.read.parquet(scratch + "/requests")
    stream = streams.page_stream(spark, scratch + "/requests", table.schema)
    spells = outages.follow_outages(stream, TableStore(spark, scratch + "/tables"), scratch + "/stream", delay=delay)
    seconds = lambda time: (time - START).total_seconds()
    found = outages.describe_outages(spells, table).collect()
    return sorted((r.endpoint, seconds(r.started_at), seconds(r.ended_at), r.failures, r.requests, r.keys, r.statuses) for r in found), spells


def test_spells_grow_and_merge_whatever_the_order(spark, scratch):
    first, _ = _follow(spark, scratch, [
        _request(0), _request(60, 503, "l"), _request(30, 200), _request(120.000001), _request(5000), _request(10, endpoint="transactions")])
    assert first == [
        ("accounts", 0, 60, 2, 3, 2, [500, 503]), ("accounts", 120.000001, 120.000001, 1, 1, 1, [500]),
        ("accounts", 5000, 5000, 1, 1, 1, [500]), ("transactions", 10, 10, 1, 1, 1, [500])]
    # older requests join two spells, over the turn of an hour another one is found
    later, _ = _follow(spark, scratch, [_request(100, 429), _request(3590), _request(3610)])
    assert later == [
        ("accounts", 0, 120.000001, 4, 5, 2, [429, 500, 503]), ("accounts", 3590, 3610, 2, 2, 1, [500]),
        ("accounts", 5000, 5000, 1, 1, 1, [500]), ("transactions", 10, 10, 1, 1, 1, [500])]


def test_with_a_delay_spells_are_reported_once_and_late_failures_set_aside(spark, scratch):
    delay = dt.timedelta(minutes=5)
    _follow(spark, scratch, [_request(0), _request(20)], "5 minutes")
    reported, _ = _follow(spark, scratch, [_request(1000)], "5 minutes")
    assert reported == [("accounts", 0, 20, 2, 2, 1, [500])]
    reported, spells = _follow(spark, scratch, [_request(200, key="late"), _request(990), _request(2000)], "5 minutes")
    assert [row[1:3] for row in reported] == [(0, 20), (990, 1000)]
    late = outages.late_failures(spells, spark.read.parquet(scratch + "/requests"), delay).collect()
    assert [r.key for r in late] == ["late"]

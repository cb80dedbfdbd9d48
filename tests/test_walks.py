"""Walks followed request by request, against walking all requests so far again after each one."""

from __future__ import annotations

import datetime as dt
import json
import random

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerflow import jobs
from ledgerflow.sources import feed
from ledgerflow.sources.tables import read_table
from ledgerflow.streaming import pages as streams
from ledgerflow.streaming import walks

START = dt.datetime(2024, 7, 1, 6)
SCHEMA = ("request_id long, run_started_at string, account_id string, page int, status int, body string, requested_at timestamp")


def _body(results, total):
    return json.dumps({"results": [{"id": f"t{k}"} for k in range(results)]} | ({} if total is None else {"total": total}))


def _plain(requests):
    """Outcome, time and records by the definition: the whole walk again after each request."""
    for upto in range(1, len(requests) + 1):
        newest = {}
        for row in requests[:upto]:
            if row[3] not in newest or newest[row[3]][0] < row[0]:
                newest[row[3]] = row
        at, records = 1, 0
        while at in newest:
            body = json.loads(newest[at][5]) if newest[at][4] == 200 and newest[at][5].startswith("{") else None
            if body is None:
                return "failed", requests[upto - 1][6], 0
            records += len(body["results"])
            if "total" not in body or records >= body["total"]:
                return "complete", requests[upto - 1][6], records
            if not body["results"]:
                return "failed", requests[upto - 1][6], 0
            at += 1
    return "stalled", None, 0


def _made_up_requests(seed, accounts=60):
    """Requests of made-up accounts: pages out of order, repeated, missing, failing, empty, and without total."""
    rng, rows, request_id = random.Random(seed), [], 0
    for account in range(accounts):
        total = rng.choice([None, 0, 3, 7, 12, 12, 12])
        pages = list(range(1, 2 + (total or 0) // 3))
        missing = rng.choice(pages) if rng.random() < 0.2 else None
        asked = rng.sample(pages, len(pages)) + rng.choices(pages, k=2) if rng.random() < 0.5 else pages
        for page in (page for page in asked if page != missing):
            status, results = rng.choice([200] * 12 + [500]), rng.choice([3] * 8 + [2, 0])
            rows.append([None, "r1", f"a{account}", page, status, _body(results, total) if rng.random() < 0.95 else "<html>", None])
    rng.shuffle(rows)
    for k, row in enumerate(rows):
        row[0], row[6] = k * 7 % len(rows), START + dt.timedelta(seconds=k)
    return [tuple(row) for row in rows]


@pytest.mark.parametrize("seed", [1, 2])
def test_walks_over_several_batches_and_a_restart(spark, scratch, seed):
    rows, source = _made_up_requests(seed), scratch + "/pages"
    expected = {account: _plain([row for row in rows if row[2] == account]) for account in {row[2] for row in rows}}
    assert {outcome for outcome, *_ in expected.values()} == {"complete", "failed", "stalled"}
    session, third = walks.stateful_session(spark), len(rows) // 3 + 1
    for begin in range(0, len(rows), third):
        part = rows[begin:begin + third]
        random.Random(seed).shuffle(part)
        spark.createDataFrame(part, SCHEMA).write.mode("append").parquet(source)
        for _ in range(2):  # the second call finds nothing new
            walks.follow_walks(streams.page_stream(session, source, spark.read.parquet(source).schema), scratch + "/stream")
    table, ended = spark.read.parquet(source), walks.ended_walks(spark, scratch + "/stream")
    found = walks.account_walks(table, ended).collect()
    assert len(found) == len(expected)
    assert {r.account_id: (r.outcome, r.ended_at, r.records) for r in found} == expected
    handed_on = walks.walked_records(spark, scratch + "/stream").groupBy("account_id").count().collect()
    assert {r.account_id: r["count"] for r in handed_on} == {a: n for a, (outcome, _, n) in expected.items() if outcome == "complete" and n}


def test_a_silent_account_is_closed(spark, scratch):
    session, source, folder = walks.stateful_session(spark), scratch + "/pages", scratch + "/stream"
    at = lambda hours: START + dt.timedelta(hours=hours)
    for rows in ([(1, "r1", "quiet", 1, 200, _body(1, 2), at(0))], [(2, "r2", "next", 1, 200, _body(1, 1), at(40))],
                 [(3, "r1", "quiet", 2, 200, _body(1, 2), at(41))]):
        spark.createDataFrame(rows, SCHEMA).write.mode("append").parquet(source)
        walks.follow_walks(streams.page_stream(session, source, spark.read.parquet(source).schema), folder)
    assert {r.account_id: r.outcome for r in walks.ended_walks(spark, folder).collect()} == {"quiet": "stalled", "next": "complete"}


def test_job_agrees_with_the_walk_of_the_whole_table(spark, small):
    found = {(r.run_started_at, r.account_id): r for r in jobs.stream_account_walks(spark, small).collect()}
    pages = read_table(spark, small, "transaction_pages")
    whole = {(r.run_started_at, r.account_id): r.ok for r in feed.walk_pages(pages).collect()}
    assert {key: row.outcome == "complete" for key, row in found.items()} == whole


def test_a_replaced_table_file_is_read_again(spark, small, scratch):
    """The first file holds one run, and the one that replaces it all of them."""
    pages = pq.read_table(small + "/transaction_pages.parquet")
    run = pc.min(pages["run_started_at"]).as_py()
    for part in (pages.filter(pc.field("run_started_at") == run), pages):
        pq.write_table(part, scratch + "/transaction_pages.parquet")
        totals = jobs.stream_category_totals(spark, "file://" + scratch)
        records = streams.page_records(read_table(spark, scratch, "transaction_pages"))
        assert totals.agg(F.sum("records")).first()[0] == records.count()
        assert jobs.stream_latest_transactions(spark, "file://" + scratch).count() == records.where("id is not null").select("id").distinct().count()
        assert jobs.stream_first_seen(spark, "file://" + scratch).where(F.col("first_run") == run).count() > 0

"""Fetching through a transport that answers from the test itself (no network)."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from ledgerflow import jobs
from ledgerflow.sources import feed, fetch
from ledgerflow.sources.tables import read_table

RUN, LATER = "2024-07-01T06:00:00.5+00:00", "2024-07-02T06:00:00.5+00:00"


@pytest.fixture(scope="module")
def transport():
    def answer(endpoint, key, page):
        """A made-up feed: the name of an account says how its pages go."""
        if endpoint == "accounts":
            if key == "bad":
                return 500, '{"codeDescription": "PROVIDER_ERROR"}'
            kinds = ["big", "exact", "untotalled", "zero", "broken", "dry", "silent", "odd"]
            return 200, json.dumps({"results": [{"id": f"{key}-{kind}", "balance": 1.5} for kind in [*kinds, "big"]] + [{"id": None}]})
        kind = key.split("-")[1]
        if kind == "silent":
            raise ConnectionError("network down")
        if kind == "broken" and page == 2:
            return 503, "<html>unavailable</html>"
        total = {"big": 1001, "exact": 500, "untotalled": None, "zero": 0, "broken": 900, "dry": 700, "odd": "NaN"}[kind]
        left = (total if isinstance(total, int) else 3) - 500 * (page - 1)
        records = [] if kind == "dry" and page == 2 else [{"id": f"{key}-{page}-{k}", "amount": 1} for k in range(max(0, min(500, left)))]
        return 200, json.dumps({"results": records} | ({} if total is None else {"total": total}))

    return answer


@pytest.fixture(scope="module")
def key_lists(spark):
    return spark.createDataFrame([(1, RUN, " i1, bad, i1"), (2, LATER, "i2"), (3, LATER, "i1,")],
                                 "list_id bigint, run_started_at string, item_ids string")


def test_a_run_is_walked_and_landed(spark, key_lists, transport, scratch):
    fetched = fetch.fetch_run(key_lists, transport, scratch, RUN, parallelism=3, attempts=2)
    asked = {}
    for row in fetch.requests_made(fetched).collect():
        asked.setdefault((row.endpoint, row.key), []).append((row.page, row.status))
    assert {key: sorted(pages) for key, pages in asked.items() if key[0] == "transactions"} == {
        ("transactions", f"i1-{kind}"): pages for kind, pages in {
            "big": [(1, 200), (2, 200), (3, 200)], "exact": [(1, 200)], "untotalled": [(1, 200)], "zero": [(1, 200)],
            "broken": [(1, 200), (2, 503)], "dry": [(1, 200), (2, 200)], "silent": [(1, None)], "odd": [(1, 200)]}.items()}
    assert asked["accounts", "i1"] == [(None, 200)] and asked["accounts", "bad"] == [(None, 500)]
    assert {(r.kind, r.key, r.status) for r in fetched.failed.collect()} == {
        ("item", "bad", 500), ("account", "i1-broken", 503), ("account", "i1-dry", 200), ("account", "i1-silent", None)}


def test_later_runs_are_added_and_other_jobs_read_them(spark, key_lists, transport, scratch):
    fetch.fetch_run(key_lists, transport, scratch, RUN)
    latest = fetch.fetch_run(key_lists, transport, scratch)
    assert latest.run == LATER
    pages = read_table(spark, scratch, "transaction_pages")
    assert {r.run_started_at: r.n for r in pages.groupBy("run_started_at").agg({"*": "count"}).toDF("run_started_at", "n").collect()} == {
        RUN: 12, LATER: 24}
    assert pages.select("request_id").distinct().count() == 36
    report = {r.table_name: (r.rows, r.failed_items, r.failed_accounts) for r in jobs.refresh(spark, scratch).collect()}
    assert report["raw_accounts"] == (20, 0, 6) and report["cleansed_transactions"] == (2 * (1001 + 500 + 3 + 3), 0, 6)


def test_a_run_fetched_again_counts_once(spark, key_lists, transport, scratch):
    for _ in range(2):
        again = fetch.fetch_run(key_lists, transport, scratch, RUN)
    assert fetch.requests_made(again).count() == 14
    assert feed.assemble_transaction_pages(read_table(spark, scratch, "transaction_pages")).count() == 1001 + 500 + 3 + 3


def test_each_task_asks_in_order_of_key(spark):
    keys = spark.range(200).selectExpr("cast(id as string) as key")
    asked = fetch.fetch(keys, fetch.ACCOUNTS, lambda endpoint, key, page: (200, "{}"), parallelism=3)
    tasks = {}
    for row in asked.withColumn("task", F.spark_partition_id()).collect():
        tasks.setdefault(row.task, []).append(row.key)
    assert len(tasks) == 3 and sum(map(len, tasks.values())) == 200
    assert all(found == sorted(found) for found in tasks.values())


def test_a_run_without_keys(spark, key_lists, transport, scratch):
    nothing = fetch.fetch_run(key_lists.withColumn("item_ids", key_lists.run_started_at.substr(1, 0)), transport, scratch, RUN)
    assert fetch.requests_made(nothing).count() == 0 and nothing.failed.count() == 0


@pytest.mark.parametrize("body,fetched,expected", [
    ('{"total": 3, "results": [1, 2]}', 0, (True, 2)), ('{"total": 3, "results": [1, 2]}', 1, (False, 3)),
    ('{"total": 3, "results": []}', 1, (False, 1)), ('{"total": true, "results": [1]}', 0, (False, 1)),
    ('{"total": NaN, "results": [1]}', 0, (False, 1)), ('{"total": "9", "results": [1]}', 0, (False, 1)),
    ('{"total": 3, "results": "ab"}', 0, (False, 0)), ("[1]", 0, (False, 0)), ("<html>", 4, (False, 4))])
def test_when_a_walk_goes_on(body, fetched, expected):
    assert fetch.goes_on(body, fetched) == expected

"""Landing, refresh and merge: written tables, failures, reruns."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from ledgerflow import jobs
from ledgerflow.plans import landing
from ledgerflow.plans import refresh as refresh_plan
from ledgerflow.sources.tables import TableStore

RUN1 = "2024-07-01T06:00:00+00:00"
RUN2 = "2024-07-02T06:00:00+00:00"
KEYS = "list_id bigint, run_started_at string, item_ids string"
RESPONSES = ("request_id bigint, run_started_at string, item_id string, status int, body string, "
             "requested_at timestamp")
PAGES = ("request_id bigint, run_started_at string, account_id string, page int, status int, "
         "body string, requested_at timestamp")


def feed_frames(spark, run2_accounts_status=200):
    import datetime as dt

    at = dt.datetime(2024, 7, 1)
    keys = spark.createDataFrame([(1, RUN1, "i1, i1"), (2, RUN2, "i1")], KEYS)
    accounts = json.dumps({"total": 1, "results": [
        {"id": "acc1", "type": "BANK", "balance": 10.5, "currencyCode": "BRL", "itemId": "i1"},
        {"id": "acc2", "type": "CREDIT", "balance": "n/a", "itemId": "i1", "creditData": {"level": "GOLD"}},
    ]})
    responses = spark.createDataFrame([
        (1, RUN1, "i1", 200, accounts, at),
        (2, RUN2, "i1", run2_accounts_status, accounts if run2_accounts_status == 200 else "<html/>", at),
    ], RESPONSES)

    def page(total, recs):
        return json.dumps({"total": total, "results": recs})

    tx1 = {"id": "t1", "amount": -5.25, "date": "2024-06-30T10:00:00Z", "status": "PENDING",
           "accountId": "other", "category": "Food"}
    tx1b = dict(tx1, status="POSTED", amount="-5.5")
    tx2 = {"id": "t2", "amount": " 12.5 ", "date": "2024-06-29", "merchant": {"name": "Loja"}}
    pages = spark.createDataFrame([
        (10, RUN1, "acc1", 1, 200, page(2, [tx1, tx2]), at),
        (11, RUN1, "acc2", 1, 500, '{"code": 500}', at),
        (20, RUN2, "acc1", 1, 200, page(1, [tx1b]), at),
    ], PAGES)
    return keys, responses, pages


def test_land_raw_tables(spark, scratch):
    keys, responses, pages = feed_frames(spark)
    store = TableStore(spark, scratch)
    acc = landing.land_raw_accounts(spark, store, keys, responses, RUN1)
    assert acc.written and acc.rows == 2
    raw_acc = store.read("raw_accounts")
    assert raw_acc.columns[:3] == ["balance", "creditData", "currencyCode"]
    assert sorted(r.balance for r in raw_acc.collect()) == ["10.5", "n/a"]
    tx = landing.land_raw_transactions(spark, store, keys, responses, pages, RUN1)
    raw_tx = store.read("raw_transactions")
    assert tx.rows == 2 and raw_tx.columns[0] == "accountId" and raw_tx.columns[-1] == "_ingested_at"
    assert {r.accountId for r in raw_tx.collect()} == {"acc1"}
    assert sorted(r.amount for r in raw_tx.collect()) == [" 12.5 ", "-5.25"]


def test_refresh_reports_and_keeps_old_tables_on_empty_run(spark, scratch):
    keys, responses, pages = feed_frames(spark, run2_accounts_status=503)
    store = TableStore(spark, scratch)
    first = {r.table_name: r for r in refresh_plan.refresh(spark, store, keys, responses, pages, RUN1).collect()}
    assert all(first[t].written for t in first)
    assert first["cleansed_transactions"].rows == 2 and first["raw_accounts"].failed_accounts == 1
    assert spark.table("transactions").count() == 2
    second = {r.table_name: r for r in refresh_plan.refresh(spark, store, keys, responses, pages, RUN2).collect()}
    assert not any(second[t].written for t in second)
    assert second["raw_accounts"].rows == 2 and second["raw_accounts"].failed_items == 1
    assert store.read("cleansed_transactions").count() == 2


def test_rerun_publishes_the_same_rows(spark, scratch):
    keys, responses, pages = feed_frames(spark)
    store = TableStore(spark, scratch)
    refresh_plan.refresh(spark, store, keys, responses, pages, RUN1, processed_at="2024-02-01 00:00:00")
    before = sorted(store.read("cleansed_transactions").collect())
    refresh_plan.refresh(spark, store, keys, responses, pages, RUN1, processed_at="2024-02-01 00:00:00")
    assert sorted(store.read("cleansed_transactions").collect()) == before


def test_failed_write_leaves_previous_version(spark, scratch):
    store = TableStore(spark, scratch)
    store.write("t", spark.range(3))
    bad = spark.range(3).select(F.raise_error(F.lit("boom")).alias("id"))
    try:
        store.write("t", bad)
    except Exception:
        pass
    assert store.read("t").count() == 3 and store.row_count("t") == 3


def test_upsert_keeps_newest_version(spark, scratch):
    keys, responses, pages = feed_frames(spark)
    store = TableStore(spark, scratch)
    target = spark.createDataFrame(
        [("t9", "acc9", None, 1.0, "old", None, None, None, None, None, "x"),
         ("t9", "acc9", None, 1.0, "old", None, None, None, None, None, "x"),
         (None, "acc9", None, 2.0, "no id", None, None, None, None, None, "x"),
         ("t1", "acc1", None, 0.0, "stale", None, None, None, None, None, "x")],
        "id string, account_id string, date date, amount double, description string, category string, "
        "type string, status string, currency_code string, operation_type string, _ingested_at string",
    )
    out = refresh_plan.upsert_fetched_transactions(spark, store, keys, responses, pages, target)
    rows = {(r.id, r.description): r for r in out.collect()}
    assert rows[("t1", None)].status == "POSTED" and rows[("t1", None)].amount == -5.5
    assert rows[("t1", None)]._ingested_at == RUN2
    assert rows[("t2", None)].amount == 12.5
    assert ("t9", "old") in rows and (None, "no id") in rows and ("t1", "stale") not in rows
    assert out.count() == 4
    again = refresh_plan.upsert_fetched_transactions(spark, store, keys, responses, pages, target)
    assert sorted(map(str, again.collect())) == sorted(map(str, out.collect()))


def test_cleanse_job_writes_and_counts(spark, small):
    df = jobs.cleanse_transactions(spark, small)
    assert df.count() == jobs.read_table(spark, small, "raw_transactions").count()
    assert jobs.warehouse(spark, small).row_count("cleansed_transactions") == df.count()


def test_strict_refresh_refuses_partial_runs(spark, scratch):
    import pytest

    keys, responses, pages = feed_frames(spark)
    store = TableStore(spark, scratch)
    with pytest.raises(refresh_plan.IncompleteFetch):
        refresh_plan.refresh(spark, store, keys, responses, pages, RUN1, strict=True)
    assert not store.exists("raw_transactions") and not store.exists("cleansed_transactions")

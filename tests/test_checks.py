"""Balance checks and retry reports on made-up rows with worked-out results; users' own SQL functions."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from ledgerflow import jobs
from ledgerflow.plans import balances, sql
from ledgerflow.sources import retries

RUN, NOW = "2024-07-01T06:00:00.5+00:00", dt.datetime(2024, 7, 1, 6)


def test_balances_against_closing_and_previous_ones(spark):
    bank = lambda name, balance, closing=None: {"id": name, "type": "BANK", "balance": balance, "bankData": {"closingBalance": closing}}
    accounts = [bank("a", 0.3, 0.1), bank("a", 9.0), bank("text", " 12.5 "), bank("failed", 5.0), bank("unasked", 5.0), {"id": "card", "type": "CREDIT"}]
    pages = {
        "a": [{"id": "old", "amount": 7}, {"id": "n1", "amount": 9}, {"id": "n1", "amount": 0.2}, {"id": "n2", "amount": None}, {"amount": 4}],
        "text": [], "failed": None}
    row = lambda k, name, records: (k, RUN, name, 1, 200 if records is not None else 500, json.dumps({"total": len(records or []), "results": records}), NOW)
    found = balances.balance_check(
        spark.createDataFrame([(1, RUN, "item")], "list_id long, run_started_at string, item_ids string"),
        spark.createDataFrame([(1, RUN, "item", 200, json.dumps({"results": accounts}), NOW)],
                              "request_id long, run_started_at string, item_id string, status int, body string, requested_at timestamp"),
        spark.createDataFrame([row(k, *page) for k, page in enumerate(pages.items())],
                              "request_id long, run_started_at string, account_id string, page int, status int, body string, requested_at timestamp"),
        spark.createDataFrame([("a", 0.1), ("a", 0.1), ("text", 2.5), ("text", None), ("failed", 1.0)], "id string, balance double"),
        spark.createDataFrame([("old",), ("old",), (None,)], "id string")).collect()
    assert {tuple(r) for r in found} == {
        ("a", 0.3, 0.1, 0.2, 0.1, 0.2, 0.0), ("text", 12.5, None, None, None, 0.0, None),
        ("failed", 5.0, None, None, 1.0, None, None), ("unasked", 5.0, None, None, None, None, None)}


def test_retries_that_came_too_early(spark):
    at = lambda seconds: NOW + dt.timedelta(seconds=seconds)
    rows = [
        (1, 7, 1, 429, at(0), at(1), [("retry-after", " 17 "), ("Retry-After", "1"), ("X-RateLimit-Remaining", "3")]),
        (2, 7, 2, 503, at(17.5), at(18), [("Retry-After", "Mon, 01 Jul 2024 06:00:30 GMT"), ("x-ratelimit-remaining", "none")]),
        (3, 7, 3, None, at(30), None, None), (4, 7, 4, 200, at(31), at(32), [("X-RateLimit-Remaining", "2")]),
        (9, 7, 2, 200, at(99), at(99), None),  # logged again under a later id
        (5, 8, 1, 429, at(0), None, [("Retry-After", "17")]), (6, 8, 2, 429, at(1), at(1), [("Retry-After", "soon")]), (7, 8, 3, 200, at(2), at(2), [])]
    attempts = spark.createDataFrame(rows, "attempt_id long, request_id long, attempt int, status int, sent_at timestamp, answered_at timestamp, "
                                           "headers array<struct<name: string, value: string>>")
    pages = spark.createDataFrame([(7, "acc", 2)], "request_id long, account_id string, page int")
    assert sorted(tuple(r) for r in retries.retry_report(attempts, pages).collect()) == [
        (7, "acc", 2, 4, 1, 200, 31.0, 1, 2), (8, None, None, 3, 2, 200, 2.0, 0, None)]


def test_functions_of_a_query_are_gone_after_it(spark, small):
    double, again = sql.SqlFunction("twice", "x INT", "x * 2"), sql.SqlFunction("four_times", "x INT", "twice(twice(x))")
    assert jobs.query_with_own_functions(spark, small, "SELECT four_times(3) AS x", (double, again)).first().x == 12
    for text, functions in (("SELECT twice(3)", ()), ("SELECT 1", (sql.SqlFunction("broken", "x INT", "x +"),))):
        with pytest.raises(sql.QueryError):
            jobs.query_with_own_functions(spark, small, text, functions)

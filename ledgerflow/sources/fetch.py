"""Fetching a run of the feed in parallel, through a transport that the caller supplies.

A *transport* is a picklable callable ``(endpoint, key, page) -> (status,
body)``: endpoint ``"accounts"`` with an item id, or ``"transactions"`` with an
account id and a page from 1.  Address, login and headers are its business.  It
may return None or raise if no response comes.

:func:`fetch_run` asks for the accounts of a run's items, then walks the
transaction pages of every account that they list.  Each account is walked in
one task, as a page decides whether there is a next one; ``parallelism`` tasks
run side by side, which also limits how many requests are open at once.
Responses go straight into the feed tables of ``feed_dir``, beside those of
earlier runs.  Every job that takes a folder of feed tables can read them.

Files of a task that fails don't count, and it is run again from its first key.
A run that is fetched again gets later request ids.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources import feed
from ledgerflow.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

Response = tuple[int, str]
Transport = Callable[[str, str, int], Response | None]

ACCOUNTS, TRANSACTIONS = "accounts", "transactions"
ATTEMPTS, PARALLELISM = 3, 8
# Characters of response bodies that a task passes on together.
BATCH_CHARS = 8 << 20

_ROW = {"key": pa.string(), "page": pa.int32(), "status": pa.int32(), "body": pa.string(), "requested_at": pa.timestamp("us", "UTC")}


def goes_on(body: str, fetched: int) -> tuple[bool, int]:
    """Whether another page follows this one, and the results so far; ``fetched`` came before it."""
    try:
        page = json.loads(body)
    except ValueError:
        return False, fetched
    if not isinstance(page, dict):
        return False, fetched
    results, total = page.get("results"), page.get("total")
    found = len(results) if isinstance(results, list) else 0
    declared = isinstance(total, int | float) and not isinstance(total, bool) and math.isfinite(total)
    return declared and found > 0 and fetched + found < total, fetched + found


def _ask(transport: Transport, endpoint: str, key: str, page: int, attempts: int) -> tuple[Response | None, dt.datetime]:
    for attempt in range(1, attempts + 1):
        asked_at = dt.datetime.now(dt.timezone.utc)
        try:
            if (response := transport(endpoint, key, page)) is not None:
                return response, asked_at
        except Exception as error:  # whatever a transport raises means that no response came
            log.warning("%s %s page %s, attempt %s: %r", endpoint, key, page, attempt, error)
    return None, asked_at


def _walk(transport: Transport, endpoint: str, key: str, attempts: int) -> Iterator[tuple]:
    page, fetched, more = 1, 0, True
    while more:
        response, asked_at = _ask(transport, endpoint, key, page, attempts)
        status, body = response or (None, None)
        yield key, page, status, body, asked_at
        more = endpoint == TRANSACTIONS and status == 200 and body is not None
        if more:
            more, fetched = goes_on(body, fetched)
        page += 1


def fetch(keys: DataFrame, endpoint: str, transport: Transport, parallelism: int = PARALLELISM, attempts: int = ATTEMPTS) -> DataFrame:
    """``key``, ``page``, ``status``, ``body`` and ``requested_at`` of every request for the distinct ``key`` values.

    Each task asks in order of key, so a transport can keep what it has read
    for the next one.  A request without response after ``attempts`` tries has
    null status and body.  Reading the result twice asks twice, so write it first.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, rows, chars = pa.schema(_ROW), [], 0
        for batch in batches:
            for key in batch.column("key").to_pylist():
                for row in _walk(transport, endpoint, key, attempts):
                    rows.append(dict(zip(_ROW, row, strict=True)))
                    chars += len(row[3] or "")
                    if chars >= BATCH_CHARS:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, chars = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return keys.select("key").distinct().repartition(parallelism).sortWithinPartitions("key").mapInArrow(
        run, "key string, page int, status int, body string, requested_at timestamp")


class FetchedRun(NamedTuple):
    """What one fetch landed: its rows of the two feed tables, and the keys that failed."""

    run: str
    account_responses: DataFrame
    transaction_pages: DataFrame
    failed: DataFrame


def _next_id(spark: SparkSession, feed_dir: str, name: str) -> int:
    try:
        return (read_table(spark, feed_dir, name).agg(F.max("request_id")).first()[0] or 0) + 1
    except AnalysisException:  # nothing landed so far
        return 1


def _land(rows: DataFrame, feed_dir: str, name: str, run: str, columns: dict[str, str]) -> DataFrame:
    """Add one run's responses to a feed table; returns them as written."""
    spark = rows.sparkSession
    first = _next_id(spark, feed_dir, name)
    responses = rows.select(
        (F.monotonically_increasing_id() + first).alias("request_id"), F.lit(run).alias(feed.RUN),
        *(F.col(column).alias(new) for column, new in columns.items()), "status", "body", "requested_at")
    responses.write.mode("append").partitionBy(feed.RUN).parquet(table_path(feed_dir, name))
    landed = spark.read.schema(responses.schema).parquet(table_path(feed_dir, name))  # there may be no file to take a schema from
    return landed.where((F.col(feed.RUN) == run) & (F.col("request_id") >= first))


def fetch_run(key_lists: DataFrame, transport: Transport, feed_dir: str, run: str | None = None,
              parallelism: int = PARALLELISM, attempts: int = ATTEMPTS) -> FetchedRun:
    """Fetch ``run`` (the latest in ``key_lists`` by default) and add it to the feed tables in ``feed_dir``.

    Items and accounts that fail don't stop the others.  ``feed_dir`` also gets
    the run's key lists, so it is complete for the jobs that land, refresh and
    merge a feed.
    """
    spark = key_lists.sparkSession
    run = run or key_lists.agg(F.max(feed.RUN)).first()[0]
    lists = key_lists.where(F.col(feed.RUN) == run)
    keys = feed.source_keys(lists)
    lists.write.mode("append").partitionBy(feed.RUN).parquet(table_path(feed_dir, "key_lists"))

    asked = lambda rows, key, endpoint: fetch(rows.select(F.col(key).alias("key")), endpoint, transport, parallelism, attempts)
    responses = _land(asked(keys, feed.ITEM, ACCOUNTS), feed_dir, "account_responses", run, {"key": feed.ITEM})
    accounts = feed.land_accounts(keys, responses).where(F.col(feed.ACCOUNT).isNotNull())
    pages = _land(asked(accounts, feed.ACCOUNT, TRANSACTIONS), feed_dir, "transaction_pages", run, {"key": feed.ACCOUNT, "page": "page"})
    return FetchedRun(run, responses, pages, feed.failed_keys(keys, responses, pages))


def requests_made(fetched: FetchedRun) -> DataFrame:
    """One row per request of a fetch, with the response as received."""
    rows = lambda table, endpoint, key, page: table.select(
        feed.RUN, F.lit(endpoint).alias("endpoint"), F.col(key).alias("key"), page.alias("page"), "status", "body")
    return rows(fetched.account_responses, ACCOUNTS, feed.ITEM, F.lit(None).cast("int")).union(
        rows(fetched.transaction_pages, TRANSACTIONS, feed.ACCOUNT, F.col("page")))

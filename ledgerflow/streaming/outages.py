"""Spells of failed requests, watched while the feed is being fetched.

Failures of one endpoint belong to one spell as long as each comes at most
``GAP`` after the one before it.  The stream carries only the failures' times,
in session windows; how much a spell hit is read from the requests between its
ends, so an outage that fails every key of a run takes no more state than a
short one.

Without a ``delay`` no request is ever too late: every call gives all spells so
far, the last one perhaps still growing.  With one, a spell is reported once,
when no request that could lengthen it is waited for any more.  A failure that
comes later still and lies outside the reported spells is set aside; see
:func:`late_failures`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.sources import feed
from ledgerflow.sources.tables import TableStore
from ledgerflow.streaming.pages import run_to_completion

GAP = dt.timedelta(seconds=60)
FAILED = "not (status <=> 200)"


def requests(responses: DataFrame, pages: DataFrame) -> DataFrame:
    """The requests of both endpoints, as a table or a stream: endpoint, key, status and time."""
    rows = lambda table, endpoint, key: table.select(F.lit(endpoint).alias("endpoint"), F.col(key).alias("key"), "status", "requested_at")
    return rows(responses, "accounts", feed.ITEM).union(rows(pages, "transactions", feed.ACCOUNT))


def follow_outages(stream: DataFrame, store: TableStore, folder: str, gap: dt.timedelta = GAP, delay: str | None = None) -> DataFrame:
    """Take in the :func:`requests` that have arrived since the last call; the ends of each spell so far.

    ``folder`` keeps progress and, with a ``delay`` such as "10 minutes", the
    spells that are over.
    """
    failures = stream.where(FAILED).select("endpoint", "requested_at").withWatermark("requested_at", delay or "0 seconds")
    window = F.session_window("requested_at", f"{gap.total_seconds():.6f} seconds")
    spells = failures.groupBy("endpoint", window).agg(
        F.min("requested_at").alias("started_at"), F.max("requested_at").alias("ended_at")).drop("session_window")
    if delay:
        run_to_completion(spells.writeStream.format("parquet").option("path", f"{folder}/spells"), f"{folder}/progress")
        return stream.sparkSession.read.parquet(f"{folder}/spells")
    name = "feed_outages"
    everything = spells.writeStream.outputMode("complete").foreachBatch(lambda batch, _: store.write(name, batch))
    run_to_completion(everything, f"{folder}/progress")
    return store.read(name)


def describe_outages(spells: DataFrame, requests: DataFrame) -> DataFrame:
    """How much each spell hit: its failures, all requests from its start to its end, and the keys and statuses of the failures."""
    failed = F.expr(FAILED)
    return _during(spells, requests, "inner").groupBy("endpoint", "started_at", "ended_at").agg(
        F.count_if(failed).alias("failures"), F.count("*").alias("requests"), F.count_distinct(F.when(failed, F.col("key"))).alias("keys"),
        F.array_sort(F.collect_set(F.when(failed, F.col("status")))).alias("statuses"))


def late_failures(spells: DataFrame, requests: DataFrame, delay: dt.timedelta, gap: dt.timedelta = GAP) -> DataFrame:
    """Failures that belong to no reported spell although theirs would be over: they came after the ``delay``."""
    newest = requests.where(FAILED).agg(F.max("requested_at").alias("newest"))
    over = F.col("requested_at") + F.lit(gap) < F.col("newest") - F.lit(delay)
    return _during(spells, requests.where(FAILED), "left_anti").join(F.broadcast(newest), over).drop("newest", "hour")  # one row


def _during(spells: DataFrame, requests: DataFrame, how: str) -> DataFrame:
    """Requests with the spell that they fall into; both sides meet by the hour."""
    hour = lambda time: F.date_trunc("hour", time)
    hours = spells.withColumn("hour", F.explode(F.sequence(hour("started_at"), hour("ended_at"), F.expr("interval 1 hour"))))
    requests = requests.withColumn("hour", hour("requested_at"))
    same = (requests.endpoint == hours.endpoint) & (requests.hour == hours.hour) & requests.requested_at.between(hours.started_at, hours.ended_at)
    joined = requests.join(hours, same, how)
    return joined if how == "left_anti" else joined.drop(hours.endpoint)


# Reference SQL (DuckDB).
STREAM_FEED_OUTAGES_SQL = """
WITH requests AS (
  SELECT 'accounts' AS endpoint, item_id AS key, status, requested_at FROM account_responses
  UNION ALL SELECT 'transactions', account_id, status, requested_at FROM transaction_pages
), failures AS (
  SELECT *, requested_at - lag(requested_at) OVER (PARTITION BY endpoint ORDER BY requested_at) AS after
  FROM requests WHERE status <> 200
), spells AS (
  SELECT *, count(*) FILTER (WHERE after IS NULL OR after > INTERVAL 60 SECONDS) OVER (
    PARTITION BY endpoint ORDER BY requested_at ROWS UNBOUNDED PRECEDING) AS spell FROM failures
), ends AS (
  SELECT endpoint, min(requested_at) AS started_at, max(requested_at) AS ended_at, count(*) AS failures,
         count(DISTINCT key) AS keys, list_sort(list_distinct(list(status))) AS statuses
  FROM spells GROUP BY endpoint, spell
)
SELECT endpoint, started_at, ended_at, failures,
       (SELECT count(*) FROM requests r WHERE r.endpoint = e.endpoint AND r.requested_at BETWEEN e.started_at AND e.ended_at) AS requests,
       keys, statuses
FROM ends e
"""

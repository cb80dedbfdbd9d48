"""Page walks followed while a fetch is still running.

Requests arrive as a stream.  For each account and run a small state machine
holds the pages so far and walks them in order until the declared total is
reached.  The moment a walk ends its account is reported, and a complete one's
pages are handed on, so nobody waits for the slowest account of a run.

Requests count in the order of their time within a batch of the stream, and a
later batch comes after an earlier one.  An account from which nothing has been
heard for ``PATIENCE`` is closed as stalled.  Time is that of the requests, not
the clock, so a replay gives the same answer.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from ledgerflow.sources import feed
from ledgerflow.streaming.pages import run_to_completion

# How long an account may be silent, and how long a closed one is remembered to ignore its late requests.
PATIENCE = dt.timedelta(hours=6)
REMEMBERED = dt.timedelta(days=7)
# How much older than the newest request one may be when it arrives.
DELAY = "1 day"

COMPLETE, FAILED, STALLED = "complete", "failed", "stalled"
_ROWS_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_OUTPUT = "run_started_at string, account_id string, outcome string, ended_us long, records long, page int, body string"


def stateful_session(spark: SparkSession) -> SparkSession:
    """A session of its own with the state store that state machines need."""
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", _ROWS_PROVIDER)
    return session


class PageWalk(StatefulProcessor):
    """The walk of one account in one run."""

    def __init__(self, patience: dt.timedelta = PATIENCE, remembered: dt.timedelta = REMEMBERED) -> None:
        self.patience, self.remembered = patience, remembered

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.pages = handle.getMapState("pages", "page int", "request_id long, good boolean, total double, results int")
        self.bodies = handle.getMapState("bodies", "request_id long", "body string")
        self.place = handle.getValueState("place", "page int, records long")
        self.closed = handle.getValueState("closed", "at long")

    def _wake(self, at_us: int, after: dt.timedelta) -> None:
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        self.handle.registerTimer(at_us // 1000 + int(after.total_seconds() * 1000))

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: object) -> Iterator[Row]:
        requests = []
        for row in rows:
            requests.append((row.requested_us, row.request_id, row.page, row.good, row.total, row.results))
            if row.body is not None and not self.closed.exists():
                self.bodies.updateValue((row.request_id,), (row.body,))
        if self.closed.exists():
            return
        for requested_us, *request in sorted(requests, key=lambda request: request[:2]):
            outcome = self._take(*request)
            if outcome:
                yield from self._close(key, outcome, requested_us)
                return
        self._wake(max(request[0] for request in requests), self.patience)

    def _take(self, request_id: int, page: int, good: bool, total: float | None, results: int) -> str | None:
        """Note a request and walk on; the outcome if the walk ends with it."""
        known = self.pages.getValue((page,)) if self.pages.containsKey((page,)) else None
        if known and known[0] > request_id:
            return None
        self.pages.updateValue((page,), (request_id, good, total, results))
        at, records = self.place.get() if self.place.exists() else (1, 0)
        if page < at:  # a page asked for again changes the sum, so the walk starts over
            at, records = 1, 0
        while self.pages.containsKey((at,)):
            _, good, total, results = self.pages.getValue((at,))
            records += results
            done = good and (total is None or records >= total)
            if done or not good or not results:
                self.place.update((at, records))
                return COMPLETE if done else FAILED
            at += 1
        self.place.update((at, records))
        return None

    def _close(self, key: tuple, outcome: str, at_us: int | None) -> Iterator[Row]:
        last, records = self.place.get() if outcome == COMPLETE else (0, 0)
        yield Row(run_started_at=key[0], account_id=key[1], outcome=outcome, ended_us=at_us, records=records, page=None, body=None)
        for page in range(1, last + 1):
            body = self.bodies.getValue((self.pages.getValue((page,))[0],))[0]
            yield Row(run_started_at=key[0], account_id=key[1], outcome=None, ended_us=None, records=None, page=page, body=body)
        for state in (self.pages, self.bodies, self.place):
            state.clear()
        self.closed.update((at_us or 0,))
        if at_us is not None:
            self._wake(at_us, self.remembered)

    def handleExpiredTimer(self, key: tuple, timerValues: object, expiredTimerInfo: object) -> Iterator[Row]:
        if self.closed.exists():
            self.closed.clear()
            return
        yield from self._close(key, STALLED, None)
        self.handle.registerTimer(expiredTimerInfo.getExpiryTimeInMs() + int(self.remembered.total_seconds() * 1000))

    def close(self) -> None:
        pass


def follow_walks(pages: DataFrame, folder: str, processor: PageWalk | None = None, delay: str = DELAY) -> None:
    """Take in all requests that have arrived since the last call and write down the walks that end with them.

    ``pages`` is a stream of page requests from a :func:`stateful_session`.
    ``folder`` keeps results and progress; Spark writes both so that a stopped
    stream goes on without losing or repeating anything.
    """
    parsed = F.from_json("body", feed.RECORD_PAGE_SCHEMA)
    good = F.coalesce((F.col("status") == 200) & feed.is_json_object("body"), F.lit(False))
    requests = pages.withWatermark("requested_at", delay).select(
        feed.RUN, feed.ACCOUNT, "page", "request_id", "requested_at", F.unix_micros("requested_at").alias("requested_us"), good.alias("good"),
        parsed.alias("_p"), F.when(good, F.col("body")).alias("body"))
    requests = requests.withColumn("total", feed.declared_total("_p")).withColumn(
        "results", F.coalesce(F.greatest(F.size("_p.results"), F.lit(0)), F.lit(0))).drop("_p")
    walks = requests.groupBy(feed.RUN, feed.ACCOUNT).transformWithState(
        processor or PageWalk(), _OUTPUT, outputMode="Append", timeMode="EventTime")
    written = walks.withColumn("ended_at", F.timestamp_micros("ended_us")).drop("ended_us")
    run_to_completion(written.writeStream.format("parquet").option("path", f"{folder}/walks"), f"{folder}/progress")


def ended_walks(spark: SparkSession, folder: str) -> DataFrame:
    """The accounts whose walk has ended, with how and when, and the number of records of complete ones."""
    return spark.read.parquet(f"{folder}/walks").where("outcome is not null").select(
        feed.RUN, feed.ACCOUNT, "outcome", "ended_at", "records")


def walked_records(spark: SparkSession, folder: str) -> DataFrame:
    """The transaction records of complete accounts, each as JSON text with its page and position."""
    pages = spark.read.parquet(f"{folder}/walks").where("page is not null")
    results = F.from_json("body", feed.RECORD_PAGE_SCHEMA)["results"]
    return pages.select(feed.RUN, feed.ACCOUNT, "page", F.posexplode(results).alias("position", "record"))


def account_walks(pages: DataFrame, ended: DataFrame) -> DataFrame:
    """Every account in ``pages`` with its outcome; one whose walk hasn't ended is stalled."""
    waiting = pages.select(feed.RUN, feed.ACCOUNT).distinct().join(ended, [feed.RUN, feed.ACCOUNT], "left_anti")
    return ended.union(waiting.select(
        feed.RUN, feed.ACCOUNT, F.lit(STALLED), F.lit(None).cast("timestamp"), F.lit(0).cast("long")))

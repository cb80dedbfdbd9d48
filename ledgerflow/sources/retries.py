"""How the attempts behind page requests went: retries, rate limits and waiting times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def header(name: str) -> Column:
    """The trimmed value of the first header called ``name`` in any case."""
    first = F.get(F.filter("headers", lambda entry: F.lower(entry["name"]) == name.lower()), 0)
    return F.regexp_replace(first["value"], r"^\s+|\s+$", "")


def wait_until() -> Column:
    """When the answer's Retry-After is over: seconds count from the answer, an HTTP date is a time; else NULL."""
    value = header("Retry-After")
    seconds = F.when(value.rlike(r"^\d{1,9}$"), F.make_dt_interval(secs=value.try_cast("int")))
    date = F.regexp_extract(value, r"^[A-Za-z]{3}, (\d{2} [A-Za-z]{3} \d{4} \d{2}:\d{2}:\d{2}) GMT$", 1)
    return F.coalesce(F.col("answered_at") + seconds, F.try_to_timestamp(F.concat(date, F.lit(" +0000")), F.lit("dd MMM yyyy HH:mm:ss Z")))


def retry_report(attempts: DataFrame, pages: DataFrame) -> DataFrame:
    """One row per request: its attempts, how it ended, how long that took, and retries sent before they were allowed.

    An attempt that was logged twice counts once.
    """
    fields = ("attempt_id", "status", "sent_at", "answered_at", "headers")
    once = attempts.groupBy("request_id", "attempt").agg(F.min_by(F.struct(*fields), "attempt_id").alias("a")).select("request_id", "attempt", "a.*")
    remaining = header("X-RateLimit-Remaining")
    tries = once.select(
        "request_id", "attempt", "status", "sent_at", wait_until().alias("wait_until"),
        F.when(remaining.rlike(r"^\d+$"), remaining.try_cast("bigint")).alias("remaining"))
    early = F.col("sent_at") < F.lag("wait_until").over(Window.partitionBy("request_id").orderBy("attempt"))
    report = tries.withColumn("early", early).groupBy("request_id").agg(
        F.count("*").alias("attempts"), F.count_if(F.col("status") == 429).alias("limited"), F.max_by("status", "attempt").alias("final_status"),
        ((F.unix_micros(F.max_by("sent_at", "attempt")) - F.unix_micros(F.min_by("sent_at", "attempt"))) / 1e6).alias("seconds"),
        F.count_if("early").alias("too_early"), F.min("remaining").alias("least_remaining"))
    return report.join(pages.select("request_id", "account_id", "page"), "request_id", "left").select(
        "request_id", "account_id", "page", "attempts", "limited", "final_status", "seconds", "too_early", "least_remaining")

"""What each account will spend next month, judged on a month that is held out."""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import MONEY_DECIMAL

# Forecasts to choose from: the mean or the median of so many months.
CHOICES = [("mean", 1), ("mean", 2), ("mean", 3), ("mean", 6), ("mean", 12), ("median", 3), ("median", 6), ("median", 12)]
REPEATED = CHOICES[0]


class Forecast(NamedTuple):
    """Forecasts per account and month, the choice behind them, and total absolute errors in the held-out month."""

    rows: DataFrame
    choice: tuple[str, int]
    error: float
    repeated_error: float


def _month(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def _predict(choice: tuple[str, int], target: int) -> Column:
    """Spend in month ``target`` from the months before it, from the account's first one on; 0 if there are none."""
    kind, months = choice
    begin = F.greatest(F.col("first"), F.lit(target - months))
    spends = F.when(begin < target, F.transform(
        F.sequence(begin, F.greatest(begin, F.lit(target - 1))), lambda month: F.coalesce(F.col("spend")[month], F.lit(0.0))))
    size = F.size(spends)
    if kind == "mean":
        value = F.aggregate(spends, F.lit(0.0), lambda total, spend: total + spend) / size
    else:
        ordered = F.array_sort(spends)
        value = (F.get(ordered, F.floor((size - 1) / 2).cast("int")) + F.get(ordered, F.floor(size / 2).cast("int"))) / 2
    return F.coalesce(value, F.lit(0.0))


def forecast_spend(transactions: DataFrame, month: dt.date | None = None) -> Forecast:
    """Forecast ``month`` (the latest with transactions by default) and the one after it.

    Of several simple forecasts the one is used that would have been closest in
    the month before ``month``, over all accounts.  ``month`` itself is held
    out: neither the choice nor its forecast has seen it.
    """
    rows = transactions.where("date is not null and account_id is not null").select(
        "account_id", _month(F.col("date")).alias("month"), F.when(F.col("amount") < 0, -F.col("amount")).alias("spent"))
    held_out = month.year * 12 + month.month - 1 if month else rows.agg(F.max("month")).first()[0] or 0
    # One row per account, with a map from month to spend.
    monthly = rows.where(F.col("month") <= held_out).groupBy("account_id", "month").agg(
        F.coalesce(F.sum(F.col("spent").cast(MONEY_DECIMAL)), F.lit(0)).cast("double").alias("spent"))
    accounts = monthly.groupBy("account_id").agg(
        F.min("month").alias("first"), F.map_from_entries(F.collect_list(F.struct("month", "spent"))).alias("spend")).where(F.col("first") < held_out)

    def errors(target: int, choices: list[tuple[str, int]]) -> list[float]:
        actual = F.coalesce(F.col("spend")[target], F.lit(0.0))
        sums = [F.sum(F.abs(_predict(choice, target) - actual)).alias(f"error{k}") for k, choice in enumerate(choices)]
        return [error or 0.0 for error in accounts.where(F.col("first") < target).agg(*sums).first()]

    found = errors(held_out - 1, CHOICES)
    choice = CHOICES[found.index(min(found))]
    error, repeated = errors(held_out, [choice, REPEATED])
    day = lambda number: F.lit(dt.date(number // 12, number % 12 + 1, 1)) if number >= 12 else F.lit(None).cast("date")
    forecasts = F.array(
        F.struct(day(held_out).alias("month"), F.coalesce(F.col("spend")[held_out], F.lit(0.0)).alias("actual"), _predict(choice, held_out).alias("predicted")),
        F.struct(day(held_out + 1).alias("month"), F.lit(None).cast("double").alias("actual"), _predict(choice, held_out + 1).alias("predicted")))
    return Forecast(accounts.select("account_id", F.inline(forecasts)), choice, error, repeated)

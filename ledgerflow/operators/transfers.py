"""Money that moves between the household's own accounts.

A transfer shows up twice, as a debit of one account and a credit of another.
:func:`match_transfers` pairs the two sides; the cash flow leaves them out, and
money trails follow them from account to account.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.config import checkpoint_dir
from ledgerflow.functions.columns import MONEY_DECIMAL

DAYS = 3
_PAIR = ("debit_id string, credit_id string, from_account string, from_name string, to_account string, to_name string, "
         "debit_date date, credit_date date, amount double, currency string")


def _pairs(sides: list[dict], days: range) -> Iterator[tuple[dict, dict]]:
    """Debits and credits of one amount, closest dates first, then by debit id and credit id."""
    debits = sorted((row for row in sides if row["debit"]), key=lambda row: row["id"])
    # Credits that are left, by day and account, in order of id.
    left: dict[int, dict[str, deque]] = defaultdict(lambda: defaultdict(deque))
    for row in sorted((row for row in sides if not row["debit"]), key=lambda row: row["id"]):
        left[row["date"].toordinal()][row["account_id"]].append(row)
    for apart in days:
        waiting = []
        for debit in debits:
            day = debit["date"].toordinal()
            queues = [queue for other in {day - apart, day + apart} if other in left
                      for account, queue in left[other].items() if queue and account != debit["account_id"]]
            if queues:
                yield debit, min(queues, key=lambda queue: queue[0]["id"]).popleft()
            else:
                waiting.append(debit)
        debits = waiting


def _match(days: range) -> Callable[[pa.Table], pa.Table]:
    names = [field.split()[0] for field in _PAIR.split(", ")]
    types = [pa.string()] * 6 + [pa.date32()] * 2 + [pa.float64(), pa.string()]

    def match(sides: pa.Table) -> pa.Table:
        rows = [(debit["id"], credit["id"], debit["account_id"], debit["account_name"], credit["account_id"], credit["account_name"],
                 debit["date"], credit["date"], debit["amount"], debit["currency"]) for debit, credit in _pairs(sides.to_pylist(), days)]
        columns = zip(*rows, strict=True) if rows else [()] * len(names)
        return pa.table([pa.array(column, kind) for column, kind in zip(columns, types, strict=True)], names)

    return match


def _with_partner(sides: DataFrame, days: int) -> DataFrame:
    """Rows that may have the other side within ``days``, each with the ``period`` that all its possible partners lie in.

    Worked out on one row per amount and day, so a very common amount is no hot spot.
    """
    amount = Window.partitionBy("currency", "amount").orderBy("day")
    near = amount.rangeBetween(-days, days)
    by_day = (
        sides.groupBy("currency", "amount", "date").agg(F.count_if("debit").alias("debits"), F.count_if(~F.col("debit")).alias("credits"))
        .withColumn("day", F.unix_date("date"))
        .withColumn("debits_near", F.sum("debits").over(near)).withColumn("credits_near", F.sum("credits").over(near))
        .where("(debits > 0 and credits_near > 0) or (credits > 0 and debits_near > 0)")
        .withColumn("begins", F.coalesce(F.col("day") - F.lag("day").over(amount) > days, F.lit(True)).cast("int"))
        .withColumn("period", F.sum("begins").over(amount)))
    return sides.join(by_day.select("currency", "amount", "date", "period"), ["currency", "amount", "date"])


def match_transfers(curated: DataFrame, days: int = DAYS) -> DataFrame:
    """Pairs of a debit and a credit that are the two sides of one transfer.

    Both have the same currency and absolute amount, lie on different accounts
    and at most ``days`` apart.  Of all possible pairs the closest in time are
    taken first, then by debit id and credit id; no transaction is in two.

    Sides of one day are matched first, each day and amount by itself.  What is
    left is matched over the other days.  The sides are written down first, so
    ``curated`` is worked out only once.
    """
    checkpoint_dir(curated.sparkSession)
    sides = curated.where("account_id is not null and date is not null and amount <> 0 and type in ('DEBIT', 'CREDIT')").select(
        "id", "account_id", "account_name", "date", F.abs("amount").alias("amount"), "currency", (F.col("type") == "DEBIT").alias("debit")).checkpoint()
    same_day = _with_partner(sides, 0).groupBy("currency", "amount", "date").applyInArrow(_match(range(1)), _PAIR).checkpoint()
    matched = same_day.select(F.explode(F.array("debit_id", "credit_id")).alias("id"))
    left = sides.join(matched, "id", "left_anti")
    other_days = _with_partner(left, days).groupBy("currency", "amount", "period").applyInArrow(_match(range(1, days + 1)), _PAIR)
    return same_day.union(other_days)


def household_cashflow(curated: DataFrame, transfers: DataFrame) -> DataFrame:
    """Income, spending and savings per month and currency, and what only moved between own accounts."""
    moved = transfers.select(F.explode(F.array("debit_id", "credit_id")).alias("id"), F.lit(True).alias("transfer"))
    rows = curated.where("date is not null and amount is not null and type in ('DEBIT', 'CREDIT')").join(moved, "id", "left")
    total = lambda condition: F.coalesce(F.sum(F.when(F.expr(condition), F.abs("amount").cast(MONEY_DECIMAL))), F.lit(0))
    sums = rows.groupBy(F.trunc("date", "month").alias("month"), "currency").agg(
        total("transfer is null and type = 'CREDIT'").alias("income"), total("transfer is null and type = 'DEBIT'").alias("spending"),
        total("transfer and type = 'DEBIT'").alias("moved"))
    return sums.select("month", "currency", *(F.expr(value).cast("double").alias(name) for name, value in {
        "income": "income", "spending": "spending", "saved": "income - spending", "moved": "moved"}.items()))


def money_trails(transfers: DataFrame, start: str | None = None) -> DataFrame:
    """The accounts that money from ``start`` can have reached, with the earliest day and the fewest transfers.

    Each step follows the accounts that were reached for the first time, or
    earlier than before, through their later transfers.  An account reached
    sooner can pass on all that it could have passed on later, so only the
    earliest day counts and cycles end.  By default ``start`` is the account
    with the most outgoing transfers.
    """
    checkpoint_dir(transfers.sparkSession)
    hops = transfers.select("from_account", "to_account", "to_name", "debit_date", "credit_date").checkpoint()
    if start is None:
        busiest = hops.groupBy("from_account").count().orderBy(F.desc("count"), "from_account").first()
        start = busiest and busiest.from_account
    arrive = lambda trails, step: trails.where(F.col("to_account") != start).groupBy(F.col("to_account").alias("account_id")).agg(
        F.max("to_name").alias("account_name"), F.min("credit_date").alias("reached_on"), F.lit(step).alias("transfers"))
    reached = arrive(hops.where(F.col("from_account") == start), 1).checkpoint()
    latest, step = reached, 1
    while not latest.isEmpty():
        step += 1
        onward = hops.join(latest.select(F.col("account_id").alias("from_account"), "reached_on"), "from_account").where(
            F.col("debit_date") >= F.col("reached_on")).drop("reached_on")
        before = reached.select("account_id", F.col("reached_on").alias("before"))
        latest = arrive(onward, step).join(before, "account_id", "left").where("before is null or reached_on < before").drop("before").checkpoint()
        reached = reached.union(latest).groupBy("account_id").agg(
            F.max("account_name").alias("account_name"), F.min("reached_on").alias("reached_on"), F.min("transfers").alias("transfers")).checkpoint()
    return reached

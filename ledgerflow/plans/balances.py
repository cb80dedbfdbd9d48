"""Whether bank balances add up: with their closing balances, and from one refresh to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import MONEY_DECIMAL
from ledgerflow.plans.refresh import fetched_versions
from ledgerflow.sources import feed


def balance_check(keys: DataFrame, responses: DataFrame, pages: DataFrame, last_accounts: DataFrame, last_transactions: DataFrame) -> DataFrame:
    """Gaps in the balance of each bank account that one run of the feed lists.

    ``closing_gap`` is the balance less the closing balance.  ``movement_gap``
    is the balance less that of the last refresh (``last_accounts``) less
    ``moved``, the sum of the run's transactions whose ids aren't in
    ``last_transactions``.  ``moved`` is unknown for an account whose
    transactions weren't fetched in full.  All sums are exact.
    """
    landed = feed.land_accounts(feed.source_keys(keys), responses).where("account_id is not null")
    closing = F.from_json("record", "bankData struct<closingBalance: double>")["bankData"]["closingBalance"]
    banks = landed.where(F.get_json_object("record", "$.type") == "BANK").groupBy("account_id").agg(F.min_by(
        F.struct(feed.record_amount("record", "balance").alias("balance"), closing.alias("closing_balance")),
        F.struct("request_id", "position")).alias("now")).select("account_id", "now.*")

    # The balance that all of an account's rows agree on.
    agreed = F.when((F.min("balance") == F.max("balance")) & (F.count("balance") == F.count("*")), F.min("balance"))
    previous = last_accounts.groupBy(F.col("id").alias("account_id")).agg(agreed.alias("previous_balance"))

    fetched = fetched_versions(keys, responses, pages).where("id is not null").groupBy("account_id", "id").agg(
        F.max_by(F.struct("amount"), F.struct("page", "position"))["amount"].alias("amount"))
    new = fetched.join(last_transactions.select("id").where("id is not null").distinct(), "id", "left_anti")
    moved = new.groupBy("account_id").agg(F.sum(F.col("amount").cast(MONEY_DECIMAL)).alias("sum"))
    complete = feed.walk_pages(pages).where("ok").select("account_id", F.lit(0).cast(MONEY_DECIMAL).alias("nothing"))

    exact = lambda name: F.col(name).cast(MONEY_DECIMAL)
    return (
        banks.join(previous, "account_id", "left").join(complete, "account_id", "left").join(moved, "account_id", "left")
        .withColumn("moved", F.when(F.col("nothing").isNotNull(), F.coalesce("sum", "nothing")))
        .select("account_id", "balance", "closing_balance", (exact("balance") - exact("closing_balance")).cast("double").alias("closing_gap"),
                "previous_balance", F.col("moved").cast("double").alias("moved"),
                (exact("balance") - exact("previous_balance") - exact("moved")).cast("double").alias("movement_gap")))

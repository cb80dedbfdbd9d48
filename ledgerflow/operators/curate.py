"""Completed and curated transactions for dashboards.

Lookups (merchants by description, folded categories, account details) are
aggregated to one row per key before the join, so a description, category or
account with very many transactions meets a single row and the join can be
split; which lookup is broadcast is left to Spark's size checks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import default_currency, nfc_fold
from ledgerflow.operators.quality import normalize_description

ACCOUNT_DETAILS = {"account_name": "name", "account_type": "type", "subtype": "subtype", "owner": "owner"}
CURATED_COLUMNS = [
    "account_id", "date", "amount", "currency", "category", "description", "type", "status", "operation_type",
]


def _agreed(c: str | Column) -> Column:
    """The value that all rows of a group share; NULL where they differ or any is NULL."""
    return F.when((F.min(c) == F.max(c)) & (F.count(c) == F.count(F.lit(1))), F.min(c))


def complete_merchants(transactions: DataFrame) -> DataFrame:
    """Name the merchant of transactions without one, from others with the same description.

    Descriptions are compared without reference number, case and spacing.  A
    description that goes with several merchant names names nobody.
    """
    rows = transactions.withColumn("_norm", normalize_description(F.col("description"))).where("_norm != ''")
    name = F.col("merchant.name")
    known = (
        rows.where(name.isNotNull())
        .groupBy("_norm")
        .agg(_agreed(name).alias("merchant_name"), _agreed(F.col("merchant.cnpj")).alias("cnpj"))
        .where("merchant_name is not null")
    )
    return rows.where(name.isNull()).join(known, "_norm").select(
        "id", "account_id", "date", "amount", "merchant_name", "cnpj")


def curate_transactions(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each transaction id once, with folded category, default currency and account details.

    Of several rows with one id a posted one stays, then the greatest by
    ``CURATED_COLUMNS`` in turn, so the result does not depend on row order or
    repeats.  Account details on which an account's rows differ are NULL.
    """
    named = transactions.where("id is not null")
    folded = named.select("category").where("category is not null").distinct().select(
        "category", nfc_fold("category").alias("_folded"))
    uniform = (
        named.join(folded, "category", "left")
        .withColumn("category", F.col("_folded"))
        .withColumn("currency", default_currency("currency_code"))
    )
    best = F.max(F.struct(F.col("status").eqNullSafe("POSTED").alias("_posted"), *CURATED_COLUMNS))
    once = uniform.groupBy("id").agg(best.alias("_row")).select("id", *[f"_row.{c}" for c in CURATED_COLUMNS])
    details = accounts.where("id is not null").groupBy(F.col("id").alias("account_id")).agg(
        *[_agreed(c).alias(f"_{new}") for new, c in ACCOUNT_DETAILS.items()])
    return once.join(details, "account_id", "left").select(
        "id", *CURATED_COLUMNS, *[F.col(f"_{new}").alias(new) for new in ACCOUNT_DETAILS])

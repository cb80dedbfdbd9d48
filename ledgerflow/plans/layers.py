"""Writing the cleansed layer and the quarantine table.

Each write publishes a new version in the warehouse (see
:class:`ledgerflow.sources.tables.TableStore`) and reports the number of
rows it wrote, observed during the write itself.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.cleanse import cleanse_accounts, cleanse_transactions, quarantine_reasons
from ledgerflow.operators.curate import curate_transactions
from ledgerflow.sources.tables import TableStore, WriteResult

log = logging.getLogger(__name__)

QUARANTINE_REASONS = ("id", "amount", "date")


def write_cleansed_accounts(store: TableStore, raw_accounts: DataFrame, processed_at=None) -> WriteResult:
    result = store.write("cleansed_accounts", cleanse_accounts(raw_accounts, processed_at))
    log.info("cleansed_accounts: %s rows", result.rows)
    return result


def write_cleansed_transactions(store: TableStore, raw_transactions: DataFrame, processed_at=None) -> WriteResult:
    """Write the cleansed table with each file sorted by date.

    Sorting inside each partition (no shuffle) makes the Parquet row-group
    statistics on ``date`` tight, so date-range filters skip row groups.
    """
    cleansed = cleanse_transactions(raw_transactions, processed_at).sortWithinPartitions("date")
    result = store.write("cleansed_transactions", cleansed)
    log.info("cleansed_transactions: %s rows", result.rows)
    return result


def write_quarantine(spark: SparkSession, store: TableStore, raw_transactions: DataFrame) -> dict[str, int]:
    """Write the quarantine table; return the row count per reason."""
    obs = Observation(f"quarantine_{uuid.uuid4().hex[:8]}")
    rows = quarantine_reasons(raw_transactions).observe(
        obs, *[F.count(F.when(F.col("reason") == r, 1)).alias(r) for r in QUARANTINE_REASONS]
    )
    store.write("quarantine", rows)
    counts = {r: int(obs.get[r]) for r in QUARANTINE_REASONS}
    log.info("quarantine rows per reason: %s", counts)
    return counts


def write_curated(store: TableStore, transactions: DataFrame, accounts: DataFrame) -> tuple[int, int]:
    """Write the curated table; return its row count and the number of rows left out for lack of an id."""
    result = store.write("curated_transactions", curate_transactions(transactions, accounts))
    without_id = transactions.where("id is null").count()
    log.info("curated_transactions: %s rows; left out without id: %s", result.rows, without_id)
    return result.rows, without_id

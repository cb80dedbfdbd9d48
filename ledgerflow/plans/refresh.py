"""Full reload and incremental merge of the feed into the warehouse.

``refresh`` is the batch reload: land the run into the raw tables, cleanse
what was just written, repoint the ``transactions`` and ``accounts`` views
and report each layer.  Every table write publishes a new version, so a
failure at any step leaves the previous tables readable, and a rerun simply
publishes the same rows again.

``upsert_fetched_transactions`` merges *every* run's fetched records into a
table keyed by transaction id, keeping each id's newest version.  Choosing
the newest version is a ``max`` over a struct ordered by (run, page,
position) -- a plain aggregate with map-side combine, so an id repeated many
times never gathers in one task.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.columns import parse_date
from ledgerflow.operators.cleanse import cleanse_accounts, cleanse_transactions
from ledgerflow.plans.landing import RunFeed, land_raw_accounts, land_raw_transactions, latest_run
from ledgerflow.sources import feed
from ledgerflow.sources.tables import TableStore, literal_rows, register_views

log = logging.getLogger(__name__)

REPORT_SCHEMA = "table_name string, written boolean, rows bigint, failed_items bigint, failed_accounts bigint"


def failed_counts(run_feed: RunFeed) -> tuple[int, int]:
    row = run_feed.failed().agg(
        F.count(F.when(F.col("kind") == "item", 1)).alias("items"),
        F.count(F.when(F.col("kind") == "account", 1)).alias("accounts"),
    ).first()
    return int(row["items"]), int(row["accounts"])


class IncompleteFetch(RuntimeError):
    """A strict refresh found failed items or accounts and published nothing."""


def refresh(spark: SparkSession, store: TableStore, keys: DataFrame, responses: DataFrame, pages: DataFrame,
            run: str | None = None, processed_at=None, strict: bool = False) -> DataFrame:
    """Reload ``run`` (default latest) into raw and cleansed tables; report.

    By default failed items and accounts are left out and counted in the
    report.  With ``strict`` any failure stops the refresh before a table is
    written, so the published tables never mix complete and partial data.
    """
    run = run or latest_run(keys)
    if run is None:
        return literal_rows(spark, [(t, False, store.row_count(t), 0, 0) for t in LAYER_TABLES], REPORT_SCHEMA)
    run_feed = RunFeed.of(keys, responses, pages, run)
    try:
        if strict:
            items, accounts = failed_counts(run_feed)
            if items or accounts:
                raise IncompleteFetch(f"run {run}: {items} failed items, {accounts} failed accounts; nothing written")
        return _refresh(spark, store, keys, responses, pages, run_feed, processed_at)
    finally:
        run_feed.release()


def _cleanse_sorted(raw: DataFrame, processed_at) -> DataFrame:
    # files sorted by date keep Parquet row-group statistics on date tight
    return cleanse_transactions(raw, processed_at).sortWithinPartitions("date")


LAYER_TABLES = ("raw_accounts", "raw_transactions", "cleansed_accounts", "cleansed_transactions")


def _refresh(spark: SparkSession, store: TableStore, keys: DataFrame, responses: DataFrame, pages: DataFrame,
             run_feed: RunFeed, processed_at) -> DataFrame:
    run = run_feed.run
    raw_acc = land_raw_accounts(spark, store, keys, responses, run, run_feed)
    raw_tx = land_raw_transactions(spark, store, keys, responses, pages, run, run_feed)

    def cleanse(name: str, raw_written: bool, raw_name: str, fn):
        if not raw_written:
            return (name, False, store.row_count(name))
        result = store.write(name, fn(store.read(raw_name), processed_at))
        return (name, True, result.rows)

    clean_acc = cleanse("cleansed_accounts", raw_acc.written, "raw_accounts", cleanse_accounts)
    clean_tx = cleanse("cleansed_transactions", raw_tx.written, "raw_transactions", _cleanse_sorted)
    if store.exists("cleansed_transactions") and store.exists("cleansed_accounts"):
        register_views(spark, store.read("cleansed_transactions"), store.read("cleansed_accounts"))
        publish(spark, store)
    items, accounts = failed_counts(run_feed)
    rows = [
        ("raw_accounts", raw_acc.written, raw_acc.rows),
        ("raw_transactions", raw_tx.written, raw_tx.rows),
        clean_acc,
        clean_tx,
    ]
    log.info("refresh of run %s: %s; failed items %s, failed accounts %s", run, rows, items, accounts)
    return literal_rows(spark, [(*r, items, accounts) for r in rows], REPORT_SCHEMA)


def publish(spark: SparkSession, store: TableStore) -> None:
    """Record which versions of the cleansed tables belong together, as one commit."""
    names = ("cleansed_transactions", "cleansed_accounts")
    store.write("published", literal_rows(spark, [(n, store.current_path(n)) for n in names],
                                          "table_name string, path string"))


def open_published(spark: SparkSession, store: TableStore) -> None:
    """Open the views over the tables of the last finished refresh, in any session.

    Both tables come from one commit, so a refresh that is under way shows
    neither of its tables.
    """
    paths = {r["table_name"]: r["path"] for r in store.read("published").collect()}
    register_views(spark, *(spark.read.format(store.fmt).load(paths[n])
                            for n in ("cleansed_transactions", "cleansed_accounts")))


# Fields read from each fetched record for the merged table.
RECORD_FIELDS_SCHEMA = (
    "id string, date string, description string, category string, type string, "
    "status string, currencyCode string, operationType string"
)
MERGED_COLUMNS = [
    "id", "account_id", "date", "amount", "description", "category", "type", "status",
    "currency_code", "operation_type", "_ingested_at",
]


def fetched_versions(keys: DataFrame, responses: DataFrame, pages: DataFrame) -> DataFrame:
    """Every run's fetched transaction records, cleansed, with their position.

    The same rows the raw table of each run would hold (records of fully
    fetched accounts that the run's accounts listed), read with a fixed
    schema so no per-run inference is needed.
    """
    listed = (
        feed.land_accounts(feed.source_keys(keys), responses)
        .where(F.col("account_id").isNotNull())
        .select("run_started_at", "account_id")
        .distinct()
    )
    records = feed.assembled_records(pages).join(listed, ["run_started_at", "account_id"], "left_semi")
    rec = F.from_json("record", RECORD_FIELDS_SCHEMA)
    return records.select(
        "run_started_at", "page", "position", "account_id", rec.alias("_r"), feed.record_amount("record").alias("amount")
    ).select(
        "run_started_at",
        "page",
        "position",
        F.col("_r.id").alias("id"),
        "account_id",
        parse_date(F.col("_r.date")).alias("date"),
        "amount",
        F.col("_r.description").alias("description"),
        F.col("_r.category").alias("category"),
        F.col("_r.type").alias("type"),
        F.col("_r.status").alias("status"),
        F.col("_r.currencyCode").alias("currency_code"),
        F.col("_r.operationType").alias("operation_type"),
        F.col("run_started_at").alias("_ingested_at"),
    )


def merge_newest(target: DataFrame, source: DataFrame) -> DataFrame:
    """Newest source version per id, plus target rows of ids the source lacks."""
    fields = [c for c in MERGED_COLUMNS if c != "id"]
    newest = (
        source.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max(F.struct("run_started_at", "page", "position", *fields)).alias("_v"))
        .select("id", *[F.col("_v").getField(c).alias(c) for c in fields])
    )
    tgt = target.select(*MERGED_COLUMNS)
    kept = tgt.where(F.col("id").isNotNull()).join(newest.select("id"), "id", "left_anti").dropDuplicates()
    null_ids = tgt.where(F.col("id").isNull())
    return newest.unionByName(kept.select(*MERGED_COLUMNS)).unionByName(null_ids)


def upsert_fetched_transactions(spark: SparkSession, store: TableStore, keys: DataFrame, responses: DataFrame,
                                pages: DataFrame, target: DataFrame) -> DataFrame:
    """Merge all runs into ``target`` (the cleansed transactions) and publish the result.

    Every call starts from the target as it is now and from all recorded runs,
    so rows that reach either side between two calls appear, and a rerun
    without changes publishes the same rows.
    """
    merged = merge_newest(target, fetched_versions(keys, responses, pages))
    result = store.write("merged_transactions", merged)
    log.info("merged_transactions: %s rows", result.rows)
    return store.read("merged_transactions")


# Reference SQL (DuckDB, after the cleansed common table expressions): all runs' fetched transactions.
FETCHED_TRANSACTIONS_CTE_SQL = f"""
, {feed.PAGE_WALK_CTE_SQL.strip()},
kept AS (
  SELECT t.request_id FROM t JOIN verdict v USING (run_started_at, account_id)
  WHERE NOT v.missing AND NOT v.bad AND t.page <= v.tpage
), {feed.PAGE_RECORDS_CTE_SQL.strip()},
{feed.FEED_KEYS_CTE_SQL.strip()},
listed AS (
  SELECT DISTINCT f.run_started_at,
         json_extract_string(json_extract(f.body, '$.results[' || x.i || ']'), '$.id') AS account_id
  FROM keys k JOIN first_response f USING (run_started_at, item_id),
       range(CAST(coalesce(json_array_length(f.body, '$.results'), 0) AS BIGINT)) AS x(i)
  WHERE f.status = 200 AND (CASE WHEN json_valid(f.body) THEN json_type(f.body) = 'OBJECT' ELSE FALSE END)
), src AS (
  SELECT r.run_started_at, r.page, r.position, r.account_id,
         json_extract_string(r.rec, '$.id') AS id,
         json_extract_string(r.rec, '$.date') AS date_text,
         regexp_replace(json_extract_string(r.rec, '$.amount'), '^\\s+|\\s+$', '', 'g') AS amount_text,
         json_extract_string(r.rec, '$.description') AS description,
         json_extract_string(r.rec, '$.category') AS category,
         json_extract_string(r.rec, '$.type') AS type,
         json_extract_string(r.rec, '$.status') AS status,
         json_extract_string(r.rec, '$.currencyCode') AS currency_code,
         json_extract_string(r.rec, '$.operationType') AS operation_type
  FROM recs r
  WHERE r.request_id IN (SELECT request_id FROM kept)
    AND (r.run_started_at, r.account_id) IN (SELECT (run_started_at, account_id) FROM listed)
), fetched AS (
  SELECT run_started_at, page, position, id, account_id,
         CASE WHEN regexp_matches(date_text, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN TRY_CAST(substr(date_text, 1, 10) AS DATE)
              WHEN regexp_matches(date_text, '^[0-9]{{4}}-[0-9]{{2}}$') THEN TRY_CAST(date_text || '-01' AS DATE)
         END AS date,
         CASE WHEN regexp_matches(amount_text, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')
              THEN CAST(amount_text AS DOUBLE) END AS amount,
         description, category, type, status, currency_code, operation_type, run_started_at AS _ingested_at
  FROM src
)"""

# The merged table for all runs over the cleansed raw transactions.
UPSERT_FETCHED_TRANSACTIONS_SQL = FETCHED_TRANSACTIONS_CTE_SQL + """
, newest AS (
  SELECT * EXCLUDE (run_started_at, page, position) FROM fetched WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_started_at DESC, page DESC, position DESC) = 1
)
SELECT * FROM newest
UNION ALL
SELECT DISTINCT id, account_id, date, amount, description, category, type, status, currency_code, operation_type,
       _ingested_at
FROM transactions WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM newest)
UNION ALL
SELECT id, account_id, date, amount, description, category, type, status, currency_code, operation_type,
       _ingested_at
FROM transactions WHERE id IS NULL
"""


def _refresh_reference_sql() -> str:
    return f"""
WITH {feed.PAGE_WALK_CTE_SQL.strip()},
kept AS (
  SELECT t.request_id FROM t JOIN verdict v USING (run_started_at, account_id)
  WHERE NOT v.missing AND NOT v.bad AND t.page <= v.tpage
), {feed.PAGE_RECORDS_CTE_SQL.strip()},
{feed.FEED_KEYS_CTE_SQL.strip()},
latest AS (SELECT max(run_started_at) AS run FROM key_lists),
chosen AS (
  SELECT k.run_started_at, k.item_id, f.status,
         CASE WHEN json_valid(f.body) THEN json_type(f.body) = 'OBJECT' ELSE FALSE END AS is_obj, f.body
  FROM keys k LEFT JOIN first_response f USING (run_started_at, item_id)
  WHERE k.run_started_at = (SELECT run FROM latest)
), acc AS (
  SELECT json_extract(c.body, '$.results[' || x.i || ']') AS rec
  FROM chosen c, range(CAST(coalesce(json_array_length(c.body, '$.results'), 0) AS BIGINT)) AS x(i)
  WHERE c.status = 200 AND c.is_obj
), listed AS (
  SELECT DISTINCT json_extract_string(rec, '$.id') AS account_id FROM acc
  WHERE json_extract_string(rec, '$.id') IS NOT NULL
), counts AS (
  SELECT
    (SELECT count(*) FROM acc WHERE json_type(rec) = 'OBJECT') AS acc_rows,
    (SELECT count(*) FROM recs
      WHERE run_started_at = (SELECT run FROM latest) AND request_id IN (SELECT request_id FROM kept)
        AND account_id IN (SELECT account_id FROM listed) AND json_type(rec) = 'OBJECT') AS tx_rows,
    (SELECT count(*) FROM chosen WHERE status IS NULL OR status <> 200 OR NOT is_obj) AS failed_items,
    (SELECT count(*) FROM verdict
      WHERE (missing OR bad) AND run_started_at = (SELECT run FROM latest)) AS failed_accounts
)
SELECT name AS table_name, n > 0 AS written, CASE WHEN n > 0 THEN n END AS rows, failed_items, failed_accounts
FROM counts, (VALUES ('raw_accounts', 0), ('raw_transactions', 1), ('cleansed_accounts', 0),
                     ('cleansed_transactions', 1)) AS layers(name, kind),
     LATERAL (SELECT CASE WHEN kind = 0 THEN acc_rows ELSE tx_rows END AS n)
"""


# Reference SQL (DuckDB): the report of a refresh of the latest run into an
# empty warehouse.
REFRESH_SQL = _refresh_reference_sql()

"""Landing one refresh run's feed into the raw tables.

The fetched records are first *landed* once as JSON Lines in a fresh folder
under the work root: each line wraps one record with the key it was asked
for and its money field as text, ``{"a": <asked key>, "m": <money>, "r": <record as sent>}``.  The raw table is then
read from that landed copy with Spark's JSON schema inference, which merges
the fields of all records (a field missing from a record is NULL, nested
objects stay structs, a field seen both as number and text becomes text
holding the value as sent).  Landing once means the feed bodies are parsed
once, retries of later stages never refetch or reparse, and inference and
the typed read see the same bytes.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerflow.config import fresh_dir
from ledgerflow.sources import feed
from ledgerflow.sources.tables import TableStore, WriteResult

log = logging.getLogger(__name__)

INGESTED_AT = "_ingested_at"


def latest_run(key_lists: DataFrame) -> str | None:
    """The newest run text (ISO-8601 UTC text sorts in time order)."""
    return key_lists.agg(F.max("run_started_at")).first()[0]


def _wrap(asked: str, record: str, money: str):
    """'{"a": <asked>, "r": <record>}' built as text around the record as sent."""
    head = F.regexp_replace(F.to_json(F.struct(F.col(asked).alias("a"), feed.record_amount_text(record, money).alias("m"))), r"\}$", "")
    return F.concat(head, F.lit(',"r":'), F.col(record), F.lit("}"))


def land_records(spark: SparkSession, records: DataFrame, asked: str, money: str, purpose: str) -> str:
    """Write ``(asked, record)`` rows as wrapped JSON Lines; return the folder."""
    path = fresh_dir(spark, f"landing/{purpose}")
    (
        records.where(F.col("record").startswith("{"))
        .select(_wrap(asked, "record", money).alias("value"))
        .write.mode("errorifexists")
        .text(path)
    )
    return path


def _as_text_field(schema: StructType, money: str) -> StructType:
    record = schema["r"].dataType
    fields = [StructField(f.name, StringType() if f.name == money else f.dataType, True) for f in record.fields]
    return StructType([StructField("a", StringType()), StructField("m", StringType()), StructField("r", StructType(fields), True)])


def read_landed(spark: SparkSession, path: str, money: str) -> DataFrame | None:
    """Read landed records with the merged schema; the field ``money`` is text, numbers in it without exponent."""
    inferred = spark.read.json(path).schema
    if "r" not in inferred.fieldNames() or not isinstance(inferred["r"].dataType, StructType):
        return None
    landed = spark.read.schema(_as_text_field(inferred, money)).json(path)
    if money in landed.schema["r"].dataType.fieldNames():
        landed = landed.withColumn("r", F.col("r").withField(money, F.col("m")))
    return landed


@dataclass
class RunFeed:
    """One run's feed with its small per-run decisions computed once.

    The run's rows are selected first (the run filter reaches the scans), and
    the chosen accounts response per item, the page metadata and the page
    walk verdicts -- one row per item, page or account -- are persisted so
    landing, failure reports and counts reuse them instead of parsing the
    response bodies again.
    """

    run: str
    chosen: DataFrame
    pages: DataFrame | None
    meta: DataFrame | None
    verdicts: DataFrame | None

    @classmethod
    def of(cls, keys: DataFrame, responses: DataFrame, pages: DataFrame | None, run: str) -> "RunFeed":
        of_run = F.col("run_started_at") == F.lit(run)
        run_keys = feed.source_keys(keys.where(of_run))
        chosen = feed.chosen_account_responses(run_keys, responses.where(of_run)).persist()
        if pages is None:
            return cls(run, chosen, None, None, None)
        run_pages = pages.where(of_run)
        meta = feed.page_metadata(run_pages).persist()
        verdicts = feed.walk_pages(run_pages, meta).persist()
        return cls(run, chosen, run_pages, meta, verdicts)

    def landed_accounts(self) -> DataFrame:
        return feed.land_chosen_accounts(self.chosen)

    def records(self) -> DataFrame:
        """Records of fully fetched accounts that the run's accounts listed."""
        listed = self.landed_accounts().where(F.col("account_id").isNotNull()).select("account_id").distinct()
        return feed.assembled_records(self.pages, self.meta, self.verdicts).join(listed, "account_id", "left_semi")

    def failed(self) -> DataFrame:
        return feed.failed_from(self.chosen, self.verdicts)

    def release(self) -> None:
        for df in (self.chosen, self.meta, self.verdicts):
            if df is not None:
                df.unpersist()


def raw_accounts_frame(spark: SparkSession, run_feed: RunFeed) -> DataFrame | None:
    """The raw accounts rows of the run (None when the run landed nothing)."""
    path = land_records(spark, run_feed.landed_accounts(), "item_id", "balance", "accounts")
    df = read_landed(spark, path, "balance")
    if df is None:
        return None
    names = sorted(df.schema["r"].dataType.fieldNames())
    return df.select(*[F.col("r").getField(c).alias(c) for c in names], F.lit(run_feed.run).alias(INGESTED_AT))


def raw_transactions_frame(spark: SparkSession, run_feed: RunFeed) -> DataFrame | None:
    """The raw transaction rows of the run (None when the run landed nothing).

    Records of fully fetched accounts listed by the run's landed accounts; an
    account listed twice is fetched once.  ``accountId`` is the account that
    was asked for, whatever the record says.
    """
    path = land_records(spark, run_feed.records(), "account_id", "amount", "transactions")
    df = read_landed(spark, path, "amount")
    if df is None:
        return None
    names = sorted(set(df.schema["r"].dataType.fieldNames()) | {"accountId"})
    cols = [F.col("a").alias(c) if c == "accountId" else F.col("r").getField(c).alias(c) for c in names]
    return df.select(*cols, F.lit(run_feed.run).alias(INGESTED_AT))


def land_raw_accounts(spark: SparkSession, store: TableStore, keys: DataFrame, responses: DataFrame,
                      run: str | None = None, run_feed: RunFeed | None = None) -> WriteResult:
    """Overwrite the raw accounts table with ``run`` (default latest).

    A run that landed no account keeps the previous table.
    """
    run = run or (run_feed.run if run_feed else latest_run(keys))
    own = run_feed is None and run is not None
    run_feed = RunFeed.of(keys, responses, None, run) if own else run_feed
    try:
        df = raw_accounts_frame(spark, run_feed) if run else None
        if df is None:
            return WriteResult("raw_accounts", False, store.row_count("raw_accounts"),
                               store.current_path("raw_accounts"))
        result = store.write_if_nonempty("raw_accounts", df)
    finally:
        if own:
            run_feed.release()
    log.info("raw_accounts for run %s: written=%s rows=%s", run, result.written, result.rows)
    return result


def land_raw_transactions(spark: SparkSession, store: TableStore, keys: DataFrame, responses: DataFrame,
                          pages: DataFrame, run: str | None = None, run_feed: RunFeed | None = None) -> WriteResult:
    """Overwrite the raw transactions table with ``run`` (default latest)."""
    run = run or (run_feed.run if run_feed else latest_run(keys))
    own = run_feed is None and run is not None
    run_feed = RunFeed.of(keys, responses, pages, run) if own else run_feed
    try:
        df = raw_transactions_frame(spark, run_feed) if run else None
        if df is None:
            return WriteResult("raw_transactions", False, store.row_count("raw_transactions"),
                               store.current_path("raw_transactions"))
        result = store.write_if_nonempty("raw_transactions", df)
        failed = run_feed.verdicts.where(~F.col("ok")).count()
    finally:
        if own:
            run_feed.release()
    log.info("raw_transactions for run %s: written=%s rows=%s failed accounts=%s",
             run, result.written, result.rows, failed)
    return result


def _latest_run_records_sql(kind: str) -> str:
    from ledgerflow.sources import feed as f

    if kind == "accounts":
        return f"""
WITH {f.FEED_KEYS_CTE_SQL.strip()},
latest AS (SELECT max(run_started_at) AS run FROM key_lists),
rows AS (
  SELECT fr.run_started_at, json_extract(fr.body, '$.results[' || x.i || ']') AS rec
  FROM keys k JOIN first_response fr USING (run_started_at, item_id),
       range(CASE WHEN json_valid(fr.body) THEN CAST(coalesce(json_array_length(fr.body, '$.results'), 0) AS BIGINT)
                  ELSE 0 END) AS x(i)
  WHERE fr.run_started_at = (SELECT run FROM latest) AND fr.status = 200
    AND (CASE WHEN json_valid(fr.body) THEN json_type(fr.body) = 'OBJECT' ELSE FALSE END)
)"""
    return f"""
WITH {f.PAGE_WALK_CTE_SQL.strip()},
kept AS (
  SELECT t.request_id FROM t JOIN verdict v USING (run_started_at, account_id)
  WHERE NOT v.missing AND NOT v.bad AND t.page <= v.tpage
), {f.PAGE_RECORDS_CTE_SQL.strip()},
{f.FEED_KEYS_CTE_SQL.strip()},
latest AS (SELECT max(run_started_at) AS run FROM key_lists),
listed AS (
  SELECT DISTINCT json_extract_string(json_extract(fr.body, '$.results[' || x.i || ']'), '$.id') AS account_id
  FROM keys k JOIN first_response fr USING (run_started_at, item_id),
       range(CASE WHEN json_valid(fr.body) THEN CAST(coalesce(json_array_length(fr.body, '$.results'), 0) AS BIGINT)
                  ELSE 0 END) AS x(i)
  WHERE fr.run_started_at = (SELECT run FROM latest) AND fr.status = 200
    AND (CASE WHEN json_valid(fr.body) THEN json_type(fr.body) = 'OBJECT' ELSE FALSE END)
), rows AS (
  SELECT run_started_at, account_id, rec FROM recs
  WHERE run_started_at = (SELECT run FROM latest) AND request_id IN (SELECT request_id FROM kept)
    AND account_id IN (SELECT account_id FROM listed)
)"""


# Reference SQL (DuckDB): the raw tables landed from the latest run, with the
# fields these feeds carry.
LAND_RAW_ACCOUNTS_SQL = _latest_run_records_sql("accounts") + """
SELECT json_extract_string(rec, '$.balance') AS balance,
       json_transform(json_extract(rec, '$.bankData'), '{"closingBalance": "DOUBLE", "transferNumber": "VARCHAR"}')
         AS bankData,
       json_transform(json_extract(rec, '$.creditData'),
         '{"availableCreditLimit": "DOUBLE", "balanceCloseDate": "VARCHAR", "balanceDueDate": "VARCHAR",
           "brand": "VARCHAR", "creditLimit": "DOUBLE", "level": "VARCHAR", "minimumPayment": "DOUBLE"}')
         AS creditData,
       json_extract_string(rec, '$.currencyCode') AS currencyCode, json_extract_string(rec, '$.id') AS id,
       json_extract_string(rec, '$.itemId') AS itemId, json_extract_string(rec, '$.marketingName') AS marketingName,
       json_extract_string(rec, '$.name') AS name, json_extract_string(rec, '$.number') AS number,
       json_extract_string(rec, '$.owner') AS owner, json_extract_string(rec, '$.subtype') AS subtype,
       json_extract_string(rec, '$.taxNumber') AS taxNumber, json_extract_string(rec, '$.type') AS type,
       run_started_at AS _ingested_at
FROM rows WHERE json_type(rec) = 'OBJECT'
"""

LAND_RAW_TRANSACTIONS_SQL = _latest_run_records_sql("transactions") + """
SELECT account_id AS accountId, json_extract_string(rec, '$.amount') AS amount,
       CAST(json_extract(rec, '$.balance') AS DOUBLE) AS balance,
       json_extract_string(rec, '$.category') AS category, json_extract_string(rec, '$.categoryId') AS categoryId,
       json_extract_string(rec, '$.currencyCode') AS currencyCode, json_extract_string(rec, '$.date') AS date,
       json_extract_string(rec, '$.description') AS description,
       json_extract_string(rec, '$.descriptionRaw') AS descriptionRaw, json_extract_string(rec, '$.id') AS id,
       json_transform(json_extract(rec, '$.merchant'),
         '{"businessName": "VARCHAR", "category": "VARCHAR", "cnpj": "VARCHAR", "name": "VARCHAR"}') AS merchant,
       json_extract_string(rec, '$.operationType') AS operationType, json_extract_string(rec, '$.status') AS status,
       json_extract_string(rec, '$.type') AS type, run_started_at AS _ingested_at
FROM rows WHERE json_type(rec) = 'OBJECT'
"""

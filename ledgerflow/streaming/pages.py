"""Incremental processing of fetched transaction pages with Structured Streaming.

The page table (or a folder new page files land in) is read with
``readStream``.  Each micro-batch parses its pages once into records and:

* ``latest``      keeps, per transaction id, the record with the greatest
                  (requested_at, request_id, position) -- an upsert;
* ``first_seen``  keeps, per id, the record with the least such key;
* ``category_totals`` maintains counts and sums per (run, category) in
                  Spark's checkpointed state store.

Each batch appends its best record per id, and reading picks the best of
them, so progress and results survive a stop and old pages are never read
again.
No watermark is set on transaction dates: banks post old transactions late,
and those still update their id.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.functions.columns import MONEY_DECIMAL, parse_date
from ledgerflow.sources.feed import RECORD_PAGE_SCHEMA, record_amount
from ledgerflow.sources.tables import TableStore, table_path

RECORD_SCHEMA = "id string, date string, category string, type string, status string"
LATEST_COLUMNS = ["id", "account_id", "date", "amount", "category", "type", "status", "run_started_at",
                  "requested_at"]


class TableStream(NamedTuple):
    """A feed table as a stream.

    ``version`` names the content of a table that is one file, and is empty for
    a folder of files.  Such a table is replaced as a whole when it grows, so
    each version is a stream of its own: results and progress belong in a folder
    named for it.
    """

    rows: DataFrame
    version: str


def table_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int = 1000) -> TableStream:
    """Stream the rows of a feed table, and of the files that are added to it."""
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    # Spark lists the files, as only Spark may be able to read the path.
    files = spark.read.format("binaryFile").load(path).select("path", "length", "modificationTime").limit(2).collect()
    if len(files) == 1 and files[0].path.endswith(f"/{name}.parquet"):
        version = f"{files[0].length}-{files[0].modificationTime:%Y%m%dT%H%M%S%f}"
        return TableStream(reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir), version)
    return TableStream(reader.parquet(path), "")


def page_stream(spark: SparkSession, folder: str, schema: StructType, max_files_per_trigger: int = 1000) -> DataFrame:
    """Stream the Parquet page files landing in ``folder``."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(folder)


def page_records(pages: DataFrame) -> DataFrame:
    """Records of status-200 object pages, cleansed, with their order key.

    A body that is not a JSON object parses to no results, so each body is
    parsed once.
    """
    ok = pages.where(F.col("status") == 200)
    exploded = ok.select(
        "run_started_at", "account_id", "request_id", "requested_at",
        F.posexplode(F.from_json("body", RECORD_PAGE_SCHEMA).getField("results")).alias("position", "record"),
    )
    rec = F.from_json("record", RECORD_SCHEMA)
    return exploded.select(
        "run_started_at", "account_id", "request_id", "requested_at", "position", rec.alias("_r"), record_amount("record").alias("amount")
    ).select(
        F.col("_r.id").alias("id"),
        "account_id",
        parse_date(F.col("_r.date")).alias("date"),
        "amount",
        F.col("_r.category").alias("category"),
        F.col("_r.type").alias("type"),
        F.col("_r.status").alias("status"),
        "run_started_at",
        "requested_at",
        "request_id",
        "position",
    )


def _best_per_id(records: DataFrame, pick) -> DataFrame:
    payload = [c for c in LATEST_COLUMNS if c not in ("id", "requested_at")]
    key = F.struct("requested_at", "request_id", "position", *payload)
    return records.where(F.col("id").isNotNull()).groupBy("id").agg(pick(key).alias("_k"))


def run_to_completion(query_builder, checkpoint: str) -> None:
    """Start a stream that processes everything available, then stops."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _best_so_far(spark: SparkSession, pages: DataFrame, folder: str, pick) -> DataFrame:
    """Run the stream, then pick each id's best record among those of all batches.

    A batch appends its own best records to ``folder``/records and rewrites
    nothing, so its cost follows the new pages.  One that is replayed after a
    failure appends the same records again, which changes no pick.
    """
    def append(batch: DataFrame, batch_id: int) -> None:
        _best_per_id(page_records(batch), pick).write.mode("append").parquet(f"{folder}/records")

    run_to_completion(pages.writeStream.foreachBatch(append), f"{folder}/progress")
    return spark.read.parquet(f"{folder}/records").groupBy("id").agg(pick("_k").alias("_k"))


def latest_transactions(spark: SparkSession, pages: DataFrame, folder: str) -> DataFrame:
    """The newest version of every transaction id; ``folder`` keeps records and progress."""
    best = _best_so_far(spark, pages, folder, F.max)
    return best.select("id", *[F.col("_k").getField(c).alias(c) for c in LATEST_COLUMNS[1:]])


def first_seen(spark: SparkSession, pages: DataFrame, folder: str) -> DataFrame:
    """One row per transaction id from its earliest fetched record; ``folder`` as above."""
    k = F.col("_k")
    return _best_so_far(spark, pages, folder, F.min).select(
        "id",
        k.getField("account_id").alias("account_id"),
        k.getField("requested_at").alias("first_seen"),
        k.getField("run_started_at").alias("first_run"),
        k.getField("status").alias("first_status"),
    )


def category_totals(spark: SparkSession, store: TableStore, pages: DataFrame, checkpoint: str,
                    table: str = "stream_category_totals") -> DataFrame:
    """Records and net amount per (run, category), kept in streaming state."""
    totals = page_records(pages).groupBy("run_started_at", "category").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.col("amount").cast(MONEY_DECIMAL)).alias("_total"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        store.write(table, batch)

    run_to_completion(totals.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)
    return store.read(table).select(
        "run_started_at", "category", "records", F.col("_total").cast("double").alias("total")
    )


# Reference SQL (DuckDB): the final results of the streams, computed in batch.
_STREAM_RECORDS_SQL = r"""
WITH ok AS (
  SELECT * FROM transaction_pages
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
), recs AS (
  SELECT p.run_started_at, p.account_id, p.request_id, p.requested_at, t.i AS position,
         json_extract(p.body, '$.results[' || t.i || ']') AS rec
  FROM ok p, range(CAST(coalesce(json_array_length(p.body, '$.results'), 0) AS BIGINT)) AS t(i)
), r AS (
  SELECT run_started_at, account_id, request_id, requested_at, position,
         json_extract_string(rec, '$.id') AS id,
         json_extract_string(rec, '$.category') AS category,
         json_extract_string(rec, '$.type') AS type,
         json_extract_string(rec, '$.status') AS status,
         json_extract_string(rec, '$.date') AS date_text,
         regexp_replace(json_extract_string(rec, '$.amount'), '^\s+|\s+$', '', 'g') AS amount_text
  FROM recs
), c AS (
  SELECT *,
         CASE WHEN regexp_matches(amount_text, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
              THEN CAST(amount_text AS DOUBLE) END AS amount,
         CASE WHEN regexp_matches(date_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(substr(date_text, 1, 10) AS DATE)
              WHEN regexp_matches(date_text, '^[0-9]{4}-[0-9]{2}$')
              THEN TRY_CAST(date_text || '-01' AS DATE) END AS date
  FROM r
)"""

STREAM_CATEGORY_TOTALS_SQL = _STREAM_RECORDS_SQL + """
SELECT run_started_at, category, count(*) AS records,
       CAST(sum(CAST(amount AS DECIMAL(18,6))) AS DOUBLE) AS total
FROM c GROUP BY 1, 2
"""

STREAM_LATEST_TRANSACTIONS_SQL = _STREAM_RECORDS_SQL + """
SELECT id, account_id, date, amount, category, type, status, run_started_at, requested_at
FROM c WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY requested_at DESC, request_id DESC, position DESC) = 1
"""

STREAM_FIRST_SEEN_SQL = _STREAM_RECORDS_SQL + """
SELECT id, account_id, requested_at AS first_seen, run_started_at AS first_run, status AS first_status
FROM c WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY requested_at, request_id, position) = 1
"""

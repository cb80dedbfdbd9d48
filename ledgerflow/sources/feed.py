"""The bank-aggregator feed: configured keys, recorded responses, pages.

Responses are rows ``(request_id, run_started_at, key, [page,] status,
body, requested_at)``.  Bodies are JSON objects
``{"total", "totalPages", "page", "results": [...]}`` or error payloads.

The transaction page walk ("keep reading pages until the rows so far reach
the declared total") is decided on per-page metadata only -- status,
whether the body is an object, the declared total and the number of
results -- with a running sum per (run, account) computed in blocks of
pages.  Only the verdict (which request ids are kept) is joined back to the
record-level rows, on the unique ``request_id``, so the busiest account's
records are spread over all tasks instead of sitting in one window
partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.config import checkpoint_dir
from ledgerflow.functions.columns import json_type, parse_amount, plain_number, strip_space

# Parse schema for page bodies: the declared total and each result element
# as JSON text.  Elements stay text (not structs) so one element that is not
# an object cannot void the whole array.
RECORD_PAGE_SCHEMA = "total double, results array<string>"
ID_PAGE_SCHEMA = RECORD_PAGE_SCHEMA
RUN, ACCOUNT, ITEM = "run_started_at", "account_id", "item_id"


def record_amount(record: str | Column, field: str = "amount") -> Column:
    """A record's money field: a JSON number as that number, text as :func:`parse_amount` reads it."""
    record = F.col(record) if isinstance(record, str) else record
    return F.coalesce(_json_number(record, field), parse_amount(F.get_json_object(record, f"$.{field}")))


def _json_number(record: Column, field: str) -> Column:
    number = F.from_json(record, f"`{field}` double").getField(field)
    return F.when(F.abs(number) < float("inf"), number)  # the texts "NaN" and "Infinity" also parse as doubles


def record_amount_text(record: str | Column, field: str = "amount") -> Column:
    """A record's money field as sent: a JSON number written without exponent, or the text."""
    record = F.col(record) if isinstance(record, str) else record
    text, number = F.get_json_object(record, f"$.{field}"), _json_number(record, field)
    return F.when(number.isNotNull() & text.contains("E"), plain_number(number)).otherwise(text)


def is_json_object(body: str | Column) -> Column:
    """True when the text is a well-formed JSON object."""
    c = F.col(body) if isinstance(body, str) else body
    return F.json_object_keys(c).isNotNull()


def source_keys(key_lists: DataFrame) -> DataFrame:
    """Distinct (run, item id) pairs from each run's comma-separated key texts."""
    pieces = key_lists.select(RUN, F.explode(F.split("item_ids", ",")).alias("_piece"))
    return (
        pieces.select(RUN, strip_space("_piece").alias(ITEM))
        .where(F.col(ITEM) != "")
        .distinct()
    )


def chosen_account_responses(keys: DataFrame, responses: DataFrame) -> DataFrame:
    """For each run's item: its accounts response with the smallest request id.

    Items without any response keep a row with NULL request fields.
    ``ok`` is true when the status is 200 and the body is a JSON object.
    """
    first = responses.groupBy(RUN, ITEM).agg(
        F.min(F.struct("request_id", "status", "body")).alias("_r")
    )
    chosen = keys.join(first, [RUN, ITEM], "left")
    return chosen.select(
        RUN,
        ITEM,
        F.col("_r.request_id").alias("request_id"),
        F.col("_r.status").alias("status"),
        F.col("_r.body").alias("body"),
        F.coalesce((F.col("_r.status") == 200) & is_json_object(F.col("_r.body")), F.lit(False)).alias("ok"),
    )


def land_accounts(keys: DataFrame, responses: DataFrame) -> DataFrame:
    """One row per account object returned for each run's items.

    Failed items (bad status, unparsable body, no response) give no rows;
    they are reported by :func:`failed_keys`.
    """
    return land_chosen_accounts(chosen_account_responses(keys, responses))


def land_chosen_accounts(chosen: DataFrame) -> DataFrame:
    """:func:`land_accounts` from already chosen responses."""
    parsed = chosen.where("ok").select(
        RUN, ITEM, "request_id", F.from_json("body", RECORD_PAGE_SCHEMA).getField("results").alias("_results")
    )
    return parsed.select(
        RUN, ITEM, "request_id", F.posexplode("_results").alias("position", "record")
    ).select(
        RUN,
        ITEM,
        "request_id",
        F.col("position").cast("int").alias("position"),
        F.get_json_object("record", "$.id").alias(ACCOUNT),
        "record",
    )


def declared_total(page: str) -> Column:
    """The total that a parsed page declares; NULL for texts such as "NaN", which also parse as doubles."""
    total = F.col(page).getField("total")
    return F.when(F.abs(total) < float("inf"), total)


def parse_pages(pages: DataFrame) -> DataFrame:
    """One parse of each page body: object check, declared total, record ids."""
    return pages.select(
        RUN, ACCOUNT, "page", "request_id", "status",
        is_json_object("body").alias("is_object"),
        F.from_json("body", ID_PAGE_SCHEMA).alias("_p"),
    )


def page_metadata(pages: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Per kept page (the larger request id of a repeated page number).

    ``parsed`` may pass :func:`parse_pages` already computed for ``pages``.
    """
    parsed = parse_pages(pages) if parsed is None else parsed
    meta = parsed.select(
        RUN, ACCOUNT, "page",
        F.struct(
            "request_id",
            "status",
            "is_object",
            declared_total("_p").alias("total"),
            F.coalesce(F.size("_p.results"), F.lit(0)).alias("n"),
        ).alias("_m"),
    )
    latest = meta.groupBy(RUN, ACCOUNT, "page").agg(F.max("_m").alias("_m"))
    return latest.select(RUN, ACCOUNT, "page", "_m.*").withColumn(
        "n", F.when(F.col("n") < 0, 0).otherwise(F.col("n"))
    )


# Pages per block of the two-level running sum in :func:`running_page_counts`.
PAGE_BLOCK = 1024


def running_page_counts(meta: DataFrame, block: int = PAGE_BLOCK) -> DataFrame:
    """Add ``_cum`` (results so far) and ``_rn`` (pages so far) per (run, account).

    A two-level prefix sum: totals per block of ``block`` consecutive pages
    give each block's offset (a window over an account's blocks), and a
    window inside each block adds the rest.  No window ever spans more than
    ``block`` pages or one account's block totals, however many pages an
    account has.
    """
    blocked = meta.withColumn("_blk", F.floor(F.col("page") / F.lit(block)).cast("bigint"))
    before = (
        Window.partitionBy(RUN, ACCOUNT).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        blocked.groupBy(RUN, ACCOUNT, "_blk")
        .agg(F.sum("n").alias("_bn"), F.count(F.lit(1)).alias("_bc"))
        .select(
            RUN, ACCOUNT, "_blk",
            F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_n_off"),
            F.coalesce(F.sum("_bc").over(before), F.lit(0)).alias("_c_off"),
        )
    )
    within = Window.partitionBy(RUN, ACCOUNT, "_blk").orderBy("page")
    so_far = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        blocked.join(offsets, [RUN, ACCOUNT, "_blk"])
        .withColumn("_cum", F.col("_n_off") + F.sum("n").over(so_far))
        .withColumn("_rn", F.col("_c_off") + F.row_number().over(within))
        .drop("_blk", "_n_off", "_c_off")
    )


def walk_pages(pages: DataFrame, meta: DataFrame | None = None, block: int = PAGE_BLOCK) -> DataFrame:
    """Decide each (run, account) page walk.

    Columns: run, account, ``ok``, ``stop_page`` (last page read when ok),
    ``fail_request_id`` and ``fail_status`` (the first failing request in
    page order; NULL when a needed page is missing).  ``meta`` may pass
    :func:`page_metadata` already computed for ``pages``.
    """
    meta = page_metadata(pages) if meta is None else meta
    flagged = running_page_counts(meta, block)
    good = F.coalesce((F.col("status") == 200) & F.col("is_object"), F.lit(False))  # no status: no response came
    total = F.col("total")
    stop = good & (total.isNull() | (F.col("_cum") >= total))
    short = good & (F.col("n") == 0) & total.isNotNull() & (F.col("_cum") < total)
    bad = ~good | short
    terminal = bad | stop
    verdict = flagged.groupBy(RUN, ACCOUNT).agg(
        F.min(F.when(terminal, F.struct(F.col("page"), bad.alias("bad"), "request_id", "status"))).alias("_t"),
        F.min(F.when(F.col("page") != F.col("_rn"), F.col("_rn"))).alias("_gap"),
    )
    t = F.col("_t")
    missing = t.isNull() | (F.col("_gap").isNotNull() & (F.col("_gap") < t.getField("page")))
    ok = ~missing & ~t.getField("bad")
    failed_on_page = ~missing & t.getField("bad")
    return verdict.select(
        RUN,
        ACCOUNT,
        ok.alias("ok"),
        F.when(ok, t.getField("page")).alias("stop_page"),
        F.when(failed_on_page, t.getField("request_id")).alias("fail_request_id"),
        F.when(failed_on_page, t.getField("status")).alias("fail_status"),
    )


def kept_requests(pages: DataFrame, meta: DataFrame | None = None, verdicts: DataFrame | None = None) -> DataFrame:
    """Request ids of the pages read by successful walks."""
    meta = page_metadata(pages) if meta is None else meta
    verdicts = walk_pages(pages, meta) if verdicts is None else verdicts
    walks = verdicts.where("ok").select(RUN, ACCOUNT, "stop_page")
    return (
        meta.select(RUN, ACCOUNT, "page", "request_id")
        .join(walks, [RUN, ACCOUNT])
        .where(F.col("page") <= F.col("stop_page"))
        .select("request_id")
    )


def assemble_transaction_pages(pages: DataFrame, materialize: bool = True) -> DataFrame:
    """Record ids of every fully fetched (run, account), by page and position.

    Each page row is read and parsed once: the parse (object check, total,
    record ids -- far smaller than the bodies) is materialized with a
    reliable checkpoint, and both the walk and the output are derived from
    it, so no body is shuffled or parsed twice.
    """
    parsed = parse_pages(pages)
    if materialize:
        checkpoint_dir(pages.sparkSession)
        parsed = parsed.checkpoint(eager=True)
    meta = page_metadata(pages, parsed)
    kept = kept_requests(pages, meta)
    ids = parsed.join(kept, "request_id", "left_semi").select(RUN, ACCOUNT, "page", F.col("_p.results").alias("_r"))
    return ids.select(RUN, ACCOUNT, "page", F.posexplode("_r").alias("position", "_rec")).select(
        RUN, ACCOUNT, F.col("page").cast("int").alias("page"), F.col("position").cast("int").alias("position"),
        F.get_json_object("_rec", "$.id").alias("id"),
    )


def assembled_records(pages: DataFrame, meta: DataFrame | None = None,
                      verdicts: DataFrame | None = None) -> DataFrame:
    """Like :func:`assemble_transaction_pages`, with each record's JSON text."""
    kept = kept_requests(pages, meta, verdicts)
    recs = pages.join(kept, "request_id", "left_semi").select(
        RUN, ACCOUNT, "page", "request_id", "requested_at",
        F.from_json("body", RECORD_PAGE_SCHEMA).getField("results").alias("_r"),
    )
    return recs.select(
        RUN, ACCOUNT, "page", "request_id", "requested_at", F.posexplode("_r").alias("position", "record")
    )


def fetch_completeness(pages: DataFrame) -> DataFrame:
    """Rows fetched against the declared total, per (run, account).

    Bodies are parsed once: one that is not a JSON object has neither
    results nor a total, so it adds no rows and declares nothing.
    """
    ok = F.col("status") == 200
    parsed = pages.select(RUN, ACCOUNT, "page", "status", F.from_json("body", ID_PAGE_SCHEMA).alias("_p"))
    summary = parsed.groupBy(RUN, ACCOUNT).agg(
        F.count(F.lit(1)).alias("pages"),
        F.count(F.when(F.col("status") != 200, 1)).alias("failed_pages"),
        F.coalesce(F.sum(F.when(ok, F.greatest(F.size("_p.results"), F.lit(0)))), F.lit(0)).alias("rows_fetched"),
        F.max(F.when(ok & declared_total("_p").isNotNull(), F.struct("page", declared_total("_p").alias("t"))))
        .getField("t").cast("bigint").alias("declared_total"),
    )
    outcome = (
        F.when(F.col("failed_pages") > 0, "failed")
        .when(F.col("declared_total").isNull(), "untotalled")
        .when(F.col("rows_fetched") >= F.col("declared_total"), "complete")
        .otherwise("short")
    )
    return summary.select(
        RUN, ACCOUNT, "pages", "failed_pages", F.col("rows_fetched").cast("bigint").alias("rows_fetched"),
        "declared_total", outcome.alias("outcome"),
    )


def failed_keys(keys: DataFrame, responses: DataFrame, pages: DataFrame) -> DataFrame:
    """Failed items and accounts of each run with the first failing request."""
    return failed_from(chosen_account_responses(keys, responses), walk_pages(pages))


def failed_from(chosen: DataFrame, verdicts: DataFrame) -> DataFrame:
    """:func:`failed_keys` from chosen responses and page-walk verdicts."""
    items = chosen.where(~F.col("ok")).select(
        RUN, F.lit("item").alias("kind"), F.col(ITEM).alias("key"), "request_id", "status"
    )
    accounts = verdicts.where(~F.col("ok")).select(
        RUN, F.lit("account").alias("kind"), F.col(ACCOUNT).alias("key"),
        F.col("fail_request_id").alias("request_id"), F.col("fail_status").alias("status"),
    )
    return items.unionByName(accounts)


def response_errors(responses: DataFrame, pages: DataFrame) -> DataFrame:
    """Failed requests per (endpoint, status, error code from the body)."""
    acc = responses.where(F.col("status") != 200).select(
        F.lit("accounts").alias("endpoint"), "status", F.col(ITEM).alias("key"), "body", "requested_at"
    )
    tx = pages.where(F.col("status") != 200).select(
        F.lit("transactions").alias("endpoint"), "status", F.col(ACCOUNT).alias("key"), "body", "requested_at"
    )
    v = F.try_parse_json("body")
    code = F.try_variant_get(v, "$.codeDescription", "variant")
    error_code = F.when(
        F.schema_of_variant(v).startswith("OBJECT") & (F.schema_of_variant(code) == "STRING"),
        F.try_variant_get(v, "$.codeDescription", "string"),
    )
    return (
        acc.unionByName(tx)
        .withColumn("error_code", error_code)
        .groupBy("endpoint", "status", "error_code")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.countDistinct("key").alias("keys"),
            F.min("requested_at").alias("first_seen"),
        )
    )


def record_field_profile(pages: DataFrame) -> DataFrame:
    """Per (run, field): records carrying it, NULL values, JSON value types.

    Bodies are parsed once: one that is not a JSON object has no results.
    """
    ok = pages.where(F.col("status") == 200)
    records = ok.select(
        RUN, F.explode(F.from_json("body", RECORD_PAGE_SCHEMA).getField("results")).alias("text")
    ).select(RUN, F.try_parse_json("text").alias("rec")).where(F.schema_of_variant("rec").startswith("OBJECT"))
    fields = records.select(
        RUN, F.explode(F.try_variant_get("rec", "$", "map<string,variant>")).alias("field", "value")
    )
    typed = fields.withColumn("_type", json_type(F.schema_of_variant("value")))
    return typed.groupBy(RUN, "field").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("_type") == "null", 1)).alias("nulls"),
        F.array_sort(F.collect_set("_type")).alias("json_types"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the feed tables.

SOURCE_KEYS_SQL = r"""
SELECT DISTINCT run_started_at, regexp_replace(k, '^\s+|\s+$', '', 'g') AS item_id
FROM key_lists, unnest(string_split(item_ids, ',')) AS t(k)
WHERE regexp_replace(k, '^\s+|\s+$', '', 'g') <> ''
"""

FETCH_COMPLETENESS_SQL = """
WITH p AS (
  SELECT run_started_at, account_id, page, status,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN TRUE ELSE FALSE END AS is_obj,
         body
  FROM transaction_pages
), q AS (
  SELECT *,
         CASE WHEN status = 200 AND is_obj THEN coalesce(json_array_length(body, '$.results'), 0) END AS n,
         CASE WHEN status = 200 AND is_obj
                   AND json_type(body, '$.total') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'INTEGER')
              THEN CAST(json_extract(body, '$.total') AS DOUBLE) END AS total
  FROM p
), s AS (
  SELECT run_started_at, account_id, count(*) AS pages,
         count(*) FILTER (WHERE status <> 200) AS failed_pages,
         CAST(coalesce(sum(n), 0) AS BIGINT) AS rows_fetched,
         CAST(arg_max(total, page) FILTER (WHERE total IS NOT NULL) AS BIGINT) AS declared_total
  FROM q GROUP BY 1, 2
)
SELECT *, CASE WHEN failed_pages > 0 THEN 'failed' WHEN declared_total IS NULL THEN 'untotalled'
               WHEN rows_fetched >= declared_total THEN 'complete' ELSE 'short' END AS outcome
FROM s
"""

RESPONSE_ERRORS_SQL = """
WITH e AS (
  SELECT 'accounts' AS endpoint, status, item_id AS key, body, requested_at FROM account_responses WHERE status <> 200
  UNION ALL
  SELECT 'transactions', status, account_id, body, requested_at FROM transaction_pages WHERE status <> 200
), c AS (
  SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                      AND json_type(body, '$.codeDescription') = 'VARCHAR'
                 THEN json_extract_string(body, '$.codeDescription') END AS error_code
  FROM e
)
SELECT endpoint, status, error_code, count(*) AS requests, count(DISTINCT key) AS keys,
       min(requested_at) AS first_seen
FROM c GROUP BY 1, 2, 3
"""

# Records of status-200 object pages with their position (DuckDB).
PAGE_RECORDS_CTE_SQL = """
ok AS (
  SELECT * FROM transaction_pages
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
), recs AS (
  SELECT p.run_started_at, p.account_id, p.page, p.request_id, p.requested_at, t.i AS position,
         json_extract(p.body, '$.results[' || t.i || ']') AS rec
  FROM ok p, range(CAST(coalesce(json_array_length(p.body, '$.results'), 0) AS BIGINT)) AS t(i)
)"""

RECORD_FIELD_PROFILE_SQL = f"""
WITH {PAGE_RECORDS_CTE_SQL.strip()},
fields AS (
  SELECT run_started_at, rec, unnest(json_keys(rec)) AS field FROM recs WHERE json_type(rec) = 'OBJECT'
), typed AS (
  SELECT run_started_at, field,
         json_type(rec, '$."' || replace(field, '"', '\\\\"') || '"') AS t
  FROM fields
)
SELECT run_started_at, field, count(*) AS records, count(*) FILTER (WHERE t = 'NULL') AS nulls,
       list_sort(list_distinct(list(CASE t WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
                                           WHEN 'NULL' THEN 'null' WHEN 'VARCHAR' THEN 'string'
                                           WHEN 'BOOLEAN' THEN 'boolean' ELSE 'number' END))) AS json_types
FROM typed GROUP BY 1, 2
"""

# The page walk per (run, account) (DuckDB).
PAGE_WALK_CTE_SQL = """
p AS (
  SELECT run_started_at, account_id, page, request_id, status, body,
         CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE FALSE END AS is_obj
  FROM transaction_pages
  QUALIFY row_number() OVER (PARTITION BY run_started_at, account_id, page ORDER BY request_id DESC) = 1
), m AS (
  SELECT *,
         CASE WHEN is_obj THEN coalesce(json_array_length(body, '$.results'), 0) ELSE 0 END AS n,
         CASE WHEN is_obj AND json_type(body, '$.total') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'INTEGER')
              THEN CAST(json_extract(body, '$.total') AS DOUBLE) END AS total
  FROM p
), w AS (
  SELECT *,
         sum(n) OVER (PARTITION BY run_started_at, account_id ORDER BY page ROWS UNBOUNDED PRECEDING) AS cum,
         row_number() OVER (PARTITION BY run_started_at, account_id ORDER BY page) AS rn,
         status = 200 AND is_obj AS good
  FROM m
), t AS (
  SELECT *,
         (NOT good) OR (n = 0 AND total IS NOT NULL AND cum < total) AS bad,
         good AND (total IS NULL OR cum >= total) AS stop
  FROM w
), v AS (
  SELECT run_started_at, account_id,
         min(page) FILTER (WHERE bad OR stop) AS tpage,
         min(rn) FILTER (WHERE page <> rn) AS gap
  FROM t GROUP BY 1, 2
), verdict AS (
  SELECT v.run_started_at, v.account_id, v.tpage, t.bad, t.request_id, t.status,
         v.tpage IS NULL OR (v.gap IS NOT NULL AND v.gap < v.tpage) AS missing
  FROM v LEFT JOIN t ON t.run_started_at = v.run_started_at AND t.account_id = v.account_id AND t.page = v.tpage
)"""

ASSEMBLE_TRANSACTION_PAGES_SQL = f"""
WITH {PAGE_WALK_CTE_SQL.strip()},
kept AS (
  SELECT t.request_id FROM t JOIN verdict v USING (run_started_at, account_id)
  WHERE NOT v.missing AND NOT v.bad AND t.page <= v.tpage
), {PAGE_RECORDS_CTE_SQL.strip()}
SELECT run_started_at, account_id, CAST(page AS INTEGER) AS page, CAST(position AS INTEGER) AS position,
       json_extract_string(rec, '$.id') AS id
FROM recs WHERE request_id IN (SELECT request_id FROM kept)
"""

# Each run's item keys and their first accounts response (DuckDB).
FEED_KEYS_CTE_SQL = """
keys AS (
  SELECT DISTINCT run_started_at, regexp_replace(k, '^\\s+|\\s+$', '', 'g') AS item_id
  FROM key_lists, unnest(string_split(item_ids, ',')) AS s(k)
  WHERE regexp_replace(k, '^\\s+|\\s+$', '', 'g') <> ''
), first_response AS (
  SELECT run_started_at, item_id, request_id, status, body FROM account_responses
  QUALIFY row_number() OVER (PARTITION BY run_started_at, item_id ORDER BY request_id) = 1
)"""

FAILED_KEYS_SQL = f"""
WITH {PAGE_WALK_CTE_SQL.strip()},
{FEED_KEYS_CTE_SQL.strip()}, items AS (
  SELECT k.run_started_at, 'item' AS kind, k.item_id AS key, r.request_id, r.status
  FROM keys k LEFT JOIN first_response r USING (run_started_at, item_id)
  WHERE r.request_id IS NULL OR r.status <> 200
     OR NOT (CASE WHEN json_valid(r.body) THEN json_type(r.body) = 'OBJECT' ELSE FALSE END)
)
SELECT * FROM items
UNION ALL
SELECT run_started_at, 'account', account_id,
       CASE WHEN missing THEN NULL ELSE request_id END, CASE WHEN missing THEN NULL ELSE status END
FROM verdict WHERE missing OR bad
"""

LAND_ACCOUNTS_SQL = f"""
WITH {FEED_KEYS_CTE_SQL.strip()}
SELECT f.run_started_at, f.item_id, f.request_id, CAST(x.i AS INTEGER) AS position,
       json_extract_string(json_extract(f.body, '$.results[' || x.i || ']'), '$.id') AS account_id,
       CAST(json_extract(f.body, '$.results[' || x.i || ']') AS VARCHAR) AS record
FROM keys k JOIN first_response f USING (run_started_at, item_id),
     range(CAST(coalesce(json_array_length(f.body, '$.results'), 0) AS BIGINT)) AS x(i)
WHERE f.status = 200 AND (CASE WHEN json_valid(f.body) THEN json_type(f.body) = 'OBJECT' ELSE FALSE END)
"""

"""Data-quality reports: profiles, duplicates, text variants, stale rows.

Text-heavy steps run on *distinct* values: descriptions and categories are
first counted per exact text (map-side combine), so normalization -- and the
one Python step, Unicode NFC folding -- touches each distinct text once,
not every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, MapType, StructType

from ledgerflow.functions.columns import nfc_fold


def _as_text(df: DataFrame, name: str):
    dtype = df.schema[name].dataType
    c = F.col(f"`{name}`")
    if isinstance(dtype, (StructType, ArrayType, MapType)):
        return F.to_json(c)
    if isinstance(dtype, (DoubleType, FloatType)):
        # -0.0 and 0.0 are one value
        return (c + F.lit(0.0)).cast("string")
    return c.cast("string")


def column_profile(table: DataFrame) -> DataFrame:
    """Rows, NULLs and exact distinct values of every top-level column.

    The table is unpivoted to (column, value text) once and counted per
    (column, value) with map-side combine: one scan and one shuffle of
    per-partition distinct values, instead of one distinct aggregate per
    column.  Structs compare as whole values (their JSON text).
    """
    names = table.columns
    stacked = table.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(n).alias("column_name"), _as_text(table, n).alias("value")) for n in names
            ])
        ).alias("_cv")
    ).select("_cv.column_name", "_cv.value")
    per_value = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_c"))
    order = {n: i for i, n in enumerate(names)}
    profile = per_value.groupBy("column_name").agg(
        F.sum("_c").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_c"))), F.lit(0)).alias("nulls"),
        F.count("value").alias("distinct_values"),
    )
    listed = table.sparkSession.range(1).select(F.explode(F.lit(names)).alias("column_name"))
    profile = listed.join(profile, "column_name", "left").fillna(0)
    position = F.create_map(*[x for n, i in order.items() for x in (F.lit(n), F.lit(i))])
    return profile.select(
        "column_name",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("nulls").cast("bigint").alias("nulls"),
        F.col("distinct_values").cast("bigint").alias("distinct_values"),
    ).orderBy(position[F.col("column_name")])


def duplicate_ids_report(table: DataFrame) -> DataFrame:
    """Ids stored more than once: rows, distinct versions, statuses seen.

    Repeated ids are found first from the narrow ``id`` column alone; only
    the rows of those ids -- usually a small share -- are then grouped on
    all columns (exact duplicates collapse map-side) to count versions.
    """
    with_id = table.where(F.col("id").isNotNull())
    repeated = with_id.groupBy("id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("id")
    cols = [f"`{c}`" for c in table.columns]
    versions = with_id.join(repeated, "id", "left_semi").groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    return versions.groupBy("id").agg(
        F.sum("_c").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("versions"),
        F.array_sort(F.collect_set("status")).alias("statuses"),
    )


def category_text_variants(transactions: DataFrame) -> DataFrame:
    """Category labels written several ways (case, spaces, composition)."""
    texts = transactions.where(F.col("category").isNotNull()).groupBy("category").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    folded = texts.withColumn("folded", nfc_fold("category"))
    return (
        folded.groupBy("folded")
        .agg(
            F.array_sort(F.collect_list("category")).alias("variants"),
            F.sum("_rows").cast("bigint").alias("rows"),
        )
        .where(F.size("variants") >= 2)
    )


def normalize_description(c):
    """Trim, collapse white space, drop a trailing 6+ digit reference, upper-case."""
    trimmed = F.regexp_replace(c, r"^\s+|\s+$", "")
    collapsed = F.regexp_replace(trimmed, r"\s+", " ")
    no_ref = F.regexp_replace(collapsed, r" [0-9]{6,}$", "")
    return F.upper(no_ref)


def normalized_descriptions(transactions: DataFrame) -> DataFrame:
    """Rows and distinct original texts per normalized description."""
    texts = transactions.where(F.col("description").isNotNull()).groupBy("description").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    return (
        texts.withColumn("norm", normalize_description(F.col("description")))
        .where(F.col("norm") != "")
        .groupBy("norm")
        .agg(F.sum("_rows").cast("bigint").alias("transactions"), F.count(F.lit(1)).cast("bigint").alias("variants"))
    )


def stale_pending_transactions(transactions: DataFrame, days: int = 7) -> DataFrame:
    """Pending rows dated more than ``days`` days before their refresh date."""
    as_of = F.substring("_ingested_at", 1, 10).try_cast("date")
    return (
        transactions.where((F.col("status") == "PENDING") & F.col("date").isNotNull())
        .withColumn("as_of", as_of)
        .where(F.col("date") < F.date_sub("as_of", days))
        .select("id", "account_id", "date", "amount", "as_of", F.datediff("as_of", "date").alias("age_days"))
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

DUPLICATE_IDS_REPORT_SQL = """
SELECT id, count(*) AS rows, count(DISTINCT r) AS versions,
       coalesce(list_sort(list_distinct(list(status) FILTER (WHERE status IS NOT NULL))), CAST([] AS VARCHAR[]))
         AS statuses
FROM (SELECT *, raw_transactions AS r FROM raw_transactions) t
WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""

NORMALIZED_DESCRIPTIONS_SQL = r"""
, n AS (
  SELECT description,
         upper(regexp_replace(regexp_replace(regexp_replace(description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'),
                              ' [0-9]{6,}$', '')) AS norm
  FROM transactions WHERE description IS NOT NULL
)
SELECT norm, count(*) AS transactions, count(DISTINCT description) AS variants FROM n WHERE norm <> '' GROUP BY norm
"""

STALE_PENDING_TRANSACTIONS_SQL = """
, s AS (SELECT *, TRY_CAST(substr(_ingested_at, 1, 10) AS DATE) AS as_of FROM transactions
        WHERE status = 'PENDING' AND date IS NOT NULL)
SELECT id, account_id, date, amount, as_of, CAST(as_of - date AS INTEGER) AS age_days
FROM s WHERE date < as_of - INTERVAL 7 DAY
"""

# Columns of the raw transactions table, in table order.
RAW_TRANSACTION_COLUMNS = [
    "accountId", "amount", "amountInAccountCurrency", "balance", "category", "categoryId",
    "creditCardMetadata", "currencyCode", "date", "description", "descriptionRaw", "id", "merchant",
    "operationType", "paymentData", "providerCode", "status", "type", "_ingested_at",
]

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count(\"{c}\") AS nulls, "
    f"count(DISTINCT \"{c}\") AS distinct_values FROM raw_transactions"
    for c in RAW_TRANSACTION_COLUMNS
)

CATEGORY_TEXT_VARIANTS_SQL = r"""
, f AS (
  SELECT category, lower(regexp_replace(nfc_normalize(category), '^\s+|\s+$', '', 'g')) AS folded
  FROM transactions WHERE category IS NOT NULL
)
SELECT folded, list_sort(list_distinct(list(category))) AS variants, count(*) AS rows
FROM f GROUP BY folded HAVING count(DISTINCT category) >= 2
"""

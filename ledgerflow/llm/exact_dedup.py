"""Exact duplicates by sorting whole texts.

Texts are equal if they are the same after deleting white space.  Sampled
splitters deal the normalised texts into sorted ranges, an external sort puts
equal texts next to each other, and each is compared in full with its
neighbour.  The sort key begins with a short prefix and a digest, so splitters
are small however long the texts are, and ends with a salt, so the copies of
one text may spread over many ranges; the first copies of the ranges then meet
in a small aggregation.  DataFrame operations only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.config import checkpoint_dir

# Space, and tab to carriage return.
WHITE_SPACE = "[ \\t-\\r]+"
PREFIX_CHARS = 8
# Ranges over which the copies of one text may spread.
SALTS = 64


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs``: which document its text is kept as.

    Of equal texts the one with the most characters (white space included)
    stays, then the smallest doc_id; a missing doc_id comes last.  Columns:
    ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of the
    normalised text.  Null texts count as empty.  Repeated rows (same doc_id
    and text) all say ``kept``; see :func:`drop_exact_duplicates`.  Other
    columns are ignored; an empty table gives no rows.
    """
    checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", F.length(text).alias("length"), F.regexp_replace(text, WHITE_SPACE, "").alias("plain"))
    rows = rows.select(
        "*", F.substring("plain", 1, PREFIX_CHARS).alias("prefix"), F.unhex(F.sha2("plain", 256)).alias("digest"),
        F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).alias("salt"))
    key = ["prefix", "digest", "salt"]
    best_first = [F.desc("length"), F.asc_nulls_last("doc_id")]
    neighbour = F.lag("plain").over(Window.partitionBy(*key).orderBy("plain", *best_first))
    compared = (
        rows.repartitionByRange(*key)
        .select("doc_id", "length", "digest", (~F.col("plain").eqNullSafe(neighbour)).alias("first"))
    ).checkpoint()
    rank = F.struct(-F.col("length"), F.col("doc_id").isNull(), F.col("doc_id").alias("doc_id"))
    texts = compared.groupBy("digest").agg(
        F.min(F.when(F.col("first"), rank))["doc_id"].alias("keep_id"), F.count("*").alias("group_size"))
    return compared.join(texts, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each text, all columns unchanged.

    Rows without doc_id can't be named and stay.
    """
    kept = exact_duplicates(docs).where("kept and doc_id is not null").select("doc_id").distinct()
    unnamed = docs.where("doc_id is null")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates().select(docs.columns).union(unnamed)

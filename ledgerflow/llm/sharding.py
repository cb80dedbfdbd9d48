"""Shuffled training shards in two passes.

The first pass scatters rows uniformly into buckets that fit in memory, by a
seeded hash.  The second shuffles each bucket (Fisher-Yates) and numbers its
rows on from the buckets before it, which gives a uniformly random order of
the whole table.  Shards are equal runs of that order, so their row counts
differ by one at most, and a bucket is written without another shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET_BYTES = 16 << 20
# Counted for each row besides its text.
ROW_BYTES = 16


def row_size(text: str = "text") -> F.Column:
    """Bytes of a row: its UTF-8 text (null: none) and a fixed part."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... in each shard).

    The same rows and seed give the same order, however the input is split.
    Rows with the same doc_id and text, nulls included, are ordered among
    themselves as they come.  With fewer rows than shards some shards stay
    empty; an empty table gives no rows.  Columns of ``docs`` named ``shard``
    or ``slot`` are replaced.
    """
    docs = docs.drop("shard", "slot")
    # Names that no column of docs has.
    in_bucket, begin = (f"{name}{'_' * max(map(len, docs.columns))}" for name in ("bucket", "begin"))
    total = docs.agg(F.count("*").alias("rows"), F.sum(row_size()).alias("bytes")).first()
    buckets = max(1, -(-(total["bytes"] or 0) // bucket_bytes))
    bucket = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(buckets)).alias(in_bucket)
    before = Window.orderBy(in_bucket).rowsBetween(Window.unboundedPreceding, -1)
    begins = docs.groupBy(bucket).count().select(
        in_bucket, F.coalesce(F.sum("count").over(before), F.lit(0)).alias(begin))
    schema = T.StructType([*docs.schema.fields, T.StructField("shard", T.IntegerType()), T.StructField("slot", T.LongType())])
    return (
        docs.select("*", bucket).join(begins, in_bucket)
        .groupBy(in_bucket).applyInArrow(_shuffle(total["rows"], shards, seed, in_bucket, begin), schema)
    )


def _shuffle(rows: int, shards: int, seed: int, in_bucket: str, first: str) -> Callable[[pa.Table], pa.Table]:
    def shuffle(table: pa.Table) -> pa.Table:
        bucket, begin = table.column(in_bucket)[0].as_py(), table.column(first)[0].as_py()
        order = pc.sort_indices(table, [("doc_id", "ascending"), ("text", "ascending")]).to_numpy().copy()
        np.random.default_rng([seed, bucket]).shuffle(order)
        edges = np.array([shard * rows // shards for shard in range(shards + 1)])
        place = begin + np.arange(table.num_rows)
        shard = np.searchsorted(edges, place, "right") - 1
        return (table.drop_columns([in_bucket, first]).take(pa.array(order))
                .append_column("shard", pa.array(shard.astype(np.int32)))
                .append_column("slot", pa.array(place - edges[shard])))

    return shuffle


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard as a folder of Parquet files whose rows are in slot order."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)

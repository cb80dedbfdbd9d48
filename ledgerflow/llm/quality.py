"""Text quality as perplexity under a language model of trusted text.

The model is an interpolated modified Kneser-Ney model of bytes.  Its n-grams
are a table of the corpus, which grows with the text it is counted on and is
never held by one task.

1. Documents are dealt into chunks by their ids.  A chunk gives each of its
   distinct n-grams once, with how often it stands in trusted documents.
   Whole texts move to their chunks, so they are compressed on the way.
2. Counts are summed over all chunks and joined with those of their contexts
   and of the shorter n-grams, order by order.  This gives the chance of every
   n-gram in the corpus, also of those that no trusted document has.
3. The chances go back to the chunks that asked for them and are averaged over
   each document.

A document is kept if its perplexity is not above what nearly all trusted
documents of its language have.  A model knows the documents it has read too
well for that, so a second one leaves out a fifth of them and judges these.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.config import checkpoint_dir, fresh_dir
from ledgerflow.llm.text_arrays import row_sums, slices, utf8

ORDER = 5
# Text in a chunk: the more, the fewer n-grams are asked for twice; a task holds one chunk.
CHUNK_BYTES = 32 << 20
# Rows that are compressed together, before they are parted by chunk: the more, the smaller they get.
PACK_BYTES = 32 << 20
# Share of trusted documents of a language whose perplexity is below the threshold, and the room left above it.
QUANTILE, ROOM = 0.99, 1.1


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each chunk as compressed Arrow streams, one for every ``PACK_BYTES`` read."""
    waiting, size = [], 0
    for batch in batches:
        if waiting and size + batch.nbytes > PACK_BYTES:
            yield _pack_rows(waiting)
            waiting, size = [], 0
        waiting.append(batch)
        size += batch.nbytes
    if waiting:
        yield _pack_rows(waiting)


def _pack_rows(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    rows = pa.Table.from_batches(batches)
    rows = rows.take(pc.sort_indices(rows.column("chunk")))
    chunks, begin = np.unique(rows.column("chunk").to_numpy(), return_index=True)
    rows, packed = rows.drop_columns("chunk"), []
    for first, end in zip(begin, [*begin[1:], len(rows)], strict=True):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_table(rows.slice(first, end - first))
        packed.append(sink.getvalue().to_pybytes())
    return pa.RecordBatch.from_arrays([pa.array(chunks), pa.array(packed, pa.binary())], ["chunk", "packed"])


def _unpack(docs: pa.Table) -> Iterator[pa.RecordBatch]:
    """The rows of a chunk in slices."""
    if len(docs):
        rows = pa.concat_tables(pa.ipc.open_stream(packed.as_buffer()).read_all() for packed in docs.column("packed"))
        for batch in rows.combine_chunks().to_batches():
            yield from slices(batch, "text")


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every ``ORDER`` bytes on end within a row as one number, and each row's first."""
    data, offsets = utf8(texts)
    code = np.zeros(max(0, len(data) - ORDER + 1), np.int64)
    for k in range(ORDER):
        code = code << 8 | data[k:k + len(code)]
    size = np.diff(offsets)
    whole = np.ones(len(data), bool)
    for k in range(1, ORDER):
        whole[offsets[1:][size >= k] - k] = False
    return code[whole[:len(code)]], np.concatenate([[0], np.cumsum(np.maximum(size - ORDER + 1, 0))])


def _sum_counts(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    code, *counts = (np.concatenate(column) for column in zip(*parts, strict=True))
    code, place = np.unique(code, return_inverse=True)
    return code, *(np.bincount(place, found, len(code)).astype(np.int64) for found in counts)


def _count(docs: pa.Table, trusted: pa.Table) -> pa.Table:
    """Distinct n-grams of a chunk, and how often each stands in its trusted documents, all and those not left out."""
    total, parts, waiting = (np.zeros(0, np.int64),) * 3, [], 0
    ids = [rows.column("doc_id").combine_chunks() for rows in (trusted, trusted.filter(pc.invert(trusted.column("left_out"))))]
    for part in _unpack(docs):
        code, first = _grams(part.column("text"))
        good = [pc.is_in(part.column("doc_id"), some, skip_nulls=True).to_numpy(zero_copy_only=False) for some in ids]
        code, place = np.unique(code, return_inverse=True)
        parts.append((code, *(np.bincount(place, np.repeat(rows, np.diff(first)), len(code)) for rows in good)))
        waiting += len(code)
        if waiting > max(len(total[0]), 1 << 20):
            total, parts, waiting = _sum_counts([total, *parts]), [], 0
    code, found, read = _sum_counts([total, *parts])
    chunk = docs.column("chunk")[0].as_py() if len(docs) else 0
    return pa.table({"chunk": np.full(len(code), chunk, np.int64), "gram": code, "found": found, "read": read})


def gram_chances(counts: DataFrame) -> DataFrame:
    """``gram`` and ``chance``: that of its last byte, given the others.

    ``counts`` has each n-gram once as ``gram``, and as ``found`` how often it
    stands in trusted text, which may be 0.
    """
    levels = [counts]
    for order in range(ORDER - 1, 0, -1):
        # Shorter n-grams count how many bytes they follow, not how often they occur.
        levels.append(levels[-1].groupBy(_ending(order).alias("gram")).agg(F.count_if(F.col("found") > 0).alias("found")).checkpoint())
    chances = None
    for order, level in enumerate(reversed(levels), 1):
        context = Window.partitionBy(F.shiftright("gram", 8))
        shares = level.withColumn("taken", _taken(level)).select(
            "gram", "found", "taken", F.sum("found").over(context).alias("total"), F.sum("taken").over(context).alias("left"))
        seen = F.col("total") > 0
        own = F.when(seen, (F.col("found") - F.col("taken")) / F.col("total")).otherwise(0.0)
        left = F.when(seen, F.col("left") / F.col("total")).otherwise(1.0)
        if chances is None:
            chances = shares.select("gram", (own + left / 256).alias("chance"))
        else:
            shorter = chances.select(F.col("gram").alias("ending"), F.col("chance").alias("shorter"))
            chances = shares.withColumn("ending", _ending(order - 1)).join(shorter, "ending").select(
                "gram", (own + left * F.col("shorter")).alias("chance"))
    return chances


def _ending(order: int) -> Column:
    return F.col("gram").bitwiseAND(F.lit((1 << 8 * order) - 1))


def _taken(counts: DataFrame) -> Column:
    """What is taken off each count and left to n-grams not found."""
    often = counts.agg(*(F.count_if(F.col("found") == k) for k in (1, 2, 3, 4))).first()
    one, two, three, four = (max(n, 1) for n in often)
    rest = one / (one + 2 * two)
    discounts = [min(max(k - (k + 1) * rest * b / a, 0.1), k - 0.1) for k, a, b in ((1, one, two), (2, two, three), (3, three, four))]
    found = F.col("found")
    return F.when(found == 0, 0.0).when(found == 1, discounts[0]).when(found == 2, discounts[1]).otherwise(discounts[2])


def _score(docs: pa.Table, chances: pa.Table) -> pa.Table:
    order = np.argsort(chances.column("gram").to_numpy())
    gram, *models = (chances.column(name).to_numpy()[order] for name in ("gram", "log_chance", "log_chance_read"))
    scored = []
    for part in _unpack(docs):
        code, first = _grams(part.column("text"))
        size = np.diff(first)
        code, place = np.unique(code, return_inverse=True)
        at = np.searchsorted(gram, code)
        means = [row_sums(chance[at].astype(np.float64)[place], first) / np.maximum(size, 1) for chance in models]
        scored.append(pa.RecordBatch.from_arrays(
            [part.column("doc_id"), part.column("lang"), *(pa.array(np.exp(-mean), mask=size == 0) for mean in means)],
            ["doc_id", "lang", "perplexity", "unread"]))
    return pa.Table.from_batches(scored)


def perplexities(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """``doc_id``, ``lang`` and ``perplexity`` of each row, under a model of all documents in ``trusted_ids``.

    ``unread`` is the perplexity under a model of those without ``left_out``.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = max(size // CHUNK_BYTES + 1, 4 * spark.sparkContext.defaultParallelism)
    # Rows without id are dealt by their text.
    chunk = lambda *key: F.pmod(F.xxhash64(F.coalesce(*key)), F.lit(chunks)).alias("chunk")
    dealt = docs.select(
        "doc_id", "text", F.col("lang").cast("string"), chunk(F.col("doc_id").cast("string"), F.col("text")),
    ).mapInArrow(_pack, "chunk long, packed binary").groupBy("chunk")
    trusted = trusted_ids.select("doc_id", "left_out", chunk(F.col("doc_id").cast("string"))).groupBy("chunk")

    path = fresh_dir(spark, "text-quality")
    dealt.cogroup(trusted).applyInArrow(_count, "chunk long, gram long, found long, read long").write.parquet(path)
    asked = spark.read.parquet(path)
    counts = asked.groupBy("gram").agg(F.sum("found").alias("found"), F.sum("read").alias("read")).checkpoint()
    log_chances = lambda found, name: gram_chances(counts.select("gram", F.col(found).alias("found"))).select(
        "gram", F.log("chance").cast("float").alias(name))
    answers = asked.select("chunk", "gram").join(
        log_chances("found", "log_chance").join(log_chances("read", "log_chance_read"), "gram"), "gram").groupBy("chunk")
    return dealt.cogroup(answers).applyInArrow(_score, f"doc_id {id_type}, lang string, perplexity double, unread double")


def judge_quality(docs: DataFrame, trusted_ids: DataFrame, quantile: float = QUANTILE) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``lang``, ``perplexity``, ``threshold`` and ``kept``.

    ``trusted_ids`` has the ``doc_id`` of trusted documents; the model reads
    all of them.  A language without trusted documents, or with so few that none is left out, has the highest of the
    other thresholds.  A text of under five bytes, empty or null, can't be
    judged: it has no perplexity and is kept.  Without trusted documents all
    are kept.  Repeated rows get a result each; other columns are ignored; an
    empty table gives no rows.
    """
    trusted_ids = trusted_ids.select("doc_id").distinct().withColumn("left_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    scored = perplexities(docs, trusted_ids).checkpoint()
    limits = scored.join(trusted_ids.where("left_out"), "doc_id", "left_semi").where("unread is not null").groupBy("lang").agg(
        (F.percentile_approx("unread", quantile, 1000) * ROOM).alias("threshold"))
    highest = limits.agg(F.max("threshold")).first()[0]
    limits = limits.where("lang is not null")
    return scored.join(limits, "lang", "left").select(
        "doc_id", "lang", "perplexity", F.coalesce("threshold", F.lit(highest).cast("double")).alias("threshold"),
    ).withColumn("kept", F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True)))

"""Ranked search of a corpus by the words of many queries at once.

A document scores for each query word by how rare the word is and how often
the document holds it, less so the longer the document is.  All of it is
integer arithmetic, so a ranking is the same however the corpus is split.

1. One pass counts documents, words, and in how many documents each query
   word occurs.
2. One pass searches.  The texts of a batch get Bloom signatures, stored by
   bit: a slice has one bit for each document.  Joining the slices of a word
   by *and* gives a bitmap of the documents that may hold it, never missing
   one.  Words are also entered as held 2, 4, 8... times.  Adding up what a
   word can be worth at most in each of these documents bounds their scores
   from above.  A document whose bound stays below the scores that a query has
   found already is out; all others are scored exactly.
3. Each task passes on its best documents for each query, and the best of
   these are the result.

Texts stay where they are read.  Queries go to all tasks, in groups of
bounded size; each group reads the corpus again.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.text_arrays import find_words, mix, slices, utf8

BEST = 10
# Characters of query text that go to the tasks together, about.
GROUP_CHARS = 4 << 20
# A word is entered once for each of these powers of two that its count reaches.
LEVELS = 5
# Bits that an entry sets, and bits of a signature for each entry of the longest document beside it.
HASHES, ENTRY_BITS = 3, 16
# Bits of all signatures of a block.
BLOCK_BITS = 1 << 23

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_CODE_BITS = 48


def _words(text: str | None) -> list[bytes]:
    return _WORD.findall((text or "").encode().lower())  # bytes.lower() changes A-Z only


def _worth(count: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What a word of weight 1 adds to the score of a document of relative ``length`` that holds it ``count`` times."""
    return 1_000_000_000 * count // (1000 * count + 8 * length)


class Queries(NamedTuple):
    """A group of queries: their words with weights, and the place of each query's words in ``words``."""

    ids: list[Any]
    words: list[bytes]
    weights: np.ndarray
    used: np.ndarray
    first: np.ndarray
    documents: int
    total: int

    def lengths(self, n_words: np.ndarray) -> np.ndarray:
        """Lengths in per cent of the mean, moved a quarter of the way towards it."""
        return np.array([25 + 75 * n * self.documents // self.total for n in n_words.tolist()], np.int64)

    def scores(self, worth: np.ndarray) -> np.ndarray:
        """Sums over each query's words, repeated ones included, of a row of ``worth`` for each word."""
        return np.add.reduceat((worth * self.weights[:, None])[self.used], self.first, axis=0)


def _positions(code: np.ndarray, level: int) -> np.ndarray:
    """Where an entry's bits are, before they are cut to the width of a signature."""
    seeds = np.arange(1, 2 * HASHES, 2, dtype=np.uint64)
    return mix((code + np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64)))[..., None] * seeds + seeds)


class SlicedSignatures:
    """Bit-sliced Bloom signatures of some documents, from their distinct words' codes and counts."""

    def __init__(self, row: np.ndarray, code: np.ndarray, count: np.ndarray, rows: int) -> None:
        held = [count >= 1 << level for level in range(LEVELS)]
        entries = np.bincount(row, sum(map(np.asarray, held), np.zeros(len(row))), rows)
        self.width = 1 << int(np.ceil(np.log2(max(1, entries.max(initial=1)) * ENTRY_BITS)))
        bits = np.zeros((self.width, rows), bool)
        for level, enough in enumerate(held):
            bits[(_positions(code[enough], level) & np.uint64(self.width - 1)).T, row[enough]] = True
        self.slices, self.rows = np.packbits(bits, axis=1), rows

    def may_hold(self, positions: np.ndarray) -> np.ndarray:
        """For each entry (a row of ``positions``) the documents that may have it."""
        found = np.bitwise_and.reduce(self.slices[positions & np.uint64(self.width - 1)], axis=1)
        return np.unpackbits(found, axis=1, count=self.rows)


def _blocks(row: np.ndarray, rows: int) -> Iterator[np.ndarray]:
    """Rows of like length together, so that a long document doesn't widen the signatures of all others."""
    entries = np.bincount(row, minlength=rows)
    order, begin = np.argsort(-entries, kind="stable"), 0
    while begin < rows and entries[order[begin]]:
        size = max(1, BLOCK_BITS // (2 * ENTRY_BITS * int(entries[order[begin]])))
        yield order[begin:begin + size]
        begin += size


def _upper_bounds(texts: pa.Array, queries: Queries, positions: list[np.ndarray]) -> np.ndarray:
    """For each query and text, a number that the score doesn't exceed."""
    words = find_words(*utf8(texts))
    key = np.sort((words.row.astype(np.uint64) << np.uint64(_CODE_BITS)) | (words.hash >> np.uint64(64 - _CODE_BITS)))
    begins = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
    count = np.diff(np.append(begins, len(key)))
    row, code = (key[begins] >> np.uint64(_CODE_BITS)).astype(np.int64), key[begins] & np.uint64((1 << _CODE_BITS) - 1)
    lengths = queries.lengths(np.diff(words.first))
    bounds = np.zeros((len(queries.ids), len(texts)), np.int64)
    for block in _blocks(row, len(texts)):
        place = np.full(len(texts), -1)
        place[block] = np.arange(len(block))
        inside = place[row] >= 0
        signatures = SlicedSignatures(place[row[inside]], code[inside], count[inside], len(block))
        most = np.zeros(len(block), np.int64)
        np.maximum.at(most, place[row[inside]], count[inside])
        worth, below = np.zeros((len(queries.words), len(block)), np.int64), 0
        for level in range(LEVELS):
            up_to = most if level == LEVELS - 1 else np.minimum(most, (2 << level) - 1)
            reached = _worth(up_to, lengths[block])
            worth += signatures.may_hold(positions[level]) * (reached - below)
            below = reached
        bounds[:, block] = queries.scores(worth)
    return bounds


def _exact_scores(texts: list[str | None], queries: Queries, known: dict[bytes, int]) -> np.ndarray:
    counts, n_words = np.zeros((len(queries.words), len(texts)), np.int64), []
    for column, text in enumerate(texts):
        words = _words(text)
        n_words.append(len(words))
        found = Counter(words)
        for word in known.keys() & found.keys():
            counts[known[word], column] = found[word]
    return queries.scores(_worth(counts, queries.lengths(np.array(n_words))))


def _search(queries: Queries, best: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {word: place for place, word in enumerate(queries.words)}
        hashes = find_words(*utf8(pa.array([word.decode() for word in queries.words]))).hash
        positions = [_positions(hashes >> np.uint64(64 - _CODE_BITS), level) for level in range(LEVELS)]
        found: list[list[tuple]] = [[] for _ in queries.ids]
        needed = np.ones(len(queries.ids), np.int64)
        id_type = pa.int64()
        for batch in batches:
            id_type = batch.column("doc_id").type
            for part in slices(batch, "text"):
                possible = _upper_bounds(part.column("text"), queries, positions) >= needed[:, None]
                rows = np.flatnonzero(possible.any(axis=0))
                chosen = part.take(pa.array(rows))
                scores, ids = _exact_scores(chosen.column("text").to_pylist(), queries, known), chosen.column("doc_id").to_pylist()
                for query in np.flatnonzero((scores >= needed[:, None]).any(axis=1)):
                    columns = np.flatnonzero(scores[query] >= needed[query])
                    found[query] = heapq.nsmallest(best, found[query] + [
                        (-int(scores[query, k]), ids[k] is not None, ids[k]) for k in columns])
                    if len(found[query]) == best:
                        needed[query] = -found[query][-1][0]
        rows = [(query, doc_id, -score) for query, kept in enumerate(found) for score, _, doc_id in kept]
        query, doc_id, score = zip(*rows, strict=True) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(query, pa.int32()), pa.array(doc_id, id_type), pa.array(score, pa.int64())], ["query", "doc_id", "score"])

    return search


def _count_words(words: list[bytes]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, holding, documents, total = set(words), Counter(), 0, 0
        for batch in batches:
            for text in batch.column("text"):
                found = _words(text.as_py())
                documents += bool(found)
                total += len(found)
                holding.update(wanted.intersection(found))
        yield pa.RecordBatch.from_arrays(
            [pa.array([None, b"", *holding], pa.binary()), pa.array([documents, total, *holding.values()], pa.int64())],
            ["word", "found"])

    return count


def _prepare(docs: DataFrame, items: list[tuple[Any, list[bytes]]]) -> Queries:
    """Weights of the items' words in ``docs``."""
    words = sorted({word for _, used in items for word in used})
    counted = docs.select("text").mapInArrow(_count_words(words), "word binary, found long").groupBy("word").agg(F.sum("found").alias("found"))
    # At most one row for each query word, and two more.
    found = {None if row.word is None else bytes(row.word): row.found for row in counted.collect()}
    documents, total = found.get(None, 0), found.get(b"", 0)
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * found.get(word, 0) + 1))) for word in words]
    place = {word: k for k, word in enumerate(words)}
    return Queries(
        [item for item, _ in items], words, np.array(weights, np.int64), np.array([place[word] for _, used in items for word in used]),
        np.cumsum([0] + [len(used) for _, used in items[:-1]]), documents, max(total, 1))


def search(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``best`` documents for each row of ``items``.

    ``items`` has ``item_id`` and ``text``, ``docs`` has ``doc_id`` and
    ``text``.  Words are runs of letters, digits and non-ASCII characters, in
    any case of A-Z.  Only documents that share a word with the item are
    ranked; equal scores go by rising ``doc_id``.  Null and empty texts have no
    words, and items without words get no rows.  Repeated items are searched
    once; repeated documents each count and can each be found.  Other columns
    are ignored; an empty table on either side gives no rows.
    """
    spark = docs.sparkSession
    item_type, doc_type = items.schema["item_id"].dataType.simpleString(), docs.schema["doc_id"].dataType.simpleString()
    rows = items.select("item_id", "text").distinct()
    chars = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    groups = chars // GROUP_CHARS + 1
    result = spark.createDataFrame([], f"item_id {item_type}, rank int, doc_id {doc_type}, score long")
    for group in range(groups):
        part = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group)
        worded = [(row.item_id, words) for row in part.collect() if (words := _words(row.text))]
        if worded:
            result = result.union(_search_group(docs, _prepare(docs, worded), best, item_type))
    return result


def _search_group(docs: DataFrame, queries: Queries, best: int, item_type: str) -> DataFrame:
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text").mapInArrow(_search(queries, best), f"query int, doc_id {doc_type}, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    names = docs.sparkSession.createDataFrame(list(enumerate(queries.ids)), f"query int, item_id {item_type}")
    return (
        found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
        .join(names, "query").select("item_id", "rank", "doc_id", "score"))

"""Short digests of whole texts that stay alike when the texts do.

The byte triplets of a text are hashed into 128 buckets and counted.  The
digest has two bits for each bucket, the quartile of its count among all
buckets, and the text's length on a logarithmic scale.  The difference of two
digests adds up the steps between quartiles and lengths, and is bounded.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.config import checkpoint_dir

BUCKETS = 128
# A step of one length class counts as much as so many quartile steps.
LENGTH_STEP = 2
# Digests of unrelated random texts differ by about this much; from there on the likeness is 0.
FARTHEST = 160


def digest(text: bytes) -> np.ndarray:
    """Length class, then the quartile (0 to 3) of each bucket."""
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    found = np.zeros(BUCKETS, np.int64)
    if len(data) > 2:
        triplet = data[:-2] << np.uint32(16) | data[1:-1] << np.uint32(8) | data[2:]
        found = np.bincount((triplet * np.uint32(2654435761)) >> np.uint32(25), minlength=BUCKETS)
    quartiles = np.sort(found)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, BUCKETS * 3 // 4 - 1]]
    length = round(4 * np.log2(1 + len(text)))
    return np.concatenate([[length], np.searchsorted(quartiles, found)]).astype(np.uint8)


def encode(code: np.ndarray) -> str:
    """A digest as 66 hexadecimal digits."""
    fours = code[1:].reshape(-1, 4)
    return bytes([code[0], *(fours @ np.array([64, 16, 4, 1], np.uint8)).astype(np.uint8).tolist()]).hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """1 for equal digests, down to 0."""
    steps = np.abs(a.astype(np.int64) - b)
    return max(0.0, 1 - float(steps[1:].sum() + LENGTH_STEP * steps[0]) / FARTHEST)


def _edited(text: str, other: str) -> str:
    """``text`` with its second half replaced by the beginning of ``other``."""
    half = len(text) // 2
    return text[:len(text) - half] + other[:half]


_COLUMNS = {
    "doc_id": None, "n_chars": pa.int64(), "edited_sha256": pa.string(), "fingerprint": pa.string(),
    "edited_fingerprint": pa.string(), "near_edited": pa.float64(), "near_next": pa.float64(),
}
_RESULT = "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _row(doc_id, text: str, code: np.ndarray, other: str, other_code: np.ndarray) -> tuple:
    edited = _edited(text, other).encode()
    edited_code = digest(edited)
    return (doc_id, len(text), hashlib.sha256(edited).hexdigest(), encode(code), encode(edited_code),
            likeness(code, edited_code), likeness(code, other_code))


def _batch(rows: list[tuple], id_type: pa.DataType, **more: pa.Array) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(_COLUMNS)
    arrays = [pa.array(list(x), kind or id_type) for x, kind in zip(columns, _COLUMNS.values(), strict=True)]
    return pa.RecordBatch.from_arrays([*arrays, *more.values()], [*_COLUMNS, *more])


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Results of all rows but a task's last one; the texts of its first and last one for the step after."""
    before, part, last_type = None, TaskContext.get().partitionId(), pa.int64()

    def edge(doc_id, text: str, last: bool) -> pa.RecordBatch:
        blank = (doc_id, *[None] * (len(_COLUMNS) - 1))
        return _batch([blank], last_type, part=pa.array([part], pa.int32()), last=pa.array([last]), text=pa.array([text]))

    for batch in batches:
        last_type, rows = batch.column("doc_id").type, []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            text = text or ""
            now = (doc_id, text, digest(text.encode()))
            if before is None:
                yield edge(doc_id, text, False)
            else:
                rows.append(_row(*before, *now[1:]))
            before = now
        none = [pa.nulls(len(rows), kind) for kind in (pa.int32(), pa.bool_(), pa.string())]
        yield _batch(rows, last_type, part=none[0], last=none[1], text=none[2])
    if before is not None:
        yield edge(before[0], before[1], True)


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [_row(doc_id, text, digest(text.encode()), other, digest(other.encode()))
                for doc_id, text, other in zip(*(batch.column(k).to_pylist() for k in ("doc_id", "text", "other")), strict=True)]
        yield _batch(rows, batch.column("doc_id").type)


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text, and how like they are to an edited text's and the next document's.

    Documents follow each other by descending doc_id (equal ones by text,
    missing ones last), and the first follows the last.  The edited text has
    the last half of its characters replaced by the first as many of the next
    document.  Texts are sorted by one range shuffle, where the next document
    is the next row; only rows at the edges of tasks meet in a second step.
    Null texts count as empty; repeated rows get a result each; other columns
    are ignored; an empty table gives no rows.
    """
    checkpoint_dir(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    ordered = docs.select("doc_id", "text").repartitionByRange(F.desc_nulls_last("doc_id")).sortWithinPartitions(
        F.desc_nulls_last("doc_id"), "text")
    done = ordered.mapInArrow(
        _follow, f"doc_id {id_type}, {_RESULT}, part int, last boolean, text string").checkpoint()
    # Two rows for each task.
    edges, order = done.where("part is not null"), Window.orderBy("part", "last")
    whole = Window.orderBy("part", "last").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    other = F.coalesce(F.lead("text").over(order), F.first("text").over(whole))
    finished = edges.select("doc_id", "last", "text", other.alias("other")).where("last").drop("last").mapInArrow(
        _finish, f"doc_id {id_type}, {_RESULT}")
    return done.where("part is null").drop("part", "last", "text").union(finished)

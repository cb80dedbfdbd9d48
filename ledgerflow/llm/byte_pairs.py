"""Byte-level byte-pair encoding and decoding with the ranks of a tiktoken file.

The tiktoken library cuts a text into matches of a split pattern and merges the
bytes of each match.  It takes the whole text at once, and a long run of white
space overflows its stack.  So long texts are cut first, only where a match
ends whatever stands around it:

* before white space that follows another character;
* before the last character of a run of white space, as that one may belong to
  the next word.  The run before it is one match and is merged without the
  pattern.

Decoding gives back bytes, not text: an id may stand for a part of a character.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from ledgerflow.llm.text_arrays import SLICE_BYTES, slices

# The pattern that the rank files were made with.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# A match of the whole text.
_WHOLE = r"[\s\S]+"
# Characters that a part has at least, unless the text ends.
PART = 1 << 16
# From this length on, a run of white space is merged by itself.
LONG_RUN = 1 << 10

# The characters with the Unicode property White_Space, which \s means in the split pattern.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LONG_RUNS = re.compile(f"[{_SPACE}]{{{LONG_RUN},}}")
_WORD_END = re.compile(f"(?<=[^{_SPACE}])(?=[{_SPACE}])")


def cut(text: str, part: int = PART) -> Iterator[tuple[str, bool]]:
    """Parts of ``text`` that can be encoded one by one, and whether a part is one match of the pattern."""
    begin = 0
    for run in _LONG_RUNS.finditer(text):
        yield from ((piece, False) for piece in _cut_words(text[begin:run.start()], part))
        begin = run.end() if run.end() == len(text) else run.end() - 1
        yield text[run.start():begin], True
    yield from ((piece, False) for piece in _cut_words(text[begin:], part))


def _cut_words(text: str, part: int) -> Iterator[str]:
    begin = 0
    while len(text) - begin > part and (end := _WORD_END.search(text, begin + part)):
        yield text[begin:end.start()]
        begin = end.start()
    if begin < len(text):
        yield text[begin:]


class BytePairs:
    """Encodes and decodes with ``ranks``, the content of a tiktoken rank file."""

    def __init__(self, ranks: bytes, split: str = SPLIT) -> None:
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.split, self.whole = (
            tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=merges, special_tokens={})
            for pattern in (split, _WHOLE))

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; names of special tokens are ordinary text."""
        ids = [(self.whole if one_match else self.split).encode_ordinary(part) for part, one_match in cut(text)]
        return np.concatenate([np.array(part, np.int32) for part in ids]) if ids else np.zeros(0, np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        return self.split.decode_bytes(ids.tolist())


@lru_cache(maxsize=2)
def _tool(ranks: bytes) -> BytePairs:
    return BytePairs(ranks)


def _encode(ranks: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = _tool(ranks)
        for batch in batches:
            for part in slices(batch, "text"):
                ids = [tool.encode(text or "") for text in part.column("text").to_pylist()]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "token_ids"])

    return encode


def _decode(ranks: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = _tool(ranks)
        for batch in batches:
            begin, spelled, size = 0, [], 0
            for row, ids in enumerate(batch.column("token_ids")):
                spelled.append(tool.decode(ids.values.to_numpy()) if ids.is_valid else b"")
                size += len(spelled[-1])
                if size >= SLICE_BYTES or row + 1 == batch.num_rows:
                    yield batch.slice(begin, len(spelled)).append_column("content", pa.array(spelled, pa.binary()))
                    begin, spelled, size = row + 1, [], 0

    return decode


def encode_bytes(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id`` and ``token_ids`` for each row of ``docs``.

    A null or empty text has no tokens.  Repeated rows get a result each;
    other columns are ignored; an empty table gives no rows.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_encode(ranks), f"doc_id {id_type}, token_ids array<int>")


def decode_bytes(tokens: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id``, ``token_ids`` and ``content``, the bytes that the ids stand for; none for null."""
    id_type = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.select("doc_id", "token_ids").mapInArrow(
        _decode(ranks), f"doc_id {id_type}, token_ids array<int>, content binary")

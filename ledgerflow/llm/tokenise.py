"""SentencePiece encoding and decoding as a weighted finite-state transducer.

The transducer is compiled from a SentencePiece model file: the normaliser
(spaces become ``▁``, one is put in front), an arc path for every piece, and
paths that spell a character without piece as its UTF-8 bytes.  Composed with
an input it has one path for each way to cut the input into pieces.  A
byte-pair model allows just one of them, the one its merges lead to.  That is
expressed in the weights: following piece ``a`` by ``b`` costs nothing if no
merge would have joined characters across their border, and infinitely much
otherwise.  So the shortest path in the tropical semiring is the encoding that
the model defines.

No piece holds a ``▁`` after another character, so a text is a chain of
independent words, and a worker remembers the paths of words that it has met.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from ledgerflow.llm.text_arrays import slices

SPACE = "▁"
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_NORMAL, _BYTE, _BPE = 1, 6, 2
# Words and pairs of pieces remembered by a worker, and the longest of the words.
REMEMBERED, LONGEST_WORD = 300_000, 24
_NEVER = float("inf")
# From this many spaces on, pieces depend on the whole run: models have pieces for runs of spaces
# that were not found by merging, and their order makes no weights for pairs.
UNORDERED_SPACES = 15


class PieceTransducer:
    """Encodes and decodes with the byte-pair SentencePiece model in ``model`` (the file's bytes)."""

    def __init__(self, model: bytes) -> None:
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        if spec.trainer_spec.model_type != _BPE or spec.normalizer_spec.precompiled_charsmap:
            raise ValueError("only byte-pair models without character rewriting are supported")
        if spec.normalizer_spec.remove_extra_whitespaces or not spec.trainer_spec.byte_fallback:
            raise ValueError("only models that keep all white space and have byte pieces are supported")
        self.front = SPACE if spec.normalizer_spec.add_dummy_prefix else ""
        self.ids = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == _NORMAL}
        # When each piece's merge comes: better scores first.
        self.turn = {p.piece: -p.score for p in spec.pieces if p.type == _NORMAL}
        # Length of the longest piece by its first two characters.
        self.reach: dict[str, int] = {}
        for piece in self.ids:
            self.reach[piece[:2]] = max(len(piece), self.reach.get(piece[:2], 1))
        self.spelled = [b""] * len(spec.pieces)
        self.bytes = [0] * 256
        for i, p in enumerate(spec.pieces):
            if p.type == _BYTE:
                self.bytes[int(p.piece[3:-1], 16)] = i
                self.spelled[i] = bytes([int(p.piece[3:-1], 16)])
            elif p.type == _NORMAL:
                self.spelled[i] = p.piece.replace(SPACE, " ").encode()
        self.halves: dict[str, tuple[str, str] | None] = {}
        self.edges: tuple[dict, dict] = ({}, {})
        self.made: dict[str, tuple[float, float]] = {}
        self.costs: dict[tuple[str, str], float] = {}
        self.known: dict[str, bytes] = {}
        self.arcs = set(filter(self._is_arc, self.ids))

    def _last_merge(self, piece: str) -> tuple[str, str] | None:
        """The two parts that a piece is merged from; None for a character and for what no merges lead to."""
        if piece not in self.halves:
            cuts = ((piece[:k], piece[k:]) for k in range(1, len(piece)))
            self.halves[piece] = next(
                (cut for cut in cuts if all(map(self._is_arc, cut)) and self._lasts(*cut, self.turn[piece])), None)
        return self.halves[piece]

    def _is_arc(self, piece: str) -> bool:
        return len(piece) == 1 or piece in self.turn and self._last_merge(piece) is not None

    def _made(self, piece: str) -> tuple[float, float]:
        """When a piece is merged: not before its parts are, then in its turn."""
        if piece not in self.made:
            halves, turn = self._last_merge(piece), self.turn[piece] if len(piece) > 1 else -_NEVER
            self.made[piece] = (max(turn, *(self._made(half)[0] for half in halves)) if halves else turn, turn)
        return self.made[piece]

    def _edge(self, piece: str, side: int) -> list[tuple[str, tuple[float, float]]]:
        """Parts that stand at one end of a piece while it is being built, and when each is merged on."""
        parts = self.edges[side].get(piece)
        if parts is None:
            parts, part, until = [], piece, (_NEVER, _NEVER)
            while True:
                parts.append((part, until))
                halves = self._last_merge(part)
                if not halves:
                    break
                part, until = halves[side], self._made(part)
            self.edges[side][piece] = parts
        return parts

    def _lasts(self, left: str, right: str, until: float = _NEVER) -> bool:
        """Whether no merge before ``until`` joins characters across the border of two pieces."""
        for a, a_until in self._edge(left, 1):
            for b, b_until in self._edge(right, 0):
                turn = self.turn.get(a + b)
                if turn is not None and turn < until:
                    both = max(self._made(a), self._made(b))
                    when = (max(turn, both[0]), turn)
                    if both < min(a_until, b_until) and when < a_until and when <= b_until:
                        return False
        return True

    def _cost(self, left: str, right: str) -> float:
        """Weight of following one piece by another."""
        if len(self.costs) >= REMEMBERED:
            self.costs.clear()
        cost = self.costs[left, right] = 0.0 if self._lasts(left, right) else _NEVER
        return cost

    def _path(self, word: str) -> list[str]:
        """Pieces on the shortest path through a word."""
        if word.startswith(SPACE * UNORDERED_SPACES):
            return self._merged(word)
        # Every part of a word has just one path of finite cost, so a place that leads nowhere
        # needs no second visit, and trying long pieces first goes almost straight to the end.
        arcs, costs, reach = self.arcs, self.costs, self.reach
        path, last, at, size, closed = [], "", 0, len(word), set()
        while at < len(word):
            size = min(size, len(word) - at, reach.get(word[at:at + 2], 1))
            while size:
                piece = word[at:at + size]
                if (size == 1 or piece in arcs) and at + size not in closed:
                    cost = costs.get((last, piece)) if last else 0
                    if cost is None:
                        cost = self._cost(last, piece)
                    if cost == 0:
                        break
                size -= 1
            if size:
                path.append(piece)
                last, at, size = piece, at + size, len(word)
            else:
                if not path:
                    raise ValueError(f"the model has no encoding for {word!r}")
                closed.add(at)
                size = len(path.pop())
                at, last, size = at - size, path[-1] if path else "", size - 1
        return path

    def _merged(self, word: str) -> list[str]:
        """Pieces of a word by playing its merges one by one."""
        parts, after = list(word), list(range(1, len(word) + 1))
        before = list(range(-1, len(word) - 1))
        waiting: list[tuple[float, int, str]] = []

        def offer(at: int) -> None:
            if at >= 0 and after[at] < len(word) and (joined := parts[at] + parts[after[at]]) in self.turn:
                heapq.heappush(waiting, (self.turn[joined], at, joined))

        for at in range(len(word)):
            offer(at)
        while waiting:
            _, at, joined = heapq.heappop(waiting)
            right = after[at]
            if parts[at] and right < len(word) and parts[at] + parts[right] == joined:
                parts[at], parts[right], after[at] = joined, "", after[right]
                if after[at] < len(word):
                    before[after[at]] = at
                offer(before[at])
                offer(at)
        return [part for part in parts if part]

    def _encode_word(self, word: str) -> bytes:
        ids = []
        for piece in self._path(word):
            known = self.ids.get(piece)
            ids += [known] if known is not None else [self.bytes[b] for b in piece.encode()]
        found = np.array(ids, np.int32).tobytes()
        if len(word) <= LONGEST_WORD:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[word] = found
        return found

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of a text."""
        known = self.known
        words = _WORD.findall(self.front + text.replace(" ", SPACE)) if text else []
        return np.frombuffer(b"".join([known.get(w) or self._encode_word(w) for w in words]), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text that the ids spell."""
        text = b"".join([self.spelled[i] for i in ids.tolist()]).decode(errors="replace")
        return text[1:] if self.front and text[:1] == " " else text


_transducers: dict[int, PieceTransducer] = {}


def transducer(model: bytes) -> PieceTransducer:
    """The worker's transducer for a model, compiled once."""
    key = hash(model)
    if key not in _transducers:
        _transducers[key] = PieceTransducer(model)
    return _transducers[key]


def _lists(rows: list[np.ndarray]) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum([len(x) for x in rows])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rows) if rows else np.zeros(0, np.int32)))


def _encode(model: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = transducer(model)
        for batch in batches:
            for part in slices(batch, "text"):
                ids = [tool.encode(text or "") for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), _lists(ids)], ["doc_id", "token_ids"])

    return encode


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id`` and ``token_ids`` for each row of ``docs``.

    A null or empty text has no tokens.  Repeated rows get a result each;
    other columns are ignored; an empty table gives no rows.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_encode(model), f"doc_id {id_type}, token_ids array<int>")


def decode_tokens(tokens: DataFrame, model: bytes) -> DataFrame:
    """``tokens`` (with ``token_ids``) and the ``text`` that they spell.

    Decoding gives back the encoded text, but for a literal ``▁``, which
    becomes a space.  Null or no tokens spell an empty text.
    """
    @F.pandas_udf("string")
    def spell(ids):
        tool = transducer(model)
        return ids.map(lambda x: "" if x is None else tool.decode(np.asarray(x, np.int32)))

    return tokens.withColumn("text", spell("token_ids"))


def encode_and_check(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``token_ids``, ``n_tokens`` and ``restored``: whether decoding gives back the text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = transducer(model)
        for batch in batches:
            for part in slices(batch, "text"):
                texts = [text or "" for text in part.column("text").to_pylist()]
                ids = [tool.encode(text) for text in texts]
                same = [tool.decode(found) == text for found, text in zip(ids, texts, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), _lists(ids), pa.array([len(x) for x in ids], pa.int32()), pa.array(same)],
                    ["doc_id", "token_ids", "n_tokens", "restored"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, token_ids array<int>, n_tokens int, restored boolean")

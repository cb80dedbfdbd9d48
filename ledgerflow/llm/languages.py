"""Languages of documents, as mixtures.

Each language has a model of byte triplets within words, counted over all
labelled texts.  A document is taken as words drawn from several languages;
expectation-maximisation estimates their proportions.  A language joins the
document's set only if it raises the likelihood by more than a penalty that
grows with the number of words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.text_arrays import WORD_BYTE, Words, find_words, row_sums, slices, utf8

CODE_BITS = 16
ROUNDS = 8
# Times half the logarithm of the number of words: the gain in log-likelihood that a language must bring.
PENALTY = 4.0
UNKNOWN = "und"


def _triplets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, Words]:
    """Code of each word byte with its neighbours in the word, each word's first code, and the words."""
    data, offsets = utf8(texts)
    words, folded = find_words(data, offsets), WORD_BYTE[data].astype(np.uint32)
    before, after = np.zeros_like(folded), np.zeros_like(folded)
    before[1:], after[:-1] = folded[:-1], folded[1:]
    before[words.start], after[words.end - 1] = 0, 0
    inside = folded != 0
    code = (before << np.uint32(16) | folded << np.uint32(8) | after)[inside] * np.uint32(2654435761)
    first = np.concatenate([[0], np.cumsum(words.end - words.start)])
    return (code >> np.uint32(32 - CODE_BITS)).astype(np.int64), first, words


def _count(languages: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(languages) << CODE_BITS, np.int64)
        place = {name: k for k, name in enumerate(languages)}
        for batch in batches:
            for part in slices(batch, "text"):
                code, first, words = _triplets(part.column("text"))
                language = np.array([place[name] for name in part.column("lang").to_pylist()], np.int64)
                size = np.diff(first[words.first])
                found += np.bincount(code + (np.repeat(language, size) << CODE_BITS), minlength=len(found))
        code = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(code), pa.array(found[code])], ["code", "found"])

    return count


def fit_languages(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages of ``labelled`` (``text``, ``lang``) and the log-probability of each triplet code in each.

    Reads all rows; what comes back is bounded by 65,536 numbers a language.
    """
    labelled = labelled.select("text", "lang").where("lang is not null and text is not null")
    languages = sorted(row["lang"] for row in labelled.select("lang").distinct().collect())
    if not languages:
        return [], np.zeros((0, 1 << CODE_BITS))
    counted = (labelled.mapInArrow(_count(languages), "code long, found long")
               .groupBy("code").agg(F.sum("found").alias("found")).toArrow())
    found = np.full(len(languages) << CODE_BITS, 0.5)
    found[counted.column("code").to_numpy()] += counted.column("found").to_numpy()
    found = found.reshape(len(languages), -1)
    return languages, np.log(found / found.sum(axis=1, keepdims=True)).astype(np.float32)


def _mixture(chance: np.ndarray, first: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Proportions of the allowed languages in each row, and the log-likelihood that they give."""
    row, size = np.repeat(np.arange(len(allowed)), np.diff(first)), np.maximum(np.diff(first), 1)
    share = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(ROUNDS):
        drawn = share[row] * chance
        drawn /= drawn.sum(axis=1, keepdims=True)
        share = np.stack([row_sums(drawn[:, k], first) for k in range(drawn.shape[1])], axis=1) / size[:, None]
        share = np.maximum(share, 1e-9) * allowed
        share /= share.sum(axis=1, keepdims=True)
    return share, row_sums(np.log((share[row] * chance).sum(axis=1)), first)


def mixture_of_languages(score: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each row's proportions of languages, from the log-likelihood of each word in each language."""
    top = score.max(axis=1, keepdims=True)
    chance = np.exp(np.maximum(score - top, -60.0)).astype(np.float64)
    alone = np.stack([row_sums((score[:, k] - top[:, 0]).astype(np.float64), first) for k in range(score.shape[1])], axis=1)
    share = np.eye(score.shape[1])[alone.argmax(axis=1)]
    reached, penalty = alone.max(axis=1), PENALTY * 0.5 * np.log1p(np.diff(first))
    # No mixture has a higher likelihood than each word in its own best language, which is 0 here.
    open_rows = np.flatnonzero(-reached > penalty)
    while len(open_rows):
        sizes = first[open_rows + 1] - first[open_rows]
        begins = np.concatenate([[0], np.cumsum(sizes)])
        words = np.repeat(first[open_rows] - begins[:-1], sizes) + np.arange(begins[-1])
        best, best_share = reached[open_rows] + penalty[open_rows], share[open_rows].copy()
        for k in range(score.shape[1]):
            allowed = share[open_rows] > 0
            allowed[:, k] = True
            found, likelihood = _mixture(chance[words], begins, allowed)
            better = likelihood > best
            best[better], best_share[better] = likelihood[better], found[better]
        grown = (best_share > 0).sum(axis=1) > (share[open_rows] > 0).sum(axis=1)
        share[open_rows[grown]], reached[open_rows[grown]] = best_share[grown], best[grown]
        open_rows = open_rows[grown & (-best > penalty[open_rows]) & ((best_share > 0).sum(axis=1) < score.shape[1])]
    return share


def _predict(languages: list[str], model: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = np.array([*languages, UNKNOWN], object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                code, first, words = _triplets(part.column("text"))
                lettered = np.asarray(part.column("lettered").fill_null(False).to_numpy(zero_copy_only=False), bool)
                if languages and len(code):
                    score = np.stack([np.add.reduceat(table[code], first[:-1]) for table in model], axis=1)
                    share = mixture_of_languages(score, words.first)
                else:
                    share = np.zeros((part.num_rows, len(languages) + 1))
                main = np.where(lettered & bool(languages), share.argmax(axis=1), len(languages))
                found = np.where(lettered, share.max(axis=1), 0.0)
                mixed = [",".join(names[:-1][row[:len(languages)] > 0]) if known else "" for row, known in zip(share, lettered, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(names[main].tolist(), pa.string()), pa.array(found), pa.array(mixed)],
                    ["doc_id", "lang_pred", "score", "languages"])

    return predict


def identify_languages(docs: DataFrame, languages: list[str], model: np.ndarray) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``lang_pred``, ``score`` and ``languages``.

    ``lang_pred`` is the language with the largest proportion, ``score`` that
    proportion and ``languages`` the document's set.  A text that is null or
    has no letter is ``und`` with score 0.  Repeated rows get a result each;
    other columns are ignored; an empty table gives no rows.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.col("text").rlike(r"\p{L}").alias("lettered")).mapInArrow(
        _predict(languages, model), f"doc_id {id_type}, lang_pred string, score double, languages string")

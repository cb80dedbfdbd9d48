"""Toxic text, graded by ordinal regression.

A cumulative-link model gives the chance that a text's severity is above each
of the ordered thresholds from one weighted sum of its features, so the
thresholds share all weights.  Features are the distinct words of a text and
their beginnings, hashed; most have no weight.  The model is fitted on a
bounded sample of labelled rows and scores every document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import checkpoint_dir
from ledgerflow.llm.text_arrays import SpanHash, WORD_BYTE, find_words, slices, utf8

FEATURE_BITS = 20
# Bytes of a word's beginning that are a feature of their own.
STEM_BYTES = 6
# Labelled rows that the model is fitted on, at most.
SAMPLE_ROWS = 20_000
# Features that get a weight, at most, and the labelled texts that must have them.
KEPT_FEATURES, LEAST_TEXTS = 1024, 5
# Log-ratio of a feature's shares among toxic and other texts, times the root of its texts, from which it isn't chance.
LEAST_EXCESS = 6.0
# Grades of toxic texts; 0 is a text that isn't toxic.
GRADES = 3
STEPS, STEP_SIZE, DECAY = 400, 0.05, 3e-4


class SeverityModel(NamedTuple):
    """Hashed features that have a weight, their weights, and the ordered thresholds between grades."""

    codes: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and code of each word and of the beginning of each longer word."""
    data, offsets = utf8(texts)
    words = find_words(data, offsets)
    long = np.flatnonzero(words.end - words.start > STEM_BYTES)
    stems = SpanHash(WORD_BYTE[data])(words.start[long], words.start[long] + STEM_BYTES) + np.uint64(1)
    code = np.concatenate([words.hash, stems]) >> np.uint64(64 - FEATURE_BITS)
    return np.concatenate([words.row, words.row[long]]), code.astype(np.int64)


def _distinct(row: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    both = np.unique((row << FEATURE_BITS) | code)
    return both >> FEATURE_BITS, both & ((1 << FEATURE_BITS) - 1)


def _feature_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            row, code = _distinct(*_features(part.column("text")))
            ends = np.searchsorted(row, np.arange(part.num_rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(code.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([part.column("toxic"), lists], ["toxic", "features"])


def fit_severity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> SeverityModel:
    """Fit on at most ``sample_rows`` rows of ``labels`` (``doc_id``, ``toxic`` 0 or 1), chosen by hash.

    Labels only say whether a text is toxic.  Toxic texts are graded by how
    many features they have that are typical of toxic texts, in equal thirds.
    Without labelled texts of both kinds nothing is toxic.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample_rows))
    checkpoint_dir(docs.sparkSession)
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text")
              .mapInArrow(_feature_lists, "toxic int, features array<int>")
              .select((F.col("toxic") > 0).cast("int").alias("toxic"), "features").checkpoint())
    texts, toxic_texts = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if toxic_texts in (0, texts):
        return SeverityModel(np.zeros(0, np.int64), np.zeros(0, np.float32), np.full(GRADES, 20.0))

    typical = _typical_features(sample, texts, toxic_texts).toArrow().sort_by("code")
    kept, ratio = typical.column("code").to_numpy(), typical.column("ratio").to_numpy()
    known = F.array_intersect("features", F.lit(kept.tolist()).cast("array<int>"))
    lists = sample.select("toxic", known.alias("features")).toArrow().combine_chunks()
    toxic = lists.column("toxic").to_numpy() > 0
    found = lists.column("features").combine_chunks()
    row = np.repeat(np.arange(len(toxic)), found.value_lengths().to_numpy())
    column = np.searchsorted(kept, found.flatten().to_numpy())
    strength = np.bincount(row, ratio[column] > 1, minlength=len(toxic))
    rank = np.argsort(np.argsort(strength[toxic], kind="stable"), kind="stable")
    grade = np.zeros(len(toxic), np.int64)
    grade[toxic] = 1 + rank * GRADES // toxic.sum()
    weights, thresholds = _fit(row, column, grade, len(kept))
    return SeverityModel(kept.astype(np.int64), weights.astype(np.float32), thresholds)


def _typical_features(sample: DataFrame, texts: int, toxic_texts: int) -> DataFrame:
    """``code`` and log-``ratio`` of the features that toxic and other texts don't share by chance."""
    found = sample.select("toxic", F.explode("features").alias("code")).groupBy("code").agg(
        F.count("*").alias("all"), F.sum("toxic").alias("toxic")).where(F.col("all") >= LEAST_TEXTS)
    ratio = F.log(((F.col("toxic") + 0.5) / (toxic_texts + 1)) / ((F.col("all") - F.col("toxic") + 0.5) / (texts - toxic_texts + 1)))
    excess = F.abs(F.col("ratio")) * F.sqrt("all")
    return (found.select("code", "all", ratio.alias("ratio")).where(excess >= LEAST_EXCESS)
            .orderBy(excess.desc(), "code").limit(KEPT_FEATURES).select("code", "ratio"))


def _fit(row: np.ndarray, column: np.ndarray, grade: np.ndarray, features: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of greatest penalised likelihood, by Adam's gradient steps."""
    # Thresholds are the first and the logarithms of the gaps, so they stay in order.
    values = np.concatenate([np.zeros(features), [2.0], np.zeros(GRADES - 1)])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    place = np.arange(len(grade))
    for step in range(1, STEPS + 1):
        gaps = np.exp(values[features + 1:])
        thresholds = values[features] + np.concatenate([[0], np.cumsum(gaps)])
        score = np.bincount(row, values[column], minlength=len(grade))
        below = np.ones((len(grade), GRADES + 2))
        below[:, 0] = 0
        below[:, 1:-1] = 1 / (1 + np.exp(np.clip(score[:, None] - thresholds, -50, 50)))
        chance = np.maximum(below[place, grade + 1] - below[place, grade], 1e-12)
        slope = below * (1 - below)
        by_score = (slope[place, grade + 1] - slope[place, grade]) / chance
        by_threshold = np.array([
            np.sum(-(slope[:, k] / chance)[grade == k - 1]) + np.sum((slope[:, k] / chance)[grade == k])
            for k in range(1, GRADES + 1)])
        later = np.cumsum(by_threshold[::-1])[::-1]
        gradient = np.concatenate([np.bincount(column, by_score[row], minlength=features),
                                   later[:1], later[1:] * gaps]) / len(grade)
        gradient[:features] += DECAY * values[:features]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        values -= STEP_SIZE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return values[:features], values[features] + np.concatenate([[0], np.cumsum(np.exp(values[features + 1:]))])


def _score(model: SeverityModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(1 << FEATURE_BITS, np.float32)
        weights[model.codes] = model.weights
        for batch in batches:
            for part in slices(batch, "text"):
                row, code = _features(part.column("text"))
                known = weights[code] != 0
                row, code = _distinct(row[known], code[known])
                total = np.bincount(row, weights[code], minlength=part.num_rows)
                above = 1 / (1 + np.exp(np.clip(model.thresholds - total[:, None], -50, 50)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(above.sum(axis=1)), pa.array(above[:, 0])],
                    ["doc_id", "expected_severity", "chance_toxic"])

    return score


def grade_toxicity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``expected_severity`` (0 to 3), ``chance_toxic``, ``toxic``.

    ``toxic``: a severity above 0 is more likely than not.  Null and empty
    texts have no features and get the severity of such a text.  Repeated rows
    get a result each; other columns are ignored; an empty table gives no rows.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _score(model), f"doc_id {id_type}, expected_severity double, chance_toxic double",
    ).withColumn("toxic", F.col("chance_toxic") >= 0.5)

"""Mixing domains to target weights, with documents that belong to several.

A classifier fitted on labelled rows gives each document's chance of belonging
to each domain.  Every document then gets a rate, how often to use it in
training, so that the expected tokens of each domain (tokens x chance x rate,
summed) match the targets.  The rates solve a nonnegative least-squares problem
by projected gradient steps: a step is one aggregation over a narrow table,
which returns one number for each domain.  DataFrame operations only.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import checkpoint_dir

FEATURES = 4096
# Labelled rows that the classifier is fitted on, at most.
SAMPLE_ROWS = 10_000
STEPS, TOLERANCE = 50, 1e-4
# Steps between writes of the rates, which keep expressions short.
STEPS_WRITTEN = 10


def _word_vectors(docs: DataFrame) -> DataFrame:
    """``docs`` with its number of ``tokens`` and a unit vector of its hashed words."""
    words = F.filter(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}]+"), lambda word: word != "")
    counted = docs.withColumn("words", words).withColumn("tokens", F.size("words"))
    hashed = HashingTF(numFeatures=FEATURES, inputCol="words", outputCol="found").transform(counted)
    return Normalizer(inputCol="found", outputCol="features").transform(hashed).drop("words", "found")


def domain_chances(docs: DataFrame, labelled: DataFrame, domains: list[str], sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id``, ``tokens`` and ``chances`` (of each of ``domains``, summing to 1) for each row of ``docs``.

    ``labelled`` has ``doc_id``, ``text`` and ``domain``; at most ``sample_rows``
    of its rows are used, chosen by hash.
    """
    place = F.array_position(F.lit(domains), F.col("domain")).cast("double") - 1
    known = labelled.select("doc_id", "text", place.alias("label")).where("label >= 0")
    chosen = known.select("doc_id", "label").orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample_rows)
    sample = _word_vectors(known.join(F.broadcast(chosen), ["doc_id", "label"], "left_semi")).select("label", "features")
    # One row without words for each domain: a domain without labelled rows is known, too.
    blank = _word_vectors(docs.sparkSession.createDataFrame([(float(k), "") for k in range(len(domains))], "label double, text string"))
    model = LogisticRegression(regParam=1e-4, maxIter=50, family="multinomial").fit(
        sample.union(blank.select("label", "features")))
    return model.transform(_word_vectors(docs.select("doc_id", "text"))).select(
        "doc_id", "tokens", vector_to_array("probability").alias("chances"))


def mix_domains(
    docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float], total_tokens: float | None = None,
    sample_rows: int = SAMPLE_ROWS, seed: int = 0,
) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``domain``, ``tokens``, ``chances``, ``rate`` and ``copies``.

    ``targets`` gives the wanted share of each domain's tokens, in any unit.
    Without ``total_tokens`` the mix is the smallest for which no domain has
    to lose text.  ``copies`` is the rate rounded up or down by a seeded hash
    of the doc_id, so that it is right on average.  A null or empty text has
    no tokens, and the rate that its chances give.  Repeated rows get a result
    each; an empty table gives no rows.
    """
    checkpoint_dir(docs.sparkSession)
    domains = sorted(targets)
    scored = domain_chances(docs, labelled, domains, sample_rows)
    chance = [F.col("chances")[k] for k in range(len(domains))]
    rows = scored.withColumn("rate", F.lit(1.0)).checkpoint()

    def gathered(rate: F.Column) -> list[float]:
        found = rows.agg(*(F.sum(rate * F.col("tokens") * c) for c in chance)).first()
        return [x or 0.0 for x in found]

    natural = gathered(F.col("rate"))
    weight = [targets[name] / sum(targets.values()) for name in domains]
    total = total_tokens or max(n / w if w else 0 for n, w in zip(natural, weight, strict=True))
    wanted = [total * w for w in weight]
    # Errors are measured against a domain's own tokens; then a whole step never overshoots.
    scale = [max(n, 1.0) for n in natural]
    rate, now = F.col("rate"), natural
    for step in range(1, STEPS + 1):
        errors = [(n - w) / s for n, w, s in zip(now, wanted, scale, strict=True)]
        change = reduce(lambda a, b: a + b, (c * F.lit(e) for c, e in zip(chance, errors, strict=True)))
        rate = F.greatest(F.lit(0.0), rate - change)
        if step % STEPS_WRITTEN == 0:
            rows, rate = rows.withColumn("rate", rate).checkpoint(), F.col("rate")
        before, now = now, gathered(rate)
        if max(abs(a - b) / s for a, b, s in zip(before, now, scale, strict=True)) < TOLERANCE:
            break
    part = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 20)) / float(1 << 20)
    likeliest = F.get(F.lit(domains), F.array_position("chances", F.array_max("chances")).cast("int") - 1)
    return rows.select("doc_id", likeliest.alias("domain"), "tokens", "chances", rate.alias("rate")).withColumn(
        "copies", F.floor(F.round("rate", 3) + part).cast("int"))

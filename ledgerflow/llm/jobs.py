"""Named jobs over a folder of tables: each takes ``(spark, tables_dir)``.

``tables_dir`` holds ``documents.parquet`` (``doc_id``, ``text``, ``lang``,
``source``, ``n_chars``) and ``labels.parquet`` (``doc_id``, ``quality`` and
``toxic``, 0 or 1).  Every job reads all documents and their whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import (
    byte_pairs, divergence, exact_dedup, fingerprints, lexical_search, licences, mixing, near_dedup, quality, sharding,
    tokenise, toxicity,
)
from ledgerflow.llm import languages as identify
from ledgerflow.sources.tables import read_table

SHARDS = 40
# Wanted share of each language's tokens.
LANGUAGE_MIX = {"en": 0.55, "de": 0.15, "es": 0.15, "fr": 0.15}
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_RANKS = "byte_bpe_multi_50k.tiktoken"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def _tokenizer_file(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def piece_model(path: str | None = None) -> bytes:
    """A SentencePiece model file; by default the 32k byte-pair model in the folder TOKENIZER_DIR."""
    return _tokenizer_file(path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def byte_pair_ranks(path: str | None = None) -> bytes:
    """A tiktoken rank file; by default the multilingual one in the folder TOKENIZER_DIR."""
    return _tokenizer_file(path or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_PAIR_RANKS))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return near_dedup.near_duplicates(documents(spark, tables_dir))


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of each document, and whether decoding them gives back its text."""
    docs = documents(spark, tables_dir)
    return tokenise.encode_and_check(docs, piece_model())


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document each text is kept as."""
    return exact_dedup.exact_duplicates(documents(spark, tables_dir))


def shard_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of each document after a full shuffle of the corpus."""
    return sharding.shuffle_into_shards(documents(spark, tables_dir), SHARDS).select(
        "doc_id", sharding.row_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def language_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to use each document so that languages have their wanted shares of tokens."""
    docs = documents(spark, tables_dir)
    return mixing.mix_domains(docs, docs.withColumn("domain", F.col("lang")), LANGUAGE_MIX)


def toxicity_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of toxic wording in each document."""
    docs = documents(spark, tables_dir)
    return toxicity.grade_toxicity(docs, toxicity.fit_severity(docs, read_table(spark, tables_dir, "labels")))


def licence_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in each document."""
    found = licences.find_licences(documents(spark, tables_dir), licences.PHRASES | licences.TEMPLATES)
    phrases = F.filter("matches", lambda match: match["label"].isin(list(licences.PHRASES)))
    joined = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda match: match["label"]))), ",")
    # Share of the words that belong to the longest wording found.
    longest = F.array_max(F.transform("matches", lambda match: match["n_words"]))
    return found.select("doc_id", "n_words", "matches", phrases.alias("base")).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(F.transform("base", lambda match: match["first_word"])).alias("first_word"),
        F.array_max(F.transform("base", lambda match: match["first_word"])).alias("last_word"),
        joined("base").alias("base_labels"), joined("matches").alias("labels"),
        F.coalesce(longest / F.col("n_words"), F.lit(0.0)).alias("score"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from two thirds of the labelled ones."""
    docs = documents(spark, tables_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    languages, model = identify.fit_languages(docs.where(~held_out))
    return identify.identify_languages(docs, languages, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")


def text_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of each document, and how they change with an edit."""
    return fingerprints.compare_with_edits(documents(spark, tables_dir))


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity of each document under a model of the documents labelled as good."""
    trusted = read_table(spark, tables_dir, "labels").where("quality = 1")
    return quality.judge_quality(documents(spark, tables_dir), trusted)


def byte_pair_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length and digests of each document's byte-pair ids and of the bytes they decode to."""
    ranks = byte_pair_ranks()
    tokens = byte_pairs.encode_bytes(documents(spark, tables_dir), ranks)
    return byte_pairs.decode_bytes(tokens, ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("content", 256).alias("decoded_sha256"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differences in wording between the sources of each language."""
    return divergence.source_divergence(documents(spark, tables_dir))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that come closest in wording to each item of a benchmark."""
    return lexical_search.search(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))

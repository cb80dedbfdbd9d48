"""A training corpus from raw documents, stage by stage.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, tables_dir)``
and returns the documents that it keeps, with the columns of ``docs``; the
last one returns token ids.  :func:`run` applies them to the ``documents``
table and writes every stage's result before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.config import fresh_dir
from ledgerflow.llm import jobs
from ledgerflow.llm.exact_dedup import drop_exact_duplicates
from ledgerflow.llm.mixing import mix_domains
from ledgerflow.llm.near_dedup import near_duplicates
from ledgerflow.llm.tokenise import encode_documents
from ledgerflow.llm.toxicity import fit_severity, grade_toxicity
from ledgerflow.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that aren't toxic."""
    model = fit_severity(docs, read_table(spark, tables_dir, "labels"))
    return docs.join(grade_toxicity(docs, model).where("toxic").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    dropped = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def mix_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated so that languages have their wanted shares of tokens; each is used at least once."""
    rates = mix_domains(docs, docs.withColumn("domain", F.col("lang")), jobs.LANGUAGE_MIX)
    copies = rates.groupBy("doc_id").agg(F.greatest(F.max("copies"), F.lit(1)).alias("_copies"))
    used = docs.join(copies, docs["doc_id"].eqNullSafe(copies["doc_id"])).drop(copies["doc_id"])
    return used.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_copies")))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document."""
    return encode_documents(docs, jobs.piece_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("language mix", mix_languages),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of the corpus made from the ``documents`` table in ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        path = fresh_dir(spark, "corpus")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Shards, mixtures and the whole corpus pipeline."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from pyspark.sql import functions as F

from ledgerflow.llm import jobs, mixing, sharding


def test_shards_hold_every_row_once(table, prose, odd, scratch, spark):
    docs = table([(k, prose(k, 20)) for k in range(503)])
    sharded = sharding.shuffle_into_shards(docs, 7, seed=3, bucket_bytes=5000)
    rows = sharded.collect()
    assert sorted(r.doc_id for r in rows) == list(range(503))
    sizes = Counter(r.shard for r in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 1 and len(sizes) == 7
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in sizes.items())
    again = sharding.shuffle_into_shards(docs.repartition(5), 7, seed=3, bucket_bytes=5000).collect()
    assert {(r.doc_id, r.shard, r.slot) for r in again} == {(r.doc_id, r.shard, r.slot) for r in rows}
    sharding.write_shards(sharded, scratch + "/shards")
    assert spark.read.parquet(scratch + "/shards/shard=0").count() == sizes[0]
    assert sharding.shuffle_into_shards(odd, 3).count() == odd.count()
    assert sharding.shuffle_into_shards(odd.limit(0), 3).count() == 0


def test_rates_reach_the_targets(table, prose, odd):
    letters = {"aa": "abcdefgh", "bb": "ijklmnop"}
    docs = table([(k, prose(k, 50, letters[lang]), lang) for k in range(120) for lang in ["aa" if k % 3 else "bb"]])
    labelled = docs.where("doc_id < 60").withColumn("domain", F.col("lang"))
    rates = mixing.mix_domains(docs, labelled, {"aa": 1, "bb": 1}).toPandas()
    expected = [(rates.tokens * rates.rate * rates.chances.str[k]).sum() for k in (0, 1)]
    assert abs(expected[0] / expected[1] - 1) < 0.001
    assert ((rates.copies - rates.rate).abs() < 1.001).all() and abs(rates.copies.mean() - rates.rate.mean()) < 0.2
    assert mixing.mix_domains(odd, labelled, {"aa": 1, "bb": 1}).count() == odd.count()
    assert mixing.mix_domains(odd.limit(0), labelled, {"aa": 1, "bb": 1}).count() == 0


def test_pipeline_stages(spark, small):
    docs = jobs.documents(spark, small)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small).checkpoint()
        assert docs.columns == jobs.documents(spark, small).columns and docs.count(), name
    assert corpus_pipeline.run(spark, small).columns == ["doc_id", "token_ids"]


def test_shards_keep_columns_of_any_name(odd):
    named = odd.withColumnRenamed("source", "_bucket").withColumnRenamed("lang", "_begin").withColumnRenamed("n_chars", "bucket")
    found = sharding.shuffle_into_shards(named, 3)
    assert found.columns == [*named.columns, "shard", "slot"]
    assert sorted(map(str, found.drop("shard", "slot").collect())) == sorted(map(str, named.collect()))

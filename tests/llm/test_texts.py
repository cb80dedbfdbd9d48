"""Licences, fingerprints, languages, quality, toxicity and token ids."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from ledgerflow.llm import fingerprints, jobs, languages, licences, quality, tokenise, toxicity


def test_phrases_match_a_plain_scan(table):
    rng = random.Random(2)
    parts = ["CC", "by", "general public", "license", "all rights", "reserved", "reserved.", "x", "é", "cc-by", "\n", "All"]
    rows = [(k, " ".join(rng.choice(parts) for _ in range(40))) for k in range(60)] + [(60, None), (61, ""), (62, "cc by")]
    found = {r.doc_id: r for r in licences.find_licences(table(rows), licences.PHRASES).collect()}
    for doc_id, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = sorted((k, label) for label, phrase in licences.PHRASES.items() for k in range(len(words))
                        if words[k:k + len(phrase.split())] == phrase.split())
        assert found[doc_id].n_words == len(words)
        assert sorted((m.first_word, m.label) for m in found[doc_id].matches) == places


@pytest.mark.parametrize("text,words", [
    ("use it as is", 4), ("use it now and then", 5), ("use it", None), ("use it now and", None), ("use it as well", None)])
def test_optional_and_replaceable_parts(text, words):
    automaton = licences.TokenAutomaton("use it [[<<when 1-1>>]] [[and then]] [[as is]]" if words == 4 else "use it <<when 1-2>> then"
                                        if words == 5 else "use it <<when 1-2>> then [[always]]")
    spoken = text.encode().split()
    assert automaton.match(lambda k: spoken[k] if k < len(spoken) else None, 0) == words


def test_fingerprints_follow_the_next_document(table, prose, odd):
    rows = [(k * 3, prose(k, 50 + k)) for k in range(40)] + [(200, None), (201, "é€😀x")]
    found = {r.doc_id: r for r in fingerprints.compare_with_edits(table(rows)).collect()}
    order = sorted(rows, reverse=True)
    for (doc_id, text), (_, after) in zip(order, order[1:] + order[:1], strict=True):
        text, after = text or "", after or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert found[doc_id].n_chars == len(text)
        assert found[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert found[doc_id].fingerprint == fingerprints.encode(fingerprints.digest(text.encode()))
    assert fingerprints.compare_with_edits(odd).count() == odd.count()
    assert fingerprints.compare_with_edits(odd.limit(0)).count() == 0


def test_languages_and_mixtures(table, prose, odd):
    letters = {"aa": "abcdefgh", "bb": "ijklmnop"}
    rows = [(k, prose(k, 60, letters[lang]), lang) for k in range(40) for lang in [("aa", "bb")[k % 2]]]
    names, model = languages.fit_languages(table(rows))
    assert names == ["aa", "bb"]
    mixed = prose(7, 70, letters["aa"]) + " " + prose(8, 30, letters["bb"])
    tests = table([(0, prose(90, 20, letters["aa"])), (1, mixed), (2, None), (3, "12 !")])
    found = {r.doc_id: r for r in languages.identify_languages(tests, names, model).collect()}
    assert [found[k].lang_pred for k in range(4)] == ["aa", "aa", "und", "und"]
    assert found[0].languages == "aa" and found[1].languages == "aa,bb" and abs(found[1].score - 0.7) < 0.02
    assert languages.identify_languages(odd, names, model).count() == odd.count()
    assert {r.lang_pred for r in languages.identify_languages(odd, *languages.fit_languages(odd.limit(0))).collect()} == {"und"}


def test_languages_of_held_out_documents(spark, small):
    found = jobs.document_languages(spark, small).join(jobs.documents(spark, small).select("doc_id", "lang"), "doc_id")
    assert found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_quality_model_is_a_distribution_and_finds_noise(spark, table, prose, odd):
    trusted = table([(k, prose(k, 100, "abcde")) for k in range(90)])
    text = " ".join(r.text for r in trusted.collect()).encode()
    found = Counter(int.from_bytes(text[k:k + quality.ORDER]) for k in range(len(text) - quality.ORDER + 1))
    contexts = [*{gram >> 8 for gram in found}][:20] + [int.from_bytes(b"zzzz")]
    counts = {context << 8 | last: 0 for context in contexts for last in range(256)} | found
    chances = quality.gram_chances(spark.createDataFrame(list(counts.items()), "gram long, found long"))
    sums = {r.context: r.all for r in chances.groupBy(F.shiftright("gram", 8).alias("context")).agg(F.sum("chance").alias("all")).collect()}
    assert np.allclose([sums[context] for context in contexts], 1, atol=1e-6)
    docs = trusted.union(table([(100, prose(200, 100, "abcde")), (101, prose(201, 100, "vwxyz0")), (102, None)]))
    kept = {r.doc_id: r.kept for r in quality.judge_quality(docs, trusted.select("doc_id")).collect()}
    assert kept[100] and not kept[101] and kept[102] and sum(kept.values()) >= 90
    assert quality.judge_quality(odd, trusted.select("doc_id")).count() == odd.count()
    assert all(r.kept for r in quality.judge_quality(odd, trusted.select("doc_id").limit(0)).collect())


def test_quality_moves_texts_compressed(table, prose):
    docs = table([(k, prose(k)) for k in range(200)] + [(200, None), (201, "")])
    plan = quality.perplexities(docs, docs.select("doc_id", F.lit(False).alias("left_out")))._jdf.queryExecution().sparkPlan().toString()
    texts = next(line for line in plan.splitlines() if "FlatMapCoGroupsInArrow" in line)
    assert "packed#" in texts and "text#" not in texts, texts
    rows = docs.select("doc_id", "text", (F.col("doc_id") % 3).alias("chunk")).toArrow()
    packed = pa.Table.from_batches(quality._pack(iter(rows.to_batches())))
    assert packed.column("packed").nbytes < 0.6 * rows.column("text").nbytes
    found = {r["doc_id"]: r["text"] for part in quality._unpack(packed) for r in part.to_pylist()}
    assert found == {r["doc_id"]: r["text"] for r in rows.to_pylist()}


def test_poor_documents_are_found(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 2 == 1
    found = quality.judge_quality(jobs.documents(spark, folder), labels.where("quality = 1").where(~held_out))
    kept = {r.quality: r.share for r in found.join(labels, "doc_id").where(held_out).groupBy("quality").agg(
        F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[0] < 0.12 and kept[1] > 0.95, kept


def test_toxicity_of_held_out_documents(spark, table, prose, odd):
    rng = random.Random(4)
    bad = ["badword", "awfulword", "nastyword"]  # stand-ins made up for the test
    rows = [(k, prose(k, 60) + " " + " ".join(rng.sample(bad, 1 + k % 3)) * (k % 4 == 0)) for k in range(400)]
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(200)], "doc_id long, toxic int")
    model = toxicity.fit_severity(table(rows), labels)
    assert list(model.thresholds) == sorted(model.thresholds)
    found = [r for r in toxicity.grade_toxicity(table(rows), model).collect() if r.doc_id >= 200]
    assert np.mean([r.toxic == (r.doc_id % 4 == 0) for r in found]) > 0.97
    assert toxicity.grade_toxicity(odd, model).count() == odd.count()
    assert not any(r.toxic for r in toxicity.grade_toxicity(odd, toxicity.fit_severity(odd, labels.limit(0))).collect())


def test_encoding_equals_the_library(table, odd, spark, small):
    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_MODEL)
    library, tool = sentencepiece.SentencePieceProcessor(model_file=path), tokenise.transducer(jobs.piece_model())
    rng = random.Random(5)
    texts = ["".join(rng.choice(" ab=-_01\nXé你😀") * rng.choice([1, 1, 2, 7, 20]) for _ in range(15)) for _ in range(400)]
    texts += [r.text for r in jobs.documents(spark, small).where("text is not null").limit(100).collect()]
    for text in texts:
        assert tool.encode(text).tolist() == library.encode(text)
        assert tool.decode(tool.encode(text)) == text
    back = tokenise.decode_tokens(tokenise.encode_documents(odd, jobs.piece_model()), jobs.piece_model())
    assert sorted((r.doc_id or 0, r.text) for r in back.collect()) == sorted((r.doc_id or 0, r.text or "") for r in odd.collect())

"""Differences between sources, against reference SQL and a plain computation."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest
from compare import diff
from pyspark.sql import functions as F

from ledgerflow.llm import divergence, jobs


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    assert diff(jobs.source_divergence(spark, tables), tables, divergence.SOURCE_DIVERGENCE_SQL) == []


def _plain(rows, min_docs):
    """``{(lang, source, part, item): value}`` with Python's own integers."""
    texts = [(lang or "", source or "", re.findall("[a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
             for text, lang, source in rows]
    result = {}
    for lang in {row[0] for row in texts}:
        held = Counter(term for row in texts if row[0] == lang for term in set(row[2]))
        kept = sorted(term for term, docs in held.items() if docs >= min_docs)
        count = {source: Counter() for of, source, _ in texts if of == lang}
        for of, source, terms in texts:
            if of == lang:
                count[source].update(term for term in terms if term in kept)
        count[None] = sum(count.values(), Counter())
        share = {source: {term: 1 + 10**9 * (found[term] + 2) // (found.total() + 2 * len(kept)) for term in kept}
                 for source, found in count.items()}
        price = lambda a, b, term: (share[a][term] - share[b][term]) ** 2 // (share[a][term] + share[b][term])
        for a in set(count) - {None}:
            for b in set(count) - {None, a}:
                result[lang, a, "pair", b] = sum(price(a, b, term) for term in kept)
            own = [(-price(a, None, term), term) for term in kept if count[a][term] and share[a][term] > share[None][term]]
            result |= {(lang, a, "term", term): -value for value, term in sorted(own)[:10]}
    return result


def test_small_slices_of_a_vocabulary(spark, monkeypatch):
    rng = random.Random(3)
    words = ["a", "B", "b", "É", "é", "x1y", "don't", "中文", "Z_z"] + [f"w{chr(97 + k)}" for k in range(20)]
    rows = [(" ".join(rng.choice(words[k % 5:]) for _ in range(rng.randint(0, 30))), rng.choice(["en", "de", None]), f"s{k % 4}")
            for k in range(120)]
    rows += [(None, "en", "empty"), ("", "xx", None), ("one two", "xx", "s0"), ("a a", "yy", "alone")]
    docs = spark.createDataFrame([(*row, 1, "clash") for row in rows], "text string, lang string, source string, id long, term string")
    monkeypatch.setattr(divergence, "SLICE_TERMS", 3)
    monkeypatch.setattr(divergence, "BLOCK_GROUPS", 2)
    found = divergence.source_divergence(docs, min_docs=4).collect()
    assert {(r.lang, r.source, r.part, r.item): r.value for r in found} == _plain(rows, 4)
    for group in {(r.lang, r.source, r.part) for r in found}:
        ranked = sorted((-r.value, r.item.encode(), r["rank"]) for r in found if (r.lang, r.source, r.part) == group)
        assert [rank for *_, rank in ranked] == list(range(1, len(ranked) + 1))


def test_a_very_long_text_is_read_in_parts(monkeypatch):
    monkeypatch.setattr(divergence, "PART_BYTES", 7)
    text = "Ab cdefghijklmnop é1é  q-r stu" * 20
    parts = list(divergence._terms(text))
    assert len(parts) > 20
    assert [term for part in parts for term in part] == re.findall(rb"[a-z\x80-\xff]+", text.lower().encode())


def test_shares_of_very_large_counts(spark):
    count, size = 3 * 10**14 + 1, 7 * 10**14
    assert divergence._shares(count, size) == 1 + 10**9 * count // size
    assert spark.range(1).select(divergence._share_of(F.lit(count), F.lit(size))).first()[0] == 1 + 10**9 * count // size


def test_an_empty_table(odd):
    assert divergence.source_divergence(odd.limit(0)).count() == 0

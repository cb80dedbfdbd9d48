"""Rankings against a plain scoring of every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ledgerflow.llm import jobs, lexical_search
from ledgerflow.sources.tables import read_table


def _words(text):
    return re.findall("[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _plain(docs, items, best=10):
    counts = [(doc_id, Counter(_words(text))) for doc_id, text in docs]
    documents, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    held = Counter(word for _, c in counts for word in c)
    found = set()
    for item_id, text in items:
        scores = []
        for doc_id, c in counts:
            m = 25 + 75 * c.total() * documents // max(total, 1)
            scores.append((-sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * held[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m))
                                for w in _words(text) if c[w]), doc_id))
        found |= {(item_id, k + 1, doc_id, -score) for k, (score, doc_id) in enumerate(sorted(scores)[:best]) if score < 0}
    return found


@pytest.mark.parametrize("folder", ["small", "odd_tables"])
def test_job_matches_a_plain_scoring(spark, request, small, data_root, folder):
    tables = small if folder == "small" else f"{data_root}/odd"
    docs, items = (read_table(spark, tables, name).collect() for name in ("documents", "benchmark"))
    found = [tuple(row) for row in jobs.benchmark_matches(spark, tables).collect()]
    assert len(found) == len(set(found))
    assert set(found) == _plain([(r.doc_id, r.text) for r in docs], {(r.item_id, r.text) for r in items})


def test_groups_of_queries_and_many_equal_texts(spark, table, monkeypatch):
    rng = random.Random(5)
    words = [f"w{k}" for k in range(200)] + ["É", "X1", "don't"]
    texts = [" ".join(rng.choices(words, range(len(words), 0, -1), k=rng.choice([0, 3, 30, 300]))) for _ in range(150)]
    docs = list(enumerate(texts + [texts[3]] * 200 + [None, "", "w1 " * 5000]))
    items = [(k, " ".join(rng.choices(words, k=12))) for k in range(20)] + [(20, None), (21, "?"), (22, "unheard of"), (23, "w1 W1 w1")]
    queries = spark.createDataFrame([(*item, 0) for item in items + items[:3]], "item_id long, text string, doc_id int")
    monkeypatch.setattr(lexical_search, "GROUP_CHARS", 300)
    monkeypatch.setattr(lexical_search, "BLOCK_BITS", 1 << 14)
    found = [tuple(row) for row in lexical_search.search(table(docs).repartition(3), queries).collect()]
    assert len(found) == len(set(found)) and set(found) == _plain(docs, items)


def test_most_documents_are_left_out_by_their_bounds():
    rng = random.Random(6)
    texts = [" ".join(f"w{rng.randint(0, 5000)}" for _ in range(200)) for _ in range(300)]
    words = [word.encode() for word in texts[7].split()[:30]]
    queries = lexical_search.Queries([0], words, np.full(30, 900), np.arange(30), np.zeros(1, np.int64), 300, 60_000)
    hashes = lexical_search.find_words(*lexical_search.utf8(pa.array([w.decode() for w in words]))).hash >> np.uint64(16)
    positions = [lexical_search._positions(hashes, level) for level in range(lexical_search.LEVELS)]
    bounds = lexical_search._upper_bounds(pa.array(texts), queries, positions)
    exact = lexical_search._exact_scores(texts, queries, {word: k for k, word in enumerate(words)})
    assert (bounds >= exact).all()
    assert (bounds >= exact.max()).sum() == 1 and np.median(bounds) < exact.max() / 5


def test_empty_tables(spark, odd):
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search(odd.limit(0), items).count() == 0
    assert lexical_search.search(odd, items.limit(0)).count() == 0
    assert [r.doc_id for r in lexical_search.search(odd, items).collect()] == [7]

"""Byte-pair ids against the library given the whole text, and round trips."""

from __future__ import annotations

import hashlib
import random

import pytest

from ledgerflow.llm import byte_pairs, jobs


@pytest.fixture(scope="module")
def tool():
    return byte_pairs.BytePairs(jobs.byte_pair_ranks())


def test_parts_of_a_text_encode_like_the_whole(tool):
    rng = random.Random(1)
    pieces = ["a", "Zé", "9", " ", "  ", "\n", "'s", "'", "\x1c", "　", "。中", "!", "\x85", " " * 1100, "\t", "😀", "<|endoftext|>"]
    for _ in range(500):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 60)))
        ids = [i for part, one_match in byte_pairs.cut(text, 5)
               for i in (tool.whole if one_match else tool.split).encode_ordinary(part)]
        assert ids == tool.split.encode_ordinary(text), text
        assert tool.encode(text).tolist() == ids
        assert tool.decode(tool.encode(text)) == text.encode()


def test_very_long_runs(tool):
    for text in (" " * 2_000_000 + "x", "\n" * 2_000_000, "ab" * 500_000, "word " * 300_000):
        assert tool.decode(tool.encode(text)) == text.encode()


def test_tables_of_texts(tool, odd):
    ranks = jobs.byte_pair_ranks()
    rows = byte_pairs.decode_bytes(byte_pairs.encode_bytes(odd, ranks), ranks).collect()
    assert sorted(bytes(r.content) for r in rows) == sorted((r.text or "").encode() for r in odd.collect())
    assert all(r.token_ids == tool.split.encode_ordinary(bytes(r.content).decode()) for r in rows)
    assert byte_pairs.encode_bytes(odd.limit(0), ranks).count() == 0
    unknown = byte_pairs.encode_bytes(odd, ranks).selectExpr("doc_id", "cast(null as array<int>) as token_ids")
    assert {bytes(r.content) for r in byte_pairs.decode_bytes(unknown, ranks).collect()} == {b""}


def test_digests_of_ids(spark, small, tool):
    texts = {r.doc_id: r.text or "" for r in jobs.documents(spark, small).collect()}
    rows = jobs.byte_pair_ids(spark, small).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = tool.split.encode_ordinary(texts[row.doc_id])
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()

"""Collocations against plain Python over small made-up texts, and what summaries promise."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from staylens.llm import collocations as co


def brute(rows, max_words=3, least=10, top=2000, part_percent=50):
    counts, total = {}, Counter()
    for lang, text in rows:
        lang = lang if lang is not None else "und"
        own = counts.setdefault(lang, Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            own.update(" ".join(words[i : i + n]) for n in range(1, max_words + 1) for i in range(len(words) - n + 1))
    result = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if " " in p and a >= least}
        scored = []
        for phrase, a in found.items():
            w = phrase.split(" ")
            if any(100 * b >= part_percent * a and f" {phrase} " in f" {q} " for q, b in found.items() if q.count(" ") >= len(w)):
                continue
            cuts = [(f[" ".join(w[:k])], f[" ".join(w[k:])]) for k in range(1, len(w))]
            score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            scored.append((-score, -a, phrase.encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return sorted(result)


def texts(seed=3):
    rng = random.Random(seed)
    words = ["New", "york", "é", "é😀", "of", "THE", "the", "x" * 300, "a-b", "\x85", "1"]
    odd = [(None, None), ("en", None), (None, ""), ("en", " \t\n.,;"), ("de", "one"), ("", "a b " * 30), ("en", "na " * 500)]
    made = []
    for _ in range(250):
        parts = [rng.choice(words) + rng.choice([" "] * 8 + ["\t", "  ", ". ", ",", "\n", " ! "]) for _ in range(rng.randrange(40))]
        made.append((rng.choice(["en", "de", None, "und"]), "".join(parts)))
    return odd + made + made[:20]


@pytest.mark.parametrize("max_words,least,top", [(3, 10, 2000), (4, 3, 15), (2, 300, 5)])
def test_equals_plain_python(spark, max_words, least, top):
    rows = texts()
    docs = spark.createDataFrame([(k, *r, k) for k, r in enumerate(rows)], "doc_id long, lang string, text string, n long").repartition(5)
    got = co.collocations(docs, max_words, least, top)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == brute(rows, max_words, least, top)


def test_many_small_summaries_give_the_same(spark, monkeypatch):
    rows = texts(5)
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(7)
    monkeypatch.setattr(co, "SUMMARY_MASS", 500)
    monkeypatch.setattr(co, "TASK_COUNTERS", 50)
    monkeypatch.setattr(co, "TASK_PHRASES", 40)
    monkeypatch.setattr(co, "FILTER_LIMITS", (4, 5))
    assert sorted(map(tuple, co.collocations(docs).collect())) == brute(rows)


def test_packed_keys_come_back_and_compress():
    keys = np.unique(np.random.default_rng(2).integers(0, 2**32, 100_000, dtype=np.uint64)).astype(np.uint32)
    for some in (keys, keys[:1], keys[:0], np.array([0, 2**32 - 1], np.uint32)):
        assert co.unpacked(co.packed(some)).tolist() == some.tolist()
    assert len(pa.compress(co.packed(keys), "lz4", asbytes=True)) < 0.7 * keys.nbytes


def test_phrases_of_a_task_travel_in_few_bytes():
    rng = np.random.default_rng(4)
    words = ["".join(chr(97 + c) for c in rng.integers(0, 26, rng.integers(3, 9))) for _ in range(120)]
    # Texts made up for the test.
    text = [" ".join(rng.choice(words, 400)) for _ in range(200)]
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * len(text), "text": text})
    everything = type("Shared", (), {"value": np.full(1 << 13, 255, np.uint8)})
    [rows] = co._count_survivors(2, 0, 16, everything)([batch])
    [frequent] = co._merge_phrases(1)([rows])
    assert frequent.num_rows > 14_000 and rows.nbytes < 6 * frequent.num_rows
    assert sum(n for n, w in zip(frequent["n"].to_pylist(), frequent["words"].to_pylist()) if w == 1) == 400 * 200


def test_no_documents(spark):
    assert co.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_large_counts_are_exact(spark):
    a, l, r = 3_000_000_007, 900_000_000_001, 4_000_000_019
    rows = [("en", 2, "x y", a), ("en", 1, "x", l), ("en", 1, "y", r)]
    got = co.score_phrases(spark.createDataFrame(rows, "lang string, words int, phrase string, n long")).first()
    assert got["score"] == 1_000_000 * a * a // (l * r)


def test_frequent_keys_survive_any_order_of_merging():
    rng = np.random.default_rng(1)
    for least in (3, 10):
        keys = np.concatenate([rng.integers(0, 5000, 4000), np.repeat(np.arange(9000, 9040), least)])
        rng.shuffle(keys)
        capacity = len(keys) // least + 1
        summary, lost = (keys[:0], keys[:0]), 0
        for part in np.array_split(keys, 23):
            *summary, now = co.merge_summaries([tuple(summary), np.unique(part, return_counts=True)], capacity)
            lost += now
            assert len(summary[0]) <= capacity
        assert lost < least
        assert set(range(9000, 9040)) <= set(summary[0][summary[1] + lost >= least].tolist())

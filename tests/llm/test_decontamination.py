"""Benchmark hits against a plain search of all windows."""

import random
import re

import numpy as np

from staylens.llm import decontamination
from staylens.llm.decontamination import FMIndex, benchmark_hits, remove_benchmark
from pyspark.sql import functions as F

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items):
    own, hit, found = words(text), set(), set()
    for name, item in items:
        w = words(item)
        width = min(10, len(w))
        windows = {tuple(w[k : k + width]) for k in range(len(w) - width + 1)} if width else set()
        for k in range(len(own)):
            if tuple(own[k : k + width]) in windows:
                hit |= set(range(k, k + width))
                found.add(str(name))
    return len(own), len(hit), sorted(found)


def test_hits_equal_plain_search(spark):
    random.seed(2)
    text = lambda n, of: "".join(random.choice(of) + random.choice([" ", ", ", "\n", "-"]) for _ in range(n))
    few, many = ["a", "B", "é", "c9"], ["w%d" % k for k in range(300)]
    items = [(k, text(random.randint(8, 30), many)) for k in range(12)] + [(90, "a B"), (91, None), (92, "!!"), (93, text(12, few)), (90, "a B")]
    texts = [None, "", "?!", text(3000, few), " ".join(i[1] for i in items[:12])] + [
        text(30, many) + items[k % 12][1][k % 5 :].upper() + text(9, few) for k in range(40)
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_hit", F.lit(1))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = docs.select("doc_id", "text", benchmark_hits(F.col("text"), benchmark).alias("f")).collect()
    for r in rows:
        assert (r.f.n_words, r.f.n_hit, r.f["items"]) == brute(r.text, items), r.doc_id
        for a, b in zip(r.f.starts, r.f.ends):
            assert words(r.text.encode()[a:b].decode())
    assert sum(r.f.n_hit > 0 for r in rows) > 30
    left = {r.doc_id: r.text for r in remove_benchmark(docs, benchmark).collect()}
    for r in rows:
        assert (left[r.doc_id] == r.text) == (r.f.n_hit == 0)
        assert len(words(left[r.doc_id])) == r.f.n_words - r.f.n_hit


def test_a_benchmark_in_many_parts_gives_the_same_hits(spark, monkeypatch):
    random.seed(5)
    text = lambda n: " ".join("w%d" % random.randrange(300) for _ in range(n))
    items = [(k, text(random.randint(3, 90))) for k in range(30)]
    texts = [text(9) + " " + items[k][1] + " " + items[(k * 7 + 1) % 30][1] for k in range(30)]
    monkeypatch.setattr(decontamination, "PART_WORDS", 25, raising=False)
    monkeypatch.setattr(decontamination, "MAX_BENCHMARK_BYTES", 200, raising=False)
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    for r in docs.select("text", benchmark_hits(F.col("text"), spark.createDataFrame(items, "item_id long, text string")).alias("f")).collect():
        assert (r.f.n_words, r.f.n_hit, r.f["items"]) == brute(r.text, items)


def test_empty_benchmark(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert remove_benchmark(docs, docs.limit(0).withColumnRenamed("doc_id", "item_id")).collect() == docs.collect()


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(4)
    codes = rng.integers(2, 6, 5000)
    windows = rng.integers(2, 7, (60, 5))
    which, position = FMIndex(codes).find(windows)
    found = set(zip(which.tolist(), position.tolist()))
    assert found == {(w, k) for w in range(60) for k in range(4996) if (codes[k : k + 5] == windows[w]).all()}

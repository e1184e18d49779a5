"""Runs against a search over all stretches, on small made-up texts."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylens.llm import periodic_runs as pr


def brute(words):
    found = {}
    n = len(words)
    for q in range(1, n // 4 + 1):
        start = 0
        for i in range(n - q + 1):
            if i == n - q or words[i] != words[i + q]:
                length = i - start + q
                if length >= max(6, 4 * q) and (start, length) not in found:
                    found[start, length] = q
                start = i + 1
    return sorted((s, length, q) for (s, length), q in found.items())


def collapsed(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + q <= i < s + length for s, length, q in runs))


def made_up_texts(seed):
    rng = random.Random(seed)
    texts = [None, "", " \n\t", "a", "a a a a a", "a a a a a a", "a b " * 3 + "a", "a b " * 4, "x" * 5000 + " y", "\x85 \x85\n" * 9, "na " * 3000]
    for _ in range(120):
        words = [rng.choice("abcé") for _ in range(rng.randrange(60))]
        for _ in range(rng.randrange(3)):
            unit = [rng.choice("ab") for _ in range(rng.randrange(1, 30))]
            at = rng.randrange(len(words) + 1)
            words[at:at] = (unit * 9)[: rng.randrange(9 * len(unit))]
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    return texts


def test_runs_equal_a_search_over_all_stretches(spark):
    texts = made_up_texts(1)
    docs = spark.createDataFrame([(k, t, k) for k, t in enumerate(texts)], "doc_id long, text string, runs long")
    rows = docs.select("doc_id", pr.periodic_runs(F.col("text")).alias("found")).select("*", pr.strongest_run(F.col("found.runs")).alias("best")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row["doc_id"]] or "")
        runs = brute(words) if len(words) < 1000 else [(0, len(words), 1)]
        assert [tuple(r) for r in row["found"]["runs"]] == runs
        assert row["found"]["collapsed"] == collapsed(words, runs)
        best = max(runs, key=lambda r: (r[1] * 10**9 // r[2], -r[0], -r[2]), default=None)
        assert (row["best"] and tuple(row["best"])) == best


def test_no_texts(spark):
    docs = spark.createDataFrame([], "text string")
    assert docs.select(pr.periodic_runs(F.col("text"))).count() == 0


@pytest.mark.parametrize("symbols", [1, 2, 4])
def test_common_extensions_equal_a_plain_comparison(symbols):
    rng = np.random.default_rng(symbols)
    codes = np.append(np.tile(rng.integers(0, symbols, 90), 4), symbols)
    a, b = rng.integers(0, len(codes), (2, 3000))
    a, b = a[a != b], b[a != b]

    def plain(i, j):
        k = 0
        while max(i, j) + k < len(codes) and codes[i + k] == codes[j + k]:
            k += 1
        return k

    assert pr.CommonExtensions(codes)(a, b).tolist() == [plain(i, j) for i, j in zip(a, b)]

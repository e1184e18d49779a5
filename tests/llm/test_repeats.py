"""Repeated passages against a plain search of all windows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylens.llm import repeats, substring_dedup, suffix_dedup
from staylens.llm.suffixes import common_prefixes, suffix_array


def brute(rows, width, words):
    """(units, removed, runs, rest) by row number; rows are (doc_id, text)."""
    first, units = {}, []
    for doc, text in rows:
        own = (text or "").encode()
        units.append(own.split() if words else own)
    order = sorted(range(len(rows)), key=lambda k: -1 if rows[k][0] is None else rows[k][0])
    key = lambda k, i: (-1 if rows[k][0] is None else rows[k][0], i)
    windows = [(tuple(units[k][i : i + width]), k, i) for k in order for i in range(len(units[k]) - width + 1)]
    for w, k, i in windows:
        first[w] = min(first.get(w, key(k, i)), key(k, i))
    hit = [np.zeros(len(u) + 1, bool) for u in units]
    for w, k, i in windows:
        if first[w] < key(k, i):
            hit[k][i : i + width] = True
    found = []
    for u, h in zip(units, hit):
        rest = [x for x, gone in zip(u, h) if not gone]
        found.append((len(u), int(h.sum()), int((h[1:] < h[:-1]).sum()), b" ".join(rest) if words else bytes(rest)))
    return found


def corpus(seed):
    random.seed(seed)
    words = ["w%d" % k for k in range(200)] + ["é", "ß\x85"]
    text = lambda n: "".join(random.choice(words) + random.choice([" ", " ", "\n", "\t "]) for _ in range(n))
    shared, long = text(60), text(700)
    texts = [None, "", " ", "a", text(25), "na " * 80, "x" * 350, "na " * 90 + "end", long, long[:900] + text(9) + long[900:]]
    texts += [text(random.randint(0, 40)) + shared[random.randint(0, 60) :] + text(random.randint(0, 30)) for _ in range(25)]
    texts += [texts[8], texts[4], texts[12] + "tail"]
    rows = [(3 * k % 41, t) for k, t in enumerate(texts)]
    return rows + [rows[8], rows[11], (None, texts[12]), (rows[13][0], "other " + texts[14])]


@pytest.mark.parametrize("module,words,width", [(suffix_dedup, False, 100), (substring_dedup, True, 20)])
def test_equal_to_all_windows(spark, module, words, width):
    rows = corpus(6)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, id string")
    found = sorted(((r.doc_id is None, r.doc_id, r.text or ""), (r.n_units, r.n_removed, r.n_spans, bytes(r.kept))) for r in module.repeated_passages(docs).collect())
    wanted = sorted(((r[0] is None, r[0], r[1] or ""), b) for r, b in zip(rows, brute(rows, width, words)))
    assert sum(b[1] > 0 for _, b in wanted) > 20
    assert found == wanted
    assert module.repeated_passages(docs.limit(0)).count() == 0


@pytest.mark.parametrize("module,words", [(suffix_dedup, False), (substring_dedup, True)])
def test_a_passage_in_all_documents_does_not_fill_one_shard(spark, monkeypatch, module, words):
    random.seed(7)
    text = lambda n: "".join("%05d " % random.randrange(10**5) for _ in range(n))
    shared = text(50)
    rows = [(k, text(25) + shared + text(25)) for k in range(400)]
    width, match = module.PASSAGE.width, module.match_passages

    def bounded(contents, width):
        assert len(contents) < 200
        return match(contents, width)

    monkeypatch.setattr(repeats, "CROWD", 40, raising=False)
    monkeypatch.setattr(repeats, "SHARD_UNITS", 2000)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = repeats.repeated_spans(docs, module.PASSAGE, bounded)
    left = found.select("own.doc_id", repeats.without_spans(F.col("text"), F.col("spans"), words).alias("r")).orderBy("doc_id")
    assert [(r.r.n_units, r.r.n_removed, r.r.n_spans, bytes(r.r.kept)) for r in left.collect()] == brute(rows, width, words)


def test_only_cut_characters_go_with_a_passage(spark):
    passage = "".join(chr(0x4E00 + k) for k in range(40))
    # Made up for the test: "é" and "è" share their first byte, which so belongs to the passage.
    texts = ["one é" + passage + "é", "a \ufffd b è" + passage + "ê c \ufffd"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = {r.doc_id: r.text for r in suffix_dedup.remove_repeats(docs).collect()}
    assert left == {0: texts[0], 1: "a \ufffd b è c \ufffd"}


def test_parts_are_merged_by_binary_search(monkeypatch):
    random.seed(1)
    pieces = ["".join(random.choices("ab", k=random.randint(5, 60))).encode() for _ in range(60)]
    whole = [x.tolist() for x in suffix_dedup.match_passages(pieces, 8)]
    monkeypatch.setattr(suffix_dedup, "PART_BYTES", 200)
    assert [x.tolist() for x in suffix_dedup.match_passages(pieces, 8)] == whole


def test_copies_after_bytes_found_nowhere_else():
    passage = bytes(range(97, 123))
    piece, first, last = suffix_dedup.match_passages([b"1" + passage, b"2" + passage + b"!"], 20)
    assert (piece.tolist(), first.tolist(), last.tolist()) == ([1], [1], [27])


def test_suffix_order_and_common_prefixes():
    rng = np.random.default_rng(3)
    for codes in (rng.integers(0, 3, 400), np.zeros(50, np.int64), np.tile([1, 2, 1], 40), np.array([5]), np.array([1, 9, 8, 2, 9, 8, 9])):
        order, _ = suffix_array(codes)
        plain = sorted(range(len(codes)), key=lambda k: codes[k:].tolist())
        assert order.tolist() == plain
        prefixes = common_prefixes(codes, order)
        for k in range(1, len(codes)):
            a, b = codes[plain[k - 1] :], codes[plain[k] :]
            n = min(len(a), len(b))
            differ = np.flatnonzero(a[:n] != b[:n])
            assert prefixes[k] == (differ[0] if len(differ) else n)

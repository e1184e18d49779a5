"""Text measures against plain Python, and what fitted cutoffs promise."""

import math
import random
import re

from staylens.llm import quality_rules as rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Made-up texts for the test, odd ones included.
TEXTS = [
    None, "", " \n\t ", "one", "a b\na b\n\n \na b", "\x85é\u2003x  <b> |x| 100%\x0b#", "na " * 40, "x" * 9000,
    "one two three four five six seven eight nine one two three four five six seven eight ten",
    "Ünï ÇA$ &" * 30, "w1 w2 w3 w4 w5 w6 w7",
]


def profile(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    hit = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)), len(hit), len(re.findall("[A-Z]", text)),
    )


def test_profiles_equal_plain_python(spark):
    docs = spark.createDataFrame([(k, t, 7) for k, t in enumerate(TEXTS)], "doc_id long, text string, n_words long")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    found = {r.doc_id: r for r in rules.judge_quality(docs, labels).collect()}
    for k, text in enumerate(TEXTS):
        r, p = found[k], profile(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.n_capitals) == p
        assert r.base_failed == (p[0] < 20 or 100 * p[4] > 30 * p[0])
        assert r.kept == (not r.base_failed)
    kept = rules.keep_quality(docs, labels)
    assert kept.columns == docs.columns and kept.count() == sum(r.kept for r in found.values())


def test_admissible_is_the_exact_binomial_test():
    for rejected, good, limit in ((0, 300, 0.01), (3, 900, 0.01), (9, 400, 0.05)):
        chance = sum(math.comb(good, k) * limit**k * (1 - limit) ** (good - k) for k in range(rejected + 1))
        assert rules.admissible(rejected, good, limit, chance * 1.0001)
        assert not rules.admissible(rejected, good, limit, chance * 0.9999)


def test_copies_of_a_text_are_one_trial(spark):
    random.seed(6)
    word = lambda: "".join(random.choices("abcdefgh", k=5))
    bad = [" ".join(word() + "$$$" for _ in range(40)) for _ in range(900)]
    good = " ".join(word() for _ in range(40))
    # Thousands of good documents, but all copies or near copies of one: they prove nothing about a cutoff.
    copies = [good if k % 2 else good + " " + word() for k in range(4000)]
    docs = spark.createDataFrame(list(enumerate(bad + copies)), "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k >= len(bad))) for k in range(len(bad) + len(copies))], "doc_id long, quality int")
    assert rules.judge_quality(docs, labels).filter("kept").count() == len(bad) + len(copies)


def test_rules_reject_bad_documents_and_keep_held_out_good_ones(spark):
    random.seed(5)
    word = lambda: "".join(random.choices("abcdefgh", k=5))
    rows = [(k, " ".join(word() + ("$$$" if k % 4 == 0 else "") for _ in range(40))) for k in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    # Only the first 5000 are labelled; one id is labelled both ways.
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(5000)] + [(1, 0)], "doc_id long, quality int")
    kept = {r.doc_id for r in rules.judge_quality(docs, labels).filter("kept").collect()}
    assert kept == {k for k in range(6000) if k % 4}

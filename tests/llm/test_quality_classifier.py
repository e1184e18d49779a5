"""Text statistics against plain Python; learnt rules on made-up clean and broken texts."""

import math
import random
import re

from pyspark.sql import functions as F

from staylens.llm import quality_classifier as qc

# Made-up texts for the test, odd ones included.
TEXTS = [None, "", " \n\t ", "one", "a b\na b\n\n \nA b", "\x85é x  <b> |x| 100%\x0b#", "na " * 90, "x" * 9000, "Ünï ÇA$ & 12.5!\n" * 30]


def statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if x]
    characters = "".join(words)

    def share(n, of):
        return n / len(of) if of else 0.0

    def kind(pattern):
        return share(len(re.findall(pattern, characters)), characters)

    near = sum(w in words[max(0, i - qc.NEAR) : i] for i, w in enumerate(words))
    return (
        math.log1p(len(words)), share(len(characters), words), kind("[A-Z]"), kind("[0-9]"), kind(r"""[.,;:!?'"()-]"""),
        kind(r"""[\x00-\x7F](?<![A-Za-z0-9.,;:!?'"()-])"""), kind(r"[^\x00-\x7F]"), share(near, words),
        share(sum(a == b for a, b in zip(words, words[1:])), words), math.log1p(share(len(words), lines)), share(len(lines) - len(set(lines)), lines),
    )


def test_statistics_equal_plain_python(spark):
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(TEXTS)], "doc_id long, text string")
    rows = docs.select("doc_id", qc.text_statistics(F.col("text")).alias("s")).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        assert all(math.isclose(a, b, abs_tol=1e-12) for a, b in zip(row["s"], statistics(TEXTS[row["doc_id"]]))), TEXTS[row["doc_id"]]


def made_up_documents(n, seed):
    """Plain sentences, and broken ones in capitals, with symbols or stuck on one word."""
    rng = random.Random(seed)
    docs, labels = [], []
    for k in range(n):
        words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 9))) for _ in range(rng.randrange(10, 200))]
        good = k % 4 > 0
        if not good:
            words = rng.choice([[w.upper() + "!!" for w in words], [w + "###" for w in words], words[:1] * len(words)])
        docs.append((k, " ".join(words), "made up"))
        labels.append((k, int(good)))
    return docs, labels


def test_rules_tell_held_out_documents_apart(spark):
    docs, labels = made_up_documents(800, 1)
    # One document is labelled both ways, one label has no document, and some texts are odd.
    labels += [(0, 1), (5000, 0), (801, 1)]
    docs += [(801, None, "odd"), (802, "", "odd"), (None, "no id", "odd"), (1, docs[1][1], "repeated")]
    docs = spark.createDataFrame(docs, "doc_id long, text string, score string")
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    held_out = F.col("doc_id") % 5 == 0
    ensemble = qc.fit(docs, labels, held_out)
    assert 0 < len(ensemble.rules) < 200
    scored = qc.quality_scores(docs, ensemble)
    assert scored.count() == 804 and scored.filter("score between 0 and 1").count() == 804
    tested = scored.filter(held_out & (F.col("doc_id") > 0)).join(labels, "doc_id").select(((F.col("score") >= 0.3) == (F.col("quality") == 1)).alias("right")).collect()
    assert sum(r["right"] for r in tested) >= 0.95 * len(tested)


def test_one_kind_of_label_or_none(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    for labels, low, high in ((none, 0.5, 0.5), (spark.createDataFrame([(1, 1)], none.schema), 0.9, 1), (spark.createDataFrame([(2, 0)], none.schema), 0, 0.1)):
        scores = [r["score"] for r in qc.quality_scores(docs, qc.fit(docs, labels, F.lit(False))).collect()]
        assert len(scores) == 2 and all(low <= s <= high for s in scores)
    assert qc.quality_scores(docs.limit(0), qc.fit(docs.limit(0), none, F.lit(False))).count() == 0


def test_longer_paths_keep_the_strictest_limits(spark):
    rule = qc.Rule((("near", False, 0.2), ("words", True, 1.0)))
    rows = spark.createDataFrame([(0.2, 1.5), (0.3, 1.5), (0.1, 1.0)], "near double, words double")
    assert [r[0] for r in rows.select(rule.column()).collect()] == [True, False, False]

"""Votes against plain Python, and scores on made-up texts."""

import random
import re

import pyarrow as pa
from pyspark.sql import functions as F

from staylens.llm import toxicity as tx
from staylens.llm.splits import held_out

DOCS, LABELS = "doc_id long, text string, votes string", "doc_id long, toxic int"


def test_votes_equal_plain_python():
    patterns = [b"grum", b"blorp", "schmäh".encode()]
    voters = tx.Voters(patterns)
    texts = [None, "", "An IDIOT, grumbling", "idiots gru blor", "Blorp-blorpish\nSCHMäHung stupid.", "x" * 9000 + " moron", "grum" * 3]
    wanted = []
    for text in texts:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = {w.encode() for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)}
        votes = {k for k, w in enumerate(tx.LEXICON) if w.encode() in words}
        votes |= {len(tx.LEXICON) + k for k, p in enumerate(patterns) if any(w.startswith(p) for w in words)}
        wanted.append(sorted(votes))
    assert voters.votes(pa.array(texts, pa.string())) == wanted


def test_fewest_texts_leaves_one_voter_to_chance():
    by_frequency = {1: 900_000, 2: 50_000, 5: 3000, 9: 40}
    for share in (0.05, 0.1, 0.5):
        least = tx.fewest_texts(share, by_frequency)
        expected = lambda k: share**k * sum(n for f, n in by_frequency.items() if f >= k)
        assert expected(least) <= tx.CHANCE_VOTERS < expected(least - 1)
    assert tx.fewest_texts(0.5, {}) == 1


def made_up_documents(n, seed):
    """Plain sentences; a fifth of them also has insults made up for the test."""
    rng = random.Random(seed)
    docs, labels = [], []
    for k in range(n):
        words = ["".join(rng.choice("aeioulmnrst") for _ in range(rng.randrange(2, 9))) for _ in range(rng.randrange(10, 60))]
        toxic = k % 5 == 0
        if toxic:
            for _ in range(4):
                words.insert(rng.randrange(len(words)), rng.choice(["grumblewit", "blorphead", "idiot", "zonkface"]))
        docs.append((k, " ".join(words), "own"))
        labels.append((k, int(toxic)))
    return docs, labels


def test_held_out_and_odd_texts(spark):
    docs, labels = made_up_documents(1500, 1)
    # A document labelled both ways, a label without a document, odd and repeated texts.
    labels += [(0, 0), (99999, 1)]
    docs += [(5001, None, "odd"), (5002, "", "odd"), (None, docs[5][1], "odd"), docs[7]]
    docs, labels = spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS)
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("out"), tx.toxicity(F.col("text"), tx.fit(docs, labels), spark).alias("score"))
    rows = scored.collect()
    assert len(rows) == 1504 and all(0 <= r["score"] <= 1 for r in rows)
    tested = [(r["doc_id"] % 5 == 0, r["score"] >= 0.3) for r in rows if r["out"] and r["doc_id"] < 1500]
    toxic, clean = [p for t, p in tested if t], [p for t, p in tested if not t]
    assert len(toxic) > 40 and sum(toxic) >= 0.9 * len(toxic) and sum(clean) <= 0.02 * len(clean)
    assert all(r["score"] < 0.3 for r in rows if r["doc_id"] in (5001, 5002))


def test_without_labels_or_documents(spark):
    docs, none = spark.createDataFrame([(1, "you idiot", ""), (2, "hello", "")], DOCS), spark.createDataFrame([], LABELS)
    scores = [r[0] for r in docs.orderBy("doc_id").select(tx.toxicity(F.col("text"), tx.fit(docs, none), spark)).collect()]
    assert scores[0] > 0.3 > scores[1]
    assert docs.limit(0).select(tx.toxicity(F.col("text"), tx.fit(docs.limit(0), none), spark)).count() == 0

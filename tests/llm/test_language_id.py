"""Code lengths against plain Python, and predictions on made-up texts."""

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from staylens.llm import language_id as li
from staylens.llm.splits import held_out

SCHEMA = "doc_id long, text string, lang string, score double"


def made_up_documents(n, seed):
    """Texts of two made-up languages, one of which uses letters beyond ASCII."""
    rng = random.Random(seed)
    parts = {"xa": ["ba", "do", "ki", "lu"], "xb": ["é", "ño", "st", "ur"]}
    docs = []
    for k in range(n):
        lang = "xa" if k % 2 else "xb"
        words = ["".join(rng.choice(parts[lang]) for _ in range(rng.randrange(1, 5))) for _ in range(rng.randrange(5, 40))]
        docs.append((k, " ".join(words).capitalize(), lang, 0.0))
    return docs


def plain_bits(text, learnt):
    """What one language's model takes for a text, byte by byte."""
    counts = [Counter() for _ in range(4)]
    for t in learnt:
        data = b"\n\n\n" + t.lower().encode()
        for i in range(3, len(data)):
            for order in range(4):
                counts[order][data[i - order : i], data[i]] += 1
    data, bits = b"\n\n\n" + text.lower().encode(), 0.0
    for i in range(3, len(data)):
        for order in range(3, -1, -1):
            after = {b: n for (c, b), n in counts[order].items() if c == data[i - order : i]}
            whole = sum(after.values()) + len(after)
            if data[i] in after:
                bits += math.log2(whole / after[data[i]])
                break
            bits += math.log2(whole / len(after)) if after else 0
        else:
            bits += 8
    return bits


def test_code_lengths_equal_plain_python(spark):
    docs = made_up_documents(16, 1)
    frame = spark.createDataFrame(docs, SCHEMA)
    learnt = [r["doc_id"] for r in frame.filter(~held_out(F.col("doc_id"))).collect()]
    model = li.fit(frame)
    texts = ["baba doki", "éño zzz", "", "b"]
    found = model.of_texts([t.encode() for t in texts])
    for k, lang in enumerate(model.names):
        own = [t for i, t, of, _ in docs if of == lang and i in learnt]
        assert np.allclose(found[:, k], [plain_bits(t, own) for t in texts], rtol=1e-5)


def test_held_out_and_odd_texts(spark):
    docs = made_up_documents(200, 2)
    odd = [(900, None, "xa", 1.0), (901, "", "xb", None), (902, "12 !?", None, 1.0), (None, docs[0][1], None, 1.0), (903, docs[1][1] * 3000, None, 1.0), docs[4]]
    frame = spark.createDataFrame(docs + odd, SCHEMA)
    rows = frame.select("doc_id", "lang", "text", held_out(F.col("doc_id")).alias("out"), li.identify(F.col("text"), li.fit(frame), spark).alias("found")).collect()
    assert len(rows) == len(docs) + len(odd) and all(0 <= r["found"]["score"] <= 1 for r in rows)
    tested = [r["found"]["lang"] == r["lang"] for r in rows if r["out"] and r["doc_id"] < 200]
    assert len(tested) > 30 and sum(tested) >= 0.95 * len(tested)
    by_id = {r["doc_id"]: r["found"]["lang"] for r in rows}
    assert [by_id[k] for k in (900, 901, 902, None, 903)] == ["und", "und", "und", "xb", "xa"]


def test_without_documents_or_languages(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert li.fit(none) is None
    frame = spark.createDataFrame([(1, "baba", None, 0.0)], SCHEMA)
    assert frame.select(li.identify(F.col("text"), li.fit(frame), spark).alias("f")).first()["f"]["lang"] == "und"
    assert none.select(li.identify(F.col("text"), None, spark)).count() == 0

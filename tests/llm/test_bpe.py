"""Token ids and decoded texts against the tokenizers library."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from staylens.llm.bpe import BPEColumns, ByteBPE, decode

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made-up texts of awkward characters, long runs and spelt-out special tokens.
PIECES = [*"aab lls'  \n\t\x1c\x85\xa0​éß漢字🙂013½²,.!<|>AZ_-\r\x00", "<|endoftext|>", "the", "'re", "ing"]


@pytest.fixture(scope="module")
def texts():
    random.seed(3)
    made = ["".join(random.choices(PIECES, k=random.randint(0, 50))) for _ in range(3000)]
    return [*made, "", "a" * 9000, "thereinaousing" * 30, "ab" * 3000, "word " * 5000, " <|endoftext|> "]


def test_equal_to_the_library(texts):
    library, own = Tokenizer.from_file(PATH), ByteBPE(open(PATH, encoding="utf-8").read())
    ids = own.encode(texts)
    assert [i.tolist() for i in ids] == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [decode(i.tolist(), own.spelling) for i in ids] == texts


def test_failing_cuts_are_the_ones_that_merging_changes():
    own = ByteBPE(open(PATH, encoding="utf-8").read())
    random.seed(4)
    for _ in range(2000):
        word = "".join(random.choices("thereinaous", k=random.randint(2, 12))).encode()
        cut = own.propose(word)
        fits = own.apart(np.array(cut[:-1], np.int64), np.array(cut[1:], np.int64)).all()
        assert fits == (cut == own.merge(word))


def test_columns_round_trip(spark, texts):
    rows = [(k, t) for k, t in enumerate([*texts[:200], texts[0], None])]
    bpe = BPEColumns(spark, PATH)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", bpe.encode(F.col("text")))
    found = {r.doc_id: r for r in docs.withColumn("decoded", bpe.decode(F.col("ids"))).collect()}
    assert all(found[k].decoded == (t or "") for k, t in rows)
    assert found[len(rows) - 1]["ids"] == []

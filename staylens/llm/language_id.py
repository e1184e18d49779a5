"""Language identification by how short each language's model can code a text.

For every language, prediction by partial matching keeps how often each byte
followed each context of up to three bytes. A byte seen after the longest context
costs its share there; otherwise the model pays for an escape and looks at a
shorter context, and in the end at all 256 bytes alike. Counts are frozen after
training, so a text's code length is a sum of table entries. The language with the
shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.splits import held_out, sample_by_class
from staylens.llm.texts import text_blocks, text_bytes

ORDER = 3
# Documents of each language that the model learns from.
TRAINING_DOCUMENTS = 1000
UNKNOWN = "und"

# Stands before each text, so that its first bytes have a context too.
_START = b"\n" * ORDER
_LETTER = regex.compile(r"\p{L}")
_SLOTS = 21


def _grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte with its three predecessors as one number; offsets of the texts' first ones."""
    whole = b"".join(_START + t for t in texts)
    starts = np.cumsum([0] + [len(t) + ORDER for t in texts])
    return np.ndarray((max(0, len(whole) - ORDER),), ">u4", whole, strides=(1,)).astype(np.uint32), starts


def _own_grams(grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Without those that reach from one text into the next."""
    inside = np.ones(len(grams) + ORDER, dtype=bool)
    for k in range(1, ORDER + 1):
        inside[starts[1:] - k] = False
    return grams[inside[: len(grams)]]


def _lower(data: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    return [t.decode().lower().encode() for t in text_bytes(data, offsets)]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = np.array(batch["lang"].to_pylist(), dtype=object)
        for lang in sorted(set(languages)):
            for data, offsets in text_blocks(batch["text"].filter(pa.array(languages == lang))):
                grams, counts = np.unique(_own_grams(*_grams(_lower(data, offsets))), return_counts=True)
                columns = [pa.array([lang] * len(grams)), pa.array(grams.astype(np.int64)), pa.array(counts.astype(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "gram", "n"])


class CodeLengths:
    """Bits that each language's model takes for a byte after its context."""

    def __init__(self, languages: np.ndarray, grams: np.ndarray, counts: np.ndarray):
        self.names, language = np.unique(languages.astype(str), return_inverse=True)
        self.levels = []
        for order in range(ORDER + 1):
            keys, at = np.unique(grams & ((1 << 8 * (order + 1)) - 1), return_inverse=True)
            seen = np.zeros((len(keys), len(self.names)))
            np.add.at(seen, (at, language), counts)
            contexts, of = np.unique(keys >> 8, return_inverse=True)
            total, kinds = np.zeros((2, len(contexts), len(self.names)))
            np.add.at(total, of, seen)
            np.add.at(kinds, of, seen > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                bits = np.where(seen > 0, np.log2((total + kinds)[of]) - np.log2(seen), np.inf)
                escape = np.where(total > 0, np.log2(total + kinds) - np.log2(kinds), 0)
            self.levels.append((keys, bits, contexts, escape))
        self.keys = self.levels[-1][0]
        self.table = self.bits(self.keys).astype(np.float32)
        # The table's rows by a hash of the gram; where two meet, the other is searched for.
        self.slots = np.zeros(1 << _SLOTS, np.int32)
        self.slots[self._slot(self.keys.astype(np.uint32))] = np.arange(len(self.keys))

    @staticmethod
    def _slot(grams: np.ndarray) -> np.ndarray:
        return (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - _SLOTS)

    def bits(self, grams: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Exact code lengths by gram and language, through escapes to shorter contexts."""
        if order < 0:
            return np.full((len(grams), len(self.names)), 8.0)
        keys, bits, contexts, escape = self.levels[order]
        key = grams & ((1 << 8 * (order + 1)) - 1)
        at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
        result = np.where((keys[at] == key)[:, None], bits[at], np.inf)
        rest = np.flatnonzero(np.isinf(result).any(axis=1))
        if len(rest):
            context = np.minimum(np.searchsorted(contexts, key[rest] >> 8), len(contexts) - 1)
            known = (contexts[context] == key[rest] >> 8)[:, None]
            lower = self.bits(grams[rest], order - 1) + np.where(known, escape[context], 0)
            result[rest] = np.where(np.isinf(result[rest]), lower, result[rest])
        return result

    def of_texts(self, texts: list[bytes]) -> np.ndarray:
        """Code lengths in bits by text and language."""
        grams, starts = _grams(texts)
        row = self.slots[self._slot(grams)]
        missed = np.flatnonzero(self.keys[row] != grams)
        others, at = np.unique(grams[missed].astype(np.int64), return_inverse=True)
        row[missed] = len(self.table) + at
        table = np.concatenate([self.table, self.bits(others).astype(np.float32)])
        lengths = np.diff(starts) - ORDER
        spans = np.stack([starts[:-1], starts[:-1] + lengths], axis=1).ravel()
        sums = [np.add.reduceat(np.append(table[row, k], np.zeros(ORDER + 1, np.float32)), spans, dtype=np.float64)[::2] for k in range(len(self.names))]
        return np.where(lengths[:, None] > 0, np.stack(sums, axis=1), 0)


def fit(docs: DataFrame, per_language: int = TRAINING_DOCUMENTS) -> CodeLengths | None:
    """Learn from about so many whole texts of each language that are not held out; None without any."""
    known = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id")))
    sample = sample_by_class(known.select("doc_id", "lang", "text"), "lang", per_language).select("lang", "text")
    counted = sample.mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    table = counted.toPandas()
    return CodeLengths(*(table[c].to_numpy() for c in ("lang", "gram", "n"))) if len(table) else None


def identify(text: Column, model: CodeLengths | None, spark) -> Column:
    """A struct (lang, score): the likeliest language and its share among all, from 0 to 1.

    Null texts and texts without a letter are 'und' with score 0, as are all texts
    when there is no model.
    """
    shared = spark.sparkContext.broadcast(model)

    def predict(column: pa.Array) -> pa.Array:
        names, scores = [], []
        for data, offsets in text_blocks(column):
            texts = _lower(data, offsets)
            spoken = [shared.value is not None and bool(_LETTER.search(t.decode())) for t in texts]
            if not any(spoken):
                names, scores = names + [UNKNOWN] * len(texts), scores + [0.0] * len(texts)
                continue
            bits = shared.value.of_texts(texts)
            best = bits.argmin(axis=1)
            share = 1 / np.exp2(np.maximum(bits.min(axis=1)[:, None] - bits, -1000)).sum(axis=1)
            names += [str(shared.value.names[b]) if s else UNKNOWN for b, s in zip(best, spoken)]
            scores += np.where(spoken, share, 0.0).tolist()
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["lang", "score"])

    return F.arrow_udf(predict, "struct<lang:string,score:double>").asNondeterministic()(text)

"""Toxicity scores by weak supervision.

Many weak voters each look for one word or word beginning. Some come from a short
lexicon; the others are beginnings that occur almost only in documents labelled
toxic. A generative label model, which does not see the labels, estimates from the
votes alone how often each voter speaks up in toxic and in clean documents, and
how strongly voters repeat each other; such voters share their weight. Its
posterior labels then train a linear classifier over the votes, which scores every
document.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.decontamination import LOWER, NO_WORD
from staylens.llm.splits import held_out, sample_by_class
from staylens.llm.texts import mix, run_hashes, span_hashes, text_blocks, word_spans

# Common insults; each is a voter.
LEXICON = ("clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")

# Labelled documents of either class that voters are sought in and the models are fitted on.
TRAINING_DOCUMENTS = 8000
# Lengths of word beginnings in bytes.
BEGINNINGS = range(4, 13)
MAX_PATTERNS = 10_000
# How many beginnings may be expected to become voters by chance; the label model learns to discount them.
CHANCE_VOTERS = 1.0
# Documents that share the smallest hash of five words count as copies of one.
COPY_WORDS = 5
# Share of toxic documents in which no voter speaks up; votes alone cannot tell it.
MISSED = 0.05
# What a voter's accuracy is taken for before the votes are seen, with the weight of ten votes.
ACCURACY = 0.9


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    data = LOWER[data]
    return data, *word_spans(data, offsets, NO_WORD)


def _signature(column: pa.Array) -> pa.Array:
    """The smallest hash of five consecutive words of each text."""
    smallest = []
    for block, offsets in text_blocks(column):
        data, starts, ends, words = _words(block, offsets)
        hashes = span_hashes(data, starts, ends)
        for a, b in zip(words[:-1], words[1:]):
            own = run_hashes(hashes[a:b], min(COPY_WORDS, b - a)) if b > a else np.zeros(1, np.uint64)
            smallest.append(int(mix(own.copy()).min() >> np.uint64(1)))
    return pa.array(smallest, pa.int64())


def _beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean texts each word beginning occurs."""
    for batch in batches:
        toxic, at, counts = batch["toxic"].to_pylist(), 0, (Counter(), Counter())
        for block, offsets in text_blocks(batch["text"]):
            data, starts, ends, words = _words(block, offsets)
            whole = data.tobytes()
            for a, b in zip(words[:-1], words[1:]):
                own = {whole[s:e] for s, e in zip(starts[a:b].tolist(), ends[a:b].tolist())}
                counts[toxic[at] > 0].update({w[:n] for w in own for n in BEGINNINGS if len(w) >= n})
                at += 1
        keys = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.binary()), *(pa.array([c[k] for k in keys], pa.int64()) for c in (counts[1], counts[0]))],
            names=["pattern", "toxic", "clean"],
        )


def fewest_texts(share: float, by_frequency: dict[int, int]) -> int:
    """In how many toxic texts, and no others, a beginning must occur to say something.

    share is that of toxic texts. by_frequency tells how many beginnings occur in so many
    texts; those in fewer texts than asked for cannot pass by chance, so they are no trials.
    """
    least, trials = 1, sum(by_frequency.values())
    while trials * share**least > CHANCE_VOTERS:
        trials -= by_frequency.get(least, 0)
        least += 1
    return least


def find_patterns(sample: DataFrame) -> list[bytes]:
    """Word beginnings of a labelled sample (text, toxic) that speak for toxicity beyond chance."""
    sizes = {bool(r[0]): r[1] for r in sample.groupBy(F.col("toxic") > 0).count().collect()}
    if not sizes.get(True) or not sizes.get(False):
        return []
    counts = sample.mapInArrow(_beginnings, "pattern binary, toxic long, clean long").groupBy("pattern").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).persist()
    share = sizes[True] / (sizes[True] + sizes[False])
    texts = F.col("toxic") + F.col("clean")
    least = fewest_texts(share, {r[0]: r[1] for r in counts.groupBy(texts).count().collect()})
    strong = counts.filter((F.col("toxic") >= least) & (F.col("clean") * 50 <= F.col("toxic")))
    found = {bytes(r["pattern"]) for r in strong.orderBy(F.desc("toxic"), "pattern").limit(MAX_PATTERNS).collect()}
    counts.unpersist()
    # A longer beginning of a word adds nothing to a shorter one.
    return sorted(p for p in found if not any(p[:n] in found for n in BEGINNINGS if n < len(p)))


class Voters:
    """Votes of all voters: which of the patterns begin a word of a text, and which lexicon words it has."""

    def __init__(self, patterns: list[bytes]):
        self.exact = {w.encode(): k for k, w in enumerate(LEXICON)}
        self.starts = {p: len(LEXICON) + k for k, p in enumerate(patterns)}
        self.count = len(LEXICON) + len(patterns)
        heads = {w[:4] for w in [*self.exact, *self.starts]}
        self.heads = np.array(sorted(int.from_bytes(h, "little") for h in heads), np.uint32)

    def votes(self, column: pa.Array) -> list[list[int]]:
        """The sorted voters that speak up for each text."""
        found = []
        for block, offsets in text_blocks(column):
            data, starts, ends, words = _words(block, offsets)
            fours = np.ndarray((len(data) + 1,), "<u4", np.append(data, np.zeros(4, np.uint8)), strides=(1,))
            near = np.flatnonzero(np.isin(fours[starts], self.heads) & (ends - starts >= 4))
            votes = [set() for _ in range(len(words) - 1)]
            for text, a, b in zip((np.searchsorted(words, near, "right") - 1).tolist(), starts[near].tolist(), ends[near].tolist()):
                word = data[a:b].tobytes()
                if word in self.exact:
                    votes[text].add(self.exact[word])
                votes[text].update(self.starts[word[:n]] for n in BEGINNINGS if word[:n] in self.starts and len(word) >= n)
            found += [sorted(v) for v in votes]
        return found


def label_model(votes: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The chance that each row is toxic, from votes (rows by voters) alone.

    Expectation maximisation. A silent voter abstains; when all are silent, that
    counts as evidence by the assumed share of toxic texts they miss. A voter's
    accuracy starts from an assumed one. Of voters that speak up together, those
    that agree more than the class explains are correlated and share their evidence.
    """
    anyone, votes = votes.any(axis=1), votes.astype(float)
    logit = lambda p: np.log(p) - np.log1p(-p)
    chance = np.where(anyone, ACCURACY, MISSED)
    for _ in range(rounds):
        prior = np.clip(chance.mean(), 0.01, 0.5)
        accuracy = (votes.T @ chance + 10 * ACCURACY) / (votes.sum(axis=0) + 10)
        rest = chance[:, None] * (votes - (votes.T @ chance) / chance.sum())
        spread = rest.T @ rest
        scale = np.sqrt(np.diag(spread)) + 1e-9
        shared = np.maximum(1, votes @ (spread / np.outer(scale, scale)) ** 2)
        odds = logit(prior) + (votes / shared) @ (logit(accuracy) - logit(prior)) + ~anyone * math.log(MISSED)
        new = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(new - chance).max() < 1e-6:
            break
        chance = new
    return chance


def linear_classifier(votes: np.ndarray, target: np.ndarray, ridge: float = 0.1, rounds: int = 30) -> np.ndarray:
    """Weights of a logistic regression on soft labels by Newton steps; the last is the constant."""
    x = np.column_stack([votes.astype(float), np.ones(len(votes))])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (target - p) - penalty * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


class ToxicityModel:
    """Voters and the weights of their votes."""

    def __init__(self, voters: Voters, weights: np.ndarray):
        self.voters, self.weights = voters, weights

    def score(self, column: pa.Array) -> pa.Array:
        odds = np.array([self.weights[v].sum() + self.weights[-1] for v in self.voters.votes(column)])
        return pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30))), pa.float64())


def fit(docs: DataFrame, labels: DataFrame, per_class: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Learn from about so many whole labelled texts of either class that are not held out.

    Near copies count once. Documents labelled both ways are left out. Without
    labelled documents, only the lexicon votes, with fixed weights.
    """
    sure = labels.groupBy("doc_id").agg(F.min("toxic").alias("low"), F.max("toxic").alias("toxic")).filter("low = toxic")
    chosen = sample_by_class(sure.filter(~held_out(F.col("doc_id"))).select("doc_id", "toxic"), "toxic", per_class)
    texts = docs.filter(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    signed = texts.withColumn("signature", F.arrow_udf(_signature, "bigint").asNondeterministic()(F.col("text")))
    sample = signed.groupBy("signature").agg(F.min_by(F.struct("text", "toxic"), "doc_id").alias("first")).select("first.*").persist()
    voters = Voters(find_patterns(sample))
    rows = sample.select(F.arrow_udf(lambda c: pa.array(voters.votes(c), pa.list_(pa.int32())), "array<int>")(F.col("text")).alias("votes")).collect()
    sample.unpersist()
    if not rows:
        return ToxicityModel(voters, np.append(np.full(voters.count, 4.0), -3.0))
    votes = np.zeros((len(rows), voters.count), dtype=bool)
    for k, row in enumerate(rows):
        votes[k, row["votes"]] = True
    return ToxicityModel(voters, linear_classifier(votes, label_model(votes)))


def toxicity(text: Column, model: ToxicityModel, spark) -> Column:
    """A score from 0 to 1 for each whole text, higher when label 1 is likelier; null counts as empty."""
    shared = spark.sparkContext.broadcast(model)
    return F.arrow_udf(lambda column: shared.value.score(column), "double").asNondeterministic()(text)

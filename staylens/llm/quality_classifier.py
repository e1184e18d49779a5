"""Quality scores by a small set of readable rules, learnt from labelled documents.

Shallow trees over text statistics propose rules: every path from a root to a node is a
conjunction of conditions such as "symbols > 0.08 and length <= 6.1". A logistic
regression with a lasso penalty then weighs all rules at once and leaves most of them
out. What is left becomes one Spark column expression over the statistics, so scoring a
corpus needs no model object.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.splits import sample_by_class
from staylens.llm.texts import WHITE, count_by_text, span_hashes, text_blocks, word_spans

# Labelled documents of either class that the rules are learnt from.
TRAINING_DOCUMENTS = 8000
TREES, DEPTH, SEED = 30, 3, 42
# Weight of the lasso penalty.
PENALTY = 0.002


def _bytes_of(text: bytes) -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(text, np.uint8))


_CAPITALS = _bytes_of(bytes(range(ord("A"), ord("Z") + 1)))
_DIGITS = _bytes_of(b"0123456789")
_MARKS = _bytes_of(b".,;:!?'\"()-")
_LETTERS = np.isin(np.arange(256), [*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)])
# All other characters of ASCII that are neither letters nor white space.
_SYMBOLS = (np.arange(256) < 0x80) & ~(_LETTERS | _DIGITS | _MARKS | WHITE)
_CHARACTERS = ~WHITE & ((np.arange(256) & 0xC0) != 0x80)

# A word counts as a near repeat within so many words of its last occurrence.
NEAR = 50
# Statistics of a text. All are shares or means, so that they do not grow with the text, but for words.
STATISTICS = ("words", "length", "capitals", "digits", "marks", "symbols", "outside", "near", "follows", "line_words", "repeated_lines")


def _repeated(codes: np.ndarray, text: np.ndarray, texts: int, within: int | None = None) -> np.ndarray:
    """How many codes of each text are equal to an earlier one of it, at most so many places before."""
    order = np.lexsort((codes, text))
    again = (codes[order][1:] == codes[order][:-1]) & (text[order][1:] == text[order][:-1])
    if within is not None:
        again &= np.diff(order) <= within
    return np.bincount(text[order][1:][again], minlength=texts)


def _measure(column: pa.Array) -> pa.Array:
    found = [np.zeros((len(STATISTICS), 0))]
    for data, offsets in text_blocks(column):
        n = len(offsets) - 1
        starts, ends, words = word_spans(data, offsets, WHITE)
        count, characters = np.diff(words), count_by_text(_CHARACTERS[data], offsets)
        text, codes = np.repeat(np.arange(n), count), span_hashes(data, starts, ends)
        follows = np.bincount(text[1:][(codes[1:] == codes[:-1]) & (text[1:] == text[:-1])], minlength=n)
        line = np.zeros(256, dtype=bool)
        line[0x0A] = True
        line_starts, line_ends, lines = word_spans(data, offsets, line)
        of_line = np.repeat(np.arange(n), np.diff(lines))
        repeated_lines = _repeated(span_hashes(data, line_starts, line_ends), of_line, n)

        def share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
            return part / np.maximum(whole, 1)

        kinds = [share(count_by_text(kind[data], offsets), characters) for kind in (_CAPITALS, _DIGITS, _MARKS, _SYMBOLS)]
        others = count_by_text((data >= 0x80) & ((data & 0xC0) != 0x80), offsets)
        found.append(np.stack([
            np.log1p(count), share(characters, count), *kinds, share(others, characters),
            share(_repeated(codes, text, n, NEAR), count), share(follows, count), np.log1p(share(count, np.diff(lines))), share(repeated_lines, np.diff(lines)),
        ]))
    return pa.StructArray.from_arrays([pa.array(x, pa.float64()) for x in np.concatenate(found, axis=1)], names=list(STATISTICS))


def text_statistics(text: Column) -> Column:
    """A struct of the statistics of each text; a null text counts as empty, for which all are 0.

    words and line_words (per line) are logarithms; length is the mean of a word in
    characters. capitals, digits, marks, symbols and outside (not ASCII) are shares of
    characters. near (equal to one of the 50 words before) and follows (equal to the
    last one) are shares of words.
    """
    kind = "struct<" + ",".join(f"{name}:double" for name in STATISTICS) + ">"
    return F.arrow_udf(_measure, kind).asNondeterministic()(text)


@dataclass(frozen=True, order=True)
class Rule:
    """Statistics that must be over (True) or not over (False) a limit, all at once."""

    conditions: tuple[tuple[str, bool, float], ...]

    def column(self, statistics: str = "") -> Column:
        holds = F.lit(True)
        for name, over, limit in self.conditions:
            value = F.col(statistics + name)
            holds = holds & ((value > limit) if over else (value <= limit))
        return holds


_SPLIT = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$")


def tree_rules(model: RandomForestClassificationModel) -> list[Rule]:
    """The distinct path conditions of all nodes below the roots; of limits on the same side the strictest counts."""
    rules = set()
    for tree in model.trees:
        path: list[tuple[int, str, bool, float]] = []
        for indent, feature, sign, limit in filter(None, (_SPLIT.match(line) and _SPLIT.match(line).groups() for line in tree.toDebugString.split("\n"))):
            path = [step for step in path if step[0] < len(indent)]
            path.append((len(indent), STATISTICS[int(feature)], sign == ">", float(limit)))
            strictest: dict[tuple[str, bool], float] = {}
            for _, name, over, value in path:
                known = strictest.get((name, over), value)
                strictest[name, over] = max(known, value) if over else min(known, value)
            rules.add(Rule(tuple(sorted((name, over, value) for (name, over), value in strictest.items()))))
    return sorted(rules)


@dataclass(frozen=True)
class RuleEnsemble:
    """Rules with their weights in the log odds of good quality."""

    constant: float
    rules: tuple[tuple[Rule, float], ...] = ()

    def score(self, statistics: str = "") -> Column:
        """The chance of good quality, as an expression over the columns of the statistics."""
        odds = F.lit(self.constant)
        for rule, weight in self.rules:
            odds = odds + F.when(rule.column(statistics), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-odds))


def fit(docs: DataFrame, labels: DataFrame, held_out: Column, per_class: int = TRAINING_DOCUMENTS) -> RuleEnsemble:
    """Learn from about so many whole labelled texts of either class, without those held out (a condition on doc_id).

    labels holds doc_id and quality (0 or 1). Both classes weigh the same. Documents
    labelled both ways are left out. Where all labels are alike the score is near that
    label for every text, and 0.5 without labels.
    """
    sure = labels.groupBy("doc_id").agg(F.min("quality").alias("low"), F.max("quality").alias("label")).filter("low = label")
    chosen = sample_by_class(sure.filter(~F.coalesce(held_out, F.lit(False))).select("doc_id", F.col("label").cast("double").alias("label")), "label", per_class)
    measured = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", text_statistics(F.col("text")).alias("s"))
    rows = measured.select("label", "s.*").repartition(2).persist()
    try:
        sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
        if len(sizes) < 2:
            return RuleEnsemble({0.0: -4.0, 1.0: 4.0}.get(next(iter(sizes), None), 0.0))
        weight = F.when(F.col("label") == 1, 0.5 / sizes[1.0]).otherwise(0.5 / sizes[0.0]) * sum(sizes.values())
        weighted = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(rows.withColumn("weight", weight))
        forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED, weightCol="weight", featureSubsetStrategy="sqrt").fit(weighted)
        rules = tree_rules(forest)
        if not rules:
            return RuleEnsemble(0.0)
        held = rows.select("label", weight.alias("weight"), array_to_vector(F.array(*(r.column().cast("double") for r in rules))).alias("features")).persist()
        lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, weightCol="weight", maxIter=100, tol=1e-4).fit(held)
        held.unpersist()
    finally:
        rows.unpersist()
    weights = lasso.coefficients.toArray()
    return RuleEnsemble(float(lasso.intercept), tuple((rules[k], float(weights[k])) for k in np.flatnonzero(weights)))


def quality_scores(docs: DataFrame, ensemble: RuleEnsemble) -> DataFrame:
    """doc_id, the statistics of each text and score, from 0 to 1, higher when good quality is likelier."""
    measured = docs.select("doc_id", text_statistics(F.col("text")).alias("statistics"))
    return measured.withColumn("score", ensemble.score("statistics."))

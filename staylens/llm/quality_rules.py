"""Quality rules whose cutoffs come with a bound on false rejections.

Each text gets a few measures (symbols, capitals, repeated words and lines, word
length). A rule rejects texts whose measure lies at or above a cutoff. Cutoffs are
chosen on labelled documents, per rule and per stratum of text length: a cutoff is
admissible when an exact binomial test shows, at a level divided by the number of
rules and strata, that it rejects at most its share of good documents. Testing goes
from the mildest cutoff to stricter ones and stops at the first that fails, which
needs no further correction. Of the admissible cutoffs the most useful one is
taken; a rule without one rejects nothing. The test needs independent documents, so
copies and near copies of a text count as one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.config import ensure_checkpoint_dir
from staylens.functions.special import regularized_beta
from staylens.llm.texts import WHITE, count_by_text, covered, mix, run_hashes, span_hashes, text_blocks, text_bytes, word_spans

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

# Share of good documents that all rules together may reject, and the chance of breaking that promise.
MAX_FALSE_REJECTION = 0.05
ERROR_LEVEL = 0.05
# Cells of a measure's histogram; the last also holds all larger values.
CELLS = 200
# Rejected good documents weigh this much against rejected bad ones.
GOOD_WEIGHT = 10

# Upper word-count limits of the strata; the last stratum has no limit.
STRATA = (100, 1000)
# measure: (expression over the text profile, width of a histogram cell)
MEASURES = {
    "symbols": ("n_symbols / word_chars", 0.005),
    "capitals": ("n_capitals / word_chars", 0.005),
    "repeats": ("n_repeat_words / n_words", 0.005),
    "lines": ("n_dup_lines / n_words", 0.005),
    "word_length": ("word_chars / n_words", 0.2),
}

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_CAPITALS = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
_CONTINUES = (np.arange(256) & 0xC0) == 0x80
_PROFILE = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "signature")


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _windows(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text, the words in windows that occur twice or more in that text, and the smallest hash of a window."""
    windows = run_hashes(span_hashes(data, starts, ends), REPEAT_WINDOW)
    text_of = np.repeat(np.arange(len(words) - 1), np.diff(words))
    inside = np.flatnonzero(text_of[: len(windows)] == text_of[REPEAT_WINDOW - 1 :][: len(windows)])
    # Equal windows of different texts get different codes.
    codes = windows[inside] ^ (text_of[inside].astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    order = np.argsort(codes)
    same = codes[order][1:] == codes[order][:-1]
    twice = np.zeros(len(codes), dtype=bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    signatures = np.zeros(len(words) - 1, np.uint64)
    owners = text_of[inside]
    first = np.flatnonzero(np.diff(owners, prepend=-1))
    if len(first):
        signatures[owners[first]] = np.minimum.reduceat(mix(windows[inside]), first) >> np.uint64(1)
    return count_by_text(covered(inside[twice], REPEAT_WINDOW, len(starts)), words), signatures.astype(np.int64)


def _profile(column: pa.Array) -> pa.Array:
    parts = {name: [np.zeros(0, np.int64)] for name in _PROFILE}
    for data, offsets in text_blocks(column):
        starts, ends, words = word_spans(data, offsets, WHITE)
        parts["n_words"].append(np.diff(words))
        parts["word_chars"].append(count_by_text(~(WHITE | _CONTINUES)[data], offsets))
        parts["n_symbols"].append(count_by_text(_SYMBOLS[data], offsets))
        parts["n_capitals"].append(count_by_text(_CAPITALS[data], offsets))
        parts["n_dup_lines"].append(np.array([_repeated_lines(t) for t in text_bytes(data, offsets)], np.int64))
        repeated, signatures = _windows(data, starts, ends, words)
        parts["n_repeat_words"].append(repeated)
        parts["signature"].append(signatures)
    return pa.StructArray.from_arrays([pa.array(np.concatenate(parts[n]), pa.int64()) for n in _PROFILE], names=list(_PROFILE))


def text_profile(text: Column) -> Column:
    """A struct of counts for each text; all are 0 for a null or empty one.

    n_words, word_chars (code points in words), n_symbols (#*$%&|<>), n_dup_lines
    (lines with a word that equal an earlier line), n_repeat_words (words in
    8-word windows that the text has twice or more), n_capitals (A-Z). signature, the
    smallest hash of an 8-word window, is the same for most near copies.
    """
    kind = "struct<" + ",".join(f"{n}:bigint" for n in _PROFILE) + ">"
    # Marked as non-deterministic so that Spark runs it once for all uses of its fields.
    return F.arrow_udf(_profile, kind).asNondeterministic()(text)


def base_failed(profile: str = "") -> Column:
    """Too few words, or too many of them in repeated windows."""
    words, repeated = F.col(profile + "n_words"), F.col(profile + "n_repeat_words")
    return (words < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * words)


def _stratum(words: Column) -> Column:
    return sum(((words >= limit).cast("int") for limit in STRATA), F.lit(0))


def _cell(measure: str) -> Column:
    expression, width = MEASURES[measure]
    return F.coalesce(F.least(F.floor(F.expr(f"try_divide({expression.replace('/', ',')})") / width), F.lit(CELLS - 1)), F.lit(0)).cast("int")


def admissible(rejected: int, good: int, limit: float, level: float) -> bool:
    """Whether so few of the good documents are rejected that a true share over limit has at most this chance."""
    if rejected >= good:
        return False
    return regularized_beta(1 - limit, good - rejected, rejected + 1) <= level


def choose_cutoff(good: np.ndarray, bad: np.ndarray, limit: float, level: float) -> int | None:
    """The cell from which a rule rejects, from the histograms of good and bad documents.

    Among equally useful cutoffs the middle one is taken, far from both classes.
    """
    good_above, bad_above = np.cumsum(good[::-1])[::-1], np.cumsum(bad[::-1])[::-1]
    allowed = []
    for cell in range(CELLS - 1, 0, -1):
        if not admissible(int(good_above[cell]), int(good_above[0]), limit, level):
            break
        allowed.append(cell)
    gains = {cell: int(bad_above[cell]) - GOOD_WEIGHT * int(good_above[cell]) for cell in allowed}
    best = max(gains.values(), default=0)
    if best <= 0:
        return None
    ties = sorted(cell for cell, gain in gains.items() if gain == best)
    return ties[len(ties) // 2]


def fit_cutoffs(profiles: DataFrame, labels: DataFrame) -> dict[tuple[int, str], int]:
    """Cutoff cells by (stratum, measure), from text profiles with doc_id and labels (doc_id, quality 0/1).

    All labelled documents that pass the base rules count, but of those with the same
    signature only the one with the smallest doc_id. Only histograms of fixed size reach
    the driver. Documents labelled both ways are left out.
    """
    sure = labels.groupBy("doc_id").agg(F.min("quality").alias("low"), F.max("quality").alias("high")).filter("low = high")
    known = profiles.filter(~base_failed()).join(sure.select("doc_id", F.col("high").alias("_good")), "doc_id")
    # The choice within a group must not depend on the label.
    once = known.groupBy("signature").agg(F.min(F.struct("doc_id", *_PROFILE[:-1], "_good")).alias("first")).select("first.*")
    cells = F.explode(F.array(*(F.struct(F.lit(m).alias("measure"), _cell(m).alias("cell")) for m in MEASURES)))
    counts = (
        once.select(_stratum(F.col("n_words")).alias("stratum"), "_good", cells.alias("at"))
        .groupBy("stratum", "at.measure", "at.cell", "_good").count().collect()
    )
    histograms = {(s, m): np.zeros((2, CELLS), np.int64) for s in range(len(STRATA) + 1) for m in MEASURES}
    for row in counts:
        histograms[row["stratum"], row["measure"]][int(row["_good"] > 0), row["cell"]] += row["count"]
    limit, level = MAX_FALSE_REJECTION / len(MEASURES), ERROR_LEVEL / len(histograms)
    cutoffs = {key: choose_cutoff(h[1], h[0], limit, level) for key, h in histograms.items()}
    return {key: cell for key, cell in cutoffs.items() if cell is not None}


def rejected(cutoffs: dict[tuple[int, str], int]) -> Column:
    """Whether a text profile breaks a rule of its stratum."""
    verdict = F.lit(False)
    for (stratum, measure), cell in sorted(cutoffs.items()):
        verdict = verdict | ((_stratum(F.col("n_words")) == stratum) & (_cell(measure) >= cell))
    return verdict


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The text profile of every document, base_failed, and kept: neither base nor fitted rules reject it.

    Null and empty texts have no words and fail. One row per input row; a null
    doc_id matches no label. Without labels only the base rules count.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    profiles = docs.select("doc_id", text_profile(F.col("text")).alias("profile")).select("doc_id", "profile.*").checkpoint()
    cutoffs = fit_cutoffs(profiles, labels)
    return profiles.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & ~rejected(cutoffs))


def keep_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns; texts are not shuffled."""
    ensure_checkpoint_dir(docs.sparkSession)
    profile = text_profile(F.col("text")).alias("_profile")
    cutoffs = fit_cutoffs(docs.select("doc_id", profile).select("doc_id", "_profile.*").checkpoint(), labels)
    own = [F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_own"), profile]
    passed = docs.select(*own).select("_own", "_profile.*").filter(~base_failed() & ~rejected(cutoffs))
    return passed.select("_own.*")

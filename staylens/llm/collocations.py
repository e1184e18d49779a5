"""Phrases whose words belong together, counted exactly over a whole corpus.

Nearly all phrases of a corpus are rare, and shuffling them only to drop them would
cost many times the corpus. So two passes are made:

1. Every task counts its phrases by hash and sends each hash partition a summary. The
   summaries of a partition merge into one of Misra and Gries: when there are more
   counters than its capacity, all lose the same amount and empty ones go. As the
   capacity exceeds the partition's mass divided by the least count, a phrase that
   reaches this count always keeps a counter. What all counters lost tells which of the
   others cannot have reached it.
2. The surviving counters, one bit each, let a second pass tell the few phrases that may
   be frequent. These are counted by their words, first in each block of texts and then in each
   hash partition, and the least count is applied.

A phrase that survives by chance costs a row of the second pass and changes no result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.config import ensure_checkpoint_dir
from staylens.llm.decontamination import LOWER
from staylens.llm.texts import mix, run_hashes, span_hashes, text_blocks, word_spans

# Phrases do not reach over these: . , ; : ! ? and the characters from line feed to carriage return.
BREAK = np.zeros(256, dtype=bool)
BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_NO_WORD = BREAK.copy()
_NO_WORD[[0x20, 0x09]] = True

UNKNOWN = "und"
# Scores are in millionths.
SCALE = 1_000_000
# Phrase occurrences that one summary stands for, on average, by a rough estimate from the size of the texts.
SUMMARY_MASS = 10_000_000
# Counters that a task holds before it sends its summaries.
TASK_COUNTERS = 2_000_000
# Phrase counts that a task takes in before it adds up those of equal phrases.
TASK_PHRASES = 500_000
# Bits of the survivors' filter: this many for each counter there may be, within these limits (as powers of two).
FILTER_BITS_EACH = 8
FILTER_LIMITS = (16, 29)


class Phrases:
    """All phrases of up to max_words words in a block of texts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, languages: np.ndarray):
        self.data = LOWER[data]
        self.starts, self.ends, words = word_spans(self.data, offsets, _NO_WORD)
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(words))
        self.language = languages[text]
        breaks = np.append(0, np.cumsum(BREAK[self.data]))
        # Whether a phrase may go on from each word to the next.
        self.joined = (breaks[self.starts[1:]] == breaks[self.ends[:-1]]) & (text[1:] == text[:-1])
        self.codes = span_hashes(self.data, self.starts, self.ends)

    def places(self, words: int) -> np.ndarray:
        """The first words of all phrases of so many words."""
        n = len(self.starts) - words + 1
        whole = np.ones(max(0, n), dtype=bool)
        for k in range(words - 1):
            whole &= self.joined[k : k + n]
        return np.flatnonzero(whole)

    def hashes(self, words: int, places: np.ndarray, codes: np.ndarray | None = None) -> np.ndarray:
        """A hash of each phrase, its language and its number of words."""
        found = run_hashes(self.codes if codes is None else codes, words)[places]
        return mix(mix(found ^ self.language[places]) + np.uint64(words))

    def written(self, words: int, places: np.ndarray) -> list[bytes]:
        """The phrases' words, joined by one space."""
        whole = self.data.tobytes()
        first, last = self.starts[places], self.ends[places + words - 1]
        phrases = [whole[a:b] for a, b in zip(first.tolist(), last.tolist())]
        length = sum((self.ends[places + k] - self.starts[places + k] for k in range(words)), np.full(len(places), words - 1))
        for k in np.flatnonzero((length != last - first) | (np.array([b"\t" in p for p in phrases], dtype=bool))):
            phrases[k] = b" ".join(phrases[k].split())
        return phrases


def _language_codes(names: list[str]) -> np.ndarray:
    distinct = {name: name.encode() for name in set(names)}
    codes = {
        name: span_hashes(np.frombuffer(text, np.uint8), np.array([0]), np.array([len(text)]))[0] for name, text in distinct.items()
    }
    return np.array([codes[name] for name in names], np.uint64)


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[Phrases, list[str]]]:
    names, done = batch["lang"].to_pylist(), 0
    for data, offsets in text_blocks(batch["text"]):
        own = names[done : done + len(offsets) - 1]
        yield Phrases(data, offsets, _language_codes(own)), own
        done += len(own)


def _added(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with their summed counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(counts[order], first)


def _counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with how often each occurs; keys is overwritten."""
    keys.sort()
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.diff(np.append(first, len(keys))).astype(np.uint32)


def merge_summaries(parts: list[tuple[np.ndarray, np.ndarray]], capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """One Misra-Gries summary (keys, counts) of several, with at most capacity counters, and what each lost."""
    keys, counts = _added(*(np.concatenate(x) for x in zip(*parts)))
    lost = 0
    if len(keys) > capacity:
        lost = int(np.partition(counts, len(counts) - capacity - 1)[len(counts) - capacity - 1])
        counts = counts - lost
        keys, counts = keys[counts > 0], counts[counts > 0]
    return keys, counts, lost


def packed(keys: np.ndarray) -> bytes:
    """Ascending 32-bit keys as the gaps between them, all lowest bytes first: the shuffle can compress the others."""
    return np.diff(keys, prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes()


def unpacked(body: bytes) -> np.ndarray:
    """The keys that packed() has written."""
    gaps = np.ascontiguousarray(np.frombuffer(body, np.uint8).reshape(4, -1).T).view(np.uint32)
    return np.cumsum(gaps, dtype=np.uint32)


class _Summary:
    """The merged summary of one hash partition, built up from those of the tasks."""

    def __init__(self, part: int, least: int):
        self.part, self.least, self.mass = part, least, 0
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.waiting = self.lost = 0

    def merge(self) -> None:
        keys, counts, lost = merge_summaries(self.parts, self.mass // self.least + 1)
        self.parts, self.waiting, self.lost = [(keys, counts)], 0, self.lost + lost

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.parts.append((keys, counts))
        self.waiting += len(keys)
        if self.waiting > self.mass // self.least + TASK_COUNTERS:
            self.merge()

    def frequent(self) -> np.ndarray:
        """The keys that may have the least count: no counter lost more than the sum of what all lost."""
        self.merge()
        keys, counts = self.parts[0]
        return keys[counts + self.lost >= self.least]


def _summarize(max_words: int, least: int, partition_bits: int):
    """Each task's phrase counts for every hash partition: a row with their sum, then one with the counters.

    A counter is 32 bits of the phrase's hash within the partition. Counts above the
    least count say no more than that count does.
    """
    kind = np.min_scalar_type(least)
    shift = np.uint64(32 - partition_bits)

    def rows(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        part = (keys >> np.uint64(32)).astype(np.int64)
        first = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        mass = np.add.reduceat(counts, first, dtype=np.int64)
        bounds = np.append(first, len(keys)).tolist()
        keys, counts = keys.astype(np.uint32), counts.astype(kind)
        bodies = [(packed(keys[a:b]), counts[a:b].tobytes()) for a, b in zip(bounds[:-1], bounds[1:])]
        n = len(first)
        columns = [
            pa.array(np.tile(part[first], 2)),
            pa.array(np.append(mass, np.zeros(n, np.int64))),
            pa.array([None] * n + [k for k, _ in bodies], pa.binary()),
            pa.array([None] * n + [c for _, c in bodies], pa.binary()),
        ]
        return pa.RecordBatch.from_arrays(columns, names=["part", "mass", "keys", "counts"])

    def joined(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = (np.concatenate(x) for x in zip(*parts))
        # The parts go before the sort, which needs as much memory again.
        parts.clear()
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        del order
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        return keys[first], np.minimum(np.add.reduceat(counts, first, dtype=np.int64), least).astype(np.uint32)

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, waiting = [], 0
        for batch in batches:
            for phrases, _ in _blocks(batch):
                own = [phrases.hashes(n, phrases.places(n)) for n in range(1, max_words + 1)]
                # The highest bits name the partition, the next 32 the counter.
                own = _counted(np.concatenate(own) >> shift)
                if len(own[0]):
                    parts.append(own)
                    waiting += len(own[0])
                if waiting > TASK_COUNTERS:
                    parts, waiting = [joined(parts)], 0
                    if len(parts[0][0]) > TASK_COUNTERS:
                        yield rows(*parts.pop())
        if parts:
            yield rows(*joined(parts))

    return summarize


def _survivors(least: int, slice_bits: int):
    """Merge each partition's summaries and mark the surviving counters in its slice of the filter."""
    kind = np.min_scalar_type(least)

    def marked(summary: _Summary) -> pa.RecordBatch:
        flags = np.zeros(1 << slice_bits, np.uint8)
        flags[summary.frequent() >> np.uint32(32 - slice_bits)] = 1
        return pa.RecordBatch.from_arrays([pa.array([summary.part]), pa.array([np.packbits(flags).tobytes()], pa.binary())], names=["part", "bits"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = None
        for batch in batches:
            for part, mass, keys, counts in zip(*(batch[c].to_pylist() for c in ("part", "mass", "keys", "counts"))):
                if summary is None or part != summary.part:
                    if summary is not None:
                        yield marked(summary)
                    summary = _Summary(part, least)
                # All sums of a partition come before its counters, so its capacity is known by then.
                summary.mass += mass
                if keys is not None:
                    summary.add(unpacked(keys), np.frombuffer(counts, kind).astype(np.int64))
        if summary is not None:
            yield marked(summary)

    return merge


def _packed_phrases(part: np.ndarray, lang: np.ndarray, order: np.ndarray, phrases: list[bytes], n: np.ndarray, names: dict[int, str]) -> pa.RecordBatch:
    """A row for each hash partition and language: its phrases, one a line and sorted by order, and their counts."""
    at = np.lexsort((order, lang, part))
    part, lang, n = part[at], lang[at], n[at].astype(np.uint32)
    phrases = [phrases[k] for k in at.tolist()]
    first = np.flatnonzero(np.append(True, (part[1:] != part[:-1]) | (lang[1:] != lang[:-1])))
    bounds = list(zip(first.tolist(), [*first[1:].tolist(), len(at)]))
    columns = [
        pa.array(part[first]),
        pa.array([names[code] for code in lang[first].tolist()], pa.string()),
        pa.array([zlib.compress(b"\n".join(phrases[a:b]), 1) for a, b in bounds], pa.binary()),
        pa.array([zlib.compress(n[a:b].tobytes(), 1) for a, b in bounds], pa.binary()),
    ]
    return pa.RecordBatch.from_arrays(columns, names=["part", "lang", "phrases", "counts"])


def _count_survivors(max_words: int, partition_bits: int, slice_bits: int, shared):
    """Counts of the phrases that the filter lets through, and of all words (as an empty phrase), for every hash partition.

    Frequent phrases occur in most blocks of texts, so they are packed: those that begin
    with the same word stand together and compress well.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = shared.value
        for batch in batches:
            for phrases, names in _blocks(batch):
                # A second hash of each word, so that phrases are told apart by 128 bits.
                other = span_hashes(phrases.data ^ np.uint8(0xA5), phrases.starts, phrases.ends)
                codes, totals = np.unique(phrases.language, return_counts=True)
                parts, langs, orders, written, counts = [np.zeros(len(codes), np.int64)], [codes], [codes], [b""] * len(codes), [totals]
                for words in range(1, max_words + 1):
                    places = phrases.places(words)
                    hashes = phrases.hashes(words, places)
                    bit = (hashes >> np.uint64(64 - partition_bits - slice_bits)).astype(np.int64)
                    maybe = np.flatnonzero(kept[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8) & 1)
                    if not len(maybe):
                        continue
                    places, hashes = places[maybe], hashes[maybe]
                    check = phrases.hashes(words, places, other)
                    order = np.lexsort((check, hashes))
                    hashes, check = hashes[order], check[order]
                    first = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (check[1:] != check[:-1])))
                    own = places[order[first]]
                    parts.append((hashes[first] >> np.uint64(32 - partition_bits) >> np.uint64(32)).astype(np.int64))
                    langs.append(phrases.language[own])
                    orders.append(phrases.codes[own])
                    written += phrases.written(words, own)
                    counts.append(np.diff(np.append(first, len(order))))
                if len(codes):
                    by_code = dict(zip(_language_codes(names).tolist(), names))
                    yield _packed_phrases(*map(np.concatenate, (parts, langs, orders)), written, np.concatenate(counts), by_code)

    return count


def _added_phrases(tables: list[pa.Table]) -> pa.Table:
    """lang, phrase and n of several tables, with equal phrases summed up."""
    summed = pa.concat_tables(tables).group_by(["lang", "phrase"], use_threads=False).aggregate([("n", "sum")])
    return summed.select(["lang", "phrase", "n_sum"]).rename_columns(["lang", "phrase", "n"])


def _merge_phrases(least: int):
    """Sum up the counts of each hash partition; keep what occurs often enough, and the numbers of all words."""

    def frequent(tables: list[pa.Table]) -> pa.RecordBatch:
        lang, phrase, n = _added_phrases(tables).combine_chunks().columns
        # Words hold no spaces.
        words = pc.if_else(pc.equal(pc.binary_length(phrase), 0), 0, pc.add(pc.count_substring(phrase, " "), 1))
        result = pa.table([lang, words.cast(pa.int32()), phrase.cast(pa.string()), n], names=["lang", "words", "phrase", "n"])
        result = result.filter(pc.or_(pc.greater_equal(n, least), pc.equal(words, 0)))
        return pa.RecordBatch.from_arrays([c.combine_chunks() for c in result.columns], names=result.column_names)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, tables, waiting = None, [], 0
        for batch in batches:
            for part, lang, phrases, counts in zip(*(batch[c] for c in ("part", "lang", "phrases", "counts"))):
                if part != current and tables:
                    yield frequent(tables)
                    tables, waiting = [], 0
                current = part
                phrase = pa.array(zlib.decompress(phrases.as_py()).split(b"\n"), pa.binary())
                n = pa.array(np.frombuffer(zlib.decompress(counts.as_py()), np.uint32).astype(np.int64))
                tables.append(pa.table([pa.repeat(lang, len(n)), phrase, n], names=["lang", "phrase", "n"]))
                waiting += len(n)
                if waiting > TASK_PHRASES:
                    tables, waiting = [_added_phrases(tables)], 0
        if tables:
            yield frequent(tables)

    return merge


def frequent_phrases(docs: DataFrame, max_words: int = 3, least: int = 10) -> DataFrame:
    """lang, words, phrase and n of every phrase of 1 to max_words words that occurs at least so often in its language.

    docs needs text and lang; a null lang is 'und', a null text is empty. A-Z count as
    a-z. A row with 0 words and an empty phrase holds the number of all words of each
    language. Occurrences that overlap all count.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text").filter("text is not null")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # A word and its space take some six bytes; this only sizes the partitions.
    mass = max_words * size // 6
    partition_bits = (mass // SUMMARY_MASS).bit_length()
    filter_bits = min(max((FILTER_BITS_EACH * mass // least).bit_length(), FILTER_LIMITS[0]), FILTER_LIMITS[1])
    slice_bits = max(3, filter_bits - partition_bits)
    summaries = texts.mapInArrow(_summarize(max_words, least, partition_bits), "part long, mass long, keys binary, counts binary")
    merged = (
        summaries.repartition(1 << partition_bits, "part")
        .sortWithinPartitions("part", F.col("keys").isNotNull())
        .mapInArrow(_survivors(least, slice_bits), "part long, bits binary")
    )
    kept = np.zeros(1 << (partition_bits + slice_bits - 3), np.uint8)
    for row in merged.toLocalIterator():
        at = row["part"] << (slice_bits - 3)
        kept[at : at + (1 << (slice_bits - 3))] = np.frombuffer(row["bits"], np.uint8)
    count = _count_survivors(max_words, partition_bits, slice_bits, spark.sparkContext.broadcast(kept))
    counted = texts.mapInArrow(count, "part long, lang string, phrases binary, counts binary")
    return (
        counted.repartition(1 << partition_bits, "part")
        .sortWithinPartitions("part")
        .mapInArrow(_merge_phrases(least), "lang string, words int, phrase string, n long")
    )


def _whole(column: str):
    """A count as a decimal: products of counts may pass 64 bits."""
    return F.col(column).cast("decimal(15,0)")


def score_phrases(frequent: DataFrame) -> DataFrame:
    """lang, phrase, words, a, l, r and score of all frequent phrases of two words or more.

    Cut after its first k words, a phrase that occurs a times has parts that occur l and
    r times and the score a * a / (l * r) in whole millionths. The cut with the lowest
    score counts, of equal ones the first.
    """
    known = frequent.filter("words > 0").select("lang", "phrase", "n")
    cuts = frequent.filter("words > 1").select(
        "lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")
    )
    parts = cuts.withColumns(
        {"left": F.expr("substring_index(phrase, ' ', k)"), "right": F.expr("substring_index(phrase, ' ', k - words)")}
    )
    left = known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    both = parts.join(left, ["lang", "left"]).join(right, ["lang", "right"])
    both = both.withColumns({"up": _whole("a") * _whole("a") * F.lit(SCALE).cast("decimal(7,0)"), "down": _whole("l") * _whole("r")})
    lowest = F.min(F.struct(F.expr("up div down").alias("score"), "k", "l", "r")).alias("cut")
    return both.groupBy("lang", "phrase", "words", "a").agg(lowest).select("lang", "phrase", "words", "a", "cut.l", "cut.r", "cut.score")


def collocations(docs: DataFrame, max_words: int = 3, least: int = 10, top: int = 2000, part_percent: int = 50) -> DataFrame:
    """The phrases of each language whose words belong together most, best first.

    Returns lang, rank, phrase, a, l, r, n (all words of the language) and score, see
    score_phrases. A phrase is left out where a longer frequent one that contains it
    occurs at least part_percent of its times. Equal scores go by a, then by phrase.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    frequent = frequent_phrases(docs, max_words, least).checkpoint()
    scored = score_phrases(frequent)
    inner = F.expr(
        "flatten(transform(sequence(2, words - 1), m -> transform(sequence(1, words - m + 1), i -> array_join(slice(split(phrase, ' '), i, m), ' '))))"
    )
    longer = (
        frequent.filter("words > 2")
        .select("lang", F.col("n").alias("longer"), F.explode(F.array_distinct(inner)).alias("phrase"))
        .groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    )
    own = scored.join(longer, ["lang", "phrase"], "left").filter(F.coalesce(100 * F.col("longer") < part_percent * F.col("a"), F.lit(True)))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = own.withColumn("rank", rank).filter(F.col("rank") <= top)
    total = frequent.filter("words = 0").select("lang", "n")
    return best.join(F.broadcast(total), "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")

"""Finding benchmark passages in training texts with an FM-index.

Each block of texts (a training shard) is indexed: the suffix array of its words
gives the Burrows-Wheeler transform, a wavelet matrix answers how often a word
occurs before a place in it, and every eighth text position is kept. All benchmark
windows are searched backwards at once, word by word; the few that occur are
located by walking to the next kept position. Overlapping finds merge into spans.

Only stretches of words that all belong to the benchmark's vocabulary can hold a
window, so words outside such stretches are left out of the index.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.documents import own_columns, with_text
from staylens.llm.suffixes import suffix_array
from staylens.llm.texts import count_by_text, cut_spans, runs, span_hashes, text_blocks, word_spans

WINDOW = 10
# Benchmark words that are searched at once. Their windows take some 100 bytes a word, several times that while they are built.
PART_WORDS = 1_000_000
SAMPLE_EVERY = 8

# Words are runs of digits, letters and all characters beyond ASCII.
NO_WORD = np.ones(256, dtype=bool)
NO_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


class WaveletMatrix:
    """Counts of a symbol before a place in a sequence, bit by bit of the symbol."""

    def __init__(self, codes: np.ndarray):
        self.bits = max(1, int(codes.max()).bit_length())
        self.ones, self.zeros = [], []
        for level in range(self.bits - 1, -1, -1):
            bit = (codes >> level) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bit, dtype=np.int32)]))
            self.zeros.append(len(codes) - int(bit.sum()))
            codes = np.concatenate([codes[bit == 0], codes[bit == 1]])

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        start = np.zeros_like(place)
        for level, ones, zeros in zip(range(self.bits - 1, -1, -1), self.ones, self.zeros):
            bit = ((symbol >> level) & 1).astype(bool)
            start, place = (np.where(bit, zeros + ones[x], x - ones[x]) for x in (start, place))
        return place - start


class FMIndex:
    """An index of a sequence of positive codes that finds where given windows occur."""

    def __init__(self, codes: np.ndarray):
        codes = np.append(codes, 0)  # the end sorts first
        order, _ = suffix_array(codes)
        self.last = codes[order - 1]
        self.tree = WaveletMatrix(self.last)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(codes))])
        self.kept = np.where(order % SAMPLE_EVERY == 0, order, -1)

    def _step(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        return self.before[symbol] + self.tree.rank(symbol, place)

    def find(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(window, position) of every occurrence; one row of codes for each window."""
        which = np.flatnonzero((windows < len(self.before) - 1).all(axis=1))
        low, high = np.zeros(len(which), np.int64), np.full(len(which), len(self.last))
        for k in range(windows.shape[1] - 1, -1, -1):
            symbol = windows[which, k]
            low, high = self._step(symbol, low), self._step(symbol, high)
            there = high > low
            which, low, high = which[there], low[there], high[there]
        count = high - low
        row = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        position, walked, live = np.zeros(len(row), np.int64), 0, np.arange(len(row))
        while len(live):
            here = self.kept[row]
            position[live[here >= 0]] = here[here >= 0] + walked
            live, row = live[here < 0], row[here < 0]
            row = self._step(self.last[row], row)
            walked += 1
        return np.repeat(which, count), position


class Phrases:
    """The distinct windows of benchmark items as vocabulary codes, by window length.

    Items are pairs of a name and the hashes of the item's words. The names of window
    k are those numbered owners[at[k]:at[k + 1]], with (at, owners) by window length.
    """

    def __init__(self, items: list[tuple[str | None, np.ndarray]]):
        self.names = sorted({name for name, _ in items if name is not None})
        number = {name: k for k, name in enumerate(self.names)}
        self.vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *(words for _, words in items)]))
        self.windows: dict[int, np.ndarray] = {}
        self.owners: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        by_width: dict[int, list[tuple[int, np.ndarray]]] = {}
        for name, words in items:
            if len(words):
                by_width.setdefault(min(WINDOW, len(words)), []).append((number.get(name, -1), words))
        for width, own in by_width.items():
            codes = [(np.searchsorted(self.vocabulary, words) + 2).astype(np.int32) for _, words in own]
            rows = np.concatenate([np.lib.stride_tricks.sliding_window_view(c, width) for c in codes])
            name = np.repeat([k for k, _ in own], [len(c) - width + 1 for c in codes])
            _, first, which = np.unique(rows.view(f"V{4 * width}").ravel(), return_index=True, return_inverse=True)
            self.windows[width] = rows[first]
            pairs = np.unique(which[name >= 0] * len(items) + name[name >= 0])
            at = np.searchsorted(pairs, np.arange(len(first) + 1) * len(items))
            self.owners[width] = at, (pairs % len(items)).astype(np.int32)
        self.shortest = min(by_width, default=WINDOW)


def benchmark_parts(items: Iterable[tuple[str | None, str | None]]) -> Iterator[Phrases]:
    """The phrases of all items, so many words at a time; long items are divided without losing a window."""
    part, size = [], 0
    for name, text in items:
        for data, offsets in text_blocks(pa.array([text], pa.string())):
            words = hash_words(data, offsets)[0]
            for k in range(0, max(1, len(words) - WINDOW + 1), PART_WORDS):
                piece = words[k : k + PART_WORDS + WINDOW - 1]
                if part and size + len(piece) > PART_WORDS:
                    yield Phrases(part)
                    part, size = [], 0
                part.append((name, piece))
                size += len(piece)
    if part:
        yield Phrases(part)


def hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hashes, byte starts and ends of the lower-cased words, and word offsets of the texts."""
    data = LOWER[data]
    starts, ends, words = word_spans(data, offsets, NO_WORD)
    return span_hashes(data, starts, ends), starts, ends, words


def find_windows(hashes: np.ndarray, words: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, dict[int, set[str]]]:
    """Which words lie in a benchmark window, and the names of the items found in each text."""
    steps, names = np.zeros(len(hashes) + 1, np.int64), {}
    if not len(phrases.vocabulary) or not len(hashes):
        return steps[:-1] > 0, names
    at = np.minimum(np.searchsorted(phrases.vocabulary, hashes), len(phrases.vocabulary) - 1)
    starts, ends, _ = runs(phrases.vocabulary[at] == hashes, words)
    long = ends - starts >= phrases.shortest
    sizes = ends[long] - starts[long]
    if not len(sizes):
        return steps[:-1] > 0, names
    place = np.repeat(starts[long] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    # Code 1 stands between stretches, so no window reaches from one into the next.
    apart = np.cumsum(sizes)[:-1]
    index = FMIndex(np.insert(at[place] + 2, apart, 1))
    place = np.insert(place, apart, 0)
    for width, windows in phrases.windows.items():
        which, position = index.find(windows)
        at, owners = phrases.owners[width]
        first = place[position]
        np.add.at(steps, first, 1)
        np.add.at(steps, first + width, -1)
        text = np.searchsorted(words, first, "right") - 1
        pairs = np.unique(text * len(windows) + which)
        for t, window in zip((pairs // len(windows)).tolist(), (pairs % len(windows)).tolist()):
            names.setdefault(t, set()).update(phrases.names[k] for k in owners[at[window] : at[window + 1]])
    return np.cumsum(steps[:-1]) > 0, names


def _each_part(parts: list[Broadcast]) -> Iterator[Phrases]:
    """The parts in turn; of several, only one is in memory at a time."""
    for part in parts:
        yield part.value
        if len(parts) > 1 and hasattr(part, "_path"):
            # The next use reads it from its file again.
            vars(part).pop("_value", None)


def _find(column: pa.Array, parts: list[Broadcast]) -> pa.Array:
    n_words, n_hit, items, spans = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [], [[np.zeros(0, np.int64)] for _ in range(3)]
    for data, offsets in text_blocks(column):
        hashes, starts, ends, words = hash_words(data, offsets)
        hit, names = np.zeros(len(hashes), dtype=bool), {}
        for phrases in _each_part(parts):
            found_here, named = find_windows(hashes, words, phrases)
            hit |= found_here
            for k, own in named.items():
                names.setdefault(k, set()).update(own)
        n_words.append(np.diff(words))
        n_hit.append(count_by_text(hit, words))
        items += [sorted(names.get(k, ())) for k in range(len(words) - 1)]
        first, last, found = runs(hit, words)
        shift = np.repeat(offsets[:-1], np.diff(found))
        for values, new in zip(spans, (np.diff(found), starts[first] - shift, ends[last - 1] - shift)):
            values.append(new)
    counts, first, last = map(np.concatenate, spans)
    at = pa.array(np.append(0, np.cumsum(counts)), pa.int32())
    return pa.StructArray.from_arrays(
        [
            pa.array(np.concatenate(n_words)), pa.array(np.concatenate(n_hit)), pa.array(items, pa.list_(pa.string())),
            pa.ListArray.from_arrays(at, pa.array(first)), pa.ListArray.from_arrays(at, pa.array(last)),
        ],
        names=["n_words", "n_hit", "items", "starts", "ends"],
    )


def benchmark_hits(text: Column, benchmark: DataFrame) -> Column:
    """What each text shares with the items of a benchmark table (item_id, text).

    A struct: n_words; n_hit, the words inside a benchmark window; items, the sorted
    ids (as strings) of the items with a window in the text; starts and ends, the
    byte spans of the hit words. A window is 10 consecutive words of an item, or the
    whole item if it has fewer. Null and empty texts have no words and no hits; an
    item without words matches nothing; one without an id counts but is not named.
    A large benchmark is searched in parts, each of which takes a pass over the texts.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text").distinct().toLocalIterator()
    context = benchmark.sparkSession.sparkContext
    parts = [context.broadcast(phrases) for phrases in benchmark_parts(items)]
    kind = "struct<n_words:bigint,n_hit:bigint,items:array<string>,starts:array<bigint>,ends:array<bigint>>"
    return F.arrow_udf(lambda column: _find(column, parts), kind).asNondeterministic()(text)


def remove_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents with benchmark passages cut out of their texts; other texts stay as they are.

    n_chars, where present, is brought up to date for changed texts.
    """
    found = docs.select(own_columns(docs), benchmark_hits(F.col("text"), benchmark).alias("found"))
    cut = found.withColumn("rest", cut_spans(F.col("own.text"), F.col("found.starts"), F.col("found.ends")).cast("string"))
    return with_text(cut, docs, F.col("found.n_hit") > 0, F.col("rest"))

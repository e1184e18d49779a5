"""Stretches of text that repeat the same words over and over.

A run is a stretch of words that equals itself moved on by its period, four times its
period long or longer, and as long as it can be. For every period p, a run covers a
multiple of 3p, so it is enough to ask at these places how far the text agrees with
itself p words on: n log n places in a text of n words, of which the words around rule
out nearly all at once.

How far two places agree (their longest common extension) comes from a difference cover:
of any 21 neighbouring places 5 are sampled, so that any two places reach samples
together within 21 words. Only suffixes at samples are sorted, in steps of 21 words; the
least common prefix between two of them is looked up in a sparse table, and the few words
before and after are compared one by one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from staylens.llm.suffixes import common_prefixes, suffix_array
from staylens.llm.texts import WHITE, span_hashes, text_blocks, text_bytes, word_spans

# Every difference modulo STEP is one between two of these.
COVER, STEP = (0, 1, 4, 14, 16), 21
# Periods in a run, at least, and words.
REPEATS, MIN_WORDS = 4, 6

_sampled = np.isin(np.arange(2 * STEP), [c + k for c in COVER for k in (0, STEP)])
# Words until two places with these remainders are both sampled.
_SHIFT = np.array([[next(k for k in range(STEP) if _sampled[a + k] and _sampled[b + k]) for b in range(STEP)] for a in range(STEP)])


class CommonExtensions:
    """How many codes two different places of a sequence have in common from there on.

    The sequence ends with a code found nowhere else.
    """

    def __init__(self, codes: np.ndarray):
        self.codes = np.append(codes, np.full(2 * STEP, -1)).astype(np.int32)
        blocks = np.lib.stride_tricks.sliding_window_view(self.codes, STEP)
        places = np.concatenate([np.arange(c, len(codes), STEP) for c in COVER])
        rows = np.ascontiguousarray(blocks[places]).view(np.dtype((np.void, 4 * STEP))).ravel()
        _, names = np.unique(rows, return_inverse=True)
        order, _ = suffix_array(names)
        self.place = np.zeros(len(codes) + STEP, np.int64)
        self.place[places[order]] = np.arange(len(order))
        self.least = [common_prefixes(names, order).astype(np.int32)]
        while 2 << (len(self.least) - 1) <= len(order):
            half = 1 << (len(self.least) - 1)
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def _compare(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal codes from a and b on, up to most."""
        length, live = np.zeros(len(a), np.int64), np.arange(len(a))
        while len(live):
            live = live[length[live] < most[live]]
            live = live[self.codes[a[live] + length[live]] == self.codes[b[live] + length[live]]]
            length[live] += 1
        return length

    def _equal_blocks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal blocks of STEP codes from two samples on."""
        first, last = np.sort([self.place[a], self.place[b]], axis=0)
        level = np.frexp((last - first).astype(float))[1] - 1
        found = np.zeros(len(a), np.int64)
        for k in np.unique(level):
            own = level == k
            found[own] = np.minimum(self.least[k][first[own] + 1], self.least[k][last[own] + 1 - (1 << k)])
        return found

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        shift = _SHIFT[a % STEP, b % STEP]
        length = self._compare(a, b, shift)
        on = np.flatnonzero(length == shift)
        length[on] += STEP * self._equal_blocks(a[on] + shift[on], b[on] + shift[on])
        length[on] += self._compare(a[on] + length[on], b[on] + length[on], np.full(len(on), STEP))
        return length


def _grid(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, place, period) for every period of a run that fits into a text of so many words, at multiples of its triple."""
    periods = sizes // REPEATS
    text = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    times = -(-(sizes[text] - period) // (3 * period))
    at = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    text, period = np.repeat(text, times), np.repeat(period, times)
    return text, at * 3 * period, period


def find_runs(codes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, length, period) of all runs in texts of word codes, by text, start and period."""
    none = np.zeros((4, 0), np.int64)
    text, place, period = _grid(np.diff(offsets))
    place = place + offsets[text]
    likely = codes[place] == codes[place + period]
    text, place, period = text[likely], place[likely], period[likely]
    # A run agrees with itself at three neighbouring places or more, here included.
    first, last = offsets[text], offsets[text + 1] - 1 - period

    def agrees(step: int) -> np.ndarray:
        at = np.clip(place + step, first, last)
        return (codes[at] == codes[at + period]) & (at == place + step)

    before, after = agrees(-1), agrees(1)
    likely = (before & after) | (before & agrees(-2)) | (after & agrees(2))
    text, place, period = text[likely], place[likely], period[likely]
    if not len(text):
        return tuple(none)

    # Only texts that may have a run are indexed, each followed by a code of its own.
    chosen, text = np.unique(text, return_inverse=True)
    sizes = np.diff(offsets)[chosen]
    starts = np.append(0, np.cumsum(sizes + 1))
    own = np.arange(starts[-1]) - np.repeat(starts[:-1] - offsets[chosen], sizes + 1)
    _, words = np.unique(codes[np.minimum(own, len(codes) - 1)], return_inverse=True)
    words[starts[1:] - 1] = len(words) + np.arange(len(chosen))
    common = CommonExtensions(words)
    place = place - offsets[chosen][text] + starts[text]

    # The first place, after the grid place before, from which the text agrees up to here.
    low, high = np.maximum(starts[text], place - 3 * period + 1), place.copy()
    while (low < high).any():
        middle = (low + high) // 2
        reaches = common(middle, middle + period) >= place - middle
        low, high = np.where(reaches, low, np.minimum(middle + 1, high)), np.where(reaches, middle, high)
    begins = (high == starts[text]) | (words[high - 1] != words[high - 1 + period])
    length = place - high + common(place, place + period) + period
    whole = begins & (length >= np.maximum(MIN_WORDS, REPEATS * period))
    text, start, length, period = text[whole], high[whole], length[whole], period[whole]
    # The same stretch also repeats by multiples of its period.
    order = np.lexsort((period, length, start))
    text, start, length, period = (x[order] for x in (text, start, length, period))
    new = np.append(True, (np.diff(start) > 0) | (np.diff(length) > 0))[: len(start)]
    text, start, length, period = (x[new] for x in (text, start, length, period))
    order = np.lexsort((period, start))
    text, start, length, period = (x[order] for x in (text, start, length, period))
    return chosen[text], start - starts[text], length, period


_FOUND = "struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"


def _find(column: pa.Array) -> pa.Array:
    counts, fields, collapsed = [np.zeros(1, np.int64)], [], []
    for data, offsets in text_blocks(column):
        starts, ends, words = word_spans(data, offsets, WHITE)
        text, start, length, period = find_runs(span_hashes(data, starts, ends), words)
        # Words after the first period of a run, by steps up and down.
        steps = np.zeros(len(starts) + 1, np.int64)
        np.add.at(steps, words[text] + start + period, 1)
        np.add.at(steps, words[text] + start + length, -1)
        dropped = np.cumsum(steps[:-1]) > 0
        have = set(text.tolist())
        for k, own in enumerate(text_bytes(data, offsets)):
            left = own.split()
            if k in have:
                left = [w for w, gone in zip(left, dropped[words[k] : words[k + 1]].tolist()) if not gone]
            collapsed.append(b" ".join(left))
        counts.append(np.bincount(text, minlength=len(offsets) - 1))
        fields.append(np.stack([start, length, period]))
    start, length, period = np.concatenate([np.zeros((3, 0), np.int64), *fields], axis=1)
    runs = pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], names=["start", "length", "period"])
    bounds = pa.array(np.cumsum(np.concatenate(counts)).astype(np.int32))
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(bounds, runs), pa.array(collapsed, pa.binary()).cast(pa.string())], names=["runs", "collapsed"]
    )


def periodic_runs(text: Column) -> Column:
    """A struct for each text: its runs, and its words without the repeats.

    runs holds start (number of the first word, from 0), length and period in words, by
    start and period. A run is at least four periods and six words long; no neighbouring
    word extends it. collapsed has the words, joined by one space, that no run contains
    after its first period. A null text has no words.
    """
    return F.arrow_udf(_find, _FOUND).asNondeterministic()(text)


def strongest_run(runs: Column) -> Column:
    """The run with the most periods in its length, of equal ones the first; null without runs."""
    stronger = lambda a, b: F.when(b.length * a.period > a.length * b.period, b).otherwise(a)
    return F.reduce(runs, F.try_element_at(runs, F.lit(1)), stronger)

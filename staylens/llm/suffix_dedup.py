"""Removing repeated 100-byte passages with suffix arrays.

Each shard of pieces (see repeats) is one byte sequence. Its suffix array brings
equal passages together, common prefixes tell where groups of equal passages begin
and end, and all members of a group but the earliest are repeats. Shards are made so
that equal passages meet in the same one. Very long shards are sorted in parts of
bounded size, and each part's passages are then sought in the earlier parts by
binary search.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.documents import with_text
from staylens.llm.repeats import Windows, repeated_spans, without_spans
from staylens.llm.suffixes import common_prefixes, suffix_array
from staylens.llm.texts import run_hashes

PASSAGE = Windows(width=100, gram=20, words=False)
# Bytes that are sorted at once.
PART_BYTES = 2 << 20


def _earliest(codes: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The earliest position of each distinct passage, and all others."""
    order, _ = suffix_array(codes, depth=width)
    group = np.cumsum(common_prefixes(codes, order) < width)
    room = np.repeat(starts[1:] - 1, np.diff(starts))
    whole = order + width <= room[order]
    order, group = order[whole], group[whole]
    if not len(order):
        return order, order
    least = np.minimum.reduceat(order, np.flatnonzero(np.append(True, group[1:] != group[:-1])))
    return least, np.setdiff1d(order, least, assume_unique=True)


def match_passages(contents: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(piece, first, last) of the passages that occur earlier among the pieces."""
    # One sequence: bytes moved up by one, and a 0 after each piece.
    starts = np.cumsum([0, *(len(c) + 1 for c in contents)])
    codes = np.frombuffer(b"\0".join([*contents, b""]), np.uint8).astype(np.int16) + 1
    codes[starts[1:] - 1] = 0
    cuts = [0]
    while cuts[-1] < len(contents):
        cuts.append(max(cuts[-1] + 1, int(np.searchsorted(starts, starts[cuts[-1]] + PART_BYTES, "right")) - 1))
    found, parts = [], []
    for a, b in zip(cuts[:-1], cuts[1:]):
        least, repeats = _earliest(codes[starts[a] : starts[b]], starts[a : b + 1] - starts[a], width)
        least, repeats = least + starts[a], repeats + starts[a]
        found.append(repeats)
        if len(cuts) > 2:
            keys = run_hashes(codes[starts[a] : starts[b]], width)[least - starts[a]]
            order = np.argsort(keys)
            keys, least = keys[order], least[order]
            for other, place in parts:
                at = np.minimum(np.searchsorted(other, keys), max(0, len(other) - 1))
                same = np.flatnonzero(other[at] == keys) if len(other) else at[:0]
                for k in range(width):
                    same = same[codes[least[same] + k] == codes[place[at[same]] + k]]
                found.append(least[same])
            parts.append((keys, least))
    repeats = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
    piece = np.searchsorted(starts, repeats, "right") - 1
    # Neighbouring passages make one span.
    new = np.append(True, (np.diff(repeats) > 1) | (np.diff(piece) > 0))[: len(repeats)]
    end = np.append(new[1:], True)[: len(repeats)]
    return piece[new], (repeats - starts[piece])[new], (repeats - starts[piece])[end] + width


def repeated_passages(docs: DataFrame) -> DataFrame:
    """doc_id, text, and what is left of each text without bytes in 100-byte passages that start earlier.

    The columns are n_units (bytes), n_removed, n_spans and kept (binary). "Earlier"
    is in a smaller doc_id or at a smaller start in the same one, and is judged on the
    whole input, not on what is left of it. Null and empty texts are empty; equal rows
    are one document.
    """
    found = repeated_spans(docs.select("doc_id", "text"), PASSAGE, match_passages)
    return found.select("own.doc_id", "text", without_spans(F.col("text"), F.col("spans"), words=False).alias("r")).select("doc_id", "text", "r.*")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """The documents without 100-byte passages that start earlier, with their own columns.

    Other texts stay as they are. A character that a passage's end cuts through goes
    too. Documents of which nothing is left are dropped. n_chars, where present, is
    brought up to date.
    """
    found = repeated_spans(docs, PASSAGE, match_passages)
    cut = F.when(F.col("spans").isNotNull(), without_spans(F.col("text"), F.col("spans"), words=False, characters=True))
    cut = found.select(F.col("own").withField("text", F.col("text")).alias("own"), cut.alias("r"))
    cut = cut.select("own", F.coalesce(F.col("r.n_removed") > 0, F.lit(False)).alias("changed"), F.col("r.kept").cast("string").alias("rest"))
    return with_text(cut.filter("not changed or rest <> ''"), docs, F.col("changed"), F.col("rest"))

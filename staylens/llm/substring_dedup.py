"""Removing repeated 20-word passages by relative Lempel-Ziv parsing.

A shard of pieces (see repeats) is its own reference block: an index gives the
earliest place of every 20-word run in it. All runs are looked up at once; neighbouring
runs that copy from the same source form one factor, which so goes on for as long as the
words at both places agree. Runs across the boundary of two factors are looked up like
all others. Pieces that are equal as a whole have been recognised before by a digest.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.repeats import Windows, repeated_spans, without_spans
from staylens.llm.texts import run_hashes

PASSAGE = Windows(width=20, gram=5, words=True)


def factorize(codes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the factors of width codes or more that also start earlier in the sequence.

    Code 0 stands between pieces and is in no factor.
    """
    if len(codes) < width:
        return np.zeros((2, 0), np.int64)
    hashes = run_hashes(codes, width)
    _, first, at = np.unique(hashes, return_index=True, return_inverse=True)
    source = first[at]
    between = np.cumsum(np.append(0, codes == 0))
    place = np.flatnonzero((source < np.arange(len(source))) & (between[width:] == between[:-width]))
    # Equal hashes are not enough.
    for k in range(width):
        place = place[codes[place + k] == codes[source[place] + k]]
    # A factor copies from one place as long as source and target move on together.
    shift = place - source[place]
    new = np.append(True, (np.diff(place) > 1) | (np.diff(shift) != 0))[: len(place)]
    end = np.append(new[1:], True)[: len(place)]
    return place[new], place[end] + width


def match_passages(contents: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(piece, first, last) of the word spans that occur earlier among the pieces."""
    words = [c.split() for c in contents]
    names: dict[bytes, int] = {}
    flat = [names.setdefault(w, len(names) + 1) for own in words for w in (*own, b"")]
    starts = np.cumsum([0, *(len(own) + 1 for own in words)])
    codes = np.array(flat, np.int64)
    codes[starts[1:] - 1] = 0
    first, last = factorize(codes, width)
    piece = np.searchsorted(starts, first, "right") - 1
    return piece, first - starts[piece], last - starts[piece]


def repeated_passages(docs: DataFrame) -> DataFrame:
    """doc_id, text, and what is left of each text without words in 20-word passages that start earlier.

    The columns are n_units (words), n_removed, n_spans and kept (binary; the words
    left, joined by one space). "Earlier" is in a smaller doc_id or at a smaller start
    in the same one, and is judged on the whole input. Null and empty texts have no
    words; equal rows are one document.
    """
    found = repeated_spans(docs.select("doc_id", "text"), PASSAGE, match_passages)
    return found.select("own.doc_id", "text", without_spans(F.col("text"), F.col("spans"), words=True).alias("r")).select("doc_id", "text", "r.*")

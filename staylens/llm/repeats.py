"""Passages that occur more than once in a corpus, exactly and at any offset.

A passage is a window of a fixed number of units (bytes or words). Comparing every
window with every other is out of the question, and so is shuffling all windows.
Instead each window names one short gram inside it as its anchor: the one with the
smallest hash. Equal windows have equal anchors, and neighbouring windows mostly
share one, so a text falls into pieces of windows with a common anchor.

1. Anchors that occur once in the corpus are dropped; their windows are unique.
2. The other pieces are cut out of the texts. Of pieces with equal content only a
   task's first goes on; the windows of its copies all start earlier elsewhere.
3. An anchor with very many different pieces would fill one shard. Its pieces fall into
   single windows, each of which goes to a shard by a digest of the whole window.
4. Pieces meet in shards by their anchor. A matcher compares the windows within a
   shard and returns the spans that start earlier in another place.

Hashes only decide where pieces meet and which pieces are copies (128 bits); windows
are compared by their content. "Earlier" means a smaller doc_id, or the same doc_id
and a smaller start; a null doc_id comes first. Of different texts with one doc_id, one
counts as the earlier where they share a passage at the same start.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.config import ensure_checkpoint_dir
from staylens.llm.texts import WHITE, byte_run_hashes, mix, run_hashes, span_hashes, text_blocks, text_bytes, word_spans

# Units in a shard, on average.
SHARD_UNITS = 1_000_000
# Different pieces that may meet by one anchor, counted in each block of texts.
CROWD = 50_000
_DIGEST_BYTES = 16
BLOCK_BYTES = 1 << 20
# Anchors are sought in smaller blocks, which stay in the processor's cache.
ANCHOR_BLOCK_BYTES = 1 << 18
_UPPER = np.uint64(0xFFFFFFFF00000000)
_NO_ID = -(1 << 63)
# Spark's setting that removes a query's shuffle files when it ends.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A piece's start and number of windows travel as start * _SPAN + windows.
_SPAN = 1 << 16


@dataclass(frozen=True)
class Windows:
    """What a window is: so many bytes or words, and how long its anchor gram is."""

    width: int
    gram: int
    words: bool

    def codes(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A code for each unit, and the unit offsets of the texts."""
        if not self.words:
            return data, offsets
        starts, ends, words = word_spans(data, offsets, WHITE)
        return span_hashes(data, starts, ends), words

    def grams(self, codes: np.ndarray) -> np.ndarray:
        """A hash of every gram; grams of bytes are at least eight long."""
        return run_hashes(codes, self.gram) if self.words else byte_run_hashes(codes, self.gram)


def anchored_pieces(codes: np.ndarray, offsets: np.ndarray, windows: Windows) -> tuple[np.ndarray, ...]:
    """(anchor hash, first window, number of windows, hash of both ends) of each piece, in order."""
    n = len(codes) - windows.width + 1
    if n < 1:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    grams = windows.grams(codes)
    # Smallest gram of every window by doubling: half of its hash, then its place, so that the leftmost of equal ones wins.
    least, size, span = grams & _UPPER | np.arange(len(grams), dtype=np.uint64), 1, windows.width - windows.gram + 1
    while size < span:
        step = min(size, span - size)
        least = np.minimum(least[step:], least[:-step])
        size += step
    at = (least & ~_UPPER).astype(np.int64)
    ends = np.repeat(offsets[1:], np.diff(offsets))[:n]
    valid = np.arange(n) + windows.width <= ends
    first = valid & np.append(True, ~valid[:-1] | (at[1:] != at[:-1]))
    starts = np.flatnonzero(first)
    counts = np.add.reduceat(valid.astype(np.int64), starts) if len(starts) else starts
    anchors = grams[at[starts]]
    ends = mix(grams[starts] ^ anchors) ^ grams[starts + counts - 1 + windows.width - windows.gram]
    return anchors, starts, counts, mix(ends + counts.astype(np.uint64))


def _find_pieces(windows: Windows) -> Callable:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for data, offsets in text_blocks(batch["text"], ANCHOR_BLOCK_BYTES):
                codes, units = windows.codes(data, offsets)
                anchors, starts, counts, ends = anchored_pieces(codes, units, windows)
                fresh = np.zeros(len(starts), np.int64)
                fresh[np.unique(ends, return_index=True)[1]] = 1
                text = np.searchsorted(units, starts, "right") - 1
                own = batch.select(["id", "copy"]).take(pa.array(text + done))
                span = (starts - units[text]) * _SPAN + counts
                columns = [*own.columns, pa.array(anchors.view(np.int64)), pa.array(span), pa.array(fresh)]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "copy", "anchor", "span", "fresh"])
                done += len(offsets) - 1

    return find


def _parts(pieces: list[dict], shards: int) -> Iterator[tuple[int, int, int, bool]]:
    """(first window, number of windows, shard, crowded) of a text's pieces, in order; those of crowded anchors window by window."""
    for piece in sorted(pieces, key=itemgetter("span")):
        start, count = divmod(piece["span"], _SPAN)
        if piece["crowded"]:
            yield from ((start + k, 1, 0, True) for k in range(count))
        else:
            yield start, count, piece["anchor"] % shards, False


def _cut_pieces(windows: Windows, shards: int) -> Callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        earliest: dict[bytes, tuple[int, int]] = {}
        for batch in batches:
            ids, copies = (batch[c].to_pylist() for c in ("id", "copy"))
            done = 0
            for data, offsets in text_blocks(batch["text"], BLOCK_BYTES):
                rows = []
                spans = batch["spans"].slice(done, len(offsets) - 1).to_pylist()
                for k, (text, own) in enumerate(zip(text_bytes(data, offsets), spans), done):
                    units, known = text.split() if windows.words else text, False
                    for start, count, shard, crowded in _parts(own, shards):
                        last = start + count + windows.width - 1
                        content = b" ".join(units[start:last]) if windows.words else units[start:last]
                        # A copy of an earlier piece of this task needs no more search; any shard can pass it on.
                        digest = hashlib.blake2b(content, digest_size=_DIGEST_BYTES).digest()
                        if earliest.setdefault(digest, (ids[k], start)) < (ids[k], start):
                            if known and start <= rows[-1][3]:
                                rows[-1] = (*rows[-1][:3], last, *rows[-1][4:])
                                continue
                            shard, content = (ids[k] + start) % shards, None
                        else:
                            earliest[digest] = ids[k], start
                            if crowded:
                                shard, content = int.from_bytes(digest[:7]) % shards, digest
                        known = content is None
                        rows.append((ids[k], copies[k], start, last, shard, content))
                if rows:
                    kinds = [pa.int64()] * 5 + [pa.binary()]
                    yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*rows), kinds)], names=["id", "copy", "first", "last", "shard", "content"])
                done += len(offsets) - 1

    return cut


def _match(windows: Windows, matcher: Callable) -> Callable:
    def match(group: pd.DataFrame) -> pd.DataFrame:
        known = group["content"].isna()
        new = group[~known].sort_values(["id", "first", "copy"], kind="stable").drop_duplicates(["id", "first", "copy"])
        # Copies from different tasks: all but the first lie in windows that start earlier.
        copied = new["content"].duplicated()
        # Of single windows only the digest is here, which has told all there is to know.
        copies, new = new.loc[copied, ["id", "copy", "first", "last"]], new[~copied & (new["content"].str.len() > _DIGEST_BYTES)]
        piece, first, last = matcher(new["content"].tolist(), windows.width)
        start = new["first"].to_numpy()[piece]
        found = new[["id", "copy"]].iloc[piece].assign(first=start + first, last=start + last)
        return pd.concat([group.loc[known, ["id", "copy", "first", "last"]], copies, found])

    return match


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries built and run inside leave no shuffle files behind."""
    before = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP, before)


def _repeated_pieces(pieces: DataFrame) -> DataFrame:
    """The pieces of each text whose anchors occur more than once; crowded marks anchors of very many different pieces."""
    counts = pieces.groupBy("anchor").agg(F.count("*").alias("n"), F.sum("fresh").alias("fresh")).filter("n > 1")
    # Joined by a hash of the anchor, both sides are shuffled for the join, and Spark can split an anchor that fills a partition.
    repeated = counts.select(F.xxhash64("anchor").alias("key"), (F.col("fresh") > CROWD).alias("crowded"))
    found = pieces.select("id", "copy", "anchor", "span", F.xxhash64("anchor").alias("key")).join(repeated, "key")
    return found.groupBy("id", "copy").agg(F.collect_set(F.struct("anchor", "span", "crowded")).alias("spans"))


def repeated_spans(docs: DataFrame, windows: Windows, matcher: Callable) -> DataFrame:
    """Texts with their unit spans (first, last) that lie in windows starting earlier elsewhere.

    docs needs doc_id and text. Returns own, a struct of the other columns; text; and
    spans, an array that is null for texts without repeats; spans may overlap. One row
    per input row; equal rows are one document. matcher(contents, width) gets the distinct pieces of a shard in
    their order and returns (piece, first, last) of the repeated spans within pieces.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    # The checksum tells different texts with the same doc_id apart.
    texts = docs.select(
        F.coalesce("doc_id", F.lit(_NO_ID)).cast("long").alias("id"),
        F.xxhash64("text").bitwiseAND(F.lit((1 << 24) - 1)).alias("copy"),
        F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("own"),
        "text",
    )
    with _shuffles_removed(docs.sparkSession):
        pieces = texts.select("id", "copy", "text").mapInArrow(_find_pieces(windows), "id long, copy long, anchor long, span long, fresh long")
        spans = _repeated_pieces(pieces).checkpoint()
    units = spans.select(F.explode("spans").alias("s")).agg(F.sum(F.col("s.span") % _SPAN + windows.width)).first()[0] or 0
    shards = -(-units // SHARD_UNITS) or 1

    # All columns of texts go along, so that this join and the last one share one shuffle of the texts.
    cut = texts.join(spans, ["id", "copy"]).mapInArrow(
        _cut_pieces(windows, shards), "id long, copy long, first long, last long, shard long, content binary"
    )
    found = cut.groupBy("shard").applyInPandas(_match(windows, matcher), "id long, copy long, first long, last long")
    found = found.groupBy("id", "copy").agg(F.collect_list(F.struct("first", "last")).alias("found"))
    return texts.join(found, ["id", "copy"], "left").select("own", "text", F.col("found").alias("spans"))


_REMOVED = "struct<n_units:bigint,n_removed:bigint,n_spans:bigint,kept:binary>"


def without_spans(text: Column, spans: Column, words: bool, characters: bool = False) -> Column:
    """A struct: units of the text, how many of them lie in spans, in how many runs, and what is left.

    kept is the rest as UTF-8 bytes; words are joined by one space. Null counts as empty.
    With characters, bytes of characters that a span cuts through are left out of kept.
    """

    def remove(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows, done = [], 0
        for data, offsets in text_blocks(texts, BLOCK_BYTES):
            own = spans.slice(done, len(offsets) - 1).to_pylist()
            for text, found in zip(text_bytes(data, offsets), own):
                units = text.split() if words else text
                kept, end, removed, n = [], 0, 0, 0
                for first, last in sorted((s["first"], s["last"]) for s in found or ()):
                    if first > end or not n:
                        kept.append(units[end:first])
                        n, removed, end = n + 1, removed + last - first, last
                    elif last > end:
                        removed, end = removed + last - end, last
                kept.append(units[end:])
                if characters:
                    kept = [part.decode(errors="ignore").encode() for part in kept]
                rest = b" ".join(w for part in kept for w in part) if words else b"".join(kept)
                rows.append((len(units), removed, n, rest))
            done += len(offsets) - 1
        columns = list(zip(*rows)) or [()] * 4
        return pa.StructArray.from_arrays(
            [*(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())], names=["n_units", "n_removed", "n_spans", "kept"]
        )

    return F.arrow_udf(remove, _REMOVED).asNondeterministic()(text, spans)

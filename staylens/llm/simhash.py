"""Near-duplicate documents by SimHash and vantage-point trees.

A document's fingerprint has 64 bits; near copies differ in a few. Equal
fingerprints are folded first. The others have to be searched for pairs within a
small Hamming distance.

If two fingerprints differ in at most three bits, one of their halves differs in at
most one. So each half gets a vantage-point tree, fitted on a bounded sample, whose
leaves are the shards: at each node the distance to a vantage point decides the
side. By the triangle inequality, a neighbour can only be on the other side if the
distance lies within one of the node's boundary, and such fingerprints visit both
sides. Within a shard, further trees over all 64 bits prune with the full distance
before distances are computed. A shard returns a spanning forest of its links, not
all pairs, so large groups of near copies stay small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.config import ensure_checkpoint_dir
from staylens.llm.components import connected_components
from staylens.llm.documents import own_columns
from staylens.llm.texts import text_blocks, text_bytes

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42

# Fingerprints that the shards' tree is fitted on; all of them are searched.
TREE_SAMPLE = 50_000
SHARD_SIZE = 30_000
# Below this many comparisons a tree node is not worth splitting.
LEAF_PAIRS = 1 << 18
_LOW = np.uint64(0xFFFFFFFF)


def fingerprint(text: bytes) -> int:
    """The majority, bit by bit, of the XXH64 hashes of a text's 3-word shingles; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    last = min(SHINGLE_WORDS, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts, ends[last:].tolist())], ">u8")
    counts = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        counts += np.unpackbits(hashes[k : k + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def _fingerprints(column: pa.Array) -> pa.Array:
    found = [fingerprint(t) for data, offsets in text_blocks(column) for t in text_bytes(data, offsets)]
    return pa.array(np.array(found, np.uint64).view(np.int64))


def simhash(text: Column) -> Column:
    """The fingerprint of each whole text as a signed 64-bit number; null counts as empty.

    A-Z are lower-cased, words are separated by ASCII white space, shingles are joined
    by one space, and texts of fewer than three words are one shingle.
    """
    return F.arrow_udf(_fingerprints, "bigint").asNondeterministic()(text)


def distance(x: np.ndarray, y: np.ndarray | np.uint64) -> np.ndarray:
    return np.bitwise_count(x ^ y).astype(np.int16)


class ShardTree:
    """A vantage-point tree over 32-bit halves; its leaves are numbered shards."""

    def __init__(self, sample: np.ndarray, leaves: int):
        self.nodes: list[tuple] = []
        self.leaves = 0
        self._grow(sample, leaves)

    def _grow(self, points: np.ndarray, leaves: int) -> int:
        at = len(self.nodes)
        self.nodes.append(None)
        vantage = points[len(points) // 2] if len(points) else np.uint64(0)
        away = distance(points, vantage)
        border = int(np.median(away)) if len(points) else 0
        near = away <= border
        if leaves < 2 or near.all():
            self.nodes[at] = (None, self.leaves, 0, 0)
            self.leaves += 1
        else:
            self.nodes[at] = (vantage, border, self._grow(points[near], leaves // 2), self._grow(points[~near], leaves - leaves // 2))
        return at

    def route(self, points: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray]]:
        """(shard, indices): where each point's neighbours within reach can be."""
        stack = [(0, np.arange(len(points)))]
        while stack:
            at, own = stack.pop()
            vantage, border, near, far = self.nodes[at]
            if vantage is None:
                yield border, own
                continue
            away = distance(points[own], vantage)
            stack.append((near, own[away - reach <= border]))
            stack.append((far, own[away + reach > border]))


class Forest:
    """Keeps one link for each two groups that a pair joins."""

    def __init__(self, n: int):
        self.parent = np.arange(n)
        self.links: list[tuple[int, int]] = []

    def root(self, k: int) -> int:
        while self.parent[k] != k:
            self.parent[k] = self.parent[self.parent[k]]
            k = self.parent[k]
        return k

    def join(self, x: np.ndarray, y: np.ndarray) -> None:
        """Pairs that are already joined are passed over at once."""
        while len(x):
            while (up := self.parent[self.parent] != self.parent).any():
                self.parent[up] = self.parent[self.parent[up]]
            apart = self.parent[x] != self.parent[y]
            x, y = x[apart], y[apart]
            for a, b in zip(x[:1000].tolist(), y[:1000].tolist()):
                p, q = self.root(a), self.root(b)
                if p != q:
                    self.parent[max(p, q)] = min(p, q)
                    self.links.append((a, b))
            x, y = x[1000:], y[1000:]


def near_links(points: np.ndarray, reach: int = MAX_DISTANCE) -> list[tuple[int, int]]:
    """Links that join exactly the points that chains of pairs within reach join."""
    forest = Forest(len(points))
    stack = [(np.arange(len(points)), np.arange(len(points)), 0)]
    while stack:
        own, visitors, failed = stack.pop()
        if len(own) * len(visitors) > LEAF_PAIRS and failed < 3:
            vantage = points[own[len(own) * (failed + 1) // 5]]
            away, from_visitor = distance(points[own], vantage), distance(points[visitors], vantage)
            border = int(np.median(away))
            near = away <= border
            sides = [(own[near], visitors[from_visitor <= border + reach]), (own[~near], visitors[from_visitor > border - reach])]
            work = sum(len(a) * len(b) for a, b in sides)
            if work < 0.9 * len(own) * len(visitors):
                stack += [(a, b, 0) for a, b in sides]
            else:
                stack.append((own, visitors, failed + 1))
            continue
        rows = max(1, LEAF_PAIRS // max(1, len(visitors)))
        for k in range(0, len(own), rows):
            x, y = np.nonzero(np.bitwise_count(points[own[k : k + rows], None] ^ points[visitors]) <= reach)
            a, b = own[k + x], visitors[y]
            forest.join(a[a < b], b[a < b])
    return forest.links


def _search(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
    points = np.unique(group["code"].to_numpy().view(np.uint64))
    links = np.array(near_links(points), np.int64).reshape(-1, 2)
    return pd.DataFrame({"a": points[links[:, 0]].view(np.int64), "b": points[links[:, 1]].view(np.int64)})


def link_fingerprints(codes: DataFrame) -> DataFrame:
    """Links (a, b) between distinct fingerprints (column code) that join all within three bits."""
    count = codes.count()
    sample = codes.orderBy(F.xxhash64("code")).limit(TREE_SAMPLE).toPandas()["code"].to_numpy().view(np.uint64)
    leaves = -(-count // SHARD_SIZE)
    trees = [ShardTree(half, leaves) for half in (sample >> np.uint64(32), sample & _LOW)]
    reach = MAX_DISTANCE // 2

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch["code"].to_numpy().view(np.uint64)
            first = 0
            for tree, half in zip(trees, (points >> np.uint64(32), points & _LOW)):
                for shard, own in tree.route(half, reach):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(own), first + shard, np.int64)), pa.array(points[own].view(np.int64))], names=["shard", "code"]
                    )
                first += tree.leaves

    return codes.mapInArrow(route, "shard long, code long").groupBy("shard").applyInPandas(_search, "a long, b long")


def _groups(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The root of every fingerprint (code), and the smallest value of the column first under each root."""
    groups = rows.groupBy("code").agg(F.min("first").alias("first")).checkpoint()
    joined = connected_components(link_fingerprints(groups.select("code")))
    member = groups.join(joined.withColumnRenamed("node", "code"), "code", "left").withColumn("root", F.coalesce("component", "code"))
    return member, member.groupBy("root").agg(F.min("first").alias("least"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every document.

    Documents whose fingerprints differ in at most three bits are linked; the
    component is the smallest doc_id reachable. Null and empty texts have
    fingerprint 0 and are linked like others. One row per input row; a row with a
    null doc_id takes part, and names no component.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select("doc_id", simhash(F.col("text")).alias("code")).checkpoint()
    member, smallest = _groups(rows.withColumnRenamed("doc_id", "first"))
    named = member.join(smallest, "root").select("code", F.col("least").alias("component_id"))
    return rows.join(named, "code").select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies, the one with the smallest doc_id.

    A row without a doc_id stays only if its whole group has none. Different texts with
    one doc_id are documents of their own.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    # 128 bits name a row by its doc_id and text; rows equal in both are copies.
    keys = F.xxhash64("doc_id", "text").alias("a"), F.xxhash64(F.lit(1), "text", "doc_id").alias("b")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *keys)
    _, smallest = _groups(docs.select(order.alias("first"), simhash(F.col("text")).alias("code")))
    # The join has put equal keys together, so dropping copies needs no further shuffle.
    keyed = docs.select(own_columns(docs), *keys)
    kept = keyed.join(smallest.select("least.a", "least.b"), ["a", "b"], "left_semi").dropDuplicates(["a", "b"])
    return kept.select("own.*")

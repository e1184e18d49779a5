"""Byte-level BPE encoding by proposal and check, and decoding.

Merging a word pair by pair is slow in Python. Instead, each distinct word is first
cut greedily into the longest tokens that fit. A cut is the true encoding exactly
when no merge would ever have joined bytes across one of its token borders. That
test needs only the two tokens at a border, so all borders of all new words are
tested at once in numpy. Words that fail are merged exactly. Workers remember the
words they have seen.
"""

from __future__ import annotations

import heapq
import json
import re
from array import array
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from staylens.llm.texts import text_blocks, text_bytes

# Memory for the words that a worker remembers; beyond that it starts afresh. A word takes its letters, its ids and so much more.
REMEMBERED_BYTES = 32 << 20
_WORD_BYTES = 200
# Longer words keep their merges in a heap.
SHORT_WORD = 60
BLOCK_BYTES = 1 << 20

# Unicode white space, which differs from what Python's \s takes.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
# A run without white space and the one space before it, or white space.
_CHUNK = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
# The split pattern that belongs to the vocabulary.
_WORD = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
_NEVER = np.iinfo(np.int64).max


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class ByteBPE:
    """A tokenizer read from the JSON text of a byte-level BPE file."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        letters = _byte_letters()
        spell = lambda token: bytes(letters[c] for c in token)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in merges]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = max(chain(vocab.values(), self.special.values())) + 1
        self.spelling = [b""] * self.size
        for token, i in vocab.items():
            self.spelling[i] = spell(token)
        for token, i in self.special.items():
            self.spelling[i] = token.encode()
        self.single = [vocab[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])]

        pairs = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in merges], np.int64).reshape(-1, 3)
        keys = pairs[:, 0] * self.size + pairs[:, 1]
        self.ranks = {key: rank for rank, key in enumerate(keys.tolist())}
        self.joined = pairs[:, 2].tolist()
        self._by_key = np.argsort(keys)
        self._keys = keys[self._by_key]
        # The merge that makes a token, and its two parts; single bytes are there from the start.
        self.made = np.full(self.size, -1, np.int64)
        self.first, self.second = np.arange(self.size), np.arange(self.size)
        self.made[pairs[:, 2]], self.first[pairs[:, 2]], self.second[pairs[:, 2]] = np.arange(len(pairs)), pairs[:, 0], pairs[:, 1]

        stable = np.ones(self.size, dtype=bool)
        stable[pairs[:, 2]] = self.apart(pairs[:, 0], pairs[:, 1], np.arange(len(pairs)))
        for a, b, c in pairs.tolist():
            stable[c] &= stable[a] & stable[b]
        # Tokens that encode to themselves; only these are proposed.
        self.known = {self.spelling[i]: i for i in vocab.values() if stable[i]}
        # Lengths of the tokens that start with the same four bytes, longest first.
        lengths: dict[bytes, set[int]] = {}
        for token in self.known:
            lengths.setdefault(token[:4], {1, 2, 3}).add(len(token))
        self.lengths = {start: sorted(sizes, reverse=True) for start, sizes in lengths.items()}
        self._special = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        # Token ids as 32-bit numbers, by word or by words without white space between them.
        self.words: dict[str, bytes] = {}
        self.remembered = 0

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._by_key[at], _NEVER)

    def apart(self, left: np.ndarray, right: np.ndarray, until: np.ndarray | int = _NEVER) -> np.ndarray:
        """Whether no merge before `until` joins the bytes of two neighbouring tokens.

        Looks back in time: the token of the two that was made last is replaced by
        its part at the border, until both are single bytes. At each moment a merge
        of the two border tokens must come later than the merge that ended the
        moment. Equal merges run from left to right.
        """
        result = np.ones(len(left), dtype=bool)
        live = np.arange(len(left))
        x, y = left.copy(), right.copy()
        end_x = np.broadcast_to(np.asarray(until, np.int64), left.shape).copy()
        end_y = np.full(len(left), _NEVER)
        while len(live):
            rank = self._rank(x, y)
            joined = (rank < end_x) & (rank <= end_y) & (rank < _NEVER)
            result[live[joined]] = False
            go = ~joined & (np.maximum(self.made[x], self.made[y]) >= 0)
            live, x, y, end_x, end_y = live[go], x[go], y[go], end_x[go], end_y[go]
            back = self.made[x] > self.made[y]
            end_x, end_y = np.where(back, self.made[x], end_x), np.where(back, end_y, self.made[y])
            x, y = np.where(back, self.second[x], x), np.where(back, y, self.first[y])
        return result

    def propose(self, word: bytes) -> list[int]:
        """The longest token at each place, from left to right."""
        found, at = [], 0
        while at < len(word):
            for size in self.lengths.get(word[at : at + 4], (3, 2, 1)):
                if at + size <= len(word) and (token := self.known.get(word[at : at + size])) is not None:
                    break
            found.append(token)
            at += size
        return found

    def merge(self, word: bytes) -> list[int]:
        """The encoding by merges in order of rank, then from left to right."""
        if len(word) > SHORT_WORD:
            return self._merge_long(word)
        tokens, size, find = [self.single[b] for b in word], self.size, self.ranks.get
        ranks = [find(a * size + b, _NEVER) for a, b in zip(tokens, tokens[1:])]
        while ranks and (rank := min(ranks)) < _NEVER:
            k = ranks.index(rank)
            tokens[k] = self.joined[rank]
            del tokens[k + 1], ranks[k]
            if k:
                ranks[k - 1] = find(tokens[k - 1] * size + tokens[k], _NEVER)
            if k < len(ranks):
                ranks[k] = find(tokens[k] * size + tokens[k + 1], _NEVER)
        return tokens

    def _merge_long(self, word: bytes) -> list[int]:
        tokens = [self.single[b] for b in word]
        after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        heap: list[tuple[int, int, int]] = []

        def offer(k: int) -> None:
            if k >= 0 and after[k] < len(word):
                key = tokens[k] * self.size + tokens[after[k]]
                if key in self.ranks:
                    heapq.heappush(heap, (self.ranks[key], k, key))

        for k in range(len(word) - 1):
            offer(k)
        while heap:
            rank, k, key = heapq.heappop(heap)
            gone = after[k]
            if tokens[k] < 0 or gone >= len(word) or tokens[k] * self.size + tokens[gone] != key:
                continue
            tokens[k], tokens[gone], after[k] = self.joined[rank], -1, after[gone]
            if after[k] < len(word):
                before[after[k]] = k
            offer(before[k])
            offer(k)
        return [t for t in tokens if t >= 0]

    def learn(self, chunks: set[str]) -> None:
        """Encode runs without white space (and one space before them) and remember them."""
        letters = lambda c: c[1:].isalpha() and (c[0] == " " or c[0].isalpha())
        split = {c: [c] if letters(c) else _WORD.findall(c) for c in chunks}
        new = [w for w in set(chain.from_iterable(split.values())) if w not in self.words]
        cuts = [self.propose(w.encode()) for w in new]
        sizes = np.array([len(c) for c in cuts], np.int64)
        flat = np.fromiter(chain.from_iterable(cuts), np.int64, int(sizes.sum()))
        owner = np.repeat(np.arange(len(new)), sizes)
        border = np.flatnonzero(owner[1:] == owner[:-1])
        for k in set(owner[border[~self.apart(flat[border], flat[border + 1])]].tolist()):
            cuts[k] = self.merge(new[k].encode())
        known = {w: array("i", cut).tobytes() for w, cut in zip(new, cuts)}
        self.words.update(known)
        known.update((c, b"".join([self.words[p] for p in parts])) for c, parts in split.items() if len(parts) > 1)
        self.words.update(known)
        self.remembered += _WORD_BYTES * len(known) + sum(map(len, known)) + sum(map(len, known.values()))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text; special tokens spelt out in a text count as such."""
        if self.remembered > REMEMBERED_BYTES:
            self.words.clear()
            self.remembered = 0
        found = [self._special.findall(text) for text in texts]
        parts = [_CHUNK.findall(text) if not f else [_CHUNK.findall(x) for x in self._special.split(text)] for text, f in zip(texts, found)]
        plain = (p if f else [p] for p, f in zip(parts, found))
        self.learn({c for c in set(chain.from_iterable(chain.from_iterable(plain))) if c not in self.words})
        spell = lambda chunks: b"".join([self.words[c] for c in chunks])
        ids = []
        for p, names in zip(parts, found):
            if names:
                codes = [array("i", [self.special[n]]).tobytes() for n in names]
                data = b"".join(spell(chunks) + code for chunks, code in zip(p, [*codes, b""]))
            else:
                data = spell(p)
            ids.append(np.frombuffer(data, np.int32))
        return ids


def decode(ids: list[int], spelling: list[bytes]) -> str:
    """The text that token ids stand for; spelling has each token's bytes."""
    return b"".join(map(spelling.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def load(spec: str) -> ByteBPE:
    return ByteBPE(spec)


class BPEColumns:
    """Encoding and decoding of columns with one vocabulary, which is sent to the executors."""

    def __init__(self, spark: SparkSession, path: str):
        """path: a byte-level BPE file (JSON) that the driver can read."""
        with open(path, encoding="utf-8") as file:
            text = file.read()
        spec, spelling = map(spark.sparkContext.broadcast, (text, ByteBPE(text).spelling))

        def encode_column(column: pa.Array) -> pa.Array:
            bpe, sizes, flat = load(spec.value), [0], [np.zeros(0, np.int32)]
            for data, offsets in text_blocks(column, BLOCK_BYTES):
                ids = bpe.encode([t.decode() for t in text_bytes(data, offsets)])
                sizes += map(len, ids)
                flat.append(np.concatenate(ids))
            return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pa.array(np.concatenate(flat)))

        def decode_column(column: pa.Array) -> pa.Array:
            ids, at = column.values.to_numpy(), column.offsets.to_numpy()
            spans = zip(at[:-1], at[1:], column.is_valid().to_pylist())
            return pa.array([decode(ids[a:b].tolist(), spelling.value) if there else None for a, b, there in spans], pa.string())

        # Marked as non-deterministic so that Spark runs each once for all uses of its result.
        self._encode = F.arrow_udf(encode_column, "array<int>").asNondeterministic()
        self._decode = F.arrow_udf(decode_column, "string").asNondeterministic()

    def encode(self, text: Column) -> Column:
        """Token ids of each whole text; none for a null or empty one."""
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        """The text that ids stand for; null stays null."""
        return self._decode(ids)

"""Suffix arrays in numpy, refined group by group, and common prefixes."""

from __future__ import annotations

import numpy as np


def packed(codes: np.ndarray) -> tuple[np.ndarray, int]:
    """At each position, the next codes as one number, and how many of them fit in 62 bits; 0 stands for the end."""
    bits = (int(codes.max(initial=0)) + 1).bit_length()
    step = max(1, 62 // bits)
    following = np.concatenate([codes.astype(np.int64) + 1, np.zeros(step, np.int64)])
    key = np.zeros(len(codes), np.int64)
    for k in range(step):
        key = key << bits | following[k : k + len(codes)]
    return key, step


def suffix_array(codes: np.ndarray, depth: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Start positions of all suffixes in order, and the rank of each position.

    Larsson and Sadakane's refinement: suffixes sorted by their first h codes are
    sorted by 2h codes through the ranks h places on, and only groups that are still
    tied take part. With a depth, it stops once that many codes are compared; tied
    suffixes then share a rank and stay in text order.
    """
    n = len(codes)
    key, step = packed(codes)
    order = np.argsort(key, kind="stable")
    new = np.ones(n, dtype=bool)
    new[1:] = key[order][1:] != key[order][:-1]
    # The rank of a group is the place of its first member.
    head = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    rank = np.empty(n, np.int64)
    rank[order] = head
    while depth is None or step < depth:
        tied = np.flatnonzero(~(new & np.append(new[1:], True)))
        if not len(tied):
            break
        at, group = order[tied], head[tied]
        onward = np.where(at + step < n, rank[np.minimum(at + step, n - 1)] + 1, 0)
        key = group * (n + 1) + onward
        by_key = np.argsort(key, kind="stable")
        at, key = at[by_key], key[by_key]
        order[tied] = at
        new[tied] = np.append(True, key[1:] != key[:-1])
        head[tied] = np.maximum.accumulate(np.where(new[tied], tied, 0))
        rank[at] = head[tied]
        step *= 2
    return order, rank


def common_prefixes(codes: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each place in a suffix order, how many codes its suffix shares with the one before.

    Kasai's observation: going one position on in the text, the common prefix loses at
    most its first code. Where the neighbour in the order also moves on by one, it
    loses exactly that, if it had one; only at the other positions codes are compared.
    """
    n = len(codes)
    neighbour = np.full(n, -1)
    neighbour[order[1:]] = order[:-1]
    carried = np.zeros(n, dtype=bool)
    carried[1:] = (neighbour[:-1] >= 0) & (neighbour[1:] == neighbour[:-1] + 1) & (codes[:-1] == codes[neighbour[:-1]])
    fresh = np.flatnonzero((neighbour >= 0) & ~carried)
    length = np.zeros(n, np.int64)
    live, shared = fresh, np.zeros(len(fresh), np.int64)
    # Several codes at a time, then the few that are left one by one.
    for values, step in (packed(codes), (codes.astype(np.int64) + 1, 1)):
        values, rest = np.append(values, 0), []
        while len(live):
            same = values[np.minimum(live + shared, n)] == values[np.minimum(neighbour[live] + shared, n)]
            rest.append((live[~same], shared[~same]))
            live, shared = live[same], shared[same] + step
        live, shared = map(np.concatenate, zip(*rest)) if rest else (live, shared)
    length[live] = shared
    source = np.zeros(n, np.int64)
    source[fresh] = fresh
    source = np.maximum.accumulate(source)
    length = np.where(neighbour >= 0, length[source] - (np.arange(n) - source), 0)
    return length[order]

"""Fingerprints and groups against plain versions."""

import random
import re

import numpy as np
import xxhash

from staylens.llm import simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_groups(codes, reach):
    group = list(range(len(codes)))
    for i in range(len(codes)):
        for j in range(i):
            if (codes[i] ^ codes[j]).bit_count() <= reach and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_groups_equal_all_pairs(spark):
    random.seed(8)
    words = [random.choice("ABcdé") + str(k) for k in range(400)]
    texts = [None, "", " \t", "one", "One", "one two", "a b c", "x" * 5000, "a\x0bb\x85 c"]
    for _ in range(12):
        base = random.choices(words, k=300)
        for _ in range(6):
            texts.append(" ".join(base))
            base = [*base]
            base[random.randrange(300)] = "new"
    docs = spark.createDataFrame([(500 - k, t, "x") for k, t in enumerate(texts)] + [(None, "one", "x"), (500, None, "x")], "doc_id long, text string, code string")
    codes = [plain_fingerprint(t) for t in texts]
    groups = plain_groups(codes, 3)
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(texts) + 2
    for r in found:
        if r.doc_id is not None:
            k = 500 - r.doc_id
            assert r.fingerprint == f"{codes[k]:016x}"
            assert r.component_id == 500 - max(j for j, g in enumerate(groups) if g == groups[k])
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_sharded_search_loses_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_SIZE", 200)
    monkeypatch.setattr(simhash, "LEAF_PAIRS", 500)
    random.seed(9)
    codes = {random.getrandbits(64) for _ in range(700)}
    codes |= {c ^ sum(1 << b for b in random.sample(range(64), random.randint(1, 5))) for c in list(codes)[:500]}
    codes = sorted(codes)
    signed = np.array(codes, np.uint64).view(np.int64).tolist()
    links = simhash.link_fingerprints(spark.createDataFrame([(c,) for c in signed], "code long")).collect()
    at = {c: k for k, c in enumerate(signed)}
    group = list(range(len(codes)))
    for a, b in links:
        assert (codes[at[a]] ^ codes[at[b]]).bit_count() <= 3
        low, high = sorted((group[at[a]], group[at[b]]))
        group = [low if g == high else g for g in group]
    assert group == plain_groups(codes, 3)


def test_one_row_of_each_group_stays(spark):
    random.seed(9)
    a, b, c, d = (" ".join("w%d" % random.randrange(10**6) for _ in range(60)) for _ in range(4))
    rows = [(1, a), (1, b), (2, a), (2, a), (None, b), (None, c), (None, c), (3, d), (3, d)]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(1, a), (1, b), (0, c), (3, d)])

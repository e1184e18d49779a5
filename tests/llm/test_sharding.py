"""Shards are contiguous, gapless and balanced."""

import zlib

from staylens.llm.sharding import ROW_OVERHEAD, shard_by_bytes


def test_contiguous_balanced_shards(spark):
    texts = [None, "", "é" * 7, "same", "same"] + ["x" * (k * 37 % 101) for k in range(500)]
    rows = [(k, t, k) for k, t in enumerate(texts)] + [(3, "same", 0), (None, "no id", 1)]
    found = shard_by_bytes(spark.createDataFrame(rows, "doc_id long, text string, size long"), shards=7).collect()
    assert len(found) == len(rows)
    total, largest = sum(r["size"] for r in found), max(r["size"] for r in found)
    last = -1
    for shard in range(7):
        own = sorted((r for r in found if r.shard == shard), key=lambda r: r.slot)
        assert [r.slot for r in own] == list(range(len(own)))
        ids = [-1 if r.doc_id is None else r.doc_id for r in own]
        assert ids == sorted(ids) and ids[0] >= last
        last = ids[-1]
        assert abs(sum(r["size"] for r in own) - total / 7) <= largest
    for r in found:
        if r.doc_id is not None:
            text = (texts[r.doc_id] or "").encode()
            assert (r["size"], r.text_crc32) == (len(text) + ROW_OVERHEAD, zlib.crc32(text))


def test_one_very_long_text_and_no_rows(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b" * 100_000), (3, "c")], "doc_id long, text string")
    assert sorted((r.doc_id, r.slot) for r in shard_by_bytes(rows, shards=4).collect()) == [(1, 0), (2, 0), (3, 0)]
    assert shard_by_bytes(rows.limit(0), shards=4).count() == 0

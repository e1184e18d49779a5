"""Corpus queries: each applies one operator to whole tables of a folder."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import (
    collocations,
    decontamination,
    language_id,
    quality_classifier,
    quality_rules,
    sharding,
    simhash,
    substring_dedup,
    suffix_dedup,
    toxicity,
    url_filter,
)
from staylens.llm.bpe import BPEColumns
from staylens.llm.splits import held_out


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def url_verdicts(spark: SparkSession, sf_dir: str, host_words: Sequence[str] = url_filter.SPAM_HOST_WORDS) -> DataFrame:
    """Allow or block every page by host rules, else by the listed URLs of spam hosts.

    host_words: lower-case words that mark a host as spam; by default those of gambling and pill shops.
    """
    pages = _table(spark, sf_dir, "pages")
    return url_filter.filter_urls(pages, url_filter.spam_host_urls(pages, host_words))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure every document and keep those that pass base and fitted rules."""
    return quality_rules.judge_quality(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forty contiguous shards of nearly equal bytes."""
    placed = sharding.shard_by_bytes(_table(spark, sf_dir, "documents"), shards=40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words and items that each document shares with the benchmark."""
    hits = decontamination.benchmark_hits(F.col("text"), _table(spark, sf_dir, "benchmark"))
    found = _table(spark, sf_dir, "documents").select("doc_id", hits.alias("found")).select("doc_id", "found.*")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def token_round_trip(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them.

    tokenizer: a byte-level BPE file; by default the one in the folder TOKENIZER_DIR.
    """
    bpe = BPEColumns(spark, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = _table(spark, sf_dir, "documents").select("doc_id", bpe.encode(F.col("text")).alias("ids"))
    return encoded.select("doc_id", "ids", bpe.decode(F.col("ids")).alias("decoded")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document by code length, with the documents that no model learnt from marked."""
    docs = _table(spark, sf_dir, "documents")
    found = language_id.identify(F.col("text"), language_id.fit(docs), spark)
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), found.alias("found"))
    return scored.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document; a score of 0.3 or more counts as toxic."""
    docs = _table(spark, sf_dir, "documents")
    score = toxicity.toxicity(F.col("text"), toxicity.fit(docs, _table(spark, sf_dir, "labels")), spark)
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return simhash.near_duplicates(_table(spark, sf_dir, "documents"))


def repeated_word_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without 20-word passages that start earlier."""
    left = substring_dedup.repeated_passages(_table(spark, sf_dir, "documents"))
    return left.select("doc_id", F.col("n_units").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_byte_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without 100-byte passages that start earlier."""
    left = suffix_dedup.repeated_passages(_table(spark, sf_dir, "documents"))
    return left.select("doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose two or three words belong together most."""
    return collocations.collocations(_table(spark, sf_dir, "documents"), max_words=3, least=10, top=2000)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality of every document by learnt rules; a score of 0.3 or more counts as good.

    A fifth of the documents, by a checksum of the id, is held out from learning.
    """
    docs = _table(spark, sf_dir, "documents")
    out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    ensemble = quality_classifier.fit(docs, _table(spark, sf_dir, "labels"), out)
    scored = quality_classifier.quality_scores(docs, ensemble)
    return scored.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))

"""From raw documents to token ids, in five stages.

Documents of poor quality go first, then near copies, then passages that occur
again and again, then passages of the benchmark; what is left is encoded. Each stage
takes the documents that the one before has kept and returns a table of the same
columns; the last adds the token ids.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.config import storage_root
from staylens.llm import decontamination, quality_rules, simhash, suffix_dedup
from staylens.llm.bpe import BPEColumns
from staylens.llm.documents import free_name, own_columns
from staylens.sources.store import TableStore


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base rules and the cutoffs fitted on the labels."""
    return quality_rules.keep_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are at most three bits apart."""
    return simhash.keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without 100-byte passages that start earlier in the corpus."""
    return suffix_dedup.remove_repeats(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without ten-word passages of the benchmark."""
    return decontamination.remove_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their token ids, and whether these decode to the very text.

    The new columns are token_ids, n_tokens and decodes, with an underscore added to a
    name that the documents have already.
    """
    bpe = BPEColumns(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = docs.select(own_columns(docs), bpe.encode(F.col("text")).alias("ids"))
    same = F.coalesce("own.text", F.lit("")) == bpe.decode(F.col("ids"))
    new = {"token_ids": F.col("ids"), "n_tokens": F.size("ids"), "decodes": same}
    return encoded.select("own.*", *(column.alias(free_name(docs, name)) for name, column in new.items()))


STAGES = [
    ("quality rules", drop_poor_quality),
    ("near-duplicate documents", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", cut_benchmark_passages),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's table is stored and read again.

    The tables go to a new folder in the shared storage for each run. A stage's table is
    removed once the next one is stored; the last one stays.
    """
    store = TableStore(spark, f"{storage_root(spark)}/corpus/{uuid.uuid4().hex}")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = store.write_intermediate(stage(spark, docs, sf_dir), f"stage{number}")
        if number > 1:
            store.drop(f"stage{number - 1}")
    return docs

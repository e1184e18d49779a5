"""The stages together on ordinary and on odd rows."""

import os
from functools import reduce
from operator import and_

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages_keep_columns_and_clean_documents(spark, folder):
    sf_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    result = corpus_pipeline.run(spark, sf_dir)
    assert result.columns == [*docs.columns, "token_ids", "n_tokens", "decodes"]
    assert result.filter("not decodes").count() == 0
    kept = result.filter("doc_id is not null")
    assert 0.3 * docs.count() < kept.count() == kept.select("doc_id").distinct().count()
    same = kept.join(docs.select("doc_id", "text").distinct(), ["doc_id", "text"]).count()
    assert same > 0.5 * kept.count()


def test_own_columns_survive_whatever_their_names(spark):
    sf_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    names = ["a", "_a", "_b", "own", "found", "_found", "_cut", "rest", "changed", "_changed", "spans", "id", "copy", "code", "n_tokens", "decodes", "x.y"]
    docs = docs.withColumns({name: F.concat(F.lit(name), F.col("doc_id").cast("string")) for name in names})
    kept = docs
    for _, stage in corpus_pipeline.STAGES:
        kept = stage(spark, kept, sf_dir).checkpoint()
    assert kept.columns == [*docs.columns, "token_ids", "n_tokens_", "decodes_"]
    same = [F.col(f"`{name}`") == F.concat(F.lit(name), F.col("doc_id").cast("string")) for name in names]
    assert kept.count() > 50 and kept.filter(~reduce(and_, same)).count() == 0

"""Session settings and the shared storage location of written tables."""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import SparkSession

# Optional override for where staylens writes its tables, models and stream state.
STORE_CONF = "spark.staylens.store"

# Settings every staylens job relies on; all are standard Spark SQL options.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Stream state (per listing, per night) lives in RocksDB rather than the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = None, app_name: str = "staylens", **conf: str) -> SparkSession:
    """A SparkSession with the settings above; extra options as keyword arguments.

    On a cluster, leave master as None so spark-submit decides. Keyword names use
    underscores for dots, e.g. spark_sql_shuffle_partitions="64".
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in conf.items():
        builder = builder.config(key.replace("_", "."), value)
    return builder.getOrCreate()


def storage_root(spark: SparkSession) -> str:
    """The shared folder for written tables: spark.staylens.store, else spark.checkpoint.dir.

    Both must name storage every executor can reach (HDFS, object store, shared
    volume). The checkpoint directory is the cluster's designated shared folder.
    """
    explicit = spark.conf.get(STORE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    shared = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not shared:
        raise RuntimeError(
            "No shared storage configured: set spark.checkpoint.dir (or spark.staylens.store) "
            "to a folder all executors can reach."
        )
    return shared.rstrip("/") + "/staylens"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point RDD checkpoints at the shared checkpoint folder when the context has none yet."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(storage_root(spark) + "/_checkpoints")


def dataset_tag(source_dir: str) -> str:
    """A stable folder name for one input dataset: readable prefix plus a path hash."""
    norm = source_dir.rstrip("/")
    base = re.sub(r"[^A-Za-z0-9.]+", "_", os.path.basename(norm))[:40] or "dataset"
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    return f"{base}-{digest}"

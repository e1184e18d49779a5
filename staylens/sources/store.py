"""Stored Parquet tables under one shared folder, replaced safely.

Each table has two places, version=0 and version=1, and a small file, _current, that
names the one in use. New rows are written once, to the place not in use; then the
file is switched in one step. A job stopped at any point leaves the old table or the
new one, never a part of either, and the next write takes over whatever a stopped one
left in the other place, so nothing piles up. A reader that has a table open can go on
while it is replaced once.

A table can also be split into parts, such as months, each with two places of its own.
Then a write replaces only the parts it touches, all of them in one step.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.config import dataset_tag, storage_root

_CURRENT = "_current"
# The part of a table that is not split.
_WHOLE = ""


@dataclass(frozen=True)
class Current:
    """What a table consists of now: the version in use of each part (such as month=2026-07), and a note of its writer."""

    versions: dict[str, int] = field(default_factory=dict)
    note: str = ""


class TableStore:
    """Named Parquet tables in a folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._intermediate: set[str] = set()

    @classmethod
    def for_dataset(cls, spark: SparkSession, source_dir: str) -> "TableStore":
        """The store holding the tables derived from one input dataset folder."""
        return cls(spark, f"{storage_root(spark)}/{dataset_tag(source_dir)}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def current(self, name: str) -> Current | None:
        """The table's present state; None where it has never been written whole."""
        text = _read_text(self.spark, self.path(f"{name}/{_CURRENT}"))
        return None if text is None else Current(**json.loads(text))

    def write(self, df: DataFrame, name: str, note: str = "") -> DataFrame:
        """Replace table `name` with the rows of df, which may come from the table itself; return a reader of it."""
        state = self.current(name)
        version = 1 - state.versions.get(_WHOLE, 1) if state else 0
        df.write.mode("overwrite").parquet(self.path(f"{name}/version={version}"))
        self._switch(name, Current({_WHOLE: version}, note))
        return self.read(name)

    def write_parts(self, df: DataFrame, name: str, by: str, parts: list[str], note: str = "") -> DataFrame:
        """Replace the named parts of a table with the rows of df; all other parts stay as they are.

        by is the text column of df that names each row's part; it is not stored. Every
        part listed must have rows.
        """
        state = self.current(name) or Current()
        if not parts:
            return self.read(name) if state.versions else self.write(df.drop(by), name, note)
        new = {part: 1 - state.versions.get(f"{by}={part}", 1) for part in parts}
        version = F.element_at(F.from_json(F.lit(json.dumps(new)), "map<string,int>"), F.col(by))
        (
            df.withColumn("version", version)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(by, "version")
            .parquet(self.path(name))
        )
        # An empty table that was not split has nothing to add.
        kept = {part: v for part, v in state.versions.items() if part != _WHOLE}
        self._switch(name, Current(kept | {f"{by}={part}": v for part, v in new.items()}, note))
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        state = self.current(name)
        return self.spark.read.parquet(*(self._folders(name, state.versions) if state else [self.path(name)]))

    def read_parts(self, name: str, by: str, parts: list[str]) -> DataFrame | None:
        """The rows of these parts of a table; None if it has none of them."""
        state = self.current(name) or Current()
        wanted = {f"{by}={part}" for part in parts}
        found = {part: v for part, v in state.versions.items() if part in wanted}
        return self.spark.read.parquet(*self._folders(name, found)) if found else None

    def _folders(self, name: str, versions: dict[str, int]) -> list[str]:
        return [self.path("/".join(filter(None, (name, part, f"version={v}")))) for part, v in sorted(versions.items())]

    def _switch(self, name: str, state: Current) -> None:
        """The one step by which new rows take the place of old ones."""
        _replace_text(self.spark, self.path(f"{name}/{_CURRENT}"), json.dumps(vars(state)))

    def exists(self, name: str) -> bool:
        return any(_hadoop_exists(self.spark, self.path(f"{name}/{mark}")) for mark in (_CURRENT, "_SUCCESS"))

    def set_inputs(self, name: str, fingerprint: str) -> None:
        """Note which inputs `name` was built from; set it last, once everything else is stored."""
        note = self.spark.createDataFrame([(fingerprint,)], "value string")
        note.coalesce(1).write.mode("overwrite").text(self.path(f"inputs/{name}"))

    def built_from(self, name: str, fingerprint: str) -> bool:
        """Whether `name` was built from these very inputs."""
        if not self.exists(f"inputs/{name}"):
            return False
        return self.spark.read.text(self.path(f"inputs/{name}")).filter(F.col("value") == fingerprint).count() > 0

    def write_intermediate(self, df: DataFrame, name: str) -> DataFrame:
        """Store rows that are needed only while a job runs; drop them when it has used them.

        What a stopped job left under this name is replaced.
        """
        df.write.mode("overwrite").parquet(self.path(name))
        self._intermediate.add(name)
        return self.spark.read.parquet(self.path(name))

    def drop(self, name: str) -> None:
        """Delete an intermediate table that this store wrote during this run."""
        if name not in self._intermediate:
            raise ValueError(f"refusing to drop {name!r}: it was not written by this job")
        _hadoop_delete(self.spark, self.path(name))
        self._intermediate.discard(name)

    def row_count(self, name: str) -> int:
        return self.read(name).count()


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def landed_files(spark: SparkSession, source_dir: str, table: str) -> tuple[str, str]:
    """(folder, file pattern) of a landed table, which is one file or a folder of part files."""
    path = f"{source_dir.rstrip('/')}/{table}.parquet"
    fs, jpath = _hadoop_fs(spark, path)
    return (path, "*.parquet") if fs.getFileStatus(jpath).isDirectory() else (source_dir, f"{table}.parquet")


def inputs_fingerprint(spark: SparkSession, source_dir: str, tables: tuple[str, ...]) -> str:
    """Text that changes when one of the landed tables does: sizes, file counts and times of change."""
    parts = []
    for table in tables:
        fs, jpath = _hadoop_fs(spark, f"{source_dir.rstrip('/')}/{table}.parquet")
        content = fs.getContentSummary(jpath)
        changed = fs.getFileStatus(jpath).getModificationTime()
        parts.append(f"{table}:{content.getLength()}:{content.getFileCount()}:{changed}")
    return " ".join(parts)


def _read_text(spark: SparkSession, path: str) -> str | None:
    """The text of a small file; None if there is none."""
    fs, jpath = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def _replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file beside its place and move it there, over the earlier one, in one step."""
    jvm = spark.sparkContext._jvm
    fs, aside = _hadoop_fs(spark, f"{path}.next")
    stream = fs.create(aside, True)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(aside.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    files.rename(aside, jvm.org.apache.hadoop.fs.Path(path), options)


def _hadoop_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def _hadoop_delete(spark: SparkSession, path: str) -> None:
    fs, jpath = _hadoop_fs(spark, path)
    fs.delete(jpath, True)

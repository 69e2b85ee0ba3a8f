"""The landed file lake: objects stored at ``LABEL/YYYY/MM/DD/filename``.

A lake is read either from a listing table (``path, modification_time, length, content``) or straight
from a directory tree: first the names of its files, then the bytes of those that are wanted. Spark's
own file sources leave out names that start with ``_`` or ``.``; the lake has such files, so its tree
is read with Arrow file systems inside tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions import text as tx

LISTING_COLUMNS = ["path", "modification_time", "length", "content"]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def lake_listing(spark: SparkSession, root: str) -> DataFrame:
    """The lake listing table ``lake_files`` under ``root``."""
    return read_table(spark, root, "lake_files")


def _entries(infos: list[fs.FileInfo], base: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({
        "path": pa.array([i.path[len(base):].lstrip("/") for i in infos], pa.string()),
        "is_folder": pa.array([i.type == fs.FileType.Directory for i in infos], pa.bool_()),
        "modified": pa.array([(i.mtime_ns or 0) // 1000 for i in infos], pa.int64()),
        "length": pa.array([i.size or 0 for i in infos], pa.int64())})


def list_lake_directory(spark: SparkSession, directory: str) -> DataFrame:
    """``path`` (below ``directory``), ``modification_time`` and ``length`` of every file in the tree.

    The labels are listed first; tasks then list their years and months, and in the end one folder
    of days each, so that no task holds the names of a whole label.
    """
    schema = "path string, is_folder boolean, modified long, length long"

    def inside(batches: Iterator[pa.RecordBatch], whole: bool) -> Iterator[pa.RecordBatch]:
        filesystem, base = fs.FileSystem.from_uri(directory)
        for batch in batches:
            yield batch.filter(pa.array([not folder for folder in batch["is_folder"].to_pylist()], pa.bool_()))
            open_folders = [e["path"] for e in batch.to_pylist() if e["is_folder"]]
            while open_folders:
                found = filesystem.get_file_info(fs.FileSelector(f"{base}/{open_folders.pop()}"))
                entries = _entries(found, base)
                if whole:
                    open_folders += [e["path"] for e in entries.to_pylist() if e["is_folder"]]
                    entries = entries.filter(pa.array([i.type == fs.FileType.File for i in found], pa.bool_()))
                yield entries

    filesystem, base = fs.FileSystem.from_uri(directory)
    labels = _entries(filesystem.get_file_info(fs.FileSelector(base)), base).to_pylist()
    tree = spark.createDataFrame([tuple(e.values()) for e in labels], schema)
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    for whole in (False, False, True):
        tree = tree.repartition(tasks, "path").mapInArrow(lambda batches, whole=whole: inside(batches, whole), schema)
    return tree.select("path", F.timestamp_micros("modified").alias("modification_time"), "length")


def read_lake_files(files: DataFrame, directory: str) -> DataFrame:
    """``path`` and ``content`` of the given files below ``directory``, one file in memory at a time."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = fs.FileSystem.from_uri(directory)
        for batch in batches:
            for path in batch["path"].to_pylist():
                with filesystem.open_input_stream(f"{base}/{path}", compression=None) as file:
                    yield pa.RecordBatch.from_pydict({"path": pa.array([path], pa.string()),
                                                      "content": pa.array([file.read()], pa.binary())})

    tasks = max(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                files.sparkSession.sparkContext.defaultParallelism)
    return files.select("path").repartition(tasks).mapInArrow(read, "path string, content binary")


def with_path_parts(files: DataFrame) -> DataFrame:
    """Derive ``basename``, ``etiqueta`` (upper-cased first segment) and ``file_date`` from ``path``."""
    return files.withColumns({
        "basename": tx.basename("path"),
        "etiqueta": tx.label_of_path("path"),
        "file_date": tx.date_of_path("path"),
    })


def as_documents(files: DataFrame) -> DataFrame:
    """Lake files as parser input: lineage ``filename`` is the full path, ``gmail_msg_id`` is empty."""
    return with_path_parts(files).withColumns({"filename": F.col("path"), "gmail_msg_id": F.lit("")})


def scan_lake(files: DataFrame, label: str | None = None, date: str | None = None) -> DataFrame:
    """Select files by optional label (case ignored) and landing date ``yyyy-mm-dd``.

    A date without a label matches that day under every label.
    """
    return only(with_path_parts(files), label, date)


def only(files: DataFrame, label: str | None = None, date: str | None = None) -> DataFrame:
    """Files with the given ``etiqueta`` (case ignored) and ``file_date``; without arguments all of them."""
    if label is not None:
        files = files.filter(F.col("etiqueta") == F.lit(label.upper()))
    if date is not None:
        files = files.filter(F.col("file_date") == F.to_date(F.lit(date)))
    return files

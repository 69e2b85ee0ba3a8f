"""Warehouse sink: typed Parquet tables plus a load ledger, with exactly-once runs.

Layout under the warehouse folder (shared storage)::

    <table>/run_id=<run>/part-*.parquet      data of one run, written with overwrite
    _ledger/run_id=<run>/part-*.parquet      (source, feed, run_id, marked_at), written after data
    _rejects/<feed>/run_id=<run>/...         rejected files and rows of the run
    _runs/run_id=<run>                       empty file, made last: from then on the run counts
    _merges/<number>                         which folders stand for the runs merged so far

A run rewrites its own ``run_id`` folder, so a retried or restarted run never duplicates rows, and
the ledger is written only after every table of the run is written. Readers take the folders of
runs that have their marker; a run that crashed before it leaves no visible rows. Merging writes the
rows of many small runs to one new folder, and a single new file in ``_merges`` then puts it in their place.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstream import schemas

LEDGER_TABLE = "_ledger"
REJECTS_TABLE = "_rejects"
RUNS_TABLE = "_runs"
MERGES = "_merges"
#: Merged files get about this size; folders whose files have it on average stay as they are.
FILE_BYTES = 128 << 20


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the target columns in order: unknown columns dropped, missing ones null, types cast.

    A value that doesn't fit its column fails the run instead of becoming null.
    """
    return df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields])


class Warehouse:
    """Typed tables and the load ledger under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str, run_id: str | None = None) -> str:
        base = f"{self.root}/{table}"
        return f"{base}/run_id={run_id}" if run_id else base

    def _at(self, path: str):
        """The Hadoop file system and path object of ``path``."""
        context = self.spark.sparkContext
        jpath = context._jvm.org.apache.hadoop.fs.Path(path)
        return jpath.getFileSystem(context._jsc.hadoopConfiguration()), jpath

    def _listed(self, path: str) -> dict[str, int]:
        """Names and sizes of what lies in a folder; none if there is no such folder."""
        fs, jpath = self._at(path)
        return {s.getPath().getName(): s.getLen() for s in fs.listStatus(jpath)} if fs.exists(jpath) else {}

    def write(self, df: DataFrame, table: str, run_id: str, schema: T.StructType | None = None,
              partition_by: tuple[str, ...] = ()) -> int:
        """Write one run's rows of ``table`` (overwriting that run's folder) and return the row count.

        Rows are counted as they are written. ``rebalance`` evens out file sizes without a full sort. The rows of
        a partition folder are gathered first: otherwise every task would leave a file of its own in almost every
        folder. Such folders cost by their number, not their bytes, so they are dealt to a fixed number of tasks. An empty result leaves no folder.
        """
        out = conform(df, schema) if schema is not None else df
        target, counted = self.path(table, run_id), Observation()
        # counted in the writing tasks themselves: an earlier stage may run twice when an executor is lost
        tasks = 2 * max(int(self.spark.conf.get("spark.sql.shuffle.partitions")), self.spark.sparkContext.defaultParallelism)
        out = (out.repartition(tasks, *partition_by) if partition_by else out.hint("rebalance")).observe(counted, F.count(F.lit(1)).alias("rows"))
        out.write.partitionBy(*partition_by).mode("overwrite").parquet(target)
        written = counted.get.get("rows", 0)
        if written == 0:
            self._remove(target)
        return written

    def _remove(self, folder: str) -> None:
        """Delete a folder this writer created in the same run."""
        fs, jpath = self._at(folder)
        fs.delete(jpath, True)

    def discard(self, table: str, run_id: str) -> None:
        """Delete what run ``run_id`` itself has staged in ``table``."""
        self._remove(self.path(table, run_id))

    def commit(self, run_id: str, ledger_rows: DataFrame, run_ts: datetime) -> int:
        """Append the run's ledger rows (``source, feed``) and its commit marker, after the data."""
        rows = ledger_rows.select("source", "feed").distinct().select(
            "source", "feed", F.lit(run_id).alias("run_id"), F.lit(run_ts).cast("timestamp").alias("marked_at"))
        n = self.write(rows, LEDGER_TABLE, run_id, schemas.LEDGER)
        fs, marker = self._at(self.path(RUNS_TABLE, run_id))
        fs.create(marker, True).close()
        return n

    def is_committed(self, run_id: str) -> bool:
        """Whether ``run_id`` already made its commit marker (a replayed batch must not run again)."""
        fs, marker = self._at(self.path(RUNS_TABLE, run_id))
        return bool(fs.exists(marker))

    def _read(self, folders: list[str], schema: T.StructType | None) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema or T.StructType([]))
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(*folders)

    def table_run(self, table: str, run_id: str, schema: T.StructType | None = None) -> DataFrame:
        """Rows one run wrote to ``table`` (empty when it wrote none), committed or not."""
        return self._read([self.path(table, run_id)] if self._listed(self.path(table, run_id)) else [], schema)

    def _last_merge(self) -> tuple[int, dict[str, dict[str, list[str]]]]:
        """Number of the last merge and, for each merged table, the ``folders`` left and the ``runs`` they stand for."""
        number = max((int(name) for name in self._listed(f"{self.root}/{MERGES}") if name.isdigit()), default=0)
        if number == 0:
            return 0, {}
        fs, jpath = self._at(f"{self.root}/{MERGES}/{number}")
        stream = fs.open(jpath)
        try:
            return number, json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def folders(self, table: str) -> list[str]:
        """The folders a reader of ``table`` opens: each committed row lies in exactly one of them."""
        merged = self._last_merge()[1].get(table, {"folders": [], "runs": []})
        mine = self._listed(self.path(table))
        new = (mine.keys() & self._listed(self.path(RUNS_TABLE)).keys()) - set(merged["runs"])
        return [f"{self.path(table)}/{name}" for name in [*merged["folders"], *sorted(new)]]

    def table(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        """Rows of committed runs of ``table`` (empty, with ``schema``, when nothing was written)."""
        return self._read(self.folders(table), schema)

    def ledger(self) -> DataFrame:
        """Committed ledger rows: ``source, feed, run_id, marked_at``."""
        return self.table(LEDGER_TABLE, schemas.LEDGER)

    def files(self, table: str) -> dict[str, dict[str, int]]:
        """Sizes of the data files that a reader of ``table`` opens, by folder."""
        return {folder: {name: size for name, size in self._listed(folder).items() if name.endswith(".parquet")}
                for folder in self.folders(table)}

    def merge(self, tables: dict[str, T.StructType]) -> None:
        """Merge the small files of ``tables``; readers see the same rows before, during and after.

        Folders with files of ``FILE_BYTES`` or more on average stay; the rows of all others go to one new folder.
        The ledger and the markers of the runs stay valid, so streams go on from their checkpoints. One merge
        at a time; loads may run beside it. The replaced folders remain for readers that have them open.
        Few files mean few tasks for a table, so the tables are merged side by side.
        """
        last, merged = self._last_merge()

        def merge_table(table: str) -> dict[str, list[str]] | None:
            sizes = self.files(table)
            small = {folder: files for folder, files in sizes.items() if sum(files.values()) < FILE_BYTES * len(files)}
            if sum(map(len, small.values())) <= 1:
                return None
            name = f"merged-{last + 1}-{uuid.uuid4().hex[:8]}"
            count = sum(sum(files.values()) for files in small.values()) // FILE_BYTES + 1
            self._read(list(small), tables[table]).coalesce(count).write.parquet(f"{self.path(table)}/{name}")
            names = {folder.rsplit("/", 1)[1] for folder in sizes}
            earlier = merged.get(table, {"runs": []})["runs"]
            return {"folders": sorted(names - {f.rsplit("/", 1)[1] for f in small}) + [name],
                    "runs": sorted({*earlier, *(n for n in names if n.startswith("run_id="))})}

        with ThreadPoolExecutor(len(tables)) as pool:
            done = dict(zip(tables, pool.map(merge_table, tables)))
        merged |= {table: entry for table, entry in done.items() if entry}
        fs, draft = self._at(f"{self.root}/{MERGES}/_{uuid.uuid4().hex}")
        out = fs.create(draft)
        out.write(json.dumps(merged).encode())
        out.close()
        fs.rename(draft, self._at(f"{self.root}/{MERGES}/{last + 1}")[1])

    def discard_merged(self, table: str, run_ids: list[str]) -> None:
        """Delete the folders of ``run_ids``, made in the same run, that a merge has replaced in ``table``."""
        visible = set(self.folders(table))
        for run_id in run_ids:
            if self.path(table, run_id) not in visible and self.is_committed(run_id):
                self.discard(table, run_id)

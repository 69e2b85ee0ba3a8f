"""Incremental jobs on Structured Streaming.

Sources are read as file streams (the lake listing or the mailbox export); each micro-batch runs the
batch pipeline through ``foreachBatch``. A run is named after its stream and batch. The warehouse ledger
makes a replayed batch a no-op and a re-delivered file or message a skip, so restarts from the
checkpoint neither duplicate nor lose rows, and a stream with a new checkpoint loads what is new. Each stream
has a checkpoint folder of its own, so several can load one warehouse at the same time as long as they
load different feeds. No watermark is set: old documents are never dropped as late.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream import schemas, session
from tillstream.operators import alerts, mail
from tillstream.plans import analytics, mailbox as MB, pipelines
from tillstream.sources.sinks import LEDGER_TABLE, Warehouse

#: Ledger feed of files that have been counted on arrival.
ARRIVALS_FEED = "arrivals"


def _stream(spark: SparkSession, root: str, table: str, max_files: int | None = None) -> DataFrame:
    """Table ``<root>/<table>.parquet`` (a file or a folder of part files) read as a file stream."""
    path = f"{root.rstrip('/')}/{table}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(jpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(root)


def run_available(stream_df: DataFrame, load: Callable[[DataFrame, str], None], checkpoint: str) -> list[str]:
    """Process everything available now in micro-batches, then stop; returns the ids of the runs made.

    ``load`` gets the rows of a batch and its run id. The id holds that of the stream, which Spark keeps in the
    checkpoint: a batch that is tried again has its old name, and no two streams share one.
    """
    stream_id, runs = Future(), []

    def batch(df: DataFrame, number: int) -> None:
        run_id = f"stream-{stream_id.result()}-{number}"
        load(df, run_id)
        runs.append(run_id)

    query = stream_df.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    stream_id.set_result(query.id)
    query.awaitTermination()
    return runs


def loaded_per_table(spark: SparkSession, wh: Warehouse, tables: list[tuple[str, object]]) -> DataFrame:
    rows = [(t, wh.table(t, s).count()) for t, s in tables]
    return spark.createDataFrame(rows, "target_table string, loaded bigint")


def lake_to_tables(spark: SparkSession, root: str, warehouse: str, feeds: list[str] | None = None,
                   checkpoint: str | None = None, max_files: int | None = None, use_input_ledger: bool = True) -> list[str]:
    """Run the lake load as a stream over the lake listing into ``warehouse``; returns the ids of its runs.

    ``max_files`` limits the part files of the listing that one batch takes.
    """
    run_ts = session.utc_now()

    def load(df: DataFrame, run_id: str) -> None:
        pipelines.process_lake(spark, root, warehouse, run_ts=run_ts, files=df.dropDuplicates(["path"]), feeds=feeds,
                               run_id=run_id, use_input_ledger=use_input_ledger)

    name = "_".join(["lake", *sorted(feeds or [])])
    return run_available(_stream(spark, root, "lake_files", max_files), load, checkpoint or f"{warehouse}/_checkpoints/{name}")


def stream_lake_to_tables(spark: SparkSession, root: str) -> DataFrame:
    """Rows appended per typed table by a streamed lake load over the whole listing."""
    wh_path = session.work_dir(spark, "stream_lake")
    lake_to_tables(spark, root, wh_path)
    wh = Warehouse(spark, wh_path)
    return loaded_per_table(spark, wh, [(f.table, f.schema) for f in schemas.FEEDS])


def site_daily_sales_stream(spark: SparkSession, root: str, warehouse: str) -> DataFrame:
    """Keep invoice rows current as invoice files land; returns daily sales over all batches."""
    lake_to_tables(spark, root, warehouse, ["FACT"], use_input_ledger=False)
    inv = Warehouse(spark, warehouse).table("invoices", schemas.INVOICES)
    return analytics.site_daily_sales_from(analytics.dedupe_loaded(inv))


def stream_site_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Daily invoiced sales per site, maintained from a stream of landed invoice files."""
    return site_daily_sales_stream(spark, root, session.work_dir(spark, "stream_sales"))


def feed_arrivals_stream(spark: SparkSession, root: str, warehouse: str) -> DataFrame:
    """Count the files of each micro-batch that no earlier batch has counted; returns the sums of all batches.

    The stream itself keeps no state. The paths counted are in the ledger, the counts of a batch are a few rows.
    """
    run_ts = session.utc_now()
    wh = Warehouse(spark, warehouse)

    def load(df: DataFrame, run_id: str) -> None:
        if wh.is_committed(run_id):
            return
        counted = wh.ledger().filter(F.col("feed") == ARRIVALS_FEED).select(F.col("source").alias("path"))
        new = df.select("path", "length").dropDuplicates(["path"]).join(counted, "path", "left_anti")
        wh.write(analytics.feed_arrival_calendar_from(new), "feed_arrivals", run_id, schemas.ARRIVALS)
        wh.commit(run_id, new.select(F.col("path").alias("source"), F.lit(ARRIVALS_FEED).alias("feed")), run_ts)

    run_available(_stream(spark, root, "lake_files"), load, f"{warehouse}/_checkpoints/arrivals")
    return (wh.table("feed_arrivals", schemas.ARRIVALS).groupBy("etiqueta", "file_date", "feed")
            .agg(F.sum("files").alias("files"), F.sum("bytes").alias("bytes")))


def stream_feed_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Landed files and bytes per site, day and feed, counted continuously (each path once)."""
    return feed_arrivals_stream(spark, root, session.work_dir(spark, "stream_arrivals"))


def load_alerts(spark: SparkSession, root: str, wh: Warehouse, msgs: DataFrame, run_id: str, run_ts: datetime) -> None:
    """Append the transfers of those ``msgs`` whose alerts are not loaded yet, as one run."""
    if wh.is_committed(run_id):
        return
    pend = MB.pending_alerts(spark, root, wh.ledger(), msgs)
    new = mail.with_headers(msgs.select("msg_id", "payload").join(pend.select("msg_id", "etiqueta"), "msg_id"), run_ts)
    new = pipelines.stage(wh, new, "_staging_alerts", run_id)
    wh.write(alerts.parse_transfer_alerts(MB.alert_bodies(new), run_ts), "zelle_transfers", run_id, schemas.ZELLE_TRANSFERS)
    wh.commit(run_id, new.select(F.col("msg_id").alias("source"), F.lit(MB.ALERT_FEED).alias("feed")), run_ts)
    wh.discard("_staging_alerts", run_id)


def transfer_alerts_stream(spark: SparkSession, root: str, warehouse: str, checkpoint: str | None = None) -> DataFrame:
    """Parse alerts of each micro-batch of exported messages once; returns all loaded transfers."""
    run_ts = session.utc_now()
    wh = Warehouse(spark, warehouse)
    run_available(_stream(spark, root, "mail_messages"),
                  lambda df, run_id: load_alerts(spark, root, wh, mail.distinct_messages(df), run_id, run_ts),
                  checkpoint or f"{warehouse}/_checkpoints/alerts")
    return wh.table("zelle_transfers", schemas.ZELLE_TRANSFERS)


def stream_transfer_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Transfer rows parsed from alert messages read as a stream, each message loaded once."""
    return transfer_alerts_stream(spark, root, session.work_dir(spark, "stream_alerts"))


def mailbox_to_tables(spark: SparkSession, root: str, warehouse: str) -> None:
    """Load attachments and alerts of exported messages straight into the tables, as a stream."""
    run_ts = session.utc_now()
    wh = Warehouse(spark, warehouse)

    def load(df: DataFrame, run_id: str) -> None:
        msgs = mail.distinct_messages(df)
        pipelines.sync_feeds(spark, root, warehouse, schemas.MAIL_FEEDS, run_ts, None, run_id, msgs)
        load_alerts(spark, root, wh, msgs, f"{run_id}-alerts", run_ts)

    run_available(_stream(spark, root, "mail_messages"), load, f"{warehouse}/_checkpoints/mailbox")


def stream_mailbox_to_tables(spark: SparkSession, root: str) -> DataFrame:
    """Rows appended per table by a streamed mailbox sync (eight feeds plus transfers)."""
    wh_path = session.work_dir(spark, "stream_mailbox")
    mailbox_to_tables(spark, root, wh_path)
    wh = Warehouse(spark, wh_path)
    tables = [(schemas.FEED_BY_CODE[schemas.MAIL_FEED_TO_CODE[f]].table,
               schemas.FEED_BY_CODE[schemas.MAIL_FEED_TO_CODE[f]].schema) for f in schemas.MAIL_FEEDS]
    return loaded_per_table(spark, wh, tables + [("zelle_transfers", schemas.ZELLE_TRANSFERS)])


MERGE_REPORT = "target_table string, rows bigint, files_before bigint, files_after bigint"


def merge_tables(spark: SparkSession, warehouse: str, own_runs: list[str] | None = None) -> DataFrame:
    """Merge the small files that many loads left in the typed tables and the ledger; one row per typed table.

    Readers see the same rows at any time, and streams go on from their checkpoints. Files of ``own_runs``, the
    runs that the caller itself has just made, are deleted once they are replaced: name none that somebody
    may still be reading. The files of other runs stay for their owner to delete.
    """
    wh = Warehouse(spark, warehouse)
    count = lambda table: sum(map(len, wh.files(table).values()))
    tables = {f.table: f.schema for f in schemas.FEEDS}
    before = {table: count(table) for table in tables}
    wh.merge(tables | {LEDGER_TABLE: schemas.LEDGER})
    for table in [*tables, LEDGER_TABLE]:
        wh.discard_merged(table, own_runs or [])
    return spark.createDataFrame([(table, wh.table(table, schema).count(), before[table], count(table))
                                  for table, schema in tables.items()], MERGE_REPORT)

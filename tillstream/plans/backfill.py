"""Backfill of the typed tables, site by site and day by day, with what went wrong on each day."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream import session
from tillstream.operators import routing
from tillstream.plans import pipelines
from tillstream.sources import lake
from tillstream.sources.sinks import Warehouse


def backfill_by_day(spark: SparkSession, root: str, warehouse: str | None = None, run_ts: datetime | None = None,
                    label: str | None = None, date: str | None = None, run_id: str | None = None) -> DataFrame:
    """Load the lake files of a site (``label``), a landing day (``date``), both or all, and report every day.

    One row per ``etiqueta`` and ``file_date`` with files of a feed: ``files`` parsed, ``skipped`` because an
    earlier run has loaded them, ``records`` appended, ``errors`` (path and reason of every rejected file) and
    ``status``, ``PARCIAL`` if there are any. Days may be loaded one by one, in any order. Rejected files stay
    out of the ledger, so the next run tries them again. Without ``warehouse`` the tables go to a new folder.
    """
    run_ts = run_ts or session.utc_now()
    run_id = run_id or session.new_run_id(run_ts)
    wh = Warehouse(spark, warehouse or session.work_dir(spark, "backfill"))
    listing = (lake.scan_lake(lake.lake_listing(spark, root), label, date).select(*lake.LISTING_COLUMNS)
               .unionByName(pipelines.landed_files(wh, label, date).select(*lake.LISTING_COLUMNS)))
    named = routing.classify_files(lake.with_path_parts(listing)).filter("feed is not null")
    files = pipelines.load_listed(wh, named, lambda pending: listing.join(pending.select("path"), "path", "left_semi"),
                                  lake.read_table(spark, root, "load_ledger"), run_id, run_ts)
    return day_report(files)


def day_report(files: DataFrame) -> DataFrame:
    """One row per site and landing day from the outcome of every file."""
    # collect_list leaves nulls out: only rejected files have an error
    error = F.when(F.col("outcome") == "rejected", F.struct("path", F.concat("path", F.lit(": "), F.coalesce("reason", F.lit("rejected"))).alias("text")))
    errors = F.transform(F.array_sort(F.collect_list(error)), lambda e: e["text"])
    days = lake.with_path_parts(files).groupBy("etiqueta", "file_date").agg(
        F.count_if(F.col("outcome") == "loaded").alias("files"), F.count_if(F.col("outcome") == "skipped").alias("skipped"),
        F.sum("records").alias("records"), errors.alias("errors"))
    return days.withColumn("status", F.when(F.size("errors") == 0, "OK").otherwise("PARCIAL"))

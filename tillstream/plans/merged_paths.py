"""Clean tables from both ways into the warehouse: the landed lake and the mailbox itself.

The same attachment reaches the tables twice, once through the lake and once directly, and reprints arrive
again and again. The clean tables hold every document row once, whatever way and however often it came.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstream import schemas, session
from tillstream.operators import routing
from tillstream.plans import pipelines
from tillstream.sources.sinks import Warehouse

#: Columns that tell how a row arrived, not what it says.
LINEAGE = ["filename", "gmail_msg_id", "processed_at"]
REPORT = "target_table string, lake_rows bigint, mail_rows bigint, shared bigint, clean_rows bigint"


def document_rows(lake: DataFrame, mail: DataFrame, clean: DataFrame) -> DataFrame:
    """Rows of one table that are equal but for their lineage, as one row each.

    Adds ``lake_rows`` and ``mail_rows``, the copies on either way, and ``known``, whether ``clean`` has the row.
    The lineage is that of one copy. Nulls equal nulls; lists count with their order.
    """
    sides = [rows.withColumns({"side": F.lit(side), "lineage": F.struct(*LINEAGE)}).drop(*LINEAGE)
             for side, rows in (("lake", lake), ("mail", mail), ("clean", clean))]
    every = sides[0].unionByName(sides[1]).unionByName(sides[2])
    same = [c for c in every.columns if c not in ("side", "lineage")]
    grouped = every.groupBy(*same).agg(
        F.count_if(F.col("side") == "lake").alias("lake_rows"), F.count_if(F.col("side") == "mail").alias("mail_rows"),
        (F.count_if(F.col("side") == "clean") > 0).alias("known"), F.min("lineage").alias("lineage"))
    return grouped.select(*same, "lineage.*", "lake_rows", "mail_rows", "known")


def merge_table(lake: Warehouse, mail: Warehouse, clean: Warehouse, table: str, schema: T.StructType, run_id: str) -> tuple[int, ...]:
    """Add the document rows that the clean ``table`` lacks; returns the numbers of the report."""
    rows = document_rows(*[wh.table(table, schema) for wh in (lake, mail, clean)])
    clean.write(rows, f"_staging_{table}", run_id)
    staged = clean.table_run(f"_staging_{table}", run_id, rows.schema)
    if not clean.is_committed(run_id):
        clean.write(staged.filter("not known"), table, run_id, schema)
    count = staged.agg(F.sum("lake_rows"), F.sum("mail_rows"), F.count_if(F.expr("lake_rows > 0 and mail_rows > 0")), F.count(F.lit(1))).first()
    clean.discard(f"_staging_{table}", run_id)
    return tuple(n or 0 for n in count)


def merge_load_paths(spark: SparkSession, root: str, warehouse: str | None = None, run_ts: datetime | None = None,
                     wanted: list[str] | None = None, run_id: str | None = None) -> DataFrame:
    """Load the mailbox through the lake and directly, then add what is new to the clean tables.

    ``warehouse`` (a new folder by default) gets three parts, ``lake``, ``mail`` and ``clean``, each with its own
    ledger. One row per table: all rows that either way has loaded so far, the document rows found on both, and
    those of the clean table. Another run adds only documents that are new, and a run that stopped half-way goes on
    under its old ``run_id``.
    """
    run_ts = run_ts or session.utc_now()
    run_id = run_id or session.new_run_id(run_ts)
    folder = warehouse or session.work_dir(spark, "merge_load_paths")
    lake, mail, clean = (Warehouse(spark, f"{folder}/{part}") for part in ("lake", "mail", "clean"))
    pipelines.ingest_and_load(spark, root, lake.root, run_ts, wanted, run_id)
    pipelines.sync_feeds(spark, root, mail.root, routing.validate_mail_feeds(None), run_ts, wanted, run_id)
    merged = pipelines.for_each_feed(lambda code: merge_table(lake, mail, clean, schemas.FEED_BY_CODE[code].table,
                                                              schemas.FEED_BY_CODE[code].schema, run_id), list(schemas.FEED_BY_CODE))
    report = [(schemas.FEED_BY_CODE[code].table, *numbers) for code, numbers in merged.items()]
    if not clean.is_committed(run_id):
        clean.commit(run_id, spark.createDataFrame([], "source string, feed string"), run_ts)
    return spark.createDataFrame(report, REPORT)

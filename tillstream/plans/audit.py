"""Audit of earlier loads: does the ledger agree with the rows in the warehouse?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.sources import lake


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Sources marked as loaded that left no rows, and rows whose source was never marked.

    A source is a message id or, for loads from the lake, a path. Both sides are aggregated to one row
    per source and table before they meet, so files with many rows cost no more than others.
    """
    tables = {f.code: f.table for f in schemas.FEEDS}
    tables |= {feed: tables[code] for feed, code in schemas.MAIL_FEED_TO_CODE.items()}
    table_of = F.create_map(*[F.lit(x) for pair in tables.items() for x in pair])
    marked = (lake.read_table(spark, root, "load_ledger")
              .filter(F.col("feed").isin(*tables)).groupBy("source", table_of[F.col("feed")].alias("target_table"))
              .agg(F.max("marked_at").alias("marked_at")))
    source = F.coalesce(F.nullif(F.col("gmail_msg_id"), F.lit("")), F.nullif(F.col("filename"), F.lit("")))
    present = (lake.read_table(spark, root, "loaded_lineage").filter(F.col("target_table").isin(*set(tables.values())))
               .groupBy(source.alias("source"), "target_table").agg(F.count("*").alias("warehouse_rows"))
               .filter(F.col("source").isNotNull()))
    both = marked.withColumn("marked", F.lit(True)).join(present, ["source", "target_table"], "full_outer")
    return both.filter(F.col("marked").isNull() | F.col("warehouse_rows").isNull()).select(
        "source", "target_table",
        F.when(F.col("marked"), "marked without rows").otherwise("rows without mark").alias("finding"),
        "marked_at", F.coalesce("warehouse_rows", F.lit(0)).alias("warehouse_rows"))


# Reference SQL (DuckDB dialect) for load_audit.
LOAD_AUDIT_SQL = """
WITH tables(feed, target_table) AS (VALUES
    ('REPZ', 'z_reports'), ('FACT', 'invoices'), ('NC', 'credit_notes'), ('UBII', 'ubii_settlements'),
    ('UBIIDET', 'ubii_transactions'), ('PDYA', 'pedidosya_orders'), ('MEGA', 'megasoft_transactions'),
    ('CREDICARD', 'credicard_transactions'), ('PLATCO', 'platco_transactions'),
    ('z', 'z_reports'), ('facturas', 'invoices'), ('nc', 'credit_notes'), ('ubii', 'ubii_transactions'),
    ('pedidosya', 'pedidosya_orders'), ('megasoft', 'megasoft_transactions'),
    ('credicard', 'credicard_transactions'), ('platco', 'platco_transactions')),
marked AS (
    SELECT source, target_table, max(marked_at) AS marked_at
    FROM load_ledger JOIN tables USING (feed) GROUP BY ALL),
present AS (
    SELECT coalesce(nullif(gmail_msg_id, ''), nullif(filename, '')) AS source, target_table, count(*) AS warehouse_rows
    FROM loaded_lineage WHERE target_table IN (SELECT target_table FROM tables) GROUP BY ALL)
SELECT source, target_table, 'marked without rows' AS finding, marked_at, 0 AS warehouse_rows
FROM marked ANTI JOIN present USING (source, target_table)
UNION ALL
SELECT source, target_table, 'rows without mark', NULL, warehouse_rows
FROM present ANTI JOIN marked USING (source, target_table) WHERE source IS NOT NULL
"""

"""Lake jobs: classify landed files and parse each feed into its typed table.

Each function takes the folder holding the input tables (``lake_files``, ``load_ledger``, ...) and
returns a lazy DataFrame. Files are selected on the path alone before content is decoded, and every
parser is a narrow per-file transformation.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream import session
from tillstream.operators import fiscal, routing, tabular
from tillstream.sources import lake


def classified_files(spark: SparkSession, root: str) -> DataFrame:
    """Every lake file with ``basename``, ``etiqueta``, ``file_date`` and ``feed`` (null if unmatched)."""
    return routing.classify_files(lake.with_path_parts(lake.lake_listing(spark, root)))


def classify_lake_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per lake file with the feed its name routes to; unmatched files have a null feed."""
    return classified_files(spark, root).select("path", "basename", "etiqueta", "file_date", "feed")


def unmatched_lake_files(spark: SparkSession, root: str) -> DataFrame:
    """Lake files that no feed rule matches."""
    return classify_lake_files(spark, root).filter(F.col("feed").isNull())


def scan_lake_by_label_date(spark: SparkSession, root: str, label: str | None = None,
                            date: str | None = None) -> DataFrame:
    """Lake files under an optional label and landing date, with the parts derived from the path."""
    return (lake.scan_lake(lake.lake_listing(spark, root), label, date)
            .select("path", "basename", "etiqueta", "file_date", "length"))


def balance(df: DataFrame, folders: int = 1) -> DataFrame:
    """Deal files out evenly before they are parsed, or written to several ``folders`` by each task.

    Parsing costs far more than moving the bytes, and files of one kind often lie together in the listing.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) // folders
    return df.repartition(max(partitions, df.sparkSession.sparkContext.defaultParallelism))


def feed_documents(spark: SparkSession, root: str, code: str) -> DataFrame:
    """Parser input for one lake feed: its files with lineage columns and content."""
    files = classified_files(spark, root).filter(F.col("feed") == code)
    return balance(lake.as_documents(files.drop("basename", "etiqueta", "file_date")))


def _ts(run_ts: datetime | None) -> datetime:
    return run_ts or session.utc_now()


def lake_invoices(spark: SparkSession, root: str, run_ts: datetime | None = None) -> DataFrame:
    """One typed row per valid invoice ticket in the lake's invoice files."""
    return fiscal.parse_invoices(feed_documents(spark, root, "FACT"), _ts(run_ts))


def lake_credit_notes(spark: SparkSession, root: str, run_ts: datetime | None = None) -> DataFrame:
    """One typed row per valid credit note in the lake's credit-note files."""
    return fiscal.parse_credit_notes(feed_documents(spark, root, "NC"), _ts(run_ts))


def lake_z_reports(spark: SparkSession, root: str, run_ts: datetime | None = None) -> DataFrame:
    """At most one 111-column row per Z report file in the lake."""
    return fiscal.parse_z_reports(feed_documents(spark, root, "REPZ"), _ts(run_ts))


def invoice_tender_lines(spark: SparkSession, root: str) -> DataFrame:
    """Tender lines of every parsed invoice and credit note, one row per line."""
    ts = session.utc_now()
    docs = lake_invoices(spark, root, ts).unionByName(lake_credit_notes(spark, root, ts))
    return fiscal.tender_lines(docs)


def z_tax_lines(spark: SparkSession, root: str) -> DataFrame:
    """Z report tax breakdown unpivoted to one row per section and tax line."""
    return fiscal.z_tax_lines(lake_z_reports(spark, root))


def z_tender_lines(spark: SparkSession, root: str) -> DataFrame:
    """Distinct tender totals printed on every Z report."""
    return fiscal.z_tender_lines(lake_z_reports(spark, root))


def recover_invoices(spark: SparkSession, root: str, run_ts: datetime | None = None) -> DataFrame:
    """Lenient invoice backfill over every lower-case ``.txt`` lake file not yet loaded as FACT."""
    files = lake.lake_listing(spark, root).filter(F.col("path").endswith(".txt"))
    loaded = (lake.read_table(spark, root, "load_ledger").filter(F.col("feed") == "FACT")
              .select(F.col("source").alias("path")).distinct())
    pending = files.join(loaded, "path", "left_anti")
    return fiscal.recover_invoices(lake.as_documents(pending), _ts(run_ts))


# --------------------------------------------------------------------------------------------
# Spreadsheet, JSON and CSV feeds
# --------------------------------------------------------------------------------------------

def workbook_files(spark: SparkSession, root: str) -> DataFrame:
    """Every lake file whose name ends in ``.xlsx`` or ``.xls`` (case ignored)."""
    files = lake.as_documents(lake.lake_listing(spark, root))
    low = F.lower("path")
    return files.filter(low.endswith(".xlsx") | low.endswith(".xls"))


def sheet_rows(spark: SparkSession, root: str) -> DataFrame:
    """First-sheet rows of every lake workbook, numbered from 0 with typed cells."""
    rows, _ = tabular.sheet_rows(workbook_files(spark, root))
    return rows


def sheet_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Lake workbooks that cannot be read, one row each with the reason."""
    _, rejects = tabular.sheet_rows(workbook_files(spark, root))
    return rejects


def _tabular(spark, root, code, run_ts, with_rejects=False):
    docs = feed_documents(spark, root, code)
    good, rejects = tabular.parse_feed(docs, code, _ts(run_ts))
    return (good, rejects) if with_rejects else good


def lake_ubii_settlements(spark: SparkSession, root: str, run_ts: datetime | None = None) -> DataFrame:
    """Card settlement workbooks into one typed row per settlement line."""
    return _tabular(spark, root, "UBII", run_ts)


def lake_ubii_transactions(spark: SparkSession, root: str, run_ts: datetime | None = None) -> DataFrame:
    """Card batch-detail workbooks into one row per card transaction."""
    return _tabular(spark, root, "UBIIDET", run_ts)


def lake_pedidosya_orders(spark: SparkSession, root: str, run_ts: datetime | None = None) -> DataFrame:
    """Delivery-platform order workbooks into one typed row per order."""
    return _tabular(spark, root, "PDYA", run_ts)


def lake_megasoft_transactions(spark: SparkSession, root: str, run_ts: datetime | None = None) -> DataFrame:
    """Payment-gateway workbooks into one typed row per transaction."""
    return _tabular(spark, root, "MEGA", run_ts)


def lake_credicard_transactions(spark: SparkSession, root: str, run_ts: datetime | None = None) -> DataFrame:
    """Card-processor JSON exports into one typed row per transaction."""
    return _tabular(spark, root, "CREDICARD", run_ts)


def lake_platco_transactions(spark: SparkSession, root: str, run_ts: datetime | None = None) -> DataFrame:
    """Acquirer CSV exports into one typed row per card transaction."""
    return _tabular(spark, root, "PLATCO", run_ts)


def ubii_settlement_rejects_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Rejected settlement lines counted per file (whole-file rejects count as one)."""
    _, rejects = _tabular(spark, root, "UBII", None, with_rejects=True)
    return rejects.groupBy("source").agg(F.count("*").alias("rejected_rows"))


# Reference SQL (DuckDB dialect) over the ``lake_files`` listing: the feed of every lake file by its
# name, stated without Spark, to test ``classify_lake_files``.
CLASSIFY_LAKE_FILES_SQL = """
SELECT path, basename, etiqueta, file_date,
  CASE
    WHEN starts_with(u, 'REPZ') AND ends_with(u, '.TXT') THEN 'REPZ'
    WHEN starts_with(u, 'FAC') AND ends_with(u, '.TXT') THEN 'FACT'
    WHEN (starts_with(u, 'NDC') OR starts_with(u, 'NC')) AND ends_with(u, '.TXT') THEN 'NC'
    WHEN contains(u, 'LIQUIDACION') AND (ends_with(u, '.XLSX') OR ends_with(u, '.XLS')) THEN 'UBII'
    WHEN contains(u, 'ORDERDETAILS') AND (ends_with(u, '.XLSX') OR ends_with(u, '.XLS')) THEN 'PDYA'
    WHEN contains(u, 'TRANSACCIONES') AND (ends_with(u, '.XLSX') OR ends_with(u, '.XLS')) THEN 'MEGA'
    WHEN ends_with(u, '.JSON') THEN 'CREDICARD'
    WHEN contains(u, 'DETALLES_LOTE') AND (ends_with(u, '.XLSX') OR ends_with(u, '.XLS')) THEN 'UBIIDET'
    WHEN contains(u, 'TRANSACCIONESREALIZADAS') AND ends_with(u, '.CSV') THEN 'PLATCO'
  END AS feed
FROM (
  SELECT path,
    regexp_extract(path, '[^/]*$') AS basename,
    upper(regexp_extract(path, '[^/]*$')) AS u,
    upper(split_part(path, '/', 1)) AS etiqueta,
    TRY_CAST(split_part(path, '/', 2) || '-' || split_part(path, '/', 3) || '-' || split_part(path, '/', 4) AS DATE)
      AS file_date
  FROM lake_files
)
"""

# Reference SQL: every lake file with the parts derived from its path (no label or date filter).
SCAN_LAKE_BY_LABEL_DATE_SQL = """
SELECT path, regexp_extract(path, '[^/]*$') AS basename, upper(split_part(path, '/', 1)) AS etiqueta,
  TRY_CAST(split_part(path, '/', 2) || '-' || split_part(path, '/', 3) || '-' || split_part(path, '/', 4) AS DATE)
    AS file_date,
  length
FROM lake_files
"""

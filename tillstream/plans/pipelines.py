"""Load pipelines: lake to typed tables, mailbox to lake, mailbox straight to typed tables.

Each pipeline is a run: it plans lazily, writes every table of the run into the warehouse (one
write per table), then appends its ledger rows, and returns a small report DataFrame. The set of
files or messages to load is decided by anti-joins against the ledger, so a second run, or a run
restarted after a crash, loads nothing twice (see :mod:`tillstream.sources.sinks`).
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream import schemas, session
from tillstream.operators import alerts, fiscal, mail, routing, tabular
from tillstream.plans import lake as L
from tillstream.plans import mailbox as MB
from tillstream.sources import lake
from tillstream.sources.sinks import REJECTS_TABLE, Warehouse

REPORT_SCHEMA = ("target_table string, files bigint, skipped bigint, rejected_files bigint, "
                 "records bigint, loaded bigint, status string")


def parse_documents(docs: DataFrame, code: str, run_ts: datetime,
                    expanded: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Typed rows and rejects for documents of one feed, whatever path brought them."""
    if code == "FACT":
        return fiscal.parse_invoices(docs, run_ts), _no_rejects(docs)
    if code == "NC":
        return fiscal.parse_credit_notes(docs, run_ts), _no_rejects(docs)
    if code == "REPZ":
        return fiscal.parse_z_reports(docs, run_ts), _no_rejects(docs)
    return tabular.parse_feed(docs, code, run_ts, expanded)


def staged_parse(wh: Warehouse, docs: DataFrame, code: str, run_id: str, run_ts: datetime,
                 stage: str) -> tuple[DataFrame, DataFrame]:
    """Parse once per run: workbook feeds stage their sheet rows (a written table in the shared
    warehouse folder) so rows, rejects and counts all read the same expansion."""
    if code in tabular.WORKBOOK_FEEDS:
        target = wh.path(f"_staging_{stage}", run_id)
        tabular.expand_sheets(docs, tabular.KEY_COLUMNS).write.mode("overwrite").parquet(target)
        expanded = docs.sparkSession.read.parquet(target)
        return parse_documents(docs, code, run_ts, expanded)
    return parse_documents(docs, code, run_ts)


def _no_rejects(docs: DataFrame) -> DataFrame:
    return docs.sparkSession.createDataFrame([], schemas.REJECTS)


balance = L.balance
#: Feeds that are parsed side by side: the tasks of one fill the cores that the last tasks of another leave idle.
FEEDS_AT_ONCE = 4


def stage(wh: Warehouse, rows: DataFrame, table: str, run_id: str, *partition_by: str) -> DataFrame:
    """Write down, dealt out evenly, what several steps of a run read; the run discards it at its end.

    Only feeds make partition folders here. Each task leaves a file in the folder of every feed, and small files cost
    more by their number than by their bytes, so fewer tasks write them: in all about a file for each shuffle partition.
    """
    target = wh.path(table, run_id)
    rows = balance(rows, len(schemas.FEEDS) if partition_by else 1)
    rows.write.partitionBy(*partition_by).mode("overwrite").parquet(target)
    return wh.spark.read.schema(rows.schema).parquet(target)


def for_each_feed(load: Callable[[str], tuple], feeds: list[str]) -> dict[str, tuple]:
    """What ``load`` returns for each of ``feeds``, a few of them at a time."""
    with ThreadPoolExecutor(FEEDS_AT_ONCE) as pool:
        return dict(zip(feeds, pool.map(load, feeds)))


# --------------------------------------------------------------------------------------------
# Lake to tables
# --------------------------------------------------------------------------------------------

def _pending_files(classified: DataFrame, done: DataFrame) -> DataFrame:
    """Classified files with ``skipped``; ``done`` holds the ``path, feed`` of earlier loads."""
    loaded = done.select("path", "feed").distinct().withColumn("skipped", F.lit(True))
    return (classified.join(loaded, ["path", "feed"], "left")
            .withColumn("skipped", F.coalesce("skipped", F.lit(False))))


def _stage_files(wh: Warehouse, classified: DataFrame, run_id: str) -> DataFrame:
    """Stage lake files, given with ``feed`` and bytes, by feed as parser input."""
    return stage(wh, lake.as_documents(classified).withColumn("source", F.col("path")), "_staging_files", run_id, "feed")


def _load_files(wh: Warehouse, pending: DataFrame, staged: DataFrame, codes: list[str], run_id: str,
                run_ts: datetime) -> dict[str, tuple[int, int]]:
    """Parse the ``pending`` files (``path, feed``) of feeds ``codes`` and append their rows.

    ``staged`` holds those files as parser input. The ledger is written last, once for the run, without
    the files that were rejected as a whole, so these are tried again. Returns the appended rows and
    rejected files per feed.
    """
    def load(code: str) -> tuple[int, int]:
        feed = schemas.FEED_BY_CODE[code]
        good, rejects = staged_parse(wh, staged.filter(F.col("feed") == code).drop("feed"), code, run_id, run_ts, code)
        records, rejected_files = wh.write(good, feed.table, run_id, feed.schema), 0
        if code not in ("FACT", "NC", "REPZ"):
            if wh.write(rejects, f"{REJECTS_TABLE}/{code}", run_id, schemas.REJECTS):
                rejected_files = _rejected_files(wh, [code], run_id).count()
        return records, rejected_files

    counts = for_each_feed(load, codes)
    loaded = pending.select("path", "feed").join(_rejected_files(wh, codes, run_id), ["path", "feed"], "left_anti")
    wh.commit(run_id, loaded.withColumnRenamed("path", "source"), run_ts)
    wh.discard("_staging_files", run_id)
    return counts


def landed_files(wh: Warehouse, label: str | None = None, date: str | None = None) -> DataFrame:
    """Attachments that ingests into ``wh`` have landed; a label or day reads only its own partitions."""
    return lake.only(wh.table("lake_landed", schemas.LANDED), label, date)


def _rejected_files(wh: Warehouse, codes: list[str], run_id: str) -> DataFrame:
    """``path, feed`` of the files that a run rejected as a whole, and the ``reason``."""
    out = wh.spark.createDataFrame([], "path string, feed string, reason string")
    for code in codes:
        rows = wh.table_run(f"{REJECTS_TABLE}/{code}", run_id, schemas.REJECTS).filter(F.col("level") == "file")
        out = out.unionByName(rows.select(F.col("source").alias("path"), F.lit(code).alias("feed"), "reason"))
    return out.dropDuplicates(["path", "feed"])


def process_lake(spark: SparkSession, root: str, warehouse: str, run_ts: datetime | None = None,
                 label: str | None = None, date: str | None = None,
                 feeds: list[str] | None = None, files: DataFrame | None = None,
                 run_id: str | None = None, use_input_ledger: bool = True) -> DataFrame:
    """Load every classified, not yet loaded lake file into its table and report per table.

    A file is skipped when the warehouse ledger, or with ``use_input_ledger`` the input ledger
    (``load_ledger`` under ``root``), holds its path with its feed code. The lake is read once: its files are
    staged by feed, those to skip without their bytes. Whole-file rejects (unreadable workbooks) are listed in the run's rejects and left
    out of the ledger, so they are retried.
    """
    run_ts = run_ts or session.utc_now()
    run_id = run_id or session.new_run_id(run_ts)
    wh = Warehouse(spark, warehouse)
    if wh.is_committed(run_id):
        return spark.createDataFrame([], REPORT_SCHEMA)
    listing = files if files is not None else lake.lake_listing(spark, root)
    # attachments that an ingest into this warehouse has landed are part of the lake
    listing = (lake.scan_lake(listing, label, date).select(*lake.LISTING_COLUMNS)
               .unionByName(landed_files(wh, label, date).select(*lake.LISTING_COLUMNS)))
    codes = routing.resolve_feeds(feeds)
    classified = routing.classify_files(lake.with_path_parts(listing)).filter(F.col("feed").isin(codes))
    done = wh.ledger().select(F.col("source").alias("path"), "feed")
    if use_input_ledger:
        done = done.unionByName(lake.read_table(spark, root, "load_ledger").select(F.col("source").alias("path"), "feed"))
    flagged = _pending_files(classified, done)
    flagged = _stage_files(wh, flagged.withColumn("content", F.when(~F.col("skipped"), F.col("content"))), run_id)
    found = {r["feed"]: (r["todo"], r["skipped"]) for r in
             flagged.groupBy("feed").agg(F.count_if(~F.col("skipped")).alias("todo"),
                                         F.count_if("skipped").alias("skipped")).collect()}
    pending = flagged.filter(~F.col("skipped"))
    counts = _load_files(wh, pending, pending.drop("skipped"), [c for c in codes if found.get(c, (0, 0))[0]], run_id, run_ts)

    report = []
    for feed in (f for f in schemas.FEEDS if f.code in codes):
        n_todo, n_skipped = found.get(feed.code, (0, 0))
        records, rejected_files = counts.get(feed.code, (0, 0))
        report.append((feed.table, n_todo - rejected_files, n_skipped, rejected_files, records, records))
    status = "OK" if all(r[3] == 0 for r in report) else "PARCIAL"
    return spark.createDataFrame([r + (status,) for r in report], REPORT_SCHEMA)


def load_lake_folder(spark: SparkSession, directory: str, ledger: DataFrame, warehouse: str,
                     run_ts: datetime | None = None, run_id: str | None = None) -> DataFrame:
    """Load a lake that lies as files below ``directory`` and report the outcome of every file.

    Works as :func:`process_lake`; ``ledger`` (``source, feed``) names files loaded before, beside the
    warehouse's own ledger. Returns ``path`` (below the folder), ``feed``, ``outcome`` (``unmatched``,
    ``skipped``, ``rejected`` or ``loaded``) and ``records``, the rows appended from the file.
    """
    run_ts = run_ts or session.utc_now()
    run_id = run_id or session.new_run_id(run_ts)
    named = routing.classify_files(lake.with_path_parts(lake.list_lake_directory(spark, directory)))
    files = load_listed(Warehouse(spark, warehouse), named, lambda pending: lake.read_lake_files(pending, directory),
                        ledger, run_id, run_ts)
    return files.select("path", "feed", "outcome", "records")


def load_listed(wh: Warehouse, named: DataFrame, read: Callable[[DataFrame], DataFrame], ledger: DataFrame,
                run_id: str, run_ts: datetime) -> DataFrame:
    """Load the files that ``named`` lists (``path, feed``) and return the outcome of each.

    ``read`` gives the bytes of the files that are neither in ``ledger`` nor in the warehouse's own. Returns
    ``path``, ``feed``, ``outcome``, ``records`` and, for rejected files, the ``reason``. Asking again for a
    finished run gives its report again and loads nothing.
    """
    listed = schemas.parse_schema("path string, feed string, skipped boolean")
    finished = wh.is_committed(run_id)
    if not finished:
        # written down, so that the report speaks of the files and the ledger as they were before the load
        done = wh.ledger().select("source", "feed").unionByName(ledger.select("source", "feed"))
        wh.write(_pending_files(named, done.withColumnRenamed("source", "path")), "_folder_files", run_id, listed)
    flagged = wh.table_run("_folder_files", run_id, listed)
    pending = flagged.filter("feed is not null and not skipped")
    codes = [r["feed"] for r in pending.select("feed").distinct().collect()]
    if not finished:
        contents = routing.classify_files(lake.with_path_parts(read(pending)))
        _load_files(wh, pending, _stage_files(wh, contents, run_id), codes, run_id, run_ts)

    records = wh.spark.createDataFrame([], "path string, records bigint")
    for code in codes:
        feed = schemas.FEED_BY_CODE[code]
        records = records.unionByName(wh.table_run(feed.table, run_id, feed.schema).groupBy(F.col("filename").alias("path"))
                                      .agg(F.count("*").alias("records")))
    rejected = _rejected_files(wh, codes, run_id).groupBy("path").agg(F.min("reason").alias("reason"), F.lit(True).alias("rejected"))
    outcome = (F.when(F.col("feed").isNull(), "unmatched").when(F.col("skipped"), "skipped")
               .when(F.col("rejected"), "rejected").otherwise("loaded"))
    return (flagged.join(rejected, "path", "left").join(records, "path", "left").withColumn("outcome", outcome)
            .select("path", "feed", "outcome", F.when(F.col("outcome") == "loaded", F.coalesce("records", F.lit(0)))
                    .otherwise(0).cast("bigint").alias("records"), "reason"))


def run_rejects(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rejected files and rows of every committed lake run in ``warehouse``."""
    wh = Warehouse(spark, warehouse)
    parts = []
    for feed in schemas.FEEDS:
        parts.append(wh.table(f"{REJECTS_TABLE}/{feed.code}", schemas.REJECTS))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("feed", "source", "level", "row_no", "reason")


def lake_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every failure a lake run would meet on the files it parses, without loading anything.

    The workbooks of all feeds are expanded together, once, into a table in the shared folder. JSON exports
    and printed documents have no rejects, so they are not read.
    """
    classified = L.classified_files(spark, root).filter(F.col("feed").isNotNull())
    done = lake.read_table(spark, root, "load_ledger").select(F.col("source").alias("path"), "feed").distinct()
    todo = classified.join(done, ["path", "feed"], "left_anti")
    ts = session.utc_now()
    docs = lake.as_documents(todo.drop("basename", "etiqueta", "file_date")).withColumn("source", F.col("path"))
    sheets = session.work_dir(spark, "rejects")
    workbooks = balance(docs.filter(F.col("feed").isin(*tabular.WORKBOOK_FEEDS)))
    tabular.expand_sheets(workbooks, [*tabular.KEY_COLUMNS, "feed"]).write.partitionBy("feed").parquet(sheets)
    expanded = spark.read.parquet(sheets)
    _, out = tabular.parse_feed(docs.filter(F.col("feed") == "PLATCO"), "PLATCO", ts)
    for code in tabular.WORKBOOK_FEEDS:
        out = out.unionByName(tabular.parse_feed(docs, code, ts, expanded.filter(F.col("feed") == code))[1])
    return out


def skip_loaded_files(spark: SparkSession, root: str, key: str = "path") -> DataFrame:
    """Classified lake files flagged as already loaded, by full path or by base name per table."""
    classified = L.classified_files(spark, root).filter(F.col("feed").isNotNull()).select("path", "basename", "feed")
    if key == "path":
        done = (lake.read_table(spark, root, "load_ledger")
                .select(F.col("source").alias("path"), "feed").distinct().withColumn("_hit", F.lit(True)))
        joined = classified.join(done, ["path", "feed"], "left")
    elif key == "basename":
        tables = spark.createDataFrame([(f.code, f.table) for f in schemas.FEEDS], "feed string, target_table string")
        loaded = loaded_files(spark, root).withColumn("_hit", F.lit(True))
        joined = (classified.join(F.broadcast(tables), "feed")
                  .join(loaded, ["target_table", "basename"], "left"))
    else:
        raise ValueError("key must be 'path' or 'basename'")
    return joined.select("path", "feed", F.coalesce("_hit", F.lit(False)).alias("already_loaded"))


def loaded_files(spark: SparkSession, root: str) -> DataFrame:
    """Distinct base names already loaded into each warehouse table."""
    lin = lake.read_table(spark, root, "loaded_lineage").filter(F.col("filename").isNotNull())
    return (lin.select("target_table", F.substring_index("filename", "/", -1).alias("basename"))
            .filter(F.col("basename") != "").distinct())


# --------------------------------------------------------------------------------------------
# Mailbox to lake (landing) and transfer alerts
# --------------------------------------------------------------------------------------------

def _extension_ok(name) -> F.Column:
    low = F.lower(name)
    cond = F.lit(False)
    for ext in mail.LANDING_EXTENSIONS:
        cond = cond | low.endswith("." + ext)
    return cond


def new_messages(spark: SparkSession, root: str, run_ts: datetime, wanted: list[str] | None = None,
                 extra_ledger: DataFrame | None = None) -> DataFrame:
    """Messages pending for ingest with their site label ``etiqueta`` and headers."""
    pend = MB.pending_messages(spark, root, [MB.INGEST_FEED], wanted, extra_ledger)
    msgs = MB.messages(spark, root).select("msg_id", "payload").join(pend.select("msg_id", "etiqueta"), "msg_id")
    return mail.with_headers(msgs, run_ts)


def new_attachments(spark: SparkSession, root: str, msgs: DataFrame) -> DataFrame:
    """Attachments of ``msgs`` (see :func:`new_messages`) with their lake ``path``, bytes and digest ``sha``."""
    atts = (mail.attachment_parts(mail.flatten_parts(msgs)).filter(_extension_ok(F.col("filename")))
            .join(msgs.select("msg_id", "etiqueta", "msg_date"), "msg_id"))
    atts = atts.withColumn("path", mail.lake_path(F.col("etiqueta"), F.col("msg_date"), F.col("filename")))
    return mail.attach_payloads(atts, MB.blobs(spark, root)).select(
        "msg_id", "attachment_id", "path", "etiqueta", "filename", "content",
        F.when(F.col("content").isNotNull(), F.sha2("content", 256)).alias("sha"))


def lake_digests(objects: DataFrame, paths: DataFrame) -> DataFrame:
    """``path`` and ``sha`` of those lake ``objects`` that ``paths`` names; the bytes of others are not hashed."""
    return (objects.join(paths.select("path").distinct(), "path", "left_semi")
            .select("path", F.sha2("content", 256).alias("sha")).dropDuplicates(["path"]))


def landing_plan(attachments: DataFrame, existing: DataFrame) -> DataFrame:
    """Landing outcome of ``attachments``, given ``path`` and ``sha`` of what the lake holds at their paths.

    First writer wins per path: the smallest message id (then attachment id) among new candidates;
    other candidates are ``existing`` when their bytes equal the winner's, else ``rejected``. A path
    already in the lake is ``existing`` with equal bytes and ``rejected`` otherwise. Bytes are compared by
    ``sha``, null for a missing blob; all other columns of ``attachments`` pass through.
    """
    j = attachments.join(existing.withColumnRenamed("sha", "lake_sha"), "path", "left")
    candidate = F.col("sha").isNotNull() & F.col("lake_sha").isNull()
    # candidates come first, so the first row of a path is its winner if it has any
    w = Window.partitionBy("path").orderBy(~candidate, "msg_id", "attachment_id")
    judged = j.withColumns({"_rank": F.row_number().over(w), "_held_sha": F.coalesce("lake_sha", F.first("sha").over(w))})
    outcome = (F.when(F.col("sha").isNull(), "rejected").when(candidate & (F.col("_rank") == 1), "uploaded")
               .when(F.col("sha") == F.col("_held_sha"), "existing").otherwise("rejected"))
    reason = F.when(F.col("sha").isNull(), "missing blob").when(outcome == "rejected", "different bytes at path")
    return judged.select(*[c for c in attachments.columns if c != "sha"], outcome.alias("outcome"), reason.alias("reason"))


def land_attachments(spark: SparkSession, root: str, run_ts: datetime | None = None,
                     wanted: list[str] | None = None) -> DataFrame:
    """Landing outcome of every attachment of pending labelled messages (nothing is written)."""
    attachments = new_attachments(spark, root, new_messages(spark, root, run_ts or session.utc_now(), wanted))
    # the plan needs no bytes, so they stay out of its shuffles
    sized = attachments.withColumn("size", F.length("content").cast("bigint")).drop("content")
    plan = landing_plan(sized, lake_digests(lake.lake_listing(spark, root), attachments))
    return plan.select("msg_id", "attachment_id", "path", "size", "outcome", "reason")


ATTACHMENTS = schemas.parse_schema("msg_id string, attachment_id string, path string, etiqueta string, filename string, "
                                   "content binary, sha string")
PLANNED = schemas.parse_schema("msg_id string, attachment_id string, path string, etiqueta string, filename string, "
                               "content binary, outcome string, reason string")


def _known_digests(wh: Warehouse, objects: DataFrame, attachments: DataFrame, run_id: str) -> DataFrame:
    """Digests of the lake objects at the paths of ``attachments``.

    Each object is hashed once in its life: the digests are kept in the warehouse and later runs look them
    up. Landed attachments are objects too. When no path is new, no bytes are read at all.
    """
    objects = objects.select("path", "content").unionByName(landed_files(wh).select("path", "content"))
    known = wh.table("lake_digests", schemas.DIGESTS)
    targets = attachments.select("path").distinct()
    unknown = targets.join(objects.select("path"), "path", "left_semi").join(known, "path", "left_anti")
    if wh.write(unknown, "_staging_unknown", run_id):
        found = wh.table_run("_staging_unknown", run_id, schemas.parse_schema("path string"))
        wh.write(lake_digests(objects, found), "lake_digests", run_id, schemas.DIGESTS)
        known = known.unionByName(wh.table_run("lake_digests", run_id, schemas.DIGESTS))
        wh.discard("_staging_unknown", run_id)
    return known.join(targets, "path", "left_semi").dropDuplicates(["path"])


INGEST_REPORT = ("uploaded bigint, existing bigint, rejected bigint, alerts_parsed bigint, "
                 "alerts_loaded bigint, messages_marked bigint")


def ingest_mailbox(spark: SparkSession, root: str, warehouse: str, run_ts: datetime | None = None,
                   wanted: list[str] | None = None, run_id: str | None = None) -> DataFrame:
    """Land new attachments in the lake, load transfer alerts, then mark messages in the ledger."""
    run_ts = run_ts or session.utc_now()
    run_id = run_id or session.new_run_id(run_ts)
    wh = Warehouse(spark, warehouse)
    if wh.is_committed(run_id):
        return spark.createDataFrame([(0,) * 6], INGEST_REPORT)
    msgs = stage(wh, new_messages(spark, root, run_ts, wanted, wh.ledger()), "_staging_messages", run_id)
    wh.write(new_attachments(spark, root, msgs), "_staging_attachments", run_id)
    attachments = wh.table_run("_staging_attachments", run_id, ATTACHMENTS)
    plan = landing_plan(attachments, _known_digests(wh, lake.lake_listing(spark, root), attachments, run_id))
    wh.write(plan, "_staging_landing", run_id)
    plan = wh.table_run("_staging_landing", run_id, PLANNED)
    uploads = plan.filter(F.col("outcome") == "uploaded").select(
        "path", F.lit(run_ts).cast("timestamp").alias("modification_time"),
        F.length("content").cast("bigint").alias("length"), "content")
    wh.write(lake.with_path_parts(uploads), "lake_landed", run_id, schemas.LANDED, schemas.LANDED_PARTITIONS)
    wh.write(plan.filter(F.col("outcome") == "rejected").select(
        F.lit("ingest").alias("feed"), F.concat_ws("/", "msg_id", "attachment_id").alias("source"),
        F.lit("file").alias("level"), F.lit(None).cast("bigint").alias("row_no"), "reason"),
        f"{REJECTS_TABLE}/ingest", run_id, schemas.REJECTS)

    transfers = alerts.parse_transfer_alerts(MB.alert_bodies(msgs), run_ts)
    loaded = wh.write(transfers, "zelle_transfers", run_id, schemas.ZELLE_TRANSFERS)

    bank_msgs = msgs.filter(alerts.bank_of(F.col("sender")).isNotNull()).select("msg_id")
    att_msgs = plan.filter(F.col("outcome") != "rejected").select("msg_id")
    marked = att_msgs.unionByName(bank_msgs).distinct()
    n_marked = wh.commit(run_id, marked.select(F.col("msg_id").alias("source"), F.lit(MB.INGEST_FEED).alias("feed")),
                         run_ts)
    outcome_counts = {r["outcome"]: r["n"] for r in plan.groupBy("outcome").agg(F.count("*").alias("n")).collect()}
    row = (outcome_counts.get("uploaded", 0), outcome_counts.get("existing", 0), outcome_counts.get("rejected", 0),
           loaded, loaded, n_marked)
    wh.discard("_staging_messages", run_id)
    wh.discard("_staging_attachments", run_id)
    wh.discard("_staging_landing", run_id)
    return spark.createDataFrame([row], INGEST_REPORT)


DAILY_REPORT = ("target_table string, landed bigint, files bigint, skipped bigint, rejected_files bigint, "
                "records bigint, loaded bigint, status string")


def ingest_and_load(spark: SparkSession, root: str, warehouse: str, run_ts: datetime | None = None,
                    wanted: list[str] | None = None, run_id: str | None = None) -> DataFrame:
    """The daily run: land new attachments, load every new lake file, and report per table.

    ``landed`` counts the attachments landed now whose names belong to the table's feed; transfers
    from alert messages have a row of their own. A rerun finds nothing new, and a run that stopped
    half-way goes on under its old ``run_id``.
    """
    run_ts = run_ts or session.utc_now()
    run_id = run_id or session.new_run_id(run_ts)
    wh = Warehouse(spark, warehouse)
    transfers = ingest_mailbox(spark, root, warehouse, run_ts, wanted, f"{run_id}-ingest").first()["alerts_loaded"]
    arrived = routing.classify_files(lake.with_path_parts(
        wh.table_run("lake_landed", f"{run_id}-ingest", schemas.LANDED).select("path")))
    landed = {r["feed"]: r["count"] for r in arrived.groupBy("feed").count().collect()}
    rows = [(r["target_table"], landed.get(code, 0), *r[1:]) for code, r in
            zip([f.code for f in schemas.FEEDS],
                process_lake(spark, root, warehouse, run_ts, run_id=f"{run_id}-load").collect())]
    if rows:
        rows.append(("zelle_transfers", 0, 0, 0, 0, transfers, transfers, rows[0][-1]))
    return spark.createDataFrame(rows, DAILY_REPORT)


# --------------------------------------------------------------------------------------------
# Mailbox straight to tables
# --------------------------------------------------------------------------------------------

def new_mail(spark: SparkSession, root: str, feeds: list[str], run_ts: datetime, wanted: list[str] | None = None,
             extra_ledger: DataFrame | None = None, msgs: DataFrame | None = None) -> DataFrame:
    """Messages pending for any of ``feeds`` with those feeds (``pending``), their site label and headers."""
    base = msgs if msgs is not None else MB.messages(spark, root)
    pend = (MB.pending_messages(spark, root, feeds, wanted, extra_ledger, base)
            .groupBy("msg_id", "etiqueta").agg(F.collect_set("feed").alias("pending")))
    return mail.with_headers(base.select("msg_id", "payload").join(pend, "msg_id"), run_ts)


def mail_documents(msgs: DataFrame, blobs: DataFrame) -> DataFrame:
    """Attachments of ``msgs`` (see :func:`new_mail`) routed to their pending feeds, shaped as parser input.

    One row per attachment and ``feed``. ``filename`` is the lake path the attachment would land at,
    so lineage matches across the lake and mail paths; ``content`` is null when the blob is missing.
    """
    routed = (MB.routed_attachments(msgs).withColumn("feed", F.explode("feeds"))
              .join(msgs.select("msg_id", "etiqueta", "msg_date", "pending"), "msg_id")
              .filter(F.array_contains("pending", F.col("feed"))))
    with_bytes = mail.attach_payloads(routed, blobs)
    return with_bytes.select(
        "feed", F.concat_ws("/", "msg_id", "attachment_id").alias("source"), "msg_id", "etiqueta",
        mail.lake_path(F.col("etiqueta"), F.col("msg_date"), F.col("filename")).alias("filename"),
        F.col("msg_id").alias("gmail_msg_id"), "content")


SYNC_REPORT = "feed string, messages bigint, parsed bigint, loaded bigint, status string"


def sync_feeds(spark: SparkSession, root: str, warehouse: str, feeds: list[str], run_ts: datetime | None = None,
               wanted: list[str] | None = None, run_id: str | None = None,
               msgs: DataFrame | None = None) -> dict[str, tuple[int, int, int]]:
    """Load mail feeds; returns ``(messages, parsed rows, rejected files)`` of each.

    The messages are merged once, then flattened and routed once, and their attachments staged by feed. Every feed then
    commits on its own as run ``<run_id>-<feed>``, so a restarted run goes on with the feeds left.
    """
    run_ts = run_ts or session.utc_now()
    run_id = run_id or session.new_run_id(run_ts)
    wh = Warehouse(spark, warehouse)
    counts = dict.fromkeys(feeds, (0, 0, 0))
    open_feeds = [f for f in feeds if not wh.is_committed(f"{run_id}-{f}")]
    if not open_feeds:
        return counts
    new = stage(wh, new_mail(spark, root, open_feeds, run_ts, wanted, wh.ledger(), msgs), "_staging_messages", run_id)
    docs = stage(wh, mail_documents(new, MB.blobs(spark, root)), "_staging_mail", run_id, "feed")
    arrived = {r["feed"] for r in docs.select("feed").distinct().collect()}
    counts |= for_each_feed(lambda feed: _sync_staged(wh, docs.filter(F.col("feed") == feed).drop("feed"), feed,
                                                      f"{run_id}-{feed}", run_ts), [f for f in open_feeds if f in arrived])
    wh.discard("_staging_messages", run_id)
    wh.discard("_staging_mail", run_id)
    return counts


def _sync_staged(wh: Warehouse, docs: DataFrame, feed: str, run_id: str, run_ts: datetime) -> tuple[int, int, int]:
    code = schemas.MAIL_FEED_TO_CODE[feed]
    good, rejects = staged_parse(wh, docs.filter(F.col("content").isNotNull()), code, run_id, run_ts, f"{feed}_sheets")
    missing = docs.filter(F.col("content").isNull()).select(
        F.lit(feed).alias("feed"), "source", F.lit("file").alias("level"),
        F.lit(None).cast("bigint").alias("row_no"), F.lit("missing blob").alias("reason"))
    parsed = wh.write(good, schemas.FEED_BY_CODE[code].table, run_id, schemas.FEED_BY_CODE[code].schema)
    table = f"{REJECTS_TABLE}/{feed}"
    wh.write(rejects.unionByName(missing), table, run_id, schemas.REJECTS)
    file_rejects = wh.table_run(table, run_id, schemas.REJECTS).filter(F.col("level") == "file").count()
    n_messages = wh.commit(run_id, docs.select(F.col("msg_id").alias("source"), F.lit(feed).alias("feed")), run_ts)
    return n_messages, parsed, file_rejects


def sync_one(feed: str):
    """Query function ``(spark, root[, warehouse])`` loading one mail feed and returning its new rows."""
    def run(spark: SparkSession, root: str, warehouse: str | None = None, run_ts: datetime | None = None,
            wanted: list[str] | None = None) -> DataFrame:
        folder = warehouse or session.work_dir(spark, f"sync_{feed}")
        started = run_ts or session.utc_now()
        run_id = session.new_run_id(started)
        sync_feeds(spark, root, folder, [feed], started, wanted, run_id)
        target = schemas.FEED_BY_CODE[schemas.MAIL_FEED_TO_CODE[feed]]
        return Warehouse(spark, folder).table_run(target.table, f"{run_id}-{feed}", target.schema)
    run.__name__ = f"sync_{feed}"
    run.__doc__ = f"Load the '{feed}' attachments of pending labelled messages into their table."
    return run


def sync_mailbox(spark: SparkSession, root: str, warehouse: str, run_ts: datetime | None = None,
                 feeds: list[str] | None = None, wanted: list[str] | None = None) -> DataFrame:
    """Run every selected mail feed (unknown names fail before any work) and report per feed."""
    selected = routing.validate_mail_feeds(feeds)
    counts = sync_feeds(spark, root, warehouse, selected, run_ts, wanted)
    rows = [(feed, messages, parsed, parsed, rejects) for feed, (messages, parsed, rejects) in counts.items()]
    status = "OK" if all(r[4] == 0 for r in rows) else "PARCIAL"
    return spark.createDataFrame([r[:4] + (status,) for r in rows], SYNC_REPORT)


# --------------------------------------------------------------------------------------------
# Query entry points: one run each into a new warehouse folder under the shared checkpoint folder
# --------------------------------------------------------------------------------------------

def process_lake_run(spark: SparkSession, root: str) -> DataFrame:
    """One lake load of every feed into a new warehouse; returns the per-table report."""
    return process_lake(spark, root, session.work_dir(spark, "process_lake"))


def ingest_and_load_run(spark: SparkSession, root: str) -> DataFrame:
    """One daily run into a new warehouse; returns the per-table report."""
    return ingest_and_load(spark, root, session.work_dir(spark, "ingest_and_load"))


def ingest_mailbox_run(spark: SparkSession, root: str) -> DataFrame:
    """One mailbox ingest into a new warehouse; returns the one-row report."""
    return ingest_mailbox(spark, root, session.work_dir(spark, "ingest_mailbox"))


def sync_mailbox_run(spark: SparkSession, root: str) -> DataFrame:
    """One mailbox sync of the eight feeds into a new warehouse; returns the per-feed report."""
    return sync_mailbox(spark, root, session.work_dir(spark, "sync_mailbox"))


def recover_invoices_run(spark: SparkSession, root: str) -> DataFrame:
    """Append the lenient invoice backfill to a new warehouse's invoices table; returns its rows."""
    run_ts = session.utc_now()
    run_id = session.new_run_id(run_ts)
    wh = Warehouse(spark, session.work_dir(spark, "recover_invoices"))
    rows = L.recover_invoices(spark, root, run_ts)
    n = wh.write(rows, "invoices", run_id, schemas.INVOICES)
    wh.commit(run_id, spark.createDataFrame([], "source string, feed string"), run_ts)
    return wh.table("invoices", schemas.INVOICES) if n else spark.createDataFrame([], schemas.INVOICES)


sync_z_reports = sync_one("z")
sync_invoices = sync_one("facturas")
sync_credit_notes = sync_one("nc")
sync_megasoft = sync_one("megasoft")
sync_pedidosya = sync_one("pedidosya")
sync_ubii_batches = sync_one("ubii")
sync_credicard = sync_one("credicard")
sync_platco = sync_one("platco")


# Reference SQL (DuckDB dialect): distinct base names already loaded into each warehouse table.
LOADED_FILES_SQL = """
SELECT DISTINCT target_table, regexp_extract(filename, '[^/]*$') AS basename
FROM loaded_lineage
WHERE filename IS NOT NULL AND regexp_extract(filename, '[^/]*$') <> ''
"""

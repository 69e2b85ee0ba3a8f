"""Mailbox jobs over an exported mailbox: identity, parts, headers, bodies, labels, alerts.

The export holds ``mail_messages`` (one row per exported copy), ``mail_attachments`` (blobs),
``mail_labels`` and ``load_ledger``. Copies of a message are merged once by ``msg_id`` (one shuffle);
everything after that is keyed by ``msg_id`` and stays co-partitioned.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream import schemas, session
from tillstream.operators import alerts, mail, routing
from tillstream.plans import analytics
from tillstream.sources import lake

INGEST_FEED = "ingest"
#: Ledger feed of jobs that read alerts only, so that a later ingest still lands the attachments.
ALERT_FEED = "alerts"


def site_labels(spark: SparkSession, root: str, wanted: list[str] | None = None) -> list[str]:
    """Names of the labels that stand for sites: the argument, else the ``site_labels`` table.

    The table has one row per site of the business, so its names fit a filter expression.
    """
    if wanted is not None:
        return wanted
    return [row["name"] for row in lake.read_table(spark, root, "site_labels").select("name").collect()]


def messages(spark: SparkSession, root: str) -> DataFrame:
    return mail.distinct_messages(lake.read_table(spark, root, "mail_messages"))


def labels(spark: SparkSession, root: str) -> DataFrame:
    return lake.read_table(spark, root, "mail_labels")


def ledger(spark: SparkSession, root: str) -> DataFrame:
    return lake.read_table(spark, root, "load_ledger")


def blobs(spark: SparkSession, root: str) -> DataFrame:
    return lake.read_table(spark, root, "mail_attachments")


def mime_parts(spark: SparkSession, root: str) -> DataFrame:
    """Every MIME part of every distinct message, root included."""
    return mail.mime_parts(mail.flatten_parts(messages(spark, root)))


def message_headers(spark: SparkSession, root: str, run_ts: datetime | None = None) -> DataFrame:
    """Sender, calendar date and subject of each distinct message."""
    return mail.message_headers(messages(spark, root), run_ts or session.utc_now())


def label_messages(spark: SparkSession, root: str, wanted: list[str] | None = None) -> DataFrame:
    """Site label of each message carrying one (alphabetically first wanted label)."""
    return mail.label_messages(messages(spark, root), labels(spark, root), site_labels(spark, root, wanted))


def pending_messages(spark: SparkSession, root: str, feeds: list[str] | None = None,
                     wanted: list[str] | None = None, extra_ledger: DataFrame | None = None,
                     msgs: DataFrame | None = None) -> DataFrame:
    """Labelled messages still to process per feed (processed mark and ledger honoured).

    ``msgs`` restricts the work to given distinct messages (a stream's micro-batch).
    """
    feeds = feeds or [INGEST_FEED] + list(schemas.MAIL_FEEDS)
    led = ledger(spark, root).select("source", "feed")
    if extra_ledger is not None:
        led = led.unionByName(extra_ledger.select("source", "feed"))
    return mail.pending_messages(msgs if msgs is not None else messages(spark, root), labels(spark, root), led,
                                 feeds, site_labels(spark, root, wanted))


def pending_alerts(spark: SparkSession, root: str, extra_ledger: DataFrame, msgs: DataFrame) -> DataFrame:
    """Messages of a micro-batch whose alerts neither an ingest nor an alert job has read."""
    read = extra_ledger.filter(F.col("feed") == ALERT_FEED).select("source", F.lit(INGEST_FEED).alias("feed"))
    return pending_messages(spark, root, [INGEST_FEED], None, extra_ledger.select("source", "feed").union(read), msgs)


def message_bodies_text(spark: SparkSession, root: str) -> DataFrame:
    """One readable body per distinct message (plain text, else HTML as text)."""
    msgs = messages(spark, root)
    return mail.bodies_text(mail.message_bodies(mail.flatten_parts(msgs)), msgs)


def routed_attachments(msgs: DataFrame) -> DataFrame:
    """Attachments of messages with the mail feeds their names route to."""
    atts = mail.attachment_parts(mail.flatten_parts(msgs))
    has_ndc = F.max(routing.is_ndc_name(F.col("filename")).cast("int")).over(
        Window.partitionBy("msg_id")) > 0
    return atts.withColumn("feeds", routing.mail_feed_rules(F.col("filename"), has_ndc))


def message_attachments(spark: SparkSession, root: str) -> DataFrame:
    """Every attachment with its routed feeds, whether its blob exists and its SHA-256."""
    atts = routed_attachments(messages(spark, root))
    b = mail.distinct_blobs(blobs(spark, root)).withColumn("blob_found", F.lit(True))
    joined = atts.join(b, ["msg_id", "attachment_id"], "left")
    return joined.select("msg_id", "attachment_id", "filename", "feeds",
                         F.coalesce("blob_found", F.lit(False)).alias("blob_found"),
                         F.when(F.col("content").isNotNull(), F.sha2("content", 256)).alias("sha256"))


# --------------------------------------------------------------------------------------------
# Transfer alerts
# --------------------------------------------------------------------------------------------

def alert_inputs(spark: SparkSession, root: str, msg_ids: DataFrame, wanted: list[str] | None = None,
                 msgs: DataFrame | None = None) -> DataFrame:
    """``msg_id, etiqueta, sender, msg_date, body`` for the given labelled messages."""
    base = msgs if msgs is not None else messages(spark, root)
    return alert_bodies(mail.with_headers(base.join(msg_ids.select("msg_id", "etiqueta"), "msg_id"), session.utc_now()))


def alert_bodies(msgs: DataFrame) -> DataFrame:
    """``msg_id, etiqueta, sender, msg_date, body`` of those messages, given with their headers, that a bank sent."""
    from_bank = msgs.filter(alerts.bank_of(F.col("sender")).isNotNull())
    bodies = mail.message_bodies(mail.flatten_parts(from_bank))
    return mail.bodies_text(bodies, from_bank, "etiqueta", "sender", "msg_date").drop("is_html")


def ingest_transfer_alerts(spark: SparkSession, root: str, run_ts: datetime | None = None,
                           wanted: list[str] | None = None) -> DataFrame:
    """Transfer rows from alert e-mails of messages pending for the ingest feed."""
    pend = pending_messages(spark, root, [INGEST_FEED], wanted)
    return alerts.parse_transfer_alerts(alert_inputs(spark, root, pend, wanted), run_ts or session.utc_now())


def all_transfers(spark: SparkSession, root: str, wanted: list[str] | None = None, msgs: DataFrame | None = None) -> DataFrame:
    """Transfer rows from every labelled message, ignoring ledger and processed mark.

    ``msgs`` names other distinct messages than those of the mailbox export.
    """
    msgs = messages(spark, root) if msgs is None else msgs
    labelled = mail.label_messages(msgs, labels(spark, root), site_labels(spark, root, wanted))
    return alerts.parse_transfer_alerts(alert_inputs(spark, root, labelled, wanted, msgs), session.utc_now())


def transfer_payer_summary(spark: SparkSession, root: str) -> DataFrame:
    """Transfers, amount, date span, sites and banks per payer."""
    return (all_transfers(spark, root).groupBy("emisor")
            .agg(F.count("*").alias("transfers"), F.sum("monto_usd").alias("total_usd"),
                 F.min("fecha").alias("first_date"), F.max("fecha").alias("last_date"),
                 F.countDistinct("etiqueta").alias("sites"), F.countDistinct("banco").alias("banks")))


def approx_top_payers(spark: SparkSession, root: str, min_share: float = 0.0075) -> DataFrame:
    """Heavy payers: all who sent at least ``min_share`` of the transfers.

    Counts are combined map-side per payer (a partial aggregate), so a payer holding a large share
    of all transfers costs one row per partition in the shuffle.
    """
    counts = all_transfers(spark, root).groupBy("emisor").agg(F.count("*").alias("transfers_est"))
    total = counts.agg(F.sum("transfers_est").alias("total"))
    return counts.crossJoin(F.broadcast(total)).filter(F.col("transfers_est") >= min_share * F.col("total")).drop("total")


def transfers_vs_zelle_tenders(spark: SparkSession, root: str) -> DataFrame:
    """Transfer alerts beside ZELLE tenders on invoices, per site and day."""
    tr = (all_transfers(spark, root).filter(F.col("fecha").isNotNull())
          .groupBy("etiqueta", F.col("fecha").alias("date"))
          .agg(F.count("*").alias("transfers"), F.sum("monto_usd").alias("transfer_usd")))
    zelle = (analytics.invoices(spark, root)
             .select("etiqueta", F.col("fecha_documento").alias("date"), F.explode("medios_pago").alias("t"))
             .filter((F.col("t.medio") == "ZELLE") & F.col("date").isNotNull())
             .groupBy("etiqueta", "date")
             .agg(F.count("*").alias("zelle_lines"), F.sum("t.monto").alias("zelle_bs")))
    both = tr.join(zelle, ["etiqueta", "date"], "full_outer")
    return both.select("etiqueta", "date", F.coalesce("transfers", F.lit(0)).alias("transfers"),
                       F.coalesce("transfer_usd", F.lit(0.0)).alias("transfer_usd"),
                       F.coalesce("zelle_lines", F.lit(0)).alias("zelle_lines"),
                       F.coalesce("zelle_bs", F.lit(0.0)).alias("zelle_bs"))

"""Mailbox export jobs: message identity, MIME flattening, headers, bodies, labels and attachments.

Messages arrive as rows ``msg_id, label_ids, payload`` where ``payload`` is the MIME tree as JSON. A
``StructType`` cannot be recursive, so the tree is peeled level by level: each level is parsed with
``from_json`` keeping ``parts`` as raw JSON strings, and the levels are concatenated in a single
projection per message (no self-join, no re-parsing of upper levels). Deeper trees than
``MAX_DEPTH`` are reported, not silently cut.
"""

from __future__ import annotations

from datetime import datetime

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstream import schemas
from tillstream.functions import exports
from tillstream.functions import html as html_fn
from tillstream.functions import text as tx

cloudpickle.register_pickle_by_value(html_fn)
cloudpickle.register_pickle_by_value(exports)

NODE_SCHEMA = schemas.parse_schema(
    "partId string, mimeType string, filename string, "
    "headers array<struct<name:string,value:string>>, "
    "body struct<size:bigint,data:string,attachmentId:string>")

PROCESSED_LABEL = "PROCESADO"

# Extensions of attachments worth landing.
LANDING_EXTENSIONS = ["txt", "xlsx", "xls", "json", "csv"]


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per ``msg_id``: repeated exports share the payload; labels are unioned."""
    return (messages.groupBy("msg_id")
            .agg(F.first("payload").alias("payload"),
                 F.array_distinct(F.flatten(F.collect_list("label_ids"))).alias("label_ids")))


def flatten_parts(messages: DataFrame) -> DataFrame:
    """One row per MIME part at any depth, root included: ``msg_id, part_path, depth, node``.

    ``part_path`` holds child indices from the root (``[]`` for the root); ordering rows by it gives
    pre-order.
    """
    parts = messages.select("msg_id", F.col("payload").alias("text")).mapInArrow(
        exports.mime_nodes, "msg_id string, part_path array<int>, json string")
    return parts.select("msg_id", "part_path", F.size("part_path").alias("depth"), F.from_json("json", NODE_SCHEMA).alias("node"))


def mime_parts(parts: DataFrame) -> DataFrame:
    """Part listing: type, file name, attachment id, whether data is present and its size."""
    n = F.col("node")
    data = n["body"]["data"]
    return parts.select("msg_id", "part_path", F.col("depth").cast("int"),
                        n["mimeType"].alias("mime_type"), n["filename"].alias("filename"),
                        n["body"]["attachmentId"].alias("attachment_id"),
                        (data.isNotNull() & (data != "")).alias("has_data"),
                        n["body"]["size"].alias("body_size"))


def decode_base64url(c: Column) -> Column:
    """Base64url text (``=`` padding optional) to bytes; null if its length is impossible.

    Well-formed text is decoded as it is. Only text with stray characters goes through the far slower
    clean-up, which drops them one by one.
    """
    standard = F.replace(F.replace(c, F.lit("-"), F.lit("+")), F.lit("_"), F.lit("/"))
    digits = F.regexp_replace(standard, "[^A-Za-z0-9+/]", "")
    return F.coalesce(F.try_to_binary(standard, F.lit("base64")), F.unbase64(F.when(F.length(digits) % 4 != 1, digits)))


def _last_header(headers: Column, name: str) -> Column:
    hits = F.filter(headers, lambda h: F.lower(h["name"]) == name)
    return F.try_element_at(hits, F.lit(-1))["value"]


def header_date(value: Column) -> Column:
    """Calendar day written in an RFC 2822 ``Date`` header, in the header's own offset."""
    m = tx.FLAGS + r"(\d{1,2})\s+([A-Za-z]{3})\s+(\d{4})"
    day = F.regexp_extract(value, m, 1)
    mon = F.initcap(F.regexp_extract(value, m, 2))
    year = F.regexp_extract(value, m, 3)
    text = F.concat_ws(" ", day, mon, year)
    return F.when(F.regexp_like(value, F.lit(m)), F.try_to_date(text, "d MMM yyyy"))


def with_headers(messages: DataFrame, run_ts: datetime) -> DataFrame:
    """Add ``sender, msg_date, subject`` from the root headers (last duplicate wins)."""
    root = F.from_json("payload", NODE_SCHEMA)
    h = root["headers"]
    fallback = F.to_date(F.lit(run_ts).cast("timestamp"))
    return messages.select(
        "*",
        F.coalesce(F.lower(_last_header(h, "from")), F.lit("")).alias("sender"),
        F.coalesce(header_date(_last_header(h, "date")), fallback).alias("msg_date"),
        _last_header(h, "subject").alias("subject"))


def message_headers(messages: DataFrame, run_ts: datetime) -> DataFrame:
    """``msg_id, sender, msg_date, subject`` of each message."""
    return with_headers(messages, run_ts).select("msg_id", "sender", "msg_date", "subject")


def _is_text(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def message_bodies(parts: DataFrame) -> DataFrame:
    """One body per message: the first plain-text part with data, else HTML turned into text.

    Parts are taken in pre-order below the root, or the root itself when it has no children.
    """
    n = F.col("node")
    data = n["body"]["data"]
    has_children = F.max(F.when(F.col("depth") == 1, F.lit(1)).otherwise(F.lit(0))).over(
        Window.partitionBy("msg_id"))
    candidates = (parts.withColumn("_has_children", has_children)
                  .filter(((F.col("depth") > 0) | (F.col("_has_children") == 0)) & _is_text(data)))
    mime = n["mimeType"]
    decoded = F.make_valid_utf8(decode_base64url(data).cast("string"))
    firsts = (candidates
              .groupBy("msg_id")
              .agg(F.min_by(F.when(mime == "text/plain", decoded), F.when(mime == "text/plain", F.col("part_path")))
                   .alias("plain"),
                   F.min_by(F.when(mime == "text/html", decoded), F.when(mime == "text/html", F.col("part_path")))
                   .alias("html")))
    return firsts


_html_text_udf = F.pandas_udf(html_fn.html_to_text_series, T.StringType())


def bodies_text(firsts: DataFrame, messages: DataFrame, *columns: str) -> DataFrame:
    """``msg_id, body, is_html`` for every distinct message (empty body when neither kind exists).

    ``columns`` of ``messages`` are kept.
    """
    plain_ok = F.col("plain").isNotNull() & (tx.ustrip(F.col("plain")) != "")
    with_html = firsts.withColumn("_html_text", _html_text_udf(F.when(~plain_ok, F.col("html"))))
    bodies = with_html.select("msg_id", F.when(plain_ok, F.col("plain"))
                              .otherwise(F.coalesce("_html_text", F.lit(""))).alias("body"),
                              (~plain_ok & F.col("html").isNotNull()).alias("is_html"))
    ids = messages.select("msg_id", *columns)
    return (ids.join(bodies, "msg_id", "left")
            .select("msg_id", *columns, F.coalesce("body", F.lit("")).alias("body"),
                    F.coalesce("is_html", F.lit(False)).alias("is_html")))


def wanted_labels(labels: DataFrame, wanted: list[str] | None, mark: str = PROCESSED_LABEL) -> DataFrame:
    """``label_id, uname`` of the wanted site labels (names compared upper-cased).

    Without a list, every user label except the processed mark is a site label.
    """
    lab = labels.select("label_id", F.upper("name").alias("uname"), "label_type")
    if wanted is not None:
        return lab.filter(F.col("uname").isin([w.upper() for w in wanted])).select("label_id", "uname")
    return lab.filter((F.col("label_type") == "user") & (F.col("uname") != mark.upper())).select("label_id", "uname")


def label_messages(messages: DataFrame, labels: DataFrame, wanted: list[str] | None) -> DataFrame:
    """``msg_id, etiqueta, n_wanted``: the alphabetically first wanted label of each message.

    The label list is a mailbox's own (thousands of entries at most), so it is broadcast.
    """
    lab = wanted_labels(labels, wanted)
    exploded = messages.select("msg_id", F.explode("label_ids").alias("label_id"))
    return (exploded.join(lab, "label_id")
            .groupBy("msg_id")
            .agg(F.min("uname").alias("etiqueta"), F.countDistinct("uname").alias("n_wanted")))


def processed_messages(messages: DataFrame, labels: DataFrame, mark: str = PROCESSED_LABEL) -> DataFrame:
    """Message ids carrying the processed mark on any exported copy."""
    mark_ids = labels.filter(F.upper("name") == mark.upper()).select("label_id")
    return (messages.select("msg_id", F.explode("label_ids").alias("label_id"))
            .join(mark_ids, "label_id", "left_semi").select("msg_id").distinct())


def pending_messages(messages: DataFrame, labels: DataFrame, ledger: DataFrame, feeds: list[str],
                     wanted: list[str] | None) -> DataFrame:
    """``msg_id, feed, etiqueta`` for labelled messages not marked processed and not in the ledger."""
    labelled = label_messages(messages, labels, wanted).select("msg_id", "etiqueta")
    unmarked = labelled.join(processed_messages(messages, labels), "msg_id", "left_anti")
    per_feed = unmarked.select("msg_id", "etiqueta", F.explode(F.array(*[F.lit(f) for f in feeds])).alias("feed"))
    done = ledger.select(F.col("source").alias("msg_id"), "feed").distinct()
    return per_feed.join(done, ["msg_id", "feed"], "left_anti").select("msg_id", "feed", "etiqueta")


def attachment_parts(parts: DataFrame) -> DataFrame:
    """Parts below the root with a non-empty file name and an attachment id."""
    n = F.col("node")
    return (parts.filter((F.col("depth") > 0) & _is_text(n["filename"]) & n["body"]["attachmentId"].isNotNull())
            .select("msg_id", "part_path", n["filename"].alias("filename"),
                    n["body"]["attachmentId"].alias("attachment_id")))


def distinct_blobs(blobs: DataFrame) -> DataFrame:
    """Attachment blobs with exact repeats removed, decoded to bytes."""
    return (blobs.dropDuplicates(["msg_id", "attachment_id"])
            .select("msg_id", "attachment_id", decode_base64url(F.col("data")).alias("content")))


def attach_payloads(atts: DataFrame, blobs: DataFrame) -> DataFrame:
    """Attachments with their bytes (``content`` null when the blob is missing)."""
    return atts.join(distinct_blobs(blobs), ["msg_id", "attachment_id"], "left")


def lake_path(etiqueta: Column, msg_date: Column, filename: Column) -> Column:
    """``LABEL/YYYY/MM/DD/filename`` for an attachment landed from a message."""
    return F.concat_ws("/", etiqueta, F.date_format(msg_date, "yyyy/MM/dd"), filename)

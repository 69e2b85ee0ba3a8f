"""Loads read the lake and the messages once, however many feeds and steps use them (made-up files and messages)."""

from __future__ import annotations

import json
from datetime import datetime

from conftest import LEDGER_SCHEMA, TICKET, add_lake_files, write_table
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.functions import text as tx
from tillstream.plans import mailbox, merged_paths, pipelines
from tillstream.sources.sinks import Warehouse
from tillstream.streaming import jobs

RUN = datetime(2026, 4, 1, 12)


def counted(spark, column):
    """``column`` passed through Python, and how often that has happened."""
    reads = spark.sparkContext.accumulator(0)

    def seen(value):
        reads.add(1)
        return value

    return F.udf(seen, "string")(column), reads


def test_lake_is_read_once(spark, scratch):
    add_lake_files(spark, scratch, {f"N/2026/04/01/{name}": TICKET.format(n=1).encode()
                                    for name in ("FAC1.txt", "FAC2.txt", "NC1.txt", "REPZ1.txt")})
    write_table(spark, scratch, "load_ledger", [("N/2026/04/01/FAC2.txt", "FACT", "r", RUN)], LEDGER_SCHEMA)
    files = spark.read.parquet(f"{scratch}/lake_files.parquet")
    reads = spark.sparkContext.accumulator(0)

    def seen(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    report = pipelines.process_lake(spark, scratch, f"{scratch}/wh", RUN, files=files.mapInArrow(seen, files.schema)).collect()
    assert {r.target_table: (r.files, r.skipped, r.records) for r in report if r.files or r.skipped} == {
        "invoices": (1, 1, 1), "credit_notes": (1, 0, 0), "z_reports": (1, 0, 0)}
    assert reads.value == 4


def mailbox_tables(spark, root):
    parts = [{"filename": name, "body": {"attachmentId": name}} for name in ("FAC1.txt", "NC1.txt", "lost.json")]
    mail = {"headers": [{"name": "Date", "value": "Wed, 1 Apr 2026 10:00:00 -0400"}], "parts": parts}
    alert = {"headers": [{"name": "From", "value": "a@bancoazul.example"}], "mimeType": "text/plain",
             "body": {"data": "QW5hIHNlbnQgeW91IG1vbmV5IEFtb3VudCAkNQ=="}}  # Ana sent you money Amount $5
    write_table(spark, root, "mail_messages", [("m1", ["L1"], json.dumps(mail)), ("m2", ["L1"], json.dumps(alert))],
                "msg_id string, label_ids array<string>, payload string")
    write_table(spark, root, "mail_attachments", [("m1", "FAC1.txt", "eA=="), ("m1", "NC1.txt", "eA==")],
                "msg_id string, attachment_id string, data string")
    write_table(spark, root, "mail_labels", [("L1", "Norte", "user")], "label_id string, name string, label_type string")
    write_table(spark, root, "site_labels", [("NORTE",)], "name string")
    write_table(spark, root, "load_ledger", [("m1", "nc", "r", RUN)], LEDGER_SCHEMA)


def test_messages_are_read_once(spark, scratch):
    mailbox_tables(spark, scratch)
    payload, reads = counted(spark, F.col("payload"))
    msgs = mailbox.messages(spark, scratch).withColumn("payload", payload)
    counts = pipelines.sync_feeds(spark, scratch, f"{scratch}/wh", list(schemas.MAIL_FEEDS), RUN, msgs=msgs)
    assert {feed: n for feed, n in counts.items() if any(n)} == {"facturas": (1, 0, 0), "credicard": (1, 0, 1)}
    assert reads.value == 2
    wh = Warehouse(spark, f"{scratch}/wh")
    jobs.load_alerts(spark, scratch, wh, msgs, "alerts", RUN)
    assert [r.emisor for r in wh.table("zelle_transfers", schemas.ZELLE_TRANSFERS).collect()] == ["ANA"]
    assert reads.value == 4


def test_merged_tables_keep_the_order_of_feeds(spark, scratch):
    mailbox_tables(spark, scratch)
    add_lake_files(spark, scratch, {"N/2026/04/01/FAC2.txt": TICKET.format(n=1).encode()})
    report = merged_paths.merge_load_paths(spark, scratch, f"{scratch}/wh", RUN).collect()
    assert [r.target_table for r in report] == [f.table for f in schemas.FEEDS]
    assert {r.target_table: tuple(r)[1:] for r in report if r.clean_rows} == {"invoices": (1, 0, 0, 1)}


def test_stripped_whitespace_is_that_of_patterns(spark):
    every = spark.range(1, 0xD800).select(F.decode(F.encode(F.expr("decode(unhex(lpad(hex(id), 4, '0')), 'UTF-16BE')"), "UTF-8"), "UTF-8").alias("c"))
    assert every.filter((tx.ustrip(F.concat("c", F.lit("a b"), "c")) == "a b") != F.regexp_like("c", F.lit(r"(?U)^\s$"))).count() == 0

"""Streams that share a warehouse, stop, start again or start anew, and merging of what they leave (made-up files)."""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from threading import Barrier
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from conftest import LEDGER_SCHEMA, TICKET, add_lake_files, write_table
from tillstream import schemas
from tillstream.plans import analytics, pipelines
from tillstream.sources.sinks import Warehouse
from tillstream.streaming import jobs

INVOICES = schemas.INVOICES


def ticket(n):
    return {f"NORTE/2026/04/0{n}/FAC{n}.txt": TICKET.format(n=n).encode()}


def numbers(spark, warehouse):
    return sorted(r.num_documento for r in Warehouse(spark, warehouse).table("invoices", INVOICES).collect())


@pytest.fixture()
def root(spark, scratch):
    """A listing with one invoice file, an empty ledger and a mailbox with one alert."""
    add_lake_files(spark, f"{scratch}/in", ticket(1))
    write_table(spark, f"{scratch}/in", "load_ledger", [], LEDGER_SCHEMA)
    payload = {"headers": [{"name": "From", "value": "a@bancoazul.example"}], "mimeType": "text/plain",
               "body": {"data": "QW5hIHNlbnQgeW91IG1vbmV5IEFtb3VudCAkNQ=="}}  # Ana sent you money Amount $5
    write_table(spark, f"{scratch}/in", "mail_messages", [("m1", ["L1"], 1, json.dumps(payload))],
                "msg_id string, label_ids array<string>, history_id bigint, payload string")
    write_table(spark, f"{scratch}/in", "mail_labels", [("L1", "Norte", "user")], "label_id string, name string, label_type string")
    write_table(spark, f"{scratch}/in", "site_labels", [("NORTE",)], "name string")
    return f"{scratch}/in"


def test_two_streams_load_one_warehouse_at_once(spark, root, scratch):
    warehouse = f"{scratch}/wh"
    with ThreadPoolExecutor() as pool:
        sales = pool.submit(jobs.lake_to_tables, spark, root, warehouse, ["FACT"])
        transfers = pool.submit(lambda: jobs.transfer_alerts_stream(spark, root, warehouse).collect())
        assert [r.emisor for r in transfers.result()] == ["ANA"] and len(sales.result()) == 1
    assert numbers(spark, warehouse) == ["1"]


def test_restart_failed_batch_and_new_checkpoint(spark, root, scratch, monkeypatch):
    warehouse = f"{scratch}/wh"
    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "commit", lambda *_: 1 / 0)  # stops after the data, before the ledger
        with pytest.raises(Exception):
            jobs.lake_to_tables(spark, root, warehouse, ["FACT"])
    assert numbers(spark, warehouse) == []
    jobs.lake_to_tables(spark, root, warehouse, ["FACT"])
    add_lake_files(spark, root, ticket(1) | ticket(2))
    jobs.lake_to_tables(spark, root, warehouse, ["FACT"])
    assert numbers(spark, warehouse) == ["1", "2"]
    add_lake_files(spark, root, ticket(3))
    jobs.lake_to_tables(spark, root, warehouse, ["FACT"], checkpoint=f"{scratch}/new")
    assert numbers(spark, warehouse) == ["1", "2", "3"]


def test_arrivals_count_each_path_once(spark, root, scratch):
    rows = lambda df: sorted(tuple(r) for r in df.select("etiqueta", "file_date", "feed", "files", "bytes").collect())
    jobs.feed_arrivals_stream(spark, root, f"{scratch}/wh")
    add_lake_files(spark, root, ticket(1) | {"NORTE/2026/04/01/notas.md": b"x", "NORTE/2026/04/01/FAC9.txt": b"four"})
    got = rows(jobs.feed_arrivals_stream(spark, root, f"{scratch}/wh"))
    assert [r[2:] for r in got] == [("FACT", 2, len(TICKET.format(n=1)) + 4), ("NONE", 1, 1)]
    files = spark.read.parquet(f"{root}/lake_files.parquet").select("path", "length").distinct()
    assert got == rows(analytics.feed_arrival_calendar_from(files))


def test_merged_tables_read_the_same_and_streams_go_on(spark, root, scratch):
    warehouse = f"{scratch}/wh"
    wh = Warehouse(spark, warehouse)
    add_lake_files(spark, root, ticket(2))
    add_lake_files(spark, root, ticket(3))
    runs = jobs.lake_to_tables(spark, root, warehouse, ["FACT"], max_files=1)
    assert len(runs) == 3
    reader = wh.table("invoices", INVOICES)
    before = sorted(map(str, reader.collect()))
    report = {r.target_table: tuple(r)[1:] for r in jobs.merge_tables(spark, warehouse).collect()}
    assert report["invoices"] == (3, 3, 1) and report["z_reports"] == (0, 0, 0)
    assert sorted(map(str, reader.collect())) == before == sorted(map(str, wh.table("invoices", INVOICES).collect()))
    assert wh.ledger().count() == 3 and {r.run_id for r in wh.ledger().collect()} == set(runs)

    add_lake_files(spark, root, ticket(4) | ticket(2))
    runs += jobs.lake_to_tables(spark, root, warehouse, ["FACT"])
    assert numbers(spark, warehouse) == ["1", "2", "3", "4"]
    again = {r.target_table: tuple(r)[1:] for r in jobs.merge_tables(spark, warehouse, own_runs=runs).collect()}
    assert again["invoices"] == (4, 2, 1) and numbers(spark, warehouse) == ["1", "2", "3", "4"]
    assert all(not wh._listed(wh.path("invoices", run)) for run in runs)


def test_merge_that_stopped_half_way_changes_nothing(spark, scratch, monkeypatch):
    wh = Warehouse(spark, f"{scratch}/wh")
    for run in ("a", "b"):
        wh.write(spark.createDataFrame([(run,)], "num_documento string"), "invoices", run, INVOICES)
        wh.commit(run, spark.createDataFrame([], "source string, feed string"), datetime(2026, 4, 1))
    with monkeypatch.context() as patch:
        patch.setattr("tillstream.sources.sinks.json", SimpleNamespace(loads=json.loads, dumps=lambda *_: 1 / 0))
        with pytest.raises(ZeroDivisionError):
            wh.merge({"invoices": INVOICES})
    assert numbers(spark, f"{scratch}/wh") == ["a", "b"]
    wh.merge({"invoices": INVOICES})
    assert numbers(spark, f"{scratch}/wh") == ["a", "b"] and len(wh.folders("invoices")) == 1


def test_tables_are_merged_side_by_side(spark, scratch, monkeypatch):
    wh = Warehouse(spark, f"{scratch}/wh")
    for run in ("a", "b"):
        for table in ("invoices", "credit_notes"):
            wh.write(spark.createDataFrame([(run,)], "num_documento string"), table, run, INVOICES)
        wh.commit(run, spark.createDataFrame([], "source string, feed string"), datetime(2026, 4, 1))
    both, read = Barrier(2, timeout=60), Warehouse._read

    def meet(*args):
        both.wait()  # passes once the other table is being merged too
        return read(*args)

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "_read", meet)
        wh.merge({"invoices": INVOICES, "credit_notes": INVOICES})
    for table in ("invoices", "credit_notes"):
        assert len(wh.folders(table)) == 1
        assert sorted(r.num_documento for r in wh.table(table, INVOICES).collect()) == ["a", "b"]


def test_staged_files_do_not_multiply_with_feeds(spark, scratch):
    wh, partitions = Warehouse(spark, f"{scratch}/wh"), spark.conf.get("spark.sql.shuffle.partitions")
    rows = spark.range(1800).select("id", F.concat(F.lit("feed"), F.col("id") % len(schemas.FEEDS)).alias("feed"))
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "45")
        staged = pipelines.stage(wh, rows, "_staging", "a", "feed")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert len(staged.inputFiles()) <= 45
    assert sorted(map(tuple, staged.select("id", "feed").collect())) == sorted(map(tuple, rows.collect()))

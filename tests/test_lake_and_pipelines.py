"""Lake jobs against reference SQL, and exactly-once loading on a small made-up lake."""

from __future__ import annotations

from datetime import datetime

import duckdb
import pytest
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.plans import analytics, lake, pipelines
from tillstream.sources.sinks import Warehouse

RUN = datetime(2026, 4, 1, 12, 0, 0)


def duck(sf_dir: str, sql: str, tables: list[str]):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf_dir}/{t}.parquet'")
    return con.sql(sql).fetchall()


def norm(rows):
    out = []
    for r in rows:
        out.append(tuple(tuple(x) if isinstance(x, list) else (str(x) if x is not None else None) for x in r))
    return sorted(out, key=lambda t: tuple("" if v is None else str(v) for v in t))


@pytest.mark.parametrize("name,fn,tables", [
    ("classify", lake.classify_lake_files, ["lake_files"]),
    ("scan", lake.scan_lake_by_label_date, ["lake_files"]),
    ("calendar", analytics.feed_arrival_calendar, ["lake_files"]),
    ("duplicates", analytics.duplicate_lake_content, ["lake_files"]),
    ("loaded", pipelines.loaded_files, ["loaded_lineage"]),
])
def test_against_reference_sql(spark, sf001, name, fn, tables):
    sql = {
        "classify": lake.CLASSIFY_LAKE_FILES_SQL, "scan": lake.SCAN_LAKE_BY_LABEL_DATE_SQL,
        "calendar": analytics.FEED_ARRIVAL_CALENDAR_SQL, "duplicates": analytics.DUPLICATE_LAKE_CONTENT_SQL,
        "loaded": pipelines.LOADED_FILES_SQL,
    }[name]
    expected = duck(sf001, sql, tables)
    got = [tuple(r) for r in fn(spark, sf001).collect()]
    assert norm(got) == norm(expected)


def test_late_landed_against_reference_sql(spark, sf001):
    expected = duck(sf001, analytics.LATE_LANDED_FILES_SQL, ["lake_files"])
    got = analytics.late_landed_files(spark, sf001).select("path", "lag_days").collect()
    assert sorted((r.path, r.lag_days) for r in got) == sorted((r[0], r[4]) for r in expected)


def test_classification_edge_names(spark):
    names = ["repz1.txt", "ncx.TXT", "FAC1.json", "liquidacion_transacciones.xlsx", "Liquidación.xlsx",
             "detalles_lote_1.xls", "TransaccionesRealizadas1.csv", "orderDetails.xlsx", "pedidosya.xlsx"]
    from tillstream.operators import routing
    df = spark.createDataFrame([(n,) for n in names], "basename string")
    got = {r.basename: r.feed for r in routing.classify_files(df).collect()}
    assert got == {"repz1.txt": "REPZ", "ncx.TXT": "NC", "FAC1.json": "CREDICARD",
                   "liquidacion_transacciones.xlsx": "UBII", "Liquidación.xlsx": None,
                   "detalles_lote_1.xls": "UBIIDET", "TransaccionesRealizadas1.csv": "PLATCO",
                   "orderDetails.xlsx": "PDYA", "pedidosya.xlsx": None}


TICKET = ("  SENIAT\nRIF/C.I.: V-1\nRAZON SOCIAL: ANA\nFACTURA: {n}\nFECHA: 01-04-2026  HORA: 10:00\n"
          "ZELLE   Bs 10,00\nTOTAL   Bs 10,00\nMH  Z1\n")


def small_lake(spark, root: str):
    files = [
        ("NORTE/2026/04/01/FAC1.txt", TICKET.format(n=1).encode()),
        ("NORTE/2026/04/01/FAC2.txt", (TICKET.format(n=2) + TICKET.format(n=3)).encode()),
        ("SUR/2026/04/02/Liquidacion_1.xls", b"not a workbook"),
        ("SUR/2026/04/02/notas.txt", b"nada"),
    ]
    df = spark.createDataFrame([(p, RUN, len(c), c) for p, c in files],
                               "path string, modification_time timestamp, length bigint, content binary")
    df.write.mode("overwrite").parquet(f"{root}/lake_files.parquet")
    spark.createDataFrame([], "source string, feed string, run_id string, marked_at timestamp") \
        .write.mode("overwrite").parquet(f"{root}/load_ledger.parquet")


def test_process_lake_is_exactly_once(spark, scratch):
    root, warehouse = f"{scratch}/in", f"{scratch}/wh"
    small_lake(spark, root)
    first = {r.target_table: r for r in pipelines.process_lake(spark, root, warehouse, RUN).collect()}
    assert first["invoices"].files == 2 and first["invoices"].records == 3 and first["invoices"].loaded == 3
    assert first["ubii_settlements"].rejected_files == 1 and first["ubii_settlements"].status == "PARCIAL"
    assert first["z_reports"].files == 0 and first["z_reports"].records == 0
    second = {r.target_table: r for r in pipelines.process_lake(spark, root, warehouse, RUN).collect()}
    assert second["invoices"].files == 0 and second["invoices"].records == 0 and second["invoices"].skipped == 2
    inv = Warehouse(spark, warehouse).table("invoices")
    assert inv.count() == 3
    assert pipelines.run_rejects(spark, warehouse).filter(F.col("level") == "file").count() == 2


def test_replayed_run_adds_nothing(spark, scratch):
    root, warehouse = f"{scratch}/in", f"{scratch}/wh"
    small_lake(spark, root)
    pipelines.process_lake(spark, root, warehouse, RUN, run_id="fixed-run")
    again = pipelines.process_lake(spark, root, warehouse, RUN, run_id="fixed-run")
    assert again.count() == 0
    assert Warehouse(spark, warehouse).table("invoices").count() == 3


def test_uncommitted_run_is_invisible(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    rows = spark.createDataFrame([("1",)], "num_documento string")
    wh.write(rows, "invoices", "crashed")
    assert wh.table("invoices").count() == 0


def test_landed_attachments_are_loaded_once(spark, sf001, scratch):
    warehouse = f"{scratch}/wh"
    assert pipelines.ingest_mailbox(spark, sf001, warehouse, RUN).first().uploaded > 0
    landed = spark.read.parquet(f"{warehouse}/lake_landed/*").select(F.col("path").alias("filename"))
    loaded = {r.target_table: r.loaded for r in pipelines.process_lake(spark, sf001, warehouse, RUN, feeds=["FACT"]).collect()}
    rows = Warehouse(spark, warehouse).table("invoices", schemas.INVOICES)
    assert rows.count() == loaded["invoices"] > 0
    assert rows.join(landed, "filename", "left_semi").count() > 0
    again = pipelines.process_lake(spark, sf001, warehouse, RUN, feeds=["FACT"]).collect()
    assert [r.loaded for r in again] == [0]

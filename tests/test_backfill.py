"""Backfill by site and day, monthly statements and merged load paths on made-up documents."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from conftest import LEDGER_SCHEMA, TICKET, add_lake_files, write_table

from tillstream import schemas
from tillstream.plans import backfill, merged_paths, statements
from tillstream.sources.sinks import Warehouse

RUN = datetime(2026, 4, 3, 12)
INVOICE = "num_documento string, medios_pago array<struct<medio:string,monto:double>>, filename string, gmail_msg_id string, processed_at timestamp"


@pytest.fixture()
def root(spark, scratch):
    add_lake_files(spark, scratch, {
        "Norte/2026/04/01/FAC1.txt": (TICKET.format(n=1) + TICKET.format(n=2)).encode(),
        "NORTE/2026/04/01/FAC2.txt": TICKET.format(n=3).encode(),
        "NORTE/2026/04/02/FAC3.txt": TICKET.format(n=4).encode(),
        "SUR/2026/04/01/Liquidacion_2.xls": b"not a workbook", "SUR/2026/04/01/Liquidacion_1.xls": b"",
        "SUR/2026/04/01/FAC4.txt": b"no ticket", "ESTE/2026/04/01/notas.txt": b"no feed"})
    write_table(spark, scratch, "load_ledger", [("NORTE/2026/04/01/FAC2.txt", "FACT", "r", RUN)], LEDGER_SCHEMA)
    return scratch


def report(days):
    return {(r.etiqueta, r.file_date.day): (r.files, r.skipped, r.records, [e.split(": ")[0] for e in r.errors], r.status) for r in days.collect()}


SUR = "SUR/2026/04/01/Liquidacion_"
FULL = {("NORTE", 1): (1, 1, 2, [], "OK"), ("NORTE", 2): (1, 0, 1, [], "OK"),
        ("SUR", 1): (1, 0, 0, [f"{SUR}1.xls", f"{SUR}2.xls"], "PARCIAL")}


def test_days_one_by_one_equal_one_full_run(spark, root):
    assert report(backfill.backfill_by_day(spark, root, f"{root}/all", RUN, run_id="r")) == FULL
    assert report(backfill.backfill_by_day(spark, root, f"{root}/all", RUN, run_id="r")) == FULL, "a finished run reports again"
    parts = {}
    for label, day in [("sur", None), (None, "2026-04-02"), ("Norte", "2026-04-01")]:
        parts |= report(backfill.backfill_by_day(spark, root, f"{root}/parts", RUN, label, day))
    assert parts == FULL
    tickets = [sorted(map(str, Warehouse(spark, f"{root}/{w}").table("invoices", schemas.INVOICES).collect())) for w in ("all", "parts")]
    assert len(tickets[0]) == 3 and tickets[0] == tickets[1]
    again = report(backfill.backfill_by_day(spark, root, f"{root}/all", RUN))
    assert {k: v[:3] for k, v in again.items()} == {("NORTE", 1): (0, 2, 0), ("NORTE", 2): (0, 1, 0), ("SUR", 1): (0, 1, 0)}


def test_statement_at_the_rate_of_the_day(spark):
    rates = spark.createDataFrame([(date(2026, 3, 6), 10.0), (date(2026, 4, 1), 20.0)], "rate_date date, bs_per_usd double")
    amounts = "etiqueta string, date date, amount double, column string"
    bolivars = spark.createDataFrame([
        ("N", date(2026, 3, 1), 99.0, "sales_usd"), ("N", date(2026, 3, 31), 50.0, "sales_usd"), ("N", date(2026, 3, 31), -20.0, "sales_usd"),
        ("N", date(2026, 4, 1), 50.0, "cards_usd"), ("S", date(2026, 2, 1), 5.0, "delivery_usd")], amounts)
    dollars = spark.createDataFrame([("S", date(2026, 1, 1), 7.0, "transfers_usd")], amounts)
    got = {tuple(r) for r in statements.monthly_statement(bolivars, dollars, rates).collect()}
    assert got == {("N", "2026-03", 3.0, 0.0, 0.0, 0.0), ("N", "2026-04", 0.0, 2.5, 0.0, 0.0), ("S", "2026-01", 0.0, 0.0, 0.0, 7.0)}


def test_each_document_row_once(spark, scratch):
    lake, mail, clean = (Warehouse(spark, f"{scratch}/{p}") for p in ("lake", "mail", "clean"))
    schema = spark.createDataFrame([], INVOICE).schema
    none = spark.createDataFrame([], "source string, feed string")
    cash, card = ("cash", 1.0), ("card", None)

    def load(wh, run_id, rows):
        wh.write(spark.createDataFrame([(n, t, f, m, RUN) for n, t, f, m in rows], INVOICE), "invoices", run_id)
        wh.commit(run_id, none, RUN)

    def merge(run_id):
        counts = merged_paths.merge_table(lake, mail, clean, "invoices", schema, run_id)
        if not clean.is_committed(run_id):
            clean.commit(run_id, none, RUN)
        return counts, clean.table("invoices", schema).count()

    load(lake, "1", [("1", [cash, card], "a", ""), ("1", [cash, card], "b", ""), ("1", [card, cash], "a", ""), (None, None, "c", "")])
    load(mail, "1", [("1", [cash, card], "a", "m"), (None, None, None, None), ("2", [], "d", "m")])
    assert merge("first") == ((4, 3, 2, 4), 4)
    assert merge("first") == ((4, 3, 2, 4), 4), "a repeated run keeps its rows"
    load(mail, "2", [("2", [], "e", "m2"), ("3", [], "e", "m2")])
    assert merge("second") == ((4, 5, 2, 5), 5)
    assert merge("third") == ((4, 5, 2, 5), 5)

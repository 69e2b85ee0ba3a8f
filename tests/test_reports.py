"""Sales, printer and load reports on a small made-up lake, with expected rows worked out by hand."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from test_lake_and_pipelines import RUN, duck, norm
from tillstream.plans import analytics, audit, models, pipelines
from tillstream.sources.sinks import Warehouse

D29, D30 = date(2026, 3, 29), date(2026, 3, 30)


def ticket(number: int, customer: str, when: str, tender: str, paid: str, total: str) -> str:
    return (f"   SENIAT\nRIF/C.I.: {customer}\nRAZON SOCIAL: ANA  PAZ\nFACTURA: {number:08d}\nFECHA: {when}\n"
            f"{tender}   Bs {paid}\nTOTAL   Bs {total}\nMH  Z1\n")


def credit_note(number: int, invoice: int) -> str:
    return (f"   SENIAT\n#FAC: {invoice:08d}\n#CONTROL/SERIAL IF: Z1\nNOTA DE CREDITO: {number:08d}\n"
            "FECHA: 29-03-2026        HORA: 15:00\nTOTAL   Bs 16,00\nMH  Z1\n")


FIRST = ticket(101, "V-1", "29-03-2026  HORA: 13:05", "ZELLE", "100,00", "100,00")
Z_REPORT = """REPORTE Z:               0042
FECHA: 29-03-2026        HORA: 23:10
        VENTAS
BI G (16,00%)            Bs 1.000,00
IVA G (16,00%)           Bs 160,00
IGTF VENTA (3,00%)       Bs 15,00
TOTAL VENTA              Bs 1.175,00
        NOTAS DE CREDITO
NC.BI G (16,00%)         Bs -100,00
TOTAL NOTA CREDITO       Bs 116,00
MH                       Z1
"""
LAKE = {
    "NORTE/2026/03/29/FAC1.txt": FIRST + ticket(103, "V-2", "29-03-2026  HORA: 14:00", "EFEC - BS", "60,00", "50,00"),
    # the first ticket again, as a reprint
    "NORTE/2026/03/30/FAC1.txt": FIRST + ticket(104, "V-1", "30-03-2026  HORA: 13:30", "ZELLE", "200,00", "200,00"),
    "NORTE/2026/03/29/NC1.txt": credit_note(1, 101) + credit_note(2, 999),
    "NORTE/2026/03/29/REPZ1.txt": Z_REPORT,
}


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("lake"))
    spark.createDataFrame([(p, RUN, len(t), t.encode()) for p, t in LAKE.items()],
                          "path string, modification_time timestamp, length bigint, content binary") \
        .write.parquet(f"{root}/lake_files.parquet")
    return root


@pytest.mark.parametrize("report,columns,expected", [
    (analytics.site_daily_sales, "etiqueta fecha_documento tickets total",
     [("NORTE", D29, 2, 150.0), ("NORTE", D30, 1, 200.0)]),
    (analytics.rolling_sales_7d, "fecha_documento tickets_7d total_7d", [(D29, 2, 150.0), (D30, 3, 350.0)]),
    (analytics.vat_by_site_month, "month invoices invoiced_total credit_notes credited_total",
     [("2026-03", 3, 350.0, 2, 32.0)]),
    (analytics.top_customers_by_site, "rank rif_cliente invoices total", [(1, "V-1", 2, 300.0), (2, "V-2", 1, 50.0)]),
    (analytics.hourly_sales_profile, "hour invoices total share", [(13, 2, 300.0, 300 / 350), (14, 1, 50.0, 50 / 350)]),
    (analytics.tender_mix_by_site_month, "medio lines amount share",
     [("EFEC - BS", 1, 60.0, 60 / 360), ("ZELLE", 2, 300.0, 300 / 360)]),
    (analytics.z_vs_invoice_reconciliation, "date z_reports z_total_venta invoices invoice_total difference",
     [(D29, 1, 1175.0, 2, 150.0, 1025.0), (D30, 0, None, 1, 200.0, None)]),
    (analytics.missing_z_days, "serial_impresora date invoices invoice_total", [("Z1", D30, 1, 200.0)]),
    (analytics.invoice_number_gaps, "after_num before_num missing", [(101, 103, 1)]),
    (analytics.duplicate_tickets, "num_documento copies paths totals dates", [("00000101", 2, 2, 1, 1)]),
    (analytics.orphan_credit_notes, "num_documento num_factura_origen", [("00000002", "00000999")]),
    (analytics.printer_activity, "serial_impresora first_date last_date invoices credit_notes z_reports",
     [("Z1", D29, D30, 3, 2, 1)]),
    (analytics.sales_book, "fecha_reporte z_reports first_invoice last_invoice exempt base_16 vat_16 igtf total",
     [(D29, 1, 101, 103, 0.0, 900.0, 160.0, 15.0, 1059.0)]),
    (analytics.invoice_amount_checks, "num_documento check stated computed difference",
     [("00000103", "pago", 50.0, 60.0, -10.0)]),
    (models.customer_identity_clusters, "rif_cliente cluster_id cluster_size", [("V-1", "V-1", 2), ("V-2", "V-1", 2)]),
], ids=lambda x: getattr(x, "__name__", ""))
def test_report(spark, small, report, columns, expected):
    assert sorted(map(tuple, report(spark, small).select(*columns.split()).collect())) == expected


def test_amount_checks_leave_out_what_cannot_be_checked(spark):
    schema = ("etiqueta string, serial_impresora string, num_documento string, fecha_documento date, iva_16 double, "
              "base_imponible_16 double, total double, cambio double, medios_pago array<struct<medio:string,monto:double>>")
    invoices = spark.createDataFrame([
        ("N", "Z1", "rounded", D29, 16.01, 100.0, 10.0, None, [("ZELLE", 10.01)]),
        ("N", "Z1", "vat", D29, 16.02, 100.0, 10.0, 2.0, [("ZELLE", 5.0), ("UBII", 7.0)]),
        ("N", "Z1", "no tenders", D29, None, 100.0, 10.0, None, []),
        ("N", "Z1", "null tenders", D29, 1.0, None, 10.0, None, None),
        ("N", "Z1", "null amount", D29, None, None, 10.0, None, [("ZELLE", None)]),
        ("N", "Z1", "change", D29, None, None, 10.0, 1.0, [("ZELLE", 10.0)])], schema)
    found = {(r.num_documento, r.check, r.difference) for r in analytics.amount_checks(invoices).collect()}
    assert found == {("vat", "iva", 0.02), ("change", "pago", 1.0)}


def test_load_audit_against_reference_sql(spark, sf001):
    sql = f"SELECT * REPLACE (marked_at::TIMESTAMP AS marked_at) FROM ({audit.LOAD_AUDIT_SQL})"
    expected = duck(sf001, sql, ["load_ledger", "loaded_lineage"])
    assert expected and norm(map(tuple, audit.load_audit(spark, sf001).collect())) == norm(expected)


def test_lake_folder_is_loaded_once(spark, scratch):
    names = {
        "NORTE/2026/03/29/FAC ñ (000000002).txt": FIRST, "NORTE/2026/03/29/FAC2.TXT": FIRST,
        "SUR/2026/03/30/LIQUIDACION.xls": "not a workbook", "SUR/2026/03/30/_x.json": "[]",
        "SUR/2026/03/30/.hidden": "", "SUR/2026/03/30/%20+.txt": "a"}
    for name, text in names.items():
        file = Path(scratch, "lake", name)
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(text.encode())
    ledger = spark.createDataFrame([("NORTE/2026/03/29/FAC2.TXT", "FACT")], "source string, feed string")

    def load() -> dict:
        rows = pipelines.load_lake_folder(spark, f"{scratch}/lake", ledger, f"{scratch}/wh", RUN).collect()
        assert len(rows) == len(names)
        return {r.path.split("/")[-1]: (r.feed, r.outcome, r.records) for r in rows}

    first = {"FAC ñ (000000002).txt": ("FACT", "loaded", 1), "FAC2.TXT": ("FACT", "skipped", 0),
             "LIQUIDACION.xls": ("UBII", "rejected", 0), "_x.json": ("CREDICARD", "loaded", 0),
             ".hidden": (None, "unmatched", 0), "%20+.txt": (None, "unmatched", 0)}
    assert load() == first
    assert load() == first | {"FAC ñ (000000002).txt": ("FACT", "skipped", 0), "_x.json": ("CREDICARD", "skipped", 0)}
    assert [r.filename for r in Warehouse(spark, f"{scratch}/wh").table("invoices").collect()] == [next(iter(names))]


def test_daily_run_loads_what_it_lands_and_nothing_twice(spark, sf001, scratch):
    first = {r.target_table: r for r in pipelines.ingest_and_load(spark, sf001, f"{scratch}/wh", RUN, run_id="day").collect()}
    assert len(first) == 10 and first["invoices"].landed > 0 and first["zelle_transfers"].loaded > 0
    assert first["invoices"].files >= first["invoices"].landed
    again = pipelines.ingest_and_load(spark, sf001, f"{scratch}/wh", RUN).collect()
    assert {(r.landed, r.files, r.records, r.loaded) for r in again} == {(0, 0, 0, 0)}
    assert Warehouse(spark, f"{scratch}/wh").table("invoices").count() == first["invoices"].loaded

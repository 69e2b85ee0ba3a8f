"""Card, gateway and delivery reports, forecasts and scores on a few made-up rows, with results worked out by hand."""

from __future__ import annotations

from datetime import date

import pytest

from tillstream import schemas
from tillstream.plans import analytics, lake, models

DAY, NEXT = date(2026, 3, 2), date(2026, 3, 3)


@pytest.fixture()
def parsed(spark, monkeypatch):
    """Sets what the parser of one feed returns; columns that a row does not name are null."""
    def fill(parser, schema, rows):
        full = [tuple({"etiqueta": "N", **row}.get(c) for c in schema.names) for row in rows]
        monkeypatch.setattr(lake, parser, lambda *_: spark.createDataFrame(full, schema))
    return fill


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_card_batches_count_a_repeated_export_once(spark, parsed):
    first = dict(nro_lote=7, fecha=DAY, referencia="1", monto=10.0, total=9.0, monto_comision=0.5, monto_islr=0.5, reversada=False)
    second = dict(nro_lote=7, fecha=DAY, referencia="2", monto=4.0, total=4.0, reversada=True)
    parsed("lake_ubii_transactions", schemas.UBII_TRANSACTIONS, [first | {"filename": "a"}, first | {"filename": "b"}, second])
    assert rows(analytics.card_batch_totals(spark, "")) == {("N", 7, DAY, 2, 14.0, 13.0, 0.5, 0.5, 1)}


def test_commission_rate_of_a_month(spark, parsed):
    parsed("lake_ubii_settlements", schemas.UBII_SETTLEMENTS, [
        dict(fecha_cierre=DAY, monto=100.0, comision_tdc=3.0, comision_fee=1.0, monto_a_liquidar=96.0),
        dict(fecha_cierre=NEXT, monto=100.0, comision_islr=4.0, monto_a_liquidar=96.0), dict(fecha_cierre=date(2026, 4, 1), monto=0.0)])
    assert rows(analytics.settlement_commissions(spark, "")) == {("N", "2026-03", 2, 200.0, 8.0, 192.0, 0.04), ("N", "2026-04", 1, 0.0, 0.0, None, None)}


def test_gateway_outcomes(spark, parsed):
    parsed("lake_megasoft_transactions", schemas.MEGASOFT_TRANSACTIONS, [
        dict(fecha_transaccion="02/03/2026 10:00", codigo_respuesta="00", monto=5.0, ref="1"),
        dict(fecha_transaccion="03/03/2026 10:00", codigo_respuesta="00", monto=7.0, reversar=1, ref="2"),
        dict(fecha_transaccion="03/03/2026 11:00", codigo_respuesta="51", monto=9.0, anulada=1, ref="3"),
        dict(fecha_transaccion="03/03/2026 12:00", monto=9.0, ref="4"), dict(ref="undated")])
    assert rows(analytics.gateway_decline_rates(spark, "")) == {("N", "2026-03", 4, 2, 1, 1, 12.0)}


def test_delivery_orders(spark, parsed):
    parsed("lake_pedidosya_orders", schemas.PEDIDOSYA_ORDERS, [
        dict(nro_pedido="1", estado_pedido="Entregado", fecha_pedido="2026-03-02 10:00", total_pedido=10.0, comision=2.0, monto_pago=8.0),
        dict(nro_pedido="2", estado_pedido="Cancelado", motivo_rechazo="closed", responsable_rechazo="shop", fecha_pedido="2026-03-03 10:00", total_pedido=5.0),
        dict(nro_pedido="3", fecha_pedido="2026-03-03 11:00")])
    assert rows(analytics.pedidosya_site_month_summary(spark, "")) == {("N", "2026-03", 3, 1, 2, 15.0, 2.0, 8.0)}
    assert rows(analytics.pedidosya_rejection_reasons(spark, "")) == {("N", "Cancelado", "closed", "shop", 1, 5.0), ("N", None, None, None, 1, None)}


def test_forecast_weighs_recent_weeks_more(spark, monkeypatch):
    sales = [("N", date(2026, 3, 2), 100.0), ("N", date(2026, 3, 9), 200.0)]
    monkeypatch.setattr(analytics, "site_daily_sales", lambda *_: spark.createDataFrame(sales, "etiqueta string, fecha_documento date, total double"))
    got = {r.fecha: r.forecast_total for r in models.sales_forecast_by_site(spark, "", horizon_days=7, half_life_weeks=1).collect()}
    assert len(got) == 7 and got[date(2026, 3, 16)] == pytest.approx((100 * 0.5 + 200) / 1.5) and sum(v > 0 for v in got.values()) == 1


def test_report_far_from_its_printers_others(spark, parsed):
    amounts = [100.0, 101.0, 99.0, 100.0, 500.0]
    parsed("lake_z_reports", schemas.Z_REPORTS, [dict(serial_impresora="Z1", id_reporte_z=str(i), total_venta=a) for i, a in enumerate(amounts)])
    got = {r.total_venta: (r.score, r.is_anomaly) for r in models.z_report_anomalies(spark, "").collect()}
    assert [a for a, (_, odd) in got.items() if odd] == [500.0] and got[500.0][0] == pytest.approx(400 / 1.4826)


def test_site_from_payer_then_bank_and_amount_then_all(spark):
    alert = "id string, gmail_msg_id string, emisor string, banco string, monto_usd double, fecha date, etiqueta string"
    frame = lambda *r: spark.createDataFrame([(str(i), None, *x[:3], DAY, x[3]) for i, x in enumerate(r)], alert)
    train = frame(("ANA", "azul", 5.0, "N"), ("ANA", "azul", 5.0, "N"), ("ANA", "azul", 900.0, "S"), ("LUZ", "rojo", 900.0, "S"), ("SOL", "rojo", 5.0, "S"))
    unknown = frame(("ANA", "rojo", 900.0, None), ("EVA", "azul", 6.0, None), ("EVA", "verde", 6.0, None))
    got = {r.id: (r.predicted_etiqueta, r.basis, round(r.confidence, 2)) for r in models.attribute_sites(train, unknown).collect()}
    assert got == {"0": ("N", "payer", 0.67), "1": ("N", "bank_amount", 1.0), "2": ("S", "prior", 0.6)}

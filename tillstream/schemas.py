"""Output table schemas, source-row layouts and the feed registry.

Column names and order follow the warehouse tables the loader appends to. Every column is nullable.
``medios_pago`` is a typed array rather than a printed dictionary so it can be compared, hashed and
exploded.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


_SIMPLE = {"string": T.StringType(), "double": T.DoubleType(), "bigint": T.LongType(), "int": T.IntegerType(),
           "date": T.DateType(), "timestamp": T.TimestampType(), "boolean": T.BooleanType(),
           "binary": T.BinaryType()}


def _split_top(text: str, sep: str) -> list[str]:
    parts, depth, cur = [], 0, []
    for ch in text:
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        if ch == sep and depth == 0:
            parts.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    parts.append("".join(cur))
    return [p.strip() for p in parts if p.strip()]


def _type(text: str) -> T.DataType:
    text = text.strip()
    if text.startswith("array<"):
        return T.ArrayType(_type(text[6:-1]))
    if text.startswith("struct<"):
        fields = []
        for item in _split_top(text[7:-1], ","):
            name, typ = item.split(":", 1)
            fields.append(T.StructField(name.strip(), _type(typ)))
        return T.StructType(fields)
    return _SIMPLE[text]


def parse_schema(spec: str) -> T.StructType:
    """Schema from ``name type, ...`` text (the subset of Spark DDL these tables use)."""
    fields = []
    for item in _split_top(spec.replace("\n", " "), ","):
        name, typ = item.split(None, 1)
        fields.append(T.StructField(name, _type(typ)))
    return T.StructType(fields)


LINEAGE_DDL = "etiqueta string, filename string, gmail_msg_id string, processed_at timestamp"

TENDER_TYPE = "array<struct<medio:string,monto:double>>"
Z_TENDER_TYPE = "array<struct<medio:string,count:bigint,amount:double>>"

INVOICES = parse_schema(f"""
num_documento string, tipo_documento string, num_factura_origen string, serial_control string,
fecha_documento date, hora_documento string, rif_cliente string, razon_social string,
serial_impresora string, subtotal double, base_imponible_16 double, iva_16 double,
medios_pago {TENDER_TYPE}, cambio double, igtf double, total double, {LINEAGE_DDL}
""")
CREDIT_NOTES = INVOICES

# Z report sections: (title, end title, column prefix, printed line prefix).
Z_SECTIONS = [
    ("RECARGOS", "DESCUENTOS", "recargos", ""),
    ("DESCUENTOS", "ANULACIONES", "descuentos", ""),
    ("ANULACIONES", "CORRECCIONES", "anulaciones", ""),
    ("CORRECCIONES", "VENTAS", "correcciones", ""),
    ("VENTAS", "NOTAS DE DEBITO", "ventas", ""),
    ("NOTAS DE DEBITO", "NOTAS DE CREDITO", "nd", "ND."),
    ("NOTAS DE CREDITO", "ULTIMA FACTURA", "nc", "NC."),
]

# The eight tax lines printed in every Z section: (column suffix, printed label).
Z_TAX_LINES = [
    ("exento", "EXENTO"),
    ("bi_g16", "BI G (16,00%)"),
    ("iva_g16", "IVA G (16,00%)"),
    ("bi_r8", "BI R (8,00%)"),
    ("iva_r8", "IVA R (8,00%)"),
    ("bi_a31", "BI A (31,00%)"),
    ("iva_a31", "IVA A (31,00%)"),
    ("percibido", "PERCIBIDO"),
]

# Section totals: (column, section column prefix, printed label).
Z_SECTION_TOTALS = [
    ("subtotal_descuentos", "descuentos", "SUBTTL DESCUENTOS"),
    ("iva_descuentos", "descuentos", "IVA DESCUENTOS"),
    ("total_descuentos", "descuentos", "TOTAL DESCUENTOS"),
    ("subtotal_anulaciones", "anulaciones", "SUBTTL ANULACIONES"),
    ("iva_anulaciones", "anulaciones", "IVA ANULACIONES"),
    ("total_anulaciones", "anulaciones", "TOTAL ANULACIONES"),
    ("subtotal_correcciones", "correcciones", "SUBTTL CORRECCIONES"),
    ("iva_correcciones", "correcciones", "IVA CORRECCIONES"),
    ("total_correcciones", "correcciones", "TOTAL CORRECCIONES"),
    ("subtotal_venta", "ventas", "SUBTTL VENTA"),
    ("iva_venta", "ventas", "IVA VENTA"),
    ("igtf_venta", "ventas", "IGTF VENTA (3,00%)"),
    ("total_venta", "ventas", "TOTAL VENTA"),
    ("bi_igtf", "ventas", "BI IGTF (3,00%)"),
    ("subtotal_nota_debito", "nd", "SUBTTL NOTA DEBITO"),
    ("iva_nota_debito", "nd", "IVA NOTA DEBITO"),
    ("igtf_nota_debito", "nd", "IGTF NOTA DEBITO (3,00%)"),
    ("total_nota_debito", "nd", "TOTAL NOTA DEBITO"),
    ("subtotal_nota_credito", "nc", "SUBTTL NOTA CREDITO"),
    ("iva_nota_credito", "nc", "IVA NOTA CREDITO"),
    ("igtf_nota_credito", "nc", "IGTF NOTA CREDITO (3,00%)"),
    ("total_nota_credito", "nc", "TOTAL NOTA CREDITO"),
    ("subtotal_recargos", "recargos", "SUBTTL RECARGOS"),
    ("iva_recargos", "recargos", "IVA RECARGOS"),
    ("total_recargos", "recargos", "TOTAL RECARGOS"),
    ("nd_bi_igtf", "nd", "ND.BI IGTF (3,00%)"),
    ("nc_bi_igtf", "nc", "NC.BI IGTF (3,00%)"),
]

# Last-document lines: (number column, printed label, date column, time column).
Z_LAST_DOCUMENTS = [
    ("ultima_factura", "ULTIMA FACTURA", "fecha_ultima_factura", "hora_ultima_factura"),
    ("ult_nota_debito", "ULT.NOTA.DEBITO", "fecha_ult_nota_debito", "hora_ult_nota_debito"),
    ("ult_nota_credito", "ULT.NOTA.CREDITO", "fecha_ult_nota_credito", "hora_ult_nota_credito"),
    ("ultimo_dnf", "ULTIMO DNF", "fecha_ultimo_dnf", "hora_ultimo_dnf"),
    ("ultimo_rmf", "ULTIMO RMF", "fecha_ultimo_rmf", "hora_ultimo_rmf"),
]

Z_REPORTS = parse_schema(f"""
id_reporte_z string, serial_impresora string, fecha_reporte date, hora_reporte string,
total_gaveta double, num_facturas bigint, num_dnf bigint, num_nc bigint, subtotal_descuentos double,
iva_descuentos double, total_descuentos double, subtotal_anulaciones double, iva_anulaciones double,
total_anulaciones double, subtotal_correcciones double, iva_correcciones double,
total_correcciones double, subtotal_venta double, iva_venta double, igtf_venta double,
total_venta double, bi_igtf double, subtotal_nota_debito double, iva_nota_debito double,
igtf_nota_debito double, total_nota_debito double, subtotal_nota_credito double,
iva_nota_credito double, igtf_nota_credito double, total_nota_credito double, ultima_factura string,
ult_nota_debito string, ult_nota_credito string, ultimo_dnf string,
medios_pago {Z_TENDER_TYPE}, etiqueta string,
filename string, gmail_msg_id string, processed_at timestamp, fecha_ultima_factura string,
hora_ultima_factura string, fecha_ult_nota_debito string, hora_ult_nota_debito string,
fecha_ult_nota_credito string, hora_ult_nota_credito string, fecha_ultimo_dnf string,
hora_ultimo_dnf string, ultimo_rmf string, fecha_ultimo_rmf string, hora_ultimo_rmf string,
recargos_exento double, recargos_bi_g16 double, recargos_iva_g16 double, recargos_bi_r8 double,
recargos_iva_r8 double, recargos_bi_a31 double, recargos_iva_a31 double, recargos_percibido double,
subtotal_recargos double, iva_recargos double, total_recargos double, descuentos_exento double,
descuentos_bi_g16 double, descuentos_iva_g16 double, descuentos_bi_r8 double,
descuentos_iva_r8 double, descuentos_bi_a31 double, descuentos_iva_a31 double,
descuentos_percibido double, anulaciones_exento double, anulaciones_bi_g16 double,
anulaciones_iva_g16 double, anulaciones_bi_r8 double, anulaciones_iva_r8 double,
anulaciones_bi_a31 double, anulaciones_iva_a31 double, anulaciones_percibido double,
correcciones_exento double, correcciones_bi_g16 double, correcciones_iva_g16 double,
correcciones_bi_r8 double, correcciones_iva_r8 double, correcciones_bi_a31 double,
correcciones_iva_a31 double, correcciones_percibido double, ventas_exento double,
ventas_bi_g16 double, ventas_iva_g16 double, ventas_bi_r8 double, ventas_iva_r8 double,
ventas_bi_a31 double, ventas_iva_a31 double, ventas_percibido double, nd_exento double,
nd_bi_g16 double, nd_iva_g16 double, nd_bi_r8 double, nd_iva_r8 double, nd_bi_a31 double,
nd_iva_a31 double, nd_percibido double, nd_bi_igtf double, nc_exento double, nc_bi_g16 double,
nc_iva_g16 double, nc_bi_r8 double, nc_iva_r8 double, nc_bi_a31 double, nc_iva_a31 double,
nc_percibido double, nc_bi_igtf double
""")

# Positional layouts of spreadsheet rows: (column, type) in source order. Types: str, double,
# long, date (a date cell or d-m-yyyy text, failure rejects the row), date_or_null (failure gives
# null), truthy (Python truthiness of the cell).
UBII_SETTLEMENT_LAYOUT = [
    ("fecha_cierre", "date"), ("terminal", "str"), ("oficina", "str"), ("nro_lote", "long"),
    ("tipo", "str"), ("inmediata", "str"), ("monto", "double"), ("monto_tdc", "double"),
    ("monto_tdd", "double"), ("comision_tdc", "double"), ("comision_islr", "double"),
    ("comision_tdd", "double"), ("comision_transferencia", "double"), ("comision_inmediata", "double"),
    ("comision_fee", "double"), ("monto_cuota_credito", "double"), ("monto_gastos_admin_credito", "double"),
    ("monto_gastos_reactivacion_credito", "double"), ("monto_nota_debito", "double"),
    ("monto_ajuste_liquidacion", "double"), ("monto_a_liquidar", "double"), ("monto_tdc_visa", "double"),
    ("comision_tdc_visa", "double"), ("islr_tdc_visa", "double"), ("comision_transferencia_visa", "double"),
    ("monto_a_liquidar_visa", "double"),
]

UBII_TRANSACTION_LAYOUT = [
    ("nro_lote", "long"), ("fecha", "date_or_null"), ("hora", "str"), ("tipo_transaccion", "str"),
    ("referencia", "str"), ("tarjeta", "str"), ("tipo_tarjeta", "str"), ("codigo_aprobacion", "str"),
    ("monto", "double"), ("total", "double"), ("monto_tasa", "str"), ("monto_comision", "double"),
    ("tasa_islr", "str"), ("monto_islr", "double"), ("reversada", "truthy"),
]

PEDIDOSYA_LAYOUT = [
    ("nombre_local", "str"), ("nro_pedido", "str"), ("id_local", "str"), ("metodo_entrega", "str"),
    ("forma_pago", "str"), ("pedido_programado", "str"), ("direccion_restaurante", "str"),
    ("estado_pedido", "str"), ("fecha_pedido", "str"), ("aceptado_en", "str"), ("lista_retiro", "str"),
    ("repartidor_cerca", "str"), ("retirado_del_local", "str"), ("entregado_el", "str"),
    ("tiene_reclamos", "str"), ("motivo_reclamo", "str"), ("cancelado_el", "str"),
    ("motivo_rechazo", "str"), ("responsable_rechazo", "str"), ("total_pedido", "double"),
    ("tarifa_minima_pedido", "double"), ("resarcimientos", "double"), ("cargo_impositivo", "double"),
    ("tarifa_pago", "double"), ("descuentos_subsidiados_tienda", "double"),
    ("voucher_subsidiado_tienda", "double"), ("comision", "double"), ("cargos", "double"),
    ("cargos_descuentos_fugaces", "double"), ("tarifa_servicios_publicidad", "double"),
    ("es_pagadero", "str"), ("pagado", "str"), ("ingreso_estimado", "str"),
    ("monto_efectivo_cobrado", "double"), ("monto_adeudado_pedidosya", "double"), ("monto_pago", "double"),
    ("descuento_financiado_pedidosya", "double"), ("voucher_financiado_pedidosya", "double"),
    ("descuento_total", "double"), ("total_voucher", "double"), ("monto_impuestos", "double"),
    ("articulos", "str"),
]

MEGASOFT_LAYOUT = [
    ("fecha_transaccion", "str"), ("merchant_name", "str"), ("afiliado", "str"), ("caja", "str"),
    ("terminal", "str"), ("seq_num", "long"), ("pan_pci", "str"), ("rif", "str"),
    ("transaction_name", "str"), ("acquirer_name", "str"), ("card_name", "str"), ("auth_id", "str"),
    ("ref", "str"), ("rrn", "str"), ("fecha_cierre", "str"), ("lote", "str"), ("reversar", "long"),
    ("anulada", "long"), ("codigo_respuesta", "str"), ("telefono", "str"), ("monto", "double"),
    ("tasa_cambio", "double"), ("monto_cambio", "double"), ("moneda_cambio", "str"),
]

_SPARK_TYPE = {"str": "string", "double": "double", "long": "bigint", "date": "date",
               "date_or_null": "date", "truthy": "boolean"}


def layout_schema(layout) -> T.StructType:
    cols = ", ".join(f"{n} {_SPARK_TYPE[t]}" for n, t in layout)
    return parse_schema(f"{cols}, {LINEAGE_DDL}")


UBII_SETTLEMENTS = layout_schema(UBII_SETTLEMENT_LAYOUT)
UBII_TRANSACTIONS = layout_schema(UBII_TRANSACTION_LAYOUT)
PEDIDOSYA_ORDERS = layout_schema(PEDIDOSYA_LAYOUT)
MEGASOFT_TRANSACTIONS = layout_schema(MEGASOFT_LAYOUT)

CREDICARD_TRANSACTIONS = parse_schema(f"""
afiliado string, fecha date, lote bigint, terminal string, producto string, banco string,
tarjeta string, autorizacion string, monto double, comision double, islr double, abonado double,
{LINEAGE_DDL}
""")

PLATCO_TRANSACTIONS = parse_schema(f"""
terminal string, nro_lote string, secuencia string, fecha_sesion date, tipo_transaccion string,
tarjeta string, nro_autorizacion string, fecha_transaccion date, tipo_captura string, monto double,
descuento double, retencion_islr double, estado string, fecha_abono date, monto_abonado double,
{LINEAGE_DDL}
""")

ZELLE_TRANSFERS = parse_schema("""
id string, banco string, emisor string, monto_usd double, fecha date, referencia string,
memo string, etiqueta string, gmail_msg_id string, processed_at timestamp
""")

SHEET_ROWS = parse_schema("path string, row_no int, cells array<struct<kind:string,value:string>>")

# Attachments stored in the lake; the last two columns are the table's partitions.
LANDED = parse_schema("path string, modification_time timestamp, length bigint, content binary, etiqueta string, file_date date")
LANDED_PARTITIONS = ("etiqueta", "file_date")

# Digests of lake objects that attachments were compared with.
DIGESTS = parse_schema("path string, sha string")

ARRIVALS = parse_schema("etiqueta string, file_date date, feed string, files bigint, bytes bigint")

LEDGER = parse_schema("source string, feed string, run_id string, marked_at timestamp")

REJECTS = parse_schema("feed string, source string, level string, row_no bigint, reason string")


@dataclass(frozen=True)
class Feed:
    """A document feed: its lake code, mail alias, target table and schema."""

    code: str
    alias: str
    table: str
    schema: T.StructType


# Lake feeds in classification order; the mail alias is the name the mailbox sync uses.
FEEDS = [
    Feed("REPZ", "z", "z_reports", Z_REPORTS),
    Feed("FACT", "facturas", "invoices", INVOICES),
    Feed("NC", "nc", "credit_notes", CREDIT_NOTES),
    Feed("UBII", "ubii_settlements", "ubii_settlements", UBII_SETTLEMENTS),
    Feed("PDYA", "pedidosya", "pedidosya_orders", PEDIDOSYA_ORDERS),
    Feed("MEGA", "megasoft", "megasoft_transactions", MEGASOFT_TRANSACTIONS),
    Feed("CREDICARD", "credicard", "credicard_transactions", CREDICARD_TRANSACTIONS),
    Feed("UBIIDET", "ubii", "ubii_transactions", UBII_TRANSACTIONS),
    Feed("PLATCO", "platco", "platco_transactions", PLATCO_TRANSACTIONS),
]
FEED_BY_CODE = {f.code: f for f in FEEDS}
TABLE_SCHEMAS = {f.table: f.schema for f in FEEDS}
TABLE_SCHEMAS["zelle_transfers"] = ZELLE_TRANSFERS

# The eight mail feeds in sync order, each with the lake feed whose parser it shares.
MAIL_FEEDS = ["z", "facturas", "nc", "megasoft", "pedidosya", "ubii", "credicard", "platco"]
MAIL_FEED_TO_CODE = {"z": "REPZ", "facturas": "FACT", "nc": "NC", "megasoft": "MEGA",
                     "pedidosya": "PDYA", "ubii": "UBIIDET", "credicard": "CREDICARD", "platco": "PLATCO"}

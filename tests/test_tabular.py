"""Workbooks, JSON and CSV exports built in the test (all values are made up)."""

from __future__ import annotations

import io
import zipfile
from datetime import datetime

from conftest import make_docs
from tillstream.functions import xlsx
from tillstream.operators import tabular

RUN = datetime(2026, 4, 1, 12, 0, 0)


def workbook(rows: list[list], date_cells: set[tuple[int, int]] = frozenset()) -> bytes:
    """A minimal XLSX: inline strings, numbers, booleans, date-styled serials and empty cells (``...``)."""
    def col(i):
        s = ""
        i += 1
        while i:
            i, r = divmod(i - 1, 26)
            s = chr(65 + r) + s
        return s
    xml_rows = []
    for r, row in enumerate(rows, start=1):
        cells = []
        for c, v in enumerate(row):
            ref = f"{col(c)}{r}"
            if v is None:
                continue
            if v is ...:
                cells.append(f'<c r="{ref}"/>')
            elif isinstance(v, bool):
                cells.append(f'<c r="{ref}" t="b"><v>{int(v)}</v></c>')
            elif isinstance(v, (int, float)):
                style = ' s="1"' if (r - 1, c) in date_cells else ""
                cells.append(f'<c r="{ref}"{style}><v>{v}</v></c>')
            else:
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>')
        xml_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel}><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" Target="worksheets/sheet1.xml"/>'
                   '<Relationship Id="rId2" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/styles" Target="styles.xml"/>'
                   '</Relationships>')
        z.writestr("xl/styles.xml", f'<styleSheet {ns}><cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="22"/></cellXfs></styleSheet>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {ns}><sheetData>{"".join(xml_rows)}</sheetData></worksheet>')
    return buf.getvalue()


def test_reader_kinds_and_padding():
    data = workbook([["a", "b"], [1, 2.5, True], [], [46110.5, "x"]], date_cells={(3, 0)})
    widths, rows = zip(*xlsx.read_first_sheet(data))
    assert widths == (2, 3, 0, 2) and all(len(r) == 3 for r in rows)
    assert rows[1] == [("number", "1"), ("number", "2.5"), ("bool", "True")]
    assert rows[2] == [None, None, None]
    assert rows[3][0] == ("date", "2026-03-29 12:00:00")


def test_small_and_large_sheets_read_the_same(monkeypatch):
    data = workbook([["a", "b"], [], [1, ..., True], [46110.5, None, "x", "y"], [...]], date_cells={(3, 0)})
    whole = list(xlsx.read_first_sheet(data))
    monkeypatch.setattr(xlsx, "WHOLE_BYTES", 0)
    assert list(xlsx.read_first_sheet(data)) == whole and len(whole) == 4


def test_corrupt_workbook_is_a_reject(spark):
    docs = make_docs(spark, {"A/2026/01/01/Liquidacion.xls": b"\xd0\xcf\x11\xe0 legacy"})
    good, rejects = tabular.parse_feed(docs, "UBII", RUN)
    assert good.count() == 0
    r = rejects.collect()
    assert len(r) == 1 and r[0].level == "file"


def test_settlements_reject_bad_cell(spark):
    header = [f"h{i}" for i in range(26)]
    full = [45761, "T1", "Centro", 13, "TDC", "SI"] + [1.5] * 20
    bad = list(full)
    bad[6] = "n/a"
    data = workbook([header, full, [None, "x"], bad], date_cells={(1, 0), (3, 0)})
    good, rejects = tabular.parse_feed(make_docs(spark, {"A/2026/01/01/Liquidacion.xlsx": data}), "UBII", RUN)
    rows = good.collect()
    assert len(rows) == 1 and str(rows[0].fecha_cierre) == "2025-04-14" and rows[0].nro_lote == 13
    rj = rejects.collect()
    assert len(rj) == 1 and rj[0].row_no == 3 and "monto" in rj[0].reason


def test_batch_details_truthiness(spark):
    header = [f"h{i}" for i in range(15)]
    base = [7, "01-04-2026", "10:00", "COMPRA", "R1", "5519****", "CREDITO", "A1", 10.0, 9.8, "1,5%", 0.15, "0,5%", 0.05]
    data = workbook([header, *(base + [flag] for flag in (False, "NO", ..., "", 0, 1))])
    good, _ = tabular.parse_feed(make_docs(spark, {"A/2026/04/01/detalles_lote_1.xlsx": data}), "UBIIDET", RUN)
    rows = good.collect()
    assert [r.reversada for r in rows] == [False, True, False, False, False, True]
    assert str(rows[0].fecha) == "2026-04-01"


def test_megasoft_header_search(spark):
    header = ["Fecha Transacción"] + [f"c{i}" for i in range(23)]
    row = ["05/03/2026 16:50:58", "M", "1", "C", "T", 12, "P", "J", "VENTA", "B", "V", "A", "R", "RRN", "05/03/2026",
           "7", 0, 0, "00", "041", 97.63, 54.2, 2.4, "VES"]
    with_header = workbook([["title"], ["x"], ["y"], header, row, row])
    good, _ = tabular.parse_feed(make_docs(spark, {"A/2026/03/05/TRANSACCIONES_1.xlsx": with_header}), "MEGA", RUN)
    assert good.count() == 2
    assert "Window" not in good._jdf.queryExecution().toString() and "Exchange" not in good._jdf.queryExecution().toString()
    without = workbook([["title"], row])
    both = {"A/2026/03/05/TRANSACCIONES_1.xlsx": with_header, "A/2026/03/05/TRANSACCIONES_2.xlsx": without}
    good2, _ = tabular.parse_feed(make_docs(spark, both).coalesce(1), "MEGA", RUN)
    assert [r.filename[-6] for r in good2.collect()] == ["1", "1"]


def test_megasoft_integer_text(spark):
    header = ["Fecha Transacción"] + [f"c{i}" for i in range(23)]
    row = ["05/03/2026", "M", "1", "C", "T", "12", "P", "J", "VENTA", "B", "V", "A", "R", "RRN", "05/03/2026",
           "7", 0, 0, "00", "041", 1.0, 1.0, 1.0, "VES"]
    row_bad = list(row)
    row_bad[5] = "12.0"
    data = workbook([header, row, row_bad])
    good, rejects = tabular.parse_feed(make_docs(spark, {"A/2026/03/05/TRANSACCIONES_3.xlsx": data}), "MEGA", RUN)
    assert [r.seq_num for r in good.collect()] == [12]
    assert rejects.count() == 1


def test_credicard(spark):
    text = ('[{"0": "1001", "1": "28/02/2026", "2": "12", "3": "T1", "4": "DEBITO", "5": "BANCO UNO", '
            '"6": "****0001", "7": "A1", "8": "17.668,15 Bs", "9": "265,02 Bs", "10": "", "11": "17.403,13 Bs"}, '
            '{"0": "1001", "1": "31/02/2026", "2": 0, "8": 5.5}, {"0": "", "6": "Total", "8": "17.673,15 Bs"}, '
            '{"0": 0, "8": "1,00"}]')
    good, _ = tabular.parse_feed(make_docs(spark, {"A/2026/02/28/export.json": text.encode()}), "CREDICARD", RUN)
    rows = good.orderBy("fecha").collect()
    assert len(rows) == 2
    by_monto = {r.monto: r for r in rows}
    first = by_monto[17668.15]
    assert first.lote == 12 and first.islr is None and str(first.fecha) == "2026-02-28"
    second = by_monto[5.5]
    assert second.fecha is None and second.lote is None


def test_credicard_not_an_array(spark):
    docs = make_docs(spark, {"A/2026/02/28/resumen.json": b'{"rows": []}', "A/2026/02/28/bad.json": b"[{"})
    good, _ = tabular.parse_feed(docs, "CREDICARD", RUN)
    assert good.count() == 0


def test_platco(spark):
    text = ("Transacciones realizadas,J-00000000-0\nEMPRESA DE PRUEBA\n\n"
            "Terminal,Lote,Secuencia,Fecha sesión,Tipo,Tarjeta,Aut,Fecha,Captura,Importe,Dscto,ISLR,Estado,Abono,Abonado\n"
            "T1,007,1,01/04/2026,Compra,'0000****0001,,1/4/2026,Chip,\"1,234.50\",18.52,0.00,Abonada,02/04/2026,\"1,215.98\"\n"
            "T1,007,2,01/04/2026\n"
            "T1,007\n"
            "T1,007,3,99/99/2026\n"
            "Totales,,,,,,,,,\"1,234.50\"\n\n")
    good, rejects = tabular.parse_feed(make_docs(spark, {"A/2026/04/01/TransaccionesRealizadas1.csv": text.encode("latin-1")}),
                                       "PLATCO", RUN)
    rows = good.orderBy("secuencia").collect()
    assert len(rows) == 2
    assert rows[0].nro_lote == "007" and rows[0].tarjeta == "0000****0001" and rows[0].nro_autorizacion == ""
    assert rows[0].monto == 1234.5 and rows[0].monto_abonado == 1215.98
    assert rows[1].tipo_transaccion is None and rows[1].monto is None
    assert sorted(r.reason.split(":")[0] for r in rejects.collect()) == ["bad date", "short record"]


def test_damaged_byte_never_fails_a_job():
    data = workbook([["a", "b"], *[[i, i / 7, f"text {i}"] for i in range(60)]], date_cells=set())
    for at in range(0, len(data), 7):
        broken = data[:at] + bytes([data[at] ^ 0x5A]) + data[at + 1:]
        try:
            assert len(list(xlsx.read_first_sheet(broken))) <= 61
        except xlsx.WorkbookError:
            pass


def test_short_settlement_row_is_rejected(spark):
    row = [45761, "T1", "Centro", 13, "TDC", "SI"] + [1.5] * 20
    docs = make_docs(spark, {"A/2026/01/01/Liquidacion.xlsx": workbook([[f"h{i}" for i in range(26)], row, row[:20]], date_cells={(1, 0), (2, 0)})})
    good, rejects = tabular.parse_feed(docs, "UBII", RUN)
    assert good.count() == 1
    assert [(r.row_no, r.reason) for r in rejects.collect()] == [(2, "short row: 20 cells, 26 needed")]


def test_acquirer_csv_quoting(spark):
    # made-up records: a line break in quotes, doubled quotes, a very long field, blank lines and a footer
    body = "a\nb\nc\nd\n" + '"T1",L1,S1,01/02/2026,"VENTA\n""X""",\'4111,A1,,,"1,234.50"\n' + f'T2,L1,S2,01/02/2026,{"y" * 100_000}\n' + "Totales,1\n\n"
    good, rejects = tabular.parse_feed(make_docs(spark, {"A/2026/01/01/TransaccionesRealizadas.csv": body.encode("latin-1")}), "PLATCO", RUN)
    got = {r.terminal: r for r in good.collect()}
    assert set(got) == {"T1", "T2"} and rejects.count() == 0
    assert (got["T1"].tipo_transaccion, got["T1"].tarjeta, got["T1"].monto) == ('VENTA\n"X"', "4111", 1234.5)
    assert len(got["T2"].tipo_transaccion) == 100_000


def test_processor_json_needs_a_whole_array_of_objects(spark):
    one = '{"0": "77", "6": "4111", "8": "1.234,50"}'
    texts = {"a": f"[{one}, {one}]", "b": f"[{one}, {one}", "c": f"[{one}, 3]", "d": "[]", "e": ""}
    good, _ = tabular.parse_feed(make_docs(spark, {f"{k}/2026/01/01/export.json": t.encode() for k, t in texts.items()}), "CREDICARD", RUN)
    assert [(r.etiqueta, r.monto) for r in good.collect()] == [("A", 1234.5)] * 2


def test_delivery_orders(spark):
    """Two header rows, blank first cells, blank numbers and a bad one (made-up orders)."""
    from tillstream import schemas
    kinds = {"str": "x", "double": 1.5, "long": 3, "date": "01-04-2026", "date_or_null": "01-04-2026", "truthy": True}
    order = [kinds[kind] for _, kind in schemas.PEDIDOSYA_LAYOUT]
    number = next(i for i, (_, kind) in enumerate(schemas.PEDIDOSYA_LAYOUT) if kind == "double")
    change = lambda i, value: order[:i] + [value] + order[i + 1:]
    data = workbook([["h"], ["h"], order, change(0, " "), change(0, None), change(number, " "), change(number, "n/a")])
    good, rejects = tabular.parse_feed(make_docs(spark, {"A/2026/04/01/orderDetails.xlsx": data}), "PDYA", RUN)
    assert [r[number] for r in good.collect()] == [1.5, None]
    assert [(r.level, r.row_no) for r in rejects.collect()] == [("row", 6)]

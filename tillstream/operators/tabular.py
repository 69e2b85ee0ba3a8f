"""Tabular export jobs: workbooks (XLSX), card-processor JSON and acquirer CSV.

Workbooks are expanded into numbered rows of typed cells by a ``mapInArrow`` stage (the only Python
in these plans); positional layouts then cast cells with JVM expressions. JSON exports go through
Spark's ``VARIANT`` type object by object, so ``0`` and ``"0"`` stay distinct; in CSV records an empty
field (``""``) and a missing one (null) stay distinct.

Every parser returns ``(good, rejects)``: typed rows with lineage, and one row per rejected file or row
with ``feed, source, level, row_no, reason``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstream import schemas
from tillstream.functions import exports, xlsx
from tillstream.functions import text as tx

# Python workers receive the workbook reader by value, so executors need no installed package.
cloudpickle.register_pickle_by_value(xlsx)
cloudpickle.register_pickle_by_value(exports)

LINEAGE = ["etiqueta", "filename", "gmail_msg_id"]
KEY_COLUMNS = ["source", "etiqueta", "filename", "gmail_msg_id"]
#: First cell of the header row of gateway workbooks; whatever stands above it is no data.
GATEWAY_HEADER = "Fecha Transacción"


def _sheet_output_schema(keys: list[str]) -> T.StructType:
    return T.StructType([T.StructField(k, T.StringType()) for k in keys]
                        + list(schemas.SHEET_ROWS.fields[1:]) + [T.StructField("width", T.IntegerType()), T.StructField("error", T.StringType()),
                                                     T.StructField("below_header", T.BooleanType())])


def expand_sheets(docs: DataFrame, keys: list[str]) -> DataFrame:
    """First-sheet rows of each workbook with the ``keys`` columns copied, plus ``error`` for rejects.

    ``below_header`` marks the rows below the one that starts with ``GATEWAY_HEADER``.
    """
    return (docs.select(*[F.col(k).cast("string") for k in keys], "content")
            .mapInArrow(lambda batches: exports.below_header(xlsx.sheet_batches(batches), GATEWAY_HEADER), _sheet_output_schema(keys)))


def sheet_rows(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(rows, rejects)`` for workbook files with a ``path`` column.

    ``rows``: ``path, row_no, cells``; ``rejects``: ``path, reason`` for unreadable workbooks.
    """
    expanded = expand_sheets(files, ["path"])
    rows = expanded.filter(F.col("error").isNull()).select("path", "row_no", "cells")
    rejects = expanded.filter(F.col("error").isNotNull()).select("path", F.col("error").alias("reason"))
    return rows, rejects


# --------------------------------------------------------------------------------------------
# Positional cell projection
# --------------------------------------------------------------------------------------------

_FLOAT_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
_INT_TEXT = r"^[+-]?\d+$"


def _cell_value(i: int, typ: str, blank_numeric_null: bool) -> tuple[Column, Column]:
    """``(value, error)`` expressions for cell ``i`` read as ``typ``."""
    cell = F.get(F.col("cells"), F.lit(i))
    kind, v = cell["kind"], cell["value"]
    absent = cell.isNull() | kind.isNull()
    stripped = tx.ustrip(v)
    is_str, is_num, is_bool, is_date = kind == "string", kind == "number", kind == "bool", kind == "date"
    no_error = F.lit(False)
    if typ == "str":
        val = (F.when(absent, F.lit(None).cast("string"))
               .when(is_date & (F.length(v) == 10), F.concat(v, F.lit(" 00:00:00")))
               .otherwise(stripped))
        return val, no_error
    if typ == "double":
        blank = is_str & (stripped == "")
        ok_text = F.regexp_like(stripped, F.lit(_FLOAT_TEXT))
        val = (F.when(absent, F.lit(None).cast("double"))
               .when(is_num, v.try_cast("double"))
               .when(is_bool, F.when(v == "True", 1.0).otherwise(0.0))
               .when(is_str & ok_text, stripped.try_cast("double")))
        err = ~absent & (is_date | (is_str & ~ok_text & ~(blank if blank_numeric_null else F.lit(False))))
        return val, err
    if typ == "long":
        ok_text = F.regexp_like(stripped, F.lit(_INT_TEXT))
        val = (F.when(absent, F.lit(None).cast("bigint"))
               .when(is_num, v.try_cast("double").try_cast("bigint"))
               .when(is_bool, F.when(v == "True", 1).otherwise(0).cast("bigint"))
               .when(is_str & ok_text, stripped.try_cast("bigint")))
        err = ~absent & (is_date | (is_str & ~ok_text) | val.isNull())
        return val, err
    if typ in ("date", "date_or_null"):
        val = (F.when(absent, F.lit(None).cast("date"))
               .when(is_date, F.try_to_date(F.substring(v, 1, 10), "yyyy-MM-dd"))
               .when(is_str, F.when(F.regexp_like(stripped, F.lit(r"^\d{1,2}-\d{1,2}-\d{4}$")),
                                    F.try_to_date(stripped, "d-M-yyyy"))))
        err = (~absent & val.isNull()) if typ == "date" else no_error
        return val, err
    if typ == "truthy":
        val = (F.when(absent, F.lit(False))
               .when(is_bool, v == "True")
               .when(is_num, v.try_cast("double") != 0)
               .when(is_str, v != "")
               .otherwise(F.lit(True)))
        return val, no_error
    raise ValueError(f"unknown cell type {typ}")


def project_cells(rows: DataFrame, layout, feed: str, run_ts: datetime,
                  blank_numeric_null: bool = False) -> tuple[DataFrame, DataFrame]:
    """Cast sheet rows to typed columns by position; a failed cast or a short row rejects the row.

    Values and per-cell errors are computed once in one projection; the row filter reads the errors.
    Workbooks that could not be read, rows with an ``error``, are rejects of their own level.
    """
    exprs = [_cell_value(i, typ, blank_numeric_null) for i, (_, typ) in enumerate(layout)]
    names = [name for name, _ in layout]
    failed = F.filter(F.array(*[F.when(err, F.lit(name)) for name, (_, err) in zip(names, exprs)]),
                      lambda x: x.isNotNull())
    unread = F.col("error").isNotNull()
    short = F.col("width") < len(layout)
    typed = rows.select("*", *[val.alias(name) for name, (val, _) in zip(names, exprs)],
                        F.when(short | unread, F.array(F.lit("row"))).otherwise(failed).alias("_errors"))
    good = (typed.filter(F.size("_errors") == 0)
            .select(*names, *LINEAGE, F.lit(run_ts).cast("timestamp").alias("processed_at")))
    reason = F.when(unread, F.col("error")).when(short, F.concat(F.lit("short row: "), F.col("width").cast("string"),
                                    F.lit(f" cells, {len(layout)} needed"))) \
        .otherwise(F.concat(F.lit("bad cell: "), F.concat_ws(", ", "_errors")))
    rejects = (typed.filter(F.size("_errors") > 0)
               .select(F.lit(feed).alias("feed"), F.col("source"), F.when(unread, "file").otherwise("row").alias("level"),
                       F.col("row_no").cast("bigint").alias("row_no"), reason.alias("reason")))
    return good, rejects


def _first_cell_absent() -> Column:
    first = F.get(F.col("cells"), F.lit(0))
    return first.isNull() | first["kind"].isNull()


WORKBOOK_FEEDS = ("UBII", "UBIIDET", "PDYA", "MEGA")


def parse_workbook_feed(docs: DataFrame, code: str, run_ts: datetime,
                        expanded: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Rows of a workbook feed (UBII, UBIIDET, PDYA, MEGA) and its rejects.

    ``expanded`` may carry sheet rows already produced by :func:`expand_sheets` (for example read
    back from a staging table), so a run that needs both rows and rejects reads each workbook once.
    """
    if expanded is None:
        expanded = expand_sheets(docs, KEY_COLUMNS)
    wanted = ~_first_cell_absent()
    if code in ("UBII", "UBIIDET"):
        wanted &= F.col("row_no") > 0
    elif code == "PDYA":
        first = F.get(F.col("cells"), F.lit(0))
        blank = (first["kind"] == "string") & (tx.ustrip(first["value"]) == "")
        wanted &= (F.col("row_no") > 1) & ~F.coalesce(blank, F.lit(False))
    elif code == "MEGA":
        wanted &= F.col("below_header")
    layout = {"UBII": schemas.UBII_SETTLEMENT_LAYOUT, "UBIIDET": schemas.UBII_TRANSACTION_LAYOUT,
              "PDYA": schemas.PEDIDOSYA_LAYOUT, "MEGA": schemas.MEGASOFT_LAYOUT}[code]
    return project_cells(expanded.filter(F.col("error").isNotNull() | wanted), layout, code, run_ts, blank_numeric_null=(code == "PDYA"))


# --------------------------------------------------------------------------------------------
# Card-processor JSON exports
# --------------------------------------------------------------------------------------------

def _json_key(e: Column, key: str) -> Column:
    return F.try_variant_get(e, f'$["{key}"]', "variant")


def _falsy(v: Column) -> Column:
    """Python falsiness of a JSON value: missing, null, false, "", 0, [] and {}."""
    j = F.to_json(v)
    return (v.isNull() | j.isin('""', "false", "null", "[]", "{}")
            | F.regexp_like(j, F.lit(r"^-?0+(\.0+)?([eE][+-]?\d+)?$")))


def _as_text(v: Column) -> Column:
    """``str()`` of a JSON scalar: the string itself, a number's digits, ``True``/``False``."""
    j = F.to_json(v)
    return (F.when(j == "true", F.lit("True")).when(j == "false", F.lit("False"))
            .otherwise(F.try_variant_get(v, "$", "string")))


def _is_json_string(v: Column) -> Column:
    return F.to_json(v).startswith('"')


def parse_credicard(docs: DataFrame, run_ts: datetime) -> tuple[DataFrame, DataFrame]:
    """One row per transaction object of a JSON array export.

    Objects need a truthy ``"0"`` and ``"6"`` other than ``Total``. Falsy values are null; text money
    is read as ``1.234,56`` while JSON numbers are taken at face value. Invalid JSON, or JSON that is
    not an array of objects, gives no rows.
    """
    texts = docs.select(*[F.col(k).cast("string") for k in KEY_COLUMNS], tx.decode_utf8("content").alias("text"))
    elements = texts.mapInArrow(exports.json_objects, ", ".join(f"{k} string" for k in KEY_COLUMNS) + ", element string")
    objects = elements.withColumn("e", F.try_parse_json("element")).filter("e is not null")
    e = F.col("e")
    k = {str(i): _json_key(e, str(i)) for i in range(12)}

    def text(i):
        return F.when(~_falsy(k[i]), tx.ustrip(_as_text(k[i])))

    def money(i):
        return (F.when(_falsy(k[i]), F.lit(None).cast("double"))
                .when(_is_json_string(k[i]), tx.ve_amount(_as_text(k[i])))
                .otherwise(F.try_variant_get(k[i], "$", "double")))

    lote_text = tx.ustrip(_as_text(k["2"]))
    lote = (F.when(_falsy(k["2"]), F.lit(None).cast("bigint"))
            .when(_is_json_string(k["2"]),
                  F.when(F.regexp_like(lote_text, F.lit(_INT_TEXT)), lote_text.try_cast("bigint")))
            .when(F.to_json(k["2"]) == "true", F.lit(1).cast("bigint"))
            .otherwise(F.try_variant_get(k["2"], "$", "double").try_cast("bigint")))
    six = F.coalesce(tx.ustrip(_as_text(k["6"])), F.lit(""))
    good = (objects.filter(~_falsy(k["0"]) & (six != "Total"))
            .select(text("0").alias("afiliado"), tx.dmy_slash_date(text("1")).alias("fecha"),
                    lote.alias("lote"), text("3").alias("terminal"), text("4").alias("producto"),
                    text("5").alias("banco"), text("6").alias("tarjeta"), text("7").alias("autorizacion"),
                    money("8").alias("monto"), money("9").alias("comision"), money("10").alias("islr"),
                    money("11").alias("abonado"), *LINEAGE,
                    F.lit(run_ts).cast("timestamp").alias("processed_at")))
    return good, docs.sparkSession.createDataFrame([], schemas.REJECTS)


# --------------------------------------------------------------------------------------------
# Acquirer CSV exports
# --------------------------------------------------------------------------------------------

def parse_platco(docs: DataFrame, run_ts: datetime) -> tuple[DataFrame, DataFrame]:
    """One row per card transaction record of a Latin-1 CSV export.

    Skips four preamble records, a final ``Totales`` record (after trailing blank records) and
    records with a blank first field. A record with fewer than four fields, or an invalid date,
    is a row reject. Missing later fields are null; present but empty ones stay ``""``.
    """
    texts = docs.select(*[F.col(k).cast("string") for k in KEY_COLUMNS], tx.decode_latin1("content").alias("text"))
    recs = texts.mapInArrow(exports.csv_records, ", ".join(f"{k} string" for k in KEY_COLUMNS)
                            + ", rec_no int, f array<string>, is_last boolean").filter("rec_no >= 4")
    non_blank = F.size("f") > 0
    first = F.get(F.col("f"), F.lit(0))
    is_footer = F.col("is_last") & F.lower(tx.ustrip(first)).startswith("totales")
    data = (recs.withColumn("_footer", is_footer)
            .filter(~F.col("_footer") & non_blank & (tx.ustrip(first) != "")))

    def fld(i):
        return F.get(F.col("f"), F.lit(i))

    def s(i):
        return tx.ustrip(fld(i))

    def date_of(i):
        raw = tx.ustrip(fld(i))
        parsed = tx.dmy_slash_date(raw)
        return parsed, raw.isNotNull() & (raw != "") & parsed.isNull()

    d3, bad3 = date_of(3)
    d7, bad7 = date_of(7)
    d13, bad13 = date_of(13)
    short = F.size("f") < 4
    bad = short | bad3 | bad7 | bad13
    reason = (F.when(short, F.concat(F.lit("short record: "), F.size("f").cast("string"), F.lit(" fields")))
              .otherwise(F.concat(F.lit("bad date: "), F.concat_ws(", ", F.filter(F.array(
                  F.when(bad3, F.lit("fecha_sesion")), F.when(bad7, F.lit("fecha_transaccion")),
                  F.when(bad13, F.lit("fecha_abono"))), lambda x: x.isNotNull())))))
    checked = data.withColumn("_bad", bad)
    good = (checked.filter(~F.col("_bad"))
            .select(s(0).alias("terminal"), s(1).alias("nro_lote"), s(2).alias("secuencia"),
                    d3.alias("fecha_sesion"), s(4).alias("tipo_transaccion"),
                    F.regexp_replace(s(5), r"^'+", "").alias("tarjeta"), s(6).alias("nro_autorizacion"),
                    d7.alias("fecha_transaccion"), s(8).alias("tipo_captura"),
                    tx.us_amount(fld(9)).alias("monto"), tx.us_amount(fld(10)).alias("descuento"),
                    tx.us_amount(fld(11)).alias("retencion_islr"), s(12).alias("estado"),
                    d13.alias("fecha_abono"), tx.us_amount(fld(14)).alias("monto_abonado"),
                    *LINEAGE, F.lit(run_ts).cast("timestamp").alias("processed_at")))
    rejects = (checked.filter(F.col("_bad"))
               .select(F.lit("PLATCO").alias("feed"), "source", F.lit("row").alias("level"),
                       F.col("rec_no").cast("bigint").alias("row_no"), reason.alias("reason")))
    return good, rejects


def parse_feed(docs: DataFrame, code: str, run_ts: datetime,
               expanded: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Parse documents of a tabular feed; ``docs`` needs ``source`` or ``path`` plus lineage columns."""
    if "source" not in docs.columns:
        docs = docs.withColumn("source", F.col("path"))
    if code == "CREDICARD":
        return parse_credicard(docs, run_ts)
    if code == "PLATCO":
        return parse_platco(docs, run_ts)
    return parse_workbook_feed(docs, code, run_ts, expanded)

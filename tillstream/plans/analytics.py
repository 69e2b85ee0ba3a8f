"""Analytics over the parsed tables: sales, VAT, tenders, reconciliation, printers, lake health.

Every report aggregates before it joins or ranks, so shuffles carry one row per group rather than
one row per ticket; windows only run over those aggregated rows. Parsed tables are deduplicated on
every column but the load lineage (``filename``, ``processed_at``), because the same ticket reaches
the lake more than once (reprints, repeated exports).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.operators import routing
from tillstream.plans import lake as L
from tillstream.sources import lake

IGNORED_FOR_DEDUP = ("filename", "processed_at")


def dedupe_loaded(df: DataFrame) -> DataFrame:
    """Rows equal in every column but ``filename`` and ``processed_at`` count once."""
    return df.dropDuplicates([c for c in df.columns if c not in IGNORED_FOR_DEDUP])


def invoices(spark: SparkSession, root: str) -> DataFrame:
    return dedupe_loaded(L.lake_invoices(spark, root))


def credit_notes(spark: SparkSession, root: str) -> DataFrame:
    return dedupe_loaded(L.lake_credit_notes(spark, root))


def z_reports(spark: SparkSession, root: str) -> DataFrame:
    return dedupe_loaded(L.lake_z_reports(spark, root))


def month_of(c) -> F.Column:
    return F.date_format(c, "yyyy-MM")


# --------------------------------------------------------------------------------------------
# Sales
# --------------------------------------------------------------------------------------------

def site_daily_sales_from(inv: DataFrame) -> DataFrame:
    return (inv.groupBy("etiqueta", "fecha_documento")
            .agg(F.count("*").alias("tickets"), F.sum("subtotal").alias("subtotal"),
                 F.sum("iva_16").alias("iva_16"), F.sum("igtf").alias("igtf"), F.sum("total").alias("total")))


def site_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Tickets, subtotal, VAT, IGTF and total per site and invoice date."""
    return site_daily_sales_from(invoices(spark, root))


def rolling_sales_7d(spark: SparkSession, root: str) -> DataFrame:
    """Trailing seven calendar days (the day and six before) of tickets and total per site."""
    daily = site_daily_sales(spark, root).withColumn("_day", F.unix_date("fecha_documento"))
    w = Window.partitionBy("etiqueta").orderBy("_day").rangeBetween(-6, 0)
    return daily.select("etiqueta", "fecha_documento",
                        F.sum("tickets").over(w).alias("tickets_7d"),
                        F.sum(F.coalesce("total", F.lit(0.0))).over(w).alias("total_7d"))


def vat_by_site_month(spark: SparkSession, root: str) -> DataFrame:
    """Invoiced total and VAT per site and month, credit notes apart and netted."""
    inv = (invoices(spark, root).groupBy("etiqueta", month_of("fecha_documento").alias("month"))
           .agg(F.count("*").alias("invoices"), F.sum("total").alias("invoiced_total"),
                F.sum("iva_16").alias("invoiced_vat")))
    cn = (credit_notes(spark, root).groupBy("etiqueta", month_of("fecha_documento").alias("month"))
          .agg(F.count("*").alias("credit_notes"), F.sum(F.abs("total")).alias("credited_total")))
    both = inv.join(cn, ["etiqueta", "month"], "full_outer")
    return both.select(
        "etiqueta", "month", F.coalesce("invoices", F.lit(0)).alias("invoices"), "invoiced_total",
        "invoiced_vat", F.coalesce("credit_notes", F.lit(0)).alias("credit_notes"), "credited_total",
        (F.coalesce("invoiced_total", F.lit(0.0)) - F.coalesce("credited_total", F.lit(0.0))).alias("net_total"))


def top_customers_by_site(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Each site's ``n`` customers of highest invoiced total (ties by id), ranked 1..n."""
    per_customer = (invoices(spark, root)
                    .filter(F.col("rif_cliente").isNotNull() & (F.col("rif_cliente") != "V-0"))
                    .groupBy("etiqueta", "rif_cliente")
                    .agg(F.count("*").alias("invoices"), F.sum("total").alias("total")))
    w = Window.partitionBy("etiqueta").orderBy(F.col("total").desc_nulls_last(), F.col("rif_cliente"))
    return (per_customer.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= n)
            .select("etiqueta", F.col("rank").cast("int"), "rif_cliente", "invoices", "total"))


def hourly_sales_profile(spark: SparkSession, root: str) -> DataFrame:
    """Invoices and total per site and hour of day, with the hour's share of the site total."""
    hourly = (invoices(spark, root)
              .withColumn("hour", F.substring("hora_documento", 1, 2).try_cast("int"))
              .filter(F.col("hour").isNotNull())
              .groupBy("etiqueta", "hour")
              .agg(F.count("*").alias("invoices"), F.sum("total").alias("total")))
    site_total = F.sum("total").over(Window.partitionBy("etiqueta"))
    return hourly.select("etiqueta", "hour", "invoices", "total",
                         F.when(site_total != 0, F.col("total") / site_total).alias("share"))


def tender_mix_by_site_month(spark: SparkSession, root: str) -> DataFrame:
    """Share of each payment method in invoiced tender amounts per site and month."""
    lines = (invoices(spark, root)
             .select("etiqueta", month_of("fecha_documento").alias("month"), F.explode("medios_pago").alias("t"))
             .groupBy("etiqueta", "month", F.col("t.medio").alias("medio"))
             .agg(F.count("*").alias("lines"), F.sum("t.monto").alias("amount")))
    month_total = F.sum("amount").over(Window.partitionBy("etiqueta", "month"))
    return lines.select("etiqueta", "month", "medio", "lines", "amount",
                        F.when(month_total != 0, F.col("amount") / month_total).alias("share"))


# --------------------------------------------------------------------------------------------
# Fiscal printer checks
# --------------------------------------------------------------------------------------------

def z_vs_invoice_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Daily Z-report sales against the sum of the printer's invoices that day."""
    z = (z_reports(spark, root).filter(F.col("serial_impresora").isNotNull())
         .groupBy("etiqueta", "serial_impresora", F.col("fecha_reporte").alias("date"))
         .agg(F.count("*").alias("z_reports"), F.sum("total_venta").alias("z_total_venta")))
    inv = (invoices(spark, root).filter(F.col("serial_impresora").isNotNull())
           .groupBy("etiqueta", "serial_impresora", F.col("fecha_documento").alias("date"))
           .agg(F.count("*").alias("invoices"), F.sum("total").alias("invoice_total")))
    both = z.join(inv, ["etiqueta", "serial_impresora", "date"], "full_outer")
    return both.select("etiqueta", "serial_impresora", "date",
                       F.coalesce("z_reports", F.lit(0)).alias("z_reports"), "z_total_venta",
                       F.coalesce("invoices", F.lit(0)).alias("invoices"), "invoice_total",
                       (F.col("z_total_venta") - F.col("invoice_total")).alias("difference"))


def sales_book(spark: SparkSession, root: str) -> DataFrame:
    """Fiscal sales book: invoice range, exempt sales, taxable bases and taxes per printer and day.

    Amounts come from the day's Z reports: sales plus debit notes less credit notes, whatever sign the
    printer gives the latter. The invoice range is null on days without invoices.
    """
    def net(sales: str, debit: str, credit: str) -> F.Column:
        amount = lambda name: F.coalesce(name, F.lit(0.0))
        return F.sum(amount(sales) + amount(debit) - F.abs(amount(credit)))

    def by_rate(column: str) -> F.Column:
        return net(f"ventas_{column}", f"nd_{column}", f"nc_{column}")

    keys = ["etiqueta", "serial_impresora", "fecha_reporte"]
    book = (z_reports(spark, root).filter(F.col("serial_impresora").isNotNull()).groupBy(*keys)
            .agg(F.count("*").alias("z_reports"), by_rate("exento").alias("exempt"),
                 by_rate("bi_g16").alias("base_16"), by_rate("iva_g16").alias("vat_16"),
                 by_rate("bi_r8").alias("base_8"), by_rate("iva_r8").alias("vat_8"),
                 by_rate("bi_a31").alias("base_31"), by_rate("iva_a31").alias("vat_31"),
                 net("igtf_venta", "igtf_nota_debito", "igtf_nota_credito").alias("igtf"),
                 net("total_venta", "total_nota_debito", "total_nota_credito").alias("total")))
    # reprinted invoices leave the range as it is, so they need not be removed first
    number = F.col("num_documento").try_cast("bigint")
    ranges = (L.lake_invoices(spark, root).filter(F.col("serial_impresora").isNotNull())
              .groupBy("etiqueta", "serial_impresora", F.col("fecha_documento").alias("fecha_reporte"))
              .agg(F.min(number).alias("first_invoice"), F.max(number).alias("last_invoice")))
    return book.join(ranges, keys, "left").select(
        *keys, "z_reports", "first_invoice", "last_invoice", "exempt", "base_16", "vat_16", "base_8", "vat_8",
        "base_31", "vat_31", "igtf", "total")


def amount_checks(inv: DataFrame) -> DataFrame:
    """Failed checks of invoices: VAT against 16 % of its base, total against payments less change.

    Amounts are compared as exact decimals; up to 0.01 apart is a rounding matter. A check that lacks
    an amount is left out, but for the change, which counts as 0.
    """
    exact = lambda c: c.cast("decimal(20,4)")
    paid = F.aggregate("medios_pago", F.lit(0).cast("decimal(24,4)"),
                       lambda total, tender: (total + exact(tender["monto"])).cast("decimal(24,4)"))
    checks = F.array(
        F.struct(F.lit("iva").alias("check"), exact(F.col("iva_16")).alias("stated"),
                 (exact(F.col("base_imponible_16")) * F.lit(0.16).cast("decimal(2,2)")).cast("decimal(26,6)").alias("computed")),
        F.struct(F.lit("pago").alias("check"), exact(F.col("total")).alias("stated"),
                 F.when(F.size("medios_pago") > 0, paid - F.coalesce(exact(F.col("cambio")), F.lit(0)))
                 .cast("decimal(26,6)").alias("computed")))
    difference = F.col("c.stated") - F.col("c.computed")
    return (inv.withColumn("c", F.explode(checks)).filter(F.abs(difference) > F.lit("0.01").cast("decimal(3,2)"))
            .select("etiqueta", "serial_impresora", "num_documento", "fecha_documento", "c.check",
                    F.col("c.stated").cast("double").alias("stated"), F.col("c.computed").cast("double").alias("computed"),
                    difference.cast("double").alias("difference")))


def invoice_amount_checks(spark: SparkSession, root: str) -> DataFrame:
    """Invoices whose printed amounts contradict each other, one row per failed check."""
    return amount_checks(invoices(spark, root))


def missing_z_days(spark: SparkSession, root: str) -> DataFrame:
    """Printer days with invoices but no Z report of that date."""
    inv = (invoices(spark, root).filter(F.col("serial_impresora").isNotNull())
           .groupBy("serial_impresora", F.col("fecha_documento").alias("date"))
           .agg(F.count("*").alias("invoices"), F.sum("total").alias("invoice_total")))
    z_days = (z_reports(spark, root).filter(F.col("serial_impresora").isNotNull())
              .select("serial_impresora", F.col("fecha_reporte").alias("date")).distinct())
    return inv.join(z_days, ["serial_impresora", "date"], "left_anti")


def invoice_number_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive invoice numbers of a printer more than one apart, with the count missing."""
    nums = (invoices(spark, root).filter(F.col("serial_impresora").isNotNull())
            .select("serial_impresora", F.col("num_documento").try_cast("bigint").alias("num"))
            .filter(F.col("num").isNotNull()).distinct())
    w = Window.partitionBy("serial_impresora").orderBy("num")
    return (nums.withColumn("before_num", F.lead("num").over(w))
            .filter((F.col("before_num") - F.col("num")) > 1)
            .select("serial_impresora", F.col("num").alias("after_num"), "before_num",
                    (F.col("before_num") - F.col("num") - 1).alias("missing")))


def duplicate_tickets(spark: SparkSession, root: str) -> DataFrame:
    """Invoice numbers printed more than once by one printer, over every parsed row."""
    return (L.lake_invoices(spark, root).filter(F.col("serial_impresora").isNotNull())
            .groupBy("serial_impresora", "num_documento")
            .agg(F.count("*").alias("copies"), F.countDistinct("filename").alias("paths"),
                 F.countDistinct("total").alias("totals"), F.countDistinct("fecha_documento").alias("dates"))
            .filter(F.col("copies") >= 2))


def orphan_credit_notes(spark: SparkSession, root: str) -> DataFrame:
    """Credit notes whose original invoice (printer serial and number) was not parsed."""
    inv_keys = (invoices(spark, root)
                .select(F.col("serial_impresora").alias("_serial"),
                        F.col("num_documento").try_cast("bigint").alias("_num"))
                .filter(F.col("_serial").isNotNull() & F.col("_num").isNotNull()).distinct())
    cn = credit_notes(spark, root).withColumn("_origin", F.col("num_factura_origen").try_cast("bigint"))
    cond = (cn["serial_control"] == inv_keys["_serial"]) & (cn["_origin"] == inv_keys["_num"])
    return (cn.join(inv_keys, cond, "left_anti")
            .select("etiqueta", "serial_control", "num_documento", "num_factura_origen",
                    "fecha_documento", "total"))


def printer_activity(spark: SparkSession, root: str) -> DataFrame:
    """First and last document date and document counts per site and printer."""
    kinds = [
        invoices(spark, root).select("etiqueta", "serial_impresora", F.col("fecha_documento").alias("d"),
                                     F.lit("inv").alias("k")),
        credit_notes(spark, root).select("etiqueta", "serial_impresora", F.col("fecha_documento").alias("d"),
                                         F.lit("cn").alias("k")),
        z_reports(spark, root).select("etiqueta", "serial_impresora", F.col("fecha_reporte").alias("d"),
                                      F.lit("z").alias("k")),
    ]
    allk = kinds[0].unionByName(kinds[1]).unionByName(kinds[2]).filter(F.col("serial_impresora").isNotNull())
    return (allk.groupBy("etiqueta", "serial_impresora")
            .agg(F.min("d").alias("first_date"), F.max("d").alias("last_date"),
                 F.count_if(F.col("k") == "inv").alias("invoices"),
                 F.count_if(F.col("k") == "cn").alias("credit_notes"),
                 F.count_if(F.col("k") == "z").alias("z_reports")))


CARD_TENDERS = ["MEGA", "MEGA - MAN", "UBII", "BANESCO - DEB", "BANPLUS - CRED", "BANPLUS - DEB"]


def card_settlement_vs_tenders(spark: SparkSession, root: str) -> DataFrame:
    """Card tenders printed on invoices against processors' reported amounts per site and day."""
    tenders = (invoices(spark, root)
               .select("etiqueta", F.col("fecha_documento").alias("date"), F.explode("medios_pago").alias("t"))
               .filter(F.col("t.medio").isin(CARD_TENDERS))
               .groupBy("etiqueta", "date").agg(F.sum("t.monto").alias("tender_amount")))
    ubii = dedupe_loaded(L.lake_ubii_transactions(spark, root)).select("etiqueta", F.col("fecha").alias("date"), "monto")
    mega = dedupe_loaded(L.lake_megasoft_transactions(spark, root)).select(
        "etiqueta", F.try_to_date(F.substring("fecha_transaccion", 1, 10), "dd/MM/yyyy").alias("date"), "monto")
    cc = dedupe_loaded(L.lake_credicard_transactions(spark, root)).select("etiqueta", F.col("fecha").alias("date"), "monto")
    pl = dedupe_loaded(L.lake_platco_transactions(spark, root)).select(
        "etiqueta", F.col("fecha_transaccion").alias("date"), "monto")
    processors = (ubii.unionByName(mega).unionByName(cc).unionByName(pl)
                  .filter(F.col("date").isNotNull())
                  .groupBy("etiqueta", "date").agg(F.sum("monto").alias("processor_amount")))
    both = tenders.filter(F.col("date").isNotNull()).join(processors, ["etiqueta", "date"], "full_outer")
    t = F.coalesce("tender_amount", F.lit(0.0))
    p = F.coalesce("processor_amount", F.lit(0.0))
    return both.select("etiqueta", "date", t.alias("tender_amount"), p.alias("processor_amount"),
                       (t - p).alias("difference"))


# --------------------------------------------------------------------------------------------
# Card, gateway and delivery feeds
# --------------------------------------------------------------------------------------------

def card_batch_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per card batch (site, batch number, date): transactions, amounts and reversals."""
    return (dedupe_loaded(L.lake_ubii_transactions(spark, root))
            .groupBy("etiqueta", "nro_lote", "fecha")
            .agg(F.count("*").alias("transactions"), F.sum("monto").alias("monto"), F.sum("total").alias("total"),
                 F.sum("monto_comision").alias("monto_comision"), F.sum("monto_islr").alias("monto_islr"),
                 F.count_if(F.col("reversada")).alias("reversed")))


COMMISSION_COLUMNS = ["comision_tdc", "comision_islr", "comision_tdd", "comision_transferencia",
                      "comision_inmediata", "comision_fee"]


def settlement_commissions(spark: SparkSession, root: str) -> DataFrame:
    """Monthly settlement amounts, commissions and effective commission rate per site."""
    s = dedupe_loaded(L.lake_ubii_settlements(spark, root))
    commissions = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in COMMISSION_COLUMNS[1:]),
                      F.coalesce(F.col(COMMISSION_COLUMNS[0]), F.lit(0.0)))
    agg = (s.groupBy("etiqueta", month_of("fecha_cierre").alias("month"))
           .agg(F.count("*").alias("lines"), F.sum("monto").alias("monto"),
                F.sum(commissions).alias("commissions"), F.sum("monto_a_liquidar").alias("monto_a_liquidar")))
    return agg.withColumn("rate", F.when(F.col("monto") != 0, F.col("commissions") / F.col("monto")))


def gateway_decline_rates(spark: SparkSession, root: str) -> DataFrame:
    """Monthly gateway transactions per site: declined, reversed, voided and approved amount."""
    m = dedupe_loaded(L.lake_megasoft_transactions(spark, root))
    f = F.col("fecha_transaccion")
    month = F.when(F.length(f) >= 10, F.concat(F.substring(f, 7, 4), F.lit("-"), F.substring(f, 4, 2)))
    approved = F.col("codigo_respuesta") == "00"
    return (m.withColumn("month", month).filter(F.col("month").isNotNull())
            .groupBy("etiqueta", "month")
            .agg(F.count("*").alias("transactions"),
                 F.count_if(~F.coalesce(approved, F.lit(False))).alias("declined"),
                 F.count_if(F.col("reversar") == 1).alias("reversed"),
                 F.count_if(F.col("anulada") == 1).alias("voided"),
                 F.sum(F.when(approved, F.col("monto"))).alias("approved_amount")))


def pedidosya_orders(spark: SparkSession, root: str) -> DataFrame:
    return dedupe_loaded(L.lake_pedidosya_orders(spark, root))


def pedidosya_site_month_summary(spark: SparkSession, root: str) -> DataFrame:
    """Delivery orders per site and month: counts by state, order value, commission and payout."""
    delivered = F.col("estado_pedido") == "Entregado"
    return (pedidosya_orders(spark, root)
            .filter(F.col("fecha_pedido").isNotNull())
            .groupBy("etiqueta", F.substring("fecha_pedido", 1, 7).alias("month"))
            .agg(F.count("*").alias("orders"), F.count_if(F.coalesce(delivered, F.lit(False))).alias("delivered"),
                 F.count_if(~F.coalesce(delivered, F.lit(False))).alias("cancelled"),
                 F.sum("total_pedido").alias("total_pedido"), F.sum("comision").alias("comision"),
                 F.sum("monto_pago").alias("monto_pago")))


def pedidosya_rejection_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Orders not delivered, by site, state, rejection reason and party responsible."""
    return (pedidosya_orders(spark, root)
            .filter(~F.coalesce(F.col("estado_pedido") == "Entregado", F.lit(False)))
            .groupBy("etiqueta", "estado_pedido", "motivo_rechazo", "responsable_rechazo")
            .agg(F.count("*").alias("orders"), F.sum("total_pedido").alias("total_pedido")))


def delivery_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Whole minutes from order to delivery for delivered orders."""
    fmt = "yyyy-MM-dd HH:mm:ss"
    start = F.try_to_timestamp(F.col("fecha_pedido"), F.lit(fmt))
    end = F.try_to_timestamp(F.col("entregado_el"), F.lit(fmt))
    secs = F.unix_seconds(end) - F.unix_seconds(start)
    return (pedidosya_orders(spark, root)
            .filter((F.col("estado_pedido") == "Entregado") & start.isNotNull() & end.isNotNull())
            .select("etiqueta", F.floor(secs / 60).cast("bigint").alias("minutes")))


# --------------------------------------------------------------------------------------------
# Approximate aggregates (sketches merge map-side, so skewed sites cost no more than others)
# --------------------------------------------------------------------------------------------

def approx_distinct_customers(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per site and month."""
    cust = F.when(F.col("rif_cliente") != "V-0", F.col("rif_cliente"))
    return (invoices(spark, root)
            .groupBy("etiqueta", month_of("fecha_documento").alias("month"))
            .agg(F.approx_count_distinct(cust, rsd).alias("customers_est")))


def approx_ticket_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile ticket total per site (Greenwald-Khanna sketch)."""
    q = F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy)
    return (invoices(spark, root).filter(F.col("total").isNotNull())
            .groupBy("etiqueta").agg(q.alias("q"))
            .select("etiqueta", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def approx_delivery_minutes(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile delivery minutes per site."""
    q = F.percentile_approx("minutes", [0.5, 0.9], accuracy)
    return (delivery_minutes(spark, root).groupBy("etiqueta").agg(q.alias("q"))
            .select("etiqueta", F.col("q")[0].cast("double").alias("p50"), F.col("q")[1].cast("double").alias("p90")))


# --------------------------------------------------------------------------------------------
# Lake health
# --------------------------------------------------------------------------------------------

def duplicate_lake_content(spark: SparkSession, root: str) -> DataFrame:
    """Non-empty byte contents stored under two or more paths, grouped by SHA-256."""
    files = lake.lake_listing(spark, root).filter(F.col("length") > 0)
    return (files.select(F.sha2("content", 256).alias("sha256"), "path")
            .groupBy("sha256")
            .agg(F.count("*").alias("copies"), F.sort_array(F.collect_list("path")).alias("paths"),
                 F.countDistinct(F.upper(F.split("path", "/")[0])).alias("labels"))
            .filter(F.col("copies") >= 2))


def late_landed_files(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Files whose landing time is more than ``days`` whole days after the date in their path."""
    files = lake.with_path_parts(lake.lake_listing(spark, root).select("path", "modification_time"))
    lag = F.floor((F.unix_micros("modification_time") - F.unix_micros(F.to_timestamp("file_date")))
                  / F.lit(86400 * 1_000_000)).cast("bigint")
    return (files.withColumn("lag_days", lag).filter(F.col("lag_days") > days)
            .select("path", "etiqueta", "file_date", "modification_time", "lag_days"))


def feed_arrival_calendar_from(files: DataFrame) -> DataFrame:
    classified = routing.classify_files(lake.with_path_parts(files))
    return (classified.withColumn("feed", F.coalesce("feed", F.lit("NONE")))
            .groupBy("etiqueta", "file_date", "feed")
            .agg(F.count("*").alias("files"), F.sum("length").alias("bytes")))


def feed_arrival_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Landed files and bytes per site, landing day and feed (``NONE`` when unmatched)."""
    return feed_arrival_calendar_from(lake.lake_listing(spark, root).select("path", "length"))


# Reference SQL (DuckDB dialect): landed files and bytes per site, day and feed.
FEED_ARRIVAL_CALENDAR_SQL = """
SELECT etiqueta, file_date, coalesce(feed, 'NONE') AS feed, count(*) AS files, sum(length) AS bytes
FROM (
  SELECT upper(split_part(path, '/', 1)) AS etiqueta, length,
    TRY_CAST(split_part(path, '/', 2) || '-' || split_part(path, '/', 3) || '-' || split_part(path, '/', 4) AS DATE)
      AS file_date,
    CASE
      WHEN starts_with(u, 'REPZ') AND ends_with(u, '.TXT') THEN 'REPZ'
      WHEN starts_with(u, 'FAC') AND ends_with(u, '.TXT') THEN 'FACT'
      WHEN (starts_with(u, 'NDC') OR starts_with(u, 'NC')) AND ends_with(u, '.TXT') THEN 'NC'
      WHEN contains(u, 'LIQUIDACION') AND (ends_with(u, '.XLSX') OR ends_with(u, '.XLS')) THEN 'UBII'
      WHEN contains(u, 'ORDERDETAILS') AND (ends_with(u, '.XLSX') OR ends_with(u, '.XLS')) THEN 'PDYA'
      WHEN contains(u, 'TRANSACCIONES') AND (ends_with(u, '.XLSX') OR ends_with(u, '.XLS')) THEN 'MEGA'
      WHEN ends_with(u, '.JSON') THEN 'CREDICARD'
      WHEN contains(u, 'DETALLES_LOTE') AND (ends_with(u, '.XLSX') OR ends_with(u, '.XLS')) THEN 'UBIIDET'
      WHEN contains(u, 'TRANSACCIONESREALIZADAS') AND ends_with(u, '.CSV') THEN 'PLATCO'
    END AS feed
  FROM (SELECT path, length, upper(regexp_extract(path, '[^/]*$')) AS u FROM lake_files)
)
GROUP BY ALL
"""

# Reference SQL: files landed more than seven whole days after the date in their path.
LATE_LANDED_FILES_SQL = """
SELECT path, etiqueta, file_date, modification_time, lag_days
FROM (
  SELECT path, upper(split_part(path, '/', 1)) AS etiqueta, file_date, modification_time,
    CAST(floor((epoch_us(modification_time) - epoch_us(CAST(file_date AS TIMESTAMP))) / 86400000000.0) AS BIGINT)
      AS lag_days
  FROM (
    SELECT *, TRY_CAST(split_part(path, '/', 2) || '-' || split_part(path, '/', 3) || '-' || split_part(path, '/', 4)
      AS DATE) AS file_date
    FROM lake_files
  )
)
WHERE lag_days > 7
"""

# Reference SQL: non-empty contents stored under two or more paths.
DUPLICATE_LAKE_CONTENT_SQL = """
SELECT sha256(content) AS sha256, count(*) AS copies, list_sort(list(path)) AS paths,
  count(DISTINCT upper(split_part(path, '/', 1))) AS labels
FROM lake_files
WHERE length > 0
GROUP BY 1
HAVING count(*) >= 2
"""

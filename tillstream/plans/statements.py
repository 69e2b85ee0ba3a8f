"""Monthly statement of each site in dollars: what it sold and what it was paid."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.plans import analytics, mailbox, payments
from tillstream.plans import lake as L
from tillstream.sources import lake

COLUMNS = ["sales_usd", "cards_usd", "delivery_usd", "transfers_usd"]


def daily_amounts(rows: DataFrame, column: str, date: Column, amount: Column) -> DataFrame:
    """Sum per site and day of one statement column; rows without a date or an amount are left out."""
    return (rows.select("etiqueta", date.alias("date"), amount.alias("amount")).filter("date is not null and amount is not null")
            .groupBy("etiqueta", "date").agg(F.sum("amount").alias("amount")).withColumn("column", F.lit(column)))


def monthly_statement(bolivars: DataFrame, dollars: DataFrame, rates: DataFrame) -> DataFrame:
    """Statement per ``etiqueta`` and ``month`` from daily amounts (``etiqueta, date, amount, column``).

    Amounts in bolívares count at the rate in force on their day, and not at all on days before the first rate.
    """
    changed = (payments.with_rate(bolivars, rates).filter("bs_per_usd is not null")
               .select("etiqueta", "date", (F.col("amount") / F.col("bs_per_usd")).alias("amount"), "column"))
    every = changed.unionByName(dollars)
    return every.groupBy("etiqueta", analytics.month_of("date").alias("month")).agg(
        *[F.coalesce(F.sum(F.when(F.col("column") == c, F.col("amount"))), F.lit(0.0)).alias(c) for c in COLUMNS])


def site_month_statement(spark: SparkSession, root: str) -> DataFrame:
    """Net sales beside the payments of card processors, the delivery platform and bank transfers, in dollars."""
    day, paid = F.col("fecha_documento"), F.col("monto_a_liquidar")
    ordered = F.substring("fecha_pedido", 1, 10)
    ordered = F.when(ordered.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(ordered, "yyyy-MM-dd"))
    bolivars = [
        daily_amounts(analytics.invoices(spark, root), "sales_usd", day, F.col("total")),
        daily_amounts(analytics.credit_notes(spark, root), "sales_usd", day, -F.abs("total")),
        daily_amounts(analytics.dedupe_loaded(L.lake_ubii_settlements(spark, root)), "cards_usd", F.col("fecha_cierre"), paid),
        daily_amounts(analytics.dedupe_loaded(L.lake_credicard_transactions(spark, root)), "cards_usd", F.col("fecha"), F.col("abonado")),
        daily_amounts(analytics.dedupe_loaded(L.lake_platco_transactions(spark, root)), "cards_usd", F.col("fecha_abono"), F.col("monto_abonado")),
        daily_amounts(analytics.pedidosya_orders(spark, root), "delivery_usd", ordered, F.col("monto_pago")),
    ]
    transfers = daily_amounts(mailbox.all_transfers(spark, root), "transfers_usd", F.col("fecha"), F.col("monto_usd"))
    return monthly_statement(reduce(DataFrame.unionByName, bolivars), transfers, lake.read_table(spark, root, "exchange_rates"))

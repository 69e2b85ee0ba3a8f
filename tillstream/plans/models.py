"""Model-style jobs on the parsed tables: identity clusters, forecasts, anomaly scores and attribution.

All are DataFrame jobs: iterative ones (connected components) cut lineage with reliable checkpoints
in the shared ``spark.checkpoint.dir`` every round; statistics use sketches or per-group aggregates
so a hot site or printer costs no more than its aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream import session
from tillstream.plans import analytics, mailbox
from tillstream.operators import alerts, mail


# --------------------------------------------------------------------------------------------
# Connected components of customer ids linked through shared registered names
# --------------------------------------------------------------------------------------------

def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node, component`` where ``component`` is the smallest node id of its component.

    Min-label propagation with pointer jumping: each round a node takes the smallest label among
    itself and its neighbours, then the label of its label. Rounds run until no label changes. The edges
    are checkpointed once and the labels in each round, so no round repeats earlier work.
    """
    spark = edges.sparkSession
    spark.sparkContext.setCheckpointDir(session.checkpoint_root(spark) + "/tillstream/components")
    both = (edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
            .distinct().checkpoint())
    labels = nodes.select(F.col("node"), F.col("node").alias("label")).distinct().checkpoint()
    while True:
        via_edges = both.join(labels.withColumnRenamed("node", "b"), "b").select(F.col("a").alias("node"), "label")
        step = labels.unionByName(via_edges).groupBy("node").agg(F.min("label").alias("label"))
        hop = (step.alias("s").join(step.alias("t"), F.col("s.label") == F.col("t.node"), "left")
               .select(F.col("s.node").alias("node"),
                       F.least(F.col("s.label"), F.coalesce(F.col("t.label"), F.col("s.label"))).alias("label")))
        new = hop.checkpoint()
        changed = (new.join(labels.withColumnRenamed("label", "old"), "node")
                   .filter(F.col("label") != F.col("old")).limit(1).count())
        labels = new
        if changed == 0:
            return labels.withColumnRenamed("label", "component")


def customer_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Customer ids linked through shared normalised names, grouped into connected components.

    Each name links its ids to the name's smallest id (a star, never all pairs), which preserves
    connectivity with one edge per id and name.
    """
    inv = analytics.invoices(spark, root)
    name = F.trim(F.regexp_replace(F.upper("razon_social"), r"(?U)\s+", " "))
    pairs = (inv.select(F.col("rif_cliente").alias("node"), name.alias("name"))
             .filter(F.col("node").isNotNull() & (F.col("node") != "V-0")))
    nodes = pairs.select("node").distinct()
    named = pairs.filter(F.col("name").isNotNull() & (F.col("name") != "SIN NOMBRE") & (F.col("name") != "")).distinct()
    anchors = named.groupBy("name").agg(F.min("node").alias("anchor"))
    edges = (named.join(anchors, "name").filter(F.col("node") != F.col("anchor"))
             .select(F.col("node").alias("a"), F.col("anchor").alias("b")))
    comp = connected_components(edges, nodes)
    size = F.count("*").over(Window.partitionBy("component"))
    return comp.select(F.col("node").alias("rif_cliente"), F.col("component").alias("cluster_id"),
                       size.alias("cluster_size"))


# --------------------------------------------------------------------------------------------
# Forecast of daily invoiced totals
# --------------------------------------------------------------------------------------------

def sales_forecast_by_site(spark: SparkSession, root: str, horizon_days: int = 14,
                           half_life_weeks: int = 8) -> DataFrame:
    """Each future day gets the site's weighted mean total on that weekday over its whole history.

    A day's weight halves every ``half_life_weeks`` weeks; days without sales count as 0."""
    daily = analytics.site_daily_sales(spark, root).select("etiqueta", "fecha_documento",
                                                          F.coalesce("total", F.lit(0.0)).alias("total"))
    last = daily.groupBy("etiqueta").agg(F.min("fecha_documento").alias("first_day"), F.max("fecha_documento").alias("last_day"))
    calendar = last.select("etiqueta", "last_day", F.explode(F.sequence("first_day", "last_day"))
                           .alias("fecha_documento"))
    age = F.date_diff("last_day", "fecha_documento") / (7.0 * half_life_weeks)
    total, weight = F.coalesce("total", F.lit(0.0)), F.pow(F.lit(0.5), age)
    mean = F.sum(total * weight) / F.sum(weight)
    hist = (calendar.join(daily, ["etiqueta", "fecha_documento"], "left")
            .groupBy("etiqueta", F.dayofweek("fecha_documento").alias("dow"))
            .agg(mean.alias("forecast_total"),
                 F.sqrt(F.greatest(F.lit(0.0), F.sum(total * total * weight) / F.sum(weight) - mean * mean)).alias("stddev")))
    future = last.select("etiqueta", F.explode(F.sequence(F.date_add("last_day", 1),
                                                          F.date_add("last_day", horizon_days))).alias("fecha"))
    return (future.withColumn("dow", F.dayofweek("fecha")).join(hist, ["etiqueta", "dow"])
            .select("etiqueta", "fecha", "forecast_total",
                    F.greatest(F.lit(0.0), F.col("forecast_total") - 1.96 * F.coalesce("stddev", F.lit(0.0))).alias("low"),
                    (F.col("forecast_total") + 1.96 * F.coalesce("stddev", F.lit(0.0))).alias("high")))


# --------------------------------------------------------------------------------------------
# Z report anomaly scores
# --------------------------------------------------------------------------------------------

Z_SCORED_AMOUNTS = ["total_venta", "total_gaveta", "total_nota_credito"]


def z_report_anomalies(spark: SparkSession, root: str, threshold: float = 3.5) -> DataFrame:
    """Robust z-scores (median and MAD of the printer's history) of a Z report's main amounts.

    ``score`` is the largest absolute score over the amounts; ``is_anomaly`` when it exceeds
    ``threshold``. Medians come from per-printer quantile sketches.
    """
    z = analytics.z_reports(spark, root).filter(F.col("serial_impresora").isNotNull())
    stats = z.groupBy("serial_impresora").agg(
        *[F.percentile_approx(c, 0.5, 10000).alias(f"med_{c}") for c in Z_SCORED_AMOUNTS])
    with_med = z.join(stats, "serial_impresora")
    mads = with_med.groupBy("serial_impresora").agg(
        *[F.percentile_approx(F.abs(F.col(c) - F.col(f"med_{c}")), 0.5, 10000).alias(f"mad_{c}")
          for c in Z_SCORED_AMOUNTS])
    scored = with_med.join(mads, "serial_impresora")
    scores = []
    for c in Z_SCORED_AMOUNTS:
        mad = F.col(f"mad_{c}") * 1.4826
        # a printer that always reports the same amount: any other amount stands out, by its relative distance
        spread = F.when(mad > 0, mad).otherwise(F.greatest(F.lit(0.01), 0.01 * F.abs(F.col(f"med_{c}"))))
        scores.append((F.abs(F.col(c) - F.col(f"med_{c}")) / spread).alias(f"score_{c}"))
    out = scored.select("etiqueta", "serial_impresora", "fecha_reporte", "id_reporte_z", "filename",
                        *Z_SCORED_AMOUNTS, *scores)
    top = F.greatest(*[F.coalesce(F.col(f"score_{c}"), F.lit(0.0)) for c in Z_SCORED_AMOUNTS])
    return out.withColumn("score", top).withColumn("is_anomaly", F.col("score") > threshold)


# --------------------------------------------------------------------------------------------
# Site attribution of unlabelled transfer alerts
# --------------------------------------------------------------------------------------------

def bank_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Transfer rows of every bank alert, with ``etiqueta`` null when the message has no site label."""
    msgs = mailbox.messages(spark, root)
    labelled = mailbox.label_messages(spark, root).select("msg_id", "etiqueta")
    ids = msgs.select("msg_id").join(labelled, "msg_id", "left")
    inputs = mailbox.alert_inputs(spark, root, ids)
    return alerts.parse_transfer_alerts(inputs, session.utc_now())


def amount_bucket(c) -> F.Column:
    return F.floor(F.log2(F.greatest(F.col(c), F.lit(1.0)))).cast("int")


def attribution_model(train: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Site votes by payer, by bank and amount bucket, and the overall prior."""
    def top(df, keys):
        counts = df.groupBy(*keys, "etiqueta").agg(F.count("*").alias("n"))
        w = Window.partitionBy(*keys).orderBy(F.col("n").desc(), F.col("etiqueta"))
        share = F.col("n") / F.sum("n").over(Window.partitionBy(*keys))
        return counts.withColumn("share", share).withColumn("r", F.row_number().over(w)).filter("r = 1").drop("r", "n")
    t = train.withColumn("bucket", amount_bucket("monto_usd"))
    return top(t, ["emisor"]), top(t, ["banco", "bucket"]), top(t.withColumn("_all", F.lit(1)), ["_all"])


def attribute_sites(train: DataFrame, unknown: DataFrame) -> DataFrame:
    """Predict ``etiqueta`` for ``unknown`` alerts from payer, then bank and amount, then the prior."""
    by_payer, by_bank, prior = attribution_model(train)
    u = unknown.withColumn("bucket", amount_bucket("monto_usd")).withColumn("_all", F.lit(1))
    p = by_payer.select("emisor", F.col("etiqueta").alias("p_site"), F.col("share").alias("p_share"))
    b = by_bank.select("banco", "bucket", F.col("etiqueta").alias("b_site"), F.col("share").alias("b_share"))
    g = prior.select("_all", F.col("etiqueta").alias("g_site"), F.col("share").alias("g_share"))
    j = u.join(p, "emisor", "left").join(b, ["banco", "bucket"], "left").join(F.broadcast(g), "_all", "left")
    return j.select("id", "gmail_msg_id", "emisor", "banco", "monto_usd", "fecha",
                    F.coalesce("p_site", "b_site", "g_site").alias("predicted_etiqueta"),
                    F.when(F.col("p_site").isNotNull(), "payer").when(F.col("b_site").isNotNull(), "bank_amount")
                    .otherwise("prior").alias("basis"),
                    F.coalesce("p_share", "b_share", "g_share").alias("confidence"))


def alert_site_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Predicted site of transfer alerts that carry no site label, trained on labelled alerts."""
    rows = bank_alerts(spark, root)
    return attribute_sites(rows.filter(F.col("etiqueta").isNotNull()), rows.filter(F.col("etiqueta").isNull()))

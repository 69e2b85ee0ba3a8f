"""File-name routing: which feed a lake file or mail attachment belongs to.

Rules are ordered ``when`` chains over the upper-cased name, evaluated in the JVM; they need only the
path, so routing runs on the listing before any file content is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream import schemas

_XLS = ("XLSX", "XLS")


def _ends(u: Column, *exts: str) -> Column:
    cond = F.lit(False)
    for e in exts:
        cond = cond | u.endswith("." + e)
    return cond


def lake_feed(name: Column) -> Column:
    """Feed code of a file name, first matching rule wins; null when nothing matches.

    Accents are not folded, so ``LIQUIDACIÓN`` does not match ``LIQUIDACION``.
    """
    u = F.upper(name)
    return (F.when(u.startswith("REPZ") & _ends(u, "TXT"), "REPZ")
            .when(u.startswith("FAC") & _ends(u, "TXT"), "FACT")
            .when((u.startswith("NDC") | u.startswith("NC")) & _ends(u, "TXT"), "NC")
            .when(u.contains("LIQUIDACION") & _ends(u, *_XLS), "UBII")
            .when(u.contains("ORDERDETAILS") & _ends(u, *_XLS), "PDYA")
            .when(u.contains("TRANSACCIONES") & _ends(u, *_XLS), "MEGA")
            .when(_ends(u, "JSON"), "CREDICARD")
            .when(u.contains("DETALLES_LOTE") & _ends(u, *_XLS), "UBIIDET")
            .when(u.contains("TRANSACCIONESREALIZADAS") & _ends(u, "CSV"), "PLATCO"))


def classify_files(files: DataFrame) -> DataFrame:
    """Add ``feed`` to files that carry ``basename``."""
    return files.withColumn("feed", lake_feed(F.col("basename")))


def mail_feed_rules(name: Column, has_ndc: Column) -> Column:
    """Mail feeds an attachment name routes to, in sync order; one file may serve several feeds.

    ``NC*`` names count for the credit-note feed only when the message has no ``NDC*`` attachment.
    """
    u = F.upper(name)
    low = F.lower(name)

    def ext(*exts):
        cond = F.lit(False)
        for e in exts:
            cond = cond | low.endswith("." + e)
        return cond

    rules = [
        ("z", u.startswith("REPZ") & ext("txt")),
        ("facturas", u.startswith("FAC") & ext("txt")),
        ("nc", (u.startswith("NDC") & ext("txt")) | (~has_ndc & u.startswith("NC") & ext("txt"))),
        ("megasoft", u.contains("TRANSACCIONES") & ext("xlsx", "xls")),
        ("pedidosya", u.contains("ORDERDETAILS") & ext("xlsx", "xls")),
        ("ubii", u.contains("DETALLES_LOTE") & ext("xlsx", "xls")),
        ("credicard", ext("json")),
        ("platco", u.contains("TRANSACCIONESREALIZADAS") & ext("csv")),
    ]
    return F.filter(F.array(*[F.when(c, F.lit(f)) for f, c in rules]), lambda x: x.isNotNull())


def is_ndc_name(name: Column) -> Column:
    return F.upper(name).startswith("NDC") & F.lower(name).endswith(".txt")


# Aliases accepted for each lake feed code when a caller selects feeds by name.
FEED_ALIASES = {
    "REPZ": ["repz", "z"], "FACT": ["fact", "facturas"], "NC": ["nc"],
    "UBII": ["ubii", "ubii_settlements"], "PDYA": ["pdya", "pedidosya"], "MEGA": ["mega", "megasoft"],
    "CREDICARD": ["credicard"], "UBIIDET": ["ubiidet", "ubii_batches"], "PLATCO": ["platco"],
}


def resolve_feeds(names: list[str] | None) -> list[str]:
    """Lake feed codes for names given by alias or code, case ignored; unknown names select nothing."""
    if names is None:
        return [f.code for f in schemas.FEEDS]
    wanted = {n.strip().lower() for n in names}
    return [code for code, aliases in FEED_ALIASES.items() if wanted & set(aliases)]


def select_feeds(df: DataFrame, feeds: list[str] | None) -> DataFrame:
    codes = resolve_feeds(feeds)
    return df.filter(F.col("feed").isin(codes))


def validate_mail_feeds(names: list[str] | None) -> list[str]:
    """Mail feed aliases in sync order; an unknown name raises before any work is planned."""
    if names is None:
        return list(schemas.MAIL_FEEDS)
    lowered = [n.strip().lower() for n in names]
    unknown = [n for n in lowered if n not in schemas.MAIL_FEEDS]
    if unknown:
        raise ValueError(f"unknown feed(s): {', '.join(unknown)}; known: {', '.join(schemas.MAIL_FEEDS)}")
    return [f for f in schemas.MAIL_FEEDS if f in lowered]

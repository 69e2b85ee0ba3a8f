"""Intermediate tables in the shared folder, fixed-size key filters and connected components.

Intermediate results are written as Parquet under the folder that ``spark.checkpoint.dir`` names, so
that they survive the loss of an executor and are computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream import session

FILTER_BITS = 1 << 23


_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and return it read back, without its lineage."""
    path = session.work_dir(df.sparkSession, purpose)
    if (written := _written.get()) is not None:
        written.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_made(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job itself has written."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)


@contextmanager
def cleared(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that :func:`stored` writes inside the block when it is left.

    For jobs that have written their result by then; a DataFrame that still reads such a table would fail.
    """
    outer, written = _written.get(), []
    _written.set(written)
    try:
        yield
    finally:
        _written.set(outer)
        for path in written:
            remove_made(spark, path)


def document_number(doc_id: Column, text: Column) -> Column:
    """``doc_id``, or for rows without one a number made from the text, above all usual ids.

    Equal texts without an id so count as one document, different ones as several.
    """
    return F.coalesce(doc_id.cast("long"), F.xxhash64(text.cast("string")).bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62))


def text_column(docs: DataFrame) -> DataFrame:
    """The two columns that the text operators read; all others are ignored, whatever their names."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


class KeyFilter:
    """A bit array of fixed size that says which 64-bit keys may be in a set.

    It has no false negatives. Its size does not grow with the data, so it can go to every task; the
    fuller it is, the more other keys pass, which costs time in the exact join that follows but
    changes no result.
    """

    def __init__(self, keys: DataFrame, column: str, bits: int = FILTER_BITS):
        slot = F.col(column).bitwiseAND(F.lit(bits - 1))
        bit = F.expr(f"shiftleft(1L, cast({column} & 63 as int))")
        rows = (keys.filter(F.col(column).isNotNull()).groupBy(F.shiftright(slot, 6).alias("word"))
                .agg(F.bit_or(bit).alias("bits")).collect())
        self.mask = np.uint64(bits - 1)
        self.words = np.zeros(bits // 64, np.int64)
        if rows:
            self.words[[r["word"] for r in rows]] = [r["bits"] for r in rows]
        self.words = self.words.view(np.uint64)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        slot = keys.view(np.uint64) & self.mask
        return (self.words[(slot >> np.uint64(6)).view(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1) > 0


def components(edges: DataFrame, purpose: str = "components") -> DataFrame:
    """Connected components of undirected ``edges`` (``a``, ``b``): ``node`` and its ``component``.

    A component is named by its smallest node. Every node is linked to the smallest node it knows of,
    in turn among its larger and its smaller neighbours, until nothing changes; the number of rounds
    grows with the logarithm of the longest path. Nodes without an edge are absent.
    """
    def star(links: DataFrame, smaller: bool) -> DataFrame:
        both = links if smaller else links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        near = both.join(least, "a")
        moved = near.filter(F.col("b") != F.col("least") if smaller else F.col("b") > F.col("a")).select(
            F.col("b").alias("a"), F.col("least").alias("b"))
        return (moved.union(least.select("a", F.col("least").alias("b"))) if smaller else moved).distinct()

    links = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a > b").distinct(), purpose)
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(now) == state or now[0] == 0:
            break
        state = tuple(now)
        links = stored(star(star(links, smaller=False), smaller=True), purpose)
    return (links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
            .union(links.select("b", "b").distinct()))

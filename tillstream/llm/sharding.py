"""Sharding by a k-d tree over document metadata.

Documents are points whose axes are source, language and length. Starting from all of them, a node is
split at the weighted median of its widest axis until a node holds no more than the target bytes, so
that a shard has documents of a kind and all shards have nearly the same size.

Each axis is the running share of all bytes, category after category. One histogram bin therefore
never holds more than its share of the bytes, whatever the sizes of sources and languages, and the
medians come from bin sums alone. Equal texts are one point and stay together; a point too heavy for
one shard is cut into pieces first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.llm.tables import stored
from tillstream.sources.lake import read_table

SHARDS = 8
BINS = 1 << 16
#: Rows of one shard are numbered in so many parts.
PARTS = 1024
AXES = ("of_source", "of_lang", "of_length")


def byte_size(text: str = "text") -> Column:
    """UTF-8 bytes of the text (null: none) and one for its end."""
    return (F.coalesce(F.octet_length(F.col(text).cast("string")), F.lit(0)) + 1).cast("long")


def _unit(*values: Column | str) -> Column:
    """A number from 0 to 1 that depends on ``values`` alone."""
    return (F.xxhash64(*values).bitwiseAND(F.lit((1 << 52) - 1))) / float(1 << 52)


def _pieces(docs: DataFrame, target: float) -> DataFrame:
    """Texts whose copies together exceed half a shard, and the number of pieces they are cut into.

    Their number is at most twice that of the shards.
    """
    return stored(docs.groupBy(F.col("text_key").alias("heavy_key")).agg(F.sum("size").alias("bytes")).filter(F.col("bytes") > target / 2)
                  .select("heavy_key", F.ceil(F.col("bytes") / (target / 8)).alias("pieces")), "sharding")


def _with_piece(docs: DataFrame, heavy: DataFrame) -> DataFrame:
    piece = F.coalesce(F.pmod(F.xxhash64("doc_id", F.lit(7)), F.col("pieces")), F.lit(0))
    return docs.join(heavy, F.col("text_key") == F.col("heavy_key"), "left").withColumn("piece", piece).drop("heavy_key", "pieces")


def _points(docs: DataFrame) -> DataFrame:
    """One row per text (or piece of one) with its weight and its place on every axis."""
    points = docs.groupBy("text_key", "piece").agg(
        F.sum("size").alias("weight"), F.min(F.coalesce("source", F.lit(""))).alias("of_source"),
        F.min(F.coalesce("lang", F.lit(""))).alias("of_lang"),
        F.format_string("%03d", F.floor(F.log2(F.min("size").cast("double")) * 4)).alias("of_length"))
    points = stored(points, "sharding")
    sums = points.select("weight", F.explode(F.create_map(*[x for a in AXES for x in (F.lit(a), F.col(a))])).alias("axis", "category"))
    sums = sums.groupBy("axis", "category").agg(F.sum("weight").alias("weight"))
    up_to, all_of = Window.partitionBy("axis").orderBy("category"), Window.partitionBy("axis")
    sums = stored(sums.select("axis", "category", (F.col("weight") / F.sum("weight").over(all_of)).alias("share"),
                              (F.sum("weight").over(up_to) / F.sum("weight").over(all_of)).alias("end")), "sharding")
    for axis in AXES:
        here = sums.filter(F.col("axis") == axis).select(F.col("category").alias(axis), "share", "end")
        points = (points.join(here, axis).withColumn("at", F.col("end") - F.col("share") * _unit("text_key", "piece", F.lit(axis)))
                  .drop(axis, "share", "end").withColumnRenamed("at", axis))
    return points


def _split(points: DataFrame, target: float) -> DataFrame:
    """Cut every node of more than one shard in two, at the weighted median of its widest axis.

    Heavy points come before all others in the order of a node, so that the cut falls among light ones
    and the halves stay even.
    """
    nodes = points.groupBy("node").agg(F.sum("weight").alias("bytes"), F.first("shards").alias("n"),
                                       *[(F.max(a) - F.min(a)).alias(f"wide_{a}") for a in AXES])
    widest = F.greatest(*[f"wide_{a}" for a in AXES])
    axis = F.coalesce(*[F.when(F.col(f"wide_{a}") == widest, F.lit(a)) for a in AXES])
    nodes = stored(nodes.filter("n > 1").select(F.col("node").alias("cut_node"), "bytes", "n", axis.alias("axis")), "sharding")
    place = F.coalesce(*[F.when(F.col("axis") == a, F.col(a)) for a in AXES])
    placed = points.join(nodes, F.col("node") == F.col("cut_node"), "left")
    heavy = F.col("weight") > target / 256
    placed = placed.withColumn("bin", F.floor(F.when(heavy, _unit("text_key", "piece") - 2).otherwise(place) * BINS))
    bins = placed.filter("n is not null").groupBy("node", "bin").agg(F.sum("weight").alias("in_bin"), F.first("bytes").alias("bytes"), F.first("n").alias("n"))
    reached = F.sum("in_bin").over(Window.partitionBy("node").orderBy("bin")) - F.col("in_bin") / 2
    cuts = stored(bins.withColumn("reached", reached).filter(F.col("reached") <= F.col("bytes") * F.floor(F.col("n") / 2) / F.col("n"))
                  .groupBy(F.col("node").alias("of_node")).agg(F.max("bin").alias("cut")), "sharding")
    left = F.floor(F.col("n") / 2).cast("int")
    right = F.col("bin") > F.coalesce("cut", F.lit(-4 * BINS))
    placed = placed.join(cuts, F.col("node") == F.col("of_node"), "left")
    return stored(placed.select(
        "text_key", "piece", "weight", *AXES,
        F.when(F.col("n").isNull(), F.col("node")).when(right, F.col("node") + left).otherwise(F.col("node")).alias("node"),
        F.when(F.col("n").isNull(), F.col("shards")).when(right, F.col("n") - left).otherwise(left).cast("int").alias("shards")), "sharding")


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Put every document into one of ``shards`` shards of nearly equal bytes.

    Returns one row per row of ``docs``: ``row`` (all its columns as a struct, so that their names cannot
    clash) and ``shard``, from 0. The target is the sum of all sizes over ``shards``; sizes are UTF-8 bytes
    plus one, so null and empty texts count too. Equal texts share a shard, unless their copies exceed half
    a shard. Null sources and languages form categories of their own. An empty table gives an empty result.
    """
    text = F.col("text").cast("string")
    docs = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                       F.col("lang").cast("string").alias("lang"), byte_size().alias("size"), F.xxhash64(text, F.crc32(text)).alias("text_key"))
    slim = stored(docs.drop("row"), "sharding")
    target = (slim.agg(F.sum("size")).first()[0] or 0) / shards
    heavy = _pieces(slim, target)
    points = _points(_with_piece(slim, heavy)).withColumns({"node": F.lit(0), "shards": F.lit(shards)})
    for _ in range((shards - 1).bit_length()):
        points = _split(points, target)
    placed = _with_piece(docs, heavy)
    found = points.select(F.col("text_key").alias("of_key"), F.col("piece").alias("of_piece"), F.col("node").alias("shard"))
    return placed.join(found, (F.col("text_key") == F.col("of_key")) & (F.col("piece") == F.col("of_piece"))).select("row", "shard")


def numbered(placed: DataFrame, order: str) -> DataFrame:
    """Number the rows of each ``shard`` from 0 without gaps, as ``slot``.

    Rows are numbered within parts of a shard, and the sizes of the parts before are added.
    """
    placed = stored(placed.withColumn("part", F.pmod(F.xxhash64(*placed.columns), F.lit(PARTS))), "sharding")
    sizes = placed.groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = stored(sizes.select("shard", "part", (F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")).alias("before")), "sharding")
    own = F.row_number().over(Window.partitionBy("shard", "part").orderBy(order)) - 1
    return placed.withColumn("own", own).join(before, ["shard", "part"]).withColumn("slot", (F.col("own") + F.col("before")).cast("long")).drop("part", "own", "before")


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Shard and place in it of all ``documents``; the law is even bytes."""
    text = F.col("text").cast("string")
    docs = read_table(spark, root, "documents").select("doc_id", "source", "lang", "text")
    placed = shard_documents(docs).select("row.doc_id", byte_size("row.text").alias("size"),
                                          F.crc32(F.coalesce(F.col("row.text").cast("string"), F.lit(""))).alias("text_crc32"), "shard")
    return numbered(placed, "doc_id").select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))

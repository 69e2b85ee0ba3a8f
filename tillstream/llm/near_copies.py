"""Near-duplicate documents by b-bit MinHash.

Each text becomes the set of its distinct shingles, runs of a few consecutive words. ``PERMUTATIONS`` minima of the set form
its signature: groups of full minima make band keys that bring similar sets together, and of each
minimum only the lowest ``KEPT_BITS`` bits stay, packed into a few integers. Candidates from the
bands are screened by counting equal low bits, corrected for those that agree by chance, and the
rest is confirmed on the full sets. Confirmed links give connected components.

Texts with equal sets count as one from the start, so a group of exact copies adds no pairs. In a
band bucket every set is first compared with a few pivots of the bucket, which joins nearly all of a
group without comparing its members with each other. Only the sets that then still lie outside the
bucket's largest component meet all others of the bucket. That join tests low bits and full sets as it
goes and puts out links alone, never the pairs that it has compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm import arrays
from tillstream.llm.tables import KeyFilter, components, stored, text_column
from tillstream.sources.lake import read_table

PERMUTATIONS = 256
BAND_ROWS = 6
BANDS = PERMUTATIONS // BAND_ROWS
KEPT_BITS = 2
WORDS = PERMUTATIONS // 64
#: A pair at the required similarity is estimated below this less than once in a million times.
SCREEN_SLACK = 0.15
#: Exclusive-or masks; the smallest set id under each mask is a pivot of its bucket.
PIVOTS = (0, -1, 0x5DEECE66D1234567, -0x5DEECE66D1234568)

_MULTIPLIERS = (arrays.mix(np.arange(1, PERMUTATIONS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def shingle_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's shingles of ``length`` words (of all its words, if there are fewer)."""
    for first, last, data, offsets in arrays.slices(texts):
        words = arrays.Pieces(arrays.LOWER[data], offsets)
        runs = arrays.joined(words.hash, length)
        for row in range(last - first):
            begin, end = words.first[row], words.first[row + 1]
            if end - begin >= length:
                yield np.unique(runs[begin:end - length + 1])
            else:
                yield arrays.joined(words.hash[begin:end], end - begin) if end > begin else words.hash[:0]


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit name of the set."""
    total = arrays.mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(arrays.mix(np.array([total]))[0].view(np.int64))


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each permutation, worked out in blocks that fit the cache."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(PERMUTATIONS, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(values), 1024):
        np.minimum(least, (values[at:at + 1024] * _MULTIPLIERS[:, None]).min(axis=1), out=least)
    return least


def _sketch(length: int):
    """Map task: the signature of each text's shingles of ``length`` words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = arrays.mix(np.arange(1, BAND_ROWS + 1, dtype=np.uint64))
        bands = np.arange(BANDS, dtype=np.uint64)
        for batch in batches:
            ids, sizes, keys, low = [], [], [], []
            for shingles in shingle_sets(batch["text"], length):
                ids.append(set_id(shingles) if len(shingles) else None)
                sizes.append(len(shingles))
                least = minima(shingles)
                rows = least[:BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS).astype(np.uint64)
                keys.append(arrays.mix(rows @ weights + bands).view(np.int64))
                # a mixed copy of the minimum: the low bits of the plain products follow those of the set
                mixed = arrays.mix(least.astype(np.uint64))
                low.append(np.concatenate([np.packbits((mixed >> np.uint64(bit) & np.uint64(1)).astype(np.uint8))
                                           .view(np.int64) for bit in range(KEPT_BITS)]))
            low = np.array(low, np.int64).reshape(len(ids), KEPT_BITS * WORDS)
            flat = np.concatenate(keys) if keys else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(ids) + 1) * BANDS, pa.int32()), pa.array(flat)),
                 *[pa.array(low[:, i]) for i in range(KEPT_BITS * WORDS)]],
                names=["doc_id", "text_hash", "set_id", "n_shingles", "bands", *LOW])
    return run


LOW = [f"low{i}" for i in range(KEPT_BITS * WORDS)]
_SKETCH = "doc_id long, text_hash long, set_id long, n_shingles long, bands array<long>, " + ", ".join(f"{c} long" for c in LOW)


def _buckets(sketch: DataFrame) -> DataFrame:
    """Members of the band buckets that hold two or more different sets, with the bucket's pivots."""
    banded = sketch.filter("set_id is not null").select("set_id", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(*[
        F.min(F.col("set_id").bitwiseXOR(F.lit(mask))).bitwiseXOR(F.lit(mask)).alias(f"pivot{i}")
        for i, mask in enumerate(PIVOTS)]).filter("pivot0 != pivot1")
    return banded.join(buckets, "band")


def _candidates(buckets: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of set ids: each member of a band bucket with the pivots of the bucket."""
    met = buckets.withColumn("pivot", F.explode(F.array_distinct(
        F.array(*[f"pivot{i}" for i in range(len(PIVOTS))])))).filter("pivot != set_id")
    return met.select(F.least("set_id", "pivot").alias("a"), F.greatest("set_id", "pivot").alias("b")).distinct()


def _low_bits(sketch: DataFrame) -> DataFrame:
    return sketch.filter("set_id is not null").groupBy("set_id").agg(*[F.max(c).alias(c) for c in LOW])


def _side(sets: DataFrame, side: str) -> DataFrame:
    """``sets`` with ``set_id`` named ``side`` and every low-bit column prefixed with it."""
    return sets.withColumnsRenamed({"set_id": side} | {c: f"{side}_{c}" for c in LOW})


def _estimate() -> Column:
    """Similarity of sides ``a`` and ``b`` by equal low bits, less those that agree by chance."""
    differ = " + ".join(
        "bit_count(" + " | ".join(f"(a_{c} ^ b_{c})" for c in LOW[word::WORDS]) + ")" for word in range(WORDS))
    chance = 0.5 ** KEPT_BITS
    return (1 - F.expr(differ) / PERMUTATIONS - chance) / (1 - chance)


def _screened(pairs: DataFrame, sketch: DataFrame, similarity: float) -> DataFrame:
    """Keep the pairs whose low bits agree often enough, with the estimated similarity."""
    low = _low_bits(sketch)
    return (pairs.join(_side(low, "a"), "a").join(_side(low, "b"), "b").select("a", "b", _estimate().alias("estimate"))
            .filter(F.col("estimate") >= similarity - SCREEN_SLACK))


def _full_sets(docs: DataFrame, sketch: DataFrame, named: DataFrame, length: int) -> DataFrame:
    """The shingles of every ``set_id`` in ``named``, from one document of each set."""
    heads = sketch.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    wanted = KeyFilter(heads.join(named, "set_id", "left_semi"), "doc_id")

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(wanted.may_hold(batch["doc_id"].fill_null(0).to_numpy(zero_copy_only=False))))
            for at in range(0, batch.num_rows, 256):
                sets = [s for s in shingle_sets(batch["text"].slice(at, 256), length) if len(s)]
                if sets:
                    ends = np.cumsum([0, *map(len, sets)])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([set_id(s) for s in sets], pa.int64()),
                         pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(sets).view(np.int64)))],
                        names=["set_id", "shingles"])

    return docs.mapInArrow(expand, "set_id long, shingles array<long>").join(named, "set_id", "left_semi")


def _similar(percent: int) -> Column:
    """Whether the full sets ``of_a`` and ``of_b`` share ``percent`` of their union."""
    common = F.size(F.array_intersect("of_a", "of_b"))
    return (100 + percent) * common >= percent * (F.size("of_a") + F.size("of_b"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets share ``percent`` of their union."""
    a = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("of_a"))
    b = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("of_b"))
    return pairs.select("a", "b").join(a, "a").join(b, "b").filter(_similar(percent)).select("a", "b").distinct()


def _left_apart(docs: DataFrame, buckets: DataFrame, sketch: DataFrame, found: DataFrame, percent: int, length: int) -> DataFrame:
    """Links between sets that share a bucket but lie in different components.

    Every set outside the largest component of its bucket is compared with all sets of the bucket: first
    by low bits, which tells the sets that may have a partner at all, then those by halves of their shingles.
    """
    members = (buckets.select("band", "set_id").distinct()
               .join(found.select(F.col("node").alias("set_id"), "component"), "set_id", "left")
               .select("band", "set_id", F.coalesce("component", "set_id").alias("group")))
    largest = (members.groupBy("band", "group").agg(F.count("*").alias("n")).groupBy("band")
               .agg(F.max_by("group", F.struct("n", "group")).alias("largest"), F.count("*").alias("groups"))
               .filter("groups > 1").drop("groups"))
    mixed = stored(members.join(largest, "band").join(_low_bits(sketch), "set_id"), "near-copies")

    def sides(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
        a = _side(sets.filter("group != largest").drop("largest"), "a")
        return a.withColumnsRenamed({"band": "a_band", "group": "a_group"}), _side(sets, "b")

    may_link = ((F.col("a_band") == F.col("band")) & (F.col("a_group") != F.col("group"))
                & (_estimate() >= percent / 100 - SCREEN_SLACK))
    a, b = sides(mixed)
    hopeful = stored(a.join(b, may_link, "left_semi").select("a_band", "a").union(b.join(a, may_link, "left_semi").select("band", "b"))
                     .toDF("band", "set_id").distinct(), "near-copies")
    sets = stored(_full_sets(docs, sketch, hopeful.select("set_id").distinct(), length).dropDuplicates(["set_id"]), "near-copies")
    # a set lies in many buckets, so these hold it in half the bytes; what agrees there is confirmed on the full sets
    halves = sets.select("set_id", F.transform("shingles", lambda x: F.shiftright(x, 32).cast("int")).alias("halves"))
    a, b = sides(stored(mixed.join(hopeful, ["band", "set_id"]).join(halves, "set_id"), "near-copies"))
    pairs = a.withColumnRenamed("halves", "of_a").join(b.withColumnRenamed("halves", "of_b"), may_link & _similar(percent - 1))
    return _confirmed(stored(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "near-copies"), sets, percent)


def _joined(found: DataFrame, links: DataFrame) -> DataFrame:
    """Components ``found`` so far, merged where ``links`` connect them."""
    if links.isEmpty():
        return found
    return stored(components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links)), "near-copies")


def near_copies(docs: DataFrame, percent: int = 80, length: int = 5) -> DataFrame:
    """Component of each document under "shares ``percent`` per cent of all shingles of ``length`` words".

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` of the component), ``kept`` (true for that document) and ``text_hash``, which tells texts
    with the same ``doc_id`` apart. A-Z are lower-cased; words are
    split at ASCII white space. A text of fewer words has all of them as its only shingle. A null or
    blank text has no shingles, is linked with nothing and is kept. Rows with equal ``doc_id`` and text
    give equal rows. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    docs = text_column(docs).withColumn("text_hash", F.xxhash64("text"))
    sketch = stored(docs.mapInArrow(_sketch(length), _SKETCH), "near-copies")
    buckets = stored(_buckets(sketch), "near-copies")
    pairs = stored(_screened(_candidates(buckets), sketch, percent / 100), "near-copies")
    named = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
    sets = stored(_full_sets(docs, sketch, named, length).dropDuplicates(["set_id"]), "near-copies")

    # first the closest candidate of every set; most groups are whole after that
    ways = pairs.union(pairs.select("b", "a", "estimate")).toDF("a", "b", "estimate")
    closest = ways.groupBy("a").agg(F.max_by("b", F.struct("estimate", "b")).alias("b"))
    links = stored(_confirmed(closest.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
                              sets, percent), "near-copies")
    found = stored(components(links), "near-copies")
    # then all candidates that are still apart
    of = lambda side: found.select(F.col("node").alias(side), F.col("component").alias(f"in_{side}"))
    apart = pairs.join(of("a"), "a", "left").join(of("b"), "b", "left").filter(
        F.coalesce("in_a", "a") != F.coalesce("in_b", "b"))
    found = _joined(found, stored(_confirmed(apart, sets, percent), "near-copies"))
    # then the sets that no pivot of their buckets brought together
    found = _joined(found, stored(_left_apart(docs, buckets, sketch, found, percent, length), "near-copies"))

    placed = sketch.select("doc_id", "text_hash", "set_id", "n_shingles").join(found.withColumnRenamed("node", "set_id"), "set_id", "left")
    group = F.coalesce("component", "set_id")
    named = placed.filter("set_id is not null").groupBy(group.alias("group")).agg(F.min("doc_id").alias("component_id"))
    return (placed.withColumn("group", group).join(named, "group", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "text_hash"))


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components of all ``documents`` by their two-word shingles."""
    return near_copies(read_table(spark, root, "documents"), length=2).drop("text_hash")

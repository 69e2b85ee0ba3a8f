"""Documents resampled so that they resemble a target collection.

Every word and pair of neighbouring words falls into one of a fixed number of buckets. A bucket's gain says how
much more of the target's words it gets than of the corpus'. A document weighs the mean gain of its words and
pairs; with a random part added, the highest scores are a sample without replacement in which likely documents
are frequent. The lowest score in the sample is located with a quantile sketch: it names a narrow bracket of
scores, exact counts outside prove or widen it, and only the bracket is sorted.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.llm import arrays
from tillstream.llm.licenses import BETWEEN_WORDS
from tillstream.llm.tables import stored, text_column
from tillstream.sources.lake import read_table

BUCKETS = 10_000
MIN_WORDS = 20
PERCENT_DRAWN = 25
SEED = 7
#: Half the width of the first bracket, as a share of all scores; the sketch is four times as exact.
BRACKET = 0.002
#: Words beyond this many bytes get their checksum one by one.
LONG_WORD = 64


def _checksum_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_TABLE = _checksum_table()


def checksums(data: np.ndarray, start: np.ndarray, end: np.ndarray, earlier: np.ndarray | None = None) -> np.ndarray:
    """CRC-32 of the byte ranges ``start`` to ``end``, each carried on from the checksum of what stands before it.

    All ranges advance together, a byte at a time, the longest first.
    """
    state = ~(np.zeros(len(start), np.uint32) if earlier is None else earlier)
    length = np.minimum(end - start, LONG_WORD)
    order = np.argsort(-length, kind="stable")
    state, begin = state[order], start[order]
    longer = len(order) - np.searchsorted(np.sort(length), np.arange(length.max(initial=0)), "right")
    for place, n in enumerate(longer):
        state[:n] = _TABLE[(state[:n] ^ data[begin[:n] + place]) & np.uint32(255)] ^ (state[:n] >> np.uint32(8))
    out = np.empty(len(start), np.uint32)
    out[order] = ~state
    for i in np.flatnonzero(end - start > LONG_WORD):
        out[i] = zlib.crc32(data[start[i] + LONG_WORD:end[i]], int(out[i]))
    return out


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all words and pairs in a slice of texts, the text of each, and the words per text."""
    data = arrays.LOWER[data]
    words = arrays.Pieces(data, offsets, BETWEEN_WORDS)
    single = checksums(data, words.start, words.end)
    first = words.windows(2)
    space = _TABLE[(~single[first] ^ np.uint32(32)) & np.uint32(255)] ^ (~single[first] >> np.uint32(8))
    pairs = checksums(data, words.start[first + 1], words.end[first + 1], ~space)
    return (np.concatenate([single, pairs]) % np.uint32(BUCKETS), np.concatenate([words.row, words.row[first]]),
            np.diff(words.first))


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """Words and pairs of all ``texts`` in each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, _, data, offsets in arrays.slices(batch["text"]):
                total += np.bincount(_features(data, offsets)[0], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], names=["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    for row in texts.select(F.col("text").cast("string")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Gain of each bucket in thousandths: the logarithm of its share in the target over that in the corpus."""
    s, t = corpus.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS)))).astype(np.int64)


def _weighed(texts: DataFrame, gain: np.ndarray) -> DataFrame:
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in arrays.slices(batch["text"]):
                bucket, row, n_words = _features(data, offsets)
                n = np.bincount(row, minlength=last - first)
                # sums of whole numbers far below 2^53 are exact in doubles
                total = np.bincount(row, gain[bucket], last - first).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, last - first), pa.array(n_words.astype(np.int64)), pa.array(n.astype(np.int64)),
                     pa.array(total // np.maximum(n, 1))], names=["doc_id", "n_words", "n_features", "weight"])

    return texts.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def ranked(rows: DataFrame, order: list[Column]) -> DataFrame:
    """``rows`` with their ``rank`` from 1 in the given total order, sorted in parts of even size."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = stored(rows.repartitionByRange(parts, *order).withColumn("part", F.spark_partition_id()), "ranks")
    sizes = dealt.groupBy("part").count()
    before = sizes.select("part", (F.sum("count").over(Window.orderBy("part")) - F.col("count")).alias("before"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(*order))
    return dealt.withColumn("place", place).join(before, "part").withColumn("rank", F.col("place") + F.col("before")).drop("part", "place", "before")


def highest(scored: DataFrame, n: int) -> tuple[DataFrame, DataFrame]:
    """The rows of ``scored`` with the ``n`` highest scores, with their ``rank``, and all others.

    Ties go to the smaller ``doc_id``, then to the smaller ``row``.
    """
    order = [F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("row")]
    size, half = scored.count(), BRACKET
    if n == 0:
        return scored.limit(0).withColumn("rank", F.lit(0).cast("long")), scored
    while True:
        share = 1 - n / size
        ends = [max(share - half, 0.0), min(share + half, 1.0)]
        low, high = scored.agg(F.percentile_approx("score", ends, int(4 / BRACKET))).first()[0]
        low, high = (low if ends[0] > 0 else None), (high if ends[1] < 1 else None)
        inside = F.lit(True)
        if low is not None:
            inside &= F.col("score") >= low
        if high is not None:
            inside &= F.col("score") <= high
        above = 0 if high is None else scored.filter(F.col("score") > high).count()
        bracket = scored.filter(inside)
        if above < n <= above + bracket.count():
            break
        half *= 4
    last = ranked(bracket.select("score", "doc_id", "row"), order).filter(F.col("rank") == n - above).first()
    tie = (F.coalesce(F.col("doc_id") < last["doc_id"], F.lit(False)) if last["doc_id"] is not None else F.col("doc_id").isNotNull())
    same = F.col("doc_id").eqNullSafe(F.lit(last["doc_id"])) & (F.col("row") <= last["row"])
    drawn = (F.col("score") > last["score"]) | ((F.col("score") == last["score"]) & (tie | same))
    return ranked(scored.filter(drawn), order), scored.filter(~drawn)


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT_DRAWN, seed: int = SEED) -> DataFrame:
    """A sample of ``docs`` that resembles the texts of ``target``; one row per row of ``docs``.

    Of the documents with at least ``MIN_WORDS`` words, ``percent`` in a hundred are drawn, those with the highest
    ``score``; ``rank`` is 1 for the highest and null for the others. ``weight`` is the mean gain of a text's
    ``n_features`` words and pairs, 0 for a text without words or null. The random part depends on ``seed`` and
    ``doc_id``, so rows that share an id, or have none, share it; repeated rows are drawn each on its own, in no
    particular order. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    texts = text_column(docs)
    weighed = _weighed(texts, gains(bucket_counts(texts), bucket_counts(target)))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))
    scored = stored(weighed.withColumn("score", score).withColumn("row", F.monotonically_increasing_id()), "resample")
    long_enough = scored.filter(F.col("n_words") >= MIN_WORDS)
    drawn, left = highest(long_enough, long_enough.count() * percent // 100)
    others = left.unionByName(scored.filter(F.col("n_words") < MIN_WORDS)).withColumn("rank", F.lit(None).cast("long"))
    return drawn.unionByName(others).select("doc_id", "n_features", "weight", "score", "rank")


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents``, with the rank of those drawn to resemble the texts of ``benchmark``."""
    return resample(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))

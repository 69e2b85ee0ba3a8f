"""Language-model scores by context-tree weighting over bytes.

Texts are read as bytes, each as eight binary decisions. For every context of up to ``DEPTH`` preceding
bytes, each decision has a Krichevsky-Trofimov estimate from the training texts, and the weighted mix of
all depths gives its probability: a context that explains the corpus better than all its longer ones
together gets more weight. The logarithms add up to the code length of a text.

The tree is built from counts of byte n-grams. It is split by the two latest context bytes, so that no
task holds the whole of it; the two top levels have at most ``256 * 256`` nodes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm import arrays
from tillstream.llm.tables import stored, text_column
from tillstream.sources.lake import read_table

DEPTH = 5
TOP = 2
#: Most n-grams and words whose values go to every task; the others are joined.
SENT_GRAMS = 1 << 20
SENT_WORDS = 1 << 17
#: Distinct n-grams or words that a task gathers before it passes them on.
GATHERED = 1 << 19
FOLDS, HELD_OUT_FOLD = 5, 1
#: Stands for the end of a text among the words.
END_WORD = 0


def normal_bytes(data: np.ndarray, words: arrays.Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Words joined by single spaces, a line break after each text; with the offsets of the texts."""
    counts = np.diff(words.first)
    empty = np.flatnonzero(counts == 0)
    sizes = np.insert(words.end - words.start, words.first[empty], 0)
    lasts = np.cumsum(np.maximum(counts, 1)) - 1
    ends = np.cumsum(sizes + 1) - 1
    out = np.full(int(ends[-1]) + 1 if len(ends) else 0, 32, np.uint8)
    letters = np.ones(len(out), bool)
    letters[ends] = False
    out[letters] = data[~arrays.WHITE_SPACE[data]]
    out[ends[lasts]] = 10
    return out, np.append(0, ends[lasts] + 1)


def grams(text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each byte with its context: the latest byte highest, the byte itself lowest; 0 before a text."""
    out = text.astype(np.uint64)
    for back in range(1, DEPTH + 1):
        context = np.zeros(len(text), np.uint64)
        context[back:] = text[:-back]
        for place in range(back):
            first = offsets[:-1] + place
            context[first[first < offsets[1:]]] = 0
        out |= context << np.uint64(8 * (DEPTH + 1 - back))
    return out


def held_out(doc_ids: pa.Array) -> np.ndarray:
    return np.array([zlib.crc32(("" if i is None else str(i)).encode()) % FOLDS == HELD_OUT_FOLD for i in doc_ids.to_pylist()], bool)


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    joined, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    return joined, np.bincount(inverse, np.concatenate(counts), len(joined)).astype(np.int64)


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map task: counts of words and n-grams in training texts; those of other texts appear with 0."""
    found = {True: ([], []), False: ([], [])}

    def emit(is_word: bool) -> pa.RecordBatch:
        keys, counts = _summed(*found[is_word])
        found[is_word] = ([], [])
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), is_word)), pa.array(keys.view(np.int64)), pa.array(counts)],
                                          names=["is_word", "key", "n"])

    for batch in batches:
        learned = ~held_out(batch["doc_id"])
        for first, last, data, offsets in arrays.slices(batch["text"], 2 * arrays.SLICE_BYTES):
            data = arrays.LOWER[data]
            words = arrays.Pieces(data, offsets)
            text, bounds = normal_bytes(data, words)
            here = learned[first:last]
            ends = np.full(int(here.sum()), END_WORD, np.uint64)
            pairs = {True: (np.concatenate([words.hash, ends]), np.concatenate([here[words.row], np.ones(len(ends), bool)])),
                     False: (grams(text, bounds), np.repeat(here, np.diff(bounds)))}
            for is_word, (keys, weights) in pairs.items():
                for part, count in zip(_summed([keys], [weights]), found[is_word]):
                    count.append(part)
                if sum(map(len, found[is_word][0])) > 4 * GATHERED:
                    merged = _summed(*found[is_word])
                    found[is_word] = ([merged[0]], [merged[1]])
                    if len(merged[0]) > GATHERED:
                        yield emit(is_word)
    for is_word in (True, False):
        if found[is_word][0]:
            yield emit(is_word)


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for positive values, by Stirling's series from x + 6 on."""
    shift = x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5)
    y = x + 6
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y ** 3) + 1 / (1260 * y ** 5) - np.log(shift)


def evidence(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Logarithm of the Krichevsky-Trofimov probability of a sequence with these counts."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1) - np.log(np.pi)


class Level:
    """The nodes of one depth that decide one bit, with what a longer context adds to them."""

    def __init__(self, node_of: np.ndarray, bit: np.ndarray, counts: np.ndarray, below: Level | None):
        self.names, self.leaf, self.of = np.unique(node_of, return_index=True, return_inverse=True)
        self.ones = np.bincount(self.of, counts * bit, len(self.names))
        self.zeros = np.bincount(self.of, counts * (1 - bit), len(self.names))
        own = evidence(self.zeros, self.ones)
        if below is None:
            self.weight, self.log_mix = np.ones(len(own)), own
        else:
            self.weight, self.log_mix = weigh(own, np.bincount(self.of[below.leaf], below.log_mix, len(own)))

    def predict(self, bit: np.ndarray, longer: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each row's bit here and in longer contexts, and whether the node has seen any."""
        total = (self.zeros + self.ones)[self.of]
        own = (np.where(bit, self.ones[self.of], self.zeros[self.of]) + 0.5) / (total + 1)
        if longer is None:
            return own, total > 0
        weight = self.weight[self.of]
        return weight * own + (1 - weight) * np.where(np.isnan(longer), own, longer), total > 0


def weigh(own: np.ndarray, longer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weight of a node's own estimate against its longer contexts, and the logarithm of the even mix."""
    both = np.logaddexp(own, longer)
    return np.exp(own - both), both - np.log(2)


def subtree(keys: np.ndarray, counts: np.ndarray, top: int = TOP) -> tuple[np.ndarray, list[Level]]:
    """Probability of each of the eight bits of every n-gram in contexts of ``top`` bytes or more.

    Not a number where training has no such context. Also returns the shortest contexts' nodes per bit.
    """
    byte = (keys & np.uint64(255)).astype(np.int64)
    chances, tops = np.empty((len(keys), 8)), []
    for place in range(8):
        bit = byte >> (7 - place) & 1
        prefix = (byte >> (8 - place) | 1 << place).astype(np.uint64)
        level, chance = None, None
        for depth in range(DEPTH, top - 1, -1):
            context = keys >> np.uint64(8 * (DEPTH - depth + 1))
            level = Level(context << np.uint64(8) | prefix, bit, counts, level)
            chance, seen = level.predict(bit, chance)
            chance = np.where(seen, chance, np.nan)
        chances[:, place] = chance
        tops.append(level)
    return chances, tops


def _grow(group: pa.Table) -> pa.Table:
    """One subtree: a row for each n-gram, and one for each of its shortest nodes (with a ``node``)."""
    keys = group["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    keys, counts = keys[order], group["n"].to_numpy()[order]
    chances, tops = subtree(keys, counts)
    nodes = [np.concatenate([getattr(level, name) for level in tops]) for name in ("names", "zeros", "ones", "log_mix")]
    # (latest byte, decided bits) names the parent of a node
    parent = (nodes[0] >> np.uint64(8 * TOP) << np.uint64(8) | nodes[0] & np.uint64(255)).astype(np.int32)
    blank, size = pa.nulls(len(parent), pa.int64()), len(keys)
    ends = np.append(np.arange(size + 1) * 8, np.full(len(parent), size * 8)).astype(np.int32)
    column = lambda values: pa.concat_arrays([pa.nulls(size, pa.float64()), pa.array(values.astype(np.float64))])
    return pa.table({
        "key": pa.concat_arrays([pa.array(keys.view(np.int64)), blank]), "n": pa.concat_arrays([pa.array(counts), blank]),
        "chances": pa.ListArray.from_arrays(pa.array(ends), pa.array(chances.ravel().astype(np.float32))),
        "node": pa.concat_arrays([pa.nulls(size, pa.int32()), pa.array(parent)]),
        "zeros": column(nodes[1]), "ones": column(nodes[2]), "log_mix": column(nodes[3])})


class TopLevels:
    """Estimates and weights of the contexts of one byte and of none: two small arrays."""

    def __init__(self, nodes: list):
        zeros, ones, longer = (np.zeros((256, 256)) for _ in range(3))
        for row in nodes:
            at = row["node"] >> 8, row["node"] & 255
            zeros[at], ones[at], longer[at] = row["zeros"], row["ones"], row["longer"]
        self.one = self._level(zeros, ones, longer)
        below = weigh(evidence(zeros, ones), longer)[1]
        self.none = self._level(zeros.sum(axis=0), ones.sum(axis=0), np.where(zeros + ones > 0, below, 0).sum(axis=0))

    @staticmethod
    def _level(zeros: np.ndarray, ones: np.ndarray, longer: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        total = zeros + ones
        return weigh(evidence(zeros, ones), longer)[0], (ones + 0.5) / (total + 1), total > 0

    def log10(self, keys: np.ndarray, chances: np.ndarray) -> np.ndarray:
        """Logarithm of the probability of each n-gram's last byte, over all depths."""
        byte, latest = (keys & np.uint64(255)).astype(np.int64), (keys >> np.uint64(8 * DEPTH)).astype(np.int64)
        out = np.zeros(len(keys))
        for place in range(8):
            bit, prefix = byte >> (7 - place) & 1, byte >> (8 - place) | 1 << place
            mixed = chances[:, place]
            for (weight, one, seen), at in ((self.one, (latest, prefix)), (self.none, prefix)):
                own = np.where(bit, one[at], 1 - one[at])
                mixed = np.where(seen[at], weight[at] * own + (1 - weight[at]) * np.where(np.isnan(mixed), own, mixed), np.nan)
            out += np.log10(np.where(np.isnan(mixed), 0.5, mixed))
        return out


class Lookup:
    """Values by 64-bit key in two open tables; keys that find both their places taken are left out."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.bits = max(4, int(len(keys)).bit_length() + 1)
        self.tables = []
        for factor in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F):
            slots = self._slots(keys, factor)
            table, held = np.zeros(1 << self.bits, np.uint64), np.full(1 << self.bits, np.nan)
            table[slots], held[slots] = keys, values
            left = table[slots] != keys
            self.tables.append((factor, table, held))
            keys, values = keys[left], values[left]

    def _slots(self, keys: np.ndarray, factor: int) -> np.ndarray:
        return (keys * np.uint64(factor) >> np.uint64(64 - self.bits)).view(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The values; not a number for keys that are not here."""
        out = np.full(len(keys), np.nan)
        open_ = slice(None)
        for factor, table, held in self.tables:
            slots = self._slots(keys[open_], factor)
            out[open_] = np.where(table[slots] == keys[open_], held[slots], np.nan)
            open_ = np.flatnonzero(np.isnan(out))
        return out


def _frequent(values: DataFrame, limit: int) -> Lookup:
    """The values of the most frequent keys, at most ``limit`` of them."""
    level = F.floor(F.log2(F.col("n") + 1.0) * 4).cast("int")
    least, total = None, 0
    for row in values.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        total += row["count"]
        if total > limit:
            break
        least = row["level"]
    if least is None:
        return Lookup(np.zeros(0, np.uint64), np.zeros(0))
    table = values.filter(level >= least).select("key", "value").toArrow()
    return Lookup(table["key"].to_numpy().view(np.uint64), table["value"].to_numpy())


def _score(words_of: Lookup, grams_of: Lookup):
    """Map task: sums over the values at hand, and the keys of those that are not."""
    def missing(keys: np.ndarray, lacks: np.ndarray, rows: np.ndarray, texts: int) -> pa.Array:
        ends = np.append(0, np.cumsum(np.bincount(rows[lacks], minlength=texts)))
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(keys[lacks].view(np.int64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in arrays.slices(batch["text"]):
                data, texts = arrays.LOWER[data], last - first
                words = arrays.Pieces(data, offsets)
                text, bounds = normal_bytes(data, words)
                keys, rows = grams(text, bounds), np.repeat(np.arange(texts), np.diff(bounds))
                score, base = grams_of(keys), words_of(words.hash)
                ids = batch["doc_id"].slice(first, texts)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(held_out(ids)), pa.array(np.diff(words.first) + 1),
                     pa.array(np.bincount(words.row, ~np.isnan(base), texts).astype(np.int64)),
                     pa.array(np.bincount(words.row, np.nan_to_num(base), texts)), pa.array(np.bincount(rows, np.nan_to_num(score), texts)),
                     missing(words.hash, np.isnan(base), words.row, texts), missing(keys, np.isnan(score), rows, texts)],
                    names=["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "words", "grams"])
    return run


def language_scores(docs: DataFrame) -> DataFrame:
    """Probability of each text by word frequencies and by the context tree.

    The texts whose ``crc32`` of the id leaves ``HELD_OUT_FOLD`` by ``FOLDS`` are held out; both models learn
    from all others. Texts are compared as lower-cased words (A-Z only, split at ASCII white space) and an
    end. Returns one row per row of ``docs``: ``doc_id``, ``held_out``, ``n_tokens`` (the end included),
    ``n_known`` (tokens seen in training), ``train_tokens``, and ``base_score`` and ``score`` as base 10
    logarithms. Null and empty texts are just an end. Repeated rows count as often as they occur.
    Without training texts every decision has probability one half.
    """
    docs = text_column(docs)
    counts = docs.mapInArrow(_gather, "is_word boolean, key long, n long").groupBy("is_word", "key").agg(F.sum("n").alias("n"))
    counts = stored(counts, "context-tree")
    words, grams_ = counts.filter("is_word").drop("is_word"), counts.filter("not is_word").drop("is_word")
    tokens, kinds, ends = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0), F.coalesce(F.sum(F.when(F.col("key") == END_WORD, F.col("n"))), F.lit(0))).first()
    chance = lambda n: F.log10((n + 0.5) / (tokens + 0.5 * (kinds + 1)))

    tree = stored(grams_.groupBy(F.shiftright("key", 8 * (DEPTH + 1 - TOP)).alias("top")).applyInArrow(
        _grow, "key long, n long, chances array<float>, node int, zeros double, ones double, log_mix double"), "context-tree")
    top = TopLevels(tree.filter("node is not null").groupBy("node").agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("log_mix").alias("longer")).collect())

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["key"].to_numpy()
            chances = batch["chances"].flatten().to_numpy().astype(np.float64).reshape(-1, 8)
            yield pa.RecordBatch.from_arrays([batch["key"], batch["n"], pa.array(top.log10(keys.view(np.uint64), chances))], names=["key", "n", "value"])

    of_gram = stored(tree.filter("node is null").select("key", "n", "chances").mapInArrow(finish, "key long, n long, value double"), "context-tree")
    known = words.filter(F.col("n") > 0).withColumn("value", chance(F.col("n")))
    part = docs.mapInArrow(_score(_frequent(known, SENT_WORDS), _frequent(of_gram, SENT_GRAMS)),
                           "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, words array<long>, grams array<long>")
    part = stored(part.withColumn("row_id", F.monotonically_increasing_id()), "context-tree")

    unseen, end = chance(F.lit(0.0)), chance(F.lit(float(ends)))
    rare_words = (part.select("row_id", F.explode("words").alias("key")).join(known, "key").groupBy("row_id")
                  .agg(F.count("*").alias("more_known"), F.sum("value").alias("more_base")))
    rare_grams = part.select("row_id", F.explode("grams").alias("key")).join(of_gram, "key").groupBy("row_id").agg(F.sum("value").alias("more_score"))
    out = part.join(rare_words, "row_id", "left").join(rare_grams, "row_id", "left").fillna(0, ["more_known", "more_base", "more_score"])
    n_known = F.col("n_known") + F.col("more_known")
    return out.select(
        "doc_id", "held_out", "n_tokens", (n_known + F.lit(int(ends > 0))).alias("n_known"), F.lit(int(tokens)).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.col("more_base") + (F.col("n_tokens") - 1 - n_known) * unseen + end).alias("base_score"),
        (F.col("score") + F.col("more_score")).alias("score"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of all ``documents``."""
    return language_scores(read_table(spark, root, "documents"))

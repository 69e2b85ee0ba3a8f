"""Mixing sources to target weights by Pareto order sampling.

Every source has a target number of words. Its documents get an expected number of copies; the whole
part is certain, and the fraction is the document's inclusion probability in a sample. The sample is
drawn by Pareto order sampling: each document's random odds are divided by its inclusion odds, and
the documents with the smallest ratios are taken until the words still missing are there. A document
that is larger than what is missing by then is passed over.

Everything is per-source sums and cut-off values: no source is sorted as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.llm.tables import document_number, stored
from tillstream.sources.lake import read_table

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
#: Documents under this many words are preferred half as much as the others.
SHORT_WORDS = 50
#: Histogram bins for one unit of the ranking value (a logarithm of odds).
BINS = 1024


def word_count(text: str = "text") -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _fill(table: DataFrame, within: list[str], amount: str, weight: str, cap: str, name: str) -> DataFrame:
    """Share ``amount`` by ``weight`` among the rows of each group, none above its ``cap``.

    What a capped row leaves over goes to the others by weight. Rows in order of ``cap / weight`` fill up
    first; the rest stands at the highest level that the row it starts from can hold.
    """
    full_at = F.when(F.col(weight) > 0, F.col(cap) / F.col(weight)).otherwise(0.0)
    order = Window.partitionBy(*within).orderBy("full_at", *[c for c in ("source", "level") if c in table.columns and c not in within])
    level = ((F.col(amount) - F.coalesce(F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
             / F.sum(weight).over(order.rowsBetween(0, Window.unboundedFollowing)))
    stands = F.max(F.when(F.col("fill") <= F.col("full_at"), F.col("fill"))).over(Window.partitionBy(*within))
    return (table.withColumn("full_at", full_at).withColumn("fill", F.when(F.col(weight) > 0, level))
            .withColumn("stands", stands)
            .withColumn(name, F.least(F.col(cap), F.coalesce(F.col("stands") * F.col(weight), F.col(cap))))
            .drop("full_at", "fill", "stands"))


def _level(size: Column) -> Column:
    return F.when(size < SHORT_WORDS, 0.5).otherwise(1.0)


def _rank(doc_id: Column, copies: Column, seed: int) -> Column:
    """Logarithm of random odds over inclusion odds; null without a fraction to draw for."""
    draw = (F.xxhash64(doc_id, F.lit(seed)).bitwiseAND(F.lit((1 << 52) - 1)) + 0.5) / float(1 << 52)
    chance = copies - F.floor(copies)
    return F.when(chance > 0, F.log(draw / (1 - draw)) - F.log(chance / (1 - chance)))


def mixing_plan(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES, seed: int = 1) -> DataFrame:
    """Per source and preference level: target, expected copies, the steps of the sample and a last document.

    ``sized`` has ``doc_id``, ``source`` and ``size``. Sources in order of their names, null last, have the
    weights in turn and share the total of all sizes; none gets more than ``max_copies`` times its size.
    """
    levels = stored(sized.groupBy("source", _level(F.col("size")).alias("level")).agg(F.sum("size").cast("double").alias("level_size")), "mixing")
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = levels.groupBy("source").agg(F.sum("level_size").alias("source_size"))
    sources = (sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn % len(weights) + 1))
               .withColumn("most", max_copies * F.col("source_size")).withColumn("all", F.lit(0))
               .withColumn("total", F.sum("source_size").over(Window.partitionBy("all"))))
    sources = _fill(sources, ["all"], "total", "weight", "most", "target").select("source", "source_size", "target")
    plan = (levels.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
            .withColumn("preference", F.col("level") * F.col("level_size")).withColumn("most", max_copies * F.col("level_size")))
    plan = _fill(plan, ["source"], "target", "preference", "most", "share")
    copies = F.when(F.col("level_size") > 0, F.least(F.lit(float(max_copies)), F.col("share") / F.col("level_size"))).otherwise(0.0)
    plan = stored(plan.withColumn("copies", copies).select("source", "level", "source_size", "target", "copies", "level_size"), "mixing")

    # words still missing after the certain copies, and the documents that may fill them
    missing = stored(plan.groupBy("source").agg(F.sum((F.col("copies") - F.floor("copies")) * F.col("level_size")).alias("gap")), "mixing")
    ranked = stored(_with_plan(sized, plan).withColumn("rank", _rank(F.col("doc_id"), F.col("copies"), seed))
                    .filter("rank is not null and size > 0").select("doc_id", "source", "size", "rank"), "mixing")
    steps, state = None, missing.withColumn("after", F.lit(float("-inf")))
    while True:
        step = stored(_step(ranked, state), "mixing")
        steps = step if steps is None else steps.union(step)
        state = step.filter("stop is not null and left_over > 0").select("source", F.col("left_over").alias("gap"), F.col("stop").alias("after"))
        if state.isEmpty():
            break
    steps = stored(steps.groupBy("source").agg(F.collect_list(F.struct("after", "stop", "gap")).alias("steps"), F.min("left_over").alias("left_over")), "mixing")

    # one more document closes the gap that is left, if one of about that size is there
    gaps = _same_source(missing, steps, "left").select("source", "steps", F.coalesce("left_over", "gap").alias("gap"))
    misfit = F.abs(F.col("gap") - F.col("size"))
    extra = (_same_source(ranked, gaps).filter(~_sampled()).filter(misfit < F.col("gap"))
             .groupBy("source").agg(F.min_by("doc_id", F.struct(misfit, "doc_id")).alias("extra_doc")))
    return stored(_same_source(_same_source(plan, steps.drop("left_over"), "left"), extra, "left").drop("level_size"), "mixing")


def _step(ranked: DataFrame, state: DataFrame) -> DataFrame:
    """Take documents in order of rank until one does not fit into the gap of its source.

    ``state`` has the ``gap`` of each source and the rank ``after`` which to go on; documents larger than the
    gap are passed over. Returns both with the rank of the document to ``stop`` before, null if all fit, and
    the words ``left_over``. Sources without a document that could fit are absent.
    """
    fitting = _same_source(ranked, state).filter("rank > after and size <= gap").withColumn("bin", F.floor(F.col("rank") * BINS))
    bins = fitting.groupBy("source", "bin").agg(F.sum("size").alias("in_bin"), F.first("gap").alias("gap"))
    bins = bins.withColumn("before", F.sum("in_bin").over(Window.partitionBy("source").orderBy("bin")) - F.col("in_bin"))
    last = bins.filter("before <= gap").groupBy("source").agg(F.max("bin").alias("last_bin"), F.max_by("before", "bin").alias("before"))
    reached = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("rank"))
    return (_same_source(fitting, last).filter("bin = last_bin").withColumn("reached", reached).groupBy("source")
            .agg(F.first("after").alias("after"), F.min(F.when(F.col("reached") > F.col("gap"), F.col("rank"))).alias("stop"), F.first("gap").alias("gap"),
                 (F.first("gap") - F.coalesce(F.max(F.when(F.col("reached") <= F.col("gap"), F.col("reached"))), F.first("before"))).alias("left_over")))


def _sampled() -> Column:
    """Whether one of the ``steps`` takes the document with this ``rank`` and ``size``."""
    return F.coalesce(F.expr("exists(steps, s -> rank > s.after and (s.stop is null or rank < s.stop) and size <= s.gap)"), F.lit(False))


def _same_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    right = right.withColumnRenamed("source", "right_source")
    return left.join(right, F.col("source").eqNullSafe(F.col("right_source")), how).drop("right_source")


def _with_plan(sized: DataFrame, plan: DataFrame) -> DataFrame:
    plan = plan.withColumnRenamed("source", "plan_source").withColumnRenamed("level", "plan_level")
    match = F.col("source").eqNullSafe(F.col("plan_source")) & (_level(F.col("size")) == F.col("plan_level"))
    return sized.join(plan, match).drop("plan_source", "plan_level")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES, seed: int = 1) -> DataFrame:
    """How many copies of each document the mix takes.

    Returns one row per row of ``docs``: ``row`` (all its columns as a struct, so that their names cannot
    clash), ``doc_id``, ``size`` in words (0 for null), ``source_size``, ``target`` (both of its source) and
    ``n_copies``, from 0 to ``max_copies``. The draw depends on ``doc_id`` and ``seed`` alone, so reruns
    agree; rows that share ``doc_id`` and size are drawn together. Rows without an id are drawn by their text.
    A null source counts as a source of its own.
    """
    sized = docs.select(document_number(F.col("doc_id"), F.col("text")).alias("doc_id"), F.col("source").cast("string").alias("source"),
                        word_count().alias("size"), F.struct("*").alias("row"))
    plan = mixing_plan(stored(sized.drop("row"), "mixing"), weights, max_copies, seed)
    drawn = _sampled() | F.coalesce(F.col("doc_id") == F.col("extra_doc"), F.lit(False))
    copies = F.floor("copies") + drawn.cast("long")
    return _with_plan(sized, plan).withColumn("rank", _rank(F.col("doc_id"), F.col("copies"), seed)).select("row", F.col("row.doc_id").cast("long").alias("doc_id"), "size", F.col("source_size").cast("long").alias("source_size"), "target",
                                          copies.alias("n_copies"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words of every one of the ``documents`` that a mix of their sources takes."""
    mixed = mix_sources(read_table(spark, root, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("n_copies")).alias("taken"))

"""A training corpus from raw documents: quality rules, near copies, benchmark leaks, mixing and shards.

Each stage is a function of ``(spark, docs, sf_dir)``: it gets what its predecessor kept and returns what
it keeps itself. ``sf_dir`` is the folder with the input tables. Extra columns of the documents pass
through. Stages work on any number of rows, none included.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream import session
from tillstream.llm import decontamination, mixing, near_copies, repetition, sharding
from tillstream.llm.tables import cleared, document_number, remove_made, stored
from tillstream.sources.lake import read_table


def _key(doc_id: Column, text: Column) -> Column:
    """Names a row by its id and text, so that texts that share an id are judged apart.

    Rows without an id count by their text: equal ones are one document.
    """
    return F.xxhash64(document_number(doc_id, text), F.xxhash64(text.cast("string")))


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(_key(docs["doc_id"], docs["text"]).alias("doc_id"), docs["text"])


def _without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    # columns are named through their tables: the documents may have columns of any name
    found = keys.select(F.col("doc_id").alias("found_key")).distinct()
    return docs.join(found, _key(docs["doc_id"], docs["text"]) == found["found_key"], "left_anti")


def reject_repetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules; very short and repetitive ones go."""
    rejected = stored(repetition.repetition_report(_keyed(docs)).filter("not kept").select("doc_id"), "pipeline")
    return _without(docs, rejected)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies by five-word shingles, the one with the smallest id.

    Rows with the same id and text are one document, and so are rows without an id that have the same text.
    """
    numbered = docs.select(document_number(docs["doc_id"], docs["text"]).alias("doc_id"), docs["text"])
    copies = near_copies.near_copies(numbered, length=5).filter("not kept")
    keys = copies.select(F.xxhash64("doc_id", "text_hash").alias("doc_id"))
    return _without(docs, stored(keys, "pipeline")).dropDuplicates(["doc_id", "text"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the ``benchmark`` table."""
    leaks = stored(decontamination.leaked_items(_keyed(docs), read_table(spark, sf_dir, "benchmark")).select("doc_id"), "pipeline")
    return _without(docs, leaks)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them: not at all, once or repeatedly."""
    mixed = mixing.mix_sources(docs).filter("n_copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("n_copies")))).select("row.*")


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the ``shard`` that they belong to; an older column of that name is replaced."""
    placed = sharding.shard_documents(docs)
    return placed.select(*[F.col("row")[c].alias(c) for c in docs.columns if c.lower() != "shard"], "shard")


STAGES = [
    ("quality rules", reject_repetitive),
    ("near-duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written and read again.

    What a stage has written on its way goes when its result is there, and a result when the next one is.
    """
    docs, last = read_table(spark, sf_dir, "documents"), ExitStack()
    for _, stage in STAGES:
        with last, cleared(spark):
            path = session.work_dir(spark, "pipeline")
            stage(spark, docs, sf_dir).write.parquet(path)
            docs = spark.read.parquet(path)
        last = ExitStack()
        last.callback(remove_made, spark, path)
    return docs

"""The corpus pipeline end to end on the smallest tables."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

import corpus_pipeline


def test_pipeline_keeps_schema_and_assigns_shards(spark, sf001):
    out = corpus_pipeline.run(spark, sf001)
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    assert out.columns == [*documents.columns, "shard"]
    assert 0 < out.select("doc_id").distinct().count() < documents.count()
    assert {r.shard for r in out.select("shard").distinct().collect()} <= set(range(8))


def test_pipeline_compares_runs_of_five_words(spark, sf001):
    """Every twentieth word replaced leaves 82 % of the word pairs in common, but less than 80 % of longer runs."""
    words = [f"w{i}" for i in range(200)]
    changed = [f"x{i}" if i % 20 == 10 else w for i, w in enumerate(words)]
    one_changed = ["x", *words[1:]]
    texts = [(i, " ".join(w)) for i, w in enumerate([words, changed, one_changed])]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(texts, "doc_id long, text string"), sf001)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1]


def test_texts_that_share_an_id_or_have_none_are_judged_apart(spark, sf001):
    text = lambda name: " ".join(f"{name}{i}" for i in range(60))
    rows = [(1, text("a")), (2, text("b")), (2, text("b")), (2, text("c")), (3, text("a")), (3, text("d")), (None, text("e")), (None, text("f"))]
    frame = spark.createDataFrame([*rows, (1, "too short")], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, corpus_pipeline.reject_repetitive(spark, frame, sf001), sf001)
    assert sorted(r.text[0] for r in kept.collect()) == list("abcdef")


def test_any_columns_ids_and_repeated_rows(spark, scratch):
    """Columns named like those of the stages, rows without ids, copies of them, and no rows at all (made-up texts)."""
    def text(name, n=80):
        return " ".join(f"{name}{i}" for i in range(n))

    names = ["found_key", "_apart", "row", "copy", "size", "rank", "node", "piece", "shingles", "set_id", "target"]
    schema = "doc_id long, text string, lang string, source string, n_chars int, " + ", ".join(f"{n} string" for n in names)
    rows = [(None, text(f"{s}{i}"), "en", s, 1) for s in "abc" for i in range(60)] + [(None, text("copy"), None, None, 1)] * 5
    rows += [(7, text("seven"), "en", "a", 1)] * 3 + [(None, None, None, None, None)] * 2
    docs = spark.createDataFrame([(*r, *names) for r in rows], schema)
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, text("a1", 20))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    unique = corpus_pipeline.drop_near_copies(spark, docs, scratch)
    assert unique.filter("text is not null").count() == 182 and unique.filter(F.col("text").startswith("copy")).count() == 1

    before = set(Path(spark.conf.get("spark.checkpoint.dir")).glob("tillstream/*/*"))
    out = corpus_pipeline.run(spark, scratch)
    assert out.columns == [*docs.columns, "shard"] and out.filter(F.col("text").startswith("a10 ")).count() == 0
    assert {r.source for r in out.select("source").distinct().collect()} >= {"a", "b", "c"}
    assert {tuple(r) for r in out.select(*names).distinct().collect()} == {tuple(names)}
    left = set(Path(spark.conf.get("spark.checkpoint.dir")).glob("tillstream/*/*")) - before
    assert [p.parent.name for p in left] == ["pipeline"]

    docs.limit(0).write.parquet(f"{scratch}/none/documents.parquet")
    spark.read.parquet(f"{scratch}/benchmark.parquet").write.parquet(f"{scratch}/none/benchmark.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0

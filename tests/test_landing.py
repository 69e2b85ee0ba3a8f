"""Landing of attachments in the lake: outcomes worked out by hand, digests kept, days read apart (made-up files)."""

from __future__ import annotations

import hashlib
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.plans import pipelines
from tillstream.sources.sinks import Warehouse

RUN = datetime(2026, 4, 1, 12)


def sha(content):
    return content and hashlib.sha256(content).hexdigest()


@pytest.fixture()
def attachments(spark):
    rows = [("m2", "a", "N/2026/04/01/new.txt", b"one"), ("m1", "b", "N/2026/04/01/new.txt", b"one"),
            ("m3", "a", "N/2026/04/01/new.txt", b"two"), ("m4", "a", "N/2026/04/02/old.txt", b"old"),
            ("m5", "a", "N/2026/04/02/old.txt", b"other"), ("m6", "a", "N/2026/04/03/lost.txt", None)]
    return spark.createDataFrame([(m, a, p, "N", p[-7:], c, sha(c)) for m, a, p, c in rows], pipelines.ATTACHMENTS)


def test_first_writer_wins(spark, attachments):
    existing = spark.createDataFrame([("N/2026/04/02/old.txt", sha(b"old"))], schemas.DIGESTS)
    got = {(r.msg_id, r.outcome, r.reason) for r in pipelines.landing_plan(attachments, existing).collect()}
    assert got == {("m1", "uploaded", None), ("m2", "existing", None), ("m3", "rejected", "different bytes at path"),
                   ("m4", "existing", None), ("m5", "rejected", "different bytes at path"), ("m6", "rejected", "missing blob")}


def test_landing_is_planned_without_bytes(spark, attachments):
    none = spark.createDataFrame([], schemas.DIGESTS)
    plan = pipelines.landing_plan(attachments.drop("content"), none)
    assert {(r.msg_id, r.outcome) for r in plan.collect()} == {
        ("m1", "uploaded"), ("m2", "existing"), ("m3", "rejected"), ("m4", "uploaded"), ("m5", "rejected"), ("m6", "rejected")}


def test_each_landed_day_is_one_file(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    rows = [(f"N/2026/04/0{i % 2 + 1}/{i}.txt", RUN, 1, b"x", "N", datetime(2026, 4, i % 2 + 1).date()) for i in range(40)]
    landed = spark.createDataFrame(rows, schemas.LANDED).repartition(4)
    assert wh.write(landed, "lake_landed", "r", schemas.LANDED, schemas.LANDED_PARTITIONS) == 40
    assert len(spark.read.parquet(wh.path("lake_landed", "r")).inputFiles()) == 2


def test_lake_objects_are_hashed_once(spark, attachments, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    objects = spark.createDataFrame([("N/2026/04/02/old.txt", b"old"), ("N/2026/04/02/unasked.txt", b"x")], "path string, content binary")
    want = [("N/2026/04/02/old.txt", sha(b"old"))]
    assert [tuple(r) for r in pipelines._known_digests(wh, objects, attachments, "first").collect()] == want
    wh.commit("first", spark.createDataFrame([], "source string, feed string"), RUN)
    unreadable = objects.withColumn("content", F.raise_error(F.lit("bytes were read")).cast("binary"))
    assert [tuple(r) for r in pipelines._known_digests(wh, unreadable, attachments, "second").collect()] == want


def test_a_day_of_landed_files_reads_its_own_partitions(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    rows = [(f"{label}/2026/04/0{day}/a.txt", RUN, 1, b"x", label, datetime(2026, 4, day).date()) for label in "NS" for day in (1, 2)]
    assert wh.write(spark.createDataFrame(rows, schemas.LANDED), "lake_landed", "r", schemas.LANDED, schemas.LANDED_PARTITIONS) == 4
    wh.commit("r", spark.createDataFrame([], "source string, feed string"), RUN)
    day = pipelines.landed_files(wh, "n", "2026-04-02")
    assert [r.path for r in day.collect()] == ["N/2026/04/02/a.txt"]
    scan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(etiqueta" in scan and "file_date" in scan.split("PartitionFilters:")[1]

"""Shared Spark session for the tests; input tables come from ``$TEST_DATA_DIR/sf*``."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="tillstream-test-")
    session = (SparkSession.builder.master("local[4]").appName("tillstream-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="tillstream-run-")


def make_docs(spark, files: dict[str, bytes]):
    """Documents DataFrame (lake shape) from ``{path: bytes}``."""
    from pyspark.sql import functions as F

    from tillstream.sources import lake

    df = spark.createDataFrame([(p, b) for p, b in files.items()], "path string, content binary")
    return lake.as_documents(df).withColumn("source", F.col("path"))


TICKET = ("  SENIAT\nRIF/C.I.: V-1\nRAZON SOCIAL: ANA\nFACTURA: {n}\nFECHA: 01-04-2026  HORA: 10:00\n"
          "ZELLE   Bs 10,00\nTOTAL   Bs 10,00\nMH  Z1\n")


def add_lake_files(spark, root: str, files: dict[str, bytes]) -> None:
    """Append made-up objects to the listing ``lake_files`` under ``root``, as one more part file."""
    from datetime import datetime

    rows = [(path, datetime(2026, 4, 1), len(content), content) for path, content in files.items()]
    (spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")
     .coalesce(1).write.mode("append").parquet(f"{root}/lake_files.parquet"))


def write_table(spark, root: str, name: str, rows: list[tuple], schema: str) -> None:
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{root}/{name}.parquet")


LEDGER_SCHEMA = "source string, feed string, run_id string, marked_at timestamp"

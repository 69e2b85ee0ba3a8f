"""Session helpers: the shared working folder, run identifiers and default settings.

Jobs that write (tables, ledgers, stream checkpoints) work under the folder the cluster names in
``spark.checkpoint.dir``; it must be shared storage that every executor and the driver can reach.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir``, else one under the session's warehouse folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (root or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/checkpoints").rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder name under the shared checkpoint folder for one run of one job."""
    return f"{checkpoint_root(spark)}/tillstream/{purpose}/{uuid.uuid4().hex}"


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def new_run_id(run_ts: datetime) -> str:
    return f"run-{run_ts:%Y%m%d%H%M%S}-{uuid.uuid4().hex[:8]}"


def ensure_utc(spark: SparkSession) -> None:
    """Timestamps are stored and compared in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")

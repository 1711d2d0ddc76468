"""Versioned publishing on plain Parquet.

Each publication writes new data folders, then appends rows naming them to the version
log of the publishing root. Readers follow the newest log row, so they never see a partly written
version, and no version being read is ever overwritten. What one run publishes becomes visible
in one append, and a reader that opens the run sees tables and model that belong together,
whatever is published meanwhile.
"""

from __future__ import annotations

import os
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.session import path_exists

_LOG = "_versions"


def publish(df: DataFrame, root: str, name: str) -> str:
    """Write ``df`` as a new version of table ``name`` under ``root``; return its folder."""
    return publish_all({name: df}, root)[name]


def publish_all(tables: dict[str, DataFrame], root: str, run_id: str | None = None,
                artifacts: dict[str, str] | None = None) -> dict[str, str]:
    """Write each table as a new version, then make all of them visible at once by
    appending their entries to the version log of ``root`` last. ``artifacts`` names folders
    that are written already, such as a saved model, and become visible with the tables."""
    micros = time.time_ns() // 1000
    paths = dict(artifacts or {})
    for name, df in tables.items():
        paths[name] = os.path.join(root, name, f"v{micros:020d}-{uuid.uuid4().hex[:8]}")
        df.write.mode("errorifexists").parquet(paths[name])
    spark = next(iter(tables.values())).sparkSession
    entries = spark.createDataFrame(
        [(name, path, micros, run_id) for name, path in paths.items()],
        "table string, path string, published_micros long, run_id string")
    entries.coalesce(1).write.mode("append").parquet(os.path.join(root, _LOG))
    return paths


@dataclass(frozen=True)
class Publication:
    """The folders of all tables and artifacts that one run published."""

    run_id: str
    paths: dict[str, str]

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        if name not in self.paths:
            raise ValueError(f"run {self.run_id} published no {name}")
        return spark.read.parquet(self.paths[name])


def open_publication(spark: SparkSession, root: str, run_id: str | None = None) -> Publication | None:
    """What run ``run_id`` published under ``root``, or else the newest run; None when no
    run has published there. Only the entries of one run reach the driver."""
    log_path = os.path.join(root, _LOG)
    if not path_exists(spark, log_path):
        return None
    log = spark.read.parquet(log_path).where(
        F.col("run_id").isNotNull() if run_id is None else F.col("run_id") == run_id)
    newest = log.agg(F.max_by("run_id", "published_micros").alias("run_id")).first()["run_id"]
    if newest is None:
        return None
    entries = log.where(F.col("run_id") == newest).select("table", "path").collect()
    return Publication(newest, {r["table"]: r["path"] for r in entries})


def latest_version_path(spark: SparkSession, root: str, name: str) -> str | None:
    log_path = os.path.join(root, _LOG)
    if not path_exists(spark, log_path):
        return None
    row = (spark.read.parquet(log_path)
           .where(F.col("table") == name)
           .agg(F.max_by("path", "published_micros").alias("path")).first())
    return row["path"] if row else None


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The newest published version of ``name``, or None when nothing was published."""
    path = latest_version_path(spark, root, name)
    return None if path is None else spark.read.parquet(path)

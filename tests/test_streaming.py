"""Continuous streaming runs: files that arrive while the query runs are processed once."""

import os
import tempfile

from pyspark.sql import functions as F

from trendlens.plans.feed import Feed
from trendlens.streaming.ingest import start_ingest


def test_continuous_ingest_processes_late_files_once(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    feed = Feed(spark, base)
    trending = feed.trending
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, output = os.path.join(work, "landing"), os.path.join(work, "out")
    checkpoint = os.path.join(work, "checkpoint")
    cut = trending.agg(F.expr("percentile_approx(unix_micros(ingested_at), 0.5)")).first()[0]
    early = F.unix_micros("ingested_at") <= cut
    trending.where(early).write.parquet(os.path.join(landing, "a"))
    query = start_ingest(spark, os.path.join(landing, "*"), trending.schema, feed.dimension,
                         output, checkpoint, every="1 second")
    try:
        query.processAllAvailable()
        trending.where(~early).write.parquet(os.path.join(landing, "b"))
        trending.where(early).write.parquet(os.path.join(landing, "c"))
        query.processAllAvailable()
    finally:
        query.stop()
    out = spark.read.parquet(output)
    batch = feed.facts
    assert out.count() == batch.count()
    assert out.exceptAll(batch).count() == 0 and batch.exceptAll(out).count() == 0

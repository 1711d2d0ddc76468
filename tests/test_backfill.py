"""Past refreshes rebuilt in one job, against a snapshot of only what had arrived."""

import os

import pytest
from pyspark.sql import functions as F

from trendlens.plans.backfill import next_refresh, past_channel_features
from trendlens.plans.snapshot import Snapshot
from trendlens.plans.training import FittedParams
from trendlens.sources.tables import read_table, table_path

CHANNEL = ["channel_trending_videos_last_7D", "log_channel_avg_n_views_7D",
           "log_channel_avg_n_comments_7D", "log_channel_view_like_ratio_7D"]


def arrived_by(spark, base, folder, run_at):
    """The input tables as they were at ``run_at``."""
    for name, column in (("trending", "ingested_at"), ("category_docs", "fetched_at")):
        known = read_table(spark, base, name).where(F.col(column) < F.lit(run_at))
        known.write.parquet(table_path(folder, name))
    return folder


def test_each_refresh_equals_a_snapshot_of_what_had_arrived(spark, data_dir, tmp_path):
    base = os.path.join(data_dir, "sf0.001")
    features = past_channel_features(spark, base).cache()
    runs = [r["run_at"] for r in features.select("run_at").distinct().orderBy("run_at").collect()]
    arrivals = read_table(spark, base, "trending").select(next_refresh("ingested_at")).distinct()
    assert len(runs) <= arrivals.count()
    assert features.count() == features.select("run_at", "channelTitle").distinct().count()
    for run_at in (runs[0], runs[13], runs[30], runs[-1]):
        folder = arrived_by(spark, base, str(tmp_path / f"{run_at:%Y%m%d}"), run_at)
        snapshot = Snapshot(spark, folder, params=FittedParams({}, []))
        expected = {r["channelTitle"]: r for r in snapshot.channels.collect()}
        found = {r["channelTitle"]: r for r in features.where(F.col("run_at") == run_at).collect()}
        assert found.keys() == expected.keys()
        for key, row in found.items():
            assert [row[c] for c in CHANNEL] == pytest.approx([expected[key][c] for c in CHANNEL])


def test_refresh_is_the_next_sunday(spark):
    times = ["2025-01-04T23:59:59Z", "2025-01-05T00:00:00Z", "2025-01-08T12:00:00Z"]
    rows = spark.createDataFrame([(t,) for t in times], "t string").select(
        F.col("t").cast("timestamp").alias("at"))
    days = [str(r[0]) for r in rows.select(F.date_from_unix_date(next_refresh("at"))).collect()]
    assert days == ["2025-01-05", "2025-01-12", "2025-01-12"]


def test_later_rows_change_no_earlier_refresh(spark, tmp_path):
    """Made-up rows: a late observation, and a run that knows only a video without likes."""
    rows = [("A", "2025-01-01T00:00:00Z", 1, 0, 5, 100, "2025-01-02T00:00:00Z"),
            ("B", "2025-01-01T00:00:00Z", 1, 10, 5, 100, "2025-01-06T00:00:00Z"),
            (None, "2025-01-09T00:00:00Z", 1, 10, 5, 300, "2025-01-13T00:00:00Z"),
            ("C", "bad", 1, 10, 5, 300, "2025-01-20T00:00:00Z")]

    def features(name, rows):
        base = str(tmp_path / name)
        frame = spark.createDataFrame(rows, "channelTitle string, trending_date string, categoryId "
                                            "bigint, likes bigint, comment_count bigint, view_count "
                                            "bigint, arrived string")
        frame.withColumn("ingested_at", F.col("arrived").cast("timestamp")).write.parquet(
            table_path(base, "trending"))
        spark.sql("SELECT 'e' AS etag, 'k' AS kind, timestamp '2024-12-01 00:00:00' AS fetched_at, "
                  "array(struct('1' AS id, struct('Music' AS title) AS snippet)) AS items") \
            .write.parquet(table_path(base, "category_docs"))
        return {(str(r["run_at"].date()), r["channelTitle"]): tuple(r)[2:]
                for r in past_channel_features(spark, base).collect()}

    first, both = features("first", rows[:1]), features("both", rows)
    assert first == {k: v for k, v in both.items() if k[0] == "2025-01-05"}
    assert first[("2025-01-05", "A")][3] is None
    assert {k[0] for k in both} == {"2025-01-05", "2025-01-12", "2025-01-19", "2025-01-26"}
    assert both[("2025-01-12", "A")][3] == pytest.approx(both[("2025-01-12", "B")][3])
    assert features("unusable", rows[3:]) == {}

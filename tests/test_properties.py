"""Properties of the feature jobs that must hold on any input."""

import os

import pytest
from pyspark.sql import functions as F

from trendlens.config import FeatureConfig
from trendlens.operators.rolling import rolling_features
from trendlens.plans import facts, snapshot, training
from trendlens.plans.feed import Feed


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "odd")


def test_features_keep_every_fact(spark, base):
    feed = Feed(spark, base)
    assert facts.featured_facts(spark, base).count() == feed.facts.count()


def test_later_rows_never_change_earlier_features(spark, base):
    clean = Feed(spark, base).facts
    cut = clean.agg(F.expr("percentile_approx(unix_micros(trending_ts), 0.5)")).first()[0]
    early = clean.where(F.unix_micros("trending_ts") <= cut)
    cols = ["channelTitle", "trending_ts", "category", "channel_trending_videos_last_7D",
            "channel_avg_n_views_7D", "category_trending_videos_last_7D",
            "category_avg_n_comments_7D"]
    on_early = rolling_features(early).select(*cols)
    on_all = rolling_features(clean).where(F.unix_micros("trending_ts") <= cut).select(*cols)
    assert on_early.exceptAll(on_all).count() == 0 and on_all.exceptAll(on_early).count() == 0


def test_results_do_not_depend_on_partitioning(spark, base):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = facts.featured_facts(spark, base).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = facts.featured_facts(spark, base).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)

    def key(r):
        return tuple(str(v) for v in r)

    assert sorted(map(key, one)) == sorted(map(key, many))


def test_splits_are_disjoint_and_complete(spark, base):
    rows = training.TrainingData(spark, base).split_rows
    counts = {r["split"]: r["count"] for r in rows.groupBy("split").count().collect()}
    assert set(counts) == {"train", "validation"}
    assert sum(counts.values()) == rows.count()
    bounds = rows.groupBy("split").agg(F.min("trending_ts").alias("lo"),
                                      F.max("trending_ts").alias("hi")).collect()
    b = {r["split"]: r for r in bounds}
    assert b["train"]["hi"] < b["validation"]["lo"]


def test_snapshot_keys_are_unique_with_one_fallback(spark, base):
    snap = snapshot.Snapshot(spark, base, FeatureConfig())
    for table, key in ((snap.channels, "channelTitle"), (snap.categories, "category")):
        assert table.count() == table.select(key).distinct().count()
        assert table.where(F.col(key) == "unk").count() == 1


def test_several_window_lengths(spark, data_dir):
    config = FeatureConfig(window_days=(3, 7))
    base = os.path.join(data_dir, "sf0.001")
    td = training.TrainingData(spark, base, config)
    cols = td.encoded().columns
    for n in (3, 7):
        assert f"channel_trending_videos_last_{n}D" in cols
        assert f"log_channel_avg_n_views_{n}D" in cols
        assert f"category_avg_n_views_{n}D" in cols
    assert set(td.params.bounds) == {"category_avg_n_views_3D", "category_avg_n_views_7D"}
    tables = snapshot.current_entity_tables(spark, base, config)
    assert [c for c in tables.columns if c.endswith("3D")] == [
        "trending_videos_last_3D", "avg_n_views_3D", "avg_n_comments_3D", "view_like_ratio_3D"]
    row = {r["key"]: r for r in tables.where("entity = 'channel'").collect()}["unk"]
    assert row["trending_videos_last_3D"] <= row["trending_videos_last_7D"]

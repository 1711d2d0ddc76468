"""Maintained daily features against a full rebuild, after every batch."""

import os

from pyspark.sql import functions as F

from trendlens.operators.cleaning import FACT_COLUMNS, join_dimension
from trendlens.plans import facts
from trendlens.plans.feed import Feed
from trendlens.sources.tables import read_table, table_path
from trendlens.streaming.live import LiveFeatures, update_features_once


def rebuilt(spark, base):
    """The same table from all rows of the input tables at once."""
    ratios = facts.entity_day_ratios(spark, base)
    keys = ["entity", "key", "day"]
    joined = join_dimension(Feed(spark, base).trending, Feed(spark, base).dimension,
                            keep=("ingested_at",)).where("view_count IS NOT NULL AND trending_ts IS NOT NULL")
    arrived = joined.groupBy(*FACT_COLUMNS).agg(F.min("ingested_at").alias("arrived"))
    day = F.to_date("trending_ts").alias("day")
    changed = [arrived.select(F.lit(e).alias("entity"), F.coalesce(k, F.lit("unk")).alias("key"), day,
                              "arrived") for e, k in (("channel", "channelTitle"), ("category", "category"))]
    changed = changed[0].unionByName(changed[1]).groupBy(*keys).agg(F.max("arrived").alias("changed_at"))
    return (facts.daily_counts(spark, base).join(facts.daily_sums(spark, base), keys)
            .join(ratios, keys).join(changed, keys))


def as_rows(df):
    return {(r["entity"], r["key"], r["day"]): [str(v) if isinstance(v, float) and v != v else v
                                                for v in tuple(r)[3:]] for r in df.collect()}


def test_equals_a_rebuild_after_every_batch(spark, data_dir, tmp_path):
    base = os.path.join(data_dir, "odd")
    trending = read_table(spark, base, "trending")
    live = LiveFeatures(spark, str(tmp_path / "live"))
    dimension = Feed(spark, base).dimension
    bounds = ["2024-01-01", "2024-09-03", "2024-09-04", "2025-03-01", "2026-01-01"]
    for batch, (start, end) in enumerate(zip(bounds, bounds[1:])):
        part = trending.where(F.col("ingested_at").between(start, end) & (F.col("ingested_at") != end))
        live.add(part, dimension, batch)
        live.add(part, dimension, batch)
        so_far = str(tmp_path / f"until-{end}")
        trending.where(F.col("ingested_at") < end).write.parquet(table_path(so_far, "trending"))
        read_table(spark, base, "category_docs").write.parquet(table_path(so_far, "category_docs"))
        full = rebuilt(spark, so_far).select(live.features().columns)
        expected, found = as_rows(full), as_rows(live.features())
        assert found == expected
        keys = {tuple(r) for r in live.keys().collect()}
        assert keys == {k[:2] for k in expected} and live.keys().count() == len(keys)


def test_only_touched_days_are_written_and_restarts_repeat_nothing(spark, tmp_path):
    """Made-up rows: a late row, and a repeat of an old one."""
    source, root = str(tmp_path / "landing"), str(tmp_path / "live")
    dimension = spark.createDataFrame([(1, "Music")], "categoryId bigint, category string")

    def arrive(name, *rows):
        frame = spark.createDataFrame(
            [("A", f"{day}T00:00:00Z", 1, 2, 3, views, at) for day, views, at in rows],
            "channelTitle string, trending_date string, categoryId bigint, likes bigint, "
            "comment_count bigint, view_count bigint, at string")
        frame = frame.withColumn("ingested_at", F.to_timestamp("at"))
        frame.write.parquet(f"{source}/{name}")
        return update_features_once(spark, f"{source}/*", frame.schema, dimension, root)

    live = arrive("a", ("2025-01-01", 10, "2025-01-02"), ("2025-01-05", 20, "2025-01-06"),
                  ("2025-01-20", 30, "2025-01-21"))
    before = live._feature_paths()
    live = arrive("b", ("2025-01-03", 40, "2025-01-22"), ("2025-01-20", 30, "2025-01-23"))
    after = live._feature_paths()
    unchanged = {day for day in before if after[day] == before[day]}
    assert {r["day"].isoformat() for r in live.features().collect()} == {
        "2025-01-01", "2025-01-03", "2025-01-05", "2025-01-20"}
    assert len(unchanged) == 2
    rows = {r["day"].isoformat(): r for r in live.features().where("entity = 'channel'").collect()}
    assert rows["2025-01-05"]["trending_videos_7D"] == 3
    assert rows["2025-01-05"]["changed_at"].isoformat() == "2025-01-06T00:00:00"
    assert rows["2025-01-20"]["changed_at"].isoformat() == "2025-01-21T00:00:00"
    live = arrive("c", ("2025-01-20", 30, "2025-01-24"))
    assert live._feature_paths() == after and live.keys().count() == 2

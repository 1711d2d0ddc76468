"""Channel features as every past weekly refresh would have published them.

A fact has two times: the day it is about, and the refresh that first knew it. Both are kept
through one aggregation for all refreshes, so a late row changes the later refreshes and never
an earlier one. Category documents are versions of the dimension; a refresh uses the newest
one fetched before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.config import UNKNOWN, FeatureConfig
from trendlens.functions.numeric import ieee_divide, is_finite
from trendlens.functions.time import day_number, parse_utc_timestamp
from trendlens.operators.cleaning import FACT_COLUMNS
from trendlens.operators.joins import broadcast_if_small
from trendlens.operators.rolling import MEASURES
from trendlens.operators.scaling import log_scale_expr
from trendlens.plans.feed import Feed
from trendlens.plans.training import persist_table
from trendlens.session import new_run_folder
from trendlens.sources.categories import category_dimension

_SUNDAY = 3
"""Day number of the first Sunday since 1970-01-01."""


def next_refresh(arrived: str) -> Column:
    """Day number of the first Sunday whose midnight (UTC) is after an instant."""
    tomorrow = day_number(arrived) + 1
    return (tomorrow + F.pmod(_SUNDAY - tomorrow, F.lit(7))).cast("int")


def document_versions(spark: SparkSession, docs: DataFrame) -> tuple[list[tuple[int, int]], DataFrame]:
    """When each different category list came into use, as (day of the first refresh that
    knows it, version), oldest first; and the dimensions by version. Documents that list the
    same categories as the one before continue its version."""
    fetched = [r[0] for r in docs.select(F.unix_micros("fetched_at")).distinct().collect()]
    known, versions, dimensions = [], [], []
    for micros in sorted(fetched):
        rows = category_dimension(docs.where(F.unix_micros("fetched_at") == micros)).collect()
        titles = sorted(((r["categoryId"], r["category"]) for r in rows), key=str)
        if not known or known[-1] != titles:
            known.append(titles)
            dimensions += [(len(known) - 1, number, title) for number, title in titles]
        versions.append((next_refresh_day(micros), len(known) - 1))
    return versions, spark.createDataFrame(
        dimensions, "version int, categoryId bigint, category string")


def next_refresh_day(micros: int) -> int:
    """:func:`next_refresh` of one instant."""
    tomorrow = micros // 86_400_000_000 + 1
    return tomorrow + (_SUNDAY - tomorrow) % 7


def known_facts(trending: DataFrame, dimensions: DataFrame, config: FeatureConfig) -> DataFrame:
    """Cleaned facts under every version of the dimension, with ``known``, the day of the
    first refresh that had them. Repeats are combined before rows multiply by version."""
    own = ["channelTitle", "trending_ts", "categoryId", "likes", "comment_count", "view_count"]
    distinct = (trending.withColumn("trending_ts", parse_utc_timestamp("trending_date"))
                .where(F.col("trending_ts").isNotNull() & F.col("view_count").isNotNull())
                .groupBy(*own).agg(F.min(next_refresh("ingested_at")).alias("known")))
    return (distinct.join(broadcast_if_small(dimensions, config.max_broadcast_rows), "categoryId")
            .groupBy("version", *FACT_COLUMNS).agg(F.min("known").alias("known"))
            .fillna(UNKNOWN, subset=["channelTitle", "category"]))


def refreshes(spark: SparkSession, trending: DataFrame, facts: DataFrame,
              versions: list[tuple[int, int]]) -> DataFrame:
    """Every refresh that knows a fact: its day ``run``, its ``version`` of the dimension and
    the ``latest`` timestamp it knows. Only one row for each week of history and version
    reaches the driver."""
    runs = sorted(r[0] for r in trending.select(next_refresh("ingested_at")).distinct().collect())
    latest = facts.groupBy("version", "known").agg(
        F.unix_micros(F.max("trending_ts")).alias("latest")).collect()
    rows = []
    for run in runs:
        version = max(((day, v) for day, v in versions if day <= run), default=(0, None))[1]
        seen = [r["latest"] for r in latest if r["version"] == version and r["known"] <= run]
        if seen:
            rows.append((run, version, max(seen)))
    return spark.createDataFrame(rows, "run int, version int, latest long").withColumn(
        "latest", F.timestamp_micros("latest"))


def weekly_channel_features(facts: DataFrame, runs: DataFrame, config: FeatureConfig) -> DataFrame:
    """Raw count, averages and ratio of every channel that a run knows, over its last window,
    with ``weight``, the channel's rows at the latest timestamp.

    As in the feature snapshot, each key ever seen adds a zero row there: every channel one
    of its own, and every category one of the channel 'unk'.
    """
    small_runs = broadcast_if_small(runs, config.max_broadcast_rows)
    n = config.longest_window
    window_days = runs.withColumn("day_num", F.explode(F.sequence(
        day_number("latest") - (n - 1), day_number("latest"))))
    totals = (facts.groupBy("version", "known", "channelTitle", "trending_ts")
              .agg(F.count(F.lit(1)).alias("n_rows"),
                   *[F.sum(m).alias(f"{m}_sum") for m in MEASURES])
              .withColumn("day_num", day_number("trending_ts"))
              .join(broadcast_if_small(window_days, config.max_broadcast_rows),
                    ["version", "day_num"]).where("known <= run")
              .groupBy("run", "channelTitle")
              .agg(F.sum("n_rows").alias("n_rows"),
                   F.sum(F.when(F.col("trending_ts") == F.col("latest"), F.col("n_rows"))
                         .otherwise(0)).alias("weight"),
                   *[F.sum(f"{m}_sum").alias(f"{m}_sum") for m in MEASURES]))

    def pads(key: str) -> DataFrame:
        first = facts.groupBy("version", key).agg(F.min("known").alias("known"))
        return first.join(small_runs, "version").where("known <= run").select("run", key)

    padded = (pads("channelTitle").unionByName(
        pads("category").select("run", F.lit(UNKNOWN).alias("channelTitle")))
        .groupBy("run", "channelTitle").agg(F.count(F.lit(1)).alias("pads")))
    known = padded.join(totals, ["run", "channelTitle"], "left").fillna(0)
    count = F.col("n_rows") + F.col("pads")
    return known.select(
        "run", "channelTitle", (F.col("weight") + F.col("pads")).alias("weight"),
        count.cast("double").alias(config.count_col("channel", n)),
        ieee_divide(F.col("view_count_sum"), count).alias(config.avg_views_col("channel", n)),
        ieee_divide(F.col("comment_count_sum"), count).alias(config.avg_comments_col("channel", n)),
        ieee_divide(F.col("view_count_sum"), F.col("likes_sum")).alias(config.ratio_col("channel", n)))


def published_form(raw: DataFrame, config: FeatureConfig) -> DataFrame:
    """Imputed, log-scaled features per run and channel, with the run's 'unk' row."""
    n = config.longest_window
    count, averages = config.count_col("channel", n), [
        f("channel", n) for f in (config.avg_views_col, config.avg_comments_col, config.ratio_col)]

    def mean(c: str) -> Column:
        weight = F.when(is_finite(F.col(c)), F.col("weight"))
        return F.sum(weight * F.col(c)) / F.sum(weight)

    means = raw.groupBy("run").agg(*[mean(c).alias(f"{c}_mean") for c in averages])
    filled = raw.join(means, "run").where(F.col("channelTitle") != UNKNOWN).select(
        "run", "channelTitle", count, *[log_scale_expr(F.when(is_finite(F.col(c)), F.col(c))
                                                       .otherwise(F.col(f"{c}_mean"))).alias(f"log_{c}")
                                        for c in averages])
    features = [count, *(f"log_{c}" for c in averages)]
    # Every run has its 'unk' row, also one that knows no channel by name.
    fallback = means.select("run").join(filled, "run", "left").groupBy("run").agg(
        *[F.avg(c).alias(c) for c in features]).withColumn("channelTitle", F.lit(UNKNOWN))
    return filled.unionByName(fallback).select(
        F.timestamp_seconds(F.col("run").cast("long") * 86_400).alias("run_at"), "channelTitle",
        *features)


def past_channel_features(spark: SparkSession, base: str,
                          config: FeatureConfig = FeatureConfig()) -> DataFrame:
    """The channel feature table of every past weekly refresh (Sunday 00:00 UTC), from only
    the feed rows and category documents that had arrived by then."""
    feed = Feed(spark, base, config)
    folder = new_run_folder(spark, "backfill")
    versions, dimensions = document_versions(spark, feed.category_docs)
    facts = persist_table(known_facts(feed.trending, dimensions, config), folder, "facts")
    runs = refreshes(spark, feed.trending, facts, versions)
    raw = persist_table(weekly_channel_features(facts, runs, config), folder, "features")
    return published_form(raw, config)

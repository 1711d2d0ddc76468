"""Descriptive reports on the raw feed: how categories behave, and which tags go with views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.config import UNKNOWN, FeatureConfig
from trendlens.functions.time import parse_utc_timestamp, utc_date
from trendlens.operators.cleaning import join_dimension
from trendlens.operators.ranks import exact_medians
from trendlens.plans.facts import CATEGORY_DIMENSION_CTE, parsed_sql
from trendlens.plans.feed import Feed
from trendlens.sources.tables import read_table

_HOUR = 3_600_000_000


def category_profile(spark: SparkSession, base: str,
                     config: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Per category: how many videos and channels trend, and the median days on the list, hours
    from publishing to trending, and highest view count of its videos."""
    feed = Feed(spark, base, config)
    rows = (join_dimension(feed.trending, feed.dimension, config, keep=("channelId", "publishedAt"))
            .where("trending_ts IS NOT NULL").fillna(UNKNOWN, subset=["category"]))
    published = F.min(parse_utc_timestamp("publishedAt"))
    hours = (F.unix_micros(F.min("trending_ts")) - F.unix_micros(published)) / _HOUR
    videos = rows.groupBy("category", "video_id").agg(
        F.count_distinct(utc_date("trending_ts")).alias("median_days"),
        hours.alias("median_hours_to_trend"), F.max("view_count").alias("median_peak_views"))
    medians = exact_medians(
        videos, "category", ["median_days", "median_hours_to_trend", "median_peak_views"])
    counts = rows.select("category", "video_id", "channelId").distinct().groupBy("category").agg(
        F.count_distinct("video_id").alias("n_videos"),
        F.count_distinct("channelId").alias("n_channels"))
    return counts.join(medians, "category")


CATEGORY_PROFILE_SQL = "WITH " + CATEGORY_DIMENSION_CTE + f""",
listed AS (
  SELECT coalesce(d.category, 'unk') AS category, video_id, channelId, view_count,
         {parsed_sql('trending_date')} AS trending_ts, {parsed_sql('publishedAt')} AS published_ts
  FROM trending AS t JOIN dim AS d ON t.categoryId = d.categoryId
),
videos AS (
  SELECT category, video_id, count(DISTINCT CAST(trending_ts AS DATE)) AS days,
         (epoch_us(min(trending_ts)) - epoch_us(min(published_ts))) / 3600000000 AS hours,
         max(view_count) AS peak
  FROM listed WHERE trending_ts IS NOT NULL GROUP BY category, video_id
),
channels AS (
  SELECT category, count(DISTINCT channelId) AS n_channels
  FROM listed WHERE trending_ts IS NOT NULL GROUP BY category
)
SELECT category, count(*) AS n_videos, any_value(n_channels) AS n_channels,
       median(days) AS median_days, median(hours) AS median_hours_to_trend,
       median(peak) AS median_peak_views
FROM videos JOIN channels USING (category) GROUP BY category"""


def tag_views(spark: SparkSession, base: str) -> DataFrame:
    """Per tag: its videos and channels, and their mean log views beside the mean of what the
    same channels' other videos usually get.

    A video counts by its highest view count, and only if its channel has others.
    """
    trending = read_table(spark, base, "trending")
    video = ["channelId", "video_id"]
    scores = (trending.groupBy(*video).agg(F.max("view_count").alias("peak"))
              .where("peak >= 0").withColumn("score", F.log1p("peak")))
    channels = scores.groupBy("channelId").agg(
        F.count(F.lit(1)).alias("n"), F.sum("score").alias("total")).where("n > 1")
    compared = scores.join(channels, "channelId").select(
        *video, "score", ((F.col("total") - F.col("score")) / (F.col("n") - 1)).alias("usual"))
    tags = (trending.select(*video, "tags").distinct()
            .select(*video, F.explode(F.split("tags", "\\|")).alias("tag"))
            .select(*video, F.trim(F.lower("tag")).alias("tag"))
            .where(~F.col("tag").isin("", "[none]")).distinct())
    return tags.join(compared, video).groupBy("tag").agg(
        F.count(F.lit(1)).alias("n_videos"), F.count_distinct("channelId").alias("n_channels"),
        F.avg("score").alias("mean_score"), F.avg("usual").alias("mean_usual"))


TAG_VIEWS_SQL = """
WITH scores AS (
  SELECT channelId, video_id, ln(max(view_count) + 1) AS score
  FROM trending GROUP BY channelId, video_id HAVING max(view_count) >= 0
),
compared AS (
  SELECT *, (sum(score) OVER own - score) / (count(*) OVER own - 1) AS usual
  FROM scores WINDOW own AS (PARTITION BY channelId) QUALIFY count(*) OVER own > 1
),
tagged AS (
  SELECT DISTINCT channelId, video_id, trim(lower(tag), ' ') AS tag
  FROM (SELECT channelId, video_id, unnest(string_split(tags, '|')) AS tag FROM trending)
)
SELECT tag, count(*) AS n_videos, count(DISTINCT channelId) AS n_channels,
       avg(score) AS mean_score, avg(usual) AS mean_usual
FROM tagged JOIN compared USING (channelId, video_id)
WHERE tag NOT IN ('', '[none]') GROUP BY tag"""

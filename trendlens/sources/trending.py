"""The raw trending feed: typed load, timestamp parsing and the quarantine of unusable rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions.time import parse_utc_timestamp
from trendlens.sources.validate import TRENDING_REQUIRED, require_columns

LOADED_COLUMNS = [
    "video_id", "title", "published_ts", "channelId", "channelTitle", "categoryId",
    "trending_ts", "tags", "view_count", "likes", "dislikes", "comment_count",
    "thumbnail_link", "comments_disabled", "ratings_disabled", "description", "ingested_at",
]


def parsed_trending_dates(trending: DataFrame) -> DataFrame:
    """Each distinct ``trending_date`` text with the instant it names, or null."""
    return (trending.select("trending_date").distinct()
            .select("trending_date",
                    parse_utc_timestamp("trending_date").alias("trending_ts")))


def load_trending(trending: DataFrame) -> DataFrame:
    """Every feed row with parsed ``trending_ts`` and ``published_ts`` and a ``reason``:
    'bad_date' when the trending date does not parse, else 'null_views' when the view count
    is missing, else null. Text is kept as delivered."""
    require_columns(trending, TRENDING_REQUIRED, "trending")
    parsed = (trending
              .withColumn("trending_ts", parse_utc_timestamp("trending_date"))
              .withColumn("published_ts", parse_utc_timestamp("publishedAt")))
    reason = (F.when(F.col("trending_ts").isNull(), F.lit("bad_date"))
              .when(F.col("view_count").isNull(), F.lit("null_views")))
    return parsed.select(*[F.col(c) for c in LOADED_COLUMNS], reason.alias("reason"))


def write_loaded_trending(loaded: DataFrame, typed_path: str, quarantine_path: str) -> None:
    """Usable rows to a typed table and the rest, with their reason, to a quarantine table;
    together they hold every input row once."""
    loaded.where(F.col("reason").isNull()).drop("reason").write.mode("errorifexists").parquet(typed_path)
    loaded.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(quarantine_path)

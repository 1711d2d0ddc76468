"""Trailing-window features per channel and per category.

Rows are first reduced to one row per (entity, UTC day), so a hot channel contributes at
most one row per day to its window partition. The window is a range frame over day
numbers, ``[day - (n - 1), day]``: the whole current day counts, days without rows still
bound the window, and all window lengths share one sort. Features are then joined back to
every fact on (key, day).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.config import FeatureConfig
from trendlens.functions.numeric import ieee_divide
from trendlens.functions.time import calendar_columns, day_number

ENTITY_KEYS = {"channel": "channelTitle", "category": "category"}
"""Entity name to the fact column that keys it."""

MEASURES = ("likes", "view_count", "comment_count")


def with_day(facts: DataFrame) -> DataFrame:
    return facts.withColumn("day_num", day_number("trending_ts"))


def daily_totals(facts: DataFrame, key: str, count_padding: bool = True) -> DataFrame:
    """Per (key, day): row count and sums of likes, views and comments (0 when all null).
    With ``count_padding`` false, rows flagged ``is_pad`` add nothing to the count."""
    days = facts if "day_num" in facts.columns else with_day(facts)
    if count_padding or "is_pad" not in days.columns:
        counted = F.count(F.lit(1))
    else:
        counted = F.count(F.when(~F.col("is_pad"), 1))
    return (days.groupBy(key, "day_num")
            .agg(counted.alias("n_rows"),
                 *[F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(f"{m}_sum")
                   for m in MEASURES]))


def _frame(key: str, n: int, include_current_day: bool = True) -> Window:
    """``[day - (n - 1), day]``, or ``[day - n, day - 1]`` without the current day."""
    lo, hi = (-(n - 1), 0) if include_current_day else (-n, -1)
    return Window.partitionBy(key).orderBy("day_num").rangeBetween(lo, hi)


def rolling_totals(daily: DataFrame, key: str, entity: str,
                   config: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Window sums per (key, day) for every configured length: ``{entity}_{m}_sum_{n}D``
    and the row count ``{entity}_trending_videos_last_{n}D``."""
    cols: list[Column] = [F.col(key), F.col("day_num")]
    for n in config.window_days:
        w = _frame(key, n, config.include_current_day)
        zero = F.lit(0).cast("bigint")
        cols.append(F.coalesce(F.sum("n_rows").over(w).cast("bigint"), zero)
                    .alias(config.count_col(entity, n)))
        for m in MEASURES:
            cols.append(F.coalesce(F.sum(f"{m}_sum").over(w).cast("bigint"), zero)
                        .alias(f"{entity}_{m}_sum_{n}D"))
    return daily.select(*cols)


def rolling_ratios(totals: DataFrame, key: str, entity: str,
                   config: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Count, average views, average comments and view/like ratio per (key, day), with
    IEEE infinity and NaN for a zero denominator."""
    cols: list[Column] = [F.col(key), F.col("day_num")]
    for n in config.window_days:
        count = F.col(config.count_col(entity, n))
        views = F.col(f"{entity}_view_count_sum_{n}D")
        cols += [
            count,
            ieee_divide(views, count).alias(config.avg_views_col(entity, n)),
            ieee_divide(F.col(f"{entity}_comment_count_sum_{n}D"), count)
            .alias(config.avg_comments_col(entity, n)),
            ieee_divide(views, F.col(f"{entity}_likes_sum_{n}D")).alias(config.ratio_col(entity, n)),
        ]
    return totals.select(*cols)


def entity_features(facts: DataFrame, entity: str,
                    config: FeatureConfig = FeatureConfig()) -> DataFrame:
    """(key, day_num) and the entity's rolling features."""
    key = ENTITY_KEYS[entity]
    daily = daily_totals(facts, key, config.count_padding)
    return rolling_ratios(rolling_totals(daily, key, entity, config), key, entity, config)


def rolling_features(facts: DataFrame, config: FeatureConfig = FeatureConfig(),
                     category_rows_bound: int | None = None,
                     keep: tuple[str, ...] = ("view_count",)) -> DataFrame:
    """Each fact with calendar features and its channel's and category's rolling features.

    ``category_rows_bound`` is a proven upper bound on (category, day) rows, e.g. dimension
    size times days spanned; within ``config.max_broadcast_rows`` the category features are
    broadcast, so the facts shuffle once (for the channel join) instead of twice. The
    channel table grows with the channels and is never forced into a broadcast.
    """
    days = with_day(facts)
    channel = entity_features(days, "channel", config)
    category = entity_features(days, "category", config)
    if category_rows_bound is not None and category_rows_bound <= config.max_broadcast_rows:
        category = F.broadcast(category)
    joined = (days
              .join(category, ["category", "day_num"], "inner")
              .join(channel, ["channelTitle", "day_num"], "inner"))
    return joined.select(
        "channelTitle", "trending_ts", "category", *keep,
        *calendar_columns("trending_ts"),
        *config.entity_features("category"),
        *config.entity_features("channel"))

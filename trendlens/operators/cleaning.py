"""From raw feed rows to the cleaned fact table every feature job starts from.

The order matters: inner join to the category dimension,
project six columns, deduplicate, drop rows without views or date, then name missing
keys 'unk' (without deduplicating again).
"""

from __future__ import annotations

from dataclasses import dataclass
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.config import UNKNOWN, FeatureConfig
from trendlens.functions.time import minus_days, parse_utc_timestamp
from trendlens.operators.joins import broadcast_if_small
from trendlens.sources.validate import TRENDING_REQUIRED, require_columns

FACT_COLUMNS = ["channelTitle", "trending_ts", "category", "likes", "comment_count",
                "view_count"]
"""The six columns of a cleaned fact."""


def join_dimension(trending: DataFrame, dimension: DataFrame,
                   config: FeatureConfig = FeatureConfig(),
                   dimension_rows: int | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each feed row with its category title; rows with a null or unlisted id drop out.
    ``keep`` names further feed columns to carry along.

    The dimension is one document's items; it is broadcast after a row-count check so the
    large fact side never shuffles for this join. ``dimension_rows``, when the caller
    already counted the dimension, saves the check.
    """
    require_columns(trending, TRENDING_REQUIRED, "trending")
    video_id = (F.col("video_id") if "video_id" in trending.columns
                else F.lit(None).cast("string"))
    facts = trending.select(
        video_id.alias("video_id"), "channelTitle",
        parse_utc_timestamp("trending_date").alias("trending_ts"),
        "categoryId", "likes", "comment_count", "view_count", *keep)
    if dimension_rows is not None:
        dim = F.broadcast(dimension) if dimension_rows <= config.max_broadcast_rows else dimension
    else:
        dim = broadcast_if_small(dimension, config.max_broadcast_rows)
    return (facts.join(dim, "categoryId", "inner")
            .select("video_id", "channelTitle", "trending_ts", "categoryId", "category",
                    "likes", "comment_count", "view_count", *keep))


def dedupe_facts(joined: DataFrame) -> DataFrame:
    """Distinct six-column tuples; nulls equal nulls. Map-side partial aggregation removes
    repeats before the shuffle."""
    return joined.select(*FACT_COLUMNS).distinct()


def drop_incomplete(facts: DataFrame) -> DataFrame:
    """Facts having both a view count and a trending timestamp."""
    return facts.where(F.col("view_count").isNotNull() & F.col("trending_ts").isNotNull())


def fill_unknown(facts: DataFrame) -> DataFrame:
    """A null channel or category becomes 'unk'."""
    return facts.fillna(UNKNOWN, subset=["channelTitle", "category"])


def clean_facts(joined: DataFrame) -> DataFrame:
    """Deduplicated, complete facts with unknown keys named 'unk'."""
    return fill_unknown(drop_incomplete(dedupe_facts(joined)))


_MICROS_PER_DAY = 86_400_000_000


@dataclass(frozen=True)
class Anchors:
    """Latest timestamps that every cutoff is counted from, as UTC epoch microseconds.

    ``joined_max`` is taken over joined rows before cleaning (so a row later dropped for
    missing views can set it); ``clean_max`` over the cleaned facts. Integers keep the
    driver's local time zone out of the cutoffs.
    """

    joined_max: int | None
    clean_max: int | None
    joined_min: int | None = None

    def history_days(self) -> int:
        """Whole UTC days touched from the earliest to the latest joined timestamp."""
        if self.joined_min is None or self.joined_max is None:
            return 0
        return int(self.joined_max // _MICROS_PER_DAY - self.joined_min // _MICROS_PER_DAY) + 1

    @staticmethod
    def _back(anchor: int | None, days: int) -> int | None:
        return None if anchor is None else anchor - days * _MICROS_PER_DAY

    def horizon_start(self, config: FeatureConfig) -> int | None:
        return self._back(self.joined_max, config.horizon_days)

    def train_start(self, config: FeatureConfig) -> int | None:
        return self._back(self.clean_max, config.featured_days)

    def validation_start(self, config: FeatureConfig) -> int | None:
        return self._back(self.clean_max, config.validation_days)

    def snapshot_start(self, config: FeatureConfig) -> int | None:
        return self._back(self.clean_max, config.snapshot_horizon_days)


def ts_literal(micros: int) -> Column:
    """A timestamp literal from UTC epoch microseconds."""
    return F.timestamp_micros(F.lit(micros))


def compute_anchors(joined: DataFrame) -> Anchors:
    """Both anchors from one aggregate over the joined rows (a single small action).

    Deduplication and key filling never change a maximum, so the cleaned maximum is the
    maximum over joined rows that keep a view count.
    """
    row = joined.agg(
        F.unix_micros(F.max("trending_ts")).alias("joined_max"),
        F.unix_micros(F.max(F.when(F.col("view_count").isNotNull(), F.col("trending_ts"))))
        .alias("clean_max"),
        F.unix_micros(F.min("trending_ts")).alias("joined_min"),
    ).first()
    return Anchors(row["joined_max"], row["clean_max"], row["joined_min"])


def anchors_frame(joined: DataFrame, config: FeatureConfig = FeatureConfig()) -> DataFrame:
    """The anchors and cutoffs as a one-row DataFrame, computed without leaving Spark."""
    agg = joined.agg(
        F.max("trending_ts").alias("joined_max"),
        F.max(F.when(F.col("view_count").isNotNull(), F.col("trending_ts"))).alias("clean_max"))

    def back(col: str, days: int) -> Column:
        return minus_days(F.col(col), days)

    return agg.select(
        "joined_max", "clean_max",
        back("joined_max", config.horizon_days).alias("horizon_start"),
        back("clean_max", config.featured_days).alias("train_start"),
        back("clean_max", config.validation_days).alias("validation_start"),
        back("clean_max", config.snapshot_horizon_days).alias("snapshot_start"))


def since(df: DataFrame, start: int | None, ts: str = "trending_ts") -> DataFrame:
    """Rows at or after ``start`` micros (inclusive, exact instant). The bound is a literal,
    so Catalyst pushes it below the deduplication shuffle."""
    if start is None:
        return df.where(F.lit(False))
    return df.where(F.col(ts) >= ts_literal(start))


def trailing_horizon(facts: DataFrame, anchors: Anchors,
                     config: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Cleaned facts within ``horizon_days`` of the joined maximum."""
    return since(facts, anchors.horizon_start(config))

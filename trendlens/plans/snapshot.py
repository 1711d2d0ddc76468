"""Feature snapshot: the current channel and category feature tables, their item lists
and their merge into the published stores."""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.config import UNKNOWN, FeatureConfig
from trendlens.functions.numeric import to_decimal_and_back
from trendlens.operators import encoding, snapshot, upsert
from trendlens.operators.projection import column
from trendlens.plans.facts import featured_sql
from trendlens.plans.feed import Feed
from trendlens.plans import training as training_plan
from trendlens.plans.training import FittedParams, TrainingData, persist_table
from trendlens.session import new_run_folder
from trendlens.sources import publish
from trendlens.sources.tables import read_table, read_table_or_empty


class Snapshot:
    """One snapshot build. ``params`` are the bounds and vocabulary fitted by the training
    set on the same input; when absent they are fitted here, and the cleaned facts of the
    training horizon are then written once so both passes read that copy."""

    def __init__(self, spark: SparkSession, base: str, config: FeatureConfig = FeatureConfig(),
                 params: FittedParams | None = None, folder: str | None = None,
                 feed: Feed | None = None):
        self.spark = spark
        self.base = base
        self.config = config
        self.folder = folder or new_run_folder(spark, "snapshot")
        self._params = params
        if feed is None:
            feed = Feed(spark, base, config)
            if params is None:
                feed.persist_facts(self.folder)
        self.feed = feed

    @cached_property
    def params(self) -> FittedParams:
        if self._params is not None:
            return self._params
        return TrainingData(self.spark, self.base, self.config,
                            folder=os.path.join(self.folder, "training"), feed=self.feed).params

    @property
    def latest(self) -> int:
        return self.feed.anchors.clean_max

    def padded(self) -> DataFrame:
        """Recent facts with the zero rows of every key in the whole history (the slice
        only looks back ``snapshot_horizon_days``)."""
        return snapshot.pad_entities(self.feed.recent_facts, self.latest,
                                     channel_keys=self.feed.key_values("channelTitle"),
                                     category_keys=self.feed.key_values("category"))

    @cached_property
    def slice_rows(self) -> DataFrame:
        """Raw features at the latest timestamp, written once (several tables read it)."""
        bound = self.feed.category_day_bound(self.config.snapshot_horizon_days)
        rows = snapshot.latest_slice(self.padded(), self.latest, self.config, bound)
        return persist_table(rows, self.folder, "latest_slice")

    @cached_property
    def imputed(self) -> DataFrame:
        return snapshot.impute_slice(self.slice_rows, self.config)

    def channel_rows(self) -> DataFrame:
        return snapshot.channel_table(self.imputed, self.config)

    def category_rows(self) -> DataFrame:
        return snapshot.category_table(self.imputed, self.config, self.params.bounds,
                                       self.params.vocabulary)

    @cached_property
    def channels(self) -> DataFrame:
        """Channel feature table with its 'unk' fallback row, written once."""
        return persist_table(snapshot.with_fallback(self.channel_rows(), "channelTitle"),
                             self.folder, "channels")

    @cached_property
    def categories(self) -> DataFrame:
        """Category feature table (one-hot as an array) with its 'unk' fallback row, written
        once."""
        table = snapshot.with_fallback(self.category_rows(), "category",
                                       {"category_onehot": len(self.params.vocabulary)})
        return persist_table(table, self.folder, "categories")

    def categories_wide(self) -> DataFrame:
        """Category table with one column per indicator, as it is published."""
        base_cols = [c for c in self.categories.columns if c != "category_onehot"]
        return self.categories.select(
            *base_cols, *encoding.onehot_columns("category_onehot", self.params.vocabulary,
                                                 "category"))

    def long_form(self) -> DataFrame:
        """``entity, key, feature, value`` over both tables, 'unk' rows included."""
        ch = self.channels
        ca = self.categories_wide()
        ch_long = ch.unpivot("channelTitle",
                             [column(c) for c in ch.columns if c != "channelTitle"],
                             "feature", "value")
        ca_long = ca.unpivot("category", [column(c) for c in ca.columns if c != "category"],
                             "feature", "value")
        return (ch_long.select(F.lit("channel").alias("entity"), F.col("channelTitle").alias("key"),
                               "feature", F.col("value").cast("double"))
                .unionByName(ca_long.select(F.lit("category").alias("entity"),
                                            F.col("category").alias("key"), "feature",
                                            F.col("value").cast("double"))))

    def item_lists(self) -> DataFrame:
        return (self.channels.select(F.lit("channel").alias("list"),
                                     F.col("channelTitle").alias("item"))
                .unionByName(self.categories.select(F.lit("category").alias("list"),
                                                    F.col("category").alias("item")))
                .distinct())

    def merged_channel_store(self, store: DataFrame) -> DataFrame:
        return upsert.upsert(store, upsert.stamp(self.channels, self.latest), "channelTitle")

    def merged_category_store(self, store: DataFrame) -> DataFrame:
        return upsert.upsert(store, upsert.stamp(self.categories, self.latest), "category")

    def tables(self, previous: publish.Publication | None = None) -> dict[str, DataFrame]:
        """The feature tables, the item lists, and the stores with this snapshot's rows
        merged in by key. The stores are those of the ``previous`` publication, brought to
        this run's scaling and vocabulary, or else the input tables."""
        if previous is None:
            channel_store = read_table_or_empty(self.spark, self.base, "channel_store",
                                                "channelTitle string")
            category_store = read_table_or_empty(self.spark, self.base, "category_store",
                                                 "category string")
        else:
            channel_store = previous.read(self.spark, "channel_store")
            category_store = upsert.rescaled_categories(
                previous.read(self.spark, "category_store"),
                FittedParams.from_frame(previous.read(self.spark, "fitted_params")), self.params)
        return {
            "channel_features": self.channels,
            "category_features": self.categories_wide(),
            "channel_list": self.channels.select("channelTitle").distinct(),
            "category_list": self.categories.select("category").distinct(),
            "channel_store": self.merged_channel_store(channel_store),
            "category_store": self.merged_category_store(category_store),
        }


# Jobs ----------------------------------------------------------------------------------

def padded_facts(spark: SparkSession, base: str,
                 config: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Cleaned facts, whole history, plus a zero observation at the latest timestamp per
    key ever seen."""
    feed = Feed(spark, base, config)
    return snapshot.pad_entities(feed.facts, feed.anchors.clean_max,
                                 channel_keys=feed.key_values("channelTitle"),
                                 category_keys=feed.key_values("category"))


def latest_feature_slice(spark: SparkSession, base: str,
                         config: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Raw rolling features of the rows at exactly the latest timestamp."""
    return Snapshot(spark, base, config).slice_rows


def current_entity_tables(spark: SparkSession, base: str,
                          config: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Current channel and category features (transformed as in training), with their 'unk'
    rows, in one table without the entity prefix."""
    snap = Snapshot(spark, base, config)
    names = [name for n in config.window_days
             for name in (f"trending_videos_last_{n}D", f"avg_n_views_{n}D",
                          f"avg_n_comments_{n}D", f"view_like_ratio_{n}D")]
    ch = snap.channels
    ca = snap.categories
    ch_cols = [c for c in ch.columns if c != "channelTitle"]
    ca_cols = [c for c in ca.columns if c not in ("category", "category_onehot")]
    return (ch.select(F.lit("channel").alias("entity"), F.col("channelTitle").alias("key"),
                      *[F.col(c).alias(nm) for c, nm in zip(ch_cols, names, strict=True)])
            .unionByName(ca.select(F.lit("category").alias("entity"),
                                   F.col("category").alias("key"),
                                   *[F.col(c).alias(nm)
                                     for c, nm in zip(ca_cols, names, strict=True)])))


def fallback_rows(spark: SparkSession, base: str,
                  config: FeatureConfig = FeatureConfig()) -> DataFrame:
    """The 'unk' row of each table in long form: the mean of each feature over real keys."""
    snap = Snapshot(spark, base, config)
    long = snap.long_form()
    return long.where(F.col("key") == F.lit(UNKNOWN)).select("entity", "feature", "value")


def feature_snapshot(spark: SparkSession, base: str,
                     config: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Build and publish the feature snapshot; return both tables in long form."""
    snap = Snapshot(spark, base, config)
    publish.publish_all(snap.tables(), os.path.join(snap.folder, "published"))
    return snap.long_form()


def item_lists(spark: SparkSession, base: str,
               config: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Channels and categories a user can choose from, 'unk' included; also written."""
    snap = Snapshot(spark, base, config)
    publish.publish_all({
        "channel_list": snap.channels.select("channelTitle").distinct(),
        "category_list": snap.categories.select("category").distinct(),
    }, os.path.join(snap.folder, "published"))
    return snap.item_lists()


def channel_features_decimal(spark: SparkSession, base: str,
                             config: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Channel features stored as decimal(38,18) and read back as doubles."""
    ch = Snapshot(spark, base, config).channels
    long = ch.unpivot("channelTitle", [c for c in ch.columns if c != "channelTitle"],
                      "feature", "value")
    stored, restored = to_decimal_and_back(F.col("value"))
    return long.select("channelTitle", "feature", "value", stored.alias("stored"),
                       restored.alias("restored"))


def upserted_channel_store(spark: SparkSession, base: str,
                           config: FeatureConfig = FeatureConfig()) -> DataFrame:
    """The published channel store with the snapshot's rows merged in by key."""
    snap = Snapshot(spark, base, config)
    merged = snap.merged_channel_store(read_table(spark, base, "channel_store"))
    path = publish.publish(merged, os.path.join(snap.folder, "published"), "channel_store")
    return spark.read.parquet(path)


def upserted_category_store(spark: SparkSession, base: str,
                            config: FeatureConfig = FeatureConfig()) -> DataFrame:
    """The published category store with the snapshot's rows merged in by key."""
    snap = Snapshot(spark, base, config)
    merged = snap.merged_category_store(read_table(spark, base, "category_store"))
    path = publish.publish(merged, os.path.join(snap.folder, "published"), "category_store")
    return spark.read.parquet(path)


# DuckDB SQL stating what each job returns, over the input tables as views ----------


CHANNEL_FEATURES = ["channel_trending_videos_last_7D", "log_channel_avg_n_views_7D",
             "log_channel_avg_n_comments_7D", "log_channel_view_like_ratio_7D"]
CATEGORY_FEATURES = ["category_trending_videos_last_7D", "category_avg_n_views_7D",
             "category_avg_n_comments_7D", "category_view_like_ratio_7D"]
_SLICE_SIX = training_plan.SIX_COLUMNS


def snapshot_cte() -> str:
    """Training CTEs (for bounds and vocabulary) followed by the snapshot CTEs."""
    means = ", ".join(f"avg({c}) FILTER (WHERE isfinite({c})) AS {c}" for c in _SLICE_SIX)
    fixed = ", ".join(f"CASE WHEN isfinite(s.{c}) THEN s.{c} ELSE m.{c} END AS {c}"
                      for c in _SLICE_SIX)
    rows = training_plan.imputed_cte() + """,
latest AS (SELECT max(trending_ts) AS l FROM clean),
padded AS (
  SELECT channelTitle, trending_ts, category, likes, comment_count, view_count,
         false AS is_pad FROM clean
  UNION ALL
  SELECT c.channelTitle, latest.l, 'unk', 0, 0, 0, true
  FROM (SELECT DISTINCT channelTitle FROM clean) AS c, latest
  UNION ALL
  SELECT 'unk', latest.l, k.category, 0, 0, 0, true
  FROM (SELECT DISTINCT category FROM clean) AS k, latest
),
recent AS (SELECT * FROM padded WHERE trending_ts >= (SELECT l FROM latest) - INTERVAL 8 DAY)"""
    return featured_sql(rows, prefix="s", out="s_featured", rows="recent") + f""",
slice AS (SELECT * FROM s_featured WHERE trending_ts = (SELECT l FROM latest)),
slice_means AS (SELECT {means} FROM slice),
slice_imputed AS (
  SELECT s.channelTitle, s.category, s.category_trending_videos_last_7D,
         s.channel_trending_videos_last_7D, {fixed}
  FROM slice AS s, slice_means AS m
),
ch_table AS (
  SELECT DISTINCT channelTitle,
         CAST(channel_trending_videos_last_7D AS DOUBLE) AS channel_trending_videos_last_7D,
         ln(channel_avg_n_views_7D + 1) AS log_channel_avg_n_views_7D,
         ln(channel_avg_n_comments_7D + 1) AS log_channel_avg_n_comments_7D,
         ln(channel_view_like_ratio_7D + 1) AS log_channel_view_like_ratio_7D
  FROM slice_imputed WHERE channelTitle <> 'unk'
),
ca_table AS (
  SELECT DISTINCT i.category,
         CAST(i.category_trending_videos_last_7D AS DOUBLE) AS category_trending_videos_last_7D,
         CASE WHEN b.hi = b.lo THEN i.category_avg_n_views_7D - b.lo
              ELSE (i.category_avg_n_views_7D - b.lo) / (b.hi - b.lo) END
           AS category_avg_n_views_7D,
         i.category_avg_n_comments_7D, i.category_view_like_ratio_7D
  FROM slice_imputed AS i, bounds AS b WHERE i.category <> 'unk'
),
ca_onehot AS (
  SELECT c.category, v.position, v.indicator,
         CASE WHEN v.category = c.category THEN 1.0 ELSE 0.0 END AS value
  FROM ca_table AS c, vocab AS v
),
ch_full AS (
  SELECT * FROM ch_table
  UNION ALL
  SELECT 'unk', {", ".join(f"avg({c})" for c in CHANNEL_FEATURES)} FROM ch_table
),
ca_scalar AS (
  SELECT * FROM ca_table
  UNION ALL
  SELECT 'unk', {", ".join(f"avg({c})" for c in CATEGORY_FEATURES)} FROM ca_table
),
ca_onehot_full AS (
  SELECT category, position, indicator, value FROM ca_onehot
  UNION ALL
  SELECT 'unk', position, indicator, avg(value) FROM ca_onehot GROUP BY position, indicator
),
ca_arrays AS (
  SELECT category, list(value ORDER BY position)::DOUBLE[] AS category_onehot
  FROM ca_onehot_full GROUP BY category
),
ca_full AS (
  SELECT s.*, coalesce(a.category_onehot, []::DOUBLE[]) AS category_onehot
  FROM ca_scalar AS s LEFT JOIN ca_arrays AS a ON s.category = a.category
),
long_form AS (
  SELECT 'channel' AS entity, channelTitle AS key, feature, value
  FROM (UNPIVOT ch_full ON {", ".join(CHANNEL_FEATURES)} INTO NAME feature VALUE value) AS u
  UNION ALL
  SELECT 'category', category, feature, value
  FROM (UNPIVOT ca_scalar ON {", ".join(CATEGORY_FEATURES)} INTO NAME feature VALUE value) AS u
  UNION ALL
  SELECT 'category', category, indicator, value FROM ca_onehot_full
)"""


PADDED_FACTS_SQL = "WITH " + snapshot_cte() + " SELECT * FROM padded"

LATEST_SLICE_SQL = "WITH " + snapshot_cte() + """
SELECT channelTitle, category, is_pad, category_trending_videos_last_7D,
       category_avg_n_views_7D, category_avg_n_comments_7D, category_view_like_ratio_7D,
       channel_trending_videos_last_7D, channel_avg_n_views_7D, channel_avg_n_comments_7D,
       channel_view_like_ratio_7D
FROM slice"""

CURRENT_ENTITY_TABLES_SQL = "WITH " + snapshot_cte() + """
SELECT 'channel' AS entity, channelTitle AS key,
       channel_trending_videos_last_7D AS trending_videos_last_7D,
       log_channel_avg_n_views_7D AS avg_n_views_7D,
       log_channel_avg_n_comments_7D AS avg_n_comments_7D,
       log_channel_view_like_ratio_7D AS view_like_ratio_7D
FROM ch_full
UNION ALL
SELECT 'category', category, category_trending_videos_last_7D, category_avg_n_views_7D,
       category_avg_n_comments_7D, category_view_like_ratio_7D
FROM ca_scalar"""

FALLBACK_ROWS_SQL = "WITH " + snapshot_cte() + """
SELECT entity, feature, value FROM long_form WHERE key = 'unk'"""

FEATURE_SNAPSHOT_SQL = "WITH " + snapshot_cte() + " SELECT * FROM long_form"

ITEM_LISTS_SQL = "WITH " + snapshot_cte() + """
SELECT 'channel' AS list, channelTitle AS item FROM ch_full
UNION SELECT 'category', category FROM ca_full"""

CHANNEL_FEATURES_DECIMAL_SQL = "WITH " + snapshot_cte() + """
SELECT key AS channelTitle, feature, value, CAST(value AS DECIMAL(38, 18)) AS stored,
       CAST(CAST(value AS DECIMAL(38, 18)) AS DOUBLE) AS restored
FROM long_form WHERE entity = 'channel'"""

UPSERTED_CHANNEL_STORE_SQL = "WITH " + snapshot_cte() + """
SELECT ch_full.*, latest.l AS updated_at FROM ch_full, latest
UNION ALL
SELECT channelTitle, channel_trending_videos_last_7D, log_channel_avg_n_views_7D,
       log_channel_avg_n_comments_7D, log_channel_view_like_ratio_7D,
       timezone('UTC', updated_at)
FROM channel_store WHERE channelTitle NOT IN (SELECT channelTitle FROM ch_full)"""

UPSERTED_CATEGORY_STORE_SQL = "WITH " + snapshot_cte() + """
SELECT ca_full.*, latest.l AS updated_at FROM ca_full, latest
UNION ALL
SELECT category, category_trending_videos_last_7D, category_avg_n_views_7D,
       category_avg_n_comments_7D, category_view_like_ratio_7D, NULL,
       timezone('UTC', updated_at)
FROM category_store WHERE category NOT IN (SELECT category FROM ca_full)"""

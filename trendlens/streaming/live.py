"""Daily totals, trailing-window features and known keys, kept current as feed rows arrive.

The tables are Parquet folders for single days under one root. Each micro-batch reads the facts
stored for its own days to drop repeats, adds the new facts, and writes the features of the days
they change: their own and those whose window reaches back to them. Other days keep their files.
A log entry, written last, puts the new folders in place of the old ones, so readers see whole
batches, and a batch that is repeated after a failure is neither lost nor counted twice. There
is no state store and no watermark: a row may be late by any time.

Every batch adds files, so run it a few times a day rather than every few seconds.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendlens.config import FeatureConfig
from trendlens.operators.cleaning import (FACT_COLUMNS, drop_incomplete, fill_unknown,
                                          join_dimension)
from trendlens.operators.rolling import (ENTITY_KEYS, MEASURES, daily_totals, rolling_ratios,
                                         rolling_totals, with_day)
from trendlens.session import path_exists

FACTS = ("channelTitle string, trending_ts timestamp, category string, likes bigint, "
         "comment_count bigint, view_count bigint, arrived timestamp, day_num int")
TOTALS = ["n_rows", *(f"{m}_sum" for m in MEASURES)]
_LOG = "_batches"


class LiveFeatures:
    """The maintained tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, config: FeatureConfig = FeatureConfig()):
        self.spark = spark
        self.root = root
        self.config = config

    # Stored folders ------------------------------------------------------------------

    def _log(self) -> DataFrame:
        schema = "batch bigint, table string, day_num int, path string"
        path = os.path.join(self.root, _LOG)
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def _read(self, paths: list[str], schema: str | StructType) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _stored_facts(self, days: list[int]) -> DataFrame:
        parts = self._log().where((F.col("table") == "facts") & F.col("day_num").isin(days))
        return self._read([r["path"] for r in parts.select("path").collect()], FACTS)

    def _feature_paths(self) -> dict[int, str]:
        """The newest folder of every stored day."""
        newest = self._log().where("table = 'features'").groupBy("day_num").agg(
            F.max_by("path", "batch").alias("path"))
        return {r["day_num"]: r["path"] for r in newest.collect()}

    def _feature_schema(self) -> str:
        n = self.config.longest_window
        return ("entity string, key string, day_num int, "
                + "".join(f"{c} bigint, " for c in TOTALS)
                + f"trending_videos_{n}D bigint, avg_n_views_{n}D double, "
                  f"avg_n_comments_{n}D double, view_like_ratio_{n}D double, changed_at timestamp")

    def features(self) -> DataFrame:
        """One row per entity (channel or category), key and UTC day with facts: the day's
        totals, the trailing-window features, and when the totals last changed."""
        rows = self._read(list(self._feature_paths().values()), self._feature_schema())
        return rows.withColumn("day_num", F.date_from_unix_date("day_num")).withColumnRenamed(
            "day_num", "day")

    def keys(self) -> DataFrame:
        """Every channel and category ever seen: entity, key."""
        paths = [r["path"] for r in self._log().where("table = 'keys'").select("path").collect()]
        return self._read(paths, "entity string, key string")

    # Updates -------------------------------------------------------------------------

    def add(self, feed: DataFrame, dimension: DataFrame, batch: int) -> None:
        """Take in feed rows that follow all earlier ones in ``ingested_at``. A ``batch``
        number that is stored already changes nothing."""
        if self._log().where(F.col("batch") == batch).limit(1).count():
            return
        folder = os.path.join(self.root, "data", f"batch={batch:010d}-{uuid.uuid4().hex[:8]}")
        joined = join_dimension(feed, dimension, self.config, keep=("ingested_at",))
        # Repeats are combined within tasks first, so a row that arrives often loads none.
        arrived = with_day(drop_incomplete(joined)).groupBy(*FACT_COLUMNS, "day_num").agg(
            F.min("ingested_at").alias("arrived"))
        days = [r[0] for r in with_day(drop_incomplete(joined)).select("day_num").distinct().collect()]
        known = self._stored_facts(days).withColumn("stored", F.lit(True))
        fresh = (arrived.withColumn("stored", F.lit(False)).unionByName(known)
                 .groupBy(*FACT_COLUMNS, "day_num")
                 .agg(F.min("arrived").alias("arrived"), F.max("stored").alias("stored"))
                 .where(~F.col("stored")).drop("stored"))
        facts = os.path.join(folder, "facts")
        self._write_days(fresh, facts)
        changed = sorted(r[0] for r in self._read([facts], FACTS).select("day_num").distinct().collect())
        entries = [(batch, "facts", day, f"{facts}/part_day={day}") for day in changed]
        if changed:
            new = fill_unknown(self._read([facts], FACTS))
            entries += self._update_features(new, changed, batch, os.path.join(folder, "features"))
            entries += self._update_keys(new, batch, os.path.join(folder, "keys"))
        self.spark.createDataFrame(entries or [(batch, "none", None, None)],
                                   "batch bigint, table string, day_num int, path string") \
            .coalesce(1).write.mode("append").parquet(os.path.join(self.root, _LOG))

    @staticmethod
    def _write_days(rows: DataFrame, path: str) -> None:
        rows.withColumn("part_day", F.col("day_num")).repartition("part_day").write.partitionBy(
            "part_day").parquet(path)

    def _update_features(self, new: DataFrame, changed: list[int], batch: int,
                         path: str) -> list[tuple]:
        """Write the features of all days whose window holds a changed day."""
        reach, stored = self.config.longest_window - 1, self._feature_paths()
        affected = sorted({day + i for day in changed for i in range(reach + 1)}
                          & {*stored, *changed})
        needed = {day - i for day in affected for i in range(reach + 1)} & stored.keys()
        totals = ["entity", "key", "day_num", *TOTALS, "changed_at"]
        parts = [self._read([stored[day] for day in sorted(needed)], self._feature_schema())
                 .select(totals)]
        for entity, key in ENTITY_KEYS.items():
            latest = new.groupBy(key, "day_num").agg(F.max("arrived").alias("changed_at"))
            parts.append(daily_totals(new, key).join(latest, [key, "day_num"]).select(
                F.lit(entity).alias("entity"), F.col(key).alias("key"), *totals[2:]))
        merged = parts[0].unionByName(parts[1]).unionByName(parts[2]).groupBy(*totals[:3]).agg(
            *[F.sum(c).alias(c) for c in TOTALS], F.max("changed_at").alias("changed_at"))
        merged = merged.withColumn("id", F.struct("entity", "key"))
        n, config = self.config.longest_window, self.config
        ratios = rolling_ratios(rolling_totals(merged, "id", "channel", config), "id", "channel", config)
        ratios = ratios.select(
            "id", "day_num", F.col(config.count_col("channel", n)).alias(f"trending_videos_{n}D"),
            F.col(config.avg_views_col("channel", n)).alias(f"avg_n_views_{n}D"),
            F.col(config.avg_comments_col("channel", n)).alias(f"avg_n_comments_{n}D"),
            F.col(config.ratio_col("channel", n)).alias(f"view_like_ratio_{n}D"))
        rows = merged.join(ratios, ["id", "day_num"]).drop("id")
        self._write_days(rows.where(F.col("day_num").isin(affected)), path)
        return [(batch, "features", day, f"{path}/part_day={day}") for day in affected]

    def _update_keys(self, new: DataFrame, batch: int, path: str) -> list[tuple]:
        """Add the keys of new facts that were never seen before."""
        found = [new.select(F.lit(entity).alias("entity"), F.col(key).alias("key"))
                 for entity, key in ENTITY_KEYS.items()]
        unseen = found[0].unionByName(found[1]).distinct().join(
            self.keys(), ["entity", "key"], "left_anti")
        unseen.write.parquet(path)
        return [(batch, "keys", None, path)]


def update_features_once(spark: SparkSession, source: str, schema: StructType,
                         dimension: DataFrame, root: str, config: FeatureConfig = FeatureConfig(),
                         files_per_batch: int = 1000) -> LiveFeatures:
    """Take in every feed file that has arrived in ``source`` since the last run and stop.

    The stream's checkpoint lies under ``root`` with the tables, so both go on together.
    Categories have the titles of ``dimension``; facts stored earlier keep theirs.
    """
    live = LiveFeatures(spark, root, config)
    feed = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source))
    query = (feed.writeStream.foreachBatch(lambda rows, batch: live.add(rows, dimension, batch))
             .option("checkpointLocation", os.path.join(root, "_checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return live

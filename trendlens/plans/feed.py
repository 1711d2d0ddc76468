"""Shared loading of the trending feed and its category dimension."""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.config import UNKNOWN, FeatureConfig
from trendlens.operators.cleaning import (Anchors, clean_facts, compute_anchors, join_dimension,
                                          since, ts_literal)
from trendlens.sources.categories import category_dimension
from trendlens.sources.files import read_categories, read_feed
from trendlens.sources.validate import (CATEGORY_DOC_REQUIRED, TRENDING_REQUIRED,
                                        require_columns)


@dataclass
class Feed:
    """The trending feed and category documents of one input folder, as tables or as the raw
    files ``trending.csv`` and ``categories.json``.

    Columns are checked on the schemas before any row is read. Frames are lazy; only the
    anchors are an action, and it reads just the date, category and view columns. With
    ``until`` (UTC epoch microseconds), only what had arrived before that instant counts.
    """

    spark: SparkSession
    base: str
    config: FeatureConfig = FeatureConfig()
    until: int | None = None

    def _arrived(self, df: DataFrame, column: str) -> DataFrame:
        return df if self.until is None else df.where(F.col(column) < ts_literal(self.until))

    @cached_property
    def trending(self) -> DataFrame:
        return self._arrived(require_columns(read_feed(self.spark, self.base), TRENDING_REQUIRED,
                                             "trending"), "ingested_at")

    @cached_property
    def category_docs(self) -> DataFrame:
        return self._arrived(require_columns(read_categories(self.spark, self.base),
                                             CATEGORY_DOC_REQUIRED, "category_docs"), "fetched_at")

    @cached_property
    def dimension(self) -> DataFrame:
        return category_dimension(self.category_docs)

    @cached_property
    def dimension_rows(self) -> int:
        return self.dimension.count()

    @cached_property
    def joined(self) -> DataFrame:
        return join_dimension(self.trending, self.dimension, self.config, self.dimension_rows)

    @cached_property
    def facts(self) -> DataFrame:
        return clean_facts(self.joined)

    @cached_property
    def anchors(self) -> Anchors:
        return compute_anchors(self.joined)

    def key_values(self, key: str) -> DataFrame:
        """Distinct values of a fact key (``channelTitle`` or ``category``) over the whole
        cleaned history. Deduplicating facts never changes which keys occur, so this reads
        the joined rows directly: one grouped aggregate with partial combining, and no
        shuffle of whole fact tuples."""
        usable = self.joined.where(F.col("view_count").isNotNull()
                                   & F.col("trending_ts").isNotNull())
        return usable.select(F.coalesce(F.col(key), F.lit(UNKNOWN)).alias(key)).distinct()

    @property
    def recent_facts(self) -> DataFrame:
        """Cleaned facts for jobs that look back at most the training or snapshot horizon:
        the written copy when :meth:`persist_facts` ran, else the lazy full history (the
        jobs apply their own cutoffs either way)."""
        return self.__dict__.get("_recent", self.facts)

    def persist_facts(self, folder: str) -> "Feed":
        """Write the cleaned facts inside the longer of the training and snapshot horizons
        once under ``folder``, and serve :attr:`recent_facts` from that copy.

        The full history is still read (lazily, two columns) where only its distinct keys
        are needed, so a long history costs one light aggregate instead of a full copy.
        """
        anchors = self.anchors
        _ = self.dimension_rows
        starts = [s for s in (anchors.horizon_start(self.config),
                              anchors.snapshot_start(self.config)) if s is not None]
        recent = since(self.facts, min(starts)) if starts else self.facts
        path = os.path.join(folder, "recent_facts")
        recent.write.mode("errorifexists").parquet(path)
        self.__dict__["_recent"] = self.spark.read.parquet(path)
        return self

    def category_day_bound(self, days: int) -> int:
        """Upper bound on (category, day) rows over ``days`` days: every dimension title
        plus 'unk', on every day."""
        return (self.dimension_rows + 1) * (days + 1)

    def history_days(self) -> int:
        """Days spanned by the whole joined history (taken from the anchors aggregate)."""
        return self.anchors.history_days()

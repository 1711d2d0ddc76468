"""Training and validation sets: horizon, features, time split, imputation, scaling and
one-hot encoding, plus the fitted parameters later jobs reuse.

The featured, split rows are written once to the run folder (cutting the lineage of the
read, parse, join, deduplication and window stages); statistics, bounds and vocabulary are
then small aggregates over that table, and every output is a projection of it.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.config import FeatureConfig
from trendlens.operators import cleaning, encoding, imputation, rolling, scaling
from trendlens.plans.facts import CLEAN_CTE, featured_sql
from trendlens.plans.feed import Feed
from trendlens.session import new_run_folder

SPLITS = ("train", "validation")


def temporal_split_frame(feed: Feed) -> DataFrame:
    """Horizon facts with rolling features (computed on the horizon rows only), trimmed to
    both splits and labelled by time; non-finite features kept."""
    config = feed.config
    anchors = feed.anchors
    horizon = cleaning.trailing_horizon(feed.recent_facts, anchors, config)
    featured = rolling.rolling_features(
        horizon, config, category_rows_bound=feed.category_day_bound(config.horizon_days))
    return labelled_splits(feed, featured)


def labelled_splits(feed: Feed, rows: DataFrame) -> DataFrame:
    """Rows of both splits, labelled by time."""
    config, anchors = feed.config, feed.anchors
    kept = cleaning.since(rows, anchors.train_start(config))
    start = anchors.validation_start(config)
    label = (F.when(F.col("trending_ts") >= cleaning.ts_literal(start), F.lit("validation"))
             .otherwise(F.lit("train"))) if start is not None else F.lit("train")
    return kept.select(label.alias("split"), *[c for c in kept.columns])


def persist_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as Parquet under ``folder`` and read it back, cutting its lineage."""
    path = os.path.join(folder, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


@dataclass(frozen=True)
class FittedParams:
    """What the training sets were transformed with: min-max bounds per column and the
    one-hot vocabulary, in position order."""

    bounds: dict[str, tuple[float, float]]
    vocabulary: list[str]
    onehot_column: str = "category"

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = []
        for col, (lo, hi) in self.bounds.items():
            rows += [("minmax", col, 0, None, float(lo)), ("minmax", col, 1, None, float(hi))]
        rows += [("onehot", self.onehot_column, i, v, None) for i, v in enumerate(self.vocabulary)]
        return spark.createDataFrame(
            rows, "kind string, column string, position int, level string, value double")

    @staticmethod
    def from_frame(df: DataFrame) -> "FittedParams":
        """Read back a stored parameter table (a few rows)."""
        rows = df.collect()
        bounds: dict[str, list[float]] = {}
        vocab: list[tuple[int, str]] = []
        onehot_column = "category"
        for r in rows:
            if r["kind"] == "minmax":
                bounds.setdefault(r["column"], [0.0, 0.0])[r["position"]] = r["value"]
            elif r["kind"] == "onehot":
                vocab.append((r["position"], r["level"]))
                onehot_column = r["column"]
        return FittedParams({k: (v[0], v[1]) for k, v in bounds.items()},
                            [v for _, v in sorted(vocab)], onehot_column)


class TrainingData:
    """One training-set build over an input folder."""

    def __init__(self, spark: SparkSession, base: str, config: FeatureConfig = FeatureConfig(),
                 folder: str | None = None, feed: Feed | None = None):
        self.spark = spark
        self.config = config
        self.feed = feed or Feed(spark, base, config)
        self.folder = folder or new_run_folder(spark, "training")
        self._written: dict[str, str] | None = None

    # Fitting -------------------------------------------------------------------------

    @cached_property
    def split_rows(self) -> DataFrame:
        """Featured horizon rows with their split, written once."""
        return persist_table(temporal_split_frame(self.feed), self.folder, "split_rows")

    @cached_property
    def stats_frame(self) -> DataFrame:
        return imputation.finite_stats(self.split_rows, self.config.ratio_features(), "split")

    @cached_property
    def _stats_and_levels(self) -> tuple[dict, list[str]]:
        """Column statistics per split and the training categories, from one aggregate.

        Categories are dimension titles or 'unk', so the collected set is bounded by the
        dimension, which was size-checked when it was joined.
        """
        stats_df = imputation.finite_stats(
            self.split_rows, self.config.ratio_features(), "split",
            extra=[F.collect_set(F.when(F.col("split") == "train", F.col("category")))
                   .alias("levels")])
        rows = stats_df.collect()
        levels = sorted({v for r in rows for v in (r["levels"] or [])})
        return imputation.collect_stats_rows(rows, "split"), levels

    @cached_property
    def stats(self) -> dict:
        return self._stats_and_levels[0]

    @cached_property
    def imputation_fit(self) -> imputation.ImputationFit:
        return self._fit()

    def _fit(self, need_basis: bool = True) -> imputation.ImputationFit:
        stats = self.stats
        if self.config.impute_with_train_stats:
            stats = {**stats, **{("validation", c): stats[("train", c)]
                                 for c in self.config.ratio_features() if ("train", c) in stats}}
        return imputation.fit_imputation(stats, self.config.ratio_features(), SPLITS,
                                         need_basis=need_basis)

    @cached_property
    def vocabulary(self) -> list[str]:
        levels = self._stats_and_levels[1]
        return encoding.vocabulary_from_levels(levels, "category")

    @cached_property
    def params(self) -> FittedParams:
        bounds = {c: imputation.imputed_bounds(self.stats, self.imputation_fit, c, "train")
                  for c in self.config.minmax_columns()}
        return FittedParams(bounds, self.vocabulary)

    # Stages --------------------------------------------------------------------------

    def nan_filled(self) -> DataFrame:
        return imputation.fill_nan(self.split_rows, self._fit(need_basis=False))

    def imputed(self) -> DataFrame:
        return imputation.replace_non_finite(self.split_rows, self.imputation_fit)

    def logged(self) -> DataFrame:
        return scaling.log_scale(self.imputed(), self.config.log_columns())

    def scaled(self) -> DataFrame:
        cols = {c: scaling.minmax_expr(F.col(c), *self.params.bounds[c])
                for c in self.config.minmax_columns()}
        return self.logged().withColumns(cols)

    def encoded(self) -> DataFrame:
        """The training set: identity columns, written features, label, one-hot array."""
        scaled = self.scaled()
        onehot = encoding.onehot_array(F.col("category"), self.params.vocabulary)
        return scaled.select("split", "channelTitle", "trending_ts",
                             *self.config.written_feature_columns(), "log_view_count",
                             onehot.alias("category_onehot"))

    def baseline_rows(self) -> DataFrame:
        """The label with its keys. No feature is needed, so unless the featured rows are
        written already, they come straight from the facts."""
        if "split_rows" in self.__dict__:
            rows = self.split_rows
        else:
            rows = labelled_splits(self.feed, cleaning.trailing_horizon(
                self.feed.recent_facts, self.feed.anchors, self.config))
        return scaling.log_scale(rows, ["view_count"]).select(
            "split", "channelTitle", "category", "log_view_count")

    @cached_property
    def baseline_sets(self) -> str:
        """Common folder of the baseline sets, one for each split, written on first use."""
        path = os.path.join(self.folder, "baseline_sets")
        self.baseline_rows().write.mode("errorifexists").partitionBy("split").parquet(path)
        return path

    # Writing -------------------------------------------------------------------------

    def written_columns(self) -> list[Column]:
        return [*[F.col(c) for c in self.config.written_feature_columns()],
                F.col("log_view_count"),
                *encoding.onehot_columns("category_onehot", self.params.vocabulary, "category")]

    def written_paths(self) -> dict[str, str]:
        """Paths of the written sets, writing them on first use."""
        if self._written is None:
            self._written = self.write()
        return self._written

    def write(self) -> dict[str, str]:
        """Write train and validation sets (written columns only), the baseline sets and the
        fitted parameters; returns their paths."""
        sets = os.path.join(self.folder, "sets")
        (self.encoded().select("split", *self.written_columns())
         .write.mode("errorifexists").partitionBy("split").parquet(sets))
        baseline_sets = self.baseline_sets
        paths = {}
        for split in SPLITS:
            paths[split] = os.path.join(sets, f"split={split}")
            paths[f"{split}_baseline"] = os.path.join(baseline_sets, f"split={split}")
        paths["fitted_params"] = os.path.join(self.folder, "fitted_params")
        self.params.to_frame(self.spark).write.mode("errorifexists").parquet(paths["fitted_params"])
        self._written = paths
        return paths


# Jobs ----------------------------------------------------------------------------------

def _ident() -> list[str]:
    return ["split", "channelTitle", "trending_ts", "category"]


def _six(config: FeatureConfig) -> list[str]:
    n = config.longest_window
    return [config.avg_views_col("channel", n), config.avg_comments_col("channel", n),
            config.ratio_col("channel", n), config.avg_views_col("category", n),
            config.avg_comments_col("category", n), config.ratio_col("category", n)]


def split_rows(spark: SparkSession, base: str, config: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Featured horizon rows labelled train or validation by time; raw features."""
    td = TrainingData(spark, base, config)
    return td.split_rows.select(*_ident(), "view_count", *config.entity_features("category"),
                                *config.entity_features("channel"))


def split_column_means(spark: SparkSession, base: str,
                       config: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Per split and average or ratio column: finite count and mean, infinities, NaN."""
    td = TrainingData(spark, base, config)
    return td.stats_frame.select(
        "split", "column", "n_finite", "finite_mean",
        (F.col("n_pos_inf") + F.col("n_neg_inf")).alias("n_inf"), "n_nan")


def nan_imputed_rows(spark: SparkSession, base: str,
                     config: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Rows with NaN features replaced by their split's non-NaN mean (possibly infinite)."""
    td = TrainingData(spark, base, config)
    return td.nan_filled().select(*_ident(), *_six(config))


def imputed_rows(spark: SparkSession, base: str,
                 config: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Rows with every NaN and infinity imputed; no non-finite value remains."""
    td = TrainingData(spark, base, config)
    return td.imputed().select(*_ident(), *_six(config))


def log_scaled_rows(spark: SparkSession, base: str,
                    config: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Imputed rows with channel averages, channel ratio and views as ln(x + 1)."""
    td = TrainingData(spark, base, config)
    logged = [f"log_{c}" for c in config.log_columns()]
    return td.logged().select(*_ident(), *logged)


def minmax_bounds_table(spark: SparkSession, base: str,
                        config: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Training min and max of each min-max scaled column."""
    td = TrainingData(spark, base, config)
    rows = [(c, float(lo), float(hi)) for c, (lo, hi) in td.params.bounds.items()]
    return spark.createDataFrame(rows, "column string, lo double, hi double")


def minmax_scaled_rows(spark: SparkSession, base: str,
                       config: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Raw and scaled category average views of both splits, with training bounds."""
    td = TrainingData(spark, base, config)
    col = config.minmax_columns()[-1]
    lo, hi = td.params.bounds[col]
    return td.imputed().select(*_ident(), F.col(col).alias("raw"),
                               scaling.minmax_expr(F.col(col), lo, hi).alias("scaled"))


def category_vocabulary(spark: SparkSession, base: str,
                        config: FeatureConfig = FeatureConfig()) -> DataFrame:
    """The sorted training vocabulary with positions and indicator names."""
    td = TrainingData(spark, base, config)
    vocab = td.vocabulary
    names = encoding.indicator_names(vocab, "category")
    return spark.createDataFrame([(i, v, n) for i, (v, n) in enumerate(zip(vocab, names))],
                                 "position int, category string, indicator string")


def onehot_rows(spark: SparkSession, base: str,
                config: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Each split row's category as an indicator array over the training vocabulary."""
    td = TrainingData(spark, base, config)
    return td.split_rows.select(*_ident(), encoding.onehot_array(F.col("category"), td.vocabulary)
                                .alias("category_onehot"))


def fitted_params_table(spark: SparkSession, base: str,
                        config: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Write the training sets with their min-max bounds and vocabulary, and read back the
    latter as the snapshot and scoring jobs do."""
    return spark.read.parquet(TrainingData(spark, base, config).written_paths()["fitted_params"])


def training_set(spark: SparkSession, base: str,
                 config: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Build and write the training and validation sets, baseline sets and fitted
    parameters; return both sets with split, channel and timestamp."""
    td = TrainingData(spark, base, config)
    td.write()
    return td.encoded()


def baseline_rows(spark: SparkSession, base: str,
                  config: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Write split, channel, category and label of both splits as two tables, and read
    them back."""
    return spark.read.parquet(TrainingData(spark, base, config).baseline_sets).select(
        "split", "channelTitle", "category", "log_view_count")


def stacked_splits(spark: SparkSession, base: str,
                   config: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Training and validation rows stacked for the final refit, identity columns dropped."""
    return TrainingData(spark, base, config).encoded().drop("split", "channelTitle", "trending_ts")


# DuckDB SQL stating what each job returns, over the input tables as views ----------


SIX_COLUMNS = ["channel_avg_n_views_7D", "channel_avg_n_comments_7D",
               "channel_view_like_ratio_7D", "category_avg_n_views_7D",
               "category_avg_n_comments_7D", "category_view_like_ratio_7D"]
"""Average and ratio features that imputation covers, in output order."""


def split_cte() -> str:
    rows = CLEAN_CTE + """,
horizon AS (SELECT * FROM clean
            WHERE trending_ts >= (SELECT max(trending_ts) FROM joined) - INTERVAL 178 DAY),
feature_rows AS (SELECT * FROM horizon)"""
    return featured_sql(rows) + """,
anchor AS (SELECT max(trending_ts) AS b FROM horizon),
split_rows AS (
  SELECT CASE WHEN f.trending_ts >= a.b - INTERVAL 21 DAY THEN 'validation' ELSE 'train' END
         AS split, f.*
  FROM featured AS f, anchor AS a
  WHERE f.trending_ts >= a.b - INTERVAL 171 DAY
)"""


def imputed_cte() -> str:
    nan_means = ",\n".join(
        f"avg({c}) FILTER (WHERE NOT isnan({c})) AS {c}" for c in SIX_COLUMNS)
    train_means = ",\n".join(
        f"avg({c}) FILTER (WHERE isfinite({c})) AS {c}" for c in SIX_COLUMNS)
    filled = ",\n".join(
        f"CASE WHEN isnan(s.{c}) THEN coalesce(m.{c}, s.{c}) ELSE s.{c} END AS {c}"
        for c in SIX_COLUMNS)
    replaced = ",\n".join(
        f"CASE WHEN isfinite(n.{c}) THEN n.{c} ELSE t.{c} END AS {c}" for c in SIX_COLUMNS)
    return split_cte() + f""",
split_nan_means AS (SELECT split, {nan_means} FROM split_rows GROUP BY split),
train_finite_means AS (SELECT {train_means} FROM split_rows WHERE split = 'train'),
nan_filled AS (
  SELECT s.split, s.channelTitle, s.trending_ts, s.category, s.view_count,
         s.is_weekday, s.year, s.month,
         s.category_trending_videos_last_7D, s.channel_trending_videos_last_7D, {filled}
  FROM split_rows AS s JOIN split_nan_means AS m ON s.split = m.split
),
replaced AS (
  SELECT n.split, n.channelTitle, n.trending_ts, n.category, n.view_count,
         n.is_weekday, n.year, n.month,
         n.category_trending_videos_last_7D, n.channel_trending_videos_last_7D, {replaced}
  FROM nan_filled AS n, train_finite_means AS t
),
bounds AS (
  SELECT min(category_avg_n_views_7D) AS lo, max(category_avg_n_views_7D) AS hi
  FROM replaced WHERE split = 'train'
),
vocab AS (
  SELECT CAST(row_number() OVER (ORDER BY category) - 1 AS INTEGER) AS position, category,
         'category_' || replace(split_part(category, '_', 1), ' ', '') AS indicator
  FROM (SELECT DISTINCT category FROM split_rows WHERE split = 'train') AS v
),
encoded AS (
  SELECT r.split, r.channelTitle, r.trending_ts, r.is_weekday, r.year, r.month,
         r.category_trending_videos_last_7D,
         CASE WHEN b.hi = b.lo THEN r.category_avg_n_views_7D - b.lo
              ELSE (r.category_avg_n_views_7D - b.lo) / (b.hi - b.lo) END
           AS category_avg_n_views_7D,
         r.category_avg_n_comments_7D, r.category_view_like_ratio_7D,
         r.channel_trending_videos_last_7D,
         ln(r.channel_avg_n_views_7D + 1) AS log_channel_avg_n_views_7D,
         ln(r.channel_avg_n_comments_7D + 1) AS log_channel_avg_n_comments_7D,
         ln(r.channel_view_like_ratio_7D + 1) AS log_channel_view_like_ratio_7D,
         ln(r.view_count + 1) AS log_view_count,
         (SELECT list(CASE WHEN v.category = r.category THEN 1.0 ELSE 0.0 END
                      ORDER BY v.position) FROM vocab AS v)::DOUBLE[] AS category_onehot
  FROM replaced AS r, bounds AS b
)"""


_IDENT = "split, channelTitle, trending_ts, category"

SPLIT_ROWS_SQL = "WITH " + split_cte() + f"""
SELECT {_IDENT}, view_count, category_trending_videos_last_7D, category_avg_n_views_7D,
       category_avg_n_comments_7D, category_view_like_ratio_7D,
       channel_trending_videos_last_7D, channel_avg_n_views_7D, channel_avg_n_comments_7D,
       channel_view_like_ratio_7D
FROM split_rows"""

SPLIT_COLUMN_MEANS_SQL = "WITH " + split_cte() + "\n" + "\nUNION ALL\n".join(
    f"""SELECT split, '{c}' AS "column", count(*) FILTER (WHERE isfinite({c})) AS n_finite,
       avg({c}) FILTER (WHERE isfinite({c})) AS finite_mean,
       count(*) FILTER (WHERE isinf({c})) AS n_inf, count(*) FILTER (WHERE isnan({c})) AS n_nan
FROM split_rows GROUP BY split""" for c in SIX_COLUMNS)

NAN_IMPUTED_ROWS_SQL = "WITH " + imputed_cte() + f"""
SELECT {_IDENT}, {', '.join(SIX_COLUMNS)} FROM nan_filled"""

IMPUTED_ROWS_SQL = "WITH " + imputed_cte() + f"""
SELECT {_IDENT}, {', '.join(SIX_COLUMNS)} FROM replaced"""

LOG_SCALED_ROWS_SQL = "WITH " + imputed_cte() + f"""
SELECT {_IDENT}, ln(channel_avg_n_views_7D + 1) AS log_channel_avg_n_views_7D,
       ln(channel_avg_n_comments_7D + 1) AS log_channel_avg_n_comments_7D,
       ln(channel_view_like_ratio_7D + 1) AS log_channel_view_like_ratio_7D,
       ln(view_count + 1) AS log_view_count
FROM replaced"""

MINMAX_BOUNDS_SQL = "WITH " + imputed_cte() + """
SELECT 'category_avg_n_views_7D' AS "column", lo, hi FROM bounds"""

MINMAX_SCALED_ROWS_SQL = "WITH " + imputed_cte() + f"""
SELECT {_IDENT}, r.category_avg_n_views_7D AS raw,
       CASE WHEN b.hi = b.lo THEN r.category_avg_n_views_7D - b.lo
            ELSE (r.category_avg_n_views_7D - b.lo) / (b.hi - b.lo) END AS scaled
FROM replaced AS r, bounds AS b"""

CATEGORY_VOCABULARY_SQL = "WITH " + imputed_cte() + """
SELECT position, category, indicator FROM vocab"""

ONEHOT_ROWS_SQL = "WITH " + imputed_cte() + f"""
SELECT {_IDENT},
       (SELECT list(CASE WHEN v.category = r.category THEN 1.0 ELSE 0.0 END
                    ORDER BY v.position) FROM vocab AS v)::DOUBLE[] AS category_onehot
FROM split_rows AS r"""

FITTED_PARAMS_SQL = "WITH " + imputed_cte() + """
SELECT 'minmax' AS kind, 'category_avg_n_views_7D' AS "column", 0 AS position,
       CAST(NULL AS VARCHAR) AS level, lo AS value FROM bounds
UNION ALL SELECT 'minmax', 'category_avg_n_views_7D', 1, NULL, hi FROM bounds
UNION ALL SELECT 'onehot', 'category', position, category, NULL FROM vocab"""

TRAINING_SET_SQL = "WITH " + imputed_cte() + " SELECT * FROM encoded"

BASELINE_ROWS_SQL = "WITH " + split_cte() + """
SELECT split, channelTitle, category, ln(view_count + 1) AS log_view_count FROM split_rows"""

STACKED_SPLITS_SQL = "WITH " + imputed_cte() + """
SELECT * EXCLUDE (split, channelTitle, trending_ts) FROM encoded"""

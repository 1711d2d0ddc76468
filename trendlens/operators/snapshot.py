"""Current per-entity features for serving.

Every channel and category ever seen gets a zero observation at the latest timestamp, so
dormant keys still get a row; features are computed over the recent padded history and
read off at exactly the latest timestamp. Non-finite values take the slice's finite mean,
and each entity table gets an 'unk' row holding the unweighted mean over its keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.config import UNKNOWN, FeatureConfig
from trendlens.operators import encoding, imputation, rolling, scaling
from trendlens.operators.cleaning import since, ts_literal


def pad_entities(facts: DataFrame, latest_micros: int,
                 channel_keys: DataFrame | None = None,
                 category_keys: DataFrame | None = None) -> DataFrame:
    """All facts (``is_pad`` false) plus one zero row at the latest timestamp per distinct
    channel (category 'unk') and per distinct category (channel 'unk'). The key tables,
    when given, hold the keys of the whole history while ``facts`` may be a recent part."""
    channels = (facts.select("channelTitle").distinct() if channel_keys is None
                else channel_keys)
    categories = (facts.select("category").distinct() if category_keys is None
                  else category_keys)
    ts = ts_literal(latest_micros).alias("trending_ts")
    zeros = [F.lit(0).cast("bigint").alias(c) for c in ("likes", "comment_count", "view_count")]
    real = facts.select("channelTitle", "trending_ts", "category", "likes", "comment_count",
                        "view_count", F.lit(False).alias("is_pad"))
    channel_pads = channels.select(
        "channelTitle", ts, F.lit(UNKNOWN).alias("category"), *zeros, F.lit(True).alias("is_pad"))
    category_pads = categories.select(
        F.lit(UNKNOWN).alias("channelTitle"), ts, "category", *zeros, F.lit(True).alias("is_pad"))
    return real.unionByName(channel_pads).unionByName(category_pads)


def latest_slice(padded: DataFrame, latest_micros: int, config: FeatureConfig,
                 category_rows_bound: int | None = None) -> DataFrame:
    """Rolling features over the padded rows of the last ``snapshot_horizon_days`` days,
    kept only at exactly the latest timestamp. Features stay raw (non-finite included)."""
    start = latest_micros - config.snapshot_horizon_days * 86_400_000_000
    recent = since(padded, start)
    featured = rolling.rolling_features(recent, config, category_rows_bound, keep=("is_pad",))
    return (featured.where(F.col("trending_ts") == ts_literal(latest_micros))
            .select("channelTitle", "category", "is_pad", *config.entity_features("category"),
                    *config.entity_features("channel")))


def impute_slice(slice_rows: DataFrame, config: FeatureConfig) -> DataFrame:
    """Every non-finite average or ratio becomes the mean of its finite values over all
    slice rows (pads included, repeats counted)."""
    cols = config.ratio_features()
    stats = imputation.collect_stats(imputation.finite_stats(slice_rows, cols, None), None)
    fit = imputation.fit_imputation(stats, cols, [None], basis=None, group=None)
    return imputation.replace_non_finite(slice_rows, fit)


def channel_table(imputed: DataFrame, config: FeatureConfig) -> DataFrame:
    """One row per real channel: count and log-scaled averages and ratio, as doubles."""
    logged = set(config.log_columns())
    feats = config.entity_features("channel")
    out = [(f"log_{c}" if c in logged else c,
            scaling.log_scale_expr(F.col(c)) if c in logged else F.col(c).cast("double"))
           for c in feats]
    rows = imputed.where(F.col("channelTitle") != F.lit(UNKNOWN))
    return (rows.select("channelTitle", *[expr.alias(name) for name, expr in out])
            .groupBy("channelTitle").agg(*[F.max(name).alias(name) for name, _ in out]))


def category_table(imputed: DataFrame, config: FeatureConfig,
                   bounds: dict[str, tuple[float, float]], vocabulary: list[str]) -> DataFrame:
    """One row per real category: its features (average views min-max scaled with the
    training bounds) and ``category_onehot`` over the training vocabulary."""
    feats = config.entity_features("category")
    exprs = []
    for c in feats:
        if c in bounds:
            exprs.append(scaling.minmax_expr(F.col(c), *bounds[c]).alias(c))
        else:
            exprs.append(F.col(c).cast("double").alias(c))
    rows = imputed.where(F.col("category") != F.lit(UNKNOWN))
    agg = (rows.select("category", *exprs).groupBy("category")
           .agg(*[F.max(c).alias(c) for c in feats]))
    return agg.withColumn("category_onehot",
                          encoding.onehot_array(F.col("category"), vocabulary))


def fallback_row(table: DataFrame, key: str,
                 array_widths: dict[str, int] | None = None) -> DataFrame:
    """The 'unk' row: the unweighted mean over the table's keys of every feature, in one
    aggregate. Array features of known width are averaged element by element."""
    widths = array_widths or {}
    aggs: list[Column] = []
    for field in table.schema.fields:
        if field.name == key:
            continue
        if field.name in widths:
            elems = [F.avg(F.col(field.name)[i]) for i in range(widths[field.name])]
            arr = F.array(*elems) if elems else F.array().cast("array<double>")
            aggs.append(arr.alias(field.name))
        else:
            aggs.append(F.avg(field.name).alias(field.name))
    return table.agg(*aggs).select(F.lit(UNKNOWN).alias(key),
                                   *[f.name for f in table.schema.fields if f.name != key])


def with_fallback(table: DataFrame, key: str,
                  array_widths: dict[str, int] | None = None) -> DataFrame:
    return table.unionByName(fallback_row(table, key, array_widths))

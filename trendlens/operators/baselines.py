"""Mean-label baselines and their errors.

Group means are a grouped aggregate of the training rows (partial aggregation before the
shuffle, so a hot channel costs one row per task). Validation rows are joined to the
channel and category means in one pass and all three baselines are scored by a single
aggregate; the global mean is one scalar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASELINE_KEYS = {"category": "category", "channel": "channelTitle"}
"""Baseline name to the key column whose training mean it predicts with."""


def group_means(train: DataFrame, key: str, label: str = "log_view_count") -> DataFrame:
    """``key, n_rows, mean_label`` over training rows; keys compare exactly."""
    return train.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"),
                                  F.avg(label).alias("mean_label"))


def global_mean(train: DataFrame, label: str = "log_view_count") -> float | None:
    return train.agg(F.avg(label)).first()[0]


def _metrics(label: Column, prediction: Column, unmatched: Column, name: str) -> list[Column]:
    err = label - prediction
    return [F.avg(F.abs(err)).alias(f"{name}_mae"),
            F.sqrt(F.avg(err * err)).alias(f"{name}_rmse"),
            F.count(F.when(unmatched, 1)).alias(f"{name}_unmatched")]


def baseline_errors(train: DataFrame, valid: DataFrame,
                    label: str = "log_view_count") -> DataFrame:
    """One wide row: ``n_valid`` and, per baseline (global, category, channel), MAE, RMSE and
    the number of validation rows whose key had no training rows (those are predicted with
    the global mean, never skipped)."""
    overall = global_mean(train, label)
    g = F.lit(overall).cast("double")
    scored = valid.select(label, *BASELINE_KEYS.values())
    for name, key in BASELINE_KEYS.items():
        means = group_means(train, key, label).select(
            F.col(key), F.col("mean_label").alias(f"{name}_mean"))
        scored = scored.join(means, key, "left")
    aggs = [F.count(F.lit(1)).alias("n_valid")]
    aggs += _metrics(F.col(label), g, F.lit(False), "global")
    for name in BASELINE_KEYS:
        mean = F.col(f"{name}_mean")
        aggs += _metrics(F.col(label), F.coalesce(mean, g), mean.isNull(), name)
    return scored.agg(*aggs)


def baseline_report(errors: DataFrame) -> DataFrame:
    """The wide error row as three rows: ``baseline, mae, rmse, n_unmatched``."""
    rows = [F.struct(F.lit(name).alias("baseline"),
                     F.col(f"{name}_mae").alias("mae"),
                     F.col(f"{name}_rmse").alias("rmse"),
                     F.col(f"{name}_unmatched").cast("bigint").alias("n_unmatched"))
            for name in ("global", *BASELINE_KEYS)]
    return errors.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def single_baseline(errors: DataFrame, name: str) -> DataFrame:
    """``n_valid, n_unmatched, mae, rmse`` of one baseline."""
    return errors.select(F.col("n_valid").cast("bigint"),
                         F.col(f"{name}_unmatched").cast("bigint").alias("n_unmatched"),
                         F.col(f"{name}_mae").alias("mae"), F.col(f"{name}_rmse").alias("rmse"))

"""Tuning-trial and model-version tables: picking winners and promoting versions.

Both tables are append-only logs; selections are grouped aggregates (``min_by`` /
``max_by``), which combine partially before the shuffle, so a run or model holding most
rows never lands in one task as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions.numeric import is_finite

PRODUCTION = "production"
ARCHIVED = "archived"


def best_trials(trials: DataFrame) -> DataFrame:
    """Per run: the completed trial with the lowest finite rmse; ties go to the lowest
    trial number. Runs without such a trial are absent."""
    ok = trials.where((F.col("state") == F.lit("COMPLETE")) & is_finite(F.col("rmse")))
    best = ok.groupBy("run_id").agg(
        F.min_by(F.struct("trial", "rmse", "params"), F.struct("rmse", "trial")).alias("b"))
    return best.select("run_id", "b.trial", "b.rmse", "b.params")


def production_versions(versions: DataFrame) -> DataFrame:
    """Per model with a production row: the production row with the highest version."""
    prod = versions.where(F.col("stage") == F.lit(PRODUCTION))
    best = prod.groupBy("model").agg(
        F.max_by(F.struct("version", "run_id"), F.col("version")).alias("b"))
    return best.select("model", "b.version", "b.run_id")


def promote(versions: DataFrame, model: str, run_id: str,
            extra: dict | None = None) -> DataFrame:
    """The version table after registering ``run_id`` as the new production version of
    ``model``: version one above the model's highest (1 if none), key ``model-version``;
    earlier production rows of the model become archived; everything else is unchanged.
    ``extra`` gives values of further registry columns for the new row (e.g. created_at)."""
    is_model = F.col("model") == F.lit(model)
    demoted = versions.withColumn(
        "stage",
        F.when(is_model & (F.col("stage") == F.lit(PRODUCTION)), F.lit(ARCHIVED))
        .otherwise(F.col("stage")))
    next_version = (versions.where(is_model)
                    .agg((F.coalesce(F.max("version"), F.lit(0)) + 1).cast("bigint").alias("version")))
    new_row = next_version.select(
        F.concat(F.lit(f"{model}-"), F.col("version").cast("string")).alias("version_key"),
        F.lit(model).alias("model"), "version", F.lit(run_id).alias("run_id"),
        F.lit(PRODUCTION).alias("stage"),
        *[value.alias(name) for name, value in (extra or {}).items()])
    return demoted.unionByName(new_row, allowMissingColumns=True)

"""Past months replayed: what a model trained on the data known then would have predicted."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.config import FeatureConfig
from trendlens.functions.time import utc_date
from trendlens.operators import baselines, modeling, scoring
from trendlens.operators.imputation import NoFiniteValuesError
from trendlens.plans.feed import Feed
from trendlens.plans.models import ModelRun
from trendlens.plans.snapshot import Snapshot
from trendlens.plans.training import TrainingData, persist_table
from trendlens.session import new_run_folder

BACKTEST_PARAMS = modeling.TreeParams(rounds=10, max_depth=5, learning_rate=0.3)
"""The same small model for every month."""

MONTHS_AT_ONCE = 4


def month_start(month: date) -> int:
    """UTC epoch microseconds of the first instant of a month."""
    return int(datetime(month.year, month.month, 1, tzinfo=timezone.utc).timestamp()) * 1_000_000


def month_errors(known: Feed, observed: DataFrame, folder: str,
                 params: modeling.TreeParams) -> tuple | None:
    """Errors of one month's ``observed`` facts under a model fitted to the ``known`` feed:
    training rows, test rows, rows of unknown channels, and the rmse of the model and of the
    global, category and channel means. None when too little was known to fit a model."""
    if known.anchors.clean_max is None:
        return None
    spark, config = known.spark, known.config
    known.persist_facts(folder)
    training = TrainingData(spark, known.base, config, os.path.join(folder, "training"), known)
    try:
        vocabulary = training.params.vocabulary
        snapshot = Snapshot(spark, known.base, config, training.params,
                            os.path.join(folder, "snapshot"), known)
        channels, categories = snapshot.channels, snapshot.categories
    except NoFiniteValuesError:
        return None
    run = ModelRun(spark, known.base, config, folder, training=training, params=params)
    model = modeling.fit(run.all_vectors, params)
    n_train = run.all_vectors.count()
    run.release()
    asked = observed.select(F.monotonically_increasing_id().alias("request_id"),
                            F.col("channelTitle").alias("channel"), "category",
                            F.col("trending_ts").alias("requested_at"),
                            F.log1p("view_count").alias("label"))
    looked_up = scoring.lookup_features(asked, channels, categories, config)
    features = scoring.feature_array(looked_up, run.feature_names, vocabulary, config)
    error = F.col("prediction") - F.col("label")
    scored = model.transform(looked_up.withColumn("features", features)).agg(
        F.count(F.lit(1)).alias("n_test"), F.count(F.when(~F.col("channel_found"), 1)).alias("new"),
        F.sqrt(F.avg(error * error)).alias("rmse")).first()
    means = baselines.baseline_errors(training.baseline_rows(), observed.withColumn(
        "log_view_count", F.log1p("view_count"))).first()
    return (n_train, scored["n_test"], scored["new"], scored["rmse"], means["global_rmse"],
            means["category_rmse"], means["channel_rmse"])


def monthly_backtest(spark: SparkSession, base: str, config: FeatureConfig = FeatureConfig(),
                     params: modeling.TreeParams = BACKTEST_PARAMS) -> DataFrame:
    """Per calendar month, the error of a model and of the mean baselines that know only the
    feed rows and category documents that had arrived before the month began.

    Each month is a training run of its own, and MONTHS_AT_ONCE of them share the cluster.
    Months without known rows to train on are left out.
    """
    folder = new_run_folder(spark, "backtest")
    month = F.trunc(utc_date("trending_ts"), "month").alias("month")
    facts = persist_table(Feed(spark, base, config).facts.select("*", month), folder, "facts")
    months = sorted(r["month"] for r in facts.select("month").distinct().collect())

    def replay(start: date) -> tuple | None:
        observed = facts.where(F.col("month") == F.lit(start)).drop("month")
        return month_errors(Feed(spark, base, config, month_start(start)), observed,
                            os.path.join(folder, start.isoformat()), params)

    with ThreadPoolExecutor(MONTHS_AT_ONCE) as pool:
        rows = [(start, *errors) for start, errors in zip(months, pool.map(replay, months)) if errors]
    return spark.createDataFrame(rows, "month date, n_train bigint, n_test bigint, n_new_channel "
                                       "bigint, rmse double, rmse_global double, rmse_category "
                                       "double, rmse_channel double")

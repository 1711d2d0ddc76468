"""Reports on the model in use: its error once outcomes are known, and features that differ
between training and serving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.config import FeatureConfig
from trendlens.functions.numeric import is_finite
from trendlens.functions.time import utc_date
from trendlens.operators import modeling, scoring
from trendlens.operators.ranks import running_counts
from trendlens.plans.feed import Feed
from trendlens.plans.snapshot import Snapshot
from trendlens.plans.training import TrainingData
from trendlens.session import new_run_folder
from trendlens.sources.tables import read_table


def outcomes(observed: DataFrame) -> DataFrame:
    """The views of each request at its latest valid observation: request_id, outcome. Of
    several counts for that time, the highest is taken."""
    valid = observed.where(F.col("view_count") >= 0)
    latest = F.max(F.struct("observed_at", "view_count"))
    return valid.groupBy("request_id").agg(latest.alias("last")).select(
        "request_id", F.col("last.view_count").alias("outcome"))


def served_error(spark: SparkSession, base: str) -> DataFrame:
    """Error of the served predictions against the views observed later, per model version
    and UTC day, in the log space of the holdout error, which stands beside it.

    Exact copies of an answer count once, different answers to one request each. Answers that
    are null, not finite or not above 0 have failed and have no error.
    """
    answers = read_table(spark, base, "served_predictions").select(
        "request_id", "version_key", "prediction", "served_at").distinct()
    joined = answers.join(outcomes(read_table(spark, base, "observed_views")), "request_id", "left")
    good = is_finite(F.col("prediction")) & (F.col("prediction") > 0)
    scored = good & F.col("outcome").isNotNull()
    error = F.when(scored, F.log(F.when(good, F.col("prediction"))) - F.log1p("outcome"))
    report = joined.withColumn("error", error).groupBy(
        "version_key", utc_date("served_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_answers"), F.count(F.when(~good, 1)).alias("n_failed"),
        F.count("error").alias("n_scored"), F.avg(F.abs("error")).alias("mae"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"))
    versions = read_table(spark, base, "model_versions").groupBy("version_key").agg(
        F.max("val_rmse").alias("val_rmse"))
    return report.join(versions, "version_key", "left")


SERVED_ERROR_SQL = """
WITH answers AS (
  SELECT DISTINCT request_id, version_key, prediction, served_at FROM served_predictions
),
observed AS (
  SELECT request_id, view_count, row_number() OVER (
    PARTITION BY request_id ORDER BY observed_at DESC, view_count DESC) AS place
  FROM observed_views WHERE view_count >= 0
),
judged AS (
  SELECT a.version_key, CAST(timezone('UTC', a.served_at) AS DATE) AS day,
         coalesce(isfinite(a.prediction) AND a.prediction > 0, false) AS good, a.prediction,
         o.view_count AS outcome
  FROM answers AS a LEFT JOIN observed AS o ON a.request_id = o.request_id AND o.place = 1
),
errors AS (
  SELECT *, CASE WHEN good AND outcome IS NOT NULL THEN ln(prediction) - ln(outcome + 1) END AS e
  FROM judged
)
SELECT version_key, day, count(*) AS n_answers, count(*) FILTER (WHERE NOT good) AS n_failed,
       count(e) AS n_scored, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse,
       any_value(v.val_rmse) AS val_rmse
FROM errors LEFT JOIN model_versions AS v USING (version_key)
GROUP BY version_key, day"""


def compare_features(trained: DataFrame, served: DataFrame, names: list[str]) -> DataFrame:
    """How each feature differs between two tables with an array ``features`` in the order of
    ``names``: means, the share of served values ``outside`` the trained range, and the largest
    ``distance`` between the two cumulative shares. Values are rounded to 6 decimals."""
    def counted(rows: DataFrame, name: str) -> DataFrame:
        values = rows.select(F.posexplode("features").alias("position", "value"))
        other = "served" if name == "trained" else "trained"
        return values.groupBy("position", F.round("value", 6).alias("value")).agg(
            F.count(F.lit(1)).alias(name)).withColumn(other, F.lit(0).cast("long"))

    values = counted(trained, "trained").unionByName(counted(served, "served")).groupBy(
        "position", "value").agg(F.sum("trained").alias("trained"), F.sum("served").alias("served"))
    ranked = running_counts(values, ["position"], "value", ["trained", "served"])

    def mean(side: str):
        return F.try_divide(F.sum(F.col("value") * F.col(side)), F.sum(side))

    def share(side: str):
        return F.try_divide(F.col(f"{side}_before") + F.col(side), F.col(f"{side}_all"))

    beyond = (F.col("trained_before") == 0) & (F.col("trained") == 0) | (
        F.col("trained_before") == F.col("trained_all"))
    titles = F.array(*map(F.lit, names))
    return ranked.groupBy("position").agg(
        mean("trained").alias("trained_mean"), mean("served").alias("served_mean"),
        F.try_divide(F.sum(F.when(beyond, F.col("served")).otherwise(0)), F.sum("served"))
        .alias("outside"),
        F.max(F.abs(share("trained") - share("served"))).alias("distance")).select(
        "position", F.element_at(titles, F.col("position") + 1).alias("feature"), "trained_mean",
        "served_mean", "outside", "distance")


def serving_skew(spark: SparkSession, base: str,
                 config: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Each model feature as trained against the same feature as served to requests."""
    feed = Feed(spark, base, config).persist_facts(new_run_folder(spark, "skew"))
    training = TrainingData(spark, base, config, feed=feed)
    snapshot = Snapshot(spark, base, config, params=training.params, feed=feed)
    vocabulary = training.params.vocabulary
    names = modeling.feature_names(config, vocabulary)
    requests = scoring.distinct_requests(read_table(spark, base, "score_requests"))
    looked_up = scoring.lookup_features(requests, snapshot.channels, snapshot.categories, config)
    served = looked_up.select(
        scoring.feature_array(looked_up, names, vocabulary, config).alias("features"))
    return compare_features(modeling.align(training.encoded(), config), served, names)

"""Baseline jobs over the imputed, log-scaled training rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.config import FeatureConfig
from trendlens.functions.numeric import format_whole
from trendlens.operators import baselines as bl
from trendlens.plans import training
from trendlens.plans.training import TrainingData


def _splits(spark: SparkSession, base: str, config: FeatureConfig):
    rows = training.baseline_rows(spark, base, config)
    return rows.where(F.col("split") == "train"), rows.where(F.col("split") == "validation")


def label_group_means(spark: SparkSession, base: str,
                      config: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Mean training label and row count per channel and per category."""
    train, _ = _splits(spark, base, config)
    parts = []
    for entity, key in (("channel", "channelTitle"), ("category", "category")):
        m = bl.group_means(train, key)
        parts.append(m.select(F.lit(entity).alias("entity"), F.col(key).alias("key"),
                              F.col("n_rows").cast("bigint"),
                              F.col("mean_label").alias("mean_log_views")))
    return parts[0].unionByName(parts[1])


def _errors(spark: SparkSession, base: str, config: FeatureConfig) -> DataFrame:
    train, valid = _splits(spark, base, config)
    return bl.baseline_errors(train, valid)


def global_baseline(spark: SparkSession, base: str,
                    config: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Error of predicting every validation row with the mean training label."""
    return bl.single_baseline(_errors(spark, base, config), "global")


def category_baseline(spark: SparkSession, base: str,
                      config: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Error of predicting with the category's training mean (global mean if unseen)."""
    return bl.single_baseline(_errors(spark, base, config), "category")


def channel_baseline(spark: SparkSession, base: str,
                     config: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Error of predicting with the channel's training mean (global mean if unseen)."""
    return bl.single_baseline(_errors(spark, base, config), "channel")


def baselines_report(spark: SparkSession, base: str,
                     config: FeatureConfig = FeatureConfig()) -> DataFrame:
    """The three mean baselines side by side."""
    return bl.baseline_report(_errors(spark, base, config))


def category_mean_views(spark: SparkSession, base: str,
                        config: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Per category: mean log label of the training rows and e to that power, in views."""
    train, _ = _splits(spark, base, config)
    m = bl.group_means(train, "category")
    return m.select("category", F.col("mean_label").alias("mean_log"),
                    F.exp("mean_label").alias("predicted_views"))


def channel_views_display(spark: SparkSession, base: str,
                          config: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Per channel: predicted views from the mean log label, and its display text with
    thousands separators."""
    train, _ = _splits(spark, base, config)
    m = bl.group_means(train, "channelTitle")
    views = F.exp("mean_label")
    return m.select("channelTitle", views.alias("predicted_views"),
                    format_whole(views).alias("display"))


# DuckDB SQL stating what each job returns, over the input tables as views ----------

_BASE_CTE = ("WITH " + training.split_cte() + """,
base_rows AS (SELECT split, channelTitle, category, ln(view_count + 1) AS log_view_count
              FROM split_rows),
tr AS (SELECT * FROM base_rows WHERE split = 'train'),
va AS (SELECT * FROM base_rows WHERE split = 'validation'),
g AS (SELECT avg(log_view_count) AS m FROM tr),
cm AS (SELECT category, avg(log_view_count) AS m FROM tr GROUP BY category),
hm AS (SELECT channelTitle, avg(log_view_count) AS m FROM tr GROUP BY channelTitle),
scored AS (
  SELECT va.log_view_count AS y, g.m AS p_global,
         coalesce(cm.m, g.m) AS p_category, cm.m IS NULL AS u_category,
         coalesce(hm.m, g.m) AS p_channel, hm.m IS NULL AS u_channel
  FROM va CROSS JOIN g LEFT JOIN cm ON va.category = cm.category
  LEFT JOIN hm ON va.channelTitle = hm.channelTitle
)""")


def _one_baseline_sql(name: str, unmatched: str) -> str:
    return _BASE_CTE + f"""
SELECT CAST(count(*) AS BIGINT) AS n_valid, CAST({unmatched} AS BIGINT) AS n_unmatched,
       avg(abs(y - p_{name})) AS mae, sqrt(avg((y - p_{name}) * (y - p_{name}))) AS rmse
FROM scored"""


GLOBAL_BASELINE_SQL = _one_baseline_sql("global", "0")
CATEGORY_BASELINE_SQL = _one_baseline_sql("category", "count(*) FILTER (WHERE u_category)")
CHANNEL_BASELINE_SQL = _one_baseline_sql("channel", "count(*) FILTER (WHERE u_channel)")

BASELINES_REPORT_SQL = _BASE_CTE + """
SELECT 'global' AS baseline, avg(abs(y - p_global)) AS mae,
       sqrt(avg((y - p_global) * (y - p_global))) AS rmse, CAST(0 AS BIGINT) AS n_unmatched
FROM scored
UNION ALL
SELECT 'category', avg(abs(y - p_category)), sqrt(avg((y - p_category) * (y - p_category))),
       CAST(count(*) FILTER (WHERE u_category) AS BIGINT) FROM scored
UNION ALL
SELECT 'channel', avg(abs(y - p_channel)), sqrt(avg((y - p_channel) * (y - p_channel))),
       CAST(count(*) FILTER (WHERE u_channel) AS BIGINT) FROM scored"""

LABEL_GROUP_MEANS_SQL = _BASE_CTE + """
SELECT 'channel' AS entity, channelTitle AS key, CAST(count(*) AS BIGINT) AS n_rows,
       avg(log_view_count) AS mean_log_views FROM tr GROUP BY channelTitle
UNION ALL
SELECT 'category', category, CAST(count(*) AS BIGINT), avg(log_view_count)
FROM tr GROUP BY category"""

CATEGORY_MEAN_VIEWS_SQL = _BASE_CTE + """
SELECT category, avg(log_view_count) AS mean_log, exp(avg(log_view_count)) AS predicted_views
FROM tr GROUP BY category"""

CHANNEL_VIEWS_DISPLAY_SQL = _BASE_CTE + """
SELECT channelTitle, exp(avg(log_view_count)) AS predicted_views,
       format('{:,.0f}', exp(avg(log_view_count))) AS display
FROM tr GROUP BY channelTitle"""

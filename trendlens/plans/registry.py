"""Jobs over the tuning-trial log, the model-version registry and the JSON payload feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.config import UNKNOWN
from trendlens.functions.payload import amount_map_summary
from trendlens.functions.text import indicator_name
from trendlens.operators import registry
from trendlens.plans.feed import Feed
from trendlens.sources.tables import read_table

DEFAULT_MODEL = "VIEWS-GBT"


def best_trial_per_run(spark: SparkSession, base: str) -> DataFrame:
    """For every tuning run, its completed trial with the lowest holdout rmse."""
    return registry.best_trials(read_table(spark, base, "tuning_trials"))


def serving_versions(spark: SparkSession, base: str) -> DataFrame:
    """For every model, the newest version whose stage is production."""
    return registry.production_versions(read_table(spark, base, "model_versions"))


def promoted_registry(spark: SparkSession, base: str, model: str = DEFAULT_MODEL,
                      run_id: str = "RUN-NEW") -> DataFrame:
    """The registry after promoting ``run_id`` as the only production version of ``model``."""
    versions = read_table(spark, base, "model_versions")
    return registry.promote(versions, model, run_id).select(
        "version_key", "model", "version", "run_id", "stage")


def payload_totals(spark: SparkSession, base: str) -> DataFrame:
    """Each JSON payload of order amounts: whether it is valid, how many amounts, total."""
    payloads = read_table(spark, base, "order_payloads")
    valid, n, total = amount_map_summary(F.col("payload"))
    return payloads.select("payload_id", valid.alias("valid"), n.alias("n_amounts"),
                           total.alias("total"))


def category_indicators(spark: SparkSession, base: str) -> DataFrame:
    """One-hot column name of every category title (plus 'unk'), flagging names that are
    equal ignoring case."""
    dim = Feed(spark, base).dimension
    titles = (dim.where(F.col("category").isNotNull()).select("category")
              .unionByName(spark.range(1).select(F.lit(UNKNOWN).alias("category")))
              .distinct())
    named = titles.withColumn("indicator", indicator_name(F.col("category")))
    counts = named.groupBy(F.lower("indicator").alias("lower")).agg(F.count(F.lit(1)).alias("n"))
    return (named.join(counts, F.lower(named["indicator"]) == counts["lower"], "inner")
            .select("category", "indicator", (F.col("n") > 1).alias("collides")))


# DuckDB SQL stating what each job returns, over the input tables as views ----------

BEST_TRIAL_SQL = """
SELECT run_id, trial, rmse, params FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY rmse, trial) AS rn
  FROM tuning_trials WHERE state = 'COMPLETE' AND rmse IS NOT NULL AND isfinite(rmse)
) AS t WHERE rn = 1"""

SERVING_VERSIONS_SQL = """
SELECT model, version, run_id FROM (
  SELECT *, row_number() OVER (PARTITION BY model ORDER BY version DESC) AS rn
  FROM model_versions WHERE stage = 'production'
) AS t WHERE rn = 1"""

PROMOTED_REGISTRY_SQL = """
SELECT version_key, model, version, run_id,
       CASE WHEN model = 'VIEWS-GBT' AND stage = 'production' THEN 'archived' ELSE stage END
         AS stage
FROM model_versions
UNION ALL
SELECT 'VIEWS-GBT-' || CAST(v AS VARCHAR), 'VIEWS-GBT', v, 'RUN-NEW', 'production'
FROM (SELECT CAST(coalesce(max(version), 0) + 1 AS BIGINT) AS v FROM model_versions
      WHERE model = 'VIEWS-GBT') AS n"""

PAYLOAD_TOTALS_SQL = """
WITH objects AS (
  SELECT payload_id, payload,
         coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) END = 'OBJECT', false)
           AS is_object
  FROM order_payloads
),
entries AS (
  SELECT o.payload_id, e.key, e.type, e.atom, e.id
  FROM objects AS o,
       LATERAL (SELECT * FROM json_each(CASE WHEN o.is_object THEN o.payload END)) AS e
),
last_value AS (
  SELECT payload_id, key, type, atom FROM (
    SELECT *, row_number() OVER (PARTITION BY payload_id, key ORDER BY id DESC) AS rn
    FROM entries) AS x WHERE rn = 1
),
all_entries AS (
  SELECT payload_id, bool_and(type IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL')) AS numeric_only
  FROM entries GROUP BY payload_id
),
per_payload AS (
  SELECT payload_id, count(*) FILTER (WHERE type <> 'NULL') AS n,
         coalesce(sum(CAST(atom AS DOUBLE)) FILTER (WHERE type <> 'NULL'), 0.0) AS total
  FROM last_value GROUP BY payload_id
),
judged AS (
  SELECT o.payload_id, o.is_object AND coalesce(a.numeric_only, true) AS valid,
         pp.n, pp.total
  FROM objects AS o LEFT JOIN all_entries AS a ON o.payload_id = a.payload_id
  LEFT JOIN per_payload AS pp ON o.payload_id = pp.payload_id
)
SELECT payload_id, valid,
       CAST(CASE WHEN valid THEN coalesce(n, 0) END AS INTEGER) AS n_amounts,
       CASE WHEN valid THEN coalesce(total, 0.0) END AS total
FROM judged"""

CATEGORY_INDICATORS_SQL = """
WITH dim AS (
  SELECT DISTINCT it.snippet.title AS category
  FROM (SELECT unnest(items) AS it FROM category_docs
        WHERE fetched_at = (SELECT max(fetched_at) FROM category_docs)) AS newest
  WHERE regexp_full_match(it.id, '[0-9]+') AND TRY_CAST(it.id AS BIGINT) IS NOT NULL
),
titles AS (SELECT category FROM dim WHERE category IS NOT NULL UNION SELECT 'unk'),
named AS (SELECT category, 'category_' || replace(split_part(category, '_', 1), ' ', '')
                 AS indicator FROM titles)
SELECT category, indicator,
       count(*) OVER (PARTITION BY lower(indicator)) > 1 AS collides
FROM named"""

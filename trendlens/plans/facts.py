"""Jobs over the cleaned fact table: input checks, parsing, cleaning, daily totals and
trailing-window features."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.config import FeatureConfig
from trendlens.operators import cleaning, rolling
from trendlens.functions.time import calendar_columns, parse_utc_timestamp, utc_date
from trendlens.plans.feed import Feed
from trendlens.session import new_run_folder
from trendlens.sources.files import DEFAULT_NULL_TOKENS
from trendlens.sources.tables import read_table
from trendlens.sources.trending import load_trending, parsed_trending_dates, write_loaded_trending
from trendlens.sources.validate import (CATEGORY_DOC_REQUIRED, TRENDING_REQUIRED,
                                        require_columns, required_columns_report)


def input_columns_report(spark: SparkSession, base: str) -> DataFrame:
    """Whether each required column of the feed and the category documents exists."""
    schemas = {"trending": read_table(spark, base, "trending").schema,
               "category_docs": read_table(spark, base, "category_docs").schema}
    return required_columns_report(
        spark, schemas, {"trending": TRENDING_REQUIRED, "category_docs": CATEGORY_DOC_REQUIRED})


def trending_date_parsing(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct raw trending_date text and the UTC instant it names, or null."""
    return parsed_trending_dates(read_table(spark, base, "trending"))


def loaded_trending(spark: SparkSession, base: str) -> DataFrame:
    """Load the feed: usable rows go to a typed table and the others, with their reason, to
    a quarantine table (each row to exactly one); returns every row with its reason."""
    loaded = load_trending(Feed(spark, base).trending)
    folder = new_run_folder(spark, "load")
    typed, quarantine = os.path.join(folder, "trending_typed"), os.path.join(folder, "quarantine")
    write_loaded_trending(loaded, typed, quarantine)
    return spark.read.parquet(typed).withColumn("reason", F.lit(None).cast("string")) \
        .unionByName(spark.read.parquet(quarantine))


LISTED_COLUMNS = ["video_id", "title", "channelTitle", "trending_ts", "categoryId", "category",
                  "tags", "description", "view_count", "likes", "comment_count"]


def listed_videos(spark: SparkSession, base: str) -> DataFrame:
    """Every feed row of a listed category with its texts, counts and category title. The folder
    may hold prepared tables or the downloaded files; a missing file or column is an error."""
    feed = Feed(spark, base)
    texts = ("title", "tags", "description")
    require_columns(feed.trending, ("video_id", *texts), "trending")
    return cleaning.join_dimension(feed.trending, feed.dimension, feed.config, keep=texts).select(
        *LISTED_COLUMNS)


def category_table(spark: SparkSession, base: str) -> DataFrame:
    """The newest category document as a categoryId-to-title dimension."""
    return Feed(spark, base).dimension


def joined_trending(spark: SparkSession, base: str) -> DataFrame:
    """Feed rows with their category title; unlisted ids drop out."""
    return Feed(spark, base).joined


def distinct_facts(spark: SparkSession, base: str) -> DataFrame:
    """Joined feed rows reduced to distinct six-column fact tuples."""
    return cleaning.dedupe_facts(Feed(spark, base).joined)


def complete_facts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct fact tuples that have both a view count and a trending timestamp."""
    return cleaning.drop_incomplete(cleaning.dedupe_facts(Feed(spark, base).joined))


def cleaned_facts(spark: SparkSession, base: str) -> DataFrame:
    """The cleaned fact table, whole history."""
    return Feed(spark, base).facts


def horizon_facts(spark: SparkSession, base: str,
                  config: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Cleaned facts within the training horizon of the latest joined timestamp."""
    feed = Feed(spark, base, config)
    return cleaning.trailing_horizon(feed.facts, feed.anchors, config)


def cutoff_anchors(spark: SparkSession, base: str,
                   config: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Latest timestamps and the cutoffs counted back from them, as one row."""
    return cleaning.anchors_frame(Feed(spark, base, config).joined, config)


def _long_daily(facts: DataFrame, value_cols: list[str]) -> DataFrame:
    parts = []
    for entity, key in rolling.ENTITY_KEYS.items():
        daily = rolling.daily_totals(facts, key)
        parts.append(daily.select(F.lit(entity).alias("entity"), F.col(key).alias("key"),
                                  F.date_from_unix_date("day_num").alias("day"), *value_cols))
    return parts[0].unionByName(parts[1])


def daily_sums(spark: SparkSession, base: str) -> DataFrame:
    """Per entity, key and UTC day: sums of likes, views and comments."""
    return _long_daily(Feed(spark, base).facts,
                       ["likes_sum", "view_count_sum", "comment_count_sum"])


def daily_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per entity, key and UTC day: the number of cleaned fact rows."""
    return _long_daily(Feed(spark, base).facts, ["n_rows"])


def _entity_totals(spark: SparkSession, base: str, entity: str,
                   config: FeatureConfig) -> DataFrame:
    key = rolling.ENTITY_KEYS[entity]
    daily = rolling.daily_totals(Feed(spark, base, config).facts, key)
    return rolling.rolling_totals(daily, key, entity, config)


def rolling_sums(entity: str, config: FeatureConfig = FeatureConfig()):
    """Job: trailing-window sums of likes, views and comments per key and day of ``entity``."""
    key = rolling.ENTITY_KEYS[entity]

    def job(spark: SparkSession, base: str) -> DataFrame:
        totals = _entity_totals(spark, base, entity, config)
        cols = [f"{entity}_{m}_sum_{n}D" for n in config.window_days for m in rolling.MEASURES]
        return totals.select(key, F.date_from_unix_date("day_num").alias("day"), *cols)

    job.__name__ = f"{entity}_rolling_sums"
    job.__doc__ = f"Trailing-window sums of likes, views and comments per {entity} and day."
    return job


def rolling_counts(entity: str, config: FeatureConfig = FeatureConfig()):
    """Job: trailing-window row counts per key and day of ``entity``."""
    key = rolling.ENTITY_KEYS[entity]

    def job(spark: SparkSession, base: str) -> DataFrame:
        totals = _entity_totals(spark, base, entity, config)
        return totals.select(key, F.date_from_unix_date("day_num").alias("day"),
                             *[config.count_col(entity, n) for n in config.window_days])

    job.__name__ = f"{entity}_rolling_counts"
    job.__doc__ = f"Trailing-window counts of trending observations per {entity} and day."
    return job


def category_rolling_sums(spark: SparkSession, base: str) -> DataFrame:
    """Seven-day trailing sums of likes, views and comments per category and day."""
    return rolling_sums("category")(spark, base)


def channel_rolling_sums(spark: SparkSession, base: str) -> DataFrame:
    """Seven-day trailing sums of likes, views and comments per channel and day."""
    return rolling_sums("channel")(spark, base)


def category_rolling_counts(spark: SparkSession, base: str) -> DataFrame:
    """Seven-day trailing count of observations per category and day."""
    return rolling_counts("category")(spark, base)


def channel_rolling_counts(spark: SparkSession, base: str) -> DataFrame:
    """Seven-day trailing count of observations per channel and day."""
    return rolling_counts("channel")(spark, base)


def entity_day_ratios(spark: SparkSession, base: str,
                      config: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Per entity, key and day: count, average views, average comments and view/like ratio
    over the trailing window, in long form across channels and categories."""
    facts = rolling.with_day(Feed(spark, base, config).facts)
    n = config.longest_window
    parts = []
    for entity, key in rolling.ENTITY_KEYS.items():
        feats = rolling.entity_features(facts, entity, config)
        parts.append(feats.select(
            F.lit(entity).alias("entity"), F.col(key).alias("key"),
            F.date_from_unix_date("day_num").alias("day"),
            F.col(config.count_col(entity, n)).alias(f"trending_videos_{n}D"),
            F.col(config.avg_views_col(entity, n)).alias(f"avg_n_views_{n}D"),
            F.col(config.avg_comments_col(entity, n)).alias(f"avg_n_comments_{n}D"),
            F.col(config.ratio_col(entity, n)).alias(f"view_like_ratio_{n}D")))
    return parts[0].unionByName(parts[1])


def timestamp_calendar(spark: SparkSession, base: str) -> DataFrame:
    """Weekday flag, year and month of each distinct cleaned trending timestamp (UTC)."""
    ts = Feed(spark, base).facts.select("trending_ts").distinct()
    return ts.select("trending_ts", *calendar_columns("trending_ts"))


def featured_facts(spark: SparkSession, base: str,
                   config: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Every cleaned fact, whole history, with calendar and rolling channel and category
    features."""
    feed = Feed(spark, base, config)
    bound = feed.category_day_bound(feed.history_days())
    return rolling.rolling_features(feed.facts, config, category_rows_bound=bound)



def feed_quality_report(spark: SparkSession, base: str,
                        config: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Per UTC day of arrival: how many feed rows came in, how many had an unparsable
    trending date, no view count or an unlisted category, how many are usable for
    features, and how many arrived more than a day after their trending date (with the
    longest delay in days). One grouped aggregate over the feed; the listed category ids
    are the size-checked dimension, broadcast."""
    feed = Feed(spark, base, config)
    listed = feed.dimension.select("categoryId").distinct().withColumn("listed", F.lit(True))
    if feed.dimension_rows <= config.max_broadcast_rows:
        listed = F.broadcast(listed)
    rows = feed.trending.select(
        utc_date("ingested_at").alias("ingest_day"), "ingested_at", "categoryId", "view_count",
        parse_utc_timestamp("trending_date").alias("trending_ts"))
    rows = rows.join(listed, "categoryId", "left")
    delay_days = (F.unix_micros("ingested_at") - F.unix_micros("trending_ts")) / F.lit(86_400_000_000)
    usable = (F.col("trending_ts").isNotNull() & F.col("view_count").isNotNull()
              & F.col("listed").isNotNull())
    return rows.groupBy("ingest_day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("trending_ts").isNull(), 1)).alias("n_bad_date"),
        F.count(F.when(F.col("view_count").isNull(), 1)).alias("n_null_views"),
        F.count(F.when(F.col("listed").isNull(), 1)).alias("n_unlisted_category"),
        F.count(F.when(usable, 1)).alias("n_usable"),
        F.count(F.when(delay_days > 1, 1)).alias("n_late"),
        F.max(delay_days).alias("max_delay_days"))


def channel_title_variants(spark: SparkSession, base: str) -> DataFrame:
    """Channels (by their stable channelId) that trended under more than one exact title,
    one row per (channelId, title) with its row count and first and last trending time.
    Features are keyed by the exact title, so each variant here is a separate channel to
    them; trailing spaces and renames show up as variants."""
    feed = read_table(spark, base, "trending").select(
        "channelId", "channelTitle", parse_utc_timestamp("trending_date").alias("trending_ts"))
    titled = feed.where(F.col("channelTitle").isNotNull())
    per_title = titled.groupBy("channelId", "channelTitle").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("trending_ts").alias("first_ts"),
        F.max("trending_ts").alias("last_ts"))
    multi = (per_title.groupBy("channelId").agg(F.count(F.lit(1)).alias("n_titles"))
             .where(F.col("n_titles") > 1))
    return per_title.join(multi, "channelId", "inner").select(
        "channelId", "channelTitle", "n_titles", "n_rows", "first_ts", "last_ts")


def category_title_history(spark: SparkSession, base: str) -> DataFrame:
    """Category ids whose title is not the same in every downloaded category document:
    one row per (categoryId, document listing it) with that document's title, for ids
    that some document leaves out or that carry different or missing titles. Shows the
    renames and additions that the dimension resolves by using the newest document."""
    docs = read_table(spark, base, "category_docs").select("etag", "fetched_at", "items")
    n_docs = docs.count()
    items = (docs.select("etag", "fetched_at", F.explode("items").alias("item"))
             .where(F.col("item.id").rlike(r"^[0-9]+\z"))
             .select("etag", "fetched_at",
                     F.col("item.id").try_cast("bigint").alias("categoryId"),
                     F.col("item.snippet.title").alias("title"))
             .where(F.col("categoryId").isNotNull())
             .distinct())
    per_id = items.groupBy("categoryId").agg(
        F.count_distinct("etag").alias("n_listed"),
        F.count_distinct("title").alias("n_titles"),
        F.count(F.when(F.col("title").isNull(), 1)).alias("n_null"))
    changing = per_id.where((F.col("n_titles") > 1) | (F.col("n_listed") < F.lit(n_docs))
                            | ((F.col("n_null") > 0) & (F.col("n_titles") > 0)))
    return items.join(changing.select("categoryId"), "categoryId", "inner").select(
        "categoryId", "etag", "fetched_at", "title")


# DuckDB SQL stating what each job returns, over the input tables as views ----------

def parsed_sql(text: str) -> str:
    """DuckDB expression for the strict UTC timestamp rule."""
    return (f"CASE WHEN regexp_full_match({text}, "
            r"'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') "
            f"THEN try_strptime({text}, '%Y-%m-%dT%H:%M:%SZ') END")


CATEGORY_DIMENSION_CTE = """
dim AS (
  SELECT DISTINCT TRY_CAST(it.id AS BIGINT) AS categoryId, it.snippet.title AS category
  FROM (SELECT unnest(items) AS it FROM category_docs
        WHERE fetched_at = (SELECT max(fetched_at) FROM category_docs)) AS newest
  WHERE regexp_full_match(it.id, '[0-9]+') AND TRY_CAST(it.id AS BIGINT) IS NOT NULL
)"""

JOINED_CTE = CATEGORY_DIMENSION_CTE + f""",
joined AS (
  SELECT t.video_id, t.channelTitle, {parsed_sql('t.trending_date')} AS trending_ts,
         t.categoryId, d.category, t.likes, t.comment_count, t.view_count
  FROM trending AS t JOIN dim AS d ON t.categoryId = d.categoryId
)"""

CLEAN_CTE = JOINED_CTE + """,
distinct_facts AS (
  SELECT DISTINCT channelTitle, trending_ts, category, likes, comment_count, view_count
  FROM joined
),
complete_facts AS (
  SELECT * FROM distinct_facts WHERE view_count IS NOT NULL AND trending_ts IS NOT NULL
),
clean AS (
  SELECT coalesce(channelTitle, 'unk') AS channelTitle, trending_ts,
         coalesce(category, 'unk') AS category, likes, comment_count, view_count
  FROM complete_facts
)"""

REQUIRED_COLUMNS_SQL = r"""
WITH cols AS (SELECT table_name, column_name, data_type FROM information_schema.columns),
req(source, "column") AS (VALUES ('trending', 'channelTitle'), ('trending', 'trending_date'),
  ('trending', 'categoryId'), ('trending', 'likes'), ('trending', 'comment_count'),
  ('trending', 'view_count'), ('category_docs', 'items.id'),
  ('category_docs', 'items.snippet.title'))
SELECT source, "column",
  CASE WHEN source = 'trending' THEN
         EXISTS (SELECT 1 FROM cols WHERE table_name = 'trending' AND column_name = "column")
       WHEN "column" = 'items.id' THEN
         EXISTS (SELECT 1 FROM cols WHERE table_name = 'category_docs' AND column_name = 'items'
                 AND regexp_matches(data_type, '^STRUCT\((.*, )?id '))
       ELSE
         EXISTS (SELECT 1 FROM cols WHERE table_name = 'category_docs' AND column_name = 'items'
                 AND regexp_matches(data_type, 'snippet STRUCT\((.*, )?title '))
  END AS present
FROM req
"""

PARSED_DATES_SQL = f"""
SELECT trending_date, {parsed_sql('trending_date')} AS trending_ts
FROM (SELECT DISTINCT trending_date FROM trending) AS d
"""

CATEGORY_DIMENSION_SQL = "WITH " + CATEGORY_DIMENSION_CTE + " SELECT categoryId, category FROM dim"

JOINED_TRENDING_SQL = "WITH " + JOINED_CTE + " SELECT * FROM joined"

_NULL_TOKENS = ", ".join(f"'{token}'" for token in DEFAULT_NULL_TOKENS)

LISTED_VIDEOS_SQL = "WITH " + CATEGORY_DIMENSION_CTE + f"""
SELECT {", ".join(f"CASE WHEN {c} NOT IN ({_NULL_TOKENS}) THEN {c} END AS {c}"
                  for c in ("video_id", "title", "channelTitle"))},
       {parsed_sql('trending_date')} AS trending_ts, t.categoryId, d.category,
       {", ".join(f"CASE WHEN {c} NOT IN ({_NULL_TOKENS}) THEN {c} END AS {c}"
                  for c in ("tags", "description"))}, view_count, likes, comment_count
FROM trending AS t JOIN dim AS d ON t.categoryId = d.categoryId"""

DISTINCT_FACTS_SQL = "WITH " + CLEAN_CTE + " SELECT * FROM distinct_facts"

COMPLETE_FACTS_SQL = "WITH " + CLEAN_CTE + " SELECT * FROM complete_facts"

CLEANED_FACTS_SQL = "WITH " + CLEAN_CTE + " SELECT * FROM clean"

HORIZON_FACTS_SQL = "WITH " + CLEAN_CTE + """
SELECT * FROM clean
WHERE trending_ts >= (SELECT max(trending_ts) FROM joined) - INTERVAL 178 DAY"""

CUTOFF_ANCHORS_SQL = "WITH " + CLEAN_CTE + """,
m AS (SELECT (SELECT max(trending_ts) FROM joined) AS joined_max,
             (SELECT max(trending_ts) FROM clean) AS clean_max)
SELECT joined_max, clean_max, joined_max - INTERVAL 178 DAY AS horizon_start,
       clean_max - INTERVAL 171 DAY AS train_start,
       clean_max - INTERVAL 21 DAY AS validation_start,
       clean_max - INTERVAL 8 DAY AS snapshot_start
FROM m"""

LOADED_TRENDING_SQL = f"""
SELECT video_id, title, {parsed_sql('publishedAt')} AS published_ts, channelId, channelTitle,
       categoryId, {parsed_sql('trending_date')} AS trending_ts, tags, view_count, likes,
       dislikes, comment_count, thumbnail_link, comments_disabled, ratings_disabled,
       description, timezone('UTC', ingested_at) AS ingested_at,
       CASE WHEN {parsed_sql('trending_date')} IS NULL THEN 'bad_date'
            WHEN view_count IS NULL THEN 'null_views' END AS reason
FROM trending"""

DAILY_CTE = CLEAN_CTE + """,
days AS (SELECT *, CAST(trending_ts AS DATE) AS day FROM clean),
daily AS (
  SELECT 'channel' AS entity, channelTitle AS key, day, count(*) AS n,
         coalesce(sum(likes), 0) AS l, coalesce(sum(view_count), 0) AS v,
         coalesce(sum(comment_count), 0) AS c
  FROM days GROUP BY channelTitle, day
  UNION ALL
  SELECT 'category', category, day, count(*), coalesce(sum(likes), 0),
         coalesce(sum(view_count), 0), coalesce(sum(comment_count), 0)
  FROM days GROUP BY category, day
),
windowed AS (
  SELECT a.entity, a.key, a.day, sum(b.n) AS n, sum(b.l) AS l, sum(b.v) AS v, sum(b.c) AS c
  FROM daily AS a JOIN daily AS b
    ON a.entity = b.entity AND a.key = b.key AND b.day BETWEEN a.day - 6 AND a.day
  GROUP BY a.entity, a.key, a.day
),
ratios AS (
  SELECT entity, key, day, CAST(n AS BIGINT) AS n,
         CAST(v AS DOUBLE) / n AS avg_views, CAST(c AS DOUBLE) / n AS avg_comments,
         CAST(v AS DOUBLE) / CAST(l AS DOUBLE) AS ratio
  FROM windowed
)"""

DAILY_SUMS_SQL = "WITH " + DAILY_CTE + """
SELECT entity, key, day, CAST(l AS BIGINT) AS likes_sum, CAST(v AS BIGINT) AS view_count_sum,
       CAST(c AS BIGINT) AS comment_count_sum
FROM daily"""

DAILY_COUNTS_SQL = "WITH " + DAILY_CTE + """
SELECT entity, key, day, CAST(n AS BIGINT) AS n_rows FROM daily"""


def _rolling_sums_sql(entity: str, key: str) -> str:
    return "WITH " + DAILY_CTE + f"""
SELECT key AS {key}, day, CAST(l AS BIGINT) AS {entity}_likes_sum_7D,
       CAST(v AS BIGINT) AS {entity}_view_count_sum_7D,
       CAST(c AS BIGINT) AS {entity}_comment_count_sum_7D
FROM windowed WHERE entity = '{entity}'"""


def _rolling_counts_sql(entity: str, key: str) -> str:
    return "WITH " + DAILY_CTE + f"""
SELECT key AS {key}, day, CAST(n AS BIGINT) AS {entity}_trending_videos_last_7D
FROM windowed WHERE entity = '{entity}'"""


CATEGORY_ROLLING_SUMS_SQL = _rolling_sums_sql("category", "category")
CHANNEL_ROLLING_SUMS_SQL = _rolling_sums_sql("channel", "channelTitle")
CATEGORY_ROLLING_COUNTS_SQL = _rolling_counts_sql("category", "category")
CHANNEL_ROLLING_COUNTS_SQL = _rolling_counts_sql("channel", "channelTitle")

ENTITY_DAY_RATIOS_SQL = "WITH " + DAILY_CTE + """
SELECT entity, key, day, n AS trending_videos_7D, avg_views AS avg_n_views_7D,
       avg_comments AS avg_n_comments_7D, ratio AS view_like_ratio_7D
FROM ratios"""

TIMESTAMP_CALENDAR_SQL = "WITH " + CLEAN_CTE + """
SELECT DISTINCT trending_ts, CAST(CASE WHEN isodow(trending_ts) <= 5 THEN 1 ELSE 0 END AS INTEGER)
       AS is_weekday, CAST(year(trending_ts) AS INTEGER) AS year,
       CAST(month(trending_ts) AS INTEGER) AS month
FROM clean"""


def featured_sql(rows_cte: str, prefix: str = "f", out: str = "featured",
                 rows: str = "feature_rows") -> str:
    """Rows of CTE ``rows`` (clean-fact columns) with calendar and rolling features
    computed over exactly those rows; defines CTE ``out`` (helper names use ``prefix``)."""
    p = prefix
    return rows_cte + f""",
{p}_days AS (SELECT *, CAST(trending_ts AS DATE) AS day FROM {rows}),
{p}_daily AS (
  SELECT 'channel' AS entity, channelTitle AS key, day, count(*) AS n,
         coalesce(sum(likes), 0) AS l, coalesce(sum(view_count), 0) AS v,
         coalesce(sum(comment_count), 0) AS c
  FROM {p}_days GROUP BY channelTitle, day
  UNION ALL
  SELECT 'category', category, day, count(*), coalesce(sum(likes), 0),
         coalesce(sum(view_count), 0), coalesce(sum(comment_count), 0)
  FROM {p}_days GROUP BY category, day
),
{p}_ratios AS (
  SELECT a.entity, a.key, a.day, CAST(sum(b.n) AS BIGINT) AS n,
         CAST(sum(b.v) AS DOUBLE) / sum(b.n) AS avg_views,
         CAST(sum(b.c) AS DOUBLE) / sum(b.n) AS avg_comments,
         CAST(sum(b.v) AS DOUBLE) / CAST(sum(b.l) AS DOUBLE) AS ratio
  FROM {p}_daily AS a JOIN {p}_daily AS b
    ON a.entity = b.entity AND a.key = b.key AND b.day BETWEEN a.day - 6 AND a.day
  GROUP BY a.entity, a.key, a.day
),
{out} AS (
  SELECT r.*,
         CAST(CASE WHEN isodow(r.trending_ts) <= 5 THEN 1 ELSE 0 END AS INTEGER) AS is_weekday,
         CAST(year(r.trending_ts) AS INTEGER) AS year, CAST(month(r.trending_ts) AS INTEGER) AS month,
         ca.n AS category_trending_videos_last_7D, ca.avg_views AS category_avg_n_views_7D,
         ca.avg_comments AS category_avg_n_comments_7D, ca.ratio AS category_view_like_ratio_7D,
         ch.n AS channel_trending_videos_last_7D, ch.avg_views AS channel_avg_n_views_7D,
         ch.avg_comments AS channel_avg_n_comments_7D, ch.ratio AS channel_view_like_ratio_7D
  FROM {p}_days AS r
  JOIN {p}_ratios AS ca ON ca.entity = 'category' AND ca.key = r.category AND ca.day = r.day
  JOIN {p}_ratios AS ch ON ch.entity = 'channel' AND ch.key = r.channelTitle AND ch.day = r.day
)"""


FEATURED_FACTS_SQL = "WITH " + featured_sql(CLEAN_CTE + ",\nfeature_rows AS (SELECT * FROM clean)") + """
SELECT channelTitle, trending_ts, category, view_count, is_weekday, year, month,
       category_trending_videos_last_7D, category_avg_n_views_7D, category_avg_n_comments_7D,
       category_view_like_ratio_7D, channel_trending_videos_last_7D, channel_avg_n_views_7D,
       channel_avg_n_comments_7D, channel_view_like_ratio_7D
FROM featured"""

FEED_QUALITY_SQL = "WITH " + CATEGORY_DIMENSION_CTE + f""",
rows AS (
  SELECT CAST(timezone('UTC', t.ingested_at) AS DATE) AS ingest_day,
         timezone('UTC', t.ingested_at) AS ingested_at, t.view_count,
         {parsed_sql('t.trending_date')} AS trending_ts,
         t.categoryId IN (SELECT categoryId FROM dim) AS listed
  FROM trending AS t
)
SELECT ingest_day, count(*) AS n_rows,
       count(*) FILTER (WHERE trending_ts IS NULL) AS n_bad_date,
       count(*) FILTER (WHERE view_count IS NULL) AS n_null_views,
       count(*) FILTER (WHERE listed IS NOT TRUE) AS n_unlisted_category,
       count(*) FILTER (WHERE trending_ts IS NOT NULL AND view_count IS NOT NULL
                          AND listed IS TRUE) AS n_usable,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(trending_ts) > 86400000000)
         AS n_late,
       max((epoch_us(ingested_at) - epoch_us(trending_ts)) / 86400000000.0) AS max_delay_days
FROM rows GROUP BY ingest_day"""

CHANNEL_TITLE_VARIANTS_SQL = f"""
WITH per_title AS (
  SELECT channelId, channelTitle, count(*) AS n_rows,
         min({parsed_sql('trending_date')}) AS first_ts,
         max({parsed_sql('trending_date')}) AS last_ts
  FROM trending WHERE channelTitle IS NOT NULL GROUP BY channelId, channelTitle
),
multi AS (SELECT channelId, count(*) AS n_titles FROM per_title GROUP BY channelId
          HAVING count(*) > 1)
SELECT p.channelId, p.channelTitle, m.n_titles, p.n_rows, p.first_ts, p.last_ts
FROM per_title AS p JOIN multi AS m ON p.channelId = m.channelId"""

CATEGORY_TITLE_HISTORY_SQL = """
WITH items AS (
  SELECT DISTINCT etag, timezone('UTC', fetched_at) AS fetched_at,
         TRY_CAST(it.id AS BIGINT) AS categoryId, it.snippet.title AS title
  FROM (SELECT etag, fetched_at, unnest(items) AS it FROM category_docs) AS d
  WHERE regexp_full_match(it.id, '[0-9]+') AND TRY_CAST(it.id AS BIGINT) IS NOT NULL
),
per_id AS (
  SELECT categoryId, count(DISTINCT etag) AS n_listed, count(DISTINCT title) AS n_titles,
         count(*) FILTER (WHERE title IS NULL) AS n_null
  FROM items GROUP BY categoryId
)
SELECT i.categoryId, i.etag, i.fetched_at, i.title
FROM items AS i JOIN per_id AS p ON i.categoryId = p.categoryId
WHERE p.n_titles > 1 OR p.n_listed < (SELECT count(*) FROM category_docs)
   OR (p.n_null > 0 AND p.n_titles > 0)"""

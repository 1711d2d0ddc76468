"""Raw file inputs: the trending feed as CSV and a category list as one JSON document.

Both are turned into the same shapes as the Parquet tables, so every job accepts either.
A multi-line CSV file cannot be split between tasks; convert it to Parquet once
(:func:`csv_to_parquet`) before running jobs over large inputs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlens.session import new_run_folder, path_exists
from trendlens.sources.tables import read_table, table_path
from trendlens.sources.validate import TRENDING_REQUIRED, require_columns

DEFAULT_NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")
"""Cell texts read as missing, as common CSV writers emit them."""

FEED_TYPES = {"categoryId": "bigint", "likes": "bigint", "dislikes": "bigint",
              "comment_count": "bigint", "view_count": "bigint", "comments_disabled": "boolean",
              "ratings_disabled": "boolean", "ingested_at": "timestamp"}
"""Declared types of the feed columns; all others are text."""

CATEGORY_DOCUMENT_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("etag", T.StringType()),
    T.StructField("items", T.ArrayType(T.StructType([
        T.StructField("kind", T.StringType()),
        T.StructField("etag", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("snippet", T.StructType([
            T.StructField("title", T.StringType()),
            T.StructField("assignable", T.BooleanType()),
            T.StructField("channelId", T.StringType()),
        ])),
    ]))),
])


def read_feed_csv(spark: SparkSession, path: str,
                  null_tokens: tuple[str, ...] = DEFAULT_NULL_TOKENS) -> DataFrame:
    """The feed CSV with a header: quoted fields may hold line breaks and doubled quotes.
    Columns are selected by name (not position); listed null tokens become null; the
    declared columns get their types; whole numbers may be written like 100.0, and
    unparsable numbers become null."""
    raw = (spark.read.option("header", True).option("multiLine", True)
           .option("escape", '"').option("inferSchema", False).csv(path))
    require_columns(raw, TRENDING_REQUIRED, path)
    tokens = list(null_tokens)
    cols = []
    for c in raw.columns:
        value = F.when(F.col(c).isin(tokens), F.lit(None)).otherwise(F.col(c))
        kind = FEED_TYPES.get(c, "string")
        if kind in ("bigint", "long", "int"):
            value = F.regexp_replace(value, "\\.0*$", "")
        cols.append(value.try_cast(kind).alias(c))
    return raw.select(*cols)


def read_category_document(spark: SparkSession, path: str) -> DataFrame:
    """Whole-file JSON category documents, one row per file, with ``fetched_at`` taken from
    the file's modification time."""
    return (spark.read.schema(CATEGORY_DOCUMENT_SCHEMA).option("multiLine", True).json(path)
            .select("etag", "kind",
                    F.col("_metadata.file_modification_time").alias("fetched_at"), "items"))


def csv_to_parquet(spark: SparkSession, csv_path: str, parquet_path: str) -> None:
    read_feed_csv(spark, csv_path).write.mode("errorifexists").parquet(parquet_path)


def existing(spark: SparkSession, path: str) -> str:
    """``path``, or an error that names the missing input."""
    if not path_exists(spark, path):
        raise FileNotFoundError(f"input {path} does not exist")
    return path


def read_feed(spark: SparkSession, base: str) -> DataFrame:
    """The feed of an input folder: the table ``trending``, or else the file ``trending.csv``,
    which is parsed once and read from its Parquet copy."""
    if path_exists(spark, table_path(base, "trending")):
        return read_table(spark, base, "trending")
    copy = os.path.join(new_run_folder(spark, "feed"), "trending")
    csv_to_parquet(spark, existing(spark, os.path.join(base, "trending.csv")), copy)
    return spark.read.parquet(copy)


def read_categories(spark: SparkSession, base: str) -> DataFrame:
    """The category documents of an input folder: the table ``category_docs``, or else the JSON
    file or folder ``categories.json``."""
    if path_exists(spark, table_path(base, "category_docs")):
        return read_table(spark, base, "category_docs")
    return read_category_document(spark, existing(spark, os.path.join(base, "categories.json")))

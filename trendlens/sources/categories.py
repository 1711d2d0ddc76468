"""Category documents: the newest document flattened into an id-to-title dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.sources.validate import CATEGORY_DOC_REQUIRED, require_columns


def category_dimension(docs: DataFrame) -> DataFrame:
    """``categoryId bigint, category string`` from the document with the latest ``fetched_at``.

    Items whose id is not decimal digits are skipped; a title is null when the snippet or
    its title is; an item listed twice gives one row. The result is one document's items,
    so its size is bounded by that document, not by the fact data.
    """
    require_columns(docs, CATEGORY_DOC_REQUIRED, "category_docs")
    newest = docs.agg(F.max_by("items", "fetched_at").alias("items"))
    items = newest.select(F.explode("items").alias("item"))
    return (items
            .where(F.col("item.id").rlike(r"^[0-9]+\z"))
            .select(F.col("item.id").try_cast("bigint").alias("categoryId"),
                    F.col("item.snippet.title").alias("category"))
            .where(F.col("categoryId").isNotNull())
            .distinct())

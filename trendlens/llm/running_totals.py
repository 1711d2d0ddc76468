"""Running totals that no single task has to compute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one window partition should hold.
BUCKET_ROWS = 2_000


def hash_bucket(rows: int, *keys: str) -> Column:
    """Bucket number from a hash of ``keys``, for about BUCKET_ROWS rows each."""
    return F.pmod(F.xxhash64(*keys), F.lit(max(1, rows // BUCKET_ROWS)))


def with_start(df: DataFrame, value: str, group: list[str], bucket: str,
               order: list[str], start: str = "start") -> DataFrame:
    """Add the sum of ``value`` over all earlier rows of the same ``group``.

    Rows are ordered by ``bucket``, then ``order``. The buckets of a group are summed
    first, so a group holding most of the table is still spread over many tasks. Group
    and bucket columns hold no nulls.
    """
    keys = [*group, bucket]
    earlier = Window.partitionBy(*group).orderBy(bucket).rowsBetween(
        Window.unboundedPreceding, -1)
    buckets = (df.groupBy(*keys).agg(F.sum(value).alias("_total"))
               .withColumn("_base", F.coalesce(F.sum("_total").over(earlier), F.lit(0)))
               .drop("_total"))
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    return (df.join(buckets, keys)
            .withColumn(start, F.col("_base") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .drop("_base"))

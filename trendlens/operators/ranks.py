"""Exact ranks and medians of large groups.

Values are counted first, then dealt out by range, so that each task holds a stretch of a
group's values; the totals of earlier stretches complete a running count. No task has to hold
or sort a whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlens.session import new_run_folder


def running_counts(values: DataFrame, group: list[str], value: str, counts: list[str]) -> DataFrame:
    """Add, for each column ``c`` of ``counts``, ``c_before``, its sum over the smaller values
    of the group, and ``c_all``, its sum over the whole group.

    ``values`` has one row for each group and value, none of them null.
    """
    path = new_run_folder(values.sparkSession, "ranks")
    # Written, because ranges are drawn anew whenever this runs again.
    values.repartitionByRange(*group, value).withColumn("_stretch", F.spark_partition_id()) \
        .write.parquet(path)
    dealt = values.sparkSession.read.parquet(path)
    stretch = [*group, "_stretch"]
    earlier = Window.partitionBy(*group).orderBy("_stretch").rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    smaller = Window.partitionBy(*stretch).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    totals = dealt.groupBy(*stretch).agg(*[F.sum(c).alias(f"_{c}") for c in counts]).select(
        *stretch, *[F.coalesce(F.sum(f"_{c}").over(earlier), F.lit(0)).alias(f"_{c}") for c in counts],
        *[F.sum(f"_{c}").over(whole).alias(f"{c}_all") for c in counts])
    before = {f"{c}_before": F.col(f"_{c}") + F.coalesce(F.sum(c).over(smaller), F.lit(0))
              for c in counts}
    return dealt.join(totals, stretch).withColumns(before).drop(
        "_stretch", *[f"_{c}" for c in counts])


def exact_medians(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The median of each column per ``key``, nulls ignored: the middle value, or the mean of
    the two middle ones. A key whose values are all null has a null median."""
    long = df.select(key, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns]))
        .alias("at")).select(key, "at.*")
    counted = long.where("value IS NOT NULL").groupBy(key, "column", "value").agg(
        F.count(F.lit(1)).alias("n"))
    ranked = running_counts(counted, [key, "column"], "value", ["n"])

    def middle(place):
        return F.sum(F.when((place >= F.col("n_before")) & (place < F.col("n_before") + F.col("n")),
                            F.col("value")))

    low, high = F.floor((F.col("n_all") - 1) / 2), F.floor(F.col("n_all") / 2)
    medians = ranked.groupBy(key, "column").agg(((middle(low) + middle(high)) / 2).alias("median"))
    found = medians.groupBy(key).pivot("column", columns).agg(F.first("median"))
    return df.select(key).distinct().join(found, key, "left")

"""Incremental cleaning of the trending feed.

Each micro-batch is joined to the (static, broadcast) category dimension and projected to
the six fact columns; incomplete facts are dropped, the rest is deduplicated against every
tuple seen so far and key-filled. The result is that of the batch job, and the state holds no
tuple that could never be written. The deduplication state lives in the
checkpoint's state store (RocksDB in the default session), partitioned by the tuple, so
a tuple repeated in different batches is written once. There is no watermark: a late row
is never dropped, so the state keeps every distinct tuple. The Parquet sink commits each
batch with the checkpoint, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from trendlens.config import FeatureConfig
from trendlens.operators.cleaning import FACT_COLUMNS, drop_incomplete, fill_unknown, join_dimension
from trendlens.streaming.copies import without_nearby_copies


def cleaned_fact_stream(feed: DataFrame, dimension: DataFrame,
                        config: FeatureConfig = FeatureConfig()) -> DataFrame:
    """The cleaned-fact transformation of a streaming feed."""
    complete = drop_incomplete(join_dimension(feed, dimension, config).select(*FACT_COLUMNS))
    return fill_unknown(without_nearby_copies(complete).dropDuplicates(FACT_COLUMNS))


def ingest_once(spark: SparkSession, source: str, schema: StructType, dimension: DataFrame,
                output: str, checkpoint: str,
                config: FeatureConfig = FeatureConfig()) -> StreamingQuery:
    """Process every feed file that has arrived in ``source`` since the last run, append the
    cleaned facts to ``output`` and stop. Run it on a schedule, or replace the trigger for
    a continuous stream."""
    feed = spark.readStream.schema(schema).parquet(source)
    query = (cleaned_fact_stream(feed, dimension, config).writeStream
             .format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start(output))
    query.awaitTermination()
    return query


def start_ingest(spark: SparkSession, source: str, schema: StructType, dimension: DataFrame,
                 output: str, checkpoint: str, every: str = "1 minute",
                 config: FeatureConfig = FeatureConfig()) -> StreamingQuery:
    """Keep cleaning feed files as they arrive, one micro-batch ``every`` interval; returns
    the running query (stop it with ``query.stop()``; a restart resumes from the
    checkpoint)."""
    feed = spark.readStream.schema(schema).parquet(source)
    return (cleaned_fact_stream(feed, dimension, config).writeStream
            .format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint)
            .trigger(processingTime=every)
            .start(output))

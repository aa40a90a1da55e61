"""Fetched and blocked pages per platform and hour, kept up to date while captures arrive.

The running counts live in the checkpointed state store, one row per platform and hour. There
is no watermark: a capture counts in the hour it was fetched, however late it arrives. Each
micro-batch stores the hours it changed in a folder of its own, which a retry replaces, so
a restart neither loses captures nor counts them twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlake.operators.pages import is_usable


def hourly_health(captures: DataFrame) -> DataFrame:
    """Captures, and how many of them are blocked, per platform and hour (stream or batch)."""
    hour = F.date_trunc("hour", F.col("fetched_at").cast("timestamp"))
    return (captures.groupBy("platform", hour.alias("fetched_hour"))
            .agg(F.count("*").alias("captures"), F.count_if(~is_usable(F.col("body"))).alias("blocked")))


def start_crawl_health_stream(spark: SparkSession, source_dir: str, schema: str, sink_dir: str,
                              checkpoint_dir: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Count every capture file present now, then stop (``availableNow``).

    Run it again after more files land: the checkpoint carries the counts over.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))

    def save(changed: DataFrame, batch: int) -> None:
        (changed.withColumn("batch", F.lit(batch)).repartition(1).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(sink_dir))

    return (hourly_health(reader.parquet(source_dir)).writeStream.outputMode("update").foreachBatch(save)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start())


def read_crawl_health(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The newest counts of every platform and hour."""
    stored = spark.read.schema("platform string, fetched_hour timestamp, captures long, blocked long, batch long").parquet(sink_dir)
    return (stored.groupBy("platform", "fetched_hour").agg(F.max_by(F.struct("captures", "blocked"), "batch").alias("newest"))
            .select("platform", "fetched_hour", "newest.*"))

"""Emit each item and seller URL once per scope as capture files arrive.

The stream reads capture files from a folder, keys item and vendor captures by scope
and query-less URL, and drops keys it has already emitted. The seen keys live in the
checkpointed state store, so a restarted query neither repeats a key nor misses files
that arrived while it was down; the file sink commits each batch exactly once.

State grows with the number of distinct keys; the RocksDB state store that ``session`` sets
keeps it on disk. Give each snapshot period its own checkpoint (as the crawler keeps one log
per run date) to bound it without losing late captures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlake import SCOPE
from marketlake.functions.text import cut_query

KEYED_KINDS = ("item", "vendor")


def new_url_keys(captures: DataFrame) -> DataFrame:
    """Distinct (scope, query-less URL) of item and vendor captures (stream or batch)."""
    return (captures.where(F.col("kind").isin(list(KEYED_KINDS)))
            .select(*SCOPE, cut_query("url").alias("url"))
            .dropDuplicates([*SCOPE, "url"]))


def start_new_urls_stream(spark: SparkSession, source_dir: str, schema: str, sink_dir: str,
                          checkpoint_dir: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Process every capture file present now, then stop (``availableNow``).

    Run it again after more files land: the checkpoint carries the seen keys over.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    keys = new_url_keys(reader.parquet(source_dir))
    return (keys.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start(sink_dir))

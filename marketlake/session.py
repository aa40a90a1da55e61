"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Adaptive execution re-plans joins at runtime: it turns a join into a broadcast only
# when the measured side is under spark.sql.autoBroadcastJoinThreshold, splits skewed
# shuffle partitions, and coalesces small ones.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Page bodies run up to ~10 KB, and the HTML pass holds a parsed batch in Python:
    # 2,000 rows per Arrow batch keeps that to tens of MB per worker.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(app_name: str = "marketlake", master: str | None = None,
                conf: dict[str, str] | None = None) -> SparkSession:
    """Build or reuse a session with the settings above (``conf`` overrides them)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str | None:
    """The cluster's shared folder named by ``spark.checkpoint.dir``, if any.

    Jobs that cut lineage or keep their own tables write beneath it. A session built
    without it (as in tests) returns None and the caller chooses a folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None

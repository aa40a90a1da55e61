"""Writing stage tables, clean snapshots, histories and the crawl ledger.

Every write goes through Spark's writers, so it is distributed and commits atomically per
job. Appends add new files and never rewrite earlier ones. Snapshot writes replace only
the scopes present in the new data, so a job can be rerun for one platform, brand and date
without touching the others.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlake import SCOPE
from marketlake.operators.crawl import new_ledger_keys
from marketlake.session import shared_dir

CSV_OPTIONS = {"header": "true", "escape": '"', "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _table_exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jvm_path)


def read_stored(spark: SparkSession, path: str, fmt: str = "parquet",
                schema: str | StructType | None = None) -> DataFrame:
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def append_stage_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append records to a stage table, creating it when absent (Parquet, JSON Lines or
    CSV with a header)."""
    writer = df.write.mode("append").format(fmt)
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS)
    writer.save(path)


def read_stage_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of a Parquet stage table; none if it does not exist yet."""
    return read_stored(spark, path) if _table_exists(spark, path) else spark.createDataFrame([], schema)


SNAPSHOT_PARTITIONS = ["snapshot_date", "platform", "brand_slug"]


def write_clean_snapshot(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a clean table partitioned by scope, replacing only the scopes (snapshot date,
    platform and brand) that ``df`` has rows of. Everything else stays."""
    (df.write.mode("overwrite").format(fmt).option("partitionOverwriteMode", "dynamic")
     .partitionBy(*SNAPSHOT_PARTITIONS).save(path))


def replace_snapshot_dates(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """As :func:`write_clean_snapshot`, but also clear the other platforms and brands of every
    snapshot date present in ``df``.

    The layout is ``snapshot_date=/platform=/brand_slug=``: a snapshot date leads, so a
    rerun of one date is a static overwrite of that date's subtree. The rewrite goes
    through a catalog table over the same folder with ``INSERT OVERWRITE ... PARTITION
    (snapshot_date = d, platform, brand_slug)``; the table is external, so dropping its
    definition afterwards keeps the data.
    """
    spark = df.sparkSession
    data_cols = [c for c in df.columns if c not in SNAPSHOT_PARTITIONS]
    if not _table_exists(spark, path):
        df.select(*data_cols, *SNAPSHOT_PARTITIONS).write.format(fmt).partitionBy(*SNAPSHOT_PARTITIONS).save(path)
        return
    name = f"clean_snapshot_{uuid.uuid4().hex}"
    view = f"{name}_rows"
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                    for f in df.select(*data_cols, *SNAPSHOT_PARTITIONS).schema.fields)
    # The new rows are computed once and staged by snapshot date, so each date's rewrite
    # reads only its own staged partition instead of recomputing ``df``.
    staging = _staging_path(spark, path)
    df.select(*data_cols, *SNAPSHOT_PARTITIONS).write.format("parquet").partitionBy("snapshot_date").save(staging)
    spark.sql(f"CREATE TABLE {name} ({ddl}) USING {fmt} PARTITIONED BY ({', '.join(SNAPSHOT_PARTITIONS)}) "
              f"LOCATION '{path}' OPTIONS (partitionOverwriteMode 'static')")
    try:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        staged = spark.read.parquet(staging)
        staged.createOrReplaceTempView(view)
        # The snapshot dates being written, from the staged folder names: a bounded list.
        dates = [r[0] for r in staged.select("snapshot_date").distinct().collect()]
        cols = ", ".join(f"`{c}`" for c in data_cols)
        for d in dates:
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (snapshot_date = DATE'{d.isoformat()}', "
                      f"platform, brand_slug) SELECT {cols}, platform, brand_slug FROM {view} "
                      f"WHERE snapshot_date = DATE'{d.isoformat()}'")
    finally:
        spark.catalog.dropTempView(view)
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        _delete(spark, staging)


def _staging_path(spark: SparkSession, path: str) -> str:
    """A new folder for staged rows: under the session's shared folder when one is
    configured, else beside the target (a name starting with '_' is never read as data)."""
    base = shared_dir(spark)
    name = f"_staging-{uuid.uuid4().hex}"
    if base:
        return f"{base.rstrip('/')}/{name}"
    parent = path.rstrip("/").rsplit("/", 1)[0]
    return f"{parent}/{name}"


def _delete(spark: SparkSession, path: str) -> None:
    """Remove a folder this module created in the same call."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(jvm_path, True)


def _changes(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    schema = StructType([*schema.fields]).add("valid_from", "date")
    return read_stored(spark, path, schema=schema) if _table_exists(spark, path) else spark.createDataFrame([], schema)


def add_to_history(state: DataFrame, date: dt.date, keys: list[str], path: str) -> None:
    """Add a snapshot to a stored history: the rows that are new or differ from their key's last ones.

    ``state`` has one row per key on that date; keys are never NULL, other columns may be. The
    history only ever gains changes, each snapshot's under its date, so earlier ones aren't written
    again. Snapshots are added in order of date. Adding one again replaces its changes with the
    same rows, so an interrupted job can start over.
    """
    values = F.struct(*[name for name in state.columns if name not in keys])
    last = (_changes(state.sparkSession, path, state.schema).where(F.col("valid_from") < F.lit(date))
            .groupBy(*keys).agg(F.max_by(values, "valid_from").alias("last")))
    changed = (state.select(*keys, values.alias("now")).join(last, keys, "left")
               .where(~F.col("now").eqNullSafe(F.col("last"))).select(*keys, "now.*", F.lit(date).alias("valid_from")))
    (changed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("valid_from").parquet(path))


def read_history(spark: SparkSession, path: str, keys: list[str], schema: StructType) -> DataFrame:
    """Every stored state with the date it began and the date of the key's next one, if any."""
    in_order = Window.partitionBy(*keys).orderBy("valid_from")
    return _changes(spark, path, schema).withColumn("valid_to", F.lead("valid_from").over(in_order))


LEDGER_COLUMNS = [*SCOPE, "stage", "url"]


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The stored ledger's keys; none if the ledger does not exist yet."""
    if _table_exists(spark, path):
        return read_stored(spark, path).select(*LEDGER_COLUMNS)
    return spark.createDataFrame([], "platform string, brand_slug string, snapshot_date date, stage string, url string")


def update_ledger(spark: SparkSession, path: str, entries: DataFrame) -> DataFrame:
    """Append to the stored ledger only the (scope, stage, url) keys it lacks, then read
    it back as distinct keys. A missing ledger counts as empty."""
    keys = LEDGER_COLUMNS
    if _table_exists(spark, path):
        existing = read_stored(spark, path).select(*keys)
        fresh = new_ledger_keys(existing, entries)
        # Materialize the new keys (reliable checkpoint under spark.checkpoint.dir) before
        # appending: the plan reads the table it adds to.
        fresh = fresh.checkpoint(eager=True)
    else:
        fresh = entries.select(*keys).distinct()
    append_stage_table(fresh, path)
    return read_stored(spark, path).select(*keys).distinct()

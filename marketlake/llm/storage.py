"""Tables that a job writes once and reads several times, in the cluster's shared folder."""

from __future__ import annotations

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from marketlake.session import shared_dir

TEXTS_IN_BATCH = 1000
# Where each stored table lies, as long as the job holds on to it.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for a new folder beneath ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder; on a cluster the
    setting is required, because executors do not share local disks.
    """
    base = shared_dir(spark)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="marketlake-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def use_small_batches(spark: SparkSession) -> None:
    """Send at most 1,000 texts at once to Python, so that a worker holds a few MB of them."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if int(spark.conf.get(name)) > TEXTS_IN_BATCH:
        spark.conf.set(name, str(TEXTS_IN_BATCH))


def store(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to a new shared folder and read it back.

    Later steps read only the columns they need, and a lost executor costs a re-read
    instead of the work that made the rows.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[stored] = path
    return stored


def drop_stored(*tables: DataFrame) -> None:
    """Remove the folders of tables that ``store`` returned, once no later step reads them."""
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)

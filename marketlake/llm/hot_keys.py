"""Joins that no single key can slow down."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.storage import store

# A key is hot if it holds this share of the rows, so there are at most 1,000 hot keys.
HOT_SHARE = 1 / 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Left join of ``rows`` with ``groups``, which has one row per key and the key's n_rows.

    The few keys that hold many rows are broadcast, so their rows stay where they are; only the
    others are shuffled. Rows without a key get NULLs. n_rows is left out of the result.
    """
    groups = store(groups, "groups")
    total = groups.agg(F.sum("n_rows")).first()[0] or 0
    hot = F.broadcast(groups.where(F.col("n_rows") >= max(2, total * HOT_SHARE)).drop("n_rows"))
    others = groups.drop("n_rows")
    columns = [*rows.columns, *(name for name in others.columns if name != key)]
    keyed = rows.where(F.col(key).isNotNull())
    keyless = rows.where(F.col(key).isNull())
    for name in others.columns:
        if name != key:
            keyless = keyless.withColumn(name, F.lit(None).cast(others.schema[name].dataType))
    return (keyed.join(hot, key).unionByName(keyed.join(hot.select(key), key, "left_anti").join(others, key, "left"))
            .unionByName(keyless).select(columns))

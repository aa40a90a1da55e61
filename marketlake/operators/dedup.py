"""Keep the first or last row per key, in file order.

Written as a group-by with ``min``/``max`` over a struct that leads with the order
columns, not as ``row_number()`` over a window: the aggregate combines partially on the
map side, so a key holding a third of all rows never lands whole in one task. Grouping
treats NULL keys as equal, which is the dedup rule the exports rely on (offers with no
vendor form one group per product).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake import FILE_ORDER


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _keep(df: DataFrame, keys: Sequence[str], order: Sequence[str], pick: str) -> DataFrame:
    # The struct and the final projection are written as SQL text: one expression each
    # instead of one call per column, which matters for wide export tables.
    keys, order = list(keys), list(order)
    columns = df.columns
    payload = [c for c in columns if c not in keys and c not in order]
    row = F.expr(f"{pick}(struct({', '.join(_quoted(c) for c in [*order, *payload])})) AS _kept")
    kept = df.groupBy(*keys).agg(row)
    return kept.selectExpr(*[_quoted(c) if c in keys else f"_kept.{_quoted(c)} AS {_quoted(c)}" for c in columns])


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str] = FILE_ORDER) -> DataFrame:
    """The earliest row per key."""
    return _keep(df, keys, order, "min")


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str] = FILE_ORDER) -> DataFrame:
    """The latest row per key."""
    return _keep(df, keys, order, "max")

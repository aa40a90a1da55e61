"""Result comparison between a Spark DataFrame and DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["seed_urls", "page_captures", "search_hits", "raw_listings", "raw_sellers", "catalog_products",
          "catalog_offers", "shop_profiles", "resale_listings", "crawl_ledger", "resale_vendors", "vinted_search",
          "vinted_listings", "listing_vendors"]


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", round(float(v), 6))
    if isinstance(v, float):
        return ("n", None if math.isnan(v) else round(v, 9))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if v is None:
        return ("z", None)
    return ("s", str(v))


def _key(row):
    return tuple((t, "" if x is None else str(x)) for t, x in row)


def normalized(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def diff(spark_df, con: duckdb.DuckDBPyConnection, sql: str, limit: int = 5) -> list[str]:
    """Differences between the DataFrame's rows and the SQL's rows (as multisets), with
    numbers compared to 1e-6 after rounding. An empty list means they match."""
    cols = spark_df.columns
    got = normalized(tuple(r) for r in spark_df.collect())
    rel = con.sql(sql)
    if [c.lower() for c in rel.columns] != [c.lower() for c in cols]:
        return [f"columns differ: spark {cols} sql {rel.columns}"]
    want = normalized(rel.fetchall())
    problems = []
    if len(got) != len(want):
        problems.append(f"row count: spark {len(got)} sql {len(want)}")
    from collections import Counter
    g, w = Counter(got), Counter(want)
    only_spark = list((g - w).elements())[:limit]
    only_sql = list((w - g).elements())[:limit]
    for r in only_spark:
        problems.append(f"only spark: {r}")
    for r in only_sql:
        problems.append(f"only sql:   {r}")
    return problems

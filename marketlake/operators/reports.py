"""Per-snapshot market reports over listings: prices, seller shares and churn.

Every report is a group-by that combines partially before its shuffle, so a hot brand
or seller only adds rows to a map-side buffer. Where a report needs distinct items it
deduplicates first (one shuffle) and counts after.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake import SCOPE

QUANTILE_ACCURACY = 10_000  # relative rank error 1/10,000
# HLL sketch size (log2 of buckets): about 0.8% relative standard error on large groups;
# small groups stay in the sketch's exact list/set modes.
HLL_LG_K = 14


def price_summary(priced: DataFrame) -> DataFrame:
    """Count, min, max and mean price per scope and currency (NULL currency is a group)."""
    return (priced.where(F.col("price").isNotNull())
            .groupBy(*SCOPE, "currency")
            .agg(F.count(F.lit(1)).alias("listings"), F.min("price").alias("min_price"),
                 F.max("price").alias("max_price"), F.avg(F.col("price").cast("double")).alias("avg_price")))


def price_quantiles(priced: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile per scope and currency, exact count."""
    q = F.percentile_approx("price", [0.5, 0.9], QUANTILE_ACCURACY)
    return (priced.where(F.col("price").isNotNull())
            .groupBy(*SCOPE, "currency")
            .agg(F.count(F.lit(1)).alias("listings"), q.alias("q"))
            .select(*SCOPE, "currency", "listings", F.col("q")[0].cast("decimal(18,2)").alias("p50"),
                    F.col("q")[1].cast("decimal(18,2)").alias("p90")))


def seller_share(items: DataFrame) -> DataFrame:
    """Share of each scope's distinct items held by each seller.

    ``items``: scope, seller_url, item. An item listed by two sellers counts for each
    and once in the scope's total.
    """
    pairs = items.select(*SCOPE, "seller_url", "item").distinct()
    per_seller = pairs.groupBy(*SCOPE, "seller_url").agg(F.count(F.lit(1)).alias("listings"))
    totals = (pairs.select(*SCOPE, "item").distinct()
              .groupBy(*SCOPE).agg(F.count(F.lit(1)).alias("_total")))
    return (per_seller.join(totals, list(SCOPE))
            .select(*SCOPE, "seller_url", "listings",
                    (F.col("listings") / F.col("_total")).alias("share")))


def top_sellers(rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sellers with most rows per scope, ranked 1..k (ties: smaller seller).

    The ``row_number() <= k`` filter lets Spark cut each scope to ``k`` rows in every map
    task before the shuffle (a partial window group limit), so a hot scope reaches its
    final window as at most ``k`` rows per map task.
    """
    counts = rows.groupBy(*SCOPE, "seller_url").agg(F.count(F.lit(1)).alias("listings"))
    rank = F.row_number().over(Window.partitionBy(*SCOPE).orderBy(F.desc("listings"), "seller_url"))
    return (counts.withColumn("rank", rank).where(F.col("rank") <= k)
            .select(*SCOPE, F.col("rank").cast("int"), "seller_url", "listings"))


def churn(items: DataFrame) -> DataFrame:
    """New, kept and gone items between consecutive present snapshots per platform/brand.

    ``items``: platform, brand_slug, snapshot_date, item. Each item's own appearances
    are ordered by a window partitioned by the item, which stays small; the snapshot
    calendar (one row per platform, brand and date) supplies the previous and next date.
    """
    pb = ["platform", "brand_slug"]
    present = items.select(*pb, "snapshot_date", "item").distinct()
    calendar = present.select(*pb, "snapshot_date").distinct()
    by_pb = Window.partitionBy(*pb).orderBy("snapshot_date")
    calendar = calendar.select(*pb, "snapshot_date",
                               F.lag("snapshot_date").over(by_pb).alias("prev_snapshot_date"),
                               F.lead("snapshot_date").over(by_pb).alias("next_snapshot_date"))
    by_item = Window.partitionBy(*pb, "item").orderBy("snapshot_date")
    seen = (present.join(calendar, [*pb, "snapshot_date"])
            .withColumn("_prev_seen", F.lag("snapshot_date").over(by_item))
            .withColumn("_next_seen", F.lead("snapshot_date").over(by_item)))
    here = seen.where(F.col("prev_snapshot_date").isNotNull()).select(
        *pb, "snapshot_date",
        (F.col("_prev_seen") == F.col("prev_snapshot_date")).alias("_kept"))
    arrivals = (here.groupBy(*pb, "snapshot_date")
                .agg(F.count_if(~F.coalesce("_kept", F.lit(False))).alias("new"),
                     F.count_if(F.coalesce("_kept", F.lit(False))).alias("kept")))
    departures = (seen.where(F.col("next_snapshot_date").isNotNull()
                             & ~F.coalesce(F.col("_next_seen") == F.col("next_snapshot_date"), F.lit(False)))
                  .groupBy(*pb, F.col("next_snapshot_date").alias("snapshot_date"))
                  .agg(F.count(F.lit(1)).alias("gone")))
    return (calendar.where(F.col("prev_snapshot_date").isNotNull())
            .join(arrivals, [*pb, "snapshot_date"], "left")
            .join(departures, [*pb, "snapshot_date"], "left")
            .select(*pb, "snapshot_date", "prev_snapshot_date",
                    F.coalesce("new", F.lit(0)).cast("bigint").alias("new"),
                    F.coalesce("kept", F.lit(0)).cast("bigint").alias("kept"),
                    F.coalesce("gone", F.lit(0)).cast("bigint").alias("gone")))


def approx_distinct(sellers: DataFrame, items: DataFrame) -> DataFrame:
    """Approximate distinct sellers and items per scope.

    DataSketches HLL sketches merge map-side, so a hot scope costs one small sketch per
    task. Unlike ``approx_count_distinct`` they count small groups exactly, which keeps
    every row's error small, not only the average.
    """
    def count(df: DataFrame, col: str, name: str) -> DataFrame:
        return (df.where(F.col(col).isNotNull()).groupBy(*SCOPE)
                .agg(F.hll_sketch_estimate(F.hll_sketch_agg(col, HLL_LG_K)).alias(name)))

    return (count(sellers, "seller", "sellers").join(count(items, "item", "items"), list(SCOPE), "full")
            .select(*SCOPE, F.coalesce("sellers", F.lit(0)).cast("bigint").alias("sellers"),
                    F.coalesce("items", F.lit(0)).cast("bigint").alias("items")))


def price_changes(prices: DataFrame) -> DataFrame:
    """Every change of an item's price between the snapshots that show one.

    ``prices`` has one row per platform, url and snapshot date with a readable price; dates
    without one are passed over, however many. The window holds an item's snapshots only.
    """
    earlier = Window.partitionBy("platform", "url").orderBy("snapshot_date")
    return (prices.select("platform", "url", "snapshot_date", "price", F.lag("snapshot_date").over(earlier).alias("previous_date"),
                          F.lag("price").over(earlier).alias("previous_price"))
            .where("price <> previous_price")
            .withColumn("change", (F.col("price") - F.col("previous_price")).cast("decimal(18,2)")))


def names_on_several_marketplaces(lines: DataFrame) -> DataFrame:
    """User names found on two marketplaces or more, with their distinct listings and brands.

    ``lines``: user_name, marketplace, url, brand_slug, snapshot_date. Distinct values are
    counted in two steps, first per value, so a name with very many lines fills no single task.
    """
    return (lines.where("user_name <> ''").groupBy("user_name")
            .agg(F.array_sort(F.collect_set("marketplace")).alias("marketplaces"),
                 F.count_distinct("marketplace", "url").alias("listings"), F.count_distinct("brand_slug").alias("brands"),
                 F.min("snapshot_date").alias("first_seen"), F.max("snapshot_date").alias("last_seen"))
            .where(F.size("marketplaces") >= 2)
            .withColumn("marketplaces", F.array_join("marketplaces", ",")))

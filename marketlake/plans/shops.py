"""Jobs over business vendor pages of the catalogue marketplaces (``shop_profiles``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import FILE_ORDER, SCOPE
from marketlake.functions.dates import slash_day_month_year
from marketlake.functions.privacy import tag_personal
from marketlake.functions.text import col, digits_as_long, first_number, strip_ws
from marketlake.plans.catalog import (AMAZON, AMAZON_HOUSE_NAME, AMAZON_HOUSE_URL, AMAZON_SELLER_PREFIX,
                                      CDISCOUNT, RAKUTEN, RAKUTEN_SHOP_PREFIX, cdiscount_vendor_url)
from marketlake.sources.tables import rows_of

TIMELINES = [("positive", "positive_timeline"), ("neutral", "neutral_timeline"),
             ("negative", "negative_timeline")]


def shop_profiles(spark: SparkSession, root: str, *platforms: str) -> DataFrame:
    return rows_of(spark, root, "shop_profiles", *platforms)


def lifetime_part(timeline: Column | str) -> Column:
    """The last of the four '/'-separated periods (30 days, 90 days, 12 months, lifetime)."""
    return F.substring_index(col(timeline), "/", -1)


def lifetime_share(timeline: Column | str) -> Column:
    part = strip_ws(F.replace(lifetime_part(timeline), F.lit("%"), F.lit("")))
    return F.when(part.rlike(r"^[0-9]+(\.[0-9]+)?$"), part).try_cast("double") / 100


def lifetime_count(timeline: Column | str) -> Column:
    part = F.regexp_replace(lifetime_part(timeline), "[, ]", "")
    return F.when(part.rlike(r"^[0-9]+$"), part).try_cast("bigint")


def capital_text(c: Column | str) -> Column:
    """Share capital with its currency marks removed; stays text."""
    return strip_ws(F.replace(F.replace(col(c), F.lit("EUR"), F.lit("")), F.lit("€"), F.lit("")))


def amazon_shop_url(ref: Column | str) -> Column:
    return F.concat(F.lit(AMAZON_SELLER_PREFIX), col(ref))


# ---- jobs -------------------------------------------------------------------------

def extract_lifetime_ratings(spark: SparkSession, root: str) -> DataFrame:
    positive = lifetime_share("positive_timeline")
    return shop_profiles(spark, root, AMAZON).select(
        *FILE_ORDER, positive.alias("positive"), lifetime_share("neutral_timeline").alias("neutral"),
        lifetime_share("negative_timeline").alias("negative"),
        lifetime_count("count_timeline").alias("rating_count"), positive.alias("rating"))


def strip_vendor_labels(spark: SparkSession, root: str) -> DataFrame:
    return shop_profiles(spark, root).select(*FILE_ORDER, capital_text("capital").alias("capital"))


def with_house_vendor(vendors: DataFrame) -> DataFrame:
    """Add the marketplace itself once per scope, so offers without a vendor match it.

    ``vendors`` carries the scope, ``url`` and ``name``; other columns are NULL on the
    added rows.
    """
    house = (vendors.select(*SCOPE).distinct()
             .select(*SCOPE, F.lit(AMAZON_HOUSE_URL).alias("url"), F.lit(AMAZON_HOUSE_NAME).alias("name")))
    return vendors.unionByName(house, allowMissingColumns=True)


def append_house_vendor(spark: SparkSession, root: str) -> DataFrame:
    rows = shop_profiles(spark, root, AMAZON).select(
        *SCOPE, amazon_shop_url("vendor_ref").alias("url"), "name", *FILE_ORDER)
    return with_house_vendor(rows).select(*SCOPE, "url", "name", *FILE_ORDER)


def amazon_vendors(df: DataFrame) -> DataFrame:
    positive = lifetime_share("positive_timeline")
    rows = df.select(
        amazon_shop_url("vendor_ref").alias("url"), "name", "description", positive.alias("rating"),
        lifetime_count("count_timeline").alias("rating_count"), F.col("address").alias("location"),
        slash_day_month_year("registration_date").alias("member_since"),
        "vat", "legal_name",
        F.col("count_timeline").alias("rating_count_timeline"),
        F.col("positive_timeline").alias("positive_rating_timeline"),
        F.col("neutral_timeline").alias("neutral_rating_timeline"),
        F.col("negative_timeline").alias("negative_rating_timeline"),
        positive.alias("positive_rating"), lifetime_share("neutral_timeline").alias("neutral_rating"),
        lifetime_share("negative_timeline").alias("negative_rating"),
        F.col("address").alias("address_commercial"),
        *SCOPE, *FILE_ORDER)
    return with_house_vendor(rows)


def cdiscount_vendors(df: DataFrame) -> DataFrame:
    return df.select(
        cdiscount_vendor_url("vendor_ref").alias("url"), "name", "description",
        first_number("rating").alias("rating"), digits_as_long("rating_count").alias("rating_count"),
        F.col("address").alias("location"), slash_day_month_year("registration_date").alias("member_since"),
        "vat", "legal_name", F.col("address").alias("address_hq"),
        capital_text("capital").alias("capital"),
        *SCOPE, *FILE_ORDER)


def rakuten_vendors(df: DataFrame) -> DataFrame:
    """Rakuten shops; a shop without a name cannot be matched to offers and is dropped."""
    return df.where(F.col("name").isNotNull()).select(
        F.concat(F.lit(RAKUTEN_SHOP_PREFIX), F.col("vendor_ref")).alias("url"), "name", "description",
        first_number("rating").alias("rating"), digits_as_long("rating_count").alias("rating_count"),
        F.col("address").alias("location"), slash_day_month_year("registration_date").alias("member_since"),
        "vat", "legal_name", capital_text("capital").alias("capital"),
        slash_day_month_year("last_online").alias("latest_online_date"),
        (first_number("acceptance_rate") / 100).alias("acceptance_rate"),
        *SCOPE, *FILE_ORDER)


def clean_catalog_vendors(spark: SparkSession, root: str) -> DataFrame:
    """Shops of the three catalogue marketplaces as shared vendor rows plus extras."""
    df = shop_profiles(spark, root)
    parts = [amazon_vendors(df.where(F.col("platform") == AMAZON)),
             cdiscount_vendors(df.where(F.col("platform") == CDISCOUNT)),
             rakuten_vendors(df.where(F.col("platform") == RAKUTEN))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return tag_personal(out)


# ---- reference SQL (DuckDB) -------------------------------------------------------

def _share_sql(c: str) -> str:
    part = f"regexp_replace(replace(split_part({c}, '/', -1), '%', ''), '^\\s+|\\s+$', '', 'g')"
    return f"CASE WHEN regexp_matches({part}, '^[0-9]+(\\.[0-9]+)?$') THEN TRY_CAST({part} AS DOUBLE) / 100 END"


_COUNT_SQL = ("CASE WHEN regexp_matches(regexp_replace(split_part(count_timeline, '/', -1), '[, ]', '', 'g'), '^[0-9]+$') "
              "THEN TRY_CAST(regexp_replace(split_part(count_timeline, '/', -1), '[, ]', '', 'g') AS BIGINT) END")

EXTRACT_LIFETIME_RATINGS_SQL = f"""
SELECT source_file, line_no, {_share_sql('positive_timeline')} AS positive, {_share_sql('neutral_timeline')} AS neutral,
       {_share_sql('negative_timeline')} AS negative, {_COUNT_SQL} AS rating_count,
       {_share_sql('positive_timeline')} AS rating
FROM shop_profiles WHERE platform = 'amazon_fr'"""

STRIP_VENDOR_LABELS_SQL = """
SELECT source_file, line_no, regexp_replace(replace(replace(capital, 'EUR', ''), '€', ''), '^\\s+|\\s+$', '', 'g') AS capital
FROM shop_profiles"""

APPEND_HOUSE_VENDOR_SQL = f"""
SELECT platform, brand_slug, snapshot_date, '{AMAZON_SELLER_PREFIX}' || vendor_ref AS url, name, source_file, line_no
FROM shop_profiles WHERE platform = 'amazon_fr'
UNION ALL
SELECT DISTINCT platform, brand_slug, snapshot_date, '{AMAZON_HOUSE_URL}', '{AMAZON_HOUSE_NAME}', NULL, NULL
FROM shop_profiles WHERE platform = 'amazon_fr'"""

REFERENCE_SQL = {
    "extract_lifetime_ratings": EXTRACT_LIFETIME_RATINGS_SQL,
    "strip_vendor_labels": STRIP_VENDOR_LABELS_SQL,
    "append_house_vendor": APPEND_HOUSE_VENDOR_SQL,
}

"""Vendor exports and search results of the resale platforms, cleaned into shared rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import SCOPE
from marketlake.functions.dates import ymd
from marketlake.functions.text import cut_query, digits_as_long, strip_ws, whole_number
from marketlake.operators.dedup import FILE_ORDER, keep_first, keep_last
from marketlake.sources.tables import read_table, rows_of

# Flag column and the payment method's name in Vinted's vendor export.
PAYMENT_METHODS = {"bank_card": "Carte bancaire", "sofort": "Sofort", "apple_pay": "Apple Pay", "paypal": "PayPal",
                   "ideal": "iDeal", "credit_card": "Credit card"}
MEMBER_SINCE_BADGE = r"Member Since \d{4} \|"


def written_date(c: str) -> Column:
    """The date at the start of an ISO 8601 text, whatever its offset."""
    return F.try_to_date(F.regexp_extract(c, r"^\s*(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")


def clean_us_resale_vendors(spark: SparkSession, root: str) -> DataFrame:
    """Mercari vendors (the first line of each profile) and all Poshmark closets."""
    place = [*SCOPE, *FILE_ORDER]
    profile = cut_query("vendor_ref")
    mercari = keep_first(
        rows_of(spark, root, "resale_vendors", "mercari_com")
        .withColumn("url", F.when(profile.endswith("/"), profile).otherwise(F.concat(profile, F.lit("/")))), [*SCOPE, "url"])
    year = F.regexp_extract("created_at", r"^\s*(\d{4})\s*$", 1)
    counts = [digits_as_long(name).alias(name) for name in ("listings", "sales", "followers")]
    mercari = mercari.select(
        *place, "url", "name", F.lit(None).cast("string").alias("description"),
        strip_ws("rating").try_cast("double").alias("rating"), digits_as_long("rating_count").alias("rating_count"),
        F.lit(None).cast("string").alias("location"), ymd(year, F.lit("1"), F.lit("1")).alias("member_since"),
        strip_ws(F.regexp_replace("badges", MEMBER_SINCE_BADGE, "")).alias("badges"), *counts)
    poshmark = rows_of(spark, root, "resale_vendors", "poshmark_com").select(
        *place, F.concat(F.lit("https://poshmark.com/closet/"), "vendor_ref").alias("url"), F.col("vendor_ref").alias("name"),
        "description", F.lit(None).cast("double").alias("rating"), F.lit(None).cast("bigint").alias("rating_count"),
        F.concat_ws(", ", "zipcode", "city", "state", F.lit("USA")).alias("location"),
        written_date("created_at").alias("member_since"), F.lit(None).cast("string").alias("badges"), *counts)
    return mercari.unionByName(poshmark)


def clean_vinted_vendors(spark: SparkSession, root: str) -> DataFrame:
    """The last line of each Vinted vendor. The second export format has only URL and name."""
    rows = keep_last(rows_of(spark, root, "resale_vendors", "vinted_v1_fr", "vinted_v2_fr", "vinted_v3_fr"),
                     [*SCOPE, "vendor_ref"])

    def detail(value: Column, name: str) -> Column:
        return F.when(F.col("platform") != "vinted_v2_fr", value).alias(name)

    ratings = [F.coalesce(whole_number(f"{kind}_count"), F.lit(0)) for kind in ("positive", "neutral", "negative")]
    return rows.select(
        *SCOPE, *FILE_ORDER, F.col("vendor_ref").alias("url"), "name", detail(F.col("description"), "description"),
        detail(strip_ws("rating").try_cast("double"), "rating"), detail(sum(ratings[1:], ratings[0]), "rating_count"),
        detail(F.when(F.coalesce("city", "country").isNotNull(), F.concat_ws(", ", "city", "country")), "location"),
        detail(written_date("created_at"), "member_since"),
        *[detail(whole_number(name), name) for name in ("listings", "sales", "followers")],
        *[detail(F.coalesce(F.contains("payment_methods", F.lit(method)), F.lit(False)), name)
          for name, method in PAYMENT_METHODS.items()])


def clean_vinted_search_keys(spark: SparkSession, root: str) -> DataFrame:
    """The listing key of every search result, which tells the listings still on offer."""
    item = F.substring_index(F.substring_index("url", "/", -1), "-", 1)
    key = F.lower(F.concat(F.coalesce("vendor_url", F.lit("")), F.lit(" "), item))
    return read_table(spark, root, "vinted_search").select(*SCOPE, *FILE_ORDER, key.alias("listing_key"))


# ---- reference SQL (DuckDB) -------------------------------------------------------

_PLACE = "platform, brand_slug, snapshot_date, source_file, line_no"
_DATE = r"TRY_CAST(regexp_extract(created_at, '^\s*(\d{4}-\d{2}-\d{2})', 1) AS DATE)"


def _digits_sql(name: str) -> str:
    return f"TRY_CAST(regexp_replace({name}, '[^0-9]', '', 'g') AS BIGINT) AS {name}"


CLEAN_US_RESALE_VENDORS_SQL = rf"""
WITH m AS (SELECT *, rtrim(split_part(vendor_ref, '?', 1), '/') || '/' AS url FROM resale_vendors
           WHERE platform = 'mercari_com'
           QUALIFY row_number() OVER (PARTITION BY platform, brand_slug, snapshot_date, url ORDER BY source_file, line_no) = 1)
SELECT {_PLACE}, url, name, NULL AS description, TRY_CAST(rating AS DOUBLE) AS rating, {_digits_sql('rating_count')},
       NULL AS location, TRY_CAST(created_at || '-01-01' AS DATE) AS member_since,
       trim(regexp_replace(badges, 'Member Since [0-9]{{4}} \|', '', 'g')) AS badges,
       {_digits_sql('listings')}, {_digits_sql('sales')}, {_digits_sql('followers')} FROM m
UNION ALL
SELECT {_PLACE}, 'https://poshmark.com/closet/' || vendor_ref, vendor_ref, description, NULL, NULL,
       concat_ws(', ', zipcode, city, state, 'USA'), {_DATE}, NULL,
       {_digits_sql('listings')}, {_digits_sql('sales')}, {_digits_sql('followers')}
FROM resale_vendors WHERE platform = 'poshmark_com'"""

_FLAGS_SQL = ", ".join(f"CASE WHEN full_row THEN coalesce(contains(payment_methods, '{method}'), false) END AS {name}"
                       for name, method in PAYMENT_METHODS.items())
CLEAN_VINTED_VENDORS_SQL = f"""
WITH v AS (SELECT *, platform <> 'vinted_v2_fr' AS full_row FROM resale_vendors WHERE starts_with(platform, 'vinted')
           QUALIFY row_number() OVER (PARTITION BY platform, brand_slug, snapshot_date, vendor_ref
                                      ORDER BY source_file DESC, line_no DESC) = 1)
SELECT {_PLACE}, vendor_ref AS url, name, CASE WHEN full_row THEN description END AS description,
       CASE WHEN full_row THEN TRY_CAST(rating AS DOUBLE) END AS rating,
       CASE WHEN full_row THEN coalesce(TRY_CAST(positive_count AS BIGINT), 0) + coalesce(TRY_CAST(neutral_count AS BIGINT), 0)
            + coalesce(TRY_CAST(negative_count AS BIGINT), 0) END AS rating_count,
       CASE WHEN full_row AND coalesce(city, country) IS NOT NULL THEN concat_ws(', ', city, country) END AS location,
       CASE WHEN full_row THEN {_DATE} END AS member_since,
       CASE WHEN full_row THEN TRY_CAST(listings AS BIGINT) END AS listings,
       CASE WHEN full_row THEN TRY_CAST(sales AS BIGINT) END AS sales,
       CASE WHEN full_row THEN TRY_CAST(followers AS BIGINT) END AS followers, {_FLAGS_SQL} FROM v"""

CLEAN_VINTED_SEARCH_KEYS_SQL = f"""
SELECT {_PLACE}, lower(coalesce(vendor_url, '') || ' ' || split_part(split_part(url, '/', -1), '-', 1)) AS listing_key
FROM vinted_search"""

REFERENCE_SQL = {
    "clean_us_resale_vendors": CLEAN_US_RESALE_VENDORS_SQL,
    "clean_vinted_vendors": CLEAN_VINTED_VENDORS_SQL,
    "clean_vinted_search_keys": CLEAN_VINTED_SEARCH_KEYS_SQL,
}

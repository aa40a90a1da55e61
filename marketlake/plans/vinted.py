"""Jobs over the second and third Vinted export formats: listings and search results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import FILE_ORDER, SCOPE
from marketlake.functions import categories
from marketlake.functions.literals import lookup_last, parse_json_object
from marketlake.functions.money import AMOUNT_TYPE
from marketlake.functions.text import cut_query, first_match, strip_ws, whole_number
from marketlake.operators.dedup import keep_last
from marketlake.sources.tables import rows_of

SECOND, THIRD = "vinted_v2_fr", "vinted_v3_fr"

# Labels of the third format's item details, and the column each fills.
DETAILS = {"brand": "Marque", "size": "Taille", "condition": "État", "color": "Couleur",
           "location": "Emplacement", "date_posted": "Ajouté"}
VIEWS, INTERESTED, PAYMENT = "Nombre de vues", "Intéressés·ées", "Modes de paiement"


def listing_key(vendor_url: str, url: str) -> Column:
    """Vendor URL and item number in lower case: it outlives a new title in the item's URL."""
    item = F.substring_index(F.substring_index(url, "/", -1), "-", 1)
    return F.lower(F.concat(F.coalesce(vendor_url, F.lit("")), F.lit(" "), item))


def clean_listings(rows: DataFrame) -> DataFrame:
    """The last line of each listing URL as a shared listing row with Vinted's extras.

    Only the third format has item details; a label that is missing leaves its column NULL,
    but an unknown payment method is one that is not offered.
    """
    staged = keep_last(rows, [*SCOPE, "url"]).withColumn("_details", parse_json_object("details"))
    third = F.col("platform") == THIRD

    def detail(label: str) -> Column:
        return F.when(third, lookup_last(F.col("_details"), label))

    staged = staged.select(
        "*", *(detail(label).alias(f"_{name}") for name, label in DETAILS.items()), detail(PAYMENT).alias("_payment"),
        F.when(third, categories.from_multilingual_path("url")["gender"]).otherwise(
            categories.from_url_path("url")["gender"]).alias("_gender"),
        F.when(third, categories.from_multilingual_path("url")["category"]).otherwise(
            categories.from_url_path("url")["category"]).alias("_category"))
    interested = F.regexp_extract(detail(INTERESTED), r"(\d+)", 1).try_cast("bigint")
    methods = {"bank_card": "Carte bancaire", "paypal": "PayPal"}
    return staged.select(
        *SCOPE, *FILE_ORDER, listing_key("vendor_url", "url").alias("listing_key"), "url", "title", "description",
        F.col("_category").alias("category"), F.col("_gender").alias("gender"),
        strip_ws("price").try_cast(AMOUNT_TYPE).alias("price"), "currency", F.col("_condition").alias("condition"),
        F.col("_location").alias("location"), F.col("_date_posted").alias("date_posted"), "vendor_url",
        F.when(third, F.col("_brand")).otherwise(F.col("brand")).alias("brand"), F.col("_color").alias("color"),
        F.col("_size").alias("size"), interested.alias("active_bid_count"),
        whole_number("favourite_count").alias("favourite_count"), whole_number(detail(VIEWS)).alias("view_count"),
        strip_ws("for_swap").try_cast("boolean").alias("is_for_swap"),
        *(F.when(third, F.coalesce(F.col("_payment").contains(method), F.lit(False))).alias(name)
          for name, method in methods.items()),
        cut_query("image_url").alias("image"))


def listing_lifetimes(listings: DataFrame, results: DataFrame) -> DataFrame:
    """Per brand and listing key: the first and last snapshot that shows it, and whether the
    brand's latest search still does. One aggregate over both tables gives all but the latter's
    date, which is one row per brand."""
    key = listing_key("vendor_url", "url").alias("listing_key")
    line = F.struct("snapshot_date", *FILE_ORDER, "url", "title").alias("line")
    seen = listings.select("brand_slug", key, "snapshot_date", line, F.lit(None).cast("date").alias("searched"))
    found = results.select("brand_slug", key, "snapshot_date", F.lit(None).alias("line"), F.col("snapshot_date").alias("searched"))
    keys = (seen.unionByName(found).groupBy("brand_slug", "listing_key")
            .agg(F.min("snapshot_date").alias("first_seen"), F.max("snapshot_date").alias("last_seen"),
                 F.max("line").alias("line"), F.max("searched").alias("searched")).where("line is not null"))
    latest = results.groupBy("brand_slug").agg(F.max("snapshot_date").alias("latest"))
    on_offer = F.when(F.col("latest").isNotNull(), F.coalesce(F.col("searched") == F.col("latest"), F.lit(False)))
    return keys.join(latest, "brand_slug", "left").select(
        "brand_slug", "listing_key", "line.url", "line.title", "first_seen", "last_seen", on_offer.alias("on_offer"))


def clean_vinted_listings(spark: SparkSession, root: str) -> DataFrame:
    return clean_listings(rows_of(spark, root, "vinted_listings", SECOND, THIRD))


def vinted_listing_lifetimes(spark: SparkSession, root: str) -> DataFrame:
    """How long each listing of the third format has been on offer, and whether it still is."""
    return listing_lifetimes(rows_of(spark, root, "vinted_listings", THIRD), rows_of(spark, root, "vinted_search", THIRD))


# ---- reference SQL (DuckDB) -------------------------------------------------------

_KEY = "lower(coalesce(vendor_url, '') || ' ' || split_part(split_part(url, '/', -1), '-', 1))"

VINTED_LISTING_LIFETIMES_SQL = f"""
WITH l AS (SELECT brand_slug, {_KEY} AS listing_key, snapshot_date, source_file, line_no, url, title
           FROM vinted_listings WHERE platform = 'vinted_v3_fr'),
s AS (SELECT DISTINCT brand_slug, {_KEY} AS listing_key, snapshot_date FROM vinted_search WHERE platform = 'vinted_v3_fr'),
seen AS (SELECT brand_slug, listing_key, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen
         FROM (SELECT brand_slug, listing_key, snapshot_date FROM l UNION ALL FROM s) GROUP BY ALL),
k AS (SELECT * FROM l QUALIFY row_number() OVER (PARTITION BY brand_slug, listing_key
                                                 ORDER BY snapshot_date DESC, source_file DESC, line_no DESC) = 1)
SELECT brand_slug, listing_key, url, title, first_seen, last_seen,
       CASE WHEN EXISTS (FROM s WHERE s.brand_slug = k.brand_slug) THEN
         EXISTS (FROM s WHERE s.brand_slug = k.brand_slug AND s.listing_key = k.listing_key
                          AND s.snapshot_date = (SELECT max(snapshot_date) FROM s t WHERE t.brand_slug = k.brand_slug)) END AS on_offer
FROM k JOIN seen USING (brand_slug, listing_key)"""

REFERENCE_SQL = {"vinted_listing_lifetimes": VINTED_LISTING_LIFETIMES_SQL}

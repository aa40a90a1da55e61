"""Jobs that apply one rule across several marketplaces' tables, and the projections
into the shared listings and vendors schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import FILE_ORDER, SCOPE
from marketlake.functions.dates import slash_day_month_year, slash_month_day_short_year
from marketlake.functions.literals import (lookup_last, parse_json_object, parse_object, parse_pairs,
                                           parse_string_list, with_staged)
from marketlake.functions.privacy import tag_personal
from marketlake.functions.text import cut_query, digits_as_long
from marketlake.operators import reports
from marketlake.plans import catalog, ebay_listings, ebay_sellers, resale, shops
from marketlake.sources.tables import read_table, rows_of

# The shared listings schema: every platform's clean listings start with these.
LISTING_COLUMNS = ["listing_key", "url", "title", "description", "category", "gender", "price",
                   "currency", "condition", "location", "date_posted", "vendor_url"]
# The shared vendors schema.
VENDOR_COLUMNS = ["url", "name", "description", "rating", "rating_count", "location", "member_since"]


def _tagged(df: DataFrame, table: str, *cols: Column) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), *FILE_ORDER, *cols)


def normalize_ratings(spark: SparkSession, root: str) -> DataFrame:
    products = rows_of(spark, root, "catalog_products", catalog.AMAZON, catalog.RAKUTEN)
    product_rating = F.when(F.col("platform") == catalog.RAKUTEN,
                            catalog.rakuten_product_rating("rating", "rating_count")).otherwise(
        catalog.star_share("rating"))
    sellers = read_table(spark, root, "raw_sellers")
    return _tagged(products, "catalog_products", product_rating.alias("rating")).unionByName(
        _tagged(sellers, "raw_sellers", ebay_sellers.share_of_hundred("rating").alias("rating")))


def normalize_counts(spark: SparkSession, root: str) -> DataFrame:
    return (_tagged(read_table(spark, root, "catalog_products"), "catalog_products",
                    digits_as_long("rating_count").alias("rating_count"))
            .unionByName(_tagged(read_table(spark, root, "shop_profiles"), "shop_profiles",
                                 digits_as_long("rating_count").alias("rating_count"))))


def normalize_conditions(spark: SparkSession, root: str) -> DataFrame:
    listings = ebay_listings.with_item_specifics(ebay_listings.raw_listings(spark, root))
    offers = rows_of(spark, root, "catalog_offers", catalog.RAKUTEN)
    return (_tagged(listings, "raw_listings",
                    ebay_listings.condition_text(F.col("_attrs")).alias("condition"))
            .unionByName(_tagged(offers, "catalog_offers",
                                 F.replace(F.col("condition"), F.lit("Produit"), F.lit("")).alias("condition"))))


def build_vendor_urls(spark: SparkSession, root: str) -> DataFrame:
    offers = rows_of(spark, root, "catalog_offers", catalog.AMAZON, catalog.RAKUTEN)
    offer_url = F.when(F.col("platform") == catalog.AMAZON, catalog.amazon_vendor_url("vendor_ref")).otherwise(
        F.concat(F.lit(catalog.RAKUTEN_SHOP_PREFIX), F.col("vendor_ref")))
    listings = rows_of(spark, root, "resale_listings", resale.POSHMARK, resale.LEBONCOIN)
    listing_url = F.concat(F.when(F.col("platform") == resale.POSHMARK, F.lit(resale.POSHMARK_CLOSET_PREFIX))
                           .otherwise(F.lit(resale.LEBONCOIN_PROFILE_PREFIX)), F.col("vendor_ref"))
    return (_tagged(offers, "catalog_offers", offer_url.alias("vendor_url"))
            .unionByName(_tagged(listings, "resale_listings", listing_url.alias("vendor_url"))))


def normalize_local_dates(spark: SparkSession, root: str) -> DataFrame:
    shops_df = read_table(spark, root, "shop_profiles")
    mercari = with_staged(rows_of(spark, root, "resale_listings", resale.MERCARI), "_posted",
                          parse_object("details"), lambda m: lookup_last(m, "Posted"))
    posted = F.col("_posted")
    return (_tagged(shops_df, "shop_profiles", slash_day_month_year("registration_date").alias("date_1"),
                    slash_day_month_year("last_online").alias("date_2"))
            .unionByName(_tagged(mercari, "resale_listings", slash_month_day_short_year(posted).alias("date_1"),
                                 F.lit(None).cast("date").alias("date_2"))))


def drop_unusable_vendors(spark: SparkSession, root: str) -> DataFrame:
    """Seller rows that identify a vendor: a URL of 3+ characters, and for Rakuten shops
    (known only by name) a name."""
    sellers = read_table(spark, root, "raw_sellers").where(F.length("url") >= 3)
    shop_rows = read_table(spark, root, "shop_profiles").where(
        (F.col("platform") != catalog.RAKUTEN) | F.col("name").isNotNull())
    return _tagged(sellers, "raw_sellers").unionByName(_tagged(shop_rows, "shop_profiles"))


def approx_distinct_sellers(spark: SparkSession, root: str) -> DataFrame:
    listings = ebay_listings.raw_listings(spark, root)
    others = read_table(spark, root, "resale_listings")
    sellers = (listings.select(*SCOPE, cut_query("seller_url").alias("seller"))
               .unionByName(others.select(*SCOPE, F.col("vendor_ref").alias("seller"))))
    items = (listings.select(*SCOPE, cut_query("url").alias("item"))
             .unionByName(others.select(*SCOPE, F.col("url").alias("item"))))
    return reports.approx_distinct(sellers, items)


def user_name(seller: str) -> Column:
    """The user name in a seller's name or profile URL, in lower case."""
    return F.lower(F.substring_index(F.regexp_replace(cut_query(seller), r"/\z", ""), "/", -1))


RESALE_MARKETPLACES = {resale.MERCARI: "mercari", resale.POSHMARK: "poshmark", resale.VINTED: "vinted"}


def sellers_across_marketplaces(spark: SparkSession, root: str) -> DataFrame:
    """Sellers who use one user name on several marketplaces, with their listings and brands.

    The countries and export formats of a marketplace count as one.
    """
    def lines(table: DataFrame, marketplace: Column, seller: str) -> DataFrame:
        return table.select(user_name(seller).alias("user_name"), marketplace.alias("marketplace"),
                            cut_query("url").alias("url"), "brand_slug", "snapshot_date")

    name = F.create_map(*[F.lit(text) for pair in RESALE_MARKETPLACES.items() for text in pair])[F.col("platform")]
    return reports.names_on_several_marketplaces(
        lines(read_table(spark, root, "raw_listings"), F.lit("ebay"), "seller_name")
        .unionByName(lines(rows_of(spark, root, "resale_listings", *RESALE_MARKETPLACES), name, "vendor_ref"))
        .unionByName(lines(read_table(spark, root, "vinted_listings"), F.lit("vinted"), "vendor_url")))


def _parse_outcomes(df: DataFrame, table: str, column: str, parsed: Column) -> DataFrame:
    text = F.col(column)
    present = text.isNotNull() & (F.trim(text) != "")
    return df.select(F.lit(table).alias("table_name"), "platform", F.lit(column).alias("column_name"),
                     present.alias("_present"), (present & parsed.isNull()).alias("_failed"))


def attribute_parse_failures(spark: SparkSession, root: str) -> DataFrame:
    """Per table, platform and serialized attribute column: the non-blank cells, and how
    many of them the cleaning jobs' own parsers cannot read (those rows get NULL
    attributes). eBay item specifics are strict JSON; Amazon details, specs and category
    lists and resale details are JSON or Python literals; Cdiscount details are JSON
    name/value pairs."""
    listings = read_table(spark, root, "raw_listings")
    amazon = rows_of(spark, root, "catalog_products", catalog.AMAZON)
    cdiscount = rows_of(spark, root, "catalog_products", catalog.CDISCOUNT)
    resale_rows = read_table(spark, root, "resale_listings")
    parts = [
        _parse_outcomes(listings, "raw_listings", "description", parse_json_object("description")),
        _parse_outcomes(amazon, "catalog_products", "details", parse_object("details")),
        _parse_outcomes(amazon, "catalog_products", "specs", parse_object("specs")),
        _parse_outcomes(amazon, "catalog_products", "category_raw", parse_string_list("category_raw")),
        _parse_outcomes(cdiscount, "catalog_products", "details", parse_pairs("details")),
        _parse_outcomes(resale_rows, "resale_listings", "details", parse_object("details")),
    ]
    cells = parts[0]
    for p in parts[1:]:
        cells = cells.unionByName(p)
    return (cells.groupBy("table_name", "platform", "column_name")
            .agg(F.count_if("_present").alias("cells"), F.count_if("_failed").alias("unreadable")))


def conform(df: DataFrame, shared: list[str]) -> DataFrame:
    """Shared columns first, typed NULLs for any a platform lacks, then the scope, the
    line, and every platform extra packed into an ``extras`` text map."""
    present = set(df.columns)
    fixed = [*shared, *SCOPE, *FILE_ORDER]
    extras = [c for c in df.columns if c not in fixed]
    packed = (F.map_from_arrays(F.array(*[F.lit(c) for c in extras]),
                                F.array(*[F.col(c).cast("string") for c in extras]))
              if extras else F.create_map().cast("map<string,string>"))
    return df.select(*[F.col(c) if c in present else F.lit(None).alias(c) for c in shared],
                     *SCOPE, *FILE_ORDER, packed.alias("extras"))


LISTING_TYPES = {"price": "decimal(18,2)", "date_posted": "timestamp_ntz"}
VENDOR_TYPES = {"rating": "double", "rating_count": "bigint", "member_since": "date"}


def _typed(df: DataFrame, types: dict[str, str]) -> DataFrame:
    return df.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in df.columns])


def conform_listings(spark: SparkSession, root: str) -> DataFrame:
    """Every platform's clean listings in the shared twelve-column schema plus extras."""
    parts = [ebay_listings.clean_ebay_listings(spark, root), catalog.clean_catalog_listings(spark, root),
             resale.clean_resale_listings(spark, root)]
    out = None
    for p in parts:
        p = _typed(conform(p, LISTING_COLUMNS), LISTING_TYPES)
        out = p if out is None else out.unionByName(p)
    return out


def conform_vendors(spark: SparkSession, root: str) -> DataFrame:
    """eBay sellers and catalogue shops in the shared seven-column vendor schema plus extras."""
    parts = [ebay_sellers.clean_ebay_sellers(spark, root), shops.clean_catalog_vendors(spark, root)]
    out = None
    for p in parts:
        p = _typed(conform(p, VENDOR_COLUMNS), VENDOR_TYPES)
        out = p if out is None else out.unionByName(p)
    # Shop addresses land in location and legal names and tax numbers in extras.
    return tag_personal(out, ["location", "extras"])


# ---- reference SQL (DuckDB) -------------------------------------------------------

def _first_number_sql(c: str) -> str:
    return f"TRY_CAST(replace(NULLIF(regexp_extract({c}, '(\\d+(?:[.,]\\d+)?)', 1), ''), ',', '.') AS DOUBLE)"


def _digits_sql(c: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_replace({c}, '[^0-9]', '', 'g'), '') AS BIGINT)"


NORMALIZE_RATINGS_SQL = f"""
SELECT 'catalog_products' AS table_name, source_file, line_no,
       CASE WHEN platform = 'rakuten_fr' AND NOT coalesce(regexp_matches(rating_count, '[1-9]'), false) THEN NULL
            ELSE {_first_number_sql('rating')} / 5 END AS rating
FROM catalog_products WHERE platform IN ('amazon_fr', 'rakuten_fr')
UNION ALL
SELECT 'raw_sellers', source_file, line_no, {_first_number_sql('rating')} / 100 FROM raw_sellers"""

NORMALIZE_COUNTS_SQL = f"""
SELECT 'catalog_products' AS table_name, source_file, line_no, {_digits_sql('rating_count')} AS rating_count
FROM catalog_products
UNION ALL
SELECT 'shop_profiles', source_file, line_no, {_digits_sql('rating_count')} FROM shop_profiles"""

NORMALIZE_CONDITIONS_SQL = """
SELECT 'raw_listings' AS table_name, source_file, line_no,
       split_part(CASE WHEN json_valid(description) THEN
                    json_extract_string(description, CASE WHEN platform = 'ebay_fr' THEN '$."État:"'
                                                          ELSE '$."Condition:"' END) END, ':', 1) AS condition
FROM raw_listings
UNION ALL
SELECT 'catalog_offers', source_file, line_no, replace(condition, 'Produit', '')
FROM catalog_offers WHERE platform = 'rakuten_fr'"""

BUILD_VENDOR_URLS_SQL = """
SELECT 'catalog_offers' AS table_name, source_file, line_no,
       CASE WHEN platform = 'amazon_fr' THEN
              CASE WHEN vendor_ref IS NULL OR vendor_ref = '' THEN 'https://www.amazon.fr'
                   ELSE 'https://www.amazon.fr/sp?seller=' || vendor_ref END
            ELSE 'https://fr.shopping.rakuten.com/boutique/' || vendor_ref END AS vendor_url
FROM catalog_offers WHERE platform IN ('amazon_fr', 'rakuten_fr')
UNION ALL
SELECT 'resale_listings', source_file, line_no,
       CASE WHEN platform = 'poshmark_com' THEN 'https://poshmark.com/closet/'
            ELSE 'https://www.leboncoin.fr/profil/' END || vendor_ref
FROM resale_listings WHERE platform IN ('poshmark_com', 'leboncoin_fr')"""


def _dmy_sql(c: str) -> str:
    s = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return (f"CASE WHEN regexp_matches({s}, '^\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}$') THEN "
            f"try_strptime(split_part({s}, '/', 3) || '-' || split_part({s}, '/', 2) || '-' || split_part({s}, '/', 1),"
            f" '%Y-%m-%d')::DATE END")


_POSTED = ("regexp_replace(CASE WHEN json_valid(details) THEN json_extract_string(details, '$.Posted') END,"
           " '^\\s+|\\s+$', '', 'g')")

NORMALIZE_LOCAL_DATES_SQL = f"""
SELECT 'shop_profiles' AS table_name, source_file, line_no, {_dmy_sql('registration_date')} AS date_1,
       {_dmy_sql('last_online')} AS date_2
FROM shop_profiles
UNION ALL
SELECT 'resale_listings', source_file, line_no,
       CASE WHEN regexp_matches({_POSTED}, '^\\d{{1,2}}/\\d{{1,2}}/\\d{{2}}$') THEN
         try_strptime((CASE WHEN split_part({_POSTED}, '/', 3)::INT >= 69 THEN 1900 ELSE 2000 END
                       + split_part({_POSTED}, '/', 3)::INT)::VARCHAR || '-' || split_part({_POSTED}, '/', 1)
                      || '-' || split_part({_POSTED}, '/', 2), '%Y-%m-%d')::DATE END,
       NULL::DATE
FROM resale_listings WHERE platform = 'mercari_com'"""

DROP_UNUSABLE_VENDORS_SQL = """
SELECT 'raw_sellers' AS table_name, source_file, line_no FROM raw_sellers WHERE length(url) >= 3
UNION ALL
SELECT 'shop_profiles', source_file, line_no FROM shop_profiles WHERE platform <> 'rakuten_fr' OR name IS NOT NULL"""

SELLERS_ACROSS_MARKETPLACES_SQL = """
WITH lines AS (
  SELECT seller_name AS seller, 'ebay' AS marketplace, url, brand_slug, snapshot_date FROM raw_listings
  UNION ALL SELECT vendor_ref, split_part(platform, '_', 1), url, brand_slug, snapshot_date FROM resale_listings
  WHERE platform IN ('mercari_com', 'poshmark_com', 'vinted_v1_fr')
  UNION ALL SELECT vendor_url, 'vinted', url, brand_slug, snapshot_date FROM vinted_listings)
SELECT lower(split_part(regexp_replace(split_part(seller, '?', 1), '/$', ''), '/', -1)) AS user_name,
       string_agg(DISTINCT marketplace, ',' ORDER BY marketplace) AS marketplaces,
       count(DISTINCT (marketplace, split_part(url, '?', 1))) AS listings, count(DISTINCT brand_slug) AS brands,
       min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen
FROM lines GROUP BY 1 HAVING user_name <> '' AND count(DISTINCT marketplace) >= 2"""

REFERENCE_SQL = {
    "sellers_across_marketplaces": SELLERS_ACROSS_MARKETPLACES_SQL,
    "normalize_ratings": NORMALIZE_RATINGS_SQL,
    "normalize_counts": NORMALIZE_COUNTS_SQL,
    "normalize_conditions": NORMALIZE_CONDITIONS_SQL,
    "build_vendor_urls": BUILD_VENDOR_URLS_SQL,
    "normalize_local_dates": NORMALIZE_LOCAL_DATES_SQL,
    "drop_unusable_vendors": DROP_UNUSABLE_VENDORS_SQL,
}

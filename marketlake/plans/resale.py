"""Jobs over second-hand marketplace listings (``resale_listings``): vinted_v1_fr,
mercari_com, poshmark_com and leboncoin_fr."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import FILE_ORDER, SCOPE
from marketlake.functions import categories
from marketlake.functions.dates import iso_wall_clock, slash_month_day_short_year
from marketlake.functions.literals import last_wins_map, lookup_last, parse_object, with_staged
from marketlake.functions.money import AMOUNT_TYPE, only_amount, parse_price, plain_amount
from marketlake.functions.text import (col, cut_query, digits_as_long, last_match, nth, split_pipes,
                                       strip_ws)
from marketlake.operators.dedup import keep_first, keep_last
from marketlake.operators.reports import price_changes
from marketlake.sources.tables import rows_of

VINTED, MERCARI, POSHMARK, LEBONCOIN = "vinted_v1_fr", "mercari_com", "poshmark_com", "leboncoin_fr"

# Vendor profile URL prefixes.
POSHMARK_CLOSET_PREFIX = "https://poshmark.com/closet/"
LEBONCOIN_PROFILE_PREFIX = "https://www.leboncoin.fr/profil/"

# Vinted payment method flags and the label that sets each (case-sensitive).
VINTED_PAYMENT_FLAGS = [("bank_card", "Carte bancaire"), ("sofort", "Sofort"), ("apple_pay", "Apple Pay"),
                        ("paypal", "PayPal"), ("ideal", "iDeal"), ("credit_card", "Credit card")]

# Mercari item details read from the details map, and the column each fills.
MERCARI_DETAILS = [
    ("Shipping", "shipping"), ("Condition", "condition"), ("Posted", "posted"),
    ("Description", "description"), ("Brand", "brand"), ("Size", "size"), ("Tags", "tags"),
    ("Material", "material"), ("End Use", "end_use"), ("Style", "style"), ("Heel Height", "heel_height"),
    ("Dress Style", "dress_style"), ("Dress Occasion", "dress_occasion"), ("Heel Type", "heel_type"),
    ("Model", "model"), ("Color", "color"), ("Shaft Height", "shaft_height"),
    ("Product Line", "product_line"), ("Product Type", "product_type"), ("Metal Type", "metal_type"),
]


def resale_listings(spark: SparkSession, root: str, *platforms: str) -> DataFrame:
    return rows_of(spark, root, "resale_listings", *platforms)


def shipping_terms(text: Column | str) -> Column:
    """'$4.99 | 2-4 days | from Ohio' as price, currency, delivery time and origin.

    Three parts are read by position; otherwise each part is classed by keyword, the
    last match winning.
    """
    parts = F.transform(split_pipes(col(text)), strip_ws)
    three = F.size(parts) == 3
    price_text = F.when(three, nth(parts, 1)).otherwise(
        last_match(parts, lambda p: p.contains("$") | p.contains("Free")))
    time_text = F.when(three, nth(parts, 2)).otherwise(last_match(parts, lambda p: p.contains("days")))
    origin = F.when(three, nth(parts, 3)).otherwise(last_match(parts, lambda p: p.contains("from")))
    price = parse_price(price_text, zero_word="Free")
    return F.struct(price["amount"].alias("shipping_price"), price["currency"].alias("shipping_currency"),
                    time_text.alias("shipping_time"),
                    F.regexp_replace(origin, "^from ", "").alias("shipping_from"))


def compose_location(*parts: Column | str) -> Column:
    """Non-empty parts joined by ', ', then outer commas and outer spaces removed."""
    joined = F.concat_ws(", ", *[F.when(col(p) != "", col(p)) for p in parts])
    return strip_ws(F.regexp_replace(joined, r"^,+|,+$", ""))


def primary_image(images: Column | str) -> Column:
    return F.substring_index(col(images), "|", 1)


def vinted_item_id(url: Column | str) -> Column:
    """The item ID: the last path segment up to its first '-'."""
    last = F.substring_index(cut_query(url), "/", -1)
    return F.substring_index(last, "-", 1)


def listing_key(vendor_url: Column, item: Column) -> Column:
    return F.concat(F.lower(F.coalesce(vendor_url, F.lit(""))), F.lit(" "), F.lower(item))


def vinted_payment_flags(text: Column | str, names: list[str] | None = None) -> list[Column]:
    text = F.coalesce(col(text), F.lit(""))
    return [text.contains(label).alias(name) for name, label in VINTED_PAYMENT_FLAGS
            if names is None or name in names]


def _amount(c: Column | str) -> Column:
    """A plain or grouped number as decimal(18,2) (single-number prices)."""
    return parse_price(c)["amount"].cast(AMOUNT_TYPE)


# ---- jobs -------------------------------------------------------------------------

def _categories(platform: str, struct: Column, spark, root) -> DataFrame:
    return resale_listings(spark, root, platform).select(*FILE_ORDER, struct.alias("c")).select(*FILE_ORDER, "c.*")


def categorize_from_slash_path(spark: SparkSession, root: str) -> DataFrame:
    return _categories(MERCARI, categories.from_slash_path("category_path", "brand_slug"), spark, root)


def categorize_from_columns(spark: SparkSession, root: str) -> DataFrame:
    return _categories(POSHMARK, categories.from_columns("category_path"), spark, root)


def categorize_from_url_path(spark: SparkSession, root: str) -> DataFrame:
    return _categories(VINTED, categories.from_url_path("url"), spark, root)


def categorize_multilingual_path(spark: SparkSession, root: str) -> DataFrame:
    """Gender and one category from Vinted URL paths in any of the site's languages."""
    return _categories(VINTED, categories.from_multilingual_path("url"), spark, root)


def last_resale_row_per_url(spark: SparkSession, root: str) -> DataFrame:
    rows = resale_listings(spark, root, VINTED).select(*SCOPE, "url", "price", *FILE_ORDER)
    return keep_last(rows, [*SCOPE, "url"])


def distinct_resale_vendors(spark: SparkSession, root: str) -> DataFrame:
    return (resale_listings(spark, root, LEBONCOIN).groupBy(*SCOPE, "vendor_ref")
            .agg(F.count(F.lit(1)).alias("listings")))


def select_primary_image(spark: SparkSession, root: str) -> DataFrame:
    return resale_listings(spark, root, VINTED).select(*FILE_ORDER, primary_image("images").alias("image"))


def compose_locations(spark: SparkSession, root: str) -> DataFrame:
    return resale_listings(spark, root, LEBONCOIN).select(
        *FILE_ORDER, compose_location("zipcode", "city", "region", "country").alias("location"))


def normalize_iso_timestamps(spark: SparkSession, root: str) -> DataFrame:
    ts = iso_wall_clock("posted_at")
    return resale_listings(spark, root).select(*FILE_ORDER, ts.alias("date_posted"),
                                               F.to_date(ts).alias("posted_date"))


def split_shipping_terms(spark: SparkSession, root: str) -> DataFrame:
    rows = with_staged(resale_listings(spark, root, MERCARI), "_shipping", parse_object("details"),
                       lambda m: lookup_last(m, "Shipping"))
    return rows.select(*FILE_ORDER, shipping_terms("_shipping").alias("s")).select(*FILE_ORDER, "s.*")


def price_changes_between_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Every change of an item's asking price, over all brands that list it."""
    rows = resale_listings(spark, root)
    price = F.when(F.col("platform") == MERCARI, only_amount("price")).otherwise(plain_amount("price"))
    readable = rows.select("platform", "url", "snapshot_date", *FILE_ORDER, price.alias("price")).where("price is not null")
    return price_changes(keep_last(readable, ["platform", "url", "snapshot_date"]))


def with_identity(vendors: DataFrame, listings: DataFrame) -> DataFrame:
    """Add the name, type and SIREN of each vendor (scope and ``vendor_ref``) as its last
    listing in the scope shows them; NULL if no listing there names the vendor."""
    shown = keep_last(listings.where("vendor_id is not null").select(
        *SCOPE, *FILE_ORDER, F.col("vendor_id").alias("vendor_ref"), F.col("vendor_name").alias("name"),
        F.col("vendor_type").alias("type"), F.col("vendor_siren").alias("siren")), [*SCOPE, "vendor_ref"])
    return vendors.join(shown.drop(*FILE_ORDER), [*SCOPE, "vendor_ref"], "left")


def enrich_vendors_from_listings(spark: SparkSession, root: str) -> DataFrame:
    """Leboncoin vendor profiles with the identity that only the listing export has.

    One row per profile: the vendor's last line in its scope.
    """
    profiles = keep_last(rows_of(spark, root, "resale_vendors", LEBONCOIN), [*SCOPE, "vendor_ref"])
    vendors = profiles.select(
        *SCOPE, *FILE_ORDER, "vendor_ref", F.concat(F.lit(LEBONCOIN_PROFILE_PREFIX), "vendor_ref").alias("url"),
        strip_ws("rating").try_cast("double").alias("rating"), digits_as_long("rating_count").alias("rating_count"), "reply_time")
    found = with_identity(vendors, rows_of(spark, root, "listing_vendors", LEBONCOIN))
    return found.select(*SCOPE, *FILE_ORDER, "vendor_ref", "url", "name", "type", "siren", "rating", "rating_count", "reply_time")


def vinted_listings(df: DataFrame) -> DataFrame:
    """Vinted: the latest row per URL; keys use the item ID."""
    latest = keep_last(df, [*SCOPE, "url"])
    cat = categories.from_url_path("url")
    details = parse_object("details")
    staged = latest.select("*", cat.alias("_c"), details.alias("_d"))
    return staged.select(
        listing_key(F.col("vendor_ref"), vinted_item_id("url")).alias("listing_key"),
        "url", "title", "description",
        F.col("_c.category").alias("category"), F.col("_c.gender").alias("gender"),
        _amount("price").alias("price"), "currency", "condition",
        compose_location("city", "country").alias("location"),
        iso_wall_clock("posted_at").alias("date_posted"), F.col("vendor_ref").alias("vendor_url"),
        "brand", lookup_last(F.col("_d"), "Color").alias("color"), lookup_last(F.col("_d"), "Size").alias("size"),
        F.lit(None).cast("bigint").alias("active_bid_count"),
        digits_as_long("favourite_count").alias("favourite_count"), digits_as_long("view_count").alias("view_count"),
        F.lit(None).cast("boolean").alias("is_for_swap"),
        *vinted_payment_flags("payment_methods", ["bank_card", "paypal"]),
        primary_image("images").alias("image"),
        *[F.col(f"_c.category_{i}").alias(f"category_{i}") for i in range(1, 4)],
        *SCOPE, *FILE_ORDER)


def first_per_vendor_item(df: DataFrame) -> DataFrame:
    """The first row of each listing: vendor and URL, in any letter case."""
    keyed = df.select("*", F.lower(F.regexp_replace("vendor_ref", "/$", "")).alias("_vendor"),
                      F.lower("url").alias("_item"))
    return keep_first(keyed, [*SCOPE, "_vendor", "_item"]).drop("_vendor", "_item")


def mercari_listings(df: DataFrame) -> DataFrame:
    """Mercari: the first row per vendor and URL; brand and details come from the details map."""
    first = first_per_vendor_item(df)
    staged = with_staged(first, "_d", parse_object("details"), last_wins_map).select(
        "*", categories.from_slash_path("category_path", "brand_slug").alias("_c"))
    d = F.col("_d")
    detail = {name: F.try_element_at(d, F.lit(key)) for key, name in MERCARI_DETAILS}
    ship = shipping_terms(detail["shipping"])
    vendor_url = F.when(F.col("vendor_ref").endswith("/"), F.col("vendor_ref")).otherwise(
        F.concat(F.col("vendor_ref"), F.lit("/")))
    price = parse_price("price")
    extras = ["brand", "size", "tags", "material", "end_use", "style", "heel_height", "dress_style",
              "dress_occasion", "heel_type", "model", "color", "shaft_height", "product_line",
              "product_type", "metal_type"]
    return staged.select(
        listing_key(vendor_url, F.col("url")).alias("listing_key"), "url", "title", "description",
        F.col("_c.category").alias("category"), F.col("_c.gender").alias("gender"),
        price["amount"].alias("price"), price["currency"].alias("currency"), "condition",
        F.lit(None).cast("string").alias("location"),
        slash_month_day_short_year(detail["posted"]).cast("timestamp_ntz").alias("date_posted"),
        vendor_url.alias("vendor_url"),
        ship["shipping_price"].alias("shipping_price"), ship["shipping_currency"].alias("shipping_currency"),
        ship["shipping_time"].alias("shipping_time"), ship["shipping_from"].alias("shipping_from"),
        *[detail[n].alias(n) for n in extras],
        F.col("_c.category_1").alias("category_1"), F.col("_c.category_2").alias("category_2"),
        *SCOPE, *FILE_ORDER)


def poshmark_listings(df: DataFrame) -> DataFrame:
    """Poshmark: the first row per vendor and URL; the vendor is the closet."""
    first = first_per_vendor_item(df)
    staged = first.select("*", categories.from_columns("category_path").alias("_c"))
    vendor_url = F.concat(F.lit(POSHMARK_CLOSET_PREFIX), F.col("vendor_ref"))
    return staged.select(
        listing_key(vendor_url, F.col("url")).alias("listing_key"), "url", "title", "description",
        F.col("_c.category").alias("category"), F.lit(None).cast("string").alias("gender"),
        _amount("price").alias("price"), "currency", "condition", F.lit("USA").alias("location"),
        iso_wall_clock("posted_at").alias("date_posted"), vendor_url.alias("vendor_url"),
        "brand", primary_image("images").alias("image_url"),
        digits_as_long("favourite_count").alias("likes"),
        F.col("_c.category_1").alias("category_1"), F.col("_c.category_2").alias("category_2"),
        *SCOPE, *FILE_ORDER)


def leboncoin_listings(df: DataFrame) -> DataFrame:
    """Leboncoin: the first row per vendor and URL; prices in euros."""
    first = first_per_vendor_item(df)
    staged = first.select("*", parse_object("details").alias("_d"))
    vendor_url = F.concat(F.lit(LEBONCOIN_PROFILE_PREFIX), F.col("vendor_ref"))
    return staged.select(
        listing_key(vendor_url, F.col("url")).alias("listing_key"), "url", "title", "description",
        F.col("category_path").alias("category"), F.lit(None).cast("string").alias("gender"),
        _amount("price").alias("price"), F.lit("EUR").alias("currency"), "condition",
        compose_location("zipcode", "city", "region", "country").alias("location"),
        iso_wall_clock("posted_at").alias("date_posted"), vendor_url.alias("vendor_url"),
        "brand", lookup_last(F.col("_d"), "Material").alias("material"),
        lookup_last(F.col("_d"), "Color").alias("color"), lookup_last(F.col("_d"), "Size").alias("size"),
        F.lit(None).cast("string").alias("shoe_size"), F.lit(None).cast("date").alias("index_date"),
        *SCOPE, *FILE_ORDER)


def clean_resale_listings(spark: SparkSession, root: str) -> DataFrame:
    """All four resale marketplaces as shared listings plus their extras."""
    df = resale_listings(spark, root)
    parts = [vinted_listings(df.where(F.col("platform") == VINTED)),
             mercari_listings(df.where(F.col("platform") == MERCARI)),
             poshmark_listings(df.where(F.col("platform") == POSHMARK)),
             leboncoin_listings(df.where(F.col("platform") == LEBONCOIN))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


# ---- reference SQL (DuckDB) -------------------------------------------------------

_STRIP_SQL = "regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"
_TITLE_SQL = ("array_to_string(list_transform(regexp_extract_all({x}, '(\\p{{L}}+|\\P{{L}}+)'), "
              "lambda w: upper(w[1]) || lower(w[2:])), '')")

CATEGORIZE_FROM_SLASH_PATH_SQL = f"""
WITH l AS (
  SELECT source_file, line_no, category_path, brand_slug,
         list_transform(list_filter(list_transform(string_split(category_path, '/'), lambda x: {_STRIP_SQL.format(x='x')}),
                                    lambda x, i: i > 1 AND x <> ''),
                        lambda x: replace(replace(x, 'Women''s ', ''), 'Men''s ', '')) AS rest
  FROM resale_listings WHERE platform = 'mercari_com'),
k AS (SELECT *, list_transform(list_filter(rest, lambda x: x NOT IN ('Men', 'Women')
                                                 AND replace(lower(x), ' ', '_') IS DISTINCT FROM brand_slug),
                               lambda x: upper(x[1]) || lower(x[2:])) AS kept FROM l)
SELECT source_file, line_no,
       CASE WHEN list_contains(rest, 'Men') THEN 'Men' WHEN list_contains(rest, 'Women') THEN 'Women' END AS gender,
       CASE WHEN category_path IS NOT NULL THEN array_to_string(kept, ' | ') END AS category,
       kept[1] AS category_1, kept[2] AS category_2
FROM k"""

CATEGORIZE_FROM_COLUMNS_SQL = f"""
WITH p AS (SELECT source_file, line_no, category_path,
                  NULLIF({_STRIP_SQL.format(x="split_part(category_path, '|', 1)")}, '') AS c1,
                  CASE WHEN contains(category_path, '|') THEN
                    NULLIF({_STRIP_SQL.format(x="substr(category_path, strpos(category_path, '|') + 1)")}, '') END AS c2
           FROM resale_listings WHERE platform = 'poshmark_com')
SELECT source_file, line_no,
       CASE WHEN category_path IS NOT NULL THEN concat_ws(' | ', c1, c2) END AS category,
       c1 AS category_1, c2 AS category_2
FROM p"""

_GENDER_LIST = "[" + ", ".join(f"'{w}'" for w in reversed(categories.URL_GENDER_SEGMENTS)) + "]"

CATEGORIZE_FROM_URL_PATH_SQL = f"""
WITH s AS (
  SELECT source_file, line_no, url,
         list_filter(string_split(regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.-]*://[^/]*)?([^?#]*)', 1), '/'),
                     lambda x: x <> '') AS segs0
  FROM resale_listings WHERE platform = 'vinted_v1_fr'),
t AS (SELECT *, list_filter(segs0, lambda x, i: i < len(segs0)) AS segs FROM s),
c AS (SELECT *, list_filter({_GENDER_LIST}, lambda w: list_contains(segs, w))[1] AS g,
             list_transform(list_filter(segs, lambda x: NOT list_contains({_GENDER_LIST}, x)),
                            lambda x: {_TITLE_SQL.format(x="replace(x, '-', ' ')")}) AS cats
      FROM t)
SELECT source_file, line_no, {_TITLE_SQL.format(x='g')} AS gender,
       CASE WHEN url IS NOT NULL THEN array_to_string(cats, ' | ') END AS category,
       cats[1] AS category_1, cats[2] AS category_2, cats[3] AS category_3
FROM c"""

LAST_RESALE_ROW_PER_URL_SQL = """
SELECT platform, brand_slug, snapshot_date, url, price, source_file, line_no
FROM resale_listings WHERE platform = 'vinted_v1_fr'
QUALIFY row_number() OVER (PARTITION BY platform, brand_slug, snapshot_date, url
                           ORDER BY source_file DESC, line_no DESC) = 1"""

DISTINCT_RESALE_VENDORS_SQL = """
SELECT platform, brand_slug, snapshot_date, vendor_ref, count(*) AS listings
FROM resale_listings WHERE platform = 'leboncoin_fr' GROUP BY ALL"""

SELECT_PRIMARY_IMAGE_SQL = """
SELECT source_file, line_no, split_part(images, '|', 1) AS image FROM resale_listings WHERE platform = 'vinted_v1_fr'"""

COMPOSE_LOCATIONS_SQL = f"""
SELECT source_file, line_no,
       {_STRIP_SQL.format(x="regexp_replace(concat_ws(', ', NULLIF(zipcode, ''), NULLIF(city, ''), NULLIF(region, ''), NULLIF(country, '')), '^,+|,+$', '', 'g')")} AS location
FROM resale_listings WHERE platform = 'leboncoin_fr'"""

_ISO_SQL = "regexp_replace(posted_at, '^\\s+|\\s+$', '', 'g')"

NORMALIZE_ISO_TIMESTAMPS_SQL = f"""
WITH t AS (SELECT source_file, line_no,
                  CASE WHEN regexp_matches({_ISO_SQL}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(Z|[+-]\\d{{2}}:\\d{{2}})?$')
                       THEN try_strptime(substr({_ISO_SQL}, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS ts
           FROM resale_listings)
SELECT source_file, line_no, ts AS date_posted, ts::DATE AS posted_date FROM t"""

ENRICH_VENDORS_FROM_LISTINGS_SQL = """
WITH v AS (SELECT * FROM resale_vendors WHERE platform = 'leboncoin_fr'
           QUALIFY row_number() OVER (PARTITION BY platform, brand_slug, snapshot_date, vendor_ref
                                      ORDER BY source_file DESC, line_no DESC) = 1),
i AS (SELECT platform, brand_slug, snapshot_date, vendor_id AS vendor_ref, vendor_name, vendor_type, vendor_siren
      FROM listing_vendors WHERE vendor_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY platform, brand_slug, snapshot_date, vendor_id
                                 ORDER BY source_file DESC, line_no DESC) = 1)
SELECT platform, brand_slug, snapshot_date, source_file, line_no, vendor_ref,
       'https://www.leboncoin.fr/profil/' || vendor_ref AS url, vendor_name AS name, vendor_type AS type, vendor_siren AS siren,
       TRY_CAST(rating AS DOUBLE) AS rating, TRY_CAST(regexp_replace(rating_count, '[^0-9]', '', 'g') AS BIGINT) AS rating_count,
       reply_time
FROM v LEFT JOIN i USING (platform, brand_slug, snapshot_date, vendor_ref)"""

PRICE_CHANGES_BETWEEN_SNAPSHOTS_SQL = r"""
WITH r AS (SELECT *, regexp_extract_all(price, '[0-9]+(?:[.,][0-9]+)*') AS numbers FROM resale_listings),
p AS (SELECT platform, url, snapshot_date, source_file, line_no,
             CASE WHEN platform <> 'mercari_com' THEN
                    CASE WHEN regexp_matches(price, '^[0-9]+(\.[0-9]+)?$') THEN round(price::DECIMAL(38,10), 2)::DECIMAL(18,2) END
                  WHEN lower(price) = 'free' THEN 0
                  WHEN len(numbers) = 1 THEN
                    (regexp_replace(regexp_replace(numbers[1], '[.,][0-9]{1,2}$', ''), '[.,]', '', 'g')
                     || replace(regexp_extract(numbers[1], '[.,][0-9]{1,2}$'), ',', '.'))::DECIMAL(18,2) END AS price
      FROM r),
d AS (SELECT * FROM p WHERE price IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY platform, url, snapshot_date ORDER BY source_file DESC, line_no DESC) = 1)
SELECT platform, url, snapshot_date, price, lag(snapshot_date) OVER w AS previous_date, lag(price) OVER w AS previous_price,
       price - lag(price) OVER w AS change
FROM d WINDOW w AS (PARTITION BY platform, url ORDER BY snapshot_date) QUALIFY price <> previous_price"""

REFERENCE_SQL = {
    "price_changes_between_snapshots": PRICE_CHANGES_BETWEEN_SNAPSHOTS_SQL,
    "enrich_vendors_from_listings": ENRICH_VENDORS_FROM_LISTINGS_SQL,
    "categorize_from_slash_path": CATEGORIZE_FROM_SLASH_PATH_SQL,
    "categorize_from_columns": CATEGORIZE_FROM_COLUMNS_SQL,
    "categorize_from_url_path": CATEGORIZE_FROM_URL_PATH_SQL,
    "last_resale_row_per_url": LAST_RESALE_ROW_PER_URL_SQL,
    "distinct_resale_vendors": DISTINCT_RESALE_VENDORS_SQL,
    "select_primary_image": SELECT_PRIMARY_IMAGE_SQL,
    "compose_locations": COMPOSE_LOCATIONS_SQL,
    "normalize_iso_timestamps": NORMALIZE_ISO_TIMESTAMPS_SQL,
}

"""Jobs over catalogue marketplaces: offers (``catalog_offers``) of catalogue products
(``catalog_products``) on amazon_fr, cdiscount_com and rakuten_fr."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import FILE_ORDER, SCOPE
from marketlake.functions import categories
from marketlake.functions.dates import french_long_date
from marketlake.functions.literals import last_per_key, parse_object, parse_pairs, with_staged
from marketlake.functions.money import euro_comma_amount, euro_currency, euro_sign_amount
from marketlake.functions.text import (before_last, col, digits_as_long, first_number, last_match,
                                       strip_ws)
from marketlake.operators.dedup import keep_first
from marketlake.sources.tables import rows_of

AMAZON, CDISCOUNT, RAKUTEN = "amazon_fr", "cdiscount_com", "rakuten_fr"

# Vendor profile URL prefixes, and the marketplace's own vendor.
AMAZON_SELLER_PREFIX = "https://www.amazon.fr/sp?seller="
AMAZON_HOUSE_URL = "https://www.amazon.fr"
AMAZON_HOUSE_NAME = "Amazon.fr"
RAKUTEN_SHOP_PREFIX = "https://fr.shopping.rakuten.com/boutique/"
CDISCOUNT_HOST = "https://www.cdiscount.com/"

# Amazon product attribute names and the column each fills.
AMAZON_ATTRIBUTES = [
    ("ASIN", "asin"), ("Date de mise en ligne sur Amazon.fr", "date_posted"), ("Service", "service"),
    ("Fabricant", "manufacturer"), ("Numéro du modèle de l'article", "item_model_number"),
    ("Classement des meilleures ventes d'Amazon", "best_sellers_rank"),
    ("Moyenne des commentaires client", "average_customer_reviews"),
    ("Dimensions du produit (L x l x h)", "product_dimensions"), ("Dimensions du colis", "package_dimensions"),
    ("Is Discontinued By Manufacturer", "discontinued_by_manufacturer"), ("Pays d'origine", "country"),
    ("Référence constructeur", "manufacturer_reference"), ("Marque", "brand"),
    ("Poids de l'article", "item_weight"), ("Package Weight", "package_weight"),
    ("Couleur du modèle", "model_color"), ("Volume indicatif", "indicative_volume"), ("Format", "format"),
    ("Couleur", "color"), ("Caractéristiques spéciales", "special_characteristics"), ("Forme", "shape"),
    ("Public cible", "target_audience"), ("Type de peau", "skin_type"), ("Spécialité", "specialty"),
    ("Numéro de pièce", "part_number"), ("Garantie", "guarantee"), ("Type d'affichage", "display_type"),
    ("Numéro du modèle", "model_number"), ("Matériau", "material"),
]
# Attribute pairs where the first non-empty of two names fills one column.
AMAZON_PAIRED_ATTRIBUTES = [
    ("model_number", "Numéro du modèle de l'article", "Numéro du modèle"),
    ("color", "Couleur du modèle", "Couleur"),
    ("special_features", "Caractéristiques spéciales", "Spécialité"),
]
SALES_RANK_KEY = "Classement des meilleures ventes d'Amazon"
MATERIAL_KEY = "Matériau"

# Cdiscount attribute names and the column each fills.
CDISCOUNT_ATTRIBUTES = [
    ("Nom du produit", "product_name"), ("Catégorie", "category"), ("Marque", "brand"),
    ("Référence", "reference"), ("Couleur(s)", "color"), ("Dessus / Tige", "material"),
    ("Genre", "gender"), ("Forme de monture", "frame_shape"),
]

_ENTRY = "array<struct<key:string,value:string>>"


def _clean_entries(m: Column) -> Column:
    """Entries with U+200F removed from keys and U+200E from values, both trimmed."""
    ents = F.coalesce(F.map_entries(m), F.array().cast(_ENTRY))
    return F.transform(ents, lambda e: F.struct(
        strip_ws(F.replace(e["key"], F.lit("\u200f"), F.lit(""))).alias("key"),
        strip_ws(F.replace(e["value"], F.lit("\u200e"), F.lit(""))).alias("value")))


def amazon_entries(details: Column | str = "details", specs: Column | str = "specs") -> Column:
    """Cleaned details entries followed by specs entries, material keys unified."""
    ents = F.concat(_clean_entries(parse_object(details)), _clean_entries(parse_object(specs)))
    return F.transform(ents, lambda e: F.struct(
        F.when(F.lower(e["key"]).contains("matériau") | F.lower(e["key"]).contains("materiau"),
               F.lit(MATERIAL_KEY)).otherwise(e["key"]).alias("key"),
        e["value"].alias("value")))


def with_amazon_attributes(df: DataFrame, name: str = "_a", details: str = "details",
                           specs: str = "specs") -> DataFrame:
    """Add details merged with specs (specs win, material keys unified), one entry per key."""
    return with_staged(df, name, amazon_entries(details, specs), last_per_key)


def attr(ents: Column, key: str) -> Column:
    return last_match(ents, lambda e: e["key"] == key)["value"]


def sales_rank(text: Column) -> Column:
    """Rank number: the text before the first ' en', without commas and spaces."""
    head = F.replace(F.replace(F.substring_index(text, " en", 1), F.lit(","), F.lit("")), F.lit(" "), F.lit(""))
    return F.when(head.rlike(r"^[0-9]+$"), head).try_cast("bigint")


def cdiscount_entries(details: Column | str = "details") -> Column:
    pairs = F.coalesce(parse_pairs(details), F.array().cast("array<array<string>>"))
    return F.transform(pairs, lambda p: F.struct(F.try_element_at(p, F.lit(1)).alias("key"),
                                                 F.try_element_at(p, F.lit(2)).alias("value")))


def with_cdiscount_attributes(df: DataFrame, name: str = "_a", details: str = "details") -> DataFrame:
    """Add the name/value pairs as entries, the last repeat of a name winning."""
    return with_staged(df, name, cdiscount_entries(details), last_per_key)


def join_key(platform: Column, ref: Column) -> Column:
    """Offer-to-product key: Rakuten compares URLs without their last segment."""
    return F.when(platform == RAKUTEN, before_last(ref, "/")).otherwise(ref)


def cdiscount_vendor_url(ref: Column | str) -> Column:
    ref = col(ref)
    url = F.when(ref.contains("cdiscount"), ref).otherwise(F.concat(F.lit(CDISCOUNT_HOST), ref))
    url = F.replace(url, F.lit("/mpvv"), F.lit("/mpv"))
    url = F.replace(url, F.lit("//mpv"), F.lit("/mpv"))
    return F.replace(url, F.lit("#_his_"), F.lit(""))


def amazon_vendor_url(ref: Column | str) -> Column:
    ref = col(ref)
    return F.when(ref.isNull() | (ref == ""), F.lit(AMAZON_HOUSE_URL)).otherwise(
        F.concat(F.lit(AMAZON_SELLER_PREFIX), ref))


def star_share(rating: Column | str) -> Column:
    return first_number(rating) / 5


def rakuten_product_rating(rating: Column | str, count: Column | str) -> Column:
    """Stars / 5, only for products with a rating count above zero."""
    return F.when(col(count).rlike("[1-9]"), star_share(rating))


def offer_amount(platform: Column, price: Column) -> Column:
    return F.when(platform == CDISCOUNT, euro_sign_amount(price)).otherwise(euro_comma_amount(price))


def _products(spark, root, *platforms):
    return rows_of(spark, root, "catalog_products", *platforms)


def _offers(spark, root, *platforms):
    return rows_of(spark, root, "catalog_offers", *platforms)


# ---- jobs -------------------------------------------------------------------------

def merge_attribute_maps(spark: SparkSession, root: str) -> DataFrame:
    df = with_amazon_attributes(_products(spark, root, AMAZON).select(*FILE_ORDER, "details", "specs"), "a")
    return (df.select(*FILE_ORDER, F.explode_outer("a").alias("e")).where(F.col("e.value").isNotNull())
            .select(*FILE_ORDER, F.col("e.key").alias("attr_key"), F.col("e.value").alias("attr_value")))


def widen_attribute_pairs(spark: SparkSession, root: str) -> DataFrame:
    names = F.create_map(*[F.lit(x) for pair in CDISCOUNT_ATTRIBUTES for x in pair])
    df = with_cdiscount_attributes(_products(spark, root, CDISCOUNT).select(*FILE_ORDER, "details"), "a")
    return (df.select(*FILE_ORDER, F.explode_outer("a").alias("e"))
            .select(*FILE_ORDER, F.try_element_at(names, F.col("e.key")).alias("attribute"),
                    F.col("e.value").alias("value"))
            .where(F.col("attribute").isNotNull() & F.col("value").isNotNull()))


def paired_attribute_columns(ents: Column) -> list[Column]:
    def present(v):
        return F.when(v != "", v)
    return [F.coalesce(present(attr(ents, a)), present(attr(ents, b))).alias(name)
            for name, a, b in AMAZON_PAIRED_ATTRIBUTES]


def coalesce_attributes(spark: SparkSession, root: str) -> DataFrame:
    df = with_amazon_attributes(_products(spark, root, AMAZON).select(*FILE_ORDER, "details", "specs"), "a")
    return df.select(*FILE_ORDER, *paired_attribute_columns(F.col("a")))


def categorize_from_list(spark: SparkSession, root: str) -> DataFrame:
    return (_products(spark, root, AMAZON)
            .select(*FILE_ORDER, categories.from_list("category_raw").alias("c")).select(*FILE_ORDER, "c.*"))


def categorize_without_brand(spark: SparkSession, root: str) -> DataFrame:
    return (_products(spark, root, RAKUTEN).where(F.col("category_raw").isNotNull())
            .select(*FILE_ORDER, categories.from_path_without_brand("category_raw", "brand_slug").alias("c"))
            .select(*FILE_ORDER, "c.*"))


def extract_sales_rank(spark: SparkSession, root: str) -> DataFrame:
    rows = with_staged(_products(spark, root, AMAZON).select(*FILE_ORDER, "details"), "_e",
                       F.coalesce(F.map_entries(parse_object("details")), F.array().cast(_ENTRY)), last_per_key)
    return (rows.select(*FILE_ORDER, attr(F.col("_e"), SALES_RANK_KEY).alias("t"))
            .select(*FILE_ORDER, sales_rank(F.col("t")).alias("sales_rank"), F.col("t").alias("sales_rank_description")))


def first_offer_per_product_vendor(spark: SparkSession, root: str) -> DataFrame:
    offers = _offers(spark, root, AMAZON).select(*SCOPE, "product_ref", "vendor_ref", *FILE_ORDER)
    return keep_first(offers, [*SCOPE, "product_ref", "vendor_ref"])


def joined_offers(offers: DataFrame, products: DataFrame) -> DataFrame:
    """Offers left-joined to products in the same scope; NULL keys match nothing and a
    repeated product gives one row per copy."""
    o = offers.withColumn("_key", join_key(F.col("platform"), F.col("product_ref")))
    p = products.select(*SCOPE, join_key(F.col("platform"), F.col("product_ref")).alias("_key"),
                        *[F.col(c).alias(f"product_{c}") for c in products.columns if c not in SCOPE])
    return o.join(p, [*SCOPE, "_key"], "left").drop("_key")


def join_offers_products(spark: SparkSession, root: str) -> DataFrame:
    offers = _offers(spark, root).select(*SCOPE, "product_ref", *FILE_ORDER)
    products = _products(spark, root).select(*SCOPE, "product_ref", *FILE_ORDER, "title")
    return joined_offers(offers, products).select(
        *FILE_ORDER, "product_source_file", "product_line_no", "product_title")


def normalize_euro_prices(spark: SparkSession, root: str) -> DataFrame:
    return _offers(spark, root, AMAZON, CDISCOUNT).select(
        *FILE_ORDER, "platform", offer_amount(F.col("platform"), F.col("price")).alias("amount"),
        euro_currency("price").alias("currency"))


def canonical_offer_url(platform: Column) -> Column:
    return (F.when(platform == CDISCOUNT, cdiscount_vendor_url("vendor_ref"))
            .when(platform == RAKUTEN, before_last("product_ref", "/")))


def canonicalize_urls(spark: SparkSession, root: str) -> DataFrame:
    return _offers(spark, root, CDISCOUNT, RAKUTEN).select(
        *FILE_ORDER, "platform", canonical_offer_url(F.col("platform")).alias("canonical_url"))


def _listing_key(vendor_url: Column, item_url: Column) -> Column:
    return F.concat(F.lower(F.coalesce(vendor_url, F.lit(""))), F.lit(" "), F.lower(item_url))


def amazon_listings(offers: DataFrame, products: DataFrame) -> DataFrame:
    """First offer per (product, vendor) joined to the first product row per product."""
    first_offers = keep_first(offers.select(*SCOPE, "product_ref", "vendor_ref", "title", "condition",
                                            "price", "ship_country", *FILE_ORDER),
                              [*SCOPE, "product_ref", "vendor_ref"])
    first_products = keep_first(products.select(*SCOPE, "product_ref", "url", "title", "description",
                                                "rating", "rating_count", "category_raw", "details", "specs",
                                                *FILE_ORDER), [*SCOPE, "product_ref"])
    df = joined_offers(first_offers, first_products)
    cat = categories.from_list("product_category_raw")
    staged = with_amazon_attributes(df, "_a", "product_details", "product_specs").select("*", cat.alias("_c"))
    ents = F.col("_a")
    vendor_url = amazon_vendor_url("vendor_ref")
    wanted = ["brand", "asin", "manufacturer", "product_dimensions", "package_dimensions", "item_weight",
              "package_weight", "discontinued_by_manufacturer", "material"]
    key_of = {name: key for key, name in AMAZON_ATTRIBUTES}
    rank_text = attr(ents, SALES_RANK_KEY)
    return staged.select(
        _listing_key(vendor_url, F.col("product_url")).alias("listing_key"),
        F.col("product_url").alias("url"), "title", F.col("product_description").alias("description"),
        F.col("_c.category").alias("category"), F.col("_c.gender").alias("gender"),
        euro_comma_amount("price").alias("price"), euro_currency("price").alias("currency"),
        "condition", attr(ents, "Pays d'origine").alias("location"),
        french_long_date(attr(ents, "Date de mise en ligne sur Amazon.fr")).cast("timestamp_ntz").alias("date_posted"),
        vendor_url.alias("vendor_url"),
        star_share("product_rating").alias("rating"), digits_as_long("product_rating_count").alias("rating_count"),
        attr(ents, key_of["brand"]).alias("brand"), F.lit(None).cast("string").alias("image_url"),
        sales_rank(rank_text).alias("sales_rank"), rank_text.alias("sales_rank_description"),
        *[attr(ents, key_of[n]).alias(n) for n in wanted if n not in ("brand", "material")],
        *paired_attribute_columns(ents),
        attr(ents, MATERIAL_KEY).alias("material"),
        *[F.col(f"_c.category_{i}").alias(f"category_{i}") for i in range(1, 5)],
        *SCOPE, *FILE_ORDER)


def cdiscount_listings(offers: DataFrame, products: DataFrame) -> DataFrame:
    df = joined_offers(offers.select(*SCOPE, "product_ref", "title", "condition", "vendor_ref", "price",
                                     "ship_country", *FILE_ORDER),
                       products.select(*SCOPE, "product_ref", "url", "description", "rating", "rating_count",
                                       "details", *FILE_ORDER))
    staged = with_cdiscount_attributes(df, "_a", "product_details")
    ents = F.col("_a")
    vendor_url = cdiscount_vendor_url("vendor_ref")
    url = F.coalesce("product_url", "product_ref")
    return staged.select(
        _listing_key(vendor_url, url).alias("listing_key"), url.alias("url"), "title",
        F.col("product_description").alias("description"),
        attr(ents, "Catégorie").alias("category"), attr(ents, "Genre").alias("gender"),
        euro_sign_amount("price").alias("price"), euro_currency("price").alias("currency"),
        "condition", F.col("ship_country").alias("location"),
        F.lit(None).cast("timestamp_ntz").alias("date_posted"), vendor_url.alias("vendor_url"),
        first_number("product_rating").alias("rating"), digits_as_long("product_rating_count").alias("rating_count"),
        attr(ents, "Nom du produit").alias("product_name"), attr(ents, "Marque").alias("brand"),
        attr(ents, "Dessus / Tige").alias("material"), attr(ents, "Couleur(s)").alias("color"),
        *SCOPE, *FILE_ORDER)


def rakuten_listings(offers: DataFrame, products: DataFrame) -> DataFrame:
    df = joined_offers(offers.select(*SCOPE, "product_ref", "title", "condition", "vendor_ref", "price",
                                     *FILE_ORDER),
                       products.select(*SCOPE, "product_ref", "url", "rating", "rating_count",
                                       "category_raw", *FILE_ORDER))
    cat = categories.from_path_without_brand("product_category_raw", "brand_slug")
    staged = df.select("*", cat.alias("_c"))
    vendor_url = F.concat(F.lit(RAKUTEN_SHOP_PREFIX), F.col("vendor_ref"))
    url = before_last("product_ref", "/")
    return staged.select(
        _listing_key(vendor_url, url).alias("listing_key"), url.alias("url"), "title",
        F.lit(None).cast("string").alias("description"),
        F.col("_c.category").alias("category"), F.col("_c.gender").alias("gender"),
        euro_comma_amount("price").alias("price"), F.lit("EUR").alias("currency"),
        F.replace(F.col("condition"), F.lit("Produit"), F.lit("")).alias("condition"),
        F.lit(None).cast("string").alias("location"), F.lit(None).cast("timestamp_ntz").alias("date_posted"),
        vendor_url.alias("vendor_url"),
        rakuten_product_rating("product_rating", "product_rating_count").alias("rating"),
        digits_as_long("product_rating_count").alias("rating_count"),
        *[F.col(f"_c.category_{i}").alias(f"category_{i}") for i in range(1, 4)],
        *SCOPE, *FILE_ORDER)


def clean_catalog_listings(spark: SparkSession, root: str) -> DataFrame:
    """Offers of all three catalogue marketplaces as shared listings plus extras."""
    offers, products = _offers(spark, root), _products(spark, root)
    parts = [
        amazon_listings(offers.where(F.col("platform") == AMAZON), products.where(F.col("platform") == AMAZON)),
        cdiscount_listings(offers.where(F.col("platform") == CDISCOUNT), products.where(F.col("platform") == CDISCOUNT)),
        rakuten_listings(offers.where(F.col("platform") == RAKUTEN), products.where(F.col("platform") == RAKUTEN)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


# ---- reference SQL (DuckDB) -------------------------------------------------------

_BEFORE_LAST_SLASH = "regexp_extract({x}, '^(.*)/', 1)"

WIDEN_ATTRIBUTE_PAIRS_SQL = """
WITH p AS (
  SELECT source_file, line_no, unnest(list_transform(pairs, lambda q, i: {'k': q[1], 'v': q[2], 'i': i})) AS e
  FROM (SELECT source_file, line_no, TRY_CAST(details AS JSON)::VARCHAR[][] AS pairs
        FROM catalog_products WHERE platform = 'cdiscount_com' AND json_valid(details))),
l AS (SELECT source_file, line_no, e.k AS k, arg_max(e.v, e.i) AS v FROM p GROUP BY ALL),
m AS (SELECT * FROM (VALUES """ + ", ".join(f"('{k}', '{v}')" for k, v in CDISCOUNT_ATTRIBUTES) + """) t(k, attribute))
SELECT source_file, line_no, attribute, v AS value FROM l JOIN m USING (k) WHERE v IS NOT NULL"""

FIRST_OFFER_PER_PRODUCT_VENDOR_SQL = """
SELECT platform, brand_slug, snapshot_date, product_ref, vendor_ref, source_file, line_no
FROM catalog_offers WHERE platform = 'amazon_fr'
QUALIFY row_number() OVER (PARTITION BY platform, brand_slug, snapshot_date, product_ref, vendor_ref
                           ORDER BY source_file, line_no) = 1"""

JOIN_OFFERS_PRODUCTS_SQL = f"""
SELECT o.source_file, o.line_no, p.source_file AS product_source_file, p.line_no AS product_line_no,
       p.title AS product_title
FROM catalog_offers o LEFT JOIN catalog_products p
  ON p.platform = o.platform AND p.brand_slug = o.brand_slug AND p.snapshot_date = o.snapshot_date
 AND (CASE WHEN o.platform = 'rakuten_fr' THEN {_BEFORE_LAST_SLASH.format(x='o.product_ref')} ELSE o.product_ref END)
   = (CASE WHEN p.platform = 'rakuten_fr' THEN {_BEFORE_LAST_SLASH.format(x='p.product_ref')} ELSE p.product_ref END)"""

NORMALIZE_EURO_PRICES_SQL = """
WITH t AS (SELECT source_file, line_no, platform, price,
                  CASE WHEN platform = 'cdiscount_com' THEN replace(price, '€', '.')
                       ELSE replace(regexp_replace(price, '[€ \u00a0\u202f]', '', 'g'), ',', '.') END AS plain
           FROM catalog_offers WHERE platform IN ('amazon_fr', 'cdiscount_com'))
SELECT source_file, line_no, platform,
       CASE WHEN regexp_matches(plain, '^[0-9]+(\\.[0-9]+)?$') THEN TRY_CAST(plain AS DECIMAL(18,2)) END AS amount,
       CASE WHEN contains(price, '€') THEN '€' END AS currency
FROM t"""

CANONICALIZE_URLS_SQL = f"""
SELECT source_file, line_no, platform,
       CASE WHEN platform = 'cdiscount_com' THEN
              replace(replace(replace(CASE WHEN contains(vendor_ref, 'cdiscount') THEN vendor_ref
                                           ELSE '{CDISCOUNT_HOST}' || vendor_ref END,
                                      '/mpvv', '/mpv'), '//mpv', '/mpv'), '#_his_', '')
            ELSE {_BEFORE_LAST_SLASH.format(x='product_ref')} END AS canonical_url
FROM catalog_offers WHERE platform IN ('cdiscount_com', 'rakuten_fr')"""

_TITLE_SQL = ("array_to_string(list_transform(regexp_extract_all({x}, '(\\p{{L}}+|\\P{{L}}+)'), "
              "lambda w: upper(w[1]) || lower(w[2:])), '')")
_STRIP_SQL = "regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"

CATEGORIZE_WITHOUT_BRAND_SQL = f"""
WITH b AS (
  SELECT source_file, line_no, category_raw,
         list_reduce(list_prepend(category_raw, list_filter(string_split(brand_slug, '_'), lambda w: w <> '')),
                     lambda acc, w: regexp_replace(acc, '(?i)' || regexp_escape(w), '', 'g')) AS text
  FROM catalog_products WHERE platform = 'rakuten_fr' AND category_raw IS NOT NULL),
l AS (SELECT *, list_transform(string_split(text, '>'), lambda x: {_STRIP_SQL.format(x='x')}) AS levels FROM b),
g AS (SELECT *, list_filter(list_transform(levels, lambda x: CASE WHEN contains(x, 'femme') THEN 'Femme'
                                                               WHEN contains(x, 'homme') THEN 'Homme' END),
                            lambda x: x IS NOT NULL) AS genders,
             list_filter(list_transform(levels, lambda x: {_TITLE_SQL.format(x=_STRIP_SQL.format(x="replace(replace(x, 'femme', ''), 'homme', '')"))}),
                         lambda x: x <> '') AS cleaned
      FROM l),
d AS (SELECT *, list_filter(cleaned, lambda x, i: list_position(cleaned, x) = i) AS kept FROM g)
SELECT source_file, line_no, genders[-1] AS gender,
       CASE WHEN category_raw IS NOT NULL THEN array_to_string(kept, ' | ') END AS category,
       kept[1] AS category_1, kept[2] AS category_2, kept[3] AS category_3
FROM d"""

REFERENCE_SQL = {
    "widen_attribute_pairs": WIDEN_ATTRIBUTE_PAIRS_SQL,
    "first_offer_per_product_vendor": FIRST_OFFER_PER_PRODUCT_VENDOR_SQL,
    "join_offers_products": JOIN_OFFERS_PRODUCTS_SQL,
    "normalize_euro_prices": NORMALIZE_EURO_PRICES_SQL,
    "canonicalize_urls": CANONICALIZE_URLS_SQL,
    "categorize_without_brand": CATEGORIZE_WITHOUT_BRAND_SQL,
}

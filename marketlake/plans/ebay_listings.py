"""Jobs over the collector's eBay listing export (``raw_listings``).

Each job is one projection or aggregate over the whole table; ``clean_ebay_listings``
composes them into the shared listings schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import FILE_ORDER, SCOPE
from marketlake.functions import categories
from marketlake.functions.literals import last_wins_map, parse_json_object, with_staged
from marketlake.functions.money import parse_price
from marketlake.functions.text import cut_query, nth, strip_ws, title_case
from marketlake.operators import reports
from marketlake.operators.dedup import keep_first
from marketlake.operators.listing_year import infer_listing_year as add_listing_year
from marketlake.sources.tables import read_table

# Item-specific keys read from the description map, and the column each becomes.
# eBay France writes 'État:' where eBay US writes 'Condition:'.
ITEM_SPECIFIC_KEYS = [
    ("Brand:", "brand"), ("Color:", "color"), ("Style:", "style"), ("Department:", "department"),
    ("Condition:", "condition"), ("Type:", "type"), ("Character:", "character"), ("UPC:", "upc"),
    ("Material:", "material"), ("Upper Material:", "upper_material"), ("Pattern:", "pattern"),
    ("Size:", "size"), ("Model:", "model"), ("Closure:", "closure"), ("Features:", "features"),
    ("Theme:", "theme"), ("Accents:", "accents"), ("Size Type:", "size_type"),
    ("Occasion:", "occasion"), ("US Shoe Size:", "us_shoe_size"), ("Heel Height:", "heel_height"),
    ("Vintage:", "vintage"), ("Shoe Width:", "shoe_width"),
    ("US Shoe Size (Women's):", "us_shoe_size_women"), ("Heel Style:", "heel_style"),
]
FRENCH_CONDITION_KEY = "État:"

# Payment method flags: the column and the spellings that set it (case-sensitive).
PAYMENT_FLAGS = [
    ("amex", ["Amex", "American Express"]), ("discover", ["Discover"]),
    ("google_pay", ["Google Pay"]), ("master_card", ["Master Card", "MasterCard", "Mastercard"]),
    ("paypal", ["PayPal"]), ("visa", ["Visa"]),
]


def raw_listings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_listings")


def _french() -> Column:
    return F.col("platform") == "ebay_fr"


def condition_key() -> Column:
    return F.when(_french(), F.lit(FRENCH_CONDITION_KEY)).otherwise(F.lit("Condition:"))


def with_item_specifics(df: DataFrame, name: str = "_attrs") -> DataFrame:
    """Add the description's item specifics as a map column, the last repeat of a key
    winning; the JSON is parsed once per row."""
    return with_staged(df, name, parse_json_object("description"), last_wins_map)


def attribute_value(attrs: Column, key: str) -> Column:
    """Value of an item specific in a map from :func:`item_specifics`."""
    k = condition_key() if key == "Condition:" else F.lit(key)
    return F.try_element_at(attrs, k)


def price_columns() -> list[Column]:
    out = []
    for src, name in (("price_buy_it_now", "buy"), ("price_bidding", "bid"), ("shipping_price", "shipping")):
        p = parse_price(src)
        out += [p["amount"].alias(f"{name}_amount"), p["currency"].alias(f"{name}_currency")]
    return out


def effective_price(buy: Column, bid: Column) -> Column:
    """Buy-now price when its amount is present (0 counts), else the bid; the currency
    always belongs to the chosen amount."""
    return F.when(buy["amount"].isNotNull(), buy).otherwise(bid)


def with_effective_price(df: DataFrame) -> DataFrame:
    chosen = effective_price(parse_price("price_buy_it_now"), parse_price("price_bidding"))
    return df.withColumn("_p", chosen).select(
        "*", F.col("_p.amount").alias("price"), F.col("_p.currency").alias("currency")).drop("_p")


def payment_flag_columns(text: Column) -> list[Column]:
    out = []
    for name, spellings in PAYMENT_FLAGS:
        cond = None
        for s in spellings:
            cond = text.contains(s) if cond is None else cond | text.contains(s)
        out.append(cond.alias(name))
    return out


def location_parts(text: Column) -> Column:
    """City, state and country from 1 to n comma-separated parts (the last three)."""
    parts = F.transform(F.split(text, ","), strip_ws)
    n = F.size(parts)
    return F.struct(
        F.when(n == 2, nth(parts, 1)).when(n >= 3, nth(parts, -3)).alias("city"),
        F.when(n >= 3, nth(parts, -2)).alias("state"),
        F.when(text.isNotNull(), nth(parts, -1)).alias("country"),
    )


def listing_key(vendor_url: Column, item_url: Column) -> Column:
    """Lower-cased vendor URL, a space, lower-cased item URL; no vendor gives ''."""
    return F.concat(F.lower(F.coalesce(vendor_url, F.lit(""))), F.lit(" "), F.lower(item_url))


# ---- jobs -------------------------------------------------------------------------

def normalize_prices(spark: SparkSession, root: str) -> DataFrame:
    return raw_listings(spark, root).select(*FILE_ORDER, *price_columns())


def choose_effective_price(spark: SparkSession, root: str) -> DataFrame:
    return with_effective_price(raw_listings(spark, root).select(
        *FILE_ORDER, "price_buy_it_now", "price_bidding")).select(*FILE_ORDER, "price", "currency")


def _priced(spark, root):
    return with_effective_price(raw_listings(spark, root).select(*SCOPE, "price_buy_it_now", "price_bidding"))


def brand_price_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.price_summary(_priced(spark, root))


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return reports.price_quantiles(_priced(spark, root))


def seller_share_by_brand(spark: SparkSession, root: str) -> DataFrame:
    items = raw_listings(spark, root).select(*SCOPE, cut_query("seller_url").alias("seller_url"),
                                             cut_query("url").alias("item"))
    return reports.seller_share(items)


def top_sellers_per_brand(spark: SparkSession, root: str) -> DataFrame:
    rows = (raw_listings(spark, root).where(F.col("seller_url").isNotNull())
            .select(*SCOPE, F.lower(cut_query("seller_url")).alias("seller_url")))
    return reports.top_sellers(rows, 10)


def listing_churn_between_snapshots(spark: SparkSession, root: str) -> DataFrame:
    items = raw_listings(spark, root).select(*SCOPE, cut_query("url").alias("item"))
    return reports.churn(items)


def listings_with_seller_profile(spark: SparkSession, root: str) -> DataFrame:
    """Each listing line with its seller's profile from the same snapshot, if any.

    Profiles are first cut to one per (scope, seller URL), the earliest in file order,
    so the join is many-to-one and cannot multiply listings.
    """
    listings = raw_listings(spark, root).select(*SCOPE, *FILE_ORDER, cut_query("seller_url").alias("seller_url"))
    sellers = read_table(spark, root, "raw_sellers").select(
        *SCOPE, cut_query("url").alias("seller_url"), "member_since", "location", *FILE_ORDER)
    profiles = keep_first(sellers, [*SCOPE, "seller_url"]).drop(*FILE_ORDER)
    return (listings.join(profiles, [*SCOPE, "seller_url"], "left")
            .select(*FILE_ORDER, "seller_url", "member_since", "location"))


def widen_attribute_map(spark: SparkSession, root: str) -> DataFrame:
    """One row per line and listed item-specific key present with a value."""
    df = with_item_specifics(raw_listings(spark, root).select("platform", *FILE_ORDER, "description"), "attrs")
    pairs = F.array(*[F.struct(F.lit(name).alias("attribute"), attribute_value(F.col("attrs"), key).alias("value"))
                      for key, name in ITEM_SPECIFIC_KEYS])
    return (df.select(*FILE_ORDER, F.explode_outer(pairs).alias("a"))
            .where(F.col("a.value").isNotNull())
            .select(*FILE_ORDER, F.col("a.attribute").alias("attribute"), F.col("a.value").alias("value")))


def categorize_from_breadcrumb(spark: SparkSession, root: str) -> DataFrame:
    df = raw_listings(spark, root)
    s = categories.from_breadcrumb("all_categories", F.col("platform") == "ebay_com")
    return df.select(*FILE_ORDER, s.alias("c")).select(*FILE_ORDER, "c.*")


def flag_payment_methods(spark: SparkSession, root: str) -> DataFrame:
    return raw_listings(spark, root).select(*FILE_ORDER, *payment_flag_columns(F.col("payment_methods")))


def split_locations(spark: SparkSession, root: str) -> DataFrame:
    loc = F.col("location")
    return raw_listings(spark, root).select(*FILE_ORDER, location_parts(loc).alias("l"),
                                            title_case(loc).alias("location_title")
                                            ).select(*FILE_ORDER, "l.*", "location_title")


def build_listing_keys(spark: SparkSession, root: str) -> DataFrame:
    return raw_listings(spark, root).select(
        *FILE_ORDER, listing_key(cut_query("seller_url"), cut_query("url")).alias("listing_key"))


def infer_listing_year(spark: SparkSession, root: str) -> DataFrame:
    df = raw_listings(spark, root).select(*SCOPE, *FILE_ORDER, "page_number", "listing_date")
    return add_listing_year(df).select(*FILE_ORDER, "date_posted")


def condition_text(attrs: Column) -> Column:
    """The item condition: the text before the first ':' of the condition specific."""
    return F.substring_index(attribute_value(attrs, "Condition:"), ":", 1)


EXTRA_ATTRIBUTES = [(k, n) for k, n in ITEM_SPECIFIC_KEYS if n != "condition"]


def clean_ebay_listings(spark: SparkSession, root: str) -> DataFrame:
    """Both eBay exports as shared listings plus 46 eBay columns, one row per line."""
    df = with_item_specifics(add_listing_year(raw_listings(spark, root)))
    buy, bid, ship = parse_price("price_buy_it_now"), parse_price("price_bidding"), parse_price("shipping_price")
    chosen = effective_price(buy, bid)
    cat = categories.from_breadcrumb("all_categories", F.col("platform") == "ebay_com")
    staged = df.select("*", buy.alias("_buy"), bid.alias("_bid"), ship.alias("_ship"),
                       chosen.alias("_price"), cat.alias("_cat"),
                       location_parts(F.col("location")).alias("_loc"))
    vendor_url = cut_query("seller_url")
    return staged.select(
        listing_key(vendor_url, cut_query("url")).alias("listing_key"),
        cut_query("url").alias("url"),
        "title",
        F.lit(None).cast("string").alias("description"),
        F.col("_cat.category").alias("category"),
        F.col("_cat.gender").alias("gender"),
        F.col("_price.amount").alias("price"),
        F.col("_price.currency").alias("currency"),
        condition_text(F.col("_attrs")).alias("condition"),
        title_case("location").alias("location"),
        "date_posted",
        vendor_url.alias("vendor_url"),
        "ships_to", "shipping_type", "type_of_buy",
        F.col("item_number").alias("ebay_item_number"),
        F.col("_buy.amount").alias("price_buy_it_now"), F.col("_buy.currency").alias("price_buy_it_now_currency"),
        F.col("_bid.amount").alias("price_bidding"), F.col("_bid.currency").alias("price_bidding_currency"),
        F.col("_ship.amount").alias("shipping_price"), F.col("_ship.currency").alias("shipping_price_currency"),
        F.col("_loc.country").alias("country"), F.col("_loc.state").alias("state"), F.col("_loc.city").alias("city"),
        *payment_flag_columns(F.col("payment_methods")),
        *[attribute_value(F.col("_attrs"), k).alias(n) for k, n in EXTRA_ATTRIBUTES],
        F.col("_cat.category_1").alias("category_1"), F.col("_cat.category_2").alias("category_2"),
        F.col("_cat.category_3").alias("category_3"),
        *SCOPE, *FILE_ORDER,
    )


# ---- reference SQL (DuckDB) -------------------------------------------------------

def _price_sql(t: str, zero_word: str = "FREE") -> tuple[str, str]:
    """DuckDB expressions for the amount and currency of price text ``t``."""
    nums = rf"regexp_extract_all({t}, '\d+(?:[., ]\d+)*')"
    num = f"{nums}[1]"
    value = (rf"CASE WHEN regexp_matches({num}, '[., ]\d{{1,2}}$') THEN "
             rf"regexp_replace(regexp_replace({num}, '[., ]\d{{1,2}}$', ''), '[., ]', '', 'g') || '.' || "
             rf"regexp_extract({num}, '[., ](\d{{1,2}})$', 1) "
             rf"ELSE regexp_replace({num}, '[., ]', '', 'g') END")
    amount = (f"CASE WHEN {t} = '{zero_word}' THEN 0::DECIMAL(18,2) "
              f"WHEN len({nums}) = 1 THEN TRY_CAST({value} AS DECIMAL(18,2)) END")
    currency = (f"CASE WHEN {t} = '{zero_word}' THEN NULL WHEN len({nums}) = 1 THEN "
                rf"NULLIF(regexp_replace(replace({t}, {num}, ''), '\s+', '', 'g'), '') END")
    return amount, currency


_BUY, _BUY_CUR = _price_sql("price_buy_it_now")
_BID, _BID_CUR = _price_sql("price_bidding")
_SHIP, _SHIP_CUR = _price_sql("shipping_price")

NORMALIZE_PRICES_SQL = f"""
SELECT source_file, line_no, {_BUY} AS buy_amount, {_BUY_CUR} AS buy_currency,
       {_BID} AS bid_amount, {_BID_CUR} AS bid_currency,
       {_SHIP} AS shipping_amount, {_SHIP_CUR} AS shipping_currency
FROM raw_listings"""

_PRICED_SQL = f"""
SELECT *, CASE WHEN buy_amount IS NOT NULL THEN buy_amount ELSE bid_amount END AS price,
          CASE WHEN buy_amount IS NOT NULL THEN buy_currency ELSE bid_currency END AS currency
FROM (SELECT *, {_BUY} AS buy_amount, {_BUY_CUR} AS buy_currency, {_BID} AS bid_amount,
             {_BID_CUR} AS bid_currency FROM raw_listings)"""

CHOOSE_EFFECTIVE_PRICE_SQL = f"SELECT source_file, line_no, price, currency FROM ({_PRICED_SQL})"

BRAND_PRICE_SUMMARY_SQL = f"""
SELECT platform, brand_slug, snapshot_date, currency, count(*) AS listings, min(price) AS min_price,
       max(price) AS max_price, avg(price)::DOUBLE AS avg_price
FROM ({_PRICED_SQL}) WHERE price IS NOT NULL
GROUP BY platform, brand_slug, snapshot_date, currency"""

SELLER_SHARE_BY_BRAND_SQL = """
WITH p AS (SELECT DISTINCT platform, brand_slug, snapshot_date, split_part(seller_url, '?', 1) AS seller_url,
                  split_part(url, '?', 1) AS item FROM raw_listings),
     t AS (SELECT platform, brand_slug, snapshot_date, count(DISTINCT item) AS total FROM p GROUP BY ALL)
SELECT p.platform, p.brand_slug, p.snapshot_date, p.seller_url, count(*) AS listings,
       count(*) / any_value(t.total) AS share
FROM p JOIN t USING (platform, brand_slug, snapshot_date)
GROUP BY p.platform, p.brand_slug, p.snapshot_date, p.seller_url"""

TOP_SELLERS_PER_BRAND_SQL = """
WITH c AS (SELECT platform, brand_slug, snapshot_date, lower(split_part(seller_url, '?', 1)) AS seller_url,
                  count(*) AS listings
           FROM raw_listings WHERE seller_url IS NOT NULL GROUP BY ALL),
     r AS (SELECT *, row_number() OVER (PARTITION BY platform, brand_slug, snapshot_date
                                        ORDER BY listings DESC, seller_url) AS rk FROM c)
SELECT platform, brand_slug, snapshot_date, rk::INTEGER AS rank, seller_url, listings FROM r WHERE rk <= 10"""

LISTING_CHURN_BETWEEN_SNAPSHOTS_SQL = """
WITH i AS (SELECT DISTINCT platform, brand_slug, snapshot_date, split_part(url, '?', 1) AS item FROM raw_listings),
     d AS (SELECT platform, brand_slug, snapshot_date,
                  lag(snapshot_date) OVER (PARTITION BY platform, brand_slug ORDER BY snapshot_date) AS prev
           FROM (SELECT DISTINCT platform, brand_slug, snapshot_date FROM i)),
     c AS (SELECT d.platform, d.brand_slug, d.snapshot_date, i.item FROM d JOIN i USING (platform, brand_slug, snapshot_date)
           WHERE d.prev IS NOT NULL),
     p AS (SELECT d.platform, d.brand_slug, d.snapshot_date, i.item FROM d
           JOIN i ON i.platform = d.platform AND i.brand_slug = d.brand_slug AND i.snapshot_date = d.prev),
     f AS (SELECT coalesce(c.platform, p.platform) AS platform, coalesce(c.brand_slug, p.brand_slug) AS brand_slug,
                  coalesce(c.snapshot_date, p.snapshot_date) AS snapshot_date, c.item AS ci, p.item AS pi
           FROM c FULL JOIN p ON c.platform = p.platform AND c.brand_slug = p.brand_slug
                AND c.snapshot_date = p.snapshot_date AND c.item = p.item)
SELECT d.platform, d.brand_slug, d.snapshot_date, d.prev AS prev_snapshot_date,
       count(f.ci) FILTER (WHERE f.pi IS NULL) AS new,
       count(f.ci) FILTER (WHERE f.pi IS NOT NULL) AS kept,
       count(f.pi) FILTER (WHERE f.ci IS NULL) AS gone
FROM d LEFT JOIN f USING (platform, brand_slug, snapshot_date)
WHERE d.prev IS NOT NULL
GROUP BY d.platform, d.brand_slug, d.snapshot_date, d.prev"""

LISTINGS_WITH_SELLER_PROFILE_SQL = """
WITH s AS (SELECT platform, brand_slug, snapshot_date, split_part(url, '?', 1) AS seller_url, member_since, location
           FROM raw_sellers
           QUALIFY row_number() OVER (PARTITION BY platform, brand_slug, snapshot_date, split_part(url, '?', 1)
                                      ORDER BY source_file, line_no) = 1)
SELECT l.source_file, l.line_no, split_part(l.seller_url, '?', 1) AS seller_url, s.member_since, s.location
FROM raw_listings l LEFT JOIN s ON s.platform = l.platform AND s.brand_slug = l.brand_slug
     AND s.snapshot_date = l.snapshot_date AND s.seller_url = split_part(l.seller_url, '?', 1)"""


def _contains_any(col_name: str, words: list[str]) -> str:
    return " OR ".join(f"contains({col_name}, '{w}')" for w in words)


FLAG_PAYMENT_METHODS_SQL = "SELECT source_file, line_no, " + ", ".join(
    f"({_contains_any('payment_methods', spellings)}) AS {name}" for name, spellings in PAYMENT_FLAGS
) + " FROM raw_listings"

BUILD_LISTING_KEYS_SQL = """
SELECT source_file, line_no,
       lower(coalesce(split_part(seller_url, '?', 1), '')) || ' ' || lower(split_part(url, '?', 1)) AS listing_key
FROM raw_listings"""

_STRIP = r"regexp_replace({x}, '^\s+|\s+$', '', 'g')"
_TITLE = r"array_to_string(list_transform(regexp_extract_all({x}, '(\p{{L}}+|\P{{L}}+)'), lambda w: upper(w[1]) || lower(w[2:])), '')"

SPLIT_LOCATIONS_SQL = f"""
WITH x AS (SELECT source_file, line_no, location,
                  list_transform(string_split(location, ','), lambda p: {_STRIP.format(x='p')}) AS parts
           FROM raw_listings)
SELECT source_file, line_no,
       CASE WHEN len(parts) = 2 THEN parts[1] WHEN len(parts) >= 3 THEN parts[-3] END AS city,
       CASE WHEN len(parts) >= 3 THEN parts[-2] END AS state,
       parts[-1] AS country,
       {_TITLE.format(x='location')} AS location_title
FROM x"""


def _json_key(key: str) -> str:
    return key.replace("'", "''").replace('"', '\\"')


WIDEN_ATTRIBUTE_MAP_SQL = "\nUNION ALL\n".join(
    f"""SELECT source_file, line_no, '{name}' AS attribute,
       json_extract_string(description, '$."{_json_key(key if key != 'Condition:' else 'X')}"') AS value
FROM raw_listings WHERE json_valid(description) AND """
    + ("platform <> 'ebay_fr'" if key == "Condition:" else "true")
    + f""" AND json_extract_string(description, '$."{_json_key(key)}"') IS NOT NULL"""
    for key, name in ITEM_SPECIFIC_KEYS
).replace('"X"', '"Condition:"') + f"""
UNION ALL
SELECT source_file, line_no, 'condition' AS attribute, json_extract_string(description, '$."{FRENCH_CONDITION_KEY}"') AS value
FROM raw_listings WHERE json_valid(description) AND platform = 'ebay_fr'
  AND json_extract_string(description, '$."{FRENCH_CONDITION_KEY}"') IS NOT NULL"""

_EN_MONTHS = "['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec']"
_FR_MONTHS = "['janv.', 'févr.', 'mars', 'avr.', 'mai', 'juin', 'juil.', 'août', 'sept.', 'oct.', 'nov.', 'déc.']"


def _ts_sql(year: str) -> str:
    return f"try_strptime(printf('%04d-%02d-%02d %02d:%02d', {year}, mo, dy, hh, mi), '%Y-%m-%d %H:%M')"


INFER_LISTING_YEAR_SQL = f"""
WITH x AS (
  SELECT *, regexp_matches(listing_date, '^\\S+-\\d{{1,2}} \\d{{1,2}}:\\d{{2}}$') AND mo > 0 AS ok
  FROM (SELECT platform, brand_slug, snapshot_date, source_file, line_no, page_number, listing_date,
               year(snapshot_date) AS y, snapshot_date + INTERVAL 1 DAY AS as_of,
               CASE WHEN platform = 'ebay_fr'
                    THEN list_position({_FR_MONTHS}, regexp_extract(listing_date, '^(\\S+)-', 1))
                    ELSE list_position({_EN_MONTHS}, regexp_extract(listing_date, '^(\\S+)-', 1)) END AS mo,
               TRY_CAST(regexp_extract(listing_date, '-(\\d{{1,2}}) ', 1) AS INTEGER) AS dy,
               TRY_CAST(regexp_extract(listing_date, ' (\\d{{1,2}}):', 1) AS INTEGER) AS hh,
               TRY_CAST(regexp_extract(listing_date, ':(\\d{{2}})$', 1) AS INTEGER) AS mi
        FROM raw_listings)),
s AS (
  SELECT *, mo = 2 AND dy = 29 AS leap_day,
         CASE WHEN ok AND NOT (mo = 2 AND dy = 29) AND {_ts_sql('y')} >= as_of THEN 1 ELSE 0 END AS fut,
         sum(CASE WHEN page_number IS NULL OR page_number = 1 THEN 1 ELSE 0 END)
           OVER (PARTITION BY platform, brand_slug, snapshot_date ORDER BY source_file, line_no
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seg
  FROM x),
t AS (
  SELECT *, max(fut) OVER (PARTITION BY platform, brand_slug, snapshot_date, seg ORDER BY source_file, line_no
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stepped,
         list_filter(range(0, 9), lambda k: ((y - k) % 4 = 0 AND ((y - k) % 100 <> 0 OR (y - k) % 400 = 0))
                     AND {_ts_sql('y - k')} < as_of)[1] AS lk
  FROM s)
SELECT source_file, line_no,
       CASE WHEN NOT coalesce(ok, false) THEN NULL
            WHEN leap_day THEN {_ts_sql('y - lk')}
            ELSE {_ts_sql('y - stepped')} END AS date_posted
FROM t"""

REFERENCE_SQL = {
    "normalize_prices": NORMALIZE_PRICES_SQL,
    "choose_effective_price": CHOOSE_EFFECTIVE_PRICE_SQL,
    "brand_price_summary": BRAND_PRICE_SUMMARY_SQL,
    "seller_share_by_brand": SELLER_SHARE_BY_BRAND_SQL,
    "top_sellers_per_brand": TOP_SELLERS_PER_BRAND_SQL,
    "listing_churn_between_snapshots": LISTING_CHURN_BETWEEN_SNAPSHOTS_SQL,
    "listings_with_seller_profile": LISTINGS_WITH_SELLER_PROFILE_SQL,
    "flag_payment_methods": FLAG_PAYMENT_METHODS_SQL,
    "build_listing_keys": BUILD_LISTING_KEYS_SQL,
    "split_locations": SPLIT_LOCATIONS_SQL,
    "widen_attribute_map": WIDEN_ATTRIBUTE_MAP_SQL,
    "infer_listing_year": INFER_LISTING_YEAR_SQL,
}

"""Jobs over the collector's eBay seller-profile export (``raw_sellers``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import FILE_ORDER, SCOPE
from marketlake.functions.dates import member_since
from marketlake.functions.text import cut_query, digits_as_long, first_number, whole_number
from marketlake.operators.crawl import vendor_followups
from marketlake.operators.dedup import keep_last
from marketlake.sources.tables import read_table
from marketlake.sources.writers import add_to_history, read_history


def raw_sellers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_sellers")


def member_since_date() -> Column:
    return member_since("member_since", F.col("platform") == "ebay_fr")


def share_of_hundred(c: Column | str) -> Column:
    """'99.5% positive' or '99,5%' as 0.995."""
    return first_number(c) / 100


def clean_seller_columns() -> list[Column]:
    return [
        *SCOPE,
        cut_query("url").alias("url"),
        "name", "description",
        share_of_hundred("rating").alias("rating"),
        digits_as_long("rating_count").alias("rating_count"),
        "location",
        member_since_date().alias("member_since"),
        digits_as_long("positive_count").alias("positive_rating_count"),
        digits_as_long("neutral_count").alias("neutral_rating_count"),
        digits_as_long("negative_count").alias("negative_rating_count"),
        F.replace(F.col("rating_description"), F.lit("|"), F.lit(" | ")).alias("rating_description"),
        cut_query("products_url").alias("products_url"),
        cut_query("store_url").alias("store_url"),
        cut_query("feedback_url").alias("feedback_url"),
        *FILE_ORDER,
    ]


def clean_ebay_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Typed seller rows, one per export line; repeats are kept."""
    return raw_sellers(spark, root).select(*clean_seller_columns())


def normalize_member_since(spark: SparkSession, root: str) -> DataFrame:
    return raw_sellers(spark, root).select(*FILE_ORDER, member_since_date().alias("member_since"))


def total_rating_counts(spark: SparkSession, root: str) -> DataFrame:
    parts = [F.coalesce(whole_number(F.replace(F.col(c), F.lit(","), F.lit(""))), F.lit(0))
             for c in ("positive_count", "neutral_count", "negative_count")]
    return raw_sellers(spark, root).select(*FILE_ORDER, (parts[0] + parts[1] + parts[2]).alias("total"))


def derive_vendor_followups(spark: SparkSession, root: str) -> DataFrame:
    return vendor_followups(raw_sellers(spark, root))


def seller_profile_history(spark: SparkSession, root: str, path: str) -> DataFrame:
    """When each seller's location or shop changed: every snapshot is added to the history
    stored at ``path``, which is then read back.

    A seller is a platform and a URL without its query; URLs under 3 characters identify none.
    The last line of a date counts, whatever its brand.
    """
    lines = raw_sellers(spark, root).where(F.length("url") >= 3).select(
        "platform", cut_query("url").alias("url"), "snapshot_date", *FILE_ORDER, "location", cut_query("store_url").alias("store_url"))
    profiles = keep_last(lines, ["platform", "url", "snapshot_date"]).drop(*FILE_ORDER)
    seller = ["platform", "url"]
    # One date per crawl: a short list.
    for date, in lines.select("snapshot_date").distinct().orderBy("snapshot_date").collect():
        add_to_history(profiles.where(F.col("snapshot_date") == F.lit(date)).drop("snapshot_date"), date, seller, path)
    return read_history(spark, path, seller, profiles.drop("snapshot_date").schema)


# ---- reference SQL (DuckDB) -------------------------------------------------------

_FR_MONTHS = ["janv.", "févr.", "mars", "avr.", "mai", "juin", "juil.", "août", "sept.", "oct.", "nov.", "déc."]


def _member_since_sql(col_name: str) -> str:
    fr = col_name
    for i, name in enumerate(_FR_MONTHS, start=1):
        fr = f"replace({fr}, '{name}', '{i}')"
    s = f"regexp_replace(CASE WHEN platform = 'ebay_fr' THEN {fr} ELSE {col_name} END, '^\\s+|\\s+$', '', 'g')"
    num = (f"CASE WHEN regexp_matches({s}, '^\\d{{1,2}} \\d{{1,2}} \\d{{4}}$') THEN try_strptime("
           f"regexp_extract({s}, '(\\d{{4}})$', 1) || '-' || regexp_extract({s}, '^\\d+ (\\d+)', 1) || '-' || "
           f"regexp_extract({s}, '^(\\d+)', 1), '%Y-%m-%d')::DATE END")
    cjk = (f"CASE WHEN regexp_matches({s}, '^\\d{{4}}年\\d{{1,2}}月\\d{{1,2}}日$') THEN try_strptime("
           f"regexp_extract({s}, '^(\\d{{4}})', 1) || '-' || regexp_extract({s}, '年(\\d+)月', 1) || '-' || "
           f"regexp_extract({s}, '月(\\d+)日', 1), '%Y-%m-%d')::DATE END")
    return f"coalesce({num}, {cjk})"


def _digits_sql(c: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_replace({c}, '[^0-9]', '', 'g'), '') AS BIGINT)"


def _first_number_sql(c: str) -> str:
    return f"TRY_CAST(replace(NULLIF(regexp_extract({c}, '(\\d+(?:[.,]\\d+)?)', 1), ''), ',', '.') AS DOUBLE)"


NORMALIZE_MEMBER_SINCE_SQL = f"SELECT source_file, line_no, {_member_since_sql('member_since')} AS member_since FROM raw_sellers"


def _whole_sql(c: str) -> str:
    t = f"regexp_replace(replace({c}, ',', ''), '^\\s+|\\s+$', '', 'g')"
    return f"coalesce(CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+$') THEN TRY_CAST({t} AS BIGINT) END, 0)"


TOTAL_RATING_COUNTS_SQL = f"""
SELECT source_file, line_no,
       {_whole_sql('positive_count')} + {_whole_sql('neutral_count')} + {_whole_sql('negative_count')} AS total
FROM raw_sellers"""

DERIVE_VENDOR_FOLLOWUPS_SQL = """
SELECT source_file, line_no,
       array_to_string(string_split(url, '/')[1:3], '/') || '/fdbk/update_feedback_profile?url=username%3D' || name
         || '%26filter%3Dfeedback_page%253AAll%252Cperiod%253ATWELVE_MONTHS%26page_id%3D1%26limit%3D100&module=%3Fmodules%3DFEEDBACK_SUMMARY'
         AS feedback_url,
       products_url || '&_ipg=200&' AS inventory_url
FROM raw_sellers WHERE name IS NOT NULL AND products_url IS NOT NULL"""

CLEAN_EBAY_SELLERS_SQL = f"""
SELECT platform, brand_slug, snapshot_date, split_part(url, '?', 1) AS url, name, description,
       {_first_number_sql('rating')} / 100 AS rating, {_digits_sql('rating_count')} AS rating_count, location,
       {_member_since_sql('member_since')} AS member_since,
       {_digits_sql('positive_count')} AS positive_rating_count, {_digits_sql('neutral_count')} AS neutral_rating_count,
       {_digits_sql('negative_count')} AS negative_rating_count,
       replace(rating_description, '|', ' | ') AS rating_description,
       split_part(products_url, '?', 1) AS products_url, split_part(store_url, '?', 1) AS store_url,
       split_part(feedback_url, '?', 1) AS feedback_url, source_file, line_no
FROM raw_sellers"""

REFERENCE_SQL = {
    "normalize_member_since": NORMALIZE_MEMBER_SINCE_SQL,
    "total_rating_counts": TOTAL_RATING_COUNTS_SQL,
    "derive_vendor_followups": DERIVE_VENDOR_FOLLOWUPS_SQL,
    "clean_ebay_sellers": CLEAN_EBAY_SELLERS_SQL,
}

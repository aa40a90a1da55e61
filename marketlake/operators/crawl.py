"""Crawl work lists: which search pages, items and sellers still need a usable capture.

The crawler's state is a ledger of finished URLs per (scope, stage). Work lists are
anti-joins against it within the same scope, so two brands or snapshots never share
progress. All joins are equi-joins on the scope plus a URL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake import SCOPE
from marketlake.functions.text import cut_query, strip_ws
from marketlake.operators.dedup import keep_first
from marketlake.operators.pages import is_usable, page_key_url

PAGES_BEFORE_COUNT_KNOWN = 54
# Feedback list of a seller: the last twelve months, first 100 entries.
FEEDBACK_PATH = ("/fdbk/update_feedback_profile?url=username%3D")
FEEDBACK_QUERY = ("%26filter%3Dfeedback_page%253AAll%252Cperiod%253ATWELVE_MONTHS"
                  "%26page_id%3D1%26limit%3D100&module=%3Fmodules%3DFEEDBACK_SUMMARY")
# A seller's own item list, 200 per page.
INVENTORY_SUFFIX = "&_ipg=200&"


def scan_seed_urls(seeds: DataFrame) -> DataFrame:
    """One row per distinct search URL with the slug of the brand first listed for it.

    ``seeds`` carries ``brand_name``, ``url`` and an order column ``_seq``.
    """
    slug = F.replace(F.lower(strip_ws("brand_name")), F.lit(" "), F.lit("_"))
    rows = (seeds.where(F.col("url").isNotNull() & F.col("brand_name").isNotNull())
            .select("url", slug.alias("brand_slug"), "_seq"))
    return keep_first(rows, ["url"], ["_seq", "brand_slug"]).select("url", "brand_slug")


def expand_search_pages(seed_urls: DataFrame, page_counts: DataFrame) -> DataFrame:
    """One row per seed and page to fetch: the known page count of the seed's earliest
    first-page capture, or 54 while none is stored.

    ``page_counts``: seed_url, fetched_at, capture_id, pages (first search pages only).
    """
    first = (page_counts.groupBy("seed_url")
             .agg(F.min(F.struct("fetched_at", "capture_id", "pages"))["pages"].alias("pages")))
    seeds = seed_urls.select(F.col("url").alias("seed_url")).where(F.col("seed_url").isNotNull()).distinct()
    pages = F.coalesce(F.col("pages"), F.lit(PAGES_BEFORE_COUNT_KNOWN))
    return (seeds.join(first, "seed_url", "left")
            .where(pages >= 1)
            .select("seed_url", F.explode(F.sequence(F.lit(1), pages.cast("int"))).alias("page_number"))
            .select("seed_url", F.col("page_number").cast("int"),
                    F.concat("seed_url", F.lit("&_pgn="), F.col("page_number").cast("string")).alias("page_url")))


def _ledger_stage(ledger: DataFrame, stage: str, cut: bool) -> DataFrame:
    url = cut_query("url") if cut else F.col("url")
    return ledger.where(F.col("stage") == stage).select(*SCOPE, url.alias("_done")).distinct()


def pending_search_pages(captures: DataFrame, ledger: DataFrame) -> DataFrame:
    pages = captures.where(F.col("kind") == "search").select(*SCOPE, "seed_url", "url").distinct()
    done = _ledger_stage(ledger, "search", cut=False)
    for key in ("seed_url", "url"):
        pages = pages.join(done.withColumnRenamed("_done", key), [*SCOPE, key], "left_anti")
    return pages.select(*SCOPE, "seed_url", "url")


def pending_listings(hits: DataFrame, ledger: DataFrame) -> DataFrame:
    """First hit in file order of each item not yet logged, per scope."""
    rows = hits.select(*SCOPE, cut_query("extracted_urls").alias("item_url"), "page_number",
                       "extracted_title", "listing_date", "source_file", "line_no")
    first = keep_first(rows, [*SCOPE, "item_url"])
    done = _ledger_stage(ledger, "item", cut=True).withColumnRenamed("_done", "item_url")
    return first.join(done, [*SCOPE, "item_url"], "left_anti")


def first_vendor_names(listings: DataFrame) -> DataFrame:
    """First seller name in file order per scope and query-less seller URL; rows without
    a usable seller URL (NULL or under 3 characters) are dropped."""
    rows = (listings.where(F.col("seller_url").isNotNull() & (F.length("seller_url") >= 3))
            .select(*SCOPE, cut_query("seller_url").alias("vendor_url"), "seller_name",
                    "source_file", "line_no"))
    return keep_first(rows, [*SCOPE, "vendor_url"]).select(*SCOPE, "vendor_url", "seller_name")


def pending_vendors(listings: DataFrame, ledger: DataFrame) -> DataFrame:
    """First seller name per query-less seller URL not yet logged, per scope."""
    done = _ledger_stage(ledger, "vendor", cut=True).withColumnRenamed("_done", "vendor_url")
    return first_vendor_names(listings).join(done, [*SCOPE, "vendor_url"], "left_anti")


def ledger_entries(captures: DataFrame) -> DataFrame:
    """Ledger keys of usable captures: the stage is the page kind."""
    return (captures.where(is_usable(F.col("body")))
            .select(*SCOPE, F.col("kind").alias("stage"),
                    page_key_url(F.col("kind"), F.col("url")).alias("url")))


def new_ledger_keys(existing: DataFrame, entries: DataFrame) -> DataFrame:
    """Distinct entries whose (scope, stage, url) is not in the existing ledger."""
    keys = [*SCOPE, "stage", "url"]
    return entries.select(*keys).distinct().join(existing.select(*keys), keys, "left_anti")


def vendor_followups(sellers: DataFrame) -> DataFrame:
    """Feedback and inventory URLs of each seller row with a name and an item-list URL."""
    host = F.substring_index("url", "/", 3)
    return (sellers.where(F.col("name").isNotNull() & F.col("products_url").isNotNull())
            .select("source_file", "line_no",
                    F.concat(host, F.lit(FEEDBACK_PATH), F.col("name"), F.lit(FEEDBACK_QUERY)).alias("feedback_url"),
                    F.concat("products_url", F.lit(INVENTORY_SUFFIX)).alias("inventory_url")))


def crawl_status(captures: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per scope and stage: captures, pages, usable and logged pages, and usable pages that the
    ledger lacks.

    Both tables become rows of one page list, so a single aggregate per page tells what each of
    them knows of it, and a second one counts. A stage found in one table only has zeros for the
    other. No body is shuffled.
    """
    def page(url: str, stage: str) -> Column:
        return page_key_url(F.col(stage), F.col(url)).alias("page")

    fetched = captures.select(*SCOPE, F.col("kind").alias("stage"), page("url", "kind"), F.lit(1).alias("captures"),
                              is_usable(F.col("body")).alias("usable"), F.lit(False).alias("logged"),
                              F.lit(None).cast("timestamp").alias("logged_at"))
    logged = ledger.select(*SCOPE, "stage", page("url", "stage"), F.lit(0).alias("captures"), F.lit(False).alias("usable"),
                           F.lit(True).alias("logged"), F.col("logged_at").cast("timestamp").alias("logged_at"))
    pages = fetched.unionByName(logged).groupBy(*SCOPE, "stage", "page").agg(
        F.sum("captures").alias("captures"), F.max("usable").alias("usable"), F.max("logged").alias("logged"),
        F.max("logged_at").alias("logged_at"))
    return pages.groupBy(*SCOPE, "stage").agg(
        F.sum("captures").alias("captures"), F.count_if(F.col("captures") > 0).alias("pages"),
        F.count_if("usable").alias("usable_pages"), F.count_if("logged").alias("logged_pages"),
        F.count_if(F.col("usable") & ~F.col("logged")).alias("unlogged_pages"), F.max("logged_at").alias("last_logged_at"))

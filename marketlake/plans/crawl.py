"""Crawl jobs over stored page captures: seeds to search hits, hits to listing rows,
sellers to profile rows, each against the ledger of finished URLs.

Only the capture chosen for each page (the earliest usable one) is parsed: the choice
is a cheap aggregate over metadata, and a semi-join on capture_id brings just those
bodies to the Arrow extraction pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import SCOPE
from marketlake.functions.text import cut_query, whole_number
from marketlake.operators import crawl, pages
from marketlake.operators.dedup import keep_first
from marketlake.sources.tables import read_table
from marketlake.sources.writers import append_stage_table, read_ledger, read_stage_table, update_ledger


def captures(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "page_captures")


def ledger(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "crawl_ledger")


def seeds_in_order(spark: SparkSession, root: str) -> DataFrame:
    """The seed list with its table order (file, then row within the file)."""
    seeds = read_table(spark, root, "seed_urls")
    order = F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    return seeds.select("brand_name", "url", order.alias("_seq"))


def scan_seed_urls(spark: SparkSession, root: str) -> DataFrame:
    return crawl.scan_seed_urls(seeds_in_order(spark, root))


def first_page_counts(caps: DataFrame) -> DataFrame:
    first_pages = caps.where((F.col("kind") == "search") & (F.col("page_number") == 1))
    parsed = pages.with_page_fields(first_pages, ["capture_id", "seed_url", "fetched_at"])
    return parsed.select("seed_url", "fetched_at", "capture_id",
                         pages.page_count(F.col("has_result_cap"), F.col("count_text")).alias("pages"))


def expand_search_pages(spark: SparkSession, root: str) -> DataFrame:
    seeds = read_table(spark, root, "seed_urls")
    return crawl.expand_search_pages(seeds, first_page_counts(captures(spark, root)))


def truncate_at_empty_page(spark: SparkSession, root: str) -> DataFrame:
    return pages.truncate_at_empty_page(captures(spark, root))


def crawl_status_by_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """How far each crawl stage got per snapshot: fetched, usable and logged pages."""
    return crawl.crawl_status(captures(spark, root), ledger(spark, root))


def pending_search_pages(spark: SparkSession, root: str) -> DataFrame:
    return crawl.pending_search_pages(captures(spark, root), ledger(spark, root))


def pending_listings(spark: SparkSession, root: str) -> DataFrame:
    hits = read_table(spark, root, "search_hits")
    return crawl.pending_listings(hits, ledger(spark, root)).select(
        *SCOPE, "item_url", "page_number", "extracted_title", "listing_date", "source_file", "line_no")


def pending_vendors(spark: SparkSession, root: str) -> DataFrame:
    return crawl.pending_vendors(read_table(spark, root, "raw_listings"), ledger(spark, root))


def flag_blocked_pages(spark: SparkSession, root: str) -> DataFrame:
    return pages.flag_blocked_pages(captures(spark, root))


def flag_incomplete_pages(spark: SparkSession, root: str) -> DataFrame:
    """Per capture, whether the page holds what its kind is fetched for."""
    return pages.flag_incomplete_pages(captures(spark, root))


def select_page_capture(spark: SparkSession, root: str) -> DataFrame:
    return pages.select_page_capture(captures(spark, root))


def extract_search_hits(spark: SparkSession, root: str) -> DataFrame:
    return pages.extract_search_hits(captures(spark, root))


def extract_page_counts(spark: SparkSession, root: str) -> DataFrame:
    return pages.extract_page_counts(captures(spark, root))


def extract_purchase_options(spark: SparkSession, root: str) -> DataFrame:
    return pages.extract_purchase_options(captures(spark, root))


def extract_item_specifics(spark: SparkSession, root: str) -> DataFrame:
    return pages.extract_item_specifics(captures(spark, root))


def extract_vendor_feedback(spark: SparkSession, root: str) -> DataFrame:
    return pages.extract_vendor_feedback(captures(spark, root))


def extract_vendor_inventory(spark: SparkSession, root: str) -> DataFrame:
    return pages.extract_vendor_inventory(captures(spark, root))


def first_hits(hits: DataFrame) -> DataFrame:
    """The first hit in file order per scope and query-less item URL."""
    rows = hits.select(*SCOPE, cut_query("extracted_urls").alias("item_url"), "page_number",
                       "listing_date", "source_file", "line_no")
    return keep_first(rows, [*SCOPE, "item_url"]).drop("source_file", "line_no")


def item_page_rows(item_captures: DataFrame, hits: DataFrame) -> DataFrame:
    """Listing fields, seller fields, purchase options and specifics of item captures,
    with the listing date and page number of the item's first search hit."""
    parsed = pages.with_page_fields(item_captures, ["capture_id", *SCOPE, "url"])
    rows = parsed.select("capture_id", *SCOPE, cut_query("url").alias("item_url"),
                         *pages.listing_field_columns(), *pages.vendor_field_columns(),
                         *pages.purchase_option_columns(), pages.specifics_json().alias("description"))
    return rows.join(first_hits(hits), [*SCOPE, "item_url"], "left")


def extract_listing_fields(spark: SparkSession, root: str) -> DataFrame:
    """Title, breadcrumb, prices, location, shipping and item number of item pages."""
    items = captures(spark, root).where(F.col("kind") == "item")
    rows = item_page_rows(items, read_table(spark, root, "search_hits"))
    return rows.select("capture_id", *SCOPE, F.col("item_url").alias("url"), "title", "all_categories",
                       "price_buy_it_now", "price_bidding", "location", "ships_to", "shipping_price",
                       "shipping_type", "item_number", "listing_date", "page_number")


def extract_listing_vendor(spark: SparkSession, root: str) -> DataFrame:
    """Seller name, URL, rating count and positive share of item pages."""
    items = captures(spark, root).where(F.col("kind") == "item")
    parsed = pages.with_page_fields(items, ["capture_id", *SCOPE])
    return parsed.select("capture_id", *SCOPE, *pages.vendor_field_columns())


def vendor_page_rows(vendor_captures: DataFrame, names: DataFrame) -> DataFrame:
    """The 14-field seller profile of vendor captures; the name comes from listings."""
    parsed = pages.with_page_fields(vendor_captures, ["capture_id", *SCOPE, "url"])
    rows = parsed.select("capture_id", *SCOPE, cut_query("url").alias("vendor_url"),
                         *pages.vendor_profile_columns())
    return (rows.join(names, [*SCOPE, "vendor_url"], "left")
            .select("capture_id", *SCOPE, F.col("seller_name").alias("name"), F.col("vendor_url").alias("url"),
                    "description", "rating_count", "rating", "products_url", "store_url", "feedback_url",
                    "member_since", "location", "positive_count", "neutral_count", "negative_count",
                    "rating_description"))


def extract_vendor_profiles(spark: SparkSession, root: str) -> DataFrame:
    vendors = captures(spark, root).where(F.col("kind") == "vendor")
    return vendor_page_rows(vendors, crawl.first_vendor_names(read_table(spark, root, "raw_listings")))


def _chosen(caps: DataFrame, kind: str, pending: DataFrame, key: str) -> DataFrame:
    """Bodies of the chosen capture of each pending page of one kind."""
    chosen = (pages.select_page_capture(caps.where(F.col("kind") == kind))
              .join(pending.select(*SCOPE, F.col(key).alias("page_url")), [*SCOPE, "page_url"], "left_semi")
              .select("capture_id"))
    return caps.join(chosen, "capture_id", "left_semi")


SEARCH = [*SCOPE, "seed_url"]


def read_search_pages(search: DataFrame, log: DataFrame) -> DataFrame:
    """Tiles and known page count of the usable pages that ``log`` lacks.

    The first page of their searches is read again if it is logged, for its page count. A page
    with the notice that no more than 10,000 results are shown has no tiles.
    """
    todo = crawl.pending_search_pages(search, log)
    first = search.where("page_number = 1").join(todo.select(*SEARCH).distinct(), SEARCH, "left_semi")
    parsed = pages.with_page_fields(_chosen(search, "search", todo.union(first.select(*SEARCH, "url")), "url"),
                                    ["capture_id", *SEARCH, "page_number"])
    known = ~F.col("has_result_cap") & whole_number("count_text").isNotNull()
    return parsed.select("capture_id", *SEARCH, "page_number",
                         F.filter("tiles", lambda tile: ~F.col("has_result_cap")).alias("tiles"),
                         F.when(known, pages.page_count(F.col("has_result_cap"), F.col("count_text"))).alias("pages"))


def finished_searches(read: DataFrame, done: DataFrame) -> DataFrame:
    """The searches whose pages are all in ``done``, up to the known page count or the first
    page without results."""
    last = F.least(F.max("pages"), F.min(F.when(F.size("tiles") == 0, F.col("page_number") - 1)))
    return (read.groupBy(*SEARCH).agg(last.alias("last")).join(done, SEARCH, "left")
            .groupBy(*SEARCH, "last").agg(F.count(F.when(F.col("page_number").between(1, F.col("last")), 1)).alias("n"))
            .where("n >= last").select(*SEARCH))


def crawl_search_pages(spark: SparkSession, root: str, hits_path: str, ledger_path: str) -> None:
    """Seeds to stored search hits: append the hits of all pending search pages to the table at
    ``hits_path``, then log the pages in the ledger at ``ledger_path``.

    Pages count in order up to the first one without results. A seed is logged once all its pages
    up to there, or up to the known page count, are; until then a page that was blocked or not
    stored yet stays pending. An item found several times in a scope keeps the hit stored first.
    A run that stops before it logs leaves its pages pending, so no hit is lost.
    """
    log = read_ledger(spark, ledger_path)
    seeds = scan_seed_urls(spark, root).select(F.col("url").alias("seed_url"))
    search = captures(spark, root).where(F.col("kind") == "search").join(seeds, "seed_url", "left_semi")
    read = read_search_pages(search, log).checkpoint()
    page = [*SEARCH, "page_number"]
    logged = (search.join(log.where(F.col("stage") == "search"), [*SCOPE, "url"], "left_semi")
              .select(*page).distinct().checkpoint())
    fresh = pages.best_result_pages(read, SEARCH).join(logged, page, "left_anti")
    hits = (fresh.select(*page, "capture_id", F.posexplode("tiles").alias("pos", "t"))
            .select(*page, (F.col("pos") + 1).cast("int").alias("position"),
                    F.col("t.title").alias("extracted_title"), F.col("t.link").alias("extracted_urls"),
                    F.col("t.date_text").alias("listing_date"), "capture_id"))
    items = keep_first(hits.withColumn("item_url", cut_query("extracted_urls")), [*SCOPE, "item_url"],
                       ["seed_url", "page_number", "position"])
    stored = read_stage_table(spark, hits_path, hits.schema).select(*SCOPE, cut_query("extracted_urls").alias("item_url"))
    append_stage_table(items.join(stored, [*SCOPE, "item_url"], "left_anti").select(*hits.columns).checkpoint(), hits_path)
    new = fresh.select(*page)
    finished = finished_searches(read, logged.union(new))
    done = (search.join(new, page, "left_semi").select(*SCOPE, "url")
            .union(finished.select(*SCOPE, F.col("seed_url").alias("url"))))
    update_ledger(spark, ledger_path, done.withColumn("stage", F.lit("search")))


def crawl_listing_details(spark: SparkSession, root: str, hits: DataFrame, listings_path: str, ledger_path: str) -> None:
    """Search hits to stored listings: append the collector's eighteen fields of every pending
    item with a usable capture to the table at ``listings_path``, then log the items."""
    todo = crawl.pending_listings(hits, read_ledger(spark, ledger_path))
    rows = item_page_rows(_chosen(captures(spark, root), "item", todo, "item_url"), hits)
    rows = rows.select(*SCOPE, "page_number", "title", F.col("item_url").alias("url"), "price_buy_it_now",
                       "price_bidding", "location", "ships_to", "shipping_price", "shipping_type",
                       "payment_methods", "type_of_buy", "seller_name", "seller_url", "seller_rating",
                       "seller_rating_count", "item_number", "description", "all_categories", "listing_date",
                       "capture_id").checkpoint()
    append_stage_table(rows, listings_path)
    update_ledger(spark, ledger_path, rows.withColumn("stage", F.lit("item")))


def crawl_seller_profiles(spark: SparkSession, root: str, profiles_path: str, ledger_path: str) -> None:
    """Sellers of the listing export to stored profiles: append the fourteen fields of every
    pending seller with a usable capture to the table at ``profiles_path``, then log them."""
    todo = crawl.pending_vendors(read_table(spark, root, "raw_listings"), read_ledger(spark, ledger_path))
    rows = vendor_page_rows(_chosen(captures(spark, root), "vendor", todo, "vendor_url"), todo).checkpoint()
    append_stage_table(rows, profiles_path)
    update_ledger(spark, ledger_path, rows.withColumn("stage", F.lit("vendor")))


def crawl_ledger_entries(spark: SparkSession, root: str) -> DataFrame:
    """Ledger keys of every usable capture."""
    return crawl.ledger_entries(captures(spark, root))


# ---- reference SQL (DuckDB) -------------------------------------------------------

_REASON_SQL = """CASE WHEN contains(body, 'Sign in for the best experience') THEN 'sign_in'
            WHEN contains(body, 'The request could not be satisfied.') THEN 'request_error'
            WHEN contains(body, 'Robot Check') THEN 'robot_check'
            WHEN length(body) < 100 THEN 'too_short' END"""

FLAG_BLOCKED_PAGES_SQL = f"""
SELECT capture_id, ({_REASON_SQL}) IS NULL AS is_valid, {_REASON_SQL} AS reason FROM page_captures"""

SELECT_PAGE_CAPTURE_SQL = f"""
WITH c AS (SELECT platform, brand_slug, snapshot_date,
                  CASE WHEN kind IN ('item', 'vendor') THEN split_part(url, '?', 1) ELSE url END AS page_url,
                  kind, capture_id, fetched_at, ({_REASON_SQL}) IS NULL AS usable
           FROM page_captures),
a AS (SELECT platform, brand_slug, snapshot_date, page_url, count(*) AS attempts FROM c GROUP BY ALL),
b AS (SELECT * FROM c WHERE usable
      QUALIFY row_number() OVER (PARTITION BY platform, brand_slug, snapshot_date, page_url
                                 ORDER BY fetched_at, capture_id) = 1)
SELECT b.platform, b.brand_slug, b.snapshot_date, b.page_url, b.kind, b.capture_id, a.attempts
FROM b JOIN a USING (platform, brand_slug, snapshot_date, page_url)"""

PENDING_SEARCH_PAGES_SQL = """
SELECT DISTINCT platform, brand_slug, snapshot_date, seed_url, url FROM page_captures p
WHERE kind = 'search' AND NOT EXISTS (
  SELECT 1 FROM crawl_ledger l WHERE l.stage = 'search' AND l.platform = p.platform AND l.brand_slug = p.brand_slug
    AND l.snapshot_date = p.snapshot_date AND (l.url = p.seed_url OR l.url = p.url))"""

PENDING_LISTINGS_SQL = """
WITH h AS (SELECT platform, brand_slug, snapshot_date, split_part(extracted_urls, '?', 1) AS item_url, page_number,
                  extracted_title, listing_date, source_file, line_no
           FROM search_hits
           QUALIFY row_number() OVER (PARTITION BY platform, brand_slug, snapshot_date, split_part(extracted_urls, '?', 1)
                                      ORDER BY source_file, line_no) = 1)
SELECT * FROM h WHERE NOT EXISTS (
  SELECT 1 FROM crawl_ledger l WHERE l.stage = 'item' AND l.platform = h.platform AND l.brand_slug = h.brand_slug
    AND l.snapshot_date = h.snapshot_date AND split_part(l.url, '?', 1) = h.item_url)"""

PENDING_VENDORS_SQL = """
WITH v AS (SELECT platform, brand_slug, snapshot_date, split_part(seller_url, '?', 1) AS vendor_url, seller_name
           FROM raw_listings WHERE seller_url IS NOT NULL AND length(seller_url) >= 3
           QUALIFY row_number() OVER (PARTITION BY platform, brand_slug, snapshot_date, split_part(seller_url, '?', 1)
                                      ORDER BY source_file, line_no) = 1)
SELECT * FROM v WHERE NOT EXISTS (
  SELECT 1 FROM crawl_ledger l WHERE l.stage = 'vendor' AND l.platform = v.platform AND l.brand_slug = v.brand_slug
    AND l.snapshot_date = v.snapshot_date AND split_part(l.url, '?', 1) = v.vendor_url)"""

_SPAN = "json_extract_string(card, '$.feedbackInfo.{path}.textSpans[0].text')"

EXTRACT_VENDOR_FEEDBACK_SQL = f"""
WITH c AS (
  SELECT capture_id, seed_url AS vendor_url,
         unnest(json_extract(body, '$.modules.FEEDBACK_SUMMARY.feedbackView.feedbackCards')::JSON[]) AS card,
         generate_subscripts(json_extract(body, '$.modules.FEEDBACK_SUMMARY.feedbackView.feedbackCards')::JSON[], 1) AS card_no
  FROM page_captures WHERE kind = 'feedback' AND json_valid(body))
SELECT capture_id, card_no::INTEGER AS card_no, vendor_url, {_SPAN.format(path='comment')} AS comment,
       {_SPAN.format(path='item.itemTitle')} AS product,
       NULLIF(concat_ws('. ', {_SPAN.format(path='item.itemPrice')}, {_SPAN.format(path='item.note')}), '') AS price_note,
       {_SPAN.format(path='context')} AS buyer, {_SPAN.format(path='contextTime')} AS feedback_date
FROM c"""

CRAWL_LEDGER_ENTRIES_SQL = f"""
SELECT platform, brand_slug, snapshot_date, kind AS stage,
       CASE WHEN kind IN ('item', 'vendor') THEN split_part(url, '?', 1) ELSE url END AS url
FROM page_captures WHERE ({_REASON_SQL}) IS NULL"""

CRAWL_STATUS_BY_SNAPSHOT_SQL = """
WITH c AS (SELECT platform, brand_slug, snapshot_date, kind AS stage,
                  CASE WHEN kind IN ('item', 'vendor') THEN split_part(url, '?', 1) ELSE url END AS page,
                  length(body) >= 100 AND NOT contains(body, 'Sign in for the best experience')
                    AND NOT contains(body, 'The request could not be satisfied.') AND NOT contains(body, 'Robot Check') AS usable
           FROM page_captures),
l AS (SELECT platform, brand_slug, snapshot_date, stage, logged_at,
             CASE WHEN stage IN ('item', 'vendor') THEN split_part(url, '?', 1) ELSE url END AS page FROM crawl_ledger),
scopes AS (SELECT platform, brand_slug, snapshot_date, stage FROM c UNION SELECT platform, brand_slug, snapshot_date, stage FROM l),
fetched AS (SELECT platform, brand_slug, snapshot_date, stage, count(*) AS captures, count(DISTINCT page) AS pages,
                   count(DISTINCT page) FILTER (usable) AS usable_pages FROM c GROUP BY ALL),
logged AS (SELECT platform, brand_slug, snapshot_date, stage, count(DISTINCT page) AS logged_pages,
                  max(logged_at) AS last_logged_at FROM l GROUP BY ALL),
missing AS (SELECT platform, brand_slug, snapshot_date, stage, count(DISTINCT page) AS unlogged_pages FROM c
            ANTI JOIN l USING (platform, brand_slug, snapshot_date, stage, page) WHERE usable GROUP BY ALL)
SELECT platform, brand_slug, snapshot_date, stage, coalesce(captures, 0) AS captures, coalesce(pages, 0) AS pages,
       coalesce(usable_pages, 0) AS usable_pages, coalesce(logged_pages, 0) AS logged_pages,
       coalesce(unlogged_pages, 0) AS unlogged_pages, last_logged_at
FROM scopes LEFT JOIN fetched USING (platform, brand_slug, snapshot_date, stage)
LEFT JOIN logged USING (platform, brand_slug, snapshot_date, stage)
LEFT JOIN missing USING (platform, brand_slug, snapshot_date, stage)"""

REFERENCE_SQL = {
    "crawl_status_by_snapshot": CRAWL_STATUS_BY_SNAPSHOT_SQL,
    "crawl_ledger_entries": CRAWL_LEDGER_ENTRIES_SQL,
    "flag_blocked_pages": FLAG_BLOCKED_PAGES_SQL,
    "select_page_capture": SELECT_PAGE_CAPTURE_SQL,
    "pending_search_pages": PENDING_SEARCH_PAGES_SQL,
    "pending_listings": PENDING_LISTINGS_SQL,
    "pending_vendors": PENDING_VENDORS_SQL,
    "extract_vendor_feedback": EXTRACT_VENDOR_FEEDBACK_SQL,
}

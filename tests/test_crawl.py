"""The crawl jobs on made-up captures: rows are stored, then logged, and a second run finds
nothing pending."""

import os

from pyspark.sql import functions as F

from marketlake.plans import crawl
from marketlake.sources.writers import read_ledger, read_stored
from tests.test_operators import ITEM_PAGE, SCOPE_DDL, SEARCH_PAGE, _captures

NOTICE = "We're unable to show you more than 10,000 results."


def _store(spark, root, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(root, f"{name}.parquet"))


def test_search_pages_are_stored_and_logged_once(spark, work_dir):
    caps = _captures(spark, [(1, "search", 1, SEARCH_PAGE),
                             (2, "search", 2, SEARCH_PAGE.replace("itm/1?h=1", "itm/1?h=2").replace("itm/3", "itm/4")),
                             (3, "search", 3, SEARCH_PAGE.replace("results</h1>", f"results</h1>{NOTICE}")),
                             (4, "search", 4, SEARCH_PAGE.replace("itm/3", "itm/5"))])
    caps.write.parquet(os.path.join(work_dir, "page_captures.parquet"))
    _store(spark, work_dir, seed_urls=([("B", "seed")], "brand_name string, url string"))
    hits, log = os.path.join(work_dir, "hits"), os.path.join(work_dir, "log")
    for _ in range(2):
        crawl.crawl_search_pages(spark, work_dir, hits, log)
        got = sorted((r.page_number, r.position, r.extracted_urls) for r in read_stored(spark, hits).collect())
        assert got == [(1, 1, "https://x.example/itm/1?h=1"), (1, 2, "https://x.example/itm/3"),
                       (2, 2, "https://x.example/itm/4")]
        assert sorted(r.url for r in read_ledger(spark, log).collect()) == ["https://x.example/1", "https://x.example/2", "seed"]


def test_a_page_with_a_late_good_capture_is_read_in_a_later_run(spark, work_dir):
    def page(k):
        return SEARCH_PAGE.replace("1,000", "500").replace("itm/1?h=1", f"itm/1?h={k}").replace("itm/3", f"itm/1{k}")

    path = os.path.join(work_dir, "page_captures.parquet")
    _captures(spark, [(1, "search", 1, page(1)), (2, "search", 2, "short"), (3, "search", 3, page(3))]).write.parquet(path)
    _store(spark, work_dir, seed_urls=([("B", "seed")], "brand_name string, url string"))
    hits, log = os.path.join(work_dir, "hits"), os.path.join(work_dir, "log")
    urls = [f"https://x.example/{k}" for k in (1, 2, 3)]
    found = [(1, "https://x.example/itm/11"), (1, "https://x.example/itm/1?h=1"), (3, "https://x.example/itm/13")]
    for late, logged in ((False, [urls[0], urls[2]]), (False, [urls[0], urls[2]]), (True, [*urls, "seed"])):
        if late:
            good = _captures(spark, [(4, "search", 2, page(2))]).withColumn("url", F.lit(urls[1]))
            good.write.mode("append").parquet(path)
            found = sorted([*found, (2, "https://x.example/itm/12")])
        crawl.crawl_search_pages(spark, work_dir, hits, log)
        assert sorted((r.page_number, r.extracted_urls) for r in read_stored(spark, hits).collect()) == found
        assert sorted(r.url for r in read_ledger(spark, log).collect()) == logged


def test_pending_items_and_sellers_are_stored_and_logged_once(spark, work_dir):
    seller = "<html><body><div><span>Member since: </span><span>Mar 04, 2015</span></div></body></html>" + " " * 100
    caps = _captures(spark, [(1, "item", None, ITEM_PAGE), (2, "item", None, ITEM_PAGE), (3, "vendor", None, seller)])
    caps.write.parquet(os.path.join(work_dir, "page_captures.parquet"))
    scope = caps.select("platform", "brand_slug", "snapshot_date").first()
    hits = spark.createDataFrame(
        [(*scope, "f", 2, 7, "t", "https://x.example/1?h=1", "May-20"), (*scope, "f", 3, 8, "t", "https://x.example/1", "May-21")],
        f"{SCOPE_DDL}, source_file string, line_no int, page_number int, extracted_title string, "
        "extracted_urls string, listing_date string")
    _store(spark, work_dir, raw_listings=([(*scope, "f", 2, "s3", "https://x.example/3?q=1")],
                                          f"{SCOPE_DDL}, source_file string, line_no int, seller_name string, seller_url string"))
    items, sellers, log = (os.path.join(work_dir, name) for name in ("items", "sellers", "log"))
    for _ in range(2):
        crawl.crawl_listing_details(spark, work_dir, hits, items, log)
        crawl.crawl_seller_profiles(spark, work_dir, sellers, log)
        got = [(r.url, r.title, r.location, r.page_number, r.listing_date, r.item_number) for r in read_stored(spark, items).collect()]
        assert got == [("https://x.example/1", "Old title", "Austin, Texas", 7, "May-20", "123")]
        assert [(r.name, r.url, r.member_since) for r in read_stored(spark, sellers).collect()] == [
            ("s3", "https://x.example/3", "Mar 04, 2015")]
        assert sorted((r.stage, r.url) for r in read_ledger(spark, log).collect()) == [
            ("item", "https://x.example/1"), ("vendor", "https://x.example/3")]

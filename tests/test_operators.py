"""Operators on small made-up tables: file-order dedup, year inference across files,
and page extraction from hand-written HTML."""

import datetime as dt

from pyspark.sql import functions as F

from marketlake.operators import pages
from marketlake.operators.dedup import keep_first, keep_last
from marketlake.operators.listing_year import infer_listing_year

SCOPE_DDL = "platform string, brand_slug string, snapshot_date date"


def test_keep_first_and_last_follow_file_order_and_group_nulls(spark):
    rows = [("f1", 3, "a", "x3"), ("f1", 1, "a", "x1"), ("f2", 1, "a", "x4"), ("f1", 2, None, "n2"),
            ("f1", 5, None, "n5")]
    df = spark.createDataFrame(rows, "source_file string, line_no int, k string, v string")
    for parts in (1, 7):
        d = df.repartition(parts)
        first = {r.k: r.v for r in keep_first(d, ["k"]).collect()}
        last = {r.k: r.v for r in keep_last(d, ["k"]).collect()}
        assert first == {"a": "x1", None: "n2"}
        assert last == {"a": "x4", None: "n5"}


def _year_rows(spark, rows):
    snap = dt.date(2022, 5, 23)
    data = [("ebay_com", "b", snap, f, n, p, t) for f, n, p, t in rows]
    df = spark.createDataFrame(data, f"{SCOPE_DDL}, source_file string, line_no int, page_number int, listing_date string")
    return [(r.source_file, r.line_no, r.date_posted) for r in
            infer_listing_year(df).orderBy("source_file", "line_no").collect()]


def test_listing_year_steps_back_within_segment(spark):
    got = _year_rows(spark, [("f1", 2, 1, "May-20 10:00"), ("f1", 3, 2, "Dec-30 10:00"),
                             ("f1", 4, 2, "Apr-01 10:00"), ("f1", 5, 1, "May-01 10:00"),
                             ("f1", 6, None, "Feb-29 10:00"), ("f1", 7, 2, "Mai-01 10:00")])
    assert [d for _, _, d in got] == [dt.datetime(2022, 5, 20, 10), dt.datetime(2021, 12, 30, 10),
                                      dt.datetime(2021, 4, 1, 10), dt.datetime(2022, 5, 1, 10),
                                      dt.datetime(2020, 2, 29, 10), None]


def test_listing_year_carries_segment_across_files(spark):
    # The segment opened in f1 steps back; f2 continues it (no page-1 row yet), f3 opens a new one.
    got = _year_rows(spark, [("f1", 2, 1, "May-20 10:00"), ("f1", 3, 2, "Dec-30 10:00"),
                             ("f2", 2, 2, "Apr-01 10:00"), ("f2", 3, 3, "Mar-01 10:00"),
                             ("f3", 2, 2, "Mar-02 10:00"), ("f3", 3, 1, "Mar-03 10:00")])
    assert [d.year for _, _, d in got] == [2022, 2021, 2021, 2021, 2021, 2022]


def test_listing_year_chunked_scan_matches_single_chunk(spark, small):
    # Chunks of 2 or 7 lines split every file; the carried maxima must give the same years.
    df = spark.read.parquet(f"{small}/raw_listings.parquet").select(
        "platform", "brand_slug", "snapshot_date", "source_file", "line_no", "page_number", "listing_date")

    def years(chunk_lines):
        return sorted(tuple(r) for r in infer_listing_year(df, chunk_lines=chunk_lines)
                      .select("source_file", "line_no", "date_posted").collect())

    whole = years(1 << 30)
    assert years(2) == whole
    assert years(7) == whole


# Made-up stored pages: messy markup around the fields the extractors read.
SEARCH_PAGE = """<html><body><!-- x --><script>var s='</p><div>';</script><p>unclosed <i>markup
<h1 class="srp-controls__count-heading"><span class="BOLD">1,000</span> results</h1>
<ul class="srp-results srp-list">
<li class="s-item"><a href="https://x.example/itm/1?h=1"><h3> Bag &amp; Co </h3></a>
  <span class="s-item__detail s-item__listingDate"><span>May-20 10:31</span></span></li>
<li class="s-item"><a><h3>No link</h3></a></li>
<li class="s-item"><a href="https://x.example/itm/2">no title</a></li>
<li class="s-item s-item__pl"><a href="https://x.example/itm/3"><h3>Second</h3></a></li>
</ul></body></html>"""

ITEM_PAGE = """<html><body><p>unclosed<h1 id="itemTitle"><span class="g-hdn">Details about</span> Old title </h1>
<nav class="breadcrumbs"><a class="seo-breadcrumb-text"><span>A</span></a><a class="seo-breadcrumb-text"><span> B </span></a></nav>
<span id="mm-saleDscPrc">US $5.00</span><div>Starting bid:</div><div>US $1.00</div>
<div>Item location:</div><div> Austin, Texas </div><div>Ships to:</div><div>Worldwide | See</div>
<div class="d-payments-minview"><div class="ux-labels-values__values-content"><span aria-label="PayPal"></span><span></span><span aria-label="Visa"></span></div></div>
<div>Seller:</div><div><a href="https://x.example/usr/s1?q=1"><span>s1</span></a></div>
<a data-cta="placebid">Bid</a><input value="Buy It Now">
<div class="ux-layout-section__item--table-view"><div class="ux-layout-section__row">
<div class="ux-labels-values__labels">Color</div><div class="ux-labels-values__values">Red</div>
<div class="ux-labels-values__labels">Color</div><div class="ux-labels-values__values">Blue</div>
<div class="ux-labels-values__labels">Size</div></div></div>
<div id="descItemNumber"> 123 </div></body></html>"""


def _captures(spark, rows):
    return spark.createDataFrame(
        [(i, "ebay_com", "b", dt.date(2024, 1, 1), f"https://x.example/{i}", kind, "seed", page, dt.datetime(2024, 1, 1), body)
         for i, kind, page, body in rows],
        f"capture_id bigint, {SCOPE_DDL}, url string, kind string, seed_url string, page_number int, "
        "fetched_at timestamp, body string")


def test_search_page_tiles_and_count(spark):
    caps = _captures(spark, [(1, "search", 1, SEARCH_PAGE),
                             (2, "search", 2, SEARCH_PAGE.replace("results</h1>", "results</h1>We're unable to show you more than 10,000 results."))])
    hits = [tuple(r) for r in pages.extract_search_hits(caps).orderBy("capture_id", "position").collect()]
    assert hits == [(1, 1, 1, "Bag & Co", "https://x.example/itm/1?h=1", "May-20 10:31"),
                    (1, 1, 2, "Second", "https://x.example/itm/3", None)]
    counts = {r.capture_id: (r.result_count, r.pages) for r in pages.extract_page_counts(caps).collect()}
    assert counts == {1: (1000, 6), 2: (1000, 0)}


def test_incomplete_pages_by_kind(spark):
    # Made-up pages: each kind with and without the part it is fetched for.
    vendor = "<html><body><div><span>Member since: </span><span>Mar 04, 2015</span></div></body></html>"
    rows = [(1, "search", 1, SEARCH_PAGE),
            (2, "search", 1, "<html><body><ul class='other'><li class='s-item'>x</li></ul></body></html>"),
            (3, "inventory", 1, "<html><body><ul class='srp-results'></ul></body></html>"),
            (4, "item", None, ITEM_PAGE),
            (5, "item", None, "<html><body><p><span>Located in: Lyon, France</span></p></body></html>"),
            (6, "item", None, "<html><body><div>Ships to:</div><div>Worldwide</div></body></html>"),
            (7, "vendor", None, vendor),
            (8, "vendor", None, vendor.replace("Member since: ", "Joined")),
            (9, "feedback", None, '{"modules": {}}'),
            (10, "feedback", None, '{"modules": {"FEEDBACK_SUMMARY": {}}}')]
    got = {r.capture_id: r.is_complete for r in pages.flag_incomplete_pages(_captures(spark, rows)).collect()}
    assert got == {1: True, 2: False, 3: True, 4: True, 5: True, 6: False, 7: True, 8: False, 9: False, 10: True}


def test_item_page_fields(spark):
    caps = _captures(spark, [(1, "item", None, ITEM_PAGE)])
    parsed = pages.with_page_fields(caps)
    row = parsed.select(*pages.listing_field_columns(), *pages.vendor_field_columns(),
                        *pages.purchase_option_columns()).first()
    assert row.title == "Old title"
    assert row.all_categories == "A > B"
    assert (row.price_buy_it_now, row.price_bidding) == ("US $5.00", "US $1.00")
    assert (row.location, row.ships_to, row.item_number) == ("Austin, Texas", "Worldwide", "123")
    assert (row.seller_name, row.seller_url) == ("s1", "https://x.example/usr/s1?q=1")
    assert (row.payment_methods, row.type_of_buy) == ("PayPal|Visa", "Bidding|Buy It Now")
    specifics = {(r.label, r.value) for r in pages.extract_item_specifics(caps).collect()}
    assert specifics == {("Color", "Blue")}


def test_attribute_parse_failures_counts_unreadable_cells(spark, work_dir):
    from marketlake.plans.shared import attribute_parse_failures

    def table(name, ddl, rows):
        spark.createDataFrame(rows, ddl).write.parquet(f"{work_dir}/{name}.parquet")

    # Made-up cells: readable JSON, a Python literal with None and a \xa0 escape, broken text,
    # blank text and NULL.
    table("raw_listings", "platform string, description string",
          [("ebay_com", '{"Color:": "Red"}'), ("ebay_com", "{'Color:': 'Red'}"), ("ebay_com", "{broken"),
           ("ebay_com", "  "), ("ebay_com", None), ("ebay_fr", "{}")])
    table("catalog_products", "platform string, details string, specs string, category_raw string",
          [("amazon_fr", "{'Marque': 'X\\xa0Y', 'Poids': None}", "{'a': True}", "['Femme', 'Sacs']"),
           ("amazon_fr", "{'a': }", None, "[broken"),
           ("cdiscount_com", '[["Couleur", "Noir"], ["Taille", "M"]]', None, None),
           ("cdiscount_com", '{"Couleur": "Noir"}', None, None)])
    table("resale_listings", "platform string, details string",
          [("mercari_com", '{"Posted": "01/02/24"}'), ("vinted_v1_fr", "not a map")])
    got = {(r.table_name, r.platform, r.column_name): (r.cells, r.unreadable)
           for r in attribute_parse_failures(spark, work_dir).collect()}
    assert got == {("raw_listings", "ebay_com", "description"): (3, 2),
                   ("raw_listings", "ebay_fr", "description"): (1, 0),
                   ("catalog_products", "amazon_fr", "details"): (2, 1),
                   ("catalog_products", "amazon_fr", "specs"): (1, 0),
                   ("catalog_products", "amazon_fr", "category_raw"): (2, 1),
                   ("catalog_products", "cdiscount_com", "details"): (2, 1),
                   ("resale_listings", "mercari_com", "details"): (1, 0),
                   ("resale_listings", "vinted_v1_fr", "details"): (1, 1)}


def test_seller_box_after_heading(spark):
    # Made-up item page: the seller box is the div after the heading; a later h2 holds a
    # decoy name that must not be read.
    page = ("<html><body><p>unclosed<h2 class='si-bsl-ttl'>Seller</h2><div><a href='https://x.example/usr/s9'>"
            "<span class='mbg-nw'> s9 </span></a><span class='mbg-l'><a> 1,204 </a></span>"
            "<div id='si-fb'> 99.5% positive </div></div><h2>Other</h2><div><span class='mbg-nw'>decoy</span></div>"
            "</body></html>")
    row = pages.with_page_fields(_captures(spark, [(1, "item", None, page)])).select(
        *pages.vendor_field_columns()).first()
    assert tuple(row) == ("s9", "https://x.example/usr/s9", "1,204", "99.5% positive")

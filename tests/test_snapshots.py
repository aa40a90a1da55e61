"""Jobs that compare snapshots or join exports, on small made-up rows."""

import datetime as dt
import json
import os
import re
from decimal import Decimal

import pytest

from marketlake.functions.money import only_amount, plain_amount
from marketlake.operators.crawl import crawl_status
from marketlake.operators.reports import price_changes
from marketlake.plans import resale, shared, vinted

SCOPE_DDL = "platform string, brand_slug string, snapshot_date date"
D1, D2, D3, D4 = (dt.date(2024, month, 1) for month in (1, 2, 3, 4))


def test_asking_prices(spark):
    texts = {"$1,234.50": "1234.50", "1.234": "1234.00", "$7,5": "7.50", "Free": "0.00", "free ship": None, "$5 - $7": None,
             "1 234": None, "": None, None: None, "$12": "12.00"}
    rows = spark.createDataFrame([(text,) for text in texts], "t string")
    found = {row.t: row.p for row in rows.select("t", only_amount("t").alias("p")).collect()}
    assert found == {text: value and Decimal(value) for text, value in texts.items()}
    texts = {"12": "12.00", "12.345": "12.35", "12,3": None, "€12": None, " 12": None, "-1": None, None: None}
    rows = spark.createDataFrame([(text,) for text in texts], "t string")
    found = {row.t: row.p for row in rows.select("t", plain_amount("t").alias("p")).collect()}
    assert found == {text: value and Decimal(value) for text, value in texts.items()}


def test_price_changes_skip_dates_without_price(spark):
    rows = [("p", "u", D1, 10), ("p", "u", D3, 10), ("p", "u", D4, 8), ("p", "v", D1, 5), ("q", "u", D2, 7)]
    prices = spark.createDataFrame([(*row[:3], Decimal(row[3])) for row in rows], "platform string, url string, snapshot_date date, price decimal(18,2)")
    assert [tuple(row) for row in price_changes(prices).collect()] == [("p", "u", D4, 8, D3, 10, -2)]


def test_last_readable_price_of_a_date_counts(spark, work_dir):
    lines = [("vinted_v1_fr", "a", D1, "f", 2, "u", "10"), ("vinted_v1_fr", "b", D1, "f", 3, "u", "11"), ("vinted_v1_fr", "a", D1, "f", 4, "u", "ask"),
             ("vinted_v1_fr", "a", D2, "f", 5, "u", "ask"), ("vinted_v1_fr", "a", D3, "f", 6, "u", "12.5"), ("mercari_com", "a", D1, "f", 7, "u", "$9"),
             ("mercari_com", "a", D2, "f", 8, "u", "FREE")]
    table = spark.createDataFrame(lines, f"{SCOPE_DDL}, source_file string, line_no int, url string, price string")
    table.write.parquet(os.path.join(work_dir, "resale_listings.parquet"))
    found = sorted(tuple(row) for row in resale.price_changes_between_snapshots(spark, work_dir).collect())
    assert found == [("mercari_com", "u", D2, 0, D1, 9, -9), ("vinted_v1_fr", "u", D3, Decimal("12.50"), D1, 11, Decimal("1.50"))]


def test_crawl_status_of_stages_in_one_table_only(spark):
    good, blocked, at = "x" * 100, "Robot Check" + "x" * 100, dt.datetime(2024, 1, 2)
    captures = spark.createDataFrame([("p", "b", D1, "item", "i?a", good), ("p", "b", D1, "item", "i?b", blocked),
                                      ("p", "b", D1, "item", "j", blocked), ("p", "b", D1, "item", "k", good),
                                      ("p", "b", D1, "search", "s?a", good), ("p", "b", D1, "search", "s?b", good)],
                                     f"{SCOPE_DDL}, kind string, url string, body string")
    ledger = spark.createDataFrame([("p", "b", D1, "item", "i?z", at), ("p", "b", D1, "item", "i", at), ("p", "b", D1, "vendor", "v", at),
                                    ("p", "c", D1, "search", "s?a", None)], f"{SCOPE_DDL}, stage string, url string, logged_at timestamp")
    found = {tuple(row)[1:4:2]: tuple(row)[4:] for row in crawl_status(captures, ledger).collect()}
    assert found == {("b", "item"): (4, 3, 2, 1, 1, at), ("b", "search"): (2, 2, 2, 0, 2, None), ("b", "vendor"): (0, 0, 0, 1, 0, at),
                     ("c", "search"): (0, 0, 0, 1, 0, None)}


def test_vendor_identity_comes_from_the_last_listing_of_the_scope(spark):
    vendors = spark.createDataFrame([("p", "b", D1, "1"), ("p", "b", D2, "1"), ("p", "b", D1, "2")], f"{SCOPE_DDL}, vendor_ref string")
    listings = spark.createDataFrame([("p", "b", D1, "f", 2, "1", "Ann", "pro", "77"), ("p", "b", D1, "f", 3, "1", "ANN", "private", None),
                                      ("p", "b", D1, "f", 4, None, "x", "pro", "1")],
                                     f"{SCOPE_DDL}, source_file string, line_no int, vendor_id string, vendor_name string, vendor_type string, vendor_siren string")
    found = sorted((tuple(row)[2:] for row in resale.with_identity(vendors, listings).collect()), key=str)
    assert found == [(D1, "1", "ANN", "private", None), (D1, "2", None, None, None), (D2, "1", None, None, None)]


LISTING_DDL = (f"{SCOPE_DDL}, source_file string, line_no int, url string, title string, description string, price string, currency string, "
               "brand string, favourite_count string, for_swap string, image_url string, vendor_url string, details string")


def test_vinted_listing_columns(spark):
    details = json.dumps({"Marque": "Caprine", "Taille": "M", "État": "Neuf", "Couleur": "Tan", "Emplacement": "Lyon, France",
                          "Ajouté": "il y a 2 jours", "Nombre de vues": "57", "Intéressés·ées": "1 utilisateur",
                          "Modes de paiement": "iDeal, PayPal"})
    rows = [("vinted_v3_fr", "b", D1, "f", 2, "https://x/dames/kleding/12-Bag", "old", "d", "1", "EUR", None, "1", "True", "i?s", "https://x/m/Ann", details),
            ("vinted_v3_fr", "b", D1, "f", 3, "https://x/dames/kleding/12-Bag", "new", None, "10.5", "EUR", "no", "x", "True", "i?s", "https://x/m/Ann", details),
            ("vinted_v3_fr", "b", D1, "f", 4, "https://x/homem/13", "t", "d", "y", None, None, None, None, None, None, "no JSON"),
            ("vinted_v2_fr", "b", D1, "f", 5, "https://x/femmes/sacs/t-shirts/14-a", "t", None, "3", "EUR", "Given", "4", "False", "i", "v", details)]
    found = {row.line_no: row.asDict() for row in vinted.clean_listings(spark.createDataFrame(rows, LISTING_DDL)).collect()}
    assert sorted(found) == [3, 4, 5]
    scope = {"platform": "vinted_v3_fr", "brand_slug": "b", "snapshot_date": D1, "source_file": "f"}
    assert found[3] == scope | {
        "line_no": 3, "listing_key": "https://x/m/ann 12", "url": "https://x/dames/kleding/12-Bag", "title": "new", "description": None,
        "category": "Vetements", "gender": "Women", "price": Decimal("10.50"), "currency": "EUR", "condition": "Neuf", "location": "Lyon, France",
        "date_posted": "il y a 2 jours", "vendor_url": "https://x/m/Ann", "brand": "Caprine", "color": "Tan", "size": "M", "active_bid_count": 1,
        "favourite_count": None, "view_count": 57, "is_for_swap": True, "bank_card": False, "paypal": True, "image": "i"}
    assert {name: value for name, value in found[4].items() if value is not None} == scope | {
        "line_no": 4, "listing_key": " 13", "url": "https://x/homem/13", "title": "t", "description": "d", "category": "13", "gender": "Men",
        "bank_card": False, "paypal": False}
    assert {name: value for name, value in found[5].items() if value is not None} == scope | {
        "platform": "vinted_v2_fr", "line_no": 5, "listing_key": "v 14", "url": "https://x/femmes/sacs/t-shirts/14-a", "title": "t",
        "category": "Sacs | T Shirts", "gender": "Femmes", "price": 3, "currency": "EUR", "vendor_url": "v", "brand": "Given",
        "favourite_count": 4, "is_for_swap": False, "image": "i"}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_stored_vinted_listings(spark, data_dir, dataset):
    root = os.path.join(data_dir, dataset)
    last = {}
    for row in spark.read.parquet(os.path.join(root, "vinted_listings.parquet")).orderBy("source_file", "line_no").collect():
        last[row.platform, row.brand_slug, row.snapshot_date, row.url] = row
    wanted = []
    for row in last.values():
        given = json.loads(row.details or "{}") if row.platform == "vinted_v3_fr" else {}
        number = re.search(r"\d+", given.get("Intéressés·ées") or "")
        pays = [name in (given.get("Modes de paiement") or "") if row.platform == "vinted_v3_fr" else None for name in ("Carte bancaire", "PayPal")]
        wanted.append((row.source_file, row.line_no, f"{row.vendor_url or ''} {row.url.rsplit('/', 1)[-1].split('-')[0]}".lower(),
                       row.price and Decimal(row.price), given.get("Marque") if given or row.platform == "vinted_v3_fr" else row.brand,
                       number and int(number[0]), row.favourite_count and int(row.favourite_count), *pays,
                       row.image_url and row.image_url.split("?")[0], given.get("Emplacement")))
    found = vinted.clean_vinted_listings(spark, root).select(
        "source_file", "line_no", "listing_key", "price", "brand", "active_bid_count", "favourite_count", "bank_card", "paypal", "image", "location")
    assert sorted(map(str, (tuple(row) for row in found.collect()))) == sorted(map(str, wanted))


def test_user_names_on_several_marketplaces(spark, work_dir):
    lines = {"raw_listings": ("seller_name", [("ebay_com", "a", D2, "Ann", "u?1"), ("ebay_fr", "b", D1, "ann", "u?2"), ("ebay_fr", "b", D1, "bob", "u"),
                                              ("ebay_com", "a", D1, None, "v"), ("ebay_com", "a", D1, "", "v")]),
             "resale_listings": ("vendor_ref", [("mercari_com", "a", D3, "https://x/u/ANN/?ref=/z", "u"), ("leboncoin_fr", "a", D3, "bob", "u"),
                                                ("vinted_v1_fr", "a", D1, "https://x/member/eve", "w"), ("poshmark_com", "a", D1, "", "u")]),
             "vinted_listings": ("vendor_url", [("vinted_v3_fr", "a", D1, "https://x/member/eve", "w"), ("vinted_v2_fr", "c", D4, "https://x/member/ann", "w")] * 2)}
    for name, (seller, rows) in lines.items():
        spark.createDataFrame(rows, f"{SCOPE_DDL}, {seller} string, url string").write.parquet(os.path.join(work_dir, f"{name}.parquet"))
    found = shared.sellers_across_marketplaces(spark, work_dir).collect()
    assert [tuple(row) for row in found] == [("ann", "ebay,mercari,vinted", 3, 3, D1, D4)]

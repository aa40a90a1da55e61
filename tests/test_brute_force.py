"""Jobs without reference SQL, checked against direct Python implementations of their
rules over the whole input tables."""

import ast
import math
import os
from collections import Counter

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketlake.functions.privacy import personal_columns
from marketlake.plans import catalog, crawl, ebay_listings, ebay_sellers, resale, shared, shops

DATASETS = ["sf0.01", "odd"]


def _root(data_dir, dataset):
    return os.path.join(data_dir, dataset)


def _table(root, name):
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


def _none(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


def _rows(df):
    return Counter(tuple(_none(v) for v in r) for r in df.collect())


def _py_dict(text):
    try:
        value = ast.literal_eval(text) if text is not None else None
    except Exception:
        return None
    return value if isinstance(value, dict) else None


def _py_list(text):
    try:
        value = ast.literal_eval(text) if text is not None else None
    except Exception:
        return None
    return value if isinstance(value, list) else None


def _merged(details, specs):
    merged = {}
    for m in (_py_dict(details) or {}, _py_dict(specs) or {}):
        for k, v in m.items():
            k = str(k).replace("‏", "").strip()
            v = None if v is None else str(v).replace("‎", "").strip()
            if "matériau" in k.lower() or "materiau" in k.lower():
                k = "Matériau"
            merged[k] = v
    return merged


@pytest.mark.parametrize("dataset", DATASETS)
def test_merge_attribute_maps(spark, data_dir, dataset):
    root = _root(data_dir, dataset)
    t = _table(root, "catalog_products")
    want = Counter()
    for r in t[t.platform == "amazon_fr"].itertuples():
        for k, v in _merged(_none(r.details), _none(r.specs)).items():
            if v is not None:
                want[(r.source_file, r.line_no, k, v)] += 1
    assert _rows(catalog.merge_attribute_maps(spark, root)) == want


@pytest.mark.parametrize("dataset", DATASETS)
def test_coalesce_attributes(spark, data_dir, dataset):
    root = _root(data_dir, dataset)
    t = _table(root, "catalog_products")
    want = Counter()
    for r in t[t.platform == "amazon_fr"].itertuples():
        m = _merged(_none(r.details), _none(r.specs))
        row = [r.source_file, r.line_no]
        for _, a, b in catalog.AMAZON_PAIRED_ATTRIBUTES:
            row.append(m.get(a) or m.get(b) or None)
        want[tuple(row)] += 1
    assert _rows(catalog.coalesce_attributes(spark, root)) == want


@pytest.mark.parametrize("dataset", DATASETS)
def test_extract_sales_rank(spark, data_dir, dataset):
    root = _root(data_dir, dataset)
    t = _table(root, "catalog_products")
    want = Counter()
    for r in t[t.platform == "amazon_fr"].itertuples():
        d = _py_dict(_none(r.details)) or {}
        text = d.get(catalog.SALES_RANK_KEY)
        rank = None
        if text is not None:
            head = text.split(" en", 1)[0].replace(",", "").replace(" ", "")
            rank = int(head) if head.isdigit() else None
        want[(r.source_file, r.line_no, rank, text)] += 1
    assert _rows(catalog.extract_sales_rank(spark, root)) == want


GENDER_ITEMS = ["Homme", "Femme", "Bébé", "Garçon", "Fille", "Chaussures femme", "Chaussures homme"]


@pytest.mark.parametrize("dataset", DATASETS)
def test_categorize_from_list(spark, data_dir, dataset):
    root = _root(data_dir, dataset)
    t = _table(root, "catalog_products")
    want = Counter()
    for r in t[t.platform == "amazon_fr"].itertuples():
        items = _py_list(_none(r.category_raw))
        if items is None:
            want[(r.source_file, r.line_no, None, None, None, None, None, None)] += 1
            continue
        present = [w for w in GENDER_ITEMS if w in items]
        gender = {"Chaussures femme": "Femme", "Chaussures homme": "Homme"}.get(present[-1], present[-1]) \
            if present else None
        kept = [x for x in items if x not in GENDER_ITEMS and x.strip() != ""]
        levels = (kept + [None] * 4)[:4]
        want[(r.source_file, r.line_no, gender, " | ".join(kept), *levels)] += 1
    assert _rows(catalog.categorize_from_list(spark, root)) == want


BREADCRUMB = {"Women": ["women", "female"], "Men": ["men", "male"],
              "Kids": ["children", "kids", "boys", "girls"], "Baby": ["babies", "baby"]}


def _crumb_gender(level):
    for gender, words in BREADCRUMB.items():
        if level in words or level in [w.capitalize() for w in words]:
            return gender
    return None


@pytest.mark.parametrize("dataset", DATASETS)
def test_categorize_from_breadcrumb(spark, data_dir, dataset):
    root = _root(data_dir, dataset)
    t = _table(root, "raw_listings")
    want = Counter()
    for r in t.itertuples():
        text = _none(r.all_categories)
        if text is None:
            want[(r.source_file, r.line_no, None, None, None, None, None)] += 1
            continue
        levels = [x.strip() for x in text.split(">") if x.strip()]
        gender = None
        if r.platform == "ebay_com":
            genders = [_crumb_gender(x) for x in levels if _crumb_gender(x)]
            gender = genders[-1] if genders else None
            levels = [x for x in levels if not _crumb_gender(x)]
        padded = (levels + [None] * 3)[:3]
        want[(r.source_file, r.line_no, gender, " | ".join(levels), *padded)] += 1
    assert _rows(ebay_listings.categorize_from_breadcrumb(spark, root)) == want


def _price(text, zero):
    import re
    if text is None:
        return None, None
    if text == zero:
        return 0, None
    nums = re.findall(r"\d+(?:[., ]\d+)*", text)
    if len(nums) != 1:
        return None, None
    n = nums[0]
    m = re.search(r"[., ](\d{1,2})$", n)
    value = (re.sub(r"[., ]", "", n[:m.start()]) + "." + m.group(1)) if m else re.sub(r"[., ]", "", n)
    rest = "".join(text.replace(n, "").split())
    return round(float(value), 2), rest or None


@pytest.mark.parametrize("dataset", DATASETS)
def test_split_shipping_terms(spark, data_dir, dataset):
    import json
    root = _root(data_dir, dataset)
    t = _table(root, "resale_listings")
    want = Counter()
    for r in t[t.platform == "mercari_com"].itertuples():
        d = None
        try:
            d = json.loads(r.details) if _none(r.details) else None
        except ValueError:
            d = _py_dict(r.details)
        text = d.get("Shipping") if isinstance(d, dict) else None
        price_t = time_t = origin = None
        if text is not None:
            parts = [p.strip() for p in text.split("|")]
            if len(parts) == 3:
                price_t, time_t, origin = parts
            else:
                for p in parts:
                    if "$" in p or "Free" in p:
                        price_t = p
                    if "days" in p:
                        time_t = p
                    if "from" in p:
                        origin = p
        if origin is not None and origin.startswith("from "):
            origin = origin[5:]
        amount, cur = _price(price_t, "Free")
        want[(r.source_file, r.line_no, amount, cur, time_t, origin)] += 1
    got = Counter()
    for row in resale.split_shipping_terms(spark, root).collect():
        amount = None if row.shipping_price is None else round(float(row.shipping_price), 2)
        got[(row.source_file, row.line_no, amount, row.shipping_currency, row.shipping_time, row.shipping_from)] += 1
    assert got == want


@pytest.mark.parametrize("dataset", DATASETS)
def test_scan_seed_urls(spark, data_dir, dataset):
    root = _root(data_dir, dataset)
    seeds = _table(root, "seed_urls")
    want = {}
    for r in seeds.itertuples():
        url, brand = _none(r.url), _none(r.brand_name)
        if url is None or brand is None or url in want:
            continue
        want[url] = brand.strip().lower().replace(" ", "_")
    got = {r.url: r.brand_slug for r in crawl.scan_seed_urls(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("dataset", DATASETS)
def test_approx_price_quantiles_rank_bound(spark, data_dir, dataset):
    root = _root(data_dir, dataset)
    prices = {}
    for r in ebay_listings.choose_effective_price(spark, root).join(
            spark.read.parquet(os.path.join(root, "raw_listings.parquet")).select(
                "source_file", "line_no", "platform", "brand_slug", "snapshot_date"),
            ["source_file", "line_no"]).where("price IS NOT NULL").collect():
        prices.setdefault((r.platform, r.brand_slug, r.snapshot_date, r.currency), []).append(float(r.price))
    got = ebay_listings.approx_price_quantiles(spark, root).collect()
    assert len(got) == len(prices)
    for r in got:
        values = sorted(prices[(r.platform, r.brand_slug, r.snapshot_date, r.currency)])
        n = len(values)
        assert r.listings == n
        for q, v in ((0.5, float(r.p50)), (0.9, float(r.p90))):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - exact) for k in ranks) <= max(1, 0.01 * n)


@pytest.mark.parametrize("dataset", DATASETS)
def test_approx_distinct_sellers_error_bound(spark, data_dir, dataset):
    root = _root(data_dir, dataset)
    con = duckdb.connect()
    exact = con.execute(f"""
        WITH s AS (SELECT platform, brand_slug, snapshot_date, split_part(seller_url, '?', 1) AS seller,
                          split_part(url, '?', 1) AS item FROM '{root}/raw_listings.parquet'
                   UNION ALL
                   SELECT platform, brand_slug, snapshot_date, vendor_ref, url FROM '{root}/resale_listings.parquet')
        SELECT platform, brand_slug, snapshot_date, count(DISTINCT seller), count(DISTINCT item) FROM s GROUP BY ALL
    """).fetchall()
    want = {(p, b, d): (s, i) for p, b, d, s, i in exact}
    got = {(r.platform, r.brand_slug, r.snapshot_date): (r.sellers, r.items)
           for r in shared.approx_distinct_sellers(spark, root).collect()}
    assert got.keys() == want.keys()
    for k, (s, i) in want.items():
        assert abs(got[k][0] - s) <= 0.05 * s
        assert abs(got[k][1] - i) <= 0.05 * i


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_conform_listings_keeps_every_clean_row(spark, data_dir, dataset):
    root = _root(data_dir, dataset)
    parts = [ebay_listings.clean_ebay_listings(spark, root), catalog.clean_catalog_listings(spark, root),
             resale.clean_resale_listings(spark, root)]
    want = Counter()
    for p in parts:
        want.update(tuple(r) for r in p.select("platform", "source_file", "line_no", "url").collect())
    conformed = shared.conform_listings(spark, root)
    assert conformed.columns[:12] == shared.LISTING_COLUMNS
    got = Counter(tuple(r) for r in conformed.select("platform", "source_file", "line_no", "url").collect())
    assert got == want
    # Every platform carries its own extra columns in the extras map.
    keys = {r.platform: r.n for r in conformed.groupBy("platform").agg(F.max(F.size("extras")).alias("n")).collect()}
    assert keys and all(n > 0 for n in keys.values())


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_conform_vendors_keeps_every_clean_row(spark, data_dir, dataset):
    root = _root(data_dir, dataset)
    want = Counter()
    for p in (ebay_sellers.clean_ebay_sellers(spark, root), shops.clean_catalog_vendors(spark, root)):
        want.update(tuple(r) for r in p.select("platform", "url", "name").collect())
    conformed = shared.conform_vendors(spark, root)
    assert conformed.columns[:7] == shared.VENDOR_COLUMNS
    assert Counter(tuple(r) for r in conformed.select("platform", "url", "name").collect()) == want
    assert personal_columns(conformed) == ["location", "extras"]

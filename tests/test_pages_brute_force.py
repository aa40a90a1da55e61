"""Page extraction jobs against regular-expression readings of the stored pages.

The stored pages are machine-written, so their result tiles can be read with plain
regular expressions; this gives an answer independent of the HTML tree the jobs build.
"""

import html
import math
import os
import re
from collections import Counter

import pandas as pd
import pytest

from marketlake.plans import crawl

DATASETS = ["sf0.01", "odd"]
NOTICE = "We're unable to show you more than 10,000 results."


def _captures(root):
    caps = pd.read_parquet(os.path.join(root, "page_captures.parquet"))
    caps["page_number"] = pd.Series([None if pd.isna(x) else int(x) for x in caps["page_number"]],
                                    index=caps.index, dtype=object)
    return caps


def _tiles(body):
    m = re.search(r'<ul class="[^"]*srp-results[^"]*">(.*?)</ul>', body, re.S)
    if not m:
        return []
    out = []
    for tile in re.findall(r'<li class="[^"]*s-item[^"]*">(.*?)</li>', m.group(1), re.S):
        a = re.search(r"<a\b([^>]*)>", tile)
        href = re.search(r'href="([^"]*)"', a.group(1)) if a else None
        h3 = re.search(r"<h3[^>]*>(.*?)</h3>", tile, re.S)
        if not href or not h3:
            continue
        date = re.search(r's-item__listingDate[^"]*"><span[^>]*>(.*?)</span>', tile, re.S)
        out.append((html.unescape(re.sub(r"<[^>]+>", "", h3.group(1))).strip(), html.unescape(href.group(1)).strip(),
                    html.unescape(date.group(1)).strip() if date else None))
    return out


def _count(body):
    m = re.search(r'<h1 class="srp-controls__count-heading"><span[^>]*>(.*?)</span>', body, re.S)
    if not m:
        return None
    text = m.group(1).replace(",", "").strip()
    return int(text) if re.fullmatch(r"[+-]?\d+", text) else None


def _pages(body):
    if NOTICE in body:
        return 0
    c = _count(body)
    return math.ceil(c / 192) if c is not None else 99


@pytest.mark.parametrize("dataset", DATASETS)
def test_extract_search_hits(spark, data_dir, dataset):
    root = os.path.join(data_dir, dataset)
    caps = _captures(root)
    want = Counter()
    for r in caps[caps.kind == "search"].itertuples():
        if NOTICE in r.body:
            continue
        for pos, (title, link, date) in enumerate(_tiles(r.body), start=1):
            want[(r.capture_id, r.page_number, pos, title, link, date)] += 1
    got = Counter(tuple(x) for x in crawl.extract_search_hits(spark, root).collect())
    assert got == want


@pytest.mark.parametrize("dataset", DATASETS)
def test_extract_page_counts(spark, data_dir, dataset):
    root = os.path.join(data_dir, dataset)
    caps = _captures(root)
    want = {r.capture_id: (_count(r.body), _pages(r.body)) for r in caps[caps.kind == "search"].itertuples()}
    got = {r.capture_id: (r.result_count, r.pages) for r in crawl.extract_page_counts(spark, root).collect()}
    assert got == want


def _best_pages(caps, kind, group_col):
    best = {}
    for r in caps[caps.kind == kind].itertuples():
        key = (r.platform, r.brand_slug, r.snapshot_date.date() if hasattr(r.snapshot_date, "date") else r.snapshot_date,
               r.seed_url, r.page_number)
        hits = len(_tiles(r.body))
        cand = (hits, -r.capture_id)
        if key not in best or cand > best[key][0]:
            best[key] = (cand, r.capture_id, _tiles(r.body))
    first_empty = {}
    for key, (cand, _, _) in best.items():
        if cand[0] == 0:
            g = key[:4]
            first_empty[g] = min(first_empty.get(g, key[4]), key[4])
    return {k: v for k, v in best.items() if k[:4] not in first_empty or k[4] < first_empty[k[:4]]}


@pytest.mark.parametrize("dataset", DATASETS)
def test_truncate_at_empty_page(spark, data_dir, dataset):
    root = os.path.join(data_dir, dataset)
    kept = _best_pages(_captures(root), "search", "seed_url")
    want = Counter((*k, cid, cand[0]) for k, (cand, cid, _) in kept.items())
    got = Counter(tuple(x) for x in crawl.truncate_at_empty_page(spark, root).collect())
    assert got == want


@pytest.mark.parametrize("dataset", DATASETS)
def test_extract_vendor_inventory(spark, data_dir, dataset):
    root = os.path.join(data_dir, dataset)
    kept = _best_pages(_captures(root), "inventory", "seed_url")
    want = Counter()
    for k, (_, _, tiles) in kept.items():
        for pos, (title, link, date) in enumerate(tiles, start=1):
            want[(*k, pos, title, link, date)] += 1
    got = Counter(tuple(x) for x in crawl.extract_vendor_inventory(spark, root).collect())
    assert got == want


@pytest.mark.parametrize("dataset", DATASETS)
def test_expand_search_pages(spark, data_dir, dataset):
    root = os.path.join(data_dir, dataset)
    caps = _captures(root)
    firsts = caps[(caps.kind == "search") & (caps.page_number == 1)].sort_values(["fetched_at", "capture_id"])
    pages = {}
    for r in firsts.itertuples():
        pages.setdefault(r.seed_url, _pages(r.body))
    seeds = pd.read_parquet(os.path.join(root, "seed_urls.parquet")).url.dropna().unique()
    want = Counter()
    for s in seeds:
        for n in range(1, pages.get(s, 54) + 1):
            want[(s, n, f"{s}&_pgn={n}")] += 1
    got = Counter(tuple(x) for x in crawl.expand_search_pages(spark, root).collect())
    assert got == want


def _text_of(fragment):
    return html.unescape(re.sub(r"<[^>]+>", "", fragment))


def _first(patterns, body, post=str.strip):
    """The first pattern that matches gives the value (the element is present), even if
    its text is empty; empty text then counts as missing."""
    for p in patterns:
        m = re.search(p, body, re.S)
        if m:
            value = post(_text_of(m.group(1)))
            return value if value != "" else None
    return None


def _item_fields(body):
    nav = re.search(r'<nav class="breadcrumbs">(.*?)</nav>', body, re.S)
    crumbs = None
    if nav:
        crumbs = " > ".join(_text_of(x).strip() for x in
                            re.findall(r'<a class="seo-breadcrumb-text"[^>]*>(.*?)</a>', nav.group(1), re.S))
        crumbs = crumbs or None
    return {
        "title": _first([r'<h1 class="x-item-title__mainTitle"><span[^>]*>(.*?)</span>',
                         r'<h1 id="itemTitle"><span[^>]*>.*?</span>([^<]*)'], body, post=lambda s: s),
        "all_categories": crumbs,
        "price_buy_it_now": _first([r'<span id="prcIsum">(.*?)</span>', r'<span id="mm-saleDscPrc">(.*?)</span>'], body),
        "location": _first([r"<div>Item location:</div><div>(.*?)</div>", r"<div>Located in:</div><div>(.*?)</div>",
                            r"<span>Located in:(.*?)</span>"], body),
        "item_number": _first([r'<div id="descItemNumber">(.*?)</div>'], body),
    }


@pytest.mark.parametrize("dataset", DATASETS)
def test_extract_listing_fields(spark, data_dir, dataset):
    root = os.path.join(data_dir, dataset)
    caps = _captures(root)
    want = {r.capture_id: _item_fields(r.body) for r in caps[caps.kind == "item"].itertuples()}
    fields = ["title", "all_categories", "price_buy_it_now", "location", "item_number"]
    rows = crawl.extract_listing_fields(spark, root).collect()
    assert len(rows) == len(want)
    got = {r.capture_id: {f: r[f] for f in fields} for r in rows}
    assert got == want


def _links(body):
    out = []
    for attrs, inner in re.findall(r"<a\b([^>]*)>(.*?)</a>", body, re.S):
        out.append((dict((k, html.unescape(v)) for k, v in re.findall(r'([\w-]+)="([^"]*)"', attrs)), inner))
    return out


def _vendor_fields(body):
    links = _links(body)

    def link(pred, get):
        for attrs, inner in links:
            if pred(attrs, _text_of(inner)):
                value = get(attrs, inner)
                return value if value != "" else None
        return None

    def count(title):
        def num(attrs, inner):
            m = re.search(r'<span class="num">(.*?)</span>', inner, re.S)
            return _text_of(m.group(1)).strip() if m else None
        return link(lambda a, t: a.get("title") == title, num)

    dsr = re.search(r'<div id="dsr">(.*?)</div></div>', body, re.S)
    ratings = None
    if dsr:
        pairs = re.findall(r'<div class="fl each"><span>(.*?)</span><span class="dsr_type">(.*?)</span></div>',
                           dsr.group(1) + "</div>", re.S)
        ratings = "|".join(f"{_text_of(t).strip()} ({_text_of(c).strip()})" for c, t in pairs) or None
    return {
        "description": _first([r'<h2 class="bio inline_value">(.*?)</h2>'], body),
        "rating_count": link(lambda a, t: " feedback score is" in a.get("title", ""),
                             lambda a, i: a["title"].split()[-1] if a["title"].split() else None),
        "rating": _first([r'<div class="perctg">(.*?)</div>'], body),
        "products_url": link(lambda a, t: "Items for sale" in t, lambda a, i: a.get("href")),
        "store_url": link(lambda a, t: t == "Visit store", lambda a, i: a.get("href")),
        "feedback_url": link(lambda a, t: a.get("title") == "See all feedback", lambda a, i: a.get("href")),
        "member_since": _first([r"<span>Member since:\s*</span><span>(.*?)</span>"], body),
        "location": _first([r'<span class="mem_loc">(.*?)</span>'], body),
        "positive_count": count("Positive"),
        "neutral_count": count("Neutral"),
        "negative_count": count("Negative"),
        "rating_description": ratings,
    }


@pytest.mark.parametrize("dataset", DATASETS)
def test_extract_vendor_profiles(spark, data_dir, dataset):
    root = os.path.join(data_dir, dataset)
    caps = _captures(root)
    want = {r.capture_id: _vendor_fields(r.body) for r in caps[caps.kind == "vendor"].itertuples()}
    fields = list(next(iter(want.values())).keys())
    rows = crawl.extract_vendor_profiles(spark, root).collect()
    assert len(rows) == len(want)
    got = {r.capture_id: {f: r[f] for f in fields} for r in rows}
    assert got == want


BLOCK_TEXTS = ["Sign in for the best experience", "The request could not be satisfied.", "Robot Check"]


def _purchase_options(body):
    if any(t in body for t in BLOCK_TEXTS) or len(body) < 100:
        return (None, None)
    labels = []
    box = re.search(r'<div class="d-payments-minview"><div class="ux-labels-values__values-content">(.*?)</div>',
                    body, re.S)
    if box:
        labels = [html.unescape(x) for x in re.findall(r'<span[^>]*\baria-label="([^"]*)"', box.group(1))]
    links = _links(body)
    kinds = []
    if any(a.get("data-cta") == "placebid" for a, _ in links):
        kinds.append("Bidding")
    if any("Buy It Now" in _text_of(i) for _, i in links) or \
            any("Buy It Now" in html.unescape(v) for v in re.findall(r'<input\b[^>]*\bvalue="([^"]*)"', body)):
        kinds.append("Buy It Now")
    if any("Make Offer" in _text_of(i) for _, i in links):
        kinds.append("Make Offer")
    return ("|".join(labels) or None, "|".join(kinds) or None)


@pytest.mark.parametrize("dataset", DATASETS)
def test_extract_purchase_options(spark, data_dir, dataset):
    root = os.path.join(data_dir, dataset)
    caps = _captures(root)
    want = {r.capture_id: _purchase_options(r.body) for r in caps[caps.kind == "item"].itertuples()}
    rows = crawl.extract_purchase_options(spark, root).collect()
    assert len(rows) == len(want)
    assert {r.capture_id: (r.payment_methods, r.type_of_buy) for r in rows} == want


def _specifics(body):
    table = re.search(r'<div class="ux-layout-section__item--table-view">(.*)', body, re.S)
    if not table:
        return {}
    pairs = {}
    for row in re.split(r'<div class="ux-layout-section__row">', table.group(1))[1:]:
        labels = re.findall(r'<div class="ux-labels-values__labels">(.*?)</div>', row, re.S)
        values = re.findall(r'<div class="ux-labels-values__values">(.*?)</div>', row, re.S)
        for label, value in zip(labels, values):
            pairs[_text_of(label).strip()] = _text_of(value).strip()
    return pairs


@pytest.mark.parametrize("dataset", DATASETS)
def test_extract_item_specifics(spark, data_dir, dataset):
    root = os.path.join(data_dir, dataset)
    caps = _captures(root)
    want = Counter()
    for r in caps[caps.kind == "item"].itertuples():
        for label, value in _specifics(r.body).items():
            want[(r.capture_id, label, value)] += 1
    got = Counter(tuple(x) for x in crawl.extract_item_specifics(spark, root).collect())
    assert got == want


# The two seller layouts the stored pages use: the box after the 'si-ttl' heading, and the
# seller section followed by a div holding the positive share.
HEADING_BOX = (r'<h2 class="si-ttl">.*?</h2><div><a href="([^"]*)"><span class="mbg-nw">(.*?)</span></a>'
               r'(?:<span class="mbg-l"><a>(.*?)</a></span>)?(?:<div id="si-fb">(.*?)</div>)?')
SELLER_SECTION = (r'<div data-testid="ux-seller-section__item--seller"><a href="([^"]*)"><span>(.*?)</span></a>'
                  r'(?:<a[^>]*><span>(.*?)</span></a>)?</div>(?:<div><span>(.*?)</span></div>)?')


def _listing_vendor(body):
    layouts = [m.groups() for m in (re.search(p, body, re.S) for p in (HEADING_BOX, SELLER_SECTION)) if m]

    def field(i, strip=True):
        for groups in layouts:
            if groups[i] is not None:
                value = html.unescape(groups[i]) if i == 0 else _text_of(groups[i])
                value = value.strip() if strip else value
                return value if value != "" else None
        return None

    return field(1), field(0, strip=False), field(2), field(3)


@pytest.mark.parametrize("dataset", DATASETS)
def test_extract_listing_vendor(spark, data_dir, dataset):
    root = os.path.join(data_dir, dataset)
    caps = _captures(root)
    assert not any(re.search(r'si-bsl-ttl|<div>Seller:</div>', b) for b in caps.body)
    want = {r.capture_id: _listing_vendor(r.body) for r in caps[caps.kind == "item"].itertuples()}
    rows = crawl.extract_listing_vendor(spark, root).collect()
    assert len(rows) == len(want)
    got = {r.capture_id: (r.seller_name, r.seller_url, r.seller_rating_count, r.seller_rating) for r in rows}
    assert got == want


def _feedback_rows(capture_id, seed_url, body):
    import json

    try:
        doc = json.loads(body)
    except ValueError:
        return []

    def get(obj, *path):
        for p in path:
            if not isinstance(obj, dict):
                return None
            obj = obj.get(p)
        return obj

    def span(obj):
        spans = get(obj, "textSpans")
        if not isinstance(spans, list) or not spans or not isinstance(spans[0], dict):
            return None
        text = spans[0].get("text")
        return None if text is None else str(text)

    cards = get(doc, "modules", "FEEDBACK_SUMMARY", "feedbackView", "feedbackCards")
    rows = []
    for n, card in enumerate(cards if isinstance(cards, list) else [], start=1):
        info = get(card, "feedbackInfo")
        price, note = span(get(info, "item", "itemPrice")), span(get(info, "item", "note"))
        price_note = None if price is None and note is None else ". ".join(x for x in (price, note) if x is not None)
        rows.append((capture_id, n, seed_url, span(get(info, "comment")), span(get(info, "item", "itemTitle")),
                     price_note, span(get(info, "context")), span(get(info, "contextTime"))))
    return rows


@pytest.mark.parametrize("dataset", DATASETS)
def test_extract_vendor_feedback(spark, data_dir, dataset):
    root = os.path.join(data_dir, dataset)
    caps = _captures(root)
    want = Counter()
    for r in caps[caps.kind == "feedback"].itertuples():
        for row in _feedback_rows(r.capture_id, r.seed_url, r.body):
            want[row] += 1
    got = Counter(tuple(x) for x in crawl.extract_vendor_feedback(spark, root).collect())
    assert sum(want.values()) > 0
    assert got == want

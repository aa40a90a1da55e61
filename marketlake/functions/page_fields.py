"""Candidate fields from stored HTML pages, computed inside Arrow batches on executors.

Spark has no HTML parser, so each page body is parsed once here with the standard
library's ``html.parser`` into a light element tree, and the fields every page kind
needs are emitted as plain columns and arrays. Where a field has several layouts, each
layout's value is emitted separately (NULL when that layout's element is absent) and
the fallback order is applied in Spark. Tolerates unclosed tags, comments, entities
and scripts that contain markup.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pyarrow as pa

VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
             "param", "source", "track", "wbr"}
RAW_TEXT_TAGS = {"script", "style"}
RESULT_CAP_NOTICE = "We're unable to show you more than 10,000 results."


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag, attrs, parent):
        self.tag = tag
        self.attrs = attrs
        self.children = []
        self.parent = parent

    def classes(self):
        return self.attrs.get("class", "").split()

    def has_class(self, name):
        return name in self.classes()

    def class_contains(self, part):
        return part in self.attrs.get("class", "")

    def elements(self):
        """Descendant elements in document order."""
        stack = [c for c in reversed(self.children) if isinstance(c, Element)]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(c for c in reversed(node.children) if isinstance(c, Element))

    def find(self, tag=None, pred=None):
        for node in self.elements():
            if (tag is None or node.tag == tag) and (pred is None or pred(node)):
                return node
        return None

    def find_all(self, tag=None, pred=None):
        return [n for n in self.elements()
                if (tag is None or n.tag == tag) and (pred is None or pred(n))]

    def strings(self):
        """Text nodes under this element in order, skipping script and style content."""
        out = []
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            elif node.tag not in RAW_TEXT_TAGS:
                stack.extend(reversed(node.children))
        return out

    def text(self):
        return "".join(self.strings())

    def sole_text(self):
        """The text of an element that holds nothing but one text, at any depth; else ''."""
        node = self
        while len(node.children) == 1 and isinstance(node.children[0], Element):
            node = node.children[0]
        return node.own_text() if all(isinstance(c, str) for c in node.children) else ""

    def own_text(self):
        return "".join(c for c in self.children if isinstance(c, str))

    def sibling(self, step, tag=None):
        """Next (step=1) or previous (step=-1) sibling element with ``tag`` (by default
        this element's own tag)."""
        if self.parent is None:
            return None
        tag = tag or self.tag
        sibs = self.parent.children
        i = next(k for k, c in enumerate(sibs) if c is self) + step
        while 0 <= i < len(sibs):
            c = sibs[i]
            if isinstance(c, Element) and c.tag == tag:
                return c
            i += step
        return None


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.current = self.root

    def handle_starttag(self, tag, attrs):
        node = Element(tag, {k: (v if v is not None else "") for k, v in attrs}, self.current)
        self.current.children.append(node)
        if tag not in VOID_TAGS:
            self.current = node

    def handle_startendtag(self, tag, attrs):
        node = Element(tag, {k: (v if v is not None else "") for k, v in attrs}, self.current)
        self.current.children.append(node)

    def handle_endtag(self, tag):
        node = self.current
        while node is not None and node.tag != tag:
            node = node.parent
        if node is not None and node.parent is not None:
            self.current = node.parent

    def handle_data(self, data):
        self.current.children.append(data)


def parse_html(body):
    builder = _TreeBuilder()
    try:
        builder.feed(body or "")
        builder.close()
    except Exception:
        pass
    return builder.root


def _text(node):
    return None if node is None else node.text().strip()


def _label_div(root, label, exact=False):
    """The div whose own or only text is (or contains) ``label``."""
    def match(n):
        own = (n.own_text().strip() or n.sole_text().strip())
        return own == label if exact else label in own
    return root.find("div", match)


def _after(node):
    return None if node is None else node.sibling(1)


def results_fields(root):
    """Search and inventory pages: result-cap notice, count text and kept tiles."""
    heading = root.find("h1", lambda n: n.has_class("srp-controls__count-heading"))
    count_span = heading.find("span") if heading is not None else None
    tiles = []
    results = root.find("ul", lambda n: n.class_contains("srp-results"))
    if results is not None:
        for tile in results.find_all("li", lambda n: n.class_contains("s-item")):
            link = tile.find("a")
            heading3 = tile.find("h3")
            if link is None or "href" not in link.attrs or heading3 is None:
                continue
            date_box = tile.find("span", lambda n: n.class_contains("s-item__listingDate"))
            date_span = date_box.find("span") if date_box is not None else None
            tiles.append({"title": heading3.text().strip(), "link": link.attrs["href"].strip(),
                          "date_text": _text(date_span)})
    return {
        "has_result_cap": RESULT_CAP_NOTICE in root.text(),
        "has_result_list": results is not None,
        "count_text": None if count_span is None else count_span.text().replace(",", ""),
        "tiles": tiles,
    }


def _seller_layouts(root):
    """Seller name, URL, rating count and positive share under each of four layouts."""
    names, urls, counts, shares = [], [], [], []
    for heading_class in ("si-ttl", "si-bsl-ttl"):
        heading = root.find("h2", lambda n, c=heading_class: n.has_class(c))
        box = None if heading is None else heading.sibling(1, "div")
        name_span = box.find("span", lambda n: n.has_class("mbg-nw")) if box is not None else None
        names.append(_text(name_span))
        parent = name_span.parent if name_span is not None else None
        urls.append(parent.attrs.get("href") if parent is not None else None)
        count_span = box.find("span", lambda n: n.has_class("mbg-l")) if box is not None else None
        count_link = count_span.find("a") if count_span is not None else None
        counts.append(_text(count_link))
        share = box.find("div", lambda n: n.attrs.get("id") == "si-fb") if box is not None else None
        shares.append(_text(share))
    # Layout 3: a 'Seller:' label div followed by a div holding the profile link.
    box = _after(_label_div(root, "Seller:", exact=True))
    link = box.find("a") if box is not None else None
    link_span = link.find("span") if link is not None else None
    names.append(None if link_span is None else link_span.text())
    urls.append(link.attrs.get("href") if link is not None else None)
    counts.append(None)
    shares.append(None)
    # Layout 4: the seller section marked by data-testid.
    section = root.find("div", lambda n: n.attrs.get("data-testid") == "ux-seller-section__item--seller")
    links = section.find_all("a") if section is not None else []
    first_span = links[0].find("span") if links else None
    names.append(None if first_span is None else first_span.text())
    urls.append(links[0].attrs.get("href") if links else None)
    second_span = links[1].find("span") if len(links) > 1 else None
    counts.append(None if second_span is None else second_span.text())
    follow = None
    if section is not None:
        parent = section.parent
        follow = _after(parent) if parent is not None and parent.tag == "div" else None
        follow = follow if follow is not None else _after(section)
    follow_span = follow.find("span") if follow is not None else None
    shares.append(None if follow_span is None else follow_span.text())
    return names, urls, counts, shares


def item_fields(root):
    """Item pages: every candidate the listing, vendor and purchase extractions use."""
    main_title = root.find("h1", lambda n: n.has_class("x-item-title__mainTitle"))
    main_span = main_title.find("span") if main_title is not None else None
    legacy = root.find("h1", lambda n: n.attrs.get("id") == "itemTitle")
    legacy_title = None
    if legacy is not None:
        span = legacy.find("span")
        if span is not None:
            sibs = span.parent.children
            i = next(k for k, c in enumerate(sibs) if c is span)
            if i + 1 < len(sibs) and isinstance(sibs[i + 1], str):
                legacy_title = sibs[i + 1].strip()
    nav = root.find("nav", lambda n: n.has_class("breadcrumbs"))
    crumbs = None if nav is None else [
        a.text().strip() for a in nav.find_all("a", lambda n: n.has_class("seo-breadcrumb-text"))]

    def by_id(tag, ident):
        return root.find(tag, lambda n: n.attrs.get("id") == ident)

    located_span = root.find("span", lambda n: "Located in:" in n.text())
    ship_cost = by_id("span", "fshippingCost")
    ship_cost_span = ship_cost.find("span") if ship_cost is not None else None
    ship_service = by_id("span", "fShippingSvc")
    service_strings = ship_service.strings() if ship_service is not None else None
    payments = None
    minview = root.find("div", lambda n: n.has_class("d-payments-minview"))
    content = minview.find("div", lambda n: n.has_class("ux-labels-values__values-content")) \
        if minview is not None else None
    if content is not None:
        payments = [s.attrs["aria-label"] for s in content.find_all("span") if "aria-label" in s.attrs]
    names, urls, counts, shares = _seller_layouts(root)
    links = root.find_all("a")
    specifics = []
    table = root.find("div", lambda n: n.has_class("ux-layout-section__item--table-view"))
    if table is not None:
        for row in table.find_all("div", lambda n: n.has_class("ux-layout-section__row")):
            labels = row.find_all("div", lambda n: n.has_class("ux-labels-values__labels"))
            values = row.find_all("div", lambda n: n.has_class("ux-labels-values__values"))
            for label, value in zip(labels, values):
                specifics.append({"label": label.text().strip(), "value": value.text().strip()})
    return {
        "title_main": None if main_span is None else main_span.text(),
        "title_legacy": legacy_title,
        "breadcrumb": crumbs,
        "price_main": _text(by_id("span", "prcIsum")),
        "price_sale": _text(by_id("span", "mm-saleDscPrc")),
        "bid_main": _text(by_id("span", "prcIsum_bidPrice")),
        "bid_after_label": _text(_after(_label_div(root, "Starting bid:", exact=True))),
        "location_item": _text(_after(_label_div(root, "Item location:"))),
        "location_located": _text(_after(_label_div(root, "Located in:"))),
        "location_span": None if located_span is None
        else located_span.text().replace("Located in:", "").strip(),
        "ships_to_text": _text(_after(_label_div(root, "Ships to:"))),
        "shipping_price": _text(ship_cost_span),
        "shipping_type": None if service_strings is None
        else (service_strings[0].strip() if service_strings else ""),
        "payments": payments,
        "seller_names": names,
        "seller_urls": urls,
        "seller_rating_counts": counts,
        "seller_positive_shares": shares,
        "item_number": _text(by_id("div", "descItemNumber")),
        "buy_bidding": any(a.attrs.get("data-cta") == "placebid" for a in links),
        "buy_now": any("Buy It Now" in a.text() for a in links)
        or any("Buy It Now" in i.attrs.get("value", "") for i in root.find_all("input")),
        "buy_offer": any("Make Offer" in a.text() for a in links),
        "specifics": specifics,
    }


def vendor_fields(root):
    """Seller profile pages: the profile's fourteen fields (the name comes from listings)."""
    def link_by(pred):
        node = root.find("a", pred)
        return None if node is None else node.attrs.get("href")

    score = root.find("a", lambda n: " feedback score is" in n.attrs.get("title", ""))
    score_words = score.attrs["title"].split() if score is not None else []
    since_label = root.find("span", lambda n: "Member since:" in n.own_text())

    def count_of(title):
        link = root.find("a", lambda n: n.attrs.get("title") == title)
        span = link.find("span", lambda n: n.has_class("num")) if link is not None else None
        return _text(span)

    ratings = None
    dsr = root.find("div", lambda n: n.attrs.get("id") == "dsr")
    if dsr is not None:
        ratings = []
        for box in dsr.find_all("div", lambda n: n.class_contains("fl each")):
            kind = box.find("span", lambda n: n.has_class("dsr_type"))
            before = kind.sibling(-1) if kind is not None else None
            ratings.append({"title": _text(kind), "count": _text(before)})
    return {
        "vendor_description": _text(root.find("h2", lambda n: n.attrs.get("class") == "bio inline_value")),
        "vendor_rating_count": score_words[-1] if score_words else None,
        "vendor_rating": _text(root.find("div", lambda n: n.has_class("perctg"))),
        "vendor_products_url": link_by(lambda n: "Items for sale" in n.text()),
        "vendor_store_url": link_by(lambda n: n.text() == "Visit store"),
        "vendor_feedback_url": link_by(lambda n: n.attrs.get("title") == "See all feedback"),
        "vendor_member_since": _text(_after(since_label)),
        "vendor_location": _text(root.find("span", lambda n: n.has_class("mem_loc"))),
        "vendor_positive": count_of("Positive"),
        "vendor_neutral": count_of("Neutral"),
        "vendor_negative": count_of("Negative"),
        "vendor_detailed_ratings": ratings,
    }


def _strings(name):
    return pa.field(name, pa.list_(pa.string()))


ARROW_SCHEMA = pa.schema([
    pa.field("capture_id", pa.int64()),
    pa.field("has_result_cap", pa.bool_()),
    pa.field("count_text", pa.string()),
    pa.field("tiles", pa.list_(pa.struct([("title", pa.string()), ("link", pa.string()),
                                         ("date_text", pa.string())]))),
    pa.field("title_main", pa.string()),
    pa.field("title_legacy", pa.string()),
    _strings("breadcrumb"),
    pa.field("price_main", pa.string()),
    pa.field("price_sale", pa.string()),
    pa.field("bid_main", pa.string()),
    pa.field("bid_after_label", pa.string()),
    pa.field("location_item", pa.string()),
    pa.field("location_located", pa.string()),
    pa.field("location_span", pa.string()),
    pa.field("ships_to_text", pa.string()),
    pa.field("shipping_price", pa.string()),
    pa.field("shipping_type", pa.string()),
    _strings("payments"),
    _strings("seller_names"),
    _strings("seller_urls"),
    _strings("seller_rating_counts"),
    _strings("seller_positive_shares"),
    pa.field("item_number", pa.string()),
    pa.field("buy_bidding", pa.bool_()),
    pa.field("buy_now", pa.bool_()),
    pa.field("buy_offer", pa.bool_()),
    pa.field("specifics", pa.list_(pa.struct([("label", pa.string()), ("value", pa.string())]))),
    pa.field("vendor_description", pa.string()),
    pa.field("vendor_rating_count", pa.string()),
    pa.field("vendor_rating", pa.string()),
    pa.field("vendor_products_url", pa.string()),
    pa.field("vendor_store_url", pa.string()),
    pa.field("vendor_feedback_url", pa.string()),
    pa.field("vendor_member_since", pa.string()),
    pa.field("vendor_location", pa.string()),
    pa.field("vendor_positive", pa.string()),
    pa.field("vendor_neutral", pa.string()),
    pa.field("vendor_negative", pa.string()),
    pa.field("vendor_detailed_ratings", pa.list_(pa.struct([("title", pa.string()),
                                                           ("count", pa.string())]))),
    pa.field("has_result_list", pa.bool_()),
])

SPARK_SCHEMA = (
    "capture_id bigint, has_result_cap boolean, count_text string, "
    "tiles array<struct<title:string,link:string,date_text:string>>, "
    "title_main string, title_legacy string, breadcrumb array<string>, "
    "price_main string, price_sale string, bid_main string, bid_after_label string, "
    "location_item string, location_located string, location_span string, "
    "ships_to_text string, shipping_price string, shipping_type string, "
    "payments array<string>, seller_names array<string>, seller_urls array<string>, "
    "seller_rating_counts array<string>, seller_positive_shares array<string>, "
    "item_number string, buy_bidding boolean, buy_now boolean, buy_offer boolean, "
    "specifics array<struct<label:string,value:string>>, "
    "vendor_description string, vendor_rating_count string, vendor_rating string, "
    "vendor_products_url string, vendor_store_url string, vendor_feedback_url string, "
    "vendor_member_since string, vendor_location string, vendor_positive string, "
    "vendor_neutral string, vendor_negative string, "
    "vendor_detailed_ratings array<struct<title:string,count:string>>, has_result_list boolean"
)

_EXTRACTORS = {"search": results_fields, "inventory": results_fields,
               "item": item_fields, "vendor": vendor_fields}


def page_record(capture_id, kind, body):
    row = {"capture_id": capture_id}
    extractor = _EXTRACTORS.get(kind)
    if extractor is not None:
        row.update(extractor(parse_html(body)))
    return row


def extract_batches(batches):
    """``mapInArrow`` body: (capture_id, kind, body) batches to candidate-field batches."""
    for batch in batches:
        cols = batch.to_pydict()
        rows = [page_record(c, k, b) for c, k, b in zip(cols["capture_id"], cols["kind"], cols["body"])]
        yield pa.RecordBatch.from_pylist(rows, schema=ARROW_SCHEMA)


def make_extractor(passthrough):
    """A ``mapInArrow`` body that keeps the ``passthrough`` columns and appends the
    candidate fields of each row's (kind, body)."""
    names = list(passthrough)

    def run(batches):
        for batch in batches:
            cols = batch.select(["capture_id", "kind", "body"]).to_pydict()
            rows = [page_record(c, k, b) for c, k, b in zip(cols["capture_id"], cols["kind"], cols["body"])]
            fields = pa.RecordBatch.from_pylist(rows, schema=ARROW_SCHEMA)
            arrays = [batch.column(n) for n in names] + fields.columns[1:]
            yield pa.RecordBatch.from_arrays(arrays, names=names + ARROW_SCHEMA.names[1:])

    return run

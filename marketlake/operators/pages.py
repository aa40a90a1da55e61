"""Stored page captures to records: validity, capture choice and field extraction.

A capture is one fetch of a URL: (capture_id, scope, url, kind, seed_url, page_number,
fetched_at, body). Validity rules and capture choice are plain column expressions and
aggregates. HTML bodies go through one Arrow pass (:func:`with_page_fields`) that adds
candidate fields; everything after that (fallback order, joins, explodes, typing) is
Spark. Feedback pages are JSON and are read with ``from_json`` directly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake import SCOPE
from marketlake.functions import page_fields
from marketlake.functions.literals import last_per_key
from marketlake.functions.text import cut_query, nth, strip_ws, whole_number

# Executors receive the extractor by value, so they need no copy of this package.
cloudpickle.register_pickle_by_value(page_fields)

# Text that marks a page as a block or error page, checked in this order.
BLOCK_MARKERS = [("sign_in", "Sign in for the best experience"),
                 ("request_error", "The request could not be satisfied."),
                 ("robot_check", "Robot Check")]
MIN_PAGE_CHARS = 100
RESULTS_PER_SEARCH_PAGE = 192
PAGES_WHEN_COUNT_UNREADABLE = 99


def block_reason(body: Column) -> Column:
    """First reason a page is unusable, or NULL for a usable page."""
    expr = None
    for reason, marker in BLOCK_MARKERS:
        cond = body.contains(marker)
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr.when(F.length(body) < MIN_PAGE_CHARS, F.lit("too_short"))


def is_usable(body: Column) -> Column:
    return block_reason(body).isNull()


def page_key_url(kind: Column, url: Column) -> Column:
    """Item and vendor pages are keyed without their query string; others as fetched."""
    return F.when(kind.isin("item", "vendor"), cut_query(url)).otherwise(url)


def flag_blocked_pages(captures: DataFrame) -> DataFrame:
    reason = block_reason(F.col("body"))
    return captures.select("capture_id", reason.isNull().alias("is_valid"), reason.alias("reason"))


# Bodies of other kinds (feedback JSON, description frames) must be longer than this.
MIN_OTHER_PAGE_CHARS = 20


def flag_incomplete_pages(captures: DataFrame) -> DataFrame:
    """Whether each stored page holds the part its kind is fetched for: search and
    inventory pages the result list, item pages a location (under any of its three
    labels), vendor pages a member-since value, any other page over 20 characters."""
    src = captures.select("capture_id", "kind", "body", F.length("body").alias("body_chars"))
    pages = with_page_fields(src, ["capture_id", "kind", "body_chars"])
    complete = F.expr(
        "CASE WHEN kind IN ('search', 'inventory') THEN coalesce(has_result_list, false) "
        "WHEN kind = 'item' THEN coalesce(location_item, location_located, location_span) IS NOT NULL "
        "WHEN kind = 'vendor' THEN vendor_member_since IS NOT NULL "
        f"ELSE coalesce(body_chars > {MIN_OTHER_PAGE_CHARS}, false) END")
    return pages.select("capture_id", "kind", complete.alias("is_complete"))


def select_page_capture(captures: DataFrame) -> DataFrame:
    """Per page key, the earliest usable capture (the retry loop's good attempt) and the
    number of attempts. Keys without a usable capture give no row."""
    c = captures.select(*SCOPE, page_key_url(F.col("kind"), F.col("url")).alias("page_url"),
                        "kind", "capture_id", "fetched_at", is_usable(F.col("body")).alias("usable"))
    chosen = F.min(F.when(F.col("usable"), F.struct("fetched_at", "capture_id", "kind")))
    return (c.groupBy(*SCOPE, "page_url")
            .agg(chosen.alias("c"), F.count(F.lit(1)).alias("attempts"))
            .where(F.col("c").isNotNull())
            .select(*SCOPE, "page_url", F.col("c.kind").alias("kind"),
                    F.col("c.capture_id").alias("capture_id"), "attempts"))


def with_page_fields(captures: DataFrame, passthrough: Sequence[str] = ("capture_id",)) -> DataFrame:
    """Parse each body once and append the candidate fields; ``body`` is not kept."""
    keep = list(dict.fromkeys(["capture_id", *passthrough]))
    src = captures.select(*dict.fromkeys([*keep, "kind", "body"]))
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in src.select(*keep).schema.fields)
    fields_ddl = page_fields.SPARK_SCHEMA.split(", ", 1)[1]
    return src.mapInArrow(page_fields.make_extractor(keep), f"{ddl}, {fields_ddl}")


def _kind(captures: DataFrame, *kinds: str) -> DataFrame:
    return captures.where(F.col("kind").isin(list(kinds)))


def extract_search_hits(captures: DataFrame, passthrough: Sequence[str] = ()) -> DataFrame:
    """One row per kept result tile of each search page, with its 1-based position."""
    pages = with_page_fields(_kind(captures, "search"), ["capture_id", "page_number", *passthrough])
    return (pages.where(~F.col("has_result_cap"))
            .select("capture_id", "page_number", *passthrough,
                    F.posexplode("tiles").alias("pos", "tile"))
            .select("capture_id", "page_number", *passthrough,
                    (F.col("pos") + 1).cast("int").alias("position"),
                    F.col("tile.title").alias("title"), F.col("tile.link").alias("link"),
                    F.col("tile.date_text").alias("date_text")))


def page_count(has_result_cap: Column, count_text: Column) -> Column:
    count = whole_number(count_text)
    return (F.when(has_result_cap, F.lit(0).cast("bigint"))
            .when(count.isNotNull(), F.ceil(count / F.lit(RESULTS_PER_SEARCH_PAGE)).cast("bigint"))
            .otherwise(F.lit(PAGES_WHEN_COUNT_UNREADABLE).cast("bigint")))


def extract_page_counts(captures: DataFrame) -> DataFrame:
    pages = with_page_fields(_kind(captures, "search"))
    return pages.select("capture_id", whole_number("count_text").alias("result_count"),
                        page_count(F.col("has_result_cap"), F.col("count_text")).alias("pages"))


def best_result_pages(pages: DataFrame, group: Sequence[str]) -> DataFrame:
    """Per ``group`` and page number, the capture with the most kept tiles (ties: the
    smaller capture_id); then only the pages before the first page with none.

    ``pages`` holds ``capture_id``, ``page_number`` and ``tiles``. A search has a
    bounded number of pages, so the per-search window stays small even for a hot seed.
    """
    from pyspark.sql import Window

    best = F.max(F.struct(F.size("tiles").alias("hits"), (-F.col("capture_id")).alias("neg_id"),
                          "capture_id", "tiles"))
    chosen = (pages.groupBy(*group, "page_number").agg(best.alias("b"))
              .select(*group, "page_number", F.col("b.capture_id").alias("capture_id"),
                      F.col("b.hits").cast("bigint").alias("hits"), F.col("b.tiles").alias("tiles")))
    first_empty = F.min(F.when(F.col("hits") == 0, F.col("page_number"))).over(Window.partitionBy(*group))
    return (chosen.withColumn("first_empty", first_empty)
            .where(F.col("first_empty").isNull() | (F.col("page_number") < F.col("first_empty")))
            .drop("first_empty"))


def truncate_at_empty_page(captures: DataFrame) -> DataFrame:
    pages = with_page_fields(_kind(captures, "search"), ["capture_id", *SCOPE, "seed_url", "page_number"])
    return best_result_pages(pages, [*SCOPE, "seed_url"]).select(
        *SCOPE, "seed_url", "page_number", "capture_id", "hits")


def extract_vendor_inventory(captures: DataFrame) -> DataFrame:
    pages = with_page_fields(_kind(captures, "inventory"),
                             ["capture_id", *SCOPE, "seed_url", "page_number"])
    pages = pages.withColumnRenamed("seed_url", "vendor_url")
    kept = best_result_pages(pages, [*SCOPE, "vendor_url"])
    return (kept.select(*SCOPE, "vendor_url", "page_number", F.posexplode("tiles").alias("pos", "t"))
            .select(*SCOPE, "vendor_url", "page_number", (F.col("pos") + 1).cast("int").alias("position"),
                    F.col("t.title").alias("title"), F.col("t.link").alias("link"),
                    F.col("t.date_text").alias("date_text")))


def _first_non_null(arr: Column, indexes: Sequence[int]) -> Column:
    return F.coalesce(*[arr[i] for i in indexes])


def _present(c: Column) -> Column:
    """A fallback chain picks the first element present; empty text then counts as missing."""
    return F.when(c != "", c)


def listing_field_columns() -> list[Column]:
    """Listing fields of an item page from the candidate columns (first layout present)."""
    return [
        _present(F.coalesce("title_main", "title_legacy")).alias("title"),
        _present(F.array_join("breadcrumb", " > ")).alias("all_categories"),
        _present(F.coalesce("price_main", "price_sale")).alias("price_buy_it_now"),
        _present(F.coalesce("bid_main", "bid_after_label")).alias("price_bidding"),
        _present(F.coalesce("location_item", "location_located", "location_span")).alias("location"),
        _present(strip_ws(F.substring_index("ships_to_text", "|", 1))).alias("ships_to"),
        _present(F.col("shipping_price")).alias("shipping_price"),
        _present(F.col("shipping_type")).alias("shipping_type"),
        _present(F.col("item_number")).alias("item_number"),
    ]


def vendor_field_columns() -> list[Column]:
    """Seller fields of an item page; each field falls back across layouts on its own."""
    return [
        _present(strip_ws(_first_non_null(F.col("seller_names"), range(4)))).alias("seller_name"),
        _present(_first_non_null(F.col("seller_urls"), range(4))).alias("seller_url"),
        _present(strip_ws(_first_non_null(F.col("seller_rating_counts"), range(4)))).alias("seller_rating_count"),
        _present(strip_ws(_first_non_null(F.col("seller_positive_shares"), range(4)))).alias("seller_rating"),
    ]


def purchase_option_columns(valid: Column | None = None) -> list[Column]:
    """Payment labels in page order and buy types in fixed order, both '|'-joined."""
    payments = F.when(F.size("payments") > 0, F.array_join("payments", "|"))
    buy = F.concat_ws("|", F.when(F.col("buy_bidding"), F.lit("Bidding")),
                      F.when(F.col("buy_now"), F.lit("Buy It Now")),
                      F.when(F.col("buy_offer"), F.lit("Make Offer")))
    buy = F.when(buy != "", buy)
    if valid is not None:
        payments, buy = F.when(valid, payments), F.when(valid, buy)
    return [payments.alias("payment_methods"), buy.alias("type_of_buy")]


def specifics_json() -> Column:
    """Item specifics as a JSON object, the last repeat of a label winning."""
    ents = last_per_key(F.transform("specifics", lambda s: F.struct(s["label"].alias("key"),
                                                                    s["value"].alias("value"))))
    return F.when(F.size(ents) > 0, F.to_json(F.map_from_entries(ents))).otherwise(F.lit("{}"))


def extract_item_specifics(captures: DataFrame) -> DataFrame:
    pages = with_page_fields(_kind(captures, "item"))
    ents = last_per_key(F.transform("specifics", lambda s: F.struct(s["label"].alias("key"),
                                                                    s["value"].alias("value"))))
    return (pages.select("capture_id", F.explode(ents).alias("e"))
            .select("capture_id", F.col("e.key").alias("label"), F.col("e.value").alias("value")))


def extract_purchase_options(captures: DataFrame) -> DataFrame:
    items = _kind(captures, "item").withColumn("usable", is_usable(F.col("body")))
    pages = with_page_fields(items, ["capture_id", "usable"])
    return pages.select("capture_id", *purchase_option_columns(F.col("usable")))


def vendor_profile_columns() -> list[Column]:
    """The profile fields of a seller page, as the collector's vendor export names them."""
    ratings = F.transform("vendor_detailed_ratings",
                          lambda r: F.concat(r["title"], F.lit(" ("), r["count"], F.lit(")")))
    return [
        _present(F.col("vendor_description")).alias("description"),
        _present(F.col("vendor_rating_count")).alias("rating_count"),
        _present(F.col("vendor_rating")).alias("rating"),
        _present(F.col("vendor_products_url")).alias("products_url"),
        _present(F.col("vendor_store_url")).alias("store_url"),
        _present(F.col("vendor_feedback_url")).alias("feedback_url"),
        _present(F.col("vendor_member_since")).alias("member_since"),
        _present(F.col("vendor_location")).alias("location"),
        _present(F.col("vendor_positive")).alias("positive_count"),
        _present(F.col("vendor_neutral")).alias("neutral_count"),
        _present(F.col("vendor_negative")).alias("negative_count"),
        _present(F.array_join(ratings, "|")).alias("rating_description"),
    ]


_TEXT = "struct<textSpans:array<struct<text:string>>>"
FEEDBACK_SCHEMA = (
    "struct<modules:struct<FEEDBACK_SUMMARY:struct<feedbackView:struct<feedbackCards:"
    f"array<struct<feedbackInfo:struct<comment:{_TEXT},item:struct<itemTitle:{_TEXT},"
    f"itemPrice:{_TEXT},note:{_TEXT}>,context:{_TEXT},contextTime:{_TEXT}>>>>>>>"
)


def _span_text(c: Column) -> Column:
    return nth(c["textSpans"], 1)["text"]


def extract_vendor_feedback(captures: DataFrame) -> DataFrame:
    """One row per feedback card of each stored feedback JSON page."""
    doc = F.from_json("body", FEEDBACK_SCHEMA)
    cards = doc["modules"]["FEEDBACK_SUMMARY"]["feedbackView"]["feedbackCards"]
    exploded = (_kind(captures, "feedback")
                .select("capture_id", F.col("seed_url").alias("vendor_url"),
                        F.posexplode(cards).alias("pos", "card")))
    info = F.col("card.feedbackInfo")
    price, note = _span_text(info["item"]["itemPrice"]), _span_text(info["item"]["note"])
    price_note = F.concat_ws(". ", price, note)
    return exploded.select(
        "capture_id", (F.col("pos") + 1).cast("int").alias("card_no"), "vendor_url",
        _span_text(info["comment"]).alias("comment"),
        _span_text(info["item"]["itemTitle"]).alias("product"),
        F.when(price.isNotNull() | note.isNotNull(), price_note).alias("price_note"),
        _span_text(info["context"]).alias("buyer"),
        _span_text(info["contextTime"]).alias("feedback_date"))

"""Writers, raw CSV scans and the new-URL stream, on made-up rows in a fresh folder."""

import datetime as dt
import os

from pyspark.sql import functions as F

from marketlake.sources import writers
from marketlake.sources.raw_exports import scan_raw_exports, scan_search_hits
from marketlake.streaming.crawl_health import read_crawl_health, start_crawl_health_stream
from marketlake.streaming.new_urls import start_new_urls_stream

SCOPE_DDL = "platform string, brand_slug string, snapshot_date date"


def test_append_creates_then_appends(spark, work_dir):
    path = os.path.join(work_dir, "stage")
    a = spark.createDataFrame([("x", 1)], "k string, v int")
    writers.append_stage_table(a, path)
    writers.append_stage_table(a, path)
    assert sorted(tuple(r) for r in writers.read_stored(spark, path).collect()) == [("x", 1), ("x", 1)]


def test_snapshot_write_keeps_other_scopes(spark, work_dir):
    path = os.path.join(work_dir, "clean")
    d = dt.date(2024, 1, 1)
    df = spark.createDataFrame([("p", "a", d, "old"), ("q", "a", d, "kept")], f"{SCOPE_DDL}, title string")
    writers.write_clean_snapshot(df, path)
    writers.write_clean_snapshot(df.where("platform = 'p'").withColumn("title", F.lit("new")), path)
    assert sorted(r.title for r in writers.read_stored(spark, path).collect()) == ["kept", "new"]


def test_replacing_snapshot_dates_clears_them_whole(spark, work_dir):
    path = os.path.join(work_dir, "clean")
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    rows = [("p", "a", d1, "Ta"), ("p", "b", d1, "xb"), ("p", "a", d2, "ya")]
    df = spark.createDataFrame(rows, f"{SCOPE_DDL}, title string")
    writers.write_clean_snapshot(df, path)
    writers.replace_snapshot_dates(df.where((F.col("snapshot_date") == d1) & F.col("title").startswith("T")), path)
    got = sorted(tuple(r) for r in writers.read_stored(spark, path).select("platform", "brand_slug", "snapshot_date", "title").collect())
    assert got == [("p", "a", d1, "Ta"), ("p", "a", d2, "ya")]
    folders = [n for n in os.listdir(path) if not n.startswith((".", "_"))]
    assert folders and all(n.startswith("snapshot_date=") for n in folders)


def test_ledger_appends_only_new_keys(spark, work_dir):
    path = os.path.join(work_dir, "ledger")
    d = dt.date(2024, 1, 1)
    old = spark.createDataFrame([("p", "b", d, "item", "u1"), ("p", "b", d, "item", "u1")], f"{SCOPE_DDL}, stage string, url string")
    writers.append_stage_table(old, path)
    new = spark.createDataFrame([("p", "b", d, "item", "u1"), ("p", "b", d, "item", "u2")], f"{SCOPE_DDL}, stage string, url string")
    got = sorted(r.url for r in writers.update_ledger(spark, path, new).collect())
    assert got == ["u1", "u2"]
    stored = sorted(r.url for r in writers.read_stored(spark, path).collect())
    assert stored == ["u1", "u1", "u2"]


def export_file(work_dir, name, content):
    path = os.path.join(work_dir, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(content)
    return name


def test_raw_csv_round_trip_with_quotes_and_newlines(spark, work_dir):
    # Made-up export: a quoted comma, an escaped quote and a cell spanning lines.
    folder = "tessera/raw/ebay_com/06-11-2023/ebay_com-06-11-2023-tessera_"
    src = export_file(work_dir, f"{folder}products-000.csv", b'title,url\n"Bag, red",u1\n"Say ""hi""",u2\n"two\nlines",u3\n,u4\n')
    export_file(work_dir, f"{folder}products_vendors-000.csv", b"other\nz\n")
    df = scan_raw_exports(spark, work_dir, ["title", "url"], ["ebay_com"], ["products"])
    got = [tuple(r) for r in df.drop("kind").orderBy("line_no").collect()]
    assert got == [("ebay_com", "tessera", dt.date(2023, 11, 6), src, 2, "Bag, red", "u1"),
                   ("ebay_com", "tessera", dt.date(2023, 11, 6), src, 3, 'Say "hi"', "u2"),
                   ("ebay_com", "tessera", dt.date(2023, 11, 6), src, 4, "two\nlines", "u3"),
                   ("ebay_com", "tessera", dt.date(2023, 11, 6), src, 5, None, "u4")]


def test_exports_are_read_by_header_name(spark, work_dir):
    # Made-up exports: other column orders, a missing and a further column, only a header, a
    # byte order mark, and a brand with blanks, a plus sign and the word that names an export.
    folder = "a b+products/raw/{}/06-11-2023/{}-06-11-2023-a b+products_{}-00{}.csv"
    files = [("ebay_com", "products", 0, b"title,url\nt1,u1\n"), ("ebay_com", "products", 1, b"url,title\nu2,t2\nu3,t3\n"),
             ("ebay_fr", "vendors", 0, b"\xef\xbb\xbfurl,more\nu4,m4\n"), ("ebay_fr", "products_vendors", 0, b"title,url\n"),
             ("vinted", "products_vendors", 0, b"more,x,title\nm5,x,\n")]
    for platform, kind, number, content in files:
        export_file(work_dir, folder.format(platform, platform, kind, number), content)
    columns = ["url", "title", "more"]
    got = scan_raw_exports(spark, work_dir, columns)
    assert sorted((r.kind, r.line_no, r.url or "", r.title, r.more) for r in got.collect()) == [
        ("products", 2, "u1", "t1", None), ("products", 2, "u2", "t2", None), ("products", 3, "u3", "t3", None),
        ("products_vendors", 2, "", None, "m5"), ("vendors", 2, "u4", None, "m4")]
    assert {r.source_file for r in got.where("url = 'u1'").collect()} == {folder.format("ebay_com", "ebay_com", "products", 0)}
    assert {r.brand_slug for r in got.collect()} == {"a b+products"}
    assert [r.url for r in scan_raw_exports(spark, work_dir, columns, kinds=["vendors"]).collect()] == ["u4"]


def test_search_hits_are_chosen_by_file_name(spark, work_dir):
    # Made-up hits of a brand called 'product', one with a Latin-1 byte, beside later exports.
    header = b"page_number,extracted_title,extracted_urls,listing_date\n"
    src = export_file(work_dir, "product/hits/ebay_fr/06-11-2023/product-000.csv", header + b'1," caf\xe9, noir",u1,\nx,b,u2,d\nx,b,u2,d\n')
    for name in ("product-000_products.csv", "product-000_products_vendors.csv"):
        export_file(work_dir, f"product/hits/ebay_fr/06-11-2023/{name}", header + b"9,later,x,y\n")
    scope = ("ebay_fr", "product", dt.date(2023, 11, 6), src)
    assert [tuple(r) for r in scan_search_hits(spark, work_dir).orderBy("position").collect()] == [
        (*scope, 1, 1, " caf\ufffd, noir", "u1", None), (*scope, 2, None, "b", "u2", "d"), (*scope, 3, None, "b", "u2", "d")]


def test_new_url_stream_survives_restarts(spark, work_dir):
    schema = f"{SCOPE_DDL}, url string, kind string"
    d = dt.date(2024, 1, 1)
    source, sink, ckpt = (os.path.join(work_dir, x) for x in ("src", "sink", "ckpt"))
    batches = [[("p", "b", d, "https://x/itm/1?a=1", "item"), ("p", "b", d, "https://x/itm/1?a=2", "item"),
                ("p", "b", d, "https://x/usr/s", "vendor"), ("p", "b", d, "https://x/sch?q", "search")],
               [("p", "b", d, "https://x/itm/1", "item"), ("p", "c", d, "https://x/itm/1", "item"),
                ("p", "b", d, "https://x/ITM/1", "item")]]
    for batch in batches + batches[:1]:
        spark.createDataFrame(batch, schema).write.mode("append").parquet(source)
        start_new_urls_stream(spark, source, schema, sink, ckpt).awaitTermination()
    got = sorted((r.brand_slug, r.url) for r in spark.read.parquet(sink).collect())
    assert got == [("b", "https://x/ITM/1"), ("b", "https://x/itm/1"), ("b", "https://x/usr/s"), ("c", "https://x/itm/1")]


def test_history_gains_only_changes(spark, work_dir):
    path = os.path.join(work_dir, "history")
    d1, d2, d3, d4 = (dt.date(2024, month, 1) for month in (1, 2, 3, 4))
    snapshots = [(d1, [("a", "Lyon", None), ("b", None, None)]), (d2, [("b", None, None)]), (d3, [("a", None, "s"), ("b", None, "s")]),
                 (d4, [("a", "Lyon", None), ("c", "", None)])]
    wanted = [("a", "Lyon", None, d1, d3), ("a", None, "s", d3, d4), ("a", "Lyon", None, d4, None), ("b", None, None, d1, d3),
              ("b", None, "s", d3, None), ("c", "", None, d4, None)]
    states = [(date, spark.createDataFrame(rows, "seller string, location string, shop string")) for date, rows in snapshots]
    assert writers.read_history(spark, path, ["seller"], states[0][1].schema).count() == 0
    for date, state in [*states, *states[1:3]]:
        writers.add_to_history(state, date, ["seller"], path)
    stored = writers.read_history(spark, path, ["seller"], states[0][1].schema)
    assert [tuple(row) for row in stored.orderBy("seller", "valid_from").collect()] == wanted


def test_crawl_health_counts_late_captures_once(spark, work_dir):
    source, sink, checkpoint = (os.path.join(work_dir, name) for name in ("source", "sink", "checkpoint"))
    schema, good = "platform string, fetched_at timestamp, body string", "x" * 100
    at = dt.datetime(2024, 1, 2, 10, 59, 59)
    batches = [[("p", at, good), ("p", at.replace(minute=0), "short"), ("q", at, good)], [("p", at.replace(hour=11), good + "Robot Check")],
               [("p", at, good), ("p", at.replace(year=2020), good)]]
    for batch in [*batches, None]:
        if batch:
            spark.createDataFrame(batch, schema).write.mode("append").parquet(source)
        start_crawl_health_stream(spark, source, schema, sink, checkpoint, max_files_per_trigger=1).awaitTermination()
    hour = at.replace(minute=0, second=0)
    assert sorted(tuple(row) for row in read_crawl_health(spark, sink).collect()) == [
        ("p", hour.replace(year=2020), 1, 0), ("p", hour, 3, 1), ("p", hour.replace(hour=11), 1, 1), ("q", hour, 1, 0)]

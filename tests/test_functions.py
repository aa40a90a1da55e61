"""Column functions on small made-up rows, including odd and malformed values."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from marketlake.functions import categories, dates, money, text
from marketlake.functions.literals import lookup_last, parse_object, parse_string_list
from marketlake.functions.privacy import drop_personal, personal_columns, tag_personal


def _one_col(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(fn(F.col("v")).alias("r")).collect()]


def test_parse_price_formats(spark):
    values = ["US $12.99", "12,99 EUR", "FREE", "Free", "US $1,234.56", "$1,200", "EUR 1 234,56",
              "$5.00 to $9.00", None, "", "abc", "1.234.567,8"]
    got = _one_col(spark, values, money.parse_price)
    assert [(r.amount, r.currency) for r in got] == [
        (Decimal("12.99"), "US$"), (Decimal("12.99"), "EUR"), (Decimal("0.00"), None), (None, None),
        (Decimal("1234.56"), "US$"), (Decimal("1200.00"), "$"), (Decimal("1234.56"), "EUR"),
        (None, None), (None, None), (None, None), (None, None), (Decimal("1234567.80"), None)]


def test_euro_prices(spark):
    assert _one_col(spark, ["1 234,56 €", "27,77 €", "12 €", "x €", None], money.euro_comma_amount) == [
        Decimal("1234.56"), Decimal("27.77"), Decimal("12.00"), None, None]
    assert _one_col(spark, ["12€99", "169€77", "12,99 €", None], money.euro_sign_amount) == [
        Decimal("12.99"), Decimal("169.77"), None, None]


def test_title_case_matches_python(spark):
    values = ["t-shirt dOG 1st", "USA", "sacs a main", "élan vital", "", None, "o'neil"]
    assert _one_col(spark, values, text.title_case) == [None if v is None else v.title() for v in values]


def test_strip_matches_python(spark):
    values = ["  a b\t", " x ", "\n", None]
    assert _one_col(spark, values, text.strip_ws) == [None if v is None else v.strip() for v in values]


def test_member_since_forms(spark):
    df = spark.createDataFrame(
        [("04 03 2015", False), ("2015年3月4日", False), ("Mar 04, 2015", False), ("31 02 2015", False),
         ("04 mars 2015", True), ("04 juin 2015", True), ("2015年3月4日", True), (None, True)],
        "v string, fr boolean")
    got = [r[0] for r in df.select(dates.member_since(F.col("v"), F.col("fr"))).collect()]
    assert got == [dt.date(2015, 3, 4), dt.date(2015, 3, 4), None, None, dt.date(2015, 3, 4),
                   dt.date(2015, 6, 4), dt.date(2015, 3, 4), None]


def test_short_year_pivot(spark):
    got = _one_col(spark, ["05/03/70", "12/15/20", "01/01/68", "01/01/69", "13/01/20", "aujourd'hui"],
                   dates.slash_month_day_short_year)
    assert got == [dt.date(1970, 5, 3), dt.date(2020, 12, 15), dt.date(2068, 1, 1), dt.date(1969, 1, 1),
                   None, None]


def test_iso_wall_clock_ignores_offset(spark):
    got = _one_col(spark, ["2022-05-20T23:30:00-07:00", "2023-09-28T05:51:00Z", "2023-09-16T02:28:00",
                           "2023-09-16 02:28:00", "junk"], dates.iso_wall_clock)
    assert got == [dt.datetime(2022, 5, 20, 23, 30), dt.datetime(2023, 9, 28, 5, 51),
                   dt.datetime(2023, 9, 16, 2, 28), None, None]


def test_python_literals(spark):
    # Made-up attribute maps in Python repr form, with escapes, None and a repeated key.
    rows = ["{'Marque': 'A', 'ASIN': '\\xa0B01', 'x': None, 'Marque': 'B'}", "{\"d'x\": 'v'}", "junk", None]
    df = spark.createDataFrame([(r,) for r in rows], "v string").select(parse_object("v").alias("m"))
    got = df.select(lookup_last(F.col("m"), "Marque").alias("brand"), lookup_last(F.col("m"), "ASIN").alias("asin"),
                    lookup_last(F.col("m"), "d'x").alias("dx")).collect()
    assert [tuple(r) for r in got] == [("B", " B01", None), (None, None, "v"), (None, None, None),
                                       (None, None, None)]
    lists = _one_col(spark, ["['Mode', 'Fille']", "[]", "['a', None]", "nope"], parse_string_list)
    assert lists == [["Mode", "Fille"], [], ["a", None], None]


def test_category_examples(spark):
    df = spark.createDataFrame([
        ("['Mode', 'Fille', 'Femme', 'Sacs']", "Clothing > Kids > Girls > Shoes",
         "Mercari / Women / Women's handbags / Acme Co", "Mode > Sac femme > Sac Acme Co",
         "https://v.example/femmes/sacs/sacs-a-main/123-x", "https://v.example/dames/kleding/jurken/123-x")],
        "l string, b string, m string, r string, u string, ml string")
    row = df.select(
        categories.from_list("l").alias("c1"),
        categories.from_breadcrumb("b", F.lit(True)).alias("c2"),
        categories.from_slash_path("m", F.lit("acme_co")).alias("c3"),
        categories.from_path_without_brand("r", F.lit("acme_co")).alias("c5"),
        categories.from_url_path("u").alias("c6"),
        categories.from_multilingual_path("ml").alias("c7")).first()
    assert (row.c1.gender, row.c1.category) == ("Fille", "Mode | Sacs")
    assert (row.c2.gender, row.c2.category) == ("Kids", "Clothing | Shoes")
    assert (row.c3.gender, row.c3.category) == ("Women", "Handbags")
    assert (row.c5.gender, row.c5.category) == ("Femme", "Mode | Sac")
    assert (row.c6.gender, row.c6.category) == ("Femmes", "Sacs | Sacs A Main")
    assert (row.c7.gender, row.c7.category) == ("Women", "Vetements")


def test_personal_columns_are_tagged_and_dropped(spark):
    # Made-up shop identity: the name, tax number and address are invented for the test.
    df = spark.createDataFrame([("s1", "Jean Dupont", "FR00123", "1 rue X")],
                               "url string, legal_name string, vat string, location string")
    tagged = tag_personal(df).select("url", "legal_name", "vat", "location")
    assert personal_columns(tagged) == ["legal_name", "vat", "location"]
    assert drop_personal(tagged).columns == ["url"]
    assert [tuple(r) for r in tagged.collect()] == [("s1", "Jean Dupont", "FR00123", "1 rue X")]


def test_bare_words_change_only_outside_quotes(spark):
    from marketlake.functions.literals import parse_object
    # Made-up attribute cells.
    rows = ["{'Closure': 'Zip, None, Snap', 'Lining':            None, 'New': True}",
            '{"Closure": "True", "Note": "a, None, b"}', "{'Case': 'it\\x27s', 'None': 'x'}"]
    got = [r.m for r in spark.createDataFrame([(k, t) for k, t in enumerate(rows)], "k int, t string")
           .select("k", parse_object("t").alias("m")).orderBy("k").collect()]
    assert got == [{"Closure": "Zip, None, Snap", "Lining": None, "New": "true"},
                   {"Closure": "True", "Note": "a, None, b"}, {"Case": "it's", "None": "x"}]


def test_nested_labels_are_found():
    from marketlake.functions.page_fields import _label_div, parse_html
    for label in ("<div>Item location:</div>", "<div><span>Item location:</span></div>"):
        found = _label_div(parse_html(f"<body>{label}<div>Paris</div></body>"), "Item location:")
        assert found is not None and found.sibling(1).text() == "Paris"

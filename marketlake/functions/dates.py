"""Date text in the formats marketplaces print, read into dates and wall-clock times.

All parsing is strict: the text must match the whole pattern, and an impossible date
(31 February) gives NULL instead of failing the row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.functions.text import col, strip_ws

# French month abbreviations as eBay France prints them, January to December.
FRENCH_MONTH_ABBREVIATIONS = ["janv.", "févr.", "mars", "avr.", "mai", "juin",
                              "juil.", "août", "sept.", "oct.", "nov.", "déc."]
# English month abbreviations, January to December.
ENGLISH_MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
                               "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
# French month names, January to December.
FRENCH_MONTH_NAMES = ["janvier", "février", "mars", "avril", "mai", "juin", "juillet",
                      "août", "septembre", "octobre", "novembre", "décembre"]


def ymd(y: Column, m: Column, d: Column) -> Column:
    """A date from year, month and day parts (text or numbers); NULL if impossible."""
    return F.try_to_date(F.concat_ws("-", y, m, d), "y-M-d")


def month_number(word: Column, names: list[str]) -> Column:
    """Month number (1-12) of a month word from ``names``, or NULL."""
    expr = None
    for i, name in enumerate(names, start=1):
        expr = (F.when(word == name, F.lit(i)) if expr is None
                else expr.when(word == name, F.lit(i)))
    return expr


def french_months_to_numbers(c: Column | str) -> Column:
    """Replace each French month abbreviation by its month number."""
    t = col(c)
    for i, name in enumerate(FRENCH_MONTH_ABBREVIATIONS, start=1):
        t = F.replace(t, F.lit(name), F.lit(str(i)))
    return t


def _parts(c: Column, pattern: str, n: int) -> list[Column]:
    return [F.regexp_extract(c, pattern, i) for i in range(1, n + 1)]


def numeric_day_month_year(c: Column | str, sep: str = " ") -> Column:
    """'04 03 2015' (or with another separator) as a date."""
    s = strip_ws(c)
    pattern = r"^(\d{1,2})" + sep + r"(\d{1,2})" + sep + r"(\d{4})$"
    d, m, y = _parts(s, pattern, 3)
    return F.when(s.rlike(pattern), ymd(y, m, d))


def cjk_year_month_day(c: Column | str) -> Column:
    """'2015年3月4日' as a date."""
    s = strip_ws(c)
    pattern = r"^(\d{4})年(\d{1,2})月(\d{1,2})日$"
    y, m, d = _parts(s, pattern, 3)
    return F.when(s.rlike(pattern), ymd(y, m, d))


def member_since(c: Column | str, french: Column | bool = False) -> Column:
    """Seller member-since text: numeric day month year, else year年month月day日.

    French pages first have their month abbreviations turned into numbers. English
    month names are not read.
    """
    text = col(c)
    if isinstance(french, bool):
        text = french_months_to_numbers(text) if french else text
    else:
        text = F.when(french, french_months_to_numbers(text)).otherwise(text)
    return F.coalesce(numeric_day_month_year(text), cjk_year_month_day(text))


def slash_day_month_year(c: Column | str) -> Column:
    """'dd/mm/yyyy' as a date."""
    return numeric_day_month_year(c, sep="/")


def slash_month_day_short_year(c: Column | str) -> Column:
    """'mm/dd/yy' as a date; 69-99 are 1969-1999 and 00-68 are 2000-2068."""
    s = strip_ws(c)
    pattern = r"^(\d{1,2})/(\d{1,2})/(\d{2})$"
    m, d, yy = _parts(s, pattern, 3)
    y = yy.cast("int")
    year = F.when(y >= 69, y + 1900).otherwise(y + 2000)
    return F.when(s.rlike(pattern), ymd(year, m, d))


def french_long_date(c: Column | str) -> Column:
    """'3 août 2020' as a date."""
    s = F.lower(strip_ws(c))
    pattern = r"^(\d{1,2}) (\p{L}+) (\d{4})$"
    d, word, y = _parts(s, pattern, 3)
    return F.when(s.rlike(pattern), ymd(y, month_number(word, FRENCH_MONTH_NAMES), d))


_ISO = r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2})(?:Z|[+-]\d{2}:\d{2})?$"


def iso_wall_clock(c: Column | str) -> Column:
    """ISO 8601 text as ``timestamp_ntz``: the written time, any UTC offset ignored."""
    s = strip_ws(c)
    d, t = _parts(s, _ISO, 2)
    return F.when(s.rlike(_ISO), F.concat_ws(" ", d, t)).try_cast("timestamp_ntz")

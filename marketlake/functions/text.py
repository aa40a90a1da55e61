"""Text expressions: URL parts, Python-style trimming and casing, digit extraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cut_query(c: Column | str) -> Column:
    """Text before the first '?' (the whole text when there is none)."""
    return F.substring_index(col(c), "?", 1)


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace, as Python's ``str.strip()``.

    Spark's ``trim`` only removes spaces; ``(?U)\\s`` also covers tabs, newlines and
    no-break spaces.
    """
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")


def empty_to_null(c: Column | str) -> Column:
    c = col(c)
    return F.when(c != "", c)


def blank_to_null(c: Column | str) -> Column:
    """NULL for NULL, empty or all-whitespace text; otherwise the text unchanged."""
    c = col(c)
    return F.when(strip_ws(c) != "", c)


def remove_all_ws(c: Column | str) -> Column:
    return F.regexp_replace(col(c), r"(?U)\s+", "")


def title_case(c: Column | str) -> Column:
    """Python's ``str.title()``: each letter after a non-letter upper case, the rest lower.

    Spark's ``initcap`` only starts words after spaces ('t-shirt' gives 'T-shirt'), so the
    text is cut into runs of letters and non-letters and each run is capitalized.
    """
    runs = F.regexp_extract_all(col(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    return F.array_join(F.transform(runs, _capitalize_run), "")


def _capitalize_run(x: Column) -> Column:
    return F.concat(F.upper(F.substring(x, 1, 1)), F.lower(F.substring(x, 2, 1 << 30)))


def capitalize(c: Column | str) -> Column:
    """Python's ``str.capitalize()``: first character upper case, the rest lower."""
    return _capitalize_run(col(c))


def literal_pattern(c: Column | str) -> Column:
    """A regex that matches the text literally (Java ``\\Q...\\E`` quoting)."""
    return F.concat(F.lit(r"\Q"), F.replace(col(c), F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))


def before_last(c: Column | str, sep: str) -> Column:
    """Text before the last ``sep``; empty text when ``sep`` is absent, NULL for NULL."""
    return F.regexp_extract(col(c), r"^(.*)" + _quote(sep), 1)


def _quote(s: str) -> str:
    return r"\Q" + s + r"\E"


def digits_as_long(c: Column | str) -> Column:
    """All digits of the text, in order, as a bigint; NULL when there is none."""
    d = F.regexp_replace(col(c), r"[^0-9]", "")
    return F.when(d != "", d).try_cast("bigint")


def whole_number(c: Column | str) -> Column:
    """The text as a bigint when it is a whole number (outer whitespace allowed), else NULL."""
    s = strip_ws(c)
    return F.when(s.rlike(r"^[+-]?[0-9]+$"), s).try_cast("bigint")


def first_number(c: Column | str) -> Column:
    """The first number in the text, with ',' or '.' as decimal mark, as a double."""
    n = F.regexp_extract(col(c), r"(\d+(?:[.,]\d+)?)", 1)
    return F.when(n != "", F.replace(n, F.lit(","), F.lit("."))).try_cast("double")


def split_pipes(c: Column | str) -> Column:
    """Split a '|'-separated list (``split`` takes a regex, so the pipe is escaped)."""
    return F.split(col(c), r"\|")


def nth(arr: Column, i: int) -> Column:
    """Element ``i`` (1-based; negative counts from the end) or NULL when out of range."""
    return F.try_element_at(arr, F.lit(i))


def last_match(arr: Column, pred) -> Column:
    """The last element of ``arr`` satisfying ``pred``, or NULL."""
    return F.try_element_at(F.filter(arr, pred), F.lit(-1))


def first_match(arr: Column, pred) -> Column:
    return F.try_element_at(F.filter(arr, pred), F.lit(1))

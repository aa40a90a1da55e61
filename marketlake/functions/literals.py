"""Serialized maps and lists: JSON text and Python literals, read with ``from_json``.

Exports hold attribute maps either as JSON or as Python ``repr`` text (single quotes,
``None``, ``True``, ``\\xNN`` escapes). Spark's JSON reader accepts single quotes, so the
Python form only needs its escapes and bare words rewritten first. A map keeps every
repeated key; :func:`lookup_last` reads the last repeat, as a Python dict would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.text import col, last_match

JSON_OPTIONS = {"allowBackslashEscapingAnyCharacter": "true", "allowSingleQuotes": "true"}

# Everything up to the next bare Python word: quoted texts are passed over whole, so words
# inside them stay as they are. Each match starts where the last one ended.
_BARE = (r"""\G((?:[^"'{first}]|"(?:[^"\\]|\\.)*+"|'(?:[^'\\]|\\.)*+'|{first}(?!{rest}\b))*+){first}{rest}\b""")
# A \xNN escape whose backslash is not itself escaped.
_HEX_ESCAPE = r"(?<!\\)((?:\\\\)*)\\x([0-9a-fA-F]{2})"


def literal_to_json(c: Column | str) -> Column:
    """Rewrite Python literal text so that Spark's JSON reader accepts it.

    The regex passes only run on text that holds a ``\\x`` escape or a bare Python
    word; JSON text passes through untouched.
    """
    text = col(c)
    t = F.regexp_replace(text, _HEX_ESCAPE, r"$1\\u00$2")
    for word, repl in (("None", "null"), ("True", "true"), ("False", "false")):
        t = F.regexp_replace(t, "(?s)" + _BARE.format(first=word[0], rest=word[1:]), "$1" + repl)
    return F.when(text.rlike(r"\\x|None|True|False"), t).otherwise(text)


def parse_object(c: Column | str) -> Column:
    """JSON or Python dict text as ``map<string,string>``; NULL when unreadable."""
    return F.from_json(literal_to_json(c), "map<string,string>", JSON_OPTIONS)


def parse_json_object(c: Column | str) -> Column:
    """Strict JSON object text as ``map<string,string>``; NULL when it is not JSON."""
    return F.from_json(col(c), "map<string,string>", {"allowSingleQuotes": "false"})


def parse_string_list(c: Column | str) -> Column:
    """JSON or Python list text as ``array<string>``; NULL when unreadable."""
    return F.from_json(literal_to_json(c), "array<string>", JSON_OPTIONS)


def parse_pairs(c: Column | str) -> Column:
    """A JSON list of ``[name, value]`` lists as ``array<array<string>>``."""
    return F.from_json(literal_to_json(c), "array<array<string>>", JSON_OPTIONS)


def entries(m: Column) -> Column:
    """Map entries in their written order, repeats kept (``array<struct<key,value>>``)."""
    return F.map_entries(m)


def lookup_last(m: Column, key: str | Column) -> Column:
    """The value of the last entry with this key, or NULL."""
    k = F.lit(key) if isinstance(key, str) else key
    hit = last_match(F.map_entries(m), lambda e: e["key"] == k)
    no_repeats = F.size(F.array_distinct(F.map_keys(m))) == F.size(m)
    return F.when(no_repeats, F.try_element_at(m, k)).otherwise(hit["value"])


def last_per_key(ents: Column) -> Column:
    """Collapse entries to one per key (first-appearance order), keeping the last value."""
    keys = F.array_distinct(F.transform(ents, lambda e: e["key"]))
    collapsed = F.transform(
        keys,
        lambda k: F.struct(k.alias("key"),
                           last_match(ents, lambda e: e["key"] == k)["value"].alias("value")),
    )
    return F.when(F.size(keys) == F.size(ents), ents).otherwise(collapsed)


def last_wins_map(m: Column) -> Column:
    """The map with repeated keys collapsed to their last value (a Python dict's rule),
    so later lookups are plain ``try_element_at`` calls. Maps without repeats (the usual
    case, found by a hashed ``array_distinct``) are returned as they are."""
    ents = F.map_entries(m)
    n = F.size(ents)
    kept = F.filter(ents, lambda e, i: ~F.exists(F.slice(ents, i + 2, n), lambda x: x["key"] == e["key"]))
    return F.when(F.size(F.array_distinct(F.map_keys(m))) == F.size(m), m).otherwise(F.map_from_entries(kept))


def with_staged(df: DataFrame, name: str, parsed: Column, collapse) -> DataFrame:
    """Add ``name`` = ``collapse(parsed)``, evaluating ``parsed`` once per row.

    ``collapse`` refers to its input several times; computing ``parsed`` in its own
    projection first keeps Spark from copying the parse into each reference (a costly
    expression referenced more than once is not inlined into the next projection).
    """
    raw = f"{name}__parsed"
    return df.withColumn(raw, parsed).withColumn(name, collapse(F.col(raw))).drop(raw)

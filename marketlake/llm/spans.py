"""Positions of regular-expression matches, in Spark expressions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTALS_BLOCK = 256


def once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with the value computed a single time."""
    return F.element_at(F.transform(F.array(value), then), 1)


def _totals(numbers: Column) -> Column:
    return F.aggregate(numbers, F.array().cast("array<int>"), lambda totals, n: F.array_append(
        totals, F.coalesce(F.get(totals, F.size(totals) - 1), F.lit(0)) + n))


def running_totals(numbers: Column) -> Column:
    """Sums of the first 1, 2, 3, ... elements, in blocks so that long arrays stay cheap."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(numbers), F.lit(1)), F.lit(TOTALS_BLOCK))
    blocks = F.transform(starts, lambda start: _totals(F.slice(numbers, start, TOTALS_BLOCK)))
    return once(blocks, lambda parts: once(
        _totals(F.transform(parts, lambda part: F.coalesce(F.get(part, F.size(part) - 1), F.lit(0)))),
        lambda ends: F.flatten(F.transform(parts, lambda part, k: F.transform(
            part, lambda total: total + F.coalesce(F.get(ends, k - 1), F.lit(0)))))))


def find_spans(text: Column, pattern: str, group: int = 0) -> Column:
    """Leftmost matches that do not overlap: array of (start, end, found, value, before).

    Positions count code points from 0, end exclusive. ``value`` is the given group of the
    match, ``before`` the text since the previous match. Each search starts where the last one
    ended, so the text is passed over once. None for NULL.
    """
    whole = F.lit(rf"(?s)\G(.*?)({pattern})")

    def located(parts: Column) -> Column:
        lengths = F.transform(parts["match"], lambda match, k: F.char_length(match)
                              + F.char_length(F.get(parts["before"], k)))
        return once(running_totals(lengths), lambda ends: F.transform(parts["match"], lambda match, k: F.struct(
            (F.get(ends, k) - F.char_length(match)).alias("start"), F.get(ends, k).alias("end"),
            match.alias("found"), F.get(parts["value"], k).alias("value"), F.get(parts["before"], k).alias("before"))))

    parts = F.struct(F.regexp_extract_all(text, whole, F.lit(1)).alias("before"),
                     F.regexp_extract_all(text, whole, F.lit(2)).alias("match"),
                     F.regexp_extract_all(text, whole, F.lit(2 + group)).alias("value"))
    spans = "array<struct<start:int,end:int,found:string,value:string,before:string>>"
    return F.when(text.rlike(pattern), once(parts, located)).otherwise(F.array().cast(spans))


def listed(spans: Column, kinds: list[str]) -> Column:
    """The spans (kind, start, end) of these kinds as ``kind:start:end``, joined by commas,
    by start and then in the order of ``kinds``."""
    order = F.create_map(*[part for k, kind in enumerate(kinds) for part in (F.lit(kind), F.lit(k))])
    chosen = F.transform(F.filter(spans, lambda span: span["kind"].isin(kinds)),
                         lambda span: F.struct(span["start"], order[span["kind"]], span["end"], span["kind"]))
    return F.array_join(F.transform(F.sort_array(chosen), lambda span: F.concat_ws(
        ":", span["kind"], span["start"].cast("string"), span["end"].cast("string"))), ",")

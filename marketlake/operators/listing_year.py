"""Full timestamps for year-less listing dates ('May-20 10:31', 'déc.-29 10:00').

Rows are read in file order per scope. A segment starts at each row on page 1 (a NULL
page counts as page 1). Dates take the snapshot year; from the first row of a segment
whose date in that year falls after the end of the snapshot day, that row and the rest
of the segment take the previous year. 29 February takes the latest leap year not
after the snapshot day, for that row only, and does not move its segment.

Scale: a scope, and even one source file, can hold a third of all rows, so no window
spans either. A row has stepped back exactly when the last future-dated row at or before
it (in file order) comes at or after the last page-1 row at or before it. Both are
running maxima of the position (source_file, line_no), which combine across pieces: each
file is cut into chunks of ``CHUNK_LINES`` lines, the running maxima are taken inside
each chunk, and one summary row per chunk carries the maxima of all earlier chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake import SCOPE
from marketlake.functions.dates import ENGLISH_MONTH_ABBREVIATIONS, FRENCH_MONTH_ABBREVIATIONS

_LISTING_DATE = r"^(\\S+)-(\\d{1,2}) (\\d{1,2}):(\\d{2})$"


def _month_case(word: str, names: list[str]) -> str:
    whens = " ".join(f"WHEN {word} = '{n}' THEN {i}" for i, n in enumerate(names, start=1))
    return f"CASE {whens} END"


def _at(year: str) -> str:
    """SQL for the listing time in ``year`` (NULL for an impossible date)."""
    return (f"try_cast(CASE WHEN _hh < 24 AND _mi < 60 THEN format_string('%04d-%02d-%02d %02d:%02d:00', "
            f"{year}, _mo, _dy, _hh, _mi) END AS timestamp_ntz)")


_LEAP = "(({y}) % 4 = 0 AND (({y}) % 100 <> 0 OR ({y}) % 400 = 0))"


# Lines per chunk of the in-file scan: bounds the rows one window partition holds.
CHUNK_LINES = 65536


def infer_listing_year(df: DataFrame, text_col: str = "listing_date", french: Column | None = None,
                       out_col: str = "date_posted", chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Add ``out_col`` (timestamp_ntz). Needs scope, source_file, line_no, page_number."""
    french = french if french is not None else F.col("platform") == "ebay_fr"
    word = f"regexp_extract({text_col}, '{_LISTING_DATE}', 1)"
    parts = df.select(
        "*",
        F.when(french, F.expr(_month_case(word, FRENCH_MONTH_ABBREVIATIONS)))
        .otherwise(F.expr(_month_case(word, ENGLISH_MONTH_ABBREVIATIONS))).alias("_mo"),
        *[F.expr(f"try_cast(regexp_extract({text_col}, '{_LISTING_DATE}', {i}) AS int)").alias(name)
          for i, name in ((2, "_dy"), (3, "_hh"), (4, "_mi"))],
        F.expr("year(snapshot_date)").alias("_y"),
        F.expr("cast(date_add(snapshot_date, 1) AS timestamp_ntz)").alias("_as_of"),  # exclusive end of the day
    )
    parts = parts.select("*", F.expr(f"coalesce({text_col} rlike '{_LISTING_DATE}' AND _mo IS NOT NULL, false)").alias("_ok"))
    parts = parts.select("*", F.expr("_ok AND _mo = 2 AND _dy = 29").alias("_leap_day"))
    rows = parts.select(
        "*",
        F.expr("CAST(coalesce(page_number = 1, page_number IS NULL) AS int)").alias("_p1"),
        F.expr(f"CAST(coalesce(_ok AND NOT _leap_day AND {_at('_y')} >= _as_of, false) AS int)").alias("_fut"),
    )
    # Inside a chunk the file is fixed, so positions there are plain line numbers (hash
    # aggregated); (source_file, line_no) structs are built only for the cross-chunk carry.
    rows = rows.select("*", F.expr("CASE WHEN _p1 = 1 THEN line_no END").alias("_st"),
                       F.expr("CASE WHEN _fut = 1 THEN line_no END").alias("_fp"),
                       F.expr(f"floor(line_no / {chunk_lines})").alias("_chunk"))
    in_chunk = (Window.partitionBy(*SCOPE, "source_file", "_chunk").orderBy("line_no")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.select("*", F.max("_st").over(in_chunk).alias("_st_run"), F.max("_fp").over(in_chunk).alias("_fp_run"))

    # One row per chunk with the latest positions in every earlier chunk of the scope.
    earlier = (Window.partitionBy(*SCOPE).orderBy("source_file", "_chunk")
               .rowsBetween(Window.unboundedPreceding, -1))
    chunks = (rows.groupBy(*SCOPE, "source_file", "_chunk")
              .agg(F.max("_st").alias("_c_st"), F.max("_fp").alias("_c_fp"))
              .select(*SCOPE, "source_file", "_chunk",
                      *[F.expr(f"CASE WHEN {c} IS NOT NULL THEN named_struct('f', source_file, 'l', {c}) END")
                        .alias(c) for c in ("_c_st", "_c_fp")])
              .select(*SCOPE, "source_file", "_chunk", F.max("_c_st").over(earlier).alias("_st_before"),
                      F.max("_c_fp").over(earlier).alias("_fp_before")))

    rows = rows.join(chunks, [*SCOPE, "source_file", "_chunk"], "left")
    # A position inside the row's own chunk is later than any carried one.
    last_start = "CASE WHEN _st_run IS NOT NULL THEN named_struct('f', source_file, 'l', _st_run) ELSE _st_before END"
    last_future = "CASE WHEN _fp_run IS NOT NULL THEN named_struct('f', source_file, 'l', _fp_run) ELSE _fp_before END"
    stepped = (f"CASE WHEN ({last_future}) IS NOT NULL AND (({last_start}) IS NULL "
               f"OR ({last_future}) >= ({last_start})) THEN 1 ELSE 0 END")
    leap_year = (f"try_element_at(filter(transform(sequence(0, 8), k -> _y - k), "
                 f"y -> {_LEAP.format(y='y')} AND {_at('y')} < _as_of), 1)")
    value = F.expr(f"CASE WHEN NOT _ok THEN CAST(NULL AS timestamp_ntz) "
                   f"WHEN _leap_day THEN {_at(leap_year)} ELSE {_at(f'_y - ({stepped})')} END")
    return rows.withColumn(out_col, value).drop("_p1", "_fut", "_st", "_fp", "_chunk", "_st_run", "_fp_run",
                                                "_st_before", "_fp_before", "_mo", "_dy", "_hh", "_mi", "_y",
                                                "_as_of", "_ok", "_leap_day")

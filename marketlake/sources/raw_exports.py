"""Reading CSV exports with their scope from the path and every column by its header name.

Files lie at ``{brand}/{stage}/{platform}/{dd-mm-yyyy}/{file}.csv``. Stage ``raw`` holds the
marketplace exports, ``{platform}-{date}-{brand}_{kind}-NNN.csv``; stage ``hits`` holds the
collector's search hits, ``{brand}-NNN.csv``, and beside them exports that later stages made
from them, whose names end in ``_products.csv`` or ``_products_vendors.csv``.

All files are read in one pass, whatever columns each has and in whatever order. A file that is
read with ``multiLine`` is never split, so its records reach one task in file order: its first
record names the columns of the others, and counting them gives their line numbers. Nothing is
joined or shuffled, and a task holds one batch of records at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.sources.writers import CSV_OPTIONS

KINDS = ("products", "products_vendors", "vendors")
HIT_COLUMNS = ("page_number", "extracted_title", "extracted_urls", "listing_date")
# Columns that a file may have; reading one with more fails.
WIDTH = 100
_PATH = r"([^/]+)/([^/]+)/([^/]+)/(\d{2}-\d{2}-\d{4})/([^/]+)$"


def _by_header(columns: Sequence[str]):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, places, line = None, {}, 0
        for batch in batches:
            runs, start = pc.run_end_encode(batch.column(0)), 0
            for file, stop in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                if file != current:
                    header = [cell[start].as_py() for cell in batch.columns[1:]]
                    if header[WIDTH] is not None:
                        raise ValueError(f"{file} has more than {WIDTH} columns")
                    places = {name.strip("\ufeff"): k for k, name in reversed(list(enumerate(header))) if name is not None}
                    current, line, start = file, 2, start + 1
                count = stop - start
                if count:
                    cells = [batch.column(places[name] + 1).slice(start, count) if name in places
                             else pa.nulls(count, pa.string()) for name in columns]
                    numbers = pa.array(np.arange(line, line + count, dtype=np.int32))
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, count), numbers, *cells],
                                                     ["file", "line_no", *columns])
                line, start = line + count, stop

    return read


def read_exports(spark: SparkSession, files: str, columns: Sequence[str]) -> DataFrame:
    """Every record of the CSV files that the pattern names: platform, brand_slug,
    snapshot_date, source_file, line_no (the header is line 1) and ``columns`` as strings.

    A column that a file lacks is NULL, and so is an empty cell. A byte that is not valid UTF-8
    reads as U+FFFD. Repeated records stay.
    """
    cells = ", ".join(f"_c{k} string" for k in range(WIDTH + 1))
    raw = spark.read.options(**{**CSV_OPTIONS, "header": "false"}).schema(cells).csv(files)
    typed = ", ".join(f"`{name}` string" for name in columns)
    found = raw.select("_metadata.file_path", *raw.columns).mapInArrow(_by_header(columns), f"file string, line_no int, {typed}")
    path = F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B")))

    def part(k: int) -> Column:
        return F.regexp_extract(path, _PATH, k)

    return found.select(part(3).alias("platform"), part(1).alias("brand_slug"),
                        F.to_date(part(4), "dd-MM-yyyy").alias("snapshot_date"),
                        F.regexp_extract(path, _PATH, 0).alias("source_file"), "line_no",
                        *(F.col(f"`{name}`") for name in columns))


def scan_raw_exports(spark: SparkSession, root: str, columns: Sequence[str], platforms: Sequence[str] = (),
                     kinds: Sequence[str] = KINDS) -> DataFrame:
    """The marketplace exports of all brands and snapshots, with their ``kind``: ``products``,
    ``products_vendors`` (offers) or ``vendors``. No platforms mean all."""
    chosen = "{" + ",".join(platforms) + "}" if platforms else "*"
    # The pattern for 'vendors' also finds files of 'products_vendors'; the kind tells them apart.
    files = f"{root.rstrip('/')}/*/raw/{chosen}/*/*_{{{','.join(kinds)}}}-*.csv"
    rows = read_exports(spark, files, columns)
    kind = F.regexp_extract("source_file", r"_(products_vendors|products|vendors)-[^/_]*\.csv$", 1)
    return rows.withColumn("kind", kind).where(kind.isin(*kinds)).select(
        "platform", "brand_slug", "snapshot_date", "kind", "source_file", "line_no", *(F.col(f"`{name}`") for name in columns))


def scan_search_hits(spark: SparkSession, root: str) -> DataFrame:
    """The collector's search hits of all brands and snapshots, and nothing that later stages
    stored beside them: ``position`` counts a file's records from 1."""
    rows = read_exports(spark, f"{root.rstrip('/')}/*/hits/*/*/*[0-9].csv", HIT_COLUMNS)
    return rows.select("platform", "brand_slug", "snapshot_date", "source_file", (F.col("line_no") - 1).alias("position"),
                       F.col("page_number").try_cast("int").alias("page_number"), *HIT_COLUMNS[1:])

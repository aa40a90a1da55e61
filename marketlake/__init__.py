"""marketlake: Spark jobs that turn stored marketplace pages and raw exports into clean
listings and vendors tables.

Layout:
    functions/  Column expressions (prices, dates, URLs, categories, literal maps) and the
                page-field extractor that runs inside Arrow batches.
    operators/  DataFrame-to-DataFrame building blocks (dedup, joins, page tables, ledger).
    plans/      Jobs over whole tables, one function per job, taking (spark, root).
    sources/    Table reads, raw CSV scans and stage/snapshot writers.
    streaming/  Structured Streaming jobs.
"""

SCOPE = ("platform", "brand_slug", "snapshot_date")
FILE_ORDER = ("source_file", "line_no")

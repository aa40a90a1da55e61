"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state exactly.

Each statement lives beside its job as a module constant (``REFERENCE_SQL`` in each
plan module); this module gathers them by job name. Input tables are referenced by
their names.
"""

from __future__ import annotations

from marketlake.plans import catalog, crawl, ebay_listings, ebay_sellers, resale, resale_vendors, shared, shops, vinted

_MODULES = (ebay_listings, ebay_sellers, catalog, shops, resale, resale_vendors, shared, crawl, vinted)


def reference_sql() -> dict[str, str]:
    out: dict[str, str] = {}
    for module in _MODULES:
        out.update(module.REFERENCE_SQL)
    return out

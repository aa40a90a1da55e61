"""Every job with reference SQL returns exactly what the SQL returns, on the regular
tables and on the small copy with NULLs, repeated rows and repeated keys."""

import os

import pytest

from marketlake.plans import catalog, crawl, ebay_listings, ebay_sellers, resale, resale_vendors, shared, shops, vinted
from tests.compare import diff, duck_connection

MODULES = [ebay_listings, ebay_sellers, catalog, shops, resale, resale_vendors, shared, crawl, vinted]
CASES = [(m, name) for m in MODULES for name in m.REFERENCE_SQL]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_matches_reference_sql(spark, data_dir, odd, dataset, module, name):
    root = odd if dataset == "odd" else os.path.join(data_dir, dataset)
    con = duck_connection(root)
    problems = diff(getattr(module, name)(spark, root), con, module.REFERENCE_SQL[name])
    assert not problems, "\n".join(problems)

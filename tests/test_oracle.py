"""Every query that has expected-result SQL beside its code equals that SQL on the
small and the odd data folders (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import os

import pytest

from eventlens.jobs import batch as jobs
from eventlens.jobs import reports
from eventlens.plans import arrivals, ingest, logins, marketing, orders, traffic
from tests.oracle import assert_same, read_sql

MODULES = [arrivals, traffic, marketing, logins, orders, ingest, jobs, reports]
CASES = [
    (m, f[:-4])
    for m in MODULES
    for f in sorted(os.listdir(os.path.dirname(m.__file__)))
    if f.endswith(".sql") and hasattr(m, f[:-4])
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_query_equals_sql(spark, module, name, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    df = getattr(module, name)(spark, data_dir)
    assert_same(df, data_dir, read_sql(module.__file__, name))

"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

import oracle
from complaintlake.plans import queries as q
from complaintlake.plans import reference_sql as ref

# Jobs whose Spark code lives in this library (file-based ones are checked elsewhere).
NAMES = [n for n in ref.REFERENCE_SQL if hasattr(q, n)]


@pytest.fixture(scope="module")
def con(sf001):
    return oracle.duck(sf001)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference(spark, sf001, con, name):
    got, want, extra, missing = oracle.diff(getattr(q, name)(spark, sf001), con, ref.REFERENCE_SQL[name])
    assert not extra and not missing, (name, got, want, extra, missing)

"""Every report with reference SQL gives the same rows in Spark and in DuckDB."""

from __future__ import annotations

import pytest
from conftest import duck, tables_dir
from helpers import normalised

from daybook.plans import catalog
from daybook.plans.oracle import oracle_queries

CASES = sorted(oracle_queries())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def dataset(request):
    base = tables_dir(request.param)
    return base, duck(base)


@pytest.mark.parametrize("name", CASES)
def test_same_rows_as_reference_sql(spark, dataset, name):
    base, con = dataset
    df = getattr(catalog, name)(spark, base)
    result = con.execute(oracle_queries()[name])
    assert df.columns == [c[0] for c in result.description]
    assert normalised(df.collect()) == normalised(result.fetchall())

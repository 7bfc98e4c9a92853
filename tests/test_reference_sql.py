"""Every query with reference SQL returns exactly the rows of that SQL (as multisets)."""

import pytest

from aptfeed.plans import catalog
from aptfeed.plans.reference_sql import ORACLE_SQL
from tests.compare import diff, duckdb_rows, normalized

NAMES = sorted(ORACLE_SQL)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, small_folder, name):
    df = getattr(catalog, "q_" + name)(spark, small_folder)
    rows = [tuple(r) for r in df.collect()]
    cols, expected = duckdb_rows(small_folder, ORACLE_SQL[name])
    assert df.columns == cols
    assert normalized(rows) == normalized(expected), diff(rows, expected)

"""Check that each named query exactly matches the results of its reference SQL, if it has any."""

import sys

import pytest

from crosswake.queries.catalog import discover_queries
from tests.compare import assert_matches_sql, sample_folder

QUERIES = discover_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}


def compare_with_statement(spark, awkward_folder: str, name: str, tables: str) -> int:
    folder = awkward_folder if tables == "awkward" else sample_folder("sf0.001")
    return assert_matches_sql(QUERIES[name](spark, folder), STATEMENTS[name], folder)


@pytest.mark.background.with_args(compare_with_statement)
@pytest.mark.parametrize("tables", ["awkward", "sample"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(request, background_work, name, tables):
    rows_compared = background_work[request.node].result()
    assert rows_compared > 0

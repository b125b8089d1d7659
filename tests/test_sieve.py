"""Tests that the sieve prefilter loses no rows and has no false negatives, even when saturated."""

import pytest

from crosswake.operators import sieve
from tests.compare import assert_same_rows, rows_of

KEYS = ["number", "name"]


@pytest.mark.parametrize(
    ("words", "most_candidates"), [(sieve.WORDS, 110), (4, 1500), (1, 2000)]
)
def test_prefilter_keeps_all_matches_and_exact_filter_removes_false_positives(
    spark, monkeypatch, words, most_candidates
):
    monkeypatch.setattr(sieve, "WORDS", words)
    columns = (
        "id",
        "nullif(id % 1000, 0) AS number",
        "if(id % 40 = 0, NULL, 'x') AS name",
    )
    df = spark.range(2000).selectExpr(*columns)
    lookup_df = df.filter("id % 20 = 0")
    candidates = rows_of(sieve.candidates(df, lookup_df, KEYS))
    assert len(candidates) <= most_candidates
    assert_same_rows(
        candidates + rows_of(sieve.filter_non_candidates(df, lookup_df, KEYS)), df
    )
    assert_same_rows(sieve.filter_matching_keys(df, lookup_df, KEYS), lookup_df)

import pytest

from crosswake.llm import queries
from crosswake.llm.boilerplate import (
    BoilerplateRule,
    find_boilerplate_lines,
    boilerplate_report,
    remove_boilerplate,
)
from tests.compare import assert_matches_sql, assert_same_rows, sample_folder
from tests.llm.corpus import assert_keeps_columns, make_documents_df

LONG_TEXT = "\n".join(f"line {number}" for number in range(30_000))
# Pairs of input row and expected text at a threshold of three sites.
CASES = [
    ((1, "Accept cookies\nfirst\n\nTwo sites", "a"), "first\n\nTwo sites"),
    (
        (2, "second\n  Accept cookies\r\nTwo sites\n\nAccept cookies", "b"),
        "second\nTwo sites\n",
    ),
    ((3, "Accept cookies", "c"), ""),
    ((3, "Accept cookies", "c"), ""),
    ((3, "accept cookies\n\n", "c"), "accept cookies\n\n"),
    ((None, "Two sites\nAccept cookies", None), "Two sites"),
    ((5, None, "d"), None),
    ((6, "", "e"), ""),
    ((7, LONG_TEXT.replace("\n", "\nAccept cookies\n"), "a"), LONG_TEXT),
    *(((doc_id, "Own footer", "a"), "Own footer") for doc_id in range(10, 40)),
]


def make_pages_df(spark, rows):
    return make_documents_df(spark, rows, ", source string")


@pytest.mark.parametrize("max_broadcast_lines", [100, 0])
def test_removes_only_lines_meeting_site_threshold_with_broadcast_or_join(
    scattered, max_broadcast_lines
):
    pages_df = make_pages_df(scattered, [row for row, _ in CASES])
    cleaned_df = remove_boilerplate(
        pages_df, BoilerplateRule(3, max_broadcast_lines=max_broadcast_lines)
    )
    assert_same_rows(
        cleaned_df.select("doc_id", "text"),
        [(row[0], expected) for row, expected in CASES],
    )
    assert_keeps_columns(cleaned_df, pages_df)


def test_estimates_near_the_threshold_are_replaced_by_exact_counts(scattered):
    site_counts = [100, *range(1990, 2010), 5000]
    rows = [
        (n, "\n".join(f"on {s}" for s in site_counts if n < s), f"site{n}")
        for n in range(5000)
    ]
    lines = find_boilerplate_lines(
        make_pages_df(scattered, rows), BoilerplateRule(2000)
    ).collect()
    assert sorted(row.n_sites for row in lines if row.is_exact) == list(
        range(2000, 2010)
    )
    assert [row.n_sites for row in lines if not row.is_exact] == [
        pytest.approx(5000, rel=0.15)
    ]


def test_count_copies_once_counts_mirrored_pages_as_one_site(spark):
    rows = [(n, "Article\nShare", f"mirror{n}") for n in range(9)]
    rows += [(n, f"Post {n}\nShare", f"blog{n}") for n in (10, 11)]
    report_df = boilerplate_report(
        make_pages_df(spark, rows), BoilerplateRule(3, count_copies_once=True)
    )
    expected = [(2, 1, "Article"), (2, 1, "Post 10"), (2, 1, "Post 11")]
    assert_same_rows(report_df.drop("doc_id").distinct(), expected)


def test_empty_table_and_no_boilerplate(spark):
    assert boilerplate_report(make_pages_df(spark, [])).collect() == []
    report_df = boilerplate_report(
        make_pages_df(spark, [(1, None, None), (2, "x", "a")])
    )
    assert_same_rows(report_df, [(1, 0, 0, None), (2, 1, 0, "x")])


def test_query_matches_reference_sql(spark):
    folder = sample_folder("sf0.01")
    result_df = queries.cross_site_boilerplate(spark, folder)
    assert_matches_sql(result_df, queries.CROSS_SITE_BOILERPLATE_SQL, folder)
    assert not result_df.filter("n_removed > 0").isEmpty()

"""Tests for the physical plan properties that determine whether a job scales."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame

from crosswake.domain import GOLDEN
from crosswake.functions.calendar import week_label
from crosswake.operators import marts, weekly
from crosswake.operators.bars import price_bars
from crosswake.operators.daily import build_daily_rows
from crosswake.operators.frames import broadcast_if_small
from crosswake.operators.weekly import collect_signal_lists
from crosswake.periods import ALL_DAYS, Days
from crosswake.plans import daily
from crosswake.queries.catalog import discover_queries
from crosswake.sources import tables
from tests.builders import runs_no_job
from tests.compare import get_query_plan

QUERIES = discover_queries()
WEEK_LABEL = date(2024, 1, 29)


def find_plan_line(df: DataFrame, label: str) -> str:
    (line,) = re.findall(rf"^{label}: .*", get_query_plan(df), re.MULTILINE)
    return line


def test_daily_load_pushes_down_date_filter(awkward_inputs):
    daily_df = build_daily_rows(
        awkward_inputs.read(tables.raw("vol")), Days.one(date(2024, 1, 28))
    )
    pushed_filters = find_plan_line(daily_df, "PushedFilters")
    assert "GreaterThanOrEqual(created_time,2024-01-28T00:00)" in pushed_filters
    assert "LessThan(created_time,2024-01-29T00:00)" in pushed_filters


def test_rollup_scans_one_table_with_partition_and_column_pruning(
    awkward_inputs, warehouse
):
    daily.load_days(awkward_inputs.raw(), warehouse, ALL_DAYS)
    labelled_df = weekly.assign_week_labels(
        daily.read_daily_signals(warehouse), Days.one(WEEK_LABEL)
    )
    lists_df = weekly.collect_signal_lists(
        labelled_df.where(f"signal_type = '{GOLDEN}'")
    )
    assert "2024-01-29" in find_plan_line(lists_df, "PartitionFilters")
    assert "goldencross" in find_plan_line(lists_df, "PushedFilters")
    assert find_plan_line(lists_df, "ReadSchema").count(",") == 4


def test_building_bars_and_weekly_lists_triggers_no_jobs(spark, awkward_inputs):
    ticks_df = awkward_inputs.ticks()
    labelled_df = awkward_inputs.signals().withColumn(
        "std_dt", week_label("created_time")
    )
    with runs_no_job(spark):
        scan_counts = [
            get_query_plan(df).count(") Scan")
            for df in (price_bars(ticks_df), collect_signal_lists(labelled_df))
        ]
    assert scan_counts == [1, 3]


def test_state_history_does_not_rescan_source_tables(spark, awkward_folder):
    assert "Scan parquet" not in get_query_plan(
        QUERIES["state_history"](spark, awkward_folder)
    )


def test_broadcasts_only_small_headers_and_never_details(awkward_inputs):
    headers_df, details_df = map(
        awkward_inputs.read, (tables.WEEK_HEADERS, tables.WEEK_DAY_DETAILS)
    )
    assert "BuildLeft" in get_query_plan(
        marts.day_mart(broadcast_if_small(headers_df), details_df)
    )
    assert "Broadcast" not in get_query_plan(
        marts.day_mart(broadcast_if_small(headers_df, 1000), details_df)
    )


def test_top_coins_apply_partial_limit_before_ranking_shuffle(spark, awkward_folder):
    assert ", 10, Partial" in get_query_plan(
        QUERIES["weekly_top_coins"](spark, awkward_folder)
    )


@pytest.mark.parametrize(
    ("name", "most_shuffles"),
    {
        "enrich_calendar": 0,
        "explode_signal_times": 0,
        "latest_signal": 1,
        "join_week_lists": 1,
        "price_bars": 2,
        "header_detail_audit": 1,
        "approx_heavy_coins": 1,
        "approx_arrival_delays": 1,
        "detect_cross": 2,
        "detect_volume": 2,
        "detect_pumping": 2,
        "multi_period_bars": 2,
        "cross_parameter_sweep": 2,
        "signal_bursts": 2,
        "coin_state_changes": 2,
        "week_over_week_change": 2,
    }.items(),
)
def test_shuffle_count_does_not_regress(spark, awkward_folder, name, most_shuffles):
    plan = get_query_plan(QUERIES[name](spark, awkward_folder))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) <= most_shuffles


@pytest.mark.parametrize(
    "name",
    [
        "state_history",
        "join_golden_pump",
        "load_run_audit",
        "market_breadth_daily",
        "golden_to_first_pump",
        "volume_before_pump",
        "signal_funnel",
        "signal_forward_returns",
        "detect_ema_cross",
        "co_pumping_pairs",
    ],
)
def test_plans_use_only_equi_joins_and_no_python_udfs(spark, awkward_folder, name):
    plan = get_query_plan(QUERIES[name](spark, awkward_folder))
    assert not re.search("CartesianProduct|NestedLoop|Python|InPandas|InArrow", plan)


@pytest.mark.parametrize(
    ("name", "place"),
    {
        "sort_by_cross_time": lambda row: row.dead_cross_time,
        "sort_by_list": lambda row: row.signal_time_list,
        "sort_mart": lambda row: (
            -row.std_dt.toordinal(),
            row.kor_nm,
            str(row.signal_time or ""),
        ),
    }.items(),
)
def test_sort_queries_return_ordered_rows(spark, awkward_folder, name, place):
    sort_keys = [place(row) for row in QUERIES[name](spark, awkward_folder).collect()]
    assert sort_keys == sorted(sort_keys)

"""Data skew tests: a hot key (a coin or id with a third of all rows) is split across tasks."""

from collections import Counter
from functools import partial
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_date,
    explode,
    lit,
    sequence,
    spark_partition_id,
)

from crosswake.analytics import identity, sequences
from crosswake.domain import COIN, DEAD, GOLDEN, PUBLISHED_COIN
from crosswake.operators import bars, marts, timeline
from crosswake.periods import ALL_DAYS
from crosswake.plans import daily, publish, weekly
from crosswake.sources.scratch import materialize
from tests.builders import LOADED_AT, list_data_files, session_settings
from tests.compare import get_query_plan

ROWS = 60_000
SKEWED_KEY_EXPR = "if(id % 3 = 0, 'hot', string(id % 5000))"
TIME_EXPR = "TIMESTAMP_NTZ '2024-01-01 00:00:00' + INTERVAL 1 MINUTE * id"


@pytest.fixture(autouse=True)
def small_data_counts_as_large(spark):
    """Lower Spark's size thresholds without forcing skew join optimization."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.shuffle.partitions": "48",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def carried_rows(spark, small_data_counts_as_large, monkeypatch):
    """Enable size-based AQE coalescing and yield a getter for segment carry-over DataFrames."""
    monkeypatch.setattr(
        timeline, "union_all", union_spy := Mock(wraps=timeline.union_all)
    )
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m",
    }
    with session_settings(spark, settings):
        yield lambda: [call.args[0][1] for call in union_spy.call_args_list]


@pytest.fixture
def too_few_partitions(spark, small_data_counts_as_large, monkeypatch):
    """Use two shuffle partitions and lower ROWS_PER_TASK so the data needs twenty tasks."""
    monkeypatch.setattr(timeline, "ROWS_PER_TASK", ROWS // 20)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def make_skewed_df(spark, *exprs: str) -> DataFrame:
    return spark.range(ROWS, numPartitions=8).selectExpr(*exprs)


def largest_task_share(rows: DataFrame) -> float:
    partition_sizes = [
        n for _, n in rows.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_trades_of_skewed_bar_are_split_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(bars, "_condense", aggregate_spy := Mock(wraps=bars._condense))
    coin_exprs = [f"{SKEWED_KEY_EXPR} AS {name}" for name in COIN]
    noon = "TIMESTAMP_NTZ '2024-01-01 12:00'"
    bars.price_bars(
        make_skewed_df(
            spark, "id tick_id", *coin_exprs, f"{noon} tick_time", "1 price", "1 volume"
        )
    )
    partial_bars_df = aggregate_spy(*aggregate_spy.call_args.args)
    assert (
        largest_task_share(
            partial_bars_df.select(explode(sequence(lit(1), "tick_count")))
        )
        < 0.1
    )


def test_skewed_bar_is_stored_by_multiple_tasks_and_deduplicates_trades(spark):
    coin_exprs = [f"'hot' AS {name}" for name in COIN]
    noon = "TIMESTAMP_NTZ '2024-01-01 12:00'"
    duplicate_id_expr = f"id % {ROWS // 2} * 1000 AS tick_id"
    ticks_df = make_skewed_df(
        spark,
        duplicate_id_expr,
        *coin_exprs,
        f"{noon} tick_time",
        "1 price",
        "1 volume",
    )
    partial_bars_df = bars.build_partial_bars_by_day(ticks_df)
    assert (
        largest_task_share(
            partial_bars_df.select(explode(sequence(lit(1), "tick_count")))
        )
        < 0.1
    )
    assert (
        bars.merge_partial_bars(partial_bars_df).collect()
        == bars.build_partial_bars(ticks_df).collect()
    )


def test_small_bars_are_preaggregated_before_second_shuffle(spark, monkeypatch):
    monkeypatch.setattr(bars, "_condense", aggregate_spy := Mock(wraps=bars._condense))
    coin_exprs = [f"'A' AS {name}" for name in COIN]
    ticks_df = make_skewed_df(
        spark,
        "id tick_id",
        *coin_exprs,
        f"{TIME_EXPR} tick_time",
        "1 price",
        "1 volume",
    )
    n_bars = bars.price_bars(ticks_df).count()
    assert (
        n_bars == ROWS / 10
        and aggregate_spy(*aggregate_spy.call_args.args).count() < 1.05 * n_bars
    )


def test_hot_key_timeline_is_split_across_tasks(spark):
    events_df = make_skewed_df(spark, f"{SKEWED_KEY_EXPR} AS key", f"{TIME_EXPR} AS t")
    result = timeline.with_window_lookups(
        events_df, ["key"], ["t"], {"before": timeline.WindowLookup("t")}
    )
    assert largest_task_share(result.filter("before IS NOT NULL")) < 0.1


def test_regime_sort_keeps_parallelism_on_compressible_data(spark, carried_rows):
    coin_exprs = [f"string(id % 500) AS {name}" for name in COIN]
    type_expr = f"if(id % 1000 < 500, '{GOLDEN}', '{DEAD}') AS signal_type"
    regimes_df = sequences.build_regimes(
        make_skewed_df(spark, *coin_exprs, type_expr, f"{TIME_EXPR} AS created_time")
    )
    assert regimes_df.count() == ROWS and carried_rows()
    for df in (*carried_rows(), regimes_df.filter("end_time IS NOT NULL")):
        assert largest_task_share(df) < 0.1


def test_name_history_sort_keeps_parallelism_on_compressible_data(spark, carried_rows):
    name_exprs = [
        f"string(id div {ROWS // 2}) AS {name}" for name in identity.NAME_COLUMNS
    ]
    raw_df = make_skewed_df(
        spark,
        "string(id % 500) AS coin_code",
        *name_exprs,
        f"{TIME_EXPR} AS created_time",
    )
    history_df = identity.build_name_history(raw_df)
    version_counts = Counter(
        map(tuple, history_df.select("version", "signal_count").collect())
    )
    assert version_counts == {(1, 60): 500, (2, 60): 500} and carried_rows()
    for df in (*carried_rows(), history_df.filter("valid_to IS NOT NULL")):
        assert largest_task_share(df) < 0.1


@pytest.mark.usefixtures("too_few_partitions")
def test_name_history_parallelism_scales_with_row_count_at_every_stage(
    spark, carried_rows
):
    name_exprs = [f"string(id div 500) AS {name}" for name in identity.NAME_COLUMNS]
    raw_df = make_skewed_df(
        spark,
        "string(id % 500) AS coin_code",
        *name_exprs,
        f"{TIME_EXPR} AS created_time",
    )
    history_df = identity.build_name_history(raw_df)
    version_counts = Counter(
        map(tuple, history_df.select("version", "signal_count").collect())
    )
    assert (
        version_counts == {(version, 1): 500 for version in range(1, 121)}
        and carried_rows()
    )
    for df in (*carried_rows(), history_df.filter("valid_to IS NOT NULL")):
        assert largest_task_share(df) < 0.1
        assert "ENSURE_REQUIREMENTS" not in get_query_plan(df)


@pytest.mark.usefixtures("too_few_partitions")
def test_regime_and_as_of_join_parallelism_scales_with_row_count(spark, carried_rows):
    coin_exprs = [f"string(id % 500) AS {name}" for name in COIN]
    type_expr = f"if(id % 1000 < 500, '{GOLDEN}', '{DEAD}') AS signal_type"
    signals_df = make_skewed_df(
        spark, "id AS doc_id", *coin_exprs, type_expr, f"{TIME_EXPR} AS created_time"
    )
    sequences.build_regimes(signals_df)
    sequences.first_pump_after_golden(signals_df)
    carry_over_dfs = [df for df in carried_rows() if "_segment" in df.columns]
    assert (
        len(carry_over_dfs) == 3 and max(map(largest_task_share, carry_over_dfs)) < 0.1
    )


def test_many_identical_names_are_counted_by_multiple_tasks(spark, monkeypatch):
    monkeypatch.setattr(
        timeline, "_in_segments", segment_spy := Mock(wraps=timeline._in_segments)
    )
    coin_exprs = [f"'hot' AS {name}" for name in COIN]
    noon = "TIMESTAMP_NTZ '2024-01-01 12:00'"
    (row,) = identity.build_name_history(
        make_skewed_df(spark, *coin_exprs, f"{noon} AS created_time")
    ).collect()
    assert (row.version, row.valid_to, row.signal_count) == (1, None, ROWS)
    partial_counts_df = segment_spy.call_args_list[0].args[0]
    assert (
        largest_task_share(
            partial_counts_df.select(explode(sequence(lit(1), "signal_count")))
        )
        < 0.3
    )


def test_as_of_probes_with_same_timestamp_are_split_across_tasks(spark):
    skewed_time_expr = (
        f"if(id % 3 = 0, TIMESTAMP_NTZ '2024-01-20 00:00:00', {TIME_EXPR}) AS t"
    )
    probes_df = make_skewed_df(
        spark, "id", f"{SKEWED_KEY_EXPR} AS key", skewed_time_expr
    )
    events_df = make_skewed_df(
        spark, f"{SKEWED_KEY_EXPR} AS key", f"{TIME_EXPR} AS t", "id AS value"
    )
    result = timeline.join_as_of(
        probes_df, events_df, ["key"], "t", {"found": F.max("value")}
    )
    assert largest_task_share(result.filter("coalesce(found, id) >= 0")) < 0.1


def test_details_of_skewed_join_key_are_split_across_tasks(spark):
    details_df = make_skewed_df(
        spark,
        f"{SKEWED_KEY_EXPR} AS id",
        "'WEEK_VOL' AS table_header",
        f"{TIME_EXPR} AS signal_time",
    )
    header_columns = {
        "std_dt": current_date(),
        **dict.fromkeys(PUBLISHED_COIN, col("id")),
    }
    headers_df = materialize(
        details_df.drop("signal_time").distinct().withColumns(header_columns)
    )
    mart_df = marts.time_mart(headers_df, details_df)
    assert largest_task_share(mart_df.filter("signal_dt <> coin_cd")) < 0.1


def test_only_large_date_partitions_are_written_by_multiple_tasks(spark, warehouse):
    day_expr = (
        "if(id % 1000 = 0, TIMESTAMP_NTZ '2024-01-01', TIMESTAMP_NTZ '2024-01-02')"
    )
    raw_df = make_skewed_df(
        spark, f"{day_expr} + INTERVAL 1 SECOND * id AS created_time"
    )
    daily.load_days({"vol": raw_df}, warehouse, ALL_DAYS)
    partition_dirs = [path.parent.name for path in list_data_files(warehouse)]
    assert (
        partition_dirs.count("std_dt=2024-01-01") == 1
        and partition_dirs.count("std_dt=2024-01-02") > 4
    )


def test_details_of_large_record_are_written_by_multiple_tasks(spark, warehouse):
    coin_exprs = [f"'hot' AS {name}" for name in COIN]
    created_time_expr = (
        "TIMESTAMP_NTZ '2024-01-01' + INTERVAL 1 SECOND * id AS created_time"
    )
    daily.load_days(
        {"vol": make_skewed_df(spark, *coin_exprs, created_time_expr)},
        warehouse,
        ALL_DAYS,
    )
    weekly.roll_up_weeks(warehouse, ALL_DAYS, LOADED_AT)
    publish_from_records = partial(
        publish.publish, weekly.read_weekly_records(warehouse)
    )
    for job in (publish_from_records, publish.publish_from_days):
        job(warehouse)
        file_counts = Counter(path.parts[0] for path in list_data_files(warehouse))
        assert (
            file_counts["WEEK_VOL_TIME_DTL"] > 3 and file_counts["WEEK_SIGNAL_TIME"] > 3
        )

"""Data quality audits for feeds, loads and published tables."""

from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_prepend,
    col,
    count,
    count_if,
    desc,
    map_entries,
    posexplode_outer,
    row_number,
    transform_values,
    when,
)

from crosswake.domain import COIN
from crosswake.functions.calendar import date_of, to_local, weekday_of
from crosswake.functions.clock import period_number, period_start
from crosswake.functions.keys import coin_is_complete
from crosswake.operators.frames import (
    join_null_safe,
    get_shuffle_partitions,
    union_with_label,
)
from crosswake.operators.lines import with_json_fields
from crosswake.operators.marts import DETAIL_KEY
from crosswake.operators.signals import has_known_type
from crosswake.operators.timeline import WindowLookup, with_window_lookups
from crosswake.sources.scratch import materialize

QUALITY_FLAGS = ("null_time", "incomplete_coin", "bad_type")


def add_quality_flags(raw_rows: DataFrame) -> DataFrame:
    """Flag late arrivals and validation failures that exclude a row from daily or weekly tables."""
    conditions = (col("created_time").isNull(), ~coin_is_complete(), ~has_known_type())
    return raw_rows.withColumns(
        {
            **dict(zip(QUALITY_FLAGS, conditions)),
            "faults": array_compact(array(*map(when, conditions, QUALITY_FLAGS))),
            "rejected": reduce(or_, conditions),
            "late": date_of("received_time") > date_of("created_time"),
            "received_dt": date_of("received_time"),
        }
    )


def quality_report(flagged_rows: DataFrame) -> DataFrame:
    """Count the flags from `add_quality_flags` per kind and received date."""
    flags = (*QUALITY_FLAGS, "rejected", "late")
    return flagged_rows.groupBy("kind", "received_dt").agg(
        count("*").alias("row_count"), *(count_if(flag).alias(flag) for flag in flags)
    )


def load_audit(raw_rows: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Count rows stored, missed and duplicated per day by append-only loads at the logged times.

    A later run sees every row an earlier run saw. Missed rows are therefore those not visible to
    the largest run, and duplicated rows are those visible to the second largest.
    """
    load_keys = ["kind", "std_dt"]
    successful_runs = load_runs.filter(
        "run_state = 'success' AND start_time IS NOT NULL"
    ).select(
        "kind",
        date_of(to_local("interval_start")).alias("std_dt"),
        "run_id",
        to_local("start_time").alias("started"),
    )
    counts_per_run = (
        raw_rows.filter("created_time IS NOT NULL")
        .withColumn("std_dt", date_of("created_time"))
        .join(successful_runs, load_keys, "left")
        .groupBy(*load_keys, "run_id")
        .agg(
            count("*").alias("raw_rows"),
            count_if(col("received_time") <= col("started")).alias("seen"),
        )
        .withColumn(
            "place",
            row_number().over(Window.partitionBy(*load_keys).orderBy(desc("seen"))),
        )
    )
    return counts_per_run.groupBy(*load_keys).agg(
        F.max("raw_rows").alias("raw_rows"),
        count("run_id").alias("good_runs"),
        F.sum("seen").alias("stored_rows"),
        (F.max("raw_rows") - F.max("seen")).alias("missed_rows"),
        F.max(when(col("place") == 2, col("seen")).otherwise(0)).alias("doubled_rows"),
    )


def publish_audit(
    headers: DataFrame, time_details: DataFrame, day_details: DataFrame
) -> DataFrame:
    """Find published records with header/detail mismatches, using one aggregation and no join."""
    weekday_by_time = weekday_of("signal_time").alias("signal_day")
    tables = {
        "header_rows": headers.select(*DETAIL_KEY),
        "time_rows": time_details.select(*DETAIL_KEY, weekday_by_time),
        "day_rows": day_details.select(*DETAIL_KEY, "signal_day"),
    }
    sign = when(col("part") == "time_rows", 1).when(col("part") == "day_rows", -1)
    # When totals match, a weekday outside 0-6 causes a nonzero sum for one of these values.
    weekday_mismatches = [
        F.sum(when(col("signal_day").eqNullSafe(weekday), sign)) != 0
        for weekday in (*range(7), None)
    ]
    header_rows, time_rows, day_rows = map(col, tables)
    failure_reason = (
        when(header_rows == 0, "no_header")
        .when(header_rows > 1, "repeated_header")
        .when((time_rows == 0) | (day_rows == 0), "missing_details")
        .when(time_rows != day_rows, "count_mismatch")
        .when(col("unbalanced"), "weekday_mismatch")
    )
    return (
        union_with_label(tables, "part")
        .groupBy(*DETAIL_KEY)
        .agg(
            *(count_if(col("part") == label).alias(label) for label in tables),
            reduce(or_, weekday_mismatches).alias("unbalanced"),
        )
        .select(*DETAIL_KEY, failure_reason.alias("fault"), *tables)
        .filter("fault IS NOT NULL")
    )


def find_outages(raw_rows: DataFrame, min_missed_runs: int = 3) -> DataFrame:
    """Find gaps of at least `min_missed_runs` empty slots between two non-empty slots.

    The market-wide timeline has no partition key. It is split into four-week segments, so the
    single-task step processes at most thirteen segment summaries per year.
    """
    active_slots = (
        raw_rows.filter("created_time IS NOT NULL")
        .groupBy(period_number("created_time").alias("slot"))
        .agg(count("*").alias("rows_before"))
        .withColumn("slot_start", period_start("slot"))
    )
    lookups = {
        "next_slot": WindowLookup("slot", ahead=True),
        "rows_after": WindowLookup("rows_before", ahead=True),
    }
    num_tasks = get_shuffle_partitions(active_slots)
    return (
        with_window_lookups(
            active_slots,
            [],
            ["slot_start"],
            lookups,
            segment=timedelta(weeks=4),
            tasks=num_tasks,
        )
        .select(
            period_start(col("slot") + 1).alias("outage_start"),
            period_start("next_slot").alias("outage_end"),
            (col("next_slot") - col("slot") - 1).alias("missed_runs"),
            "rows_before",
            "rows_after",
        )
        .filter(col("missed_runs") >= min_missed_runs)
    )


def profile_json_fields(lines: DataFrame) -> DataFrame:
    """Profile top-level JSON fields per kind: type, frequency, and first and last seen times."""
    field_types = map_entries(transform_values("fields", lambda _, value: value.type))
    # Prepend a null entry to count total lines, so the JSON bodies are parsed only once.
    entries = array_prepend(field_types, None)
    counts = materialize(
        with_json_fields(lines)
        .select(
            "kind", "received_time", posexplode_outer(entries).alias("place", "entry")
        )
        .filter("place IS NOT NULL")
        .groupBy(
            "kind",
            col("entry.key").alias("field_name"),
            col("entry.value").alias("json_type"),
        )
        .agg(
            count("*").alias("line_count"),
            F.min("received_time").alias("first_seen"),
            F.max("received_time").alias("last_seen"),
        )
    )
    totals = counts.filter("field_name IS NULL").select(
        "kind", col("line_count").alias("total")
    )
    return (
        join_null_safe(counts.filter("field_name IS NOT NULL"), totals, ["kind"])
        .withColumn("share", col("line_count") / col("total"))
        .drop("total")
    )


def screener_agreement(recorded: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Compute the agreement rate of two screeners per type and day, matching on coin and slot."""
    columns = ["signal_type", *COIN, "created_time"]
    sides = {
        "recorded": recorded.select(*columns),
        "recomputed": recomputed.select(*columns),
    }
    matched_count = count_if(col("recorded") & col("recomputed"))
    return (
        union_with_label(sides, "side")
        .groupBy("signal_type", *COIN, period_number("created_time").alias("slot"))
        .agg(*(F.max(col("side") == side).alias(side) for side in sides))
        .groupBy("signal_type", date_of(period_start("slot")).alias("std_dt"))
        .agg(
            *(count_if(side).alias(side) for side in sides),
            matched_count.alias("matched"),
            (matched_count / count("*")).alias("agreement"),
        )
    )

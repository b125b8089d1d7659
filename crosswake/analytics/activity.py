"""Signal activity reports by coin and time period."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_count,
    bit_or,
    call_function,
    col,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    floor,
    format_string,
    greatest,
    hour,
    inline,
    lag,
    lead,
    lit,
    minute,
    struct,
    trunc,
    when,
)

from crosswake.domain import COIN, PUBLISHED_COIN
from crosswake.functions.calendar import date_of, week_label, week_monday, weekday_of
from crosswake.functions.keys import coin_is_complete, translate_type
from crosswake.operators.marts import DETAIL_KEY, join_details

WEEKDAYS = ("sun", "mon", "tue", "wed", "thu", "fri", "sat")


def weekday_profile(headers: DataFrame, day_details: DataFrame) -> DataFrame:
    """Count published signals by weekday for each signal type and coin."""
    weekday = col("signal_day")
    counts_per_record = (
        day_details.filter(weekday.between(0, 6))
        .groupBy(*DETAIL_KEY)
        .agg(*(count_if(weekday == n).alias(name) for n, name in enumerate(WEEKDAYS)))
    )
    unique_headers = headers.select(*DETAIL_KEY, "std_dt", *PUBLISHED_COIN).distinct()
    busiest_day = array_position(array(*WEEKDAYS), greatest(*WEEKDAYS)) - 1
    return (
        join_details(unique_headers, counts_per_record)
        .groupBy("table_header", *PUBLISHED_COIN)
        .agg(
            *(F.sum(day).alias(day) for day in WEEKDAYS),
            count_distinct("std_dt").alias("active_weeks"),
        )
        .select(
            translate_type("table_header", "signal_type"),
            *PUBLISHED_COIN,
            *WEEKDAYS,
            busiest_day.cast("int").alias("busiest_day"),
            "active_weeks",
        )
    )


def time_of_day_profile(signals: DataFrame) -> DataFrame:
    """Count signals and distinct coins per type for each of the week's 1,008 screener runs."""
    run_keys = ["signal_type", "std_day", "hour", "tens"]
    type_total = F.sum("signal_count").over(Window.partitionBy("signal_type"))
    return (
        signals.filter(coin_is_complete())
        .withColumns(
            {
                "std_day": weekday_of("created_time"),
                "hour": hour("created_time"),
                "tens": floor(minute("created_time") / 10),
            }
        )
        .groupBy(*run_keys)
        .agg(
            F.count("*").alias("signal_count"),
            count_distinct(*COIN).alias("coin_count"),
        )
        .select(
            "signal_type",
            "std_day",
            format_string("%02d:%d0", "hour", "tens").alias("run_time"),
            "signal_count",
            "coin_count",
            (col("signal_count") / type_total).alias("share"),
        )
    )


def weekly_counts(signals: DataFrame) -> DataFrame:
    """Count signals and active days per type, week and coin, excluding incomplete coin keys."""
    day_bit = call_function("shiftleft", lit(1), weekday_of("created_time"))
    return (
        signals.filter(coin_is_complete())
        .groupBy("signal_type", week_label("created_time").alias("std_dt"), *COIN)
        .agg(
            F.count("*").alias("signal_count"),
            bit_count(bit_or(day_bit)).cast("long").alias("active_days"),
        )
    )


def top_coins(signals: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top coins by signal count per type and week. Ties share a rank and are all kept.

    Rank is the only window function, which lets Spark apply the top-N limit within each task
    before the shuffle. Totals are computed in a separate aggregation for that reason.
    """
    week_keys = ["signal_type", "std_dt"]
    counts = weekly_counts(signals)
    totals = counts.groupBy(*week_keys).agg(F.sum("signal_count").alias("total"))
    rank = F.rank().over(Window.partitionBy(*week_keys).orderBy(desc("signal_count")))
    return (
        counts.withColumn("coin_rank", rank)
        .filter(col("coin_rank") <= top_n)
        .join(totals, week_keys)
        .select(
            *week_keys,
            *COIN,
            col("coin_rank").cast("long"),
            "signal_count",
            "active_days",
            (col("signal_count") / col("total")).alias("share"),
        )
    )


def week_over_week(signals: DataFrame, last_week: date) -> DataFrame:
    """Compute each coin's week-over-week signal trend and its streak of active weeks."""
    week_window = Window.partitionBy("signal_type", *COIN).orderBy("std_dt")
    week = col("std_dt")
    count = col("signal_count")
    prev_count = col("previous_count")
    is_consecutive = lag(week).over(week_window) == week - 7
    streak_start = F.max(when(prev_count == 0, week)).over(week_window)
    active_weeks = (
        weekly_counts(signals)
        .withColumns(
            {
                "previous_count": when(
                    is_consecutive, lag(count).over(week_window)
                ).otherwise(0),
                "goes_on": lead(week).over(week_window).eqNullSafe(week + 7),
            }
        )
        .withColumn("streak_weeks", floor(datediff(week, streak_start) / 7) + 1)
    )

    # The last week of a streak also emits a zero-count row for the inactive week that follows.
    is_inactive = col("weeks_later") == 1
    trend = (
        when(prev_count == 0, "new")
        .when(count == 0, "gone")
        .when(count > prev_count, "up")
        .when(count < prev_count, "down")
        .otherwise("flat")
    )
    return (
        active_weeks.withColumn("weeks_later", explode(lit([0, 1])))
        .filter(~(is_inactive & col("goes_on")))
        .withColumns(
            {
                "std_dt": week + 7 * col("weeks_later"),
                "signal_count": when(is_inactive, 0).otherwise(count),
                "previous_count": when(is_inactive, count).otherwise(prev_count),
                "streak_weeks": when(is_inactive, 0).otherwise(col("streak_weeks")),
            }
        )
        .filter(week <= last_week)
        .select(
            "signal_type",
            week,
            *COIN,
            count,
            prev_count,
            trend.alias("trend"),
            "streak_weeks",
        )
    )


def calendar_totals(signals: DataFrame) -> DataFrame:
    """Roll up signal counts and exact distinct coin counts by day, week, month and grand total.

    Each grain is reported per signal type and across all types.
    """
    period_starts = {
        "day": col("day"),
        "week": week_monday("day"),
        "month": trunc("day", "month"),
        "total": lit(None).cast("date"),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    group_keys = ["grain", "period_start", "signal_type"]
    return (
        signals.groupBy("signal_type", *COIN, date_of("created_time").alias("day"))
        .count()
        .select("*", inline(array(*periods)))
        .withColumn("signal_type", explode(array("signal_type", lit("all"))))
        .groupBy(*group_keys, *COIN)
        .agg(F.sum("count").alias("count"))
        .groupBy(*group_keys)
        .agg(F.sum("count").alias("signal_count"), F.count("*").alias("coin_count"))
    )

"""Test calendar fields, timestamp arithmetic and scheduler periods against Python's datetime."""

from datetime import date, datetime, timedelta, timezone

import pytest
from hypothesis import given
from hypothesis import strategies as st

from crosswake import periods
from crosswake.functions import calendar, clock
from crosswake.functions.keys import stable_id, unpack_coin
from crosswake.periods import Days
from tests.builders import make_df
from tests.compare import assert_same_rows

# In the session time zone, the first falls in a DST gap and the second in a DST overlap.
EDGE_CASE_TIMES = [
    datetime(2024, 3, 10, 2, 35, 10, 123456),
    datetime(2024, 11, 3, 1, 30),
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    datetime(2023, 12, 31, 23, 59, 59, 999999),
    datetime(2024, 1, 1),
]
DATES = st.dates(date(1990, 1, 1), date(2050, 1, 1))


def test_calendar_fields_match_strftime_over_thirty_years(spark):
    times = [
        datetime(2000, 1, 1) + timedelta(days=n, seconds=n * 7.1) for n in range(11_000)
    ]
    extractors = [
        *(calendar.date_text, calendar.month_of, calendar.weekday_of),
        *(calendar.week_ordinal_of, calendar.time_text, calendar.week_label),
    ]
    times_df = make_df(
        spark, [(t,) for t in times + EDGE_CASE_TIMES], "t timestamp_ntz"
    )
    assert_same_rows(
        times_df.select(
            *(extract("t") for extract in extractors),
            calendar.week_monday("t", weeks_back=1),
        ),
        [
            (
                *(
                    f"{t:%Y-%m-%d}",
                    t.month,
                    int(f"{t:%w}"),
                    int(f"{t:%U}"),
                    f"{t:%H:%M:%S}",
                ),
                t.date() + timedelta(days=7 - t.weekday()),
                t.date() - timedelta(days=7 + t.weekday()),
            )
            for t in times + EDGE_CASE_TIMES
        ],
    )


def test_timestamp_arithmetic_ignores_session_time_zone(spark):
    base_time = datetime(2024, 1, 1)
    actual_df = make_df(
        spark, [(t,) for t in EDGE_CASE_TIMES], "t timestamp_ntz"
    ).select(
        clock.floor_time("t"),
        clock.floor_time("t", clock.WEEK).cast("date"),
        clock.micros_between(clock.timestamp_literal(base_time), "t"),
        clock.from_instant(clock.as_instant("t")),
    )
    assert_same_rows(
        actual_df,
        [
            (
                t.replace(minute=t.minute // 10 * 10, second=0, microsecond=0),
                periods.monday_of(t.date()),
                (t - base_time) // timedelta(microseconds=1),
                t,
            )
            for t in EDGE_CASE_TIMES
        ],
    )


def test_scheduler_intervals_map_to_local_dates_and_week_labels():
    seoul_midnight = datetime(2023, 2, 2, tzinfo=timezone(timedelta(hours=9)))
    assert periods.day_of_interval(datetime(2023, 2, 1, 15)) == date(2023, 2, 2)
    assert periods.day_of_interval(seoul_midnight) == date(2023, 2, 2)
    assert periods.label_of_interval(datetime(2023, 1, 29, 15, 5)) == date(2023, 2, 6)


@given(DATES)
def test_week_label_covers_seven_to_thirteen_days_starting_monday(label):
    days = periods.days_of_label(label)
    assert days.first.weekday() == 0
    assert days.last == label - clock.DAY
    assert 7 <= (label - days.first).days <= 13


@given(DATES, st.integers(0, 30))
def test_complete_labels_require_all_seven_days_in_range(start_date, span_days):
    days = [start_date + timedelta(days=n) for n in range(span_days + 1)]
    labels = [periods.label_of_day(day) for day in days]
    full_week_labels = [label for label in labels if labels.count(label) == 7]
    expected = (
        Days(full_week_labels[0], full_week_labels[-1])
        if full_week_labels
        else Days.among(())
    )
    assert periods.complete_labels(days[0], days[-1]) == expected


def test_rejects_invalid_periods(spark):
    with pytest.raises(ValueError, match="after its end"):
        Days(date(2024, 1, 2), date(2024, 1, 1))
    with pytest.raises(ValueError, match="whole number of seconds"):
        clock.period_number("t", timedelta(milliseconds=1500))


def test_stable_id_is_unique_for_distinct_inputs(spark):
    values = [None, "", "a", "\x1f", "a\x1f", "\x1fa", "\x1b", "\x1b0"]
    pairs = [(left, right) for left in values for right in values]
    ids_df = make_df(spark, pairs, "l string, r string").select(stable_id("l", "r"))
    assert ids_df.distinct().count() == len(pairs)


def test_short_array_keys_unpack_to_nulls(spark):
    keys_df = make_df(
        spark, [(["a", "b", "c"],), (["a"],), (None,)], "key array<string>"
    )
    expected = [("a", "b", "c"), ("a", None, None), (None, None, None)]
    assert_same_rows(keys_df.select(*unpack_coin("key")), expected)

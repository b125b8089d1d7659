"""Boundary tests for reports, timelines and audits, using hand-computed expected rows.

All timestamps are in 2023, when January 30 and February 6 are Mondays.
"""

from datetime import date
from decimal import Decimal

import pytest

from crosswake.domain import DEAD, GOLDEN, PUMPING, SLOT, VOL
from crosswake.queries.catalog import discover_queries
from tests import awkward
from tests.builders import parse_time, make_coin, make_raw_tables
from tests.compare import assert_same_rows

NAME_COLUMNS = ("korea_name", "english_name", "kor_nm", "eng_nm")
WEEK_LABEL = date(2023, 2, 6)


def feb(day: int) -> date:
    return date(2023, 2, day)


def wednesday_at(time_of_day: str):
    """Return the timestamp for the given time on Wednesday, February 1."""
    return parse_time(f"02-01 {time_of_day}")


def make_signals(coin: str, signal_type: str, *times: str) -> list[tuple]:
    return [
        (coin, signal_type, parse_time(time) if "-" in time else wednesday_at(time))
        for time in times
    ]


def make_ticks(coin: str, *rows: tuple) -> list[tuple]:
    """Build tick rows from (id, time, price) or (id, time, price, volume) tuples."""
    return [
        (i, *make_coin(coin), time, Decimal(p), Decimal(*v or [1]))
        for i, time, p, *v in rows
    ]


@pytest.fixture
def expect(spark, tmp_path):
    """Run a query on the given signals and tables and check its output, ignoring coin name columns."""

    def assert_query_result(
        query: str, expected: list[tuple], signals=(), **tables
    ) -> None:
        awkward.write_tables(tmp_path, make_raw_tables(signals) | tables)
        assert_same_rows(
            discover_queries()[query](spark, str(tmp_path)).drop(*NAME_COLUMNS),
            expected,
        )

    return assert_query_result


def test_weekday_profile_deduplicates_headers_and_breaks_ties_towards_sunday(expect):
    labels = [("a", 6), ("a", 6), ("b", 13), ("c", 20)]
    headers = [(key, "WEEK_VOL", feb(day), *make_coin("A")) for key, day in labels]
    days = [
        ("a", 3),
        ("a", 3),
        ("a", 0),
        ("b", 0),
        ("b", 6),
        ("c", 7),
        ("c", None),
        ("x", 1),
    ]
    details = [(key, "WEEK_VOL", day) for key, day in days] + [("a", "WEEK_PUMPING", 1)]
    expected = [(VOL, "A", 2, 0, 0, 2, 0, 0, 1, 0, 2)]
    expect("weekday_profile", expected, week_headers=headers, week_day_details=details)


def test_time_of_day_profile_truncates_to_slot_start(expect):
    signals = make_signals(
        "A", VOL, "09:10", "09:19:59.999999", "09:20"
    ) + make_signals("B", VOL, "02-08 09:15")
    expected = [(VOL, 3, "09:10", 3, 2, 0.75), (VOL, 3, "09:20", 1, 1, 0.25)]
    expect("time_of_day_profile", expected, signals + make_signals("N", VOL, "09:10"))


def test_weekly_top_coins_includes_ties_at_rank_ten(expect):
    counts = {
        **dict.fromkeys("ABCDEFGHI", 3),
        **dict.fromkeys("JKL", 2),
        "M": 1,
        "N": 9,
    }
    signals = [
        row
        for coin, n in counts.items()
        for row in make_signals(coin, VOL, "02-05 23:59") * n
    ]
    ranks = {3: 1, 2: 10}
    expected = [
        (VOL, WEEK_LABEL, c, ranks[n], n, 1, n / 34)
        for c, n in counts.items()
        if n in ranks
    ]
    expect("weekly_top_coins", expected, signals)


def test_week_over_week_trends_and_streak_reset(expect):
    signals = make_signals(
        "A", VOL, "02-05", "02-06", "02-06", "02-13", "02-19", "02-20", "03-06"
    )
    weeks = [(1, 0, "new", 1), (2, 1, "up", 2), (2, 2, "flat", 3), (1, 2, "down", 4)]
    weeks += [(0, 1, "gone", 0), (1, 0, "new", 1), (0, 1, "gone", 0)]
    labels = [*map(feb, (6, 13, 20, 27)), *(date(2023, 3, day) for day in (6, 13, 20))]
    expect(
        "week_over_week_change",
        [(VOL, d, "A", *w) for d, w in zip(labels, weeks)],
        signals,
    )


def test_calendar_totals_for_a_week_that_spans_two_months(expect):
    signals = make_signals("A", VOL, "01-31", "02-01") + make_signals(
        "N", VOL, "02-01", "02-01"
    )
    totals = [
        ("day", date(2023, 1, 31), 1, 1),
        ("day", feb(1), 3, 2),
        ("total", None, 4, 2),
    ]
    totals += [("month", date(2023, 1, 1), 1, 1), ("month", feb(1), 3, 2)]
    totals += [("week", date(2023, 1, 30), 4, 2)]
    expected = [
        (*row[:2], signal_type, *row[2:])
        for row in totals
        for signal_type in (VOL, "all")
    ]
    expect(
        "signal_calendar_totals",
        expected,
        signals + make_signals("A", "GoldenCross", "02-01"),
    )


def test_state_changes_ignore_transitions_reverted_on_the_same_day(expect):
    signals = make_signals("A", GOLDEN, "02-01", "02-06 09:00", "02-09") + make_signals(
        "B", PUMPING, "02-01"
    )
    signals += make_signals("A", PUMPING, "02-01", "02-03")
    signals += make_signals("A", DEAD, "02-04", "02-06 10:00", "02-09")
    changes = [
        (1, "none", "waiting", None),
        (3, "waiting", "pumped", 2),
        (4, "pumped", "dead", 1),
    ]
    changes += [(9, "dead", "none", 5)]
    expect(
        "coin_state_changes",
        [(feb(day), "A", *rest) for day, *rest in changes],
        signals,
    )


def test_market_breadth_includes_old_crosses_and_excludes_coins_with_simultaneous_crosses(
    expect,
):
    signals = make_signals("A", GOLDEN, "02-01", "12-06") + make_signals(
        "A", DEAD, "12-06"
    )
    signals += make_signals("N", DEAD, "12-04", "12-06") + make_signals(
        "N", GOLDEN, "12-05 23:59", "12-06"
    )
    days = [date.fromordinal(date(2023, 12, 4).toordinal() + n) for n in range(59)]
    counts = [(1, 1, 0, 0.5), (2, 0, 1, 1.0), *[(0, 0, 0, None)] * 57]
    expect(
        "market_breadth_daily", [(day, *row) for day, row in zip(days, counts)], signals
    )


def test_market_wide_pump_requires_five_coins_and_three_times_baseline(expect):
    coin_counts = {
        "02-01 00:00": 240,
        "02-01 23:50": 5,
        "02-02 00:00": 5,
        "02-05 00:00": 4,
    }
    signals = [
        (f"C{n}", PUMPING, parse_time(time))
        for time, count in coin_counts.items()
        for n in range(count)
    ]
    expected = [
        (wednesday_at("00:00"), 240, 240, 0.0),
        (wednesday_at("23:50"), 5, 6, 240 / 144),
    ]
    expect(
        "market_wide_pumps",
        expected,
        signals + make_signals("C0", PUMPING, "23:59", "02-05"),
    )


def test_gap_of_exactly_thirty_minutes_continues_burst(expect):
    signals = make_signals("N", VOL, "23:45", "23:45") + make_signals(
        "N", DEAD, "02-02 00:15"
    )
    last_time = parse_time("02-02 00:45:00.000001")
    expected = [
        ("N", wednesday_at("23:45"), parse_time("02-02 00:15"), 3, [DEAD, VOL]),
        ("N", last_time, last_time, 1, [VOL]),
    ]
    expect("signal_bursts", expected, [*signals, ("N", VOL, last_time)])


def test_first_pump_is_strictly_between_golden_and_dead_cross(expect):
    signals = make_signals("N", GOLDEN, "09:00", "10:00") + make_signals(
        "N", DEAD, "09:00", "10:00"
    )
    signals += make_signals("N", PUMPING, "09:00", "10:00", "10:00:01.0019", "11:00")
    expected = [("d0", "N", wednesday_at("09:00"), wednesday_at("10:00"), None, None)]
    expected += [
        ("d1", "N", wednesday_at("10:00"), None, wednesday_at("10:00:01.0019"), 1001)
    ]
    expect("golden_to_first_pump", expected, signals)


def test_regimes_ignore_simultaneous_golden_and_dead_crosses(expect):
    signals = make_signals("N", GOLDEN, "09:00", "10:00", "11:00") + make_signals(
        "N", DEAD, "10:00", "12:00"
    )
    signals += make_signals(
        "N", PUMPING, "08:59", "09:00", "09:00", "12:00"
    ) + make_signals("N", VOL, "03-01")
    expected = [
        ("N", GOLDEN, wednesday_at("09:00"), wednesday_at("12:00"), 2, 0),
        ("N", DEAD, wednesday_at("12:00"), None, 1, 1),
    ]
    expect("cross_regimes", expected, signals)


def test_funnel_requires_strictly_ordered_steps_in_the_same_week(expect):
    signals = [
        row for coin in "ABCN" for row in make_signals(coin, VOL, "09:00", "13:00")
    ]
    signals += make_signals("A", GOLDEN, "09:00") + make_signals("A", PUMPING, "11:00")
    signals += make_signals("B", GOLDEN, "10:00") + make_signals(
        "B", PUMPING, "10:00", "02-06"
    )
    signals += make_signals("C", GOLDEN, "10:00", "12:00") + make_signals(
        "C", PUMPING, "09:30", "11:00"
    )
    steps = {
        "A": (None, None, 1),
        "B": (wednesday_at("10:00"), None, 2),
        "C": (wednesday_at("10:00"), wednesday_at("11:00"), 3),
    }
    expect(
        "signal_funnel",
        [(WEEK_LABEL, coin, wednesday_at("09:00"), *s) for coin, s in steps.items()],
        signals,
    )


def test_forward_returns_use_the_last_valid_trade_at_or_before_each_time(expect):
    ticks = make_ticks(
        "A",
        (2, wednesday_at("09:00"), 10),
        (1, wednesday_at("09:00"), 7),
        (3, wednesday_at("10:00"), 15),
    )
    ticks += make_ticks(
        "A", (4, wednesday_at("10:00:00.000001"), 5), (5, wednesday_at("12:00"), 99, 0)
    )
    expected = [(VOL, "d0", "A", wednesday_at("09:00"), 10, 15, 5, 1.5, 0.5)]
    expected += [(VOL, "d1", "A", wednesday_at("08:30"), None, 10, 5, None, None)]
    expect(
        "signal_forward_returns",
        expected,
        make_signals("A", VOL, "09:00", "08:30"),
        trade_ticks=ticks,
    )


def test_round_trips_exclude_unpriced_and_open_positions(expect):
    signals = make_signals("A", GOLDEN, "01:00", "03:00", "04:00", "07:00", "10:00")
    signals += make_signals("A", DEAD, "02:00", "04:00", "06:00", "08:00", "09:00")
    prices = {2: 10, 4: 1, 6: 80, 8: 40, 9: 999}
    ticks = make_ticks(
        "A",
        *((hour, wednesday_at(f"0{hour}:00"), price) for hour, price in prices.items()),
    )
    expect("cross_round_trips", [("A", 2, 1, 0.5, 2.0)], signals, trade_ticks=ticks)


def make_volume_signals(*rows: tuple) -> list[tuple]:
    """Build volume signal rows from (code, Korean name, English name, time) tuples."""
    return [
        (f"d{n}", "S", *row, wednesday_at("00:00"), None, None)
        for n, row in enumerate(rows)
    ]


def test_reverting_to_previous_name_starts_new_version(expect):
    observations = [
        ("a", "01:00"),
        ("a", "02:00"),
        ("a ", "02:00"),
        ("a", "03:00"),
        (None, "04:00"),
    ]
    raw = make_volume_signals(
        *(("A", name, "e", wednesday_at(time)) for name, time in observations)
    )
    expected = [
        ("A", 1, wednesday_at("01:00"), wednesday_at("02:00"), 2),
        ("A", 2, wednesday_at("02:00"), wednesday_at("03:00"), 1),
    ]
    expect(
        "coin_name_history",
        [*expected, ("A", 3, wednesday_at("03:00"), None, 1)],
        raw_vol=raw,
    )


def test_identities_link_transitively_by_code_or_name_pair(expect):
    coins = ["Cke", "Cke", "Cjf", "Bjf", "Dkf", ("C", None, "e")]
    expected = [("C", "B", 3, 4), ("C", "B", 3, 4), ("B", "B", 3, 4), ("D", "D", 1, 1)]
    expect(
        "coin_identity_groups",
        expected,
        raw_vol=make_volume_signals(*((*c, None) for c in coins)),
    )


def test_co_pump_groups_link_at_exactly_25_percent_overlap_and_three_shared_slots(
    expect,
):
    slots = {
        "A": range(3),
        "B": range(12),
        "C": range(9, 12),
        "D": range(9, 13),
        "E": range(2),
    }
    slots |= {"F": range(20, 33), "G": range(20, 23)}
    signals = [
        (coin, PUMPING, wednesday_at("00:00") + SLOT * n)
        for coin, coin_slots in slots.items()
        for n in coin_slots
    ]
    degrees = {"A": 1, "B": 2, "C": 2, "D": 1}
    expect(
        "co_pump_groups", [(coin, "A", 4, n) for coin, n in degrees.items()], signals
    )


def test_multi_period_bars_break_timestamp_ties_by_id_and_deduplicate_ticks(expect):
    hour = parse_time("02-05 22:00")
    next_hour = parse_time("02-05 23:00")
    ticks = make_ticks(
        "N", (2, hour, 10, 1), (1, hour, 20, 3), (1, hour, 20, 3), (0, next_hour, 5, 1)
    )
    combined_bar = (20, 20, 5, 5, 5, 3, 15.0)
    expected = [
        ("hour", "N", hour, 20, 20, 10, 10, 4, 2, 17.5),
        ("day", "N", parse_time("02-05"), *combined_bar),
    ]
    expected += [("hour", "N", next_hour, 5, 5, 5, 5, 1, 1, 5.0)]
    expected += [("week", "N", parse_time("01-30"), *combined_bar)]
    expect("multi_period_bars", expected, trade_ticks=ticks)


def test_parameter_sweep_hit_requires_strictly_higher_close_six_bars_later(expect):
    closes = {"A": [11] * 6 + [12], "B": [11] * 7, "C": [11, 12]}
    ticks = [
        make_ticks(
            coin, (100 * coin_index + n, wednesday_at("00:00") + SLOT * 2 * n, price)
        )[0]
        for coin_index, (coin, coin_closes) in enumerate(closes.items())
        for n, price in enumerate([10] * 20 + coin_closes)
    ]
    expected = [
        (s, 20, coin, 1, 0, int(coin == "A")) for s in (3, 5, 10) for coin in closes
    ]
    expect("cross_parameter_sweep", expected, trade_ticks=ticks)


def test_load_audit_counts_rows_received_at_or_before_run_start(expect):
    arrival_times = ["02-02 00:00", "02-02 00:00:00.000001", "02-03 00:01"]
    signals = [
        ("A", VOL, wednesday_at("12:00"), parse_time(time)) for time in arrival_times
    ] + make_signals("A", "", "12:00")
    attempts = [
        ("02-01 15:00", "success"),
        ("02-02 15:00", "success"),
        ("02-09", "Success"),
    ]
    runs = [
        (n, "vol", parse_time("01-31 15:00"), parse_time(s), state)
        for n, (s, state) in enumerate(attempts)
    ]
    expected = [("vol", feb(1), 3, 2, 3, 1, 1), ("cross", feb(1), 1, 0, 0, 1, 0)]
    expect("load_run_audit", expected, signals, load_runs=runs)


def test_header_detail_audit_reports_first_failed_check(expect):
    noon = wednesday_at("12:00")
    cases = {
        "sound": (1, [noon, None], [None, 3]),
        "no_header": (0, [noon], []),
        "repeated_header": (2, [], []),
        "missing_details": (1, [], [3]),
        "count_mismatch": (1, [noon], [3, 3]),
        "weekday_mismatch": (1, [noon, None], [3, 9]),
    }
    rows = cases.items()
    expect(
        "header_detail_audit",
        [
            ("T", key, key, n, len(ts), len(ds))
            for key, (n, ts, ds) in rows
            if key != "sound"
        ],
        week_headers=[
            (key, "T", WEEK_LABEL, *make_coin("A"))
            for key, case in rows
            for _ in range(case[0])
        ],
        week_time_details=[(key, "T", time) for key, case in rows for time in case[1]],
        week_day_details=[(key, "T", day) for key, case in rows for day in case[2]],
    )


def test_outage_requires_at_least_three_consecutive_empty_slots(expect):
    signals = make_signals("A", VOL, "23:10", "23:49:59", "23:40") + make_signals(
        "N", "", "02-02 00:20"
    )
    expect(
        "screener_outages",
        [(wednesday_at("23:50"), parse_time("02-02 00:20"), 3, 2, 1)],
        signals,
    )


def test_detector_agreement_matches_signals_by_ten_minute_slot(expect):
    ticks = make_ticks(
        "N",
        (1, wednesday_at("23:30"), 100),
        (2, wednesday_at("23:40"), 105),
        (3, wednesday_at("23:50"), 200),
    )
    signals = make_signals("N", PUMPING, "23:50", "23:59:59", "23:49:59")
    expected = [(PUMPING, feb(1), 2, 1, 1, 0.5), (PUMPING, feb(2), 0, 1, 0, 0.0)]
    expect("detector_agreement", expected, signals, trade_ticks=ticks)


def test_field_census_counts_top_level_fields_of_valid_json_objects(expect):
    # The last two payloads are intentionally invalid.
    payloads = [
        '{"a":1,"A":{"a":[]}}',
        r'{"a":2.5}',
        '{"a":"1"}',
        "{}",
        '{"a":1}x',
        "[]",
    ]
    lines = [
        (n, None, payload, wednesday_at(f"0{n}:00"))
        for n, payload in enumerate(payloads)
    ]
    field_stats = [
        ("a", "number", 2, 0, 1),
        ("A", "object", 1, 0, 0),
        ("a", "string", 1, 2, 2),
    ]
    expected = [
        (None, *row, wednesday_at(f"0{a}:00"), wednesday_at(f"0{b}:00"), row[2] / 4)
        for *row, a, b in field_stats
    ]
    expect("signal_field_census", expected, signal_lines=lines)


def test_dedup_keeps_earliest_received_and_breaks_ties_by_lowest_id(expect):
    records = [
        ("a", None, "02:00"),
        ("c", None, "01:00"),
        ("b", None, "01:00"),
        ("d", "S", "03:00"),
    ]
    raw = [
        (
            key,
            code,
            *make_coin("N"),
            wednesday_at("00:00"),
            wednesday_at(received_at),
            None,
            None,
        )
        for key, code, received_at in records
    ]
    expected = [(VOL, "b", None, "N", wednesday_at("00:00"), wednesday_at("01:00"), 3)]
    expected += [(VOL, "d", "S", "N", wednesday_at("00:00"), wednesday_at("03:00"), 1)]
    expect("dedup_signals", expected, raw_vol=raw)

"""Small edge-case input tables with many ties, period boundaries, nulls and duplicates.

All data is synthetic, including the garbled names and the malformed JSON.
"""

import json
import random
import unicodedata
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
TIME = pa.timestamp("us")
INT = pa.int32()
_COIN_FIELDS = {"coin_code": TEXT, "korea_name": TEXT, "english_name": TEXT}
_ARRIVAL_FIELDS = {"created_time": TIME, "received_time": TIME, "memo": TEXT}
_DETAIL_FIELDS = {"id": TEXT, "table_header": TEXT}

SCHEMAS = {
    "trade_ticks": {
        "tick_id": pa.int64(),
        **_COIN_FIELDS,
        "tick_time": TIME,
        "price": pa.decimal128(18, 4),
        "volume": pa.decimal128(18, 8),
    },
    "raw_vol": {
        "doc_id": TEXT,
        "vol_code": TEXT,
        **_COIN_FIELDS,
        **_ARRIVAL_FIELDS,
        "vol_ratio": pa.float64(),
    },
    "raw_pumping": {
        "doc_id": TEXT,
        "pumping_code": TEXT,
        **_COIN_FIELDS,
        **_ARRIVAL_FIELDS,
        "tag_list": pa.list_(TEXT),
        "std_mon": INT,
    },
    "raw_cross": {
        "doc_id": TEXT,
        "cross_code": TEXT,
        **_COIN_FIELDS,
        "cross_type": TEXT,
        **_ARRIVAL_FIELDS,
        "averages": pa.struct({"short_bars": INT, "long_bars": INT}),
    },
    "signal_lines": {
        "line_id": pa.int64(),
        "kind": TEXT,
        "body": TEXT,
        "received_time": TIME,
    },
    "week_records": {
        "doc_id": TEXT,
        "week_table": TEXT,
        "std_dt": pa.date32(),
        **_COIN_FIELDS,
        "signal_time_list": pa.list_(TIME),
        "signal_day_list": pa.list_(INT),
        "created_time": TIME,
    },
    "week_headers": {
        **_DETAIL_FIELDS,
        "std_dt": pa.date32(),
        "coin_cd": TEXT,
        "kor_nm": TEXT,
        "eng_nm": TEXT,
    },
    "week_time_details": {**_DETAIL_FIELDS, "signal_time": TIME},
    "week_day_details": {**_DETAIL_FIELDS, "signal_day": INT},
    "load_runs": {
        "run_id": pa.int64(),
        "kind": TEXT,
        "interval_start": TIME,
        "start_time": TIME,
        "run_state": TEXT,
    },
}
SCHEMAS |= {f"rally_{kind}": SCHEMAS[f"raw_{kind}"] for kind in ("cross", "pumping")}

COMPLETE_COINS = [
    *((f"KRW-{letter}", f"코인{letter}", f"Coin {letter}") for letter in "ABCDEFGH"),
    ("KRW-A", unicodedata.normalize("NFD", "코인A"), "Coin A"),
    ("KRW-A ", "코인A", "Coin A"),
    ("krw-b", "코인B", "Coin B"),
    ("krw-b", "🚀", 'It\'s "up", up'),
    ("KRW-Z", "🚀", 'It\'s "up", up'),
    ("KRW-Y", "ｚ" * 350, "Long"),
    ("", "", ""),
]
COINS = [
    *COMPLETE_COINS,
    ("KRW-N", None, "N"),
    ("KRW-N", "N", None),
    (None, None, None),
]

# Timestamps cluster around these midnights, which are week, year and reporting period boundaries.
MIDNIGHTS = [
    datetime(2023, 12, 4),
    datetime(2024, 1, 1),
    datetime(2024, 1, 15),
    datetime(2024, 1, 22),
    datetime(2024, 1, 29),
    datetime(2024, 1, 31),
]
WEEK_TABLES = [
    f"week_{name}_time" for name in ("vol", "pumping", "golden_cross", "dead_cross")
]
TABLE_HEADERS = ["WEEK_VOL", "WEEK_PUMPING", "WEEK_GOLDEN_CROSS", "WEEK_DEAD_CROSS"]
WEEK_LABELS = [date(2023, 11, 27), date(2023, 12, 4), date(2023, 12, 11)]
CROSS_TYPES = [
    *["goldencross", "deadcross"] * 8,
    "GoldenCross",
    "deadcross ",
    "vol",
    "",
    None,
]
MICROSECOND = timedelta(microseconds=1)


def _time(rng: random.Random, slots: int = 24) -> datetime:
    """Return a random timestamp on or close to a 10-minute slot boundary near midnight."""
    boundary = rng.choice(MIDNIGHTS) + timedelta(
        minutes=10 * rng.randint(-slots, slots)
    )
    return boundary + MICROSECOND * rng.choice([0, 0, 0, 1, -1, 90_000_500])


def _maybe_null(rng: random.Random, value):
    return None if rng.random() < 0.04 else value


def _random_coin(rng: random.Random) -> tuple:
    """Return a random coin, skewed so that the first coin gets about a third of all rows."""
    return COINS[0] if rng.random() < 1 / 3 else rng.choice(COINS)


def _generate_ticks(rng: random.Random) -> list[tuple]:
    prices = [
        "100",
        "100",
        "105",
        "110.25",
        "104.9999",
        "95",
        "0",
        "99999999999999.9999",
    ]
    volumes = ["1", "1", "1", "2", "0.00000001", "0", "-1", "9999999999.99999999"]
    rows = [
        (
            tick_id,
            *_random_coin(rng),
            _maybe_null(rng, _time(rng, slots=10)),
            _maybe_null(rng, Decimal(rng.choices(prices, [20] * 7 + [1])[0])),
            _maybe_null(rng, Decimal(rng.choices(volumes, [20] * 7 + [1])[0])),
        )
        for tick_id in rng.sample(range(-(2**61), 2**61), 4000)
    ]
    return rows + rng.choices(rows, k=400)


def _generate_raw_signals(rng: random.Random, kind: str) -> list[tuple]:
    signals = [
        (
            _maybe_null(rng, f"S{n % 50}"),
            _random_coin(rng),
            _maybe_null(rng, _time(rng)),
        )
        for n in range(900)
    ]
    if kind == "pumping":
        # Add a group of coins that pump simultaneously, and one coin that lags by one slot.
        for time in [_time(rng) for _ in range(8)]:
            signals += [("B", (f"BAND-{n}", "띠", f"Band {n}"), time) for n in range(4)]
            signals.append(
                ("F", ("FOLLOWER", "뒤", "Follower"), time + timedelta(minutes=10))
            )
    delays = [
        *[timedelta(0)] * 3,
        timedelta(minutes=5),
        timedelta(hours=-3),
        timedelta(days=7),
    ]
    rows = []
    for index, (code, coin, time) in enumerate(signals + rng.choices(signals, k=90)):
        arrival = (
            time,
            (time or _time(rng)) + rng.choice(delays),
            rng.choice([None, "a\nb"]),
        )
        fields_by_kind = {
            "vol": (*arrival, rng.choice([None, 2.5, float("inf")])),
            "pumping": (
                *arrival,
                rng.choice([None, [], ["b", None]]),
                rng.choice([None, 99]),
            ),
            "cross": (
                rng.choice(CROSS_TYPES),
                *arrival,
                rng.choice([None, (5, 20), (None, None)]),
            ),
        }
        rows.append(
            (f"{index * 7919 % 10007:024x}", code, *coin, *fields_by_kind[kind])
        )
    return rows


def _generate_line_body(rng: random.Random, kind: str | None) -> str | None:
    invalid_times = [
        None,
        17,
        "2024-02-30T00:00:00",
        "2024-01-01 00:00:00",
        "2024-01-01T24:00:00",
    ]
    invalid_times += [
        "2024-01-01T00:00:00Z",
        "2024-01-01T00:00:00.1234567",
        "2024-01-01T00:00:00\n",
    ]
    fields = {
        "_id": _maybe_null(rng, f"id{rng.randrange(60)}"),
        f"{rng.choice([kind, kind, 'vol'])}Code": "S1",
        **dict(zip(("coinCode", "koreaName", "englishName"), _random_coin(rng))),
        "type": rng.choice(CROSS_TYPES),
        "createdTime": (
            rng.choice(invalid_times) if rng.random() < 0.2 else _time(rng).isoformat()
        ),
        rng.choice(["extra", "Extra", "a.b", 'q"', "", "메모"]): rng.choice(
            [1, 1.5, "1", True, None, [1, "x"], {"_id": "nested"}, 10**30]
        ),
    }
    sampled_fields = rng.sample(sorted(fields.items()), rng.choice([7, 7, 7, 6]))
    text = json.dumps(
        dict(sampled_fields),
        ensure_ascii=rng.random() < 0.5,
        indent=rng.choice([None, 1]),
    )
    malformed = [None, "", "null", "7", "{}", "{'_id': 'x'}", f"[{text}]", text[:-1]]
    malformed += [f"{text} x", f"{text},{text}", f"{text}]", f"{text}{text}"]
    return (
        rng.choice(malformed)
        if rng.random() < 0.2
        else rng.choice([text, f" {text}\n"])
    )


def _generate_signal_lines(rng: random.Random) -> list[tuple]:
    kinds = rng.choices([*["pumping", "vol", "cross"] * 6, "Cross", "", None], k=500)
    return [
        (n, kind, _generate_line_body(rng, kind), _time(rng, slots=1))
        for n, kind in enumerate(kinds)
    ]


def _generate_week_records(rng: random.Random) -> list[tuple]:
    def random_list(make_element) -> list | None:
        return _maybe_null(
            rng, [_maybe_null(rng, make_element()) for _ in range(rng.randrange(4))]
        )

    return [
        (
            f"{index * 7919 % 10007:024x}",
            rng.choice([*WEEK_TABLES * 3, "WEEK_VOL_TIME", ""]),
            rng.choice(WEEK_LABELS),
            *rng.choice(COMPLETE_COINS),
            random_list(lambda: _time(rng, slots=1)),
            random_list(lambda: rng.randrange(-1, 8)),
            rng.choice(MIDNIGHTS[:2]),
        )
        for index in range(300)
    ]


def _generate_published_tables(rng: random.Random) -> dict[str, list[tuple]]:
    headers, time_details, day_details = [], [], []
    for index in range(400):
        key = (f"h{index}", rng.choice([*TABLE_HEADERS * 3, "week_vol"]))
        header = (*key, rng.choice(WEEK_LABELS), *rng.choice(COMPLETE_COINS))
        signal_times = [
            _maybe_null(rng, _time(rng, slots=1)) for _ in range(rng.randint(1, 4))
        ]
        days = [time and time.isoweekday() % 7 for time in signal_times]
        if rng.random() < 0.2:
            days[0] = rng.choice([None, 3, 9])
        if rng.random() < 0.05:
            key = (key[0], rng.choice(TABLE_HEADERS))
        rows_per_table = (
            [header],
            [(*key, time) for time in signal_times],
            [(*key, day) for day in days],
        )
        for table, rows in zip((headers, time_details, day_details), rows_per_table):
            table += rows * rng.choice([0, 1, 1, 1, 1, 1, 1, 2])
    return {
        "week_headers": headers,
        "week_time_details": time_details,
        "week_day_details": day_details,
    }


def _generate_load_runs(rng: random.Random) -> list[tuple]:
    kst_to_utc = timedelta(hours=-9)
    days = [rng.choice(MIDNIGHTS) - timedelta(days=rng.randrange(2)) for _ in range(90)]
    return [
        (
            run_id,
            _maybe_null(rng, rng.choice(["pumping", "vol", "cross", "Cross"])),
            day + kst_to_utc + timedelta(hours=rng.choice([0, 0, 23])),
            _maybe_null(rng, day + kst_to_utc + timedelta(days=rng.choice([1, 1, 9]))),
            _maybe_null(rng, rng.choice(["success", "success", "failed", "Success"])),
        )
        for run_id, day in enumerate(days)
    ]


def make_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate the rows of every input table in random order, keyed by table name."""
    rng = random.Random(seed)
    tables = {
        "trade_ticks": _generate_ticks(rng),
        **{
            f"raw_{kind}": _generate_raw_signals(rng, kind)
            for kind in ("vol", "pumping", "cross")
        },
        "signal_lines": _generate_signal_lines(rng),
        "week_records": _generate_week_records(rng),
        **_generate_published_tables(rng),
        "load_runs": _generate_load_runs(rng),
    }
    tables = {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
    return tables | {
        f"rally_{kind}": tables[f"raw_{kind}"][:60] for kind in ("cross", "pumping")
    }


def write_rows(path: Path, table: str, rows: list[tuple]) -> None:
    schema = pa.schema(SCHEMAS[table])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> None:
    for table, rows in tables.items():
        write_rows(folder / f"{table}.parquet", table, rows)

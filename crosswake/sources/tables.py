"""Schema definitions for the input tables and the output tables of the core jobs."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from crosswake.domain import COIN, PUBLISHED_COIN, SignalType, code_column

TIME = "timestamp_ntz"
PRICE = "decimal(18,4)"


@dataclass(frozen=True)
class Table:
    """A table definition: its name, columns with their Spark types, and partition columns.

    `optional` columns are read as null when absent from the files. An input with `extras` may
    contain arbitrary additional columns, which jobs pass through; `extras` lists the known types.
    """

    name: str
    required: Mapping[str, str] = field(hash=False)
    partition_by: tuple[str, ...] = ()
    optional: Mapping[str, str] = field(default_factory=dict, hash=False)
    extras: Mapping[str, str] = field(default_factory=dict, hash=False)

    @property
    def columns(self) -> dict[str, str]:
        return {**self.required, **self.optional}

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {spark_type}" for name, spark_type in self.columns.items()
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        columns = [
            f"CAST(NULL AS {spark_type}) AS {name}"
            for name, spark_type in self.columns.items()
        ]
        return spark.range(0).selectExpr(*columns).limit(0)


COIN_COLUMNS = dict.fromkeys(COIN, "string")
PUBLISHED_COIN_COLUMNS = dict.fromkeys(PUBLISHED_COIN, "string")
DAY_PARTITION_COLUMNS = ("std_dt",)

# Known extra columns for each feed. The daily load also passes unknown columns through.
_KNOWN_EXTRA_COLUMNS = {
    "pumping": {"received_time": TIME, "memo": "string", "tag_list": "array<string>"},
    "vol": {"received_time": TIME, "memo": "string", "vol_ratio": "double"},
    "cross": {
        "received_time": TIME,
        "memo": "string",
        "averages": "struct<short_bars:int,long_bars:int>",
    },
}

_CALENDAR_COLUMNS = {
    "std_dt": "date",
    "std_mon": "int",
    "std_day": "int",
    "std_week_ord": "int",
    "std_time": "string",
}

# Optional partition column for raw tables: the date of `created_time`. It is not a signal field.
RAW_PARTITION_COLUMN = "created_dt"


def _signal_columns(kind: str) -> dict[str, str]:
    cross_type = {"cross_type": "string"} if kind == "cross" else {}
    return {
        code_column(kind): "string",
        **COIN_COLUMNS,
        **cross_type,
        "created_time": TIME,
    }


def raw(kind: str, market: str = "raw") -> Table:
    """Define a feed's raw signal table, using `market` as the table name prefix."""
    columns = {"doc_id": "string", **_signal_columns(kind), "received_time": TIME}
    extras = {**_CALENDAR_COLUMNS, **_KNOWN_EXTRA_COLUMNS[kind]}
    return Table(f"{market}_{kind}", columns, (RAW_PARTITION_COLUMN,), extras=extras)


def daily(kind: str) -> Table:
    """Define a feed's daily table: five calendar columns followed by the signal columns."""
    columns = {**_CALENDAR_COLUMNS, **_signal_columns(kind)}
    return Table(
        f"day_{kind}", columns, DAY_PARTITION_COLUMNS, _KNOWN_EXTRA_COLUMNS[kind]
    )


def _define_snapshot_table(name: str, *timestamp_names: str) -> Table:
    timestamp_columns = dict.fromkeys((*timestamp_names, "created_time"), TIME)
    return Table(f"day_{name}", {"std_dt": "date", **COIN_COLUMNS, **timestamp_columns})


NOT_YET_GOLDEN_CROSS = _define_snapshot_table("not_yet_golden_cross", "dead_cross_time")
YET_GOLDEN_CROSS = _define_snapshot_table("yet_golden_cross", "golden_cross_time")
PUMPING_NOT_YET = _define_snapshot_table(
    "pumping_not_yet", "golden_cross_time", "last_pumping_time"
)
PUMPING_YET = _define_snapshot_table("pumping_yet", "golden_cross_time", "pumping_time")
SNAPSHOTS = (NOT_YET_GOLDEN_CROSS, YET_GOLDEN_CROSS, PUMPING_NOT_YET, PUMPING_YET)

_RECORD_COLUMNS = {
    "doc_id": "string",
    "std_dt": "date",
    **COIN_COLUMNS,
    "signal_time_list": f"array<{TIME}>",
    "signal_day_list": "array<int>",
    "created_time": TIME,
}
_HEADER_COLUMNS = {"id": "string", "std_dt": "date", **PUBLISHED_COIN_COLUMNS}
_TIME_DETAIL_COLUMNS = {"id": "string", "signal_time": TIME}
_DAY_DETAIL_COLUMNS = {"id": "string", "signal_day": "int"}


def weekly(entry: SignalType) -> Table:
    """Define the weekly table, with one nested record per coin and week.

    `std_dt` is the week label and `created_time` is the load timestamp.
    """
    return Table(entry.week_table, _RECORD_COLUMNS, DAY_PARTITION_COLUMNS)


def header(entry: SignalType) -> Table:
    """Define the header table, with one row per weekly record."""
    return Table(f"{entry.table_header}_INFO", _HEADER_COLUMNS, DAY_PARTITION_COLUMNS)


def time_detail(entry: SignalType) -> Table:
    """Define the timestamp detail table, with one row per signal.

    Details are partitioned by their header's label so that a single label can be overwritten.
    """
    columns = {**_TIME_DETAIL_COLUMNS, "std_dt": "date"}
    return Table(f"{entry.table_header}_TIME_DTL", columns, DAY_PARTITION_COLUMNS)


def day_detail(entry: SignalType) -> Table:
    """Define the weekday detail table, with one row per signal."""
    columns = {**_DAY_DETAIL_COLUMNS, "std_dt": "date"}
    return Table(f"{entry.table_header}_DAY_DTL", columns, DAY_PARTITION_COLUMNS)


TIME_MART = Table(
    "WEEK_SIGNAL_TIME",
    {
        "id": "string",
        "std_dt": "date",
        "signal_type": "string",
        "signal_time": TIME,
        "signal_dt": "string",
        "signal_tm": "string",
        **PUBLISHED_COIN_COLUMNS,
    },
    ("std_dt", "signal_type"),
)
DAY_MART = Table(
    "WEEK_SIGNAL_DAY",
    {
        "id": "string",
        "signal_type": "string",
        "signal_day": "int",
        "std_dt": "date",
        **PUBLISHED_COIN_COLUMNS,
    },
    ("std_dt", "signal_type"),
)

TRADE_TICKS = Table(
    "trade_ticks",
    {
        "tick_id": "bigint",
        **COIN_COLUMNS,
        "tick_time": TIME,
        "price": PRICE,
        "volume": "decimal(18,8)",
    },
)
SIGNAL_LINES = Table(
    "signal_lines",
    {"line_id": "bigint", "kind": "string", "body": "string", "received_time": TIME},
)
LOAD_RUNS = Table(
    "load_runs",
    {
        "run_id": "bigint",
        "kind": "string",
        "interval_start": TIME,
        "start_time": TIME,
        "run_state": "string",
    },
)

# Each of these inputs is a union of four related tables, with a column naming the source table.
WEEK_RECORDS = Table("week_records", {"week_table": "string", **_RECORD_COLUMNS})
WEEK_HEADERS = Table("week_headers", {"table_header": "string", **_HEADER_COLUMNS})
WEEK_TIME_DETAILS = Table(
    "week_time_details", {"table_header": "string", **_TIME_DETAIL_COLUMNS}
)
WEEK_DAY_DETAILS = Table(
    "week_day_details", {"table_header": "string", **_DAY_DETAIL_COLUMNS}
)

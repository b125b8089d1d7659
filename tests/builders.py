"""Test data builders, and helpers to inspect a warehouse and inject write failures."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crosswake.session import run_concurrently
from crosswake.sources.inputs import Inputs
from crosswake.sources.tables import Table
from crosswake.sources.warehouse import Warehouse
from tests import awkward
from tests.compare import rows_of

LOADED_AT = datetime(2023, 2, 6, 0, 15)


def parse_time(text: str) -> datetime:
    """Parse a string like "02-05 08:00" as a timestamp in 2023."""
    return datetime.fromisoformat(f"2023-{text}")


def make_coin(name: str) -> tuple:
    """Build a synthetic coin. Coin N has a null Korean name."""
    return name, None if name == "N" else f"코인{name}", f"Coin {name}"


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame through Arrow so that actions on it do not need a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def make_signal_df(
    spark: SparkSession, signals: list[tuple[str, str, datetime]]
) -> DataFrame:
    """Build typed signals from (coin, type, time), with equal created and received times."""
    rows = [
        (kind, f"d{n}", *make_coin(name), t, t)
        for n, (name, kind, t) in enumerate(signals)
    ]
    string_columns = (
        "signal_type",
        "doc_id",
        "coin_code",
        "korea_name",
        "english_name",
    )
    columns = [
        *(f"{name} string" for name in string_columns),
        "created_time timestamp_ntz",
    ]
    return make_df(spark, rows, ", ".join([*columns, "received_time timestamp_ntz"]))


def make_raw_tables(signals: list[tuple]) -> dict[str, list[tuple]]:
    """Build the three raw tables from (coin, type, created) or (coin, type, created, received)."""
    tables = {"raw_vol": [], "raw_pumping": [], "raw_cross": []}
    for index, (name, signal_type, created, *received) in enumerate(signals):
        id_fields = (f"d{index}", "S", *make_coin(name))
        arrival = (created, *(received or [created]), None)
        if signal_type == "vol":
            tables["raw_vol"].append((*id_fields, *arrival, None))
        elif signal_type == "pumping":
            tables["raw_pumping"].append((*id_fields, *arrival, None, None))
        else:
            tables["raw_cross"].append((*id_fields, signal_type, *arrival, None))
    return tables


def make_raw_inputs(spark: SparkSession, folder: Path, signals: list[tuple]) -> Inputs:
    awkward.write_tables(folder, make_raw_tables(signals))
    return Inputs(spark, str(folder))


# One week of signals in which each coin covers one boundary case of the snapshot and weekly rules.
_WEEK_SIGNAL_TIMES = {
    "goldencross": {
        "A": ["02-01 09:00"],
        "B": ["02-02 10:00"],
        "D": ["02-03 09:00"],
        "E": ["02-02 11:00"],
        "F": ["02-03 15:00"],
        "G": ["02-02 16:00"],
        "H": ["02-04 09:00"],
    },
    "deadcross": {
        "A": ["02-02 09:00"],
        "B": ["01-31 10:00"],
        "C": ["02-03 08:00"],
        "E": ["02-02 11:00"],
        "F": ["02-04 15:00"],
        "G": ["02-05 23:59:59"],
        "H": ["01-30 00:00", "02-06 00:00"],
    },
    "pumping": {
        "A": ["02-01 12:00", "02-03 12:00"],
        "B": ["02-04 10:00"],
        "F": ["02-01 01:00"],
        "G": ["01-31 23:00"],
        "H": ["02-03 09:00"],
    },
    "vol": {
        "A": [
            "01-29 23:59:59",
            "01-30 00:00",
            "02-05 08:00",
            "02-05 20:00",
            "02-06 00:00",
        ],
        "N": ["02-05 10:00"],
    },
}
BOUNDARY_CASES = [
    (name, signal_type, parse_time(time))
    for signal_type, coins in _WEEK_SIGNAL_TIMES.items()
    for name, times in coins.items()
    for time in times
]


def concat_coin_codes(df: DataFrame) -> str:
    """Return the coin codes of all rows, sorted and concatenated."""
    return "".join(sorted(row.coin_code for row in df.collect()))


def collect_tables(warehouse: Warehouse, *tables: Table) -> dict[str, list[tuple]]:
    tasks = {table.name: partial(rows_of, warehouse.read(table)) for table in tables}
    return dict(zip(tasks, run_concurrently(warehouse.spark, tasks.values())))


def list_data_files(warehouse: Warehouse) -> set[Path]:
    root = Path(warehouse.root)
    return {path.relative_to(root) for path in root.rglob("*.parquet")}


def find_rewritten_folders(warehouse: Warehouse, files_before: set[Path]) -> set[str]:
    """Return the folders whose files changed since `list_data_files` returned `files_before`."""
    return {str(path.parent) for path in files_before ^ list_data_files(warehouse)}


@contextmanager
def stop_before_writing(warehouse: Warehouse, table: Table) -> Iterator[None]:
    """Inject a failure just before `table` is written, and assert that the enclosed job hits it."""

    def inject_failure(write):
        def write_or_fail(target_warehouse, target_table, *args, **kwargs):
            if (target_warehouse, target_table) == (warehouse, table):
                raise RuntimeError("stopped on purpose")
            return write(target_warehouse, target_table, *args, **kwargs)

        return write_or_fail

    method_names = ("replace", "replace_partitions", "append", "append_batch")
    patches = {name: inject_failure(getattr(Warehouse, name)) for name in method_names}
    with patch.multiple(Warehouse, **patches), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


@contextmanager
def runs_no_job(spark: SparkSession) -> Iterator[None]:
    """Assert that the enclosed code only builds query plans and triggers no Spark job."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert not sc.statusTracker().getJobIdsForGroup(job_group)


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)

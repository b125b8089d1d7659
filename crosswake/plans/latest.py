"""Incrementally maintain the latest signal time per coin and signal type.

Each merge writes the next numbered version of the table, and readers use the highest version
with a _SUCCESS marker, so a partially written merge is never visible. Older versions are left
in place for the storage retention policy to expire.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from crosswake.domain import COIN
from crosswake.operators.frames import union_all
from crosswake.sources import files
from crosswake.sources.tables import COIN_COLUMNS, TIME, Table
from crosswake.sources.warehouse import Warehouse

TABLE_NAME = "latest_signals"
_KEY = ("signal_type", *COIN)


def version_table(version: int) -> Table:
    time_columns = {"initial_time": TIME, "latest_time": TIME}
    columns = {
        "signal_type": "string",
        **COIN_COLUMNS,
        **time_columns,
        "action": "string",
    }
    return Table(f"{TABLE_NAME}/{version:09d}", columns)


def get_current_version(warehouse: Warehouse) -> int:
    """Return the highest committed version, or 0 if there is none."""
    folder = f"{warehouse.root}/{TABLE_NAME}"
    for name in reversed(files.list_folder(warehouse.spark, folder)):
        if name.isdigit() and files.exists(
            warehouse.spark, f"{folder}/{name}/_SUCCESS"
        ):
            return int(name)
    return 0


def read_latest(warehouse: Warehouse) -> DataFrame:
    """Read the current version. `action` compares `latest_time` with the `initialise` baseline."""
    return warehouse.read(version_table(get_current_version(warehouse)))


def initialise(signals: DataFrame, warehouse: Warehouse) -> None:
    """Write a new baseline version from `signals`, ignoring any existing state."""
    created_time = col("created_time")
    _write_version(
        signals.select(
            *_KEY, created_time.alias("initial_time"), created_time.alias("latest_time")
        ),
        warehouse,
    )


def merge(signals: DataFrame, warehouse: Warehouse) -> None:
    """Upsert one batch. Timestamps only advance, so older or duplicate signals have no effect."""
    batch = signals.select(*_KEY, col("created_time").alias("latest_time"))
    _write_version(union_all([read_latest(warehouse), batch]), warehouse)


def _write_version(signal_times: DataFrame, warehouse: Warehouse) -> None:
    initial_time = F.max("initial_time")
    latest_time = F.max("latest_time")
    action = (
        when(initial_time.isNull(), "inserted")
        .when(latest_time > initial_time, "updated")
        .otherwise("unchanged")
    )
    merged = signal_times.groupBy(*_KEY).agg(
        initial_time.alias("initial_time"),
        latest_time.alias("latest_time"),
        action.alias("action"),
    )
    version = get_current_version(warehouse) + 1
    warehouse.replace(version_table(version), merged)
    if get_current_version(warehouse) != version:
        raise RuntimeError(
            f"{TABLE_NAME} needs the output committer to write _SUCCESS markers"
        )

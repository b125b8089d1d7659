"""Store daily sketches of active coins for approximate distinct counts over any date range."""

from pyspark.sql import DataFrame

from crosswake.analytics.estimates import estimate_active_coins, daily_coin_sketches
from crosswake.sources.tables import DAY_PARTITION_COLUMNS, Table
from crosswake.sources.warehouse import Warehouse

COIN_SKETCHES = Table(
    "day_coin_sketches",
    {
        "signal_type": "string",
        "std_dt": "date",
        "signal_count": "bigint",
        "coins": "binary",
    },
    DAY_PARTITION_COLUMNS,
)


def store_coin_sketches(signals: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the sketch partitions for the dates present in `signals`."""
    warehouse.replace_partitions(COIN_SKETCHES, daily_coin_sketches(signals))


def stored_active_coins(warehouse: Warehouse, trailing_days: int = 7) -> DataFrame:
    """Estimate distinct coins per day and over a trailing window, using only stored sketches."""
    return estimate_active_coins(warehouse.read(COIN_SKETCHES), trailing_days)

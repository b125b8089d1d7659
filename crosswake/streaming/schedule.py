"""End-to-end streaming schedules, driven by trades or by recorded signals after a backfill."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from crosswake.domain import KINDS
from crosswake.functions.clock import DAY, timestamp_literal
from crosswake.operators.detectors import DEFAULT_RULES, ScreenerRules
from crosswake.operators.state import Mode
from crosswake.periods import ALL_DAYS, Days, local_now, monday_of
from crosswake.plans.daily import load_days, refresh_snapshots
from crosswake.plans.publish import publish
from crosswake.plans.screener import read_raw_tables
from crosswake.plans.weekly import roll_up_weeks, read_weekly_records
from crosswake.sources import tables
from crosswake.sources.inputs import Inputs
from crosswake.sources.warehouse import Warehouse
from crosswake.streaming import daily, screener, weekly
from crosswake.streaming.runtime import (
    get_last_completed_date,
    define_progress_table,
    mark_completed,
    start,
)

# Delay between the midnight that ends a week and its publication.
PUBLISHING_DELAY = timedelta(minutes=15)

LOAD_PROGRESS = define_progress_table("schedule_loaded")
ROLLUP_PROGRESS = define_progress_table("schedule_rolled_up")
PUBLISH_PROGRESS = define_progress_table("schedule_published")
BACKFILL_PROGRESS = define_progress_table("schedule_backfilled")


def run_from_trades(
    ticks: DataFrame,
    warehouse: Warehouse,
    every: timedelta | None = None,
    rules: ScreenerRules = DEFAULT_RULES,
    lateness: timedelta = timedelta(0),
    mode: Mode = Mode.LITERAL,
) -> StreamingQuery:
    """Screen each batch of trades, then run the jobs that are due at the screener's watermark.

    Days are loaded at midnight, and weeks are rolled up and published after their days are loaded.
    A step that is several periods behind catches up in a single pass.
    """

    def load(days: Days) -> None:
        load_days(read_raw_tables(warehouse, days), warehouse, days)
        refresh_snapshots(warehouse, days.last, local_now(), mode)

    def roll_up(labels: Days) -> None:
        roll_up_weeks(warehouse, labels, local_now())

    def publish_weeks(labels: Days) -> None:
        publish(read_weekly_records(warehouse, labels=labels), warehouse, labels)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        watermark = screener.screen_batch(
            batch, batch_id, warehouse, rules, lateness
        ).clock
        if watermark == datetime.min:
            return
        for progress_table, job, due_date in (
            (LOAD_PROGRESS, load, watermark.date() - DAY),
            (
                ROLLUP_PROGRESS,
                roll_up,
                monday_of((watermark - weekly.CLOSING_DELAY).date()),
            ),
            (
                PUBLISH_PROGRESS,
                publish_weeks,
                monday_of((watermark - PUBLISHING_DELAY).date()),
            ),
        ):
            if due_date > (
                last_completed := get_last_completed_date(warehouse, progress_table)
            ):
                job(
                    Days(
                        None if last_completed == date.min else last_completed + DAY,
                        due_date,
                    )
                )
                mark_completed(warehouse, progress_table, due_date)

    return start(ticks, process_batch, warehouse, screener.STREAM_NAME, every)


def backfill_and_start_streams(
    inputs: Inputs,
    warehouse: Warehouse,
    cutover_time: datetime,
    every: timedelta | None = None,
) -> list[StreamingQuery]:
    """Backfill data received before `cutover_time` once, then stream the rest into the same tables.

    Weeks are rolled up and published as they close. Use `weekly.merge_late_signals` to add signals
    that arrive later.
    """
    is_history = col("received_time") < timestamp_literal(cutover_time)
    if not warehouse.periods(BACKFILL_PROGRESS):
        history = {kind: df.filter(is_history) for kind, df in inputs.raw().items()}
        load_days(history, warehouse, ALL_DAYS)
        last_closed_expr = F.max(weekly.last_closed_week_at_arrival())
        (last_closed,) = (
            inputs.signals().filter(is_history).agg(last_closed_expr).first()
        )
        if last_closed:
            roll_up_weeks(warehouse, Days.through(last_closed), local_now())
            publish(
                read_weekly_records(warehouse), warehouse, Days.through(last_closed)
            )
            mark_completed(warehouse, weekly.WEEK_CLOSE_PROGRESS, last_closed)
        mark_completed(warehouse, BACKFILL_PROGRESS, cutover_time.date())

    raw_streams = {
        kind: inputs.stream(tables.raw(kind)).filter(~is_history) for kind in KINDS
    }
    signals = inputs.signal_stream().filter(~is_history)
    return [
        *(
            daily.append_daily(df, kind, warehouse, every)
            for kind, df in raw_streams.items()
        ),
        weekly.roll_up_closed_weeks(signals, warehouse, every, publishing=True),
    ]

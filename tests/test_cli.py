"""End-to-end CLI tests that invoke commands as a scheduler would."""

import shlex
from datetime import date

import pytest

from crosswake import cli
from crosswake.models import forecast, pump_odds, rhythms
from crosswake.queries.catalog import discover_queries
from crosswake.sources import tables
from crosswake.sources.database import Database
from tests.builders import (
    BOUNDARY_CASES,
    concat_coin_codes,
    make_raw_inputs,
    session_settings,
)
from tests.compare import assert_same_rows


@pytest.fixture
def run(spark):
    return lambda command: cli.main(shlex.split(command), session=lambda: spark)


def test_week_of_scheduled_commands_populates_marts(spark, run, warehouse, tmp_path):
    source = (
        f"--inputs {make_raw_inputs(spark, tmp_path / 'raw', BOUNDARY_CASES).folder}"
    )
    target = f"--warehouse {warehouse.root}"
    run(f"backfill {source} {target} --last-day 2023-02-04")
    run(
        f"load-day {source} {target} --interval-start 2023-02-04T15:00Z --mode corrected"
    )
    run(f"roll-up-week {target} --interval-start 2023-01-29T15:05")
    run(f"publish-week {target} --interval-start 2023-01-29T15:15")
    query = "SELECT count(*) AS n FROM WEEK_SIGNAL_DAY WHERE SIGNAL_TYPE <> :type"
    run(
        f"""sql '{query}' {target} --parameters '{{"type": "vol"}}' --save-to {tmp_path}/answer"""
    )

    assert concat_coin_codes(warehouse.read(tables.YET_GOLDEN_CROSS)) == "BDH"
    assert_same_rows(spark.read.parquet(f"{tmp_path}/answer"), [(20,)])

    export_command = (
        f"export-weeks {target} --first-day 2023-02-06 --last-day 2023-02-06"
    )
    with pytest.raises(RuntimeError, match="jdbc.url"):
        run(export_command)
    database = Database.of_session(spark, or_embedded=True)
    with session_settings(spark, {"spark.crosswake.jdbc.url": database.url}):
        run(export_command)
    assert (
        database.read(tables.TIME_MART).count()
        == database.read(tables.DAY_MART).count()
        == 23
    )


def test_streams_and_named_queries_run_by_name(run, warehouse, awkward_folder, capsys):
    run(f"stream publish --inputs {awkward_folder} --warehouse {warehouse.root}")
    assert not warehouse.read(tables.TIME_MART).isEmpty()
    run(f"query screener_outages --inputs {awkward_folder}")
    assert "missed_runs" in capsys.readouterr().out


def test_named_query_accepts_day_parameter(spark, run, awkward_folder, tmp_path):
    day_args = """--parameters '{"day": "2024-01-15"}'"""
    run(
        f"query filter_time_range --inputs {awkward_folder} {day_args} --save-to {tmp_path}/day"
    )
    days = spark.read.parquet(f"{tmp_path}/day").select("std_dt").distinct()
    assert_same_rows(days, [(date(2024, 1, 15),)])


@pytest.mark.parametrize(
    ("model", "results"),
    [
        ("pump-odds", pump_odds.SCORES_TABLE),
        ("forecast", forecast.FORECASTS_TABLE),
        ("rhythms", rhythms.CLUSTERS_TABLE),
    ],
)
def test_train_writes_results_table(run, warehouse, awkward_folder, model, results):
    path_args = f"--inputs {awkward_folder} --warehouse {warehouse.root}"
    run(f"train {model} {path_args} --last-day 2024-01-21")
    assert not warehouse.read(results).isEmpty()


def test_list_queries_prints_one_line_description_per_query(run, capsys):
    run("list-queries")
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_queries())
    assert all(line.endswith(".") for line in lines)

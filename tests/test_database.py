"""JDBC publishing tests using an in-process embedded Derby database."""

from dataclasses import replace
from datetime import date

import pytest
from crosswake.sources import tables
from crosswake.sources.database import Database


@pytest.fixture
def database(spark) -> Database:
    return Database.of_session(spark, or_embedded=True)


@pytest.fixture
def records(awkward_inputs):
    return awkward_inputs.read(tables.WEEK_RECORDS)


def test_repr_omits_connection_settings(spark):
    # The URL and password are dummy values.
    database = Database(spark, "jdbc:mysql://db.example/coins", {"password": "made-up"})
    assert "made-up" not in repr(database) and "db.example" not in repr(database)

"""Named query discovery for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from crosswake.queries import (
    daily,
    estimates,
    handover,
    publishing,
    quality,
    relations,
    reports,
    screening,
    streams,
    timelines,
    weekly,
)
from crosswake.queries.steps import fields, snapshots, storage, weeks

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    *(daily, weekly, publishing, screening, quality, reports, timelines, relations),
    *(estimates, streams, handover, fields, snapshots, weeks, storage),
)


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    parameters = inspect.signature(member).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == ["spark", "folder"]


def discover_queries() -> dict[str, Query]:
    """Return the public functions in `QUERY_MODULES` that require only `spark` and `folder`."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if _is_query(member)
    }

"""Parse, validate and deduplicate signal documents received as JSON lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    lit,
    map_filter,
    max_by,
    struct,
    try_element_at,
    when,
)

from crosswake.domain import COIN, KINDS
from crosswake.functions.documents import (
    parse_iso_time,
    parse_json_fields,
    serialize_json_fields,
)
from crosswake.operators.signals import has_known_type

DOCUMENT_COLUMNS = ("doc_id", "signal_code", *COIN, "cross_type", "created_time")


def document_schema(kind: str) -> dict[str, str]:
    """Map each output column to its JSON text field for the given document kind."""
    return {
        "doc_id": "_id",
        "signal_code": f"{kind}Code",
        "coin_code": "coinCode",
        "korea_name": "koreaName",
        "english_name": "englishName",
        "cross_type": "type",
        "created_time": "createdTime",
    }


def with_json_fields(lines: DataFrame) -> DataFrame:
    """Parse the body's top-level fields into `fields`; null unless it is a single JSON object."""
    return lines.withColumn("fields", parse_json_fields("body"))


def _field_name(column: str) -> Column:
    """Return the JSON field name that maps to `column` for the line's kind."""
    return coalesce(
        *(when(col("kind") == k, document_schema(k)[column]) for k in KINDS)
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into document columns, serializing undeclared fields to `extra_fields`.

    `fault` holds the first validation error, or null if the line is valid.
    """
    declared_fields = array(*map(_field_name, DOCUMENT_COLUMNS))
    text_columns = {
        name: try_element_at("fields", _field_name(name)).text
        for name in DOCUMENT_COLUMNS
    }
    extra_fields = map_filter(
        "fields", lambda name, _: ~array_contains("_declared", name)
    )
    validation_error = (
        when(~coalesce(col("kind").isin(*KINDS), lit(False)), "bad_kind")
        .when(col("fields").isNull(), "bad_json")
        .when(col("doc_id").isNull(), "no_id")
        .when(col("created_time").isNull(), "bad_time")
        .when(~has_known_type(), "bad_type")
    )
    return (
        with_json_fields(lines.select("line_id", "kind", "body", "received_time"))
        .withColumns({**text_columns, "_declared": declared_fields})
        .withColumns(
            {
                "created_time": parse_iso_time("created_time"),
                "extra_fields": serialize_json_fields(extra_fields),
            }
        )
        .withColumn("fault", validation_error)
        .drop("fields", "_declared")
    )


def get_latest_documents(documents: DataFrame) -> DataFrame:
    """Return the most recently received version of each `doc_id`."""
    value_columns = [name for name in documents.columns if name != "doc_id"]
    latest = max_by(struct(*value_columns), struct("received_time", "line_id"))
    return (
        documents.groupBy("doc_id")
        .agg(latest.alias("newest"))
        .select("doc_id", "newest.*")
    )

"""Conversion between tables and camelCase documents from a document store or its JSON export.

Any Spark data source is supported: pass its format name and options.
"""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    lit,
    struct,
    to_json,
    transform,
    translate,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from crosswake.functions.clock import from_instant
from crosswake.functions.documents import UNLIMITED_JSON_OPTIONS
from crosswake.sources import tables
from crosswake.sources.inputs import check_schema

# Overrides for fields whose column name is not their snake_case form.
_FIELD_TO_COLUMN = {"_id": "doc_id", "type": "cross_type"}
_COLUMN_TO_FIELD = {column: name for name, column in _FIELD_TO_COLUMN.items()}


def column_name(field: str) -> str:
    """Convert a document field name to its column name."""
    snake_case = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", field).lower()
    return _FIELD_TO_COLUMN.get(field, snake_case)


def field_name(column: str) -> str:
    """Convert a column name to its document field name."""
    camel_case = re.sub(
        r"(?<=[a-z0-9])_([a-z])", lambda match: match[1].upper(), column
    )
    return _COLUMN_TO_FIELD.get(column, camel_case)


def read_collection(
    spark: SparkSession,
    kind: str,
    path: str | None = None,
    source_format: str = "json",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a document collection as a raw table for the daily load, preserving extra fields.

    If the collection has no `received_time` column, it defaults to `created_time`.
    """
    table = tables.raw(kind)
    documents_df = (
        spark.read.format(source_format).options(**(options or {})).load(path)
    )
    df = documents_df.toDF(*map(column_name, documents_df.columns))
    if "created_time" in df.columns and "received_time" not in df.columns:
        df = df.withColumn("received_time", col("created_time"))
    typed_columns = {
        name: _normalise_field(df, name).cast(spark_type)
        for name, spark_type in table.required.items()
        if name in df.columns
    }
    return check_schema(df.withColumns(typed_columns), table)


def _normalise_field(df: DataFrame, name: str) -> Column:
    """Unwrap an extended JSON id or timestamp, and convert instants to wall-clock time.

    Exports write these values as single-field objects such as {"$date": ...}, and connectors
    return wall-clock timestamps as if they were UTC.
    """
    value = col(name)
    data_type = df.schema[name].dataType
    if isinstance(data_type, StructType) and len(data_type) == 1:
        value = value[data_type[0].name]
        data_type = data_type[0].dataType
    return from_instant(value) if isinstance(data_type, TimestampType) else value


def to_document_fields(df: DataFrame) -> DataFrame:
    """Convert a daily, snapshot or weekly table to camelCase fields with dates as strings."""
    date_columns = [
        column.name for column in df.schema if isinstance(column.dataType, DateType)
    ]
    formatted_df = df.withColumns(
        {name: col(name).cast("string") for name in date_columns}
    )
    return formatted_df.toDF(*map(field_name, df.columns))


def to_document(schema: StructType) -> Column:
    """Serialise a row as one line of extended JSON, with `$oid` and `$date` wrappers.

    Wall-clock timestamps get the store's nominal Z suffix without conversion to UTC. Null fields
    are omitted.
    """
    fields = [
        (
            struct(col("doc_id").alias("$oid")).alias("_id")
            if name == "doc_id"
            else _wrap_extended_json(col(f"`{name}`"), schema[name].dataType).alias(
                field_name(name)
            )
        )
        for name in schema.names
    ]
    return to_json(struct(*fields), {"ignoreNullFields": "true"})


def from_document(line: Column | str, schema: StructType) -> Column:
    """Parse a line of extended JSON into a struct. This is the inverse of `to_document`."""
    document = from_json(line, _extended_json_type(schema), UNLIMITED_JSON_OPTIONS)
    # Bind the document to a lambda argument so the line is parsed once, not once per field.
    return transform(
        array(document), lambda parsed: _unwrap_extended_json(parsed, schema)
    )[0]


def _wrap_extended_json(value: Column, data_type: DataType) -> Column:
    match data_type:
        case TimestampType():
            return _wrap_extended_json(from_instant(value), TimestampNTZType())
        case TimestampNTZType():
            iso_timestamp = concat(translate(value.cast("string"), " ", "T"), lit("Z"))
            return when(value.isNotNull(), struct(iso_timestamp.alias("$date")))
        case ArrayType():
            return transform(
                value,
                lambda element: _wrap_extended_json(element, data_type.elementType),
            )
        case StructType():
            fields = [
                _wrap_extended_json(value[f.name], f.dataType).alias(field_name(f.name))
                for f in data_type
            ]
            return when(value.isNotNull(), struct(*fields))
    return value


def _extended_json_type(data_type: DataType, name: str = "") -> DataType:
    match data_type:
        case TimestampType() | TimestampNTZType():
            return StructType([StructField("$date", StringType())])
        case ArrayType():
            return ArrayType(_extended_json_type(data_type.elementType))
        case StructType():
            fields = [
                (field_name(f.name), _extended_json_type(f.dataType, f.name))
                for f in data_type
            ]
            return StructType([StructField(*field) for field in fields])
    return (
        StructType([StructField("$oid", data_type)]) if name == "doc_id" else data_type
    )


def _unwrap_extended_json(value: Column, data_type: DataType, name: str = "") -> Column:
    match data_type:
        case TimestampType() | TimestampNTZType():
            return value["$date"].cast(data_type)
        case ArrayType():
            return transform(
                value,
                lambda element: _unwrap_extended_json(element, data_type.elementType),
            )
        case StructType():
            fields = {
                f.name: _unwrap_extended_json(
                    value[field_name(f.name)], f.dataType, f.name
                )
                for f in data_type
            }
            return when(
                value.isNotNull(), struct(*(v.alias(n) for n, v in fields.items()))
            )
    return value["$oid"] if name == "doc_id" else value

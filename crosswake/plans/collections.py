"""Export the daily, snapshot and weekly tables as JSON Lines for a document store."""

from functools import partial

from pyspark.sql import DataFrame

from crosswake.domain import KINDS, SIGNAL_TYPES
from crosswake.session import run_concurrently
from crosswake.sources import tables
from crosswake.sources.collections import from_document, to_document
from crosswake.sources.tables import Table
from crosswake.sources.warehouse import Warehouse

EXPORTED_TABLES = (
    *map(tables.daily, KINDS),
    *tables.SNAPSHOTS,
    *map(tables.weekly, SIGNAL_TYPES),
)


def collection_path(warehouse: Warehouse, table: Table) -> str:
    return f"{warehouse.root}/collections/{table.name}"


def export_collections(warehouse: Warehouse) -> None:
    """Overwrite each table's collection with one document per row, including extra columns."""

    def export_table(table: Table) -> None:
        df = warehouse.read_with_extras(table)
        json_lines = df.select(to_document(df.schema))
        json_lines.write.mode("overwrite").text(collection_path(warehouse, table))

    run_concurrently(
        warehouse.spark, [partial(export_table, table) for table in EXPORTED_TABLES]
    )


def read_exported_collection(warehouse: Warehouse, table: Table) -> DataFrame:
    """Read a collection using the table's declared schema, appending the raw JSON as `document`."""
    json_lines = warehouse.spark.read.text(collection_path(warehouse, table)).toDF(
        "document"
    )
    parsed = json_lines.withColumn(
        "row", from_document("document", warehouse.empty(table).schema)
    )
    return parsed.select("row.*", "document")

"""Batch and streaming readers for input tables, with schema validation."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import DataType, StructField, StructType

from crosswake.domain import KINDS, TYPE_NAMES, get_feed_kinds
from crosswake.operators.signals import union_kinds, to_typed_signals
from crosswake.session import run_concurrently
from crosswake.sources import files, tables
from crosswake.sources.tables import Table

# Formats without an embedded schema, which are read with the declared column types.
_TEXT_FORMATS = ("json", "csv")


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def check_schema(df: DataFrame, table: Table) -> DataFrame:
    """Return `df`, or raise SchemaError listing every missing or mistyped required column."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {expected_type}"
        for name, expected_type in table.required.items()
        if actual_types.get(name) != expected_type
    ]
    if errors:
        raise SchemaError(f"{table.name}: {'; '.join(errors)}")
    return df


@dataclass(frozen=True)
class Inputs:
    """A reader for a folder of tables, each a file or subfolder named `<name>.<format>` or `<name>`.

    `options` are passed to Spark's reader, e.g. `header` for CSV or `maxFilesPerTrigger` to limit
    the micro-batch size while a stream processes a backlog.
    """

    spark: SparkSession
    folder: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, table: Table) -> DataFrame:
        """Read a table, merging extra columns across files, and validate its required columns.

        Returns an empty DataFrame if the table's folder has no data files yet.
        """
        path = f"{self.folder}/{self._stored_name(table)}"
        if files.is_empty_folder(self.spark, path):
            return table.empty(self.spark)
        reader = self._reader(mergeSchema=bool(table.extras))
        if self.format in _TEXT_FORMATS:
            reader = reader.schema(self._text_schema(table, path)).option(
                "mode", "FAILFAST"
            )
        return check_schema(reader.load(path), table)

    def _reader(self, **defaults: object) -> DataFrameReader:
        return self.spark.read.format(self.format).options(
            **{**defaults, **self.options}
        )

    def _text_schema(self, table: Table, path: str) -> StructType:
        """Build the schema for text files, overriding inferred types with declared ones."""
        inferred_schema = (
            self._reader(inferSchema=True).load(path).schema if table.extras else []
        )
        # In headerless CSV, the leading columns map to the declared columns by position.
        csv_names = {f"_c{index}": name for index, name in enumerate(table.columns)}
        types = {
            csv_names.get(column.name, column.name): column.dataType
            for column in inferred_schema
        }
        declared_types = {
            name: ddl for name, ddl in table.extras.items() if name in types
        } | table.columns
        types |= {name: DataType.fromDDL(ddl) for name, ddl in declared_types.items()}
        return StructType([StructField(*column) for column in types.items()])

    def stream(self, table: Table) -> DataFrame:
        """Stream the table's files as they arrive, oldest first.

        The schema is fixed when the stream starts. It comes from the existing files, or from
        the declared columns if there are no files yet.
        """
        name = self._stored_name(table)
        entries = files.list_folder(self.spark, f"{self.folder}/{name}")
        visible_entries = [
            entry for entry in entries if not entry.startswith(("_", "."))
        ]
        schema = self.read(table).schema if visible_entries else table.ddl
        # Spark needs a glob pattern to stream a single file or a folder that does not exist yet.
        source = (
            name if visible_entries and visible_entries != [name] else f"{{{name}}}"
        )
        reader = self.spark.readStream.format(self.format).option("mode", "FAILFAST")
        return (
            reader.options(**self.options)
            .schema(schema)
            .load(f"{self.folder}/{source}")
        )

    def _stored_name(self, table: Table) -> str:
        suffixed_name = f"{table.name}.{self.format}"
        exists = files.exists(self.spark, f"{self.folder}/{suffixed_name}")
        return suffixed_name if exists else table.name

    def raw(self, kinds: Iterable[str] = KINDS) -> dict[str, DataFrame]:
        """Read the raw signal tables, keyed by feed kind."""
        readers = {kind: partial(self.read, tables.raw(kind)) for kind in kinds}
        return dict(zip(readers, run_concurrently(self.spark, readers.values())))

    def raw_rows(self, kinds: Iterable[str] = KINDS) -> DataFrame:
        """Return the union of the raw tables, including invalid rows."""
        return union_kinds(self.raw(kinds))

    def signals(self, *signal_types: str) -> DataFrame:
        """Read the recorded signals of the given types, defaulting to all four."""
        signal_types = signal_types or TYPE_NAMES
        return to_typed_signals(
            self.raw_rows(get_feed_kinds(signal_types)), signal_types
        )

    def signal_stream(self, *signal_types: str) -> DataFrame:
        """Return the streaming equivalent of `signals`."""
        signal_types = signal_types or TYPE_NAMES
        streams = {
            kind: self.stream(tables.raw(kind)) for kind in get_feed_kinds(signal_types)
        }
        return to_typed_signals(union_kinds(streams), signal_types)

    def ticks(self) -> DataFrame:
        return self.read(tables.TRADE_TICKS)

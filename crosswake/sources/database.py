"""Relational database access over JDBC."""

import math
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass, field
from datetime import date, datetime
from typing import Self
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    java_method,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    when,
)

from crosswake.operators.frames import distinct_days
from crosswake.sources import scratch
from crosswake.sources.tables import TIME, Table

SETTINGS_PREFIX = "spark.crosswake.jdbc."

MAX_ID_BYTES = 255

# Text columns that hold only short generated values. Coin names are never null once published.
_NULLABLE_TEXT_COLUMNS = ("signal_dt", "signal_tm")
_SHORT_TEXT_COLUMNS = ("id", "signal_type", "copy_key", *_NULLABLE_TEXT_COLUMNS)

# Unbounded text types for dialects that do not use the standard CLOB, keyed by JDBC subprotocol.
_LONG_TEXT_TYPE_BY_DIALECT = {
    "mariadb": "LONGTEXT",
    "mysql": "LONGTEXT",
    "postgresql": "TEXT",
    "sqlserver": "NVARCHAR(MAX)",
}

# Number of leading hex digits of the id used to range-partition reads.
_SLICE_DIGITS = 24


def label_predicate(label: date) -> str:
    """Build an equality predicate on `STD_DT` using JDBC's portable date escape syntax."""
    return f"STD_DT = {{d '{label.isoformat()}'}}"


@dataclass(frozen=True)
class Database:
    """A JDBC database client. `properties` holds the user, password and other JDBC options."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections_per_table: int = 8
    rows_per_task: int = 500_000

    @classmethod
    def of_session(cls, spark: SparkSession, or_embedded: bool = False) -> Self:
        """Create a client from the session's JDBC settings; all but `url` become properties.

        With `or_embedded`, a local session without a URL falls back to a new embedded Derby
        database. Other processes cannot access it, so the fallback never applies on a cluster.
        """
        settings = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        if url := settings.pop("url", None):
            return cls(spark, url, settings)
        if not (or_embedded and scratch.is_local_mode(spark)):
            raise RuntimeError(
                f"set {SETTINGS_PREFIX}url to a database all executors can reach"
            )

        # Derby would otherwise leave a log file in the working directory.
        java = spark._jvm.java
        java.lang.System.setProperty(
            "derby.stream.error.method", "java.io.Writer.nullWriter"
        )
        folder_uri = urlsplit(scratch.new_scratch_path(spark, "database"))
        storage = "directory" if folder_uri.scheme in ("", "file") else "memory"
        return cls(spark, f"jdbc:derby:{storage}:{folder_uri.path};create=true")

    def read(self, table: Table) -> DataFrame:
        """Read a table in parallel, partitioned by label and id range.

        Predicate pushdown is disabled because a database's collation may ignore case or
        trailing spaces when comparing strings.
        """
        options = {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            "pushDownPredicate": "false",
        }
        stats_sql = "COUNT(*), MIN(ID), MAX(ID)"
        if "std_dt" in table.columns:
            rows = self._fetch(
                f"SELECT STD_DT, {stats_sql} FROM {table.name} GROUP BY STD_DT"
            )
            id_stats = {
                label_predicate(datetime.fromisoformat(day).date()): stats
                for day, *stats in rows
            }
        else:
            id_stats = {
                "1 = 1": self._fetch(f"SELECT {stats_sql} FROM {table.name}")[0]
            }
        predicates = [
            f"{clause} AND {id_range}"
            for clause in id_stats
            for id_range in self._id_ranges(*id_stats[clause])
        ]
        df = self.spark.read.jdbc(
            self.url,
            table.name,
            predicates=predicates or ["1 = 0"],
            properties={**options, **self.properties},
        )
        return df.select(*table.columns).toDF(*table.columns)

    def append(self, table: Table, df: DataFrame) -> None:
        """Batch-insert rows from the executors. Each task commits independently."""
        options = {
            "batchsize": "10000",
            "numPartitions": str(self.connections_per_table),
        }
        writer = df.select(*table.columns).write
        writer.jdbc(self.url, table.name, "append", {**options, **self.properties})

    def load(
        self,
        table_dfs: Mapping[Table, DataFrame],
        build_deletes: Callable[[date], Sequence[str]],
    ) -> None:
        """Load `table_dfs` atomically per label (`std_dt`).

        Executors write to staging tables. One transaction per label then runs the statements from
        `build_deletes` and inserts the staged rows into the target tables, in order. A task retried
        after committing stages duplicates, so each row gets a key that is materialized before the
        write and used to deduplicate on insert.
        """
        keyed_dfs = {
            t: scratch.materialize(_with_row_keys(df)) for t, df in table_dfs.items()
        }
        labels = set().union(*map(distinct_days, keyed_dfs.values()))
        copy_key = java_method(lit("java.util.UUID"), lit("randomUUID"))
        staging_tables = {
            table: self._staging_table(table) for table in table_dfs if labels
        }
        with ExitStack() as cleanup:
            for table, staging in staging_tables.items():
                self.execute(self._definition(staging))
                cleanup.callback(self.execute, f"DROP TABLE {staging.name}")
                self.append(staging, keyed_dfs[table].withColumn("copy_key", copy_key))
                self.execute(_create_index_sql(staging, "std_dt"))
            for label in sorted(labels):
                self.execute(
                    *build_deletes(label),
                    *(self._move(*pair, label) for pair in staging_tables.items()),
                )

    def table_names(self) -> set[str]:
        """Return the uppercase names of the tables in the connection's schema."""
        names = set()
        with self._connection() as connection:
            namespace = (connection.getCatalog(), connection.getSchema())
            result_set = connection.getMetaData().getTables(*namespace, "%", None)
            while result_set.next():
                names.add(result_set.getString("TABLE_NAME").upper())
        return names

    def create_missing(self, tables: Sequence[Table]) -> None:
        """Create any missing tables and their indexes. Existing tables are left unchanged."""
        existing_names = self.table_names()
        statements = []
        for table in tables:
            if table.name.upper() not in existing_names:
                indexes = [
                    _create_index_sql(table, key)
                    for key in ("id", "std_dt")
                    if key in table.columns
                ]
                statements += [self._definition(table), *indexes]
        self.execute(*statements)

    def execute(self, *statements: str) -> None:
        """Run statements in one transaction, which is rolled back if any of them fails."""
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                with closing(connection.createStatement()) as jdbc_statement:
                    for statement in statements:
                        jdbc_statement.execute(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    @contextmanager
    def _connection(self) -> Iterator:
        java = self.spark._jvm.java
        jdbc_properties = java.util.Properties()
        for name, value in self.properties.items():
            jdbc_properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, jdbc_properties)
        ) as connection:
            yield connection

    def _fetch(self, query: str) -> list[list[str | None]]:
        """Fetch a query's rows to the driver as strings. Use only for small results."""
        rows = []
        with self._connection() as connection, closing(
            connection.createStatement()
        ) as jdbc_statement:
            result_set = jdbc_statement.executeQuery(query)
            column_indexes = range(1, result_set.getMetaData().getColumnCount() + 1)
            while result_set.next():
                rows.append([result_set.getString(index) for index in column_indexes])
        return rows

    def _id_ranges(
        self, row_count: str, min_id: str | None, max_id: str | None
    ) -> list[str]:
        """Build disjoint range predicates that cover all ids and split hex ids roughly evenly."""
        low, high = (
            int(
                re.match("[0-9a-f]*", bound or "")[0][:_SLICE_DIGITS].ljust(
                    _SLICE_DIGITS, "0"
                ),
                16,
            )
            for bound in (min_id, max_id)
        )
        num_tasks = max(math.ceil(int(row_count) / self.rows_per_task), 2)
        bounds = sorted(
            {low + (high - low) * n // num_tasks for n in range(1, num_tasks)}
        )
        bounds = [f"'{bound:0{_SLICE_DIGITS}x}'" for bound in bounds]
        inner_ranges = [
            f"ID >= {start} AND ID < {end}" for start, end in zip(bounds, bounds[1:])
        ]
        return [
            f"(ID < {bounds[0]} OR ID IS NULL)",
            *inner_ranges,
            f"ID >= {bounds[-1]}",
        ]

    def _staging_table(self, table: Table) -> Table:
        columns = {
            "row_key": "bigint",
            "copy_key": "string",
            "std_dt": "date",
            **table.columns,
        }
        if self.url.startswith("jdbc:derby"):
            # Spark binds null strings as CLOBs on Derby, which rejects them for non-CLOB columns.
            columns.update(
                {name: "CLOB" for name in _NULLABLE_TEXT_COLUMNS if name in columns}
            )
        return Table(f"STAGE_{uuid.uuid4().hex[:20].upper()}", columns)

    def _move(self, table: Table, staging: Table, label: date) -> str:
        select_exprs = [
            (
                name
                if staging.columns[name] == spark_type
                else f"CAST({name} AS {self._sql_type(name, spark_type)}) AS {name}"
            )
            for name, spark_type in table.columns.items()
        ]
        source_sql = f"{staging.name} STAGED WHERE {label_predicate(label)}"
        ((row_count, distinct_count),) = self._fetch(
            f"SELECT COUNT(*), COUNT(DISTINCT ROW_KEY) FROM {source_sql}"
        )
        if row_count != distinct_count:
            source_sql += f" AND COPY_KEY IN (SELECT MIN(COPY_KEY) FROM {source_sql} GROUP BY ROW_KEY)"
        column_list = ", ".join(table.columns)
        return f"INSERT INTO {table.name} ({column_list}) SELECT {', '.join(select_exprs)} FROM {source_sql}"

    def _definition(self, table: Table) -> str:
        columns = [
            f"{name} {self._sql_type(name, spark_type)}"
            for name, spark_type in table.columns.items()
        ]
        return f"CREATE TABLE {table.name} ({', '.join(columns).upper()})"

    def _sql_type(self, column: str, spark_type: str) -> str:
        if spark_type == "string":
            long_text_type = _LONG_TEXT_TYPE_BY_DIALECT.get(
                self.url.split(":")[1], "CLOB"
            )
            return (
                f"VARCHAR({MAX_ID_BYTES})"
                if column in _SHORT_TEXT_COLUMNS
                else long_text_type
            )
        if spark_type == TIME:
            drops_fractional_seconds = self.url.startswith(
                ("jdbc:mysql", "jdbc:mariadb")
            )
            return "DATETIME(6)" if drops_fractional_seconds else "TIMESTAMP"
        return spark_type


def _create_index_sql(table: Table, column: str) -> str:
    return (
        f"CREATE INDEX {table.name}_{column.upper()} ON {table.name} ({column.upper()})"
    )


def _with_row_keys(df: DataFrame) -> DataFrame:
    """Add a unique `row_key` and validate the length of `id`.

    Ids are indexed and must be short. Rejecting longer ones here prevents the database from
    truncating them.
    """
    error_message = concat(lit(f"an id is longer than {MAX_ID_BYTES} bytes: "), "id")
    length_check = when(octet_length("id") > MAX_ID_BYTES, raise_error(error_message))
    return df.withColumns(
        {
            "id": length_check.otherwise(col("id")),
            "row_key": monotonically_increasing_id(),
        }
    )

"""Directory of Parquet tables that the jobs read and write."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col

from crosswake.periods import ALL_DAYS, Days
from crosswake.sources import files, scratch
from crosswake.sources.tables import Table

logger = logging.getLogger(__name__)

_STREAMED_PREFIX = "streamed-"


@dataclass(frozen=True)
class Warehouse:
    """Parquet tables in subdirectories of `root`. Each table supports one writer at a time."""

    spark: SparkSession
    root: str
    rebuilt: Days | None = field(default=None, compare=False)

    @classmethod
    def temporary(cls, spark: SparkSession, purpose: str) -> Warehouse:
        """Create an empty warehouse in the session's shared scratch directory."""
        return cls(spark, scratch.new_scratch_path(spark, purpose))

    def rebuilding(self, periods: Days) -> Warehouse:
        """Return a view of this warehouse that fully rebuilds `periods`.

        Its `replace_partitions` also clears any partitions in `periods` that receive no rows.
        """
        return Warehouse(self.spark, self.root, periods)

    def path(self, table: Table) -> str:
        return f"{self.root}/{table.name}"

    def model_path(self, name: str) -> str:
        return f"{self.root}/models/{name}"

    def progress_path(self, name: str) -> str:
        return f"{self.root}/_progress/{name}"

    def read(
        self, table: Table, periods: Days = ALL_DAYS, streamed: bool = True
    ) -> DataFrame:
        """Read a table with its declared schema. A missing table is read as empty.

        Pass `periods` to prune partitions and avoid listing files for other days or week labels.
        Set `streamed` to False to exclude rows written by `append_batch`.
        """
        paths = self._folders(table, periods)
        if not paths:
            return self.empty(table)
        reader = self.spark.read.schema(table.ddl).option("basePath", self.path(table))
        if not streamed:
            reader = reader.option("pathGlobFilter", "part-*")
        df = reader.parquet(*paths).selectExpr(*table.columns)
        if periods == ALL_DAYS:
            return df
        return df.filter(periods.has_date(col(table.partition_by[0])))

    def read_with_extras(self, table: Table, periods: Days = ALL_DAYS) -> DataFrame:
        """Read the declared columns, followed by any extra columns found in the files.

        Uses schema merging, which reads every Parquet footer.
        """
        empty_df = self.empty(table)
        if not self.read(table, periods).inputFiles():
            return empty_df
        reader = self.spark.read.options(mergeSchema=True, basePath=self.path(table))
        stored_df = reader.parquet(*self._folders(table, periods))
        return empty_df.unionByName(stored_df, allowMissingColumns=True)

    def periods(self, table: Table) -> list[date]:
        """List the table's partition dates (days or week labels)."""
        prefix = f"{table.partition_by[0]}="
        names = files.list_folder(self.spark, self.path(table))
        return [
            date.fromisoformat(n.removeprefix(prefix))
            for n in names
            if n.startswith(prefix)
        ]

    def empty(self, table: Table) -> DataFrame:
        return table.empty(self.spark)

    def replace_partitions(
        self, table: Table, df: DataFrame, rebalance: bool = True
    ) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite).

        Spark stages the new files and commits them after all tasks succeed, so a failed task
        leaves the table unchanged. The write is idempotent, and an empty input writes nothing.

        Rebalancing compacts a small partition into one file and splits a large one across tasks.
        It requires a shuffle, which can be skipped when writing a single period.
        """
        if rebalance:
            df = df.hint("rebalance", *table.partition_by)
        old_files = self._rebuilt_files(table)
        self._save(
            table,
            df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic"),
        )
        for partition in {
            path.rpartition("/")[0] for path in old_files & self._rebuilt_files(table)
        }:
            empty_df = self.empty(table).drop(*table.partition_by)
            empty_df.write.mode("overwrite").parquet(f"{self.path(table)}/{partition}")

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to a table. Unlike `replace_partitions`, this is not idempotent."""
        self._save(
            table, df.hint("rebalance", *table.partition_by).write.mode("append")
        )

    def append_batch(
        self, table: Table, df: DataFrame, batch_id: int, rebalance: bool = True
    ) -> None:
        """Append a micro-batch exactly once, as plain Parquet files alongside batch job output.

        Files are staged in the progress directory and then moved into their partitions. A retry
        reuses the completed staging output and moves only the remaining files.

        Disable `rebalance` if `df` is already partitioned by the table's partition columns.
        """
        if rebalance:
            df = df.hint("rebalance", *table.partition_by)
        staging_dir = self.progress_path(f"{table.name}_batches/{batch_id}")
        files.make_folder(self.spark, self.path(table))
        if not files.exists(self.spark, f"{staging_dir}/_SUCCESS"):
            writer = df.write.mode("overwrite").option(
                "partitionOverwriteMode", "static"
            )
            writer = writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            )
            writer.partitionBy(*table.partition_by).parquet(staging_dir)
        targets = {}
        for path in files.glob_paths(
            self.spark, staging_dir, "*/" * len(table.partition_by) + "part-*"
        ):
            partition, _, name = path.rpartition("/")
            targets[f"{staging_dir}/{path}"] = (
                f"{self.path(table)}/{partition}/{_STREAMED_PREFIX}{name}"
            )
        files.move_all(self.spark, targets)

    def replace(self, table: Table, df: DataFrame, keep_if_empty: bool = False) -> None:
        """Overwrite the entire table, preserving the row order of `df`.

        Existing files are deleted before the write, so materialize `df` first if it is expensive.
        """
        if keep_if_empty and df.isEmpty():
            logger.warning(
                "no rows for %s; its previous contents stay", self.path(table)
            )
            return
        self._save(
            table, df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        )

    def _save(self, table: Table, writer: DataFrameWriter) -> None:
        writer.partitionBy(*table.partition_by).parquet(self.path(table))
        logger.info("wrote %s", self.path(table))

    def _rebuilt_files(self, table: Table) -> set[str]:
        if self.rebuilt is None:
            return set()
        glob_suffix = "/*" * len(table.partition_by)
        folders = [
            f"{table.partition_by[0]}={p}"
            for p in self.periods(table)
            if p in self.rebuilt
        ]
        matches = (
            files.glob_paths(self.spark, self.path(table), folder + glob_suffix)
            for folder in folders
        )
        return set().union(*matches)

    def _folders(self, table: Table, periods: Days) -> list[str]:
        path = self.path(table)
        if periods == ALL_DAYS:
            return [path] if files.exists(self.spark, path) else []
        selected_periods = [
            period for period in self.periods(table) if period in periods
        ]
        return [
            f"{path}/{table.partition_by[0]}={period}" for period in selected_periods
        ]

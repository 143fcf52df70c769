"""Plain Parquet tables with idempotent loads that are safe to retry after an interruption."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, quarter, year
from pyspark.sql.types import StructType

from panelcast.functions.frames import null_safe_join, filter_to_load_range
from panelcast.sources.tables import empty_table, write_table
from panelcast.sources.workspace import Folder, ScratchFolder, cached

PARTITION_COLUMN = "part"


def quarter_partition(date_col: str = "date") -> Column:
    """Return a calendar-quarter partition value (e.g. 20241), so loading recent weeks does not rewrite old files."""
    return year(date_col) * 10 + quarter(date_col)


def append_new_rows(df: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Append rows whose keys are not already in the table at `path`, and return the table.

    The first key column must not be null. Only existing files that overlap its range in `df` are read.
    """
    reader = df.sparkSession.read.schema(df.schema)
    if Folder(df.sparkSession, path).exists():
        df = null_safe_join(
            df,
            filter_to_load_range(reader.parquet(path), df, keys[0]),
            keys,
            "left_anti",
        )
    df.write.mode("append").parquet(path)
    return reader.parquet(path)


class StoredTable:
    """A partitioned, single-writer Parquet table at `path`/current, with one row per key.

    An upsert rewrites only the affected partitions. Their new contents are fully staged before any
    partition is overwritten, so the next load can complete an interrupted publish.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        partition: Column,
    ):
        self.spark = spark
        self.schema = schema
        self.keys = keys
        self.partition = partition
        self.current = Folder(spark, path) / "current"
        self.staging = Folder(spark, path) / "staging"

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the table (empty before the first load), optionally pruned to the partitions of the rows in `near`."""
        if not self.current.is_marked("CREATED"):
            return empty_table(self.spark, self.schema)
        df = self._read(self.current)
        return (
            df
            if near is None
            else df.filter(col(PARTITION_COLUMN).isin(self._partitions_of(near)))
        ).drop(PARTITION_COLUMN)

    def upsert(self, changes_df: DataFrame, is_deletion: Column | None = None) -> None:
        """Upsert `changes_df` by key, treating rows that match `is_deletion` as deletes."""
        if not self.current.is_marked("CREATED"):
            self._create(self._to_store(changes_df, is_deletion))
            return
        for staging_folder in self.staging.subfolders():
            if staging_folder.is_marked("READY") and not staging_folder.is_marked(
                "PUBLISHED"
            ):
                self._publish(staging_folder)

        staging_folder = ScratchFolder(self.staging)
        with cached(changes_df):
            affected_partitions = self._partitions_of(changes_df)
            if not affected_partitions:
                return
            existing_df = self._read(self.current).filter(
                col(PARTITION_COLUMN).isin(affected_partitions)
            )
            merged_df = null_safe_join(
                existing_df, changes_df, self.keys, "left_anti"
            ).union(self._to_store(changes_df, is_deletion))
            self._write(
                merged_df.hint("rebalance", PARTITION_COLUMN), staging_folder, "static"
            )
        for name in {f"{PARTITION_COLUMN}={value}" for value in affected_partitions} - {
            folder.name for folder in staging_folder.subfolders()
        }:
            (staging_folder / name).mark("EMPTIED")
        staging_folder.mark("READY")
        self._publish(staging_folder)
        staging_folder.discard()

    def _partitions_of(self, df: DataFrame) -> list[int]:
        return [row[0] for row in df.select(self.partition).distinct().collect()]

    def _create(self, df: DataFrame) -> None:
        """Write the initial load. Only a previous attempt at the initial load may be overwritten."""
        if self.current.exists() and not self.staging.is_marked("BEGUN"):
            raise FileExistsError(
                f"{self.current.path} exists, but was not created as a stored table"
            )
        self.staging.mark("BEGUN")
        self._write(df.hint("rebalance", PARTITION_COLUMN), self.current, "static")
        self.current.mark("CREATED")

    def _to_store(self, changes_df: DataFrame, is_deletion: Column | None) -> DataFrame:
        upserts_df = (
            changes_df if is_deletion is None else changes_df.filter(~is_deletion)
        )
        return upserts_df.to(StructType.fromDDL(self.schema)).withColumn(
            PARTITION_COLUMN, self.partition
        )

    def _publish(self, staging_folder: Folder) -> None:
        self._write(self._read(staging_folder), self.current, "dynamic")
        for folder in staging_folder.subfolders():
            if folder.is_marked("EMPTIED"):
                write_table(
                    empty_table(self.spark, self.schema),
                    (self.current / folder.name).path,
                )
        staging_folder.mark("PUBLISHED")

    def _read(self, folder: Folder) -> DataFrame:
        return self.spark.read.schema(f"{self.schema}, {PARTITION_COLUMN} int").parquet(
            folder.path
        )

    @staticmethod
    def _write(df: DataFrame, folder: Folder, overwrite_mode: str) -> None:
        writer = df.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.partitionBy(PARTITION_COLUMN).parquet(folder.path)

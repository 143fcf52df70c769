"""A merge-on-read Parquet table of numbered upsert batches. Write cost scales with the number of changed rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from panelcast.sources.tables import empty_table
from panelcast.sources.workspace import Folder

# Number of batches merged into one at each compaction level.
FAN_IN = 8


class ChangeLog:
    """A single-writer table at `path` with one row per key. Reads return the latest version of each key.

    Each write attempt for batch n only adds a folder under `batch=n`, so concurrent reads are safe. Every eighth batch
    compacts the previous seven, every 64th the previous 63, and so on. Write amplification and the number of folders
    per read therefore grow logarithmically. Folders returned by `superseded` can be expired.

    Files are sorted by key, so filters on the first key column skip most of the data.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.keys = list(keys)

    def holds(self, batch_id: int) -> bool:
        """Return whether a batch has been committed."""
        return bool(self._whole_attempts(batch_id))

    def last_batch(self) -> int:
        """Return the ID of the latest committed batch, or -1 if there is none."""
        return next(
            (
                batch_id
                for batch_id in sorted(self._numbers(), reverse=True)
                if self.holds(batch_id)
            ),
            -1,
        )

    def read(
        self, through: int | None = None, key_filter: Column | None = None
    ) -> DataFrame:
        """Return a snapshot as of batch `through` (default: latest), optionally filtered by a predicate on the keys."""
        batch_ids = _get_covering_batches(
            self.last_batch() if through is None else through
        )
        df = self._rows_of(batch_ids)
        df = df if key_filter is None else df.filter(key_filter)
        return self._latest(df) if len(batch_ids) > 1 else df.drop("batch")

    def write(self, batch_id: int, changes_df: DataFrame) -> None:
        """Write a batch of changed rows, one per key. IDs start at 0, and reads use the latest committed attempt."""
        if batch_id and not self.holds(batch_id - 1):
            raise ValueError(
                f"Batch {batch_id} cannot follow batch {self.last_batch()} in {self.folder.path}"
            )
        changes_df = changes_df.to(StructType.fromDDL(self.schema))
        if ids_to_compact := [
            prior_id
            for prior_id in _get_covering_batches(batch_id - 1)
            if prior_id > batch_id - _count_compacted_batches(batch_id)
        ]:
            changes_df = self._latest(
                self._rows_of(ids_to_compact).union(
                    changes_df.withColumn("batch", lit(batch_id))
                )
            )
        attempt = (
            self._batch(batch_id)
            / f"attempt={len(self._batch(batch_id).subfolders()):06d}"
        )
        changes_df.sortWithinPartitions(*self.keys).write.parquet(attempt.path)
        attempt.mark("WRITTEN")

    def superseded(self) -> list[str]:
        """Return the batch folders that are no longer needed to read or retry the latest batch."""
        latest_id = self.last_batch()
        retained_ids = {
            *_get_covering_batches(latest_id),
            *_get_covering_batches(latest_id - 1),
            latest_id + 1,
        }
        return [
            self._batch(batch_id).path
            for batch_id in sorted(set(self._numbers()) - retained_ids)
        ]

    def _batch(self, batch_id: int) -> Folder:
        return self.folder / f"batch={batch_id}"

    def _whole_attempts(self, batch_id: int) -> list[Folder]:
        return [
            attempt
            for attempt in self._batch(batch_id).subfolders()
            if attempt.is_marked("WRITTEN")
        ]

    def _numbers(self) -> list[int]:
        return [
            int(folder.name.removeprefix("batch="))
            for folder in self.folder.subfolders()
        ]

    def _rows_of(self, batch_ids: list[int]) -> DataFrame:
        schema = f"{self.schema}, batch bigint"
        if not batch_ids:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.folder.path)
        return reader.parquet(
            *(self._whole_attempts(batch_id)[-1].path for batch_id in batch_ids)
        ).drop("attempt")

    def _latest(self, df: DataFrame) -> DataFrame:
        values = struct(*df.drop("batch", *self.keys).columns)
        latest_df = df.groupBy(*self.keys).agg(max_by(values, "batch").alias("_values"))
        return latest_df.select(*self.keys, "_values.*").select(
            *df.drop("batch").columns
        )


def _count_compacted_batches(batch_id: int) -> int:
    """Return the number of batches compacted into a batch's folder, including the batch itself."""
    span = 1
    while (batch_id + 1) % (span * FAN_IN) == 0:
        span *= FAN_IN
    return span


def _get_covering_batches(batch_id: int) -> list[int]:
    """Return the IDs of the batches that together contain all changes up to and including `batch_id`."""
    return (
        []
        if batch_id < 0
        else [
            *_get_covering_batches(batch_id - _count_compacted_batches(batch_id)),
            batch_id,
        ]
    )

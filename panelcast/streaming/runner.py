"""Helpers for reading file streams and running streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from panelcast.sources.change_log import ChangeLog
from panelcast.sources.tables import SCHEMAS, get_table_path
from panelcast.sources.workspace import Folder


def read_parquet_stream(
    spark: SparkSession, path: str, table: str, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files at `path`, oldest first, using the declared schema of `table`."""
    # By default Spark would skip a file whose modification time is a week behind the newest it has seen.
    reader = spark.readStream.schema(SCHEMAS[table]).option("maxFileAge", "36500d")
    source = Folder(spark, path)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if source.is_file():
        # The file source accepts only directories and globs, so pass a single file as a glob that matches it.
        return reader.parquet(
            f"{source.path.removesuffix(source.name)}{{{source.name}}}"
        )
    return reader.parquet(source.path)


def read_table_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table in `data_dir` as a file stream."""
    return read_parquet_stream(spark, get_table_path(data_dir, table), table)


def run_foreach_batch(
    stream: DataFrame,
    root: str,
    output_mode: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> None:
    """Call `process_batch` on each micro-batch. The last batch may be replayed after a restart.

    If `every` is a trigger interval such as "10 minutes", the query runs until it is stopped. Otherwise this
    returns once all available data has been processed.
    """
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{root}/checkpoint"
    )
    writer = (
        writer.trigger(availableNow=True)
        if every is None
        else writer.trigger(processingTime=every)
    )
    writer.foreachBatch(process_batch).start().awaitTermination()


def write_stream_to_change_log(
    stream: DataFrame,
    root: str,
    table: ChangeLog,
    every: str | None,
    write_batch: Callable[[int, DataFrame], None] | None = None,
) -> DataFrame:
    """Write each micro-batch to `table` under the same batch ID, and return the table's contents.

    Updated rows are written as is, unless `write_batch` is given to derive and write the changes. A replayed batch
    that was already written goes to the noop sink, because a stateful query must consume it to commit its state.
    """
    if (
        table.holds(0)
        and not Folder(stream.sparkSession, f"{root}/checkpoint").exists()
    ):
        raise FileExistsError(
            f"{table.folder.path} was written by a stream whose checkpoint is gone"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.holds(batch_id):
            batch_df.write.format("noop").mode("append").save()
        else:
            (write_batch or table.write)(batch_id, batch_df)

    run_foreach_batch(stream, root, "update", process_batch, every)
    return table.read()

"""Read a folder of text files as a DataFrame of numbered lines."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    replace,
    url_decode,
)


def with_fixed_splits(scan_df: DataFrame) -> DataFrame:
    """Pin a file scan's input splits so that all later queries use the same ones.

    Otherwise, each query would recompute the splits based on the cluster's current core count.
    """
    spark = scan_df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(scan_df._jdf.rdd(), scan_df._jdf.schema()),
        spark,
    )


def prune_partitions(scan_df: DataFrame, partition_ids: Iterable[int]) -> DataFrame:
    """Prune a scan with fixed splits to the given partitions. Unlike a filter, this avoids reading the others."""
    spark = scan_df.sparkSession
    partition_filter = spark._jvm.PythonUtils.toSeq(list(partition_ids)).toSet()
    pruned_rdd = spark._jvm.org.apache.spark.rdd.PartitionPruningRDD.create(
        scan_df._jdf.rdd(), partition_filter
    )
    return DataFrame(
        spark._jsparkSession.createDataFrame(pruned_rdd, scan_df._jdf.schema()), spark
    )


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return (file_name, line_no, line) for every line of the CSV files directly inside `folder`.

    Large files are split across tasks as usual. Lines are numbered within each split, then offset by the
    total line count of the preceding splits.
    """
    raw_df = spark.read.option("pathGlobFilter", "*.[cC][sS][vV]*").text(str(folder))
    lines_df = with_fixed_splits(
        raw_df.select(
            url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))).alias(
                "file_name"
            ),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line"),
        )
    )
    splits_df = lines_df.groupBy("file_name", "split").agg(
        count("*").alias("n_lines"), F.max("serial").alias("last")
    )
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    offsets_df = splits_df.select(
        "file_name", "split", (cumulative_lines - col("last")).alias("shift")
    )
    line_no = (col("serial") + col("shift")).cast("int")
    return lines_df.join(offsets_df, ["file_name", "split"]).select(
        "file_name", line_no.alias("line_no"), "line"
    )

"""Summary queries over a panel registered as a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from panelcast.functions.numbers import sum_money
from panelcast.operators.ranking import with_rank
from panelcast.sources.workspace import materialize


def summarize_yearly_sales(spark: SparkSession, table_name: str) -> DataFrame:
    """Aggregate sales by store and year, and rank the stores within each year.

    The totals are materialized, so the result stays valid if the table is replaced.
    """
    grouped = spark.table(table_name).groupBy("store_number", "year")
    yearly_totals = grouped.agg(
        count("*").alias("n_weeks"),
        F.max("date").alias("last_date"),
        sum_money("total_sales").alias("total_sales"),
    )
    return with_rank(materialize(yearly_totals), "sales_rank", "year", "total_sales")

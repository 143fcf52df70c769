"""Publish forecasts as CSV files with a row index, and as a table of the current forecast per store and week."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col

from panelcast.functions.frames import null_safe_join, filter_to_load_range
from panelcast.layout import FORECAST_COLUMN, DEFAULT_HORIZON, Layout
from panelcast.operators.forecast_log import (
    RUN_KEYS,
    STORE_WEEK_KEYS,
    get_latest_per_week,
    with_completeness,
)
from panelcast.operators.ranking import with_row_index
from panelcast.sources.csv import read_csv, write_csv
from panelcast.sources.stored_table import (
    StoredTable,
    append_new_rows,
    quarter_partition,
)
from panelcast.sources.workspace import materialize

log = logging.getLogger(__name__)

CURRENT_SCHEMA = (
    "store_number bigint, date date, fc_base_units double, origin_date date, n_runs int"
)


def write_forecasts(forecasts: DataFrame, layout: Layout, output: str) -> DataFrame:
    """Write CSV files with a `row_index` ordered by key and date, the key columns, `Date` and `FC_Base_Units`.

    Returns the forecasts, including any extra columns, from the checkpoint created while indexing them.
    """
    indexed, n_rows = with_row_index(
        forecasts, "row_index", *map(asc_nulls_last, layout.keys), layout.date
    )
    value_columns = col(layout.date).alias("Date"), col(FORECAST_COLUMN).alias(
        "FC_Base_Units"
    )
    write_csv(indexed.select("row_index", *layout.keys, *value_columns), output)
    log.info("Wrote %d forecasts to %s", n_rows, output)
    return indexed.drop("row_index")


def read_forecasts(
    spark: SparkSession, path: str, key_schema: str = "store_number bigint"
) -> DataFrame:
    """Read the output of `write_forecasts`, given the DDL schema of its key columns."""
    return read_csv(
        spark,
        path,
        f"row_index bigint, {key_schema}, date date, {FORECAST_COLUMN} double",
    )


def merge_runs(runs: DataFrame, root: str, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Upsert a batch of whole forecast runs into the table at `root`/current, and return that table.

    Complete runs are appended to `root`/accepted and incomplete ones to `root`/quarantine. The weeks covered by
    the batch are then recomputed from all accepted runs, so the merge is idempotent, independent of batch order
    and safe to retry after a failure.
    """
    validated = materialize(with_completeness(runs, horizon))
    row_keys = [*RUN_KEYS, "date"]
    complete = validated.filter("complete").drop("complete")
    append_new_rows(
        validated.filter("NOT complete").drop("complete"),
        f"{root}/quarantine",
        row_keys,
    )
    accepted = append_new_rows(complete, f"{root}/accepted", row_keys)
    latest = get_latest_per_week(
        null_safe_join(
            filter_to_load_range(accepted, complete, "date"),
            complete,
            STORE_WEEK_KEYS,
            "left_semi",
        )
    )
    table = StoredTable(
        runs.sparkSession, root, CURRENT_SCHEMA, STORE_WEEK_KEYS, quarter_partition()
    )
    table.upsert(latest)
    return table.read()

"""One-week-ahead forecasts per store, updated incrementally by an ARIMA(0,1,1) model that is never refitted."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from panelcast.layout import FORECAST_COLUMN, STORE_LAYOUT
from panelcast.operators.quality import raise_series_error
from panelcast.sources.change_log import ChangeLog
from panelcast.sources.workspace import generate_run_path
from panelcast.streaming.runner import write_stream_to_change_log, read_table_stream

UPDATES_SCHEMA = "store_number bigint, n_obs bigint, date date, fc_base_units double, rmse double, n_stale bigint"
STATE_SCHEMA = "n_obs bigint, last_day bigint, forecast double, squared_errors double, n_stale bigint"


def updates_table(spark: SparkSession, root: str) -> ChangeLog:
    """Return the output table of `update_forecasts` under `root`."""
    return ChangeLog(spark, f"{root}/current", UPDATES_SCHEMA, STORE_LAYOUT.keys)


def update_forecasts(
    weeks: DataFrame, root: str, ma: float = -0.7, every: str | None = None
) -> DataFrame:
    """Maintain each store's one-week-ahead forecast and the `rmse` of its past forecasts in `root`/current.

    Each week adjusts the forecast by (1 + `ma`) times its error, so the state is only five values per store.
    Batches must arrive in date order: a week that is not newer than the store's last one is skipped
    and counted in `n_stale`.
    """
    gain = 1.0 + ma
    output_schema = StructType.fromDDL(f"store string, {STATE_SCHEMA}")

    def update_state(
        key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        observations = sorted(
            week
            for pdf in pdfs
            for week in zip(pdf["day"].tolist(), pdf["sales"].tolist())
        )
        first_day, first_sales = observations[0]
        n_obs, last_day, forecast, squared_errors, n_stale = state.getOption or (
            0,
            first_day - 1,
            first_sales,
            0.0,
            0,
        )
        for day, sales in observations:
            if day <= last_day:
                n_stale += 1
                continue
            error = sales - forecast
            n_obs = n_obs + 1
            last_day = day
            forecast = forecast + gain * error
            squared_errors += error * error
        state.update((n_obs, last_day, forecast, squared_errors, n_stale))
        yield pd.DataFrame([(key[0], *state.get)], columns=output_schema.names)

    # Cast the key to string because pandas would convert large integers to floats in a column with nulls.
    store_sales = weeks.selectExpr(
        "string(store_number) AS store",
        "unix_date(date) AS day",
        "total_sales AS sales",
    )
    states = store_sales.groupBy("store").applyInPandasWithState(
        update_state, output_schema, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )
    updates = states.selectExpr(
        "bigint(store) AS store_number",
        "n_obs",
        "date_from_unix_date(int(last_day) + 7) AS date",
        f"forecast AS {FORECAST_COLUMN}",
        "sqrt(try_divide(squared_errors, n_obs - 1)) AS rmse",
        "n_stale",
    )
    return write_stream_to_change_log(
        updates, root, updates_table(weeks.sparkSession, root), every
    )


def stream_forecast_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all store-weeks and return each store's next forecast; a week skipped as stale raises an error."""
    weeks = read_table_stream(spark, data_dir, "store_weeks")
    updates = update_forecasts(weeks, generate_run_path(spark, "forecast-update"))
    stale_check = when(
        col("n_stale") > 0,
        raise_series_error(STORE_LAYOUT, "had weeks that arrived out of order"),
    )
    return updates.withColumn(
        FORECAST_COLUMN, stale_check.otherwise(col(FORECAST_COLUMN))
    ).drop("n_stale")

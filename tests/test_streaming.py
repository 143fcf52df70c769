"""Tests that streaming results match batch results regardless of micro-batch boundaries, restarts and replays."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

import pytest

from panelcast.cli import main
from panelcast.sources.tables import read_table
from panelcast.streaming.forecast_monitor import monitor_forecasts, signals_table
from panelcast.streaming.forecast_update import update_forecasts, updates_table
from panelcast.streaming.runner import read_parquet_stream
from panelcast.streaming.weekly_totals import totals_table
from tests import awkward
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    collect_rows,
    run_duckdb_query,
)

TABLE_FACTORIES = {
    "stream-totals": totals_table,
    "stream-forecasts": updates_table,
    "stream-monitor": signals_table,
}


def run_stream_with_restarts(
    command: str, table: str, rows: list[tuple], root_dir, *extra_args: str
) -> None:
    """Write the rows as three input files and run the stream after each, asserting existing table files are unchanged.

    The second run's checkpoint commit is deleted to simulate a crash before commit and force a replay.
    """
    boundaries = [0, len(rows) // 2, len(rows) * 9 // 10, len(rows)]
    for batch_id, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
        awkward.write_rows(
            root_dir / "arrivals" / f"{batch_id}.parquet", table, rows[start:end]
        )
        old_mtimes = get_file_mtimes(root_dir / "current")
        main(
            [
                command,
                f"--arrivals={root_dir / 'arrivals'}",
                f"--root={root_dir}",
                *extra_args,
            ]
        )
        assert old_mtimes.items() <= get_file_mtimes(root_dir / "current").items()
        if batch_id == 1:
            for commit_file in ("1", ".1.crc"):
                (root_dir / "checkpoint" / "commits" / commit_file).unlink(
                    missing_ok=True
                )


@pytest.mark.parametrize("command", ["stream-totals", "stream-spells"])
def test_single_late_record_writes_one_row(spark, tmp_path, command):
    rows = [
        row for row in awkward.invoice_lines() if row[1] not in awkward.INVALID_DATES
    ]
    for batch_id, batch_rows in enumerate((rows, rows[:1])):
        awkward.write_rows(
            tmp_path / "arrivals" / f"{batch_id}.parquet", "invoice_lines", batch_rows
        )
        main([command, f"--arrivals={tmp_path / 'arrivals'}", f"--root={tmp_path}"])
    assert spark.read.parquet(str(tmp_path / "current" / "batch=1")).count() == 1


def test_closed_weeks_and_late_records_are_written_exactly_once(
    spark, awkward_dir, tmp_path
):
    rows = sorted(awkward.invoice_lines(), key=lambda row: row[-1])
    run_stream_with_restarts("stream-closed-weeks", "invoice_lines", rows, tmp_path)
    closed_df, late_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("closed", "late")
    )
    assert closed_df.select("batch").distinct().count() > 1
    assert_same_rows(
        collect_rows(closed_df.drop("batch")),
        run_duckdb_query("stream_closed_weeks", awkward_dir),
    )

    first_seen = {
        repr(row[:-1]): row
        for row in reversed(rows)
        if row[1] not in awkward.INVALID_DATES
    }
    expected = []
    for row in first_seen.values():
        sale_date = datetime.strptime(row[1], "%m/%d/%Y")
        if row[-1] >= sale_date + timedelta(days=14 - sale_date.isoweekday() % 7):
            expected.append((row[0], row[-1]))
    assert sorted(
        (row["line_id"], row["loaded_at"]) for row in collect_rows(late_df)
    ) == sorted(expected)


def test_out_of_order_week_is_counted_as_stale(spark, tmp_path):
    rows = awkward.make_panel_rows(1, [10, 99, 20])
    for batch_id, batch_rows in enumerate(([rows[2], rows[0]], [rows[1]])):
        awkward.write_rows(
            tmp_path / "arrivals" / f"{batch_id}.parquet", "store_weeks", batch_rows
        )
        os.utime(
            tmp_path / "arrivals" / f"{batch_id}.parquet",
            (1e9 + batch_id, 1e9 + batch_id),
        )
    weeks = read_parquet_stream(
        spark, str(tmp_path / "arrivals"), "store_weeks", max_files=1
    )
    (state,) = collect_rows(update_forecasts(weeks, str(tmp_path)))
    assert (
        state["n_obs"],
        state["n_stale"],
        state["fc_base_units"],
        state["rmse"],
    ) == pytest.approx((2, 1, 13, 10))


def test_processing_time_trigger_ingests_new_files_with_old_mtimes(
    spark, awkward_dir, tmp_path
):
    rows = awkward.store_weeks()
    input_dir = tmp_path / "arrivals"
    awkward.write_rows(input_dir / "0.parquet", "store_weeks", rows[::2])
    awkward.write_rows(tmp_path / "1.parquet", "store_weeks", rows[1::2])
    os.utime(tmp_path / "1.parquet", (1e9, 1e9))
    weeks = read_parquet_stream(spark, str(input_dir), "store_weeks")
    log = read_table(spark, awkward_dir, "forecast_log")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            monitor_forecasts, weeks, log, str(tmp_path), every="1 second"
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            (tmp_path / "1.parquet").rename(input_dir / "1.parquet")
            query.processAllAvailable()
        finally:
            query.stop()
    assert_same_rows(
        collect_rows(future.result()),
        run_duckdb_query("stream_forecast_monitor", awkward_dir),
    )

"""End-to-end CLI tests for the batch jobs, including failure recovery and idempotent reruns."""

import csv
import logging
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from panelcast.cli import main
from panelcast.jobs.ingest import load_sales
from panelcast.jobs.publish import merge_runs, read_forecasts
from panelcast.jobs.refresh import PanelStore
from panelcast.jobs.resumable import ResumableForecastRun
from panelcast.layout import STORE_LAYOUT
from panelcast.operators import arima
from panelcast.operators.invoices import weekly_sales
from panelcast.operators.weekly import build_feature_panel
from panelcast.plans.forecasting.automatic import (
    invoices_to_forecast,
    resumable_forecast_run,
)
from panelcast.plans.preparation.panels import (
    prepare_product_panel,
    prepare_weekly_panel,
)
from panelcast.sources.csv import read_csv, write_csv
from panelcast.sources.stored_table import StoredTable
from panelcast.sources.tables import SCHEMAS, read_table, register_view
from tests import awkward
from tests.support import (
    assert_same_rows,
    column_to_array,
    get_file_mtimes,
    group_rows,
    collect_rows,
    run_duckdb_query,
    read_table_rows,
)

# Synthetic test data.
SALES_CSV = """Date,Remark,STORE NUMBER,Sale (Dollars)
12/31/2023,"two
lines, ""quoted"" \\",10,10.50
12/31/2023,,10,4.50
01/06/2024,,10.0,5.00
1/14/2024,,10,7.25
02/30/2024,,10,99.00
 1/14/2024,,10,99.00
01/07/2024,,20,8.00
01/08/2024,,20,-3.00
01/15/2024,,20,
01/16/2024,,20,NaN
12/20/2023,,30,50.00
01/13/2024,,30,6.00
01/20/2024,,NA,2.00
"""


def run_cli(command: str, *args, **paths) -> None:
    main(
        [
            command,
            *map(str, args),
            *(f"--{name}={value}" for name, value in paths.items()),
        ]
    )


def read_csv_rows(directory: Path) -> list[dict]:
    texts = [
        part.read_text(encoding="utf-8") for part in sorted(directory.glob("*.csv"))
    ]
    return [
        row for text in texts for row in csv.DictReader(text.splitlines(keepends=True))
    ]


def test_prepare_stores_reads_csv_overwrites_output_and_logs_row_count(
    spark, tmp_path, caplog
):
    (tmp_path / "sales.csv").write_text(SALES_CSV)
    with caplog.at_level(logging.INFO, "panelcast"):
        for _ in range(2):
            run_cli(
                "prepare-stores",
                lines=tmp_path / "sales.csv",
                output=tmp_path / "panel",
            )
    assert "a panel of 9 rows" in caplog.text
    rows = read_csv_rows(tmp_path / "panel")
    assert list(rows[0]) == [
        "store_number",
        "date",
        "total_sales",
        "day",
        "month",
        "year",
        "random_number",
    ]
    assert {row["date"] for row in rows} == {"2023-12-31", "2024-01-07", "2024-01-14"}
    sales = {
        store: column_to_array(weeks, "total_sales").tolist()
        for store, weeks in group_rows(rows, "store_number").items()
    }
    assert sales == {"10": [20, 0, 7.25], "20": [0, 5, 0], "NA": [0, 0, 2]}
    assert sorted(
        np.unique(column_to_array(rows, "random_number"), return_counts=True)[1]
    ) == [1, 1, 1, 1, 1, 4]


def test_week_start_fill_noise_and_regressors_are_configurable(spark, tmp_path):
    (tmp_path / "sales.csv").write_text(SALES_CSV)
    panel_path = tmp_path / "panel"
    output_path = tmp_path / "forecasts"
    run_cli(
        "prepare-stores",
        "--week-start=monday",
        "--fill-noise=per_row",
        lines=tmp_path / "sales.csv",
        output=panel_path,
    )
    rows = read_csv_rows(panel_path)
    assert {row["date"] for row in rows} == {"2024-01-01", "2024-01-08", "2024-01-15"}
    assert len({row["random_number"] for row in rows}) == len(rows) == 6

    intermittent_rows = awkward.make_panel_rows(
        1, np.where(awkward.arma(100) > 1, 500, 0)
    )
    awkward.write_rows(tmp_path / "rare.parquet", "store_weeks", intermittent_rows)
    forecasts = []
    for seed in (1, 2):
        run_cli(
            "forecast-stores",
            "--regressors=month",
            f"--seed={seed}",
            panel=tmp_path / "rare.parquet",
            output=output_path,
        )
        forecasts.append(read_csv_rows(output_path))
    assert forecasts[0] == forecasts[1]


def test_prepare_stores_fails_on_unparseable_amount(spark, tmp_path):
    (tmp_path / "sales.csv").write_text(SALES_CSV + "1/14/2024,,10,$1.50\n")
    with pytest.raises(Exception, match=r"Cannot read as double: \$1.50"):
        run_cli(
            "prepare-stores", lines=tmp_path / "sales.csv", output=tmp_path / "panel"
        )


def test_job_rejects_output_path_that_overwrites_input(spark, tmp_path):
    (tmp_path / "sales.csv").write_text(SALES_CSV)
    with pytest.raises(ValueError, match="would replace the input"):
        run_cli(
            "prepare-stores", lines=tmp_path / "sales.csv", output=tmp_path.as_uri()
        )
    assert (tmp_path / "sales.csv").exists()


def test_forecast_stores_writes_csv_registers_view_and_validates_series(
    spark, tmp_path
):
    (tmp_path / "sales.csv").write_text(SALES_CSV)
    panel_path = tmp_path / "panel"
    output_path = tmp_path / "forecasts"
    run_cli(
        "invoices-to-forecast",
        lines=tmp_path / "sales.csv",
        panel=panel_path,
        output=output_path,
    )
    assert [row["Date"] for row in read_csv_rows(output_path)][:18:17] == [
        "2024-01-21",
        "2024-05-19",
    ]

    run_cli("forecast-stores", "--first=2", panel=panel_path, output=output_path)
    rows = read_csv_rows(output_path)
    assert list(rows[0]) == ["row_index", "store_number", "Date", "FC_Base_Units"]
    assert column_to_array(rows, "row_index").tolist() == list(range(1, 37))
    assert [(row["store_number"], row["Date"]) for row in rows[17:19]] == [
        ("10", "2024-05-12"),
        ("20", "2024-01-14"),
    ]
    assert spark.table("store_panel").count() == 9

    (panel_path / "extra.csv").write_text(
        ",".join(read_csv_rows(panel_path)[0]) + "\n20,NA,1,1,1,2024,0.5\n"
    )
    with pytest.raises(Exception, match='"store_number":20} has a missing date'):
        run_cli("forecast-stores", panel=panel_path, output=output_path)
    assert read_csv_rows(output_path) == rows

    run_cli(
        "forecast-stores",
        panel=panel_path,
        output=output_path,
        unsound=tmp_path / "unsound",
    )
    assert {row["store_number"] for row in read_csv_rows(output_path)} == {"10", "NA"}
    assert [
        (row["store_number"], row["null_dates"])
        for row in read_csv_rows(tmp_path / "unsound")
    ] == [("20", "1")]


def test_product_panel_round_trips_through_csv(spark, awkward_dir, tmp_path):
    lines_path, catalog_path = (
        f"{awkward_dir}/{name}.parquet" for name in ("invoice_lines", "product_catalog")
    )
    run_cli("prepare-products", lines=lines_path, catalog=catalog_path, output=tmp_path)
    written_rows = collect_rows(
        read_csv(spark, str(tmp_path), SCHEMAS["product_weeks"])
    )
    assert {"NA", "", None} <= {row["unique_id"] for row in written_rows}
    assert_same_rows(
        written_rows,
        collect_rows(prepare_product_panel(spark, awkward_dir)),
        rel=0,
        abs_tol=0,
    )


def test_forecast_products_respects_horizon_and_reports_invalid_series(
    spark, awkward_dir, tmp_path
):
    paths = {name: tmp_path / name for name in ("panel", "output", "unsound")}
    write_csv(read_table(spark, awkward_dir, "product_weeks"), paths["panel"])
    with pytest.raises(SystemExit):
        run_cli("forecast-products", "--horizon=0", **paths)
    run_cli("forecast-products", "--horizon=3", **paths)

    report = {
        row["unique_id"]: row
        for row in run_duckdb_query("validate_product_series", awkward_dir)
    }
    results = group_rows(
        collect_rows(read_forecasts(spark, str(paths["output"]), "unique_id string")),
        "unique_id",
    )
    assert results.keys() == {key for key, row in report.items() if row["sound"]}
    assert {
        row["unique_id"] for row in read_csv_rows(paths["unsound"])
    } == report.keys() - results.keys()
    for key, rows in results.items():
        assert [(row["date"] - report[key]["last_date"]).days for row in rows] == [
            7,
            14,
            21,
        ]
        assert np.isfinite(column_to_array(rows, "fc_base_units")).all()
    assert set(column_to_array(results["constant"], "fc_base_units")) == {0.1}


def test_incremental_ingest_loads_only_new_files(spark, awkward_dir, tmp_path):
    paths = {name: tmp_path / name for name in ("exports", "table", "quarantine")}
    paths["exports"].mkdir()
    lines_by_file = group_rows(
        read_table_rows(awkward_dir, "export_lines"), "file_name", "line_no"
    )
    expected_by_file = group_rows(
        run_duckdb_query("ingest_invoice_exports", awkward_dir), "file_name", "line_no"
    )
    expected_rows = []
    for file_names in (["plain.csv", "broken.csv"], ["mixed up.csv", "clash.csv"], []):
        for name in file_names:
            (paths["exports"] / name).write_bytes(
                "".join(f"{row['line']}\r\n" for row in lines_by_file[name]).encode()
            )
            expected_rows += expected_by_file[name]
        run_cli("ingest-exports", **paths)
        valid_df = (
            spark.read.parquet(str(paths["table"]))
            .withColumn("status", lit("ok"))
            .select(*expected_rows[0])
        )
        assert_same_rows(
            collect_rows(valid_df),
            [row for row in expected_rows if row["status"] == "ok"],
        )
        quarantined_rows = collect_rows(spark.read.parquet(str(paths["quarantine"])))
        assert len(quarantined_rows) == sum(
            row["status"] != "ok" for row in expected_rows
        )
        assert all(
            row["line"] == lines_by_file[row["file_name"]][row["line_no"] - 1]["line"]
            for row in quarantined_rows
        )


def stop(*_, **__):
    raise InterruptedError


@pytest.mark.parametrize(
    "stopped_in",
    [
        None,
        (PanelStore, "_differences"),
        (StoredTable, "upsert"),
        (StoredTable, "_publish"),
    ],
)
def test_incremental_refresh_matches_full_rebuild_even_if_interrupted(
    spark, awkward_dir, tmp_path, monkeypatch, stopped_in
):
    lines_df = read_table(spark, awkward_dir, "invoice_lines")
    PanelStore(spark, str(tmp_path)).refresh(lines_df, through=datetime(2023, 12, 10))
    if stopped_in:
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(*stopped_in, stop)
            PanelStore(spark, str(tmp_path)).refresh(
                lines_df, through=datetime(2024, 3, 14)
            )
    run_cli(
        "refresh-panel", lines=f"{awkward_dir}/invoice_lines.parquet", root=tmp_path
    )

    panel_store = PanelStore(spark, str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path)
    assert panel_store.loaded_through() == datetime(2024, 3, 22, 3)
    assert_same_rows(
        collect_rows(panel_store.panel.read()),
        collect_rows(prepare_weekly_panel(spark, awkward_dir)),
        rel=0,
        abs_tol=0,
    )
    assert (
        panel_store.refresh(lines_df).isEmpty()
        and get_file_mtimes(tmp_path) == mtimes_before
    )


def test_refresh_of_recent_weeks_prunes_old_quarter_partitions(spark, tmp_path):
    sales = [(awkward.week(t), store) for t in range(61) for store in (1, None)]
    rows = [
        (f"{day:%m/%d/%Y}", store, 1.5, datetime(2030, 1, 1))
        for day, store in sales[:-2]
    ]
    rows += [
        (f"{day:%m/%d/%Y}", store, 2.0, datetime(2030, 1, 2))
        for day, store in sales[-3:]
    ]
    lines_df = spark.createDataFrame(
        rows,
        "date string, store_number long, sale_dollars double, loaded_at timestamp_ntz",
    )
    panel_store = PanelStore(spark, str(tmp_path))
    panel_store.refresh(lines_df, through=rows[-1][-1] - timedelta(hours=1))

    oldest_partition = min((tmp_path / "panel" / "current").glob("part=*"))
    original_contents = {
        path: path.read_bytes() for path in oldest_partition.glob("*.parquet")
    }
    for path in original_contents:
        path.write_bytes(b"unreadable, as made up for the test")
    assert sorted(
        row.change_type for row in panel_store.refresh(lines_df).collect()
    ) == ["insert", "insert", "update"]
    assert spark.read.parquet(f"{panel_store.totals.folder.path}/batch=1").count() == 3
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert_same_rows(
        collect_rows(panel_store.panel.read()),
        collect_rows(build_feature_panel(weekly_sales(lines_df), STORE_LAYOUT.keys)),
    )


def test_load_sales_writes_table_readable_by_downstream_jobs(
    spark, awkward_dir, tmp_path, setting
):
    lines_df = read_table(spark, awkward_dir, "invoice_lines")
    table_path = tmp_path / "invoice_lines.parquet"
    write_csv(
        lines_df.toDF(*map(str.upper, lines_df.columns)).coalesce(1), tmp_path / "csv"
    )
    setting("spark.sql.files.maxPartitionBytes", "9000")
    run_cli("load-sales", file=tmp_path / "csv", table=table_path)
    totals = collect_rows(load_sales(spark, str(tmp_path / "csv"), str(table_path)))
    assert sorted(map(repr, spark.read.parquet(str(table_path)).collect())) == sorted(
        map(repr, lines_df.collect())
    )
    remarks = [
        row["remark"] for row in collect_rows(lines_df) if row["remark"] is not None
    ]
    expected = [
        lines_df.count(),
        len(remarks),
        sum("\n" in remark for remark in remarks),
        sum(map(len, remarks)),
    ]
    assert [
        column_to_array(totals, name).sum()
        for name in ("n_lines", "n_remarks", "n_multiline", "remark_chars")
    ] == expected

    run_cli("forecast-items", lines=table_path, output=tmp_path / "items")
    item_forecasts = collect_rows(spark.read.parquet(str(tmp_path / "items")))
    assert_same_rows(
        item_forecasts, run_duckdb_query("forecast_store_items", awkward_dir)
    )


def test_forecast_stores_reads_panel_from_cached_view(spark, tmp_path):
    awkward.write_rows(
        tmp_path / "store_weeks.parquet",
        "store_weeks",
        awkward.make_panel_rows(1, [5, 5, 5]),
    )
    register_view(
        read_table(spark, str(tmp_path), "store_weeks"), "weekly_sales", cache=True
    )
    (tmp_path / "store_weeks.parquet").unlink()
    run_cli(
        "forecast-stores", panel="table:weekly_sales", output=tmp_path / "forecasts"
    )
    assert (
        column_to_array(read_csv_rows(tmp_path / "forecasts"), "FC_Base_Units").tolist()
        == [5] * 18
    )
    spark.catalog.dropTempView("weekly_sales")


def test_resumed_run_matches_uninterrupted_run(spark, awkward_dir, tmp_path):
    panel_df = read_table(spark, awkward_dir, "store_weeks")
    assert (
        ResumableForecastRun(spark, str(tmp_path), STORE_LAYOUT, chunks=2).start(
            panel_df, max_chunks=1
        )
        == 1
    )
    first_chunk_mtimes = get_file_mtimes(tmp_path / "output")
    partial_file = tmp_path / "output" / "chunk=1" / "part-0.parquet"
    partial_file.parent.mkdir()
    partial_file.write_bytes(b"cut off, as made up for the test")

    resumed_run = ResumableForecastRun(spark, str(tmp_path), STORE_LAYOUT)
    assert {row["attempt"] for row in collect_rows(resumed_run.forecasts())} == {1}
    assert resumed_run.start(panel_df.limit(0)) == 0
    assert (
        first_chunk_mtimes.items() <= get_file_mtimes(tmp_path).items()
        and not partial_file.exists()
    )
    assert_same_rows(
        collect_rows(resumed_run.forecasts().drop("attempt")),
        collect_rows(arima.forecast(panel_df, STORE_LAYOUT)),
        abs_tol=1e-6,
    )

    final_mtimes = get_file_mtimes(tmp_path)
    with pytest.raises(ValueError, match="horizon other than 4"):
        ResumableForecastRun(spark, str(tmp_path), STORE_LAYOUT, horizon=4).start(
            panel_df
        )
    run_cli(
        "resumable-forecast", panel=f"{awkward_dir}/store_weeks.parquet", root=tmp_path
    )
    assert get_file_mtimes(tmp_path) == final_mtimes


def test_resumable_run_processes_two_stores_in_separate_attempts(spark, tmp_path):
    rows = awkward.make_panel_rows(1, [5, 5]) + awkward.make_panel_rows(None, [7])
    awkward.write_rows(tmp_path / "store_weeks.parquet", "store_weeks", rows)
    forecasts = collect_rows(resumable_forecast_run(spark, str(tmp_path)))
    assert sorted(row["attempt"] for row in forecasts) == [1] * 18 + [2] * 18


def test_merge_runs_is_order_independent_and_idempotent(spark, awkward_dir, tmp_path):
    forecast_log_df = read_table(spark, awkward_dir, "forecast_log")
    merge_runs(
        forecast_log_df.filter(col("origin_date") >= awkward.week(104)), str(tmp_path)
    )
    for _ in range(2):
        run_cli("merge-runs", runs=f"{awkward_dir}/forecast_log.parquet", root=tmp_path)
    current_df = spark.read.parquet(str(tmp_path / "current")).drop("part")
    assert_same_rows(
        collect_rows(current_df), run_duckdb_query("upsert_forecast_runs", awkward_dir)
    )
    assert (
        spark.read.parquet(str(tmp_path / "quarantine")).count() == 6 + 18 + 4 + 19 + 1
    )


def test_export_writes_missing_values_as_na_and_preserves_precision(
    spark, awkward_dir, tmp_path
):
    run_cli(
        "export-forecasts", runs=f"{awkward_dir}/forecast_log.parquet", output=tmp_path
    )
    rows_by_store = group_rows(read_csv_rows(tmp_path), "store_number", "Date")
    assert [row["FC_Base_Units"] for row in rows_by_store["4"][:3]] == ["NA"] * 3
    assert float(rows_by_store["6"][0]["FC_Base_Units"]) == 1 / 3 * 1e-7
    assert rows_by_store["NA"][-1] == read_csv_rows(tmp_path)[-1]


def test_cli_fits_models_forecasts_and_runs_queries(spark, awkward_dir, tmp_path):
    panel_path = f"{awkward_dir}/store_weeks.parquet"
    run_cli("fit-models", panel=panel_path, output=tmp_path / "models")
    run_cli(
        "forecast-from-models",
        "--horizon=2",
        panel=panel_path,
        fitted=tmp_path / "models",
        output=tmp_path / "forecasts",
    )
    run_cli(
        "query", "zero_week_profile", tables=awkward_dir, output=tmp_path / "stores"
    )
    forecasts_df, stores_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("forecasts", "stores")
    )
    assert (
        forecasts_df.filter("fc_base_units IS NOT NULL").count()
        == 2 * stores_df.count()
    )

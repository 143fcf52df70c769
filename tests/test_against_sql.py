"""Check that every query with a SQL equivalent returns the same rows as DuckDB."""

import random
from datetime import datetime

import pytest

from panelcast.catalog import get_named_queries
from panelcast.operators.invoices import RANKED_VERSIONS
from tests.awkward import INF, NAN, write_rows
from tests.support import SQL_FILES, assert_same_rows, collect_rows, run_duckdb_query

QUERIES = get_named_queries()
NOISE_FREE_SQL_NAMES = {
    "prepare_weekly_panel": "store_panel_without_noise",
    "prepare_product_panel": "product_panel_without_noise",
    "weekly_store_features": "store_features_without_noise",
    "repair_product_panel": "repaired_panel_without_noise",
    "future_regressors": "future_weeks_without_noise",
}


@pytest.mark.parametrize("name", sorted(SQL_FILES.keys() & QUERIES.keys()))
def test_query_matches_reference_sql(spark, data_dir, name):
    expected = run_duckdb_query(name, data_dir)
    assert expected
    assert_same_rows(collect_rows(QUERIES[name](spark, data_dir)), expected)


def test_restated_totals_match_sql_for_any_number_of_line_versions(spark, tmp_path):
    # Synthetic invoice lines.
    choice, rows = random.Random(0).choice, []
    version_counts = [1, 2, 3] * 30 + [
        RANKED_VERSIONS - 1,
        RANKED_VERSIONS,
        RANKED_VERSIONS + 1,
        3 * RANKED_VERSIONS,
    ]
    for line_id, num_versions in [
        *enumerate(version_counts),
        (None, 2 * RANKED_VERSIONS),
    ]:
        for _ in range(num_versions):
            date_str = choice(
                [
                    "1/7/2024",
                    "01/07/2024",
                    "1/14/2024",
                    "12/31/2023",
                    "2/30/2024",
                    "",
                    None,
                ]
            )
            amount = choice([0.01, 2.5, -2.5, 0.0, None, NAN, INF])
            loaded_at = datetime(2024, 2, choice([1, 2]))
            rows.append(
                (
                    line_id,
                    date_str,
                    choice([7, 8, None]),
                    "Shop",
                    1,
                    1,
                    1.0,
                    amount,
                    None,
                    loaded_at,
                )
            )
    write_rows(tmp_path / "invoice_lines.parquet", "invoice_lines", rows)
    totals = collect_rows(QUERIES["restated_weekly_totals"](spark, str(tmp_path)))
    assert_same_rows(
        totals,
        run_duckdb_query("restated_weekly_totals", str(tmp_path)),
        rel=0,
        abs_tol=0,
    )


def test_item_forecasts_distinguish_null_and_zero_keys_and_count_duplicate_lines(
    spark, tmp_path
):
    # Synthetic invoice lines.
    choice = random.Random(0).choice
    loaded_at = datetime(2024, 7, 1)
    date_strings = [
        *(f"{month}/{day}/2024" for month in range(1, 6) for day in (1, 12, 30)),
        "",
        None,
    ]
    sales = [
        (
            choice(date_strings),
            choice([0, None, 7, 8]),
            choice([0, None, -5]),
            choice([1, 9, 0, -4, None]),
        )
        for _ in range(200)
    ]
    # Store 8 has closed. Lines with no demand keep the other stores active and give store 0 an earlier start date.
    sales += [("6/3/2024", store, 99, None) for store in (0, None, 7)] + [
        ("11/1/2023", 0, 99, -1)
    ]
    rows = [
        (1, date_str, store, "Shop", item, units, 1.0, 1.0, None, loaded_at)
        for date_str, store, item, units in sales
    ]
    write_rows(tmp_path / "invoice_lines.parquet", "invoice_lines", rows + rows[:50])
    forecasts = collect_rows(QUERIES["forecast_store_items"](spark, str(tmp_path)))
    assert len(forecasts) == 9
    assert_same_rows(forecasts, run_duckdb_query("forecast_store_items", str(tmp_path)))

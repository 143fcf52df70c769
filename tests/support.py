"""Helpers for comparing results."""

import io
import math
from collections import defaultdict
from contextlib import redirect_stdout
from pathlib import Path
from types import SimpleNamespace

import duckdb
import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

import panelcast

SQL_FILES = {path.stem: path for path in Path(panelcast.__file__).parent.rglob("*.sql")}
REGRESSORS = ("day", "month", "year", "random_number")


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode=mode)
    return buffer.getvalue()


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_duckdb_query(name: str, data_dir: str) -> list[dict]:
    """Run the named SQL file in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        result = conn.execute(SQL_FILES[name].read_text(encoding="utf-8"))
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def group_rows(
    rows: list[dict], key: str, order_by: str = "date"
) -> dict[object, list[dict]]:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[order_by]):
        groups[row[key]].append(row)
    return dict(groups)


def column_to_array(rows: list[dict], column: str) -> np.ndarray:
    return np.array([row[column] for row in rows], float)


def load_store_series(data_dir: str) -> dict[int | None, SimpleNamespace]:
    """Return each store's `dates`, target `y`, regressors `x` and `design` matrix (intercept column, then `x`)."""
    series = {}
    for store, rows in group_rows(
        read_table_rows(data_dir, "store_weeks"), "store_number"
    ).items():
        x = np.column_stack([column_to_array(rows, name) for name in REGRESSORS])
        dates = [row["date"] for row in rows]
        y = column_to_array(rows, "total_sales")
        series[store] = SimpleNamespace(
            dates=dates, y=y, x=x, design=np.column_stack([np.ones(len(y)), x])
        )
    return series


def assert_same_rows(
    actual: list[dict], expected: list[dict], rel: float = 1e-9, abs_tol: float = 1e-9
) -> None:
    """Assert that two results match, ignoring row order. Compare floats within a tolerance and other values exactly."""

    def sort_key(row):
        return repr(
            [value for value in row.values() if not isinstance(value, float | list)]
        )

    def values_match(left, right):
        if isinstance(left, list) and isinstance(right, list):
            return len(left) == len(right) and all(map(values_match, left, right))
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=rel, abs_tol=abs_tol)
        return left == right

    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for left, right in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert list(left) == list(
            right
        ), f"columns {list(left)}, expected {list(right)}"
        assert all(
            map(values_match, left.values(), right.values())
        ), f"{left}\nexpected\n{right}"

"""Check that corpus queries with a SQL equivalent match DuckDB, including on inputs with nulls."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from panelcast.llm import queries
from tests.support import assert_same_rows, collect_rows, run_duckdb_query


@pytest.fixture(scope="module")
def holed_dir(sample_dir, tmp_path_factory) -> str:
    """Return a directory of the sample documents and embeddings with every seventh text and vector set to null."""
    output_dir = tmp_path_factory.mktemp("holed")
    for name, column in (("documents", "text"), ("embeddings", "embedding")):
        table = pq.read_table(f"{sample_dir}/{name}.parquet")
        rows = [
            row if i % 7 else row | {column: None}
            for i, row in enumerate(table.to_pylist())
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.mark.parametrize(
    "name", ["nearest_embeddings", "near_duplicates", "substring_dedup"]
)
def test_query_matches_duckdb(spark, holed_dir, name):
    assert_same_rows(
        collect_rows(getattr(queries, name)(spark, holed_dir)),
        run_duckdb_query(name, holed_dir),
    )

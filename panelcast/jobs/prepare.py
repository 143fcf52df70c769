"""Preparation jobs that aggregate raw invoice lines into a weekly panel and write it as CSV."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.numbers import sum_money
from panelcast.layout import PRODUCT_LAYOUT, STORE_LAYOUT
from panelcast.operators.invoices import parse_sale_date
from panelcast.operators.weekly import build_weekly_panel
from panelcast.sources.csv import read_input, write_csv
from panelcast.sources.workspace import require_disjoint_paths

log = logging.getLogger(__name__)


class WrittenPanel(NamedTuple):
    """A written panel and its row count."""

    rows: DataFrame
    n_rows: int


def prepare_stores(
    spark: SparkSession, lines: str, output: str, *, multiline: bool = True, **options
) -> WrittenPanel:
    """Write the weekly sales panel for active stores.

    `lines` is a Parquet or CSV path. Disable `multiline` if no CSV field contains a line break, which saves a pass
    over the files. Other options are passed to `build_weekly_panel`.
    """
    require_disjoint_paths(spark, inputs=[lines], outputs=[output])
    sales = read_input(
        spark, lines, "date string, store_number bigint, sale_dollars double", multiline
    )
    measures = {STORE_LAYOUT.target: sum_money("sale_dollars")}
    return _write_panel(
        build_weekly_panel(
            sales, STORE_LAYOUT.keys, parse_sale_date(), measures, **options
        ),
        output,
    )


def prepare_products(
    spark: SparkSession,
    lines: str,
    catalog: str,
    output: str,
    *,
    multiline: bool = True,
    **options
) -> WrittenPanel:
    """Write the weekly units panel for active brands, in the format the product forecast expects.

    Lines whose item has no known brand form one series with a null id. Accepts the same options as `prepare_stores`.
    """
    require_disjoint_paths(spark, inputs=[lines, catalog], outputs=[output])
    units = read_input(
        spark, lines, "date string, item_number bigint, units_sold bigint", multiline
    )
    brands = read_input(spark, catalog, "item_number bigint, brand string", multiline)
    joined = units.join(
        brands.withColumnRenamed("brand", "unique_id"), "item_number", "left"
    )
    measures = {PRODUCT_LAYOUT.target: F.sum("units_sold").cast("double")}
    return _write_panel(
        build_weekly_panel(
            joined, PRODUCT_LAYOUT.keys, parse_sale_date(), measures, **options
        ),
        output,
    )


def _write_panel(panel: DataFrame, output: str) -> WrittenPanel:
    n_rows = write_csv(panel, output)
    log.info("Wrote a panel of %d rows to %s", n_rows, output)
    return WrittenPanel(panel, n_rows)

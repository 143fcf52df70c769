"""Scalability tests covering query plans, data skew and empty input."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id

from panelcast.catalog import get_named_queries
from panelcast.layout import PRODUCT_LAYOUT
from panelcast.operators.baselines import forecast_baselines
from panelcast.operators.exports import parse_sales
from panelcast.operators.hierarchy import build_node_series
from panelcast.operators.intermittent import forecast_croston
from panelcast.operators.invoices import restate_totals, weekly_sales
from panelcast.operators.series import average_per_date
from panelcast.sources.tables import read_table
from tests.awkward import TABLE_SCHEMAS, week, write_rows
from tests.support import get_query_plan

QUERIES = get_named_queries()


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table in TABLE_SCHEMAS:
        write_rows(data_dir / f"{table}.parquet", table, [])
    return str(data_dir)


@pytest.fixture
def stored_plans(spark, monkeypatch) -> list[str]:
    """Capture the plans of checkpointed or written DataFrames, which the final query plan no longer includes."""
    plans, df_class = [], type(spark.range(0))

    def with_plan_capture(method):
        return lambda df: plans.append(get_query_plan(df)) or method(df)

    monkeypatch.setattr(df_class, "checkpoint", with_plan_capture(df_class.checkpoint))
    monkeypatch.setattr(
        df_class, "write", property(with_plan_capture(df_class.write.fget))
    )
    return plans


@pytest.fixture
def shuffled_rows(spark, monkeypatch):
    """Return a function that executes a DataFrame and counts shuffled rows, including those upstream of checkpoints."""
    checkpointed_dfs = []
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or original_checkpoint(df),
    )

    def count_shuffled_rows(result) -> float:
        result.collect()
        plans = "".join(
            get_query_plan(df, "formatted") for df in (*checkpointed_dfs, result)
        )
        return sum(
            map(float, re.findall(r"ShuffleQueryStage.*rowCount=([\d.E+]+)", plans))
        )

    return count_shuffled_rows


@pytest.mark.parametrize("name", QUERIES)
def test_queries_handle_empty_input_and_avoid_cartesian_joins(
    spark, empty_dir, stored_plans, name
):
    result = QUERIES[name](spark, empty_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython",
        "".join(stored_plans) + get_query_plan(result),
    )
    assert result.collect() == []


def test_store_forecast_fits_and_predicts_after_single_shuffle(
    spark, empty_dir, stored_plans
):
    QUERIES["forecast_stores"](spark, empty_dir)
    cached_plan = stored_plans[0].partition("InMemoryRelation")[2]
    assert [
        cached_plan.count(node) for node in ("FileScan", "Exchange", "project(")
    ] == [1, 1, 1]


def test_weekly_sales_prunes_columns_and_partially_aggregates_before_shuffle(
    spark, sample_dir
):
    plan = get_query_plan(weekly_sales(read_table(spark, sample_dir, "invoice_lines")))
    map_side_plan = plan.split("Exchange")[1]
    assert (
        plan.count("Exchange") == plan.count("RLIKE") == 1
        and "partial_sum" in map_side_plan
    )
    assert (
        "ReadSchema: struct<date:string,store_number:bigint,sale_dollars:double>"
        in map_side_plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "ar_order_by_aicc",
        "autocorrelations",
        "differencing_orders",
        "kpss_order",
        "noise_regressor_effect",
        "regression_coefficients",
        "regression_residuals",
        "residual_ljung_box",
        "rolling_origin_baselines",
        "seasonal_decomposition",
        "weekly_outliers",
        "zero_week_profile",
    ],
)
def test_diagnostics_use_single_shuffle_and_no_python_udfs(spark, sample_dir, name):
    plan = get_query_plan(QUERIES[name](spark, sample_dir))
    assert (
        plan.count("Exchange") == plan.count("FileScan") == 1 and "Python" not in plan
    )


def test_model_stages_run_once_per_candidate_in_parallel_after_single_shuffle(
    spark, sample_dir
):
    forecasts = QUERIES["forecast_intervals"](spark, sample_dir).filter("lo_95 > 0")
    plan = get_query_plan(forecasts)
    assert [
        plan.count(f"{stage}(")
        for stage in ("simplest", "stepwise", "estimate", "project")
    ] == [1, 1, 2, 1]
    assert (
        plan.count("FileScan") == plan.count("Exchange") == 1
        and "SinglePartition" not in plan
    )
    assert len(set(forecasts.select(spark_partition_id()).collect())) > 1


def test_restatement_and_baselines_handle_million_row_hot_key(spark):
    base_df = spark.range(1_000_000, numPartitions=8)
    lines = base_df.selectExpr(
        "1 AS line_id",
        "'1/7/2024' AS date",
        "7 AS store_number",
        "0.01d AS sale_dollars",
        "timestamp(id) AS loaded_at",
    )
    assert restate_totals(lines).drop("store_number", "date").collect() == [
        (0.01, 1, 10_000.0, 999_999)
    ]
    weeks = base_df.selectExpr(
        "'hot' AS unique_id",
        "date_add('2024-01-07', int(id % 2) * 7) AS date",
        "id % 2 AS base_units",
    )
    forecasts = forecast_baselines(
        average_per_date(weeks, PRODUCT_LAYOUT), PRODUCT_LAYOUT, horizon=1
    )
    assert dict(forecasts.select("method", col("fc_base_units")).collect()) == {
        "mean": 0.5,
        "naive": 1,
        "drift": 2,
    }


@pytest.mark.parametrize(
    "line_id, n_ids", [("id % 19800", 19_800), ("least(id, 9999)", 10_000)]
)
def test_restate_totals_shuffles_about_one_row_per_line_id(
    spark, setting, shuffled_rows, line_id, n_ids
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lines = spark.range(20_000, numPartitions=4).selectExpr(
        f"{line_id} AS line_id",
        "'1/7/2024' AS date",
        "id div 20 AS store_number",
        "0.01d AS sale_dollars",
        "timestamp(id) AS loaded_at",
    )
    assert n_ids < shuffled_rows(restate_totals(lines)) < 1.2 * n_ids


def test_item_forecasts_shuffle_weekly_totals_once_and_distribute_skewed_store(
    spark, setting, shuffled_rows
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lines = spark.range(20_000, numPartitions=4).selectExpr(
        "if(id < 16000, 7, id div 400) AS store_number",
        "id div 4 AS item_number",
        "'1/' || (id % 4 * 7 + 7) || '/2024' AS date",
        "2 AS units_sold",
    )
    forecasts = forecast_croston(lines).withColumn("task", spark_partition_id())
    assert 20_000 < shuffled_rows(forecasts) < 2.1 * 20_000
    final_plan = get_query_plan(forecasts).partition("Initial Plan")[0]
    assert final_plan.count("Sort") == 1 and "Broadcast" not in final_plan
    rows_per_task = Counter(
        row.task for row in forecasts.collect() if row.store_number == 7
    )
    assert rows_per_task.total() == 4000 and max(rows_per_task.values()) < 4000 / 3


def test_parse_sales_splits_skewed_export_across_tasks(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    lines = spark.range(40_000, numPartitions=8).selectExpr(
        "if(id < 200, string(id div 10), 'outsized') AS file_name",
        "int(id) AS line_no",
        "if(id <= 200 AND id % 10 = 0, 'date,store_number,sale_dollars', '1/7/2024,' || id || ',2.50') AS line",
    )
    parsed = (
        parse_sales(lines)
        .select("file_name", "status", spark_partition_id().alias("task"))
        .collect()
    )
    rows_per_task = Counter(
        row.task for row in parsed if (row.file_name, row.status) == ("outsized", "ok")
    )
    assert rows_per_task.total() == 39_799 and max(rows_per_task.values()) <= 10_000


def test_hierarchy_zero_fills_missing_weeks_in_parallel(spark):
    rows = [
        (1, week(0), 1.25),
        (1, week(0), 1.25),
        (1, week(1), 4.0),
        (None, week(1), 8.0),
        (2, week(0), 16.0),
    ]
    panel = spark.createDataFrame(
        rows, "store_number long, date date, total_sales double"
    )
    nodes = build_node_series(
        panel,
        spark.createDataFrame([(1, "A"), (2, "A")], "store_number long, county string"),
    )
    assert (
        "REPARTITION_BY_NUM"
        in re.search("Exchange.*", get_query_plan(nodes).partition("Generate")[2])[0]
    )
    series = {}
    for row in nodes.orderBy("date").collect():
        series.setdefault((row.tier, row.county, row.store_number), []).append(
            row.total_sales
        )
    assert series == {
        ("store", "A", 1): [2.5, 4],
        ("store", "A", 2): [16, 0],
        ("store", None, None): [0, 8],
        ("county", "A", None): [18.5, 4],
        ("county", None, None): [0, 8],
        ("total", None, None): [18.5, 12],
    }

"""Tests for sampling, approximate quantiles, clustering, noise features and per-series UDFs."""

import math
from collections import Counter
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc, spark_partition_id
from pytest import approx

from panelcast.functions.frames import among_buckets_of
from panelcast.layout import PRODUCT_LAYOUT, STORE_LAYOUT, Layout
from panelcast.operators.clustering import cluster_profiles
from panelcast.operators.grouped import apply_per_series
from panelcast.operators.invoices import restate_totals, weekly_sales
from panelcast.operators.ranking import with_row_index
from panelcast.operators.series import spread
from panelcast.operators.subsets import select_first_series, sample_series_stratified
from panelcast.operators.weekly import build_feature_panel, with_features
from panelcast.plans.diagnostics import quality, structure
from panelcast.plans.preparation import panels
from panelcast.sources.tables import read_table
from tests.awkward import week
from tests.support import (
    REGRESSORS,
    assert_same_rows,
    column_to_array,
    group_rows,
    collect_rows,
    load_store_series,
    read_table_rows,
)


def test_noise_is_uniform_and_depends_only_on_seed_key_and_date(spark):
    panel_df = spark.range(20_000).selectExpr(
        "nullif(id div 200, 0) AS key", "date_from_unix_date(int(id % 200) * 7) AS date"
    )

    def generate_noise(df, seed=42):
        return column_to_array(
            collect_rows(with_features(df, ["key"], seed).orderBy("key", "date")),
            "random_number",
        )

    noise = generate_noise(panel_df)
    assert len(set(noise)) == len(noise) and np.sort(noise) == approx(
        np.linspace(0, 1, len(noise)), abs=0.015
    )
    for other_noise in (
        np.roll(noise, 1),
        np.roll(noise, 200),
        generate_noise(panel_df, seed=43),
    ):
        assert abs(np.corrcoef(noise, other_noise)[0, 1]) < 0.03
    last_series_df = (
        panel_df.where("key = 99").selectExpr("int(key) AS key", "date").repartition(3)
    )
    assert list(generate_noise(last_series_df)) == list(noise[-200:])


def test_per_row_fill_noise_generates_distinct_values(spark, awkward_dir):
    weekly_df = weekly_sales(read_table(spark, awkward_dir, "invoice_lines"))
    noise = column_to_array(
        collect_rows(
            build_feature_panel(weekly_df, STORE_LAYOUT.keys, fill_noise="per_row")
        ),
        "random_number",
    )
    assert len(set(noise)) == len(noise)


def test_repair_keeps_min_valid_noise_and_fills_missing_with_shared_value(
    spark, awkward_dir
):
    min_valid_noise = {}
    for row in read_table_rows(awkward_dir, "product_weeks"):
        if (
            row["date"]
            and row["random_number"] is not None
            and 0 <= row["random_number"] < 1
        ):
            key = row["unique_id"], week((row["date"] - week(0)).days // 7)
            min_valid_noise[key] = min(
                min_valid_noise.get(key, 1), row["random_number"]
            )
    repaired_rows = collect_rows(panels.repair_product_panel(spark, awkward_dir))
    noise = {
        (row["unique_id"], row["date"]): row["random_number"] for row in repaired_rows
    }
    assert min_valid_noise.items() < noise.items()
    assert len({noise[key] for key in noise.keys() - min_valid_noise.keys()}) == 1


def test_future_regressors_are_packed_in_order_and_require_positive_horizon(
    spark, awkward_dir
):
    rows = collect_rows(panels.future_regressors(spark, awkward_dir))
    assert all(row["regressors"] == [row[name] for name in REGRESSORS] for row in rows)
    assert len(set(column_to_array(rows, "random_number"))) == len(rows)
    with pytest.raises(ValueError, match="at least 1"):
        panels.future_regressors(spark, awkward_dir, horizon=0)


def test_validation_fails_on_missing_date_when_configured(spark, awkward_dir):
    with pytest.raises(
        Exception, match='"unique_id":"(dirty|undated)"} has a missing date'
    ):
        quality.validate_product_series(
            spark, awkward_dir, fail_on_missing_date=True
        ).collect()


def test_select_first_series_sorts_nulls_last(spark):
    panel_df = spark.createDataFrame(
        [(None,), (10,), (9,), (9,)], "store_number bigint"
    )
    assert sorted(
        row[0] for row in select_first_series(panel_df, STORE_LAYOUT, 2).collect()
    ) == [9, 9, 10]
    assert select_first_series(panel_df, STORE_LAYOUT, 3).count() == 4


def test_stratified_sample_selects_ten_percent_of_each_stratum(spark, data_dir):
    series_by_store = load_store_series(data_dir)
    ranked_stores = sorted(
        series_by_store,
        key=lambda store: (
            round(series_by_store[store].y.sum(), 2),
            store is None,
            store,
        ),
    )
    strata = {
        store: 1 + 4 * rank // len(ranked_stores)
        for rank, store in enumerate(ranked_stores)
    }
    sample = collect_rows(panels.sample_stores(spark, data_dir))
    sample_by_store = group_rows(sample, "store_number")
    expected_counts = {
        stratum: math.ceil(size / 10)
        for stratum, size in Counter(strata.values()).items()
    }
    assert Counter(strata[store] for store in sample_by_store) == expected_counts
    for store, rows in sample_by_store.items():
        assert list(column_to_array(rows, "total_sales")) == list(
            series_by_store[store].y
        )
        assert set(column_to_array(rows, "stratum")) == {strata[store]}
    repartitioned_df = (
        read_table(spark, data_dir, "store_weeks")
        .select("store_number", "date", "total_sales")
        .repartition(7)
    )
    assert_same_rows(
        collect_rows(sample_series_stratified(repartitioned_df, STORE_LAYOUT)), sample
    )


def test_row_index_is_consecutive_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    indexed_df, row_count = with_row_index(
        spark.range(5000).repartition(5), "index", desc("id")
    )
    assert row_count == 5000 and indexed_df.where("index != 5000 - id").isEmpty()
    assert indexed_df.select(spark_partition_id()).distinct().count() > 1


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    rows_by_week = group_rows(read_table_rows(data_dir, "store_weeks"), "date")
    results = collect_rows(quality.approx_weekly_quantiles(spark, data_dir))
    assert len(results) == 4 * len(rows_by_week)
    for row in results:
        values = np.sort(column_to_array(rows_by_week[row["date"]], "total_sales"))
        ranks = np.flatnonzero(values == row["total_sales"]) + 1
        assert (
            row["n_stores"] == len(values)
            and np.abs(ranks - row["percentile"] / 100 * len(values)).min() <= 1.05
        )


def test_clusters_are_a_fixed_point_of_k_means(spark, data_dir):
    rows = collect_rows(structure.cluster_seasonal_profiles(spark, data_dir))
    expected = {}
    for store, series in load_store_series(data_dir).items():
        monthly_means = np.array(
            [
                series.y[series.x[:, 1] == month].mean()
                for month in np.unique(series.x[:, 1])
            ]
        )
        if len(monthly_means) == 12 and monthly_means.std() >= 0.001:
            expected[store] = approx(
                (monthly_means - monthly_means.mean()) / monthly_means.std()
            )
    assert {row["store_number"]: row["profile"] for row in rows} == expected

    profiles = column_to_array(rows, "profile")
    labels = column_to_array(rows, "cluster_id").astype(int)
    assert set(labels) == {0, 1, 2, 3}
    distances = np.array(
        [
            np.sum((profiles - profiles[labels == k].mean(axis=0)) ** 2, axis=1)
            for k in range(4)
        ]
    )
    assert column_to_array(rows, "distance") == approx(distances.min(axis=0), abs=1e-9)
    assert list(distances.argmin(axis=0)) == list(labels)
    assert distances.min(axis=0).sum() < 0.7 * np.sum(
        (profiles - profiles.mean(axis=0)) ** 2
    )


def test_rare_profiles_form_separate_clusters_despite_many_duplicates(spark):
    profiles_df = spark.createDataFrame(
        [([0.0],)] * 500 + [([1e-3],), ([0.3],), ([9.0],)], "profile array<double>"
    )
    assert cluster_profiles(profiles_df).select("cluster_id").distinct().count() == 4


@pytest.mark.parametrize("distinct", [1, 2, 3, 4])
def test_up_to_four_distinct_profiles_form_separate_clusters(spark, distinct):
    profiles = [
        (profile,)
        for profile in np.random.default_rng(0).standard_normal((distinct, 12)).tolist()
    ]
    rows = collect_rows(
        cluster_profiles(spark.createDataFrame(profiles * 3, "profile array<double>"))
    )
    assert set(column_to_array(rows, "cluster_id")) == set(
        range(distinct)
    ) and column_to_array(rows, "distance") == approx(0)


def test_apply_per_series_passes_sorted_rows_and_kwargs(spark):
    keys = [(store, region) for store in (2**62 + 1, None, 3) for region in ("n", None)]
    rows = [(*key, week(t), float(t)) for key in keys for t in (2, 0, 1)]
    panel_df = spark.createDataFrame(
        rows, "store bigint, region string, date date, units double"
    )

    def format_series(series, scale, join):
        return pd.DataFrame(
            {"text": [join(str(scale * value) for value in series["units"])]}
        )

    layout = Layout(("store", "region"), "units")
    result_df = apply_per_series(
        panel_df, layout, format_series, "text string", scale=2, join=" ".join
    )
    assert {tuple(row) for row in result_df.collect()} == {
        (*row[:2], "0.0 2.0 4.0") for row in rows
    }


def test_apply_per_series_error_includes_series_key(spark):
    panel_df = spark.createDataFrame(
        [("fine", week(0), 1), ("odd one", week(0), 0)],
        "unique_id string, date date, n int",
    )
    with pytest.raises(
        Exception, match="failed on {'unique_id': 'odd one'}: ZeroDivisionError"
    ):
        apply_per_series(
            panel_df,
            PRODUCT_LAYOUT,
            lambda series: pd.DataFrame({"v": [1 / int(series["n"][0])]}),
            "v double",
        ).collect()


def test_spread_colocates_series_rows_and_uses_multiple_partitions(spark, sample_dir):
    panel_df = read_table(spark, sample_dir, "store_weeks")
    partition_ids_df = spread(panel_df, STORE_LAYOUT.keys).select(
        "store_number", spark_partition_id()
    )
    stores, partitions = zip(*set(partition_ids_df.collect()))
    assert len(stores) == len(set(stores))
    assert len(set(partitions)) > min(spark.sparkContext.defaultParallelism, 8) / 2


@pytest.mark.parametrize("n_buckets", [1, 1000])
def test_restate_totals_preserves_precision_after_outlier_correction(
    spark, monkeypatch, n_buckets
):
    monkeypatch.setattr(
        "panelcast.operators.invoices.among_buckets_of",
        partial(among_buckets_of, n_buckets=n_buckets),
    )
    versions = [
        (1, 1, 1e300),
        (1, 2, 0.25),
        (2, 1, 2e11),
        (3, 1, 8.0),
        (3, 2, 1.0),
        (None, None, 4.0),
        (None, 1, 2.0),
    ]
    lines_df = spark.createDataFrame(
        versions, "line_id long, loaded_at int, sale_dollars double"
    )
    totals_df = restate_totals(
        lines_df.selectExpr("*", "7 AS store_number", "'1/7/2024' AS date")
    )
    assert totals_df.drop("store_number", "date").collect() == [
        (200_000_000_003.25, 4, approx(1e300), 3)
    ]

"""Check column functions against plain Python equivalents on generated input."""

import re
from datetime import date
from decimal import Decimal
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, size, transform

from panelcast.functions import arrays
from panelcast.functions.csv_text import (
    normalize_name,
    normalized_name,
    split_fields,
    unquote,
)
from panelcast.functions.dates import WEEKDAYS, parse_us_date, truncate_to_week
from panelcast.functions.numbers import sum_money

hypothesis_settings = settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)
csv_text = st.text('aB_ ,"()é\t', max_size=8)


def evaluate_column_function(spark, values: list, data_type: str, column_fn) -> list:
    df = spark.createDataFrame([(v,) for v in values], f"v {data_type}")
    return [row[0] for row in df.select(column_fn(col("v"))).collect()]


def test_parse_us_date_accepts_only_valid_dates(spark):
    def date_or_none(year, month, day):
        try:
            return date(year, month, day)
        except ValueError:
            return None

    date_parts = list(
        product((0, 1, 1582, 1900, 2000, 2023, 9999), range(14), range(33))
    )
    date_strings = [f"{month}/{day:02}/{year:04}" for year, month, day in date_parts]
    assert evaluate_column_function(spark, date_strings, "string", parse_us_date) == [
        date_or_none(*ymd) for ymd in date_parts
    ]


@pytest.mark.parametrize("week_start", WEEKDAYS)
def test_truncate_to_week_respects_week_start(spark, week_start):
    days = [date.fromordinal(date(2023, 12, 25).toordinal() + n) for n in range(14)]
    for day, start in zip(
        days,
        evaluate_column_function(
            spark, days, "date", lambda v: truncate_to_week(v, week_start)
        ),
    ):
        assert (
            WEEKDAYS[start.isoweekday() % 7] == week_start
            and 0 <= (day - start).days < 7
        )


@hypothesis_settings
@given(st.lists(st.integers(-(10**12), 10**12), min_size=200, max_size=300))
def test_money_sums_are_exact(spark, cents):
    amounts = [cent / 100 for cent in cents] + [
        None,
        float("nan"),
        float("-inf"),
        1e20,
        -1e20,
    ]
    assert evaluate_column_function(spark, amounts, "double", sum_money) == [
        float(Decimal(sum(cents)) / 100)
    ]


@hypothesis_settings
@given(
    st.lists(
        st.lists(st.tuples(csv_text, st.booleans()), min_size=1, max_size=4),
        min_size=50,
        max_size=60,
    )
)
def test_csv_fields_round_trip(spark, records):
    def format_field(value, force_quote):
        return (
            '"' + value.replace('"', '""') + '"'
            if force_quote or re.search('[",]', value)
            else value
        )

    lines = [",".join(format_field(*field) for field in record) for record in records]
    parsed = evaluate_column_function(
        spark, lines, "string", lambda line: transform(split_fields(line), unquote)
    )
    assert parsed == [[value for value, _ in record] for record in records]


@hypothesis_settings
@given(st.lists(csv_text, min_size=200, max_size=300))
def test_malformed_quoting_returns_null_and_name_normalization_matches_python(
    spark, texts
):
    is_malformed = [
        not re.fullmatch('(("([^"]|"")*"|[^",]*),)+', text + ",") for text in texts
    ]
    assert (
        evaluate_column_function(
            spark, texts, "string", lambda line: split_fields(line).isNull()
        )
        == is_malformed
    )
    expected_names = [normalize_name(text) for text in texts]
    assert (
        evaluate_column_function(
            spark, texts + expected_names, "string", normalized_name
        )
        == expected_names * 2
    )


def test_split_fields_handles_many_quoted_fields(spark):
    assert evaluate_column_function(
        spark, ['"a""b",c,' * 50_000], "string", lambda line: size(split_fields(line))
    ) == [100_001]


@pytest.mark.parametrize("width", [2, 7, 9, 12, 52])
def test_centred_moving_average(spark, width):
    values = np.random.default_rng(width).random(70)
    weights = np.ones(width) if width % 2 else np.r_[0.5, np.ones(width - 1), 0.5]
    moving_avg_col = expr(arrays.centred_moving_average("v", width))
    means, short_series_means = evaluate_column_function(
        spark, [values.tolist(), [1.0]], "array<double>", lambda _: moving_avg_col
    )
    assert (
        means == pytest.approx(np.convolve(values, weights / width, "valid"))
        and short_series_means == []
    )

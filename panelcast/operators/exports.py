"""Parsing of CSV exports loaded as a table of lines (file_name, line_no, line), where each file has its own header.

Headers are extracted by aggregation and joined back to the lines, so no file is collected into a single task.
Adaptive query execution broadcasts the headers if they are small enough, and otherwise splits skewed join partitions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    array_size,
    col,
    count,
    count_if,
    expr,
    posexplode,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from panelcast.functions.csv_text import (
    normalized_name,
    split_fields,
    missing_to_null,
    unquote,
)
from panelcast.functions.dates import parse_us_date
from panelcast.functions.frames import with_column_evaluated_once

SALES_COLUMNS = ("date", "store_number", "sale_dollars")
_BIGINT, _DOUBLE, _DATE, _STRING = range(4)


def _extract_headers(lines: DataFrame) -> DataFrame:
    """Return each file's `header_no` and parsed `header`. The header is null if its quoting is malformed."""
    first_lines = lines.groupBy("file_name").agg(
        F.min(struct("line_no", "line", "file_name")).alias("first")
    )
    # Take file_name from the struct, not the grouping key: a join reusing this partitioning cannot split skewed files.
    first_lines = first_lines.select("first.*")
    parsed = with_column_evaluated_once(
        first_lines, "header", transform(split_fields(col("line")), unquote)
    )
    return parsed.select("file_name", col("line_no").alias("header_no"), "header")


def _with_fields(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Join each line to its file's row in `headers` and split it into `fields`, preserving quotes."""
    return lines.join(headers, "file_name").withColumn(
        "fields", split_fields(col("line"))
    )


def normalize_header_names(lines: DataFrame) -> DataFrame:
    """Return each header field's `position`, `raw_name` and normalized `name`; `clashes` flags duplicates in a file."""
    fields = _extract_headers(lines).select(
        "file_name", posexplode("header").alias("index", "raw_name")
    )
    normalized = fields.select(
        "file_name",
        expr("index + 1 AS position"),
        "raw_name",
        normalized_name(col("raw_name")).alias("name"),
    )
    return normalized.withColumn(
        "clashes", count("*").over(Window.partitionBy("file_name", "name")) > 1
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the `data_type` at each header `position` from all well-formed lines, and count its values."""
    headers = _extract_headers(lines).select(
        "file_name", "header_no", array_size("header").alias("width")
    )
    valid_fields = when(array_size("fields") == col("width"), col("fields"))
    cells = (
        _with_fields(lines, headers)
        .select(
            "file_name",
            expr("line_no > header_no AS is_data"),
            posexplode(valid_fields).alias("index", "field"),
        )
        .withColumn(
            "value", when(col("is_data"), missing_to_null(unquote(col("field"))))
        )
        .withColumn("kind", _infer_value_type(col("value")))
    )
    column_stats = cells.groupBy("file_name", (col("index") + 1).alias("position")).agg(
        F.min("kind").alias("lowest"),
        F.max("kind").alias("highest"),
        count("kind").alias("n_values"),
        count_if("is_data").alias("n_lines"),
    )
    data_type = (
        when(col("highest") == _BIGINT, "bigint")
        .when(col("highest") == _DOUBLE, "double")
        .when((col("lowest") == _DATE) & (col("highest") == _DATE), "date")
        .otherwise("string")
    )
    n_missing = expr("n_lines - n_values AS n_missing")
    return column_stats.select(
        "file_name", "position", data_type.alias("data_type"), "n_values", n_missing
    )


def _infer_value_type(value: Column) -> Column:
    is_date = (
        value.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
        & value.try_cast("date").isNotNull()
    )
    return (
        when(value.rlike(r"\A-?[0-9]{1,18}\z"), _BIGINT)
        .when(value.rlike(r"\A-?[0-9]++(\.[0-9]++)?\z"), _DOUBLE)
        .when(is_date, _DATE)
        .when(value.isNotNull(), _STRING)
    )


def parse_sales(lines: DataFrame) -> DataFrame:
    """Return every data line with its parse `status` and, if that is 'ok', its typed `SALES_COLUMNS`.

    Invalid lines get the first matching status: 'bad_header' (malformed, or a sales column is missing or
    duplicated), 'malformed' (invalid quoting or wrong field count), 'bad_number' or 'bad_date'.
    """

    def get_unique_position(name: str) -> Column:
        is_unique = size("names") - size(array_remove("names", name)) == 1
        return when(is_unique, array_position("names", name).cast("int")).alias(
            f"{name}_at"
        )

    headers = _extract_headers(lines).withColumn(
        "names", transform("header", normalized_name)
    )
    headers = headers.select(
        "file_name",
        "header_no",
        size("names").alias("width"),
        *map(get_unique_position, SALES_COLUMNS),
    )
    records = _with_fields(lines, headers).filter("line_no > header_no")
    raw_sales = records.select(
        "file_name",
        "line_no",
        "line",
        expr("date_at + store_number_at + sale_dollars_at IS NULL AS bad_header"),
        expr("NOT array_size(fields) <=> width AS malformed"),
        *(
            unquote(try_element_at("fields", col(f"{name}_at"))).alias(name)
            for name in SALES_COLUMNS
        ),
    )
    store, amount = (
        missing_to_null(col(name)) for name in ("store_number", "sale_dollars")
    )
    status = (
        when(col("bad_header"), "bad_header")
        .when(col("malformed"), "malformed")
        .when(
            ~store.rlike(r"\A[0-9]{1,18}\z")
            | ~amount.rlike(r"\A-?[0-9]{1,18}(\.[0-9]++)?\z"),
            "bad_number",
        )
        .when(col("date").isNull(), "bad_date")
        .otherwise("ok")
    )
    typed_columns = {
        "date": col("date"),
        "store_number": store.try_cast("long"),
        "sale_dollars": amount.try_cast("double"),
    }
    values = [
        when(col("status") == "ok", value).alias(name)
        for name, value in typed_columns.items()
    ]
    classified = raw_sales.withColumn("date", parse_us_date(col("date"))).withColumn(
        "status", status
    )
    return classified.select("file_name", "line_no", "status", *values, "line")

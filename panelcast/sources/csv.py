"""Read and write CSV files with headers for job inputs and outputs."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    concat,
    count,
    from_csv,
    lit,
    lower,
    nullif,
    nvl2,
    raise_error,
    substring_index,
    when,
)
from pyspark.sql.types import DataType, DateType, IntegralType, StringType, StructType

from panelcast.functions.csv_text import normalize_name, missing_to_null
from panelcast.functions.dates import parse_iso_date
from panelcast.functions.frames import with_column_evaluated_once
from panelcast.sources.csv_records import read_multiline_records
from panelcast.sources.workspace import TABLE_PREFIX, Folder

# Spark reads its null marker as null even inside quotes. With a sentinel that never occurs in the data, only an
# empty unquoted field is null, and "" remains an empty string.
_UNUSED_NULL_MARKER = "\uffff"
# Candidate types in priority order, each with a regex that guards against Spark's lenient casts.
_TYPE_INFERENCE_PATTERNS = {
    "int": r"\A[-+]?\d+\z",
    "bigint": r"\A[-+]?\d+\z",
    "double": r"[\d.Ny]\z",
    "date": r"\A\d{4}-\d\d-\d\d\z",
    "timestamp": r"\A\d{4}-\d\d-\d\d",
    "boolean": r"(?i)\A(true|false)\z",
}


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename all columns to snake_case. Raise ValueError if the normalized names collide."""
    names = [normalize_name(name) for name in df.columns]
    collisions = [
        raw_name for raw_name, name in zip(df.columns, names) if names.count(name) > 1
    ]
    if collisions:
        raise ValueError(
            f"These columns have the same name once normalized: {collisions}"
        )
    return df.toDF(*names)


def read_csv(
    spark: SparkSession, path: str, schema: str | None = None, multiline: bool = True
) -> DataFrame:
    """Read CSV files with headers and normalize the column names.

    With a `schema`, columns are selected by name and an unparseable number fails the job. Without one,
    types are inferred in an extra pass. Files with mismatched headers are rejected.

    Large files are split across tasks, even when quoted fields contain line breaks. Detecting these requires a
    separate pass; set `multiline=False` to skip it if the input has no multiline records.
    """
    options = {
        "escape": '"',
        "nullValue": "NA" if schema is None else _UNUSED_NULL_MARKER,
    }
    reader = spark.read.options(
        header=True, enforceSchema=False, inferSchema=schema is None, **options
    )
    records_df = read_multiline_records(spark, path) if multiline else None
    if records_df is None:
        df = reader.csv(path)
    else:
        column_names = (
            spark.read.options(header=True, multiLine=True, **options).csv(path).columns
        )
        df = _parse_records(records_df, column_names, options)
        df = _with_inferred_types(normalize_columns(df)) if schema is None else df
    return normalize_columns(df) if schema is None else conform_to_schema(df, schema)


def _parse_records(
    records_df: DataFrame, column_names: list[str], options: dict[str, str]
) -> DataFrame:
    """Parse records into string columns, validating each file's header against `column_names`."""
    default_names = [f"_c{index}" for index in range(len(column_names))]
    fields = from_csv(
        "record", ", ".join(f"{name} string" for name in default_names), options
    )
    header_names = array(
        *(
            lower(coalesce(nullif(fields[name], lit("")), lit(name)))
            for name in default_names
        )
    )
    header_error = raise_error(
        concat(lit("A CSV header does not conform to the others: "), "record")
    )
    is_data = when(~col("is_header"), True).when(
        header_names == lit([name.lower() for name in column_names]), False
    )
    data_df = records_df.filter(is_data.otherwise(header_error))
    return (
        with_column_evaluated_once(data_df, "fields", fields)
        .select("fields.*")
        .toDF(*column_names)
    )


def _with_inferred_types(raw_df: DataFrame) -> DataFrame:
    """Cast each non-empty column to the first type in `_TYPE_INFERENCE_PATTERNS` that matches all its values."""

    def infer_type(name: str) -> Column:
        value = missing_to_null(col(name))
        candidate_types = (
            when(
                bool_and(
                    value.rlike(pattern)
                    & nvl2(value, value.try_cast(dtype).isNotNull(), lit(None))
                ),
                dtype,
            )
            for dtype, pattern in _TYPE_INFERENCE_PATTERNS.items()
        )
        return coalesce(*candidate_types, lit("string"))

    dtypes = raw_df.agg(*map(infer_type, raw_df.columns)).first()
    return conform_to_schema(
        raw_df,
        ", ".join(f"`{name}` {dtype}" for name, dtype in zip(raw_df.columns, dtypes)),
    )


def read_input(
    spark: SparkSession, path: str, schema: str, multiline: bool = True
) -> DataFrame:
    """Read the columns in `schema` from a table or view (`table:NAME`) or from Parquet, falling back to CSV."""
    path = str(path)
    if path.startswith(TABLE_PREFIX):
        return conform_to_schema(spark.table(path.removeprefix(TABLE_PREFIX)), schema)
    if path.endswith(".parquet") or (
        Folder(spark, path).first_data_file() or ""
    ).endswith(".parquet"):
        return conform_to_schema(spark.read.parquet(path), schema)
    return read_csv(spark, path, schema, multiline)


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select columns by normalized name, then order and cast them to match `schema`."""
    df, target_schema = normalize_columns(df), StructType.fromDDL(schema)
    missing_columns = [name for name in target_schema.names if name not in df.columns]
    if missing_columns:
        raise ValueError(
            f"The input lacks the columns {missing_columns}; it has {df.columns}"
        )
    is_string = {
        field.name: isinstance(field.dataType, StringType) for field in df.schema
    }
    return df.select(
        *(
            (
                _cast_or_raise(col(name), dtype)
                if is_string[name]
                else col(name).cast(dtype)
            ).alias(name)
            for name, dtype in ((field.name, field.dataType) for field in target_schema)
        )
    )


def _cast_or_raise(text: Column, dtype: DataType) -> Column:
    if isinstance(dtype, StringType):
        return text
    if isinstance(dtype, DateType):
        return parse_iso_date(text)
    if isinstance(dtype, IntegralType):
        # Tools that store nullable integers as floats write 7 as 7.0.
        text = when(text.endswith(".0"), substring_index(text, ".", 1)).otherwise(text)
    value = missing_to_null(text)
    error_message = concat(lit(f"Cannot read as {dtype.simpleString()}: "), text)
    return coalesce(
        value.try_cast(dtype), when(value.isNotNull(), raise_error(error_message))
    )


def write_csv(df: DataFrame, path: str) -> int:
    """Overwrite `path` with CSV part files, using headers and ISO dates, and return the row count.

    Nulls are written as NA. If the DataFrame has a string column, where NA could be a real value,
    they are written as empty fields instead.
    """
    has_string_column = any(
        isinstance(field.dataType, StringType) for field in df.schema
    )
    observation = Observation()
    df.observe(observation, count("*").alias("rows")).write.mode("overwrite").options(
        header=True,
        escape='"',
        nullValue="" if has_string_column else "NA",
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    ).csv(str(path))
    return observation.get["rows"]

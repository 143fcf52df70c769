"""Tests for file readers, stored tables and the shared workspace."""

import csv
import random
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, spark_partition_id

from panelcast.sources import change_log, csv_records
from panelcast.sources.csv import read_csv, read_input
from panelcast.sources.stored_table import StoredTable, quarter_partition
from panelcast.sources.tables import register_view
from panelcast.sources.text_lines import read_numbered_lines
from panelcast.sources.workspace import generate_run_path, get_shared_root
from tests.support import get_file_mtimes, get_query_plan

WINTER = date(2024, 1, 7)
SPRING = date(2024, 4, 7)
SUMMER = date(2024, 7, 7)
SCHEMA = "store bigint, date date, sales int"


def test_read_csv_infers_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "Store Number,Week,Sale (Dollars)\n1,2024-01-07,NA\n2,2024-01-14,2.5\n"
    )
    dtypes = read_csv(spark, str(tmp_path)).dtypes
    assert dtypes == [
        ("store_number", "int"),
        ("week", "date"),
        ("sale_dollars", "double"),
    ]


@pytest.mark.parametrize(
    "header, message",
    [("Units Sold,Units (Sold)", "same name"), ("Amount,Other", "lacks")],
)
def test_read_input_rejects_duplicate_or_missing_columns(
    spark, tmp_path, header, message
):
    (tmp_path / "a.csv").write_text(f"{header}\n1,2\n")
    with pytest.raises(ValueError, match=message):
        read_input(spark, str(tmp_path), "units_sold int")


@pytest.mark.parametrize("line_end, split_bytes", [("\n", 97), ("\r\n", 410)])
def test_read_csv_splits_file_with_quoted_newlines_across_tasks(
    spark, tmp_path, setting, line_end, split_bytes
):
    rng = random.Random(0)
    tokens = [
        "a",
        "é漢",
        " ",
        ",",
        '"',
        '""',
        "\\",
        "\n",
        "\n\n",
        "\r\n",
        "\r",
        "7,x\n",
    ]
    remarks = [
        "".join(rng.choices(tokens, k=rng.choice([0, 1, 5, 30]))) for _ in range(150)
    ]
    rows = list(enumerate([*remarks, "no quote\n" * 150, "x" * 900, None, "\n"]))
    with (tmp_path / "sales.csv").open("w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file, lineterminator=line_end, quoting=csv.QUOTE_STRINGS).writerows(
            [("ID", "Re\nmark"), *rows]
        )
    setting("spark.sql.files.maxPartitionBytes", str(split_bytes))
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    actual = read_csv(
        spark, str(tmp_path / "sales.csv"), "id int, remark string"
    ).select("*", spark_partition_id())
    actual = actual.collect()
    assert (
        sorted(row[:2] for row in actual) == rows
        and len({row[2] for row in actual}) > 8
    )


def test_read_csv_rescans_only_splits_with_boundary_spanning_records(
    spark, tmp_path, setting, monkeypatch
):
    lines_read = spark.sparkContext.accumulator(0)

    def with_line_counter(scan_df):
        return scan_df.rdd.map(lambda line: lines_read.add(1) or line).toDF(
            scan_df.schema
        )

    monkeypatch.setattr(csv_records, "with_fixed_splits", with_line_counter)
    rows = [
        (row_id, "long remark\n" * 100 if row_id == 500 else "short")
        for row_id in range(1000)
    ]
    with (tmp_path / "sales.csv").open("w", newline="") as file:
        csv.writer(file).writerows([("id", "remark"), *rows])
    setting("spark.sql.files.maxPartitionBytes", "1000")
    assert (
        sorted(read_csv(spark, str(tmp_path), "id int, remark string").collect())
        == rows
    )
    assert 2 < lines_read.value / (tmp_path / "sales.csv").read_text().count("\n") < 2.3


def test_read_csv_preserves_duplicates_nulls_and_empty_strings_in_multi_file_partitions(
    spark, tmp_path, setting
):
    rows = [(None, None), (1, ""), (1, ""), (None, "a\n" * 260), (2, None)]
    for name in "abcd":
        with (tmp_path / f"{name}.csv").open("w", newline="") as file:
            csv.writer(file, quoting=csv.QUOTE_STRINGS).writerows(
                [("id", "remark"), *rows]
            )
    setting("spark.sql.files.maxPartitionBytes", "500")
    setting("spark.sql.files.openCostInBytes", "1")
    actual = read_csv(spark, str(tmp_path), "id int, remark string").collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(rows * 4, key=repr)


def test_read_csv_preserves_quoted_carriage_return(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'id,remark\r\n1,"a\rb"\r\n')
    assert read_csv(spark, str(tmp_path), "id int, remark string").collect() == [
        (1, "a\rb")
    ]


@pytest.mark.parametrize("rest", ["", '2,3" disk\n'])
def test_read_csv_rejects_unescaped_quote_only_in_multiline_mode(spark, tmp_path, rest):
    (tmp_path / "a.csv").write_text(f'id,item\n1,5" disk\n{rest}')
    with pytest.raises(Exception, match="read it as single lines"):
        read_csv(spark, str(tmp_path), "item string").collect()
    assert (
        read_csv(spark, str(tmp_path), "item string", multiline=False).first().item
        == '5" disk'
    )


def test_read_csv_infers_schema_with_multiline_records(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'a,b,c,d,e,f\n1,3000000000,NA,2024-01-07,"x\ny",\n2,,2.5,2024-01-14,7,\n'
    )
    dtypes = [dtype for _, dtype in read_csv(spark, str(tmp_path)).dtypes]
    assert dtypes == ["int", "bigint", "double", "date", "string", "string"]


@pytest.mark.parametrize(
    "multiline, sales", [(False, "2"), (True, "2"), (True, '"2\n"')]
)
def test_read_csv_rejects_files_with_mismatched_column_order(
    spark, tmp_path, multiline, sales
):
    (tmp_path / "a.csv").write_text(f"store,sales\n1,{sales}\n")
    (tmp_path / "b.csv").write_text("sales,store\n2,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path), "store int", multiline).collect()


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", "2000")
    for name in ("big + odd 100%.csv", "other.CSV"):
        (tmp_path / name).write_text(
            "".join(f"{name} {line_no}\n" for line_no in range(1, 501))
        )
    lines = read_numbered_lines(spark, str(tmp_path)).collect()
    assert len(lines) == 1000 and all(
        row.line == f"{row.file_name} {row.line_no}" for row in lines
    )


def test_register_view_caches_new_view_and_unpersists_previous(spark):
    previous_df = spark.range(2)
    register_view(previous_df, "numbers", cache=True)
    assert previous_df.storageLevel.useMemory
    current_df = register_view(spark.range(3), "numbers", cache=True)
    assert current_df.count() == 3 and "InMemoryTableScan" in get_query_plan(
        spark.sql("SELECT sum(id) FROM numbers")
    )
    assert not previous_df.storageLevel.useMemory
    spark.catalog.dropTempView("numbers")


def test_change_log_is_append_only_and_compacts_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(change_log, "FAN_IN", 2)
    log = change_log.ChangeLog(
        spark, str(tmp_path), "store bigint, sales int", ["store"]
    )
    expected = {}
    assert log.read().isEmpty()
    for batch_id in range(6):
        changes = dict.fromkeys((batch_id % 3 or None, 10 + batch_id), batch_id)
        old_mtimes = get_file_mtimes(tmp_path)
        log.write(batch_id, spark.createDataFrame(list(changes.items()), log.schema))
        expected |= changes
        assert (
            old_mtimes.items() <= get_file_mtimes(tmp_path).items()
            and dict(log.read().collect()) == expected
        )
    (tmp_path / "batch=6" / "attempt=000000").mkdir(parents=True)
    assert log.read().count() == len(expected) and dict(
        log.read(4, col("store") == 2).collect()
    ) == {2: 2}
    assert {path.split("/")[-3] for path in log.read().inputFiles()} == {
        "batch=3",
        "batch=5",
    }
    assert log.superseded() == [
        f"{tmp_path}/batch={batch_id}" for batch_id in (0, 1, 2)
    ]
    with pytest.raises(ValueError, match="cannot follow batch 5"):
        log.write(7, log.read())
    log.write(6, spark.createDataFrame([(1, 99)], log.schema))
    assert dict(log.read().collect()) == expected | {1: 99}


@pytest.fixture
def table(spark, tmp_path):
    target = StoredTable(
        spark, str(tmp_path), SCHEMA, ["store", "date"], quarter_partition()
    )
    assert target.read().isEmpty()
    target.upsert(
        spark.createDataFrame(
            [(1, WINTER, 1), (1, SPRING, 2), (None, SUMMER, 3), (2, SUMMER, 4)], SCHEMA
        )
    )
    return target


def test_upsert_rewrites_only_affected_partitions(spark, table, tmp_path):
    unaffected_files = list((tmp_path / "current" / "part=20241").iterdir())
    changes = spark.createDataFrame(
        [(1, SPRING, None), (None, SUMMER, 30), (3, SUMMER, 5)], SCHEMA
    )
    table.upsert(changes, is_deletion=col("sales").isNull())
    assert sorted(row.sales for row in table.read().collect()) == [1, 4, 5, 30]
    assert (
        all(path.exists() for path in unaffected_files)
        and not table.staging.subfolders()
    )


def test_upsert_recovers_partition_after_interrupted_publish(
    spark, table, tmp_path, monkeypatch
):
    def fail_during_publish(*_):
        for path in (tmp_path / "current" / "part=20243").iterdir():
            path.unlink()
        raise InterruptedError

    changes = spark.createDataFrame([(None, SUMMER, 30)], SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "_publish", fail_during_publish)
        table.upsert(changes)
    table.upsert(changes)
    assert sorted(row.sales for row in table.read().collect()) == [1, 2, 4, 30]


def test_initial_load_rejects_existing_unmanaged_directory(spark, tmp_path):
    (tmp_path / "current").mkdir()
    with pytest.raises(FileExistsError):
        StoredTable(
            spark, str(tmp_path), SCHEMA, ["store"], quarter_partition()
        ).upsert(spark.createDataFrame([], SCHEMA))


def test_local_session_sets_default_checkpoint_dir():
    recorded_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=recorded_dirs.append,
    )
    assert [
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))
    ] == recorded_dirs


def test_run_paths_are_unique_and_under_shared_root(spark):
    first, second = (generate_run_path(spark, "job") for _ in range(2))
    assert first != second and first.startswith(get_shared_root(spark))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))

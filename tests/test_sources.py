"""Tests for readers, keyed tables, settings and the shared folder."""

from types import SimpleNamespace

import pytest

from latebell.session import with_session_conf
from latebell.settings import Band, Grid, ReportLayout, ReportSettings
from latebell.sources.keyed_table import KeyedTable
from latebell.sources.profiles import average_settings, ranking_settings
from latebell.sources.sinks import write_lines
from latebell.sources.text_files import read_numbered_lines, read_record_lines
from latebell.workspace import new_folder, shared_folder
from tests.comparing import assert_same_rows
from tests.files import write_file, written_lines

PAIRS_SCHEMA = "name STRING, amount INT"


@pytest.fixture
def in_small_splits(spark):
    conf = {
        "spark.sql.files.maxPartitionBytes": "4000",
        "spark.sql.files.openCostInBytes": "1",
    }
    return with_session_conf(spark.range(0), conf).sparkSession


def test_lines_are_numbered_across_splits_and_files(in_small_splits, tmp_path):
    line_counts = {"a": 3000, "b": 1, "c": 700}
    for name, count in line_counts.items():
        write_file(
            tmp_path / name, "".join(f"{name} {n}\r\n" for n in range(1, count + 1))
        )
    expected_lines = [
        (n, f"{name} {n}")
        for name, count in line_counts.items()
        for n in range(1, count + 1)
    ]
    lines_df = read_numbered_lines(in_small_splits, str(tmp_path)).select(
        "line_id", "line_no", "line_text"
    )
    assert_same_rows(
        lines_df,
        [(line_id, *line) for line_id, line in enumerate(expected_lines, start=1)],
    )


def test_read_record_lines_drops_only_file_headers_across_splits(
    in_small_splits, tmp_path
):
    edge_cases = [
        '"open',
        ' a,"b""c";d\\" ',
        "#remark",
        "\ttab\x00nul",
        "é" * 9000,
        '""',
    ]
    files = {"a": [f"a;{n}" for n in range(3000)], "b": [], "c": edge_cases}
    for name, records in files.items():
        write_file(
            tmp_path / name, "".join(f"{line}\r\n" for line in ["header", *records])
        )
    lines_df = read_record_lines(in_small_splits, str(tmp_path))
    assert lines_df.selectExpr("spark_partition_id()").distinct().count() > len(files)
    assert_same_rows(
        lines_df, [(line,) for records in files.values() for line in records]
    )


@pytest.mark.parametrize("snapshot_every", [None, 1, 2])
def test_keyed_table_inserts_updates_and_deletes(spark, tmp_path, snapshot_every):
    table = KeyedTable(spark, str(tmp_path), PAIRS_SCHEMA, ["name"], snapshot_every)
    assert table.versions() == [] and table.read().isEmpty()
    rows_by_version = {
        1: [("a", 1), ("b", 1)],
        5: [("a", 2), ("b", 0), ("c", 2)],
        6: [("b", 3), ("c", 0)],
    }
    for version, rows in rows_by_version.items():
        table.upsert(
            version,
            spark.createDataFrame(rows, PAIRS_SCHEMA),
            delete_where="amount = 0",
        )
    assert_same_rows(table.read(), [("a", 2), ("b", 3)])
    assert_same_rows(table.read(before=6), [("a", 2), ("c", 2)])
    assert_same_rows(
        table.lookup(spark.createDataFrame([("b",), ("b",)], "name STRING"), before=5),
        [("b", 1)],
    )


def test_keyed_table_upsert_is_atomic_and_idempotent_per_version(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), PAIRS_SCHEMA, ["name"])
    with pytest.raises(Exception, match="lost on purpose"):
        amount = "IF(id < 8, 1, raise_error('lost on purpose')) AS amount"
        table.upsert(2, spark.range(9).selectExpr("string(id) AS name", amount))
    assert table.read().isEmpty()
    for amount in (1, 2):
        table.upsert(2, spark.createDataFrame([("a", amount)], PAIRS_SCHEMA))
    assert_same_rows(table.read(), [("a", 1)])
    with pytest.raises(ValueError, match="older version"):
        table.upsert(1, table.read())


def test_overwrite_backs_up_previous_output_and_failed_write_leaves_it_intact(
    spark, tmp_path
):
    def write_report(line_expr: str) -> None:
        write_lines(
            spark.range(1).selectExpr(f"string({line_expr}) AS line"),
            "line",
            str(tmp_path / "report"),
        )

    write_report("'first'")
    with pytest.raises(Exception, match="lost on purpose"):
        write_report("raise_error('lost on purpose')")
    assert written_lines(tmp_path / "report") == ["first"]
    write_report("'second'")
    assert written_lines(tmp_path) == ["second"]
    assert [
        written_lines(folder) for folder in tmp_path.glob(".report.replaced-*")
    ] == [["first"]]


def test_window_hours_take_precedence_over_window_days():
    profile = {"win_hours": "6", "win_days": "7", "csv_sep": ";"}
    assert average_settings(profile) == ReportSettings(Grid(6), separator=";")


@pytest.mark.parametrize(
    "build",
    [
        lambda: Grid(0),
        lambda: Band.between("AM", "5:00", "11:59"),
        lambda: ReportSettings(top_n=0),
        lambda: ReportSettings(bands=()),
        lambda: ReportLayout(separator="::"),
        lambda: average_settings({"win_hours": "", "win_days": "1", "csv_sep": ","}),
        lambda: average_settings({"win_days": "1"}),
        lambda: ranking_settings({"win_days": "1", "csv_sep": ",", "top_n": "3"}),
    ],
)
def test_invalid_settings_are_rejected(build):
    with pytest.raises(ValueError):
        build()


def test_new_folder_returns_unique_paths_under_checkpoint_dir(spark):
    first = new_folder(spark, "x")
    second = new_folder(spark, "x")
    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(fake_spark)

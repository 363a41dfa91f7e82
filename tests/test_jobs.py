"""Test the outputs and invariants of the batch jobs."""

import json
from datetime import datetime
from time import monotonic, sleep

import pytest
from pyspark.sql import functions as F

from latebell.jobs.amendments import AmendedAverages, CurrentIncidents
from latebell.jobs.incidents import (
    build_clean_table,
    scan_exports,
    validate_for_reports,
)
from latebell.jobs.metrics import export_series
from latebell.jobs.reconciliation import reconcile_reports, export_canonical_reports
from latebell.jobs.reports import publish_ranking_profiles
from latebell.operators.checking import cross_check
from latebell.operators.reconcile import align_groups, exceeds_tolerance, value_diff
from latebell.operators.report_parsing import canonicalize_lines
from latebell.settings import DEFAULT_SETTINGS
from latebell.sources.tables import SCHEMAS, read_table, stream_with_schema
from latebell.streaming.incidents import ExportIngest
from tests.comparing import assert_matches_definition, assert_same_rows, collect_rows
from tests.files import written_lines

RAW_INCIDENTS_SCHEMA = "incident_id BIGINT, delivery_no INT, occurred_on STRING, boro STRING, reason STRING, how_long_delayed STRING"


def raw_incidents(spark, rows):
    return spark.createDataFrame(rows, RAW_INCIDENTS_SCHEMA).withColumn(
        "created_on", F.lit("")
    )


def test_malformed_lines_are_quarantined_with_file_name_and_line_number(
    spark, odd_data, tmp_path
):
    records = scan_exports(read_table(spark, odd_data, "incident_csv"), str(tmp_path))
    malformed = collect_rows(
        records.where("status = 'malformed'").select(
            "file_name", "line_no", "line_text"
        )
    )
    assert malformed
    assert_same_rows(spark.read.parquet(str(tmp_path)), malformed)


def test_each_row_has_one_outcome_per_report(spark, odd_data, tmp_path):
    raw = read_table(spark, odd_data, "incidents")
    validate_for_reports(raw, str(tmp_path))
    assert len(list(tmp_path.glob("report=*/outcome=*"))) == 5
    for report in ("delay", "reason"):
        written = spark.read.parquet(str(tmp_path / f"report={report}"))
        assert_same_rows(
            written.select("incident_id", "occurred_on"),
            raw.select("incident_id", "occurred_on"),
        )


def test_outcome_writes_start_before_task_finishes_reading(spark, tmp_path):
    single_row = raw_incidents(
        spark, [(1, 1, "2023-01-02T07:00:00.000", "", "Flat Tire", "5 min")]
    )
    files_opened = spark.sparkContext.accumulator(0)

    def repeat_row_and_poll_output(batches):
        for batch in batches:
            yield from [batch.take([0] * 1000)] * 20
        deadline = monotonic() + 20
        while (
            len(files := list(tmp_path.rglob("part-*"))) < 2 and monotonic() < deadline
        ):
            sleep(0.1)
        files_opened.add(len(files))

    rejected = validate_for_reports(
        single_row.coalesce(1).mapInArrow(
            repeat_row_and_poll_output, single_row.schema
        ),
        str(tmp_path),
    )
    assert files_opened.value == 2
    assert (
        rejected.sparkSession is spark
        and spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
    )
    assert_same_rows(
        rejected.groupBy("report", "cause").count(), [("delay", "boro", 20_000)]
    )


def test_streaming_ingest_matches_batch_clean_table(spark, tmp_path):
    record = (
        "y;7;t;B1;;Flat Tire;s;2023-01-02T07:00:00.1239;;South Isle;c;1/2 hr;3".split(
            ";"
        )
    )
    raw = spark.createDataFrame([(7, record[0], *record[2:], 4)], SCHEMAS["incidents"])
    clean = build_clean_table(
        raw.withColumn("incident_id", F.lit("7")),
        str(tmp_path / "clean"),
        str(tmp_path / "bad"),
    )
    spark.createDataFrame(
        [(1, "f", 2, 4, ";".join(record))], SCHEMAS["incident_csv"]
    ).write.save(str(tmp_path / "in"))
    ExportIngest(spark, str(tmp_path)).job(
        stream_with_schema(spark, str(tmp_path / "in"), "incident_csv")
    ).catch_up()
    ingested = spark.read.parquet(str(tmp_path / "incidents")).drop(
        "file_name", "line_no", "batch"
    )
    assert ingested.schema == clean.schema and len(clean.columns) == 9
    assert_same_rows(ingested, clean)


def test_each_profile_is_published_or_recorded_as_rejected(spark, tmp_path):
    bands = {
        "day": ("05:00", "09:00"),
        "night/shift": ("22:00", "04:00"),
        "broken": ("5", "9"),
    }
    profiles = [
        (name, None, "1", *band, *band, "1", ",") for name, band in bands.items()
    ]
    settings = spark.createDataFrame(profiles, SCHEMAS["report_settings"])
    events = spark.sql(
        "SELECT timestamp_seconds(6 * 3600) AS event_time, 'rain' AS reason"
    )
    for profiles_per_pass in (3, 2):
        publish_ranking_profiles(
            events, settings, str(tmp_path / "out"), profiles_per_pass
        )
        lines_by_profile = {
            folder.name.partition("=")[2]: written_lines(folder)
            for folder in tmp_path.glob("out/*=*")
        }
        assert lines_by_profile == {
            "day": ["01-01-1970,AM,rain,1,PM,rain,1"],
            "night%2Fshift": [],
        }
        assert list(json.loads((tmp_path / "out/_refused.json").read_text())) == [
            "broken"
        ]


def test_merge_resumes_and_skips_processed_deliveries(spark, odd_data, tmp_path):
    raw = read_table(spark, odd_data, "incidents")
    for deliveries in (raw.where("delivery_no <= 2"), raw, raw):
        CurrentIncidents(spark, str(tmp_path)).merge(deliveries)
    assert_matches_definition(
        CurrentIncidents(spark, str(tmp_path)).read(),
        "incident_latest_upsert",
        odd_data,
    )


@pytest.mark.parametrize(
    ("kind", "apply"), [(CurrentIncidents, "merge"), (AmendedAverages, "refresh")]
)
def test_batched_and_incremental_deliveries_produce_same_versions(
    spark, odd_data, tmp_path, kind, apply
):
    raw = read_table(spark, odd_data, "incidents").where("delivery_no IN (1, 2, 6)")
    incremental = kind(spark, str(tmp_path / "singly"))
    batched = kind(spark, str(tmp_path / "together"))
    getattr(incremental, apply)(raw, per_pass=1)
    getattr(batched, apply)(raw)
    for before_version in (2, 6, None):
        assert_same_rows(batched.read(before_version), incremental.read(before_version))


def test_retractions_are_exact_after_failure_between_table_writes(
    spark, tmp_path, monkeypatch
):
    day = "2023-01-02T07:00:00.0"
    first_delivery = [
        (1, 1, day, "A", "", "9" * 200),
        (2, 1, day, "A", "", "0.1"),
        (3, 1, day, "B", "", "5"),
    ]
    raw = raw_incidents(
        spark,
        [*first_delivery, (1, 2, day, "A", "", "0.3"), (3, 2, "never", "B", "", "5")],
    )
    table = AmendedAverages(spark, str(tmp_path))
    table.refresh(raw.where("delivery_no = 1"))
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(AmendedAverages, "_revise", lambda *_: 1 / 0)
        table.refresh(raw)
    assert table.read().count() == 2
    table.refresh(raw)
    assert_same_rows(table.read(), [(datetime(2023, 1, 2), "A", 2, 0.2)])


def test_reconciling_identical_reports_finds_no_discrepancies(
    spark, odd_data, tmp_path
):
    expected = read_table(spark, odd_data, "report_lines").where(
        "report_side = 'expected'"
    )
    totals = reconcile_reports(
        expected.unionByName(expected.withColumn("report_side", F.lit("actual"))),
        str(tmp_path),
    )
    discrepancies, common_rows = totals.selectExpr(
        "sum(errors + extra_groups + value_mismatches)", "sum(common_rows)"
    ).first()
    assert discrepancies == 0 < common_rows


def test_value_diff_uses_custom_mismatch_predicate(spark):
    lines = [(1, 1, "expected", "d,a,x,b,x,c,x"), (2, 1, "actual", "d,a,X,b,y,c,x")]
    groups = align_groups(
        spark.createDataFrame(
            lines, ["line_id", "comparison_id", "report_side", "line_text"]
        )
    )
    mismatches = value_diff(groups, lambda expected, actual: ~F.ilike(expected, actual))
    assert_same_rows(mismatches.select("pair_key"), [("b",)])


def test_canonicalization_is_idempotent_and_export_includes_source_keys(
    spark, odd_data, tmp_path
):
    first_pass = export_canonical_reports(
        read_table(spark, odd_data, "report_lines"), str(tmp_path)
    ).drop("dropped_groups")
    second_pass = canonicalize_lines(
        first_pass.selectExpr(
            "0 AS line_id", "comparison_id", "report_side", "report_line AS line_text"
        )
    )
    assert_same_rows(second_pass.drop("dropped_groups"), first_pass)
    assert written_lines(tmp_path) == sorted(
        f"{comparison_id}\t{side}\t{line}"
        for comparison_id, side, _, line in collect_rows(first_pass)
    )


def test_multipart_series_export_matches_single_record_export(
    spark, odd_data, tmp_path
):
    def export_and_read(folder: str, in_parts: bool) -> tuple[int, dict]:
        export_series(
            read_table(spark, odd_data, "metric_samples"),
            str(tmp_path / folder),
            in_parts,
        )
        records = sorted(
            map(json.loads, written_lines(tmp_path / folder)),
            key=lambda record: record.get("part_no", 1),
        )
        series = {}
        for record in records:
            key = record["log_name"], record["metric_id"], record["started_at"]
            series.setdefault(key, []).extend(
                zip(record["elapsed_micros"], record["metric_values"], strict=True)
            )
        return len(records), series

    (unsplit_count, unsplit), (part_count, reassembled) = export_and_read(
        "whole", False
    ), export_and_read("parts", True)
    assert reassembled == unsplit and len(unsplit) == unsplit_count < part_count


def test_cross_check_reports_differences_between_rule_sets(spark):
    rows = [
        ("02T07", "A", "Rain", "10"),
        ("02T08", "A", "Rain", "0"),
        ("02T08", "B", "Rain", None),
        ("03T03", "A", "Fog", "1/3"),
        ("04T07", None, "Rain, heavy", "1/0"),
    ]
    raw = raw_incidents(
        spark, [(1, 1, f"2023-01-{time}:00:00.0", *fields) for time, *fields in rows]
    )
    differences = cross_check(raw, DEFAULT_SETTINGS, exceeds_tolerance(0.001))
    assert_same_rows(
        differences.select(
            "report",
            "row_key",
            "level",
            "status",
            "pair_key",
            "expected_value",
            "actual_value",
        ),
        [
            ("delay", "02-01-2023", "value", "differs", "A", "5.0", "10.0"),
            ("delay", "02-01-2023", "pair", "missing", "B", "0.0", None),
            ("reason", "03-01-2023", "row", "missing", None, None, None),
            (
                "reason",
                "04-01-2023",
                "group",
                "malformed in expected",
                None,
                None,
                None,
            ),
            ("reason", "04-01-2023", "group", "malformed in actual", None, None, None),
        ],
    )

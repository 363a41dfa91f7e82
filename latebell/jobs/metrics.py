"""Jobs that export throughput time series for plotting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latebell.operators.log_parsing import parse_log_samples
from latebell.operators.series import (
    LOG_SERIES,
    SAMPLE_SERIES,
    change_points,
    pad_to_horizon,
    series_parts,
    usable_samples,
    whole_series,
)
from latebell.settings import DEFAULT_LOG_LAYOUT, LogLayout
from latebell.sources.sinks import write_json
from latebell.workspace import checkpointed


def export_curves(
    logs: DataFrame,
    output: str,
    layout: LogLayout = DEFAULT_LOG_LAYOUT,
    horizon_seconds: float = 60,
    points_per_record: int = 10_000,
) -> DataFrame:
    """Write each metric of each log as a curve of change points, padded to at least `horizon_seconds`.

    Each JSON record holds a series' vertex name, its mean before downsampling and its `[seconds, value]` points.
    Curves longer than `points_per_record` are split into records with consecutive `part_no` values.
    """
    points = change_points(parse_log_samples(logs, layout), LOG_SERIES, keep_last=True)
    curves = checkpointed(
        pad_to_horizon(points, round(horizon_seconds * 1_000_000)).select(
            *LOG_SERIES.keys,
            "point_no",
            "elapsed_seconds",
            "metric_value",
            "padded",
            "series_mean",
        )
    )
    part_no = F.expr(f"(point_no - 1) div {points_per_record} + 1 AS part_no")
    sorted_points_sql = "sort_array(collect_list(struct(point_no, array(elapsed_seconds, metric_value) AS point))).point"
    write_json(
        curves.groupBy(*LOG_SERIES.keys, "series_mean", part_no).agg(
            F.expr(f"{sorted_points_sql} AS points")
        ),
        output,
    )
    return curves


def export_series(samples: DataFrame, output: str, chunked: bool = False) -> DataFrame:
    """Write every series with all its points as one JSON record or, if `chunked`, as records of bounded length."""
    build_records = series_parts if chunked else whole_series
    records = checkpointed(build_records(usable_samples(samples), SAMPLE_SERIES))
    write_json(records, output)
    return records

"""Throughput metrics for monitored jobs. A vertex is one stage of one run, with one log per subtask."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latebell.operators.log_parsing import (
    UNNAMED_VERTEX,
    parse_log_headers,
    parse_log_samples,
)
from latebell.operators.ordered import Sequences
from latebell.operators.series import (
    LOG_SERIES,
    SAMPLE_SERIES,
    change_points,
    pad_to_horizon,
    compute_series_totals,
    compute_steady_rates,
)
from latebell.settings import DEFAULT_LOG_LAYOUT, LogLayout
from latebell.workspace import prepare_lookup_table

# Metric ID suffixes for a subtask's input and output record rates.
INBOUND_METRIC = "numRecordsInPerSecond"
OUTBOUND_METRIC = "numRecordsOutPerSecond"

MAX_PARALLELISM = 1_000_000


def _vertex_column() -> Column:
    return F.substring_index("log_name", ".", 1).alias("vertex")


def _with_direction(samples: DataFrame) -> DataFrame:
    direction_sql = f"""CASE WHEN endswith(metric_id, '{INBOUND_METRIC}') THEN 'in'
                         WHEN endswith(metric_id, '{OUTBOUND_METRIC}') THEN 'out' END"""
    return samples.withColumn("direction", F.expr(direction_sql)).where(
        "direction IS NOT NULL"
    )


def curves_to_common_horizon(
    samples: DataFrame, series: Sequences = SAMPLE_SERIES
) -> DataFrame:
    """Return the change points of each series, padded to the duration of the longest series in its vertex."""
    durations = samples.groupBy(*series.keys).agg(
        F.expr(
            "unix_micros(max(polled_at)) - unix_micros(min_by(polled_at, sample_id)) AS micros"
        )
    )
    horizons = prepare_lookup_table(
        durations.groupBy(_vertex_column()).agg(F.expr("max(micros) AS horizon_micros"))
    )
    points = (
        change_points(samples, series)
        .select("*", _vertex_column())
        .join(horizons, "vertex")
    )
    curves = pad_to_horizon(points, "horizon_micros")
    return curves.select(
        *series.keys, "point_no", "elapsed_seconds", "metric_value", "padded"
    )


def compute_rates_per_second(samples: DataFrame, fill_seconds: int = 5) -> DataFrame:
    """Compute each vertex's total and maximum rate per second, forward-filling readings for up to `fill_seconds`."""
    series_keys = list(SAMPLE_SERIES.keys)
    latest_readings = samples.groupBy(
        *series_keys, F.unix_seconds("polled_at").alias("polled_second")
    ).agg(F.expr("max_by(metric_value, struct(polled_at, sample_id)) AS rate"))
    forward_filled = latest_readings.withColumn(
        "second",
        F.expr(f"explode(sequence(polled_second, polled_second + {fill_seconds}))"),
    )
    readings = forward_filled.groupBy(*series_keys, "second").agg(
        F.expr("max_by(rate, polled_second) AS rate")
    )
    return readings.groupBy(
        _vertex_column(),
        "metric_id",
        F.timestamp_seconds("second").alias("second_start"),
    ).agg(
        F.expr("int(count(*)) AS subtasks"),
        F.expr("sum(rate) AS total_rate"),
        F.expr("max(rate) AS max_rate"),
    )


def compute_in_out_ratios(samples: DataFrame) -> DataFrame:
    """Compute each vertex's output-to-input ratio and input skew (maximum subtask rate divided by the mean)."""
    rates = (
        _with_direction(samples)
        .groupBy(*SAMPLE_SERIES.keys, "direction")
        .agg(F.expr("avg(metric_value) AS rate"))
    )
    in_rate_sql = "IF(direction = 'in', rate, NULL)"
    vertices = rates.groupBy(_vertex_column()).agg(
        F.expr("int(count(DISTINCT log_name)) AS subtasks"),
        F.expr(f"sum({in_rate_sql}) AS in_rate"),
        F.expr("sum(IF(direction = 'out', rate, NULL)) AS out_rate"),
        F.expr(f"try_divide(max({in_rate_sql}), avg({in_rate_sql})) AS in_skew"),
    )
    return vertices.selectExpr(
        "vertex",
        "subtasks",
        "in_rate",
        "out_rate",
        "try_divide(out_rate, in_rate) AS out_per_in",
        "in_skew",
    )


def compute_scaling_efficiency(log_samples: DataFrame) -> DataFrame:
    """Compute each stage's steady-state rate per subtask at each parallelism, relative to its lowest parallelism."""
    samples = _with_direction(
        log_samples.where(f"parallelism BETWEEN 1 AND {MAX_PARALLELISM}")
    )
    rates = compute_steady_rates(
        samples,
        replace(LOG_SERIES, keys=(*LOG_SERIES.keys, "direction", "parallelism")),
    )
    stages = rates.groupBy(
        "vertex_name", "direction", F.expr("int(parallelism) AS parallelism")
    ).agg(F.expr("count(*) AS series_count"), F.expr("avg(steady_rate) AS mean_rate"))
    baseline_rate = F.first("mean_rate").over(
        Window.partitionBy("vertex_name", "direction").orderBy("parallelism")
    )
    return stages.withColumn("efficiency", F.try_divide("mean_rate", baseline_rate))


def summarize_runs(
    logs: DataFrame, layout: LogLayout = DEFAULT_LOG_LAYOUT
) -> DataFrame:
    """Summarize each vertex: name, parallelism, log counts, monitoring period, and input and output record totals."""
    # Logs with duplicate IDs share their series, so a series can span chunks even if each log has only one.
    ids_are_unique = logs.selectExpr("count(log_id) = count(DISTINCT log_id)").scalar()
    samples = parse_log_samples(logs, layout, chunked=True).withColumns(
        {
            "sample_id": F.expr("shiftleft(bigint(poll_no), 32) + item_no"),
            "only_chunk": F.col("only_chunk") & ids_are_unique,
        }
    )
    by_log = compute_series_totals(
        samples, ("log_id", "metric_id"), chunked=True
    ).groupBy("log_id")
    log_totals = by_log.agg(
        F.expr("min(first_micros) AS first_micros"),
        F.expr("max(last_micros) AS last_micros"),
        F.expr(
            f"sum(area) FILTER (WHERE endswith(metric_id, '{INBOUND_METRIC}')) AS area_in"
        ),
        F.expr(
            f"sum(area) FILTER (WHERE endswith(metric_id, '{OUTBOUND_METRIC}')) AS area_out"
        ),
    )
    by_vertex = (
        parse_log_headers(logs, layout)
        .drop("body")
        .join(log_totals, "log_id", "left")
        .groupBy(_vertex_column())
    )
    return by_vertex.agg(
        F.expr(
            f"coalesce(min_by(given_name, IF(given_name IS NULL, NULL, log_id)), '{UNNAMED_VERTEX}') vertex_name"
        ),
        F.expr(
            f"int(min_by(parallelism, IF(parallelism BETWEEN 1 AND {MAX_PARALLELISM}, log_id, NULL))) parallelism"
        ),
        F.expr("count(*) AS logs"),
        F.expr("count_if(first_micros IS NULL) AS silent_logs"),
        F.expr("timestamp_micros(min(first_micros)) AS started_at"),
        F.expr("(max(last_micros) - min(first_micros)) / 1e6 AS span_seconds"),
        F.expr("sum(area_in) / 1e6 AS records_in"),
        F.expr("sum(area_out) / 1e6 AS records_out"),
    )

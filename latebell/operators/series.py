"""Time series operators for metrics: runs of equal values, change points, warm-ups, stalls and means.

Samples have `polled_at` and `metric_value` columns, and a `Sequences` defines the series keys and sort order.
Series are processed in blocks to support any length: only the block summaries are shuffled to a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latebell.functions.numbers import is_finite_sql
from latebell.functions.times import seconds_between
from latebell.operators.ordered import (
    ALL_ROWS_FRAME,
    BLOCK_COLUMN,
    PRECEDING_ROWS_FRAME,
    Sequences,
)

SAMPLE_SERIES = Sequences.numbered(
    ("log_name", "metric_id"), ("sample_id",), span=100_000
)
LOG_SERIES = Sequences.numbered(
    ("log_id", "vertex_name", "metric_id"), ("poll_no", "item_no"), span=50_000
)

_TIME_BLOCK_MICROS = 60_000_000


def usable_samples(samples: DataFrame) -> DataFrame:
    """Filter to samples with a non-null timestamp and a finite value."""
    return samples.where(f"polled_at IS NOT NULL AND {is_finite_sql('metric_value')}")


def _point_struct_sql(series: Sequences) -> str:
    return f"struct({', '.join(series.order)}, polled_at, metric_value)"


def with_runs(samples: DataFrame, series: Sequences) -> DataFrame:
    """Number the runs of consecutive equal values in each series.

    Adds `previous_value`, `opens_run` and a 1-based `run_no`, plus the series-level columns `runs` (run count),
    `series_mean`, `started_at` and `ended_at` (timestamps of the first and last sample).
    """
    rows = series.split(samples).selectExpr(
        "*", f"lag(metric_value) {series.over_rows()} AS value_before"
    )
    change_count_sql = "count_if(metric_value != value_before)"
    summaries = series.summarise(
        rows,
        head=f"min({_point_struct_sql(series)})",
        tail=f"max({_point_struct_sql(series)})",
        changes=change_count_sql,
        samples="count(*)",
        total="sum(metric_value)",
    ).selectExpr("*", f"lag(tail.metric_value) {series.over_blocks()} AS before_block")
    run_count_sql = "sum(changes + IF(head.metric_value <=> before_block, 0, 1))"
    over_all_blocks = series.over_blocks(ALL_ROWS_FRAME)
    rows = series.inherit(
        rows.selectExpr(
            "*", f"{change_count_sql} {series.over_rows()} AS changes_so_far"
        ),
        summaries,
        before_block="before_block",
        head_run_no=f"{run_count_sql} {series.over_blocks()} - changes",
        runs=f"{run_count_sql} {over_all_blocks}",
        series_mean=f"sum(total) {over_all_blocks} / sum(samples) {over_all_blocks}",
        started_at=f"first(head.polled_at) {over_all_blocks}",
        ended_at=f"last(tail.polled_at) {over_all_blocks}",
    )
    return rows.selectExpr(
        *samples.columns,
        "coalesce(value_before, before_block) AS previous_value",
        "NOT metric_value <=> coalesce(value_before, before_block) AS opens_run",
        "head_run_no + changes_so_far AS run_no",
        "runs",
        "series_mean",
        "started_at",
        "ended_at",
    )


def _repeat_last_point(
    points: DataFrame, timestamp_sql: str, condition_sql: str
) -> DataFrame:
    """Append a copy of each curve's last point at `timestamp_sql`, flagged `is_copy`, if `condition_sql` is true."""
    exploded = points.selectExpr(
        "*",
        f"explode(IF(is_last AND {condition_sql}, array(false, true), array(false))) AS is_copy",
    )
    return exploded.withColumns(
        {
            "is_last": F.expr(f"is_last AND (is_copy OR NOT {condition_sql})"),
            "point_no": F.expr("point_no + int(is_copy)"),
            "polled_at": F.expr(f"IF(is_copy, {timestamp_sql}, polled_at)"),
        }
    )


def change_points(
    samples: DataFrame, series: Sequences, keep_last: bool = False
) -> DataFrame:
    """Return the first sample and every sample where the value changes, adding `point_no` and `is_last`.

    With `keep_last`, also include the last sample unless its timestamp equals that of the last change.
    """
    changes = with_runs(samples, series).where("opens_run")
    points = changes.selectExpr(
        "* EXCEPT (opens_run, run_no, runs)",
        "int(run_no) point_no",
        "run_no = runs is_last",
    )
    return (
        _repeat_last_point(points, "ended_at", "ended_at != polled_at").drop("is_copy")
        if keep_last
        else points
    )


def pad_to_horizon(points: DataFrame, horizon_micros: int | str) -> DataFrame:
    """Append a `padded` point to each `change_points` curve that ends before the horizon, and add `elapsed_seconds`.

    `horizon_micros` is a literal or a column name, measured from the first sample of the series.
    """
    horizon_sql = f"timestamp_micros(unix_micros(started_at) + {horizon_micros})"
    curves = _repeat_last_point(
        points, horizon_sql, f"polled_at < {horizon_sql}"
    ).withColumnRenamed("is_copy", "padded")
    return curves.withColumn(
        "elapsed_seconds", seconds_between("started_at", "polled_at")
    )


def _count_warmup_samples(
    samples: DataFrame, series: Sequences
) -> tuple[DataFrame, DataFrame]:
    """Return the samples split into blocks, and block summaries with the count of warm-up zeros in `warmup`."""
    rows = series.split(samples).selectExpr(
        "*", f"bool_or(metric_value != 0) {series.over_rows()} AS running"
    )
    summaries = series.summarise(
        rows,
        first_reading=f"min(IF(running, {_point_struct_sql(series)}, NULL))",
        leading_zeros="count_if(NOT running)",
        samples="count(*)",
        total="sum(metric_value)",
    ).selectExpr(
        "*",
        f"count(first_reading) {series.over_blocks(PRECEDING_ROWS_FRAME)} > 0 AS ran_before",
    )
    return rows, summaries.selectExpr("*", "IF(ran_before, 0, leading_zeros) AS warmup")


def trim_warmup(samples: DataFrame, series: Sequences) -> DataFrame:
    """Drop each series' leading zeros, adding `warmup_samples` and `elapsed_seconds` since the first non-zero value."""
    rows, summaries = _count_warmup_samples(samples, series)
    rows = series.inherit(
        rows,
        summaries,
        ran_before="ran_before",
        started_at=f"first(first_reading.polled_at) IGNORE NULLS {series.over_blocks(ALL_ROWS_FRAME)}",
        warmup_samples=f"sum(warmup) {series.over_blocks(ALL_ROWS_FRAME)}",
    )
    elapsed = seconds_between("started_at", "polled_at").alias("elapsed_seconds")
    return rows.where("running OR ran_before").select(
        *samples.columns, elapsed, "warmup_samples"
    )


def compute_steady_rates(samples: DataFrame, series: Sequences) -> DataFrame:
    """Compute each series' mean after warm-up as `steady_rate`. All-zero series are omitted."""
    _, summaries = _count_warmup_samples(samples, series)
    rates = summaries.groupBy(*series.keys).agg(
        F.expr("try_divide(sum(total), sum(samples - warmup)) AS steady_rate")
    )
    return rates.where("steady_rate IS NOT NULL")


def stalls(samples: DataFrame, series: Sequences = SAMPLE_SERIES) -> DataFrame:
    """Find runs of zeros that follow a non-zero value, with the recovery time if there is one."""
    stall_samples = with_runs(samples, series).where(
        "metric_value = 0 OR previous_value = 0"
    )
    # The recovery sample starts the next run, so subtract one to group it with the stall it ends.
    runs = stall_samples.withColumn(
        "stall_run", F.expr("IF(metric_value = 0, run_no, run_no - 1)")
    ).where("stall_run > 1")
    stall_start_filter = "FILTER (WHERE metric_value = 0 AND opens_run)"
    stall_periods = runs.groupBy(*series.keys, "stall_run").agg(
        F.expr(f"min(sample_id) {stall_start_filter} AS first_sample_id"),
        F.expr(f"min(polled_at) {stall_start_filter} AS started_at"),
        F.expr("count_if(metric_value = 0) AS samples"),
        F.expr(f"min(previous_value) {stall_start_filter} AS value_before"),
        F.expr("min(polled_at) FILTER (WHERE metric_value != 0) AS recovered_at"),
    )
    return stall_periods.drop("stall_run").withColumn(
        "stall_seconds", seconds_between("started_at", "recovered_at")
    )


def _aggregate_by_timestamp(samples: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    aggregated = samples.groupBy(*keys, F.unix_micros("polled_at").alias("micros")).agg(
        F.expr("max_by(metric_value, sample_id) AS held"),
        F.expr("count(*) AS samples"),
        F.expr("sum(metric_value) AS total"),
        F.expr("max(metric_value) AS peak"),
    )
    return aggregated.selectExpr(
        "*", "0 AS tie_break", "0 AS span_micros", "0D AS area"
    )


def _aggregate_within_chunks(samples: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Pre-aggregate within partitions: one row per single-chunk series, otherwise one per chunk and timestamp."""
    over_clause = f"OVER (PARTITION BY chunk_key, {', '.join(keys)}, instant ORDER BY polled_at, sample_id)"
    rows = samples.selectExpr("*", "IF(only_chunk, NULL, polled_at) AS instant")
    running_totals = rows.selectExpr(
        "*", f"lead(polled_at) {over_clause} AS next_at"
    ).selectExpr(
        *keys,
        "next_at",
        "unix_micros(polled_at) AS micros",
        "metric_value AS held",
        f"count(*) {over_clause} AS samples",
        f"sum(metric_value) {over_clause} AS total",
        f"max(metric_value) {over_clause} AS peak",
        "sample_id AS tie_break",
        f"unix_micros(polled_at) - unix_micros(min(polled_at) {over_clause}) AS span_micros",
        f"sum(metric_value * coalesce(unix_micros(next_at) - unix_micros(polled_at), 0)) {over_clause} AS area",
    )
    return running_totals.where("next_at IS NULL").drop("next_at")


def compute_series_totals(
    samples: DataFrame, keys: tuple[str, ...], chunked: bool = False
) -> DataFrame:
    """Aggregate each series into `samples` (count), `total`, `peak`, `first_micros`, `last_micros` and `area`.

    `area` sums each value times the microseconds until the next sample, ordered by timestamp and `sample_id`.
    With `chunked`, the input must already be partitioned by `chunk_key`, with `only_chunk` flagging single-chunk
    series. Those are aggregated within their partition, and other samples are shuffled once instead of twice.
    """
    # Among samples with the same timestamp, only the last has a duration. Aggregating them also bounds the block size.
    # Each pre-aggregated row covers the `span_micros` ending at its timestamp and includes that interval's `area`.
    series = Sequences.numbered(keys, ("micros", "tie_break"), _TIME_BLOCK_MICROS)
    if chunked:
        # These rows are wider, so double the partition count to halve the rows per task.
        num_partitions = 2 * int(
            samples.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        pre_aggregated = series.split(_aggregate_within_chunks(samples, keys)).hint(
            "rebalance", num_partitions, *keys, BLOCK_COLUMN
        )
    else:
        pre_aggregated = series.split(_aggregate_by_timestamp(samples, keys))
    blocks = series.summarise(
        pre_aggregated.selectExpr(
            "*", f"lead(micros) {series.over_rows()} AS next_micros"
        ),
        samples="sum(samples)",
        total="sum(total)",
        peak="max(peak)",
        first_micros="min(micros - span_micros)",
        last_micros="max(micros)",
        last_held="max_by(held, micros)",
        area="sum(area + held * coalesce(next_micros - micros, 0))",
    )
    return (
        blocks.selectExpr(
            "*", f"lead(first_micros) {series.over_blocks()} AS next_micros"
        )
        .groupBy(*keys)
        .agg(
            F.expr("sum(samples) AS samples"),
            F.expr("sum(total) AS total"),
            F.expr("max(peak) AS peak"),
            F.expr("min(first_micros) AS first_micros"),
            F.expr("max(last_micros) AS last_micros"),
            F.expr(
                "sum(area + last_held * coalesce(next_micros - last_micros, 0)) AS area"
            ),
        )
    )


def compute_series_means(
    samples: DataFrame, keys: tuple[str, ...] = SAMPLE_SERIES.keys
) -> DataFrame:
    """Compute each series' arithmetic mean, peak and time-weighted mean, forward-filling values between samples."""
    return compute_series_totals(samples, keys).selectExpr(
        *keys,
        "samples",
        "total / samples AS mean_value",
        "peak AS peak_value",
        "(last_micros - first_micros) / 1e6 AS span_seconds",
        "try_divide(area, last_micros - first_micros) AS weighted_mean",
    )


def series_parts(samples: DataFrame, series: Sequences) -> DataFrame:
    """Split each series into bounded-size records numbered by `part_no`, with ordered arrays of times and values."""
    rows = series.split(samples)
    parts = series.inherit(
        series.summarise(
            rows, points=f"sort_array(collect_list({_point_struct_sql(series)}))"
        ),
        series.summarise(rows, head=f"min({_point_struct_sql(series)})"),
        part_no=f"row_number() {series.over_blocks()}",
        started_at=f"first(head.polled_at) {series.over_blocks()}",
    )
    return parts.selectExpr(*series.keys, "part_no", *_record_columns())


def whole_series(samples: DataFrame, series: Sequences) -> DataFrame:
    """Return one record per series. Blocks are sorted in parallel, and only the concatenation runs in a single task.

    Spark's row size limit caps a record at about 50 million points; `series_parts` has no such limit.
    """
    blocks = series.summarise(
        series.split(samples),
        points=f"sort_array(collect_list({_point_struct_sql(series)}))",
    )
    comparator_sql = f"(a, b) -> int(a.{BLOCK_COLUMN} > b.{BLOCK_COLUMN}) - int(a.{BLOCK_COLUMN} < b.{BLOCK_COLUMN})"
    sorted_points_sql = f"flatten(array_sort(collect_list(struct({BLOCK_COLUMN}, points)), {comparator_sql}).points)"
    records = blocks.groupBy(*series.keys).agg(F.expr(f"{sorted_points_sql} AS points"))
    return records.withColumn("started_at", F.expr("points[0].polled_at")).selectExpr(
        *series.keys, *_record_columns()
    )


def _record_columns() -> list[str]:
    return [
        "started_at",
        "bigint(size(points)) AS samples",
        "transform(points, point -> unix_micros(point.polled_at) - unix_micros(started_at)) AS elapsed_micros",
        "points.metric_value AS metric_values",
    ]

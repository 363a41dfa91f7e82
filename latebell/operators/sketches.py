"""Approximate aggregations that use fixed-size, mergeable sketches to avoid shuffling individual rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from latebell.operators.windows import aggregate_windows, explode_window_sizes
from latebell.settings import DAILY, STANDARD_WINDOW_DAYS, THIRTY_DAYS, Grid
from latebell.workspace import stored


def estimate_delay_quantiles(
    events: DataFrame,
    grid: Grid = THIRTY_DAYS,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate delay quantiles per window and borough, in columns such as `p50`.

    Each estimate is an observed delay with a relative rank error of at most `rank_error`.
    """
    estimate = F.percentile_approx(
        "delay_minutes",
        [percentile / 100 for percentile in percentiles],
        round(1 / rank_error),
    )
    windows = aggregate_windows(events, grid, ["boro"], quantiles=estimate)
    quantile_exprs = [
        f"quantiles[{i}] AS p{percentile}" for i, percentile in enumerate(percentiles)
    ]
    return windows.selectExpr("window_start", "boro", "events", *quantile_exprs)


def estimate_distinct_buses(
    events: DataFrame,
    window_days: Sequence[int] = STANDARD_WINDOW_DAYS,
    log2_registers: int = 14,
) -> DataFrame:
    """Estimate distinct buses per borough and window of each size.

    Merges daily HyperLogLog sketches, which have a 0.8% standard error at the default precision.
    """
    daily_sketches = aggregate_windows(
        events, DAILY, ["boro"], sketch=F.hll_sketch_agg("bus_no", log2_registers)
    )
    return (
        explode_window_sizes(daily_sketches, window_days)
        .groupBy("window_days", "window_start", "boro")
        .agg(
            F.expr("sum(events) AS events"),
            F.expr(
                "least(hll_sketch_estimate(hll_union_agg(sketch)), sum(events)) AS buses"
            ),
        )
    )


def find_frequent_combinations(
    events: DataFrame,
    keys: Sequence[str],
    min_support: float = 0.002,
    sketches_per_merge: int = 512,
) -> DataFrame:
    """Find the combinations of `keys` that account for at least a `min_support` fraction of the events.

    Frequent-items sketches select at most `8 / min_support` candidates, with no false negatives.
    A second pass counts only those candidates, so the long tail of rare combinations is never shuffled.
    """
    combinations = stored(events.select(*keys), "combinations").withColumn(
        "code", F.xxhash64(*keys)
    )
    max_candidates = round(8 / min_support)
    # Merge the per-partition sketches in two levels so that no single task receives all of them.
    merge_groups = combinations.withColumn(
        "merge_no", F.expr(f"spark_partition_id() div {sketches_per_merge}")
    )
    top_items = merge_groups.groupBy("merge_no").agg(
        F.expr(f"approx_top_k(code, {max_candidates}, {max_candidates}) AS top")
    )
    estimates = (
        top_items.selectExpr("inline(top)")
        .groupBy("item")
        .agg(F.sum("count").alias("estimate"))
    )
    candidates = (
        estimates.orderBy(F.desc("estimate"), "item")
        .limit(max_candidates)
        .selectExpr("item AS candidate")
    )
    counts = (
        combinations.join(F.broadcast(candidates), F.expr("code = candidate"), "left")
        .groupBy(F.when(F.isnotnull("candidate"), F.struct(*keys)).alias("combination"))
        .agg(F.expr("count(*) AS estimated_events"))
    )
    # The unpartitioned window is safe: there is one row per candidate, plus one for all other combinations.
    counts_with_total = counts.withColumn(
        "all_events", F.sum("estimated_events").over(Window.partitionBy())
    )
    frequent = counts_with_total.where(
        f"combination IS NOT NULL AND estimated_events >= {min_support} * all_events"
    )
    return frequent.select("combination.*", "estimated_events", "all_events")

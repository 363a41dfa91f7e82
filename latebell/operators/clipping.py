"""Sigma clipping: iteratively remove values far from their group's mean until no outliers remain.

Equal values are always kept or removed together, so clipping runs on each group's histogram instead of its events.
A group that an iteration leaves unchanged has converged and is excluded from later iterations.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latebell.workspace import checkpointed

# Keeps floating-point noise from clipping a group whose values are all equal.
_TOLERANCE = 1e-6


def sigma_clipped_means(
    df: DataFrame, keys: Sequence[str], value_col: str, sigmas: float = 3
) -> DataFrame:
    """Compute the sigma-clipped mean of each group.

    Returns the count and mean before clipping (`events`, `mean`) and after it (`kept`, `clipped_mean`),
    and the number of clipping iterations (`rounds`).
    """
    if sigmas < 1:
        raise ValueError(
            "clipping at less than one standard deviation could remove every value"
        )
    keys = list(keys)
    histogram = checkpointed(
        df.groupBy(*keys, F.col(value_col).alias("value")).agg(
            F.expr("count(*) AS weight")
        )
    )
    iteration_stats = []
    while not iteration_stats or not histogram.isEmpty():
        means = histogram.groupBy(*keys).agg(
            F.expr("sum(value * weight) / sum(weight) AS mean")
        )
        grouped = histogram.join(checkpointed(means), keys).groupBy(*keys, "mean")
        stats = checkpointed(
            grouped.agg(
                F.expr("sum(weight) AS kept"),
                F.expr(
                    f"{sigmas} * sqrt(sum(weight * pow(value - mean, 2)) / sum(weight)) + {_TOLERANCE} AS reach"
                ),
                F.expr("max(abs(value - mean)) AS farthest"),
            )
        )
        iteration_stats.append(
            stats.withColumn("stage_no", F.lit(len(iteration_stats)))
        )
        inliers = histogram.join(stats, keys).where(
            "farthest > reach AND abs(value - mean) <= reach"
        )
        histogram = checkpointed(inliers.select(histogram.columns))
    return (
        reduce(DataFrame.unionByName, iteration_stats)
        .groupBy(*keys)
        .agg(
            F.expr("max(kept) AS events"),
            F.expr("min_by(mean, stage_no) AS mean"),
            F.expr("min(kept) AS kept"),
            F.expr("max_by(mean, stage_no) AS clipped_mean"),
            F.expr("max(stage_no) AS rounds"),
        )
    )

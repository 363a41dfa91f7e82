"""Time-of-day bands and top-N rankings.

Rankings operate on aggregated counts rather than raw events, and break ties by key for deterministic results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latebell.functions.sql_text import literal
from latebell.functions.times import band_names
from latebell.operators.windows import aggregate_windows
from latebell.settings import Band, Grid


def assign_bands(
    events: DataFrame, bands: Sequence[Band], keep_others: bool = False
) -> DataFrame:
    """Return one row per event and matching `band`. With `keep_others`, keep unmatched events with a null band."""
    matching_bands = F.array(*band_names("event_time", bands))
    if keep_others:
        return events.withColumn(
            "band", F.explode_outer(F.array_compact(matching_bands))
        )
    return events.withColumn("band", F.explode(matching_bands)).where(
        "band IS NOT NULL"
    )


def count_by_band(
    events: DataFrame, grid: Grid, bands: Sequence[Band], *keys: str
) -> DataFrame:
    """Count events per window, band and key."""
    return aggregate_windows(assign_bands(events, bands), grid, ["band", *keys])


def top_n(
    counts: DataFrame,
    group_keys: Sequence[str],
    key: str,
    n: int,
    score: str = "events",
) -> DataFrame:
    """Return the top `n` keys per group by `score`, with `rank_no`. Ties never produce more than `n` rows.

    Spark applies the limit in each map task before the shuffle, so high-cardinality groups are not a bottleneck.
    """
    rank_no = F.expr(
        f"row_number() OVER (PARTITION BY {', '.join(group_keys)} ORDER BY {score} DESC, {key})"
    )
    return counts.withColumn("rank_no", rank_no).where(f"rank_no <= {n}")


def top_n_with_total(
    counts: DataFrame,
    group_keys: Sequence[str],
    key: str,
    n: int,
    total: Column,
    score: str = "events",
) -> DataFrame:
    """Join `top_n` with an aggregate over all keys in the group, including those outside the top `n`."""
    return top_n(counts, group_keys, key, n, score).join(
        counts.groupBy(*group_keys).agg(total), list(group_keys)
    )


def collect_rankings(
    ranked: DataFrame, window_keys: Sequence[str] = ("window_start",)
) -> DataFrame:
    """Collect the ranked reasons of all bands into one `entries` array per window.

    This combines the bands like a full outer join but needs only one small aggregation.
    """
    entries = F.expr(
        "sort_array(collect_list(struct(band, rank_no, reason, events))) AS entries"
    )
    return ranked.groupBy(*window_keys).agg(entries)


def get_band_ranking(band: str) -> Column:
    """Extract one band's ranking from `entries` as an array of `(reason, events)` in rank order."""
    band_entries_sql = f"filter(entries, entry -> entry.band = {literal(band)})"
    return F.expr(
        f"transform({band_entries_sql}, entry -> named_struct('reason', entry.reason, 'events', entry.events))"
    )

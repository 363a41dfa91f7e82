"""Mix sources to target weights using capped water-filling, in native Spark.

A word budget is allocated to sources by weight. Each source is capped at `max_epochs` repetitions, and any
shortfall is redistributed to the others. Each document is included once per full epoch of its source, and
a seeded sample of whole documents covers the remaining fractional epoch.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latebell.llm.rows import deduplicate_by_id, with_group_totals
from latebell.operators.ordered import PRECEDING_ROWS_FRAME, Sequences
from latebell.workspace import checkpointed, prepare_lookup_table

Weights = Callable[[DataFrame], DataFrame]
"""A transform that adds a `weight` column to a DataFrame with one row per `source`."""

MAX_EPOCHS = 3
# Use a non-null join key, since an equi-join would drop rows with a null source.
_SOURCE_KEY = "coalesce(concat('=', source), '') AS source_key"
# Seeded ordering of each source's documents, split into 4,096 blocks so that no task sorts an entire source.
_SAMPLING_ORDER = Sequences(("source_key",), ("draw", "doc_id"), "shiftright(draw, 52)")
# Fraction of a document that must fit in the remaining quota on each sampling pass. The second pass fills
# quota left by a document too long for the first, and the last pass rounds to the nearest document.
_MIN_FIT_FRACTIONS = (1.0, 1.0, 0.5)


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Weights:
    """Return a transform that assigns weights by source name. The key `None` matches the null source."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn(
            "weight", F.coalesce(*cases, F.lit(float(default_weight)))
        )

    return add_weights


def cyclic_weights(cycle: Sequence[float] = (1, 2, 3)) -> Weights:
    """Return a transform that assigns the weights in `cycle` round-robin to sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        with_sort_keys = checkpointed(
            sources.selectExpr("*", "0 AS listing", "source IS NULL AS unnamed")
        )
        order, blocks = Sequences.ranged(
            with_sort_keys, ("listing",), ("unnamed", "source")
        )
        ranked = order.with_positions(blocks, "place")
        idx = F.expr(f"int((place - 1) % {len(cycle)})")
        return ranked.select(
            *sources.columns,
            F.get(F.lit([float(weight) for weight in cycle]), idx).alias("weight"),
        )

    return add_weights


def allocate_source_targets(
    sources: DataFrame, share: float = 1.0, max_epochs: int = MAX_EPOCHS
) -> DataFrame:
    """Add a `target` word count for each source, based on its `source_size` and `weight`.

    Targets sum to `share` of the total size, or to as much as the caps allow. Sources with a null or
    non-positive weight get a target of 0. Each iteration caps at least one more source until convergence, and
    collects only four aggregates to the driver.
    """
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.col("source_size") * max_epochs
    level, prev_num_capped = 0.0, None
    while True:
        capped = cap <= weight * level
        totals = (
            F.sum("source_size"),
            F.count_if(capped),
            F.sum(F.when(capped, cap)),
            F.sum(F.when(~capped, weight)),
        )
        total_size, num_capped, capped_size, uncapped_weight = sources.agg(
            *totals
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(cap.cast("double"), weight * level)
            )
        level = max(level, (share * total_size - (capped_size or 0)) / uncapped_weight)
        prev_num_capped = num_capped


def _sample_remaining_quota(plan: DataFrame, min_fit_fraction: float) -> DataFrame:
    """Mark additional documents as `drawn`, in seeded order, while they fit in their source's remaining quota."""
    with_quota = with_group_totals(
        plan,
        ["source_key"],
        F.expr("max(target) - sum((epochs + int(drawn)) * size) AS gap"),
    )
    eligible_size = F.expr(
        f"IF(NOT drawn AND size * {min_fit_fraction}D <= gap, size, 0)"
    )
    # Without a checkpoint, rows would keep the join's partitioning by source and never be repartitioned by block.
    rows = checkpointed(
        _SAMPLING_ORDER.split(with_quota.withColumn("offered", eligible_size))
    )
    offset = (
        f"coalesce(sum(words) {_SAMPLING_ORDER.over_blocks(PRECEDING_ROWS_FRAME)}, 0)"
    )
    with_offset = _SAMPLING_ORDER.inherit(
        rows, _SAMPLING_ORDER.summarise(rows, words="sum(offered)"), earlier=offset
    )
    fits = f"earlier + sum(offered) {_SAMPLING_ORDER.over_rows()} - size * {1 - min_fit_fraction}D <= gap"
    return checkpointed(
        with_offset.withColumn(
            "drawn", F.expr(f"drawn OR offered > 0 AND {fits}")
        ).select(plan.columns)
    )


def mixing_plan(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's number of copies as `doc_id, size, source_size, target, taken, copies, source`.

    Sizes are word counts, and each source ends up within half a document of its target. The result is
    deterministic for the given rows and seed. Null and empty texts have size 0 and are never sampled, and a null
    source is treated like any other source. Rows with a null id are dropped, and rows that share an id are
    deduplicated to the one with the greatest text and source. Empty input returns no rows.
    """
    deduplicated = deduplicate_by_id(
        docs.select("doc_id", "text", "source"), "doc_id", "text", "source"
    )
    word_count = F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast(
        "long"
    )
    doc_sizes = checkpointed(
        deduplicated.select(
            "doc_id", F.col("source").cast("string"), word_count.alias("size")
        )
    )
    sources = checkpointed(
        weights(doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    )
    targets = allocate_source_targets(sources, share, max_epochs).selectExpr(
        _SOURCE_KEY, "source_size", "target"
    )
    plan = doc_sizes.selectExpr("*", _SOURCE_KEY).join(targets, "source_key")
    epochs = "IF(size = 0, 0, floor(target / source_size)) AS epochs"
    plan = checkpointed(
        plan.selectExpr(
            "*", epochs, f"xxhash64(doc_id, {seed}L) AS draw", "false AS drawn"
        )
    )
    for min_fit_fraction in _MIN_FIT_FRACTIONS:
        plan = _sample_remaining_quota(plan, min_fit_fraction)
    with_copies = plan.withColumn("copies", F.expr("int(epochs) + int(drawn)"))
    return with_copies.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "source",
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Build the mixed dataset by repeating each row, with its id and all columns, as specified by `mixing_plan`."""
    plan = mixing_plan(docs, weights, share, max_epochs, seed)
    repeated_ids = prepare_lookup_table(
        plan.selectExpr("explode(array_repeat(doc_id, copies)) AS doc_id")
    )
    return deduplicate_by_id(docs, "doc_id", "text", "source").join(
        repeated_ids, "doc_id"
    )

"""Substring deduplication with prefix-partitioned suffix trees.

A corpus-wide suffix tree is too large for one machine, but each prefix's subtree can be built independently.
Suffixes are therefore partitioned by variable-length prefixes, each extended until its partition fits in a task
(as in Mansour, Allam, Skiadopoulos and Kalnis, "ERA", 2011). Each task builds its subtrees from the actual words
and finds repeats at their deep internal nodes. Overlapping or adjacent repeats are merged into maximal ranges.

Two lossless optimizations keep the shuffle size close to that of the repeated text: the trees are sparse
(see `suffix_trees`), and suffixes whose leading words occur in no other document are filtered out first.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latebell.llm.batches import (
    Words,
    sizes_to_offsets,
    to_list_array,
    ranges,
    split_words,
    iter_text_slices,
)
from latebell.llm.rows import get_texts_by_id, with_group_totals
from latebell.llm.suffix_trees import (
    PREFIX_BITS,
    Windows,
    find_repeats_in_spans,
    sample_suffixes,
)
from latebell.workspace import checkpointed, stored

GROUP_SUFFIXES = 16_384
_SPANS_PER_BATCH = 8192
_RESULT_SCHEMA = "doc_id BIGINT, n_words BIGINT, n_removed BIGINT, removed ARRAY<STRUCT<start: INT, end: INT>>, text STRING"


def _extract_suffixes(texts_df: DataFrame, settings: Windows) -> DataFrame:
    def sample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches, "text"):
            doc_indices, columns = sample_suffixes(split_words(batch["text"]), settings)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"].take(doc_indices), **columns}
            )

    return texts_df.mapInArrow(
        sample_batches, "doc_id BIGINT, seed BIGINT, start INT, lead INT, length INT"
    )


def build_prefix_groups(seeds_df: DataFrame, group_suffixes: int) -> DataFrame:
    """Return `seed, bits, prefix` for each seed's shortest prefix that has at most `group_suffixes` suffixes.

    `seeds_df` holds each seed's suffix count in `suffixes`. Seeds that exceed the limit on their own are omitted.
    """
    prefix_lengths_df = seeds_df.withColumn("bits", F.explode(F.lit(list(PREFIX_BITS))))
    prefixes_df = prefix_lengths_df.withColumn(
        "prefix", F.expr("shiftright(seed, 64 - bits)")
    )
    group_size = F.sum("suffixes").alias("size")
    eligible_df = with_group_totals(
        prefixes_df, ["bits", "prefix"], group_size, having=f"size <= {group_suffixes}"
    )
    return eligible_df.groupBy("seed").agg(
        F.min("bits").alias("bits"), F.min_by("prefix", "bits").alias("prefix")
    )


def _assign_forests(suffixes_df: DataFrame, group_suffixes: int) -> DataFrame:
    """Return `seed, forest` for seeds that occur in multiple documents.

    Small subtrees are hash-bucketed into forests. Hot seeds that exceed `group_suffixes` get a null forest.
    """
    aggregates = F.count("*").alias("suffixes"), F.expr(
        "min(doc_id) < max(doc_id) AS shared"
    )
    seeds_df = checkpointed(
        suffixes_df.groupBy("seed").agg(*aggregates).where("shared").drop("shared")
    )
    num_forests = math.ceil(
        (seeds_df.agg(F.sum("suffixes")).first()[0] or 1) / group_suffixes
    )
    forest_sql = f"pmod(xxhash64(bits, prefix), {num_forests}) AS forest"
    assignments_df = build_prefix_groups(seeds_df, group_suffixes).selectExpr(
        "seed", forest_sql
    )
    return checkpointed(seeds_df.select("seed").join(assignments_df, "seed", "left"))


def _with_spans(suffixes_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Add a `span` column containing the text of each suffix's span."""

    def extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches, "text"):
            words = split_words(batch["text"])
            span_counts = batch["wanted"].value_lengths().to_numpy()
            doc_indices = np.repeat(np.arange(len(batch)), span_counts)
            requested_spans = batch["wanted"].flatten()
            for offset in range(0, len(requested_spans), _SPANS_PER_BATCH):
                forest, start, lead, length = requested_spans[
                    offset : offset + _SPANS_PER_BATCH
                ].flatten()
                indices = doc_indices[offset : offset + _SPANS_PER_BATCH]
                sizes = length.to_numpy()
                spans = Words(
                    words.values.take(
                        ranges(words.bounds[indices] + start.to_numpy(), sizes)
                    ),
                    sizes_to_offsets(sizes),
                )
                columns = {
                    "forest": forest,
                    "doc_id": batch["doc_id"].take(indices),
                    "start": start,
                    "lead": lead,
                }
                yield pa.record_batch(
                    {**columns, "length": length, "span": spans.joined()}
                )

    doc_spans_df = suffixes_df.groupBy("doc_id").agg(
        F.expr("collect_list(struct(forest, start, lead, length)) AS wanted")
    )
    schema = (
        "forest BIGINT, doc_id BIGINT, start INT, lead INT, length INT, span STRING"
    )
    return texts_df.join(doc_spans_df, "doc_id").mapInArrow(extract_spans, schema)


def _find_suffix_tree_repeats(spans_df: DataFrame, window_size: int) -> DataFrame:
    def find_forest_repeats(forest: pa.Table) -> pa.Table:
        forest = forest.sort_by("doc_id")
        doc_ids, offsets, leads = (
            forest[name].to_numpy() for name in ("doc_id", "start", "lead")
        )
        indices, starts, ends = find_repeats_in_spans(
            split_words(forest["span"]), leads, doc_ids, window_size
        )
        return pa.table(
            {
                "doc_id": doc_ids[indices],
                "start": offsets[indices] + starts,
                "end": offsets[indices] + ends,
            }
        )

    repeats_df = spans_df.groupBy("forest").applyInArrow(
        find_forest_repeats, "doc_id BIGINT, start INT, end INT"
    )
    return repeats_df.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("in_trees")
    )


def _joined(df: DataFrame, totals_df: DataFrame, join_key: str) -> DataFrame:
    # Give each side its own shuffle so that Spark can split skewed join partitions.
    return df.join(totals_df.hint("rebalance"), join_key)


def _find_hot_seed_repeats(spans_df: DataFrame, window_size: int) -> DataFrame:
    """Return each document's repeats for seeds that are too frequent to process in one task.

    Spans are deduplicated and their prefixes extended to full windows. The subtree under such a prefix is a
    single deep node, so an aggregation can find its earliest document without collecting its leaves.
    Each distinct span is looked up once per document, even if periodic text like "a b a b ..." repeats it.
    This is the only code path that compares text by SHA-256 digest.
    """
    distinct_spans_df = spans_df.groupBy("span").agg(F.min("doc_id").alias("first_doc"))
    words_df = distinct_spans_df.selectExpr(
        "unhex(sha2(span, 256)) AS digest", "first_doc", "split(span, ' ') AS words"
    )
    node_sql = f"unhex(sha2(array_join(slice(words, n, {window_size}), ' '), 256))"
    nodes_sql = f"posexplode(transform(sequence(1, size(words) - {window_size - 1}), n -> {node_sql})) AS (shift, node)"
    leaves_df = words_df.selectExpr("digest", "first_doc", nodes_sql)
    earliest_df = _joined(
        leaves_df,
        leaves_df.groupBy("node").agg(F.min("first_doc").alias("earliest")),
        "node",
    )
    shift_bounds = (
        F.expr(f"{agg}(shift) FILTER (WHERE earliest < first_doc) AS {agg}_shift")
        for agg in ("min", "max")
    )
    occurrences_df = spans_df.selectExpr(
        "unhex(sha2(span, 256)) AS digest", "doc_id", "start", "length"
    )
    doc_spans_df = occurrences_df.groupBy("digest", "doc_id", "length").agg(
        F.collect_list("start").alias("starts")
    )
    ranges_df = _joined(
        doc_spans_df,
        earliest_df.groupBy("digest", "first_doc").agg(*shift_bounds),
        "digest",
    ).selectExpr(
        "doc_id",
        "starts",
        "IF(doc_id > first_doc, 0, min_shift) AS low",
        f"IF(doc_id > first_doc, length, max_shift + {window_size}) AS high",
    )
    repeats = F.expr(
        "transform(starts, start -> named_struct('start', start + low, 'end', start + high))"
    )
    return (
        ranges_df.where("high IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.flatten(F.collect_list(repeats)).alias("frequent"))
    )


def _strip_repeated_spans(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches, "text"):
        words, repeats = split_words(batch["text"]), batch["repeats"]
        # Pad each document by one position so that repeats do not merge across document boundaries.
        doc_offsets = words.bounds + np.arange(len(words.bounds))
        shifts = np.repeat(
            doc_offsets[:-1], repeats.value_lengths().fill_null(0).to_numpy()
        )
        batch_endpoints = (
            shifts + pos.to_numpy() for pos in repeats.flatten().flatten()
        )
        start_counts, end_counts = (
            np.bincount(pos, minlength=doc_offsets[-1]) for pos in batch_endpoints
        )
        is_repeated = np.cumsum(start_counts - end_counts) > 0
        starts, ends = (
            np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
        )
        list_offsets = np.searchsorted(starts, doc_offsets)
        doc_endpoints = [
            (pos - np.repeat(doc_offsets[:-1], np.diff(list_offsets))).astype(np.int32)
            for pos in (starts, ends)
        ]
        remaining_words = words.where(~np.delete(is_repeated, doc_offsets[1:] - 1))
        columns = {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            "n_removed": words.counts - remaining_words.counts,
            "removed": to_list_array(
                pa.StructArray.from_arrays(doc_endpoints, ["start", "end"]),
                list_offsets,
            ),
            "text": remaining_words.joined(),
        }
        yield pa.record_batch(columns)


def remove_repeats(
    docs_df: DataFrame,
    settings: Windows = Windows(),
    group_suffixes: int = GROUP_SUFFIXES,
) -> DataFrame:
    """Remove every word window that also occurs in a document with a smaller id.

    Returns `doc_id, n_words, n_removed`, the maximal `removed` passages as half-open word ranges, and the
    remaining `text` with single spaces between words. Windows are matched against the original input, and
    repeats within a single document are kept. Nothing is removed from null, empty or short texts. Rows with a
    null id are dropped, duplicate ids keep the row with the greatest text, and empty input returns no rows.
    """
    texts_df = get_texts_by_id(docs_df)
    suffixes_df = stored(_extract_suffixes(texts_df, settings), "suffixes")
    shared_df = checkpointed(
        suffixes_df.join(_assign_forests(suffixes_df, group_suffixes), "seed").drop(
            "seed"
        )
    )
    tree_repeats_df = _find_suffix_tree_repeats(
        _with_spans(shared_df.where("forest IS NOT NULL"), texts_df), settings.words
    )
    hot_seed_repeats_df = _find_hot_seed_repeats(
        _with_spans(shared_df.where("forest IS NULL"), texts_df), settings.words
    )
    annotated_df = texts_df.join(tree_repeats_df, "doc_id", "left").join(
        hot_seed_repeats_df, "doc_id", "left"
    )
    repeats_sql = "flatten(array_compact(array(in_trees, frequent))) AS repeats"
    return annotated_df.selectExpr("doc_id", "text", repeats_sql).mapInArrow(
        _strip_repeated_spans, _RESULT_SCHEMA
    )

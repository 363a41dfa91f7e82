"""Exact deduplication using deterministic surrogate keys for text blocks (after Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, which are sorted to assign each distinct block an integer key.
Adjacent keys are then paired and the pairs are keyed in the same way, halving every document until a
single key remains. Two documents finish at the same level with the same key if and only if their texts
are equal: hashes only distribute the sort across tasks and never determine equality.

Only native Spark operations are used. Texts are shuffled once, as blocks, so a very long text does not
overload a single task.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latebell.llm.rows import get_texts_by_id, filter_kept_documents, with_group_totals
from latebell.workspace import checkpointed

BLOCK_CHARS = 1024
_SORT_BUCKETS = 1 << 24
# Hot keys are detected on a 1-in-N sample of documents, and the number broadcast is capped.
_SKEW_SAMPLE_ONE_IN = 64
_MAX_HOT_KEYS = 4096


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space, treating null as an empty string."""
    # Single spaces are not matched, which avoids a replacement after nearly every word.
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"\s(?:\s+|(?<! ))", " ")


def _surrogate_key_sql(salt_expr: str = "0") -> str:
    """Return SQL for a positive surrogate key built from a value's bucket and its dense rank in that bucket."""
    return f"dense_rank() OVER (PARTITION BY bucket, {salt_expr} ORDER BY value) * {_SORT_BUCKETS}L + bucket"


def _assign_surrogate_keys(blocks: DataFrame) -> DataFrame:
    """Replace each block's `value` with a surrogate key, `name`, that is unique per distinct value.

    A hot key would send all of its rows to one task. To avoid this skew, hot keys are assigned negative
    surrogate keys up front and their rows are salted. The choice of hot keys affects only load balancing.
    """
    bucket = F.expr(f"pmod(xxhash64(value), {_SORT_BUCKETS})")
    sample_counts = (
        blocks.where(f"pmod(xxhash64(doc_id), {_SKEW_SAMPLE_ONE_IN}) = 0")
        .groupBy("value")
        .count()
    )
    hot_keys = (
        sample_counts.where("count > 1")
        .orderBy(F.desc("count"), "value")
        .limit(_MAX_HOT_KEYS)
    )
    hot_lookup = hot_keys.withColumn("bucket", bucket).selectExpr(
        "value", f"-({_surrogate_key_sql()}) AS known_name"
    )
    salted = blocks.join(F.broadcast(hot_lookup), "value", "left").withColumns(
        {
            "value": F.expr("IF(known_name IS NULL, value, NULL)"),
            "salt": F.expr("IF(known_name IS NULL, 0, hash(doc_id, place))"),
        }
    )
    key_expr = f"coalesce(known_name, {_surrogate_key_sql('salt')}) AS name"
    return salted.withColumn("bucket", bucket).selectExpr(
        "doc_id", "place", "width", key_expr
    )


def _split_into_blocks(texts: DataFrame, block_chars: int) -> DataFrame:
    """Return one row per block, with its index (`place`) and its text's block count (`width`).

    An empty text produces one empty block.
    """
    chunks = F.regexp_extract_all(
        normalize_whitespace(F.col("text")), F.lit(rf"(?s).{{1,{block_chars}}}|\A\z"), 0
    )
    blocks = texts.select("doc_id", chunks.alias("blocks")).withColumn(
        "width", F.size("blocks")
    )
    return blocks.selectExpr(
        "doc_id", "width", "posexplode_outer(blocks) AS (place, value)"
    )


def _pair_adjacent_keys(keys: DataFrame) -> DataFrame:
    """Combine each pair of adjacent keys into one value. An unpaired last key is padded with 0, never a valid key."""
    grouped = keys.groupBy(
        "doc_id", F.expr("place div 2 AS pair"), F.expr("(width + 1) div 2 AS pairs")
    )
    paired = grouped.agg(
        *(
            F.expr(f"sum(IF(place % 2 = {side}, name, 0)) AS side{side}")
            for side in (0, 1)
        )
    )
    return paired.selectExpr(
        "doc_id", "pair AS place", "pairs AS width", "struct(side0, side1) AS value"
    )


def compute_dedup_keys(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Return `doc_id, level, name`. Documents share `level, name` if and only if their normalized texts are equal."""
    levels = [
        checkpointed(
            _assign_surrogate_keys(
                _split_into_blocks(get_texts_by_id(docs), block_chars)
            )
        )
    ]
    while not (unfinished := levels[-1].where("width > 1")).isEmpty():
        levels.append(
            checkpointed(_assign_surrogate_keys(_pair_adjacent_keys(unfinished)))
        )
    final_keys = (
        keys.where("width = 1").select("doc_id", F.lit(level).alias("level"), "name")
        for level, keys in enumerate(levels)
    )
    return reduce(DataFrame.unionByName, final_keys)


def exact_duplicates(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Return `doc_id, keep_id, group_size, kept` per document, keeping the smallest id in each duplicate group.

    Full texts are compared after `normalize_whitespace`: null and empty texts are equal, and nothing is trimmed.
    Rows with a null id are dropped, and rows that share an id are deduplicated to the one with the greatest
    text. Empty input returns no rows.
    """
    aggregates = F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    grouped = with_group_totals(
        compute_dedup_keys(docs, block_chars), ["level", "name"], *aggregates
    )
    return grouped.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept"
    )


def drop_exact_duplicates(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Return the rows that `exact_duplicates` keeps, with all their columns."""
    return filter_kept_documents(docs, exact_duplicates(docs, block_chars))

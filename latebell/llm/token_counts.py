"""Token count statistics from an exact histogram of encoded document lengths.

The corpus is scanned once, and each task shuffles only one count per length. Suffix sums over the
histogram then give totals, quantiles and the tokens retained at any context limit without another scan.
A corpus of T tokens has at most sqrt(2T) + 1 distinct lengths.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latebell.llm.bpe import Vocabulary, token_count
from latebell.operators.ordered import ALL_ROWS_FRAME, PRECEDING_ROWS_FRAME, Sequences
from latebell.workspace import checkpointed

_LONGEST_FIRST = Sequences(("corpus",), ("n_tokens DESC",), "-(n_tokens div 1024)")


def length_histogram(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `n_tokens, n_docs` over full texts. Duplicate rows are counted; null and empty texts have length 0."""
    lengths_df = docs_df.select(
        token_count(F.col("text"), vocabulary).alias("n_tokens")
    )
    return lengths_df.groupBy("n_tokens").agg(F.count("*").alias("n_docs"))


def length_profile(histogram_df: DataFrame) -> DataFrame:
    """Add suffix sums to the histogram. Returns one row per length, or no rows for an empty corpus.

    * `docs_at_least`, `tokens_at_least`: document and token counts for documents of at least this length.
    * `next_length`: the next larger length in the corpus, or null for the maximum.
    * `quantile`: the fraction of documents of at most this length.
    * `truncated_tokens`: the tokens remaining if every document is truncated to this length.
    * `total_docs`, `total_tokens`: corpus-wide totals.
    """
    ordering = _LONGEST_FIRST
    lengths_df = ordering.split(
        checkpointed(histogram_df.selectExpr("n_tokens", "n_docs", "0 AS corpus"))
    )
    blocks_df = ordering.summarise(
        lengths_df,
        docs="sum(n_docs)",
        tokens="sum(n_docs * n_tokens)",
        shortest="min(n_tokens)",
    )
    with_offsets_df = ordering.inherit(
        lengths_df,
        blocks_df,
        docs_beyond=f"coalesce(sum(docs) {ordering.over_blocks(PRECEDING_ROWS_FRAME)}, 0)",
        tokens_beyond=f"coalesce(sum(tokens) {ordering.over_blocks(PRECEDING_ROWS_FRAME)}, 0)",
        length_beyond=f"lag(shortest) {ordering.over_blocks()}",
        total_docs=f"sum(docs) {ordering.over_blocks(ALL_ROWS_FRAME)}",
        total_tokens=f"sum(tokens) {ordering.over_blocks(ALL_ROWS_FRAME)}",
    )
    cumulative_df = with_offsets_df.selectExpr(
        "*",
        f"docs_beyond + sum(n_docs) {ordering.over_rows()} AS docs_at_least",
        f"tokens_beyond + sum(n_docs * n_tokens) {ordering.over_rows()} AS tokens_at_least",
        f"coalesce(lag(n_tokens) {ordering.over_rows()}, length_beyond) AS next_length",
    )
    return cumulative_df.selectExpr(
        "n_tokens",
        "n_docs",
        "docs_at_least",
        "tokens_at_least",
        "next_length",
        "(total_docs - docs_at_least + n_docs) / total_docs AS quantile",
        "total_tokens - tokens_at_least + n_tokens * docs_at_least AS truncated_tokens",
        "total_docs",
        "total_tokens",
    )


def length_quantiles(
    profile_df: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Return `share, n_tokens`: for each probability, the smallest length covering at least that fraction of documents."""
    exploded_df = profile_df.withColumn(
        "share", F.explode(F.lit([Decimal(str(p)) for p in probabilities]))
    )
    rank_in_bin_sql = (
        "greatest(ceil(share * total_docs), 1) - (total_docs - docs_at_least)"
    )
    return exploded_df.where(f"{rank_in_bin_sql} BETWEEN 1 AND n_docs").selectExpr(
        "double(share) AS share", "n_tokens"
    )


def truncated_totals(profile_df: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return `context_limit, docs_cut, tokens_kept, tokens_lost` for truncating all documents to each of `limits`."""
    exploded_df = profile_df.withColumn(
        "context_limit", F.explode(F.lit(list(limits)).cast("array<bigint>"))
    )
    below_min_sql = "docs_at_least = total_docs AND context_limit < n_tokens"
    matched_df = exploded_df.where(
        f"{below_min_sql} OR context_limit >= n_tokens AND coalesce(context_limit < next_length, true)"
    )
    truncated_df = matched_df.withColumn(
        "docs_cut", F.expr(f"docs_at_least - IF({below_min_sql}, 0, n_docs)")
    )
    totals_df = truncated_df.withColumn(
        "tokens_kept",
        F.expr("truncated_tokens + (context_limit - n_tokens) * docs_cut"),
    )
    return totals_df.selectExpr(
        "context_limit",
        "docs_cut",
        "tokens_kept",
        "total_tokens - tokens_kept AS tokens_lost",
    )

"""Nearest-neighbour search by inner product, using multi-probe p-stable LSH (see `stable_hashing`).

Every row is indexed in one bucket per hash table, and a query probes its own bucket and some perturbed ones in each.
Buckets are partitioned into cells. A cell with too many rows or queries is split into a grid of tiles, so a hot bucket
is searched in full by many tasks. Tiles score their candidates exactly, and the top results of all tables are merged.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from latebell.llm.batches import sizes_to_offsets, to_list_array, find_run_offsets
from latebell.llm.rows import deduplicate_by_id
from latebell.llm.stable_hashing import Hashing, fit_hashing
from latebell.workspace import checkpointed

_ROWS_PER_BATCH = 256
_SCORES_PER_BATCH = 1 << 17
_MIN_CELLS_PER_TABLE = 4
_TILE_KEYS = ["cell", "row_part", "query_part"]


@dataclass(frozen=True)
class SearchSettings:
    """Settings for fitting the index and limiting the data per task.

    At most `sample_queries` queries are answered by brute force against all rows. The LSH parameters are then tuned
    to reach the target `recall` on that sample. Each side of a tile holds at most about `tile_components` values.
    """

    tables: int = 12
    max_probes: int = 128
    recall: float = 0.97
    sample_queries: int = 256
    tile_components: int = 1 << 21
    seed: int = 0


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return `vec_id, embedding`, dropping vectors that are null or zero, or have a null or non-finite component."""
    is_valid = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false)) AND exists(embedding, x -> x != 0)"
    deduplicated = deduplicate_by_id(
        vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding"),
        "vec_id",
        "embedding",
    )
    return deduplicated.where(is_valid)


class _TopKAccumulator:
    """Running top-k rows for each query in a tile. Row indices follow id order."""

    def __init__(self, queries: np.ndarray, rows: np.ndarray, k: int) -> None:
        self._queries = queries
        self._rows = rows
        self._k = k
        self._bars = np.full(len(queries), -np.inf)
        # Rounding in matrix products depends on shape, so they only select candidates, within this tolerance.
        self._margins = (
            1e-12 * np.linalg.norm(queries, axis=1) * np.linalg.norm(rows, axis=1).max()
        )
        self._offers: list[tuple[np.ndarray, np.ndarray]] = []
        self._offered = 0
        self._best = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)

    def compare(self, queries: np.ndarray, rows: np.ndarray) -> None:
        vectors = self._rows[rows].T
        batch_size = max(_SCORES_PER_BATCH // len(rows), 1)
        for batch in (
            queries[start : start + batch_size]
            for start in range(0, len(queries), batch_size)
        ):
            approx_scores = self._queries[batch] @ vectors
            thresholds = self._bars[batch]
            if len(rows) > self._k and np.isinf(thresholds).any():
                thresholds = self._bars[batch] = np.maximum(
                    thresholds, np.partition(approx_scores, -self._k)[:, -self._k]
                )
            query, row = np.nonzero(
                approx_scores >= (thresholds - self._margins[batch])[:, None]
            )
            self._offers.append((batch[query], rows[row]))
            self._offered += len(query)
            if self._offered > max(_SCORES_PER_BATCH, len(self._best[0])):
                self.settle()

    def settle(self) -> tuple[np.ndarray, ...]:
        """Score the buffered candidates exactly, and return the query index, row index and score of each top-k match."""
        query, row = (
            np.concatenate(side)
            for side in zip(self._best[:2], *self._offers, strict=True)
        )
        batches = (
            slice(i, i + _ROWS_PER_BATCH * 8)
            for i in range(len(self._best[0]), len(query), _ROWS_PER_BATCH * 8)
        )
        exact_scores = (
            (self._queries[query[batch]] * self._rows[row[batch]]).sum(axis=1)
            for batch in batches
        )
        score = np.concatenate([self._best[2], *exact_scores])
        order = np.lexsort((row, -score, query))
        offsets = find_run_offsets(query[order])
        rank = np.arange(len(order)) - np.repeat(offsets[:-1], np.diff(offsets))
        kth = order[rank == self._k - 1]
        top_k = order[rank < self._k]
        self._bars[query[kth]] = score[kth]
        self._best, self._offers, self._offered = (
            (query[top_k], row[top_k], score[top_k]),
            [],
            0,
        )
        return self._best


def _search_tile(probes: pa.Table, index: pa.Table, k: int) -> pa.Table:
    """Find the top `k` rows for each query in the buckets it probes, excluding self-matches."""
    index = index.sort_by("vec_id")
    query_ids = probes["query_id"].to_numpy()
    row_ids = index["vec_id"].to_numpy()
    if not len(query_ids) or not len(row_ids):
        return pa.table(
            {"query_id": query_ids[:0], "vec_id": row_ids[:0], "score": np.empty(0)}
        )
    top_k = _TopKAccumulator(
        _to_matrix(probes["query"]), _to_matrix(index["embedding"]), k + 1
    )
    buckets = index["bucket"].to_numpy()
    probe_lists = probes["buckets"].combine_chunks()
    rows = np.argsort(buckets, kind="stable")
    probe_keys = probe_lists.flatten().to_numpy()
    by_bucket = np.argsort(probe_keys)
    bounds = find_run_offsets(buckets[rows])
    query_idx = np.repeat(
        np.arange(len(query_ids)), probe_lists.value_lengths().to_numpy()
    )[by_bucket]
    starts, ends = (
        np.searchsorted(probe_keys[by_bucket], buckets[rows[bounds[:-1]]], side)
        for side in ("left", "right")
    )
    largest_first = np.argsort(-np.diff(bounds), kind="stable")
    for bucket in largest_first[(starts < ends)[largest_first]]:
        top_k.compare(
            query_idx[starts[bucket] : ends[bucket]],
            rows[bounds[bucket] : bounds[bucket + 1]],
        )
    query, row, score = top_k.settle()
    matches = pa.table(
        {"query_id": query_ids[query], "vec_id": row_ids[row], "score": score}
    )
    return matches.filter(query_ids[query] != row_ids[row])


def _search(probes: DataFrame, index: DataFrame, k: int) -> DataFrame:
    """Look up `query_id, query, buckets` in `bucket, vec_id, embedding`, and rank the matches from all tiles.

    Both inputs also carry their `cell` and its partition count for each side, `query_parts` and `row_parts`.
    """

    def assign_tiles(
        rows: DataFrame, key: str, side: str, other_side: str
    ) -> DataFrame:
        partition_sql = f"int(pmod(xxhash64({key}), {side}_parts)) AS {side}_part"
        return rows.selectExpr(
            "*",
            partition_sql,
            f"explode(sequence(0, {other_side}_parts - 1)) AS {other_side}_part",
        )

    query_tiles = assign_tiles(probes, "query_id", "query", "row").select(
        *_TILE_KEYS, "query_id", "query", "buckets"
    )
    row_tiles = assign_tiles(index, "vec_id", "row", "query").select(
        *_TILE_KEYS, "bucket", "vec_id", "embedding"
    )
    tiles = query_tiles.groupBy(_TILE_KEYS).cogroup(row_tiles.groupBy(_TILE_KEYS))
    matches = tiles.applyInArrow(
        lambda a, b: _search_tile(a, b, k),
        "query_id BIGINT, vec_id BIGINT, score DOUBLE",
    )
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        matches.select("query_id", rank.alias("rank"), "vec_id", "score")
        .where(F.col("rank") <= k)
        .distinct()
    )


def _map_slices(
    transform: Callable[[pa.RecordBatch], dict],
) -> Callable[[Iterator], Iterator]:
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                yield pa.record_batch(transform(batch.slice(start, _ROWS_PER_BATCH)))

    return apply


class VectorSearch:
    """Top-k search over `vectors` for each row of `queries`; both have the columns `vec_id, embedding`.

    A search returns `query_id, rank, vec_id, score`: the `k` largest inner products in double precision, breaking
    ties by smaller id and excluding the query's own id. Only vectors that pass `filter_valid_vectors` and have the
    table's most common dimension are used. Rows with a null id are dropped, duplicate ids resolve to the row with
    the greatest vector, and an empty input on either side returns no rows.
    """

    def __init__(
        self,
        vectors: DataFrame,
        queries: DataFrame,
        k: int,
        settings: SearchSettings = SearchSettings(),
    ):
        valid_vectors = checkpointed(filter_valid_vectors(vectors))
        norm_sql = "sqrt(aggregate(embedding, 0D, (total, x) -> total + double(x) * x))"
        by_dimension = valid_vectors.groupBy(F.size("embedding").alias("length"))
        dimension_stats = by_dimension.agg(
            F.expr("count(*) AS n"), F.expr(f"max({norm_sql}) AS radius")
        )
        dimension, self._size, self._radius = dimension_stats.orderBy(
            F.desc("n"), "length"
        ).first() or (1, 0, 1.0)
        matches_dimension = F.size("embedding") == dimension
        self._rows = valid_vectors.where(matches_dimension)
        self._queries = checkpointed(
            filter_valid_vectors(queries)
            .where(matches_dimension)
            .toDF("query_id", "query")
        )
        self._k = k
        self._settings = settings
        self._tile_rows = max(settings.tile_components // dimension, 1)

    def exact(self) -> DataFrame:
        """Return the exact neighbours by comparing every query with every row, tile by tile."""
        return self._brute_force(self._queries)

    def fit(self) -> Hashing | None:
        """Fit the hash functions to these queries and measure `sample_recall`; return None if there are no neighbours."""
        settings = self._settings
        shuffled = self._queries.orderBy(
            F.xxhash64("query_id", F.lit(settings.seed)), "query_id"
        )
        sample = checkpointed(shuffled.limit(settings.sample_queries))
        pairs = F.broadcast(
            self._brute_force(sample).join(sample, "query_id").select("vec_id", "query")
        )
        truth = self._rows.join(pairs, "vec_id").toArrow()
        if not len(truth):
            return None
        params = settings.tables, settings.max_probes, settings.recall
        return fit_hashing(
            _to_matrix(truth["query"]),
            _to_matrix(truth["embedding"]),
            self._radius,
            *params,
            settings.seed,
        )

    def approximate(self, hashing: Hashing | None = None) -> DataFrame:
        """Return approximate neighbours, falling back to exact search for queries with fewer than `k` matches."""
        hashing = hashing or self.fit()
        if hashing is None:
            return self.exact()
        n_cells = max(math.ceil(2 * self._size / self._tile_rows), _MIN_CELLS_PER_TABLE)
        probes = self._visits(hashing, n_cells)
        index = self._filed(hashing, n_cells)
        grid = checkpointed(
            self._parts(probes, "query").join(self._parts(index, "row"), "cell")
        )
        matches = checkpointed(
            _search(probes.join(grid, "cell"), index.join(grid, "cell"), self._k)
        )
        incomplete = checkpointed(
            self._queries.join(
                matches.where(F.col("rank") == self._k), "query_id", "left_anti"
            )
        )
        if incomplete.isEmpty():
            return matches
        return matches.join(incomplete, "query_id", "left_anti").unionByName(
            self._brute_force(incomplete)
        )

    def _brute_force(self, queries: DataFrame) -> DataFrame:
        """Search exhaustively by putting all rows in a single bucket that every query probes."""
        sizes = {"query": queries.count(), "row": self._size}
        grid = [
            "0L AS cell",
            *(
                f"{size // self._tile_rows + 1} AS {side}_parts"
                for side, size in sizes.items()
            ),
        ]
        probes = queries.selectExpr("*", *grid, "array(0L) AS buckets")
        return _search(
            probes, self._rows.selectExpr("*", *grid, "0L AS bucket"), self._k
        )

    def _parts(self, rows: DataFrame, side: str) -> DataFrame:
        return rows.groupBy("cell").agg(
            F.expr(f"int(ceil(count(*) / {self._tile_rows})) AS {side}_parts")
        )

    def _filed(self, hashing: Hashing, n_cells: int) -> DataFrame:
        def assign_buckets(rows: pa.RecordBatch) -> dict:
            buckets = hashing.buckets(_to_matrix(rows["embedding"]))
            bucket_lists = to_list_array(
                buckets.ravel(), np.arange(len(rows) + 1) * buckets.shape[1]
            )
            return {
                "vec_id": rows["vec_id"],
                "embedding": rows["embedding"],
                "buckets": bucket_lists,
            }

        schema = self._rows.selectExpr(
            "*", "CAST(NULL AS ARRAY<BIGINT>) AS buckets"
        ).schema
        bucketed = checkpointed(
            self._rows.mapInArrow(_map_slices(assign_buckets), schema)
        )
        index = bucketed.selectExpr(
            "vec_id", "embedding", "posexplode(buckets) AS (table_no, bucket)"
        )
        return index.withColumn(
            "cell", F.expr(f"table_no * {n_cells}L + pmod(bucket, {n_cells})")
        )

    def _visits(self, hashing: Hashing, n_cells: int) -> DataFrame:
        def plan_probes(queries: pa.RecordBatch) -> dict:
            probes = hashing.probes(_to_matrix(queries["query"]))
            n_queries, n_tables, _ = probes.shape
            keys = (
                np.arange(n_queries * n_tables).reshape(n_queries, n_tables, 1)
                * n_cells
                + probes % n_cells
            ).ravel()
            order = np.argsort(keys, kind="stable")
            keys, sizes = np.unique(keys, return_counts=True)
            query_idx, cell = np.divmod(keys, n_tables * n_cells)
            columns = {
                name: queries[name].take(query_idx) for name in queries.column_names
            }
            return {
                **columns,
                "cell": cell,
                "buckets": to_list_array(
                    probes.ravel()[order], sizes_to_offsets(sizes)
                ),
            }

        schema = self._queries.selectExpr(
            "*", "0L AS cell", "CAST(NULL AS ARRAY<BIGINT>) AS buckets"
        ).schema
        return checkpointed(self._queries.mapInArrow(_map_slices(plan_probes), schema))


def recall(retrieved: DataFrame, truth: DataFrame) -> float:
    """Return the fraction of ground-truth `query_id, vec_id` pairs that were retrieved, or 1 if there are none."""
    joined = truth.join(
        retrieved.selectExpr("query_id", "vec_id", "1D AS hit"),
        ["query_id", "vec_id"],
        "left",
    )
    return joined.agg(F.expr("coalesce(avg(coalesce(hit, 0)), 1)")).first()[0]

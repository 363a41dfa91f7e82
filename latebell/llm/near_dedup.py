"""Near-duplicate detection using fast similarity sketches, LSH banding and exact verification.

Documents whose sketches match in a band are candidates. A bucket of candidates may hold a large fraction of
the corpus, so its pairs are never materialized. Instead, texts are grouped into tiles of bounded size. Each tile
compares all of its shingle sets and emits at most one edge per document:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Candidates are tiled by `home`, the smallest id they share a bucket with. A few documents are replicated to
   every tile of a home to connect those tiles. This finds nearly all edges and shuffles each text once.
3. Buckets that still span several components are searched exhaustively. Their members are screened pairwise by
   sketch and parity bits, and texts with a possible match in another component are verified in additional tiles.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latebell.llm.batches import sizes_to_offsets, iter_text_slices
from latebell.llm.rows import get_texts_by_id, filter_kept_documents, with_group_totals
from latebell.llm.shingles import (
    Resemblance,
    compute_band_tags,
    distinct,
    compute_similarity_sketches,
    hash_shingle_sets,
    split_lowercase_words,
    compute_parity_bits,
    cluster_similar_texts,
)
from latebell.operators.components import connected_components
from latebell.workspace import checkpointed, prepare_lookup_table, stored

BLOCK_DOCS = 256
_WORDS_PER_DOC = 2048
_MAX_EXTRA_DOCS = 3
_MAX_BUFFERED_MATCHES = 1 << 20
_SKETCH_SCHEMA = "doc_id BIGINT, n_shingles BIGINT, set_key BINARY, sketch BINARY, tags BINARY, parities BINARY, load BIGINT"


def _sketch_documents(texts: DataFrame, rule: Resemblance) -> DataFrame:
    """Compute `doc_id, n_shingles, set_key, sketch, tags, parities` and `load`, a text's size in typical documents."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches, "text"):
            words = split_lowercase_words(batch["text"])
            shingle_sets = hash_shingle_sets(words, rule.shingle_words)
            sketches = compute_similarity_sketches(shingle_sets, rule.coordinates)
            columns = {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "set_key": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "sketch": [row.tobytes() for row in sketches.astype(np.uint8)],
                "tags": [row.tobytes() for row in compute_band_tags(sketches, rule)],
                "parities": [
                    compute_parity_bits(shingles).tobytes() for shingles in shingle_sets
                ],
                "load": words.counts // _WORDS_PER_DOC + 1,
            }
            yield pa.record_batch(columns)

    return texts.mapInArrow(sketch_batches, _SKETCH_SCHEMA)


def _get_bucket_members(shingle_sets: DataFrame, rule: Resemblance) -> DataFrame:
    """Return `bucket, doc_id, first_id` for the LSH buckets with more than one document."""
    widths = {"sketch": rule.band_width, "tags": rule.tag_bytes}

    def hash_band(band: int) -> Column:
        return F.xxhash64(
            F.lit(band),
            *(
                F.substring(name, band * width + 1, width)
                for name, width in widths.items()
            ),
        )

    banded = shingle_sets.select(
        "doc_id", F.explode(F.array(*map(hash_band, range(rule.bands)))).alias("bucket")
    )
    id_bounds = F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    return with_group_totals(
        banded, ["bucket"], *id_bounds, having="first_id < last_id"
    ).drop("last_id")


def _assign_blocks(candidates: DataFrame, key: str, block_docs: int) -> DataFrame:
    """Hash-partition each `key` group into `parts` blocks of about `block_docs` documents and add the `block` id."""
    sized = with_group_totals(
        checkpointed(candidates),
        [key],
        F.expr(f"int(ceil(sum(load) / {block_docs})) AS parts"),
    )
    return checkpointed(
        sized.withColumn(
            "block", F.expr(f"xxhash64({key}, int(pmod(xxhash64(doc_id), parts)))")
        )
    )


def _build_initial_tiles(assignments: DataFrame) -> DataFrame:
    sample_sql = ", ".join(
        f"min_by(doc_id, xxhash64(doc_id, {seed}))" for seed in range(_MAX_EXTRA_DOCS)
    )
    home_groups = assignments.groupBy("home", "parts").agg(
        F.expr(f"array(home, {sample_sql}) AS guests")
    )
    partitions = home_groups.withColumn(
        "part", F.expr("explode(sequence(0, parts - 1))")
    )
    replicas = partitions.selectExpr(
        "xxhash64(home, part) AS tile", "explode(guests) AS doc_id"
    )
    return replicas.union(assignments.select("block", "doc_id")).distinct()


def _find_similarity_edges(
    tiles: DataFrame, texts: DataFrame, rule: Resemblance
) -> DataFrame:
    """Return edges `a, b` that connect the similar documents within each tile."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        ids = tile["doc_id"].to_numpy()
        root_ids = ids[cluster_similar_texts(split_lowercase_words(tile["text"]), rule)]
        return pa.table({"a": root_ids[root_ids != ids], "b": ids[root_ids != ids]})

    return (
        tiles.join(texts, "doc_id")
        .groupBy("tile")
        .applyInArrow(find_tile_edges, "a BIGINT, b BIGINT")
    )


def _label_components(edges: DataFrame) -> DataFrame:
    """Return `doc_id, component, component_size` for linked documents, labelling each component by its smallest id."""
    labels = checkpointed(connected_components(edges)).toDF("doc_id", "label")
    aggregates = F.min("doc_id").alias("component"), F.count("*").alias(
        "component_size"
    )
    return with_group_totals(labels, ["label"], *aggregates).drop("label")


def _build_screening_groups(
    members: DataFrame, labelled: DataFrame, block_docs: int
) -> DataFrame:
    """Build bounded groups of sketches that cover every cross-component pair within a bucket.

    Each bucket is split into chunks, and a group is a pair of chunks. Chunks of the bucket's largest component
    come last and are never paired with each other, so a huge component that is already connected costs linear work.
    """
    labelled_members = members.join(
        labelled.select("doc_id", "component", "home_block"), "doc_id"
    )
    component_stats = labelled_members.groupBy("bucket", "component").agg(
        F.count("*").alias("size"),
        F.min("home_block").alias("low"),
        F.max("home_block").alias("high"),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.expr(
            "max_by(component, size * 1048576 + pmod(xxhash64(component), 1048576)) AS largest"
        ),
        F.expr(f"int(ceil((sum(size) - max(size)) / {block_docs})) AS minor"),
        F.expr(f"int(ceil(max(size) / {block_docs})) AS major"),
        F.expr("min(low) < max(high) AS scattered"),
    )
    chunk_sql = "int(IF(component = largest, minor + pmod(xxhash64(doc_id), major), pmod(xxhash64(doc_id), minor)))"
    unresolved = members.join(
        checkpointed(bucket_stats.where("minor > 0 AND scattered")), "bucket"
    )
    chunked = unresolved.join(labelled, "doc_id").withColumn("chunk", F.expr(chunk_sql))
    paired = chunked.withColumn(
        "other", F.expr("explode(sequence(0, minor + IF(chunk < minor, major, 0) - 1))")
    )
    groups = paired.where("other != chunk").groupBy(
        "bucket", F.least("chunk", "other"), F.greatest("chunk", "other")
    )
    member = F.struct(
        "doc_id", "component", "home_block", "block", "n_shingles", "sketch", "parities"
    )
    return groups.agg(F.collect_list(member).alias("members")).select("members")


def _binary_to_matrix(values: pa.BinaryArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(values.to_pylist()), dtype).reshape(len(values), -1)


def _build_cross_block_tiles(groups: DataFrame, rule: Resemblance) -> DataFrame:
    """Build one tile per pair of blocks, holding the documents whose sketches suggest a match across that pair."""
    min_agreement = rule.least_agreement

    def screen_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *numeric_columns, sketch, parity = batch["members"].flatten().flatten()
            ids, component, home_block, block, size = (
                column.to_numpy() for column in numeric_columns
            )
            sketches = _binary_to_matrix(sketch, np.uint8)
            parities = _binary_to_matrix(parity, np.uint64)
            blocks, block_idx = np.unique(block, return_inverse=True)
            counts = batch["members"].value_lengths().to_numpy()
            ends = np.repeat(sizes_to_offsets(counts)[1:], counts)
            left = np.arange(len(ids))
            matches = []
            for step in range(1, counts.max() + 1):
                left = left[left + step < ends[left]]
                a = left[
                    (component[left] != component[left + step])
                    & (home_block[left] != home_block[left + step])
                ]
                hamming_distance = np.bitwise_count(
                    parities[a] ^ parities[a + step]
                ).sum(axis=1, dtype=np.int64)
                a = a[
                    rule.holds(
                        (size[a] + size[a + step] - hamming_distance) // 2,
                        size[a],
                        size[a + step],
                    )
                ]
                a = a[
                    (sketches[a] == sketches[a + step]).sum(axis=1, dtype=np.uint16)
                    >= min_agreement
                ]
                matches += [
                    a * len(blocks) + block_idx[a + step],
                    (a + step) * len(blocks) + block_idx[a],
                ]
                if sum(map(len, matches[1:])) > _MAX_BUFFERED_MATCHES:
                    matches = [distinct(np.concatenate(matches))]
            rows, partners = np.divmod(distinct(np.concatenate(matches)), len(blocks))
            yield pa.record_batch(
                {"doc_id": ids[rows], "block": block[rows], "partner": blocks[partners]}
            )

    candidates = groups.mapInArrow(
        screen_pairs, "doc_id BIGINT, block BIGINT, partner BIGINT"
    )
    return candidates.selectExpr(
        "xxhash64(least(block, partner), greatest(block, partner)) AS tile", "doc_id"
    ).distinct()


def _cluster_shingle_sets(
    shingle_sets: DataFrame, texts: DataFrame, rule: Resemblance, block_docs: int
) -> DataFrame:
    members = checkpointed(_get_bucket_members(shingle_sets, rule))
    home_ids = members.groupBy("doc_id").agg(F.min("first_id").alias("home"))
    assignments = _assign_blocks(
        home_ids.join(shingle_sets.drop("set_key", "tags"), "doc_id"),
        "home",
        block_docs,
    )
    texts = stored(
        texts.join(
            prepare_lookup_table(assignments.select("doc_id")), "doc_id", "left_semi"
        ),
        "candidate-texts",
    )
    components = checkpointed(
        _label_components(
            _find_similarity_edges(_build_initial_tiles(assignments), texts, rule)
        )
    )

    # Give large components dedicated blocks, so the few documents outside them are not spread across all those blocks.
    labelled = (
        assignments.drop("parts")
        .withColumnRenamed("block", "home_block")
        .join(components, "doc_id", "left")
    )
    pool_key = F.expr(
        f"xxhash64(home, IF(component_size > {block_docs}, component, NULL))"
    )
    labelled = labelled.withColumns(
        {"pool": pool_key, "component": F.coalesce("component", "doc_id")}
    )
    labelled = _assign_blocks(labelled, "pool", block_docs)
    tiles = _build_cross_block_tiles(
        _build_screening_groups(members.drop("first_id"), labelled, block_docs), rule
    )
    return _label_components(
        _find_similarity_edges(tiles, texts, rule).union(
            components.select("component", "doc_id")
        )
    )


def near_duplicates(
    docs: DataFrame, rule: Resemblance = Resemblance(), block_docs: int = BLOCK_DOCS
) -> DataFrame:
    """Return `doc_id, n_shingles, component_id, kept` per document, keeping the smallest id in each component.

    Full texts are split on ASCII whitespace, with A to Z lowercased. A text with fewer words than a shingle
    forms one shingle; a null or blank text has none and matches nothing. Rows with a null id are dropped,
    duplicate ids resolve to the row with the greatest text, and an empty input returns no rows.
    `block_docs` bounds the work per task and does not affect which candidates are linked.
    """
    texts = get_texts_by_id(docs)
    sketches = stored(_sketch_documents(texts, rule), "sketches")
    by_set = sketches.where("n_shingles > 0").groupBy(
        "set_key", "n_shingles", "sketch", "tags", "parities"
    )
    shingle_sets = stored(
        by_set.agg(F.min("doc_id").alias("doc_id"), F.max("load").alias("load")),
        "shingle-sets",
    )
    components = shingle_sets.join(
        _cluster_shingle_sets(shingle_sets, texts, rule, block_docs), "doc_id", "left"
    )
    set_labels = components.selectExpr(
        "set_key", "coalesce(component, doc_id) AS component"
    )
    labelled = sketches.join(set_labels, "set_key", "left").withColumn(
        "component_id", F.coalesce("component", "doc_id")
    )
    return labelled.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id = component_id AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame, rule: Resemblance = Resemblance()
) -> DataFrame:
    """Return the rows that `near_duplicates` keeps, with all their columns."""
    return filter_kept_documents(docs, near_duplicates(docs, rule))

"""Near-duplicate detection using a multi-index Hamming join on MinHash signatures.

`MinHash.keys` gives any two signatures within `max_distance` a common *bucket*. Each candidate pair
is either verified on its full shingle sets or already known to be connected, without materializing
the full list of pairs:

1. Documents with identical shingle sets are deduplicated to one representative.
2. A bucket's *pivot* is its most central document. Each document is assigned to a size-bounded
   *block* of its most frequent pivot, and edges are verified within blocks. Connected documents
   share a *label*, so a dense cluster of any size is resolved in linear time.
3. Buckets that still span multiple blocks and labels are searched in size-bounded *tiles*, skipping
   pairs within the most frequent label. Large buckets are first pruned of documents with too many
   unique shingles to match, such as those that only share a passage. Two blocks with a candidate
   pair between them form a *cell*, where the remaining edges are verified.
4. Connected components are computed over the verified edges, which form a forest per block and cell.
"""

from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm import arrays
from ordermart.llm.frames import (
    Batches,
    map_batches,
    deduplicate_by_doc_id,
    store,
    select_text_columns,
    align_batches_by_key,
)
from ordermart.llm.minhash import MinHash
from ordermart.operators.graph import connected_components
from ordermart.operators.joins import join_lookup, get_shuffle_partitions

_SHINGLE_BATCH_BYTES = 1 << 18
# Documents with more shingles than this count as multiple rows when sizing blocks.
_TYPICAL_SHINGLE_COUNT = 2048

_SKETCHES_SCHEMA = "doc_id long, n_shingles long, digest binary, signature binary"
_CELL_COLUMNS = ("cell", "label", "n_shingles", "signature", "text")


def near_duplicates(
    docs: DataFrame, scheme: MinHash = MinHash(), block_rows: int = 256
) -> DataFrame:
    """Cluster documents (`doc_id`, `text`) into connected components of near duplicates.

    Returns one row per document with `doc_id`, `n_shingles`, `component_id` (the smallest ID in its
    component) and `kept` (whether that is its own ID). There are no false positive edges. An edge
    is missed only if the signature distance exceeds `scheme.max_distance`. With the default scheme
    this affects 4 in a million pairs at a similarity of exactly 0.8, and fewer as similarity rises.

    Texts that are null or have no words never match. `deduplicate_by_doc_id` handles null and
    duplicate IDs. `block_rows` controls the work per block and does not affect the result.
    """
    texts = deduplicate_by_doc_id(select_text_columns(docs))
    sketches = store(
        map_batches(texts, partial(_compute_sketches, scheme=scheme), _SKETCHES_SCHEMA)
    )
    distinct_sets = sketches.filter("n_shingles > 0").groupBy(
        "digest", "n_shingles", "signature"
    )
    distinct_sets = store(
        distinct_sets.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    )

    entries = store(
        _find_bucket_collisions(distinct_sets.select("doc_id", "signature"), scheme)
    )
    blocks = _assign_blocks(entries, distinct_sets, block_rows)
    members = store(blocks.join(texts, "doc_id"))
    intra_block_edges = store(_find_edges_in_blocks(members, scheme))

    labels = intra_block_edges.toDF("doc_id", "label")
    members = members.join(labels, "doc_id", "left").withColumn(
        "label", F.coalesce("label", "doc_id")
    )
    cross_block_edges = _find_edges_in_cells(
        _build_candidate_cells(entries, members, scheme, 2 * block_rows),
        members,
        scheme,
    )

    components = connected_components(intra_block_edges.union(cross_block_edges))
    clusters = distinct_sets.join(
        components.toDF("doc_id", "component"), "doc_id", "left"
    )
    clusters = clusters.filter(F.isnotnull("component") | (F.col("copies") > 1))
    clusters = store(
        clusters.select("digest", F.coalesce("component", "doc_id").alias("component"))
    )
    component_id = F.coalesce("component", "doc_id")
    return join_lookup(sketches.drop("signature"), clusters, "digest").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
    )


def _find_bucket_collisions(signatures: DataFrame, scheme: MinHash) -> DataFrame:
    """Return (`key`, `doc_id`, `bucket_rows`) for buckets with more than one document."""
    entries = map_batches(
        signatures,
        partial(_compute_bucket_keys, scheme=scheme),
        "key long, doc_id long",
    )
    bucket_sizes = entries.groupBy("key").agg(F.count("*").alias("bucket_rows"))
    return join_lookup(
        entries, store(bucket_sizes.filter("bucket_rows > 1")), "key", how="inner"
    )


def _assign_blocks(
    entries: DataFrame, distinct_sets: DataFrame, block_rows: int
) -> DataFrame:
    """Return each indexed document's `pivot` and `block`, with its shingle count and signature."""
    doc_centrality = entries.groupBy("doc_id").agg(
        F.sum("bucket_rows").alias("neighbours"), F.collect_list("key").alias("keys")
    )
    rank_key = F.struct("neighbours", "doc_id").alias("standing")
    pivots = doc_centrality.select(F.explode("keys").alias("key"), rank_key).groupBy(
        "key"
    )
    pivots = store(pivots.agg(F.max("standing")["doc_id"].alias("pivot")))

    pivots_by_doc = join_lookup(entries, pivots, "key", how="inner").groupBy("doc_id")
    assignments = pivots_by_doc.agg(F.mode("pivot", deterministic=True).alias("pivot"))
    assignments = store(
        assignments.join(
            distinct_sets.select("doc_id", "n_shingles", "signature"), "doc_id"
        )
    )

    weighted_rows = F.sum(F.ceil(F.col("n_shingles") / _TYPICAL_SHINGLE_COUNT))
    block_counts = store(
        assignments.groupBy("pivot").agg(
            F.ceil(weighted_rows / block_rows).alias("shares")
        )
    )
    # Give a pivot's blocks consecutive IDs so that they land in different partitions.
    block_id = F.shiftright(F.xxhash64("pivot"), 1) + F.pmod(
        F.xxhash64("doc_id"), F.col("shares")
    )
    return (
        join_lookup(assignments, block_counts, "pivot")
        .withColumn("block", block_id)
        .drop("shares")
    )


def _find_edges_in_blocks(members: DataFrame, scheme: MinHash) -> DataFrame:
    """Return at most one edge per document, pointing to its pivot if connected within its block."""
    pivot_blocks = store(
        members.select(F.col("pivot").alias("doc_id"), "block").distinct()
    )
    pivots = join_lookup(pivot_blocks, members.drop("block"), "doc_id", how="inner")
    rows = pivots.withColumn("pivot", F.col("doc_id")).unionByName(
        members.filter("doc_id != pivot")
    )
    rows = rows.withColumns({"cell": F.col("block"), "label": F.col("doc_id")})
    rows = rows.withColumn("follows", F.expr("doc_id != pivot"))
    num_partitions = get_shuffle_partitions(members.sparkSession)
    partition_id = F.pmod("block", F.lit(num_partitions)).cast("int")
    return _verify_edges(
        rows.repartitionById(num_partitions, partition_id), scheme, "follows"
    )


def _find_edges_in_cells(
    cells: DataFrame, members: DataFrame, scheme: MinHash
) -> DataFrame:
    """Cells are few and unequal, so they are dealt to tasks by their rows instead of by a hash."""
    num_partitions = get_shuffle_partitions(cells.sparkSession)
    # A cell covers the documents of two blocks and receives a few ID lists from each bucket.
    doc_ids = F.array_distinct(F.flatten(F.collect_list("doc_ids"))).alias("doc_ids")
    partitioned_cells = (
        store(cells)
        .repartitionByRange(num_partitions, "cell")
        .groupBy("cell")
        .agg(doc_ids)
    )
    partitioned_cells = store(
        partitioned_cells.withColumn("task", F.spark_partition_id())
    )
    rows = partitioned_cells.withColumn("doc_id", F.explode("doc_ids")).join(
        members, "doc_id"
    )
    return _verify_edges(rows.repartitionById(num_partitions, "task"), scheme)


def _build_candidate_cells(
    entries: DataFrame, members: DataFrame, scheme: MinHash, tile_rows: int
) -> DataFrame:
    """Return (`cell`, `doc_ids`) for candidate pairs that differ in both block and label."""
    sketches = store(members.drop("text", "pivot"))
    labeled_entries = entries.select("key", "doc_id").join(
        sketches.drop("signature"), "doc_id"
    )
    buckets = store(_find_unresolved_buckets(labeled_entries, tile_rows))
    unresolved = join_lookup(entries, buckets, "key", how="inner")
    if buckets.filter("core_parts > 0").count():
        unresolved = store(unresolved.join(sketches.drop("signature"), "doc_id"))
        labeled_entries = store(
            _prune_bucket_entries(unresolved, members, scheme).select(
                *labeled_entries.columns
            )
        )
        buckets = store(_find_unresolved_buckets(labeled_entries, tile_rows))
        unresolved = join_lookup(
            labeled_entries.select("key", "doc_id"), buckets, "key", how="inner"
        )
    tiles = _tiles(unresolved.join(sketches, "doc_id"))
    tiles = tiles.repartition("tile").sortWithinPartitions("tile")
    return map_batches(
        tiles, partial(_search_tiles, scheme=scheme), "cell long, doc_ids array<long>"
    )


def _find_unresolved_buckets(labeled_entries: DataFrame, tile_rows: int) -> DataFrame:
    """Return buckets with multiple labels and blocks, and the number of parts to split each into.

    In a large bucket, documents with the most frequent label form the *core* and are split into
    `core_parts`. All other documents are split into `stray_parts`.
    """
    label_stats = labeled_entries.groupBy("key", "label").agg(
        F.count("*").alias("rows"),
        F.min("n_shingles").alias("smallest"),
        F.min("block").alias("low"),
        F.max("block").alias("high"),
    )
    buckets = label_stats.groupBy("key").agg(
        F.sum("rows").alias("bucket_rows"),
        F.min("smallest").alias("smallest"),
        F.max(F.struct("rows", "label")).alias("core"),
        ((F.count("*") > 1) & (F.min("low") < F.max("high"))).alias("is_mixed"),
    )
    core = F.when(F.col("bucket_rows") > tile_rows, F.col("core"))
    core_rows = F.coalesce(core["rows"], F.lit(0))
    return buckets.filter("is_mixed").select(
        "key",
        "smallest",
        core["label"].alias("core_label"),
        F.ceil(core_rows / tile_rows).alias("core_parts"),
        F.ceil((F.col("bucket_rows") - core_rows) / tile_rows).alias("stray_parts"),
    )


def _prune_bucket_entries(
    entries: DataFrame, members: DataFrame, scheme: MinHash
) -> DataFrame:
    """Drop entries in large unresolved buckets that cannot meet the similarity threshold.

    A shingle unique to one document across all large buckets adds to the union of each of its pairs
    but never to the intersection. Together with the bucket's smallest set size, this gives an upper
    bound on Jaccard similarity.
    """
    large_bucket_docs = members.join(
        entries.filter("core_parts > 0"), "doc_id", "semi"
    ).select("doc_id", "text")
    shingles = map_batches(
        large_bucket_docs,
        partial(_explode_shingles, scheme=scheme),
        "shingle long, doc_id long",
    )
    doc_frequencies = shingles.groupBy("shingle").agg(
        F.count("*").alias("n"), F.min("doc_id").alias("doc_id")
    )
    unique_counts = (
        doc_frequencies.filter("n = 1").groupBy("doc_id").agg(F.count("*").alias("own"))
    )
    max_intersection = F.col("n_shingles") - F.zeroifnull("own")
    union_size = F.greatest("smallest", max_intersection) + F.zeroifnull("own")
    is_candidate = (F.col("core_parts") == 0) | (
        100 * max_intersection >= scheme.percent * union_size
    )
    return entries.join(unique_counts, "doc_id", "left").filter(is_candidate)


def _tiles(rows: DataFrame) -> DataFrame:
    """Build tiles pairing each non-core part with every part of its bucket, never core to core."""
    in_core = F.col("label").eqNullSafe(F.col("core_label"))
    non_core_parts = F.col("stray_parts")
    core_parts = F.col("core_parts")
    part = F.when(in_core, non_core_parts + F.pmod("block", core_parts)).otherwise(
        F.pmod("block", non_core_parts)
    )
    paired_parts = F.sequence(
        F.lit(0),
        F.when(in_core, non_core_parts).otherwise(non_core_parts + core_parts) - 1,
    )
    replicated_rows = rows.select(
        "*", part.alias("part"), F.explode(paired_parts).alias("other")
    )
    tile_id = F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other"))
    # Only rows on different sides are compared: different parts, or different blocks of one part.
    side = F.when(F.col("part") == F.col("other"), F.col("block")).otherwise(
        F.col("part")
    )
    columns = ("doc_id", "label", "block", "n_shingles", "signature")
    return replicated_rows.select(tile_id.alias("tile"), side.alias("side"), *columns)


def _verify_edges(rows: DataFrame, scheme: MinHash, *order_by: str) -> DataFrame:
    """Return edges (`a`, `b`) from each label to the first label of its component within a cell."""
    cells = rows.select(*_CELL_COLUMNS, *order_by).sortWithinPartitions(
        "cell", *order_by, "label"
    )
    return map_batches(cells, partial(_cluster_cells, scheme=scheme), "a long, b long")


def _compute_sketches(batches: Batches, scheme: MinHash) -> Batches:
    for batch in arrays.split_batches_by_bytes(batches, "text", _SHINGLE_BATCH_BYTES):
        shingle_sets = scheme.shingle_sets(batch["text"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [sha256(shingles).digest() for shingles in shingle_sets],
                "signature": [scheme.signature(shingles) for shingles in shingle_sets],
            }
        )


def _explode_shingles(batches: Batches, scheme: MinHash) -> Batches:
    for batch in arrays.split_batches_by_bytes(batches, "text", _SHINGLE_BATCH_BYTES):
        shingle_sets = scheme.shingle_sets(batch["text"])
        doc_ids = np.repeat(
            batch["doc_id"].to_numpy(), [len(shingles) for shingles in shingle_sets]
        )
        yield pa.record_batch(
            {"shingle": np.concatenate(shingle_sets).view(np.int64), "doc_id": doc_ids}
        )


def _compute_bucket_keys(batches: Batches, scheme: MinHash) -> Batches:
    for batch in arrays.split_batches_by_bytes(
        batches, "signature", _SHINGLE_BATCH_BYTES
    ):
        keys = scheme.keys(scheme.unpack(batch["signature"]))
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), keys.shape[1])
        yield pa.record_batch({"key": keys.ravel(), "doc_id": doc_ids})


def _search_tiles(batches: Batches, scheme: MinHash) -> Batches:
    """Find the candidate pairs in each tile and yield their document IDs grouped by cell."""
    for batch in align_batches_by_key(batches, "tile"):
        left, right = _find_candidate_pairs(batch, scheme)
        block_hashes = arrays.mix64(batch["block"].to_numpy().view(np.uint64))
        cell_ids, cell_indices = np.unique(
            block_hashes[left] + block_hashes[right], return_inverse=True
        )
        doc_ids, doc_indices = np.unique(
            batch["doc_id"].to_numpy(), return_inverse=True
        )
        cell_doc_keys = np.union1d(
            cell_indices << 32 | doc_indices[left],
            cell_indices << 32 | doc_indices[right],
        )
        offsets = np.searchsorted(cell_doc_keys >> 32, np.arange(len(cell_ids) + 1))
        doc_id_lists = arrays.to_list_array(
            doc_ids[cell_doc_keys & 0xFFFFFFFF], offsets
        )
        yield pa.record_batch(
            {"cell": cell_ids.view(np.int64), "doc_ids": doc_id_lists}
        )


def _find_candidate_pairs(
    tiles: pa.RecordBatch, scheme: MinHash
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate pair indices, comparing rows at offsets 1, 2, ... in all tiles at once."""
    sides, labels, sizes = (
        tiles[name].to_numpy() for name in ("side", "label", "n_shingles")
    )
    signatures = scheme.unpack(tiles["signature"])
    starts, counts = arrays.runs(tiles["tile"].to_numpy())
    tile_ends = np.repeat(starts + counts, counts)
    rows = np.arange(tiles.num_rows)
    pairs = [np.zeros((2, 0), np.int32)]
    for offset in range(1, counts.max()):
        rows = rows[rows + offset < tile_ends[rows]]
        left = rows[
            (sides[rows] != sides[rows + offset])
            & (labels[rows] != labels[rows + offset])
        ]
        left = left[scheme.sizes_allow(sizes[left], sizes[left + offset])]
        left = left[scheme.are_close(signatures[left], signatures[left + offset])]
        pairs.append(np.array([left, left + offset], np.int32))
    return tuple(np.concatenate(pairs, axis=1))


def _cluster_cells(batches: Batches, scheme: MinHash) -> Batches:
    for batch in align_batches_by_key(batches, "cell"):
        labels = batch["label"].to_numpy()
        roots = labels.copy()
        for start, count in zip(*arrays.runs(batch["cell"].to_numpy())):
            if count > 1:
                cell = slice(start, start + count)
                roots[cell] = labels[cell][_find_component_roots(batch[cell], scheme)]
        edges = np.unique(np.array([labels, roots])[:, labels != roots], axis=1)
        yield pa.record_batch({"a": edges[0], "b": edges[1]})


def _find_component_roots(cell: pa.RecordBatch, scheme: MinHash) -> np.ndarray:
    """Map each row of a cell to the first row connected to it by labels and verified edges."""
    sizes = cell["n_shingles"].to_numpy()
    signatures = scheme.unpack(cell["signature"])
    _, first_rows, label_indices = np.unique(
        cell["label"].to_numpy(), return_index=True, return_inverse=True
    )
    roots = first_rows[label_indices]
    overlap_counter = None
    for row in range(cell.num_rows - 1):
        later_rows = slice(row + 1, None)
        is_candidate = (roots[later_rows] != roots[row]) & scheme.sizes_allow(
            sizes[later_rows], sizes[row]
        )
        candidates = row + 1 + np.flatnonzero(is_candidate)
        candidates = candidates[
            scheme.are_close(signatures[candidates], signatures[row])
        ]
        if len(candidates):
            overlap_counter = overlap_counter or _OverlapCounter(
                scheme.shingle_sets(cell["text"])
            )
            overlaps = overlap_counter.count(row, candidates)
            matches = candidates[
                100 * overlaps
                >= scheme.percent * (sizes[row] + sizes[candidates] - overlaps)
            ]
            is_merged = np.zeros(cell.num_rows, bool)
            is_merged[roots[matches]] = is_merged[roots[row]] = True
            roots[is_merged[roots]] = is_merged.argmax()
    return roots


class _OverlapCounter:
    """Computes intersection sizes between shingle sets. All sets must be non-empty."""

    def __init__(self, shingle_sets: list[np.ndarray]):
        vocabulary, shingle_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        self._sizes = np.array([len(shingles) for shingles in shingle_sets])
        self._sets = np.split(shingle_ids, np.cumsum(self._sizes)[:-1])
        self._is_held = np.zeros(len(vocabulary), bool)

    def count(self, one: int, candidates: np.ndarray) -> np.ndarray:
        """Return the intersection size of the set at index `one` with each of `candidates`."""
        self._is_held[self._sets[one]] = True
        hits = self._is_held[
            np.concatenate([self._sets[i] for i in candidates.tolist()])
        ]
        self._is_held[self._sets[one]] = False
        return np.add.reduceat(
            hits,
            arrays.lengths_to_offsets(self._sizes[candidates])[:-1],
            dtype=np.int64,
        )

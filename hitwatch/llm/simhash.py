"""Near-duplicate detection using SimHash and an inverted index on fingerprint bytes.

Two fingerprints within Hamming distance d match in at least 8 - d byte positions. The index maps each
(position, byte) to a posting list of fingerprints. Scanning it counts the matching bytes of each pair; pairs
with at least 8 - d matches become candidates and are verified by exact Hamming distance.

A single index over n fingerprints would count n^2 / 64 pairs, so it is sharded by the first few matching bytes
of a pair. Each combination of those positions and their values is a shard, which indexes only the later positions
and counts the key bytes as already matched. Every true pair shares at least one shard. Skewed shards are split into
tiles that run in separate tasks, and each task emits only enough edges to preserve connectivity. For shards dominated
by near duplicates, a first pass finds an already connected core, whose members need not be compared with each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitwatch.functions.arrays import let_binding
from hitwatch.llm.batches import slice_by_weight, lengths_to_offsets, find_run_starts
from hitwatch.llm.joins import make_unique_column_name
from hitwatch.llm.text import (
    NON_SPACE_PATTERN,
    lower_ascii,
    find_all_matches,
    index_range,
    text_or_empty,
    ngram_text,
)
from hitwatch.operators.graphs import connected_components
from hitwatch.operators.joins import salted_join
from hitwatch.sources.tables import create_empty_table, materialize

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
FINGERPRINT_BYTES = 8
# Target mean shard size. The shard key uses as many bytes as needed to reach it.
MEAN_SHARD_SIZE = 64
# Skewed shards are hashed into blocks of about this many fingerprints. Each pair of blocks forms a tile.
BLOCK_SIZE = 768
# For shards with more blocks than this, it is cheaper to find a connected core first.
MAX_PAIRED_BLOCKS = 16
COUNTERS_PER_BATCH = 1 << 20
SHINGLES_PER_BATCH = 1 << 18

_SHARD_KEYS = ["mask", "shared"]


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return `doc_id` and the signed 64-bit SimHash `fingerprint` of every row.

    Text is split on ASCII whitespace, with A-Z lowercased. Each shingle of `shingle_words` words, including duplicates,
    is joined with spaces and hashed with XXH64; a shorter text forms a single shingle. A bit is set if it is set in
    more than half of the hashes, so ties yield 0. Null texts and texts without words have fingerprint 0.
    """

    def hash_shingles(words: Column) -> Column:
        num_shingles = F.greatest(
            F.size(words) - shingle_words + 1, F.least(F.size(words), F.lit(1))
        )
        return F.transform(
            index_range(num_shingles),
            lambda start: F.xxhash64(ngram_text(words, start, shingle_words)),
        )

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "fingerprint": _majority_bits(batch["shingles"]),
                }
            )

    shingle_hashes = let_binding(
        find_all_matches(lower_ascii(text_or_empty()), NON_SPACE_PATTERN), hash_shingles
    )
    hashed = docs.select(F.col("doc_id").cast("long"), shingle_hashes.alias("shingles"))
    return hashed.mapInArrow(fingerprint_batches, "doc_id long, fingerprint long")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return `doc_id, fingerprint, component_id` per row. See `compute_fingerprints` and `cluster_fingerprints`."""
    return cluster_fingerprints(compute_fingerprints(docs, shingle_words), max_distance)


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add `component_id`, the smallest id in the row's connected component, to rows of `doc_id, fingerprint`.

    Rows are connected if the Hamming distance between their fingerprints is at most `max_distance`. Rows with a null
    id still connect other rows, and `component_id` is null only if every id in the component is null.
    """
    if not 0 <= max_distance < FINGERPRINT_BYTES:
        raise ValueError(
            f"Only distances of 0 to {FINGERPRINT_BYTES - 1} bits guarantee a shared byte, not {max_distance}"
        )
    fingerprints = materialize(fingerprints.select("doc_id", "fingerprint"))
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components = connected_components(
        _find_spanning_edges(distinct.select("fingerprint"), max_distance, block_size)
    )
    clustered = distinct.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    clustered = materialize(
        clustered.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    min_ids = clustered.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    component_ids = salted_join(clustered, min_ids, ["component"]).select(
        "fingerprint", "component_id"
    )
    return salted_join(fingerprints, component_ids, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the smallest id in each near-duplicate group unchanged.

    If several rows share that id, the one whose text sorts first is kept. All rows with a null id are kept.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    canonical_ids = materialize(groups.filter("doc_id = component_id").select("doc_id"))
    row_number_col = make_unique_column_name(docs, "copy")
    ranked = docs.join(canonical_ids, "doc_id", "left_semi").withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy("doc_id").orderBy("text")),
    )
    return docs.filter("doc_id IS NULL").unionByName(
        ranked.filter(F.col(row_number_col) == 1).drop(row_number_col)
    )


def _majority_bits(shingle_hashes: pa.Array) -> pa.Array:
    counts = np.diff(shingle_hashes.offsets.to_numpy())
    result = np.zeros(len(counts), np.int64)
    for rows in slice_by_weight(counts, SHINGLES_PER_BATCH):
        non_empty = np.flatnonzero(counts[rows])
        sizes = counts[rows][non_empty]
        hashes = shingle_hashes[rows].flatten().to_numpy()
        starts = lengths_to_offsets(sizes)[:-1]
        for bit in range(64):
            set_counts = np.add.reduceat((hashes >> bit) & 1, starts)
            result[rows.start + non_empty] |= (2 * set_counts > sizes).astype(
                np.int64
            ) << bit
    return pa.array(result)


def _find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Return edges `a, b` between distinct fingerprints, with the same connectivity as all pairs within `max_distance`."""
    count, key_bytes = fingerprints.count(), 0
    while (
        key_bytes + 1 < FINGERPRINT_BYTES - max_distance
        and count > MEAN_SHARD_SIZE * 256**key_bytes
    ):
        key_bytes += 1
    # At most `max_distance` bytes differ, so the first `key_bytes` matches are in the first `key_bytes + max_distance`.
    shard_exprs = [
        f"named_struct('mask', {sum(0xFF << 8 * position for position in positions)}L, 'rest', {max(positions, default=-1) + 1})"
        for positions in combinations(range(key_bytes + max_distance), key_bytes)
    ]
    members = fingerprints.selectExpr(
        "fingerprint", f"inline(array({', '.join(shard_exprs)}))"
    )
    members = members.selectExpr(
        "mask", "rest", "fingerprint & mask AS shared", "fingerprint", "false AS core"
    )
    min_matches = FINGERPRINT_BYTES - max_distance - key_bytes

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch["members"].offsets.to_numpy()).astype(np.int64)
            for rows in slice_by_weight(sizes * sizes // 2, COUNTERS_PER_BATCH):
                values = batch["members"][rows].flatten().to_numpy()
                left, right = _count_filter(
                    values, sizes[rows], batch["rest"][rows].to_numpy(), min_matches
                )
                is_match = (
                    np.bitwise_count((values[left] ^ values[right]).view(np.uint64))
                    <= max_distance
                )
                yield pa.record_batch(
                    _find_component_roots(values, left[is_match], right[is_match]),
                    ["a", "b"],
                )

    def find_tile_edges(df: DataFrame, *tile_keys: Column) -> DataFrame:
        tiles = df.groupBy(*_SHARD_KEYS, "rest", *tile_keys).agg(
            F.collect_list("fingerprint").alias("members")
        )
        return (
            tiles.filter("size(members) > 1")
            .select("members", "rest")
            .mapInArrow(search_tiles, "a long, b long")
        )

    return _find_edges_by_tile(members, block_size, find_tile_edges)


def _find_edges_by_tile(
    members: DataFrame, block_size: int, find_tile_edges: Callable[..., DataFrame]
) -> DataFrame:
    """Find edges in bounded-size tiles that cover every pair in a shard, except pairs within its connected core."""
    skewed_shards = _find_skewed_shards(members, block_size)
    hot_shards = skewed_shards.filter(F.col("blocks") > MAX_PAIRED_BLOCKS)
    first_pass_edges = create_empty_table(members.sparkSession, "a long, b long")
    if not hot_shards.isEmpty():
        hot_members = materialize(salted_join(members, hot_shards, _SHARD_KEYS))
        first_pass_edges = materialize(
            find_tile_edges(
                hot_members, F.expr("pmod(xxhash64(mask, fingerprint), blocks)")
            )
        )
        core_members = _find_largest_components(
            hot_members, first_pass_edges
        ).withColumn("core", F.lit(True))
        members = materialize(
            members.drop("core")
            .join(core_members, ["mask", "fingerprint"], "left")
            .fillna(False)
        )
        skewed_shards = _find_skewed_shards(members, block_size)

    hashed = salted_join(members, skewed_shards, _SHARD_KEYS, "left").withColumn(
        "hash", F.xxhash64("fingerprint")
    )
    block_expr = "if(core, outer_blocks + pmod(hash, blocks - outer_blocks), pmod(hash, outer_blocks))"
    other_blocks_expr = "array_remove(sequence(0L, if(core, greatest(outer_blocks, 1), blocks) - 1), own)"
    paired = hashed.withColumn("own", F.expr(block_expr)).withColumn(
        "other", F.explode_outer(F.expr(other_blocks_expr))
    )
    return first_pass_edges.union(
        find_tile_edges(paired, F.least("own", "other"), F.greatest("own", "other"))
    )


def _find_skewed_shards(members: DataFrame, block_size: int) -> DataFrame:
    """Materialize the shards with more than two `blocks`. The first `outer_blocks` hold the non-core members."""
    outer_blocks, core_blocks = (
        F.ceil(F.count_if(condition) / block_size)
        for condition in (~F.col("core"), F.col("core"))
    )
    sizes = members.groupBy(*_SHARD_KEYS).agg(
        outer_blocks.alias("outer_blocks"), (outer_blocks + core_blocks).alias("blocks")
    )
    return materialize(sizes.filter("blocks > 2"))


def _find_largest_components(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Return `mask, fingerprint` for the members of each shard's largest connected component under `edges`."""
    clustered = materialize(
        members.join(
            connected_components(edges).toDF("fingerprint", "component"), "fingerprint"
        )
    )
    sizes = clustered.groupBy(*_SHARD_KEYS, "component").count()
    largest = sizes.groupBy(*_SHARD_KEYS).agg(
        F.max(F.struct("count", "component"))["component"].alias("component")
    )
    return salted_join(clustered, largest, [*_SHARD_KEYS, "component"]).select(
        "mask", "fingerprint"
    )


def _count_filter(
    values: np.ndarray, tile_sizes: np.ndarray, rest: np.ndarray, min_matches: int
) -> tuple[np.ndarray, ...]:
    """Return each tile's candidate pairs, as indices into `values`.

    A candidate pair matches in at least `min_matches` bytes, counting from the tile's byte position `rest`.
    """
    tile_ids = np.repeat(np.arange(len(tile_sizes)), tile_sizes)
    pair_offsets = lengths_to_offsets(_count_remaining_in_run(tile_sizes))
    match_counts = np.zeros(pair_offsets[-1], np.uint8)
    for position in range(FINGERPRINT_BYTES):
        indexed = np.flatnonzero(rest[tile_ids] <= position)
        posting_keys = tile_ids[indexed] << 8 | (values[indexed] >> 8 * position) & 0xFF
        order = np.argsort(posting_keys, kind="stable")
        posting_sizes = np.diff(find_run_starts(posting_keys[order]), append=len(order))
        left, right = (indexed[order][side] for side in _enumerate_pairs(posting_sizes))
        match_counts[pair_offsets[left] + (right - left - 1)] += 1
    candidates = np.flatnonzero(match_counts >= min_matches)
    left = np.searchsorted(pair_offsets, candidates, "right") - 1
    return left, left + 1 + (candidates - pair_offsets[left])


def _count_remaining_in_run(run_lengths: np.ndarray) -> np.ndarray:
    """Count the elements that follow each element within its run, given the lengths of consecutive runs."""
    return (
        np.repeat(np.cumsum(run_lengths), run_lengths)
        - np.arange(run_lengths.sum())
        - 1
    )


def _enumerate_pairs(run_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    remaining = _count_remaining_in_run(run_lengths)
    left = np.repeat(np.arange(len(remaining)), remaining)
    return left, left + 1 + _count_remaining_in_run(remaining)


def _find_component_roots(
    values: np.ndarray, left: np.ndarray, right: np.ndarray
) -> list[np.ndarray]:
    """Run union-find on the given pairs and return the non-root values and their roots (each component's minimum)."""
    nodes, node_ids = np.unique(values, return_inverse=True)
    root = np.arange(len(nodes))
    left = node_ids[left]
    right = node_ids[right]
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
        is_unmerged = root[left] != root[right]
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
    is_non_root = root != np.arange(len(nodes))
    return [nodes[is_non_root], nodes[root[is_non_root]]]

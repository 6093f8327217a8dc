"""Distributed similarity self-join that counts links between distinct texts using an LSH forest.

1. Split the tries into subtrees at the shortest searchable prefix. Skip texts that share no
   subtree with another text, which is the common case.
2. Merge subtrees with the same minimum node id (the leader) into a candidate group, so that near
   duplicates are compared once rather than once per tree.
3. In large groups, assign texts that are highly similar to the leader to a core. Core members are
   linked without pairwise comparison, so a large cluster of near duplicates takes linear time.
4. Split each group into blocks and process each pair of blocks (a tile) in one task, searching the
   tries and verifying on shingles. A pair of texts is counted only in the first tree they share.

Individual links are never shuffled: tasks emit only each text's link count and one edge that
preserves connectivity.
"""

from collections.abc import Iterator
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    substring,
    xxhash64,
)

from lendkit.llm.arrays import run_offsets, unpack
from lendkit.llm.components import find_local_roots
from lendkit.llm.lsh_forest import LABEL_DTYPE, Forest, Tries, jaccard_similarities
from lendkit.llm.tasks import CHUNK_ROWS, Columns, annotate, iter_chunks, map_partitions
from lendkit.llm.words import TokenizedTexts
from lendkit.operators.joins import (
    join_broadcast_or_salted,
    materialize_with_broadcast_hint,
)
from lendkit.operators.lineage import materialize
from lendkit.session import get_shuffle_partitions

# Approximate upper limits on texts and bytes per block.
BLOCK_TEXTS = 400
BLOCK_BYTES = 4 * 2**20

_NO_CORE = -1
_TILE = ("leader", "low_block", "high_block")
_NUMBERS = ("block", "node", "core", "trees", "copies")


class _TileMember(NamedTuple):
    """A text in a tile."""

    tile: tuple[int, int, int]
    numbers: tuple[int, ...]
    signature: np.ndarray
    shingles: np.ndarray


def find_candidate_groups(signatures: DataFrame, forest: Forest) -> DataFrame:
    """Return each ``node`` that shares a subtree, once per ``leader``, with a ``trees`` bitmask.

    ``signatures`` has one row per text, with its ``node`` id, ``signature`` and ``n_bytes``.
    """
    tree_bytes, prefix_bytes = (
        x * LABEL_DTYPE.itemsize for x in (forest.depth, forest.shortest_prefix)
    )
    subtree_keys = [
        xxhash64(lit(tree), substring("signature", tree * tree_bytes + 1, prefix_bytes))
        for tree in range(forest.n_trees)
    ]
    exploded = signatures.select(
        "node", "n_bytes", posexplode(array(subtree_keys)).alias("tree", "key")
    )
    subtree_sizes = exploded.groupBy("key").agg(
        F.min("node").alias("leader"), count("*").alias("size")
    )
    return materialize(
        join_broadcast_or_salted(
            exploded,
            subtree_sizes.where("size > 1").drop("size"),
            ["key"],
            spread_by="node",
        )
        .groupBy("leader", "node", "n_bytes")
        .agg(expr("bit_or(shiftleft(1L, tree))").alias("trees"))
    )


def count_links(
    groups: DataFrame,
    texts: DataFrame,
    width: int,
    forest: Forest,
    core_similarity: float,
) -> DataFrame:
    """Return rows with a ``node``, a ``root`` it is connected to, and a partial ``n_links`` count.

    ``texts`` has the ``copies``, ``signature`` and ``text`` of each node in ``groups``. Each link
    is weighted by the other node's copy count. All pairs within a core count as links, which by the
    triangle inequality is exact if ``core_similarity`` is midway between the threshold and 1.
    """
    cores = materialize_with_broadcast_hint(
        _assign_cores(groups, texts, width, core_similarity)
    )
    core_sizes = cores.groupBy("core").agg(F.sum("copies").alias("size"))
    with_sizes = join_broadcast_or_salted(cores, core_sizes, ["core"], spread_by="node")
    core_links = with_sizes.selectExpr("node", "core", "size - copies")
    members = groups.join(cores.drop("copies"), "node", "left").fillna(
        {"core": _NO_CORE}
    )
    return materialize(
        _search(_build_tiles(members, texts), width, forest).union(core_links)
    )


def _n_blocks() -> Column:
    fill_ratio = greatest(count("*") / BLOCK_TEXTS, F.sum("n_bytes") / BLOCK_BYTES)
    return least(ceil(fill_ratio), count("*")).alias("n_blocks")


def _assign_cores(
    groups: DataFrame, texts: DataFrame, width: int, min_similarity: float
) -> DataFrame:
    """Assign texts in large groups to the smallest leader id that meets ``min_similarity``."""

    def compute_leader_similarity(chunk: pa.RecordBatch) -> Columns:
        leaders = chunk["leader"].dictionary_encode()
        shingles = _shingle_sets(chunk["text"], width) + _shingle_sets(
            leaders.dictionary, width
        )
        leader_indices = len(chunk) + leaders.indices.to_numpy()
        return {
            "similarity": jaccard_similarities(
                shingles, np.arange(len(chunk)), leader_indices
            )
        }

    large_groups = groups.groupBy("leader").agg(_n_blocks()).where("n_blocks > 1")
    leaders = texts.selectExpr("node AS leader", "text AS leader_text").join(
        large_groups, "leader"
    )
    pairs = join_broadcast_or_salted(
        groups, leaders, ["leader"], spread_by="node"
    ).join(texts, "node")
    return (
        annotate(
            pairs,
            compute_leader_similarity,
            "similarity double",
            leader=col("leader_text"),
        )
        .where(col("similarity") >= min_similarity)
        .groupBy("node", "copies")
        .agg(F.min("leader").alias("core"))
    )


def _build_tiles(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Join group members to their texts and replicate them to every tile that has their block.

    A core spanning multiple blocks gets its own ``part``, whose blocks aren't paired together.
    """
    large_cores = (
        members.groupBy("leader", "core").agg(_n_blocks()).where("n_blocks > 1")
    )
    core_parts = large_cores.selectExpr("leader", "core", "core AS part")
    members = join_broadcast_or_salted(
        members, core_parts, ["leader", "core"], spread_by="node", how="left"
    )
    members = members.fillna({"part": _NO_CORE})
    parts = materialize(members.groupBy("leader", "part").agg(_n_blocks()))
    members = join_broadcast_or_salted(
        members, parts, ["leader", "part"], spread_by="node"
    )
    other_parts = parts.toDF("leader", "other_part", "n_other_blocks")
    block_id = xxhash64("part", pmod(xxhash64("node"), col("n_blocks")))
    other_block_id = xxhash64("other_part", "other_block")
    return (
        join_broadcast_or_salted(members, other_parts, ["leader"], spread_by="node")
        .where(f"part != other_part OR part = {_NO_CORE}")
        .join(texts, "node")
        .withColumn("other_block", expr("explode(sequence(0L, n_other_blocks - 1))"))
        .withColumns(
            {
                "low_block": least(block_id, other_block_id),
                "high_block": greatest(block_id, other_block_id),
            }
        )
        .withColumn("block", block_id)
        .select(*_TILE, *_NUMBERS, "signature", "text")
    )


def _search(tiles: DataFrame, width: int, forest: Forest) -> DataFrame:
    """Return the link count and smallest connected node id for each linked text in each tile."""

    def iter_members(batches: Iterator[pa.RecordBatch]) -> Iterator[_TileMember]:
        for chunk in iter_chunks(batches):
            yield from map(
                _TileMember,
                zip(*(chunk[name].to_pylist() for name in _TILE)),
                zip(*(chunk[name].to_pylist() for name in _NUMBERS)),
                unpack(chunk["signature"], LABEL_DTYPE)[0].reshape(
                    -1, forest.n_trees, forest.depth
                ),
                _shingle_sets(chunk["text"], width),
            )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        by_tile = groupby(iter_members(batches), key=lambda member: member.tile)
        results = (_search_tile(list(tile), forest) for _, tile in by_tile)
        while result_batch := list(islice(results, CHUNK_ROWS)):
            yield dict(zip(("node", "root", "n_links"), np.hstack(result_batch)))

    # Compute cost is superlinear in data size, so AQE must not coalesce small partitions.
    partitioned = tiles.repartition(get_shuffle_partitions(tiles.sparkSession), *_TILE)
    sorted_tiles = partitioned.sortWithinPartitions(*_TILE, "node")
    return map_partitions(
        sorted_tiles, search_partition, "node long, root long, n_links long"
    )


def _search_tile(members: list[_TileMember], forest: Forest) -> np.ndarray:
    tiles, metadata, signatures, shingles = zip(*members)
    blocks, nodes, cores, tree_masks, copies = np.array(metadata).T
    _, low_block, high_block = tiles[0]
    low = np.flatnonzero(blocks == low_block)
    high = np.flatnonzero(blocks == high_block)

    tries = Tries(np.stack(signatures))
    shared_trees = tries.shared_trees(low[:, None], high, forest.shortest_prefix)
    is_candidate = shared_trees.any(axis=2) & (
        tree_masks[low, None] >> shared_trees.argmax(axis=2) & 1 == 1
    )
    is_candidate &= (cores[low, None] != cores[high]) | (cores[high] == _NO_CORE)
    rows, columns = np.nonzero(
        np.triu(is_candidate, 1) if low_block == high_block else is_candidate
    )

    src, dst = np.hstack(
        list(forest.similar_pairs(tries, shingles, low[rows], high[columns]))
    )
    n_links = np.zeros(len(members), np.int64)
    np.add.at(n_links, src, copies[dst])
    np.add.at(n_links, dst, copies[src])
    roots = nodes[find_local_roots(len(members), src, dst)]
    return np.stack([nodes, roots, n_links])[:, n_links > 0]


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    hashes, offsets = TokenizedTexts(texts).shingles(width)
    return [
        row[run_offsets(row)[:-1]]
        for row in map(np.sort, np.split(hashes, offsets[1:-1]))
    ]

"""An LSH forest over MinHash signatures (Bawa et al., 2005), with exact verification.

Each tree is a prefix trie over a few MinHash labels, stored as a sorted array. More similar sets
tend to share a longer prefix in at least one tree.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from lendkit.llm.arrays import run_offsets
from lendkit.llm.words import mix64

LABEL_DTYPE = np.dtype(">u2")

# Above this many candidate pairs per set, a matrix product is faster than pairwise intersection.
_DENSE_PAIRS_PER_SET = 4
_MATRIX_CELLS = 2**22


@dataclass(frozen=True)
class Forest:
    """Finds the pairs of sets whose Jaccard similarity is at least ``threshold``.

    Even a pair exactly at the threshold is found with probability at least ``target_recall``.
    """

    threshold: float = 0.8
    target_recall: float = 0.99999
    n_trees: int = 32
    depth: int = 8

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or not 1 <= self.n_trees <= 63:
            raise ValueError(
                "the threshold must lie in (0, 1], and there can be 1 to 63 trees"
            )
        if self.recall(1) < self.target_recall:
            raise ValueError("the target recall needs more trees at this threshold")

    def recall(self, prefix_len: int) -> float:
        """Return the probability that a pair at the threshold collides at this prefix length."""
        return 1 - (1 - self.threshold**prefix_len) ** self.n_trees

    @property
    def shortest_prefix(self) -> int:
        """The shortest prefix length any search needs, at which the tries can be partitioned."""
        return max(
            x for x in range(1, self.depth + 1) if self.recall(x) >= self.target_recall
        )

    def signatures(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return MinHash labels by (set, tree, level) for non-empty sets of well-mixed hashes."""
        values = hashes.astype(np.uint32)
        permuted = np.empty(len(hashes), np.uint32)
        seeds = np.arange(1, self.n_trees * self.depth + 1, dtype=np.uint64)
        min_hashes = [
            np.minimum.reduceat(np.multiply(values, factor, out=permuted), offsets[:-1])
            for factor in mix64(seeds).astype(np.uint32) | 1
        ]
        labels = mix64(np.array(min_hashes, np.uint64).T).astype(LABEL_DTYPE, order="C")
        return labels.reshape(-1, self.n_trees, self.depth)

    def similar_pairs(
        self,
        tries: "Tries",
        sets: list[np.ndarray],
        left: np.ndarray,
        right: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate pairs that collide and pass verification, longest shared prefix first.

        The search starts at full depth and shortens the prefix one label at a time. Pairs whose
        size ratio is below the threshold are pruned up front. The search stops when no candidates
        remain or the target recall is reached.
        """
        sizes = np.array([len(members) for members in sets])
        smaller, larger = np.sort([sizes[left], sizes[right]], axis=0)
        pending = np.flatnonzero(smaller / larger >= self.threshold)
        for prefix_len in range(self.depth, 0, -1):
            collides = tries.shared_trees(
                left[pending], right[pending], prefix_len
            ).any(axis=1)
            new_left = left[pending[collides]]
            new_right = right[pending[collides]]
            is_similar = (
                jaccard_similarities(sets, new_left, new_right) >= self.threshold
            )
            yield new_left[is_similar], new_right[is_similar]
            pending = pending[~collides]
            if not len(pending) or self.recall(prefix_len) >= self.target_recall:
                return


class Tries:
    """The signature sort order and longest common prefix (LCP) array of each tree."""

    def __init__(self, signatures: np.ndarray):
        paths = signatures.astype(LABEL_DTYPE).view(
            f"S{signatures.shape[2] * LABEL_DTYPE.itemsize}"
        )[:, :, 0]
        self._places = np.argsort(paths, axis=0), np.arange(signatures.shape[1])
        ordered = signatures[self._places]
        self._common = np.zeros(paths.shape, int)
        self._common[1:] = (ordered[1:] == ordered[:-1]).cumprod(axis=2).sum(axis=2)

    def nodes(self, prefix_len: int) -> np.ndarray:
        """Return the id of the trie node at depth ``prefix_len`` for each set and tree."""
        nodes = np.empty(self._common.shape, np.min_scalar_type(len(self._common)))
        nodes[self._places] = np.cumsum(self._common < prefix_len, axis=0)
        return nodes

    def shared_trees(
        self, left: np.ndarray, right: np.ndarray, prefix_len: int
    ) -> np.ndarray:
        """Return whether each pair of sets shares its first ``prefix_len`` labels in each tree."""
        nodes = self.nodes(prefix_len)
        return nodes[left] == nodes[right]


def jaccard_similarities(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the exact Jaccard similarity of each pair."""
    sizes = np.array(list(map(len, sets)))
    overlaps = intersection_sizes(sets, left, right)
    return overlaps / (sizes[left] + sizes[right] - overlaps)


def intersection_sizes(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each pair. Sets must not contain duplicates."""
    if len(left) <= _DENSE_PAIRS_PER_SET * len(sets):
        pairs = zip(left, right)
        return np.array(
            [len(np.intersect1d(sets[a], sets[b], True)) for a, b in pairs], int
        )
    members = np.concatenate(sets)
    order = np.argsort(members)
    set_ids = np.repeat(np.arange(len(sets)), [len(values) for values in sets])[order]
    set_counts = np.diff(run_offsets(members[order]))
    set_ids = set_ids[np.repeat(set_counts > 1, set_counts)]
    set_counts = set_counts[set_counts > 1]
    member_ids = np.repeat(np.arange(len(set_counts)), set_counts)
    overlaps = np.zeros(len(left), int)
    block_size = max(_MATRIX_CELLS // len(sets), 1)
    for start in range(0, len(set_counts), block_size):
        block = slice(*np.searchsorted(member_ids, [start, start + block_size]))
        incidence = np.zeros(
            (min(block_size, len(set_counts) - start), len(sets)), np.float32
        )
        incidence[member_ids[block] - start, set_ids[block]] = 1
        overlaps += (incidence.T @ incidence)[left, right].astype(int)
    return overlaps

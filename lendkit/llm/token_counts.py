"""Incremental token counts for edited documents, without re-encoding the full text.

Each document stores a segment tree whose leaves are short runs of pre-tokens and whose nodes hold
the character and token counts of their subtrees. An edit is located by descending the tree. Only
the affected leaves are re-encoded, and only their ancestors' sums are updated.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit, sort_array, struct, transform

from lendkit.llm.arrays import unpack
from lendkit.llm.tasks import Columns, annotate
from lendkit.llm.tokens import CHUNK_SCALE, Encoder, broadcast_encoder
from lendkit.operators.joins import join_broadcast_or_salted

EDITS_SCHEMA = "array<struct<start: long, length: long, replacement: string>>"

# A pre-token boundary depends on this many characters on either side of it.
CONTEXT_CHARS = 1

# Leaves may grow to this multiple of their target size before the tree is rebuilt.
MAX_LEAF_GROWTH = 4

CHARS, TOKENS = 0, 1


class SegmentTree:
    """Segment tree of character and token counts. Node ``n`` has children ``2n`` and ``2n + 1``."""

    def __init__(self, nodes: np.ndarray):
        self.nodes = nodes
        self.n_leaves = len(nodes) // 2

    @classmethod
    def over(cls, leaves: np.ndarray) -> "SegmentTree":
        capacity = 1 << max(len(leaves) - 1, 0).bit_length()
        tree = cls(np.zeros((2 * capacity, 2), "<i4"))
        tree.set_leaves(0, leaves)
        return tree

    @classmethod
    def from_bytes(cls, data: bytes) -> "SegmentTree":
        return cls(np.frombuffer(data, "<i4").reshape(-1, 2).copy())

    @property
    def leaves(self) -> np.ndarray:
        return self.nodes[self.n_leaves :]

    def total(self, metric: int) -> int:
        return self.nodes.item(1, metric)

    def locate(self, position: int) -> tuple[int, int, int]:
        """Return the index and start/end character offsets of the leaf containing ``position``."""
        node, start = 1, 0
        while node < self.n_leaves:
            node *= 2
            left_chars = self.nodes.item(node, CHARS)
            if position >= start + left_chars:
                node, start = node + 1, start + left_chars
        return node - self.n_leaves, start, start + self.nodes.item(node, CHARS)

    def set_leaves(self, first_leaf: int, leaves: np.ndarray) -> None:
        """Overwrite consecutive leaves and recompute their ancestors' sums."""
        low = self.n_leaves + first_leaf
        high = self.n_leaves + first_leaf + len(leaves)
        self.nodes[low:high] = leaves
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            children = self.nodes[2 * low : 2 * high]
            self.nodes[low:high] = children[0::2] + children[1::2]


class Edit(NamedTuple):
    start: int
    end: int
    replacement: str


class Region(NamedTuple):
    """A contiguous range of leaves, with its character span and the edits inside it."""

    first_leaf: int
    end_leaf: int
    start: int
    end: int
    edits: list[Edit]


def count_tokens(
    docs: DataFrame, tokenizer_path: str, leaf_pretokens: int = 16
) -> DataFrame:
    """Add ``n_tokens`` and the ``token_tree`` used by :func:`apply_edits` for incremental updates.

    Null or empty text has zero tokens.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def count_batch_tokens(batch: pa.RecordBatch) -> Columns:
        return _tree_columns(_build_trees(encoder.value, batch["text"], leaf_pretokens))

    return annotate(
        docs, count_batch_tokens, "n_tokens long, token_tree binary", CHUNK_SCALE
    )


def with_edits(docs: DataFrame, edits: DataFrame) -> DataFrame:
    """Aggregate edits by ``doc_id`` and left join them to the documents as an ``edits`` array.

    Each edit has ``start``, ``length`` and ``replacement``. Edits are deduplicated, and those
    with no matching document are ignored.
    """
    edit = struct("start", "length", "replacement")
    edits_by_doc = edits.groupBy("doc_id").agg(
        sort_array(collect_set(edit)).alias("edits")
    )
    return join_broadcast_or_salted(
        docs.drop("edits"), edits_by_doc, ["doc_id"], spread_by="text", how="left"
    )


def apply_edits(
    docs: DataFrame,
    tokenizer_path: str,
    tree: str | None = "token_tree",
    leaf_pretokens: int = 16,
) -> DataFrame:
    """Apply the ``edits`` column to ``text``, and update ``n_tokens`` and ``token_tree``.

    An edit replaces ``length`` characters at ``start``, a zero-based offset into the original
    text. It is clipped to the text bounds and to avoid overlapping earlier edits. A null length
    or replacement is treated as empty, and an edit with a null start is ignored.

    ``tree`` names the column of serialized trees, which must come from the same texts and
    tokenizer. Documents without a tree are fully encoded first. The result also adds
    ``n_tokens_before``, ``n_edits`` and ``reencoded_chars``, and drops ``edits``.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def apply_batch_edits(batch: pa.RecordBatch) -> Columns:
        texts = batch["text"].to_pylist()
        trees = _load_or_build_trees(encoder.value, batch, leaf_pretokens)
        n_tokens_before = [tree.total(TOKENS) for tree in trees]
        edits = list(map(_clip_edits, batch["edits"].to_pylist(), map(len, texts)))
        regions = list(map(_find_affected_regions, trees, texts, edits))
        region_texts = [
            [
                _apply_text_edits(text, region.edits, region.start, region.end)
                for region in doc_regions
            ]
            for text, doc_regions in zip(texts, regions)
        ]
        flat_texts = pa.array(
            [text for doc_texts in region_texts for text in doc_texts],
            pa.large_string(),
        )
        prefix_sums = iter(_compute_prefix_sums(encoder.value, flat_texts))
        trees = [
            _update_tree(
                tree,
                [(region, next(prefix_sums)) for region in doc_regions],
                leaf_pretokens,
            )
            for tree, doc_regions in zip(trees, regions)
        ]
        return _tree_columns(trees) | {
            "text": [
                _apply_text_edits(text, doc_edits, 0, len(text))
                for text, doc_edits in zip(texts, edits)
            ],
            "n_tokens_before": n_tokens_before,
            "n_edits": list(map(len, edits)),
            "reencoded_chars": [sum(map(len, doc_texts)) for doc_texts in region_texts],
        }

    schema = (
        "text string, n_tokens long, token_tree binary, n_tokens_before long, n_edits long, "
        "reencoded_chars long"
    )
    tree_col = col(tree) if tree else lit(None).cast("binary")
    edits_col = transform(
        "edits", lambda edit: struct(edit.start, edit.length, edit.replacement)
    )
    edited_df = annotate(
        docs,
        apply_batch_edits,
        schema,
        CHUNK_SCALE,
        tree=tree_col,
        edits=edits_col.cast(EDITS_SCHEMA),
    )
    return edited_df.drop("edits")


def _compute_prefix_sums(encoder: Encoder, texts: pa.Array) -> list[np.ndarray]:
    """Return cumulative character and token counts at each text's pre-token boundaries."""
    encoded = encoder.encode(texts)
    continuation_offsets = np.flatnonzero(unpack(texts)[0] & 0xC0 == 0x80)
    char_bounds = encoded.byte_bounds - np.searchsorted(
        continuation_offsets, encoded.byte_bounds
    )
    prefix_sums = np.column_stack([char_bounds, encoded.id_bounds])
    bounds = encoded.pretokens_by_text.tolist()
    return [prefix_sums[first : last + 1] for first, last in zip(bounds, bounds[1:])]


def _split_into_leaves(prefix_sums: np.ndarray, n_leaves: int) -> np.ndarray:
    """Split the pre-tokens evenly across ``n_leaves`` leaves and return each leaf's counts."""
    bounds = prefix_sums[np.arange(n_leaves + 1) * (len(prefix_sums) - 1) // n_leaves]
    return bounds[1:] - bounds[:-1]


def _build_leaves(prefix_sums: np.ndarray, leaf_pretokens: int) -> np.ndarray:
    return _split_into_leaves(
        prefix_sums, max(len(prefix_sums) - 2, 0) // leaf_pretokens + 1
    )


def _build_trees(
    encoder: Encoder, texts: pa.Array, leaf_pretokens: int
) -> list[SegmentTree]:
    prefix_sums = _compute_prefix_sums(encoder, texts)
    return [
        SegmentTree.over(_build_leaves(sums, leaf_pretokens)) for sums in prefix_sums
    ]


def _load_or_build_trees(
    encoder: Encoder, batch: pa.RecordBatch, leaf_pretokens: int
) -> list[SegmentTree]:
    new_trees = iter(
        _build_trees(
            encoder, batch["text"].filter(batch["tree"].is_null()), leaf_pretokens
        )
    )
    serialized_trees = batch["tree"].to_pylist()
    return [
        next(new_trees) if tree is None else SegmentTree.from_bytes(tree)
        for tree in serialized_trees
    ]


def _tree_columns(trees: list[SegmentTree]) -> Columns:
    return {
        "n_tokens": [tree.total(TOKENS) for tree in trees],
        "token_tree": [tree.nodes.tobytes() for tree in trees],
    }


def _clip_edits(edits: list[dict] | None, size: int) -> list[Edit]:
    clipped, last_end = [], 0
    valid_edits = (edit for edit in edits or () if edit["start"] is not None)
    for edit in sorted(valid_edits, key=lambda edit: edit["start"]):
        start = min(max(edit["start"], last_end), size)
        last_end = min(max(edit["start"] + (edit["length"] or 0), start), size)
        clipped.append(Edit(start, last_end, edit["replacement"] or ""))
    return clipped


def _find_affected_regions(
    tree: SegmentTree, text: str, edits: list[Edit]
) -> list[Region]:
    if tree.total(CHARS) != len(text):
        raise ValueError("a token tree doesn't belong to its document's text")
    if not text:
        return [Region(0, tree.n_leaves, 0, 0, edits)] if edits else []
    regions = []
    for edit in edits:
        first_leaf, start, _ = tree.locate(max(edit.start - CONTEXT_CHARS, 0))
        last_leaf, _, end = tree.locate(min(edit.end + CONTEXT_CHARS, len(text)) - 1)
        if regions and first_leaf < regions[-1].end_leaf:
            regions[-1] = regions[-1]._replace(end_leaf=last_leaf + 1, end=end)
        else:
            regions.append(Region(first_leaf, last_leaf + 1, start, end, []))
        regions[-1].edits.append(edit)
    return regions


def _apply_text_edits(text: str, edits: list[Edit], start: int, end: int) -> str:
    parts = []
    for edit in edits:
        parts += [text[start : edit.start], edit.replacement]
        start = edit.end
    return "".join([*parts, text[start:end]])


def _update_tree(
    tree: SegmentTree,
    encoded_regions: list[tuple[Region, np.ndarray]],
    leaf_pretokens: int,
) -> SegmentTree:
    """Update the tree with the regions' new counts, rebuilding it if any overflows its leaves."""
    oversized_regions = []
    for region, prefix_sums in encoded_regions:
        n_leaves = region.end_leaf - region.first_leaf
        if len(prefix_sums) - 1 <= n_leaves * leaf_pretokens * MAX_LEAF_GROWTH:
            tree.set_leaves(
                region.first_leaf, _split_into_leaves(prefix_sums, n_leaves)
            )
        else:
            oversized_regions.append((region, prefix_sums))
    if not oversized_regions:
        return tree
    parts, next_leaf = [], 0
    for region, prefix_sums in oversized_regions:
        parts += [
            tree.leaves[next_leaf : region.first_leaf],
            _build_leaves(prefix_sums, leaf_pretokens),
        ]
        next_leaf = region.end_leaf
    leaves = np.concatenate([*parts, tree.leaves[next_leaf:]])
    return SegmentTree.over(leaves[leaves[:, CHARS] > 0])

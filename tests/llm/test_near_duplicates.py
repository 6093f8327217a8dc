import random
from collections import Counter

import numpy as np
import pytest

from lendkit.llm import queries, similarity_join
from lendkit.llm.arrays import sizes_to_offsets
from lendkit.llm.components import connected_components, find_local_roots
from lendkit.llm.lsh_forest import Forest, Tries, intersection_sizes
from lendkit.llm.near_duplicates import drop_near_duplicates, link_near_duplicates
from tests.comparing import rows_of
from tests.llm.brute_force import find_near_duplicate_classes
from tests.llm.corpora import (
    has_clashing_columns,
    generate_words,
    generate_text,
    table,
    with_conflicting_columns,
)

RESULT_COLUMNS = ("doc_id", "class_id", "n_links", "class_size")


def check_against_brute_force(
    docs_df, rows: list[tuple], forest: Forest = Forest()
) -> list[tuple]:
    result = rows_of(link_near_duplicates(docs_df, forest=forest), *RESULT_COLUMNS)
    assert Counter(result) == Counter(
        find_near_duplicate_classes(rows, forest.threshold)
    )
    return result


def test_prefix_collision_rate_at_threshold_matches_expected_recall():
    forest = Forest(target_recall=0.9, n_trees=4)
    n_pairs = 4_000
    shingles = np.random.default_rng(1).integers(
        2**63, size=(n_pairs, 100), dtype=np.uint64
    )
    hashes = np.concatenate([shingles[:, :90], shingles[:, 10:]]).ravel()
    tries = Tries(forest.signatures(hashes, sizes_to_offsets([90] * 2 * n_pairs)))
    left_indices = np.arange(n_pairs)
    for prefix_len in range(1, forest.depth + 1):
        is_candidate = tries.shared_trees(
            left_indices, left_indices + n_pairs, prefix_len
        ).any(axis=1)
        assert is_candidate.mean() == pytest.approx(
            forest.recall(prefix_len), abs=0.025
        )
    assert (
        forest.recall(forest.shortest_prefix)
        >= 0.9
        > forest.recall(forest.shortest_prefix + 1)
    )


def test_signatures_share_trie_nodes_iff_prefixes_match():
    signatures = np.random.default_rng(2).choice([0, 1, 256], size=(300, 3, 4))
    indices = np.arange(len(signatures))
    for prefix_len in range(1, 5):
        expected = (signatures[:, None] == signatures)[..., :prefix_len].all(axis=3)
        assert (
            Tries(signatures).shared_trees(indices[:, None], indices, prefix_len)
            == expected
        ).all()


def test_forest_rejects_unreachable_target_recall():
    with pytest.raises(ValueError, match="more trees"):
        Forest(threshold=0.3, n_trees=4)


@pytest.mark.parametrize("n_pairs", [10, 2_000])
def test_intersection_sizes_are_exact_for_small_and_large_batches(n_pairs):
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(200_000, size=4_000)) for _ in range(100)]
    left_indices, right_indices = np.array(np.triu_indices(100, 1))[:, :n_pairs]
    expected = [
        len(np.intersect1d(sets[a], sets[b], True))
        for a, b in zip(left_indices, right_indices)
    ]
    assert intersection_sizes(sets, left_indices, right_indices).tolist() == expected


def test_finds_connected_components_of_long_shuffled_chains(spark, either_join):
    nodes = random.Random(4).sample(range(300), 300)
    chains = [nodes[:200], nodes[200:298], nodes[298:]]
    edges = [
        (max(pair), min(pair)) for chain in chains for pair in zip(chain, chain[1:])
    ]
    expected = {node: min(chain) for chain in chains for node in chain}
    assert dict(enumerate(find_local_roots(300, *np.array(edges).T))) == expected
    components_df = connected_components(
        table(spark, edges * 2, "node long, root long")
    )
    assert sorted(rows_of(components_df)) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_threshold_is_inclusive_and_classes_are_transitive(spark):
    words = generate_words(1, 129)
    rows = [(size, " ".join(words[: size + 4])) for size in (125, 100, 80, 63)]
    result = sorted(check_against_brute_force(table(spark, rows), rows))
    assert result == [(63, 63, 0, 1), (80, 80, 1, 3), (100, 80, 2, 3), (125, 80, 1, 3)]


def test_counts_each_link_once_when_cluster_spans_blocks(
    spark, monkeypatch, either_join
):
    monkeypatch.setattr(similarity_join, "BLOCK_TEXTS", 40)
    rng = random.Random(5)
    base_words = generate_words(5, 120)
    rows = []
    for doc_id in range(300):
        words = list(base_words)
        for position in rng.sample(range(120), rng.randrange(5)):
            words[position] = f"changed{rng.randrange(3)}"
        rows.append((doc_id, " ".join(words)))
    rows += [
        (n, " ".join(base_words[:70]) + " " + generate_text(n, 40))
        for n in range(300, 400)
    ]
    forest = Forest(
        {"broadcast": 0.8, "shuffled": 0.6}[either_join], target_recall=1 - 1e-7
    )
    linked_rows = check_against_brute_force(table(spark, rows), rows, forest)
    deduped_rows = drop_near_duplicates(table(spark, rows), forest=forest).collect()
    assert sorted(row.doc_id for row in deduped_rows) == sorted(
        {class_id for _, class_id, *_ in linked_rows}
    )


def test_links_near_identical_documents_without_pairwise_comparison(spark, monkeypatch):
    original_search = similarity_join._search
    searched_row_counts = []

    def search_spy(tiles_df, *args):
        searched_row_counts.append(tiles_df.count())
        return original_search(tiles_df, *args)

    monkeypatch.setattr(similarity_join, "_search", search_spy)
    page = generate_text(1, 200)
    linked_df = link_near_duplicates(
        table(spark, [(n, f"{page} visit{n}") for n in range(5_000)])
    )
    assert set(rows_of(linked_df, "class_id", "n_links")) == {
        (0, 4_999)
    } and searched_row_counts < [1_000]


def test_classes_match_brute_force_on_edge_cases(awkward_rows, awkward_docs):
    check_against_brute_force(
        with_conflicting_columns(awkward_docs, "class_id"), awkward_rows
    )


def test_deduplication_keeps_one_unmodified_row_per_class(spark, awkward_rows):
    rows = awkward_rows + [(None, generate_text(77, 30))] * 2 * bool(awkward_rows)
    docs_df = with_conflicting_columns(table(spark, rows))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns

    classes = Counter(
        (class_id, size) for _, class_id, _, size in find_near_duplicate_classes(rows)
    )
    expected = [
        class_id for (class_id, size), n in classes.items() for _ in range(n // size)
    ]
    result = deduped_df.collect()
    assert Counter(row.doc_id for row in result) == Counter(expected)
    assert all(
        (row.doc_id, row.text) in rows and has_clashing_columns(row) for row in result
    )


def test_classes_match_brute_force_on_sample_corpus(spark, corpus_folder, corpus_rows):
    result = sorted(
        rows_of(queries.near_duplicate_classes(spark, corpus_folder), *RESULT_COLUMNS)
    )
    assert result == find_near_duplicate_classes(corpus_rows)

"""Near-duplicate detection and clustering based on word shingle similarity.

Exact duplicates are counted and collapsed first. :mod:`lendkit.llm.similarity_join` then links the
distinct texts by MinHash signature. Each connected component of those links is a duplicate class.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    to_json,
)

from lendkit.llm.arrays import pack
from lendkit.llm.components import connected_components
from lendkit.llm.documents import (
    select_ids_and_texts,
    look_up,
    text_digest,
    unique_column_name,
)
from lendkit.llm.lsh_forest import Forest
from lendkit.llm.similarity_join import count_links, find_candidate_groups
from lendkit.llm.tasks import Columns, iter_chunks, map_partitions
from lendkit.llm.words import TokenizedTexts
from lendkit.operators.joins import (
    join_broadcast_or_salted,
    materialize_with_broadcast_hint,
)
from lendkit.operators.lineage import materialize, releasing_shuffles, staged
from lendkit.operators.ranking import deduplicate_by_key


def link_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, forest: Forest = Forest()
) -> DataFrame:
    """Add ``n_links``, ``class_id`` and ``class_size``.

    ``n_links`` counts the other rows that meet the similarity threshold, including exact
    duplicates. A class is a connected component, identified by its smallest ``doc_id`` (null if
    all ids are null). Words are not normalized. A text shorter than one shingle only matches texts
    with the same words, so null and blank texts form one class. Repeated rows count as exact
    duplicates.
    """
    match_col = unique_column_name(docs, "found")
    defaults = {"class_id": col("doc_id"), "class_size": lit(1), "n_links": lit(0)}
    classes = _find_duplicate_classes(
        docs, shingle_words, forest, core_similarity=(1 + forest.threshold) / 2
    )
    return (
        look_up(docs, classes, match_col, digest=text_digest())
        .withColumns(
            {
                name: coalesce(col(match_col)[name], value)
                for name, value in defaults.items()
            }
        )
        .drop(match_col)
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, forest: Forest = Forest()
) -> DataFrame:
    """Keep one unmodified row with the smallest id per :func:`link_near_duplicates` class."""
    # Link counts aren't needed here, so a leader's core can include every text linked to it.
    classes = _find_duplicate_classes(
        docs, shingle_words, forest, core_similarity=forest.threshold
    )
    rows = docs.select("doc_id", text_digest(), struct("*").alias("row"))
    rows = look_up(rows, classes, "found", digest=col("digest"))
    canonical = rows.where(
        col("found.is_head") & col("doc_id").eqNullSafe(col("found.class_id"))
    )
    deduplicated = deduplicate_by_key(canonical, "digest", [to_json("row")])
    return rows.where("found IS NULL").unionByName(deduplicated).select("row.*")


def _find_duplicate_classes(
    docs: DataFrame, width: int, forest: Forest, core_similarity: float
) -> DataFrame:
    """Return each duplicated text's class and link count. ``is_head`` flags the smallest id."""
    with releasing_shuffles(docs.sparkSession), staged(
        _compute_signatures(docs, width, forest)
    ) as signatures:
        candidates = find_candidate_groups(signatures, forest)
        with staged(_select_candidate_texts(candidates, docs, signatures)) as texts:
            links = count_links(candidates, texts, width, forest, core_similarity)
        roots = connected_components(links.where("root < node"))
        degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_near"))
        members = materialize(
            signatures.join(degrees.join(roots, "node", "left"), "node", "left")
            .withColumn("n_links", coalesce("n_near", lit(0)) + col("copies") - 1)
            .where("n_links > 0")
            .selectExpr(
                "digest", "doc_id", "copies", "n_links", "ifnull(root, node) AS root"
            )
        )
    min_doc = F.min(struct(col("doc_id").isNull(), "doc_id", "digest"))
    classes = members.groupBy("root").agg(
        min_doc.alias("head"), F.sum("copies").alias("class_size")
    )
    return join_broadcast_or_salted(
        members, classes, ["root"], spread_by="digest"
    ).select(
        "digest",
        col("head.doc_id").alias("class_id"),
        "class_size",
        "n_links",
        (col("digest") == col("head.digest")).alias("is_head"),
    )


def _compute_signatures(docs: DataFrame, width: int, forest: Forest) -> DataFrame:
    """Return each distinct text's digest, signature, row count, smallest id and unique node id."""

    def minhash_chunk(chunk: pa.RecordBatch) -> Columns:
        signatures = forest.signatures(*TokenizedTexts(chunk["text"]).shingles(width))
        offsets = np.arange(len(chunk) + 1) * signatures[0].size
        return dict(
            zip(chunk.column_names, chunk.columns), signature=pack(signatures, offsets)
        )

    rows = select_ids_and_texts(docs, text_digest()).withColumn(
        "n_bytes", octet_length("text")
    )
    schema = "doc_id long, digest binary, n_bytes long, signature binary"
    return (
        map_partitions(
            rows, lambda batches: map(minhash_chunk, iter_chunks(batches)), schema
        )
        .groupBy("digest", "n_bytes", "signature")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )


def _select_candidate_texts(
    candidates: DataFrame, docs: DataFrame, signatures: DataFrame
) -> DataFrame:
    """Select only the texts with a candidate match, to avoid shuffling the rest."""
    nodes = signatures.join(
        materialize_with_broadcast_hint(candidates.select("node")), "node", "left_semi"
    )
    texts = select_ids_and_texts(docs, text_digest())
    digests = nodes.select("digest")
    matched = join_broadcast_or_salted(
        texts, digests, ["digest"], spread_by="doc_id", how="left_semi"
    )
    deduplicated = deduplicate_by_key(matched.drop("doc_id"), "digest", ["digest"])
    return nodes.join(deduplicated, "digest").select(
        "node", "copies", "signature", "text"
    )

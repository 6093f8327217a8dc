"""Size-limited stratified sampling of labelled documents for classifier training."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from lendkit.llm.documents import select_ids_and_texts
from lendkit.operators.lineage import staged


class Sample(NamedTuple):
    """Distinct texts with their labels and weights (the inverse of each label's sampling rate)."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_texts: int, max_bytes: int
) -> Sample:
    """Sample whole texts in hash order, up to ``max_texts`` and ``max_bytes`` per binary label.

    ``labels`` must have ``doc_id`` and ``label_col``. Rows with a null id, a label other than 0 or
    1, or empty text are dropped. Texts are deduplicated, keeping the highest label.
    """
    texts = select_ids_and_texts(docs).withColumn("digest", xxhash64("text"))
    doc_labels = labels.select("doc_id", col(label_col).cast("int").alias("label"))
    candidates = (
        texts.select("doc_id", "digest", octet_length("text").alias("size"))
        .where(col("size").between(1, max_bytes))
        .join(doc_labels.where("label IN (0, 1)").distinct(), "doc_id")
        .groupBy("digest", "size")
        .agg(F.max("label").alias("label"))
    )
    with staged(candidates) as staged_candidates:
        label_counts = dict(staged_candidates.groupBy("label").count().collect())
        negative, positive = (
            staged_candidates.where(col("label") == value)
            .orderBy("digest")
            .limit(max_texts)
            for value in (0, 1)
        )
        cumulative_bytes = F.sum("size").over(
            Window.partitionBy("label").orderBy("digest")
        )
        sampled = (
            negative.union(positive)
            .withColumn("fits", cumulative_bytes <= max_bytes)
            .where("fits")
        )
        sampled_texts = (
            texts.join(broadcast(sampled), "digest")
            .select("digest", "text", "label")
            .distinct()
        )
        sample = sampled_texts.toArrow().sort_by("digest")
    sample_labels = sample["label"].to_numpy()
    class_weights = np.array(
        [label_counts.get(x, 0) / max((sample_labels == x).sum(), 1) for x in (0, 1)]
    )
    return Sample(
        sample["text"].combine_chunks(),
        sample_labels == 1,
        class_weights[sample_labels],
    )

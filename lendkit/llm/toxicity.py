"""Score toxicity by compression distance.

One zstandard dictionary is trained on toxic text and one on ordinary text. A window of words that
the toxic dictionary compresses better is evidence of toxicity. How many bytes it must save, and
in how many windows, is calibrated on held-out texts.

Toxic text differs from ordinary text in only a few words, so dictionaries trained on raw text
differ mostly by noise. The toxic dictionary is therefore trained on the terms (words and stems)
that are discriminative for toxic texts. The ordinary one is trained on the terms discriminative
for ordinary texts, plus their benign words with a toxic stem, so that those matches cancel out.
Terms are encoded as 8-byte hashes, so the compressor matches only whole terms and the saving is
independent of word length.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lendkit.llm.arrays import sizes_to_offsets, row_counts
from lendkit.llm.samples import labelled_sample
from lendkit.llm.tasks import Columns, annotate, iter_chunks
from lendkit.llm.words import normalize_and_tokenize

WINDOW_WORDS = 16
STEM_BYTES = 6
DICTIONARY_BYTES = 2**15
GAIN_THRESHOLDS = (2, 4, 8)
FOLDS = 4

# Minimum frequency ratio between the two classes for a term to be discriminative.
MIN_CONTRAST = 10

# Cap term counts per text so that one repetitive text can't dominate its class.
MAX_COUNT_PER_TEXT = 3

# Hashes look random, and zstandard stores a window uncompressed unless it saves a few bytes.
# Padding forces every window to be compressed, so each match is reflected in the output size.
_PADDING = bytes(24)

# A text as a matrix with one row per word: the word's hash and its stem's hash.
NormalizedText = np.ndarray


@dataclass(frozen=True)
class Dictionaries:
    ordinary: bytes
    toxic: bytes

    @classmethod
    def train(cls, texts: list[NormalizedText], is_toxic: np.ndarray) -> "Dictionaries":
        ordinary = [text for text, label in zip(texts, is_toxic) if not label]
        toxic = [text for text, label in zip(texts, is_toxic) if label]
        ordinary_counts = _TermCounts.of(ordinary)
        toxic_counts = _TermCounts.of(toxic)
        toxic_terms = toxic_counts.typical(ordinary_counts)
        ordinary_terms = ordinary_counts.typical(
            toxic_counts, at_least=len(toxic_terms)
        )
        words, stems = _concat_texts(ordinary).T
        stem_false_positives = np.setdiff1d(
            words[_is_in(stems, toxic_terms)], toxic_terms
        )
        return cls(
            _train_dictionary(
                ordinary, np.union1d(ordinary_terms, stem_false_positives)
            ),
            _train_dictionary(toxic, toxic_terms),
        )

    def gains(self, texts: list[NormalizedText]) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's ordinary minus toxic compressed size in bytes, and per-text offsets."""
        windows = [
            _PADDING + text[start : start + WINDOW_WORDS].tobytes() + _PADDING
            for text in texts
            for start in range(0, len(text), WINDOW_WORDS)
        ]
        gains = _compressed_sizes(windows, self.ordinary) - _compressed_sizes(
            windows, self.toxic
        )
        return gains, sizes_to_offsets(
            [math.ceil(len(text) / WINDOW_WORDS) for text in texts]
        )

    def evidence(self, texts: list[NormalizedText]) -> np.ndarray:
        """Build per-text features: a bias, and the count and share of windows meeting each threshold."""
        gains, offsets = self.gains(texts)
        counts = np.column_stack(
            [row_counts(gains >= threshold, offsets) for threshold in GAIN_THRESHOLDS]
        )
        shares = counts / (np.diff(offsets)[:, None] + 1)
        return np.column_stack(
            [np.ones(len(texts)), np.log1p(counts), 5 * np.sqrt(shares)]
        )


@dataclass(frozen=True)
class ToxicityModel:
    dictionaries: Dictionaries
    calibration: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_texts: int = 4000,
    max_bytes: int = 8 * 2**20,
) -> ToxicityModel:
    """Fit a model on the documents that ``labels`` marks as ``toxic`` 0 or 1.

    At most ``max_texts`` texts and ``max_bytes`` bytes of each class are used. If either class is
    missing there are no discriminative terms, and all texts get the same score.
    """
    sample = labelled_sample(docs, labels, "toxic", max_texts, max_bytes)
    texts, dedup_keys = [], []
    for chunk in iter_chunks([pa.record_batch({"text": sample.texts})]):
        texts += normalize_texts(chunk["text"])
        dedup_keys += _near_duplicate_keys(chunk["text"]).tolist()
    # Drop near-duplicates, or their rare words would look discriminative for their class.
    _, unique_indices = np.unique(np.array(dedup_keys, np.uint64), return_index=True)
    texts, is_toxic = [texts[i] for i in unique_indices], sample.labels[unique_indices]
    features = np.empty((len(texts), 1 + 2 * len(GAIN_THRESHOLDS)))
    for fold in range(FOLDS):
        train_indices = np.flatnonzero(np.arange(len(texts)) % FOLDS != fold)
        fold_dictionaries = Dictionaries.train(
            [texts[i] for i in train_indices], is_toxic[train_indices]
        )
        features[fold::FOLDS] = fold_dictionaries.evidence(texts[fold::FOLDS])
    calibration = _calibrate(features, is_toxic, sample.weights[unique_indices])
    return ToxicityModel(Dictionaries.train(texts, is_toxic), calibration)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add a ``toxicity`` probability and an ``is_toxic`` flag, using every window of each text.

    A text that is null or has no words scores the same as any text with no evidence of toxicity.
    """

    def score_chunk(chunk: pa.RecordBatch) -> Columns:
        features = model.dictionaries.evidence(normalize_texts(chunk["text"]))
        return {"toxicity": _sigmoid((features * model.calibration).sum(axis=1))}

    scored = annotate(docs, score_chunk, "toxicity double")
    return scored.withColumn("is_toxic", col("toxicity") >= threshold)


def normalize_texts(texts: pa.Array) -> list[NormalizedText]:
    """Convert texts to word and stem hashes for compression, ignoring case and punctuation."""
    words = normalize_and_tokenize(texts)
    hashes = np.column_stack([words.hashes, ~words.prefix_hashes(STEM_BYTES)]).astype(
        "<u8"
    )
    return np.split(hashes, words.bounds[1:-1])


def _near_duplicate_keys(texts: pa.Array, width: int = 8) -> np.ndarray:
    """Return the MinHash of each text's word shingles, which near-duplicates usually share."""
    shingles, offsets = normalize_and_tokenize(texts).shingles(width)
    return np.minimum.reduceat(shingles, offsets[:-1])


class _TermCounts(NamedTuple):
    """The sorted terms of a set of texts, with their term and document frequencies."""

    terms: np.ndarray
    counts: np.ndarray
    n_texts: np.ndarray

    @classmethod
    def of(cls, texts: list[NormalizedText]) -> "_TermCounts":
        per_text = map(np.unique_counts, [_concat_texts([]), *texts])
        terms, counts = map(np.concatenate, zip(*per_text))
        distinct, inverse, n_texts = np.unique(
            terms, return_inverse=True, return_counts=True
        )
        return cls(
            distinct,
            np.bincount(inverse, np.minimum(counts, MAX_COUNT_PER_TEXT)),
            n_texts,
        )

    def typical(self, other: "_TermCounts", at_least: int = 0) -> np.ndarray:
        """Return the terms far more frequent here than in ``other``, by a likelihood-ratio test.

        If fewer than ``at_least`` are significant, the next highest-ranked candidates are added.
        """
        if not len(self.terms) or not len(other.terms):
            return np.empty(0, np.uint64)
        positions = np.searchsorted(other.terms, self.terms).clip(
            max=len(other.terms) - 1
        )
        counts = self.counts
        other_counts = other.counts[positions] * (other.terms[positions] == self.terms)
        rate = counts / self.counts.sum()
        other_rate = other_counts / other.counts.sum()
        pooled_rate = (counts + other_counts) / (self.counts.sum() + other.counts.sum())
        llr = counts * np.log(rate / pooled_rate)
        llr += other_counts * np.log(
            np.where(other_counts > 0, other_rate / pooled_rate, 1)
        )
        candidates = np.flatnonzero(
            (rate >= MIN_CONTRAST * other_rate) & (self.n_texts > 1)
        )
        ranked = candidates[np.argsort(-llr[candidates], kind="stable")]
        # Correct for multiple testing: the log-likelihood ratio cutoff grows with the number of terms.
        n_significant = np.count_nonzero(llr[ranked] > math.log(len(self.terms)))
        return self.terms[ranked[: max(n_significant, at_least)]]


def _concat_texts(texts: list[NormalizedText]) -> NormalizedText:
    return np.concatenate([np.empty((0, 2), "<u8"), *texts])


def _is_in(terms: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return np.array(pc.is_in(terms, pa.array(value_set)), bool)


def _train_dictionary(texts: list[NormalizedText], selected_terms: np.ndarray) -> bytes:
    """Train a zstandard dictionary on the texts, filtered to ``selected_terms``."""
    terms = _concat_texts(texts).ravel()
    is_selected = _is_in(terms, selected_terms)
    counts = row_counts(is_selected, sizes_to_offsets([text.size for text in texts]))
    samples = [
        part.tobytes()
        for part in np.split(terms[is_selected], np.cumsum(counts))
        if len(part)
    ]
    try:
        trained = zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=32, d=8, split_point=1.0
        )
    except zstandard.ZstdError:
        # The trainer needs several samples. With too few, use the raw samples as the dictionary.
        return (_PADDING + b"".join(samples) + _PADDING)[-DICTIONARY_BYTES:]
    return trained.as_bytes()


def _compressed_sizes(windows: list[bytes], dictionary: bytes) -> np.ndarray:
    # Load as raw content so that both dictionaries give the same size when neither has a match.
    raw_dictionary = zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    compressor = zstandard.ZstdCompressor(dict_data=raw_dictionary)
    return np.fromiter(
        map(len, map(compressor.compress, windows)), np.int64, len(windows)
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _calibrate(
    features: np.ndarray,
    is_toxic: np.ndarray,
    weights: np.ndarray,
    l2_penalty: float = 0.3,
) -> np.ndarray:
    """Fit a logistic regression by Newton's method, regularized toward always predicting ordinary."""
    prior = np.zeros(features.shape[1])
    prior[0] = -2
    weights = weights / weights.min(initial=np.inf)
    coefficients = prior.copy()
    for _ in range(100):
        probs = _sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (is_toxic - probs)) - l2_penalty * (
            coefficients - prior
        )
        hessian = (features.T * (weights * probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + l2_penalty * np.eye(len(prior)), gradient)
        coefficients += step / max(np.abs(step).max(), 1)
    return coefficients

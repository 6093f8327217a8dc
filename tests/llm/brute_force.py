"""Brute-force reference implementations for verifying the corpus operators."""

import re
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import groupby

import numpy as np
from tokenizers import Tokenizer

from lendkit.llm.tokens import resolve_tokenizer_path


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(items: list, width: int) -> list[tuple]:
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def tokenize(name: str, text: str | None) -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def remove_repeated_spans(docs: list[tuple], width: int) -> list[list[str]]:
    min_doc_ids = {}
    for doc_id, text in docs:
        for window in windows(words(text), width) if doc_id is not None else ():
            min_doc_ids[window] = min(doc_id, min_doc_ids.get(window, doc_id))
    deduped_docs = []
    for doc_id, text in docs:
        doc_words, duplicate_positions = words(text), set()
        for start, window in enumerate(windows(doc_words, width)):
            if doc_id is not None and min_doc_ids[window] < doc_id:
                duplicate_positions.update(range(start, start + width))
        deduped_docs.append(
            [word for i, word in enumerate(doc_words) if i not in duplicate_positions]
        )
    return deduped_docs


def find_near_duplicate_classes(
    docs: list[tuple], threshold: float = 0.8
) -> list[tuple]:
    """Return (document ID, cluster ID, neighbor count, cluster size) for each document."""
    shingle_sets = [
        set(windows(words(text), 5)) or {tuple(words(text))} for _, text in docs
    ]
    inverted_index = defaultdict(list)
    for row, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(row)
    neighbors = []
    sizes = list(map(len, shingle_sets))
    for row, doc_shingles in enumerate(shingle_sets):
        overlaps = Counter(
            other
            for shingle in doc_shingles
            for other in inverted_index[shingle]
            if other != row
        )
        neighbors.append(
            {
                x
                for x, n in overlaps.items()
                if n / (len(doc_shingles) - n + sizes[x]) >= threshold
            }
        )
    clusters = {}
    for row in range(len(docs)):
        members, frontier = set(), set() if row in clusters else {row}
        while frontier:
            members |= frontier
            frontier = set().union(*(neighbors[other] for other in frontier)) - members
        ids = [docs[member][0] for member in members if docs[member][0] is not None]
        clusters |= dict.fromkeys(members, (min(ids, default=None), len(members)))
    return [
        (doc_id, clusters[row][0], len(neighbors[row]), clusters[row][1])
        for row, (doc_id, _) in enumerate(docs)
    ]


def compute_text_counts(text: str | None) -> dict:
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigram_counts = Counter(windows(doc_words, 3))
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(windows(doc_words, 3))
        for offset in range(3)
        if trigram_counts[trigram] > 1
    }
    return {
        "n_words": len(doc_words),
        "word_chars": sum(map(len, doc_words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(doc_words) < 50
        or 100 * len(repeated_positions) > 50 * len(doc_words),
    }


def rank_ngrams(texts: list[str | None], size: int) -> dict[str, int]:
    counts = Counter()
    for text in texts:
        for is_letter, chars in groupby((text or "").lower(), str.isalpha):
            padded = f" {''.join(chars)} " if is_letter else ""
            counts.update(
                "".join(ngram) for n in (1, 2, 3) for ngram in windows(padded, n)
            )
    del counts[" "]
    top_ngrams = sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:size]
    return {ngram: rank for rank, ngram in enumerate(top_ngrams)}


def detect_language(
    text: str | None, profiles: dict[str, dict], size: int
) -> tuple[str, float]:
    doc_profile = rank_ngrams([text], size)
    if not doc_profile:
        return "und", 0.0
    distance, language = min(
        (
            sum(
                abs(profile[x] - rank) if x in profile else size
                for x, rank in doc_profile.items()
            ),
            language,
        )
        for language, profile in profiles.items()
    )
    return language, 1 - distance / (len(doc_profile) * size)

"""Allow or block pages by URL, using only Spark's built-in functions.

Rules and blocklisted URLs are combined into one lookup table with canonical keys. Each page
generates the few keys that could match it. A blocked Bloom filter (Putze et al., 2007) rejects most
of them and an exact hash join checks the rest, so even with a huge table only likely hits are
shuffled to the join.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    bit_or,
    bool_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    left,
    length,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from lendkit.functions.conditions import all_of
from lendkit.operators.joins import SALTS, join_broadcast_or_salted
from lendkit.operators.lineage import materialize

ALLOW, BLOCK = "allow", "block"

# Query parameters used only to track traffic sources.
TRACKING_PARAMETER_PATTERN = r"^(utm_[^=]*|ref|gclid|fbclid)(=|$)"

# A block is one cache line of eight 64-bit words, and a key sets one bit in each of them.
WORD_COLUMNS = tuple(f"word_{i}" for i in range(8))
BLOCK_BITS = 64 * len(WORD_COLUMNS)

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text between the first ``://`` and the path, or empty if absent."""
    return translate(_part(url, 1), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def extract_path(url: Column) -> Column:
    """Return the path without the query or fragment, or an empty string if there is no ``://``."""
    return _part(url, 2)


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, ``www.``, default port, trailing slashes in the path, tracking
    parameters and fragment, and sorts the remaining query parameters.
    """
    host = regexp_replace(extract_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    parameters = F.filter(
        split(_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER_PATTERN),
    )
    query = array_join(sort_array(parameters), "&")
    return when(
        host != "", concat(host, rtrim(extract_path(url), lit("/")), lit("?"), query)
    )


class BlockedBloomFilter:
    """A Bloom filter over the ``key`` column, stored as a DataFrame with one row per block."""

    def __init__(self, keys: DataFrame, n_blocks: int):
        self._block = pmod(xxhash64("key"), lit(n_blocks))
        self._bits = [
            expr(f"shiftleft(1L, int(shiftright(xxhash64(key, 1), {6 * i}) & 63))")
            for i in range(len(WORD_COLUMNS))
        ]
        words = [bit_or(bit).alias(word) for bit, word in zip(self._bits, WORD_COLUMNS)]
        self.blocks = keys.groupBy(self._block.alias("block")).agg(*words)

    def possible_hits(self, probes: DataFrame) -> DataFrame:
        """Return the rows whose ``key`` is in the filter, plus a few false positives."""
        all_bits_set = all_of(
            col(word).bitwiseAND(bit) != 0
            for bit, word in zip(self._bits, WORD_COLUMNS)
        )
        joined = probes.withColumn("block", self._block).join(
            broadcast(self.blocks), "block"
        )
        return joined.where(all_bits_set).select(probes.columns)


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_urls: DataFrame,
    bits_per_entry: int = 12,
    max_filter_bytes: int = 32 * 2**20,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``is_listed`` and ``verdict`` to the pages.

    ``pages`` has ``page_id`` and ``url``.
    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains by
    path prefix. The longest matching rule takes precedence, with ties going to a block rule. A page
    with no matching rule is blocked if its canonical URL equals that of a ``url`` in
    ``blocked_urls``, and is otherwise allowed. A page whose URL is null or has no host is allowed.
    A null rule path is treated as empty, and a rule without a host or verdict is ignored.

    The Bloom filter is broadcast, so its size is capped at ``max_filter_bytes``. Reaching the cap
    only sends more false positives to the join.
    """
    entries = materialize(_entries(rules, blocked_urls))
    n_entries, label_counts, path_lengths = entries.agg(
        F.count("*"), collect_set("n_labels"), collect_set("path_length")
    ).first()
    n_bits = min(n_entries * bits_per_entry, 8 * max_filter_bytes)
    bloom = BlockedBloomFilter(entries, max(math.ceil(n_bits / BLOCK_BITS), 1))

    # Salt the join key to avoid skew when many pages share a URL.
    salt = pmod(F.hash("page_id"), lit(SALTS))
    salted_pages = pages.select("url", salt.alias("salt"), struct("*").alias("page"))
    candidates = bloom.possible_hits(
        _generate_lookup_keys(salted_pages, label_counts, path_lengths)
    )
    # All pages of a site generate its rule's key, so deduplicate the keys before the join.
    matched_entries = (
        candidates.select("key").distinct().join(entries.hint("shuffle_hash"), "key")
    )
    hits = join_broadcast_or_salted(
        candidates, matched_entries, ["key"], spread_by="salt"
    )
    precedence = struct(length("rule"), "verdict", "rule")
    url_matches = hits.groupBy("url", "salt").agg(
        F.max(when(col("rule").isNotNull(), precedence)).alias("best"),
        bool_or(col("rule").isNull()).alias("is_listed"),
    )

    is_listed = coalesce("is_listed", lit(False))
    new_columns = {
        "host": extract_host(col("url")),
        "path": extract_path(col("url")),
        "rule": col("best.rule"),
        "is_listed": is_listed,
        "verdict": coalesce("best.verdict", when(is_listed, BLOCK).otherwise(ALLOW)),
    }
    page_columns = [
        col("page")[name].alias(name)
        for name in pages.columns
        if name.lower() not in new_columns
    ]
    joined = salted_pages.join(url_matches, ["url", "salt"], "left")
    return joined.select(
        *page_columns, *(value.alias(name) for name, value in new_columns.items())
    )


def _part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)


def _rule_key(host: Column, path: Column) -> Column:
    """Build a rule's join key. No host, path or canonical URL contains ``#``, so keys can't collide."""
    return concat(host, lit("#"), path)


def _entries(rules: DataFrame, blocked_urls: DataFrame) -> DataFrame:
    host = translate("host", _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    path = coalesce("path", lit(""))
    rule_entries = rules.where((host != "") & col("verdict").isin(ALLOW, BLOCK)).select(
        _rule_key(host, path).alias("key"),
        concat(host, path).alias("rule"),
        "verdict",
        F.size(split(host, r"\.")).alias("n_labels"),
        length(path).alias("path_length"),
    )
    blocklist_entries = blocked_urls.select(canonicalize_url(col("url")).alias("key"))
    return rule_entries.unionByName(
        blocklist_entries, allowMissingColumns=True
    ).distinct()


def _generate_lookup_keys(
    pages: DataFrame, label_counts: list[int], path_lengths: list[int]
) -> DataFrame:
    """Generate each page's keys: its canonical URL and every pair of host suffix and path prefix.

    Only suffix and prefix lengths that occur in some rule are used.
    """
    url = col("url")
    parsed = pages.select(
        "url", "salt", extract_host(url).alias("host"), extract_path(url).alias("path")
    )
    host_suffixes = transform(
        lit(label_counts).cast("array<int>"),
        lambda count: call_function("substring_index", col("host"), lit("."), -count),
    )
    path_prefixes = transform(
        lit(path_lengths).cast("array<int>"), lambda size: left("path", size)
    )
    rule_keys = transform(
        array_distinct(host_suffixes),
        lambda host: transform(
            array_distinct(path_prefixes), lambda path: _rule_key(host, path)
        ),
    )
    keys = array_append(flatten(rule_keys), canonicalize_url(url))
    return parsed.select("url", "salt", explode(keys).alias("key"))

"""Store a corpus as a single Huffman-coded stream of token ids, ordered by document id.

A token folder holds three Parquet tables, so that it can be written to any file system and is
safe under task retries:

- ``code``: the code length of each token id, from which the canonical Huffman code is derived.
- ``frames``: the stream, one file per shard. A frame holds whole documents as one bitstream, plus
  a checkpoint (bit offset) for each block of tokens. Each block can be decoded independently.
- ``shards``: the start offset of each shard in the stream. It is written last, so a folder without
  it is incomplete and can't be read.
"""

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, xxhash64

from lendkit.llm.arrays import sizes_to_offsets, to_list_array, pack, unpack
from lendkit.llm.documents import select_ids_and_texts
from lendkit.llm.huffman import HuffmanCode, code_lengths
from lendkit.llm.tasks import Columns, iter_chunks, map_partitions
from lendkit.llm.tokens import CHUNK_SCALE, broadcast_encoder
from lendkit.operators.joins import broadcast_if_small
from lendkit.operators.lineage import staged

FRAME_SCHEMA = (
    "shard int, start_in_shard long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "block_size int, checkpoints array<long>, payload_crc32 long, payload binary"
)

# Frames are large, so make Parquet check its buffer size after every row and keep row groups small.
_FRAME_FILE_OPTIONS = {
    "parquet.block.size": 2**24,
    "parquet.page.size.row.check.min": 1,
}


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = 1,
    max_code_bits: int = 20,
    block_size: int = 256,
    tokens_per_shard: int = 2**24,
) -> None:
    """Tokenize the documents, append ``end_id`` to each, and write them to a new token folder.

    The Huffman code is built from corpus-wide token counts. A null or empty text is stored as just
    ``end_id``. Documents with a null id sort first; rows with a duplicate id are all stored, ordered
    by a hash of their token ids. An empty DataFrame produces a folder with no frames.
    """
    spark = docs.sparkSession
    encoder = broadcast_encoder(spark, tokenizer_path)
    vocab_size = max(encoder.value.vocabulary_size, end_id + 1)
    id_dtype = np.min_scalar_type(vocab_size - 1)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_chunks(batches, scale=CHUNK_SCALE):
            ids, offsets = encoder.value.encode_documents(chunk["text"], end_id)
            yield {
                "doc_id": chunk["doc_id"],
                "ids": pack(ids.astype(id_dtype), offsets),
            }

    # The row id lets range partitioning spread even identical rows across shards.
    tiebreakers = {"content": xxhash64("ids"), "row": monotonically_increasing_id()}
    tokenized = map_partitions(
        select_ids_and_texts(docs), tokenize, "doc_id long, ids binary"
    )
    with staged(tokenized.withColumns(tiebreakers), compression="zstd") as tokens:
        counts = _count_ids(tokens, id_dtype, vocab_size)
        lengths = code_lengths(counts, max_code_bits)
        code_table = spark.createDataFrame(pa.table({"lengths": [lengths.tobytes()]}))
        code_table.write.parquet(f"{folder}/code")
        sort_keys = ["doc_id", *tiebreakers]
        n_shards = max(math.ceil(counts.sum() / tokens_per_shard), 1)
        sorted_tokens = tokens.repartitionByRange(
            n_shards, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        frames = _encode_frames(
            sorted_tokens.select("doc_id", "ids"), id_dtype, lengths, block_size
        )
        frames.write.options(**_FRAME_FILE_OPTIONS).parquet(f"{folder}/frames")
    shard_sizes = (
        _read_frames(spark, folder)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("size"))
    )
    shard_start = F.sum("size").over(Window.orderBy("shard")) - col("size")
    shard_sizes.select("shard", shard_start.alias("shard_start")).write.parquet(
        f"{folder}/shards"
    )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document with its ``start`` offset in the stream and little-endian 32-bit ``ids``."""
    code = _load_huffman_code(spark, folder)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for frame in _iter_verified_frames(batches):
            blocks = code.value.decode(
                frame["payload"], frame["checkpoints"], frame["block_size"]
            )
            offsets = sizes_to_offsets(frame["doc_tokens"])
            yield {
                "doc_id": frame["doc_ids"],
                "start": frame["start"] + offsets[:-1],
                "n_tokens": frame["doc_tokens"],
                "ids": pack(blocks.ravel(), offsets),
            }

    frames = _read_frames_with_offsets(spark, folder)
    return map_partitions(
        frames, decode, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_range(spark: SparkSession, folder: str, start: int, end: int) -> DataFrame:
    """Read the tokens at ``[start, end)``, one row per frame, decoding only overlapping blocks."""
    code = _load_huffman_code(spark, folder)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for frame in _iter_verified_frames(batches):
            block_size = frame["block_size"]
            low = max(start - frame["start"], 0)
            high = min(end - frame["start"], frame["n_tokens"])
            checkpoints = frame["checkpoints"][
                low // block_size : math.ceil(high / block_size)
            ]
            ids = code.value.decode(frame["payload"], checkpoints, block_size).ravel()[
                low % block_size :
            ]
            yield {
                "start": [frame["start"] + low],
                "ids": [ids[: high - low].tobytes()],
            }

    overlaps_range = (col("start") < end) & (col("start") + col("n_tokens") > start)
    frames = _read_frames_with_offsets(spark, folder).where(
        overlaps_range & lit(start < end)
    )
    return map_partitions(frames, decode, "start long, ids binary")


def _count_ids(tokens: DataFrame, dtype: np.dtype, vocab_size: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(vocab_size, np.int64)
        for chunk in iter_chunks(batches, "ids"):
            counts += np.bincount(unpack(chunk["ids"], dtype)[0], minlength=vocab_size)
        yield {"id": np.flatnonzero(counts), "n": counts[counts > 0]}

    partial_counts = map_partitions(
        tokens.select("ids"), count_partition, "id int, n long"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _encode_frames(
    tokens: DataFrame, dtype: np.dtype, lengths: np.ndarray, block_size: int
) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        code, tokens_written = HuffmanCode(lengths), 0
        for chunk in iter_chunks(batches, "ids"):
            ids, offsets = unpack(chunk["ids"], dtype)
            payload, checkpoints = code.encode(ids, block_size)
            yield {
                "shard": [TaskContext.get().partitionId()],
                "start_in_shard": [tokens_written],
                "n_tokens": [len(ids)],
                "doc_ids": to_list_array(chunk["doc_id"], [0, len(chunk)]),
                "doc_tokens": [np.diff(offsets)],
                "block_size": [block_size],
                "checkpoints": [checkpoints],
                "payload_crc32": [zlib.crc32(payload)],
                "payload": [payload],
            }
            tokens_written += len(ids)

    return map_partitions(tokens, encode, FRAME_SCHEMA)


def _load_huffman_code(spark: SparkSession, folder: str) -> Broadcast:
    lengths = (
        spark.read.schema("lengths binary").parquet(f"{folder}/code").first().lengths
    )
    return spark.sparkContext.broadcast(HuffmanCode(np.frombuffer(lengths, np.uint8)))


def _read_frames(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(FRAME_SCHEMA).parquet(f"{folder}/frames")


def _read_frames_with_offsets(spark: SparkSession, folder: str) -> DataFrame:
    shards = broadcast_if_small(spark.read.parquet(f"{folder}/shards"))
    frames = _read_frames(spark, folder).join(shards, "shard")
    return frames.withColumn("start", col("shard_start") + col("start_in_shard"))


def _iter_verified_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for chunk in iter_chunks(batches, "payload"):
        for frame in chunk.to_pylist():
            if zlib.crc32(frame["payload"]) != frame["payload_crc32"]:
                raise ValueError(
                    f"the frame that starts at id {frame['start']} is damaged"
                )
            yield frame

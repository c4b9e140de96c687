"""Token ids on disk in training order: shards of fixed-length sequences, read in sequence.

Documents are tokenised and packed end to end into sequences of equal length. A keyed
permutation gives each sequence its slot in the training order without sorting or a
table: a Feistel network over the next power of four, applied again while the result
lies outside the number of sequences. Slots are dealt by range into shards. Every
record of a shard has the same number of bytes, so slot ``s`` starts at a known byte of
a known shard and a stopped training run goes on where it was.

Texts are tokenised twice, first to count the sequences: keeping the ids in between
would cost as much disk as the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import bpe, hashing

LENGTH = 1024
SHARD_SEQUENCES = 4096
KEY = 20_240_229
ROUNDS = 4
#: Ids are unsigned 16-bit little-endian integers; each record ends with a line feed.
ID_BYTES = 2
_U = np.uint64


def permuted(index: np.ndarray, count: int, key: int = KEY) -> np.ndarray:
    """The slots of sequences ``index`` (0 to ``count`` - 1): a permutation that ``key`` chooses."""
    half = max(1, (max(count - 1, 1).bit_length() + 1) // 2)
    mask = _U((1 << half) - 1)
    slot = index.astype(_U)
    outside = np.arange(len(slot))
    while len(outside):
        left, right = slot[outside] >> _U(half), slot[outside] & mask
        for r in range(ROUNDS):
            left, right = right, left ^ (hashing.mix(right + hashing.mix(np.array([key * ROUNDS + r], _U))) & mask)
        slot[outside] = (left << _U(half)) | right
        outside = outside[slot[outside] >= _U(count)]
    return slot.astype(np.int64)


@lru_cache(maxsize=2)
def _encoding(rank_lines: bytes) -> tiktoken.Encoding:
    ranks = {bpe.base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_lines.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def _packed(batches: Iterator[pa.RecordBatch], rank_lines: bytes, length: int) -> Iterator[np.ndarray]:
    """All texts of a partition end to end, in rows of ``length`` ids, the last one filled up.

    The first id that the ranks leave free ends each text and fills the last row. Null texts are left out.
    """
    encoding = _encoding(rank_lines)
    end = encoding.max_token_value + 1
    if end >= 1 << (8 * ID_BYTES):
        raise ValueError(f"token ids do not fit in {ID_BYTES} bytes")
    rest, held = [], 0
    for batch in batches:
        for text in batch["text"]:
            if not text.is_valid:
                continue
            rest.append(np.array([*encoding.encode_ordinary(text.as_py()), end], "<u2"))
            held += len(rest[-1])
            if held >= 256 * length:
                ids = np.concatenate(rest)
                whole = held // length * length
                yield ids[:whole].reshape(-1, length)
                rest, held = [ids[whole:]], held - whole
    if held:
        ids = np.concatenate(rest)
        yield np.append(ids, np.full(-held % length, end, "<u2")).reshape(-1, length)


def write(docs: DataFrame, folder: str, rank_path: str, length: int = LENGTH,
          shard_sequences: int = SHARD_SEQUENCES, key: int = KEY) -> int:
    """Write all texts of ``docs`` as shards below ``folder``, a new folder; returns the number of sequences.

    ``docs`` must be read from files or another stored table: it is read twice and must give
    the same partitions, else the job fails.
    """
    lines = bpe._shared(docs.sparkSession, rank_path)
    texts = docs.select("text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sum(len(ids) for ids in _packed(batches, lines.value, length))
        yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "n": [rows]})

    counts = dict(map(tuple, texts.mapInArrow(count, "part bigint, n bigint").collect()))  # one row per partition
    firsts = dict(zip(sorted(counts), np.cumsum([0, *(counts[p] for p in sorted(counts))]).tolist(), strict=False))
    total = sum(counts.values())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        done = 0
        for ids in _packed(batches, lines.value, length):
            if done + len(ids) > counts.get(part, 0):
                break
            slot = permuted(firsts[part] + done + np.arange(len(ids)), total, key)
            done += len(ids)
            yield pa.RecordBatch.from_pydict({"slot": slot, "ids": pa.array([row.tobytes() for row in ids], pa.binary())})
        else:
            if done == counts.get(part, 0):
                return
        raise RuntimeError("the partitions of the input changed between counting and writing; run again")

    shards = max(1, -(-total // shard_sequences))
    rows = texts.mapInArrow(place, "slot bigint, ids binary").withColumn("shard", F.expr(f"CAST(slot DIV {shard_sequences} AS INT)"))
    # each shard is a range of slots and one partition; its bytes are written as they are
    (rows.repartitionById(shards, "shard").sortWithinPartitions("shard", "slot")
     .select("shard", F.col("ids").cast("string").alias("value"))
     .write.partitionBy("shard").option("lineSep", "\n").text(folder))
    return total


def sequences(spark: SparkSession, folder: str, first_slot: int = 0, length: int = LENGTH,
              shard_sequences: int = SHARD_SEQUENCES) -> DataFrame:
    """The stored sequences from ``first_slot`` on: ``slot``, ``shard``, ``first_byte`` and ``ids`` (binary).

    Earlier shards are not opened.
    """
    stride = length * ID_BYTES + 1
    files = spark.read.format("binaryFile").option("basePath", folder).load(folder)
    if "shard" not in files.columns:  # nothing was written: no texts give no sequences
        files = files.withColumn("shard", F.lit(0))
    return (
        files.filter(F.col("shard") >= first_slot // shard_sequences)
        .select("shard", "content", F.explode(F.expr(f"sequence(0L, length(content) DIV {stride} - 1)")).alias("row"))
        .selectExpr(f"shard * {shard_sequences}L + row AS slot", "shard", f"row * {stride} AS first_byte",
                    f"substring(content, CAST(row * {stride} + 1 AS INT), {length * ID_BYTES}) AS ids")
        .filter(F.col("slot") >= first_slot)
    )

"""Byte-level BPE: texts to token ids and back, with public rank files.

A text is split by a pattern; in each piece, the neighbouring tokens whose union has
the lowest rank are merged, leftmost first, until no pair has a rank. A segment tree
over the piece's byte positions holds the lowest rank of a pair starting below each
node, so the next merge is read at the root and a merge changes only the paths above
the live neighbours. Pieces of like length go through the tree together as numpy rows;
a long piece goes alone, in ``O(n log n)``.

Null texts encode to no ids.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

#: How the rank files' vocabularies split texts; matches are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

#: Pieces of up to so many bytes are merged together as rows of one array.
ROW_BYTES = 128
#: Pieces whose ids a worker remembers; the memory starts anew when it is full.
REMEMBERED = 300_000
#: Characters of text whose pieces are in memory at once.
CHUNK_CHARS = 2_000_000

_NONE = np.int64(1) << 60


def rank_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


class Tokenizer:
    """Encodes and decodes by a rank file's content (``<base64 token> <rank>`` lines)."""

    def __init__(self, rank_lines: bytes, pattern: str = SPLIT_PATTERN):
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_lines.splitlines())}
        self.tokens = [b""] * (1 + max(self.ranks.values()))
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.decimals = [str(rank) for rank in range(len(self.tokens))]
        self.split = regex.compile(pattern)
        pairs = {
            (self.ranks[t[:k]] << 32) | self.ranks[t[k:]]: rank
            for t, rank in self.ranks.items()
            for k in range(1, len(t))
            if t[:k] in self.ranks and t[k:] in self.ranks
        }
        self.pairs = pairs
        self.pair_keys = np.array(sorted(pairs), dtype=np.int64)
        self.pair_ranks = np.array([pairs[k] for k in self.pair_keys.tolist()], dtype=np.int64)
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        self.known: dict[str, bytes] = {}

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the unions of two tokens, ``_NONE`` where there is none."""
        key = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], _NONE)

    def _merge_rows(self, pieces: list[bytes], width: int) -> Iterator[bytes]:
        """Token ids of pieces of 2 to ``width`` bytes; ``width`` is a power of two."""
        n, rows = len(pieces), np.arange(len(pieces))
        length = np.fromiter(map(len, pieces), np.int64, n)
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(n, width)
        token = self.bytes[raw]
        place = np.arange(width)
        after = np.tile(np.append(place[1:], width), (n, 1))  # next live start of each start
        before = np.tile(place - 1, (n, 1))
        inside = place[None, 1:] < length[:, None]
        after[:, :-1][~inside] = width
        after[np.arange(n), length - 1] = width
        tree = np.full((n, 2 * width), _NONE)
        rank = np.where(inside, self._pair(token[:, :-1], token[:, 1:]), _NONE)
        tree[:, width : 2 * width - 1] = np.where(rank < _NONE, rank * width + place[:-1], _NONE)
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2

        def put(r: np.ndarray, leaf: np.ndarray, value: np.ndarray) -> None:
            node = leaf + width
            tree[r, node] = value
            while node[0] > 1:
                node = node >> 1
                tree[r, node] = np.minimum(tree[r, 2 * node], tree[r, 2 * node + 1])

        def value(r: np.ndarray, start: np.ndarray) -> np.ndarray:
            follower = after[r, start]
            there = follower < width
            rank = self._pair(token[r, start], token[r, np.where(there, follower, 0)])
            return np.where(there & (rank < _NONE), rank * width + start, _NONE)

        live = rows[tree[:, 1] < _NONE]
        while len(live):
            best = tree[live, 1]
            start = best % width
            gone = after[live, start]
            token[live, start] = best // width
            beyond = after[live, gone]
            after[live, start] = beyond
            has = beyond < width
            before[live[has], beyond[has]] = start[has]
            token[live, gone] = -1
            put(live, gone, np.full(len(live), _NONE))
            put(live, start, value(live, start))
            left = before[live, start]
            has = left >= 0
            if has.any():
                put(live[has], left[has], value(live[has], left[has]))
            live = live[tree[live, 1] < _NONE]
        kept = (token >= 0) & (place[None, :] < length[:, None])
        ids, ends = token[kept].astype("<i4").tobytes(), (4 * np.cumsum(kept.sum(axis=1))).tolist()
        return map(lambda i, j: ids[i:j], [0, *ends], ends)

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """Token ids of one piece of any length."""
        n = len(piece)
        width = 1 << (n - 1).bit_length()
        none, pair = int(_NONE), self.pairs.get
        token = self.bytes[np.frombuffer(piece, np.uint8)]
        leaves = np.full(2 * width, _NONE)
        rank = self._pair(token[:-1], token[1:])
        leaves[width : width + n - 1] = np.where(rank < _NONE, rank * width + np.arange(n - 1), _NONE)
        level = width
        while level > 1:
            leaves[level // 2 : level] = np.minimum(leaves[level : 2 * level : 2], leaves[level + 1 : 2 * level : 2])
            level //= 2
        tree, token = leaves.tolist(), token.tolist()
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))

        def put(start: int, value: int) -> None:
            node = start + width
            tree[node] = value
            while node > 1:
                low = min(tree[node], tree[node ^ 1])
                node >>= 1
                if tree[node] == low:
                    break
                tree[node] = low

        def value(start: int) -> int:
            follower = after[start]
            rank = pair((token[start] << 32) | token[follower]) if follower < n else None
            return none if rank is None else rank * width + start

        while (best := tree[1]) < none:
            start = best % width
            gone = after[start]
            token[start], token[gone] = best // width, -1
            after[start] = after[gone]
            if after[start] < n:
                before[after[start]] = start
            put(gone, none)
            put(start, value(start))
            if before[start] >= 0:
                put(before[start], value(before[start]))
        return np.array([t for t in token if t >= 0], dtype="<i4")

    def _learn(self, pieces: set[str]) -> None:
        """Add the ids of ``pieces`` to ``known``."""
        rows: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            raw = piece.encode("utf-8", "surrogatepass")
            whole = self.ranks.get(raw)
            if whole is not None:
                self.known[piece] = whole.to_bytes(4, "little")
            elif len(raw) > ROW_BYTES:
                self.known[piece] = self._merge_long(raw).tobytes()
            else:
                rows.setdefault(1 << (len(raw) - 1).bit_length(), []).append((piece, raw))
        for width, group in rows.items():
            step = max(1, 500_000 // width)
            for i in range(0, len(group), step):
                pieces, raws = zip(*group[i : i + step], strict=True)
                self.known.update(zip(pieces, self._merge_rows(list(raws), width), strict=True))

    def _pieces(self, text: str) -> Iterator[list[str]]:
        if len(text) <= CHUNK_CHARS:
            yield self.split.findall(text)
            return
        found = (m.group() for m in self.split.finditer(text))
        while part := list(islice(found, CHUNK_CHARS // 4)):
            yield part

    def _ids(self, pieces: list[str]) -> bytes:
        return b"".join(map(self.known.__getitem__, pieces))

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The token ids of each text, as little-endian 32-bit integers."""
        waiting: list[list[str]] = []
        new: set[str] = set()
        held = 0

        def flush() -> Iterator[np.ndarray]:
            if len(self.known) + len(new) > REMEMBERED:
                self.known = {}
                new.update(*waiting)
            self._learn(new)
            for pieces in waiting:
                yield np.frombuffer(self._ids(pieces), "<i4")
            waiting.clear()
            new.clear()

        for text in texts:
            text = text or ""
            if held and held + len(text) > CHUNK_CHARS:
                yield from flush()
                held = 0
            if len(text) <= CHUNK_CHARS:
                pieces = self.split.findall(text)
                waiting.append(pieces)
                new |= set(pieces).difference(self.known)
                held += len(text)
                continue
            ids = []
            for pieces in self._pieces(text):
                self._learn(set(pieces).difference(self.known))
                ids.append(self._ids(pieces))
                if len(self.known) > REMEMBERED:
                    self.known = {}
            yield np.frombuffer(b"".join(ids), "<i4")
        yield from flush()

    def decode(self, ids: Iterable[int]) -> bytes:
        """The bytes that ``ids`` stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def _tokenizer(rank_lines: bytes) -> Tokenizer:
    return Tokenizer(rank_lines)


def _shared(spark: SparkSession, path: str):
    """The rank file's content on every executor; they need no copy of the file."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encoded(docs: DataFrame, path: str) -> DataFrame:
    """Per document: ``doc_id``, ``ids`` (an array of token ids) and ``lossless``: whether they decode to the text."""
    lines = _shared(docs.sparkSession, path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(lines.value)
        for batch in batches:
            at, texts = 0, batch["text"].to_pylist()
            for ids in _grouped(tokenizer.encode(texts)):
                offsets = np.append(0, np.cumsum([len(x) for x in ids])).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids), pa.int32()))
                lossless = [tokenizer.decode(x.tolist()) == (t or "").encode() for x, t in zip(ids, texts[at : at + len(ids)], strict=True)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(at, len(ids)), lists, pa.array(lossless)], ["doc_id", "ids", "lossless"])
                at += len(ids)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, ids array<int>, lossless boolean")


def _grouped(arrays: Iterator[np.ndarray], ids: int = 4_000_000) -> Iterator[list[np.ndarray]]:
    """Lists of arrays that together hold about ``ids`` numbers."""
    group, held = [], 0
    for array in arrays:
        group.append(array)
        held += len(array)
        if held >= ids:
            yield group
            group, held = [], 0
    if group:
        yield group


def decoded(tokens: DataFrame, path: str) -> DataFrame:
    """Per row of ``tokens``: ``doc_id`` and ``text``, decoded from ``ids``.

    Bytes that are no valid UTF-8, as ids cut off mid-character give, become U+FFFD.
    """
    lines = _shared(tokens.sparkSession, path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(lines.value)
        for batch in batches:
            texts = [tokenizer.decode(ids.as_py() or []).decode("utf-8", "replace") for ids in batch["ids"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])

    id_type = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.select("doc_id", "ids").mapInArrow(run, f"doc_id {id_type}, text string")


def round_trips(docs: DataFrame, path: str) -> DataFrame:
    """Encode every text and decode its ids: number of ids and digests of both results.

    ``ids_sha256`` is over the decimal ids joined by commas, ``decoded_sha256`` over the bytes.
    """
    lines = _shared(docs.sparkSession, path)

    def digests(ids: np.ndarray, tokenizer: Tokenizer) -> tuple[int, str, str]:
        numbers = ids.tolist()
        joined = ",".join(map(tokenizer.decimals.__getitem__, numbers)).encode()
        return len(numbers), hashlib.sha256(joined).hexdigest(), hashlib.sha256(tokenizer.decode(numbers)).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(lines.value)
        for batch in batches:
            found = [digests(ids, tokenizer) for ids in tokenizer.encode(batch["text"].to_pylist())]
            columns = [pa.array(c, t) for c, t in zip(zip(*found, strict=True), (pa.int64(), pa.string(), pa.string()), strict=True)] if found else [
                pa.array([], t) for t in (pa.int64(), pa.string(), pa.string())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")

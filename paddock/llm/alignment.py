"""Which tokens of two tokenizers stand for the same bytes.

Both tokenizers cut the same bytes. Places where both cut split the tokens into groups,
the smallest runs of whole tokens on both sides that cover the same bytes. Within a
group, every token of the one is linked to every token of the other.

Each token points to the token that overlaps its last byte and ends farthest to the
right. Following the pointers, twice as far in every round, leads all tokens of a group
to its last one, which labels the group. A corpus-wide table then counts in how many
documents a pair of ids is linked.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paddock.llm import bpe, hashing
from paddock.llm.durable import BROADCAST_ROWS, saved

#: Texts are tokenised in groups of about so many characters; a longer text is a group of its own.
GROUP_CHARS = 500_000
#: Pieces whose ids are remembered in a task, each of at most so many characters.
PIECES, PIECE_CHARS = 400_000, 64
#: Ids of the second tokenizer take the lower bits of a pair.
_BITS = 20


class PieceIds(dict):
    """Ids of the pieces into which a byte-level tokenizer cuts a text, tokenised when first asked for."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.model = tokenizer.model
        self.cut = regex.compile(bpe.SPLIT_PATTERN).findall
        self.letters = hashing.byte_letters()

    def __missing__(self, piece: str) -> bytes:
        found = self.model.tokenize("".join(map(self.letters.__getitem__, piece.encode())))
        ids = np.array([token.id for token in found], np.int32).tobytes()
        if len(piece) <= PIECE_CHARS:
            if len(self) >= PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def of(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, self.cut(text))), np.int32)


class Pair:
    """A byte-level tokenizer and a piece tokenizer, with the bytes of each of their tokens."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        tokenizer = Tokenizer.from_buffer(byte_level)
        self.first = PieceIds(tokenizer)
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        letters = {letter: byte for byte, letter in enumerate(self.first.letters)}
        vocabulary = sorted(tokenizer.get_vocab(with_added_tokens=True).items(), key=lambda entry: entry[1])
        self.bytes_first = [b""] * (vocabulary[-1][1] + 1)
        for token, i in vocabulary:
            self.bytes_first[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        self.bytes_second = [self._piece(i) for i in range(self.second.get_piece_size())]
        self.sizes = [np.array([len(b) for b in table]) for table in (self.bytes_first, self.bytes_second)]
        # decimal ids followed by "," within a side, by "|" or ";" at its end
        self.decimals = [f"{i}{end}" for i in range(len(self.bytes_first)) for end in ",|"]
        self.decimals += [f"{i}{end}" for i in range(len(self.bytes_second)) for end in ",;"]

    def _piece(self, i: int) -> bytes:
        piece = self.second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()

    def tokens(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of both tokenizers per text; none where one of them does not keep the bytes."""
        none, found = np.zeros(0, np.int32), []
        for text, pieces in zip(texts, self.second.encode(texts, num_threads=1), strict=True):
            raw = (" " + text).encode()
            if not text or b"".join(map(self.bytes_second.__getitem__, pieces)) != raw:
                found.append((none, none))
                continue
            ids = self.first.of(" " + text)
            same = self.sizes[0][ids].sum() == len(raw)  # a byte-level tokenizer can only leave bytes out
            found.append((ids, np.array(pieces, np.int32)) if same else (none, none))
        return found


def labels(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group numbers of the tokens that end at these bytes; both sides end at the same last byte."""
    n = len(ends_a)
    over_a = np.searchsorted(ends_b, ends_a)
    over_b = np.searchsorted(ends_a, ends_b)
    tokens = np.arange(n)
    # where both end together, the token of the first side is the last of the group
    to = np.concatenate([np.where(ends_b[over_a] > ends_a, n + over_a, tokens), over_b]) if n else over_b
    while True:
        further = to[to]
        if np.array_equal(further, to):
            break
        to = further
    last = np.flatnonzero(to[:n] == tokens)
    group = np.searchsorted(last, to)
    return group[:n], group[n:]


def linked(group_a: np.ndarray, a: np.ndarray, group_b: np.ndarray, b: np.ndarray, text_of_group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct linked id pairs of each text, in order of text: text, pair, and how many links it has there.

    Ids are counted within a group before they are paired, so that a long run of the same
    few tokens costs no more than its different ids.
    """
    bits = np.int64(_BITS)
    one, times_a = np.unique((group_a << bits) | a, return_counts=True)
    two, times_b = np.unique((group_b << bits) | b, return_counts=True)
    first = np.searchsorted(two >> bits, one >> bits, side="left")
    partners = np.searchsorted(two >> bits, one >> bits, side="right") - first
    i = np.repeat(np.arange(len(one)), partners)
    j = np.arange(len(i)) - np.repeat(np.cumsum(partners) - partners - first, partners)
    mask = np.int64((1 << _BITS) - 1)
    text, pair, times = text_of_group[one[i] >> bits], ((one[i] & mask) << bits) | (two[j] & mask), times_a[i] * times_b[j]
    order = np.lexsort((pair, text))
    text, pair, times = text[order], pair[order], times[order]
    new = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (pair[1:] != pair[:-1]))[: len(text)])
    return text[new], pair[new], np.add.reduceat(times, new) if len(new) else times


_FIELDS = [("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()),
           ("groups", pa.large_string()), ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int64()))]


def aligned(texts: list[str], pair: Pair) -> pa.RecordBatch:
    """One row per text: numbers of tokens, groups and links, the groups as text, and its linked id pairs."""
    tokens = pair.tokens(texts)
    sides = []
    for side in (0, 1):
        count = np.array([len(t[side]) for t in tokens], np.int64)
        ids = np.concatenate([np.zeros(0, np.int64), *(t[side] for t in tokens)])
        sides.append((count, ids, np.cumsum(pair.sizes[side][ids])))
    (n_a, a, ends_a), (n_b, b, ends_b) = sides
    group_a, group_b = labels(ends_a, ends_b)
    groups = int(group_a[-1]) + 1 if len(a) else 0
    in_a, in_b = np.bincount(group_a, minlength=groups), np.bincount(group_b, minlength=groups)
    text_of_group = np.zeros(groups, np.int64)
    text_of_group[group_a] = np.repeat(np.arange(len(texts)), n_a)
    text, ids, times = linked(group_a, a, group_b, b, text_of_group)
    at = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
    # tokens in reading order: those of a group's first side, then those of its second
    until_a, until_b = np.cumsum(in_a), np.cumsum(in_b)
    written = np.empty(len(a) + len(b), np.int64)
    written[np.arange(len(a)) + (until_b - in_b)[group_a]] = a * 2 + (np.arange(len(a)) + 1 == until_a[group_a])
    written[np.arange(len(b)) + until_a[group_b]] = (b + len(pair.bytes_first)) * 2 + (np.arange(len(b)) + 1 == until_b[group_b])
    ends = np.append(0, np.cumsum(n_a + n_b))
    shown = ["".join(map(pair.decimals.__getitem__, written[i:j].tolist()))[:-1] for i, j in zip(ends[:-1], ends[1:], strict=True)]
    columns = [n_a, n_b, np.bincount(text_of_group, minlength=len(texts)),
               np.bincount(text_of_group, weights=in_a * in_b, minlength=len(texts)).astype(np.int64), shown]
    lists = [pa.ListArray.from_arrays(pa.array(at), pa.array(x)) for x in (ids, times)]
    return pa.RecordBatch.from_arrays([*(pa.array(c, t) for c, (_, t) in zip(columns, _FIELDS, strict=False)), *lists], [n for n, _ in _FIELDS])


@lru_cache(maxsize=1)
def _loaded(byte_level: bytes, pieces: bytes) -> Pair:
    return Pair(byte_level, pieces)


def _grouped(texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    """Texts in groups of about ``GROUP_CHARS`` characters, with the place of each group's first."""
    start, held = 0, 0
    for i, text in enumerate(texts):
        if i > start and held + len(text) > GROUP_CHARS:
            yield start, texts[start:i]
            start, held = i, 0
        held += len(text)
    if start < len(texts):
        yield start, texts[start:]


def alignments(docs: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """Per document its groups of tokens and linked id pairs.

    Columns: ``row`` (unique), ``doc_id``, ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links``,
    ``groups`` (``a1,a2|b1;a3|b2``: ids of both sides per group), ``groups_sha256``, ``pairs`` and
    ``times`` (distinct linked pairs, and how many links each has). A text that is null or empty,
    or whose bytes one of the tokenizers changes, has no tokens.
    """
    spark = docs.sparkSession
    models: list[Broadcast] = []
    for path in (byte_level_path, piece_path):
        with open(path, "rb") as file:
            models.append(spark.sparkContext.broadcast(file.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, row = _loaded(*(m.value for m in models)), TaskContext.get().partitionId() << 36
        for batch in batches:
            for start, texts in _grouped([t or "" for t in batch["text"].to_pylist()]):
                found = aligned(texts, pair)
                digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in found["groups"].to_pylist()]
                rows = pa.array(np.arange(row, row + len(texts)))
                row += len(texts)
                named = {"row": rows, "doc_id": batch["doc_id"].slice(start, len(texts)), **dict(zip(found.schema.names, found.columns, strict=True)),
                         "groups": found["groups"].cast(pa.string()), "groups_sha256": pa.array(digests, pa.string())}
                yield pa.RecordBatch.from_pydict(named)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"row bigint, doc_id {id_type}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
             "pairs array<bigint>, times array<bigint>, groups_sha256 string")


def pair_counts(found: DataFrame) -> DataFrame:
    """Per linked id pair: ``pair``, the number ``n`` of documents that hold it, and whether it is the ``best`` of its first id."""
    counts = found.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    highest = F.max("n").over(Window.partitionBy(F.shiftright("pair", _BITS)))  # at most one row per id of the second side
    return counts.select("pair", "n", (F.col("n") == highest).alias("best"))


def _frequent(counts: DataFrame, rows: int = BROADCAST_ROWS) -> int:
    """The least power of two so that at most ``rows`` pairs are in so many documents or more."""
    level = F.floor(F.log2("n")).cast("int").alias("level")
    held = 0
    for found in counts.groupBy(level).count().orderBy(F.desc("level")).collect():  # one row per power of two
        held += found["count"]
        if held > rows:
            return 2 ** (found["level"] + 1)
    return 1


def scored(found: DataFrame) -> DataFrame:
    """The stored ``found`` of :func:`alignments` without its lists, with ``n_best`` and ``count_sum``.

    ``count_sum`` adds, over the links of a document, how many documents hold the same id pair;
    ``n_best`` counts its links whose pair is the most widespread one of its first id. The most
    frequent pairs are broadcast, at most ``BROADCAST_ROWS``; the others are joined by a shuffle.
    """
    counts = saved(pair_counts(found))
    least = _frequent(counts)
    columns = [c for c in found.columns if c not in ("pairs", "times", "groups")]
    links = found.select(*columns, F.explode_outer(F.arrays_zip("pairs", "times")).alias("link")).select(*columns, "link.pairs", "link.times")
    links = links.withColumnRenamed("pairs", "pair").join(F.broadcast(counts.filter(F.col("n") >= least)), "pair", "left")
    if least > 1:
        rare = F.col("pair").isNotNull() & F.col("n").isNull()
        links = links.filter(~rare).unionByName(links.filter(rare).drop("n", "best").join(counts.filter(F.col("n") < least), "pair"))
    sums = {"n_best": F.sum(F.when(F.col("best"), F.col("times"))), "count_sum": F.sum(F.col("times") * F.col("n"))}
    return links.groupBy(*columns).agg(*(F.coalesce(total, F.lit(0)).cast("bigint").alias(name) for name, total in sums.items()))

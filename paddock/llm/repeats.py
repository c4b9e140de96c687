"""Removes long passages that occur more than once in a corpus, byte for byte.

Every string of ``LENGTH`` bytes that starts at two places is found by refining buckets
of positions, as suffix arrays are built by bucket refinement. A position's first bucket
is its ``SEED`` bytes; the bucket for twice the depth is named by the pair of its own
bucket and that of the position as far on, and so on until ``LENGTH``. Names are hashes,
so tasks agree on them without talking to each other.

Most positions never need a row. A window (string of ``LENGTH`` bytes) is filed under the
smallest bucket of depth ``DEPTH`` in it, which equal windows share; neighbouring windows
mostly share it too and form one run. Only runs whose bucket occurs again are looked at
further. Runs that are equal as a whole are settled together. The rest are cut into
blocks of ``BLOCK`` windows, counted from the bucket's place: a block whose common part
occurs once is done, equal blocks are settled together, and only the blocks in which a
repeated passage ends are refined window by window.

Null texts count as empty; a text shorter than ``LENGTH`` bytes loses nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.durable import saved, small
from paddock.llm.hashing import mix

LENGTH = 400
SEED, DEPTH = 25, 100
#: Bytes of text that are bucketed at once; longer texts are read in overlapping parts.
PART = 250_000
#: Windows in a block.
BLOCK = 16

_SPAN = LENGTH - DEPTH + 1  # buckets of depth DEPTH in a window
_U = np.uint64
_BYTES = mix(np.arange(1, 257, dtype=_U) * _U(0x9E3779B97F4A7C15))


def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The bucket of a longer string, from those of its two parts."""
    name = left * _U(0xD6E8FEB86659FD93)
    name += right
    name ^= name >> _U(32)
    name *= _U(0x9FB21C651E98DF25)
    return name


def _deeper(buckets: np.ndarray, step: int) -> np.ndarray:
    """Buckets of depth ``2 * step`` from those of depth ``step``."""
    return _pair(buckets[:-step], buckets[step:])


def buckets(data: np.ndarray) -> dict[int, np.ndarray]:
    """The buckets of all positions of ``data``, by depth: from ``SEED``, doubled up to ``LENGTH``."""
    one = _BYTES[data]
    eight = _deeper(_deeper(_deeper(one, 1), 2), 4)
    sixteen = _deeper(eight, 8)
    name = _pair(sixteen[:-8], eight[16:])
    name = _pair(name[:-1], one[24:])
    found = {SEED: name}
    while (depth := max(found)) < LENGTH:
        found[2 * depth] = _deeper(found[depth], depth)
    return found


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest of each ``width`` neighbouring values."""
    n = len(values) - width + 1
    padded = np.append(values, np.full(-len(values) % width, np.iinfo(_U).max)).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def _parts(texts: list[bytes]) -> Iterator[list[tuple[int, int, bytes]]]:
    """Groups of (place of the text, offset, bytes) in which every window of every text is once."""
    group, held = [], 0
    for i, text in enumerate(texts):
        for offset in range(0, len(text) - LENGTH + 1, PART):
            part = text[offset : offset + PART + LENGTH - 1]
            group.append((i, offset, part))
            held += len(part)
            if held >= PART:
                yield group
                group, held = [], 0
    if group:
        yield group


def _within(bucket: np.ndarray, part: np.ndarray) -> np.ndarray:
    """Names for buckets that differ between parts."""
    return mix(bucket ^ mix(part.astype(_U) + _U(1)))


def runs(group: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, ...]:
    """Runs of windows with one lowest bucket, in parts of texts.

    Per run: place of the part in the group, first window, number of windows, the bucket, a
    name for the whole run's bytes, and how far from the first window the bucket's place is,
    or -1 if it may have two places in one window.
    """
    data = np.frombuffer(b"".join(part for *_, part in group), np.uint8)
    depths = buckets(data)
    shallow, full = depths[DEPTH], depths[LENGTH]
    lowest = _lowest(shallow, _SPAN)
    ends = np.cumsum([len(part) for *_, part in group])
    starts = np.append(0, ends[:-1])
    owner = np.repeat(np.arange(len(group)), ends - starts)[: len(lowest)]
    inside = np.arange(len(lowest)) + LENGTH <= ends[owner]
    # places whose bucket is the lowest of some window
    reach = ~np.where(inside, lowest, _U(0))
    reach = ~_lowest(np.concatenate([np.full(_SPAN - 1, ~_U(0)), reach, np.full(_SPAN - 1, ~_U(0))]), _SPAN)
    place = np.flatnonzero(shallow[: len(reach)] == reach[: len(shallow)])
    kinds, kind = np.unique(_within(shallow[place], np.searchsorted(ends, place, side="right")), return_inverse=True)
    order = np.sort((kind << 32) | place)  # by bucket and part, then place
    close = np.append(np.diff(order) <= _SPAN, False)

    new = np.append(True, (lowest[1:] != lowest[:-1]) | (owner[1:] != owner[:-1]) | (inside[1:] != inside[:-1]))
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(lowest)))
    if count.max() >= LENGTH:  # long runs of a short period are cut, so that their two ends cover them
        pieces = -(-count // _SPAN)
        nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        count = np.minimum(np.repeat(count, pieces) - nth * _SPAN, _SPAN)
        first = np.repeat(first, pieces) + nth * _SPAN
    first, count = first[inside[first]], count[inside[first]]
    part, bucket = owner[first], lowest[first]
    whole = _pair(_pair(full[first], full[first + count - 1]), count.astype(_U))
    own = np.searchsorted(order, (np.searchsorted(kinds, _within(bucket, part)) << 32) | (first + count - 1))
    own = np.minimum(own, len(order) - 1)
    shift = (order[own] & 0xFFFFFFFF) - first
    again = close[own] | close[own - 1] & (own > 0)
    return part, first - starts[part], count, bucket, whole, np.where(again, -1, shift)


def _runs(docs: DataFrame) -> DataFrame:
    """All runs of all texts: ``node`` (a hash of the text), ``first``, ``n``, ``bucket``, ``whole``, ``shift``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch["node"].to_numpy()
            for group in _parts([t.as_buffer().to_pybytes() for t in batch["text"].cast(pa.binary())]):
                part, first, count, bucket, whole, shift = runs(group)
                text, offset = np.array([g[0] for g in group])[part], np.array([g[1] for g in group])[part]
                yield pa.RecordBatch.from_pydict({
                    "node": nodes[text], "first": first + offset, "n": count.astype(np.int32),
                    "bucket": bucket.view(np.int64), "whole": whole.view(np.int64), "shift": shift.astype(np.int32)})

    return docs.select("node", "text").filter(f"octet_length(text) >= {LENGTH}").mapInArrow(
        run, "node bigint, first bigint, n int, bucket bigint, whole bigint, shift int")


def _refined(texts: DataFrame, width: int) -> DataFrame:
    """The runs listed with each text, cut into pieces of up to ``width`` windows.

    Pieces begin at the same distances from the bucket's place in every text. ``core`` names
    the bytes that all windows of such a piece hold, ``whole`` all bytes of the piece. Runs
    without a single place, as texts with a short period have them, are cut into windows at
    once. Windows that such a text repeats itself come as runs with 0 ``copies``, which need
    no further look, and once more with all their copies, for other texts to compare with.
    """

    def cut(data: np.ndarray, runs: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        first, n, shift = runs["first"], runs["n"], runs["shift"]
        # every piece lies in the bytes around its run that its windows cover
        begin = np.cumsum(n + LENGTH - 1) - (n + LENGTH - 1)
        depths = buckets(np.concatenate([data[a : a + k + LENGTH - 1] for a, k in zip(first, n, strict=True)]))
        half, full = depths[LENGTH // 2], depths[LENGTH]
        wide = np.where(shift < 0, 1, width)
        lead = np.where(shift < 0, 0, (_SPAN - 1 - shift) % wide)  # windows missing from the first piece
        pieces = -(-(lead + n) // wide)
        run = np.repeat(np.arange(len(n)), pieces)
        nth = np.arange(len(run)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        low = nth * wide[run] - lead[run]
        start, end = np.maximum(low, 0), np.minimum(low + wide[run], n[run])
        at = begin[run]
        place = np.where(shift[run] < 0, -1, low + _SPAN - 1 - shift[run]).astype(_U)
        if width == 1:
            core = whole = full[at + start]
        else:
            core = _pair(_pair(half[at + low + wide[run] - 1], half[at + low + LENGTH // 2]), place)
            extent = ((start - low) * BLOCK + end - start).astype(_U)
            whole = _pair(_pair(full[at + start], full[at + end - 1]), _pair(place, extent))
        return {"first": first[run] + start, "n": (end - start).astype(np.int32), "bucket": runs["bucket"][run],
                "core": core.view(np.int64), "whole": whole.view(np.int64), "shift": np.where(shift[run] < 0, -1, shift[run] - start).astype(np.int32),
                "copies": runs["copies"][run]}

    def merged(pieces: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        single = np.flatnonzero(pieces["shift"] < 0)
        _, one, kind, times = np.unique(pieces["whole"][single], return_index=True, return_inverse=True, return_counts=True)
        if len(one) == len(single):
            return pieces
        at = np.sort(pieces["first"][single][times[kind] > 1])
        begin = np.flatnonzero(np.append(True, np.diff(at) != 1))
        known = {c: np.zeros(len(begin), v.dtype) for c, v in pieces.items()}
        known["first"], known["n"] = at[begin], np.diff(np.append(begin, len(at))).astype(np.int32)
        copies = pieces["copies"].copy()
        copies[single[one]] = np.bincount(kind, pieces["copies"][single]).astype(np.int64)
        kept = np.ones(len(copies), bool)
        kept[single] = False
        kept[single[one]] = True
        return {c: np.concatenate([(copies if c == "copies" else v)[kept], known[c]]) for c, v in pieces.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, text, listed in zip(batch["node"].to_pylist(), batch["text"].cast(pa.binary()), batch["runs"], strict=True):
                data, fields = np.frombuffer(text.as_buffer(), np.uint8), listed.values
                for i in range(0, len(fields), 256):
                    some = fields.slice(i, 256)
                    pieces = merged(cut(data, {c: some.field(c).to_numpy() for c in ("first", "n", "bucket", "shift", "copies")}))
                    yield pa.RecordBatch.from_pydict({"node": np.full(len(pieces["n"]), node), **pieces})

    return texts.select("node", "text", "runs").mapInArrow(
        run, "node bigint, first bigint, n int, bucket bigint, core bigint, whole bigint, shift int, copies bigint")


def kept_bytes(text: bytes, first: np.ndarray, n: np.ndarray) -> tuple[bytes, int]:
    """``text`` without the windows that start at ``first`` and the ``n`` - 1 positions after each; number of gaps."""
    change = np.zeros(len(text) + 1, np.int32)
    np.add.at(change, first, 1)
    np.add.at(change, first + n + LENGTH - 1, -1)
    covered = np.cumsum(change[:-1]) > 0
    gaps = int(np.count_nonzero(covered[1:] & ~covered[:-1]) + covered[:1].sum())
    return np.frombuffer(text, np.uint8)[~covered].tobytes(), gaps


def _settled(pieces: DataFrame, last: bool = False) -> tuple[DataFrame, DataFrame | None]:
    """Pieces whose bytes occur again, and those to cut further, listed by text.

    Of equal pieces only one is listed, with their number as ``copies``.
    """
    known, pieces = pieces.filter("copies = 0").select("node", "first", "n"), pieces.filter("copies > 0")
    kinds = saved(pieces.groupBy("bucket", "core", "whole").agg(
        F.sum("copies").alias("copies"), F.min(F.struct("node", "first", "n", "shift")).alias("one")))
    equal = kinds.filter("copies > 1").select("bucket", "core", "whole")
    settled = pieces.join(equal, ["bucket", "core", "whole"]).select("node", "first", "n").distinct().union(known)
    if last:
        return settled, None
    unsettled = (kinds.groupBy("bucket", "core")
                 .agg(F.count("*").alias("kinds"), F.min("copies").alias("least"), F.min("one.shift").alias("lowest"))
                 .filter("least = 1 AND (kinds > 1 OR lowest < 0 AND core = 0)").select("bucket", "core", "lowest"))
    listed = (kinds.join(unsettled, ["bucket", "core"])
              .selectExpr("one.node", "struct(one.first, one.n, bucket, IF(lowest < 0, -1, one.shift) AS shift, copies) AS run")
              .groupBy("node").agg(F.collect_list("run").alias("runs")))
    return settled, saved(listed)


def repeated(docs: DataFrame) -> DataFrame:
    """Windows that occur again, per distinct text: ``node`` and ``starts``, an array of ``first`` and ``n``.

    ``docs`` has ``node``, a hash of the text, and ``text``.
    """
    found, listed = _settled(saved(_runs(docs)).selectExpr("*", "0L AS core", "1L AS copies"))
    for width in (BLOCK, 1):
        texts = docs.join(small(listed.select("node")), "node", "left_semi").dropDuplicates(["node"])
        settled, listed = _settled(saved(_refined(texts.join(listed, "node"), width)), last=width == 1)
        found = found.union(settled)
    return found.groupBy("node").agg(F.collect_list(F.struct("first", "n")).alias("starts"))


def deduplicated(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes``, ``n_spans`` removed and ``kept``, the remaining bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, gaps = [], [], []
            for text, starts in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["starts"], strict=True):
                sizes.append(len(text))
                if starts.is_valid:
                    text, spans = kept_bytes(text, starts.values.field("first").to_numpy(), starts.values.field("n").to_numpy())
                gaps.append(spans if starts.is_valid else 0)
                kept.append(text)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(gaps, pa.int64()), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_spans", "kept"])

    texts = docs.selectExpr("doc_id", "coalesce(text, '') AS text").withColumn("node", F.xxhash64("text"))
    found = repeated(texts.select("node", "text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return texts.join(found, "node", "left").select("doc_id", "text", "starts").mapInArrow(
        run, f"doc_id {id_type}, n_bytes bigint, n_spans bigint, kept binary")

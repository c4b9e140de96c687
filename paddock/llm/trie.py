"""Prefix trie of conversations: what many of them share from the first turn on.

A node stands for a distinct sequence of first turns. Its numbers tell how many
conversations go through it, how they branch, and how much text need not be processed
again when shared beginnings are computed once.

Conversations are sorted by their turns and dealt into shards by range, so that a shared
beginning lies in neighbouring shards. Each shard builds a ternary search tree over its
distinct conversations, with turns as dictionary codes, inserted from the median outwards
to keep it balanced. Only nodes on the first and the last path of a shard can go on in
another one; they are merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.durable import saved, small

#: Turns and conversations in a shard, about.
SHARD = 500_000
#: Bytes of a turn in a path: 12 of its hash, then its number of characters.
TURN = 16
NO_ENDS = hashlib.sha256(b"").hexdigest()

_COLUMNS = "conv_id bigint, depth bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint"
_SHARD_COLUMNS = f"{_COLUMNS}, ends_sha256 string, parent_conv_id bigint, node binary, parent binary, chars bigint, first_end bigint, ends string"


def paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation ``conv_id``, ``path`` (``TURN`` bytes for each turn, in order) and ``depth``."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    key = F.concat(F.substring(digest, 1, 24), F.lpad(F.hex(F.length(text)), 8, "0"))
    rows = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.struct("turn", key.alias("key")).alias("at"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")), allowMissingColumns=True)
    ordered = F.sort_array(F.collect_list("at")).getField("key")  # a null turn comes first
    return rows.groupBy("conv_id").agg(ordered.alias("keys")).select(
        "conv_id", F.unhex(F.array_join("keys", "")).alias("path"), F.size("keys").alias("depth"))


class Tree:
    """A ternary search tree whose nodes are those of the trie; node 0 is the root."""

    def __init__(self) -> None:
        self.code, self.low, self.high, self.down, self.parent, self.depth = ([0] for _ in range(6))

    def _new(self, code: int, parent: int) -> int:
        for column, value in ((self.code, code), (self.low, 0), (self.high, 0), (self.down, 0), (self.parent, parent), (self.depth, self.depth[parent] + 1)):
            column.append(value)
        return len(self.code) - 1

    def insert(self, codes: Iterable[int]) -> int:
        """The node at the end of this path."""
        above = 0
        for code in codes:
            at, link, source = self.down[above], self.down, above
            while at and self.code[at] != code:
                link, source = (self.low, at) if code < self.code[at] else (self.high, at)
                at = link[source]
            if not at:
                at = link[source] = self._new(code, above)
            above = at
        return above

    def child(self, above: int, code: int) -> int:
        """The node below ``above`` with this code, which must be there."""
        at = self.down[above]
        while self.code[at] != code:
            at = self.low[at] if code < self.code[at] else self.high[at]
        return at


def median_first(n: int) -> Iterator[int]:
    """0 to ``n`` - 1, the middle one first, then the middles of both halves, and so on."""
    open_ranges = [(0, n)]
    while open_ranges:
        low, high = open_ranges.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            open_ranges += [(low, middle), (middle + 1, high)]


def shard_nodes(members: Iterable[tuple[bytes, int]]) -> Iterator[tuple]:
    """Rows of ``_SHARD_COLUMNS`` for sorted (path, conv_id) pairs of one shard.

    Nodes that may go on in another shard have a ``node`` key, the hash of their path. Their
    numbers leave out what such nodes below them add; ``ends`` lists who ends there.
    """
    groups = [(path, [conv for _, conv in group]) for path, group in groupby(members, key=lambda m: m[0])]
    if not groups:
        return
    turns = [[path[i : i + TURN] for i in range(0, len(path), TURN)] for path, _ in groups]
    keys = sorted({key for path in turns for key in path})
    codes = {key: code for code, key in enumerate(keys)}
    tree = Tree()
    ends = {}
    for place in median_first(len(groups)):
        ends[tree.insert(codes[key] for key in turns[place])] = groups[place][1]
    size = len(tree.code)
    node_key = {0: hashlib.md5(b"").digest()}
    for path in (turns[0], turns[-1]):
        at, whole = 0, hashlib.md5()
        for key in path:
            whole.update(key)
            at = tree.child(at, codes[key])
            node_key[at] = whole.copy().digest()
    chars = [0, *(int.from_bytes(keys[tree.code[n]][-4:]) for n in range(1, size))]
    least = [min(ends[n]) if n in ends else None for n in range(size)]
    convs = [len(ends.get(n, ())) for n in range(size)]
    children, leaves, saving = [0] * size, [0] * size, [0] * size
    for n in range(size - 1, 0, -1):  # a node comes after the one above it
        above = tree.parent[n]
        convs[above] += convs[n]
        least[above] = least[n] if least[above] is None else min(least[above], least[n])
        if n not in node_key:
            leaves[n] = leaves[n] or 1
            saving[n] += (convs[n] - 1) * chars[n]
            children[above], leaves[above], saving[above] = children[above] + 1, leaves[above] + leaves[n], saving[above] + saving[n]
    for n in range(size):
        shown, above = ",".join(map(str, ends.get(n, ()))), tree.parent[n]
        mine = node_key.get(n)
        yield (least[n], tree.depth[n], convs[n], children[n], leaves[n], saving[n],
               None if mine else hashlib.sha256(shown.encode()).hexdigest(), None if above in node_key else least[above],
               mine, node_key.get(above) if n else None, chars[n], ends[n][0] if mine and n in ends else None, shown if mine else None)


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 20_000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield _batch(held, schema)
            held = []
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)


def _arrow(ddl: str) -> pa.Schema:
    types = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, types[kind]) for name, kind in map(str.split, ddl.split(", "))])


def _rows(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch[c].to_pylist() for c in columns), strict=True)


_MERGED = f"{_COLUMNS}, ends_sha256 string, node binary, parent binary, chars bigint"


def _merged_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per node from its parts of several shards, which come together and in order of who ends there."""
    parts = _rows(batches, "node", "parent", "depth", "chars", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends")

    def merged() -> Iterator[tuple]:
        for (node, parent, depth, chars), group in groupby(parts, key=lambda p: p[:4]):
            least, sums, digest, empty = None, [0] * 4, hashlib.sha256(), True
            for _, _, _, _, conv, *numbers, ends in group:
                least = conv if least is None else min(least, conv)
                sums = [a + b for a, b in zip(sums, numbers, strict=True)]
                if ends:
                    digest.update((ends if empty else f",{ends}").encode())
                    empty = False
            yield (least, depth, *sums, digest.hexdigest(), node, parent, chars)

    return _batches(merged(), _arrow(_MERGED))


def _summed_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merged nodes, deepest first, with what such nodes below them add."""
    names = _arrow(_MERGED).names
    below: dict[bytes, list[int]] = {}

    def whole() -> Iterator[tuple]:
        for row in _rows(batches, *names):
            conv, depth, convs, children, leaves, saving, digest, node, parent, chars = row
            more = below.pop(node, (0, 0, 0))
            children, leaves, saving = children + more[0], leaves + more[1], saving + more[2] + (convs - 1) * chars
            leaves = leaves or 1
            if parent is not None:
                sums = below.setdefault(parent, [0, 0, 0])
                sums[:] = sums[0] + 1, sums[1] + leaves, sums[2] + saving
            yield (conv, depth, convs, children, leaves, saving, digest, node, parent, chars)

    return _batches(whole(), _arrow(_MERGED))


def nodes(turns: DataFrame, conversations: DataFrame | None = None, shard: int = SHARD) -> DataFrame:
    """The trie of conversations, one row per node.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; a null role or text counts as empty,
    a null turn comes first, and turns with the same number are ordered by their hash. Ids in
    ``conversations`` (``conv_id``) count even without a turn: they end at the root.

    Returns ``conv_id`` (the lowest that goes through the node), ``depth``, ``parent_conv_id`` (null for
    the root), ``n_convs``, ``n_children``, ``n_leaves`` (nodes without a child in its subtree),
    ``saved_tokens`` (characters not processed again, over its subtree) and ``ends_sha256`` (digest of the
    ids that end there, ascending, joined by commas). No conversations give no rows.
    """
    whole = saved(paths(turns, conversations))
    weight = whole.agg(F.sum(F.col("depth") + 1)).first()[0] or 0
    ranged = whole.select("path", "conv_id").repartitionByRange(int(-(-weight // shard)) or 1, "path", "conv_id").sortWithinPartitions("path", "conv_id")
    found = saved(ranged.mapInArrow(lambda b: _batches(shard_nodes(_rows(b, "path", "conv_id")), _arrow(_SHARD_COLUMNS)), _SHARD_COLUMNS))

    parts = found.filter("node IS NOT NULL").repartition("node").sortWithinPartitions("node", F.col("first_end").asc_nulls_first())
    merged = saved(parts.mapInArrow(_merged_parts, _MERGED))
    # at most two paths per shard, so one task can add them up
    shared = saved(merged.repartition(1).sortWithinPartitions(F.desc("depth")).mapInArrow(_summed_up, _MERGED))

    above = small(shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("above")))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    inner = found.filter("node IS NULL")
    hanging = inner.filter("parent IS NOT NULL").unionByName(shared.filter("parent IS NOT NULL"), allowMissingColumns=True)
    return (
        inner.filter("parent IS NULL").select(*columns)
        .unionByName(hanging.join(above, "parent").withColumn("parent_conv_id", F.col("above")).select(*columns))
        .unionByName(shared.filter("parent IS NULL").withColumn("parent_conv_id", F.lit(None).cast("bigint")).select(*columns))
    )

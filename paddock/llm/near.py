"""Near-duplicate documents by probability-weighted MinHash.

Each distinct shingle of a text sends arrivals at exponential gaps, the more often it
occurs the faster, to random places of a signature; a place keeps the earliest. A
shingle stops once its next arrival is later than everything in the signature. Two
signatures then agree in a place with the texts' probability Jaccard similarity. Texts
that agree in a whole band of places are compared exactly.

Identical texts are one node of the link graph however many rows have them. Members of
a small bucket are all compared; in a large one, each is compared with the most central
member of the bucket and of nested parts of it, so that work grows with the rows and not with their pairs.
Links that this leaves open are looked for between the groups that it has found: texts that large buckets connect
are dealt into blocks, and every two blocks are compared exactly in one task, from the weight that their texts share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm import hashing
from paddock.llm.durable import saved, small
from paddock.llm.graph import components

SIMILARITY = 0.8
BANDS, ROWS = 24, 5
#: Buckets of up to so many texts are compared pair by pair.
SMALL_BUCKET = 8
#: Larger ones are parted by so much at a time.
PARTS = [1, 8, 64, 512, 4096]
#: Texts that are compared with all others are dealt into blocks of about so many, or of so many characters.
BLOCK_TEXTS, BLOCK_CHARS = 512, 4_000_000
#: Shingles are counted in a block by so many at a time.
COLUMNS = 1_024

_U = np.uint64


def signatures(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, texts: int, places: int = BANDS * ROWS) -> np.ndarray:
    """A row of ``places`` shingles for each of ``texts`` texts; zeros for a text without shingles."""
    earliest = np.full(texts * places, np.inf)
    kept = np.zeros(texts * places, _U)
    time, state = np.zeros(len(text)), hashing.mix(shingle + _U(1))
    while len(text):
        state = hashing.mix(state + _U(0x9E3779B97F4A7C15))
        time = time - np.log(((state >> _U(12)) + _U(1)).astype(np.float64) * 2.0**-52) / weight
        at = text * places + ((hashing.mix(state) >> _U(32)) * _U(places) >> _U(32)).astype(np.int64)
        np.minimum.at(earliest, at, time)
        won = earliest[at] == time
        kept[at[won]] = shingle[won]
        going = time < earliest.reshape(texts, places).max(axis=1)[text]
        text, shingle, weight, time, state = (x[going] for x in (text, shingle, weight, time, state))
    return kept.reshape(texts, places)


def band_keys(texts: list[str | None]) -> Iterator[np.ndarray | None]:
    """Per text one key for each band of its signature; None for a text without words."""
    for _, group in hashing.groups(texts):
        text, shingle, weight = hashing.counted(*hashing.shingles(*hashing.words(group)))
        rows = signatures(text, shingle, weight, len(group)).reshape(len(group), BANDS, ROWS)
        keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=_U), (len(group), BANDS))
        for r in range(ROWS):
            keys = hashing.mix(keys * _U(0x9E3779B97F4A7C15) + rows[:, :, r])
        some = np.bincount(text, minlength=len(group)) > 0
        yield from (k if s else None for k, s in zip(keys.view(np.int64), some, strict=True))


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Probability Jaccard similarity of two weighted sets, each sorted keys and their weights.

    With equal weights it is the plain Jaccard similarity.
    """
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    if not len(i):
        return 0.0
    v, w = a[1][i].astype(float), b[1][j].astype(float)
    order = np.argsort(-v / w, kind="stable")
    v, w, ratio = v[order], w[order], (v / w)[order]
    last = np.searchsorted(-ratio, -ratio, side="right")  # shared shingles with at least this ratio
    of_a = a[1].sum() - v.sum() + np.cumsum(v)[last - 1]
    of_b = b[1].sum() - np.cumsum(w)[last - 1]
    return float((1 / (of_a / v + of_b / w)).sum())


def _keyed(docs: DataFrame) -> DataFrame:
    """``node`` (a hash of the text) and ``key``, one row per band of each distinct text with words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.array(band_keys(batch["text"].to_pylist()), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch["node"], keys], ["node", "keys"])

    texts = docs.filter("text IS NOT NULL").selectExpr("xxhash64(text) AS node", "text")
    return texts.mapInArrow(run, "node bigint, keys array<bigint>").select("node", F.explode("keys").alias("key")).distinct()


def _candidates(keyed: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Pairs ``a``, ``b`` that share a bucket: with its most central member, and others to look at; and the large buckets.

    A text is the more central the more texts its buckets hold: copies that were changed in
    different places are alike to what they were copied from, but often not to one another.
    """
    sizes = keyed.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    central = F.struct((-F.sum("n").over(Window.partitionBy("node"))).alias("company"), "node")
    shared = saved(keyed.join(sizes, "key").select("key", "n", "node", central.alias("rank")))

    def with_first(rows: DataFrame, group: list[str]) -> DataFrame:
        first = rows.groupBy(*group).agg(F.min("rank").alias("first"))
        pairs = rows.join(first, group).filter("first.node != node")
        return pairs.selectExpr("least(first.node, node) AS a", "greatest(first.node, node) AS b")

    few = shared.filter(f"n > 2 AND n <= {SMALL_BUCKET}").groupBy("key").agg(F.array_sort(F.collect_set("node")).alias("m"))
    pairs = few.select(F.explode(F.expr(
        "flatten(transform(m, (x, i) -> transform(slice(m, i + 2, size(m)), y -> struct(x AS a, y AS b))))")).alias("p")).select("p.*")
    parted = shared.filter(f"n > {SMALL_BUCKET}").select("key", "node", "n", "rank", F.explode(F.array(*map(F.lit, PARTS[1:]))).alias("parts"))
    parted = parted.filter("parts < n").withColumn("part", F.expr("pmod(xxhash64(node, parts), parts)"))
    others = pairs.union(with_first(parted, ["key", "parts", "part"])).distinct()
    return with_first(shared, ["key"]).distinct(), others, shared.filter(f"n > {SMALL_BUCKET}").select("key", "node")


def weighted_sets(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Of each text its distinct shingles in order, and how often each occurs."""
    for _, group in hashing.groups(texts):
        text, shingle, weight = hashing.counted(*hashing.shingles(*hashing.words(group)))
        ends = np.searchsorted(text, np.arange(len(group) + 1))
        yield from ((shingle[i:j], weight[i:j]) for i, j in zip(ends[:-1], ends[1:], strict=True))


def shared_weight(a: list[tuple[np.ndarray, np.ndarray]], b: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """For each set of ``a`` (rows) and of ``b`` (columns): the share of the first one's weight that is in both, and of the second one's."""

    def entries(sets: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        owner = np.repeat(np.arange(len(sets)), [len(keys) for keys, _ in sets])
        return owner, np.concatenate([keys for keys, _ in sets]), np.concatenate([w / max(1, w.sum()) for _, w in sets]).astype(np.float32)

    sides = [entries(a), entries(b)]
    common = np.intersect1d(sides[0][1], sides[1][1])
    of_a, of_b = np.zeros((2, len(a), len(b)), np.float32)
    for first in range(0, len(common), COLUMNS):
        columns = common[first : first + COLUMNS]
        tables = []
        for (owner, keys, share), sets in zip(sides, (a, b), strict=True):
            at = np.minimum(np.searchsorted(columns, keys), len(columns) - 1)
            here = columns[at] == keys
            table = np.zeros((len(sets), len(columns)), np.float32)
            table[owner[here], at[here]] = share[here]
            tables.append(table)
        x, y = tables
        of_a += x @ (y > 0).astype(np.float32).T
        of_b += (x > 0).astype(np.float32) @ y.T
    return of_a, of_b


def _linked(blocks: tuple[pa.Scalar, ...], texts: pa.Table) -> pa.Table:
    """Links ``a``, ``b`` between the texts of two blocks, or within one, enough to connect all groups that have one.

    Where shares ``u`` and ``v`` of the weight of two texts are in the other, their similarity is
    at most ``u * v / (u + v - u * v)``. Only pairs that can be similar are compared shingle by shingle.
    """
    node, part = texts["node"].to_numpy(), texts["part"].to_numpy()
    group = np.unique(texts["root"].to_numpy(), return_inverse=True)[1]
    a, b = (np.flatnonzero(part == block.as_py()) for block in blocks[1:])
    found: list[tuple[int, int]] = []
    if len(a) and len(b) and group.any():
        sets = list(weighted_sets(texts["text"].to_pylist()))
        u, v = shared_weight([sets[k] for k in a], [sets[k] for k in b])
        possible = (u > 0) & (u * v >= (SIMILARITY - 1e-4) * (u + v - u * v)) & (group[a][:, None] != group[b])
        for x, y in zip(*(side[at] for side, at in zip((a, b), np.nonzero(possible), strict=True)), strict=True):
            if group[x] != group[y] and similarity(sets[x], sets[y]) >= SIMILARITY:
                found.append((x, y))
                group[group == group[y]] = group[x]
    at = np.array(found, int).reshape(-1, 2)
    return pa.table({"a": node[at[:, 0]], "b": node[at[:, 1]]})


def _between_groups(large: DataFrame, groups: DataFrame, docs: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between texts of different groups that large buckets connect.

    No pair becomes a row: a text is sent once to each block of the texts that it is compared with.
    """
    rows = large.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    several = rows.groupBy("key").agg(F.min("root").alias("lo"), F.max("root").alias("hi"), F.min("node").alias("first")).filter("lo != hi")
    rows = saved(rows.join(several, "key").select("node", "root", "first"))
    families = components(rows.selectExpr("node AS a", "first AS b")).withColumnRenamed("root", "family")
    nodes = saved(rows.select("node", "root").distinct().join(families, "node"))
    texts = saved(docs.selectExpr("xxhash64(text) AS node", "text").join(small(nodes), "node").dropDuplicates(["node"]))
    parts = F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum(F.length("text")) / BLOCK_CHARS))
    dealt = texts.join(texts.groupBy("family").agg(parts.alias("parts")), "family").withColumn("part", F.expr("pmod(xxhash64(node), parts)"))
    both = F.explode(F.expr("transform(sequence(0L, parts - 1), p -> struct(least(p, part) AS i, greatest(p, part) AS j))"))
    blocks = dealt.select("family", "node", "root", "text", "part", both.alias("pair")).select("*", "pair.*").drop("pair")
    return blocks.groupBy("family", "i", "j").applyInArrow(_linked, "a bigint, b bigint")


def verified(pairs: DataFrame, docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """The pairs ``a``, ``b`` of text hashes whose texts are at least so similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = weighted_sets([t for pair in zip(batch["text_a"].to_pylist(), batch["text_b"].to_pylist(), strict=True) for t in pair])
            alike = [similarity(x, y) >= least for x, y in zip(sets, sets, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    nodes = saved(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    texts = saved(docs.selectExpr("xxhash64(text) AS node", "text").join(small(nodes), "node", "left_semi").dropDuplicates(["node"]))
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(run, "a bigint, b bigint")


def links(docs: DataFrame) -> DataFrame:
    """``node`` and ``root`` of all texts that are linked to a different one."""
    firsts, others, large = _candidates(saved(_keyed(docs)))
    found = saved(verified(saved(firsts), docs))
    groups = components(found)
    a, b = groups.toDF("a", "_a"), groups.toDF("b", "_b")
    apart = others.join(a, "a", "left").join(b, "b", "left").filter("NOT coalesce(_a, a) <=> coalesce(_b, b)").select("a", "b")
    found = saved(found.union(verified(saved(apart), docs)))
    return components(found.union(_between_groups(large, components(found), docs)))


def _with_values(rows: DataFrame, values: DataFrame, key: str, size: str) -> DataFrame:
    """``rows`` with the columns of ``values``, which has one row per ``key`` and its number of rows as ``size``.

    Keys with more than a thousandth of all rows, at most a thousand of them, are broadcast,
    so that the rows of a very large group stay where they are.
    """
    large = F.col(size) * 1000 > F.lit(values.agg(F.sum(size)).first()[0] or 0)
    most = F.broadcast(values.filter(large))
    return rows.join(most, key).unionByName(rows.join(most, key, "left_anti").join(values.filter(~large), key))


def classes(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``class_id`` (the lowest ``doc_id`` of its group) and ``class_size``.

    Identical texts are in one class. A document without text is in none: ``class_id`` is its own id.
    """
    rows = saved(docs.filter("text IS NOT NULL").selectExpr("doc_id", "xxhash64(text) AS node"))
    nodes = rows.groupBy("node").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    nodes = saved(nodes.join(links(docs), "node", "left").withColumn("root", F.coalesce("root", "node")))
    groups = saved(nodes.groupBy("root").agg(F.min("first").alias("class_id"), F.sum("copies").alias("class_size"), F.count("*").alias("texts")))
    texts = saved(_with_values(nodes.select("node", "root", "copies"), groups, "root", "texts").drop("root", "texts"))
    columns = ["doc_id", "class_id", "class_size"]
    none = docs.filter("text IS NULL").select("doc_id", F.col("doc_id").alias("class_id"), F.lit(1).cast("long").alias("class_size"))
    return _with_values(rows, texts, "node", "copies").select(*columns).union(none)


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each class, with all columns; rows without text all stay.

    Of identical texts, the one with the lowest ``doc_id`` stays.
    """
    columns = docs.columns
    rows = docs.select(F.struct(*columns).alias("doc"), F.xxhash64("text").alias("node"))
    dropped = links(docs).filter("node != root").select("node")  # the root is itself a text of the class
    first = rows.filter("doc.text IS NOT NULL").groupBy("node").agg(F.min_by("doc", F.struct("doc.doc_id")).alias("doc"))
    kept = first.join(dropped, "node", "left_anti")
    return kept.select("node", "doc").union(rows.filter("doc.text IS NULL").select("node", "doc")).select("doc.*")

"""Finds benchmark items that occur, whole or slightly changed, in documents.

A document is read through windows as long as an item. Windows and items get a SimHash
fingerprint of their words. An item's fingerprint is cut into blocks: two fingerprints
that differ in at most ``RADIUS`` bits differ in at most ``BLOCK_RADIUS`` bits in one
of the blocks, so looking up every such variant of each block finds all of them. The
pairs found are compared exactly by their weighted shingles.

Only windows that share a run of ``SHINGLE`` words with an item, in the same place, are
fingerprinted: no other can be similar enough. Equal windows of many documents are
compared once. Items of fewer than ``SHINGLE`` words, and null texts, match nothing.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.durable import saved, small
from paddock.llm.expressions import bound

SHINGLE = 5
SIMILARITY = 0.8
RADIUS = 14
#: Bits of a fingerprint in each block.
BLOCKS = [13, 13, 13, 13, 12]
BLOCK_RADIUS = RADIUS // len(BLOCKS)

#: Words are runs of letters and digits in lower case; characters beyond ASCII count as letters.
_WORDS = r"array_remove(split(lower(text), '[\\x00-/:-`{-\\x7F]+'), '')"
_SHINGLES = bound("words", "w", """CASE WHEN size(w) >= 5 THEN transform(sequence(0, size(w) - 5),
    i -> xxhash64(w[i], w[i + 1], w[i + 2], w[i + 3], w[i + 4])) END""")


def _shingled(texts: DataFrame) -> DataFrame:
    """``words`` of every text that has enough of them, and the hashes of its ``shingles``."""
    worded = texts.withColumn("words", F.expr(_WORDS)).filter(f"size(words) >= {SHINGLE}")
    return worded.withColumn("shingles", F.expr(_SHINGLES))


def _fingerprinted(windows: DataFrame) -> DataFrame:
    """Adds ``print``, the SimHash of ``words``, and ``shingles`` in which repeats are told apart.

    A repeated word or shingle thereby weighs as often as it occurs.
    """
    bit = "IF(2 * aggregate(hashes, 0L, (n, h) -> n + (shiftright(h, b) & 1L)) > size(hashes), shiftleft(1L, b), 0L)"
    simhash = bound("transform(words, w -> xxhash64(w))", "hashes", f"aggregate(sequence(0, 63), 0L, (all, b) -> all | {bit})")
    numbered = bound(f"sort_array({_SHINGLES})", "sorted", "transform(sorted, (s, i) -> xxhash64(s, i + 1 - array_position(sorted, s)))")
    return windows.withColumn("print", F.expr(simhash)).withColumn("shingles", F.expr(numbered))


def _blocks(variants: bool) -> str:
    """SQL for an array of a fingerprint's blocks, with all variants within the block radius if asked."""
    blocks = []
    for number, bits in enumerate(BLOCKS):
        value = f"shiftright(print, {sum(BLOCKS[:number])}) & {(1 << bits) - 1}L"
        flips = [sum(1 << b for b in chosen) for n in range(BLOCK_RADIUS + 1) for chosen in combinations(range(bits), n)]
        masks = f"array({', '.join(f'{m}L' for m in (flips if variants else [0]))})"
        blocks.append(f"transform({masks}, m -> struct({number} AS block, ({value}) ^ m AS value))")
    return f"concat({', '.join(blocks)})"


def matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``node`` (a hash of a document's text), ``item_id``, ``similarity``, ``first_word`` and ``n_words``.

    One row per distinct text and item: the most similar window, the first of equals.
    """
    items = saved(_shingled(benchmark.select("item_id", "text").filter("text IS NOT NULL").distinct()).drop("text"))
    places = saved(items.select(F.size("words").alias("n_words"), F.posexplode("shingles").alias("place", "shingle")).distinct())
    texts = docs.filter("text IS NOT NULL").selectExpr("xxhash64(text) AS node", "text")
    # only numbers are shuffled here; the words of the few texts with a shared shingle are read again below
    shared_runs = (
        _shingled(texts).select("node", F.posexplode("shingles").alias("at", "shingle")).join(small(places), "shingle")
        .selectExpr("node", "greatest(at - place, 0) AS first_word", "n_words").distinct()
        .groupBy("node").agg(F.collect_list(F.struct("first_word", "n_words")).alias("runs"))
    )
    windows = (
        texts.join(small(saved(shared_runs)), "node").dropDuplicates(["node"])
        .selectExpr("node", f"{_WORDS} AS words", "runs")
        .selectExpr("node", f"inline({bound('words', 'w', 'transform(runs, r -> struct(r.first_word, r.n_words, slice(w, r.first_word + 1, r.n_words) AS words))')})")
    )
    windows = saved(windows.filter(f"size(words) >= {SHINGLE}").withColumn("window", F.xxhash64("words")))
    prints = saved(_fingerprinted(windows.select("window", "words").distinct()).drop("words"))
    targets = saved(_fingerprinted(items.select("item_id", "words")).drop("words").withColumnsRenamed({"print": "_print", "shingles": "_shingles"}))
    variants = targets.select("item_id", "_print", F.explode(F.expr(_blocks(True).replace("print", "_print"))).alias("b"))
    close = (
        prints.select("window", "print", F.explode(F.expr(_blocks(False))).alias("b"))
        .join(small(variants), "b").filter(f"bit_count(print ^ _print) <= {RADIUS}")
        .select("window", "item_id", "_print").distinct()
    )
    alike = (
        close.join(prints, "window").join(targets, ["item_id", "_print"])
        .withColumn("_shared", F.expr("size(array_intersect(shingles, _shingles))"))
        .selectExpr("window", "item_id", "_shared / (size(shingles) + size(_shingles) - _shared) AS similarity")
        .filter(f"similarity >= {SIMILARITY}").distinct()
    )
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("_first"), "n_words")).alias("m")
    return (
        windows.select("node", "window", "first_word", "n_words").join(saved(alike), "window")
        .groupBy("node", "item_id").agg(best)
        .selectExpr("node", "item_id", "m.similarity", "-m._first AS first_word", "m.n_words")
    )


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item in it, with ``doc_id`` and what :func:`matches` tells."""
    found = saved(matches(docs, benchmark))
    return docs.selectExpr("doc_id", "xxhash64(text) AS node").join(small(found), "node").drop("node")


def clean(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all columns."""
    found = saved(matches(docs, benchmark).select("node").distinct())
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("_node"))
    return rows.join(small(found), F.col("_node") == F.col("node"), "left_anti").select("doc.*")

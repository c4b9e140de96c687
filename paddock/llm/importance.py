"""Chooses training documents by importance resampling.

Two bag-of-n-grams models over hashed words and word pairs are counted: one of target
texts (those rated good and not toxic), one of all texts. A document's log weight is the sum of its
n-grams' log ratios between the two. Adding Gumbel noise to the log weights and taking
the largest draws a sample without replacement in proportion to the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm import hashing
from paddock.llm.durable import saved

BUCKETS = 1 << 16
#: Rated texts used as the target; their ids fit on every executor.
TARGET_TEXTS = 100_000
#: Small, so that the few words that tell toxic texts from good ones keep their weight.
_SMOOTHING = 1.0
_U = np.uint64


def _ngrams(group: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words, runs of marks and pairs of neighbours, and the text of each."""
    word, text = hashing.words(group, marks=True)
    pair = hashing.mix(word[:-1] * _U(3) + word[1:])[text[1:] == text[:-1]]
    grams = np.concatenate([word, pair])
    return (grams % _U(BUCKETS)).astype(np.int64), np.concatenate([text, text[1:][text[1:] == text[:-1]]])


def log_ratios(docs: DataFrame, target: DataFrame, texts: int = TARGET_TEXTS) -> np.ndarray:
    """Per bucket, the log of its share in the target texts over its share in all texts.

    ``target`` has the ``doc_id`` of good documents, of which about ``texts`` are used.
    """
    ids = target.select("doc_id").filter("doc_id IS NOT NULL").distinct()
    every = max(1, -(-ids.count() // texts))
    chosen = F.broadcast(ids.filter(f"pmod(xxhash64(doc_id), {every}) = 0").withColumn("good", F.lit(True)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            good = np.array(batch["good"].to_pylist(), dtype=object).astype(bool)
            for first, group in hashing.groups(batch["text"].to_pylist()):
                bucket, text = _ngrams(group)
                counts[0] += np.bincount(bucket, minlength=BUCKETS)
                counts[1] += np.bincount(bucket[good[first + text]], minlength=BUCKETS)
        some = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_pydict({"bucket": some, "n": counts[0][some], "good": counts[1][some]})

    counted = (docs.select("doc_id", "text").join(chosen, "doc_id", "left").select("text", "good")
               .mapInArrow(run, "bucket bigint, n bigint, good bigint")
               .groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("good").alias("good")).toArrow())
    table = np.zeros((2, BUCKETS))
    at = counted.column("bucket").to_numpy()
    table[0, at], table[1, at] = counted.column("n").to_numpy(), counted.column("good").to_numpy()
    if not table[1].sum():
        return np.zeros(BUCKETS)
    # rare buckets are drawn towards a ratio of one
    expected = table[0] * (table[1].sum() / table[0].sum())
    return np.log((table[1] + _SMOOTHING) / (expected + _SMOOTHING))


def weighted(docs: DataFrame, ratios: np.ndarray, seed: int = 7) -> DataFrame:
    """Per document: ``doc_id``, ``log_weight`` and ``draw``, the same with Gumbel noise.

    The noise depends on ``seed``, ``doc_id`` and text alone, so a task that runs again draws the same.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weight = np.zeros(len(batch))
            for first, group in hashing.groups(batch["text"].to_pylist()):
                bucket, text = _ngrams(group)
                weight[first : first + len(group)] = np.bincount(text, shared.value[bucket], minlength=len(group))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(weight), batch["seed"]], ["doc_id", "log_weight", "seed"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.selectExpr("doc_id", "text", f"xxhash64({seed}, doc_id, text) AS seed")
    uniform = "((shiftrightunsigned(seed, 12) + 0.5D) / 4503599627370496D)"
    return (rows.mapInArrow(run, f"doc_id {id_type}, log_weight double, seed bigint")
            .selectExpr("doc_id", "log_weight", f"log_weight - ln(-ln({uniform})) AS draw"))


def kth_largest(values: DataFrame, column: str, k: int, few: int = 10_000) -> float | None:
    """The ``k``-th largest value of ``column``, found by ever finer histograms; None if there are fewer."""
    low, high = values.agg(F.min(column), F.max(column)).first()
    if low is None or k < 1:
        return None
    while True:
        inside = values.filter(F.col(column).between(low, high))
        width = (high - low) / 1000
        bins = inside.groupBy(F.least(F.lit(999), F.floor((F.col(column) - low) / (width or 1.0))).alias("bin")).agg(
            F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).orderBy(F.desc("bin")).collect()
        for b in bins:
            if k <= b["n"]:
                break
            k -= b["n"]
        else:
            return None
        low, high = b["low"], b["high"]
        if low == high:
            return low
        if b["n"] <= few:
            rest = values.filter(F.col(column).between(low, high)).orderBy(F.desc(column)).limit(k).collect()
            return rest[-1][column]


def resampled(docs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``log_weight``, ``draw`` and whether it is ``selected``.

    ``ratings`` has ``doc_id``, ``quality``, 1 for good, and may have ``toxic``, 1 for toxic. As large
    a share of the documents is drawn as is rated good and not toxic; equal draws at the edge are all taken. Without ratings, all are.
    """
    toxic = [c for c in ratings.columns if c == "toxic"]
    ratings = ratings.dropna(subset=["quality", *toxic])
    good = ratings.filter(" AND ".join(["quality = 1", *(f"{c} = 0" for c in toxic)]))
    drawn = saved(weighted(docs, log_ratios(docs, good)))
    rated, fine, rows = ratings.count(), good.count(), drawn.count()
    edge = kth_largest(drawn, "draw", round(rows * fine / rated)) if rated else None
    return drawn.withColumn("selected", F.lit(True) if not rated else F.col("draw") >= F.lit(edge) if edge is not None else F.lit(False))

"""The language of a text from the words it uses.

A known word counts with its log frequency in each language. An unknown one is scored
by its character runs: by the longest ones that are known, from ``LONGEST_RUN`` letters
down to one. The model is learned from a bounded sample of labelled texts, which bounds
its tables of words and runs as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.durable import sampled, saved

TRAINING_TEXTS = 20_000
LONGEST_RUN = 5
UNKNOWN = "und"

_WORD = re.compile(r"[^\W\d_]+")
#: Scores of unknown words that a worker remembers before it starts anew.
_REMEMBERED = 300_000
_SMOOTHING = 0.5


class Model:
    """Log frequencies of words and character runs per language, less their mean over languages."""

    def __init__(self, languages: list[str], words: dict[str, list[int]], runs: dict[str, list[int]]):
        self.languages = languages
        (self.words, self.word_scores), (self.runs, self.run_scores) = self._scores(words), self._scores(runs)
        self.seen: dict[str, np.ndarray] = {}

    def _scores(self, counts: dict[str, list[int]]) -> tuple[dict[str, int], np.ndarray]:
        """Where the scores of each word or run stand, and all scores."""
        table = np.array(list(counts.values()), dtype=np.float64).reshape(len(counts), len(self.languages)) + _SMOOTHING
        logs = np.log(table / table.sum(axis=0))
        return {name: i for i, name in enumerate(counts)}, (logs - logs.mean(axis=1, keepdims=True)).astype(np.float32)

    def _unknown(self, word: str) -> np.ndarray:
        """The mean score of the longest known runs of a word with its edges marked."""
        marked = f"<{word}>"
        for n in range(LONGEST_RUN, 0, -1):
            found = [at for i in range(len(marked) - n + 1) if (at := self.runs.get(marked[i : i + n])) is not None]
            if found:
                return self.run_scores[found].mean(axis=0)
        return np.zeros(len(self.languages), np.float32)

    def _word(self, word: str) -> np.ndarray:
        known = self.words.get(word)
        if known is not None:
            return self.word_scores[known]
        if (score := self.seen.get(word)) is None:
            if len(self.seen) >= _REMEMBERED:
                self.seen.clear()
            score = self.seen[word] = self._unknown(word)
        return score

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language, the first in the alphabet of equals, and its probability."""
        words = _WORD.findall((text or "").lower())
        if not self.languages or not any(c.isalpha() for word in words for c in word):
            return UNKNOWN, 0.0
        total = np.zeros(len(self.languages))
        for i in range(0, len(words), 100_000):
            total += np.array([self._word(w) for w in words[i : i + 100_000]]).sum(axis=0)
        odds = np.exp(total - total.max())
        best = int(total.argmax())
        return self.languages[best], float(odds[best] / odds.sum())


def learn(labelled: DataFrame, texts: int = TRAINING_TEXTS) -> Model:
    """A model from about ``texts`` rows of ``labelled``, which has ``doc_id``, ``text`` and ``lang``."""
    sample = sampled(labelled.select("doc_id", "text", "lang").filter("text IS NOT NULL AND lang IS NOT NULL"), texts)
    words = sample.select("lang", F.explode(F.expr(r"split(lower(text), '[^\\p{L}]+')")).alias("word")).filter("word != ''")
    words = saved(words.groupBy("lang", "word").agg(F.count("*").alias("n")))
    lengths = f"flatten(transform(sequence(1, {LONGEST_RUN}), k -> IF(length(word) + 2 < k, array(), " \
              "transform(sequence(1, length(word) + 3 - k), i -> substring(concat('<', word, '>'), i, k)))))"
    runs = words.select("lang", F.explode(F.expr(lengths)).alias("word"), "n").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    languages = sorted(r["lang"] for r in words.select("lang").distinct().collect())

    def repeated(counts: DataFrame) -> dict[str, list[int]]:
        wide = counts.groupBy("word").agg(
            F.sum("n").alias("all"), *(F.sum(F.when(F.col("lang") == name, F.col("n")).otherwise(0)).alias(f"n{i}")
                                       for i, name in enumerate(languages)))
        top = wide.filter("all > 1").orderBy("word").toArrow()
        columns = [top.column(f"n{i}").to_pylist() for i in range(len(languages))]
        return dict(zip(top.column("word").to_pylist(), map(list, zip(*columns, strict=True)), strict=True))

    return Model(languages, repeated(words), repeated(runs)) if languages else Model([], {}, {})


def identified(docs: DataFrame, model: Model) -> DataFrame:
    """Per document: ``doc_id``, ``lang_pred`` and ``score``.

    A text without a letter, or null, is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Iterable[tuple[str, float]] = [shared.value.predict(t) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                ["doc_id", "lang_pred", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, lang_pred string, score double")

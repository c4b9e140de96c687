"""Token sequences for training without padding: documents cut into lengths that are powers of two.

A document of 2048 + 512 + 3 tokens becomes pieces of 2048, 512, 2 and 1: its length in
binary, with as many whole pieces of the greatest length as fit. Each piece is a sequence
of its own, so none crosses documents, and sequences of one length lie together: a batch
drawn from one length has no padding.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paddock.llm import hashing

LONGEST = 2048
#: Ends every document.
END = 1
#: Words whose ids are remembered in a task, each of at most so many characters.
WORDS, WORD_CHARS = 500_000, 64

_WORD = re.compile(r"[^ \t\n\r]+")
#: Latin text, in which every character is already in its composed form and has one lower-case form.
_LATIN = re.compile(r"[\t\n\r\x20-\x7e\xa1-\u024f]*")
#: A long text is taken in stretches of about so many characters that end with a word.
_STRETCH = re.compile(r"(?s).{1,1000000}[^ \t\n\r]*")


class WordIds(dict):
    """Ids of words as little-endian 32-bit integers, tokenised when first asked for.

    For byte-level tokenizers that put all text in lower case, cut it by a pattern and drop white
    space: the ids of a text are those of its words, and a word that occurs again costs one look-up.
    Latin text is cut here by the tokenizer's own pattern, other text only at spaces.
    """

    def __init__(self, model: bytes):
        super().__init__()
        self.tokenizer = Tokenizer.from_buffer(model)
        self.tokenizer.encode_special_tokens = True
        self.cut = regex.compile(json.loads(model)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.letters = hashing.byte_letters()

    def __missing__(self, word: str) -> bytes:
        if _LATIN.fullmatch(word):
            found = [token.id for token in self.tokenizer.model.tokenize("".join(map(self.letters.__getitem__, word.encode())))]
        else:
            found = self.tokenizer.encode(word, add_special_tokens=False).ids
        ids = np.array(found, "<u4").tobytes()
        if len(word) <= WORD_CHARS:
            if len(self) >= WORDS:
                self.clear()
            self[word] = ids
        return ids

    def _words(self, text: str) -> list[str]:
        if _LATIN.fullmatch(text):
            return self.cut(text.lower())
        return [part for word in _WORD.findall(text) for part in (self.cut(word.lower()) if _LATIN.fullmatch(word) else (word,))]

    def of(self, text: str) -> bytes:
        return b"".join(b"".join(map(self.__getitem__, self._words(part.group()))) for part in _STRETCH.finditer(text))


def lengths(tokens: int, longest: int = LONGEST) -> list[int]:
    """The lengths of a document's pieces, longest first; ``longest`` is a power of two."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


@lru_cache(maxsize=1)
def _words(model: bytes) -> WordIds:
    return WordIds(model)


def pieces(docs: DataFrame, tokenizer_path: str, longest: int = LONGEST) -> DataFrame:
    """The sequences of all documents, one row each.

    Columns: ``doc_id``, ``start`` (tokens of the document before it), ``length``, ``ids`` (32-bit
    little-endian), ``doc_tokens`` and ``sequence_id`` (unique). A null text counts as empty: it
    gives one sequence with only the end token.
    """
    if longest & (longest - 1) or longest < 1:
        raise ValueError(f"the greatest length must be a power of two, not {longest}")
    with open(tokenizer_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([END], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, sequence = _words(model.value), TaskContext.get().partitionId() << 36
        for batch in batches:
            rows, held = [], 0
            for place, text in enumerate(batch["text"]):
                ids = words.of(text.as_py() or "") + end
                start = 0
                for length in lengths(len(ids) // 4, longest):
                    rows.append((place, start, length, ids[start * 4 : (start + length) * 4], len(ids) // 4))
                    start += length
                held += len(ids)
                if held > 1 << 25 or place == batch.num_rows - 1:
                    of, *columns = zip(*rows, strict=True)
                    arrays = [batch["doc_id"].take(pa.array(of)), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary(), pa.int64()), strict=True)),
                              pa.array(np.arange(sequence, sequence + len(of)))]
                    yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id"])
                    sequence, rows, held = sequence + len(of), [], 0

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint")


def write(docs: DataFrame, folder: str, tokenizer_path: str, longest: int = LONGEST) -> None:
    """Store the sequences of all documents below ``folder``, a new folder, with one sub-folder per length."""
    found = pieces(docs, tokenizer_path, longest)
    found.hint("rebalance", "length").write.partitionBy("length").option("compression", "zstd").parquet(folder)


def sequences(spark: SparkSession, folder: str, length: int | None = None, id_type: str = "bigint") -> DataFrame:
    """The stored sequences, all or those of one length; ``id_type`` is the type of ``doc_id``."""
    columns = f"doc_id {id_type}, start bigint, ids binary, doc_tokens bigint, sequence_id bigint, length bigint"
    stored = spark.read.schema(columns).parquet(folder)
    return stored if length is None else stored.filter(F.col("length") == length)

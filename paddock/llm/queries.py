"""Each operator over the tables of a folder, with production parameters.

Every function takes the session and a folder of Parquet tables and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import alignment, bpe, importance, languages, leaks, near, packing, quality, repeats, secrets, shards, urls
from paddock.llm.durable import new_folder, saved


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the group of near-identical documents it belongs to."""
    return near.classes(table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page, the longest fitting block or allow rule and its verdict."""
    return urls.filtered(table(spark, folder, "pages"), urls.rule_table(spark, urls.RULES))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its language as learned from four fifths of the labelled documents."""
    docs = table(spark, folder, "documents")
    held_out = F.expr("coalesce(pmod(crc32(CAST(doc_id AS string)), 5) = 0, false)")
    model = languages.learn(docs.filter(F.col("doc_id").isNotNull() & ~held_out))
    return languages.identified(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, what is left without passages that occur elsewhere: sizes, a digest and the text.

    In ``text``, bytes that a removed passage has cut off from their character become U+FFFD.
    """
    return repeats.deduplicated(table(spark, folder, "documents")).selectExpr(
        "doc_id", "n_bytes", "n_bytes - length(kept) AS n_removed", "n_spans", "sha2(kept, 256) AS kept_sha256",
        "make_valid_utf8(CAST(kept AS STRING)) AS text")


def importance_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its weight against texts rated good, and whether it was drawn."""
    return importance.resampled(table(spark, folder, "documents"), table(spark, folder, "labels"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, one row per item found."""
    return leaks.leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the credentials in it, as counts, a digest and a list of spans."""
    docs = table(spark, folder, "documents")
    return secrets.digests(secrets.scanned(docs, secrets.learn(secrets.findings(docs))))


def token_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, digests of its token ids and of the text decoded from them."""
    return bpe.round_trips(table(spark, folder, "documents"), bpe.rank_path())


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its quality measures and whether it passes."""
    return quality.verdicts(table(spark, folder, "documents"))


def training_order(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token sequences in training order, written as shards: where each lies and its digest."""
    target = new_folder(spark, "shards")
    shards.write(table(spark, folder, "documents"), target, bpe.rank_path())
    return shards.sequences(spark, target).selectExpr("slot", "shard", "first_byte", "sha2(ids, 256) AS ids_sha256")


def token_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Per document, how the tokens of two public tokenizers correspond, and how usual its links are in the corpus."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    found = saved(alignment.alignments(
        table(spark, folder, "documents"), f"{tokenizers}/byte_bpe_50k.json", f"{tokenizers}/piece_bpe_32k.model").drop("groups"))
    return alignment.scored(found).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents as training sequences without padding, stored by length: where each piece lies and its checksum."""
    target = new_folder(spark, "sequences")
    packing.write(table(spark, folder, "documents"), target, f"{tokenizers or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    return packing.sequences(spark, target).selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens", "sequence_id", "0L AS offset")

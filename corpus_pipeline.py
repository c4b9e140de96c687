"""From raw documents to token ids: filter, deduplicate, decontaminate, redact, tokenise.

Each stage takes the session, the documents that the stage before kept and the folder of
tables, and returns a DataFrame; all but the last keep the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.llm import bpe, leaks, near, quality, secrets
from paddock.llm.durable import saved


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.kept_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near.one_of_each(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the ``benchmark`` table."""
    return leaks.clean(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mark in place of each credential and ``n_chars`` counted anew."""
    clean = secrets.redacted(docs, secrets.learn(secrets.findings(docs)))
    return clean.selectExpr(*("length(text) AS n_chars" if c == "n_chars" else f"`{c}`" for c in docs.columns))


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Per document its token ids, and whether they decode to the same text."""
    return bpe.encoded(docs, bpe.rank_path())


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_leaks),
    ("secrets", redact_secrets),
    ("token ids", tokenise),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``, each stored before the next begins."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, folder))
    return docs

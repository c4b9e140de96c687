"""Shared storage for intermediate tables, and broadcasts behind a size check."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A side of a join is broadcast only when it is counted and has at most so many rows.
BROADCAST_ROWS = 500_000


def shared_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``, which all executors and the driver share.

    Only a local session without that setting gets a temporary folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir")
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="paddock-")
        spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that no other run uses."""
    return f"{shared_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame) -> DataFrame:
    """The same rows, written once to the shared folder and read from there.

    Cuts the lineage: what is read later does not depend on executors that may be gone.
    The files are removed when the session's JVM ends.
    """
    spark = df.sparkSession
    folder = new_folder(spark, "table")
    df.write.option("compression", "zstd").parquet(folder)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(folder)


def small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``rows`` rows, else as it is.

    Counting runs ``df``: pass a saved table or one that is cheap to derive.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def sampled(docs: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` rows spread over all of ``docs``, the same ones in every run.

    Rows are chosen by a hash of ``doc_id`` and ``text``, so copies of a text are not taken together.
    """
    every = max(1, -(-docs.count() // rows))
    return docs.filter(f"pmod(xxhash64(doc_id, text), {every}) = 0")

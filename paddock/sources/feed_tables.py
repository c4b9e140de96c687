"""Feed sources: where the raw rows of each batch come from.

A feed source answers two questions for the jobs: "the rows of feed F in
batch D" and "the rows of feed F in every batch up to D", each with the
batch date in a ``file_date`` column. Two sources exist:

* :class:`FeedTables` - one table per feed holding every batch, with a
  ``file_date`` column (a landing table written by an upstream copy job).
  Batch filters are pushed into the Parquet scan.
* :class:`paddock.sources.files.DatedFolders` - the raw batch folders
  ``<root>/<yyyy-MM-dd>/<feed file>`` read with the fixed schemas.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import fs
from paddock.sources.feeds import BATCH_COLUMN, FEEDS, check_batch_date


class FeedSource:
    """Interface of a feed source."""

    spark: SparkSession

    def rows(self, feed_name: str, upto: str | None = None) -> DataFrame:  # pragma: no cover - interface
        """Raw rows of every batch up to ``upto`` (all when None), with ``file_date``."""
        raise NotImplementedError

    def batch(self, feed_name: str, file_date: str) -> DataFrame:
        """Raw rows of one batch, with ``file_date``."""
        check_batch_date(file_date)
        return self.rows(feed_name).where(F.col(BATCH_COLUMN) == F.lit(file_date))

    def batch_dates(self, feed_names=None, upto: str | None = None) -> list[str]:
        """Sorted batch dates present in the given feeds (all feeds by default)."""
        dates = {d for of_feed in self.batch_index(feed_names or FEEDS).values() for d in of_feed}
        return sorted(d for d in dates if upto is None or d <= upto)

    def batch_index(self, feed_names: Iterable[str] = FEEDS) -> dict[str, list[str]]:  # pragma: no cover - interface
        """Batch dates present in each of the given feeds: ``{feed: [yyyy-MM-dd, ...]}``."""
        raise NotImplementedError


_INDEX_CACHE: dict[tuple, list[str]] = {}


class FeedTables(FeedSource):
    """Feeds stored as one table per feed (``<folder>/<feed>.<format>``).

    The batch dates of a table are remembered while its modification time is
    unchanged, so repeated jobs over the same tables skip the scan.
    """

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet"):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.fmt = fmt
        self._index: dict[str, list[str]] = {}

    def batch_index(self, feed_names: Iterable[str] = FEEDS) -> dict[str, list[str]]:
        """One small job collects the distinct dates of those feeds whose dates are not known yet."""
        versions = {n: (self.path(n), fs.modified(self.spark, self.path(n))) for n in feed_names if n not in self._index}
        unknown = [n for n, version in versions.items() if version not in _INDEX_CACHE]
        if unknown:
            parts = [self.rows(n).select(F.lit(n).alias("feed"), BATCH_COLUMN).distinct() for n in unknown]
            found = reduce(DataFrame.union, parts).where(F.col(BATCH_COLUMN).isNotNull()).collect()
            for n in unknown:
                _INDEX_CACHE[versions[n]] = sorted(r[BATCH_COLUMN] for r in found if r["feed"] == n)
        self._index |= {n: _INDEX_CACHE[version] for n, version in versions.items()}
        return {n: self._index[n] for n in feed_names}

    def path(self, feed_name: str) -> str:
        return f"{self.folder}/{feed_name}.{self.fmt}"

    def rows(self, feed_name: str, upto: str | None = None) -> DataFrame:
        feed = FEEDS[feed_name]
        df = self.spark.read.schema(feed.with_batch_schema()).format(self.fmt).load(self.path(feed_name))
        if upto is not None:
            df = df.where(F.col(BATCH_COLUMN) <= F.lit(check_batch_date(upto)))
        return df

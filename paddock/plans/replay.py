"""Single-pass replay: the warehouse state after loading batches in date order.

Loading batches one by one (validate, then upsert or replace) is the weekly
job. Rebuilding years of batches that way costs one write per table per
batch. Because validation is per batch and an upsert replaces a key wholly
and deletes nothing, the state after any run of batches has a closed form:

* a snapshot table holds the validated rows of the latest batch that had
  rows for its feed;
* a fact table holds, per key, the validated row of the latest batch that
  sent the key;
* race_results holds, per (race, driver name), the latest batch's row built
  with that batch's snapshots;
* calculated_race_results keeps first-seen names and last-seen scores;
* standings of a season rest on the race_results rows of the batch that touched it last.

:class:`Replay` builds every table of that state as one lazy DataFrame over
all batches, keyed by the batch date, so Catalyst plans each report as one
job (a handful of shuffles) instead of a loop of writes. The incremental
jobs must leave exactly these tables; the tests hold both paths to that.
"""

from __future__ import annotations

import bisect
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.operators.cleaning import Cleaned
from paddock.operators.latest import replay_upserts
from paddock.plans import reports
from paddock.plans import tables as T
from paddock.plans.ingest import to_processed, validate
from paddock.sources.feed_tables import FeedSource
from paddock.sources.feeds import BATCH_COLUMN, FEEDS, SNAPSHOT_FEEDS

BATCH = "batch"

#: Feeds whose validated rows are few per race and driver. They are brought together by these,
#: so that the replay and a summary per race and driver share one shuffle.
BY_CAR = ("lap_times", "pit_stops")


class Replay:
    """Lazy tables of the state after every batch up to ``upto`` is loaded."""

    def __init__(self, source: FeedSource, upto: str | None = None, clock: datetime | Column | None = None):
        self.source = source
        self.spark = source.spark
        self.upto = upto
        self.clock = clock
        self._cleaned: dict[tuple, Cleaned] = {}

    @cached_property
    def index(self) -> dict[str, list[str]]:
        """Batch dates of the snapshot feeds and of results, up to ``upto`` (metadata: one entry per batch)."""
        names = [*(f.name for f in SNAPSHOT_FEEDS), "results"]
        return {
            name: [d for d in dates if self.upto is None or d <= self.upto]
            for name, dates in self.source.batch_index(names).items()
        }

    # -- validated feeds ---------------------------------------------------
    def raw(self, feed_name: str, dates: tuple[str, ...] | None = None) -> DataFrame:
        """Raw rows up to ``upto``; restricted to ``dates`` when given (pushed into the scan)."""
        rows = self.source.rows(feed_name, self.upto)
        if dates is not None:
            rows = rows.where(F.col(BATCH_COLUMN).isin(list(dates))) if dates else rows.where(F.lit(False))
        return rows

    def cleaned(self, feed_name: str, dates: tuple[str, ...] | None = None) -> Cleaned:
        key = (feed_name, dates)
        if key not in self._cleaned:
            self._cleaned[key] = validate(FEEDS[feed_name], self.raw(feed_name, dates))
        return self._cleaned[key]

    def loaded(self, feed_name: str, dates: tuple[str, ...] | None = None) -> DataFrame:
        """Processed rows each batch wrote (one row per batch and key)."""
        return to_processed(feed_name, self.cleaned(feed_name, dates).kept, self.clock)

    # -- processed layer -------------------------------------------------
    def snapshot(self, feed_name: str) -> DataFrame:
        """A snapshot table: the latest batch that had rows for the feed replaces it."""
        dates = self.index.get(feed_name, [])
        return self.loaded(feed_name, tuple(dates[-1:]))

    def fact(self, feed_name: str) -> DataFrame:
        """A fact table: per key, the row of the latest batch that sent it."""
        rows = self.loaded(feed_name)
        if feed_name in BY_CAR:
            rows = rows.repartition("race_id", "driver_id")
        return replay_upserts(rows, T.TABLE_OF_FEED[feed_name].key)

    def table(self, name: str) -> DataFrame:
        if name in ("circuits", "races", "constructors", "drivers"):
            return self.snapshot(name)
        if name in ("results", "pit_stops", "lap_times", "qualifying"):
            return self.fact(name)
        return getattr(self, name)

    # -- snapshots as of each results batch -------------------------------
    def snapshot_for_batches(self, feed_name: str) -> DataFrame:
        """Snapshot rows tagged (column ``batch``) with each results batch they served.

        A results batch uses the snapshot loaded by the latest batch at or
        before it that had rows for the feed. The pairing is worked out from
        the batch index on the driver and applied as a literal map, so no
        join or window is needed; usually each batch serves only itself.
        """
        dim_dates = self.index.get(feed_name, [])
        served: dict[str, list[str]] = {}
        for batch in self.index.get("results", []):
            pos = bisect.bisect_right(dim_dates, batch)
            if pos:
                served.setdefault(dim_dates[pos - 1], []).append(batch)
        rows = self.loaded(feed_name, tuple(sorted(served)))
        if all(batches == [d] for d, batches in served.items()):
            return rows.withColumn(BATCH, F.col(BATCH_COLUMN))
        pairs = F.create_map(
            *[x for d, batches in sorted(served.items()) for x in (F.lit(d), F.array(*map(F.lit, batches)))]
        )
        return rows.withColumn(BATCH, F.explode(F.element_at(pairs, F.col(BATCH_COLUMN))))

    def results_by_batch(self) -> DataFrame:
        return self.loaded("results").withColumn(BATCH, F.col(BATCH_COLUMN))

    # -- presentation layer ------------------------------------------------
    @cached_property
    def widened(self) -> DataFrame:
        dims = {name: self.snapshot_for_batches(name) for name in (f.name for f in SNAPSHOT_FEEDS)}
        return reports.widen_results(
            self.results_by_batch(),
            dims["races"],
            dims["circuits"],
            dims["drivers"],
            dims["constructors"],
            by=[BATCH],
        )

    @cached_property
    def race_results(self) -> DataFrame:
        return reports.race_results_replayed(self.widened, self.clock)

    @cached_property
    def season_rows(self) -> DataFrame:
        return reports.rows_of_last_touch(self.widened)

    @cached_property
    def driver_standings(self) -> DataFrame:
        return reports.driver_standings(self.season_rows)

    @cached_property
    def constructor_standings(self) -> DataFrame:
        return reports.constructor_standings(self.season_rows)

    @cached_property
    def scored(self) -> DataFrame:
        """Rows each batch offered to the scoring merge, with ``file_date``."""
        return reports.scored_results(
            self.results_by_batch(),
            self.snapshot_for_batches("races"),
            self.snapshot_for_batches("drivers"),
            self.snapshot_for_batches("constructors"),
            by=[BATCH],
        )

    @cached_property
    def calculated_race_results(self) -> DataFrame:
        return reports.calculated_replayed(self.scored, self.clock)

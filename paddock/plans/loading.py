"""The weekly batch jobs: ingest a dated batch, refresh the reports, report counts.

``load_batch(warehouse, source, file_date)`` is the scheduled entry point:
if the batch exists it ingests the four snapshot feeds (replacing their
tables) and the four fact feeds (upserting by key), then refreshes
race_results, both standings and the top-ten scoring table, and returns the
row count of every stored table. Every step is safe to re-run: re-running
the latest batch after a stop, at any point, leaves the same tables as one
clean run: each table switches to its new rows at once (:mod:`paddock.operators.storage`).

``seed`` writes the state after a run of batches in one pass (a backfill via
:class:`paddock.plans.replay.Replay`) instead of replaying them one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.operators.cleaning import Cleaned, rejected_results
from paddock.operators.parallel import side_by_side
from paddock.operators.storage import Warehouse
from paddock.plans import reports
from paddock.plans import tables as T
from paddock.plans.ingest import to_processed, validate
from paddock.plans.replay import Replay
from paddock.sources.feed_tables import FeedSource
from paddock.sources.feeds import ALL_FEEDS, BATCH_COLUMN, FEEDS, SNAPSHOT, SNAPSHOT_FEEDS, check_batch_date

Step = Callable[[str], None]

#: Feeds whose tables the reports are made from.
REPORTED_FEEDS = (*(feed.name for feed in SNAPSHOT_FEEDS), "results")


def _notify(on_step: Step | None, step: str) -> None:
    if on_step is not None:
        on_step(step)


def ingest_feed(
    warehouse: Warehouse,
    source: FeedSource,
    feed_name: str,
    file_date: str,
    clock: datetime | Column | None = None,
    on_step: Step | None = None,
) -> bool:
    """Ingest one feed of one batch; returns False when the batch has no rows."""
    check_batch_date(file_date)
    return ingest_rows(warehouse, feed_name, source.batch(feed_name, file_date), clock, on_step)


def quarantined(feed_name: str, rows: DataFrame, cleaned: Cleaned) -> DataFrame:
    """The rows of a feed that validation set aside, with their batch and reason."""
    rejected = rejected_results(rows, cleaned) if feed_name == "results" else cleaned.rejected_rows(rows)
    return rejected.select(
        F.lit(feed_name).alias("table_name"),
        "reason",
        F.to_json(F.struct(*FEEDS[feed_name].columns)).alias("record"),
        F.col(BATCH_COLUMN),
    )


def quarantine_history(warehouse: Warehouse, replay: Replay, feed_names: list[str], *more: DataFrame) -> None:
    """Store the rows set aside in every batch of a backfill, and ``more`` rows of the quarantine table."""
    parts = [quarantined(name, replay.raw(name), replay.cleaned(name)) for name in feed_names]
    parts += more
    warehouse.overwrite(reduce(DataFrame.unionByName, parts), T.QUARANTINE)


def store_quarantined(warehouse: Warehouse, rows: DataFrame, table_name: str, file_date: str) -> None:
    """Replace a batch's entries in the quarantine table; a batch that is now clean leaves none."""
    none = rows.isEmpty()
    with warehouse.turn:  # all feeds of a batch have entries in this table
        if none:
            warehouse.remove_partition(T.QUARANTINE, table_name, file_date)
        else:
            warehouse.replace_partitions(rows, T.QUARANTINE)


def ingest_rows(
    warehouse: Warehouse,
    feed_name: str,
    rows: DataFrame,
    clock: datetime | Column | None = None,
    on_step: Step | None = None,
) -> bool:
    """Ingest the raw rows of one batch of a feed; returns False when there are none.

    Rows are validated (NULL or conflicting keys set aside into the
    quarantine table with their reason), renamed and stamped. A snapshot
    feed replaces its table; a fact feed is upserted by key, rewriting only
    the race partitions it touches.
    """
    feed = FEEDS[feed_name]
    spec = T.TABLE_OF_FEED[feed_name]
    first = rows.select(BATCH_COLUMN).first()
    if first is None:
        return False
    cleaned = validate(feed, rows)
    store_quarantined(warehouse, quarantined(feed_name, rows, cleaned), feed_name, first[0])
    processed = to_processed(feed_name, cleaned.kept, clock)
    if feed.kind == SNAPSHOT:
        warehouse.overwrite(processed, spec, on_step)
    else:
        # Validation leaves one row per key, so the upsert's own key check is skipped.
        warehouse.upsert(processed, spec, on_step=on_step, check_keys=False, touched=touched_races(rows))
    _notify(on_step, f"ingested:{feed_name}")
    return True


def touched_races(rows: DataFrame) -> DataFrame:
    """Ids of the races in a batch's raw rows of a fact feed."""
    return rows.select(F.col("raceId").alias("race_id")).where("race_id IS NOT NULL").distinct()


def _batch_results(warehouse: Warehouse, file_date: str, races: Sequence[int] | DataFrame | None) -> DataFrame:
    """Stored results last written by a batch; with its ``races`` known, only their partitions are read."""
    return warehouse.read(T.RESULTS, races).where(F.col(BATCH_COLUMN) == F.lit(file_date))


def refresh_race_results(
    warehouse: Warehouse, file_date: str, clock=None, on_step: Step | None = None, races: Sequence[int] | DataFrame | None = None
) -> None:
    """Widen the batch's results with current dimensions and upsert race_results.

    Results without a driver name go to the quarantine table.
    """
    results = _batch_results(warehouse, file_date, races)
    widened = reports.widen_results(
        results,
        warehouse.read(T.RACES),
        warehouse.read(T.CIRCUITS),
        warehouse.read(T.DRIVERS),
        warehouse.read(T.CONSTRUCTORS),
    )
    store_quarantined(warehouse, reports.unnamed_results(widened), T.RACE_RESULTS.name, file_date)
    warehouse.upsert(reports.race_results_batch(widened, clock), T.RACE_RESULTS, on_step=on_step, check_keys=False, touched=races)
    _notify(on_step, "refreshed:race_results")


def refresh_standings(
    warehouse: Warehouse, file_date: str, on_step: Step | None = None, races: Sequence[int] | DataFrame | None = None
) -> None:
    """Recompute every season the batch touched and replace those seasons.

    With the batch's ``races`` known, its seasons are looked up in their partitions only. The
    seasons are then given as values, so that the scan skips files of other seasons.
    """
    race_results = warehouse.read(T.RACE_RESULTS)
    batch = race_results if races is None else warehouse.read(T.RACE_RESULTS, races)
    seasons = [r[0] for r in reports.touched_seasons(batch, file_date).collect()]
    season = F.col("race_year")
    touched = season.isin([s for s in seasons if s is not None])
    affected = race_results.where(touched | season.isNull() if None in seasons else touched)

    def refresh(standings: Callable[[DataFrame], DataFrame], spec: T.TableSpec) -> None:
        warehouse.replace_partitions(standings(affected), spec)
        _notify(on_step, f"refreshed:{spec.name}")

    side_by_side(warehouse.spark, [
        partial(refresh, reports.driver_standings, T.DRIVER_STANDINGS),
        partial(refresh, reports.constructor_standings, T.CONSTRUCTOR_STANDINGS),
    ])


def refresh_calculated(
    warehouse: Warehouse, file_date: str, clock=None, on_step: Step | None = None, races: Sequence[int] | DataFrame | None = None
) -> None:
    """Score the batch's top-ten finishes and merge only the scores."""
    results = _batch_results(warehouse, file_date, races)
    scored = reports.scored_results(
        results, warehouse.read(T.RACES), warehouse.read(T.DRIVERS), warehouse.read(T.CONSTRUCTORS)
    ).drop(BATCH_COLUMN)
    warehouse.upsert_columns(
        scored, T.CALCULATED_RACE_RESULTS, update=reports.SCORE_COLUMNS, clock=clock, on_step=on_step
    )
    _notify(on_step, "refreshed:calculated_race_results")


def load_batch(
    warehouse: Warehouse,
    source: FeedSource,
    file_date: str,
    clock: datetime | Column | None = None,
    on_step: Step | None = None,
) -> DataFrame:
    """Weekly entry point: ingest batch ``file_date`` if it exists, refresh reports.

    Returns ``table_name, rows`` for the twelve stored tables. A batch that
    does not exist writes nothing.
    """
    warehouse.create_layers()
    apply_batch(warehouse, source, file_date, clock, on_step)
    return warehouse.row_counts(T.STORED_TABLES)


def apply_batch(
    warehouse: Warehouse,
    source: FeedSource,
    file_date: str,
    clock: datetime | Column | None = None,
    on_step: Step | None = None,
) -> None:
    """Ingest batch ``file_date`` if it exists and refresh the reports, without counting the tables.

    The reports start as soon as the feeds that they read are stored; the other feeds are loaded meanwhile.
    """
    check_batch_date(file_date)
    if file_date not in source.batch_dates():
        return
    ingest = {feed.name: partial(ingest_feed, warehouse, source, feed.name, file_date, clock, on_step) for feed in ALL_FEEDS}

    def results_and_reports() -> None:
        side_by_side(warehouse.spark, [ingest[name] for name in REPORTED_FEEDS])
        refresh_reports(warehouse, file_date, clock, on_step, touched_races(source.batch("results", file_date)))

    with warehouse.loading(file_date):
        side_by_side(warehouse.spark, [results_and_reports, *(job for name, job in ingest.items() if name not in REPORTED_FEEDS)])


def refresh_reports(
    warehouse: Warehouse, file_date: str, clock=None, on_step: Step | None = None, races: Sequence[int] | DataFrame | None = None
) -> None:
    """Refresh race_results and then the touched seasons' standings; at the same time, the scores."""

    def results_and_standings() -> None:
        refresh_race_results(warehouse, file_date, clock, on_step, races)
        refresh_standings(warehouse, file_date, on_step, races)

    side_by_side(warehouse.spark, [results_and_standings, partial(refresh_calculated, warehouse, file_date, clock, on_step, races)])


def rebuild_all_batches(
    warehouse: Warehouse, source: FeedSource, clock: datetime | Column | None = None
) -> DataFrame:
    """Empty the processed and presentation layers, then load every batch oldest first."""
    warehouse.create_layers()
    reset_layers(warehouse)
    for file_date in source.batch_dates():
        apply_batch(warehouse, source, file_date, clock)
    return warehouse.row_counts(T.STORED_TABLES)


def seed(
    warehouse: Warehouse, source: FeedSource, upto: str, clock: datetime | Column | None = None, specs: Sequence[T.TableSpec] = T.STORED_TABLES
) -> None:
    """Write the state after every batch up to ``upto`` in one pass per table (a backfill)."""
    replay = Replay(source, upto=upto, clock=clock)
    warehouse.create_layers()

    def backfill(spec: T.TableSpec) -> None:
        warehouse.overwrite(replay.table(spec.name), spec)

    def set_aside() -> None:
        quarantine_history(warehouse, replay, [feed.name for feed in ALL_FEEDS], reports.unnamed_results(replay.widened))

    jobs = [partial(backfill, spec) for spec in specs]
    if T.RACE_RESULTS in specs:
        jobs.append(set_aside)
    with warehouse.loading(upto):
        side_by_side(warehouse.spark, jobs)


def previous_batch(source: FeedSource, file_date: str) -> str | None:
    earlier = [d for d in source.batch_dates() if d < file_date]
    return earlier[-1] if earlier else None


def changed_rows(warehouse: Warehouse, expected: dict[str, DataFrame]) -> DataFrame:
    """Per stored table: its rows, and those that differ from the ``expected`` ones of its name, audit stamps ignored."""
    parts = []
    for spec in T.STORED_TABLES:
        cols = [c for c in spec.columns if c not in T.AUDIT_COLUMNS]
        stored = warehouse.read(spec).select(*cols, F.lit(1).alias("_here"), F.lit(0).alias("_there"))
        both = stored.unionByName(expected[spec.name].select(*cols, F.lit(0).alias("_here"), F.lit(1).alias("_there")))
        copies = both.groupBy(*cols).agg(F.sum("_here").alias("_here"), F.sum("_there").alias("_there"))
        parts.append(copies.agg(
            F.coalesce(F.sum("_here"), F.lit(0)).alias("rows"),
            F.coalesce(F.sum(F.abs(F.col("_here") - F.col("_there"))), F.lit(0)).alias("changed_rows"),
        ).select(F.lit(spec.name).alias("table_name"), "rows", "changed_rows"))
    return reduce(DataFrame.unionByName, parts)


def reset_layers(warehouse: Warehouse) -> DataFrame:
    """Delete every table of the processed and presentation layers, half-written and unknown ones too.

    Returns ``layer, table_name, rows_removed`` for each known table that was there. The
    layers themselves and the raw feeds stay.
    """
    removed = []
    for layer in (T.PROCESSED, T.PRESENTATION):
        for name in warehouse.tables(layer):
            spec = T.TABLES.get(name)
            if spec in T.STORED_TABLES and warehouse.exists(spec):
                removed.append((layer, name, warehouse.read(spec).count()))
            warehouse.drop(layer, name)
    return warehouse.spark.createDataFrame(removed, "layer string, table_name string, rows_removed bigint")


def roll_back_batches(warehouse: Warehouse, file_date: str) -> DataFrame:
    """Take back every batch dated ``file_date`` or later.

    All tables hold again what they held before the first of them, audit stamps included, and the
    batches can be loaded anew. Returns ``table_name, rows_before, rows_after``.
    """
    check_batch_date(file_date)
    before = {r["table_name"]: r["rows"] for r in warehouse.row_counts(T.STORED_TABLES).collect()}
    for spec in (*T.STORED_TABLES, T.QUARANTINE):
        warehouse.roll_back(spec, file_date)
    rows = warehouse.spark.createDataFrame(list(before.items()), "table_name string, rows_before bigint")
    return rows.join(warehouse.row_counts(T.STORED_TABLES).withColumnRenamed("rows", "rows_after"), "table_name")


def resume_batch_load(
    warehouse: Warehouse, source: FeedSource, file_date: str, clock: datetime | Column | None = None
) -> DataFrame:
    """Run a batch again after a stop.

    Every table holds either all or none of the stopped run's rows, and loading the latest
    batch again gives the same rows, so the load simply runs again.
    """
    return load_batch(warehouse, source, file_date, clock)

"""Stored tables on plain Parquet: layers, replace, upsert, views and roll-back.

A :class:`Warehouse` keeps each table under ``<root>/<layer>/<table>``, split into
sub-folders by the table's partition column, and makes it known to SQL as the view
``<layer database>.<table>``. A partition column with very many values has them dealt to a fixed number
of folders (``blocks``), so that the number of files grows with the data and not with the values. Jobs read tables by path with the declared schema, so types and
column order never depend on what the files infer.

Writes
------
* :meth:`Warehouse.overwrite` replaces a table whole (snapshot tables).
* :meth:`Warehouse.replace_partitions` replaces only the partitions present
  in the new rows; season standings use it.
* :meth:`Warehouse.upsert` matches rows by key: matched rows are replaced
  wholly, new rows inserted, others kept, nothing deleted. Only the
  partitions the new rows touch are read and rewritten. The key must
  contain the partition column, so a row never moves between partitions.
* :meth:`Warehouse.upsert_columns` updates only listed columns of matched
  rows and stamps ``updated_date``; new rows get ``created_date``. It writes
  the offered keys only; readers put them in the place of the older rows.

Each row is written once, to a folder of its own write. A new version of the table then
becomes current by one rename (:mod:`paddock.operators.versions`): a stop at any point leaves
all old or all new rows, and there is nothing to repair. One writer per table is assumed;
a second one gets an error. Older versions stay, so that a load can be taken back.
"""

from __future__ import annotations

import hashlib
import threading
import uuid
from collections.abc import Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from paddock.functions.columns import audit_time
from paddock.operators import fs
from paddock.operators.latest import last_by
from paddock.operators.versions import KEYS, NULL_PARTITION, PARTITIONS, TABLE, VALUES, WRITE, Log, Version, Write, live_rows

LAYERS = ("raw", "processed", "presentation")
#: Changes by key or by value are folded into the table once there are so many of them.
MOST_CHANGES = 12


class DuplicateKeyError(ValueError):
    """Rows offered to an upsert share a key; nothing was written."""


class Warehouse:
    """The raw, processed and presentation layers of one storage root.

    ``databases`` names the catalog databases of the layers. Without ``sql_names``, tables are
    known to SQL only once :meth:`create_views` is called for them, which spares every write a listing of files.
    """

    def __init__(self, spark: SparkSession, root: str, databases: dict[str, str] | None = None, sql_names: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        if databases is None:
            tag = hashlib.sha1(self.root.encode()).hexdigest()[:8]
            databases = {layer: f"{layer}_{tag}" for layer in LAYERS}
        self.databases = dict(databases)
        self._sql_names = sql_names
        self._named: set[str] = set()
        self._deferred: dict[str, object] | None = None
        self._batch: str | None = None
        self._own: dict[str, list[str]] = {}  # folders that this object has written, by table path
        #: Held by jobs that run at the same time while they write a table that they share.
        self.turn = threading.RLock()

    @contextmanager
    def loading(self, batch: str):
        """Mark versions written in the block as made by ``batch``, and renew the SQL views once at its end."""
        outer = self._deferred is None
        before, self._batch = self._batch, batch
        if outer:
            self._deferred = {}
        try:
            yield self
        finally:
            self._batch = before
            if outer:
                waiting, self._deferred = self._deferred, None
                for spec in waiting.values():
                    self.register(spec)

    # -- layout -------------------------------------------------------------
    def table_path(self, spec) -> str:
        return f"{self.root}/{spec.layer}/{spec.name}"

    def qualified(self, spec) -> str:
        return f"`{self.databases[spec.layer]}`.`{spec.name}`"

    def log(self, spec) -> Log:
        return Log(self.spark, self.table_path(spec))

    def exists(self, spec) -> bool:
        return self.log(spec).current().exists

    def create_layers(self) -> None:
        """Create the three layer databases if missing."""
        for layer in LAYERS:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{self.databases[layer]}` LOCATION '{self.root}/{layer}'"
            )

    # -- reads -------------------------------------------------------------
    def read(self, spec, among: Sequence | DataFrame | None = None) -> DataFrame:
        """The table with its declared schema and column order (empty if never written).

        ``among`` limits it to these values of its partition column (a list, or rows of one column); only
        their folders are looked at.
        """
        version = self.log(spec).current()
        path = self.table_path(spec)
        folders = [f"{path}/{WRITE}={w.name}" for w in version.writes if w.rows]
        values = wanted = None
        if among is not None:
            (part,) = spec.folder_columns
            if spec.blocks:
                values = self._values(among, spec)
                among = [r[0] for r in values.select(_block("_among", spec)).distinct().collect()]
            elif isinstance(among, DataFrame):
                among = [r[0] for r in among.distinct().collect()]
            names = {NULL_PARTITION if value is None else str(value) for value in among}
            folders = [f"{path}/{WRITE}={w.name}" for w in version.writes if w.rows and names & set(w.partitions)]
            wanted = F.col(part).isin([value for value in among if value is not None])
            wanted = wanted | F.col(part).isNull() if None in among else wanted
        if not folders:
            return self.spark.createDataFrame([], spec.schema)
        schema = f"{spec.ddl_columns()}, {WRITE} STRING"
        files = self.spark.read.schema(schema).option("basePath", path).parquet(*folders)
        if wanted is not None:
            files = files.where(wanted)  # on a folder name, so that other folders are not read
        rows = self.spark.sql(live_rows(version, "{files}", spec.key), files=files)
        if values is None:
            return rows
        return rows.join(F.broadcast(values), F.col(*spec.partition_columns).eqNullSafe(F.col("_among")), "left_semi")

    def _values(self, among: Sequence | DataFrame, spec) -> DataFrame:
        """Values of the partition column as rows, each once."""
        kind = spec.schema[spec.partition_columns[0]].dataType
        if not isinstance(among, DataFrame):
            among = self.spark.createDataFrame([(value,) for value in among], StructType([StructField("_among", kind)]))
        return among.select(F.col(f"`{among.columns[0]}`").cast(kind).alias("_among")).distinct()

    def count(self, spec) -> DataFrame:
        """One row: table_name, rows."""
        return self.read(spec).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(spec.name).alias("table_name"), F.col("rows").cast("bigint")
        )

    def row_counts(self, specs: Sequence) -> DataFrame:
        parts = [self.count(spec) for spec in specs]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    # -- catalog -------------------------------------------------------------
    def register(self, spec) -> None:
        """Make the table's current version known to SQL as a view of its layer's database.

        The view finds its files anew in every query, also through views that are built on it.
        """
        if not self._sql_names and spec.name not in self._named:
            return
        if self._deferred is not None:
            self._deferred[spec.name] = spec
            return
        self.create_layers()
        version = self.log(spec).current()
        if any(w.rows for w in version.writes):
            rows = live_rows(version, f"parquet.`{self.table_path(spec)}`", spec.key)
        else:
            rows = f"SELECT {', '.join(f'CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`' for f in spec.schema)} WHERE false"
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(spec)} AS {rows}")

    def name_in_sql(self, spec) -> str:
        """Make the table known to SQL from now on; returns its name."""
        self._named.add(spec.name)
        self.register(spec)
        return self.qualified(spec)

    def create_views(self, specs: Sequence) -> None:
        """Make tables known to the session's SQL by their plain names; later writes show in them."""
        for spec in specs:
            self.name_in_sql(spec)
            self.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{spec.name}` AS SELECT * FROM {self.qualified(spec)}")

    def describe(self, spec) -> DataFrame:
        """Columns of the stored table: name, place, type and whether it splits storage."""
        columns = self.log(spec).current().columns
        rows = [(spec.name, name, i, kind, splits) for i, (name, kind, splits) in enumerate(columns, 1)]
        return self.spark.createDataFrame(
            rows, "table_name string, column_name string, ordinal int, data_type string, is_partition boolean"
        )

    # -- taking tables away ----------------------------------------------------
    def tables(self, layer: str) -> list[str]:
        """Names of everything kept in a layer, also of tables whose first write was stopped."""
        return [name for name in fs.list_dirs(self.spark, f"{self.root}/{layer}") if self._kept(layer, name)]

    def _kept(self, layer: str, name: str) -> bool:
        path = f"{self.root}/{layer}/{name}"
        version = Log(self.spark, path).current()
        return version.exists or (not version.number and bool(fs.list_dirs(self.spark, path) or fs.list_files(self.spark, path)))

    def drop(self, layer: str, name: str) -> None:
        """Take a table away: its rows, its SQL view and the files that this object has written.

        Files of earlier runs are no longer read; deleting them is left to the storage's own clean-up.
        """
        path = f"{self.root}/{layer}/{name}"
        log = Log(self.spark, path)
        log.switch(log.current(), Version())
        self.spark.sql(f"DROP VIEW IF EXISTS `{self.databases[layer]}`.`{name}`")
        for folder in self._own.pop(path, []):
            fs.remove_own(self.spark, folder)

    def roll_back(self, spec, batch: str) -> None:
        """Return the table to its state before the first version that ``batch`` or a later one made."""
        log = self.log(spec)
        current = log.current()
        if not current.exists or (current.batch or "") < batch:
            return
        earlier = next((v for v in log.newest_first() if (v.batch or "") < batch), Version())
        log.switch(current, earlier if earlier.exists else replace(current, writes=(), batch=None))
        self.register(spec)

    # -- writes -------------------------------------------------------------
    def _conform(self, df: DataFrame, spec) -> DataFrame:
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])

    def _write(self, df: DataFrame, spec, replaces: str, on_step=None) -> None:
        """Store rows in a folder of their own, then switch the table to a version with them."""
        log = self.log(spec)
        current = log.current()
        parts = spec.folder_columns
        name = f"w{current.number + 1:09d}-{uuid.uuid4().hex[:8]}"
        folder = f"{self.table_path(spec)}/{WRITE}={name}"
        self._own.setdefault(self.table_path(spec), []).append(folder)
        rows = self._conform(df, spec)
        if spec.blocks:
            (value,) = spec.partition_columns
            placed = rows.withColumn(*parts, _block(value, spec)).hint("rebalance", *parts)
            placed.sortWithinPartitions(*parts, value).write.partitionBy(*parts).parquet(folder)
            replaces = VALUES if replaces == PARTITIONS else replaces
        elif parts:
            # One task per partition value where it fits; adaptive execution
            # splits a hot partition (a race holding a tenth of the laps)
            # across tasks and merges small ones, so files stay few and even.
            rows.hint("rebalance", *parts).write.partitionBy(*parts).parquet(folder)
        else:
            rows.write.parquet(folder)
        partitions = tuple(self._partitions(folder, len(parts))) if parts else ()
        _notify(on_step, f"staged:{spec.name}")
        write = Write(name, replaces, partitions, rows=bool(partitions) or not parts)
        self._switch(spec, log, current, write)
        _notify(on_step, f"applied:{spec.name}")

    def _switch(self, spec, log: Log, current: Version, write: Write) -> None:
        columns = tuple((f.name, f.dataType.simpleString(), f.name in spec.partition_columns) for f in spec.schema)
        log.switch(current, Version(batch=self._batch, columns=columns, writes=current.with_write(write), exists=True))
        self.register(spec)

    def _partitions(self, folder: str, levels: int) -> list[str]:
        """The partitions of a write, named by its sub-folders."""
        found = []
        for name in fs.list_dirs(self.spark, folder):
            if "=" in name:
                value = unquote(name.split("=", 1)[1])
                below = self._partitions(f"{folder}/{name}", levels - 1) if levels > 1 else None
                found += [value] if below is None else [f"{value}/{b}" for b in below]
        return found

    def overwrite(self, df: DataFrame, spec, on_step=None) -> None:
        """Replace the whole table; partitions missing from ``df`` disappear."""
        self._write(df, spec, TABLE, on_step)

    def replace_partitions(self, df: DataFrame, spec, on_step=None) -> None:
        """Replace only the partitions present in ``df``; first write creates the table."""
        if spec.blocks:
            self._fold(spec, VALUES)
        self._write(df, spec, PARTITIONS if self.exists(spec) else TABLE, on_step)

    def remove_partition(self, spec, *values: str) -> None:
        """Take the rows of one partition away."""
        if spec.blocks:
            raise ValueError(f"{spec.name} has no folder for each {spec.partition_by}")
        log = self.log(spec)
        current = log.current()
        partition = "/".join(values)
        if any(partition in w.partitions and w.rows for w in current.writes):
            self._switch(spec, log, current, Write(f"w{current.number + 1:09d}", PARTITIONS, (partition,), rows=False))

    @staticmethod
    def _check_unique(source: DataFrame, key: Sequence[str]) -> None:
        dupes = source.groupBy(*key).count().where(F.col("count") > 1).limit(1).collect()
        if dupes:
            raise DuplicateKeyError(f"rows offered to the upsert share a key, e.g. {dupes[0].asDict()}")

    def upsert(
        self, source: DataFrame, spec, on_step=None, check_keys: bool = True, touched: Sequence | DataFrame | None = None
    ) -> None:
        """Replace matched rows wholly, insert new ones, keep the rest.

        Creates the table on first load. Otherwise only the partitions that the new rows
        touch are read and rewritten. ``touched`` lists values of the partition column that
        cover all new rows, if they are known; else they are looked up among the new rows.
        """
        key = list(spec.key)
        parts = spec.partition_columns
        if not set(parts) <= set(key):
            raise ValueError(f"upsert key {key} of {spec.name} must contain its partition columns {parts}")
        source = self._conform(source, spec)
        if check_keys:
            self._check_unique(source, key)
        if not self.exists(spec):
            self.overwrite(source, spec, on_step)
            return
        if not parts:
            self._change(source, spec, on_step)
            return
        if len(parts) > 1:
            raise ValueError(f"{spec.name} is split by {parts}; an upsert needs one partition column")
        if touched is None:
            touched = source.select(*parts)
        if spec.blocks:
            self._fold(spec, VALUES)
        target = self.read(spec, touched)
        both = target.withColumn("_new", F.lit(0)).unionByName(source.withColumn("_new", F.lit(1)))
        self._write(last_by(both, key, [F.col("_new")]), spec, PARTITIONS, on_step)

    def _change(self, rows: DataFrame, spec, on_step=None) -> None:
        """Put rows in the place of those with the same key, as a small write that readers fold in."""
        self._fold(spec, KEYS)
        self._write(rows, spec, KEYS, on_step)

    def _fold(self, spec, replaces: str) -> None:
        """Write the table anew once it has many changes, so that readers have few to put in place."""
        if sum(w.replaces == replaces for w in self.log(spec).current().writes) >= MOST_CHANGES:
            self.overwrite(self.read(spec), spec)

    def upsert_columns(
        self,
        source: DataFrame,
        spec,
        update: Sequence[str],
        clock: datetime | Column | None = None,
        on_step=None,
    ) -> None:
        """Merge that updates only ``update`` columns of matched rows.

        A match also sets ``updated_date`` to the load time, even when nothing
        changed; other columns and ``created_date`` keep their first values.
        A new key is inserted with ``created_date`` = load time and a NULL
        ``updated_date``. Only the offered keys are written.
        """
        key = list(spec.key)
        now = audit_time(clock)
        offered = [c for c in spec.columns if c not in ("created_date", "updated_date")]
        src = source.select(*offered)
        self._check_unique(src, key)
        stored = self.read(spec).withColumn("_stored", F.lit(True))
        joined = src.alias("s").join(stored.alias("t"), key, "left")
        matched = F.col("_stored").isNotNull()
        out = []
        for c in spec.columns:
            if c in key:
                out.append(F.col(c))
            elif c == "created_date":
                out.append(F.when(matched, F.col("t.created_date")).otherwise(now).alias(c))
            elif c == "updated_date":
                out.append(F.when(matched, now).alias(c))
            elif c in update:
                out.append(F.col(f"s.{c}"))
            else:
                out.append(F.when(matched, F.col(f"t.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
        merged = joined.select(*out)
        if self.exists(spec):
            self._change(merged, spec, on_step)
        else:
            self.overwrite(merged, spec, on_step)


def _block(column: str, spec) -> Column:
    """The folder that a value of the partition column is dealt to."""
    return F.pmod(F.col(column), F.lit(spec.blocks)).cast("int")


def _notify(on_step, step: str) -> None:
    if on_step is not None:
        on_step(step)

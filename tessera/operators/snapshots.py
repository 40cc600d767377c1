"""Tables that remember their earlier states, kept as ordinary Parquet rows.

A table is a folder with two Parquet datasets. ``rows`` holds the rows that each
version wrote, partitioned by ``_version``; ``versions`` has one row for each
version: when it was written, by which operation, and whether its rows are all
of the table (``full``) or only what changed. Any state is a query over
``rows``: the last full version up to the one asked for, and the changes after
it, of which the latest for each key counts.

A version's row in ``versions`` is written last. What a job that stopped on the
way left in ``rows`` is not seen, and is replaced when the version is written
again. There is one writer at a time.
"""

from __future__ import annotations

import datetime as dt
import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tessera.operators import changes
from tessera.operators.changes import CHANGE_COL
from tessera.operators.dedup import latest_per_key
from tessera.sources.storage import path_exists

VERSIONS_SCHEMA = "version bigint, timestamp timestamp_ntz, operation string, parameters map<string,string>, full boolean"
DEFAULT_RETENTION_HOURS = 168.0
VERSION = "_version"


class VersionExpiredError(RuntimeError):
    """The requested version was given up by retention."""


class VersionedTable:
    """A table at ``path`` with versions numbered from 0.

    ``keys`` are columns that are unique and not NULL in every full version; a
    table without them only takes whole states and appended rows. Of several
    changes of a key, that of the latest version counts, or if ``order`` names
    columns, the one with the greatest values in them.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str] = (), order: Sequence[str] = (VERSION,)):
        self.spark, self.path, self.keys, self.order = spark, path.rstrip("/"), list(keys), list(order)

    # -- versions --------------------------------------------------------------
    def versions(self) -> DataFrame:
        """One row for each version."""
        if not path_exists(self.spark, f"{self.path}/versions"):
            return self.spark.createDataFrame([], VERSIONS_SCHEMA)
        return self.spark.read.schema(VERSIONS_SCHEMA).parquet(f"{self.path}/versions")

    def exists(self) -> bool:
        return self.latest_version() >= 0

    def latest_version(self) -> int:
        """The number of the latest version, -1 without any."""
        latest = self.versions().agg(F.max("version")).first()[0]
        return -1 if latest is None else latest

    def _add_versions(self, rows: Sequence[tuple]) -> None:
        self.spark.createDataFrame(rows, VERSIONS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.path}/versions")

    def _base(self, version: int | str | None) -> Row:
        """The ``version`` to read (the latest by default), and the ``base``: the full one that it starts from."""
        wanted = F.lit(None if version is None else int(version)).cast("long")
        upto = F.col("version") <= F.coalesce(wanted, F.col("version"))
        found = self.versions().agg(
            F.max("version").alias("latest"),
            F.max(F.when(upto, F.col("version"))).alias("version"),
            F.max(F.when(upto & F.col("full"), F.col("version"))).alias("base"),
        ).first()
        if found.latest is None or version is not None and not 0 <= int(version) <= found.latest:
            raise LookupError(f"{self.path} has no version {0 if version is None else version}")
        if found.base is None:
            raise VersionExpiredError(f"version {found.version} of {self.path} was given up by retention")
        return found

    # -- reading ---------------------------------------------------------------
    def _full(self, version: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/rows/{VERSION}={version}")

    def _changes(self, schema: StructType, after: int, upto: int) -> DataFrame:
        """Rows of the versions ``after`` one and ``upto`` another; the scan reads no others."""
        typed = StructType([*schema.fields, StructField(VERSION, LongType())])
        rows = self.spark.read.schema(typed).parquet(f"{self.path}/rows")
        return rows.where((F.col(VERSION) > after) & (F.col(VERSION) <= upto))

    def read(self, version: int | str | None = None) -> DataFrame:
        """The rows of ``version`` (a number or its text; the latest by default), in its own columns.

        A version that retention gave up raises :class:`VersionExpiredError`.
        """
        found = self._base(version)
        base = self._full(found.base)
        if found.version == found.base:
            return base
        changed = self._changes(base.schema, found.base, found.version)
        if not self.keys:
            return base.union(changed.drop(VERSION))
        if self.order != [VERSION]:  # a change may not be greater than what is there
            known = base.join(changed.select(*self.keys).distinct(), self.keys, "left_semi").select(*base.columns)
            changed = changed.union(known.withColumn(VERSION, F.lit(found.base).cast("long")))
        latest = latest_per_key(changed, self.keys, self.order).select(*base.columns)
        kept = base.join(latest.select(*self.keys), self.keys, "left_anti").select(*base.columns)
        return kept.union(latest)

    def history(self) -> DataFrame:
        """The versions, newest first, with the rows that each ``inserted`` and ``updated``, and ``rows_after`` it.

        The numbers come from the rows that are still there. In a table with an
        ``order``, a change counts as an update also where it changed nothing.
        """
        by_version = Window.orderBy("version")
        versions = self.versions().withColumn("base", F.max(F.when(F.col("full"), F.col("version"))).over(by_version))
        versions = versions.withColumn("_before", F.lag("base").over(by_version))
        keys = StructType([f for f in self.read().schema if f.name in self.keys])
        rows = self._changes(keys, -1, self.latest_version())
        # A key is new if the state before has no row of it.
        earlier = F.lag(VERSION).over(Window.partitionBy(*self.keys).orderBy(VERSION)) if self.keys else F.lit(None)
        rows = rows.withColumn("_earlier", earlier.cast("long")).join(versions.select("version", "_before"), F.col(VERSION) == F.col("version"))
        known = F.coalesce(F.col("_earlier") >= F.col("_before"), F.lit(False))
        counts = rows.groupBy("version").agg(F.count_if(~known).alias("inserted"), F.count_if(known).alias("updated"))
        zero = F.lit(0).cast("long")
        both = versions.join(counts, "version", "left").withColumns(
            {c: F.coalesce(c, zero) for c in ("inserted", "updated")}
        )
        added = F.when(F.col("full"), F.col("inserted") + F.col("updated")).otherwise(F.col("inserted"))
        after = F.sum(added).over(Window.partitionBy("base").orderBy("version")).alias("rows_after")
        return both.select(
            "version", "timestamp", "operation", "parameters", "inserted", "updated", after
        ).orderBy(F.desc("version"))

    def readable_versions(self) -> DataFrame:
        """One row per version: whether it can still be read."""
        oldest = F.min(F.when(F.col("full"), F.col("version"))).over(Window.partitionBy())
        return self.versions().select("version", (F.col("version") >= oldest).alias("readable"))

    # -- writing ---------------------------------------------------------------
    def overwrite(self, df: DataFrame, operation: str = "WRITE", parameters: Mapping[str, object] | None = None,
                  at: dt.datetime | None = None) -> int:
        """A new version with the rows and columns of ``df``; returns its number.

        A change column, as :mod:`tessera.operators.changes` adds it, is not stored.
        """
        version = self.latest_version() + 1
        df.drop(CHANGE_COL).write.mode("overwrite").parquet(f"{self.path}/rows/{VERSION}={version}")
        self._add_versions([_version_row(version, operation, parameters, True, at)])
        return version

    def create(self, schema: StructType | str, at: dt.datetime | None = None) -> bool:
        """Create the table as an empty version 0; False if it exists."""
        if self.exists():
            return False
        self.overwrite(self.spark.createDataFrame([], schema), "CREATE TABLE", at=at)
        return True

    def add(self, df: DataFrame, operation: str = "WRITE", parameters: Mapping[str, object] | None = None,
            at: dt.datetime | None = None) -> int:
        """A new version with the rows of ``df`` added, in a table with keys in place of those with the same keys.

        Only these rows are written. Each key occurs once in them.
        """
        version = self.latest_version() + 1
        df.select(*self.read().columns).write.mode("overwrite").parquet(f"{self.path}/rows/{VERSION}={version}")
        self._add_versions([_version_row(version, operation, parameters, False, at)])
        return version

    def add_batches(self, df: DataFrame, batch: str, batches: Mapping[int, dt.datetime | None]) -> None:
        """Add the rows of each of ``batches``, in this order, as a version of its own, written at the given time.

        ``df`` has the table's columns and the number of its ``batch``, with each key
        once in a batch. All are written together; large ones by several tasks.
        """
        if not batches:
            return
        first = self.latest_version() + 1
        numbers = [(b, first + i) for i, b in enumerate(batches)]
        versions = self.spark.createDataFrame(numbers, f"{batch} long, {VERSION} long")
        rows = df.join(F.broadcast(versions), batch)  # as long as the list that the caller gave
        rows = rows.select(*self.read().columns, VERSION).hint("rebalance", VERSION)
        writer = rows.write.partitionBy(VERSION).mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.parquet(f"{self.path}/rows")
        self._add_versions([_version_row(v, "MERGE", {batch: b}, False, batches[b]) for b, v in numbers])

    def delete(self, condition: Column | str, at: dt.datetime | None = None) -> int:
        return self.overwrite(changes.delete_rows(self.read(), condition), "DELETE", {"predicate": condition}, at)

    def update(self, condition: Column | str, assignments: Mapping[str, object], at: dt.datetime | None = None) -> int:
        changed = changes.update_flagged(self.read(), condition, assignments)
        return self.overwrite(changed, "UPDATE", {"predicate": condition}, at)

    def merge(self, source: DataFrame, spec: changes.MergeSpec, at: dt.datetime | None = None) -> int:
        """Merge ``source`` as ``spec`` says; all rows are written."""
        return self.overwrite(changes.merge(self.read(), source, spec), "MERGE", at=at)

    def restore(self, version: int | str, at: dt.datetime | None = None) -> int:
        """Make ``version`` current again by adding a new version with its rows."""
        return self.overwrite(self.read(version), "RESTORE", {"version": int(version)}, at)

    # -- retention -------------------------------------------------------------
    def retain(self, path: str, retention_hours: float = DEFAULT_RETENTION_HOURS, now: dt.datetime | None = None,
               enforce_minimum: bool = True) -> VersionedTable:
        """Copy the table to a new ``path`` without the versions that were superseded longer ago.

        All versions keep their row in :meth:`versions`, but reading one that was left
        out fails. A period below 168 hours is refused unless ``enforce_minimum`` is
        False. This table stays as it is; delete its folder when no job reads it.
        """
        if enforce_minimum and retention_hours < DEFAULT_RETENTION_HOURS:
            raise ValueError(f"{retention_hours} hours are below the minimum; pass enforce_minimum=False to go on")
        limit = F.lit((now or _now()) - dt.timedelta(hours=retention_hours)).cast("timestamp_ntz")
        superseded = F.lead("timestamp").over(Window.orderBy("version"))
        latest = self.latest_version()
        expired = self.versions().select("version", (superseded < limit).alias("gone")).where("gone")
        expired = expired.agg(F.max("version")).first()[0]
        readable = self.readable_versions().where("readable").agg(F.min("version")).first()[0]
        oldest = max(readable, 0 if expired is None else expired + 1)
        copy = VersionedTable(self.spark, path, self.keys, self.order)
        later = sorted(r.version for r in self.versions().where(F.col("full") & (F.col("version") > oldest)).collect())
        for start, end in itertools.pairwise([oldest, *later, latest + 1]):
            rows = self.read(start)
            rows.write.parquet(f"{copy.path}/rows/{VERSION}={start}")
            if end > start + 1:
                between = self._changes(rows.schema, start, end - 1).hint("rebalance", VERSION)
                between.write.partitionBy(VERSION).mode("append").parquet(f"{copy.path}/rows")
        full = (F.col("version") == oldest) | F.col("full") & (F.col("version") > oldest)
        self.versions().withColumn("full", full).coalesce(1).write.parquet(f"{copy.path}/versions")
        return copy


def _now() -> dt.datetime:
    return dt.datetime.now().replace(microsecond=0)


def _version_row(version: int, operation: str, parameters: Mapping | None, full: bool, at: dt.datetime | None) -> tuple:
    return version, at or _now(), operation, {k: str(v) for k, v in (parameters or {}).items()}, full

"""Parquet tables with idempotent, exactly-once writes keyed by batch label.

``foreachBatch`` may redeliver a batch after a restart. Each batch is therefore written to a staging
directory and then renamed into the table under its label, and the write is skipped if the label is
among the latest few hundred. Batches are grouped into numbered bucket directories (shelves), and a
write lists only the last two, regardless of the table's age. A table supports one writer at a time
and, like a streaming checkpoint, requires a file system with atomic renames.
"""

import operator
import uuid
from collections import deque
from collections.abc import Sequence
from functools import cache, partial, reduce
from itertools import pairwise, takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from meadowgrid.folders import Folder, ManagedDirectory
from meadowgrid.workspace import MaterializedRows

# Retain superseded versions for this many more commits, for in-flight readers and replayed batches.
_RETAINED_VERSIONS = 100
_SHELF_VERSIONS = 256
# Lookups over more zones than this fall back to a full scan; otherwise zones are merged into a few ranges.
_MAX_ZONES = 10_000
_MAX_RANGES = 32


def new_batch_label() -> str:
    """Generate a unique batch label for a non-streaming write."""
    return uuid.uuid4().hex


class _Version(NamedTuple):
    """A table subdirectory covering the versions from ``first`` through ``number``."""

    number: int
    first: int
    label: str

    @classmethod
    def from_name(cls, name: str) -> "_Version":
        number, first, label = name.split(".", 2)
        return cls(int(number), int(first), label)

    @property
    def path(self) -> str:
        return f"{self.number // _SHELF_VERSIONS}/{self.number:010d}.{self.first}.{self.label}"


class _VersionedFolder:
    """Base class for versioned tables that store each batch in its own subdirectory."""

    def __init__(self, folder: Folder, stored_schema: str):
        self.folder = folder
        self._stored_schema = StructType.fromDDL(stored_schema)
        self._last_shelf: int | None = None
        self._labels_at_start: set[str] | None = None
        self._own_recent: deque[_Version] = deque()
        self._own_older: list[_Version] = []

    def next_version(self) -> int:
        """Return the next batch's version number, or 0 if the table has never been written."""
        recent = self._recent_versions()
        return recent[-1].number + 1 if recent else 0

    def _recent_versions(self) -> list[_Version]:
        if self._last_shelf is None:
            names = self.folder.names()
            if not all(map(str.isdecimal, names)):
                raise ValueError(
                    f"{self.folder.path} holds files that don't belong to a stored table"
                )
            self._last_shelf = max(map(int, names), default=0)
        last = self._last_shelf
        while (self.folder / str(last + 1)).exists():
            last += 1
        self._last_shelf = last
        return [
            version
            for bucket in range(max(last - 1, 0), last + 1)
            for version in self._shelf(bucket).values()
        ]

    def _shelf(self, bucket: int) -> dict[int, _Version]:
        return {
            version.number: version
            for version in map(_Version.from_name, (self.folder / str(bucket)).names())
        }

    def _live_versions(self, before: str | None = None) -> list[_Version]:
        """Return the versions that make up the table snapshot, newest first."""
        recent = self._recent_versions()
        list_bucket = cache(self._shelf)
        live = []
        cutoffs = [version.number for version in recent if version.label == before]
        end = cutoffs[0] if cutoffs else recent[-1].number + 1 if recent else 0
        while end:
            live.append(list_bucket((end - 1) // _SHELF_VERSIONS)[end - 1])
            end = live[-1].first
        return live

    def _scan(self, versions: Sequence[_Version]) -> DataFrame:
        paths = [(self.folder / version.path).path for version in versions]
        df = self.folder.spark.read.schema(self._stored_schema).parquet(*paths)
        # limit(0) tells the optimizer that a new table is empty, so it is pruned from joins and unions.
        return df if paths else df.limit(0)

    def _commit(
        self,
        df: DataFrame,
        label: str,
        first: int | None = None,
        note: str | None = None,
    ) -> None:
        """Commit a new version. If ``first`` is given, supersede all versions from ``first`` onward."""
        recent = self._recent_versions()
        recent_labels = {version.label for version in recent}
        if self._labels_at_start is None:
            self._labels_at_start = recent_labels
        if label in recent_labels | self._labels_at_start:
            # A replayed micro-batch must still be computed, or the streaming state would not advance.
            df.write.format("noop").mode("append").save()
            return
        number = recent[-1].number + 1 if recent else 0
        version = _Version(number, number if first is None else first, label)
        staging_dir = self.folder / "_incoming" / uuid.uuid4().hex
        df.to(self._stored_schema).write.parquet(staging_dir.path)
        if note is not None:
            (staging_dir / "_note").write_text(note)
        staging_dir.move_to(self.folder / version.path)
        self._own_recent.append(version)
        self._expire()

    def _expire(self) -> None:
        """Delete superseded versions past retention, but only those written by this instance."""
        while len(self._own_recent) > _RETAINED_VERSIONS + 1:
            oldest_recent = self._own_recent.popleft()
            while self._own_older and self._own_older[-1].number >= oldest_recent.first:
                ManagedDirectory(
                    self.folder.spark, (self.folder / self._own_older.pop().path).path
                ).remove()
            self._own_older.append(oldest_recent)


class StoredTable(_VersionedFolder):
    """A versioned table that supports appends and full overwrites."""

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding the batch labelled ``before``."""
        return self._scan(self._live_versions(before))

    def batch(self, label: str) -> MaterializedRows:
        """Return the rows of the recently committed batch with the given ``label``."""
        (version,) = (
            version for version in self._recent_versions() if version.label == label
        )
        return MaterializedRows(self._scan([version]), self.folder / version.path)

    def append(self, df: DataFrame, label: str) -> None:
        self._commit(df, label)

    def replace(self, df: DataFrame, label: str) -> None:
        self._commit(df, label, first=0)


class KeyedTable(_VersionedFolder):
    """A merge-on-read output table with one row per key.

    An upsert writes only the changed rows, and a read returns the latest row per key. Whenever
    ``most_versions`` versions of similar age accumulate, they are compacted into one, so a row is
    rewritten only a logarithmic number of times. ``zone`` is an integer expression over the keys, such
    as their hour. Files are sorted by it so that a lookup can skip all other zones.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        keys: Sequence[str],
        zone: str | None = None,
        most_versions: int = 8,
    ):
        super().__init__(
            folder, f"{schema}, row_version bigint, is_deleted boolean, zone bigint"
        )
        self._schema = StructType(self._stored_schema.fields[:-3])
        self._keys = list(keys)
        self._zone = zone
        self._most_versions = most_versions

    def read(
        self, before: str | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot or the one preceding batch ``before``, optionally only the keys in ``matching``."""
        versions = self._live_versions(before)
        df = self._scan(versions)
        if matching is not None and versions:
            df = df.filter(self._is_near(matching)).join(
                matching, self._keys, "left_semi"
            )
        return (
            self._newest(df).filter("NOT is_deleted") if len(versions) > 1 else df
        ).select(*self._schema.names)

    def note(self, before: str | None = None) -> str | None:
        """Return the note stored with the latest commit, or with the commit preceding batch ``before``."""
        versions = self._live_versions(before)
        return (
            (self.folder / versions[0].path / "_note").read_text() if versions else None
        )

    def replace(self, df: DataFrame, label: str, note: str | None = None) -> None:
        self._commit(
            self._sorted(self._stamped(df, is_deleted=False)), label, first=0, note=note
        )

    def upsert(
        self,
        df: DataFrame,
        label: str,
        deleted: DataFrame | None = None,
        note: str | None = None,
    ) -> None:
        """Upsert the rows in ``df`` and delete the keys in ``deleted``. Keys must be unique across both."""
        versions = self._live_versions(label)
        if not versions:
            self.replace(df, label, note)
            return
        changes = self._stamped(df.to(self._schema), is_deleted=False)
        if deleted is not None:
            tombstones = self._stamped(deleted.select(*self._keys), is_deleted=True)
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        to_compact = self._due_for_folding(versions)
        if to_compact:
            # Tombstones must be retained while older versions may still contain their keys.
            should_retain = ~F.col("is_deleted") | lit(len(to_compact) < len(versions))
            changes = self._newest(self._scan(to_compact).unionByName(changes)).filter(
                should_retain
            )
            changes = (
                changes.repartitionByRange("zone", *self._keys)
                if self._zone
                else changes
            )
        self._commit(
            self._sorted(changes),
            label,
            to_compact[-1].first if to_compact else None,
            note,
        )

    def accumulate(self, df: DataFrame, label: str, **aggregations: str) -> None:
        """Upsert ``df``, merging new and existing values with the SQL aggregate given for each column."""
        if self._live_versions(label):
            existing_df = self.read(before=label, matching=df.select(*self._keys))
            agg_columns = [
                expr(agg_expr).alias(column)
                for column, agg_expr in aggregations.items()
            ]
            df = df.unionByName(existing_df).groupBy(*self._keys).agg(*agg_columns)
        self.upsert(df, label)

    def _due_for_folding(self, versions: list[_Version]) -> list[_Version]:
        """Select versions for size-tiered compaction: a full tier merges into the next, which may cascade."""
        count, tier_size = 0, 1
        while True:
            sizes = (version.number - version.first + 1 for version in versions[count:])
            sizes_in_tier = list(takewhile(partial(operator.ge, tier_size), sizes))
            if not sizes_in_tier or len(sizes_in_tier) + 1 < self._most_versions:
                return versions[:count]
            count, tier_size = count + len(sizes_in_tier), tier_size + sum(
                sizes_in_tier
            )

    def _is_near(self, keys_df: DataFrame) -> Column:
        """Build a Parquet pushdown predicate that covers the zones of the given keys."""
        if self._zone is None:
            return lit(True)
        zones = sorted(
            zone
            for (zone,) in keys_df.selectExpr(self._zone)
            .distinct()
            .limit(_MAX_ZONES + 1)
            .collect()
        )
        if not zones or len(zones) > _MAX_ZONES:
            return lit(bool(zones))
        widest_gaps = sorted(
            range(1, len(zones)), key=lambda i: zones[i - 1] - zones[i]
        )[: _MAX_RANGES - 1]
        ranges = pairwise([0, *sorted(widest_gaps), len(zones)])
        return reduce(
            operator.or_,
            (
                F.col("zone").between(zones[start], zones[stop - 1])
                for start, stop in ranges
            ),
        )

    def _stamped(self, df: DataFrame, is_deleted: bool) -> DataFrame:
        metadata_columns = {
            "row_version": lit(self.next_version()),
            "is_deleted": lit(is_deleted),
        }
        return df.withColumns(
            metadata_columns | {"zone": expr(f"bigint({self._zone or 0})")}
        )

    def _sorted(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions("zone") if self._zone else df

    def _newest(self, df: DataFrame) -> DataFrame:
        value_columns = [col for col in df.columns if col not in self._keys]
        return df.groupBy(*self._keys).agg(
            *(expr(f"max_by({col}, row_version) AS {col}") for col in value_columns)
        )


class PartitionedTable:
    """An append-only table with Hive-style ``column=value`` directories, for partition pruning."""

    def __init__(self, folder: Folder, schema: str, partition_by: Sequence[str]):
        self.folder = folder
        self._schema = StructType.fromDDL(schema)
        self._partition_by = list(partition_by)

    def read(self) -> DataFrame:
        paths = [self.folder.path] if self.folder.names() else []
        return (
            self.folder.spark.read.schema(self._schema)
            .parquet(*paths)
            .select(*self._schema.names)
        )

    def append(self, df: DataFrame, label: str) -> None:
        """Append a batch to each partition that lacks it, so a retry completes an interrupted append."""
        staging_dir = ManagedDirectory(
            self.folder.spark, (self.folder / "_incoming" / uuid.uuid4().hex).path
        )
        df.to(self._schema).write.partitionBy(*self._partition_by).parquet(
            staging_dir.path
        )
        partitions = staging_dir.names()
        for _ in self._partition_by[1:]:
            partitions = [
                f"{parent}/{name}"
                for parent in partitions
                for name in (staging_dir / parent).names()
            ]
        for partition in partitions:
            target_dir = self.folder / partition / f"batch={label}"
            if not target_dir.exists():
                (staging_dir / partition).move_to(target_dir)
        staging_dir.remove()

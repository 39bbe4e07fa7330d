"""Versioned, partitioned Parquet tables for incremental jobs.

Each version is a plain Parquet folder and is committed once its marker exists in ``_commits``. The
marker lists the folders that make up each partition, so a reader needs only the latest one. An
interrupted write stays invisible and is redone on retry; rewriting a committed version is a no-op.
Jobs number versions by run or micro-batch, which makes them idempotent. A table supports only one
writer at a time.

A batch reads only the partitions that contain its keys, and a partition is compacted into a single
snapshot only after ``snapshot_every`` versions have changed it.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, zeroifnull
from pyspark.sql.types import StructType

from tillroll.operators.joins import null_safe_join
from tillroll.sources import filesystem
from tillroll.workspace import stage

SNAPSHOT_INTERVAL = 16

_CHANGES = "changes"
_INCREMENTS = "increments"
_SNAPSHOT = "snapshot"
_MARKER = "version"
_PARTITION_COL = "_part"

# Maps each partition to the layers (version folders) that contain its rows.
_Layout = dict[str, list[str]]


@dataclass(frozen=True)
class Partitioning:
    """A SQL expression over ``column`` that computes each row's partition number."""

    column: str
    number: str


def partition_by_date(column: str) -> Partitioning:
    """Partition by a date column into 32-day ranges."""
    return Partitioning(column, f"shiftright(unix_date({column}), 5)")


def partition_by_timestamp(column: str) -> Partitioning:
    """Partition by a timestamp column into ranges of about 24 days."""
    return Partitioning(column, f"shiftright(unix_seconds({column}), 21)")


def partition_by_id_range(column: str) -> Partitioning:
    """Hash-partition into 4096 buckets by ID prefix (all but the last seven characters)."""
    prefix = f"left(string({column}), length(string({column})) - 7)"
    return Partitioning(column, f"pmod(xxhash64({prefix}), 4096)")


class _VersionedTable(ABC):
    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        partitioning: Partitioning | None = None,
        snapshot_every: int = SNAPSHOT_INTERVAL,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema)
        self.columns = self.schema.fieldNames()
        self.partitioning = partitioning
        self.snapshot_every = snapshot_every

    def latest_version(self, before: int | None = None) -> int | None:
        """Return the highest committed version (below ``before``, if given), or None."""
        versions = self._newest_first(f"{self.folder}/_commits")
        return next((v for v in versions if before is None or v < before), None)

    def has_version(self, version: int) -> bool:
        """Return whether ``version`` has been committed."""
        return filesystem.exists(self.spark, self._marker(version))

    def superseded_folders(self) -> list[str]:
        """List the folders that are no longer needed to read or retry the latest version.

        The table never deletes them: the retention period for slow readers is up to the owner.
        """
        latest = self.latest_version() or 0
        required_layout = self._layout(before=latest)
        return [
            f"{self.folder}/{layer}/{_PARTITION_COL}={partition}"
            for layer in filesystem.list_names(self.spark, self.folder)
            if layer.startswith((_CHANGES, _INCREMENTS, _SNAPSHOT))
            and _parse_layer_version(layer) < latest
            for partition in self._partitions(layer)
            if layer not in required_layout.get(partition, [])
        ]

    @abstractmethod
    def _rows(self, layout: _Layout) -> DataFrame:
        """Read the rows of the partitions in ``layout``."""

    def _marker(self, version: int) -> str:
        # Shard markers into directories of 100 to keep listings short as versions accumulate.
        shard = f"{version // 10_000:08d}/{version // 100:010d}"
        return f"{self.folder}/_commits/{shard}/{_format_layer_name(_MARKER, version)}"

    def _newest_first(self, commit_dir: str) -> Iterator[int]:
        for name in reversed(filesystem.list_names(self.spark, commit_dir)):
            if name.startswith(_MARKER):
                yield _parse_layer_version(name)
            elif name.isdigit():
                yield from self._newest_first(f"{commit_dir}/{name}")

    def _layout(
        self,
        before: int | None = None,
        keys: DataFrame | None = None,
        onwards: bool = False,
    ) -> _Layout:
        """Load the layout, pruned to the partitions that the rows of ``keys`` fall in.

        With ``onwards``, keep every partition from the earliest of those.
        """
        version = self.latest_version(before)
        if version is None:
            return {}
        layout = json.loads(filesystem.read_marker(self.spark, self._marker(version)))
        if (
            keys is None
            or not self.partitioning
            or self.partitioning.column not in keys.columns
        ):
            return layout
        # The collect is bounded by the number of time ranges or hash buckets.
        key_partitions = {
            row[0] for row in keys.select(self._partition(0)).distinct().collect()
        }
        if onwards and key_partitions:
            return {
                part: layers
                for part, layers in layout.items()
                if int(part) >= min(key_partitions)
            }
        return {
            part: layers
            for part, layers in layout.items()
            if int(part) in key_partitions
        }

    def _partition(self, version: int) -> Column:
        return (
            zeroifnull(expr(self.partitioning.number)) if self.partitioning else lit(0)
        )

    def _partitions(self, layer: str) -> list[str]:
        names = filesystem.list_names(self.spark, f"{self.folder}/{layer}")
        return [
            name.partition("=")[2] for name in names if name.startswith(_PARTITION_COL)
        ]

    def _commit(self, kind: str, version: int, df: DataFrame) -> None:
        if self.has_version(version):
            return
        if version < (self.latest_version() or 0):
            raise ValueError(f"version {version} is not above those of {self.folder}")
        layout = {} if kind == _SNAPSHOT else self._layout()

        def write_layer(layer: str, layer_df: DataFrame) -> None:
            layer_df.write.parquet(
                f"{self.folder}/{layer}", "overwrite", partitionBy=_PARTITION_COL
            )
            for partition in self._partitions(layer):
                layout.setdefault(partition, []).append(layer)

        write_layer(
            _format_layer_name(kind, version),
            df.withColumn(_PARTITION_COL, self._partition(version)),
        )
        delta_kinds = (_CHANGES, _INCREMENTS)
        to_compact = [
            p
            for p in layout
            if len(_filter_layers_by_kind(delta_kinds, layout[p]))
            >= self.snapshot_every
        ]
        if to_compact:
            snapshot = self._rows(
                {partition: layout.pop(partition) for partition in to_compact}
            )
            snapshot = snapshot.withColumn(_PARTITION_COL, self._partition(version))
            write_layer(
                _format_layer_name(_SNAPSHOT, version),
                snapshot.hint("rebalance", _PARTITION_COL),
            )
        filesystem.create_marker(self.spark, self._marker(version), json.dumps(layout))

    def _scan(self, kind: str, layout: _Layout, schema: StructType) -> DataFrame:
        folders = [
            f"{self.folder}/{layer}/{_PARTITION_COL}={partition}"
            for partition, layers in layout.items()
            for layer in _filter_layers_by_kind(kind, layers)
        ]
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*folders)

    def _written_by(self, version: int, kind: str = _CHANGES) -> DataFrame:
        layer = _format_layer_name(kind, version)
        return self._scan(
            kind, dict.fromkeys(self._partitions(layer), [layer]), self.schema
        )


def _format_layer_name(kind: str, version: int) -> str:
    return f"{kind}-{version:012d}"


def _parse_layer_version(name: str) -> int:
    return int(name.partition("-")[2])


def _filter_layers_by_kind(
    kind: str | tuple[str, ...], layers: Sequence[str]
) -> list[str]:
    return [layer for layer in layers if layer.startswith(kind)]


def _filter_by_keys(
    df: DataFrame, key: Sequence[str], keys: DataFrame | None
) -> DataFrame:
    if keys is None:
        return df
    join_keys = [column for column in key if column in keys.columns]
    return null_safe_join(df, keys, join_keys, "left_semi")


class AppendTable(_VersionedTable):
    """An append-only table. By default, consecutive versions share a partition."""

    def append(self, version: int, df: DataFrame) -> None:
        """Append ``df``, unless this version is already committed."""
        self._commit(_CHANGES, version, df.to(self.schema))

    def read(self, near: DataFrame | None = None, onwards: bool = False) -> DataFrame:
        """Read all committed rows, or only the partitions that the rows of ``near`` fall in.

        ``onwards`` also includes all later partitions.
        """
        return self._rows(self._layout(None, near, onwards))

    def appended(self, version: int) -> DataFrame:
        """Return the rows appended by a committed version."""
        return self._written_by(version)

    def _rows(self, layout: _Layout) -> DataFrame:
        return self._scan("", layout, self.schema)

    def _partition(self, version: int) -> Column:
        version_partition = lit(version // self.snapshot_every)
        return super()._partition(version) if self.partitioning else version_partition


class KeyedTable(_VersionedTable):
    """A table that supports upserts and deletes by key. A key may have multiple rows.

    The table is merge-on-read: a merge writes only the changes, and reads apply them to the
    snapshots. The partitioning column, if any, must be part of the key.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        partitioning: Partitioning | None = None,
        snapshot_every: int = SNAPSHOT_INTERVAL,
    ):
        super().__init__(spark, folder, schema, partitioning, snapshot_every)
        self.key = list(key)
        self._change_schema = StructType.fromDDL(
            f"{schema}, _version bigint, _deleted boolean"
        )

    def create(self, df: DataFrame) -> None:
        """Initialize the table with ``df`` as version 0, unless it already has a commit."""
        if self.latest_version() is None:
            self._commit(_SNAPSHOT, 0, df.to(self.schema))

    def merge(
        self, version: int, df: DataFrame, clear: DataFrame | None = None
    ) -> None:
        """Upsert ``df``, replacing all rows of its keys, and delete keys found only in ``clear``.

        Versions start at 1 and must increase; repeating a committed version is a no-op.
        """
        changes = df.select(*self.columns).withColumn("_deleted", lit(False))
        if clear is not None:
            tombstones = clear.select(*self.key, lit(True).alias("_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._commit_changes(version, changes)

    def overwrite(self, version: int, df: DataFrame) -> None:
        """Replace the whole table with a snapshot of ``df``. Later reads skip the old data."""
        self._commit(_SNAPSHOT, version, df.to(self.schema))

    def add(
        self, version: int, increments: DataFrame, delete_if: Column | None = None
    ) -> None:
        """Merge by adding ``increments`` to the stored value of every non-key column.

        Keys whose totals satisfy ``delete_if`` are deleted.
        """
        increments = stage(increments, "increments")
        existing = self.read(before=version, keys=increments)
        sum_exprs = [
            F.sum(name).alias(name) for name in self.columns if name not in self.key
        ]
        totals = existing.unionByName(increments).groupBy(*self.key).agg(*sum_exprs)
        is_deleted = lit(False) if delete_if is None else delete_if
        self._commit_changes(version, totals.withColumn("_deleted", is_deleted))

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or the rows as of the last version below ``before``.

        ``keys`` filters the rows on whichever key columns it has, and prunes partitions with no
        matching keys. It is evaluated more than once, so pass a materialized DataFrame.
        """
        return self._rows(self._layout(before, keys), keys)

    def read_mostly_unchanged(self) -> DataFrame:
        """Read the current rows, optimized for merges with many inserts but few snapshot updates.

        The replaced keys are computed from the key columns alone and staged. If they are small
        enough to broadcast, the snapshot rows are neither shuffled nor sorted.
        """
        return self._rows(self._layout(), few_replaced=True)

    def read_onwards(self, start: DataFrame, before: int | None = None) -> DataFrame:
        """Read the earliest partition that a row of ``start`` falls in, and all later ones."""
        return self._rows(self._layout(before, start, onwards=True))

    def changes(self, version: int) -> DataFrame:
        """Return the rows written by a committed merge, including a tombstone per deleted key."""
        return self._written_by(version)

    def _commit_changes(self, version: int, changes: DataFrame) -> None:
        versioned_changes = changes.withColumn("_version", lit(version))
        self._commit(_CHANGES, version, versioned_changes.to(self._change_schema))

    def _rows(
        self, layout: _Layout, keys: DataFrame | None = None, few_replaced: bool = False
    ) -> DataFrame:
        snapshot = _filter_by_keys(
            self._scan(_SNAPSHOT, layout, self.schema), self.key, keys
        )
        max_change_layers = max(
            (
                len(_filter_layers_by_kind(_CHANGES, layers))
                for layers in layout.values()
            ),
            default=0,
        )
        if not max_change_layers:
            return snapshot
        changes = _filter_by_keys(
            self._scan(_CHANGES, layout, self._change_schema), self.key, keys
        )
        changed_keys = changes.groupBy(*self.key).agg(
            F.max("_version").alias("_version")
        )
        if max_change_layers > 1:
            changes = null_safe_join(
                changes, changed_keys, [*self.key, "_version"], "left_semi"
            )
        if few_replaced:
            snapshot_keys = snapshot.select(*self.key).distinct()
            changed_keys = stage(
                null_safe_join(snapshot_keys, changed_keys, self.key, "left_semi"),
                "replaced",
            )
        unchanged = null_safe_join(snapshot, changed_keys, self.key, "left_anti")
        return unchanged.unionByName(
            changes.filter(~col("_deleted")).select(*self.columns)
        )


class SummedTable(_VersionedTable):
    """Totals of ``value``, grouped by all other columns. Keys with a zero total are omitted.

    Each version stores only its increments, so a write needs no lookup and a read is a single
    aggregation. This suits batches that change a large fraction of the keys. It can take over the
    folder of an existing :class:`KeyedTable` of such totals.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        value: str,
        partitioning: Partitioning | None = None,
        snapshot_every: int = SNAPSHOT_INTERVAL,
    ):
        super().__init__(spark, folder, schema, partitioning, snapshot_every)
        self.value = value
        self.key = [column for column in self.columns if column != value]
        self._settled = KeyedTable(spark, folder, schema, self.key, partitioning)

    def add(self, version: int, increments: DataFrame) -> None:
        """Add ``increments`` to the totals, unless this version is already committed."""
        self._commit(_INCREMENTS, version, increments.to(self.schema))

    def added(self, version: int) -> DataFrame:
        """Return the increments written by a committed version."""
        return self._written_by(version, _INCREMENTS)

    def read(self) -> DataFrame:
        """Return the current totals."""
        return self._rows(self._layout())

    def terms(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the partial sums of the current totals, filtered as in :meth:`KeyedTable.read`."""
        return self._terms(self._layout(keys=keys), keys)

    def _terms(self, layout: _Layout, keys: DataFrame | None = None) -> DataFrame:
        increments = _filter_by_keys(
            self._scan(_INCREMENTS, layout, self.schema), self.key, keys
        )
        return self._settled._rows(layout, keys).unionByName(increments)

    def _rows(self, layout: _Layout) -> DataFrame:
        return compute_net_totals(self._terms(layout), self.value)


def compute_net_totals(df: DataFrame, value_col: str) -> DataFrame:
    """Sum ``value_col`` grouped by all other columns, and drop zero totals."""
    key = [column for column in df.columns if column != value_col]
    return (
        df.groupBy(*key)
        .agg(F.sum(value_col).alias(value_col))
        .filter(col(value_col) != 0)
    )

"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet directory in place loses the table if the job fails midway, and the job cannot read the rows it
is replacing. Instead, each commit writes a new subdirectory and then a commit log entry listing the subdirectories
in the new snapshot. This module never deletes data, so concurrent readers are also unaffected.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, concat_ws, greatest, least, lit
from pyspark.sql.types import DateType, StructType

from flyby.operators.frames import create_local_table
from flyby.sources.files import CommitLog, glob_paths, list_names, get_size_bytes
from flyby.sources.parquet import write_parquet

MAX_FOLDERS = 32

# Minimum fraction of a partition that a task needs to write its own file, clamped to these (min, max) row counts.
OWN_FILE_SHARE = 0.125
OWN_FILE_ROWS = (1_000, 100_000)
MAX_BROADCAST_PIECES = 200_000

_COMMIT = "commit"
_UNPARTITIONED_KEY = "all"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableSnapshot:
    """Table state after a commit: schema, partition spec, subdirectories per partition and writer-supplied metadata."""

    number: int = 0
    schema: dict[str, Any] | None = None
    partition_by: list[str] = field(default_factory=list)
    folders: dict[str, list[str]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)


class VersionedTable:
    """A single-writer versioned table stored at ``path``.

    ``partition_by`` takes SQL expressions over the table's columns. Each partition can be read and replaced
    independently. If an expression is a date column, filters on that column use partition pruning. The partition spec
    can only be changed by overwriting the whole table.

    ``view`` names a temporary view that excludes the ``hidden`` columns and is refreshed on every commit made through
    this instance. If ``combine`` is given, appended rows are partial results that it merges on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *partition_by: str,
        view: str | None = None,
        hidden: Sequence[str] = (),
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.partition_by = list(partition_by)
        self._view = view
        self._hidden = hidden
        self._combine = combine
        self._journal = CommitLog(spark, f"{path}/_versions")
        self._last_read: tuple[list[str], DataFrame] | None = None

    def version(self, version_number: int | None = None) -> TableSnapshot:
        """Return the snapshot for a version, defaulting to the latest. Its number is 0 before the first commit."""
        version_number = (
            self._journal.last_number() if version_number is None else version_number
        )
        return (
            TableSnapshot(**self._journal.read(version_number))
            if version_number
            else TableSnapshot()
        )

    def exists(self) -> bool:
        return self._journal.last_number() > 0

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to ``partitions``. Later commits do not affect the result."""
        snapshot = self.version()
        if snapshot.schema is None:
            raise FileNotFoundError(f"no finished table in {self.path}")
        if partitions is not None:
            self._check_layout(snapshot)
        selected_dirs = [
            subdirs
            for name, subdirs in snapshot.folders.items()
            if partitions is None or name in partitions
        ]
        df = self._scan(
            snapshot, [subdir for subdirs in selected_dirs for subdir in subdirs]
        )
        return (
            self._combine(df)
            if self._combine and any(len(subdirs) > 1 for subdirs in selected_dirs)
            else df
        )

    def register(self) -> None:
        """Register the current snapshot as the temporary view. Must be called once in each new session."""
        if self._view and self.exists():
            self.read().drop(*self._hidden).createOrReplaceTempView(self._view)

    def partition(self) -> Column:
        """Return an expression for a row's partition name: its partition values joined by slashes."""
        return (
            concat_ws("/", *map(_encode_partition_value, self.partition_by))
            if self.partition_by
            else lit(_UNPARTITIONED_KEY)
        )

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition names in ``rows``."""
        return {name for (name,) in rows.select(self.partition()).distinct().collect()}

    def arranged(self, rows: DataFrame) -> DataFrame:
        """Rebalance unclustered rows by table partition, so tasks do not each write a small file to every partition."""
        return (
            rows.withColumn("_partition", self.partition())
            .hint("rebalance", "_partition")
            .drop("_partition")
        )

    def arranged_scan(self, scan_df: DataFrame) -> DataFrame:
        """Rebalance a file scan like :meth:`arranged`, but skip the shuffle for rows that are already clustered.

        A first pass counts rows per file and partition. The counts only determine whether a row is shuffled.
        """
        key_columns = {"_file": col("_metadata.file_path"), "_place": self.partition()}
        keyed_df = scan_df.withColumns(key_columns)
        task_counts_df = (
            keyed_df.withColumn("_task", col("_metadata.file_block_start"))
            .groupBy(*key_columns, "_task")
            .count()
        )
        sizes_df = task_counts_df.groupBy(*key_columns).agg(
            F.sum("count").alias("rows"), avg("count").alias("rows_per_task")
        )
        row_threshold = (
            F.sum("rows").over(Window.partitionBy("_place")) * OWN_FILE_SHARE
        )
        min_rows, max_rows = map(lit, OWN_FILE_ROWS)
        large_groups_df = sizes_df.withColumn(
            "enough", least(greatest(row_threshold, min_rows), max_rows)
        ).filter("rows_per_task >= enough")
        if not (
            clustered_keys := large_groups_df.select(*key_columns).take(
                MAX_BROADCAST_PIECES
            )
        ):
            return self.arranged(scan_df)
        keys_df = broadcast(
            create_local_table(
                self.spark, clustered_keys, "_file string, _place string"
            )
        )
        clustered_df, unclustered_df = (
            keyed_df.join(keys_df, list(key_columns), how).drop(*key_columns)
            for how in ("left_semi", "left_anti")
        )
        return clustered_df.unionByName(self.arranged(unclustered_df))

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            self._journal.write(
                1, asdict(TableSnapshot(1, schema.jsonValue(), self.partition_by))
            )
        self.register()

    def replace(self, rows: DataFrame, **metadata: Any) -> None:
        """Overwrite the whole table with ``rows``."""
        self._commit(self.version(), {}, rows, metadata)

    def append(self, rows: DataFrame, **metadata: Any) -> None:
        self.swap((), rows, **metadata)

    def swap(
        self, partitions: Collection[str], rows: DataFrame, **metadata: Any
    ) -> None:
        """Atomically truncate the given partitions and append ``rows``, which may be derived from this table.

        If repeated appends have fragmented a partition, the smaller half of its subdirectories is compacted in the
        same commit. Large subdirectories are therefore not rewritten until others reach a similar size.
        """
        snapshot = self.version()
        if snapshot.schema is not None:
            self._check_layout(snapshot)
            schema = StructType.fromJson(snapshot.schema)
            rows = rows.selectExpr(
                *(
                    f"CAST({_quote_identifier(c.name)} AS {c.dataType.simpleString()})"
                    for c in schema
                )
            )
        retained_dirs = {
            name: list(subdirs)
            for name, subdirs in snapshot.folders.items()
            if name not in partitions
        }
        dirs_to_compact = []
        for subdirs in retained_dirs.values():
            if len(subdirs) >= MAX_FOLDERS:
                subdirs.sort(
                    key=lambda subdir: -get_size_bytes(
                        self.spark, f"{self.path}/{subdir}"
                    )
                )
                dirs_to_compact += subdirs[MAX_FOLDERS // 2 :]
                del subdirs[MAX_FOLDERS // 2 :]
        if dirs_to_compact:
            rows = rows.unionByName(self._scan(snapshot, dirs_to_compact))
            rows = self._combine(rows) if self._combine else rows
        self._commit(snapshot, retained_dirs, rows, metadata)

    def unused_folders(self) -> list[str]:
        """List unreferenced subdirectories from old versions and aborted jobs, for a retention policy to delete."""
        snapshot = self.version()
        referenced = {
            subdir for subdirs in snapshot.folders.values() for subdir in subdirs
        }
        partially_referenced = {
            subdir.partition("/")[0] for subdir in referenced
        } - referenced
        candidates = [
            name
            for name in list_names(self.spark, self.path)
            if name.startswith(f"{_COMMIT}=")
        ]
        candidates += [
            subdir
            for name in partially_referenced
            for subdir in self._partitions_in(name, snapshot.partition_by).values()
        ]
        return sorted(
            f"{self.path}/{subdir}"
            for subdir in set(candidates) - referenced - partially_referenced
        )

    def _check_layout(self, snapshot: TableSnapshot) -> None:
        if snapshot.partition_by != self.partition_by:
            raise ValueError(
                f"{self.path} is partitioned by {snapshot.partition_by}, not by {self.partition_by}"
            )

    def _scan(self, snapshot: TableSnapshot, subdirs: list[str]) -> DataFrame:
        """Read the given subdirectories. They are immutable, so the last scan's file listing is safe to reuse."""
        schema = StructType.fromJson(snapshot.schema)
        cached_scan = self._last_read
        if not subdirs:
            return create_local_table(self.spark, [], schema)
        if cached_scan and cached_scan[0] == subdirs:
            return cached_scan[1]
        reader = self.spark.read.schema(
            StructType([*schema]).add(_COMMIT, "string")
        ).option("basePath", self.path)
        df = reader.parquet(*(f"{self.path}/{subdir}" for subdir in subdirs)).select(
            *map(_quote_identifier, schema.names)
        )
        self._last_read = subdirs, df
        return df

    def _commit(
        self,
        snapshot: TableSnapshot,
        dirs_by_partition: dict[str, list[str]],
        rows: DataFrame,
        metadata: dict[str, Any],
    ) -> None:
        next_version = snapshot.number + 1
        for name, subdir in self._write(
            rows, f"{_COMMIT}={next_version:08d}-{uuid.uuid4().hex[:8]}"
        ).items():
            dirs_by_partition.setdefault(name, []).append(subdir)
        self._journal.write(
            next_version,
            asdict(
                TableSnapshot(
                    next_version,
                    rows.schema.jsonValue(),
                    self.partition_by,
                    dirs_by_partition,
                    metadata,
                )
            ),
        )
        self.register()

    def _write(self, rows: DataFrame, commit_dir: str) -> dict[str, str]:
        date_columns = {
            column.name
            for column in rows.schema
            if isinstance(column.dataType, DateType)
        }
        partition_columns = {
            expr if expr in date_columns else f"part{depth}": expr
            for depth, expr in enumerate(self.partition_by)
        }
        output_df = rows.withColumns(
            {
                name: _encode_partition_value(expr)
                for name, expr in partition_columns.items()
                if expr not in date_columns
            }
        )
        write_parquet(output_df, f"{self.path}/{commit_dir}", partition_columns)
        return (
            self._partitions_in(commit_dir, self.partition_by)
            if partition_columns
            else {_UNPARTITIONED_KEY: commit_dir}
        )

    def _partitions_in(
        self, commit_dir: str, partition_by: Sequence[str]
    ) -> dict[str, str]:
        pattern = re.sub(
            r"[][{}*?\\]", r"\\\g<0>", f"{self.path}/{commit_dir}"
        ) + "/*=*" * len(partition_by)
        partition_segments = (
            path.split("/")[-len(partition_by) :]
            for path in glob_paths(self.spark, pattern)
        )
        return {
            "/".join(
                unquote(segment.partition("=")[2]) for segment in segments
            ): "/".join([commit_dir, *segments])
            for segments in partition_segments
        }


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _encode_partition_value(expression: str) -> Column:
    value = f"CAST({expression} AS string)"
    return F.expr(f"decode({value}, NULL, '{_NULL_PARTITION}', '', '(empty)', {value})")

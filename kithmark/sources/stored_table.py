"""Versioned Parquet tables with atomic commits.

A commit writes one new directory and becomes visible only after Spark writes its success marker, so
an interrupted job leaves the previous version readable. A small manifest next to the directory lists
the directories that are still part of the table and the last batch committed from each stream.

Compaction is size-tiered: recent commits are merged as they accumulate, and a large directory is
rewritten only once the later ones add up to its size. A commit's cost is therefore roughly
proportional to its changes, and the number of directories read grows logarithmically with table
size. Concurrent writers are not supported.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct
from pyspark.sql.types import StructType

from kithmark.plans.ordering import top_k_per_group
from kithmark.sources import filesystem
from kithmark.sources.outputs import get_overwrite_writer

_CHANGES, _MERGED = "changes", "merged"
_FOLDERS_PER_MERGE = 5
_MAX_LISTED_KEYS = 256


class MicroBatch(NamedTuple):
    """Identifies a micro-batch by its stream and batch number."""

    stream: str
    number: int


class StoredTable:
    """A versioned table whose contents are the result of applying ``merge`` to all committed rows.

    ``merge`` must return the same result when part of its input is already merged. Without it, the
    table is append-only. Files are sorted by the ``clustered_by`` column, so selective reads on
    that column can skip nearly all row groups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        clustered_by: str | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema)
        self.merge = merge
        self.clustered_by = clustered_by

    def version(self) -> int:
        """Return the latest committed version, or 0 if none. Uses binary search instead of a directory listing."""
        upper = 1
        while self._is_complete(_format_version_name(upper, _CHANGES)):
            upper *= 2
        return bisect_left(
            range(1, upper),
            True,
            upper // 2,
            key=lambda n: not self._is_complete(_format_version_name(n, _CHANGES)),
        )

    def commit(self, changes: DataFrame, batch: MicroBatch | None = None) -> None:
        """Commit ``changes``, which must already be merged. Previously committed batches are skipped."""
        last_version = self.version()
        folders, batches = self._state(last_version)
        if batch:
            if batch.number <= batches.get(batch.stream, -1):
                return
            batches[batch.stream] = batch.number
        folders.append(_format_version_name(last_version + 1, _CHANGES))
        self._write(changes, folders, batches)
        if to_compact := self._piled_up(folders):
            merged = self._in_even_files(self._merged(self._scan(to_compact)))
            self._write(
                merged,
                [
                    *folders[: -len(to_compact)],
                    _format_version_name(last_version + 1, _MERGED),
                ],
                batches,
            )

    def follow(
        self, source: "StoredTable", transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``transform`` to each unprocessed commit of ``source`` and commit the result."""
        for version in source.versions_after(self.version()):
            self.commit(transform(source.changes(version)))

    def read(
        self, as_of: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally as of a version or filtered to the keys in ``matching``."""
        folders, _ = self._state(self.version() if as_of is None else as_of)
        rows = self._scan(folders)
        if matching is not None:
            rows = self._near(rows, matching) if folders else rows
            rows = rows.join(matching, matching.columns, "left_semi").select(
                *self.schema.names
            )
        return self._merged(rows) if len(folders) > 1 else rows

    def changes(self, version: int) -> DataFrame:
        """Return the rows committed in ``version``."""
        return self._scan([_format_version_name(version, _CHANGES)])

    def changes_after(self, version: int) -> DataFrame:
        """Return all rows committed after ``version``."""
        return self._scan(
            [
                _format_version_name(number, _CHANGES)
                for number in self.versions_after(version)
            ]
        )

    def versions_after(self, version: int) -> range:
        """Return the versions committed after ``version``, in ascending order."""
        return range(version + 1, self.version() + 1)

    def _state(self, version: int) -> tuple[list[str], dict[str, int]]:
        """Read a version's data directories and last committed batch per stream from its manifest."""
        if not version:
            return [], {}
        name = _format_version_name(
            version,
            (
                _MERGED
                if self._is_complete(_format_version_name(version, _MERGED))
                else _CHANGES
            ),
        )
        manifest = json.loads(
            filesystem.read_small_file(self.spark, f"{self.path}/{name}.json")
        )
        return manifest["folders"], manifest["batches"]

    def _piled_up(self, folders: list[str]) -> list[str]:
        """Return the directories to compact, or an empty list if too few qualify.

        Selects the longest suffix whose first directory is no larger than the rest combined.
        """
        if len(folders) < _FOLDERS_PER_MERGE:
            return []
        sizes = [
            filesystem.size_bytes(self.spark, f"{self.path}/{name}") for name in folders
        ]
        starts = range(len(folders) - _FOLDERS_PER_MERGE + 1)
        return next(
            (
                folders[start:]
                for start in starts
                if sizes[start] <= sum(sizes[start + 1 :])
            ),
            [],
        )

    def _near(self, rows: DataFrame, matching: DataFrame) -> DataFrame:
        """Add a pushdown filter on the clustering column: an IN list for a few keys, otherwise a min/max range."""
        if self.clustered_by not in matching.columns:
            return rows
        key = col(self.clustered_by)
        key_values = [
            value
            for (value,) in matching.select(key)
            .distinct()
            .limit(_MAX_LISTED_KEYS + 1)
            .collect()
        ]
        if len(key_values) <= _MAX_LISTED_KEYS:
            return rows.filter(key.isin(key_values))
        return rows.filter(key.between(*matching.agg(F.min(key), F.max(key)).first()))

    def _merged(self, rows: DataFrame) -> DataFrame:
        return self.merge(rows) if self.merge else rows

    def _in_even_files(self, rows: DataFrame) -> DataFrame:
        """Range-partition by the clustering column, or rebalance if unset. The hash spreads hot keys across files."""
        if self.clustered_by:
            return rows.repartitionByRange(self.clustered_by, F.hash(*rows.columns))
        return rows.hint("rebalance")

    def _is_complete(self, name: str) -> bool:
        return filesystem.exists(
            self.spark, f"{self.path}/{name}/{filesystem.SUCCESS_MARKER}"
        )

    def _scan(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{name}" for name in folders)
        )

    def _write(
        self, rows: DataFrame, folders: list[str], batches: dict[str, int]
    ) -> None:
        """Write the last directory in ``folders``, manifest first so that a complete directory always has one."""
        folder = f"{self.path}/{folders[-1]}"
        filesystem.write_small_file(
            self.spark,
            f"{folder}.json",
            json.dumps({"folders": folders, "batches": batches}),
        )
        typed_df = rows.select(
            *(col(field.name).cast(field.dataType) for field in self.schema)
        )
        output_df = (
            typed_df.sortWithinPartitions(self.clustered_by)
            if self.clustered_by
            else typed_df
        )
        get_overwrite_writer(output_df, folder).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(folder)


class KeyedTable(StoredTable):
    """A table with one row per key that supports upserts and deletes. The latest commit wins."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        super().__init__(
            spark,
            path,
            f"{schema}, _version bigint, _deleted boolean",
            self._newest,
            key[0],
        )
        self.key = list(key)
        self.columns = self.schema.names[:-2]

    def read(
        self, as_of: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, excluding deleted rows; see :meth:`StoredTable.read`."""
        return (
            super().read(as_of, matching).filter(~col("_deleted")).select(*self.columns)
        )

    def upsert(self, rows: DataFrame, batch: MicroBatch | None = None) -> None:
        """Insert the rows, replacing existing rows with the same key."""
        self.commit(
            rows.withColumns(
                {"_version": lit(self.version() + 1), "_deleted": lit(False)}
            ),
            batch,
        )

    def replace(self, keys_df: DataFrame, rows: DataFrame) -> None:
        """Replace all rows matching ``keys_df`` with ``rows``, writing only inserts, updates and deletes."""
        value_columns = [name for name in self.columns if name not in self.key]
        old_df = self.read(matching=keys_df).select(
            *self.key, struct(*value_columns).alias("_old")
        )
        new_df = rows.select(*self.key, struct(*value_columns).alias("_new"))
        diff_df = old_df.join(new_df, self.key, "full").filter(
            ~col("_old").eqNullSafe(col("_new"))
        )
        version = lit(self.version() + 1).alias("_version")
        is_deleted = col("_new").isNull().alias("_deleted")
        self.commit(diff_df.select(*self.key, "_new.*", version, is_deleted))

    def _newest(self, rows: DataFrame) -> DataFrame:
        return top_k_per_group(rows, self.key, [desc("_version")], 1).drop("slot")


def make_sum_merge(*key: str) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that sums the non-key columns per key and drops keys whose sums are all zero."""

    def merge(rows: DataFrame) -> DataFrame:
        value_columns = [name for name in rows.columns if name not in key]
        sums = rows.groupBy(*key).agg(
            *(F.sum(name).alias(name) for name in value_columns)
        )
        return sums.filter(~reduce(and_, (col(name) == 0 for name in value_columns)))

    return merge


def _format_version_name(version: int, suffix: str) -> str:
    return f"{version:010d}.{suffix}"

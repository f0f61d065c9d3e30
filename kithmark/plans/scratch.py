"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

A saved result survives the loss of any executor. It also gives the optimizer a true size, so that
a later join broadcasts it only when it is small, and can split a hot key when it is not.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count_if, lit

from kithmark.sources import filesystem

MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 32 * 1024 * 1024

_application_folders: dict[str, str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = f"{tempfile.gettempdir()}/kithmark-{uuid.uuid4().hex}"
    filesystem.make_temporary_folder(spark, temp_dir)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str = "step") -> str:
    """Return a unique path that is cleaned up when the application or enclosing :func:`scratch_scope` ends."""
    return f"{_scope_folder.get() or _get_application_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch data this thread wrote in the block, to bound storage in long-running jobs."""
    scope_dir = new_scratch_path(spark, "scope")
    token = _scope_folder.set(scope_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        filesystem.remove(spark, scope_dir)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch storage and read it back, truncating its lineage."""
    return _write_and_scan(rows, new_scratch_path(rows.sparkSession))


@dataclass(frozen=True)
class Saved:
    """A materialized DataFrame and its observed metrics, as returned by :func:`save`."""

    rows: DataFrame
    count: int
    """Number of rows matching the ``counting`` predicate, or all rows if none was given."""
    total: int
    """Total row count."""
    measures: dict
    _path: str

    def is_small(self) -> bool:
        """Return whether the total row count and size on disk are within the broadcast thresholds."""
        spark = self.rows.sparkSession
        return (
            self.total <= MAX_BROADCAST_ROWS
            and filesystem.size_bytes(spark, self._path) <= MAX_BROADCAST_BYTES
        )

    def for_join(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if it is small enough."""
        return broadcast(self.rows) if self.is_small() else self.rows

    def renamed(self, *names: str) -> "Saved":
        """Return a copy with renamed columns, backed by the same files."""
        return replace(self, rows=self.rows.toDF(*names))

    def discard(self) -> None:
        """Delete the underlying files. ``rows`` must not be read afterwards."""
        filesystem.remove(self.rows.sparkSession, self._path)


def save(rows: DataFrame, counting: Column | None = None, **measures: Column) -> Saved:
    """Materialize the DataFrame and, in the same pass, count all rows and those matching ``counting``.

    Additional aggregates over all rows can be passed by name as ``measures``.
    """
    observation = Observation()
    measures |= {
        "count": count_if(lit(True) if counting is None else counting),
        "total": F.count("*"),
    }
    path = new_scratch_path(rows.sparkSession)
    saved_df = _write_and_scan(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in measures.items())
        ),
        path,
    )
    metrics = dict(observation.get)
    return Saved(saved_df, metrics.pop("count"), metrics.pop("total"), metrics, path)


def union_materialized(results: list[Saved]) -> DataFrame:
    """Union materialized results that share a schema using a single Parquet scan."""
    first_df = results[0].rows
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *(r._path for r in results)
    )


def _get_application_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        app_dir = (
            f"{get_checkpoint_folder(spark).rstrip('/')}/kithmark-{uuid.uuid4().hex}"
        )
        filesystem.make_temporary_folder(spark, app_dir)
        _application_folders[app_id] = app_dir
    return _application_folders[app_id]


def _write_and_scan(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)

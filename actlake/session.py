"""Session checks and shared scratch locations."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from actlake.fs import remove_folder

UTC_ZONES = {"UTC", "Etc/UTC", "GMT", "Etc/GMT", "Z", "+00:00", "UTC+00:00", "GMT+00:00", "Zulu", "Universal"}

#: Tables to delete at the end of the innermost open block of ``temporary_tables``.
_open_block: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar("open_block", default=None)


class SessionZoneError(RuntimeError):
    """Raised when a job that stores or shows wall-clock times runs outside a UTC session."""


def require_utc(spark: SparkSession) -> None:
    """Raise unless the session time zone is UTC.

    Stored local times are instants that read as Seoul wall-clock time in a UTC
    session; in any other session the calendar fields would silently shift.
    """
    zone = spark.conf.get("spark.sql.session.timeZone")
    if zone not in UTC_ZONES:
        raise SessionZoneError(
            f"session time zone is {zone!r}; set spark.sql.session.timeZone to UTC before loading"
        )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    This is ``spark.checkpoint.dir`` (or the context's checkpoint folder) when
    the session names one.  Otherwise it is ``_checkpoints`` under the session's
    warehouse folder, which the catalog already requires to be shared by all
    executors.  It is never a machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError("no spark.checkpoint.dir or warehouse folder; name a shared folder for intermediate data")
        root = f"{warehouse.rstrip('/')}/_checkpoints"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write a frame under the shared checkpoint folder and read it back, which cuts its lineage.

    Unlike ``checkpoint`` this computes the frame once, and the files outlive lost executors.
    """
    return _written(df, name, _open_block.get(), compression)


def _written(df: DataFrame, name: str, block: list[tuple[SparkSession, str]] | None, compression: str = "snappy") -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    if block is not None:
        block.append((df.sparkSession, path))
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete the tables that ``stored`` writes inside this block when it ends.

    Whatever reads them must be computed by then; see ``stored_result``.
    """
    made: list[tuple[SparkSession, str]] = []
    outer = _open_block.set(made)
    try:
        yield
    finally:
        _open_block.reset(outer)
        for spark, path in made:
            remove_folder(spark, path)


def stored_result(make: Callable[[], DataFrame], name: str) -> DataFrame:
    """Store the frame that ``make`` builds, then delete the tables that were stored on the way to it."""
    outer = _open_block.get()
    with temporary_tables():
        return _written(make(), name, outer)


def unique_table_name(prefix: str = "user_activity") -> str:
    """A fresh table name, so that repeated calls never collide in the catalog."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"

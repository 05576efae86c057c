"""The resumable monthly load: CSV in, day-partitioned table out.

Protocol for one load (a period) into one target table:

1. **Check** before any write: the period is 'yyyy-MM', its file exists, the
   session zone is UTC, the settings are sane and the ledger is readable.  A
   ledger entry with another source or settings fingerprint raises; a
   ``complete`` entry makes the call a no-op.  Otherwise ``started`` is recorded.
2. **Prepare**: read with the declared schema bound by header name, drop exact
   repeats (the line text of a bad line is part of its identity), add the
   Seoul calendar columns and number the rows in the load order, with a
   range-partitioned sort (:func:`actlake.operators.ordering.number_rows`).
   Chunk ``k`` holds positions ``[kC, (k+1)C)``.
3. **Pending rows**: rows of chunks the ledger has not committed.  When an
   earlier attempt started, rows it already stored for those chunks are
   subtracted with a multiset difference, so a crash between a data write and
   its ledger entry, or with only part of a write visible, never doubles rows.
4. **Write** the pending rows as day-partitioned Snappy Parquet (appending,
   never overwriting a day) and then record their chunks as ``committed``.
   Where a load has many commits, one Spark job writes the files of many of
   them aside, and each commit moves its own files into place.
5. **Publish**: reconcile stored counts per chunk against the ledger, create
   the external table if needed, register every day the load touched, and
   record ``complete`` last.

Positions follow a total order of the rows, so they do not depend on input
order, partitioning or retries, and a resumed load stores exactly the rows
of an uninterrupted one.
"""

from __future__ import annotations

import hashlib
import json
import math
import re
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actlake.functions.localtime import DEFAULT_ZONE, local_calendar
from actlake.functions.text import PERIOD_PATTERN
from actlake.operators.ordering import number_rows, order_columns, release_numbering
from actlake.schema import CHUNK_ID, CORRUPT_COLUMN, EVENT_COLUMNS, LOAD_ID, PARTITION_COLUMNS, STORED_COLUMNS, TABLE_COLUMNS
from actlake.session import require_utc
from actlake.sources.monthly_csv import monthly_path, read_activity_csv, source_files
from actlake.store import catalog, layout
from actlake.store.ledger import Ledger, LoadState
from actlake.store.sink import COMMIT, append_days, read_store, staged_days

DEFAULT_CHUNK_SIZE = 100_000

#: Commits whose files the first write of a load prepares.
COMMITS_AHEAD = 32

Progress = Callable[[str, dict], None]


class LoadArgumentError(ValueError):
    """Raised before any write when the load's arguments are invalid."""


class SourceChangedError(RuntimeError):
    """Raised before any write when the source differs from an earlier attempt."""


class SettingsChangedError(RuntimeError):
    """Raised before any write when the settings differ from an earlier attempt."""


class ReconcileError(RuntimeError):
    """Raised instead of completing a load when stored rows disagree with the ledger."""


@dataclass(frozen=True)
class LoadSettings:
    chunk_size: int = DEFAULT_CHUNK_SIZE
    dedupe: bool = True
    zone: str = DEFAULT_ZONE
    # Chunks per data write and ledger commit; None writes all pending chunks at once.
    chunks_per_commit: int | None = None
    # Range partitions used to number rows; None uses spark.sql.shuffle.partitions.
    order_partitions: int | None = None

    def text(self) -> str:
        return f"chunk_size={self.chunk_size};dedupe={str(self.dedupe).lower()};zone={self.zone}"


@dataclass(frozen=True)
class LoadTarget:
    """Where a load goes: the store folder, the table name and the ledger folder."""

    store_path: str
    table: str
    ledger_path: str | None = None

    @property
    def ledger(self) -> str:
        return self.ledger_path or f"{self.store_path.rstrip('/')}_ledger"

    def open_ledger(self, spark: SparkSession) -> Ledger:
        return Ledger(spark, self.ledger, self.table.lower(), self.store_path)


@dataclass
class LoadResult:
    load_id: str
    status: str
    rows: int = 0
    rows_added: int = 0
    chunks: int = 0
    days: list = field(default_factory=list)


def _noop(step: str, info: dict) -> None:
    return None


def check_period(period: str) -> str:
    if not isinstance(period, str) or not re.fullmatch(PERIOD_PATTERN, period):
        raise LoadArgumentError(f"period must be yyyy-MM, got {period!r}")
    return period


def check_settings(settings: LoadSettings) -> None:
    if not isinstance(settings.chunk_size, int) or settings.chunk_size <= 0:
        raise LoadArgumentError(f"chunk size must be a positive integer, got {settings.chunk_size!r}")
    if settings.chunks_per_commit is not None and settings.chunks_per_commit <= 0:
        raise LoadArgumentError("chunks_per_commit must be positive")


def source_fingerprint(spark: SparkSession, path: str) -> str:
    """Hash of the source files' names, sizes and modification times."""
    files = source_files(spark, path)
    text = json.dumps([(f.path.rsplit("/", 1)[-1], f.size, f.modified) for f in files])
    return hashlib.sha256(text.encode()).hexdigest()


def prepare_rows(rows: DataFrame, load_id: str, settings: LoadSettings) -> DataFrame:
    """Distinct (or all) rows with calendar columns, load order position and chunk id."""
    keep = rows.select(*EVENT_COLUMNS, CORRUPT_COLUMN)
    order = order_columns(EVENT_COLUMNS + [CORRUPT_COLUMN])
    positioned = number_rows(keep, order, num_partitions=settings.order_partitions, persist=True, distinct=settings.dedupe)
    cal = local_calendar("event_time", settings.zone)
    out = positioned.withColumns(
        {
            **cal,
            CHUNK_ID: F.floor(F.col("position") / F.lit(settings.chunk_size)).cast("bigint"),
            LOAD_ID: F.lit(load_id),
        }
    )
    out._numbering_cache = getattr(positioned, "_numbering_cache", None)
    return out


def chunk_ranges(n: int, chunk_size: int) -> dict[int, tuple[int, int]]:
    k = math.ceil(n / chunk_size) if n else 0
    return {i: (i * chunk_size, min((i + 1) * chunk_size, n)) for i in range(k)}


def _common_fields(load_id: str, source: str, settings: LoadSettings) -> dict:
    fingerprint = hashlib.sha256(f"{source}|{settings.text()}".encode()).hexdigest()
    return {"load_id": load_id, "fingerprint": fingerprint, "source": source, "settings": settings.text()}


def load_entries(load_id: str, source: str, settings: LoadSettings, ranges: dict[int, tuple[int, int]]) -> list[dict]:
    """All ledger entries of a load that is complete at once."""
    common = _common_fields(load_id, source, settings)
    return [
        {**common, "status": "started"},
        *({**common, "status": "committed", "chunk_id": k, "start_row": a, "end_row": b} for k, (a, b) in ranges.items()),
        {**common, "status": "complete", "rows": max((b for _, b in ranges.values()), default=0), "chunks": len(ranges)},
    ]


def load_period(
    spark: SparkSession,
    csv_root: str,
    period: str,
    target: LoadTarget,
    settings: LoadSettings = LoadSettings(),
    progress: Progress | None = None,
) -> LoadResult:
    """Load ``<csv_root>/<period>.csv`` into the target table (see the module docstring)."""
    check_period(period)
    check_settings(settings)
    require_utc(spark)
    catalog.split_table_name(target.table)
    path = monthly_path(csv_root, period)
    if not source_files(spark, path):
        raise LoadArgumentError(f"no activity file for period {period} at {path}")
    source = source_fingerprint(spark, path)
    wide_ids = layout.has_wide_ids(spark, target.store_path)
    return load_rows(spark, lambda: read_activity_csv(spark, path, wide_ids), period, source, target, settings, progress)


def load_rows(
    spark: SparkSession,
    read_rows: Callable[[], DataFrame],
    load_id: str,
    source: str,
    target: LoadTarget,
    settings: LoadSettings = LoadSettings(),
    progress: Progress | None = None,
) -> LoadResult:
    """Run the load protocol for typed rows produced by ``read_rows``.

    ``read_rows`` returns the nine event columns plus ``_corrupt_record``; it is
    called only after the checks pass.  ``source`` fingerprints the input so a
    resumed attempt can prove it reads the same data.
    """
    progress = progress or _noop
    check_settings(settings)
    require_utc(spark)
    catalog.split_table_name(target.table)
    ledger = target.open_ledger(spark)
    state = ledger.state(load_id)
    settings_text = settings.text()
    if state.sources and state.sources != {source}:
        raise SourceChangedError(f"source of load {load_id} changed since its first attempt")
    if state.settings and state.settings != {settings_text}:
        raise SettingsChangedError(
            f"settings of load {load_id} changed: ledger has {sorted(state.settings)}, call has {settings_text}"
        )
    common = _common_fields(load_id, source, settings)
    if state.complete:
        catalog.publish_days(spark, target.table, target.store_path, [])
        progress("already_complete", {"load_id": load_id})
        return LoadResult(load_id, "already_complete", rows=int(state.rows or 0))
    resumed = state.started
    if not resumed:
        ledger.append([{**common, "status": "started"}])
    progress("started", {"load_id": load_id, "resumed": resumed})

    prepared = prepare_rows(read_rows(), load_id, settings)
    try:
        return _load_prepared(spark, prepared, load_id, target, settings, ledger, state, common, progress)
    finally:
        release_numbering(prepared)


def _load_prepared(spark, prepared, load_id, target, settings, ledger, state, common, progress) -> LoadResult:
    per_day = prepared.groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("n")).collect()
    n = sum(r.n for r in per_day)
    ranges = chunk_ranges(n, settings.chunk_size)
    days = [tuple(r[:3]) for r in per_day]
    for k, rng in state.committed.items():
        if ranges.get(k) != rng:
            raise SourceChangedError(f"committed chunk {k} of load {load_id} no longer matches the source")
    pending_ids = sorted(set(ranges) - set(state.committed))

    added = _write_pending(spark, prepared, pending_ids, state, target, days, settings, ledger, common, ranges, progress)

    assert_reconciled(spark, target, load_id, days, len(ranges))
    progress("reconciled", {"load_id": load_id})
    catalog.publish_days(spark, target.table, target.store_path, days)
    progress("registered", {"days": len(days)})
    ledger.append([{**common, "status": "complete", "rows": n, "chunks": len(ranges)}])
    progress("complete", {"load_id": load_id, "rows": n})
    return LoadResult(load_id, "loaded", rows=n, rows_added=added, chunks=len(ranges), days=days)


def _write_pending(spark, prepared, pending_ids, state: LoadState, target: LoadTarget, days, settings,
                   ledger: Ledger, common, ranges, progress) -> int:
    if not pending_ids:
        return 0
    per = settings.chunks_per_commit or len(pending_ids)
    commits = [pending_ids[i : i + per] for i in range(0, len(pending_ids), per)]
    partial = _partly_stored(spark, state, target, days, common["load_id"]) if state.started and days else None
    entries = [
        [{**common, "status": "committed", "chunk_id": k, "start_row": ranges[k][0], "end_row": ranges[k][1]} for k in group]
        for group in commits
    ]
    done, ahead = 0, COMMITS_AHEAD
    while done < len(commits):
        # Twice as many commits per write as before: few passes over the rows, and a stop loses little next to what is stored.
        batch = range(done, min(done + ahead, len(commits)))
        done, ahead = batch.stop, 2 * ahead
        rows = _missing_rows(prepared, [k for i in batch for k in commits[i]], partial)
        if len(batch) == 1:
            append_days(rows.select(*STORED_COLUMNS), target.store_path, rebalance=False, days=days)
            progress("written", {"chunks": commits[batch[0]]})
            ledger.append(entries[batch[0]])
            progress("committed", {"chunks": commits[batch[0]]})
            continue
        plan = spark.createDataFrame([(k, i) for i in batch for k in commits[i]], f"{CHUNK_ID} bigint, {COMMIT} bigint")
        with (
            staged_days(rows.join(F.broadcast(plan), CHUNK_ID), target.store_path) as store_commit,
            ledger.staged({i: entries[i] for i in batch}) as record_commit,
        ):
            for i in batch:
                store_commit(i)
                progress("written", {"chunks": commits[i]})
                record_commit(i)
                progress("committed", {"chunks": commits[i]})
    return sum(ranges[k][1] - ranges[k][0] for k in pending_ids)


def _partly_stored(spark, state: LoadState, target: LoadTarget, days, load_id: str) -> tuple[DataFrame, list[int]] | None:
    """Rows that an earlier attempt stored for chunks it never committed, and those chunks; None if there are none."""
    rows = read_store(spark, target.store_path, days).where(F.col(LOAD_ID) == F.lit(load_id)).select(*STORED_COLUMNS)
    chunks = sorted({r[0] for r in rows.select(CHUNK_ID).distinct().collect()} - set(state.committed))
    return (rows, chunks) if chunks else None


def _missing_rows(prepared: DataFrame, chunks: list[int], partial: tuple[DataFrame, list[int]] | None) -> DataFrame:
    """The rows of ``chunks``, given in ascending order, that the store lacks."""
    stored, doubtful = partial or (None, [])
    doubtful = sorted(set(doubtful) & set(chunks))
    rows = _of_chunks(prepared, sorted(set(chunks) - set(doubtful))).select(*STORED_COLUMNS)
    if not doubtful:
        return rows
    rest = _of_chunks(prepared, doubtful).select(*STORED_COLUMNS).exceptAll(_of_chunks(stored, doubtful))
    return rows.unionByName(rest.hint("rebalance", CHUNK_ID))


def _of_chunks(rows: DataFrame, chunks: list[int]) -> DataFrame:
    if not chunks:
        return rows.where(F.lit(False))
    rows = rows.where(F.col(CHUNK_ID).between(chunks[0], chunks[-1]))
    if len(chunks) == chunks[-1] - chunks[0] + 1:
        return rows
    ids = rows.sparkSession.createDataFrame([(k,) for k in chunks], f"{CHUNK_ID} bigint")
    return rows.join(F.broadcast(ids), CHUNK_ID, "left_semi")


def complete_rows(spark: SparkSession, target: LoadTarget) -> DataFrame:
    """The table's rows without those of loads that are running or have stopped partway."""
    entries = target.open_ledger(spark).current()
    complete = entries.where(F.col("status") == "complete").select(F.col("load_id").alias(LOAD_ID)).distinct()
    return read_store(spark, target.store_path).join(complete, LOAD_ID, "left_semi").select(*TABLE_COLUMNS)


def reconcile_counts(spark: SparkSession, target: LoadTarget, load_ids: list[str] | None = None,
                     days: list[tuple] | None = None) -> DataFrame:
    """Ledger ranges against stored row counts, per (load_id, chunk_id).

    Returns load_id, chunk_id, ledger_rows, stored_rows and matches; a chunk
    stored but missing from the ledger (or the reverse) never matches.  Rows
    that were erased since, or that an earlier loader stored without tags, don't
    count on either side.
    """
    ledger = target.open_ledger(spark)
    committed = ledger.committed_frame(load_ids).withColumnRenamed("rows", "ledger_rows")
    stored = read_store(spark, target.store_path, days).where(F.col(LOAD_ID).isNotNull())
    if load_ids is not None:
        stored = stored.where(F.col(LOAD_ID).isin(load_ids))
    counts = stored.groupBy(F.col(LOAD_ID).alias("load_id"), F.col(CHUNK_ID).alias("chunk_id")).agg(
        F.count(F.lit(1)).alias("stored_rows")
    )
    # One shuffle: both sides as rows of (load, chunk, ledger count, stored count), summed per chunk.
    both = committed.select("load_id", "chunk_id", "ledger_rows", F.lit(None).cast("bigint").alias("stored_rows")).unionByName(
        counts.select("load_id", "chunk_id", F.lit(None).cast("bigint").alias("ledger_rows"), "stored_rows")
    )
    joined = both.groupBy("load_id", "chunk_id").agg(
        F.max("ledger_rows").alias("ledger_rows"), F.max("stored_rows").alias("stored_rows")
    )
    return joined.select(
        "load_id",
        "chunk_id",
        F.col("ledger_rows").cast("bigint").alias("ledger_rows"),
        F.coalesce(F.col("stored_rows"), F.lit(0)).cast("bigint").alias("stored_rows"),
        F.coalesce(F.col("ledger_rows") == F.coalesce("stored_rows", F.lit(0)), F.lit(False)).alias("matches"),
    )


def assert_reconciled(spark: SparkSession, target: LoadTarget, load_id: str, days: list[tuple], chunks: int) -> None:
    """Raise unless the stored rows per chunk equal the ledger's committed ranges for this load.

    Both sides have one row per chunk of this load, so they are compared on
    the driver: stored counts come from a grouped count over the touched days,
    the ranges from a fresh read of the ledger.
    """
    if not days:
        return
    stored = (
        read_store(spark, target.store_path, days)
        .where(F.col(LOAD_ID) == F.lit(load_id))
        .groupBy(CHUNK_ID)
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    )
    have = {int(r[CHUNK_ID]): int(r["n"]) for r in stored}
    ledger = target.open_ledger(spark).state(load_id)
    want = {k: end - start - ledger.absent.get(k, 0) for k, (start, end) in ledger.committed.items()}
    have = {k: have.get(k, 0) for k in have | want}
    if have != want:
        bad = sorted(k for k in set(have) | set(want) if have.get(k) != want.get(k))[:5]
        raise ReconcileError(
            f"load {load_id} does not reconcile with its ledger at chunks {bad}: "
            f"stored {[have.get(k) for k in bad]}, ledger {[want.get(k) for k in bad]}"
        )
    if len(want) != chunks:
        raise ReconcileError(f"load {load_id} has {len(want)} committed chunks, expected {chunks}")

"""Correcting loaded data: a month's new delivery, and the erasure of shoppers.

Both write the days concerned anew (see :mod:`actlake.store.compaction`).  Their ledger entries are written
first and name the generation of files they belong to, so rows and ledger change with one step; a run that
stopped before it leaves everything as it was, and one that stopped later is finished by the next run.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actlake.schema import CHUNK_ID, EVENT_COLUMNS, LOAD_ID, PARTITION_COLUMNS, STORED_COLUMNS
from actlake.operators.ordering import release_numbering
from actlake.session import require_utc
from actlake.sources.monthly_csv import monthly_path, read_activity_csv, source_files
from actlake.store import layout
from actlake.store.compaction import finish_switches, rewrite_days, set_aside_replaced
from actlake.store.loader import (
    LoadArgumentError, LoadResult, LoadSettings, LoadTarget, check_period, check_settings, chunk_ranges, load_entries,
    prepare_rows, source_fingerprint,
)
from actlake.store.sink import read_store
from actlake.store.user_ids import full_user_id

#: The partition of rows without a time; a rewrite that concerns no other day rewrites this one.
NO_TIME = (None, None, None)


def replace_period(spark: SparkSession, csv_root: str, period: str, target: LoadTarget,
                   settings: LoadSettings = LoadSettings()) -> LoadResult:
    """Replace a complete load by the corrected file that now lies at ``<csv_root>/<period>.csv``.

    Rows of other loads stay, also where they share a day with the old or the new rows.  Running it again
    with the same file and settings changes nothing.  A shopper who was erased returns if the new file has
    them.
    """
    check_period(period)
    check_settings(settings)
    require_utc(spark)
    path = monthly_path(csv_root, period)
    if not source_files(spark, path):
        raise LoadArgumentError(f"no activity file for period {period} at {path}")
    finish_switches(spark, target.table, target.store_path)
    ledger = target.open_ledger(spark)
    state, source = ledger.state(period), source_fingerprint(spark, path)
    if not state.complete or state.untagged:
        raise LoadArgumentError(f"period {period} has no complete load whose rows are all tagged")
    if state.sources == {source} and state.settings == {settings.text()}:
        return LoadResult(period, "already_complete", rows=int(state.rows or 0))

    prepared = prepare_rows(read_activity_csv(spark, path, layout.has_wide_ids(spark, target.store_path)), period, settings)
    try:
        own = F.col(LOAD_ID).eqNullSafe(period)
        old_days = read_store(spark, target.store_path).where(own).select(*PARTITION_COLUMNS).distinct().collect()
        new_days = prepared.groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("n")).collect()
        n = sum(r.n for r in new_days)
        days = list({tuple(r[:3]) for r in (*old_days, *new_days)}) or [NO_TIME]
        generation, ranges = layout.next_generation(spark, target.store_path), chunk_ranges(n, settings.chunk_size)
        ledger.append([e | {"generation": generation} for e in load_entries(period, source, settings, ranges)])
        others = read_store(spark, target.store_path, days).where(~own)
        rewrite_days(spark, target.table, target.store_path, days, others.unionByName(prepared.select(*STORED_COLUMNS)), generation)
    finally:
        release_numbering(prepared)
    return LoadResult(period, "replaced", rows=n, rows_added=n, chunks=len(ranges), days=days)


def erase_users(spark: SparkSession, target: LoadTarget, user_ids: DataFrame, headers: Sequence[Sequence[str]] = (EVENT_COLUMNS,)) -> int:
    """Erase all stored rows of the users in the first column of ``user_ids``; return how many rows went.

    Ids have 64 bits, as in the monthly files, whose ``headers`` show where a line kept for a too long id has
    it.  The ledger notes the number of erased rows per chunk, so later reruns and reconciliations agree with
    the store.  Replaced files are moved out of the store, into a folder ``<store>_replaced``; delete it to
    be rid of the data.  Every load of the table must be complete: resuming one would bring rows back.
    """
    finish_switches(spark, target.table, target.store_path)
    ledger = target.open_ledger(spark)
    complete = F.max(F.when(F.col("status") == "complete", True))
    unfinished = ledger.current().groupBy("load_id").agg(complete.alias("complete")).where("complete is null").collect()
    if unfinished:
        raise LoadArgumentError(f"finish these loads first: {sorted(r.load_id for r in unfinished)}")
    ids = user_ids.select(F.col(user_ids.columns[0]).cast("long").alias("erased_id")).distinct()
    listed = lambda rows, how: rows.withColumn("full_id", full_user_id(headers)).join(ids, F.col("full_id") == F.col("erased_id"), how)

    found = listed(read_store(spark, target.store_path), "left_semi")
    counts = found.groupBy(*PARTITION_COLUMNS, LOAD_ID, CHUNK_ID).agg(F.count(F.lit(1)).alias("n")).collect()
    if counts:
        generation, per_chunk = layout.next_generation(spark, target.store_path), Counter()
        for r in counts:
            per_chunk[r[LOAD_ID], r[CHUNK_ID]] += r.n
        ledger.append([
            {"load_id": load, "chunk_id": chunk, "status": "erased", "rows": n, "generation": generation}
            for (load, chunk), n in per_chunk.items() if load is not None
        ])
        days = list({tuple(r[:3]) for r in counts})
        rewrite_days(spark, target.table, target.store_path, days, listed(read_store(spark, target.store_path, days), "left_anti"), generation)
    set_aside_replaced(spark, target.table, target.store_path)
    return sum(r.n for r in counts)

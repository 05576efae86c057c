"""Taking over a store that an earlier loader wrote without tags or ledger.

Its restarts may have skipped rows or stored them twice.  Stored rows are compared with the monthly files as
multisets, and only the days that differ are written anew.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actlake.operators.ordering import release_numbering
from actlake.schema import CHUNK_ID, LOAD_ID, PARTITION_COLUMNS, STORED_COLUMNS, TABLE_COLUMNS
from actlake.session import require_utc
from actlake.sources.monthly_csv import monthly_path, read_activity_csv
from actlake.store import catalog, layout
from actlake.store.compaction import finish_switches, rewrite_days
from actlake.store.loader import LoadSettings, LoadTarget, chunk_ranges, load_entries, prepare_rows, source_fingerprint
from actlake.store.sink import day_filter, read_store

_DIFFERENCES = "year int, month int, day int, missing_rows bigint, surplus_rows bigint"


def day_differences(stored: DataFrame, wanted: DataFrame) -> DataFrame:
    """Days on which the table's rows differ: year, month, day, missing_rows, surplus_rows.

    Rows are equal if all columns of the table are.  Copies that are too few are missing, others surplus.
    Only days whose row counts or sums of row hashes (two of 64 bits) differ are compared row by row.
    """
    counted = stored.select(*TABLE_COLUMNS, F.lit(-1).alias("n")).unionByName(wanted.select(*TABLE_COLUMNS, F.lit(1).alias("n")))
    hashes = [F.xxhash64(*TABLE_COLUMNS), F.xxhash64(F.lit("second"), *reversed(TABLE_COLUMNS))]
    sums = [F.sum(F.col("n") * h.cast("decimal(20,0)")).alias(f"hash_{i}") for i, h in enumerate(hashes)]
    digests = counted.groupBy(*PARTITION_COLUMNS).agg(F.sum("n").alias("rows"), *sums)
    days = [tuple(r[:3]) for r in digests.where("rows != 0 OR hash_0 != 0 OR hash_1 != 0").collect()]
    off = counted.where(day_filter(days)).groupBy(*TABLE_COLUMNS).agg(F.sum("n").alias("n")).where("n != 0")
    return off.groupBy(*PARTITION_COLUMNS).agg(
        F.sum(F.greatest("n", F.lit(0))).alias("missing_rows"), F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("surplus_rows")
    )


def adopt_store(spark: SparkSession, csv_root: str, periods: list[str], target: LoadTarget,
                settings: LoadSettings = LoadSettings()) -> DataFrame:
    """Make the store hold exactly what loading ``periods`` would, and record them as complete.

    Returns the differences found, one row per day.  Afterwards loads of these months write nothing, and a
    second call finds nothing.  Rows on days without a difference keep their files and have no tags; the
    ledger notes how many of each chunk there are.
    """
    require_utc(spark)
    finish_switches(spark, target.table, target.store_path)
    ledger = target.open_ledger(spark)
    if all(ledger.state(period).complete for period in periods):
        catalog.publish_days(spark, target.table, target.store_path, [])
        return spark.createDataFrame([], _DIFFERENCES)
    months = {p: prepare_rows(read_activity_csv(spark, monthly_path(csv_root, p)), p, settings) for p in periods}
    try:
        wanted = reduce(DataFrame.unionByName, (rows.select(*STORED_COLUMNS) for rows in months.values()))
        found = day_differences(read_store(spark, target.store_path), wanted).collect()
        days = [tuple(r[:3]) for r in found]
        generation = layout.next_generation(spark, target.store_path) if days else None
        tagged = F.coalesce(day_filter(days), F.lit(False))
        chunks = wanted.groupBy(LOAD_ID, CHUNK_ID).agg(F.count(F.lit(1)).alias("n"), F.count_if(~tagged).alias("untagged")).collect()
        entries = []
        for period in periods:
            own = [r for r in chunks if r[LOAD_ID] == period]
            ranges = chunk_ranges(sum(r.n for r in own), settings.chunk_size)
            entries += load_entries(period, source_fingerprint(spark, monthly_path(csv_root, period)), settings, ranges)
            entries += [{"load_id": period, "chunk_id": r[CHUNK_ID], "status": "untagged", "rows": r.untagged} for r in own if r.untagged]
        ledger.append([e | {"generation": generation} for e in entries])
        if days:
            rewrite_days(spark, target.table, target.store_path, days, wanted.where(tagged), generation)
    finally:
        for rows in months.values():
            release_numbering(rows)
    catalog.publish_days(spark, target.table, target.store_path, [])
    return spark.createDataFrame(found, _DIFFERENCES)

import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from actlake.schema import EVENT_COLUMNS
from actlake.session import unique_table_name
from actlake.sources.monthly_csv import read_activity_csv, write_monthly_csv
from actlake.store import catalog
from actlake.store.loader import LoadSettings, LoadTarget, load_period, prepare_rows


def _rows(spark, table):
    return sorted(
        (tuple("" if v is None else str(v) for v in r) for r in spark.table(table).collect())
    )


def _csv_from_log(spark, data_dir, root, period="2023-11", shuffle=False):
    log = spark.read.parquet(f"{data_dir}/activity_log.parquet").where(F.col("period") == period)
    if shuffle:
        log = log.orderBy(F.xxhash64(*[F.col(c) for c in EVENT_COLUMNS]))
    write_monthly_csv(spark, log, root)


def test_stored_rows_do_not_depend_on_chunks_order_or_partitions(spark, scratch, odd):
    _csv_from_log(spark, odd, f"{scratch}/a")
    _csv_from_log(spark, odd, f"{scratch}/b", shuffle=True)
    results = []
    for i, (root, settings) in enumerate([
        (f"{scratch}/a", LoadSettings(chunk_size=100_000)),
        (f"{scratch}/a", LoadSettings(chunk_size=997, order_partitions=3)),
        (f"{scratch}/b", LoadSettings(chunk_size=1500, order_partitions=11, chunks_per_commit=2)),
    ]):
        target = LoadTarget(f"{scratch}/store{i}", unique_table_name())
        load_period(spark, root, "2023-11", target, settings)
        results.append(_rows(spark, target.table))
    assert results[0] == results[1] == results[2]


def test_day_read_prunes_partitions_and_files_are_snappy(spark, scratch, sf001):
    _csv_from_log(spark, sf001, f"{scratch}/csv")
    target = LoadTarget(f"{scratch}/store", unique_table_name())
    load_period(spark, f"{scratch}/csv", "2023-11", target)
    day = catalog.read_days(spark, target.table, [(2023, 11, 15)])
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "isnotnull(year" in plan
    files = day.inputFiles()
    assert files and all("year=2023/month=11/day=15" in f for f in files)
    local = glob.glob(os.path.join(target.store_path.replace("file:", ""), "year=*", "month=*", "day=*", "*.parquet"))
    assert local
    for path in local:
        meta = pq.ParquetFile(path).metadata
        assert all(meta.row_group(i).column(0).compression == "SNAPPY" for i in range(meta.num_row_groups))


def test_load_plan_never_gathers_event_rows_in_one_partition(spark, scratch, sf001):
    _csv_from_log(spark, sf001, f"{scratch}/csv")
    rows = read_activity_csv(spark, f"{scratch}/csv/2023-11.csv")
    prepared = prepare_rows(rows, "2023-11", LoadSettings())
    lines = prepared._jdf.queryExecution().executedPlan().toString().splitlines()
    # Event rows are never gathered into one partition; the per-range offsets arrive as a small broadcast.
    assert not any("Exchange SinglePartition" in line for line in lines)
    assert any("BroadcastExchange" in line for line in lines)
    assert any("Exchange rangepartitioning(event_time" in line for line in lines)
    assert not any("Exchange hashpartitioning(user_session" in line for line in lines)
    from actlake.operators.ordering import release_numbering

    release_numbering(prepared)

"""Shared ledgers, lost tables, many days and odd arguments."""

import datetime as dt

import pytest

from actlake import fs
from actlake.functions.text import is_valid_period
from actlake.session import unique_table_name
from actlake.store import catalog, layout
from actlake.store.compaction import compact_days, replaced_files
from actlake.store.ledger import Ledger
from actlake.store.loader import LoadArgumentError, LoadSettings, LoadTarget, check_period, complete_rows, load_period, reconcile_counts
from actlake.store.sink import day_filter
from actlake.streaming.ingest import ingest_monthly_files
from tests.test_loader import EDGE_CSV, _many_lines, write_csv


def test_tables_sharing_a_ledger_both_load(spark, scratch):
    write_csv(f"{scratch}/csv", "2019-10.csv", EDGE_CSV)
    for name in ("a", "b"):
        target = LoadTarget(f"{scratch}/{name}", unique_table_name(), f"{scratch}/ledger")
        assert load_period(spark, f"{scratch}/csv", "2019-10", target).status == "loaded"
        assert spark.table(target.table).count() == 9


def test_rerun_restores_a_dropped_table_without_writing(spark, scratch):
    write_csv(f"{scratch}/csv", "2019-10.csv", EDGE_CSV)
    target = LoadTarget(f"{scratch}/store", unique_table_name())
    load_period(spark, f"{scratch}/csv", "2019-10", target)
    files = fs.list_data_files(spark, target.store_path)
    spark.sql(f"DROP TABLE {target.table}")
    assert load_period(spark, f"{scratch}/csv", "2019-10", target).status == "already_complete"
    assert spark.table(target.table).count() == 9 and fs.list_data_files(spark, target.store_path) == files


def test_thousands_of_days(spark, scratch):
    write_csv(f"{scratch}/csv", "2019-10.csv", EDGE_CSV)
    target = LoadTarget(f"{scratch}/store", unique_table_name())
    load_period(spark, f"{scratch}/csv", "2019-10", target)
    start = dt.date(2012, 1, 1)
    days = [(d.year, d.month, d.day) for d in (start + dt.timedelta(i) for i in range(4000))]
    table = spark.table(target.table)
    assert catalog.read_days(spark, target.table, days).count() == table.where("year between 2012 and 2022").count()
    assert table.where(day_filter([(None, None, None)])).count() == table.where("year is null").count()
    assert table.where(day_filter([])).count() == 0


def test_final_line_feed_is_no_period(spark):
    rows = spark.createDataFrame([("2023-11",), ("2023-11\n",), ("2023-13",), (None,)], "p string")
    assert [r[0] for r in rows.select(is_valid_period("p")).collect()] == [True, False, False, False]
    with pytest.raises(LoadArgumentError):
        check_period("2023-11\n")


def test_later_loads_keep_compacted_days_in_use(spark, scratch):
    target = LoadTarget(f"{scratch}/store", unique_table_name())
    for period in ("2019-09", "2019-10"):
        write_csv(f"{scratch}/csv", f"{period}.csv", EDGE_CSV)
        load_period(spark, f"{scratch}/csv", period, target)
    days = catalog.registered_days(spark, target.table)
    assert set(compact_days(spark, target.table, target.store_path)) == days
    compacted = {f.file_path for f in layout.stored_files(spark, target.store_path).where("in_use").collect()}
    write_csv(f"{scratch}/csv", "2019-11.csv", EDGE_CSV)
    load_period(spark, f"{scratch}/csv", "2019-11", target)

    in_use = {f.file_path for f in layout.stored_files(spark, target.store_path).where("in_use").collect()}
    assert compacted < in_use and all("/_compacted/" in path for path in in_use)
    replaced = replaced_files(spark, target.table, target.store_path).collect()
    assert replaced and not {f.file_path for f in replaced} & in_use
    fs.rename(spark, layout.day_folder(target.store_path, replaced[0][:3]), f"{scratch}/replaced-day")
    for _ in range(2):
        assert spark.table(target.table).count() == 27
        assert catalog.registered_days(spark, target.table) == days
        assert reconcile_counts(spark, target).where("not matches").isEmpty()
        assert catalog.partition_differences(spark, target.table).isEmpty()
        spark.sql(f"DROP TABLE {target.table}")
        load_period(spark, f"{scratch}/csv", "2019-09", target)


def test_stopped_load_shows_in_neither_complete_rows_nor_the_catalog_until_repaired(spark, scratch):
    write_csv(f"{scratch}/csv", "2019-10.csv", EDGE_CSV)
    target = LoadTarget(f"{scratch}/store", unique_table_name())

    def stop(step, info):
        if step == "reconciled":
            raise InterruptedError

    with pytest.raises(InterruptedError):
        load_period(spark, f"{scratch}/csv", "2019-10", target, progress=stop)
    assert complete_rows(spark, target).count() == 0
    catalog.create_external_table(spark, target.table, target.store_path)
    missing = catalog.partition_differences(spark, target.table).collect()
    assert missing and all(r.in_store and not r.registered for r in missing)
    catalog.recover_partitions(spark, target.table)
    assert catalog.partition_differences(spark, target.table).isEmpty() and spark.table(target.table).count() == 9
    load_period(spark, f"{scratch}/csv", "2019-10", target)
    assert complete_rows(spark, target).count() == 9


def test_streamed_file_without_rows_gets_a_complete_entry(spark, scratch):
    write_csv(f"{scratch}/csv", "2019-10.csv", EDGE_CSV.splitlines()[0] + "\n")
    target = LoadTarget(f"{scratch}/store", unique_table_name())
    ingest_monthly_files(spark, f"{scratch}/csv", target, f"{scratch}/checkpoint").awaitTermination()
    assert Ledger(spark, target.ledger, target.table).state("2019-10").complete
    assert spark.table(target.table).count() == 0


def test_a_compacted_day_of_several_files_is_left_alone(spark, scratch):
    write_csv(f"{scratch}/csv", "2019-10.csv", _many_lines(1400))
    target = LoadTarget(f"{scratch}/store", unique_table_name())
    load_period(spark, f"{scratch}/csv", "2019-10", target, LoadSettings(chunk_size=20, chunks_per_commit=1))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1000")
    try:
        assert compact_days(spark, target.table, target.store_path)
        assert len(spark.table(target.table).where("day = 1").inputFiles()) > 1
        assert compact_days(spark, target.table, target.store_path) == []
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert spark.table(target.table).distinct().count() == 1400

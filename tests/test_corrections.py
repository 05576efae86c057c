"""Corrected months, erased shoppers, wider ids, adopted stores and the sales that follow them."""

import pytest
from pyspark.sql import functions as F

from actlake import fs
from actlake.schema import TABLE_COLUMNS
from actlake.session import unique_table_name
from actlake.store import catalog, compaction, corrections, layout
from actlake.store.adoption import adopt_store
from actlake.store.compaction import compact_days, replaced_files
from actlake.store.corrections import erase_users, replace_period
from actlake.store.daily_sales import read_daily_sales, refresh_daily_sales
from actlake.store.loader import LoadArgumentError, LoadSettings, LoadTarget, ReconcileError, SourceChangedError, load_period, reconcile_counts
from actlake.store.sink import append_days, read_store
from actlake.store.user_ids import widen_user_ids
from tests.test_loader import write_csv

HEAD = "event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session\n"
# Made up for the test: two months that share a day in Seoul, and ids beyond 32 bits.
OCTOBER = HEAD + """2019-10-30 01:00:00 UTC,view,1,1,home.lamp,acme,1.50,1,a
2019-10-31 15:00:00 UTC,purchase,1,1,home.lamp,acme,1.50,1,b
2019-10-31 15:00:00 UTC,purchase,1,1,home,acme,2.00,5000000000,c
,purchase,1,1,home,acme,2.00,7,d
"""
NOVEMBER = HEAD + """2019-10-31 16:00:00 UTC,purchase,2,1,home.rug,"a, b",3.00,1,e
2019-11-05 01:00:00 UTC,purchase,2,1,,acme,4.00,6000000000,f
"""
CORRECTED = HEAD + """2019-10-29 01:00:00 UTC,view,9,1,home.lamp,acme,1.50,1,new
2019-10-31 15:00:00 UTC,cart,9,1,home.lamp,acme,1.50,2,new
"""


def _loaded(spark, scratch):
    write_csv(f"{scratch}/csv", "2019-10.csv", OCTOBER)
    write_csv(f"{scratch}/csv", "2019-11.csv", NOVEMBER)
    target = LoadTarget(f"{scratch}/store", unique_table_name())
    for period in ("2019-10", "2019-11"):
        load_period(spark, f"{scratch}/csv", period, target, LoadSettings(chunk_size=2))
    return target


def _sessions(spark, target):
    """The table's rows by session, after a look at ledger, catalog and replaced files."""
    assert reconcile_counts(spark, target).where("not matches").isEmpty()
    assert catalog.partition_differences(spark, target.table).isEmpty()
    read = {path.split(":", 1)[1].lstrip("/") for path in spark.table(target.table).inputFiles()}
    assert not read & {r.file_path.split(":", 1)[1].lstrip("/") for r in replaced_files(spark, target.table, target.store_path).collect()}
    return sorted(r.user_session for r in spark.table(target.table).collect())


def _stop_after(monkeypatch, place, name):
    """Let the step happen, and end the run there, as a lost process would."""
    step = getattr(place, name)

    def stopped(*args, **kwargs):
        step(*args, **kwargs)
        raise InterruptedError(name)

    monkeypatch.setattr(place, name, stopped)


@pytest.mark.parametrize("place,name", [(corrections.layout, "next_generation"), (compaction.layout, "log_generation"), (compaction.catalog, "switch_days")])
def test_a_stopped_correction_is_finished_by_the_next_run(spark, scratch, monkeypatch, place, name):
    target = _loaded(spark, scratch)
    write_csv(f"{scratch}/csv", "2019-10.csv", CORRECTED)
    settings = LoadSettings(chunk_size=2)
    with pytest.raises(SourceChangedError):
        load_period(spark, f"{scratch}/csv", "2019-10", target, settings)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        if name != "switch_days":  # finishing earlier switches comes first, and there are none yet
            _stop_after(patch, place, name)
        else:
            patch.setattr(corrections, "finish_switches", lambda *a: None)
            _stop_after(patch, place, name)
        replace_period(spark, f"{scratch}/csv", "2019-10", target, settings)
    replace_period(spark, f"{scratch}/csv", "2019-10", target, settings)
    assert _sessions(spark, target) == ["e", "f", "new", "new"]
    files = fs.list_data_files(spark, target.store_path)
    assert replace_period(spark, f"{scratch}/csv", "2019-10", target, settings).status == "already_complete"
    assert load_period(spark, f"{scratch}/csv", "2019-10", target, settings).status == "already_complete"
    assert files == fs.list_data_files(spark, target.store_path)


def test_erased_shoppers_leave_no_trace_in_the_store(spark, scratch):
    target = _loaded(spark, scratch)
    ids = spark.createDataFrame([(5000000000,), (1,), (1,), (99,), (None,)], "id long")
    assert erase_users(spark, target, ids) == 4
    assert _sessions(spark, target) == ["d", "f"]
    assert erase_users(spark, target, ids) == 0
    for period in ("2019-10", "2019-11"):
        load_period(spark, f"{scratch}/csv", period, target, LoadSettings(chunk_size=2))
    assert _sessions(spark, target) == ["d", "f"]
    everything = spark.read.option("recursiveFileLookup", "true").parquet(target.store_path)
    assert everything.where("user_session in ('a', 'b', 'c', 'e') or _corrupt_record like '%5000000000%'").isEmpty()


def test_long_ids_return_once_the_column_is_wide(spark, scratch):
    target = _loaded(spark, scratch)
    for _ in range(2):
        widen_user_ids(spark, target)
        assert dict(spark.table(target.table).dtypes)["user_id"] == "bigint"
        users = {r.user_session: r.user_id for r in spark.table(target.table).collect()}
        assert users == {"a": 1, "b": 1, "c": 5000000000, "d": 7, "e": 1, "f": 6000000000}
    write_csv(f"{scratch}/csv", "2019-12.csv", OCTOBER)
    load_period(spark, f"{scratch}/csv", "2019-12", target)
    assert spark.table(target.table).where("user_id = 5000000000").count() == 2
    compact_days(spark, target.table, target.store_path)
    assert len(_sessions(spark, target)) == 10


def test_an_untracked_store_is_put_right(spark, scratch):
    target = _loaded(spark, scratch)
    want = sorted(map(str, spark.table(target.table).collect()))
    # Made up for the test: October without its first session, November twice.
    rows = read_store(spark, target.store_path)
    faulty = rows.where("user_session != 'a'").unionByName(rows.where("load_id = '2019-11'")).select(*TABLE_COLUMNS)
    old = LoadTarget(f"{scratch}/old", unique_table_name())
    faulty.write.partitionBy("year", "month", "day").parquet(old.store_path)
    args = spark, f"{scratch}/csv", ["2019-10", "2019-11"], old, LoadSettings(chunk_size=2)
    found = sorted(tuple(r) for r in adopt_store(*args).collect())
    assert found == [(2019, 10, 30, 1, 0), (2019, 11, 1, 0, 1), (2019, 11, 5, 0, 1)]
    assert sorted(map(str, spark.table(old.table).collect())) == want
    _sessions(spark, old)
    files = fs.list_data_files(spark, old.store_path)
    assert adopt_store(*args).isEmpty()
    assert load_period(spark, f"{scratch}/csv", "2019-10", old, LoadSettings(chunk_size=2)).status == "already_complete"
    assert files == fs.list_data_files(spark, old.store_path)
    with pytest.raises(LoadArgumentError):
        replace_period(spark, f"{scratch}/csv", "2019-10", old)


def test_sales_follow_loads_corrections_and_erasures(spark, scratch):
    target = _loaded(spark, scratch)
    sales = f"{scratch}/sales"
    assert refresh_daily_sales(spark, target, sales) == [(2019, 10, 30), (2019, 11, 1), (2019, 11, 5)]
    assert refresh_daily_sales(spark, target, sales) == []
    rows = lambda: sorted((str(r[0]), *r[1:]) for r in read_daily_sales(spark, sales).collect())
    assert rows() == [("2019-11-01", "home", 3, 1, 650, "2019-11"), ("2019-11-05", None, 1, 0, 400, "2019-11")]
    erase_users(spark, target, spark.createDataFrame([(5000000000,)], "id long"))
    assert refresh_daily_sales(spark, target, sales) == [(2019, 11, 1)]
    write_csv(f"{scratch}/csv", "2019-10.csv", CORRECTED)
    replace_period(spark, f"{scratch}/csv", "2019-10", target)
    assert (2019, 11, 5) not in refresh_daily_sales(spark, target, sales)
    assert rows() == [("2019-11-01", "home", 1, 1, 300, "2019-11"), ("2019-11-05", None, 1, 0, 400, "2019-11")]


@pytest.mark.parametrize("place,name", [(compaction.layout, "log_generation"), (compaction.catalog, "register_days")])
def test_a_stopped_compaction_loses_and_hides_nothing(spark, scratch, monkeypatch, place, name):
    target = _loaded(spark, scratch)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        if name == "register_days":
            patch.setattr(compaction, "finish_switches", lambda *a: None)
        _stop_after(patch, place, name)
        compact_days(spark, target.table, target.store_path)
    read = {path.rsplit("/", 1)[-1] for path in spark.table(target.table).inputFiles()}
    assert not read & {r.file_path.rsplit("/", 1)[-1] for r in replaced_files(spark, target.table, target.store_path).collect()}
    compact_days(spark, target.table, target.store_path)
    assert _sessions(spark, target) == list("abcdef")
    assert catalog.outdated_days(spark, target.table) == []


def test_a_stopped_restore_is_finished_by_the_next_load(spark, scratch, monkeypatch):
    target = _loaded(spark, scratch)
    spark.sql(f"DROP TABLE {target.table}")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        _stop_after(patch, catalog, "create_external_table")
        load_period(spark, f"{scratch}/csv", "2019-10", target, LoadSettings(chunk_size=2))
    assert spark.table(target.table).isEmpty()
    load_period(spark, f"{scratch}/csv", "2019-10", target, LoadSettings(chunk_size=2))
    assert _sessions(spark, target) == list("abcdef")


def test_a_load_whose_rows_went_missing_is_not_completed(spark, scratch):
    write_csv(f"{scratch}/csv", "2019-10.csv", OCTOBER)
    target = LoadTarget(f"{scratch}/store", unique_table_name())

    def lose_a_day(step, info):
        if step == "committed":
            day = next(day for day in layout.stored_days(spark, target.store_path) if day[0])
            fs.rename(spark, layout.day_folder(target.store_path, day), f"{scratch}/lost")

    with pytest.raises(ReconcileError):
        load_period(spark, f"{scratch}/csv", "2019-10", target, progress=lose_a_day)
    assert not target.open_ledger(spark).state("2019-10").complete


def test_days_with_equal_rows_are_not_compared_row_by_row(spark):
    from actlake.schema import TABLE_COLUMNS
    from actlake.store.adoption import day_differences

    day = lambda ids: spark.range(ids).selectExpr(
        *(f"CAST({'id' if c == 'user_id' else '1 + id % 2' if c == 'day' else '2' if c == 'month' else '2024' if c == 'year' else 'NULL'} AS INT) AS {c}" for c in TABLE_COLUMNS)
    )
    same = day_differences(day(10), day(10))
    assert same.isEmpty() and "Range" not in same._jdf.queryExecution().optimizedPlan().toString()
    assert [tuple(r) for r in day_differences(day(10).union(day(1)), day(12)).orderBy("day").collect()] == [(2024, 2, 1, 1, 1), (2024, 2, 2, 1, 0)]

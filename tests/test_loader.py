import os

import pytest
from pyspark.sql import functions as F

from actlake.store.loader import (
    LoadArgumentError,
    LoadSettings,
    LoadTarget,
    SettingsChangedError,
    SourceChangedError,
    load_period,
)
from actlake.store.ledger import Ledger
from actlake.session import SessionZoneError, unique_table_name

# Ten made-up activity lines covering day, month and year roll-over, a leap
# day, Seoul summer time in 1988, a time without ' UTC', a repeated row, a
# NULL time and an unparsable time.
EDGE_CSV = """event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session
2019-10-31 14:59:59 UTC,view,1,2000000000000000001,home.lamp,acme,10.50,1,before-midnight
2019-10-31 15:00:00 UTC,cart,1,2000000000000000001,home.lamp,acme,10.50,1,month-roll
2019-12-31 15:00:00 UTC,view,2,2000000000000000002,home.desk,acme,0.00,2,year-roll
2020-02-28 15:00:00 UTC,view,2,2000000000000000002,home.desk,acme,99.99,2,leap-day
1988-07-01 14:30:00 UTC,view,2,2000000000000000002,home.desk,acme,1.00,2,summer-time
2019-10-01 06:00:00,purchase,3,2000000000000000003,home.rug,"가나, inc",5.25,3,no-suffix
2019-10-02 00:00:00 UTC,view,4,2000000000000000004,,,7.00,4,duplicate
2019-10-02 00:00:00 UTC,view,4,2000000000000000004,,,7.00,4,duplicate
,view,5,2000000000000000005,home.mat,acme,2.00,5,null-time
junk,view,5,2000000000000000005,home.mat,acme,2.00,5,bad-time
"""

EXPECTED = {
    "before-midnight": ("2019-10-31 23:59:59", 2019, 10, 31),
    "month-roll": ("2019-11-01 00:00:00", 2019, 11, 1),
    "year-roll": ("2020-01-01 00:00:00", 2020, 1, 1),
    "leap-day": ("2020-02-29 00:00:00", 2020, 2, 29),
    "summer-time": ("1988-07-02 00:30:00", 1988, 7, 2),
    "no-suffix": ("2019-10-01 15:00:00", 2019, 10, 1),
    "duplicate": ("2019-10-02 09:00:00", 2019, 10, 2),
    "null-time": (None, None, None, None),
    "bad-time": (None, None, None, None),
}


def write_csv(root, name, text):
    os.makedirs(root, exist_ok=True)
    with open(os.path.join(root, name), "w", encoding="utf-8") as f:
        f.write(text)


def target_for(scratch):
    return LoadTarget(store_path=f"{scratch}/store", table=unique_table_name())


def _key(row):
    return tuple("" if v is None else str(v) for v in row)


def table_rows(spark, table):
    return sorted(spark.table(table).select(
        F.date_format("event_time_kst", "yyyy-MM-dd HH:mm:ss").alias("kst"), "year", "month", "day", "user_session"
    ).collect(), key=_key)


def test_edge_rows_land_on_the_right_days(spark, scratch):
    write_csv(f"{scratch}/csv", "2019-10.csv", EDGE_CSV)
    target = target_for(scratch)
    res = load_period(spark, f"{scratch}/csv", "2019-10", target, LoadSettings(chunk_size=3))
    assert res.rows == 9 and res.chunks == 3
    rows = table_rows(spark, target.table)
    assert len(rows) == 9
    got = {r.user_session: (r.kst, r.year, r.month, r.day) for r in rows}
    assert got == EXPECTED
    corrupt = spark.read.parquet(target.store_path).where(F.col("_corrupt_record").isNotNull())
    assert [r.user_session for r in corrupt.collect()] == ["bad-time"]


def test_dedupe_off_keeps_repeats(spark, scratch):
    write_csv(f"{scratch}/csv", "2019-10.csv", EDGE_CSV)
    target = target_for(scratch)
    load_period(spark, f"{scratch}/csv", "2019-10", target, LoadSettings(chunk_size=4, dedupe=False))
    assert spark.table(target.table).count() == 10


def test_rerun_writes_nothing(spark, scratch):
    write_csv(f"{scratch}/csv", "2019-10.csv", EDGE_CSV)
    target = target_for(scratch)
    load_period(spark, f"{scratch}/csv", "2019-10", target, LoadSettings(chunk_size=2))
    files = sorted(spark.read.parquet(target.store_path).inputFiles())
    res = load_period(spark, f"{scratch}/csv", "2019-10", target, LoadSettings(chunk_size=2))
    assert res.status == "already_complete"
    assert sorted(spark.read.parquet(target.store_path).inputFiles()) == files
    with pytest.raises(SettingsChangedError):
        load_period(spark, f"{scratch}/csv", "2019-10", target, LoadSettings(chunk_size=3))


class Stop(Exception):
    pass


@pytest.mark.parametrize("step,when", [("committed", 1), ("written", 2), ("reconciled", 1), ("registered", 1), ("started", 1)])
def test_resume_after_a_stop_equals_a_clean_run(spark, scratch, step, when):
    write_csv(f"{scratch}/csv", "2019-10.csv", EDGE_CSV)
    clean = target_for(f"{scratch}/clean")
    load_period(spark, f"{scratch}/csv", "2019-10", clean, LoadSettings(chunk_size=2))
    target = target_for(f"{scratch}/broken")
    seen = {"n": 0}

    def stop_at(name, info):
        if name == step:
            seen["n"] += 1
            if seen["n"] == when:
                raise Stop(name)

    settings = LoadSettings(chunk_size=2, chunks_per_commit=1)
    with pytest.raises(Stop):
        load_period(spark, f"{scratch}/csv", "2019-10", target, settings, progress=stop_at)
    res = load_period(spark, f"{scratch}/csv", "2019-10", target, settings)
    assert res.status == "loaded"
    assert table_rows(spark, target.table) == table_rows(spark, clean.table)
    complete = Ledger(spark, target.ledger, target.table).read().where("status = 'complete'").count()
    assert complete == 1


def test_arguments_are_checked_before_any_write(spark, scratch):
    write_csv(f"{scratch}/csv", "2019-10.csv", EDGE_CSV)
    target = target_for(scratch)
    for bad in ["2019/10", "2019-13", "201910", " 2019-10"]:
        with pytest.raises(LoadArgumentError):
            load_period(spark, f"{scratch}/csv", bad, target)
    with pytest.raises(LoadArgumentError):
        load_period(spark, f"{scratch}/csv", "2019-11", target)
    with pytest.raises(LoadArgumentError):
        load_period(spark, f"{scratch}/csv", "2019-10", target, LoadSettings(chunk_size=0))
    assert not os.path.exists(target.store_path.replace("file:", ""))


def test_non_utc_session_raises(spark, scratch):
    write_csv(f"{scratch}/csv", "2019-10.csv", EDGE_CSV)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Seoul")
    try:
        with pytest.raises(SessionZoneError):
            load_period(spark, f"{scratch}/csv", "2019-10", target_for(scratch))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_source_change_raises(spark, scratch):
    write_csv(f"{scratch}/csv", "2019-10.csv", EDGE_CSV)
    target = target_for(scratch)

    def stop(name, info):
        if name == "committed":
            raise Stop(name)

    with pytest.raises(Stop):
        load_period(spark, f"{scratch}/csv", "2019-10", target, LoadSettings(chunk_size=2, chunks_per_commit=1), progress=stop)
    write_csv(f"{scratch}/csv", "2019-10.csv", EDGE_CSV + "2019-10-05 00:00:00 UTC,view,9,1,,,1.00,9,extra\n")
    with pytest.raises(SourceChangedError):
        load_period(spark, f"{scratch}/csv", "2019-10", target, LoadSettings(chunk_size=2, chunks_per_commit=1))


def test_reordered_header_binds_by_name(spark, scratch):
    text = "user_id,user_session,event_time,event_type,product_id,category_id,category_code,brand,price,ingest_node\n"
    text += "3000000000,s1,2019-10-01 00:00:00 UTC,view,1,2000000000000000001,a.b,acme,1.5,n1\n"
    text += "7,s2,2019-10-01 00:00:00 UTC,view,1,2000000000000000001,a.b,acme,1.5,n2\n"
    write_csv(f"{scratch}/csv", "2019-10.csv", text)
    target = target_for(scratch)
    load_period(spark, f"{scratch}/csv", "2019-10", target)
    rows = {r.user_session: r for r in spark.table(target.table).collect()}
    assert rows["s1"].user_id is None and rows["s2"].user_id == 7
    assert rows["s2"].category_id == 2000000000000000001 and rows["s2"].price == 1.5
    assert [c.name for c in spark.catalog.listColumns(target.table)][:3] == ["event_time_kst", "event_type", "product_id"]


def test_header_only_file_completes_empty(spark, scratch):
    write_csv(f"{scratch}/csv", "2019-10.csv", EDGE_CSV.splitlines()[0] + "\n")
    target = target_for(scratch)
    res = load_period(spark, f"{scratch}/csv", "2019-10", target)
    assert res.rows == 0 and res.status == "loaded"
    assert spark.table(target.table).count() == 0


def test_unreadable_ledger_raises_before_any_write(spark, scratch):
    from actlake.store.ledger import LedgerError

    write_csv(f"{scratch}/csv", "2019-10.csv", EDGE_CSV)
    target = target_for(scratch)
    ledger_dir = target.ledger.replace("file:", "")
    os.makedirs(ledger_dir, exist_ok=True)
    with open(os.path.join(ledger_dir, "part-0.parquet"), "wb") as f:
        f.write(b"this is not parquet")  # made up: a damaged ledger file
    with pytest.raises(LedgerError):
        load_period(spark, f"{scratch}/csv", "2019-10", target)
    assert not os.path.exists(target.store_path.replace("file:", ""))


def test_table_at_another_location_is_refused(spark, scratch):
    from actlake.store.catalog import TableClashError, create_external_table

    write_csv(f"{scratch}/csv", "2019-10.csv", EDGE_CSV)
    target = target_for(scratch)
    load_period(spark, f"{scratch}/csv", "2019-10", target)
    assert create_external_table(spark, target.table, target.store_path) is False
    with pytest.raises(TableClashError):
        create_external_table(spark, target.table, f"{scratch}/elsewhere")


def test_resume_after_a_partly_visible_chunk(spark, scratch):
    from actlake.operators.ordering import release_numbering
    from actlake.sources.monthly_csv import read_activity_csv
    from actlake.store.loader import prepare_rows
    from actlake.store.sink import append_days

    write_csv(f"{scratch}/csv", "2019-10.csv", EDGE_CSV)
    clean = target_for(f"{scratch}/clean")
    settings = LoadSettings(chunk_size=4, chunks_per_commit=1)
    load_period(spark, f"{scratch}/csv", "2019-10", clean, settings)

    target = target_for(f"{scratch}/broken")

    def stop(step, info):
        if step == "started":
            raise Stop(step)

    with pytest.raises(Stop):
        load_period(spark, f"{scratch}/csv", "2019-10", target, settings, progress=stop)
    # A writer that stored half of chunk 1 and died before its ledger entry.
    prepared = prepare_rows(read_activity_csv(spark, f"{scratch}/csv/2019-10.csv"), "2019-10", settings)
    append_days(prepared.where("chunk_id = 1 AND position % 2 = 0"), target.store_path)
    release_numbering(prepared)
    res = load_period(spark, f"{scratch}/csv", "2019-10", target, settings)
    assert res.status == "loaded"
    assert table_rows(spark, target.table) == table_rows(spark, clean.table)


def _many_lines(n):
    # Made-up activity lines, one per minute.
    head = EDGE_CSV.splitlines()[0] + "\n"
    return head + "".join(f"2019-10-{1 + i // 1440:02d} {i // 60 % 24:02d}:{i % 60:02d}:00 UTC,view,{i},1,,,1.00,{i},s{i}\n" for i in range(n))


def test_many_small_commits_take_few_jobs(spark, scratch):
    write_csv(f"{scratch}/csv", "2019-10.csv", _many_lines(3000))
    target, commits = target_for(scratch), []
    spark.sparkContext.setJobGroup("small-commits", "a load with 150 commits")
    try:
        load_period(spark, f"{scratch}/csv", "2019-10", target, LoadSettings(chunk_size=20, chunks_per_commit=1),
                    progress=lambda step, info: commits.append(info["chunks"]) if step == "committed" else None)
        jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("small-commits"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert commits == [[k] for k in range(150)] and jobs < 100
    assert spark.table(target.table).distinct().count() == 3000
    assert not [name for folder in (target.store_path, target.ledger) for name in os.listdir(folder.replace("file:", "")) if name.startswith("_staged")]


@pytest.mark.parametrize("step", ["written", "committed"])
def test_a_stop_among_prepared_commits_keeps_the_finished_ones(spark, scratch, step):
    write_csv(f"{scratch}/csv", "2019-10.csv", _many_lines(1000))
    target, settings = target_for(scratch), LoadSettings(chunk_size=20, chunks_per_commit=2)

    def stop(name, info):
        if name == step and 20 in info["chunks"]:
            raise Stop(name)

    with pytest.raises(Stop):
        load_period(spark, f"{scratch}/csv", "2019-10", target, settings, progress=stop)
    committed = Ledger(spark, target.ledger, target.table).state("2019-10").committed
    assert sorted(committed) == list(range(20 if step == "written" else 22))
    again = []
    load_period(spark, f"{scratch}/csv", "2019-10", target, settings,
                progress=lambda name, info: again.extend(info["chunks"]) if name == "written" else None)
    assert again == list(range(len(committed), 50))
    assert spark.table(target.table).count() == spark.table(target.table).distinct().count() == 1000


def test_a_resumed_load_takes_few_jobs(spark, scratch):
    write_csv(f"{scratch}/csv", "2019-10.csv", _many_lines(2000))
    target, settings = target_for(scratch), LoadSettings(chunk_size=20, chunks_per_commit=1)

    def stop(name, info):
        if name == "written":
            raise Stop(name)

    with pytest.raises(Stop):
        load_period(spark, f"{scratch}/csv", "2019-10", target, settings, progress=stop)
    spark.sparkContext.setJobGroup("resumed", "a resumed load with 100 commits")
    try:
        load_period(spark, f"{scratch}/csv", "2019-10", target, settings)
        jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("resumed"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs < 100 and spark.table(target.table).distinct().count() == spark.table(target.table).count() == 2000

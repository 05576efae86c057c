import datetime as dt

from pyspark.sql import functions as F

from actlake.plans.common import kst_date
from actlake.schema import LOG_COLUMNS
from actlake.streaming import jobs

T0 = dt.datetime(2024, 1, 31, 14, 50)


def made_up_rows():
    """Made-up activity rows: a repeat, a late row, a NULL time and session gaps of exactly 30 minutes."""
    def row(period, minutes, kind, user, price=1.0):
        t = None if minutes is None else T0 + dt.timedelta(minutes=minutes)
        return (period, t, kind, 1, 1, "a.b", "acme", price, user, f"s{user}")

    first = [row("2024-01", 0, "view", 1), row("2024-01", 0, "view", 1), row("2024-01", 30, "purchase", 1, 2.5),
             row("2024-01", None, "view", 2)]
    second = [row("2024-02", 15, "purchase", 1, 2.5), row("2024-02", 60, "purchase", 1, 2.5),
              row("2024-02", -40, "view", 1), row("2024-02", 0, "view", 1)]
    return first, second


def _write(spark, rows, folder):
    schema = "period string, event_time timestamp, event_type string, product_id int, category_id bigint, " \
             "category_code string, brand string, price double, user_id bigint, user_session string"
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _run_twice(spark, scratch, start):
    first, second = made_up_rows()
    folder, out, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    for rows in (first, second):
        _write(spark, rows, folder)
        q = start(jobs.activity_stream(spark, folder), out, ck)
        q.awaitTermination()
        assert q.exception() is None
    return out, first + second


def test_daily_counts_survive_restart(spark, scratch):
    out, rows = _run_twice(spark, scratch, jobs.daily_event_counts)
    got = {(r.kst_date, r.event_type): r.events for r in jobs.read_daily_event_counts(spark, out).collect()}
    frame = spark.createDataFrame([r for r in rows if r[1] is not None], LOG_COLUMNS)
    want = {(r.d, r.event_type): r.n for r in frame.groupBy(kst_date().alias("d"), "event_type").agg(F.count("*").alias("n")).collect()}
    assert got == want


def test_session_windows_split_at_exactly_thirty_minutes(spark, scratch):
    out, _ = _run_twice(spark, scratch, jobs.session_windows)
    got = sorted((r.window_start, r.window_end, r.events) for r in jobs.read_session_windows(spark, out).collect())
    def m(x):
        return T0 + dt.timedelta(minutes=x)

    assert got == [(m(-40), m(-10), 1), (m(0), m(60), 5), (m(60), m(90), 1)]


def test_dedupe_passes_each_row_once(spark, scratch):
    out, rows = _run_twice(spark, scratch, jobs.dedupe_events)
    got = spark.read.parquet(out)
    assert got.count() == len({r[1:] for r in rows})


def test_hourly_revenue_counts_repeats_once(spark, scratch):
    out, rows = _run_twice(spark, scratch, jobs.hourly_purchase_revenue)
    got = {r.window_start: (r.purchases, r.revenue_cents) for r in jobs.read_hourly_purchase_revenue(spark, out).collect()}
    assert got == {dt.datetime(2024, 1, 31, 15): (3, 750)}

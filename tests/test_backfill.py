import csv
import datetime as dt
import io

from pyspark.sql import functions as F

from actlake.sources.csv_lines import infer_column_types, parse_lines, problem_lines

# Made-up raw shard lines: three header layouts, quoted commas, a line cut
# short, an unclosed quote, bad times and numbers, and an out-of-range id.
SHARDS = {
    ("2023-07", "s1"): [
        "event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session",
        "2023-07-01 10:00:00 UTC,view,1,2270000000000000001,a.b,acme,5.5,7,s-1",
        '2023-07-01 10:00:01,cart,2,2270000000000000002,,"x, y",5.50,3000000000,s-2',
        "2023-09-31 10:00:00 UTC,view,3,1,,,1,1,s-3",
        "n/a,view,3,1,,,1,1,s-4",
        "2023-07-01 10:00:02 UTC,view,4,2270000",
        '2023-07-01 10:00:03 UTC,view,5,1,,"open,1,1,s-5',
        "2023-07-01 10:00:04 UTC,purchase,abc,1,,,1.2.3,1,s-6",
    ],
    ("2023-07", "s2"): [
        "user_id,user_session,event_time,event_type,product_id,category_id,category_code,brand,price,ingest_node",
        "9,s-7,2023-07-02 00:00:00 UTC,view,8,2,c.d,Brand ,9.99,edge-1",
        ",s-8,,view,,,,,,edge-2",
    ],
}

INT_MAX = 2**31 - 1


def expected_rows():
    out = {}
    for (period, shard), lines in SHARDS.items():
        header = next(csv.reader(io.StringIO(lines[0])))
        for no, line in enumerate(lines[1:], start=1):
            fields = next(csv.reader(io.StringIO(line)), [])
            unclosed = line.count('"') % 2 == 1
            bound = {name: (fields[i] if i < len(fields) and fields[i] != "" else None) for i, name in enumerate(header)}
            bad = unclosed or len(fields) != len(header)
            row = {}
            t = bound.get("event_time")
            if t is not None:
                try:
                    row["event_time"] = dt.datetime.strptime(t.removesuffix(" UTC"), "%Y-%m-%d %H:%M:%S")
                    if not (len(t) in (19, 23)):
                        raise ValueError
                except ValueError:
                    row["event_time"] = None
                    bad = True
            else:
                row["event_time"] = None
            for name, lo, hi in [("product_id", -INT_MAX - 1, INT_MAX), ("user_id", -INT_MAX - 1, INT_MAX),
                                 ("category_id", -(2**63), 2**63 - 1)]:
                v = bound.get(name)
                try:
                    row[name] = None if v is None else int(v)
                    if row[name] is not None and not lo <= row[name] <= hi:
                        raise ValueError
                except ValueError:
                    row[name] = None
                    bad = True
            v = bound.get("price")
            try:
                row["price"] = None if v is None else float(v)
            except ValueError:
                row["price"] = None
                bad = True
            for name in ("event_type", "category_code", "brand", "user_session"):
                row[name] = bound.get(name)
            row["corrupt_record"] = line if bad else None
            out[(shard, no)] = row
    return out


def lines_frame(spark):
    rows = [(p, s, i, line) for (p, s), lines in SHARDS.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "period string, shard string, line_no int, line string")


def test_parse_matches_a_plain_csv_parser(spark):
    got = {(r.shard, r.line_no): r.asDict() for r in parse_lines(lines_frame(spark)).collect()}
    want = expected_rows()
    assert set(got) == set(want)
    for key, row in want.items():
        for name, value in row.items():
            assert got[key][name] == value, (key, name, got[key][name], value)


def test_problem_reasons(spark):
    got = {(r.shard, r.line_no): r.reason for r in problem_lines(lines_frame(spark)).collect()}
    assert got == {
        ("s1", 2): "bad_number",
        ("s1", 3): "bad_time",
        ("s1", 4): "bad_time",
        ("s1", 5): "field_count",
        ("s1", 6): "field_count",
        ("s1", 7): "bad_number",
    }


def test_inferred_types(spark):
    got = {(r.period, r.column_name): r.inferred_type for r in infer_column_types(lines_frame(spark)).collect()}
    assert got[("2023-07", "event_type")] == "string"
    assert got[("2023-07", "user_session")] == "string"
    assert got[("2023-07", "ingest_node")] == "string"
    assert got[("2023-07", "user_id")] == "bigint"
    assert got[("2023-07", "price")] == "string"
    assert got[("2023-07", "event_time")] == "string"


def test_inferred_types_clean_columns(spark):
    lines = [("2023-08", "s9", 0, "a,b,c,d"), ("2023-08", "s9", 1, "1,2.5,2023-08-01 00:00:00 UTC,"),
             ("2023-08", "s9", 2, "-3,4,2023-08-01 00:00:01,")]
    df = spark.createDataFrame(lines, "period string, shard string, line_no int, line string")
    got = {r.column_name: r.inferred_type for r in infer_column_types(df).collect()}
    assert got == {"a": "int", "b": "double", "c": "timestamp", "d": "string"}


def test_real_shards_parse_without_losing_lines(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/activity_lines.parquet")
    parsed = parse_lines(lines)
    assert parsed.count() == lines.where(F.col("line_no") > 0).count()


def test_single_files_are_written_without_sorting_a_month(spark, scratch):
    from actlake.sources import monthly_csv

    rows = spark.range(40).selectExpr("IF(id % 2 = 0, '2019-10', '2019-11') AS period", "CAST(id AS BIGINT) AS user_id")
    month = monthly_csv.month_in_one_task(rows, "period", "2019-10")
    assert "Sort" not in month._jdf.queryExecution().executedPlan().toString()
    assert monthly_csv.write_monthly_csv(spark, rows, f"{scratch}/csv", single_file=True) == ["2019-10", "2019-11"]
    assert spark.read.csv(f"{scratch}/csv/2019-10.csv", header=True).count() == 20

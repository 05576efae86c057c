"""Monthly activity files: one CSV per month, ``<root>/<yyyy-MM>.csv``.

Writing produces the layout the load reads: a header line, UTC times written
as 'yyyy-MM-dd HH:mm:ss UTC', NULL as an empty field, fields holding a comma
or double quote wrapped in double quotes (quotes doubled), text unchanged.
A month's ``<period>.csv`` is a folder of CSV parts, each with its header, so
that a month is written and read by many tasks at once; a single plain file
at the same path is read the same way.

Reading binds fields to columns by header name, file by file: files are
grouped by their header line and each group is read with a schema in its
header's order.  Declared columns get their declared types, unknown columns
are read as text and dropped, and a line with a field that does not parse
keeps its text in ``_corrupt_record``.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from actlake import fs
from actlake.schema import CORRUPT_COLUMN, EVENT_COLUMNS, EVENT_TYPES

TIME_WRITE_FORMAT = "yyyy-MM-dd HH:mm:ss 'UTC'"
TIME_READ_FORMAT = "yyyy-MM-dd HH:mm:ss[ 'UTC']"

CSV_WRITE_OPTIONS = {
    "header": "true",
    "timestampFormat": TIME_WRITE_FORMAT,
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
    "timestampFormat": TIME_READ_FORMAT,
    "quote": '"',
    "escape": '"',
    "enforceSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def monthly_path(root: str, period: str) -> str:
    return f"{root.rstrip('/')}/{period}.csv"


def write_monthly_csv(spark: SparkSession, rows: DataFrame, root: str, period_column: str = "period",
                      single_file: bool = False) -> list[str]:
    """Write ``rows`` as one ``<period>.csv`` per distinct period under ``root``.

    The period column is left out of the files.  By default rows of a month
    are balanced over tasks by adaptive execution, so a large month is split
    into several parts inside its ``<period>.csv`` folder rather than written by
    one task.  ``single_file`` writes each month as one plain file instead: one
    task per month writes the rows as they arrive, without sorting or holding
    them.  Returns the periods written.
    """
    root = root.rstrip("/")
    staging = f"{root}/_staging-{uuid.uuid4().hex[:12]}"
    columns = [c for c in EVENT_COLUMNS if c in rows.columns]
    shaped = rows.select(period_column, *columns)
    if single_file:
        return _write_single_files(spark, shaped, root, staging, period_column)
    (
        shaped.hint("rebalance", period_column)
        .write.mode("error")
        .partitionBy(period_column)
        .options(**CSV_WRITE_OPTIONS)
        .csv(staging)
    )
    periods = []
    prefix = f"{period_column}="
    for info in _child_dirs(spark, staging):
        name = info.rsplit("/", 1)[-1]
        if not name.startswith(prefix):
            continue
        period = _unescape_partition(name[len(prefix):])
        fs.rename(spark, info, monthly_path(root, period))
        periods.append(period)
    return sorted(periods)


def month_in_one_task(rows: DataFrame, period_column: str, period: str | None) -> DataFrame:
    """One month's rows, gathered in one task that only passes them on."""
    return rows.where(F.col(period_column).eqNullSafe(F.lit(period))).drop(period_column).repartition(1)


def _write_single_files(spark: SparkSession, rows: DataFrame, root: str, staging: str, period_column: str) -> list[str]:
    def write(period: str | None) -> str:
        name = "__HIVE_DEFAULT_PARTITION__" if period is None else str(period)
        month_in_one_task(rows, period_column, period).write.mode("error").options(**CSV_WRITE_OPTIONS).csv(f"{staging}/{name}")
        parts = fs.list_data_files(spark, f"{staging}/{name}")
        if len(parts) != 1:
            raise RuntimeError(f"expected one file for {name}, found {len(parts)}")
        fs.rename(spark, parts[0].path, monthly_path(root, name))
        return name

    periods = [r[0] for r in rows.select(period_column).distinct().collect()]
    fs.mkdirs(spark, root)
    with ThreadPoolExecutor(max_workers=8) as pool:
        return sorted(pool.map(write, periods))


def _child_dirs(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fsys = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [str(st.getPath().toString()) for st in fsys.listStatus(jpath) if st.isDirectory()]


def _unescape_partition(text: str) -> str:
    from urllib.parse import unquote

    return unquote(text)


def header_fields(header_line: str) -> list[str]:
    """Column names of a CSV header line (commas outside double quotes split)."""
    out, cur, quoted, i = [], [], False, 0
    while i < len(header_line):
        ch = header_line[i]
        if ch == '"':
            if quoted and i + 1 < len(header_line) and header_line[i + 1] == '"':
                cur.append('"')
                i += 1
            else:
                quoted = not quoted
        elif ch == "," and not quoted:
            out.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
        i += 1
    out.append("".join(cur))
    return out


def read_schema_for_header(names: list[str], wide_ids: bool = False) -> T.StructType:
    """Read schema in the header's column order: declared types, text for unknown columns.

    With ``wide_ids``, user ids have 64 bits.
    """
    types = EVENT_TYPES | ({"user_id": T.LongType()} if wide_ids else {})
    seen: set[str] = set()
    fields = []
    for i, name in enumerate(names):
        col = name if name and name not in seen else f"_extra_{i}"
        seen.add(col)
        fields.append(T.StructField(col, types.get(col, T.StringType()), True))
    fields.append(T.StructField(CORRUPT_COLUMN, T.StringType(), True))
    return T.StructType(fields)


def source_files(spark: SparkSession, path: str) -> list[fs.FileInfo]:
    """The data files of a monthly file path (the file itself, or the parts of its folder)."""
    return fs.list_data_files(spark, path)


def read_activity_csv(spark: SparkSession, path: str, wide_ids: bool = False) -> DataFrame:
    """Typed rows of a monthly CSV file or folder: nine event columns plus ``_corrupt_record``."""
    files = source_files(spark, path)
    if not files:
        raise FileNotFoundError(f"no activity file at {path}")
    groups: dict[tuple[str, ...], list[str]] = defaultdict(list)
    for f, header in zip(files, fs.first_lines(spark, [f.path for f in files])):
        groups[tuple(header_fields(header))].append(f.path)
    frames = []
    for names, paths in groups.items():
        schema = read_schema_for_header(list(names), wide_ids)
        df = spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(paths)
        cols = [
            (F.col(c) if c in schema.fieldNames() else F.lit(None).cast(EVENT_TYPES[c])).alias(c)
            for c in EVENT_COLUMNS
        ]
        frames.append(df.select(*cols, F.col(CORRUPT_COLUMN)))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out

"""Column names and types of the activity data and of the published table."""

from pyspark.sql import types as T

# The nine fields of one activity event, in the order of the monthly CSV header.
EVENT_FIELDS = [
    ("event_time", T.TimestampType()),
    ("event_type", T.StringType()),
    ("product_id", T.IntegerType()),
    ("category_id", T.LongType()),
    ("category_code", T.StringType()),
    ("brand", T.StringType()),
    ("price", T.DoubleType()),
    ("user_id", T.IntegerType()),
    ("user_session", T.StringType()),
]
EVENT_COLUMNS = [name for name, _ in EVENT_FIELDS]
EVENT_TYPES = dict(EVENT_FIELDS)

# The monthly activity_log table keeps user_id as 64-bit and adds the file's month.
LOG_COLUMNS = ["period"] + EVENT_COLUMNS

CORRUPT_COLUMN = "_corrupt_record"
LOAD_ID = "load_id"
CHUNK_ID = "chunk_id"
PARTITION_COLUMNS = ["year", "month", "day"]

# Columns the external table declares, in order; partition columns come last.
TABLE_FIELDS = [
    ("event_time_kst", T.TimestampType()),
    ("event_type", T.StringType()),
    ("product_id", T.IntegerType()),
    ("category_id", T.LongType()),
    ("category_code", T.StringType()),
    ("brand", T.StringType()),
    ("price", T.DoubleType()),
    ("user_id", T.IntegerType()),
    ("user_session", T.StringType()),
    ("year", T.IntegerType()),
    ("month", T.IntegerType()),
    ("day", T.IntegerType()),
]
TABLE_COLUMNS = [name for name, _ in TABLE_FIELDS]

# Columns written to the data files: the table's columns plus the raw UTC time,
# the load and chunk tags and the text of lines that failed to parse.
STORED_COLUMNS = ["event_time"] + TABLE_COLUMNS[:9] + [CORRUPT_COLUMN, LOAD_ID, CHUNK_ID] + PARTITION_COLUMNS


def event_schema(with_corrupt: bool = True) -> T.StructType:
    """Declared read schema of a monthly file, optionally with the corrupt-line column."""
    fields = [T.StructField(n, t, True) for n, t in EVENT_FIELDS]
    if with_corrupt:
        fields.append(T.StructField(CORRUPT_COLUMN, T.StringType(), True))
    return T.StructType(fields)


def table_ddl_columns() -> str:
    """Column list of the external table's DDL, without the partition types."""
    return ", ".join(f"`{n}` {t.simpleString().upper()}" for n, t in TABLE_FIELDS)

"""User ids beyond 32 bits.

The table declares ``user_id`` with 32 bits at first.  A longer id fails to parse, so the row has none, but
the text of its line is kept, and the id can be read from there.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from actlake.schema import CORRUPT_COLUMN, EVENT_COLUMNS, PARTITION_COLUMNS
from actlake.sources.monthly_csv import CSV_READ_OPTIONS, read_schema_for_header
from actlake.store import catalog, layout
from actlake.store.compaction import write_generation
from actlake.store.loader import LoadTarget
from actlake.store.sink import read_store

_LINE_OPTIONS = {k: v for k, v in CSV_READ_OPTIONS.items() if k not in ("header", "enforceSchema", "encoding")}


def full_user_id(headers: Sequence[Sequence[str]] = (EVENT_COLUMNS,)) -> Column:
    """The 64-bit user id of a stored row, from its kept line if need be.

    ``headers`` are the column orders that the files came in.  A line is read in the order that gives the
    row's other values.
    """
    found = [F.col("user_id").cast("long")]
    for names in headers:
        schema = read_schema_for_header(list(names), wide_ids=True)
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        line = F.from_csv(F.col(CORRUPT_COLUMN), ddl, _LINE_OPTIONS)
        others = [c for c in EVENT_COLUMNS if c in names and c not in ("event_time", "user_id")]
        found.append(F.when(reduce(and_, (line[c].eqNullSafe(F.col(c)) for c in others), F.lit("user_id" in names)), line["user_id"]))
    return F.coalesce(*found)


def widen_user_ids(spark: SparkSession, target: LoadTarget, headers: Sequence[Sequence[str]] = (EVENT_COLUMNS,)) -> None:
    """Keep user ids with 64 bits from now on, and restore those that were too long before.

    Only days with such ids are written anew; the files of other days are read as they are.  The table is
    then declared again with the wider column.  Later loads store 64-bit ids.  If a run stops, loads may
    refuse the table until the next run has finished; once it has, running it again does nothing.
    """
    if not layout.has_wide_ids(spark, target.store_path):
        lost = read_store(spark, target.store_path).where(F.col("user_id").isNull() & full_user_id(headers).isNotNull())
        days = [tuple(r) for r in lost.select(*PARTITION_COLUMNS).distinct().collect()]
        days = days or [(None, None, None)]  # the change is logged with some day
        rows = read_store(spark, target.store_path, days).withColumn("user_id", full_user_id(headers))
        write_generation(rows, target.store_path, days, layout.next_generation(spark, target.store_path), wide_ids=True)
    if spark.catalog.tableExists(target.table) and dict(spark.table(target.table).dtypes)["user_id"] != "bigint":
        spark.sql(f"DROP TABLE {catalog.quoted_name(target.table)}")  # external: its files stay
        catalog.publish_days(spark, target.table, target.store_path, [])

"""The external, day-partitioned catalog table over the event store."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actlake import fs
from actlake.schema import PARTITION_COLUMNS, TABLE_FIELDS
from actlake.store import layout

# A table property; a restore that stops partway leaves it false, and the next load goes on from there.
ALL_REGISTERED = "actlake.all_days_registered"

IDENTIFIER = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")


class TableClashError(RuntimeError):
    """Raised when a table of the requested name exists with another location or columns."""


def split_table_name(name: str) -> tuple[str | None, str]:
    """(schema, table) of 'table' or 'schema.table'; raises on anything else."""
    parts = name.split(".")
    if len(parts) > 2 or not all(IDENTIFIER.fullmatch(p) for p in parts):
        raise ValueError(f"not a table identifier: {name!r}")
    return (parts[0], parts[1]) if len(parts) == 2 else (None, parts[0])


def quoted_name(name: str) -> str:
    schema, table = split_table_name(name)
    return f"`{schema}`.`{table}`" if schema else f"`{table}`"


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _table_location(spark: SparkSession, name: str) -> str | None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quoted_name(name)}").collect()
    for r in rows:
        if r.col_name == "Location":
            return r.data_type
    return None


def _table_columns(spark: SparkSession, name: str) -> list[tuple[str, str, bool]]:
    cols = spark.catalog.listColumns(name)
    return [(c.name, c.dataType.lower(), bool(c.isPartition)) for c in cols]


def expected_columns(wide_ids: bool = False) -> list[tuple[str, str, bool]]:
    """Name, type and whether it is a partition column, for every column of the table."""
    return [(n, "bigint" if wide_ids and n == "user_id" else t.simpleString(), n in PARTITION_COLUMNS) for n, t in TABLE_FIELDS]


def _set_all_registered(spark: SparkSession, name: str, value: bool) -> None:
    spark.sql(f"ALTER TABLE {quoted_name(name)} SET TBLPROPERTIES ('{ALL_REGISTERED}' = '{str(value).lower()}')")


def _all_registered(spark: SparkSession, name: str) -> bool:
    """False from the creation of a table until every stored day has been registered once."""
    properties = {r[0]: r[1] for r in spark.sql(f"SHOW TBLPROPERTIES {quoted_name(name)}").collect()}
    return properties.get(ALL_REGISTERED) != "false"


def create_external_table(spark: SparkSession, name: str, location: str) -> bool:
    """Create the table over ``location`` unless it exists; return True when created.

    An existing table of the same name must have this location and exactly the
    declared columns, or :class:`TableClashError` is raised.  The table reads
    Snappy Parquet and is partitioned by year, month and day.
    """
    qname = quoted_name(name)
    schema, _ = split_table_name(name)
    if schema:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{schema}`")
    location = fs.qualify(spark, location)
    columns = expected_columns(layout.has_wide_ids(spark, location))
    if spark.catalog.tableExists(name):
        have_loc = _table_location(spark, name)
        if have_loc is None or have_loc.rstrip("/") != location:
            raise TableClashError(f"table {name} exists at {have_loc}, not at {location}")
        if _table_columns(spark, name) != columns:
            raise TableClashError(f"table {name} exists with other columns: {_table_columns(spark, name)}")
        return False
    cols = ", ".join(f"`{n}` {t.upper()}" for n, t, _ in columns)
    parts = ", ".join(f"`{p}`" for p in PARTITION_COLUMNS)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qname} ({cols}) USING parquet "
        f"OPTIONS ('compression' = 'snappy') PARTITIONED BY ({parts}) "
        f"LOCATION {_sql_string(location)} TBLPROPERTIES ('parquet.compression' = 'SNAPPY', '{ALL_REGISTERED}' = 'false')"
    )
    return True


def _day_spec(day: tuple) -> str:
    return "PARTITION (" + ", ".join(f"`{c}` = {'NULL' if v is None else int(v)}" for c, v in zip(PARTITION_COLUMNS, day)) + ")"


def _in_order(days) -> list[tuple]:
    return sorted(set(days), key=lambda d: tuple(-1 if v is None else v for v in d))


def register_days(spark: SparkSession, name: str, days: list[tuple], batch: int = 200) -> None:
    """Register the given (year, month, day) partitions where their files lie; NULL values name the no-time partition."""
    qname, store = quoted_name(name), _table_location(spark, name)
    moved = layout.generations(spark, store)
    days = _in_order(days)
    location = {day: f"LOCATION {_sql_string(layout.current_folder(store, day, moved))}" for day in days if day in moved}
    for i in range(0, len(days), batch):
        specs = " ".join(f"{_day_spec(d)} {location.get(d, '')}" for d in days[i : i + batch])
        spark.sql(f"ALTER TABLE {qname} ADD IF NOT EXISTS {specs}")
    spark.catalog.refreshTable(name)
    # A partition that was there already may still point at the files from before a rewrite.
    outdated = outdated_days(spark, name, list(location))
    for day in outdated:
        spark.sql(f"ALTER TABLE {qname} {_day_spec(day)} SET {location[day]}")
    if outdated:
        spark.catalog.refreshTable(name)


def outdated_days(spark: SparkSession, name: str, days: list[tuple] | None = None) -> list[tuple]:
    """Registered days, all or among the given ones, that don't read the files which replaced their old ones."""
    moved = layout.generations(spark, _table_location(spark, name))
    days = [day for day in (registered_days(spark, name) if days is None else days) if day in moved]
    read: dict[tuple, str | None] = {}
    for path in read_days(spark, name, days).inputFiles() if days else []:
        parts = dict(part.split("=", 1) for part in path.split("/")[:-1] if "=" in part)
        read[tuple(layout.day_value(parts[c]) for c in PARTITION_COLUMNS)] = parts.get(layout.GENERATION)
    return _in_order(day for day in days if read.get(day) != moved[day])


def switch_days(spark: SparkSession, name: str, store_path: str, days: list[tuple]) -> None:
    """Let the table read the current files of rewritten days; a day without any is unregistered."""
    moved = layout.generations(spark, store_path)
    left = [day for day in days if fs.exists(spark, layout.current_folder(store_path, day, moved))]
    _unregister(spark, name, set(days) - set(left))
    register_days(spark, name, left)


def _unregister(spark: SparkSession, name: str, days: set[tuple], batch: int = 200) -> None:
    gone = _in_order(days)
    for i in range(0, len(gone), batch):
        spark.sql(f"ALTER TABLE {quoted_name(name)} DROP IF EXISTS {', '.join(map(_day_spec, gone[i : i + batch]))}")


def registered_days(spark: SparkSession, name: str) -> set[tuple]:
    """The (year, month, day) partitions that the table has."""
    rows = spark.sql(f"SHOW PARTITIONS {quoted_name(name)}").collect()
    return {tuple(layout.day_value(part.split("=", 1)[1]) for part in r.partition.split("/")) for r in rows}


def partition_differences(spark: SparkSession, name: str) -> DataFrame:
    """Days that the store has files of but the table lacks, and the reverse: year, month, day, in_store, registered."""
    stored, known = layout.stored_days(spark, _table_location(spark, name)), registered_days(spark, name)
    rows = [(*day, day in stored, day in known) for day in _in_order(stored ^ known)]
    return spark.createDataFrame(rows, "year int, month int, day int, in_store boolean, registered boolean")


def recover_partitions(spark: SparkSession, name: str, batch: int = 200) -> None:
    """Register every stored day, and unregister days whose files are gone; no data file changes."""
    stored, known = layout.stored_days(spark, _table_location(spark, name)), registered_days(spark, name)
    _unregister(spark, name, known - stored, batch)
    register_days(spark, name, list(stored), batch)
    _set_all_registered(spark, name, True)


def publish_days(spark: SparkSession, name: str, store_path: str, days: list[tuple]) -> None:
    """Register ``days``; if the table has to be made anew, or its last restore stopped, everything the store holds."""
    if create_external_table(spark, name, store_path) or not _all_registered(spark, name):
        recover_partitions(spark, name)
    elif days:
        register_days(spark, name, days)


def read_days(spark: SparkSession, name: str, days: list[tuple]) -> DataFrame:
    """Rows of the given days, read through the table with partition pruning."""
    from actlake.store.sink import day_filter

    return spark.table(name).where(day_filter(days))


def partition_counts(spark: SparkSession, name: str) -> DataFrame:
    """Rows per registered partition, read through the table."""
    return spark.table(name).groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("rows"))

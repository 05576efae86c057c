"""Row counts, distinct rows, set difference and ordered slices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from actlake.operators.ordering import number_rows, order_columns


def row_count(df: DataFrame) -> DataFrame:
    """All rows, repeats and rows with bad values included, as one ``rows`` column."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def distinct_rows(df: DataFrame) -> DataFrame:
    """One copy of each identical row; NULLs compare equal."""
    return df.distinct()


def except_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows of ``left`` absent from ``right``, by column position, NULL-safe."""
    return left.subtract(right)


#: Up to this many first rows are gathered and sorted in one task; more are cut from the numbered rows.
TOP_ROWS = 100_000


def limit_rows(df: DataFrame, order: list[Column], n: int, top_rows: int = TOP_ROWS) -> DataFrame:
    """The first ``n`` rows in a total order, numbered from 0 in ``position``.

    Up to ``top_rows`` rows are found as a top-k, where each partition passes on at most ``n`` rows.
    A larger ``n`` is a slice of all rows in order, so that no task holds more than its range.
    """
    if n > top_rows:
        return row_range_slice(df, order, 0, n)
    top = df.orderBy(*order).limit(n)
    return number_rows(top, order, num_partitions=1)


def row_range_slice(df: DataFrame, order: list[Column], start: int, end: int, num_partitions: int | None = None) -> DataFrame:
    """Rows at 0-based positions [start, end) of a total order, with ``position``.

    Every row is numbered with a range-partitioned sort, so no task holds more than its share.
    """
    numbered = number_rows(df, order, num_partitions=num_partitions)
    return numbered.where((F.col("position") >= start) & (F.col("position") < end))


__all__ = ["distinct_rows", "except_distinct", "limit_rows", "order_columns", "row_count", "row_range_slice"]

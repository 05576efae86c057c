"""The load ledger: an append-only Parquet table of load progress, one per target table.

Each load (``load_id``, normally the period) writes a ``started`` entry, one
``committed`` entry per chunk once that chunk's rows are stored, and a final
``complete`` entry.  Entries carry the fingerprint of the source files and of
the settings, so a resumed load can prove it continues the same work.  Parquet
appends are atomic per job, and the protocol in :mod:`actlake.store.loader`
tolerates a stop between any two steps.

A correction that rewrites stored days writes its entries first and names the
generation of files it is about to switch to (see :mod:`actlake.store.layout`).
Such entries count from the moment that generation is logged, so the ledger and
the rows change together.  An ``erased`` or ``untagged`` entry says how many
rows of a chunk the store no longer holds, or holds without tags.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from actlake import fs
from actlake.store import layout

#: Entries that lower the number of tagged rows a chunk should have.
ABSENT = ("erased", "untagged")

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), True),
        T.StructField("load_id", T.StringType(), True),
        T.StructField("fingerprint", T.StringType(), True),
        T.StructField("source", T.StringType(), True),
        T.StructField("settings", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("chunk_id", T.LongType(), True),
        T.StructField("start_row", T.LongType(), True),
        T.StructField("end_row", T.LongType(), True),
        T.StructField("rows", T.LongType(), True),
        T.StructField("chunks", T.LongType(), True),
        T.StructField("recorded_at", T.TimestampType(), True),
        T.StructField("generation", T.StringType(), True),
    ]
)


class LedgerError(RuntimeError):
    """Raised when the ledger exists but cannot be read."""


@dataclass
class LoadState:
    """What the ledger knows about one load."""

    load_id: str
    started: bool = False
    complete: bool = False
    sources: set[str] = field(default_factory=set)
    settings: set[str] = field(default_factory=set)
    committed: dict[int, tuple[int, int]] = field(default_factory=dict)
    absent: dict[int, int] = field(default_factory=dict)
    untagged: bool = False
    rows: int | None = None


class Ledger:
    """The ledger at ``path``, as far as it concerns one table.

    ``store_path`` is the table's store, by default the folder that ``path`` is named after.
    """

    def __init__(self, spark: SparkSession, path: str, table_name: str, store_path: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.table_name = table_name
        self.store_path = store_path or self.path.removesuffix("_ledger")

    def read(self) -> DataFrame:
        """All entries of this table; an absent or empty ledger reads as no entries, other failures raise.

        Tables may share a ledger folder: an entry counts only for the table it names.
        """
        if not fs.has_data_files(self.spark, self.path):
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        try:
            entries = self.spark.read.schema(LEDGER_SCHEMA).parquet(self.path)
            return entries.where(F.lower("table_name") == self.table_name.lower())
        except Exception as exc:
            raise LedgerError(f"ledger at {self.path} cannot be read: {exc}") from exc

    def current(self) -> DataFrame:
        """The entries in force: for each load, those of its latest delivery."""
        logged = layout.logged_days(self.spark, self.store_path)
        if not logged:
            return self.read().where("generation is null")
        absent, generation = F.col("status").isin(*ABSENT), F.coalesce("generation", F.lit(""))
        delivery = F.max(F.when(~absent, generation)).over(Window.partitionBy("load_id"))
        known = self.read().where(F.col("generation").isNull() | F.col("generation").isin(list(logged)))
        return known.withColumn("_delivery", delivery).where(
            (generation == F.col("_delivery")) | (absent & (generation > F.col("_delivery")))
        ).drop("_delivery")

    def state(self, load_id: str) -> LoadState:
        try:
            rows = (
                self.current()
                .where(F.col("load_id") == F.lit(load_id))
                .select("status", "source", "settings", "chunk_id", "start_row", "end_row", "rows")
                .collect()
            )
        except LedgerError:
            raise
        except Exception as exc:
            raise LedgerError(f"ledger at {self.path} cannot be read: {exc}") from exc
        st = LoadState(load_id)
        for r in rows:
            if r.status in ABSENT:
                st.untagged |= r.status == "untagged"
                st.absent[int(r.chunk_id)] = st.absent.get(int(r.chunk_id), 0) + int(r.rows)
                continue
            st.sources.add(r.source)
            st.settings.add(r.settings)
            if r.status == "started":
                st.started = True
            elif r.status == "committed":
                st.committed[int(r.chunk_id)] = (int(r.start_row), int(r.end_row))
            elif r.status == "complete":
                st.complete = True
                st.rows = r.rows
        return st

    def append(self, entries: list[dict]) -> None:
        if entries:
            self._frame(entries).coalesce(1).write.mode("append").parquet(self.path)

    @contextmanager
    def staged(self, commits: dict[int, list[dict]]) -> Iterator[Callable[[int], None]]:
        """Write the entries of many commits in one job, and yield a function that records one commit.

        A commit's entries are one file, so they count together, from the moment it is recorded; their
        ``recorded_at`` is the time they were written.
        """
        numbered = [(number, entry) for number, entries in commits.items() for entry in entries]
        frame = self._frame([entry for _, entry in numbered], [number for number, _ in numbered])
        with fs.staged_files(frame.repartition("commit"), self.path, "commit", []) as staged:

            def record(number: int) -> None:
                for path, name in staged.files[number]:
                    staged.move(path, self.path, name)

            yield record

    def _frame(self, entries: list[dict], commits: list[int] | None = None) -> DataFrame:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        known = {"table_name": self.table_name, "recorded_at": now}
        rows = [tuple((entry | known).get(f.name) for f in LEDGER_SCHEMA.fields) for entry in entries]
        if commits is None:
            return self.spark.createDataFrame(rows, LEDGER_SCHEMA)
        schema = T.StructType([*LEDGER_SCHEMA.fields, T.StructField("commit", T.LongType())])
        return self.spark.createDataFrame([(*row, commit) for row, commit in zip(rows, commits)], schema)

    def committed_frame(self, load_ids: list[str] | None = None) -> DataFrame:
        """Committed chunks and the tagged rows they should have: load_id, chunk_id, rows."""
        df = self.current()
        if load_ids is not None:
            df = df.where(F.col("load_id").isin(load_ids))
        size = F.max(F.when(F.col("status") == "committed", F.col("end_row") - F.col("start_row")))
        absent = F.coalesce(F.sum(F.when(F.col("status").isin(*ABSENT), F.col("rows"))), F.lit(0))
        return df.where("chunk_id is not null").groupBy("load_id", "chunk_id").agg((size - absent).alias("rows"))

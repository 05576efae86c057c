"""Ingesting monthly CSV files as they land in a folder into the day-partitioned table.

The file source tracks which files were taken in the job's checkpoint, and
each micro-batch holds exactly one file.  The batch is loaded with the same
protocol as a monthly batch load (ledger, chunk commits, partition
registration, a ``complete`` entry last), keyed by the file's month, so a
replayed batch after a restart finds its load complete or resumes it, and a
file's rows become visible only when its whole load is written.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from actlake.schema import CORRUPT_COLUMN, EVENT_COLUMNS
from actlake.sources.monthly_csv import CSV_READ_OPTIONS, read_activity_csv, source_files
from actlake.schema import event_schema
from actlake.store.ledger import Ledger
from actlake.store.loader import LoadSettings, LoadTarget, load_rows

MONTH_FILE = re.compile(r"([0-9]{4}-[0-9]{2})\.csv$")


def ingest_monthly_files(spark: SparkSession, folder: str, target: LoadTarget, checkpoint: str,
                         settings: LoadSettings = LoadSettings(), available_now: bool = True) -> StreamingQuery:
    """Start the ingestion stream; each monthly ``<yyyy-MM>.csv`` file is loaded once."""
    stream = (
        spark.readStream.schema(event_schema(with_corrupt=True))
        .options(**CSV_READ_OPTIONS)
        .option("maxFilesPerTrigger", 1)
        .option("pathGlobFilter", "*.csv")
        .csv(folder)
        .withColumn("_file", F.col("_metadata.file_path"))
    )

    def files_without_rows() -> list[str]:
        """Monthly files that hold no row and have no finished load; a batch of such a file does not name it."""
        ledger = Ledger(spark, target.ledger, target.table.lower())
        waiting = [f.path for f in source_files(spark, folder) if (m := MONTH_FILE.search(f.path)) and not ledger.state(m.group(1)).complete]
        return [path for path in waiting if read_activity_csv(spark, path).isEmpty()]

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        files = [r._file for r in batch.select("_file").distinct().collect()] or files_without_rows()
        for path in files:
            m = MONTH_FILE.search(path)
            if not m:
                raise ValueError(f"not a monthly activity file: {path}")
            period = m.group(1)
            rows = batch.where(F.col("_file") == F.lit(path)).select(*EVENT_COLUMNS, CORRUPT_COLUMN)
            load_rows(spark, lambda rows=rows: rows, period, f"stream-file:{path.rsplit('/', 1)[-1]}", target, settings)

    w = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(load_batch)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()

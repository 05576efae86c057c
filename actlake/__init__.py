"""actlake: a Spark-native loader and analytics library for shop activity logs.

Monthly CSV activity files are read with a declared schema, cleaned of exact
repeats, given Korean (Asia/Seoul) calendar columns and appended as
day-partitioned Snappy Parquet behind an external catalog table.  A per-table
ledger makes every load resumable and every rerun a no-op.  Analytics over the
same events (daily summaries, funnels, cohorts, sessions, graphs, sketches and
models) are plain DataFrame jobs in :mod:`actlake.plans`.
"""

__version__ = "0.1.0"

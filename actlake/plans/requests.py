"""Load requests: argument checks and their execution in submission order."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actlake.functions.text import is_valid_period
from actlake.session import scratch_path
from actlake.sources.tables import activity_lines, activity_log, load_requests
from actlake.store.loader import DEFAULT_CHUNK_SIZE, LoadResult, LoadSettings, LoadTarget, SettingsChangedError

TABLE_IDENTIFIER = r"\A[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?\z"


def available_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months that have an input: monthly files or raw backfill shards."""
    return (
        activity_log(spark, data_dir).select("period")
        .union(activity_lines(spark, data_dir).select("period"))
        .distinct()
    )


def check_requests(requests: DataFrame, periods: DataFrame) -> DataFrame:
    """Verdict per request: 'bad_period', 'no_file', 'bad_chunk_size', 'bad_table' or 'ok'."""
    known = periods.select(F.col("period").alias("_known"))
    joined = requests.join(known, requests["period_arg"] == known["_known"], "left")
    verdict = (
        F.when(~is_valid_period("period_arg"), F.lit("bad_period"))
        .when(F.col("_known").isNull(), F.lit("no_file"))
        .when(F.col("chunk_size").isNotNull() & (F.col("chunk_size") <= 0), F.lit("bad_chunk_size"))
        .when(~F.coalesce(F.col("target_table").rlike(TABLE_IDENTIFIER), F.lit(False)), F.lit("bad_table"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(
        "request_id",
        F.when(is_valid_period("period_arg"), F.col("period_arg")).alias("period"),
        verdict.alias("verdict"),
    )


def validate_period_arguments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each load request's accepted period, or the reason it is rejected."""
    return check_requests(load_requests(spark, data_dir), available_periods(spark, data_dir))


VALIDATE_PERIOD_ARGUMENTS_SQL = """
WITH p AS (SELECT period FROM activity_log UNION SELECT period FROM activity_lines),
     r AS (SELECT request_id, period_arg, chunk_size, target_table,
                  coalesce(regexp_full_match(period_arg, '[0-9]{4}-(0[1-9]|1[0-2])'), false) AS good FROM load_requests)
SELECT request_id, CASE WHEN good THEN period_arg END AS period,
       CASE WHEN NOT good THEN 'bad_period'
            WHEN period_arg NOT IN (SELECT period FROM p) THEN 'no_file'
            WHEN chunk_size IS NOT NULL AND chunk_size <= 0 THEN 'bad_chunk_size'
            WHEN NOT coalesce(regexp_full_match(target_table, '[A-Za-z_][A-Za-z0-9_]*(\\.[A-Za-z_][A-Za-z0-9_]*)?'), false)
                 THEN 'bad_table'
            ELSE 'ok' END AS verdict
FROM r
"""


def logical_table(name: str) -> str:
    """The lower-cased target with 'default.' added when it names no schema."""
    name = name.lower()
    return name if "." in name else f"default.{name}"


@dataclass
class RequestRun:
    """Where the requests write: a root folder and a catalog prefix for this run."""

    root: str
    prefix: str

    def target(self, logical: str) -> LoadTarget:
        schema, table = logical.split(".")
        return LoadTarget(
            store_path=f"{self.root}/{schema}/{table}", table=f"{self.prefix}_{schema}.{table}"
        )


Loader = Callable[[str, LoadTarget, LoadSettings], LoadResult]


def run_requests(spark: SparkSession, requests: DataFrame, periods: DataFrame, loader: Loader,
                 run: RequestRun | None = None) -> tuple[DataFrame, RequestRun]:
    """Carry out load requests one by one in request_id order.

    ``loader(period, target, settings)`` loads one month.  Outcomes:
    'rejected' (argument check failed), 'settings_changed' (the table already
    holds this month loaded with other settings), 'already_complete' or
    'loaded'; ``rows_added`` counts the rows a loaded request stored.  The
    requests are a small control table, so the loop runs on the driver while
    every load runs as Spark jobs.
    """
    if run is None:
        run = RequestRun(root=scratch_path(spark, "requests"), prefix=f"req_{uuid.uuid4().hex[:10]}")
    verdicts = check_requests(requests, periods)
    plan = (
        requests.join(verdicts, "request_id")
        .select("request_id", "period", "verdict", "target_table", "chunk_size", "dedupe")
        .orderBy("request_id")
        .collect()
    )
    out = []
    for r in plan:
        if r.verdict != "ok":
            out.append((r.request_id, "rejected", 0))
            continue
        settings = LoadSettings(
            chunk_size=int(r.chunk_size) if r.chunk_size is not None else DEFAULT_CHUNK_SIZE,
            dedupe=True if r.dedupe is None else bool(r.dedupe),
        )
        target = run.target(logical_table(r.target_table))
        try:
            res = loader(r.period, target, settings)
        except SettingsChangedError:
            out.append((r.request_id, "settings_changed", 0))
            continue
        if res.status == "already_complete":
            out.append((r.request_id, "already_complete", 0))
        else:
            out.append((r.request_id, "loaded", int(res.rows)))
    result = spark.createDataFrame(out, "request_id bigint, outcome string, rows_added bigint")
    return result, run


def load_status(spark: SparkSession, run: RequestRun, logical_tables: list[str]) -> DataFrame:
    """Each load's state from the ledgers of the given tables.

    One row per (table, load): 'complete' or 'incomplete', the number of
    committed chunks and the rows stored by that load.
    """
    from actlake.store.ledger import Ledger

    frames = []
    for logical in sorted(set(logical_tables)):
        target = run.target(logical)
        entries = Ledger(spark, target.ledger, target.table).read()
        per = entries.groupBy("load_id").agg(
            F.max(F.when(F.col("status") == "complete", 1)).alias("_done"),
            F.countDistinct(F.when(F.col("status") == "committed", F.col("chunk_id"))).alias("chunks"),
            F.sum(F.when(F.col("status") == "committed", F.col("end_row") - F.col("start_row"))).alias("_committed"),
            F.max(F.when(F.col("status") == "complete", F.col("rows"))).alias("_rows"),
        )
        frames.append(
            per.select(
                F.lit(logical).alias("table_name"),
                "load_id",
                F.when(F.col("_done") == 1, F.lit("complete")).otherwise(F.lit("incomplete")).alias("status"),
                F.col("chunks").cast("bigint"),
                F.coalesce(F.col("_rows"), F.col("_committed"), F.lit(0)).cast("bigint").alias("rows"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out

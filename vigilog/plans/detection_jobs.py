"""Jobs that watch the log streams for signs of stolen accounts.

Each job streams typed events into files below its folder, with a checkpoint, and derives its result from all events
committed so far. Run again on the same folder, it takes what has arrived since, and late events change earlier results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigilog import session
from vigilog.operators import detection as D
from vigilog.plans.stream_jobs import landed_stream
from vigilog.sources import streams as SRC
from vigilog.streaming import runner


def _committed(rows: DataFrame, schema: str, out: str, name: str) -> DataFrame:
    """Append what has arrived to ``out/name`` and read back everything in it."""
    runner.run_until_done(runner.start_file_sink(rows, f"{out}/{name}", f"{out}/_checkpoints/{name}", trigger=runner.AVAILABLE_NOW))
    return rows.sparkSession.read.schema(schema).parquet(f"{out}/{name}")


def _auth_events(spark: SparkSession, folder: str, out: str) -> DataFrame:
    return _committed(D.auth_events(landed_stream(spark, folder, "auth_stream", SRC.EARLIEST)), D.AUTH_EVENTS, out, "auth-events")


def failed_login_burst_job(spark: SparkSession, folder: str, gap_seconds: int = 3600, min_failures: int = 3,
                           out: str | None = None) -> DataFrame:
    """Users whose logins fail several times at short intervals, one row per burst."""
    events = _auth_events(spark, folder, out or session.run_dir(spark, "login-bursts"))
    return D.failed_login_bursts(events, gap_seconds, min_failures)


def payment_after_failures_job(spark: SparkSession, folder: str, window_seconds: int = 3600, out: str | None = None) -> DataFrame:
    """Visits to transfer and payment pages from addresses where logins failed shortly before."""
    out = out or session.run_dir(spark, "payments")
    visits = D.page_visits(landed_stream(spark, folder, "activity_stream", SRC.EARLIEST))
    return D.payments_after_failures(_committed(visits, D.PAGE_VISITS, out, "visits"), _auth_events(spark, folder, out), window_seconds)


def country_jump_job(spark: SparkSession, folder: str, window_seconds: int = 7200, out: str | None = None) -> DataFrame:
    """Users whose successful logins change country within a short time."""
    return D.country_jumps(_auth_events(spark, folder, out or session.run_dir(spark, "country-jumps")), window_seconds)

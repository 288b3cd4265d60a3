"""Reports whose result SQL can state, compared with that SQL run by DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from vigilog.operators import summaries
from vigilog.plans import producer_jobs, risk_reports, stream_jobs, topic_reports

TABLES = ["auth_stream", "activity_stream", "broker_messages", "feed_messages", "login_attempts",
          "delivery_receipts", "error_codes"]

CASES = [
    (producer_jobs.delivery_summary, summaries.DELIVERY_SUMMARY_SQL),
    (topic_reports.resent_payloads, topic_reports.RESENT_PAYLOADS_SQL),
    (producer_jobs.partition_key_assign, producer_jobs.PARTITION_KEY_ASSIGN_SQL),
    (producer_jobs.weighted_status_assign, producer_jobs.WEIGHTED_STATUS_ASSIGN_SQL),
    (producer_jobs.error_code_lookup, producer_jobs.ERROR_CODE_LOOKUP_SQL),
    (stream_jobs.raw_stream_read, stream_jobs.RAW_STREAM_READ_SQL),
    (stream_jobs.start_position_read, stream_jobs.START_POSITION_READ_SQL),
    (stream_jobs.replay_dedup, stream_jobs.REPLAY_DEDUP_SQL),
    (risk_reports.drop_blank_records, risk_reports.DROP_BLANK_RECORDS_SQL),
]


def _norm(rows):
    out = []
    for row in rows:
        out.append(tuple(v.replace(tzinfo=None) if hasattr(v, "tzinfo") and v is not None and hasattr(v, "hour")
                         else v for v in row))
    return sorted(out, key=repr)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, sf, query, sql):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    want = con.execute(sql).fetchall()
    got = [tuple(r) for r in query(spark, folder).collect()]
    assert _norm(got) == _norm(want)

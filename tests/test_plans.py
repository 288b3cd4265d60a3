"""Physical plans: enrichment is one shuffle-free stage that parses once; filters and columns reach the scan."""

from __future__ import annotations

from vigilog import session
from vigilog.operators import activity as A
from vigilog.operators import risk
from vigilog.plans import risk_reports, topic_reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_activity_enrichment_is_one_stage_without_python(spark, small_dir):
    session.configure(spark)
    plan = _plan(A.enrich(spark.read.parquet(f"{small_dir}/activity_stream.parquet")))
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("from_json") == 2


def test_report_scans_only_needed_columns(spark, small_dir):
    plan = _plan(risk_reports.risk_level_counts(spark, small_dir))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "value" in scan and "arrival_ts" not in scan and "partition_key" not in scan


def test_topic_filter_is_pushed_to_the_scan(spark, small_dir):
    plan = _plan(topic_reports.topic_message_preview(spark, small_dir))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,olb.activity.logs)]" in plan
    assert "TakeOrderedAndProject" in plan


def test_summaries_aggregate_before_the_shuffle(spark, small_dir):
    plan = _plan(risk_reports.user_risk_summary(spark, small_dir))
    assert "partial_count" in plan and "partial_max" in plan


def test_scoring_parses_each_value_once(spark, small_dir):
    session.configure(spark)
    plan = _plan(risk.scored_objects(spark.read.parquet(f"{small_dir}/auth_stream.parquet")))
    assert plan.count("parseJson") == 1

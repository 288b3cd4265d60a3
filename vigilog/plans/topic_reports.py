"""Batch reports over landed broker messages (``broker_messages``) and record streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilog import session
from vigilog.functions import text as T
from vigilog.operators import records as R
from vigilog.sources.tables import read_table


def topic_message_preview(spark: SparkSession, folder: str, topic: str = "olb.activity.logs", n: int = 5,
                          width: int = 300) -> DataFrame:
    """The first ``n`` messages of a topic by (partition, offset), decoded and cut to ``width`` characters.

    ``orderBy().limit()`` is planned as a top-n per task followed by one small merge, never a full sort.
    """
    session.configure(spark)
    messages = read_table(spark, folder, "broker_messages").where(F.col("topic") == topic)
    first = messages.select("partition", "offset", "value").orderBy("partition", "offset").limit(n)
    return first.select("partition", "offset", F.substring(T.decode_utf8(F.col("value")), 1, width).alias("value_text"))


def resent_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Auth payload texts sent under two or more distinct (shard_id, seq_no) pairs.

    Payloads are long, so they are not shuffled wholesale: a first aggregation over (hash, length) of the
    text finds the candidate payloads that occur under two or more pairs, shuffling only numbers; only rows
    of candidates are then grouped by their exact text (hash collisions merely add candidates, which the
    exact grouping settles). Exact replays of one pair are reduced to one row per (text, pair) in every task
    before each shuffle, so a much-replayed record costs no more than one row per task.
    """
    session.configure(spark)
    rows = R.drop_blank(read_table(spark, folder, "auth_stream").select("seq_no", "shard_id", "arrival_ts", "value"))
    keyed = rows.withColumns({"_h": F.xxhash64("value"), "_n": F.length("value")})
    pairs_by_hash = keyed.groupBy("_h", "_n", "shard_id", "seq_no").agg(F.count(F.lit(1)).alias("_c"))
    candidates = pairs_by_hash.groupBy("_h", "_n").agg(F.count(F.lit(1)).alias("_pairs")).where("_pairs >= 2")
    resent = keyed.join(candidates.select("_h", "_n"), ["_h", "_n"], "left_semi")
    pairs = resent.groupBy("value", "shard_id", "seq_no").agg(
        F.min("arrival_ts").alias("first_arrival"), F.max("arrival_ts").alias("last_arrival"))
    per_value = pairs.groupBy("value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("seq_no").alias("first_seq_no"),
        F.max("seq_no").alias("last_seq_no"),
        F.min("first_arrival").alias("first_arrival"),
        F.max("last_arrival").alias("last_arrival"),
    )
    return per_value.where(F.col("copies") >= 2)


# A character that is not white space (as in vigilog.functions.text), as a DuckDB (RE2) class.
_DUCKDB_VISIBLE = ("[^ \\t\\n\\x0b\\x0c\\r\\x1c-\\x1f\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}"
                   "\\x{202f}\\x{205f}\\x{3000}]")

RESENT_PAYLOADS_SQL = f"""
WITH pairs AS (
  SELECT value, shard_id, seq_no, min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival
  FROM auth_stream
  WHERE value IS NOT NULL AND regexp_matches(value, '{_DUCKDB_VISIBLE}')
  GROUP BY value, shard_id, seq_no
)
SELECT value, CAST(count(*) AS BIGINT) AS copies, min(seq_no) AS first_seq_no, max(seq_no) AS last_seq_no,
       min(first_arrival) AS first_arrival, max(last_arrival) AS last_arrival
FROM pairs GROUP BY value HAVING count(*) >= 2
"""

TOPIC_MESSAGE_PREVIEW_SQL = """
SELECT "partition", "offset", substring(CAST(value AS VARCHAR), 1, 300) AS value_text
FROM broker_messages WHERE topic = 'olb.activity.logs'
ORDER BY "partition", "offset" LIMIT 5
"""

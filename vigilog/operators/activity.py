"""Activity enrichment of activity log records: validity, outcome flags, event-date fallback, log lines.

The activity consumer parses each value strictly (Python ``json.loads`` rules, see
:func:`vigilog.functions.json.parse_strict`) and drops what does not parse. A kept value that the enrichment
cannot handle is replaced by a failure envelope:

* it is not a JSON object;
* ``auth_status`` is present but not a string (upper-casing it fails);
* ``event_date`` is absent and the time value it would be cut from (``Timestamp``, else ``@timestamp``) is a
  non-zero number, ``true`` or a non-empty object (slicing it fails).

All of it is Column expressions over one strict parse per value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilog.functions import json as J
from vigilog.functions import text as T
from vigilog.operators import records as R

# Statuses (after upper-casing) counted as failed, and the one counted as a successful sign-in.
FAILED_STATUSES = ("FAILED", "UNKNOWN", "TIMEOUT")
SUCCESS_STATUS = "IN"

# Pages whose failed access makes a record suspicious (exact text).
SENSITIVE_PATHS = ("/olb/transfer/initiate.do", "/olb/payment/neft.do")

RAW_RECORD_WIDTH = 500
FAILED_STATUS_TEXT = "PROCESSING_FAILED"


def _kind(_f: J.Field, k: Column) -> Column:
    return k


def analyse(parsed: DataFrame) -> DataFrame:
    """Add ``_fails`` and the flag columns to kept rows carrying their strict parse in ``_parsed``.

    ``status`` is the upper-cased ``auth_status`` ('' when absent); ``is_failed_auth``, ``is_successful`` and
    ``is_suspicious`` follow FAILED_STATUSES, SUCCESS_STATUS and SENSITIVE_PATHS; ``event_date`` is the
    existing value or the fallback, and ``event_date_added`` tells which. Flags are meaningful when
    ``_fails`` is false.
    """
    read = J.read_fields(parsed, F.col(R.PARSED), {
        "_auth_kind": ("auth_status", _kind),
        "_auth": ("auth_status", lambda f, k: F.when(k == "string", f.s)),
        "_path": ("url_path", lambda f, k: F.when(k == "string", f.s)),
        "_date_kind": ("event_date", _kind),
        "_date": ("event_date", lambda f, k: F.when(~k.isin("absent", "null"), f.s)),
        "_ts_kind": ("Timestamp", _kind),
        "_ts_falsy": ("Timestamp", J.python_falsy),
        "_ts": ("Timestamp", lambda f, k: F.when(k == "string", F.substring(f.s, 1, 10)).otherwise(f.s)),
        "_ats_kind": ("@timestamp", _kind),
        "_ats_falsy": ("@timestamp", J.python_falsy),
        "_ats": ("@timestamp", lambda f, k: F.when(k == "string", F.substring(f.s, 1, 10)).otherwise(f.s)),
    })
    use_ts = F.col("_ts_kind") != "absent"
    use_ats = ~use_ts & (F.col("_ats_kind") != "absent")
    chosen_kind = F.when(use_ts, F.col("_ts_kind")).when(use_ats, F.col("_ats_kind")).otherwise(F.lit("absent"))
    chosen_falsy = F.when(use_ts, F.col("_ts_falsy")).when(use_ats, F.col("_ats_falsy")).otherwise(F.lit(True))
    chosen_text = F.when(use_ts, F.col("_ts")).otherwise(F.col("_ats"))
    date_absent = F.col("_date_kind") == "absent"
    unsliceable = date_absent & ~chosen_falsy & chosen_kind.isin("integer", "fraction", "boolean", "object")
    fails = ~J.starts_object(F.col("value")) | ~F.col("_auth_kind").isin("absent", "string") | unsliceable
    status = F.when(F.col("_auth_kind") == "string", F.upper(F.col("_auth"))).otherwise(F.lit(""))
    flagged = read.withColumns({
        "_fails": F.coalesce(fails, F.lit(True)),
        "status": status,
        "event_date": F.when(~date_absent, F.col("_date")).when(chosen_falsy, F.lit("unknown")).otherwise(chosen_text),
        "event_date_added": date_absent,
    })
    failed = F.col("status").isin(*FAILED_STATUSES)
    flagged = flagged.withColumns({
        "is_failed_auth": failed,
        "is_successful": F.col("status") == SUCCESS_STATUS,
        "is_suspicious": failed & F.coalesce(F.col("_path").isin(*SENSITIVE_PATHS), F.lit(False)),
    })
    return flagged.drop("_auth_kind", "_auth", "_path", "_date_kind", "_date",
                        "_ts_kind", "_ts_falsy", "_ts", "_ats_kind", "_ats_falsy", "_ats")


def kept(df: DataFrame) -> DataFrame:
    """Rows of a raw activity table that the consumer keeps, analysed (see :func:`analyse`)."""
    return analyse(R.valid_json(df))


def enriched(df: DataFrame) -> DataFrame:
    """Kept rows that the enrichment handles (no failure envelope)."""
    return R.filter_parsed(kept(df), ~F.col("_fails"))


def failure_envelope(value: Column, now: Column) -> Column:
    """The activity failure envelope of a value, as JSON text."""
    return F.to_json(F.struct(
        F.lit("record could not be enriched: unsupported value types").alias("processing_error"),
        F.substring(value, 1, RAW_RECORD_WIDTH).alias("raw_record"),
        T.utc_isoformat_z(now).alias("processing_timestamp"),
        F.lit(FAILED_STATUS_TEXT).alias("status"),
    ))


PRINTED_FIELDS = {"_p_account": "account_number", "_p_ip": "client_ip", "_p_path": "url_path",
                  "_p_timestamp": "@timestamp"}


def with_printed_fields(df: DataFrame) -> DataFrame:
    """Add the log lines' fields as Python prints them (NULL when the key is absent)."""
    def printed(key: str):
        return key, lambda f, k: J.python_text(f, None, k, F.col("value"), key)

    return J.read_fields(df, F.col(R.PARSED), {name: printed(key) for name, key in PRINTED_FIELDS.items()})


def audit_line(status: Column, failed: Column, suspicious: Column) -> Column:
    """``PROCESSED | account=A auth=S ip=I path=P failed=F suspicious=U`` ('N/A' for absent fields).

    Needs the columns of :func:`with_printed_fields`.
    """
    def py(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit("N/A"))

    def flag(c: Column) -> Column:
        return F.when(c, F.lit("True")).otherwise(F.lit("False"))

    return F.concat(
        F.lit("PROCESSED | account="), py("_p_account"),
        F.lit(" auth="), status,
        F.lit(" ip="), py("_p_ip"),
        F.lit(" path="), py("_p_path"),
        F.lit(" failed="), flag(failed),
        F.lit(" suspicious="), flag(suspicious),
    )


WARNING_PREFIX = "SUSPICIOUS ACTIVITY DETECTED: "


def alert_line() -> Column:
    """``[ALERT] Suspicious transaction: account=A ip=I path=P timestamp=T`` ('None' for absent fields).

    Needs the columns of :func:`with_printed_fields`.
    """
    def py(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit("None"))

    return F.concat(
        F.lit("[ALERT] Suspicious transaction: account="), py("_p_account"),
        F.lit(" ip="), py("_p_ip"),
        F.lit(" path="), py("_p_path"),
        F.lit(" timestamp="), py("_p_timestamp"),
    )


def enrich(df: DataFrame, now: Column | None = None, subtask: Column | None = None) -> DataFrame:
    """The activity enrichment: one output row per kept input row.

    ``envelope`` is true for values the enrichment cannot handle; ``line`` is then the failure envelope and
    the flags are NULL. Otherwise ``line`` is the object with ``processing_timestamp``, ``flink_subtask_id``
    (the task's partition index), the three flags and, when it was absent, ``event_date``; ``auth_status`` is
    not rewritten. ``audit`` holds the audit line of enriched rows. Input columns are kept.
    """
    now = F.current_timestamp() if now is None else now
    subtask = F.spark_partition_id() if subtask is None else subtask
    a = with_printed_fields(kept(df))
    p = F.col(R.PARSED)
    added = {
        "processing_timestamp": T.utc_isoformat_z(now),
        "flink_subtask_id": subtask,
        "is_failed_auth": F.col("is_failed_auth"),
        "is_successful": F.col("is_successful"),
        "is_suspicious": F.col("is_suspicious"),
    }
    with_date = {**added, "event_date": F.col("event_date")}
    new = R.missing_keys(p, list(added)) == len(added)
    line = (
        F.when(F.col("_fails"), failure_envelope(F.col("value"), now))
        .when(new & F.col("event_date_added"), R.append_fields(F.col("value"), with_date))
        .when(new, R.append_fields(F.col("value"), added))
        .when(F.col("event_date_added"), R.merge_fields(p, with_date))
        .otherwise(R.merge_fields(p, added))
    )
    ok = ~F.col("_fails")
    return a.select(
        *df.columns,
        F.col("_fails").alias("envelope"),
        *[F.when(ok, F.col(c)).alias(c) for c in ["is_failed_auth", "is_successful", "is_suspicious", "event_date"]],
        line.alias("line"),
        F.when(ok, audit_line(F.col("status"), F.col("is_failed_auth"), F.col("is_suspicious"))).alias("audit"),
        F.when(ok & F.col("is_suspicious"), alert_line()).alias("alert"),
    )

"""Risk enrichment of auth log objects: lenient field reads, failed-login flag, ordered scoring rules.

Rules are data: an ordered list of :class:`Rule` (name, condition, points, reason), folded by
:func:`score` into ``riskScore``, ``suspiciousReasons``, ``isSuspicious`` and ``riskLevel``. Users can pass
their own list; :func:`default_rules` builds the standard seven with their thresholds as parameters.

All functions expect a DataFrame with the lenient parse in ``_parsed`` (see
:func:`vigilog.operators.records.auth_objects`) and add Column expressions only, so scoring never shuffles.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilog.functions import json as J
from vigilog.functions import text as T
from vigilog.operators import records as R

# Text prefixes the risk rules treat as internal (private-range) addresses; a plain prefix test, so
# "172.2" also matches 172.2.x and 172.200.x to 172.29.x.
INTERNAL_IP_PREFIXES = ("10.", "192.168.", "172.16.", "172.17.", "172.18.", "172.19.", "172.2", "172.30.", "172.31.")

# Status texts that count as a failed authentication, and the authentication error-code range.
FAILED_STATUSES = ("FAILED", "LOCKED")
AUTH_ERROR_RANGE = (1101, 1104)

# Risk levels by minimum score, highest first; scores of 0 are NONE.
RISK_LEVELS = (("CRITICAL", 70), ("HIGH", 40), ("MEDIUM", 20))

APP_VERSION = "1.0.0"

# The keys the enrichment writes into each object, in the order it writes them.
ENRICHMENT_KEYS = (
    "processingTimestamp", "processingHost", "appVersion", "auth_status",
    "isFailedAuth", "isSuspicious", "suspiciousReasons", "riskScore", "riskLevel",
)


def extract_auth_fields(df: DataFrame) -> DataFrame:
    """Add the rule fields read leniently from ``_parsed``.

    ``auth_status`` (upper case, default ``UNKNOWN``), ``country`` (upper case, default ``''``),
    ``ip_address`` and ``event_type`` (default ``''``), ``failed_attempts`` and ``error_msg_id`` (key
    ``ErrorMsgId``) as 32-bit integers defaulting to 0, and ``amount`` (NULL when the key is absent).
    """
    return J.read_fields(df, F.col(R.PARSED), {
        "auth_status": ("auth_status", lambda f, k: F.upper(J.java_text(f, "UNKNOWN", k))),
        "country": ("country", lambda f, k: F.upper(J.java_text(f, "", k))),
        "ip_address": ("ip_address", lambda f, k: J.java_text(f, "", k)),
        "event_type": ("event_type", lambda f, k: J.java_text(f, "", k)),
        "failed_attempts": ("failed_attempts", J.java_int),
        "error_msg_id": ("ErrorMsgId", J.java_int),
        "amount": ("amount", J.java_double),
    })


def status_was_present(parsed: Column) -> Column:
    """True when the object has ``auth_status`` with a non-null value."""
    return ~J.kind(J.field(parsed, "auth_status")).isin("absent", "null")


def is_internal_ip(ip: Column) -> Column:
    """True when the address text starts with one of INTERNAL_IP_PREFIXES; never NULL."""
    test = F.lit(False)
    for prefix in INTERNAL_IP_PREFIXES:
        test = test | ip.startswith(prefix)
    return F.coalesce(test, F.lit(False))


def is_failed_auth(status: Column, attempts: Column, error_id: Column, threshold: int = 3) -> Column:
    """Failed authentication: status FAILED or LOCKED, ``threshold`` or more attempts, or an auth error code."""
    low, high = AUTH_ERROR_RANGE
    return status.isin(*FAILED_STATUSES) | (attempts >= threshold) | error_id.between(low, high)


@dataclass(frozen=True)
class Rule:
    """One scoring rule: it fires when ``condition`` holds, adding ``points`` and a ``reason`` text.

    Each member builds a Column over the extracted fields (see :func:`extract_auth_fields`).
    """

    name: str
    condition: Callable[[], Column]
    points: Callable[[], Column]
    reason: Callable[[], Column]


def default_rules(
    high_amount: float = 10000.0,
    restricted_countries: str = "NK,IR,CU",
    failed_threshold: int = 3,
    max_counted_attempts: int = 10,
    txn_marker: str = "TXN",
    txn_error_from: int = 1200,
) -> list[Rule]:
    """The seven standard rules, in evaluation order, named by their reason prefixes."""
    c = F.col

    def tagged(prefix: str, col: Column) -> Column:
        return F.concat(F.lit(prefix + ":"), col.cast("string"))

    return [
        Rule("HIGH_TRANSACTION_AMOUNT",
             # Spark orders NaN above every number; a NaN amount is not high, as in Java.
             lambda: c("amount").isNotNull() & ~F.isnan(c("amount")) & (c("amount") >= high_amount),
             lambda: F.lit(30),
             lambda: tagged("HIGH_TRANSACTION_AMOUNT", c("amount"))),
        Rule("RESTRICTED_COUNTRY",
             lambda: (c("country") != "") & F.lit(restricted_countries).contains(c("country")),
             lambda: F.lit(40),
             lambda: tagged("RESTRICTED_COUNTRY", c("country"))),
        Rule("REPEATED_FAILED_AUTH",
             lambda: c("failed_attempts") >= failed_threshold,
             lambda: F.least(c("failed_attempts"), F.lit(max_counted_attempts)) * 5,
             lambda: tagged("REPEATED_FAILED_AUTH", c("failed_attempts"))),
        Rule("INTERNAL_IP_ON_TXN",
             lambda: is_internal_ip(c("ip_address")) & c("event_type").contains(txn_marker),
             lambda: F.lit(10),
             lambda: tagged("INTERNAL_IP_ON_TXN", c("ip_address"))),
        Rule("FAILED_TRANSACTION",
             lambda: c("event_type").contains(txn_marker) & (c("auth_status") == "FAILED"),
             lambda: F.lit(20),
             lambda: F.lit("FAILED_TRANSACTION")),
        Rule("TRANSACTION_ERROR_CODE",
             lambda: c("error_msg_id") >= txn_error_from,
             lambda: F.lit(15),
             lambda: tagged("TRANSACTION_ERROR_CODE", c("error_msg_id"))),
        Rule("ACCOUNT_LOCKED",
             lambda: c("auth_status") == "LOCKED",
             lambda: F.lit(25),
             lambda: F.lit("ACCOUNT_LOCKED")),
    ]


def risk_level(score: Column) -> Column:
    """CRITICAL, HIGH, MEDIUM by RISK_LEVELS, LOW for any other positive score, else NONE."""
    level = None
    for name, minimum in RISK_LEVELS:
        level = F.when(score >= minimum, F.lit(name)) if level is None else level.when(score >= minimum, F.lit(name))
    return level.when(score > 0, F.lit("LOW")).otherwise(F.lit("NONE"))


def score(df: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Add ``isFailedAuth``, ``riskScore``, ``suspiciousReasons``, ``isSuspicious`` and ``riskLevel``.

    Rules are applied independently; the score is the uncapped sum of fired points and the reasons are the
    fired reasons in rule order, joined by ``"; "`` (empty when none fired).
    """
    rules = default_rules() if rules is None else rules
    # Each rule's condition is computed once, in a projection of its own, then folded.
    names = [f"_rule{i}" for i in range(len(rules))]
    with_hits = df.withColumns({n: F.coalesce(rule.condition(), F.lit(False)) for n, rule in zip(names, rules)})
    total = F.lit(0)
    for rule, n in zip(rules, names):
        total = total + F.when(F.col(n), rule.points()).otherwise(F.lit(0))
    reasons = F.concat_ws("; ", *[F.when(F.col(n), rule.reason()) for rule, n in zip(rules, names)])
    out = with_hits.withColumns({
        "isFailedAuth": F.coalesce(
            is_failed_auth(F.col("auth_status"), F.col("failed_attempts"), F.col("error_msg_id")), F.lit(False)),
        "riskScore": total.cast("int"),
        "suspiciousReasons": reasons,
    }).drop(*names)
    return out.withColumns({
        "isSuspicious": F.col("riskScore") > 0,
        "riskLevel": risk_level(F.col("riskScore")),
    })


def rule_hits(df: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """One row per (input row, fired rule): ``rule``, ``rule_order`` (1-based), ``points`` and ``reason``."""
    rules = default_rules() if rules is None else rules
    hits = F.array(*[
        F.when(F.coalesce(rule.condition(), F.lit(False)), F.struct(
            F.lit(rule.name).alias("rule"), F.lit(i + 1).alias("rule_order"),
            rule.points().cast("int").alias("points"), rule.reason().alias("reason")))
        for i, rule in enumerate(rules)
    ])
    return df.select("*", F.explode(F.filter(hits, lambda h: h.isNotNull())).alias("_hit")).select(
        *[F.col(c) for c in df.columns], "_hit.*")


def scored_objects(df: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Auth log objects of a raw table (``value`` column), with fields read and scored; ``_parsed`` kept."""
    return score(extract_auth_fields(R.auth_objects(df)), rules)


def error_envelope(value: Column, is_valid_json: Column, now: Column) -> Column:
    """The risk job's error envelope for a value that is not a JSON object, as JSON text."""
    return F.to_json(F.struct(
        F.lit(True).alias("processingError"),
        F.when(is_valid_json, F.lit("not a JSON object")).otherwise(F.lit("malformed JSON: parse failed"))
        .alias("errorMessage"),
        value.alias("rawPayload"),
        T.utc_seconds_text(now).alias("processingTimestamp"),
    ))


def enrich(
    df: DataFrame,
    now: Column | None = None,
    host: str = "spark",
    app_version: str = APP_VERSION,
    rules: list[Rule] | None = None,
) -> DataFrame:
    """The risk enrichment of raw auth log values: one output row per non-blank input row.

    Objects get the scored columns and ``processing_error`` false; ``line`` is the object with
    ``auth_status`` normalised and the enrichment keys added. Other values get ``processing_error`` true,
    NULL scored columns and the error envelope as ``line``. Input columns other than ``value`` are kept.
    """
    return enrich_parsed(R.with_lenient_parse(R.drop_blank(df)), now, host, app_version, rules).drop(R.PARSED)


SCORED_COLUMNS = ["auth_status", "isFailedAuth", "isSuspicious", "suspiciousReasons", "riskScore", "riskLevel"]


def enrich_parsed(
    parsed: DataFrame,
    now: Column | None = None,
    host: str = "spark",
    app_version: str = APP_VERSION,
    rules: list[Rule] | None = None,
) -> DataFrame:
    """:func:`enrich` for non-blank rows that already carry their lenient parse in ``_parsed`` (kept)."""
    now = F.current_timestamp() if now is None else now
    obj = J.is_object(F.col("value"), F.col(R.PARSED))
    scored = score(extract_auth_fields(parsed.withColumn("_object", obj)), rules)
    merged = R.merge_fields(F.col(R.PARSED), {
        "processingTimestamp": T.utc_seconds_text(now),
        "processingHost": F.lit(host),
        "appVersion": F.lit(app_version),
        **{c: F.col(c) for c in SCORED_COLUMNS},
    })
    envelope = error_envelope(F.col("value"), F.col(R.PARSED).isNotNull(), now)
    keep = [c for c in parsed.columns if c not in SCORED_COLUMNS]
    return scored.select(
        *keep,
        (~F.col("_object")).alias("processing_error"),
        *[F.when(F.col("_object"), F.col(c)).alias(c) for c in SCORED_COLUMNS],
        F.when(F.col("_object"), merged).otherwise(envelope).alias("line"),
    )

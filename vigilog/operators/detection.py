"""Finding attacks in event time: bursts of failed logins, payments after failures, and jumps between countries.

Results cover all events, however late or out of order they arrived. Time is cut into slices, so a user or an address that
holds a large part of all events is worked on in many tasks, and no two events are ever paired.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilog.functions import json as J
from vigilog.operators import activity as A
from vigilog.operators import records as R
from vigilog.operators import risk
from vigilog.operators import summaries as S

AUTH_EVENTS = ("event STRING, event_time TIMESTAMP, user_id STRING, ip_address STRING, country STRING, auth_status STRING, "
               "failed BOOLEAN")
PAGE_VISITS = "seq_no BIGINT, shard_id STRING, visit_time TIMESTAMP, account STRING, client_ip STRING"


def auth_events(raw: DataFrame) -> DataFrame:
    """Auth log objects with an event time, as ``AUTH_EVENTS``; ``event`` is alike for copies of one payload."""
    fields = risk.extract_auth_fields(R.auth_objects(raw)).select(
        F.sha2("value", 256).alias("event"), S.event_time(F.col(R.PARSED)).alias("event_time"),
        S.user_id_text(F.col(R.PARSED)).alias("user_id"), "ip_address", "country", "auth_status",
        risk.is_failed_auth(F.col("auth_status"), F.col("failed_attempts"), F.col("error_msg_id")).alias("failed"))
    return R.filter_parsed(fields, F.col("event_time").isNotNull())


def page_visits(raw: DataFrame, paths: tuple[str, ...] = A.SENSITIVE_PATHS) -> DataFrame:
    """Activity log objects that name one of ``paths``, an address and an event time, as ``PAGE_VISITS``."""
    def text(field: J.Field, kind: Column) -> Column:
        return F.when(kind == "string", field.s)

    read = J.read_fields(A.enriched(raw), F.col(R.PARSED), {
        "path": ("url_path", text), "client_ip": ("client_ip", text), "account": ("account_number", text)})
    rows = read.select("seq_no", "shard_id", S.event_time(F.col(R.PARSED)).alias("visit_time"), "account", "client_ip", "path")
    return R.filter_parsed(rows, F.col("path").isin(*paths) & (F.col("client_ip") > "") & F.col("visit_time").isNotNull()).drop("path")


def _slice(at: Column, length: int) -> Column:
    """The start of the slice of ``length`` that a time lies in; times are milliseconds."""
    return at - F.pmod(at, F.lit(length))


def failed_login_bursts(events: DataFrame, gap_seconds: int = 3600, min_failures: int = 3) -> DataFrame:
    """Runs of one user's failed logins, each less than ``gap_seconds`` after the one before.

    Takes :func:`auth_events`, copies included, and returns ``user_id, burst_start, burst_end, failures, addresses``
    (distinct ones) of runs with ``min_failures`` or more. Events in one slice of the gap's length always belong to one
    run, so each task first sums its events up by slice; only slices are put in order.
    """
    gap, at = gap_seconds * 1000, F.unix_millis("event_time")
    failures = events.where("failed AND user_id <> ''").dropDuplicates(["event"])
    cells = failures.groupBy("user_id", _slice(at, gap).alias("slice"), "ip_address").agg(
        F.min(at).alias("first"), F.max(at).alias("last"), F.count(F.lit(1)).alias("n"))
    slices = cells.groupBy("user_id", "slice").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    order = Window.partitionBy("user_id").orderBy("slice")
    before = F.lag("last").over(order)
    opened = slices.withColumn("opened", F.when(before.isNull() | (F.col("first") - before >= gap), F.col("first")))
    runs = opened.select("user_id", "slice", F.max("opened").over(order).alias("start"))
    bursts = cells.join(runs, ["user_id", "slice"]).groupBy("user_id", "start").agg(
        F.max("last").alias("last"), F.sum("n").alias("failures"),
        F.count_distinct(F.when(F.col("ip_address") != "", F.col("ip_address"))).alias("addresses"))
    return bursts.where(F.col("failures") >= min_failures).select(
        "user_id", F.timestamp_millis("start").alias("burst_start"), F.timestamp_millis("last").alias("burst_end"), "failures", "addresses")


def payments_after_failures(visits: DataFrame, events: DataFrame, window_seconds: int = 3600) -> DataFrame:
    """Visits from addresses where logins failed at the visit's time or at most ``window_seconds`` earlier.

    Takes :func:`page_visits` and :func:`auth_events`, copies included. Adds ``failures``, ``users`` (distinct ones) and
    ``last_failure`` to each such visit. Every failure counts from its own time until the window has passed, and a user
    counts until the next failure of the same user. Going through an address in order of time, running sums of these
    beginnings and endings give each visit its numbers.
    """
    window, at = window_seconds * 1000, F.unix_millis("event_time")
    failures = events.where("failed AND ip_address <> ''").dropDuplicates(["event"]).select(
        F.col("ip_address").alias("client_ip"), "user_id", at.alias("failed_at"))
    # A failure counts in its own slice and in the next one.
    counted = failures.select("*", F.explode(F.array(*[_slice(F.col("failed_at") + x, window) for x in (0, window)])).alias("slice"))
    counted = counted.withColumn("begin", F.greatest("failed_at", "slice")).withColumn("end", F.col("failed_at") + window)
    same_user = Window.partitionBy("client_ip", "slice", "user_id").orderBy("begin", "failed_at")
    counted = counted.withColumn("next", F.lead("begin").over(same_user))
    user, follows = (F.col("user_id") != "").cast("int"), F.col("next") <= F.col("end")

    def step(when, turn, failure, users, last=F.lit(None)):
        return F.struct(when.alias("at"), F.lit(turn).alias("turn"), F.lit(failure).alias("failure"), users.alias("user"),
                        last.cast("bigint").alias("last"))

    # At equal times, what begins comes first (turn 0), then visits (1), then what ends (2).
    steps = counted.select("client_ip", "slice", F.inline(F.array(
        step(F.col("begin"), 0, 1, user, F.col("failed_at")),
        step(F.col("end"), 2, -1, F.when(follows, 0).otherwise(-user)),
        step(F.coalesce("next", "end"), 0, 0, F.when(follows, -user).otherwise(0)))))
    visited = F.unix_millis("visit_time")
    seen = visits.dropDuplicates(["shard_id", "seq_no"]).select(
        "client_ip", _slice(visited, window).alias("slice"), visited.alias("at"), F.lit(1).alias("turn"), F.struct("*").alias("visit"))
    order = Window.partitionBy("client_ip", "slice").orderBy("at", "turn").rowsBetween(Window.unboundedPreceding, 0)
    found = steps.unionByName(seen, allowMissingColumns=True).select(
        "visit", F.sum("failure").over(order).alias("failures"), F.sum("user").over(order).alias("users"),
        F.timestamp_millis(F.max("last").over(order)).alias("last_failure"))
    return found.where("visit IS NOT NULL AND failures > 0").select("visit.*", "failures", "users", "last_failure")


def country_jumps(events: DataFrame, window_seconds: int = 7200) -> DataFrame:
    """Successful logins whose direct predecessor came from another country at most ``window_seconds`` earlier.

    Takes :func:`auth_events`. A user's logins are ordered by time, then country; those equal in both count once. The last
    login of every slice of time also opens the next slice, so slices are worked on apart from each other.
    """
    window, at = window_seconds * 1000, F.unix_millis("event_time")
    logins = events.where("auth_status = 'SUCCESS' AND country <> '' AND user_id <> ''").select(
        "user_id", _slice(at, window).alias("slice"), F.struct(at.alias("at"), "country").alias("login"), F.lit(True).alias("own")).distinct()
    last = logins.groupBy("user_id", "slice").agg(F.max("login").alias("login"))
    carried = last.select("user_id", (F.col("slice") + window).alias("slice"), "login", F.lit(False).alias("own"))
    before = F.lag("login").over(Window.partitionBy("user_id", "slice").orderBy("login"))
    pairs = logins.unionByName(carried).withColumn("before", before).where("own AND before.country <> login.country")
    return pairs.where(F.col("login.at") - F.col("before.at") <= window).select(
        "user_id", F.timestamp_millis("login.at").alias("event_time"), "login.country",
        F.timestamp_millis("before.at").alias("previous_time"), F.col("before.country").alias("previous_country"))

"""Bursts, payments after failures and country jumps against brute force, on events made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from vigilog.operators import detection as D
from vigilog.plans import detection_jobs
from vigilog.sources.tables import read_table

START = dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc)
GAP = dt.timedelta(seconds=60)


def bursts(events, gap, least):
    users: dict = {}
    for e in {e["event"]: e for e in events if e["failed"] and e["user_id"]}.values():
        users.setdefault(e["user_id"], []).append(e)
    found = []
    for user, own in users.items():
        own.sort(key=lambda e: e["event_time"])
        runs = [[own[0]]]
        for e in own[1:]:
            if e["event_time"] - runs[-1][-1]["event_time"] < gap:
                runs[-1].append(e)
            else:
                runs.append([e])
        found += [(user, r[0]["event_time"], r[-1]["event_time"], len(r), len({e["ip_address"] for e in r} - {""}))
                  for r in runs if len(r) >= least]
    return sorted(found)


def payments(visits, events, window):
    failures = {e["event"]: e for e in events if e["failed"] and e["ip_address"]}.values()
    found = []
    for v in {(v["shard_id"], v["seq_no"]): v for v in visits}.values():
        near = [e for e in failures if e["ip_address"] == v["client_ip"] and dt.timedelta(0) <= v["visit_time"] - e["event_time"] <= window]
        if near:
            found.append((*v.values(), len(near), len({e["user_id"] for e in near} - {""}), max(e["event_time"] for e in near)))
    return sorted(found, key=str)


def jumps(events, window):
    logins = sorted({(e["user_id"], e["event_time"], e["country"]) for e in events
                     if e["auth_status"] == "SUCCESS" and e["country"] and e["user_id"]})
    return [(*b, a[1], a[2]) for a, b in zip(logins, logins[1:]) if a[0] == b[0] and a[2] != b[2] and b[1] - a[1] <= window]


def made_up(seed: int):
    """Events and visits at whole seconds around a few gaps, with copies, equal times and one busy user and address."""
    draw = random.Random(seed)
    names = ["u1"] * 5 + ["u2", "u3", ""]
    events = [{"event": str(i), "event_time": START + dt.timedelta(seconds=draw.randrange(-1500, 1500)), "user_id": draw.choice(names),
               "ip_address": draw.choice(["a", "a", "b", ""]), "country": draw.choice(["US", "DE", ""]),
               "auth_status": draw.choice(["SUCCESS", "FAILED"]), "failed": draw.random() < 0.6} for i in range(150)]
    visits = [{"seq_no": i, "shard_id": "s", "visit_time": START + dt.timedelta(seconds=draw.randrange(-1500, 1500)), "account": None,
               "client_ip": draw.choice(["a", "b", "c"])} for i in range(80)]
    events, visits = events + events[:20], visits + visits[:5]
    draw.shuffle(events)
    return events, visits


def rows(frame):
    """Rows with their times in UTC."""
    utc = lambda v: v.astimezone(dt.timezone.utc) if isinstance(v, dt.datetime) else v
    return [{k: utc(v) for k, v in r.asDict().items()} for r in frame.collect()]


def listed(frame):
    return [tuple(r.values()) for r in rows(frame)]


@pytest.mark.parametrize("seed", [1, 2])
def test_detection_matches_brute_force(spark, seed):
    events, visits = made_up(seed)
    e = spark.createDataFrame([tuple(x.values()) for x in events], D.AUTH_EVENTS).repartition(3)
    v = spark.createDataFrame([tuple(x.values()) for x in visits], D.PAGE_VISITS).repartition(3)
    assert sorted(listed(D.failed_login_bursts(e, 60, 3))) == bursts(events, GAP, 3) != []
    assert sorted(listed(D.payments_after_failures(v, e, 60)), key=str) == payments(visits, events, GAP) != []
    assert sorted(listed(D.country_jumps(e, 60))) == jumps(events, GAP) != []


def test_jobs_match_brute_force_over_the_tables(spark, odd_dir):
    events = rows(D.auth_events(read_table(spark, odd_dir, "auth_stream")))
    visits = rows(D.page_visits(read_table(spark, odd_dir, "activity_stream")))
    hour = dt.timedelta(hours=1)
    assert sorted(listed(detection_jobs.failed_login_burst_job(spark, odd_dir))) == bursts(events, hour, 3) != []
    assert sorted(listed(detection_jobs.payment_after_failures_job(spark, odd_dir)), key=str) == payments(visits, events, hour) != []
    assert sorted(listed(detection_jobs.country_jump_job(spark, odd_dir))) == jumps(events, 2 * hour) != []


def test_late_events_change_earlier_bursts(spark, odd_dir, tmp_path):
    landed, out = tmp_path / "landed", str(tmp_path / "out")
    table = read_table(spark, odd_dir, "auth_stream")
    table.where("seq_no % 2 = 1").write.parquet(f"{landed}/auth_stream.parquet")
    first = listed(detection_jobs.failed_login_burst_job(spark, str(landed), out=out))
    table.where("seq_no % 2 = 0").write.mode("append").parquet(f"{landed}/auth_stream.parquet")
    both = listed(detection_jobs.failed_login_burst_job(spark, str(landed), out=out))
    assert sorted(both) == sorted(listed(detection_jobs.failed_login_burst_job(spark, odd_dir))) and len(first) < len(both)

"""Command line: run one job or report over a folder of landed tables.

    spark-submit --py-files vigilog.zip -m vigilog risk_level_counts --tables /data/landed --out /data/reports/levels
    python -m vigilog topic_archive_job --tables /data/landed --set topic=olb.auth.logs --set out=/data/archive
    python -m vigilog relay --follow /data/landed/feed --out /data/relay --set start=latest
    python -m vigilog archive --follow kafka://broker:9093 --out /data/archive --set topic=olb.auth.logs
    python -m vigilog --list

With ``--follow``, the relay, archive and tap jobs run on a live source until they are told to stop, and go on from
their checkpoint when started again. Otherwise a job or report runs over landed tables and ends.
Its result is written as Parquet to ``--out`` (or shown when ``--out`` is absent). Streaming jobs write their
own folders below the session's ``spark.checkpoint.dir`` and the command writes their committed result.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from pyspark.sql import functions as F

from vigilog import live
from vigilog.plans import (
    activity_reports,
    detection_jobs,
    event_table,
    feed_counts,
    feed_jobs,
    file_writes,
    payload_audits,
    producer_jobs,
    publish_retry,
    risk_reports,
    stream_jobs,
    topic_reports,
)

MODULES = [risk_reports, activity_reports, producer_jobs, stream_jobs, feed_jobs, topic_reports, file_writes,
           detection_jobs, event_table, feed_counts, publish_retry, payload_audits]


def jobs() -> dict:
    """Every public function of the plans modules that takes (spark, folder)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def settings(job, given: list[str]) -> dict:
    """The keyword arguments of ``job`` from ``name=value`` texts; times are UTC, numbers and true/false as in JSON."""
    known, found = inspect.signature(job).parameters, {}
    for name, sign, value in (text.partition("=") for text in given):
        if not sign or name not in list(known)[2:]:
            raise ValueError(f"{job.__name__} has no setting {name!r}; it has {', '.join(list(known)[2:]) or 'none'}")
        if "Column" in str(known[name].annotation):
            found[name] = F.lit(value).cast("timestamp")
        elif isinstance(known[name].default, (bool, int, float)):
            found[name] = json.loads(value)
        else:
            found[name] = value
    return found


def follow(job: str, source: str, out: str, given: list[str]) -> None:
    """Run a live job with its settings until the process is told to stop; other names are options of the source."""
    from pyspark.sql import SparkSession

    chosen = dict(text.split("=", 1) for text in given)
    known = {name: chosen.pop(name) for name in ("start", "topic", "interval") if name in chosen}
    spark = SparkSession.builder.appName(f"vigilog-{job}").getOrCreate()
    live.follow(live.start(spark, job, source, out, options=chosen, **known))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="vigilog", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job or report name")
    parser.add_argument("--tables", help="folder of landed tables (<name>.parquet)")
    parser.add_argument("--follow", metavar="SOURCE", help="a landing folder or kafka://host:port to follow")
    parser.add_argument("--out", help="where to write the result as Parquet")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE",
                        help="a setting of the job, such as topic, start, out or prefix (repeatable)")
    parser.add_argument("--list", action="store_true", help="list the jobs and reports")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.follow:
        if args.job not in live.JOBS or not args.out:
            parser.error(f"--follow needs one of {', '.join(live.JOBS)} and --out")
        follow(args.job, args.follow, args.out, args.set)
        return 0
    if args.job not in registry or not args.tables:
        parser.error("a known job name and --tables are required")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"vigilog-{args.job}").getOrCreate()
    job = registry[args.job]
    try:
        chosen = settings(job, args.set)
    except ValueError as wrong:
        parser.error(str(wrong))
    result = job(spark, args.tables, **chosen)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

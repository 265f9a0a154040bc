"""Command line: run one job over a folder of source tables.

    python -m twinfix list
    python -m twinfix run sim_pair_report --source /data/tables --as-of 2024-08-01 \\
        --output /data/out/sim_pair_report
    python -m twinfix refresh --source /data/tables --run-date 2024-08-09 \\
        --target /data/published/sim_pair_report
    python -m twinfix refresh-table --database fleet --report fleet.sim_pair_report
    python -m twinfix stream silence-alerts --landing /data/landing --source /data/tables \\
        --output /data/alerts --checkpoint /data/progress/alerts

``run`` writes the job's result as Parquet to ``--output`` (or prints a few
rows without it). ``refresh`` is the scheduled entry point: it rebuilds the
report for the six full months before the run date, checks it, and replaces
the published table atomically; ``refresh-table`` does so for sources and a
report that are known by their table names. ``stream`` starts a streaming job,
which waits for new files unless ``--once`` is given. Submit with ``spark-submit -m twinfix`` on a
cluster; the master and resources come from the cluster configuration.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from twinfix.plans import (
    approximate,
    history,
    hosts,
    maintenance,
    movement,
    outcome,
    pair_analytics,
    position_quality,
    report,
    roster_audits,
    scoring,
    separation,
    sim_register,
    stability,
)
from twinfix.session import build_session
from twinfix.streaming import launch

MODULES = (report, roster_audits, position_quality, pair_analytics, movement, approximate,
           maintenance, scoring, sim_register, history, separation, outcome, stability, hosts)


def available_jobs() -> dict:
    """Every public job function ``f(spark, source_dir, ...)`` of the plan modules."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params]
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if names[:2] == ["spark", "source_dir"] and rest_optional:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="twinfix")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("--source", required=True)
    run.add_argument("--as-of", type=dt.date.fromisoformat)
    run.add_argument("--output")
    refresh = sub.add_parser("refresh")
    refresh.add_argument("--source", required=True)
    refresh.add_argument("--target", required=True)
    refresh.add_argument("--run-date", type=dt.date.fromisoformat)
    named = sub.add_parser("refresh-table")
    named.add_argument("--database", required=True)
    named.add_argument("--report", required=True)
    named.add_argument("--target")
    named.add_argument("--run-date", type=dt.date.fromisoformat)
    stream = sub.add_parser("stream")
    stream.add_argument("job", choices=launch.JOBS)
    for option in ("--landing", "--output", "--checkpoint"):
        stream.add_argument(option, required=True)
    stream.add_argument("--source")
    stream.add_argument("--as-of", type=dt.date.fromisoformat)
    stream.add_argument("--once", action="store_true")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            print(f"{name}: {(jobs[name].__doc__ or '').strip().splitlines()[0]}")
        return
    spark = build_session()
    if args.command == "refresh":
        version = report.refresh_report(spark, args.source, args.target, args.run_date)
        print(f"published version {version}")
        return
    if args.command == "refresh-table":
        rows = report.catalog_report_refresh(spark, args.database, args.report, args.target, args.run_date)
        print(f"{args.report} has {rows.count()} rows")
        return
    if args.command == "stream":
        started = launch.start(spark, args.job, args.landing, args.output, args.checkpoint, args.source, args.as_of, args.once)
        for query in started:
            query.awaitTermination()
        return
    fn = jobs[args.job]
    kwargs = {}
    if args.as_of is not None:
        dates = [name for name in ("as_of", "run_date", "last_run", "new_as_of", "as_of_dates") if name in inspect.signature(fn).parameters]
        if not dates:
            parser.error(f"{args.job} does not depend on a run date; leave out --as-of")
        kwargs[dates[0]] = [args.as_of] if dates[0] == "as_of_dates" else args.as_of
    df = fn(spark, args.source, **kwargs)
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    else:
        df.show(20, truncate=False)


if __name__ == "__main__":
    main()

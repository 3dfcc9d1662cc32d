"""Command line: run a refresh or write one report.

    python -m cloudtally full-refresh --source DIR --out DIR [--as-of TS]
    python -m cloudtally incremental-refresh --source DIR --state DIR --out DIR [--as-of TS]
        [--force | --last-month | --last-week | --last-day | --since-date YYYYMMDD] [--overlap SECONDS]
    python -m cloudtally report NAME --source DIR --out DIR

Output folders must not exist yet; runs never overwrite data.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from cloudtally import jobs
from cloudtally.plans import refresh
from cloudtally.session import build_session
from cloudtally.sources.tables import Sources


def _clock(text: str | None) -> dt.datetime:
    if not text:
        return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return dt.datetime.fromisoformat(text)


def _reports() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if not n.startswith("_") and f.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cloudtally")
    sub = parser.add_subparsers(dest="command", required=True)
    full = sub.add_parser("full-refresh")
    inc = sub.add_parser("incremental-refresh")
    rep = sub.add_parser("report")
    rep.add_argument("name", choices=_reports())
    for p in (full, inc, rep):
        p.add_argument("--source", required=True)
        p.add_argument("--out", required=True)
    for p in (full, inc):
        p.add_argument("--as-of", help="run clock, ISO format, UTC; default now")
    inc.add_argument("--state", required=True)
    inc.add_argument("--force", action="store_true")
    inc.add_argument("--last-month", action="store_true")
    inc.add_argument("--last-week", action="store_true")
    inc.add_argument("--last-day", action="store_true")
    inc.add_argument("--since-date")
    inc.add_argument("--overlap", type=int, default=86400)
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "full-refresh":
        refresh.full_refresh(spark, Sources(spark, args.source), args.out, _clock(args.as_of)).show()
    elif args.command == "incremental-refresh":
        options = refresh.RefreshOptions(
            force=args.force, last_month=args.last_month, last_week=args.last_week,
            last_day=args.last_day, since_date=args.since_date,
            overlap=dt.timedelta(seconds=args.overlap))
        refresh.incremental_refresh(spark, Sources(spark, args.source), args.state, args.out,
                                    _clock(args.as_of), options).show()
    else:
        getattr(jobs, args.name)(spark, args.source).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()

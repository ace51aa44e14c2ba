"""Command line: create tables, load an archive, apply revisions, run a report.

    python -m scorebook create  --warehouse W
    python -m scorebook import  --warehouse W --tables DIR
    python -m scorebook attach  --warehouse W --tables DIR
    python -m scorebook load    --warehouse W --zip FILE | --tables DIR  [--skip-bad] [--run-id ID]
    python -m scorebook revise  --warehouse W --zip FILE | --tables DIR
    python -m scorebook details --warehouse W --zip FILE | --tables DIR
    python -m scorebook undo    --warehouse W --since 2025-01-01T00:00:00
    python -m scorebook compact --warehouse W
    python -m scorebook stream  --warehouse W --landing DIR --checkpoint DIR [--once]
    python -m scorebook report  --warehouse W --name team_win_records --out OUT [--year Y] [--fraction F]

Run it with ``spark-submit -m``-style launchers or plain ``python`` (local
mode). Folders must be reachable by every executor; staging goes below
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import datetime
import inspect

from scorebook.operators import approximate, batting, forecasts, links, quality, ratings, streaks, teams
from scorebook.plans.details import fill_details
from scorebook.plans.load import ArchiveLoadError, load_archive
from scorebook.plans.revisions import apply_revisions
from scorebook.plans.rollback import undo_loads
from scorebook.session import build_session
from scorebook.sources.archive import read_zip_archive
from scorebook.sources.schemas import ARCHIVE_MEMBERS
from scorebook.streaming.streams import start_member_load
from scorebook.sources.tables import archive
from scorebook.sources.warehouse import Warehouse

REPORT_MODULES = [teams, batting, quality, approximate, streaks, ratings, forecasts, links]


def _report(name: str):
    for module in REPORT_MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise SystemExit(f"unknown report {name}")


def _members(spark, args):
    if args.zip:
        return read_zip_archive(spark, args.zip)
    return archive(spark, args.tables)


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="scorebook")
    parser.add_argument("command", choices=["create", "import", "attach", "load", "revise", "details", "undo", "compact",
                                            "stream", "report"])
    parser.add_argument("--warehouse", required=True)
    parser.add_argument("--tables", help="folder of stored tables (<name>.parquet)")
    parser.add_argument("--zip", help="ZIP archive of match documents")
    parser.add_argument("--skip-bad", action="store_true", help="skip members that cannot load")
    parser.add_argument("--run-id", help="name of the load run; reuse it to resume")
    parser.add_argument("--commit-every", type=int, help="member ordinals per commit")
    parser.add_argument("--name", help="report name, such as team_win_records")
    parser.add_argument("--out", help="output folder for a report")
    parser.add_argument("--year", type=int, help="year of a single-year report")
    parser.add_argument("--fraction", type=float, help="share of batters that a top report keeps, such as 0.05")
    parser.add_argument("--since", type=datetime.datetime.fromisoformat, help="undo loads from this time on (UTC)")
    parser.add_argument("--master", help="Spark master, such as local[8]")
    parser.add_argument("--landing", help="folder where archive member files (Parquet) land")
    parser.add_argument("--checkpoint", help="stream checkpoint folder")
    parser.add_argument("--once", action="store_true", help="stop once landed files are loaded")
    parser.add_argument("--every", default="1 minute", help="stream trigger interval")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    wh = Warehouse(spark, args.warehouse)
    if args.command == "create":
        print("created:", wh.create_tables())
    elif args.command == "import":
        print(wh.import_tables(args.tables))
    elif args.command == "attach":
        print(wh.attach_tables(args.tables))
    elif args.command == "compact":
        print(wh.compact())
    elif args.command == "stream":
        members = (spark.readStream.schema(ARCHIVE_MEMBERS)
                   .option("maxFilesPerTrigger", 64).parquet(args.landing))
        trigger = {"availableNow": True} if args.once else {"processingTime": args.every}
        start_member_load(members, wh, args.checkpoint, trigger=trigger).awaitTermination()
    elif args.command == "load":
        try:
            report = load_archive(spark, _members(spark, args), wh,
                                  on_error="skip" if args.skip_bad else "stop",
                                  run_id=args.run_id, commit_every=args.commit_every)
        except ArchiveLoadError as stopped:
            stopped.report.member_statuses().groupBy("status").count().show()
            print(stopped)
            return 1
        report.member_statuses().groupBy("status").count().show()
    elif args.command == "revise":
        print(apply_revisions(spark, _members(spark, args), wh))
    elif args.command == "details":
        print("deliveries written:", fill_details(_members(spark, args), wh).count())
    elif args.command == "undo":
        if args.since is None:
            raise SystemExit("undo needs --since")
        since = args.since if args.since.tzinfo else args.since.replace(tzinfo=datetime.timezone.utc)
        undo_loads(wh, since).show(50)
    elif args.command == "report":
        fn = _report(args.name)
        params = list(inspect.signature(fn).parameters)
        inputs = {"matches": wh.read("match_outcome"), "innings": wh.read("innings"),
                  "players": wh.read("players"), "ledger": wh.read("file_processed")}
        inputs["tables"] = {"file_processed": inputs["ledger"], "match_outcome": inputs["matches"],
                            "players": inputs["players"]}
        options = {name: value for name, value in (("year", args.year), ("fraction", args.fraction)) if value is not None}
        if unknown := options.keys() - params:
            raise SystemExit(f"{args.name} takes no {' or '.join(sorted(unknown))}")
        result = fn(*[inputs[p] for p in params if p in inputs], **options)
        if args.out:
            result.write.parquet(args.out)
        else:
            result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())

"""Command line: run one named job over a folder of tables.

    python -m doorcount list
    python -m doorcount run build_hourly_footfall --input /data/footfall --output /out/hourly
    python -m doorcount run daily_fetch_all_doors --date 2026-03-02 --input /data/footfall --output /out/envelopes
    python -m doorcount run ingest_daily_fetches --date 2026-03-02 --door s000001-north --input /data/footfall
    python -m doorcount explain serve_visit_requests --input /data/footfall
    python -m doorcount write ingest_daily_fetches --date 2026-03-02 --input /data/footfall --output /tables/fetches

``run`` writes the result as Parquet to ``--output`` (or prints a sample
when no output is given); ``explain`` prints Spark's formatted physical plan.
``write`` keeps a table at ``--output`` up to date: a rerun replaces only the
dates it covers, and stores are merged by key.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from datetime import date

from doorcount.plans.jobs import JOBS, WRITERS
from doorcount.session import build_session, shuffle_partitions_for


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="doorcount")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    for name, jobs in (("run", JOBS), ("explain", JOBS), ("write", WRITERS)):
        cmd = sub.add_parser(name)
        cmd.add_argument("job", choices=sorted(jobs))
        cmd.add_argument("--input", required=True, help="folder holding NAME.parquet tables")
        cmd.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
        cmd.add_argument("--input-gb", type=float, default=None,
                         help="input volume, to size the shuffle partitions")
        cmd.add_argument("--date", type=date.fromisoformat, default=None, help="the day to fetch or build")
        cmd.add_argument("--door", action="append", default=None, help="a door to fetch; may be repeated (default: all)")
        if name != "explain":
            cmd.add_argument("--output", default=None, required=name == "write", help="folder for the result")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    job = (WRITERS if args.command == "write" else JOBS)[args.job]
    chosen = {}
    accepted = inspect.signature(job).parameters
    if args.date:
        if "run_date" in accepted:
            chosen["run_date"] = args.date
        elif "start" in accepted:
            chosen |= {"start": args.date, "end": args.date}
        else:
            parser.error(f"{args.job} takes no --date")
    if args.door:
        if "doors" not in accepted:
            parser.error(f"{args.job} takes no --door")
        chosen["doors"] = args.door
    conf = {}
    if args.input_gb:
        partitions = shuffle_partitions_for(int(args.input_gb * 1024 ** 3))
        conf["spark.sql.shuffle.partitions"] = str(partitions)
        conf["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = str(partitions)
    spark = build_session(f"doorcount-{args.job}", master=args.master, conf=conf)
    if args.command == "write":
        job(spark, args.input, args.output, **chosen)
        return 0
    result = job(spark, args.input, **chosen)
    if args.command == "explain":
        result.explain("formatted")
    elif args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Run one job from the command line.

    python -m vitrine list
    python -m vitrine top_products /data/tables --day 2024-07-08
    python -m vitrine follow --option kafka.bootstrap.servers=host:9092
    python -m vitrine store_views /data/tables --country DE --output /data/out/store_views

A job reads the named Parquet tables in TABLES_DIR. Its result is shown
(--show rows, default 20) or, with --output, written as Parquet. Daily jobs
report on the current day at UTC+7 unless --day names another.

'follow' prints the live topic's decoded events until it is stopped. It reads
from the broker named by its options or, without any, from a folder of record
files given in place of TABLES_DIR.
"""

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from vitrine.operators.filters import as_date
from vitrine.plans import batch, repair, warehouse_jobs
from vitrine.session import local_session
from vitrine.streaming import jobs as stream_jobs
from vitrine.streaming.follow import follow_topic

MODULES = (batch, warehouse_jobs, repair, stream_jobs)
PARAMETERS = ("day", "country", "product_id", "collections")


def available_jobs() -> dict:
    jobs = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.endswith("_job") and callable(fn) and not name.startswith("_"):
                jobs[name.removesuffix("_job")] = fn
    return jobs


def session(master: str | None, job: str) -> SparkSession:
    """A session on the named master, or the one that spark-submit provides."""
    if master and master.startswith("local["):
        return local_session("vitrine", cores=master.removeprefix("local[").removesuffix("]"))
    builder = SparkSession.builder.appName(f"vitrine {job}")
    return (builder.master(master) if master else builder).getOrCreate()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m vitrine", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables_dir", nargs="?", help="folder of <name>.parquet tables")
    parser.add_argument("--day", help="report day, YYYY-MM-DD; today by default")
    parser.add_argument("--option", action="append", default=[], help="broker option NAME=VALUE for 'follow'")
    parser.add_argument("--checkpoint", help="folder from which 'follow' resumes")
    parser.add_argument("--country", help="ISO country code")
    parser.add_argument("--product-id", dest="product_id", help="product id as text")
    parser.add_argument("--collections", help="comma-separated event types counted as views")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--output", help="write the result as Parquet here instead of printing")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8] or yarn")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.job == "list":
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job == "follow":
        if not args.option and not args.tables_dir:
            parser.error("give broker options or a folder of record files")
        broker = dict(option.split("=", 1) for option in args.option)
        spark = session(args.master, "follow")
        follow_topic(spark, broker, args.tables_dir, rows=args.show, checkpoint=args.checkpoint).awaitTermination()
        return 0
    if args.job not in jobs or not args.tables_dir:
        parser.error("give a job from 'list' and a tables folder")

    job = jobs[args.job]
    accepted = inspect.signature(job).parameters
    options = {}
    for key in PARAMETERS:
        value = getattr(args, key)
        if value is None:
            continue
        if key not in accepted:
            parser.error(f"{args.job} takes no --{key.replace('_', '-')}")
        options[key] = value.split(",") if key == "collections" else value

    if "day" in accepted:
        options.setdefault("day", as_date(None))

    result = job(session(args.master, args.job), args.tables_dir, **options)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

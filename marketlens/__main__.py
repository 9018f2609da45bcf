"""Command line: run one named job over a folder of raw tables.

    python -m marketlens at_risk_sellers /data/marketplace
    python -m marketlens fact_sales /data/marketplace --out /warehouse/fact_sales
    python -m marketlens build /data/marketplace --location /warehouse/marketlens
    python -m marketlens at_risk_sellers /data/marketplace --marts /warehouse/marketlens/marketlens_marts
    python -m marketlens publish_reports /data/marketplace --marts /warehouse/marketlens/marketlens_marts --location /warehouse/marketlens
    python -m marketlens stream_order_items_staging /landing --location /warehouse/stream --continuous

``build`` stores the marts; it and ``quality_report`` exit with status 1 when an
error-severity quality check fails. ``--continuous`` keeps the staging stream running, picking up
new files every ``--interval`` seconds, until it is stopped; its checkpoint
under ``--location`` lets a restart resume where it stopped.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from marketlens import jobs
from marketlens.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="marketlens")
    parser.add_argument("job", help="job name, or 'build' for the gated mart build")
    parser.add_argument("root", help="folder holding <table>.parquet raw tables")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--location", help="where storing jobs keep their tables")
    parser.add_argument("--marts", help="folder of stored marts for reports and checks to read")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    parser.add_argument("--continuous", action="store_true", help="keep a streaming job running")
    parser.add_argument("--interval", type=int, default=60, help="seconds between stream batches")
    args = parser.parse_args(argv)
    spark = build_session()
    if args.continuous:
        return run_stream(spark, args)
    if args.job in ("build", "build_marts"):
        from marketlens.plans.build import QualityGateError, run_build
        from marketlens.sources.raw import RawTables
        from marketlens.sources.storage import new_run_dir
        run = run_build(spark, RawTables.from_folder(spark, args.root),
                        location_root=args.location or new_run_dir(spark, "marts"))
        run.marts.show()
        try:
            run.raise_for_status()
        except QualityGateError as e:
            print(e, file=sys.stderr)
            return 1
        return 0
    fn = getattr(jobs, args.job, None)
    if fn is None or args.job.startswith("_"):
        parser.error(f"unknown job {args.job}")
    *_, last = accepted = list(inspect.signature(fn).parameters)
    folders = {}
    if args.marts:
        if "marts" not in accepted:
            parser.error(f"{args.job} does not read marts")
        folders["marts"] = args.marts
    if args.location:
        if last in ("root", "marts"):
            parser.error(f"{args.job} stores nothing")
        folders[last] = args.location
    df = fn(spark, args.root, **folders)
    failed = False
    if args.job == "quality_report":
        df = spark.createDataFrame(df.collect(), df.schema)  # one row per check
        failed = df.filter("status = 'fail'").count() > 0
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)
    return int(failed)


def run_stream(spark, args) -> int:
    """Run a streaming job until it is stopped."""
    from marketlens.streaming import items as streams
    from marketlens.streaming import revenue
    if not args.location:
        print("--continuous needs --location for the table and its checkpoint", file=sys.stderr)
        return 2
    table, checkpoint = f"{args.location}/table", f"{args.location}/checkpoint"
    trigger = f"{args.interval} seconds"
    if args.job == "stream_order_items_staging":
        query = streams.start_items_staging(spark, args.root, table, checkpoint, available_now=False,
                                            trigger_interval=trigger)
    elif args.job == "stream_revenue_any_order":
        query = revenue.start_revenue(spark, args.root, args.location, available_now=False, trigger_interval=trigger)
    else:
        print(f"{args.job} cannot run continuously", file=sys.stderr)
        return 2
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Command line: run one analysis, or the whole batch, over a store folder.

    spark-submit --py-files cadenza.zip cadenza/__main__.py run top_tracks /data/store /out/top_tracks
    python -m cadenza batch /data/store /out/reports --as-of 2022-01-01
    python -m cadenza list

``run`` writes the result as Parquet (or shows it when no output is given);
``batch`` saves every analysis under the output folder, resuming after a stop.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from cadenza import jobs
from cadenza.session import build_session


def _job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn)
        and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters) == ["spark", "path"]
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cadenza", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run one analysis")
    run.add_argument("analysis", choices=_job_names())
    run.add_argument("store", help="folder holding <table>.parquet data sets")
    run.add_argument("output", nargs="?", help="Parquet folder for the result")
    run.add_argument("--as-of", help="reporting date (YYYY-MM-DD)")
    batch = sub.add_parser("batch", help="run and save every analysis")
    batch.add_argument("store")
    batch.add_argument("output")
    batch.add_argument("--as-of", help="reporting date (YYYY-MM-DD)")
    batch.add_argument("--parallel", type=int, default=4)
    sub.add_parser("list", help="list the analyses")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(_job_names()))
        return 0
    spark = build_session("cadenza")
    if args.as_of:
        spark.conf.set("cadenza.as_of", args.as_of)
    if args.command == "run":
        result = getattr(jobs, args.analysis)(spark, args.store)
        if args.output:
            result.write.mode("errorifexists").parquet(args.output)
        else:
            result.show(50, truncate=False)
        return 0
    from cadenza.plans.batch import analysis_batch

    summary = analysis_batch(
        spark, args.store, args.output, as_of=jobs.report_as_of(spark), parallel=args.parallel
    )
    summary.show(100, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

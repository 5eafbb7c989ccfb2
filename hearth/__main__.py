"""Run one job from the command line.

    python -m hearth JOB SOURCE_DIR [--as-of TIMESTAMP] [--lake ROOT] [--output PATH] [--master URL]

JOB is a job function of ``hearth.plans`` (for example ``gold_property_360``,
``daily_refresh`` or ``reconciliation_report``); SOURCE_DIR holds the raw extracts. The run
time is now (UTC) unless TIMESTAMP is given. Tables, marks and logs are kept in ROOT, where the
next run finds them; without it they go to a new folder below the session's
``spark.checkpoint.dir``. The result is written as Parquet to PATH when given, otherwise its
row count is printed.
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib
import inspect

JOB_MODULES = (
    "hearth.plans.silver_jobs",
    "hearth.plans.gold_jobs",
    "hearth.plans.reports",
    "hearth.plans.history_jobs",
    "hearth.plans.load_jobs",
    "hearth.plans.activity",
    "hearth.plans.control",
    "hearth.plans.lettings",
    "hearth.plans.quality_jobs",
    "hearth.plans.reconcile_jobs",
    "hearth.plans.refresh",
)


def find_job(name: str):
    """The job function called ``name``: a public function whose first two parameters are
    ``spark`` and ``source_dir``."""
    for module_name in JOB_MODULES:
        fn = getattr(importlib.import_module(module_name), name, None)
        if callable(fn) and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]:
            return fn
    raise SystemExit(f"no job named {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m hearth", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("source_dir")
    parser.add_argument("--as-of", dest="as_of")
    parser.add_argument("--lake")
    parser.add_argument("--output")
    parser.add_argument("--master")
    args = parser.parse_args(argv)

    from hearth.plans.layout import LAKE_SETTING
    from hearth.session import build_session

    job = find_job(args.job)
    spark = build_session(args.master, f"hearth-{args.job}")
    if args.lake:
        spark.conf.set(LAKE_SETTING, args.lake)
    as_of = args.as_of or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    kwargs = {"as_of": as_of} if "as_of" in inspect.signature(job).parameters else {}
    result = job(spark, args.source_dir, **kwargs)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
        print(f"wrote {args.output}")
    else:
        print(f"{args.job}: {result.count()} rows")


if __name__ == "__main__":
    main()

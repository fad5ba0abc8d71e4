"""Run one job from the command line, for example with spark-submit:

    python -m pantry loyalty.customer_spend /data/feeds --show 20
    spark-submit --py-files pantry.zip pantry/__main__.py delivery.courier_scorecard /data/feeds \
        --write /shared/reports/scorecard

The job is named as ``<module>.<function>`` of ``pantry.plans`` (modules:
loyalty, delivery, maintenance, live). ``--write`` stores the result as a new
snapshot of the table at that path.
"""

from __future__ import annotations

import argparse
import importlib

from pantry.session import build_session
from pantry.sources.store import replace_table

PLAN_MODULES = ("loyalty", "delivery", "maintenance", "live")


def resolve(name: str):
    module, _, function = name.partition(".")
    if module not in PLAN_MODULES or not function:
        raise SystemExit(f"job must be <module>.<function> with module in {PLAN_MODULES}")
    job = getattr(importlib.import_module(f"pantry.plans.{module}"), function, None)
    if job is None or function.startswith("_"):
        raise SystemExit(f"no job {name}")
    return job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pantry", description="Run one pantry job over a feed folder.")
    parser.add_argument("job", help="<module>.<function>, e.g. loyalty.customer_spend")
    parser.add_argument("feeds", help="folder holding <feed>.parquet files")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--write", help="store the result as a snapshot table at this path")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = build_session(f"pantry {args.job}", master=args.master)
    result = job(spark, args.feeds)
    if args.write:
        print(replace_table(result, args.write))
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

"""Run one job from the command line, e.g. from a scheduler or ``spark-submit``.

    python -m pitwall driver_standings /data/feeds --output /warehouse/reports/driver_standings
    python -m pitwall weekly_refresh /data/feeds --as-of 2026-07-15 --warehouse /warehouse/racing

Report and model jobs write their result as a new version of the table at
``--output``; pipeline jobs write into their warehouse and print the summary of what
they produced.
"""

from __future__ import annotations

import argparse
import inspect

from pitwall.plans import history_runs, jobs, pipeline
from pitwall.session import build_session
from pitwall.sources import versioned

MODULES = (jobs, pipeline, history_runs)


def available_jobs() -> dict[str, object]:
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if inspect.isfunction(fn) and fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "root"]:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="pitwall", description="Run one pitwall job.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("root", help="folder holding the input tables")
    parser.add_argument("--as-of", help="run date, YYYY-MM-DD")
    parser.add_argument("--warehouse", help="warehouse folder for pipeline jobs")
    parser.add_argument("--output", help="table folder for the result of a report or model job")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)

    if not args.output and registry[args.job].__module__ == jobs.__name__:
        parser.error(f"{args.job} needs --output")

    spark = build_session(args.master, app_name=f"pitwall-{args.job}")
    fn = registry[args.job]
    params = inspect.signature(fn).parameters
    kwargs = {}
    if args.as_of and "as_of" in params:
        kwargs["as_of"] = args.as_of
    if args.warehouse and "warehouse" in params:
        kwargs["warehouse"] = args.warehouse
    result = fn(spark, args.root, **kwargs)
    if args.output:
        version = versioned.write_version(result, args.output)
        print(f"wrote {args.job} to {args.output} as {version}")
    else:
        for row in result.toLocalIterator():
            print(*row, sep="\t")


if __name__ == "__main__":
    main()

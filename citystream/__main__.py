"""Command-line runner: ``python -m citystream <job> <data_dir> [<output_dir>]``.

Runs one job over a folder of landed tables and writes its result as Parquet
to the output folder (which must not exist yet), or prints the first rows
when no output is given.
"""

from __future__ import annotations

import argparse
import inspect

from citystream.plans import air, energy, gaps, incidents, lag, lateness, mobility, quality, routes
from citystream.session import build_session

JOB_MODULES = [air, energy, gaps, incidents, lag, lateness, mobility, quality, routes]


def available_jobs() -> dict:
    """Every public job function of the plans, i.e. those called with (spark, data_dir)."""
    jobs = {}
    for module in JOB_MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            required = [p for p in inspect.signature(fn).parameters.values() if p.default is p.empty]
            if [p.name for p in required] == ["spark", "data_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="citystream", description=__doc__)
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("data_dir")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(f"citystream-{args.job}", master=args.master)
    result = jobs[args.job](spark, args.data_dir)
    if args.output_dir:
        result.write.parquet(args.output_dir)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()

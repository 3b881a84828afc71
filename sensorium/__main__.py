"""Run a job from the command line.

    python -m sensorium list
    python -m sensorium <job> <tables folder> <output folder> [--format parquet|csv]
    python -m sensorium run <job> <tables folder> <output folder>

The first form lists the jobs. The second writes a job's result; the third
performs a job with side effects (a load, a refresh, a training run) whose
outputs go under the output folder.
"""

from __future__ import annotations

import argparse
import sys

from sensorium.plans.catalog import jobs, runners
from sensorium.session import build_session


def main(argv: list[str] | None = None) -> int:
    argv = list(sys.argv[1:] if argv is None else argv)
    if not argv or argv[0] in ("-h", "--help"):
        print(__doc__)
        return 0
    if argv[0] == "list":
        for name in sorted(jobs()):
            print(name)
        for name in sorted(runners()):
            print(f"run {name}")
        return 0
    if argv[0] == "run":
        p = argparse.ArgumentParser(prog="sensorium run")
        p.add_argument("job", choices=sorted(runners()))
        p.add_argument("tables")
        p.add_argument("out")
        a = p.parse_args(argv[1:])
        spark = build_session(f"sensorium-{a.job}")
        print(runners()[a.job](spark, a.tables, a.out))
        return 0
    p = argparse.ArgumentParser(prog="sensorium")
    p.add_argument("job", choices=sorted(jobs()))
    p.add_argument("tables")
    p.add_argument("out")
    p.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    a = p.parse_args(argv)
    spark = build_session(f"sensorium-{a.job}")
    df = jobs()[a.job](spark, a.tables)
    w = df.write.mode("errorifexists")
    if a.format == "csv":
        w.option("header", True).csv(a.out)
    else:
        w.parquet(a.out)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())

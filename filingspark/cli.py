"""Command-line runner: ``python -m filingspark JOB DATA_DIR [--out PATH]``.

Runs one job over the tables in DATA_DIR and either shows the first rows or
writes the full result as Parquet to ``--out``. Under ``spark-submit`` the
cluster's own settings (master, ``spark.checkpoint.dir``, memory) apply.
"""

from __future__ import annotations

import argparse
import sys

from filingspark.plans import (accounts, analytics, claims, consolidation, discovery, ledger, peers,
                               refresh, registry, snapshots, warehouse)
from filingspark.streaming import jobs as streaming

MODULES = (accounts, analytics, claims, consolidation, discovery, ledger, peers, refresh, registry,
           snapshots, warehouse, streaming)


def available_jobs() -> dict:
    """Every ``*_job(spark, data_dir)`` function of the job modules, by job name."""
    found = {}
    for module in MODULES:
        for attr in dir(module):
            if attr.endswith("_job") and callable(getattr(module, attr)):
                found[attr[:-4]] = getattr(module, attr)
    return found


def main(argv: list[str] | None = None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="filingspark", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs), metavar="JOB",
                        help="job to run; one of: " + ", ".join(sorted(jobs)))
    parser.add_argument("data_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--master", help="Spark master when not run under spark-submit")
    parser.add_argument("--rows", type=int, default=20, help="rows to show (default 20)")
    args = parser.parse_args(argv)

    from filingspark.session import build_session

    spark = build_session(app_name=f"filingspark-{args.job}", master=args.master)
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

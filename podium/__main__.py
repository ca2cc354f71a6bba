"""Run one job over a folder of tables from the command line.

    python -m podium plans.lake.silver_to_gold_avg_stats /data/tables --show 20
    python -m podium plans.results.country_medal_table /data/tables --out /data/reports/medals

The job is named by its module path under ``podium`` and function name;
it takes the session and the tables folder. ``--out`` writes the result
as Parquet (replacing the folder); ``--show`` prints the first rows.
"""

from __future__ import annotations

import argparse
import importlib

from podium.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(prog="podium", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="module path under podium and function, e.g. plans.lake.silver_to_gold_avg_stats")
    parser.add_argument("tables", help="folder holding <table>.parquet")
    parser.add_argument("--master", default=None, help="Spark master; omit under spark-submit")
    parser.add_argument("--out", default=None, help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args()
    module, _, name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"podium.{module}"), name)
    spark = build_session(args.master)
    result = job(spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=True)
    if not args.out and not args.show:
        print(result.count())


if __name__ == "__main__":
    main()

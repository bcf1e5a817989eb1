"""Run one job from the command line.

    python -m tillroll segment_revenue /data/retail
    python -m tillroll daily_sales /data/retail --out /data/reports/daily_sales

Without ``--out`` the first rows are printed; with it the result is written
as Parquet (the folder must not exist yet).
"""

from __future__ import annotations

import argparse
import inspect

from tillroll.plans import jobs
from tillroll.session import build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and not name.startswith("_")
                  and list(inspect.signature(fn).parameters) == ["spark", "root"])


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillroll", description="Run a retail analytics job over a data folder.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("root", help="folder holding one Parquet dataset per table")
    parser.add_argument("--out", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to print (default 20)")
    args = parser.parse_args(argv)
    spark = build_session()
    result = getattr(jobs, args.job)(spark, args.root)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()

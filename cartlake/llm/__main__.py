"""`python -m cartlake.llm JOB DATA_DIR OUTPUT` runs one job over a corpus and writes its result."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from cartlake.llm import jobs
from cartlake.session import build_session

JOBS = {
    name: job
    for name, job in vars(jobs).items()
    if inspect.isfunction(job)
    and job.__module__ == jobs.__name__
    and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="cartlake.llm",
        epilog="\n".join(
            ["jobs:", *(f"  {name}\n      {job.__doc__}" for name, job in JOBS.items())]
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB")
    parser.add_argument("data_dir", help="the corpus folder")
    parser.add_argument("output", help="new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    spark = build_session(f"cartlake {args.job}")
    JOBS[args.job](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()

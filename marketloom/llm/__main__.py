"""Run one corpus job on a folder of tables and write its result: ``python -m marketloom.llm JOB --data --out``."""

import argparse
from collections.abc import Sequence

from marketloom.llm.queries import JOBS
from marketloom.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its result as Parquet. The output folder must not already exist."""
    jobs_help = "\n".join(f"  {name}: {job.__doc__}" for name, job in JOBS.items())
    parser = argparse.ArgumentParser(
        "marketloom.llm",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="job")
    parser.add_argument("--data", required=True, help="folder of Parquet tables")
    parser.add_argument("--out", required=True, help="new folder for the result")
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(args.master), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()

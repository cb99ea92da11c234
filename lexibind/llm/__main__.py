"""CLI for the corpus jobs: ``python -m lexibind.llm JOB --data FOLDER --output FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from lexibind.llm import jobs
from lexibind.session import build_session
from lexibind.sources.scratch import scratch_space


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result."""
    functions = inspect.getmembers(jobs, inspect.isfunction)
    available_jobs = {
        name: job for name, job in functions if job.__module__ == jobs.__name__
    }
    parser = argparse.ArgumentParser(
        prog="lexibind.llm", description="Prepare training data for language models."
    )
    parser.add_argument("job", choices=available_jobs)
    parser.add_argument("--data", required=True, help="the folder of corpus tables")
    parser.add_argument(
        "--output", required=True, help="a new folder for the result, as Parquet"
    )
    parser.add_argument(
        "--vocabulary", help="the tokenizer file for profile_token_lengths"
    )
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine instead of a cluster"
    )
    args = parser.parse_args(argv)
    job = available_jobs[args.job]
    extra_args = [args.vocabulary] if job is jobs.profile_token_lengths else []
    with scratch_space():
        job(build_session(args.local_cores), args.data, *extra_args).write.parquet(
            args.output
        )


if __name__ == "__main__":
    main()

"""Run a corpus job over a folder of tables and store its result."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from countyloom.llm.jobs import JOBS
from countyloom.session import get_or_create_session
from countyloom.sinks.store import Store


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m countyloom.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        command = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).splitlines()[0]
        )
        command.set_defaults(job=job)
        command.add_argument(
            "--data", dest="data_dir", required=True, help="the corpus tables"
        )
        command.add_argument(
            "--output", dest="output_dir", required=True, help="where to publish"
        )
        command.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        if "tokenizer_file" in inspect.signature(job).parameters:
            command.add_argument(
                "--tokenizer-file", help="a tokenizer's JSON definition"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its result to a table named after the job."""
    args = _build_parser().parse_args(argv)
    spark = get_or_create_session(args.master)
    parameters = inspect.signature(args.job).parameters
    result = args.job(
        spark, **{name: getattr(args, name) for name in parameters if name in args}
    )
    store = Store(spark, args.output_dir)
    store.replace(args.job.__name__, result).show(10)
    for name in store:
        print(f"{name}:", *store.folders(name).values())


if __name__ == "__main__":
    main()

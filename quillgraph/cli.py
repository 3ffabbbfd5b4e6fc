"""Command-line interface: ``python -m quillgraph <job> --data <folder> --out <folder>``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Iterable, Sequence

from quillgraph.registry import Job, get_all_jobs
from quillgraph.session import build_session
from quillgraph.sources.catalog import SCHEMAS, Inputs
from quillgraph.sources.store import Outputs


def main(argv: Sequence[str] | None = None, jobs: Iterable[Job] = ()) -> None:
    """Run a built-in job or one of ``jobs``, write its output to ``<out>/result`` and show the first rows."""
    args = _build_parser(jobs or get_all_jobs().values()).parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(args.master, dict(args.conf))
    job_kwargs = {**vars(args), "spark": spark, "out_dir": args.out}
    if "data" in job_kwargs:
        job_kwargs["data"] = Inputs(args.data, dict(args.csv))
    result_df = args.run(
        **{name: job_kwargs[name] for name in inspect.signature(args.run).parameters}
    )
    if args.out:
        result_df = Outputs(spark, args.out)["result"].write(result_df)
    result_df.show(args.show, truncate=40)


def _build_parser(jobs: Iterable[Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quillgraph", description="Publication and network jobs on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="job", required=True)
    for job in jobs:
        name = job.__name__
        description = inspect.getdoc(job).replace("``", "").replace("%", "%%")
        _add_job_arguments(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser


def _add_job_arguments(subparser: argparse.ArgumentParser, job: Job) -> None:
    """Add the options shared by all jobs, plus options derived from this job's parameters."""
    subparser.set_defaults(run=job)
    for name, parameter in inspect.signature(job).parameters.items():
        if name == "data":
            subparser.add_argument("--data", help="folder of <table>.parquet")
            subparser.add_argument(
                "--csv",
                type=_csv_input,
                action="append",
                default=[],
                metavar="TABLE=PATH",
                help="a table as CSV",
            )
        elif name == "folder":
            subparser.add_argument(
                "--folder", required=True, help="folder of export files"
            )
        elif name not in ("spark", "out_dir"):
            flag = f"--{name.replace('_', '-')}"
            default = parameter.default
            type_kwargs = (
                {"nargs": "*"}
                if isinstance(default, tuple)
                else {"type": type(default)}
            )
            subparser.add_argument(
                flag, **type_kwargs, default=default, help=f"default {default}"
            )
    subparser.add_argument(
        "--out", help="folder for the result and the job's other output"
    )
    subparser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    subparser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparser.add_argument(
        "--conf",
        type=_assignment,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )


def _assignment(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} lacks an equals sign")
    return key, value


def _csv_input(text: str) -> tuple[str, str]:
    table, path = _assignment(text)
    if table not in SCHEMAS:
        raise argparse.ArgumentTypeError(f"{table!r} is none of {', '.join(SCHEMAS)}")
    return table, path

"""Run a job from the command line: ``python -m loanscope JOB --data DIR [--output DIR]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from loanscope.plans import (
    deployment,
    evaluation,
    explanation,
    exploration,
    ingestion,
    monitoring,
    policy,
    preparation,
    resampling,
    selection,
    serving,
    training,
)
from loanscope.session import build_session
from loanscope.sources.outputs import OutputFolder
from loanscope.streaming import jobs as streaming_jobs
from loanscope.streaming.sinks import Pace

JOB_MODULES = (
    ingestion,
    exploration,
    preparation,
    resampling,
    training,
    selection,
    evaluation,
    policy,
    explanation,
    deployment,
    serving,
    monitoring,
    streaming_jobs,
)

_OPTION_HELP = {
    "bundle": "folder of an exported model, to be used instead of the stored one",
    "max_bins": "most bins per feature, from 2 to 256",
    "nodes_at_once": "most tree nodes of forests to hold in memory",
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: public functions in ``JOB_MODULES`` that take ``spark`` and ``data_dir`` first."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and _is_job(name, function)
    }


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    job = discover_jobs()[args.job]
    parameters = inspect.signature(job).parameters
    kwargs = dict(vars(args))
    if "pace" in parameters:
        kwargs["pace"] = Pace(args.interval, args.max_files_per_batch)

    spark = build_session(args.master)
    result_df = job(
        spark,
        args.data,
        **{name: value for name, value in kwargs.items() if name in parameters},
    )
    if args.output and "output" not in parameters:
        result_df = OutputFolder(spark, args.output).write_table(args.job, result_df)
    result_df.show(args.show, truncate=False)


def _is_job(name: str, function: Callable) -> bool:
    return not name.startswith("_") and list(inspect.signature(function).parameters)[
        :2
    ] == ["spark", "data_dir"]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="loanscope", description="Loan default risk and approval policy on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job).replace("%", "%%")
        job_parser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        job_parser.add_argument(
            "--data", required=True, help="folder that holds the input tables"
        )
        job_parser.add_argument(
            "--output", help="folder for what the job writes, or else for its result"
        )
        job_parser.add_argument(
            "--master", help="Spark master, if not given to spark-submit"
        )
        job_parser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        parameters = inspect.signature(job).parameters
        for parameter in list(parameters.values())[2:]:
            if parameter.name not in ("output", "pace"):
                job_parser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    type=int if isinstance(parameter.default, int) else str,
                    default=parameter.default,
                    required=parameter.default is parameter.empty,
                    help=_OPTION_HELP.get(parameter.name),
                )
        if "pace" in parameters:
            job_parser.add_argument(
                "--interval",
                help="keep running and look for files this often, such as '1 minute'",
            )
            job_parser.add_argument("--max-files-per-batch", type=int)
    return parser

"""Run a job from the command line, or list the jobs."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Sequence
from datetime import date
from typing import Any

from sliceworks.plans import Job, get_all_jobs
from sliceworks.session import create_cluster_session, create_local_session
from sliceworks.sources.jdbc import Database


def main(argv: Sequence[str] | None = None) -> None:
    """Run the ``sliceworks`` CLI."""
    jobs = get_all_jobs()
    parser = argparse.ArgumentParser(prog="sliceworks", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job", choices=jobs, metavar="JOB")
    run_parser.add_argument("data_dir", help="the folder that holds the input tables")
    run_parser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    run_parser.add_argument(
        "--cores", type=int, help="run on this machine, with settings that suit it"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return

    job = jobs[args.job]
    try:
        job_kwargs = parse_job_parameters(job, args.set)
    except ValueError as exc:
        parser.error(str(exc))
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("sliceworks").setLevel(logging.INFO)
    spark = create_local_session(args.cores) if args.cores else create_cluster_session()
    result_df = job(spark, args.data_dir, **job_kwargs)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)


def parse_job_parameters(job: Job, assignments: Sequence[str]) -> dict[str, Any]:
    """Parse ``NAME=VALUE`` strings into keyword arguments, inferring types from the job's defaults.

    Pass a database as a JDBC URL, a callable as ``module:function``, and numbers, lists and mappings as JSON.
    """
    job_params = list(inspect.signature(job).parameters.values())[2:]
    params_by_name = {param.name: param for param in job_params}
    job_kwargs = {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in params_by_name:
            raise ValueError(
                f"{job.__name__} has no parameter {name!r}; it has {list(params_by_name)}"
            )
        default = params_by_name[name].default
        if isinstance(default, date):
            job_kwargs[name] = type(default).fromisoformat(raw_value)
        elif isinstance(default, tuple) and isinstance(default[0], date):
            job_kwargs[name] = [
                type(default[0]).fromisoformat(date_str)
                for date_str in raw_value.split(",")
                if date_str
            ]
        elif isinstance(default, str) or name.endswith("_dir"):
            job_kwargs[name] = raw_value
        elif name == "database":
            job_kwargs[name] = Database(raw_value)
        elif callable(default):
            job_kwargs[name] = pkgutil.resolve_name(raw_value)
        else:
            job_kwargs[name] = json.loads(raw_value)
    return job_kwargs


if __name__ == "__main__":
    main()

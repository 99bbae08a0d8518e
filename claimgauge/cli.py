"""Command-line interface: one subcommand per job, with its keyword-only parameters exposed as options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date
from types import NoneType
from typing import Literal, get_args, get_origin, get_type_hints

from pyspark.sql import SparkSession

from claimgauge.commands import (
    advance,
    attach,
    follow,
    load_claim_exports,
    merge_batches,
    publish,
    refresh_changed,
)
from claimgauge.jobs import Job, discover_jobs
from claimgauge.session import build_session
from claimgauge.settings import DEFAULTS, Inflation, Settings

MAINTENANCE_JOBS = (
    advance,
    refresh_changed,
    merge_batches,
    publish,
    attach,
    load_claim_exports,
    follow,
)


def main() -> None:
    args = build_parser().parse_args()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("claimgauge").setLevel(logging.INFO)
    with build_session(args.master) as spark:
        run(spark, args)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job and write or show its result. Exit with a message on invalid settings or sources."""
    kwargs = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_keyword_only_params(args.job)
    }
    try:
        if _accepts_parameter(args.job, "source_dir"):
            kwargs["source_dir"] = args.source
        if _accepts_parameter(args.job, "settings"):
            kwargs["settings"] = _build_settings(args)
        result_df = args.job(spark, **kwargs)
    except ValueError as error:
        raise SystemExit(f"claimgauge: {error}") from error
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="claimgauge", description="Monitor and plan the average bill."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in (*discover_jobs().values(), *MAINTENANCE_JOBS):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        if _accepts_parameter(job, "source_dir"):
            subparser.add_argument(
                "--source", required=True, help="folder of the source tables"
            )
        subparser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="rows to show (default: %(default)s)"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        if _accepts_parameter(job, "settings"):
            _add_settings_arguments(subparser, needs_target=job in MAINTENANCE_JOBS)
        for parameter in _get_keyword_only_params(job):
            _add_job_argument(subparser, parameter, get_type_hints(job)[parameter.name])
    return parser


def _accepts_parameter(job: Job, name: str) -> bool:
    return name in inspect.signature(job).parameters


def _get_keyword_only_params(job: Job) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.kind is param.KEYWORD_ONLY
    ]


def _add_settings_arguments(
    parser: argparse.ArgumentParser, *, needs_target: bool
) -> None:
    group = parser.add_argument_group("settings")
    group.add_argument(
        "--target", required=needs_target, help="folder of the stored tables"
    )
    for flag, arg_type, default, help_text in (
        (
            "--run-date",
            date.fromisoformat,
            DEFAULTS.run_date,
            "the day on which the data stands",
        ),
        (
            "--history-start",
            date.fromisoformat,
            DEFAULTS.history_start,
            "first service month that counts",
        ),
        (
            "--grace-months",
            int,
            DEFAULTS.grace_months,
            "months that a batch may take and be on time",
        ),
        ("--plan-year", int, DEFAULTS.plan_year, "year of the January and July plans"),
        (
            "--inflation",
            float,
            DEFAULTS.inflation.percent,
            "planned inflation in percent",
        ),
    ):
        group.add_argument(
            flag,
            type=arg_type,
            default=default,
            help=f"{help_text} (default: %(default)s)",
        )
    group.add_argument(
        "--type-inflation",
        type=_type_and_percent,
        nargs="*",
        default=DEFAULTS.inflation.percent_by_service_type,
        metavar="TYPE=PERCENT",
        help="service types with an inflation of their own (default: %(default)s)",
    )


def _type_and_percent(text: str) -> tuple[int, float]:
    service_type_id, percent = text.split("=")
    return int(service_type_id), float(percent)


def _build_settings(args: argparse.Namespace) -> Settings:
    return Settings(
        run_date=args.run_date,
        target_dir=args.target,
        history_start=args.history_start,
        grace_months=args.grace_months,
        plan_year=args.plan_year,
        inflation=Inflation(args.inflation, dict(args.type_inflation)),
    )


def _add_job_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, annotation: type
) -> None:
    """Add a job parameter as an option: a flag, a choice, a scalar (possibly optional) or a sequence."""
    if parameter.default is parameter.empty:
        kwargs = {"required": True}
    else:
        kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    if annotation is bool:
        kwargs["action"] = "store_true"
    elif get_origin(annotation) is Literal:
        kwargs["choices"] = get_args(annotation)
    else:
        value_type = next(
            (arg for arg in get_args(annotation) if arg is not NoneType), annotation
        )
        kwargs["type"] = date.fromisoformat if value_type is date else value_type
        kwargs["nargs"] = "+" if get_origin(annotation) is Sequence else None
    parser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)

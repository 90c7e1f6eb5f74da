"""Command-line interface: ``python -m wordprint JOB DATA_DIR [--setting VALUE ...]``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from wordprint.plans import (
    clustering,
    cohorts,
    examples,
    graph,
    keywords,
    merges,
    publishing,
    quality,
    refresh,
    rollout,
    scoring,
    taggers,
    totals,
    training,
)
from wordprint.session import build_session
from wordprint.settings import DEFAULTS, Settings
from wordprint.sources.outputs import VersionedOutput
from wordprint.streaming import jobs as streams

log = logging.getLogger(__name__)

Job = Callable[[SparkSession, str, Settings], DataFrame]

JOB_MODULES = (
    refresh,
    cohorts,
    totals,
    keywords,
    examples,
    training,
    scoring,
    quality,
    graph,
    clustering,
    taggers,
    publishing,
    rollout,
    merges,
    streams,
)


def find_jobs() -> dict[str, Job]:
    """Return all functions with the signature ``(spark, data_dir, settings)``, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and list(inspect.signature(function).parameters)
        == ["spark", "data_dir", "settings"]
    }


def parse_arguments(argv: Sequence[str] | None) -> tuple[Job, str, Settings]:
    """Return the job, data directory and settings. CLI flags override the settings file."""
    jobs = find_jobs()
    summaries = (
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="wordprint",
        description="Run one job. Its result is shown, and saved if there is an output folder.",
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
        argument_default=argparse.SUPPRESS,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of the jobs below"
    )
    parser.add_argument("data_dir", help="the folder of the source tables")
    parser.add_argument(
        "--settings", type=Path, metavar="FILE", help="a JSON object of settings"
    )
    # Settings that may contain credentials have no CLI flag, to keep them out of the process list.
    for field in (field for field in fields(Settings) if field.repr):
        default = getattr(DEFAULTS, field.name)
        parser.add_argument(
            f"--{field.name.replace('_', '-')}",
            type=str if field.type in (str, str | None) else json.loads,
            metavar="VALUE",
            help=f"default: {json.dumps(default)}",
        )
    args = vars(parser.parse_args(argv))
    job_name = args.pop("job")
    data_dir = args.pop("data_dir")
    settings_path = args.pop("settings", None)
    file_settings = (
        json.loads(settings_path.read_text(encoding="utf-8")) if settings_path else {}
    )
    return jobs[job_name], data_dir, Settings.from_values(file_settings | args)


def main(argv: Sequence[str] | None = None) -> None:
    job, data_dir, settings = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wordprint").setLevel(logging.INFO)
    spark = build_session()
    result_df = job(spark, data_dir, settings)
    if settings.output_dir:
        output = VersionedOutput(spark, f"{settings.output_dir}/results/{job.__name__}")
        path = output.publish("result", result_df.write.parquet)
        log.info("Wrote %s", path)
        result_df = spark.read.parquet(path)
    result_df.show()

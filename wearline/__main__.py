"""CLI for `python -m wearline` and spark-submit, with one subcommand per job and one option per parameter."""

import argparse
import collections.abc
import dataclasses
import inspect
import logging
import types
import typing
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

import wearline.streaming.operations
import wearline.streaming.telemetry
from wearline.plans import (
    accuracy,
    condition,
    deliveries,
    experiments,
    fleet,
    inference,
    maintenance,
    manuals,
    monitoring,
    regimes,
    rollout,
    scenarios,
    search,
    telemetry,
    training,
    validation,
    windows,
)
from wearline.plans.training import TrainingSettings

JOB_MODULES = [
    deliveries,
    telemetry,
    regimes,
    windows,
    training,
    validation,
    rollout,
    inference,
    accuracy,
    condition,
    fleet,
    scenarios,
    manuals,
    search,
    maintenance,
    experiments,
    monitoring,
    wearline.streaming.telemetry,
    wearline.streaming.operations,
]
OPTION_HELP = {
    "data_dir": "folder with the input tables",
    "output_dir": "folder to write to",
    "source_dir": "folder into which the stream's Parquet files are delivered",
    "storage_dir": "folder with the processed sets, the models and the run log",
    "model_dir": "serve the models that training has published in this folder instead of the checkpoints table",
    "datasets": "limit the job to these datasets",
    "threshold": "flag engines with fewer remaining cycles than this",
    "run_time": "ISO time of the run, UTC unless it names a zone; repeat it to retry",
    "interval": "keep running, with a batch every so often, such as '1 minute'",
    "index_dir": "folder of the stored manual index",
    "word_index_dir": "folder of the stored word index of the manuals",
    "store_dir": "folder with the stored orders and inventory; without it, those of the data folder",
    "histories_dir": "take the readings from this folder of store-histories, which saves their shuffle",
    "hindsight": "let every call see all telemetry, also what was received after it",
    "lr": "rate of the network's first step, the inverse of its damping",
    "model": "'network' or 'trees'",
    "normalization": "'regime', 'global' or 'none'",
}
TRAINING_OPTIONS = [
    field for field in dataclasses.fields(TrainingSettings) if field.name != "quantiles"
]

SPARK_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Keep streaming deduplication state (seen IDs) on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single training or triage job generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def discover_commands(
    modules: Sequence[types.ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Map subcommand names to jobs: functions that take a SparkSession and options and return a DataFrame."""
    return {
        name.replace("_", "-"): job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("read_")
        if "spark" in job.__annotations__ and job.__annotations__["return"] is DataFrame
    }


def get_job_parameters(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    """Return the parameters exposed as CLI options, excluding the session and keyword-only hooks for Python callers."""
    _spark, *parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind != parameter.KEYWORD_ONLY
    ]


def utc_time(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, or 'now', into a naive UTC datetime."""
    timestamp = (
        datetime.now(UTC).replace(microsecond=0)
        if text == "now"
        else datetime.fromisoformat(text)
    )
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def add_option(
    parser: argparse.ArgumentParser, name: str, option_type: object, default: object
) -> None:
    """Add a CLI option for a parameter of the given type."""
    flag = f"--{name.replace('_', '-')}"
    if option_type is bool:
        parser.add_argument(flag, action="store_true", help=OPTION_HELP.get(name, ""))
        return
    if isinstance(option_type, types.UnionType):
        option_type = typing.get_args(option_type)[0]
    is_sequence = typing.get_origin(option_type) is collections.abc.Sequence
    if is_sequence:
        option_type = typing.get_args(option_type)[0]
    if option_type is datetime:
        option_type, default = utc_time, "now"
    # Require an explicit directory so job output isn't lost in scratch storage.
    required = default is inspect.Parameter.empty or name in (
        "output_dir",
        "storage_dir",
    )
    parser.add_argument(
        flag,
        type=option_type,
        nargs="+" if is_sequence else None,
        required=required,
        default=default,
        help=OPTION_HELP.get(name, "")
        + ("" if required or default is None else " (default: %(default)s)"),
    )


def build_parser(
    modules: Sequence[types.ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="wearline", description=wearline.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_commands(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        for parameter in get_job_parameters(job):
            if parameter.annotation is TrainingSettings:
                for field in TRAINING_OPTIONS:
                    add_option(
                        subparser,
                        field.name,
                        field.type,
                        getattr(parameter.default, field.name),
                    )
            else:
                add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
        subparser.add_argument(
            "--save-result",
            metavar="PATH",
            help="write the result to this new Parquet folder",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[types.ModuleType] = JOB_MODULES
) -> None:
    """Run a job, then show the first rows or write the full result to Parquet."""
    options = vars(build_parser(modules).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wearline").setLevel(logging.INFO)
    if "patience" in options:
        options["settings"] = TrainingSettings(
            **{field.name: options[field.name] for field in TRAINING_OPTIONS}
        )
    job_kwargs = {
        parameter.name: options[parameter.name]
        for parameter in get_job_parameters(options["job"])
    }

    builder = SparkSession.builder.appName("wearline").config(map=SPARK_SETTINGS)
    spark = SparkSession.getActiveSession() or builder.getOrCreate()
    result_df = options["job"](spark, **job_kwargs)
    if options["save_result"]:
        result_df.write.parquet(options["save_result"])
    else:
        result_df.show(truncate=60)


if __name__ == "__main__":
    main()

"""Command-line interface: `python -m millrace <job> --option value ...`.

A job's options are derived from its function signature. Options for DataFrame parameters accept the path
to a Parquet directory or a table, or `<format>:<path>` for one of the raw file formats.
"""

import argparse
import inspect
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millrace.catalog import FILE_FORMATS, JOBS
from millrace.session import build_session
from millrace.sources.jdbc import Publisher, jdbc_publisher
from millrace.sources.logs import FolderLog, KafkaLog, LogSource, ReplayedLog
from millrace.sources.tables import Table
from millrace.streaming.delivery import Sink, publishing_sink, table_sink


def open_dataframe(spark: SparkSession, location: str) -> DataFrame:
    file_format, _, path = location.partition(":")
    if path and file_format in FILE_FORMATS:
        return FILE_FORMATS[file_format](spark, path)
    return (
        Table(spark, location).read()
        if Table.exists(spark, location)
        else spark.read.parquet(location)
    )


def open_log(
    spark: SparkSession, location: str, options: Mapping[str, str]
) -> LogSource:
    scheme, _, address = location.partition(":")
    if scheme == "kafka":
        return KafkaLog(spark, address, options)
    _reject_connector_options(options, location)
    return (
        ReplayedLog(open_dataframe(spark, address))
        if scheme == "replay"
        else FolderLog(spark, location)
    )


def open_publisher(
    _: SparkSession, location: str | None, options: Mapping[str, str]
) -> Publisher | None:
    return (
        jdbc_publisher(*location.rsplit("#", 1), options=options) if location else None
    )


def open_sink(spark: SparkSession, location: str, options: Mapping[str, str]) -> Sink:
    if location.startswith("jdbc:"):
        return publishing_sink(open_publisher(spark, location, options))
    _reject_connector_options(options, location)
    return table_sink(spark, location)


def _reject_connector_options(options: Mapping[str, str], location: str) -> None:
    if options:
        raise ValueError(f"Only Kafka and JDBC take connector options, not {location}.")


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


_DATAFRAME_TYPES = (DataFrame, DataFrame | None)
_DATAFRAME_HELP = (
    f"Parquet folder, table, or FORMAT:PATH with one of {', '.join(FILE_FORMATS)}"
)
_CONNECTORS = {
    LogSource: (
        open_log,
        "kafka:SERVERS, replay:PATH of an archived log, or a folder that log files arrive in",
    ),
    Sink: (open_sink, "JDBC_URL#TABLE, or the path of a table"),
    Publisher
    | None: (
        open_publisher,
        "JDBC_URL#TABLE of a database table that gets the rows too",
    ),
}
_KEY_VALUE_ARG_SPEC = {"nargs": "+", "type": _parse_key_value, "default": []}
_SCALAR_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def _get_argument_spec(parameter: inspect.Parameter) -> dict | None:
    """Return the `add_argument` kwargs for a parameter, or None if it can only be set from Python."""
    annotation = parameter.annotation
    default = parameter.default
    spec = (
        {"required": True}
        if default is parameter.empty
        else {"default": default, "help": f"default: {default}"}
    )
    if annotation in _DATAFRAME_TYPES:
        return {**spec, "help": _DATAFRAME_HELP}
    if annotation in _CONNECTORS:
        return {**spec, "help": _CONNECTORS[annotation][1]}
    if annotation in _SCALAR_PARSERS:
        return {**spec, "type": _SCALAR_PARSERS[annotation]}
    if annotation is bool:
        return {**spec, "action": argparse.BooleanOptionalAction}
    origin = typing.get_origin(annotation)
    parse = next(
        (
            parse
            for scalar, parse in _SCALAR_PARSERS.items()
            if scalar in typing.get_args(annotation)
        ),
        None,
    )
    if parse and origin is Sequence:
        return {**spec, "type": parse, "nargs": "+"}
    if parse and origin is types.UnionType:
        return {**spec, "type": lambda text: None if text == "none" else parse(text)}
    return None


def build_parser(
    jobs: Mapping[str, Callable] = JOBS, program: str = "millrace"
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog=program, description="Run one of the library's Spark jobs."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job_function=job)
        signature = inspect.signature(job)
        for parameter in signature.parameters.values():
            if parameter.kind is parameter.VAR_KEYWORD:
                subparser.add_argument(
                    f"--{parameter.name}", metavar="NAME=PATH", **_KEY_VALUE_ARG_SPEC
                )
            elif spec := _get_argument_spec(parameter):
                subparser.add_argument(f"--{parameter.name.replace('_', '-')}", **spec)
            if parameter.annotation in _CONNECTORS:
                help_text = "options for Spark's Kafka or JDBC connector, such as startingOffsets=latest"
                subparser.add_argument(
                    f"--{parameter.name}-options",
                    metavar="NAME=VALUE",
                    help=help_text,
                    **_KEY_VALUE_ARG_SPEC,
                )
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--result",
                help="new Parquet folder for the result; without it some rows are shown",
            )
    return parser


def build_job_arguments(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Build the keyword arguments for the selected job, opening its inputs and connectors."""
    cli_args, job_kwargs = vars(options), {}
    for name, parameter in inspect.signature(options.job_function).parameters.items():
        if parameter.annotation is SparkSession:
            job_kwargs[name] = spark
        elif parameter.kind is parameter.VAR_KEYWORD:
            job_kwargs |= {
                key: open_dataframe(spark, path) for key, path in cli_args[name]
            }
        elif parameter.annotation in _DATAFRAME_TYPES and cli_args[name] is not None:
            job_kwargs[name] = open_dataframe(spark, cli_args[name])
        elif parameter.annotation in _CONNECTORS:
            job_kwargs[name] = _CONNECTORS[parameter.annotation][0](
                spark, cli_args[name], dict(cli_args[f"{name}_options"])
            )
        elif name in cli_args:
            job_kwargs[name] = cli_args[name]
    return job_kwargs


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    match options.job_function(**build_job_arguments(spark, options)):
        case StreamingQuery() as stream:
            stream.awaitTermination()
        case DataFrame() as result if options.result:
            result.write.parquet(options.result)
        case DataFrame() as result:
            result.show()


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable] = JOBS,
    program: str = "millrace",
) -> None:
    options = build_parser(jobs, program).parse_args(argv)
    run(build_session(f"{program} {options.job}"), options)

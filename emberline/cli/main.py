"""Build an argument parser from the command functions and dispatch to the selected command."""

import argparse
import datetime
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import get_args

from emberline.cli import batch, queries, streams
from emberline.session import build_session
from emberline.sources.topic import TopicSource

COMMANDS = (*batch.COMMANDS, *streams.COMMANDS, *queries.COMMANDS)

# Help text is keyed by argument name, since each name has the same meaning in every command.
_PATH_ARGUMENT_HELP = {
    "alerts": "alert table, partitioned by severity",
    "archive": "folder that holds the archive's Parquet tables",
    "csv": "folder or glob of sensor CSV files",
    "faults": "Parquet table of fault reports",
    "feature_folder": "CSV folder of features",
    "messages": "Parquet table of retained topic messages",
    "model": "folder of saved models",
    "output": "Parquet table to write",
    "progress": "folder in which the stream records how far it has come",
    "readings": "Parquet table of stored readings",
    "records": "Parquet table of device records",
    "rejects": "table that receives what cannot be used",
    "root": "folder that receives the output of every stage",
    "sink": "kafka://host:port, or a folder that stands in for the broker",
    "source": "kafka://host:port, or a folder of messages in Parquet files",
    "store": "root of the JSON file store",
    "uploads": "Parquet table of upload batches",
}
_ARGUMENT_HELP = _PATH_ARGUMENT_HELP | {
    "buckets": "number of folders over which a new table spreads its sensors",
    "contamination": "share of readings expected to be anomalous",
    "cutoff": "ISO time that separates training from trial; UTC unless it has an offset",
    "every": "seconds between micro-batches; without it, the stream works off what is there and ends",
    "first": "first load date to run",
    "fits": "number of fits; each leaves out the anomalies of the one before",
    "last": "last load date to run",
    "load_date": "merge this day's load instead of rebuilding the table",
    "max_disorder": "seconds by which the messages of one topic partition may be out of order",
    "max_idle": "seconds for which a topic partition that delivers nothing holds the others up",
    "name": "a name shown by list-queries",
    "partitions": "number of topic partitions; if given, all are waited for however far they lag",
    "rows": "number of rows to show",
    "run_date": "last load date of the week that is kept whole",
    "seed": "seed of the random samples and cuts",
    "topic": "name of the topic",
    "trees": "number of trees",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. On failure, the process exits with a traceback and a non-zero status."""
    parser = build_parser()
    args = vars(parser.parse_args(argv))
    command, master, spark_conf = (
        args.pop(name) for name in ("command", "master", "conf")
    )
    paths = [
        value.rstrip("/")
        for name, value in args.items()
        if name in _PATH_ARGUMENT_HELP and value
    ]
    if len(set(paths)) < len(paths):
        parser.error(
            "give each location its own path; an output would replace what else lies there"
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("emberline").setLevel(logging.INFO)
    if "source" in args:
        watermark_options = {
            f"{name}_seconds": args.pop(name) for name in ("max_disorder", "max_idle")
        }
        partition_ids = tuple(range(args.pop("partitions") or 0))
        args["source"] = TopicSource(
            args["source"],
            args.pop("topic"),
            partitions=partition_ids,
            **watermark_options,
        )
    if "spark" in inspect.signature(command).parameters:
        args["spark"] = build_session(
            f"emberline {_to_kebab_case(command.__name__)}", master, dict(spark_conf)
        )
    command(**args)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function. Required parameters are positional; the rest are options."""
    parser = argparse.ArgumentParser(
        "emberline", description="Temperature telemetry on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        metavar="KEY=VALUE",
        help="Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            _to_kebab_case(command.__name__),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        for parameter in inspect.signature(command).parameters.values():
            if parameter.name != "spark":
                _add_argument(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
            if parameter.annotation is TopicSource:
                _add_argument(subparser, "topic", str, TopicSource.topic)
                _add_argument(
                    subparser, "max_disorder", int, TopicSource.max_disorder_seconds
                )
                _add_argument(subparser, "max_idle", int, TopicSource.max_idle_seconds)
                _add_argument(subparser, "partitions", int, None)
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, name: str, annotation: type, default: object
) -> None:
    if default is inspect.Parameter.empty:
        parser.add_argument(
            name, type=_get_type_converter(annotation), help=_ARGUMENT_HELP[name]
        )
    else:
        help_text = _ARGUMENT_HELP[name] + (
            "" if default is None else f" (default: {default})"
        )
        parser.add_argument(
            f"--{_to_kebab_case(name)}",
            type=_get_type_converter(annotation),
            default=default,
            help=help_text,
        )


def _get_type_converter(annotation: type) -> Callable[[str], object]:
    arg_type, *_ = get_args(annotation) or [annotation]
    return {
        datetime.date: datetime.date.fromisoformat,
        datetime.datetime: _instant,
        TopicSource: str,
    }.get(arg_type, arg_type)


def _instant(text: str) -> datetime.datetime:
    timestamp = datetime.datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=datetime.UTC)


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")

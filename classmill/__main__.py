"""CLI entry point. Run ``python -m classmill <command>``, or pass this file to ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql.streaming import StreamingQuery

from classmill import commands
from classmill.runtime import build_session

_OPTION_HELP = {
    "source": "URI of the input folder or Parquet table",
    "output": "URI of the folder to write to",
    "workspace": "URI of the folder that keeps models, the registry, the run log and reports",
    "requests": "URI of a Parquet table of requests",
    "registry": "URI of a model registry, such as <workspace>/registry",
    "history": "URI of the run history table",
    "table": "URI of the keyed table",
    "model": "model name; when loading, NAME:VERSION picks a version other than the highest",
    "experiment": "name to log the runs under",
    "network": "'compact' or 'two-block'",
    "epochs": "number of passes over all train pictures (default: %(default)s)",
    "label": "name of the column to predict",
    "positive": "the label's value for class 1; all others are class 0",
    "key": "name of a column that identifies a row and is no feature",
    "tags": 'JSON object of texts, such as {"area": "pay"}',
    "description": "free text to keep with the version",
    "log": "URI of a run log, such as <workspace>/run_log",
    "partition": "first half of an entity's key",
    "row": "second half of an entity's key",
    "field": "name of a property",
    "value": "exact text that the property must have",
    "interval": "time between batches, such as '1 minute'; without it, handle what is there and stop",
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per public function in ``commands``."""
    parser = argparse.ArgumentParser(
        prog="classmill", description="Classification jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, command in inspect.getmembers(commands, inspect.isfunction):
        if command.__module__ != commands.__name__ or name.startswith("_"):
            continue
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for param in list(inspect.signature(command).parameters.values())[1:]:
            required = param.default is param.empty
            kwargs = (
                {"required": True}
                if required
                else {"default": param.default, "type": type(param.default)}
            )
            subparser.add_argument(
                f"--{param.name}", help=_OPTION_HELP[param.name], **kwargs
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then show the first rows of a batch result or wait for a streaming query to terminate."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("classmill").setLevel(logging.INFO)
    result = command(build_session(f"classmill {command.__name__}"), **options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    else:
        result.show()


if __name__ == "__main__":
    main()

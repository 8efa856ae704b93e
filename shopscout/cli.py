"""Command-line interface. Each job is a subcommand, and its parameters become options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame

from shopscout.jobs import JOBS
from shopscout.session import build_session
from shopscout.sources.database import Database
from shopscout.sources.outputs import StoredTable
from shopscout.sources.search_server import SearchServer
from shopscout.streaming.feed import Feed

Jobs = Mapping[str, Callable[..., DataFrame]]


def _read_json_file(path: str) -> dict[str, str]:
    return json.loads(Path(path).read_text(encoding="utf-8"))


# argparse settings by parameter annotation. All other types are parsed as strings.
_ARGUMENT_OPTIONS: dict[str, dict[str, Any]] = {
    "int": {"type": int},
    "bool": {"action": "store_true"},
    "Sequence[int]": {"type": int, "nargs": "+"},
}

_HELP = {
    "data_dir": "folder of the input tables",
    "out_dir": "folder for what the job stores",
    "model_dir": "folder of the saved model",
    "index_dir": "output folder that holds search_index, to search without analysing the catalogue again",
    "dump_dir": "folder with a subfolder of text files per table",
    "catalog_dir": "folder of shops, sellers and categories, if not the data folder",
    "name_postings_dir": "output folder that holds name_postings",
    "tag_postings_dir": "output folder that holds tag_postings",
    "page_size": "rows to a page",
    "page": "the one page to list, counting from 1",
    "strict": "fail on a bad line",
    "ratings": "text file or folder of rating lines",
    "raw_features": "text file or folder of raw feature lines",
    "encoded_features": "text file or folder of encoded feature lines",
    "age_edges": "lowest age of the second, third and fourth bucket",
    "price_edges": "lowest price of the second, third and fourth bucket",
    "users": "number of users to pick",
    "sql": "query over shops, sellers and categories",
    "table": "database table to write to",
}

# Parameters built from several options: name -> (class, {field: (option, type, help text)}).
_COMPOSITE_PARAMETERS: dict[
    str, tuple[type, dict[str, tuple[str, Callable[[str], Any], str]]]
] = {
    "feed": (
        Feed,
        {
            "inbox": (
                "--inbox",
                str,
                "folder in which Parquet files arrive (default: replay the stored log)",
            ),
            "files_per_batch": (
                "--files-per-batch",
                int,
                "most files to take in one batch",
            ),
            "poll_seconds": (
                "--poll-seconds",
                int,
                "keep running, and look for new files this often",
            ),
        },
    ),
    "database": (
        Database,
        {
            "url": ("--database-url", str, "JDBC URL"),
            "options": (
                "--database-options",
                _read_json_file,
                "JSON file of JDBC options, such as user and password",
            ),
            "rows_per_task": ("--rows-per-task", int, "most rows that one task reads"),
            "connections": ("--connections", int, "most tasks that write at once"),
        },
    ),
    "server": (
        SearchServer,
        {
            "url": ("--server-url", str, "address of the search server"),
            "index": ("--server-index", str, "name of the index"),
            "headers": (
                "--server-headers",
                _read_json_file,
                "JSON file of HTTP headers, such as Authorization",
            ),
            "shards": ("--shards", int, "shards of a new index"),
            "connections": ("--connections", int, "most tasks that send at once"),
        },
    ),
}


def build_parser(
    jobs: Jobs = JOBS, program: str = "shopscout"
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog=program, description="Run one job on Spark.")
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
            argument_default=argparse.SUPPRESS,
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--result-dir",
            help="store the result as a table here instead of showing its first rows",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Jobs = JOBS, program: str = "shopscout"
) -> None:
    """Parse the command-line arguments and run the selected job."""
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("shopscout").setLevel(logging.INFO)

    args = vars(build_parser(jobs, program).parse_args(argv))
    job = jobs[args.pop("job")]
    master = args.pop("master")
    result_dir = args.pop("result_dir", None)
    for name, (config_cls, fields) in _COMPOSITE_PARAMETERS.items():
        config_kwargs = {
            field: args.pop(f"{name}.{field}")
            for field in fields
            if f"{name}.{field}" in args
        }
        if config_kwargs:
            args[name] = config_cls(**config_kwargs)

    spark = build_session(master)
    result: DataFrame = job(spark, **args)
    if result_dir:
        StoredTable(spark, result_dir).replace(result)
    else:
        result.show()


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    required = parameter.default is parameter.empty
    if parameter.name in _COMPOSITE_PARAMETERS:
        for field, (option, arg_type, help_text) in _COMPOSITE_PARAMETERS[
            parameter.name
        ][1].items():
            parser.add_argument(
                option,
                dest=f"{parameter.name}.{field}",
                metavar=field.upper(),
                type=arg_type,
                required=required and field == "url",
                help=help_text,
            )
        return
    # The CLI requires an output directory because scratch output is deleted on exit.
    parser.add_argument(
        "--" + parameter.name.replace("_", "-"),
        required=required or parameter.name == "out_dir",
        help=_HELP.get(parameter.name),
        **_ARGUMENT_OPTIONS.get(parameter.annotation.removesuffix(" | None"), {}),
    )

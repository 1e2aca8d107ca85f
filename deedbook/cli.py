"""Clean, load and report on property sales."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from deedbook import commands
from deedbook.catalog import FEED_JOBS, REPORTS, discover_queries
from deedbook.cleaning.steps import DEFAULT_CLEANING_RULES
from deedbook.reports.measures import MEASURES
from deedbook.reports.slicers import SLICED_COLUMNS
from deedbook.session import start_session
from deedbook.sources.database import LONG_TEXTS
from deedbook.sources.scratch import scratch_scope

_URL_OPTION = {
    "help": f"JDBC address of a database; the login is read from {' and '.join(commands.CREDENTIAL_ENV_VARS.values())}"
}
_CLEANING_OPTIONS = {
    "--date-format": {
        "default": DEFAULT_CLEANING_RULES.date_format,
        "help": "Spark pattern of the purchase dates",
    },
    "--missing-category": {
        "default": DEFAULT_CLEANING_RULES.missing_category,
        "help": "what to store for a missing category",
    },
    "--standard-markets": {
        "action": "store_true",
        "help": "fill prices by standard market, not by its spelling",
    },
    "--approximate-medians": {
        "action": "store_true",
        "help": "save one scan by estimating the medians",
    },
}
_DATABASE_OPTIONS = {
    "--db-schema": {"default": "public", "help": "schema of the database table"},
    "--db-table": {"default": "sales", "help": "name of the database table"},
    "--db-connections": {
        "type": int,
        "default": 8,
        "help": "most tasks that talk to the database at a time",
    },
    "--db-long-texts": {
        "nargs": "+",
        "default": LONG_TEXTS,
        "help": "the text columns that have no length limit",
    },
}
_SLICER_OPTIONS = {
    f"--{slicer}": {"nargs": "+", "help": f"keep only these values of {column}"}
    for slicer, column in SLICED_COLUMNS.items()
}
_OUTPUT_OPTIONS = {
    "--rows": {
        "type": int,
        "default": 100,
        "help": "how many rows of the result to show",
    },
    "--output": {
        "help": "write the whole result to this new Parquet folder instead of showing it"
    },
}
_ARGUMENTS = {
    "csv_folder": {
        "help": "CSV file, or folder of CSV files, with the 18 export columns"
    },
    "backup_folder": {"help": "folder for the cleaned CSV backup"},
    "export": {"help": "Parquet file or folder with the 18 export columns"},
    "feed": {"help": "Parquet file or folder with the events of a feed"},
    "warehouse": {"help": "folder of the warehouse table"},
    "sales": {
        "help": "loaded sales: a warehouse, Parquet files, table:NAME in Spark's catalog, or a jdbc: address"
    },
    "store": {"help": "folder in which a job keeps its tables"},
    "table": {"help": "name of a table in the store"},
    "data_folder": {"help": "folder with the five input tables"},
    "load_id": {
        "help": "name of this load; a second load of the same name adds nothing"
    },
    "quarter": {"help": "label of the quarter, such as Q1-2025"},
    "statement": {"help": "the SQL text"},
    "report": {"choices": REPORTS, "metavar": "report", "help": "one of %(choices)s"},
    "job": {"choices": FEED_JOBS, "metavar": "job", "help": "one of %(choices)s"},
    "query": {
        "choices": discover_queries(),
        "metavar": "query",
        "help": "one of %(choices)s",
    },
    "url": _URL_OPTION,
    "--url": _URL_OPTION,
    "--append": {
        "action": "store_true",
        "help": "add to the database table instead of replacing it",
    },
    "--append-as": {
        "metavar": "LOAD_ID",
        "help": "add to the table, once, instead of replacing it",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": 'keep running, with a batch every "15 minutes", for example',
    },
    "--measures": {
        "nargs": "+",
        "choices": MEASURES,
        "default": tuple(MEASURES),
        "help": "all by default",
    },
    "--by": {
        "nargs": "+",
        "default": (),
        "metavar": "COLUMN",
        "help": "the columns to group by",
    },
    "--views": {
        "help": "Parquet table of saved slicer settings; all pages are also published under each"
    },
    "--view": {"default": "sales", "help": "the name that the sales go by in SQL"},
    **_CLEANING_OPTIONS,
    **_DATABASE_OPTIONS,
    **_SLICER_OPTIONS,
    **_OUTPUT_OPTIONS,
}

_SALES_ARGUMENTS = ("sales", *_DATABASE_OPTIONS)
# Maps each command handler to its argument names.
_COMMANDS = {
    commands.load: (
        "csv_folder",
        "backup_folder",
        "warehouse",
        "--append-as",
        "--url",
        *_DATABASE_OPTIONS,
        *_CLEANING_OPTIONS,
        *_OUTPUT_OPTIONS,
    ),
    commands.gather: ("csv_folder", "warehouse", *_OUTPUT_OPTIONS),
    commands.refresh: ("export", "warehouse", *_CLEANING_OPTIONS),
    commands.append: ("export", "warehouse", "load_id", *_CLEANING_OPTIONS),
    commands.reload: (
        "export",
        "warehouse",
        "quarter",
        *_CLEANING_OPTIONS,
        *_OUTPUT_OPTIONS,
    ),
    commands.upsert: ("feed", "warehouse", *_CLEANING_OPTIONS, *_OUTPUT_OPTIONS),
    commands.history: (*_SALES_ARGUMENTS, "feed", "store", *_OUTPUT_OPTIONS),
    commands.drift: ("export", *_SALES_ARGUMENTS, *_CLEANING_OPTIONS, *_OUTPUT_OPTIONS),
    commands.enforce: (*_SALES_ARGUMENTS, "warehouse", *_OUTPUT_OPTIONS),
    commands.cluster: (*_SALES_ARGUMENTS, "warehouse"),
    commands.watch: ("csv_folder", "store", "--every"),
    commands.follow: ("job", "feed", "store", "--every", *_OUTPUT_OPTIONS),
    commands.archive: ("feed", *_SALES_ARGUMENTS, "store", "--every"),
    commands.report: ("report", *_SALES_ARGUMENTS, *_SLICER_OPTIONS, *_OUTPUT_OPTIONS),
    commands.measure: (
        *_SALES_ARGUMENTS,
        "--measures",
        "--by",
        *_SLICER_OPTIONS,
        *_OUTPUT_OPTIONS,
    ),
    commands.sql: (*_SALES_ARGUMENTS, "statement", "--view", *_OUTPUT_OPTIONS),
    commands.pack: ("warehouse", "store", *_SLICER_OPTIONS, *_OUTPUT_OPTIONS),
    commands.dashboard: (
        *_SALES_ARGUMENTS,
        "store",
        "--views",
        *_SLICER_OPTIONS,
        *_OUTPUT_OPTIONS,
    ),
    commands.database: (
        *_SALES_ARGUMENTS,
        "url",
        "--append",
        "--append-as",
        *_OUTPUT_OPTIONS,
    ),
    commands.register: ("warehouse", "--view"),
    commands.show: ("store", "table", *_OUTPUT_OPTIONS),
    commands.folders: ("store", "table"),
    commands.superseded: ("store",),
    commands.run: ("query", "data_folder", *_OUTPUT_OPTIONS),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and clean up its intermediate tables."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("deedbook").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or start_session()
    with scratch_scope(spark):
        result = args.command(spark, args)
        if result is None:
            return
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(args.rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="deedbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arg_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in arg_names:
            subparser.add_argument(name, **_ARGUMENTS[name])
    return parser

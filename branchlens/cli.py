"""Run any job from the command line: ``python -m branchlens JOB --source FOLDER [options]``."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from branchlens.catalog import JOBS
from branchlens.operators.changes import AmbiguousKeyError
from branchlens.operators.scope import RequestError
from branchlens.plans.review import Request
from branchlens.policies import PolicyError
from branchlens.session import build_session
from branchlens.sources.buckets import BucketedTables
from branchlens.sources.exports import EXPORT_FORMATS, export_result
from branchlens.sources.normalized import NormalizedTables
from branchlens.sources.saved import SavedTable
from branchlens.sources.schemas import TABLE_SCHEMAS, SchemaMismatch
from branchlens.sources.tables import CatalogTables, DealerTables


def _parse_datetime(text: str) -> datetime:
    return datetime.now() if text == "now" else datetime.fromisoformat(text)


# argparse settings for each keyword argument that a job may accept.
_JOB_OPTIONS = {
    "as_of": {
        "type": _parse_datetime,
        "help": "end of the review period, excluded: an ISO time or 'now'",
    },
    "branches": {
        "nargs": "+",
        "metavar": "CODE",
        "help": "branch codes; all branches if left out",
    },
    "buckets": {
        "type": int,
        "help": "number of buckets; one for each shuffle partition if left out",
    },
    "confidence": {
        "type": float,
        "help": "how sure the sample is to hold a faulty trade, such as 0.95",
    },
    "date_basis": {"help": "trade_date, settlement_date or entry_date"},
    "days": {"type": int, "help": "length of the window in days"},
    "deliveries": {"help": "folder of files to audit instead of the table's own"},
    "every": {
        "help": "keep running and look for new files at this interval, such as '1 minute'"
    },
    "excluded_jurisdictions": {"nargs": "*", "metavar": "CODE"},
    "extracts": {"help": "folder in which the CSV extracts arrive"},
    "files_per_batch": {"type": int, "help": "the most files that one batch takes"},
    "gate": {"type": int, "help": "candidates that a branch needs"},
    "groups": {"type": int, "help": "number of peer groups"},
    "hours": {"type": int, "help": "time allowed for a branch review"},
    "kyc_policy": {"help": "path of a TOML file"},
    "min_trades": {"type": int, "help": "trades that a rep needs to be grouped"},
    "minutes": {"type": int, "help": "the longest pause within a session"},
    "months": {"type": int, "help": "recent months to score instead of learning from"},
    "output": {
        "help": "folder for the job's saved tables; without it they last only for this run"
    },
    "override": {"help": "N to review whole groups, Y to review each branch alone"},
    "percent_encoded": {
        "action": "store_true",
        "help": "text in the extracts has %%25, %%5C, %%0A and %%0D",
    },
    "percents": {
        "type": int,
        "nargs": "+",
        "help": "thresholds as percentages of the policy's",
    },
    "policy": {"help": "name of a built-in policy or path of a TOML file"},
    "policy_tables": {
        "help": "folder of the tables of rules, code lists, quotas and settings"
    },
    "reasons": {
        "action": "store_true",
        "help": "add each trade's usual amount and main reason",
    },
    "requests": {"help": "CSV files with the columns branch_code and override_flag"},
    "rerun": {"type": date.fromisoformat, "nargs": "+", "metavar": "DATE"},
    "sample_type": {"help": "the sample type whose thresholds are scaled"},
    "seed": {"type": int, "help": "seed of the draw"},
    "share": {
        "type": float,
        "help": "the fraction from which a client or key is listed",
    },
    "table": {
        "choices": list(TABLE_SCHEMAS),
        "metavar": "TABLE",
        "help": "the source table; trades if left out",
    },
    "threshold": {"type": float, "help": "the amount from which trades are listed"},
    "tolerable_rate": {
        "type": float,
        "help": "the share of faulty trades that must not go unnoticed, such as 0.05",
    },
}


def _get_job_options(job: Callable) -> dict[str, bool]:
    """Return a mapping from each of the job's option names to whether it is required."""
    options = {}
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.kind is parameter.KEYWORD_ONLY:
            options[name] = parameter.default is parameter.empty
        elif parameter.kind is parameter.VAR_KEYWORD:
            options |= dict.fromkeys(Request.__annotations__, False)
    # Always require as_of, which would otherwise silently default to a past review cycle.
    return {name: required or name == "as_of" for name, required in options.items()}


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    if arguments.source_format == "catalog":
        tables = CatalogTables(spark, arguments.source)
    else:
        tables = DealerTables(spark, arguments.source, arguments.source_format)
    if arguments.normalized:
        tables = NormalizedTables(tables)
    if arguments.order_buckets:
        tables = BucketedTables(tables, arguments.order_buckets)
    options = {
        name: value for name, value in vars(arguments).items() if name in _JOB_OPTIONS
    }
    return JOBS[arguments.job](spark, tables, **options)


def _read_saved_table(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Show or export a table saved by a job, with all its columns and in its sort order."""
    return SavedTable(spark, arguments.table, version=arguments.version).read_in_order(
        arguments.parts
    )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its options from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="branchlens", description="Branch compliance reviews on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")

    def add_command(
        name: str, description: str, handler: Callable[..., DataFrame]
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        command.set_defaults(run=handler)
        command.add_argument(
            "--cores", type=int, help="run locally on this many threads"
        )
        command.add_argument(
            "--export",
            metavar="FOLDER",
            help="write the result here instead of showing its top",
        )
        command.add_argument("--export-format", choices=EXPORT_FORMATS, default="csv")
        return command

    for name, job in JOBS.items():
        command = add_command(name, inspect.getdoc(job), _run_job)
        command.add_argument(
            "--source",
            required=True,
            help="folder of the tables, or a catalog database",
        )
        command.add_argument(
            "--source-format", default="parquet", help="a file format, or 'catalog'"
        )
        command.add_argument(
            "--normalized",
            action="store_true",
            help="the tables have the operational layout",
        )
        command.add_argument(
            "--order-buckets",
            metavar="FOLDER",
            help="read trades and orders from these buckets",
        )
        for option, required in _get_job_options(job).items():
            flag = f"--{option.replace('_', '-')}"
            command.add_argument(
                flag,
                required=required,
                default=argparse.SUPPRESS,
                **_JOB_OPTIONS[option],
            )

    command = add_command("read", inspect.getdoc(_read_saved_table), _read_saved_table)
    command.add_argument(
        "table", help="the table's folder, such as OUTPUT/trade_sample"
    )
    command.add_argument(
        "--parts", nargs="+", help="only these groups, branches or months"
    )
    command.add_argument(
        "--version", type=int, help="an earlier version instead of the newest"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = build_parser().parse_args(argv)
    try:
        result = arguments.run(build_session(arguments.cores), arguments)
    except (
        RequestError,
        PolicyError,
        SchemaMismatch,
        AmbiguousKeyError,
        FileNotFoundError,
    ) as error:
        print(error, file=sys.stderr)
        return 1
    if arguments.export:
        export_result(result, arguments.export, arguments.export_format)
    else:
        result.show()
    return 0

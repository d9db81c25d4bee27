"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import importlib
import inspect
import os
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from cardledger import jobs
from cardledger.bank import Store
from cardledger.parameters import ParameterError
from cardledger.session import build_session
from cardledger.sources.jdbc import Database
from cardledger.sources.warehouse import MissingTable

# A password passed on the command line would be visible in the process list.
PASSWORD_ENV_VAR = "CARDLEDGER_DATABASE_PASSWORD"

_ARGPARSE_KWARGS_BY_TYPE = {
    str: {},
    str | None: {},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    Sequence[str]: {"nargs": "+"},
    str | DataFrame: {"metavar": "FILE"},
    Database: {"metavar": "JDBC_URL"},
    Store: {"metavar": "FOLDER_OR_JDBC_URL"},
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function in the ``jobs`` package, keyed by name."""
    jobs_by_name = {}
    for module_info in pkgutil.iter_modules(jobs.__path__, f"{jobs.__name__}."):
        if not module_info.ispkg:
            members = inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            )
            jobs_by_name |= {
                name: job
                for name, job in members
                if job.__module__ == module_info.name and not name.startswith("_")
            }
    return jobs_by_name


def _add_options(
    subparser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.annotation not in _ARGPARSE_KWARGS_BY_TYPE:
            continue
        kwargs = dict(_ARGPARSE_KWARGS_BY_TYPE[parameter.annotation])
        if parameter.default is parameter.empty:
            kwargs["required"] = True
        elif parameter.default is not None:
            kwargs |= {"default": parameter.default, "help": "default: %(default)s"}
        subparser.add_argument(f"--{name.replace('_', '-')}", **kwargs)
        if parameter.annotation in (Database, Store):
            subparser.add_argument(
                "--user", help=f"the password is read from ${PASSWORD_ENV_VAR}"
            )
            subparser.add_argument(
                "--max-connections", type=int, default=Database.max_connections
            )
            subparser.add_argument(
                "--tables", nargs="+", default=[], metavar="TABLE=NAME_IN_DATABASE"
            )
    subparser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    subparser.add_argument(
        "--show", type=int, default=20, help="otherwise print this many rows"
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="cardledger", description="Run a warehouse job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, then print its result or write it to Parquet."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    num_rows = options.pop("show")
    if "user" in options:
        db_options = {
            "user": options.pop("user"),
            "password": os.environ.get(PASSWORD_ENV_VAR),
            "max_connections": options.pop("max_connections"),
            "tables": dict(pair.partition("=")[::2] for pair in options.pop("tables")),
        }
        param_name = "database" if "database" in options else "warehouse"
        if param_name == "database" or (options[param_name] or "").startswith("jdbc:"):
            options[param_name] = Database(options[param_name], **db_options)
    try:
        result_df = job(build_session(), **options)
    except (ParameterError, MissingTable) as error:
        parser.error(str(error))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        parser.error(f"there is no input {error.getMessageParameters()['path']}")
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(num_rows, truncate=False)

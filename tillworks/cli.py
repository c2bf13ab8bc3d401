"""Command-line interface: `python -m tillworks <job> <data_dir> [options]`.

Each job's options are generated from its function signature, so the two stay in sync.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import ModuleType

from pyspark.sql import DataFrame

from tillworks.plans import (
    audits,
    dashboards,
    extraction,
    gates,
    gold,
    ingest,
    nightly,
    predictions,
    reconciliation,
    star_schema,
    table_tools,
    web_shop,
)
from tillworks.quality.checks import GateFailure
from tillworks.session import build_session
from tillworks.streaming import jobs as streams

JOB_MODULES = (
    nightly,
    ingest,
    extraction,
    gold,
    star_schema,
    gates,
    audits,
    reconciliation,
    dashboards,
    web_shop,
    table_tools,
    predictions,
    streams,
)

# argparse settings by type annotation. Parameters of other types are not exposed and keep their defaults.
OPTION_KINDS = {
    bool: {"action": "store_true"},
    int: {"type": int},
    float: {"type": float},
    str: {},
    str | None: {},
    date: {"type": date.fromisoformat},
    date | None: {"type": date.fromisoformat},
    datetime: {"type": datetime.fromisoformat},
    Sequence[int] | None: {"type": int, "nargs": "+"},
    Sequence[date] | None: {"type": date.fromisoformat, "nargs": "+"},
    Mapping[str, str] | None: {"type": json.loads, "metavar": "JSON"},
}

# Help text for common options. Job-specific options are documented in the job's docstring.
OPTION_HELP = {
    "output_dir": "where the job stores its output; default: a new folder under spark.checkpoint.dir",
    "enforce": "stop with exit status 1 if the quality isn't as demanded",
    "as_of": "the time in UTC at which freshness is judged; default: %(default)s",
    "since": "write only this day's month and later ones",
    "every": "keep running, with a batch at this interval, such as '5 minutes'",
}


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in `modules` that take `spark` and `data_dir` first, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillworks", description="Run a job and show the start of its result."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument(
            "--save", help="write the whole result as Parquet to this new folder"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if parameter.annotation in OPTION_KINDS:
                flag = f"--{parameter.name.replace('_', '-')}"
                option_kwargs = OPTION_KINDS[parameter.annotation]
                help_text = OPTION_HELP.get(parameter.name, "default: %(default)s")
                subparser.add_argument(
                    flag, default=parameter.default, help=help_text, **option_kwargs
                )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> int:
    """Run one job. Return exit status 1 if an enforced quality gate fails, or 0 on success."""
    options = vars(build_parser(modules).parse_args(argv))
    job = discover_jobs(modules)[options.pop("job")]
    save_path = options.pop("save")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tillworks").setLevel(logging.INFO)
    try:
        result_df = job(build_session(), **options)
    except GateFailure as error:
        logging.error("%s", error)
        return 1
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(truncate=40)
    return 0

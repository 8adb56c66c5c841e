"""CLI entry point: ``python -m coilyard JOB DATA_DIR [options]``. Options map to the job's keyword arguments."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import date, timedelta
from pathlib import Path

from pyspark.sql import DataFrame

from coilyard import plans
from coilyard.session import build_session
from coilyard.spec import ModelSpec, parse_spec

# Maps a job parameter's type annotation to its argparse converter and metavar.
OPTION_TYPES = {
    str: (str, "TEXT"),
    str | None: (str, "PATH"),
    int: (int, "N"),
    int | None: (int, "N"),
    float: (float, "NUMBER"),
    date: (date.fromisoformat, "YYYY-MM-DD"),
    timedelta: (lambda hours: timedelta(hours=float(hours)), "HOURS"),
    ModelSpec: (
        lambda path: parse_spec(Path(path).stem, Path(path).read_text("utf-8")),
        "CONFIG_FILE",
    ),
}


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover the jobs exported by the modules in ``plans``, keyed by name."""
    modules = [
        importlib.import_module(f"{plans.__name__}.{info.name}")
        for info in pkgutil.iter_modules(plans.__path__)
    ]
    return {
        name: getattr(module, name)
        for module in modules
        for name in getattr(module, "__all__", [])
    }


def build_parser(
    offered: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "coilyard", description="Run one job on a folder of Parquet tables."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in sorted((offered or jobs()).items()):
        command = subparsers.add_parser(
            name,
            help=inspect.getdoc(job).splitlines()[0],
            description=inspect.getdoc(job),
        )
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="the folder of input tables")
        command.add_argument(
            "--result",
            metavar="PATH",
            help="a new folder for the whole result, as Parquet",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            flag = f"--{parameter.name.replace('_', '-')}"
            default = parameter.default
            if parameter.annotation is bool:
                command.add_argument(
                    flag, action=argparse.BooleanOptionalAction, default=default
                )
            elif parameter.annotation in OPTION_TYPES:
                converter, metavar = OPTION_TYPES[parameter.annotation]
                is_required = default is parameter.empty
                command.add_argument(
                    flag,
                    type=converter,
                    metavar=metavar,
                    default=default,
                    required=is_required,
                )
    return parser


def main(
    argv: Sequence[str] | None = None,
    offered: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> None:
    options = vars(build_parser(offered).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("result")
    result_df = job(build_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=False)


if __name__ == "__main__":
    main()

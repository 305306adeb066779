"""The commands and their options."""

import datetime
from argparse import ArgumentParser
from collections.abc import Callable

from lotwise.cli import commands
from lotwise.jobs.stages import STAGE_NAMES
from lotwise.model.timeline import DEFAULT_FOLDS
from lotwise.plans.catalogue import discover_queries
from lotwise.schema import RAW_COLUMNS
from lotwise.settings import DEFAULT_YEARS
from lotwise.sources.yearly_files import DEFAULT_PATTERN

Options = Callable[[ArgumentParser], None]


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="lotwise", description="Property-sale analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add(run: Callable, purpose: str, *options: Options) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        command = subparsers.add_parser(name, help=purpose, description=purpose)
        command.set_defaults(run=run)
        if run is not commands.query:
            command.add_argument(
                "warehouse", help="folder of the tables, models and reports"
            )
        for add_options in (*options, _common):
            add_options(command)
        return command

    _add_loading_commands(add)
    _add_model_commands(add)
    _add_query_commands(add)
    return parser


def _add_loading_commands(add: Callable[..., ArgumentParser]) -> None:
    everything = _files, _years, _rules, _model, _folds
    run = add(commands.run, "run the stages that are out of date", *everything)
    run.add_argument("--stage", choices=STAGE_NAMES, help="run only this stage")
    run.add_argument(
        "--force", action="store_true", help="run stages that are up to date too"
    )

    add(commands.ingest, "load yearly CSV files as the raw table", _files, _years)
    add(
        commands.catch_up,
        "add the yearly files that are not loaded yet",
        _files,
        _years,
    )
    add(commands.study, "go from yearly files to estimated sales", *everything)
    reload = add(commands.reload, "replace one year of the raw table", _files)
    reload.add_argument("--year", type=int, required=True)
    merge = add(commands.merge, "upsert later releases into the raw table")
    merge.add_argument("revisions", help="Parquet table of restated lots")

    clean = add(commands.clean, "write the clean table", _input, _rules)
    clean.add_argument(
        "--approximate", action="store_true", help="trim by approximate quantiles"
    )
    clean.add_argument(
        "--keep-rejected", action="store_true", help="store the rejected lots too"
    )
    add(
        commands.refresh,
        "update the clean table and list the changed sales",
        _input,
        _rules,
    )

    stream = add(commands.stream, "keep a table current from arriving Parquet files")
    stream.add_argument("name", choices=commands.STREAM_SCHEMAS)
    stream.add_argument("folder", help="where the files arrive")
    stream.add_argument(
        "--every", help='keep running at this interval, such as "1 minute"'
    )
    stream.add_argument("--max-files", type=int, help="files per batch")
    stream.add_argument(
        "--headers", help="Parquet table of file headers, for the stream of lines"
    )


def _add_model_commands(add: Callable[..., ArgumentParser]) -> None:
    add(commands.features, "write the feature table and its lookups", _input, _zones)
    add(
        commands.train,
        "cross-validate, then train the served model",
        _input,
        _model,
        _folds,
    )
    add(
        commands.cross_validate,
        "measure the model by time folds",
        _input,
        _model,
        _folds,
    )
    add(commands.evaluate, "measure the model on the latest sales", _input, _model)
    tune = add(
        commands.tune, "compare settings and save the best", _input, _model, _folds
    )
    tune.add_argument("--depths", type=int, nargs="+", default=[6, 10])
    tune.add_argument("--rates", type=float, nargs="+", default=[0.03, 0.1])

    estimate = add(commands.estimate, "estimate a table of requests")
    estimate.add_argument("requests", help="Parquet table of requests")
    price = add(commands.price, "estimate one property")
    price.add_argument("--type", dest="type_local", required=True)
    price.add_argument(
        "--surface", dest="surface_reelle_bati", type=float, required=True
    )
    price.add_argument(
        "--rooms", dest="nombre_pieces_principales", type=int, required=True
    )
    price.add_argument("--department", dest="code_departement", required=True)
    price.add_argument("--commune", dest="code_commune")
    price.add_argument("--land", dest="surface_terrain", type=float, default=0.0)
    price.add_argument("--latitude", type=float)
    price.add_argument("--longitude", type=float)
    price.add_argument("--date", dest="date_mutation", type=datetime.date.fromisoformat)


def _add_query_commands(add: Callable[..., ArgumentParser]) -> None:
    add(commands.diagnose, "store every section of the data and model diagnosis")
    explore = add(
        commands.explore, "show a market table for chosen types and years", _input
    )
    explore.add_argument("view", choices=commands.VIEWS)
    explore.add_argument("--types", nargs="+")
    explore.add_argument("--years", type=int, nargs="+")
    show = add(commands.show, "show or export a stored table")
    show.add_argument(
        "table", help="such as clean, rejected_lots or diagnosis/checklist"
    )
    report = add(commands.report, "print a JSON report")
    report.add_argument(
        "name", help="such as cleaning_funnel, cross_validation or evaluation"
    )
    sql = add(commands.sql, "run Spark SQL over the views raw, clean and features")
    sql.add_argument("statement")
    script = add(commands.script, "run a file of SQL queries over the same views")
    script.add_argument("file")
    query = add(
        commands.query, "run a ready-made query over a folder of Parquet tables"
    )
    query.add_argument(
        "name", choices=discover_queries(), metavar="name", help="%(choices)s"
    )
    query.add_argument("data", help="folder of the tables")


def _common(command: ArgumentParser) -> None:
    command.add_argument("--master", help="Spark master, if not set by spark-submit")
    command.add_argument(
        "--rows", type=int, default=50, help="rows of the result to show"
    )
    command.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )


def _files(command: ArgumentParser) -> None:
    command.add_argument("files", help="folder of the yearly CSV files")
    command.add_argument(
        "--pattern", default=DEFAULT_PATTERN, help="glob with {year} in it"
    )
    command.add_argument(
        "--columns", nargs="+", default=list(RAW_COLUMNS), help="columns to read"
    )
    command.add_argument(
        "--extra-columns", nargs="+", default=[], help="further ones, as text"
    )


def _rules(command: ArgumentParser) -> None:
    limits = {"type": float, "nargs": 2, "metavar": ("LOW", "HIGH")}
    for name in ("surface", "price", "price-m2", "quantiles", "mixed-quantiles"):
        command.add_argument(f"--{name}", **limits)
    for name in ("max-rooms", "max-land-ratio", "mixed-above-cv"):
        command.add_argument(f"--{name}", type=float)
    for name in ("natures", "types"):
        command.add_argument(f"--{name}", nargs="+")


def _zones(command: ArgumentParser) -> None:
    command.add_argument("--zones", type=int, help="number of micro-zones")


def _years(command: ArgumentParser) -> None:
    command.add_argument(
        "--years", "--year", type=int, nargs="+", default=DEFAULT_YEARS
    )


def _input(command: ArgumentParser) -> None:
    command.add_argument(
        "--input", help="read this Parquet table instead of the previous stage"
    )


def _folds(command: ArgumentParser) -> None:
    command.add_argument(
        "--folds", type=int, default=DEFAULT_FOLDS, help="time folds; 0 for none"
    )


def _model(command: ArgumentParser) -> None:
    command.add_argument(
        "--preset", choices=("production", "quick", "tuned"), default="production"
    )
    command.add_argument("--depth", type=int)
    command.add_argument("--rate", type=float)
    command.add_argument("--max-rounds", type=int)
    command.add_argument(
        "--min-gain", type=float, help="least gain per row that a split needs"
    )
    _zones(command)

"""The command line. A command exits with 1 if a data test fails, so a scheduler can act on it."""

import argparse
import inspect
import json
import logging
import math
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame

from dormer.bronze import load
from dormer.catalog import QUERIES, VISUALS
from dormer.gold.star import Star
from dormer.plans import daily
from dormer.plans.checks import check_warehouse
from dormer.plans.rebuild import CLEANING_OPTIONS, LAYERS, rebuild
from dormer.session import get_session
from dormer.sources.deliveries import Landing
from dormer.sources.warehouse import Warehouse, refresh_views, register_views

type Arguments = argparse.Namespace

_ALL_LAYERS = ("bronze", *LAYERS)
_SLICERS = ("country", "property_type", "condition")


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parsed = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("dormer").setLevel(logging.INFO)
    return parsed.command(parsed) or 0


def _daily(args: Arguments) -> int:
    """Load the new files, rebuild silver and gold, and test; resumes a run that was stopped."""
    warehouse = _open_warehouse(args)
    outcome = daily.run_day(
        Landing(args.landing),
        warehouse,
        args.run_time,
        cleaning=_get_cleaning_options(args),
        retries=args.retries,
        retry_delay=timedelta(seconds=args.retry_seconds),
    )
    _show(daily.build_run_report(warehouse))
    return 0 if outcome.succeeded else 1


def _adopt(args: Arguments) -> None:
    """Make existing Parquet files of typed raw rows part of bronze, without copying them."""
    load.register_history(_open_warehouse(args).bronze, args.path)


def _load(args: Arguments) -> int:
    """Append the CSV files that bronze does not hold yet."""
    bronze = _open_warehouse(args).bronze
    skipped = load.load_new_files(Landing(args.landing), bronze, datetime.now(UTC))
    load.parse_new_loads(bronze)
    refresh_views(bronze)
    return 1 if skipped else 0


def _build(args: Arguments) -> None:
    """Rebuild silver, gold or both."""
    warehouse = _open_warehouse(args)
    bronze = load.raw_listings(warehouse.bronze)
    rebuild(bronze, warehouse, args.year, args.select, **_get_cleaning_options(args))


def _test(args: Arguments) -> int:
    """Run the declared tests on silver, and check that gold is sound and agrees with it."""
    results = check_warehouse(_open_warehouse(args))
    for name, result in results.items():
        print(name)
        _show(result)
    return (
        0
        if all(result.filter("NOT passed").isEmpty() for result in results.values())
        else 1
    )


def _views(args: Arguments) -> None:
    """Publish the tables as described catalog views, which later builds and runs keep current."""
    warehouse = _open_warehouse(args)
    for layer in _ALL_LAYERS:
        for view in register_views(getattr(warehouse, layer), f"{args.prefix}{layer}"):
            print(view)


def _stale(args: Arguments) -> None:
    """List the data folders that recent releases no longer use. Nothing is removed."""
    warehouse = _open_warehouse(args)
    for layer in _ALL_LAYERS:
        for folder in getattr(warehouse, layer).stale_folders(args.keep):
            print(folder)


def _dashboard(args: Arguments) -> None:
    """Compute one dashboard visual from gold, under any filters."""
    star = Star.published(_open_warehouse(args).gold)
    for column in _SLICERS:
        if values := getattr(args, column):
            star = star.among(column, values)
    if math.isfinite(args.min_price) or math.isfinite(args.max_price):
        star = star.between("price", args.min_price, args.max_price)
    _save_or_show(VISUALS[args.visual](star), args)


def _query(args: Arguments) -> None:
    """Run one query over a folder of exported Parquet tables."""
    query = QUERIES[args.name]
    _save_or_show(
        query(
            get_session(), args.data_dir, **_parse_query_options(query, args.options)
        ),
        args,
    )


def _list(args: Arguments) -> None:
    """Say what each query does."""
    for name, query in QUERIES.items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    today = datetime.now(UTC).replace(hour=0, minute=0, second=0, microsecond=0)
    parser = argparse.ArgumentParser(prog="dormer", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.removeprefix("_")
        purpose = run.__doc__
        added = commands.add_parser(
            name, help=purpose, description=purpose, parents=parents
        )
        added.set_defaults(command=run)
        return added

    warehouse = argparse.ArgumentParser(add_help=False)
    warehouse.add_argument(
        "warehouse", help="the folder that holds the layers and the run logs"
    )
    for layer in _ALL_LAYERS:
        warehouse.add_argument(
            f"--{layer}", metavar="FOLDER", help=f"keep {layer} here instead"
        )
    landing = argparse.ArgumentParser(add_help=False)
    landing.add_argument("landing", help="the folder in which CSV files arrive")
    result = argparse.ArgumentParser(add_help=False)
    result.add_argument(
        "--save", metavar="FOLDER", help="write all rows to a new Parquet folder"
    )
    result.add_argument(
        "--rows", type=int, default=50, help="rows to print without --save"
    )

    cleaning = argparse.ArgumentParser(add_help=False)
    for option, purpose in CLEANING_OPTIONS.items():
        flag = f"--{option.replace('_', '-')}"
        cleaning.add_argument(flag, action=argparse.BooleanOptionalAction, help=purpose)

    run = command(_daily, warehouse, landing, cleaning)
    run.add_argument(
        "--run-time", type=_moment, default=today, help="default: today, 00:00 UTC"
    )
    run.add_argument("--retries", type=int, default=daily.RETRIES)
    run.add_argument(
        "--retry-seconds", type=float, default=daily.RETRY_DELAY.total_seconds()
    )

    command(_adopt, warehouse).add_argument("path")
    command(_load, warehouse, landing)

    build = command(_build, warehouse, cleaning)
    build.add_argument("--select", nargs="+", choices=LAYERS, default=LAYERS)
    build.add_argument(
        "--year", type=int, default=today.year, help="the year ages are counted to"
    )

    command(_test, warehouse)
    command(_views, warehouse).add_argument(
        "--prefix", default="", help="of the schema names"
    )
    command(_stale, warehouse).add_argument(
        "--keep", type=int, default=7, help="latest releases"
    )

    dashboard = command(_dashboard, warehouse, result)
    dashboard.add_argument("visual", choices=VISUALS)
    for column in _SLICERS:
        dashboard.add_argument(
            f"--{column.replace('_', '-')}", nargs="+", metavar="VALUE"
        )
    dashboard.add_argument("--min-price", type=float, default=-math.inf)
    dashboard.add_argument("--max-price", type=float, default=math.inf)

    query = command(_query, result)
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    query.add_argument("data_dir")
    query.add_argument("options", nargs="*", metavar="OPTION=VALUE")
    command(_list)
    return parser


def _open_warehouse(args: Arguments) -> Warehouse:
    folders = {layer: getattr(args, layer) for layer in _ALL_LAYERS}
    return Warehouse.at(get_session(), args.warehouse, **folders)


def _get_cleaning_options(args: Arguments) -> dict[str, bool]:
    """The cleaning options that were given; the warehouse remembers the others."""
    return {
        name: vars(args)[name]
        for name in CLEANING_OPTIONS
        if vars(args)[name] is not None
    }


def _parse_query_options(
    query: Callable, assignments: Sequence[str]
) -> dict[str, object]:
    """Each value read like the option's default: as a time, as text, or else as JSON."""
    defaults = query.__kwdefaults__ or {}
    options = {}
    for name, _, text in (assignment.partition("=") for assignment in assignments):
        if name not in defaults:
            raise SystemExit(
                f"{query.__name__} has no option {name}; it has {list(defaults)}"
            )
        read = {datetime: _moment, type(None): str}.get(
            type(defaults[name]), json.loads
        )
        options[name] = read(text)
    return options


def _moment(text: str) -> datetime:
    """An ISO date or time, in UTC unless it names a zone."""
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)


def _save_or_show(rows: DataFrame, args: Arguments) -> None:
    if args.save:
        rows.write.parquet(args.save)
    else:
        _show(rows, args.rows)


def _show(rows: DataFrame, limit: int = 50) -> None:
    rows.show(limit, truncate=60)

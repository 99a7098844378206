"""The subcommands' arguments, all of which are checked before Spark starts."""

import argparse
import json
import os
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

from orderloom.cli.commands import STREAMS, TABLES, Run
from orderloom.days import DayRange, parse_day
from orderloom.functions.categories import DEFAULT_RULES, CategoryRules
from orderloom.jobs import views
from orderloom.jobs.bulk_write import WriteMode
from orderloom.jobs.dashboards import Dashboards
from orderloom.models.registry import MODELS
from orderloom.operators import sheets
from orderloom.plans.index import discover_queries

# Settings that are given as options or, failing that, by these environment variables.
_SETTING_ENV_VARS = {
    "lake": "ORDERLOOM_LAKE",
    "warehouse": "ORDERLOOM_WAREHOUSE",
    "database": "ORDERLOOM_DATABASE",
}

# Dashboards look back about two months.
_DEFAULT_LOOKBACK = timedelta(days=61)


def _day(text: str) -> date:
    try:
        return parse_day(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _rules(path: str) -> CategoryRules:
    try:
        return CategoryRules.from_settings(
            json.loads(Path(path).read_text(encoding="utf-8"))
        )
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(
            f"cannot use the seller rules in {path}: {error}"
        ) from error


def _build_parser() -> argparse.ArgumentParser:
    arguments = {
        "day": dict(nargs="?", type=_day, help="yyyy-mm-dd; today by default"),
        "start": dict(nargs="?", type=_day, help="yyyy-mm-dd; yesterday by default"),
        "end": dict(
            nargs="?", type=_day, help="yyyy-mm-dd, included; the start by default"
        ),
        "sheet": dict(nargs="?", choices=sheets.LAYOUTS, help="all of them by default"),
        "question": dict(help="SQL, with :name for each parameter"),
        "folder": dict(help="the folder of CSV files"),
        "--mode": dict(
            choices=list(WriteMode),
            default=WriteMode.FAIL,
            help="what to do if the table exists",
        ),
        "--run-date": dict(
            type=_day, help="the modified_date of inserted rows; today by default"
        ),
        "--rules": dict(
            type=_rules,
            default=DEFAULT_RULES,
            help="a JSON file of seller category rules",
        ),
        "--with-dimensions": dict(
            action="store_true", help="add new members to the four dimensions"
        ),
        "--with-summary": dict(
            action="store_true", help="keep the daily summary in step"
        ),
        "--with-history": dict(action="store_true", help="extend the status history"),
        "--strict": dict(
            action="store_true", help="fail the days that hold unreadable time text"
        ),
        "--stop-on-failure": dict(
            action="store_true", help="do not go on after a failed day"
        ),
        "--name": dict(
            default="orders",
            help="a new name loads a range again that was backfilled before",
        ),
        "--stop-after": dict(type=_day, help="the last day to load in this run"),
        "--handover": dict(
            help="a folder to write each loaded day to as bulk-load CSV files"
        ),
        "--replay": dict(
            action="store_true",
            help="load every new fetch in turn, not only the latest good one",
        ),
        "--files": dict(
            help="a folder of csv, json or xlsx files to read in place of the lake"
        ),
        "--range": dict(
            nargs=2,
            action="append",
            default=[],
            metavar=("SHEET", "RANGE"),
            help="a tab or range, such as 'Codes!B:H'",
        ),
        "--worksheet": dict(
            help="the worksheet that holds the measures; the first by default"
        ),
        "--since": dict(
            type=_day,
            default=date.today() - _DEFAULT_LOOKBACK,
            help="the first recent order date: %(default)s",
        ),
        "--as-of": dict(
            type=datetime.fromisoformat,
            help="when open orders are measured; now by default",
        ),
        "--bind": dict(
            nargs=2,
            action="append",
            default=[],
            metavar=("NAME", "VALUE"),
            help="a parameter",
        ),
        "--every": dict(
            help="an interval such as '5 minutes'; without it, stop when the feed is worked off"
        ),
        "--overrule": dict(
            action="store_true",
            help="overwrite rows that other jobs have changed, rather than stop",
        ),
        "--schema": dict(
            default=views.DATABASE,
            help="the database of Spark's catalog to use: %(default)s",
        ),
        "--output": dict(help="a new folder to write the result to"),
    }
    parser = argparse.ArgumentParser(
        prog="orderloom", description="Order and shipment analytics on Spark."
    )
    parser.add_argument("--lake", help="the folder of input data sets")
    parser.add_argument("--warehouse", help="the folder of maintained tables")
    parser.add_argument("--database", help="the JDBC URL of the dashboards' database")
    parser.set_defaults(
        **{
            name: os.environ.get(variable)
            for name, variable in _SETTING_ENV_VARS.items()
        }
    )
    commands = parser.add_subparsers(required=True, metavar="job")

    def command(
        job: Callable, *names: str, needs: Sequence[str] = ("lake", "warehouse")
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job, needs=needs)
        for name in names:
            subparser.add_argument(name, **arguments[name])
        return subparser

    command(Run.bootstrap, needs=["warehouse"])
    command(Run.import_tables)
    command(Run.publish_names, "--since", "--schema", needs=["warehouse"])
    command(Run.land_orders, "start", "end")
    loading = ("--run-date", "--rules")
    command(Run.refresh_day, "day", *loading)
    command(
        Run.load_orders,
        "day",
        *loading,
        "--with-dimensions",
        "--with-summary",
        "--with-history",
    )
    stopping = ("--strict", "--stop-on-failure", "--stop-after")
    command(
        Run.backfill_orders, "start", "end", *loading, *stopping, "--name", "--handover"
    )
    command(Run.load_logistics, "day")
    command(Run.backfill_logistics, "start", "end")
    command(Run.refresh_sheets, "sheet", "--replay", "--files", "--range")
    command(Run.build_access_history, "--files", "--range")
    command(Run.build_catalogue, "--files", "--worksheet", "--output")
    command(Run.validate_feeds)
    command(Run.dedupe_orders, needs=["warehouse"])
    command(Run.publish_orders, "--run-date", needs=["warehouse", "database"])
    command(Run.publish_shipments, needs=["warehouse", "database"])
    command(Run.publish_lookups, needs=["warehouse", "database"])
    command(Run.export_stage, "folder", needs=["warehouse"])
    command(Run.import_orders, "folder", "--mode", needs=["warehouse"])
    command(Run.write_extracts, "--since", needs=["warehouse"])
    command(Run.stream, "--every", "--rules", "--overrule").add_argument(
        "name", choices=STREAMS
    )
    command(Run.show, "--output", needs=["warehouse"]).add_argument(
        "name", choices=sorted(TABLES)
    )
    command(
        Run.sql,
        "question",
        "--since",
        "--as-of",
        "--bind",
        "--output",
        needs=["warehouse"],
    )
    report = command(Run.report, "--since", "--as-of", "--output", needs=["warehouse"])
    report.add_argument("name", choices=Dashboards.names())
    command(Run.refresh_sketches, "start", "end", needs=["warehouse"])
    command(Run.train).add_argument("name", choices=MODELS)
    command(Run.score, "--output").add_argument("name", choices=MODELS)
    command(Run.query, "--output", needs=["lake"]).add_argument(
        "name", choices=sorted(discover_queries())
    )
    command(Run.list_superseded, needs=["warehouse"])
    return parser


def parse(arguments: Sequence[str] | None = None) -> argparse.Namespace:
    """The checked options. Exits with code 2 and a message if they will not do."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    for name in options.needs:
        replaced_by_files = name == "lake" and getattr(options, "files", None)
        if not getattr(options, name) and not replaced_by_files:
            parser.error(f"this job needs --{name} or {_SETTING_ENV_VARS[name]}")
    if "start" in options:
        try:
            options.days = DayRange.parse(options.start, options.end)
        except ValueError as error:
            parser.error(str(error))
    return options

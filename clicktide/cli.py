"""CLI with one subcommand per job, one flag per parameter, and `query` for named queries."""

from __future__ import annotations

import argparse
import dataclasses
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from clicktide import plans
from clicktide.analytics.reconciliation import Waits
from clicktide.jobs import (
    archive,
    books,
    ingest,
    reconciliation,
    signals,
    tables,
    traffic,
)
from clicktide.operators.windows import Windows
from clicktide.session import build_session
from clicktide.streaming.options import StreamOptions, Until

Job = Callable[..., DataFrame]

JOBS: tuple[Job, ...] = (
    traffic.count_user_clicks,
    traffic.count_recent_user_clicks,
    traffic.count_punctual_clicks,
    traffic.log_clicks_and_counts,
    traffic.report_views_per_visitor,
    traffic.report_visitors,
    traffic.process_whole_windows,
    traffic.rank_urls,
    traffic.report_on_feed,
    traffic.report_day_so_far,
    traffic.estimate_visitors,
    traffic.track_heavy_urls,
    traffic.feed_dashboard,
    signals.follow_up_by_event_time,
    signals.follow_up_by_wall_clock,
    signals.send_click_digests,
    signals.report_late_spells,
    signals.attach_previous_click,
    signals.signal_inactivity,
    signals.alert_on_bursts,
    signals.remind_of_baskets,
    signals.match_checkouts,
    reconciliation.reconcile_streams,
    reconciliation.reconcile_as_rows_arrive,
    reconciliation.reconcile_and_set_aside,
    reconciliation.correct_outcomes,
    reconciliation.monitor_outcome_rates,
    reconciliation.pair_by_interval,
    reconciliation.alert_on_missing_payments,
    books.close_books,
    ingest.ingest_clicks,
    ingest.ingest_ledgers,
    ingest.ingest_click_messages,
    ingest.drop_resent_clicks,
    tables.backfill_reports,
    tables.merge_click_load,
    tables.merge_click_history,
    tables.track_order_state,
    tables.summarize_page_visitors,
    tables.list_unused_folders,
    archive.archive_clicks,
    archive.purge_visitors,
)


def _windows(text: str) -> Windows:
    size, _, slide = text.partition(",")
    return Windows(int(size), int(slide or size))


def _waits(text: str) -> Waits:
    return Waits(*map(int, text.split(",")))


# argparse options by parameter type. Other types, such as callables, get no flag and use defaults.
_FLAG_OPTIONS_BY_TYPE: dict[Any, dict[str, Any]] = {
    str: {},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Sequence[str]: {"nargs": "+"},
    Until: {"type": Until, "metavar": "|".join(condition.value for condition in Until)},
    Windows: {"type": _windows, "metavar": "SIZE_MS[,SLIDE_MS]"},
    Waits: {"type": _waits, "metavar": "APP_MS[,PAY_MS]"},
}


def named_queries() -> dict[str, Job]:
    """Return the public query functions in `clicktide.plans`, keyed by name."""
    module_names = (module.name for module in pkgutil.iter_modules(plans.__path__))
    modules = [
        importlib.import_module(f"{plans.__name__}.{n}")
        for n in module_names
        if n != "common"
    ]
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def query(spark: SparkSession, name: str, data_dir: str, output: str = "") -> None:
    """Run a named query on a directory of stored feeds; write the result or show its first rows."""
    result = named_queries()[name](spark, data_dir)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=80)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        prog="clicktide", description="Click and order analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in (*JOBS, query):
        description = inspect.getdoc(job)
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        if job is query:
            subparser.add_argument("name", choices=sorted(named_queries()))
        _add_flags(subparser, job)
    return parser


def _add_flags(parser: argparse.ArgumentParser, target: Callable) -> None:
    type_hints = get_type_hints(target)
    for name, parameter in inspect.signature(target).parameters.items():
        if type_hints[name] is StreamOptions:
            _add_flags(parser, StreamOptions)
        elif type_hints[name] in _FLAG_OPTIONS_BY_TYPE and name != "name":
            is_required = parameter.default is parameter.empty
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                required=is_required,
                default=argparse.SUPPRESS,
                help=None if is_required else f"default: {parameter.default}",
                **_FLAG_OPTIONS_BY_TYPE[type_hints[name]],
            )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse `argv` and run the selected subcommand."""
    kwargs = vars(build_parser().parse_args(argv))
    job = kwargs.pop("job")
    if "options" in inspect.signature(job).parameters:
        option_names = kwargs.keys() & {
            field.name for field in dataclasses.fields(StreamOptions)
        }
        kwargs["options"] = StreamOptions(
            **{name: kwargs.pop(name) for name in option_names}
        )
    job(spark or build_session(f"clicktide {job.__name__}"), **kwargs)

"""Registry of named queries, with helpers to run a query from settings."""

import inspect
import logging
from collections.abc import Callable, Mapping
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from hoptrail.plans import (
    consumption,
    dashboards,
    diagnostics,
    enrichment,
    index,
    intake,
    journeys,
    live,
    predictions,
)
from hoptrail.settings import Settings, SettingsError, parse_duration, parse_values
from hoptrail.sinks.tables import write_snapshot

log = logging.getLogger(__name__)

# Every public function defined in these modules is registered as a query.
MODULES = (
    intake,
    enrichment,
    diagnostics,
    live,
    index,
    dashboards,
    consumption,
    journeys,
    predictions,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

_PARSERS = {
    str: str,
    int: int,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    timedelta: parse_duration,
}


def summary(name: str) -> str:
    """Return the first line of a query's docstring."""
    return inspect.getdoc(QUERIES[name]).splitlines()[0]


def parse_query_arguments(settings: Settings) -> dict[str, object]:
    """Parse the configured query's arguments. For example, the key ``query.size`` sets the ``size`` parameter."""
    if not settings.tables_folder:
        raise SettingsError("tables.folder must be set to run a query")
    parameters = inspect.signature(QUERIES[settings.job]).parameters
    common_args = {
        "tables": settings.tables_folder,
        "rules": settings.rules,
        "output": f"{_folder(settings)}/work",
    }
    parsers = {
        name: _PARSERS[parameter.annotation]
        for name, parameter in parameters.items()
        if name not in common_args and parameter.annotation in _PARSERS
    }
    raw_args = {
        key.removeprefix("query."): value
        for key, value in settings.options_for("query").items()
    }
    if unknown_keys := raw_args.keys() - parsers.keys():
        raise SettingsError(
            f"{settings.job} has no parameter {', '.join(sorted(unknown_keys))}"
        )
    return {
        name: value for name, value in common_args.items() if name in parameters
    } | parse_values(raw_args, parsers)


def run_query(
    spark: SparkSession, settings: Settings, arguments: Mapping[str, object]
) -> None:
    """Run the configured query and write its result as a new snapshot."""
    path = f"{_folder(settings)}/result"
    write_snapshot(QUERIES[settings.job](spark, **arguments), path)
    log.info("Wrote a new snapshot of %s", path)


def _folder(settings: Settings) -> str:
    return f"{settings.output_folder}/{settings.job}"

"""The command line: ``python -m hoptrail job.properties`` runs a job or a query, and ``--list`` names them all."""

import logging
import signal
import sys
import threading
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import SparkSession

from hoptrail.jobs.launch import JOBS, SERVICES, validate_sources, run_job
from hoptrail.plans.catalog import QUERIES, parse_query_arguments, run_query, summary
from hoptrail.session import build_session
from hoptrail.settings import Settings, SettingsError, load_settings
from hoptrail.streaming.progress import ProgressLogger

log = logging.getLogger("hoptrail")

USAGE = "Usage: python -m hoptrail <configuration file> | --list"


def main(arguments: Sequence[str]) -> int:
    """Run the configured job or query and return the exit code: 1 for invalid arguments or configuration."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    if len(arguments) != 1:
        log.error(USAGE)
        return 1
    if arguments[0] == "--list":
        for name, description in (
            JOBS | {query: summary(query) for query in QUERIES}
        ).items():
            print(f"{name}: {description}")
        return 0

    try:
        settings = load_settings(arguments[0])
        action = _build_action(settings)
    except SettingsError as error:
        log.error("%s", error)
        return 1

    with build_session(
        f"hoptrail {settings.job}", settings.options_for("spark")
    ) as spark:
        action(spark)
    log.info("Finished %s", settings.job)
    return 0


def _build_action(settings: Settings) -> Callable[[SparkSession], None]:
    """Validate the settings to fail fast before Spark starts, and return a callable that runs the job or query."""
    if not settings.output_folder:
        raise SettingsError("output.folder must be set")
    if settings.job in JOBS:
        validate_sources(settings)
        return partial(_run_until_signalled, settings=settings)
    if settings.job in QUERIES:
        return partial(
            run_query, settings=settings, arguments=parse_query_arguments(settings)
        )
    raise SettingsError(
        f"{settings.job} is neither a job nor a query; --list shows them all"
    )


def _run_until_signalled(spark: SparkSession, settings: Settings) -> None:
    stop_event = threading.Event()
    if settings.job in SERVICES:
        spark.streams.addListener(ProgressLogger())
        for signum in (signal.SIGINT, signal.SIGTERM):
            signal.signal(signum, lambda *_: stop_event.set())
    run_job(spark, settings, stop_event)


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))

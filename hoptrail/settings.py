"""Job settings, in increasing precedence: defaults, one file of ``key = value`` lines, environment variables."""

import configparser
import os
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import timedelta
from pathlib import Path

from hoptrail.rules import DEFAULT_RULES, Rules
from hoptrail.sinks.routing import AGGREGATED_TOPIC, TRACE_TOPIC

# Sources with this prefix are read from Kafka; all others are treated as paths.
KAFKA_PREFIX = "kafka:"
# Environment variables map to config keys, e.g. HOPTRAIL_OUTPUT_FOLDER sets output.folder.
ENVIRONMENT_PREFIX = "HOPTRAIL_"

# Keys such as traces.option.minPartitions set a reader option for one source; source.option.* applies to all.
_SOURCES = ("source", "traces", "messages", "aggregated")
_PASSTHROUGH_PREFIXES = (
    "spark.",
    "kafka.",
    "query.",
    *(f"{source}.option." for source in _SOURCES),
)
_DURATION_UNITS = {
    "ms": "milliseconds",
    "s": "seconds",
    "m": "minutes",
    "h": "hours",
    "d": "days",
}


class SettingsError(ValueError):
    """Raised when the configuration is unreadable or invalid."""


@dataclass(frozen=True)
class Settings:
    """The job to run and its inputs and outputs. Config file keys use dots in place of underscores.

    Attributes:
        job: The name of the job or query to run.
        output_folder: The root folder for tables, checkpoints and state.
        output_topic: A Kafka topic that also receives the aggregated records.
        traces_source: The raw traces: JSON records for the services, typed rows for backfill and catch-up.
        messages_source: The application messages. For Kafka, the rules determine the topics.
        aggregated_source: The aggregated records consumed by the indexing service.
        index_source: A Parquet table of documents used to seed a new index.
        tables_folder: The input folder for queries: a folder of standard tables, or a service's output folder.
        source_format: The file format of path-based sources.
        files_per_batch: The maximum number of files per source in one micro-batch.
        records_per_batch: The maximum number of records per Kafka source in one micro-batch.
        trigger: The micro-batch trigger interval. ``None`` processes the available data and exits.
        rules: Built from the keys that match the fields of ``Rules``.
        options: Keys prefixed with ``spark.``, ``kafka.``, ``query.`` or ``<source>.option.``, stored unchanged.
    """

    job: str = "enrich"
    output_folder: str | None = None
    output_topic: str | None = None
    traces_source: str = KAFKA_PREFIX + TRACE_TOPIC
    messages_source: str = KAFKA_PREFIX
    aggregated_source: str = KAFKA_PREFIX + AGGREGATED_TOPIC
    index_source: str | None = None
    tables_folder: str | None = None
    source_format: str = "parquet"
    files_per_batch: int | None = None
    records_per_batch: int | None = None
    trigger: timedelta | None = timedelta(seconds=30)
    rules: Rules = DEFAULT_RULES
    options: dict[str, str] = field(default_factory=dict)

    def options_for(self, prefix: str) -> dict[str, str]:
        """Return the passthrough options under a prefix such as ``spark``, ``kafka`` or ``query``."""
        return {
            key: value
            for key, value in self.options.items()
            if key.startswith(f"{prefix}.")
        }

    def reader_options(self, source: str, location: str) -> dict[str, str]:
        """Return Spark reader options for the ``traces``, ``messages`` or ``aggregated`` source at ``location``."""
        if location.startswith(KAFKA_PREFIX):
            options = self.options_for("kafka") | {
                "maxOffsetsPerTrigger": self.records_per_batch
            }
        else:
            options = {"maxFilesPerTrigger": self.files_per_batch}
        for scope in ("source.option", f"{source}.option"):
            options |= {
                key.removeprefix(f"{scope}."): value
                for key, value in self.options_for(scope).items()
            }
        return {
            name: str(value) for name, value in options.items() if value is not None
        }


def parse_duration(text: str) -> timedelta:
    """Parse an integer and a unit, such as ``250ms``, ``30s``, ``5m``, ``2h`` or ``1d``. Zero needs no unit."""
    if text == "0":
        return timedelta()
    match = re.fullmatch(rf"(\d+)\s*({'|'.join(_DURATION_UNITS)})", text)
    if not match:
        raise ValueError(f"{text!r} is not a duration such as 30s, 5m or 1d")
    return timedelta(**{_DURATION_UNITS[match[2]]: int(match[1])})


def _optional_duration_parser(none_keyword: str) -> Callable[[str], timedelta | None]:
    return lambda text: None if text == none_keyword else parse_duration(text)


_RULE_PARSERS = {
    "header": str,
    "topic": str,
    "topic.pattern": str,
    "send.limit": parse_duration,
    "ack.limit": parse_duration,
    "consume.limit": parse_duration,
    "commit.expiry": _optional_duration_parser("never"),
    "lateness": _optional_duration_parser("unlimited"),
}
_SETTING_PARSERS = {
    "job": str,
    "output.folder": str,
    "output.topic": str,
    "traces.source": str,
    "messages.source": str,
    "aggregated.source": str,
    "index.source": str,
    "tables.folder": str,
    "source.format": str,
    "files.per.batch": int,
    "records.per.batch": int,
    "trigger": _optional_duration_parser("once"),
}


def load_settings(path: str, environment: Mapping[str, str] = os.environ) -> Settings:
    """Load a config file and apply environment overrides. Unknown keys are rejected as likely typos."""
    raw_config = _read_file(path) | _read_environment(environment)
    options = {
        key: value
        for key, value in raw_config.items()
        if key.startswith(_PASSTHROUGH_PREFIXES)
    }
    if unknown_keys := raw_config.keys() - {
        *options,
        *_RULE_PARSERS,
        *_SETTING_PARSERS,
    }:
        raise SettingsError(f"Unknown settings: {', '.join(sorted(unknown_keys))}")
    rules = Rules(**parse_values(raw_config, _RULE_PARSERS))
    return Settings(
        **parse_values(raw_config, _SETTING_PARSERS), rules=rules, options=options
    )


def parse_values(
    raw_config: Mapping[str, str], parsers: Mapping[str, Callable[[str], object]]
) -> dict[str, object]:
    """Parse the value of each key that has a parser and return the results as keyword arguments."""
    values = {}
    for key in raw_config.keys() & parsers.keys():
        try:
            values[key.replace(".", "_")] = parsers[key](raw_config[key])
        except ValueError as error:
            raise SettingsError(f"Bad value for {key}: {error}") from error
    return values


def _read_file(path: str) -> dict[str, str]:
    parser = configparser.ConfigParser(
        delimiters="=", comment_prefixes=("#", "!"), interpolation=None
    )
    parser.optionxform = str
    try:
        parser.read_string(
            "[job]\n" + Path(path).read_text(encoding="utf-8"), source=path
        )
    except (OSError, UnicodeError, configparser.Error) as error:
        raise SettingsError(
            f"Can't read the configuration file {path}: {error}"
        ) from error
    return dict(parser["job"])


def _read_environment(environment: Mapping[str, str]) -> dict[str, str]:
    return {
        name.removeprefix(ENVIRONMENT_PREFIX).lower().replace("_", "."): value
        for name, value in environment.items()
        if name.startswith(ENVIRONMENT_PREFIX)
    }

"""Tests for settings, the command-line interface and the Kafka adapters."""

import logging
import signal
import subprocess
import sys
import threading
import time
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamReader

from hoptrail.__main__ import main
from hoptrail.jobs.enrichment import get_aggregated_table
from hoptrail.jobs.launch import JOBS, build_service, run_job
from hoptrail.model import LOG_SCHEMA, MESSAGE_SCHEMA, enforce_schema
from hoptrail.plans.catalog import QUERIES, parse_query_arguments, run_query
from hoptrail.plans.live import stream_enrich_send
from hoptrail.rules import DEFAULT_RULES, Rules
from hoptrail.settings import Settings, load_settings
from hoptrail.sinks.indexes import raw_index, search_index
from hoptrail.sinks.topic import to_kafka_rows
from hoptrail.sources import kafka
from hoptrail.sources.tables import table_path
from hoptrail.streaming.progress import ProgressLogger
from hoptrail.streaming.runtime import Pipeline, Stage
from tests.support import (
    StreamingFileSource,
    assert_rows_equal,
    timestamp_at,
    message,
    record,
    collect_sorted_rows,
    trace,
    write_tables,
)

REPO_ROOT = Path(__file__).parent.parent
COMMAND = [sys.executable, "-m", "hoptrail"]


def config(config_dir: Path, *lines: str) -> str:
    path = config_dir / "job.properties"
    path.write_text("\n".join(lines), encoding="utf-8")
    return str(path)


def wait_until(condition, seconds: float = 180) -> None:
    deadline = time.monotonic() + seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.5)


def test_config_file_overrides_defaults(tmp_path):
    config_path = config(
        tmp_path,
        "# A comment",
        "output.folder = /data/out",
        "topic.pattern = shop\\..*%",
        "ack.limit = 90 s",
        "lateness=2d",
        "trigger = once",
        "kafka.bootstrap.servers = broker:9092",
        "spark.sql.shuffle.partitions = 9",
    )
    settings = load_settings(config_path)
    expected_rules = Rules(
        topic_pattern="shop\\..*%",
        ack_limit=timedelta(seconds=90),
        lateness=timedelta(days=2),
    )
    assert settings.rules == expected_rules
    assert (settings.job, settings.output_folder, settings.trigger) == (
        "enrich",
        "/data/out",
        None,
    )
    assert settings.options_for("kafka") == {"kafka.bootstrap.servers": "broker:9092"}
    assert load_settings(config(tmp_path)) == Settings()


def test_environment_overrides_config_file(tmp_path):
    environment = {
        "HOPTRAIL_ACK_LIMIT": "3m",
        "HOPTRAIL_KAFKA_BOOTSTRAP_SERVERS": "other:9092",
        "HOME": "/home",
    }
    settings = load_settings(
        config(tmp_path, "ack.limit = 1m", "header = flow"), environment
    )
    assert settings.rules == Rules(header="flow", ack_limit=timedelta(minutes=3))
    assert settings.options == {"kafka.bootstrap.servers": "other:9092"}


@pytest.mark.parametrize(
    "example",
    sorted((REPO_ROOT / "examples").glob("*.properties")),
    ids=lambda path: path.name,
)
def test_example_configs_load(example):
    settings = load_settings(str(example))
    assert settings.output_folder
    assert settings.job in JOBS or parse_query_arguments(settings)


@pytest.mark.parametrize(
    "lines",
    [
        [],
        ["no equals sign"],
        ["output.folder = x", "ack.limt = 2m"],
        ["output.folder = x", "ack.limit = soon"],
        ["output.folder = x", "job = nap"],
        ["output.folder = x", "job = backfill"],
        ["output.folder = x", "job = trace_count"],
        [
            "output.folder = x",
            "job = trace_count",
            "tables.folder = y",
            "query.size = 3",
        ],
        [
            "output.folder = x",
            "job = search_one_field",
            "tables.folder = y",
            "query.size = few",
        ],
    ],
)
def test_invalid_settings_exit_with_1(tmp_path, lines):
    assert main([config(tmp_path, *lines)]) == 1


def test_missing_or_unreadable_file_exits_with_1(tmp_path):
    assert main([]) == 1
    assert main([str(tmp_path)]) == 1
    assert (
        subprocess.run(
            [*COMMAND, str(tmp_path / "absent")], cwd=REPO_ROOT, capture_output=True
        ).returncode
        == 1
    )


def test_lists_all_jobs_and_queries_with_descriptions(capsys):
    assert main(["--list"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == [*JOBS, *QUERIES]
    assert all(description.endswith(".") for description in descriptions.values())


def test_query_arguments_are_parsed_to_typed_values(tmp_path):
    lines = [
        "job = traffic_forecast",
        "tables.folder = in",
        "output.folder = out",
        "query.cutoff = 2025-03-01",
    ]
    assert parse_query_arguments(load_settings(config(tmp_path, *lines))) == {
        "tables": "in",
        "cutoff": date(2025, 3, 1),
    }


def test_query_uses_rules_from_config_file(spark, tmp_path):
    messages = [
        message(0, correlation_id="usual"),
        message(1, headers=[{"key": "x-flow", "value": b"own"}]),
    ]
    tables_dir = write_tables(tmp_path / "tables", {"messages": messages})
    folder_props = [f"tables.folder = {tables_dir}", f"output.folder = {tmp_path}"]
    settings = load_settings(
        config(tmp_path, "job = message_correlation", "header = x-flow", *folder_props)
    )
    run_query(spark, settings, parse_query_arguments(settings))
    output_df = spark.read.parquet(f"{tmp_path}/message_correlation/result/snapshot_*")
    assert collect_sorted_rows(output_df, "record_offset", "correlation_id") == [
        (1, "own")
    ]


def test_service_runs_until_sigterm(spark, tmp_path):
    source = StreamingFileSource(tmp_path / "inbox")
    output_dir = tmp_path / "output"
    source_props = [
        f"traces.source = {source.path('trace_log')}",
        f"messages.source = {source.path('messages')}",
    ]
    spark_props = [
        "spark.master = local[4]",
        f"spark.checkpoint.dir = {tmp_path}/shared",
    ]
    config_path = config(
        tmp_path,
        "job = deploy",
        "trigger = 500ms",
        f"output.folder = {output_dir}",
        *source_props,
        *spark_props,
    )
    source.deliver("trace_log", [record(trace(1, "CONSUME", 5))])

    def read_consume_latencies():
        return collect_sorted_rows(
            search_index(spark, str(output_dir))
            .read()
            .filter("trace_type = 'CONSUME'"),
            "duration_ms",
        )

    with subprocess.Popen(
        [*COMMAND, config_path], cwd=REPO_ROOT, stderr=subprocess.DEVNULL
    ) as service:
        try:
            wait_until(lambda: read_consume_latencies() == [(None,)])
            source.deliver("trace_log", [record(trace(2, "SEND", correlation_id="a"))])
            source.deliver("messages", [message(0, 1, "a")])
            wait_until(lambda: read_consume_latencies() == [(5000,)])
        finally:
            service.send_signal(signal.SIGTERM)
        assert service.wait(120) == 0
    assert raw_index(spark, str(output_dir)).read().count() == 2


def test_stage_failure_stops_all_streams(spark, tmp_path):
    def fail_batch(batch_df, batch_id):
        raise ValueError("made up for the test")

    rate_df = spark.readStream.format("rate").load()
    stages = [
        Stage("steady", rate_df, lambda batch_df, batch_id: None),
        Stage("failing", rate_df, fail_batch),
    ]
    with pytest.raises(Exception, match="made up for the test"):
        Pipeline(str(tmp_path), stages, lambda: rate_df).serve(
            threading.Event(), timedelta(seconds=1)
        )
    assert spark.streams.active == []


def test_logs_rows_dropped_by_watermark(spark, tmp_path, caplog):
    source = StreamingFileSource(tmp_path / "inbox")
    listener = ProgressLogger()
    spark.streams.addListener(listener)
    try:
        with caplog.at_level(logging.INFO, "hoptrail"):
            for message_row in (message(1, 7200, "a"), message(0, 0, "b")):
                source.deliver("messages", [message_row])
                stream_enrich_send(
                    spark,
                    source.folder,
                    Rules(lateness=timedelta(hours=1)),
                    str(tmp_path / "job"),
                )
            wait_until(
                lambda: "dropped 1 rows that came later than allowed" in caplog.text,
                seconds=20,
            )
    finally:
        spark.streams.removeListener(listener)
    assert "batch 0: 1 rows" in caplog.text


def test_converts_kafka_rows_to_trace_log_and_messages(spark):
    schema = (
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int,"
        " headers array<struct<key:string,value:binary>>"
    )
    rows = [
        (None, b"{}", "t", partition, offset, timestamp_at(0), 0, None)
        for partition, offset in [(1, 5), (0, 6), (1, 6)]
    ]
    kafka_df = spark.createDataFrame(rows, schema)
    log_rows = enforce_schema(kafka.to_trace_log(kafka_df), LOG_SCHEMA, "log").collect()
    assert (
        log_rows[0].seq < log_rows[1].seq < log_rows[2].seq
        and log_rows[0].record_value == "{}"
    )
    messages_df = enforce_schema(
        kafka.to_messages(kafka_df), MESSAGE_SCHEMA, "messages"
    )
    assert collect_sorted_rows(messages_df, "partition_no", "record_offset") == [
        (0, 6),
        (1, 5),
        (1, 6),
    ]
    assert kafka.get_subscription_options(DEFAULT_RULES) == {
        "subscribePattern": "[a-zA-Z0-9].*"
    }
    assert kafka.get_subscription_options(Rules(topic="orders")) == {
        "subscribe": "orders"
    }


def test_source_options_are_passed_to_readers(spark, tmp_path, monkeypatch):
    lines = [
        "source.option.failOnDataLoss = false",
        "traces.option.startingOffsets = latest",
        "records.per.batch = 9",
    ]
    settings = load_settings(
        config(
            tmp_path, "job = archive", "messages.option.maxBytesPerTrigger = 1g", *lines
        )
    )
    assert settings.reader_options("messages", "/landing") == {
        "failOnDataLoss": "false",
        "maxBytesPerTrigger": "1g",
    }

    def raise_with_options(reader, **options):
        raise LookupError(options)

    monkeypatch.setattr(DataStreamReader, "options", raise_with_options)
    with pytest.raises(LookupError) as exc_info:
        build_service(spark, settings)
    expected_options = {
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "9",
    }
    assert exc_info.value.args == ({**expected_options, "subscribe": "_tracing"},)


@pytest.fixture(scope="module")
def deployed(spark, awkward, tmp_path_factory) -> str:
    """Run the deploy job from a config file and return its output directory."""
    output_dir = tmp_path_factory.mktemp("deployed")
    traces_path, messages_path = (
        table_path(awkward, name) for name in ("trace_log", "messages")
    )
    source_props = [
        f"traces.source = {traces_path}",
        f"messages.source = {messages_path}",
    ]
    config_path = config(
        output_dir,
        "job = deploy",
        "trigger = once",
        f"output.folder = {output_dir}",
        *source_props,
    )
    run_job(spark, load_settings(config_path), threading.Event())
    return str(output_dir)


def test_index_built_from_kafka_rows_matches_deployed_index(spark, deployed, tmp_path):
    location_cols = {
        "partition": pmod(F.hash("key"), 3),
        "offset": pmod(xxhash64("value"), 10**9),
    }
    kafka_df = to_kafka_rows(get_aggregated_table(spark, deployed).read()).withColumns(
        {**location_cols, "timestamp": lit(timestamp_at(0))}
    )
    kafka.to_aggregated_log(kafka_df).write.parquet(f"{tmp_path}/topic")
    settings = Settings(
        job="index",
        output_folder=str(tmp_path),
        aggregated_source=f"{tmp_path}/topic",
        trigger=None,
    )
    run_job(spark, settings, threading.Event())
    assert_rows_equal(
        search_index(spark, str(tmp_path)).read(),
        search_index(spark, deployed).read().toArrow(),
    )

"""Dates, headers and JSON. All damaged input here is made up for the tests."""

import json
from datetime import datetime

from hoptrail.functions.headers import last_header
from hoptrail.functions.time import parse_instant
from hoptrail.functions.trace_json import decode
from hoptrail.model import DOCUMENT_FIELDS
from hoptrail.sinks.routing import Route, route
from hoptrail.sinks.topic import read_versions, with_record_key_value
from hoptrail.sources.tables import read_table
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    create_df,
    message,
    record,
    collect_sorted_rows,
    trace,
)


def log(spark, values):
    records = [
        {"seq": seq, "record_ts": timestamp_at(0), "record_value": value}
        for seq, value in enumerate(values)
    ]
    return create_df(spark, "trace_log", records)


def test_parse_instant_accepts_only_valid_utc_timestamps(spark):
    valid = {
        "2025-03-09T02:30:00Z": datetime(2025, 3, 9, 2, 30),
        "2024-02-29T23:59:59.1Z": datetime(2024, 2, 29, 23, 59, 59, 100000),
        "1969-12-31T23:59:59.999999999Z": datetime(1969, 12, 31, 23, 59, 59, 999999),
        "0001-01-01T00:00:00Z": datetime(1, 1, 1),
        "1582-10-10T00:00:00Z": datetime(1582, 10, 10),
        "9999-12-31T23:59:59Z": datetime(9999, 12, 31, 23, 59, 59),
    }
    suffixes = ["", "z", ".Z", ".1234567890Z", "+00:00", "Z\n"]
    times = ["24:00:00Z", "23:59:60Z", *(f"00:00:00{suffix}" for suffix in suffixes)]
    years = ["0000", " 2025", "25", "２０２５", "+2025"]
    days = [
        "2025-02-29",
        "2025-13-01",
        "2025-00-10",
        *(f"{year}-01-01" for year in years),
    ]
    invalid = [
        "",
        *(f"2025-01-01T{time}" for time in times),
        *(f"{day}T00:00:00Z" for day in days),
    ]
    input_df = spark.createDataFrame(
        [(text,) for text in [*valid, *invalid]], "text string"
    )
    parsed_df = input_df.select("text", parse_instant("text").alias("instant"))
    assert dict(collect_sorted_rows(parsed_df)) == valid | dict.fromkeys(invalid)


def test_last_header(spark):
    def make_header(value, key="id"):
        return {"key": key, "value": value}

    invalid_utf8 = b"a\xff\xe2\x82b\xed\xa0\x80"
    cases = [
        (
            [
                make_header(b"one"),
                None,
                make_header(b"two"),
                make_header(b"x", None),
                make_header(b"x", "ID"),
            ],
            "two",
        ),
        ([make_header(b"one"), make_header(None)], None),
        ([make_header(b"")], ""),
        ([make_header(invalid_utf8)], invalid_utf8.decode(errors="replace")),
        ([], None),
        (None, None),
    ]
    messages = [
        message(offset, headers=headers) for offset, (headers, _) in enumerate(cases)
    ]
    result_df = create_df(spark, "messages", messages).select(
        "record_offset", last_header("id").alias("id")
    )
    assert [text for _, text in collect_sorted_rows(result_df)] == [
        text for _, text in cases
    ]


def test_decodes_valid_records(spark):
    cases = {
        "{}": (None, None),
        ' {\n"offset" : -9223372036854775808,\t"id":"\\u00e4 "}\r\n': ("ä ", -(2**63)),
        '{"id":null,"offset":null}': (None, None),
        '{"ID":1,"Offset":"x","agent":{"id":5,"offset":[]}}': (None, None),
        '{"id":"7","corrupt":"x","objects":1}': ("7", None),
        '{"id":"","partition":2147483647}': ("", None),
    }
    result = collect_sorted_rows(
        decode(log(spark, cases)), "seq", "decoded", "trace_id", "record_offset"
    )
    assert [row[1:] for row in result] == [(True, *fields) for fields in cases.values()]


def test_undecodable_records_have_null_fields(spark):
    invalid_fields = [
        '"type":1',
        '"topic":true',
        '"date":{}',
        '"groupId":["g"]',
        '"offset":"1"',
        '"offset":""',
        '"offset":1.0',
        '"offset":1e2',
        '"offset":01',
        '"offset":9223372036854775808',
        '"partition":2147483648',
        '"durationMs":false',
        '"other":NaN',
        "'topic':'t'",
        "",
    ]
    non_objects = [None, "", " ", "null", "7", '"x"', "[]"]
    invalid_documents = [
        *non_objects,
        '[{"id":"a"}]',
        '{"id":"a"',
        '{"id":"a"} x',
        '{"id":"a"}{}',
    ]
    json_injections = [
        '{"id":"a"},{"id":"b"}',
        '{"id":"a"}]}',
        '{"id":"a"}],"x":[1',
        '{"id":"a"},{"offset":1}]}',
    ]
    values = [
        *(f'{{"id":"a",{field}}}' for field in invalid_fields),
        *invalid_documents,
        *json_injections,
    ]
    assert collect_sorted_rows(decode(log(spark, values)), "decoded", "trace_id") == [
        (False, None)
    ] * len(values)


def test_encodes_compact_json_with_minimal_escaping(spark):
    document = trace(
        1,
        "COMMIT",
        group_id='é😀/"\\\b\x1b\x7f',
        client_id=None,
        trace_date=None,
        duration_ms=-3,
    )
    ((key, value),) = collect_sorted_rows(
        with_record_key_value(create_df(spark, "trace_index", [document])),
        "record_key",
        "record_value",
    )
    group_json = '"groupId":"é😀/\\"\\\\\\b\\u001B\x7f"'
    position_json = '"topic":"orders","partition":0,"offset":0,'
    assert key == "{" + position_json + group_json + "}"
    assert (
        value
        == '{"id":"t1","type":"COMMIT",'
        + position_json
        + group_json
        + ',"durationMs":-3}'
    )
    assert json.loads(key)["groupId"] == document["group_id"]


def test_encode_decode_round_trip(spark, awkward):
    documents_df = read_table(spark, awkward, "trace_index")
    assert_rows_equal(
        decode(with_record_key_value(documents_df).select("record_value")).select(
            *DOCUMENT_FIELDS
        ),
        documents_df.toArrow(),
    )


def test_read_versions_logs_skipped_records(spark, caplog):
    assert read_versions(log(spark, ["oops", '{"id":"a"}', None])).count() == 1
    assert "Skipped 2 undecodable records between seq 0 and 2" in caplog.text


def test_route_renames_topic_only_on_full_regex_match(spark):
    records_df = create_df(spark, "trace_log", [record(trace(5, "ACK"))])
    cases = {
        Route("_Eu.Tracing", "raw-$1", r"_(\w+)\..*"): "raw-eu",
        Route("_Eu.Tracing", "raw", "_Eu"): "_eu.tracing",
    }
    for rule, expected_index in cases.items():
        assert collect_sorted_rows(
            route(records_df, rule), "index_name", "document_id"
        ) == [(expected_index, "_Eu.Tracing+5")]

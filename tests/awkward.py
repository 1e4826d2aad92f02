"""Small random tables in which the hard cases are common. All of it is made up for the tests.

Values come from tiny domains, so ties, repeats and rows exactly on a time limit abound. One place, one
correlation id and one client each hold about a third of the rows, and any nullable field may be null.
"""

import random
from datetime import datetime, timedelta, timezone

from tests.support import BASE_TIMESTAMP, format_iso_timestamp, record

TOPICS = ["orders", "orders", "orders", "Orders", "2fa", "_internal", "ünter"]
GROUPS = ["billing", "billing", "billing", "Billing", "billing ", "監査", None]
CLIENTS = ["busy", "busy", "busy", "a", "b", "c", 'q"\\\t\x1b', "😀"]
IDS = ["", "Ä", "ä", "￮", "𝒜", *(f"id-{number}" for number in range(40))]
BAD_DATES = [
    None,
    "",
    "2025-02-30T00:00:00Z",
    "2025-03-08 12:00:00",
    "2025-03-08T24:00:00Z",
    "0000-01-01T00:00:00Z",
]
# Deliberately corrupted records.
BAD_VALUES = [
    None,
    "",
    "null",
    "[]",
    "oops",
    '{"id":"x"',
    '{"id":7}',
    '{"id":"x","offset":"7"}',
    '{"partition":2147483648}',
]
EDGE_CASE_HEADERS = [
    None,
    {"key": None, "value": b"x"},
    {"key": "Correlation_Id", "value": b"x"},
    {"key": "correlation_id", "value": b"\xff"},
]
PAYLOADS = [None, b"", b"a", b"\x00\xff"]
INDEX_START = datetime(2025, 2, 8, 23, tzinfo=timezone.utc)


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def time(
        self, start: datetime = BASE_TIMESTAMP, days: tuple[int, ...] = (0, 0, 0, 1)
    ) -> datetime:
        minutes = self.random.randrange(16) + self.pick(
            [0, 0, 0, 0, 0, 30, 45, 60, 120]
        )
        return start + timedelta(
            days=self.pick(days),
            minutes=minutes,
            milliseconds=self.pick([0, 0, 0, 1, -1]),
        )

    def place(self) -> dict:
        offset = self.random.randrange(-1, 70) + self.pick([0] * 9 + [2**40])
        return {
            "topic": self.pick(TOPICS),
            "partition_no": self.pick([0, 0, 0, 1]),
            "record_offset": offset,
        }

    def correlation_id(self) -> str:
        return "hot" if self.chance(0.3) else self.pick(IDS)

    def date_text(self, timestamp: datetime) -> str | None:
        return (
            self.pick(BAD_DATES)
            if self.chance(0.03)
            else format_iso_timestamp(timestamp).replace("Z", self.pick(["Z", "987Z"]))
        )

    def trace(self, seq: int, record_ts: datetime) -> dict:
        trace_type = self.pick(
            ["SEND", "ACK", "CONSUME", "CONSUME", "COMMIT"] * 8 + ["send", "ACK "]
        )
        trace_ts = record_ts + timedelta(
            microseconds=self.pick([0, 0, 0, 999, -999, 1500, -1500, 7_000_000])
        )
        needs_correlation_id = trace_type in ("SEND", "CONSUME")
        row = {
            "trace_id": (
                f"t{seq}"
                if self.chance(0.85)
                else self.pick(["reused", f"t{seq - 30}", f"t{seq - 1200}"])
            ),
            "trace_type": trace_type,
            **(
                {"topic": "orders", "partition_no": 0, "record_offset": 5}
                if self.chance(0.3)
                else self.place()
            ),
            "correlation_id": (
                self.correlation_id()
                if needs_correlation_id or self.chance(0.2)
                else None
            ),
            "client_id": self.pick(CLIENTS),
            "group_id": self.pick(GROUPS),
            "trace_date": self.date_text(trace_ts),
        }
        row = {
            name: None if self.chance(0.02) else value for name, value in row.items()
        }
        return {"seq": seq, "record_ts": record_ts, **row}

    def traces(self, count: int) -> list[dict]:
        # Mostly in timestamp order, like a live topic, but with many rows far out of order.
        timestamps = sorted(self.time() for _ in range(count))
        return [
            self.trace(3 * i, self.time(days=(0,)) if self.chance(0.2) else timestamp)
            for i, timestamp in enumerate(timestamps)
        ]

    def message(self, offset_key: dict) -> dict:
        id_header = {"key": "correlation_id", "value": self.correlation_id().encode()}
        null_id_header = {"key": "correlation_id", "value": None}
        headers = self.pick(
            [[id_header]] * 12
            + [
                [*EDGE_CASE_HEADERS, id_header],
                [id_header, *EDGE_CASE_HEADERS],
                [id_header, null_id_header],
                [],
                None,
            ]
        )
        return {
            **offset_key,
            "record_ts": self.time(),
            "record_key": self.pick(PAYLOADS),
            "record_value": self.pick(PAYLOADS),
            "headers": headers,
        }

    def messages(self, count: int) -> list[dict]:
        sampled_keys = [self.place() for _ in range(count)]
        unique_keys = {
            tuple(offset_key.values()): offset_key
            for offset_key in sampled_keys
            if offset_key["record_offset"] >= 0
        }
        rows = [self.message(offset_key) for offset_key in unique_keys.values()]
        hot_key = {"topic": "orders", "partition_no": 0, "record_offset": 5}
        rows = [row for row in rows if not hot_key.items() <= row.items()]
        headers = [{"key": "correlation_id", "value": b"id-1"}]
        rows.append(
            {
                **hot_key,
                "record_ts": BASE_TIMESTAMP + timedelta(minutes=8),
                "headers": headers,
            }
        )
        rows += self.random.sample(rows, len(rows) // 8)
        self.random.shuffle(rows)
        return rows

    def message_log(self, count: int, last_seq: int) -> list[dict]:
        """Generate messages interleaved with the traces. Two are future-dated to expire part of the join state."""
        rows = [*self.messages(count // 2), *self.messages(count // 2)]
        for relative_position, days in ((0.6, 2), (0.9, 3)):
            rows.insert(
                int(relative_position * len(rows)),
                {**self.message(self.place()), "record_ts": self.time(days=(days,))},
            )
        return [
            {**row, "seq": seq}
            for seq, row in zip(
                sorted(self.random.sample(range(last_seq), len(rows))), rows
            )
        ]

    def document(self, seq: int) -> dict:
        durations = [
            None,
            None,
            -1,
            0,
            0,
            1,
            2,
            999,
            5000,
            5001,
            60_000,
            60_001,
            120_000,
            180_000,
            86_400_000,
            2**40,
        ]
        row = self.trace(seq, self.time(INDEX_START, days=(0, 0, 0, 1, 2, 6, 15)))
        return {**row, "duration_ms": self.pick(durations)}

    def log(self, rows: list[dict]) -> list[dict]:
        return [
            record(row)
            | ({"record_value": self.pick(BAD_VALUES)} if self.chance(0.04) else {})
            for row in rows
        ]

    def request(self, request_id: int) -> dict:
        values_by_field = {
            "trace_id": ["t3", "reused"],
            "trace_type": ["ACK", "CONSUME", "send"],
            "topic": TOPICS,
            "correlation_id": ["hot", "", "id-1"],
            "client_id": CLIENTS,
            "group_id": GROUPS,
            "partition_no": ["0", "1", "01", "1.0"],
            "record_offset": ["5"],
            None: ["x", None],
        }
        field1 = self.pick(list(values_by_field))
        field2 = self.pick([None, None, *values_by_field])
        index_name = self.pick(
            ["trace", "trace", "rawtrace", "rawtrace", "Trace", None]
        )
        terms = {
            "field1": field1,
            "value1": self.pick(values_by_field[field1]),
            "field2": field2,
            "value2": self.pick(values_by_field[field2]),
        }
        common_request = {
            "index_name": "trace",
            "field1": "trace_type",
            "value1": "CONSUME",
        }
        return {
            "request_id": request_id,
            **(
                common_request
                if self.chance(0.3)
                else {"index_name": index_name, **terms}
            ),
        }


def generate_edge_case_tables(seed: int, size: int = 1200) -> dict[str, list[dict]]:
    generator = _EdgeCaseGenerator(seed)
    return {
        "traces": generator.traces(size),
        "messages": generator.messages(size // 2),
        "trace_log": generator.log(generator.traces(size)),
        "aggregated_log": generator.log(
            [generator.document(3 * i) for i in range(size)]
        ),
        "trace_index": [
            {**generator.document(i), "trace_id": f"t{2 * i}"} for i in range(size)
        ],
        "search_requests": [generator.request(i) for i in range(size // 4)],
        "message_log": generator.message_log(size // 3, last_seq=3 * size),
    }

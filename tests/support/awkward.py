"""Generate small synthetic test tables with ties, boundary values, duplicates and malformed text.

Values are drawn from small pools to force collisions. Keys are skewed: a third of the rows use the pool's first value.
"""

import json
import math
from datetime import date, datetime, timedelta, timezone
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tarnflow.schemas import TABLE_SCHEMAS

TOPICS = ["events-000", "events-001", "007", "ü/x y:%=+", ""]
IDS = [
    "hot",
    None,
    "",
    " ",
    "\u2003hot\t",
    "HOT",
    "007",
    "7",
    "\u200b",
    "é",
    "～",
    "\U0001f600",
]
IDS += [f"{number:08x}-0000-4000-8000-000000000000" for number in range(400)]
TYPES = [
    "purchase",
    *["click", "login", "logout"] * 4,
    " purchase\xa0",
    "Purchase",
    "",
    "other",
    "view",
]
USERS = [
    "user_7",
    None,
    "",
    " user_7",
    "user_1",
    "user_2",
    "user_3",
    "user_٣",
    "user_4\n",
    "～",
    "\U0001f600",
]
DEVICES = [
    "mobile",
    "desktop",
    "tablet",
    None,
    "",
    "\x1cmobile\x85",
    "a\r\nb",
    'say "hi" \\',
]
LOCATIONS = ["USA", "UK", "India", None, "", "usa", "São Paulo\u2028", "x" * 300]
AMOUNTS = [
    None,
    10.0,
    500.0,
    9.99,
    500.01,
    12.5,
    123.456,
    0.0,
    -3.0,
    1e12,
    math.nan,
    math.inf,
    -math.inf,
]
VALID_TIMESTAMPS = [
    "2025-12-27T10:00:00.123456",
    "2025-12-27",
    "2025-12-27 23:59",
    "2025-12-27T23:59Z",
    "2025-12-27T23:30-05:00",
    "2025-12-28T00:00:00.5+14:00",
    "2025-12-31T23:59:59.999999+00:00",
    "2026-01-03T00:00:00Z",
    "2026-01-02T23:59:00",
    "2024-02-29T12:00:00-00:30",
    "1970-01-01T00:00:30+01:00",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "soon",
    "1767000000",
    " 2025-12-27",
    "2025-12-27\n",
    "2025-02-29",
    "2025-13-01T00:00",
    "2025-12-27T24:00:00",
    "2025-12-27T10:00:60",
    "2025-12-27T10",
    "2025-12-27t10:00",
    "2025-12-27Z",
    "2025-12-27T10:00:00.1234567",
    "2025-12-27T10:00:00+0100",
    "20251227T101010",
]
JSON_AMOUNTS = ["null", "12.5", "120", "1e2", "-0.5", '"12.50"', '"-3"']
INVALID_JSON_AMOUNTS = ['""', '"n/a"', '"12,50"', '"NaN"', "true", "[1]"]
EXTRA_JSON_FIELDS = [
    '"event_id": 7',
    '"event_id": true',
    '"user_id": 8222',
    '"event_type": null',
    '"timestamp": 1767000000',
    '"timestamp": "2025-12-29"',
    '"Device": "legacy"',
    '"d\\u0065vice": "escaped"',
    '"a.b": {"x": [1, {"y": null}], "x": 2}',
    '"": []',
    '"tags": ["],", "nan"]',
]
NON_EVENTS = [
    "",
    " \t",
    "\u2003",
    "null",
    "12",
    "true",
    '"ping"',
    "[]",
    "{}",
    "NaN",
    '{"amount": NaN}',
    "1,2",
    "]",
]
LOG_MESSAGES = [
    *["save_failed", "send_failed", "metrics", "assigned"] * 3,
    *["save_ok", "send_ok", "revoked"] * 2,
    *[
        "save_dead_letter",
        "send_gave_up",
        "send_dead_letter",
        "poll_failed",
        "started",
        "Save_ok",
    ],
]
BASE_TIMESTAMPS = [
    datetime(*parts, tzinfo=timezone.utc)
    for parts in [
        (2026, 1, 3),
        (2025, 12, 27),
        (2025, 12, 27, 10),
        (2026, 1, 1, 14),
        (2026, 1, 2),
        (2026, 1, 6),
    ]
]
TIME_OFFSETS_S = [
    0,
    0,
    1e-6,
    -1e-6,
    1,
    30,
    30.000001,
    60,
    -60,
    300,
    600.000001,
    1800,
    3600,
    3600.000001,
    -86400,
]
RAW_DAYS = [
    "2025/12/27",
    "2025/12/28",
    "2025/11/30",
    "2026/01/01",
    "1970/01/01",
    "2025/02/30",
    "2025/1/5",
]
BATCHES = [f"b{number}" for number in range(25)]


def write_edge_case_tables(data_dir, seed=1):
    generator = _RowGenerator(seed)
    return _write(
        data_dir, {name: getattr(generator, name)() for name in TABLE_SCHEMAS}
    )


def write_empty_tables(data_dir):
    return _write(data_dir, dict.fromkeys(TABLE_SCHEMAS, []))


def _write(data_dir, tables):
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
        records = [dict(zip(schema.names, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def _build_object_key(zone, day, file_name):
    return "data/{}/events/year={}/month={}/day={}/{}".format(
        zone, *day.split("/"), file_name
    )


class _RowGenerator(Random):
    """Seeded row generator with one method per table, named after that table."""

    def __init__(self, seed):
        super().__init__(seed)
        names = [f"events_{batch}.jsonl" for batch in BATCHES]
        names += [
            "events.jsonl",
            "events_.jsonl",
            "é %20+.jsonl",
            "events_b1.jsonl.tmp",
            "x/events.jsonl",
            "A.JSONL",
        ]
        keys = {
            _build_object_key("raw", self.skewed(RAW_DAYS), self.choice(names))
            for _ in range(90)
        }
        self.keys = [
            _build_object_key("raw", RAW_DAYS[0], "events_big.jsonl"),
            "data/raw/events/loose.jsonl",
            *sorted(keys),
        ]

    def skewed(self, pool):
        return pool[0] if self.random() < 1 / 3 else self.choice(pool)

    def moment(self, base_times=BASE_TIMESTAMPS):
        return self.skewed(base_times) + timedelta(
            seconds=self.choice(TIME_OFFSETS_S) + self.choice(TIME_OFFSETS_S)
        )

    def event_id(self):
        return self.skewed(IDS[:12]) if self.random() < 0.08 else self.choice(IDS)

    def event_time(self):
        return (
            self.skewed(VALID_TIMESTAMPS)
            if self.random() < 0.8
            else self.choice(INVALID_TIMESTAMPS)
        )

    def position(self):
        base_offset = self.skewed([65_500, 0, 2**31 - 20])
        return (
            self.skewed(TOPICS),
            self.skewed([3, 0, 11]),
            base_offset + self.randrange(70),
        )

    def with_copies(self, rows):
        rows = (
            rows + self.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 3)
        )
        return self.sample(rows, len(rows))

    def event_json(self):
        fields = {
            "event_id": self.event_id(),
            "event_type": self.skewed(TYPES),
            "user_id": self.skewed(USERS),
            "timestamp": self.event_time(),
            "device": self.choice(DEVICES),
            "location": self.choice(LOCATIONS),
        }
        ensure_ascii = self.random() < 0.5
        members = [
            f'"{name}": {json.dumps(value, ensure_ascii=ensure_ascii)}'
            for name, value in fields.items()
        ]
        members.append(
            f'"amount": {self.choice(JSON_AMOUNTS * 4 + INVALID_JSON_AMOUNTS)}'
        )
        sampled_members = [member for member in members if self.random() < 0.97]
        return (
            "{"
            + ", ".join(
                sampled_members
                + self.choices(EXTRA_JSON_FIELDS, k=self.choice([0, 0, 0, 1, 2]))
            )
            + "}"
        )

    def damaged(self, text):
        variants = [
            text[:-9],
            text + " #end",
            text + text,
            f"{text},{text}",
            f"{text}]",
            text[:-1] + ",}",
            f"[{text}]",
        ]
        variants += [
            text.replace('"', "'"),
            f" \t{text} ",
            f"\ufeff{text}",
            f"\x0c{text}",
            *NON_EVENTS,
        ]
        return text if self.random() < 0.8 else self.choice(variants)

    def outbox_events(self):
        ids = sorted(self.sample(range(65_000, 66_500), 700))
        timestamps = sorted(self.moment() for _ in ids)
        return [
            (
                *(
                    outbox_id,
                    self.skewed(TOPICS),
                    queued_at,
                    self.event_id(),
                    self.skewed([*TYPES, None]),
                ),
                *(
                    self.skewed(USERS),
                    self.event_time(),
                    *map(self.choice, (DEVICES, LOCATIONS, AMOUNTS)),
                ),
            )
            for outbox_id, queued_at in zip(ids, timestamps)
        ]

    def topic_messages(self):
        rows = []
        keys = [None if user is None else user.encode() for user in USERS] + [
            b"\xff\x00",
            b"8222",
        ]
        for position in sorted({self.position() for _ in range(1500)}):
            value = self.damaged(self.event_json()).encode()
            edge_cases = [
                None,
                value.replace(b"_id", b"\xff"),
                value.replace(b', "', b',\r\n"'),
                b'"\xed\xa0\x80"',
            ]
            value = (
                value
                if self.random() < 0.85
                else self.choice([*edge_cases, rows[-1][-1] if rows else None])
            )
            rows.append((*position, self.moment(), self.skewed(keys), value))
        return self.with_copies(rows)

    def delivery_acks(self):
        return self.with_copies(
            [(*self.position(), self.event_id(), self.moment()) for _ in range(1500)]
        )

    def offset_commits(self):
        groups = ["raw-writer", "audit-reader", "audit-reader", "other"]
        rows = [
            (commit_id, self.skewed(groups), *self.position(), self.moment())
            for commit_id in range(160)
        ]
        single_commit_keys = [
            ("raw-writer", "no-messages", 0),
            ("audit-reader", TOPICS[0], 5),
            ("new", TOPICS[1], 0),
        ]
        return rows + [
            (900 + index, *key, 5, self.moment())
            for index, key in enumerate(single_commit_keys)
        ]

    def raw_lines(self):
        line_counts = [200, *(self.randrange(1, 6) for _ in self.keys[1:-4])]
        return [
            (key, line_no, self.damaged(self.event_json()))
            for key, line_count in zip(self.keys, line_counts)
            for line_no in range(1, line_count + 1)
        ]

    def raw_objects(self):
        return [
            (
                key,
                store,
                self.choice([4096] * 6 + [0, 4095]),
                self.choice(["a", "a", "b", None]),
                self.moment(),
            )
            for key in self.keys
            for store in ("local", "bucket", "tape")
            if self.random() < 0.8
        ]

    def processed_objects(self):
        files = [
            (day, "events.parquet")
            for day in ("2025/12/28", "2025/11/15", "2025/02/30")
        ]
        files += [
            ("2025/12/27", "events.parquet.tmp"),
            ("2025/11/30", "_SUCCESS"),
            ("2026/01/01", "eventsXparquet"),
        ]
        keys = [_build_object_key("processed", day, name) for day, name in files] + [
            "data/processed/events/events.parquet"
        ]
        return [(key, self.randrange(9000), BASE_TIMESTAMPS[0]) for key in keys]

    def lake_events(self):
        days = [
            date(2025, 12, 1),
            date(2025, 11, 27),
            date(2025, 11, 28),
            date(2025, 12, 4),
            date(2025, 12, 20),
        ]
        day_starts = [
            datetime(day.year, day.month, day.day, tzinfo=timezone.utc)
            for day in [*days, date(1970, 1, 1)]
        ]
        rows = [
            (
                *(self.event_id() or "", self.choice(TYPES), self.skewed(USERS)),
                self.moment(day_starts) if self.random() < 0.95 else None,
                *(
                    *map(self.skewed, (DEVICES, LOCATIONS)),
                    self.choice(AMOUNTS),
                    self.skewed(days),
                ),
            )
            for _ in range(900)
        ]
        return self.with_copies(
            rows + [(*row[:6], self.choice(AMOUNTS), row[7]) for row in rows[:60]]
        )

    def dead_letters(self):
        def make_events():
            elements = [self.event_json() for _ in range(self.randrange(6))]
            return (
                "["
                + ", ".join(
                    elements
                    + self.sample(["null", "1", '"x"', "[]", "{}"], self.randrange(3))
                )
                + "]"
            )

        def make_body():
            members = [
                f'"events": {self.choice([make_events(), make_events(), make_events(), "null", "{}", json.dumps("[]")])}',
                f'"failed_events": {make_events()}',
                f'"timestamp": {self.choice(["1767000000.25", "1767000000", json.dumps("12"), "true"])}',
                *(
                    f'"{name}": " {name}\\n"'
                    for name in (
                        "batch_id",
                        "error",
                        "original_topic",
                        "producer_topic",
                    )
                ),
            ]
            return self.damaged(
                "{"
                + ", ".join(member for member in members if self.random() < 0.7)
                + "}"
            )

        bodies = [make_body() for _ in range(60)] + [None, None]
        bodies += self.sample(bodies, 8)
        return [
            (letter_id, None, body, self.moment())
            for letter_id, body in zip(self.sample(range(99), 70), bodies)
        ]

    def service_logs(self):
        def make_details():
            return {
                "batch_id": self.choice(
                    [*BATCHES, *BATCHES, "big", "", None, *map(str, range(60))]
                ),
                "event_count": self.choice([None, 0, 3, 5, 8, 200]),
                "events_total": self.choice([None, 0, 3, 15, 1000, 123_456]),
                "topic": self.skewed([*TOPICS, None]),
                "partitions": self.choice([None, [], [0], [0, 0, None], [3, 0], [11]]),
                "error": self.choice(
                    [None, "", "refused\r\nby the store", "\nsecond line"]
                ),
            }

        processes = ["consumer-1", "consumer-2", "producer-1", ""]
        levels = ["INFO", "INFO", "WARNING", "ERROR", "error"]
        rows = [
            (
                log_id,
                self.skewed(processes),
                self.moment(),
                self.choice(levels),
                self.choice(LOG_MESSAGES),
                details,
            )
            for log_id in range(900)
            for details in [make_details() if self.random() < 0.95 else None]
        ]
        return self.with_copies(rows)

    def load_runs(self):
        return [
            (
                run_id,
                BASE_TIMESTAMPS[0],
                *map(
                    self.choice, ([10, 10, 1, 0, -1], [1, 5, 20], [0, 1, 2, 4], [1, 3])
                ),
            )
            for run_id in range(1, 16)
        ]

    def load_samples(self):
        run_ids = (
            [1] * 700 + [2] * 300 + [3, 4, 4, 5, 5, 5, 99, 99] + list(range(6, 13)) * 60
        )
        latencies = [None, 0.0, -2.5, 100.0, 100.0, math.nan, math.inf, 1e-9]
        return [
            (
                *(
                    sample_id,
                    run_id,
                    self.skewed(["consumer", "producer", "producer", "Producer"]),
                    self.randrange(3),
                ),
                *(self.skewed([0, None, *range(40)]), self.moment(BASE_TIMESTAMPS[:1])),
                (
                    self.choice(latencies)
                    if self.random() < 0.3
                    else self.lognormvariate(3, 1)
                ),
                (
                    self.choice(["timeout", ""])
                    if run_id == 6 or self.random() < 0.05
                    else None
                ),
            )
            for sample_id, run_id in enumerate(run_ids)
        ]

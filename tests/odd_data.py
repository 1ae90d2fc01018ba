"""Generate a small dataset with a high proportion of edge cases.

All data is synthetic, including the malformed JSON and the undecodable messages. Values are
sampled from small pools so that ties, duplicates and conflicts are common.
"""

import base64
import json
import random
from datetime import date, datetime, timedelta, timezone
from itertools import count, product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from taplake.schema import BRONZE_FIELDS, SILVER_NAMES
from taplake.sources.datasets import TABLES

NAN, INFINITY = float("nan"), float("inf")

SNAPSHOT_DAYS = [
    date(2025, 12, 16) + timedelta(days)
    for days in (0, 1, 2, 3, 6, 7, 11, 13, 14, 18, 19)
]
LANDED_DAYS = [
    date(2025, 12, 22),
    date(2025, 12, 25),
    date(2026, 1, 4),
    date(2026, 1, 5),
]
FEEDS = [-1, 0, 7]
STATUSES = ["completed"] * 5 + ["failed", "failed", "Completed"]

IDS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "é",
    "é",
    "￿",
    "🍺",
    "null",
    *[f"b{number}" for number in range(22)],
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "x",
    "X",
    'say "hi"\\',
    "two\nlines",
    "007",
    "é",
    "é",
    "🍺",
    "￿",
    "null",
]
NAMES = [
    None,
    "",
    " ",
    "ab",
    "aaa",
    "aaaa",
    "Ölm Ridge Brewing",
    "ölm ridge brewing",
    " OLM  Ridge Brewing ",
    "Olm Ridge Brewing",
    "Olm Ridge Brewing Co",
    "Olm Ridge Brewing🍺",
    "Olm Ridge Brewing\t",
    "Fenn Ales " * 40,
    "Fenn Ales " * 30 + "x",
]
POSITIONS = [
    (None, None),
    (1.0, None),
    (None, 1.0),
    (0.0, 0.0),
    (-0.0, 0.0),
    (0.0, 5.0),
    (999.0, 1.0),
    (NAN, 1.0),
    (1.0, -INFINITY),
    (90.0, 10.0),
    (90.0, -170.0),
    (89.999, 0.0),
    (10.0, 180.0),
    (10.0, -180.0),
    (10.0, -179.997),
    (10.0, 179.99),
    (-0.25, -0.25),
    (-0.251, -0.251),
    (45.0, 7.0),
    (45.004, 7.0),
    (45.008, 7.0),
    (45.0, 7.02),
    (1e-7, 1e-7),
]
SITES = [
    "HTTP://É.example",
    "http://É.example",
    "http://é.example",
    *[f"s{number}" for number in range(30)],
]
VALUE_POOLS = {
    "name": NAMES,
    "brewery_type": [
        None,
        "",
        "micro",
        "micro",
        "Micro",
        "micro ",
        "closed",
        "brewpub",
    ],
    "city": [None, "", "Olm", "Olm", "OLM"],
    "state": [
        None,
        "",
        "Caldrivane",
        "Caldrivane",
        "caldrivane",
        "￿",
        "🍺",
        *"BCDEFGH",
    ],
    "phone": [
        None,
        "",
        "none",
        "+1 (23)",
        "123",
        "٣",
        *[str(number) for number in range(900, 930)],
    ],
    "website_url": [None, "", "123", *SITES],
}

EDGE_CASE_FILES = [
    "",
    " \n\t",
    "[]",
    " [ ] ",
    "{}",
    '{"id": "lone", "state": "Caldrivane"}',
    '{"message": "down"}',
    "5",
    '"text"',
    "null",
    '[{"id": "cut"}, {"id": ',
    '[{"id": "tail"}] x',
    '[{"id": "bracket"}]]',
    '{"id": "one"}, {"id": "two"}',
    "<html>",
    '[{"id": "mixed"}, 5]',
    '[{"id": "hole"}, null]',
    '[[{"id": "nested"}]]',
    "[{'id': 'quotes'}]",
    '["{\\"id\\": 1}"]',
    "[{}]",
]
EDGE_CASE_FIELDS = [
    {"latitude": "1.5"},
    {"longitude": "NaN"},
    {"latitude": 30},
    {"longitude": [1]},
    {"latitude": True},
    {"phone": 999123},
    {"id": 7},
    {"postal_code": 1.5},
    {"ID": "upper"},
    {"hours": {"id": "inner"}},
    {"a.b": [], "": None},
    {"name": False},
]
EDGE_CASE_TOTALS = [
    '{"total": "3"}',
    '{"total": -1}',
    '{"total": 2.5}',
    '{"total": null}',
    '{"total":',
    '[{"total": 3}]',
    '{"total": 1} x',
    "{}",
    "",
    None,
    '{"meta": {"total": 4}}',
    '{"total": true}',
]
OVERSIZED_TOTALS = [
    {"http_status": 200, "reply_body": f'{{"total": {total}}}'}
    for total in (10**15 - 1, 10**30)
]
NEW_FIELDS = [
    {"verified": True, "tags": []},
    {"verified": False, "tags": ["b", "", "b", "🍺"]},
    {"verified": "true", "tags": "a"},
    {"verified": 1, "tags": ["a", 1]},
    {"verified": None, "tags": ["a", None]},
    {"verified": [True], "tags": [["a"]]},
    {"Verified": True, "TAGS": ["a"]},
    {"hours": {"verified": True}, "tags": {"a": "b"}},
    {"tags": '["a"]'},
]

EDGE_CASE_PAGES = [
    None,
    0,
    -1,
    1.5,
    True,
    "2",
    "002",
    " 2",
    "2\n",
    "٢",
    "",
    [1],
    2**31 - 1,
    2**31,
]
REQUESTS = [
    *[{"type": "all", "extract_page": page} for page in EDGE_CASE_PAGES],
    *[
        {"type": kind}
        for kind in (
            "all",
            "ALL",
            "all ",
            "by_type",
            "by_state",
            "by_city",
            None,
            7,
            ["all"],
        )
    ],
    *[{}, [1, 2], "all", {"type": "by_type", "extract_page": 1}, {"extract_page": 1}],
]
UNDECODABLE_PAYLOADS = [
    None,
    "",
    " ",
    "%%%",
    "//4Aew==",
    "e30",
    "e30=e30=",
    base64.b64encode(b'{"type": "all"} x').decode(),
]
DATES = [
    "2025-12-22",
    "2025-12-25",
    "2026-1-4",
    "2026-01-4",
    "2026-02-01",
    "2026-02-30",
    "2026-13-01",
    "2026-01-05 ",
    "2026-01-05\n",
    "26-01-05",
    "2026/01/05",
    "2026-01-05T00:00:00",
    "0000-01-01",
    "",
    None,
    20260105,
]


def midnight(day: date) -> datetime:
    return datetime(day.year, day.month, day.day, tzinfo=timezone.utc)


def encode(message: object) -> str:
    return base64.b64encode(json.dumps(message, ensure_ascii=False).encode()).decode()


def write_table(data_dir: Path, name: str, rows: list[dict]) -> None:
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLES[name])),
        data_dir / f"{name}.parquet",
    )


def write_dataset(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every dataset table as Parquet. Tables missing from `tables` are written empty."""
    for name in TABLES:
        write_table(data_dir, name, tables.get(name, []))
    return str(data_dir)


class EdgeCaseGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.ids = count(1)

    def tables(self) -> dict[str, list[dict]]:
        return {name: getattr(self, name)() for name in TABLES}

    def _id(self) -> int:
        """Return a unique id that may be negative and is uncorrelated with time."""
        return self.random.randrange(-1000, 1000) * 100_000 + next(self.ids)

    def _time(self, day: date) -> datetime:
        """Return a timestamp near midnight. Values are often equal or close; some are exactly 5 or 10 minutes apart."""
        seconds = self.random.choice(
            [0, 0, 1, 2, 9, 10, 11, 25, 300, 301, 600, 600, 601, 610, 900, 2000]
        )
        return midnight(day) + timedelta(
            seconds=seconds - 20, microseconds=self.random.choice([0, 0, 0, 1, 500_000])
        )

    def _repeated(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 4)
        return self.random.sample(rows, len(rows))

    def _record(self) -> dict:
        record = {
            name: self.random.choice(VALUE_POOLS.get(name, EDGE_CASE_TEXTS))
            for name in BRONZE_FIELDS
        }
        record["latitude"], record["longitude"] = self.random.choice(POSITIONS)
        return record | {"id": self.random.choice([None, *IDS])}

    def _file(self) -> str:
        if self.random.random() < 0.4:
            return self.random.choice(EDGE_CASE_FILES)
        records = []
        for _ in range(self.random.randrange(1, 9)):
            fields = [
                item
                for item in self._record().items()
                if item[1] == item[1] != -INFINITY
            ]
            records.append(
                dict(self.random.sample(fields, len(fields) - 1))
                | self.random.choice([{}, *EDGE_CASE_FIELDS])
            )
        return json.dumps(
            records,
            indent=self.random.choice([None, 2]),
            ensure_ascii=self.random.random() < 0.5,
        )

    def brewery_snapshots(self) -> list[dict]:
        rows = []

        def add_row(record: dict, day: date) -> None:
            loaded_at = midnight(day) + timedelta(hours=self.random.choice([1, 2, 70]))
            audit_fields = {
                "processing_date": loaded_at.date(),
                "processing_timestamp": loaded_at,
                "source_date": day,
            }
            rows.append(
                {SILVER_NAMES[name]: value for name, value in record.items()}
                | audit_fields
            )

        for brewery_id in [None, *IDS]:
            record = self._record()
            for day in SNAPSHOT_DAYS:
                if self.random.random() < 0.3:
                    name = self.random.choice(
                        ["name", "brewery_type", "state", "latitude", "phone"]
                    )
                    record = record | {name: self._record()[name]}
                if self.random.random() < 0.75:
                    add_row(record | {"id": brewery_id}, day)
        # Breweries whose id changes every snapshot. "twin" has two ids on one day, making the id mapping ambiguous.
        for brewery, day in product(("sole", "twin"), SNAPSHOT_DAYS):
            for i in range(2 if (brewery, day) == ("twin", SNAPSHOT_DAYS[4]) else 1):
                add_row(
                    self._record()
                    | {
                        "id": f"{self._id()}{i}",
                        "name": brewery,
                        "city": "Olm",
                        "phone": "555",
                    },
                    day,
                )
        return self.random.sample(rows, len(rows))

    def raw_listings(self) -> list[dict]:
        rows = []
        for feed, day, page in product(FEEDS, LANDED_DAYS, (1, 2)):
            for hours in self.random.sample([0, 1, 100], self.random.choice([1, 2])):
                for position in self.random.sample(range(1, 30), 7):
                    lineage = {
                        "feed_id": feed,
                        "source_date": day,
                        "page_number": page,
                        "page_position": position,
                    }
                    overrides = (
                        {"id": self.random.choice(IDS), "name": "sound"}
                        if day == LANDED_DAYS[1]
                        else {}
                    )
                    rows.append(
                        self._record()
                        | overrides
                        | lineage
                        | {"landed_at": midnight(day) + timedelta(hours=hours)}
                    )
        return self._repeated(rows)

    def bronze_files(self) -> list[dict]:
        pages = product(FEEDS, LANDED_DAYS[1:], range(-1, 5))
        texts = [*EDGE_CASE_FILES, *[self._file() for _ in range(60)]]
        files = [
            (*page, text)
            for page, text in zip(pages, self.random.sample(texts, len(texts)))
        ]
        files += [
            (1, LANDED_DAYS[1], page, text) for page, text in enumerate(EDGE_CASE_FILES)
        ]
        # Two dates whose files contain no records: one present in the snapshot history and one absent from it.
        files += [
            (0, SNAPSHOT_DAYS[2], 1, ""),
            (0, SNAPSHOT_DAYS[2], 2, "[]"),
            (0, date(2026, 1, 8), 1, ""),
        ]
        evolved_json = json.dumps(
            [fields | {"id": f"new{i}"} for i, fields in enumerate(NEW_FIELDS)]
        )
        return [
            {
                "feed_id": feed,
                "source_date": day,
                "page_number": page,
                "landed_at": self._time(day),
                "file_text": text,
            }
            for feed, day, page, text in files
        ] + [
            {
                "feed_id": 2,
                "source_date": day,
                "page_number": 1,
                "landed_at": midnight(day),
                "file_text": evolved_json,
            }
            for day in LANDED_DAYS[2:]
        ]

    def _reply(
        self, feed: int, day: date, replied_at: datetime, body: str | None
    ) -> dict:
        status = self.random.choice([200] * 6 + [None, 500])
        return {
            "reply_id": self._id(),
            "feed_id": feed,
            "source_date": day,
            "replied_at": replied_at,
            "http_status": status,
            "reply_body": body,
        }

    def meta_replies(self) -> list[dict]:
        totals = [json.dumps({"total": total}) for total in (0, 1, 200, 201, 400, 401)]
        return [
            self._reply(
                feed,
                day,
                midnight(day) - timedelta(seconds=self.random.choice([15, 19, 20])),
                body,
            )
            for feed, day in product(range(-1, 6), LANDED_DAYS)
            for body in self.random.choices(totals * 3 + EDGE_CASE_TOTALS, k=3)
        ] + [
            {
                "reply_id": 10**9 + feed,
                "feed_id": feed,
                "source_date": day,
                "replied_at": midnight(day),
            }
            | response
            for feed, day, response in zip(FEEDS, LANDED_DAYS, OVERSIZED_TOTALS)
        ]

    def page_replies(self) -> list[dict]:
        return [
            self._reply(
                feed,
                day,
                self._time(day),
                None if self.random.random() < 0.05 else self._file(),
            )
            | {"page_number": page}
            for feed, day, page in product(range(-1, 7), LANDED_DAYS, range(5))
            for _ in range(self.random.randrange(5))
        ]

    def extraction_jobs(self) -> list[dict]:
        return [
            {
                "job_id": self._id(),
                "feed_id": feed,
                "job_date": day,
                "total_pages": total_pages,
                "created_at": self._time(day),
            }
            for feed, day in product(
                [*FEEDS, 1, 2, 99], [*LANDED_DAYS, date(2026, 1, 6)]
            )
            for total_pages in self.random.choices(
                [-1, 0, 1, 1, 2, 2, 3, 3], k=self.random.randrange(4)
            )
        ]

    def page_events(self) -> list[dict]:
        rows = [
            {
                "event_id": self._id(),
                "feed_id": feed,
                "job_date": day,
                "page_number": page,
                "status": status,
                "event_time": self._time(day),
            }
            for feed, day, page in product(
                [*FEEDS, 1, 2, 98], [*LANDED_DAYS, date(2026, 1, 6)], range(5)
            )
            for status in self.random.choices(STATUSES, k=self.random.randrange(12))
        ]
        return self._repeated(rows)

    def extract_requests(self) -> list[dict]:
        payloads = [
            encode({"type": "all", "extract_page": page}) for page in range(1, 7)
        ] * 25
        payloads += [encode({"type": "all"})] * 45
        payloads += [
            *map(encode, REQUESTS),
            *UNDECODABLE_PAYLOADS,
            " \n".join(encode({"type": "all", "extract_page": 3})),
        ]
        return self._repeated(
            [
                self._message(payload) | {"feed_id": self.random.choice(FEEDS)}
                for payload in payloads
            ]
        )

    def load_triggers(self) -> list[dict]:
        payloads = [encode({"steps": None, "date": day}) for day in DATES] + [
            encode({}),
            encode([1]),
            *UNDECODABLE_PAYLOADS,
        ]
        return self._repeated([self._message(payload) for payload in payloads * 2])

    def api_answers(self) -> list[dict]:
        totals = [
            json.dumps({"total": total}) for total in (0, 1, 200, 201, 400, 401)
        ] * 6 + EDGE_CASE_TOTALS
        return [
            {
                "answer_id": self._id(),
                "feed_id": feed,
                "page_number": page,
                "valid_from": self._time(day),
                "http_status": self.random.choice([200] * 8 + [None, 500]),
                "reply_body": self._file() if page else self.random.choice(totals),
            }
            for feed, day, page in product(FEEDS, LANDED_DAYS, range(4))
            for _ in range(self.random.randrange(1, 7))
        ] + [
            {
                "answer_id": 10**9 + feed,
                "feed_id": feed,
                "page_number": 0,
                "valid_from": midnight(day),
            }
            | response
            for feed, day, response in zip(FEEDS, LANDED_DAYS, OVERSIZED_TOTALS)
        ]

    def _message(self, payload: str | None) -> dict:
        return {
            "message_id": self._id(),
            "published_at": self._time(self.random.choice(LANDED_DAYS)),
            "payload": payload,
        }

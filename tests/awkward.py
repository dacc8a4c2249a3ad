"""Small synthetic tables covering the edge cases that the schemas allow.

The data is skewed: one device, IP address, product and referrer each account for about a third of the rows.
Every nullable column contains nulls. Rows are duplicated and resent with changes, timestamps tie and fall
exactly on the jobs' boundary values, and strings differ only in case, whitespace or Unicode normalization.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from footfall.schemas import EVENT_FIELDS
from tests.support import write_tables

# The last two sort differently by code point than by UTF-16 code unit.
EDGE_CASE_STRINGS = [
    "",
    " ",
    "7",
    "07",
    " 7",
    "7 ",
    "x",
    "X",
    "é",
    "é",
    "it's",
    "a|b",
    "￮",
    "\U0001f48e",
]
PRODUCTS = ["103324", "0103324", *EDGE_CASE_STRINGS, *map(str, range(200, 230))]
STORES = ["1", *EDGE_CASE_STRINGS]
ADDRESSES = [
    "10.0.0.1",
    "",
    "unknown",
    "2001:db8::1",
    *(f"10.0.1.{n}" for n in range(20)),
]
DEVICES = ["hot", *EDGE_CASE_STRINGS, *(f"d{n}" for n in range(25))]
EMAILS = [
    "guest@post.example",
    " Guest@Post.Example ",
    " ",
    *(f"u{n}@post.example" for n in range(25)),
]
COLLECTIONS = [
    "product_view",
    "product_view",
    "cart_add",
    "cart_add",
    "checkout",
    "search",
    "Product_View",
    "",
]
URLS = [
    "https://www.shop.de/a",
    *(
        f"https://www.shop.{suffix}/{page}"
        for suffix in ("de", "fr", "co.uk")
        for page in "ab"
    ),
    *(
        "",
        "   ",
        "shop.de/a",
        "//cdn.shop.it/x",
        "http://[broken/",
        "http://[::1]:80/",
        "http://localhost",
    ),
    *(
        "HTTPS://WWW.SHOP.De",
        "https://me@www.shop.es:8443",
        " https://www.sh\top.se",
        "https://shop.it.",
    ),
    *(
        "https://www.awww.b.test?x",
        "http://192.0.2.44#top",
        "https://läden.prüfung",
        "https://search.example/",
    ),
]
AGENTS = [
    "Chrome/1 Windows",
    "iPhone",
    "Android Chrome/1 Mobile",
    "Android\nMobile",
    "Shelfbot/2",
    "chrome/1",
    "",
]
EDGE_CASE_TIMES = [
    *(
        "2025-3-7 9:5:1",
        "2025-03-17 \t 09:05:59",
        "2025-03-30 02:30:00",
        "2024-02-29 23:59:59",
        "1970-01-01 00:00:00",
    ),
    *(
        "2147-12-31 23:00:00",
        "2148-01-01 00:00:00",
        "1582-10-10 12:00:00",
        "0001-01-01 00:00:00",
    ),
    *(
        "0000-01-01 00:00:00",
        "2025-02-29 10:00:00",
        "2025-03-17 24:00:00",
        "2025-03-17 10:00:60",
    ),
    *(
        "2025-03-17T10:00:00",
        "2025-03-17 10:00:00\n",
        " 2025-03-17 10:00:00",
        "2025-03-17 10:00:00.5",
    ),
    *("2025-03-17", "", "２025-03-17 10:00:00"),
]
OPTIONS = [
    [],
    [{}],
    [None],
    [{"metal": "rose"}] * 2,
    [{"metal": "Rose", "size": ""}, None],
    [{"size": None, "": "x"}],
]

# Deliberately malformed or unusual payloads.
EDGE_CASE_PAYLOADS = [
    *(
        None,
        b"",
        b" ",
        b"null",
        b"7",
        b"timed out",
        b"\x1f\x8b\xff",
        b"{}",
        b'[{"id":"a"}]',
        b'{"id":"cut',
    ),
    *(
        b'{"id":"a"} more',
        b'{"id":"a"},{"id":"b"}',
        b"{'id':'a'}",
        b'{"id":"\xff"}',
        b'{"ID":"a"}',
    ),
    *(
        b'{"id":"a","id":null}',
        b'{"id":"draft","id":5}',
        b'{"debug":{"id":"inner","id":1}}',
    ),
    b'{\n "id": "lines", "product_id": {"sku": 7}, "store_id": 12.50, "ip": false\n}',
    b'{"id":"typed","time_stamp":"1","show_recommendation":"true","option":{"k":"v"},"a\\"b":[]}',
    b'{"id":"twice","time_stamp":1,"time_stamp":1.5,"option":[],"option":[1],"product_id":"200"}',
]

RULES = [
    (30, "browser", "Chrome/", "Chrome"),
    (10, "browser", "bot/|spider", "Bot"),
    (20, "browser", "Chrome/.*Mobile", "Chrome Mobile"),
    (40, "os", "iPhone|iPad", "iOS"),
    (50, "os", "Windows", "Windows"),
    (60, "device_type", "iPhone|Android.*Mobile", "Mobile"),
    (70, "device_type", "Android", "Tablet"),
    (5, "vendor", "Chrome", "not a facet"),
]

_DST_START_SECONDS = 1_743_296_400


class _RowGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def pick(self, values: list, null_rate: float = 0.07) -> object:
        """Sample a nullable, skewed value: a third of non-null draws take the first value, the rest are uniform."""
        draw = self.random.random()
        if draw < null_rate:
            return None
        return values[0] if self.random.random() < 1 / 3 else self.random.choice(values)

    def seconds(self) -> int | None:
        if self.random.random() < 0.08:
            return self.random.choice(
                [None, -1, 0, 1, 4_102_444_799, 4_102_444_800, 1_743_296_400_000]
            )
        weeks = self.pick([0, 1, 2], 0)
        half_hours = self.pick([0, 1, 2, 4, 5, 8], 0)
        return (
            _DST_START_SECONDS
            + 604_800 * weeks
            + 1800 * half_hours
            + self.random.choice([-59, -1, 0, 0, 0, 1, 59])
        )

    def event(self, index: int) -> dict:
        valid_time = f"2025-03-{self.random.randint(8, 19):02} {self.random.randint(0, 3):02}:30:00"
        return {
            "id": (
                f"e{index}"
                if self.random.random() < 0.9
                else self.pick(["e1", "E1", "e1 ", "", "f1", "f2"], 0.3)
            ),
            "time_stamp": self.seconds(),
            "ip": self.pick(ADDRESSES),
            "user_agent": self.pick(AGENTS),
            "resolution": self.pick(["390x844", ""]),
            "device_id": self.pick(DEVICES),
            "api_version": self.pick(["1.0", "2.0-beta"]),
            "store_id": self.pick(STORES),
            "local_time": (
                valid_time if self.random.random() < 0.8 else self.pick(EDGE_CASE_TIMES)
            ),
            "show_recommendation": self.pick([True, False]),
            "current_url": self.pick(URLS),
            "referrer_url": self.pick(URLS, 0.2),
            "email_address": self.pick(EMAILS, 0.93),
            "collection": self.pick(COLLECTIONS),
            "product_id": self.pick(PRODUCTS),
            "option": self.pick(OPTIONS),
        }

    def events(self, count: int) -> list[dict]:
        events = [self.event(index) for index in range(count)]
        for event in self.random.sample(events, count // 8):
            changed_fields = self.random.sample(
                list(EVENT_FIELDS)[1:], self.random.randint(0, 3)
            )
            events.append(
                {**event, **{name: self.event(0)[name] for name in changed_fields}}
            )
        return events

    def positioned(self, rows: list[dict]) -> list[dict]:
        """Assign partitions, non-contiguous offsets and tied or out-of-order arrival times, then duplicate some rows."""
        offsets = {0: 65_500, 1: 2**33, 7: 0}
        messages = []
        for row in self.random.sample(rows, len(rows)):
            partition = self.pick(list(offsets), 0)
            offsets[partition] += self.random.choices([1, 2, 70_000], [60, 3, 1])[0]
            arrival_time = datetime(2025, 3, 22) + timedelta(
                days=self.random.randrange(20),
                seconds=self.random.choice([0, 7199.9, 7200, 7201, 9000]),
            )
            messages.append(
                {
                    **row,
                    "msg_partition": partition,
                    "msg_offset": offsets[partition],
                    "msg_time": arrival_time,
                }
            )
        return messages + self.random.choices(messages, k=len(messages) // 10)

    def keyed(self, key: str, members: list[dict]) -> list[dict]:
        surrogate_keys = self.random.sample(
            range(1, 3 * len(members)), len(members) - 1
        ) + [2**33]
        return [
            {key: value, **member} for value, member in zip(surrogate_keys, members)
        ]

    def fact(self, view_id: str | None, dimensions: dict[str, list[dict]]) -> dict:
        foreign_keys = {}
        for name, rows in dimensions.items():
            key = f"{name.removeprefix('dim_')}_key"
            foreign_keys[key] = self.pick([*(row[key] for row in rows), -5])
        day = self.pick(
            [datetime(2025, 3, day) for day in (30, 1, 2, 8, 9, 10, 11)]
            + [datetime(2150, 1, 1)]
        )
        load_day = self.random.randint(8, 11)
        microsecond = self.random.choice([0, 1, 120_000])
        return {
            "view_id": view_id,
            **foreign_keys,
            "event_ts": day
            and day + timedelta(hours=self.pick([2, 0, 13, 23], 0), minutes=30),
            "event_hour": self.pick([2, 0, 10, 13, 23, 24, -1]),
            "time_stamp": self.seconds(),
            "current_url": self.pick(URLS),
            "referrer_url": self.pick([*URLS, "https://long.example/" + "x" * 5000]),
            "ip_address": self.pick(ADDRESSES),
            "collection": self.pick(COLLECTIONS),
            "api_version": self.pick(["1.0"]),
            "ingested_at": datetime(
                2025, 3, self.pick([30, load_day], 0), 2, 30, 0, microsecond
            ),
        }


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    generator = _RowGenerator(seed)
    countries = ["DE", "FR", "FR:80", ""]
    referrers = ["shop.de", "", "shop.fr", "Shop.de", "a.test", "b.test", "c.test"]
    dimensions = {
        "dim_date": [
            dict(
                date_key=2025030000 + 100 * day + hour,
                year=generator.pick([2025]),
                month=3,
                day=day,
                hour=hour,
            )
            for day in (8, 9, 30)
            for hour in range(3)
        ]
        + [{"date_key": 2024010100, "year": 2024}],
        "dim_product": generator.keyed(
            "product_key",
            [{"product_id": value} for value in PRODUCTS[:-12:2] + ["unseen"]],
        ),
        "dim_store": generator.keyed(
            "store_key", [{"store_id": value} for value in STORES[:1] + STORES[3:]]
        ),
        "dim_location": generator.keyed(
            "location_key",
            [
                {
                    "ip_address": value,
                    "country_code": generator.pick(countries, 0.15),
                    "domain": generator.pick(["shop.de"]),
                }
                for value in ADDRESSES[1::2]
            ],
        ),
        "dim_device": generator.keyed(
            "device_key",
            [
                {"browser": browser, "os": os_name, "device_type": device_type}
                for browser in ("Chrome", "Other", "chrome", "Unknown")
                for os_name in ("Windows", "iOS", "Unknown")
                for device_type in ("Desktop", "Mobile")
            ],
        ),
        "dim_referrer": generator.keyed(
            "referrer_key", [{"referrer_domain": value} for value in referrers]
        ),
    }
    payloads = [
        json.dumps(event, ensure_ascii=generator.random.random() < 0.5).encode()
        for event in generator.events(400)
    ]
    stored_ids = ["F1", "f1 ", *(f"f{n}" for n in range(700))]
    staged_ids = [
        generator.pick(["s1", "", "f1", *(f"s{n}" for n in range(100))])
        for _ in range(150)
    ]
    return write_tables(
        folder,
        **dimensions,
        fact_product_view=[
            generator.fact(view_id, dimensions) for view_id in stored_ids
        ],
        staged_facts=generator.positioned(
            [generator.fact(view_id, dimensions) for view_id in staged_ids]
        ),
        view_events=generator.positioned(generator.events(800)),
        view_messages=generator.positioned(
            [{"value": value} for value in payloads + EDGE_CASE_PAYLOADS]
        ),
        agent_rules=[
            dict(zip(("rule_id", "facet", "regex", "label"), rule)) for rule in RULES
        ],
    )

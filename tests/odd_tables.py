"""Small input tables covering edge cases. All messages, names and corrupted values are synthetic test data.

Logs are skewed: one hot key accounts for a third of each. Timestamps span the Unix epoch and lie on a coarse grid
with up to a microsecond of jitter, so ties and exact boundary values (2 s, 60 s, 30 min, 24 h) are common.
"""

import json
import random
from datetime import datetime, timedelta, timezone
from functools import cache

FIRST_DAY = datetime(1969, 12, 27, tzinfo=timezone.utc)
USERS = [
    None,
    "",
    " ",
    "totalClicks",
    "error",
    "anonymous",
    "Bob",
    "bob",
    "é",
    "e\u0301",
    "\U0001f600",
    "\uffee",
]
STATIONS = [
    "",
    "North",
    "north",
    " Pad\t",
    'Q"uote',
    "\U0001f600",
    "\uffee",
    *(f"S{n}" for n in range(8)),
]
TEXTS = [
    None,
    "",
    " \t\x00",
    "\xa0",
    "hello  world",
    " Hello\r\nWORLD ",
    "straße ﬁn",
    "go go go",
    "a" * 100,
    "a" * 101,
    "ß" * 51,
    "\U0001f600" * 50,
    "\U0001f600" * 51,
    "b" * 200,
    "b" * 201,
    "spam " + "c" * 150,
    "my shack",
    "h a c k",
    "spam and hack",
    "hackspam hackspam",
    "xxxl!",
    "a.*b",
    "50%_off",
    "\x01in\x01side\x02",
]
NUMBERS = [
    "30",
    "30.0",
    "30.1",
    "20",
    "45",
    "46.5",
    "-90",
    "60",
    "60.1",
    "0",
    "100",
    "-999",
    "3.5e1",
    "32d",
    "0x1.1p5",
    " +031. ",
    "NaN",
    "Infinity",
    "-Infinity",
    "inf",
    "",
    "1_0",
    "0x2A",
]
TERMS = [None, " ", "world", " lo\two", "HELLO", "hello", ".*", "%_", "ß", "b" * 150]
CLICK_VALUES = ["click"] * 6 + [None, "", "other"]
BY_USER = [True, True, False, None]
COUNTS = [
    None,
    None,
    "0",
    "007",
    "",
    " 5",
    "5\n",
    "+5",
    "-1",
    "1.0",
    "٣",
    "1" * 18,
    "1" * 19,
]


@cache
def odd_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate edge-case rows in arrival order, keyed by table name."""
    rng = random.Random(seed)

    def random_timestamp() -> datetime:
        return FIRST_DAY + timedelta(
            days=rng.choice([0, 1, 2, 3, 4, 5, 7, 8, 15]),
            minutes=rng.choice([0, 0, 0, 30, 60, 91, 480, 960, 1439]),
            seconds=rng.choice([0, 0, 2, 59, 60]),
            microseconds=rng.choice([0, 0, 0, 1, -1]),
        )

    def random_user() -> str | None:
        return rng.choice(["guest", rng.choice(USERS), f"user-{rng.randrange(120)}"])

    def random_station() -> str:
        return rng.choice(["Mast", rng.choice(STATIONS), rng.choice(STATIONS)])

    def random_number(low: int, high: int) -> str:
        return (
            rng.choice(NUMBERS)
            if rng.random() < 0.12
            else f"{rng.uniform(low, high):.1f}"
        )

    def random_weather_line() -> str | None:
        if rng.random() < 0.05:
            return rng.choice(
                [None, "", " \t", ",,", "Mast", "Mast,31", "Mast,31,", "Lost,x,y"]
            )
        return (
            f"{random_station()},{random_number(15, 45)},{random_number(0, 100)}"
            + rng.choice([""] * 9 + [",,", "\r", ", ", ",1"])
        )

    def serialize_with_corruption(fields: dict) -> str | None:
        name = rng.choice(list(fields)[1:])
        corrupted = [
            {**fields, name: str(fields[name])},
            {**fields, name: None},
            {**fields, name: 3},
            {**fields, name: "warm"},
            {**fields, "station": None},
            {**fields, "extra": 1},
            {},
            None,
            [fields],
        ]
        text = json.dumps(fields)
        return (
            text
            if rng.random() < 0.7
            else rng.choice([None, "", " ", text[:-3], *map(json.dumps, corrupted)])
        )

    def random_reading() -> tuple:
        fields = {
            "station": random_station(),
            "temperature": rng.randint(25, 40),
            "humidity": rng.uniform(0, 100),
        }
        return fields["station"], serialize_with_corruption(fields)

    def random_average_update() -> tuple:
        count = rng.randrange(6)
        fields = {
            "station": rng.choice([random_station(), "Retired"]),
            "tempSum": 90.5 * count,
            "tempCount": count,
            "tempAverage": 90.5,
            "humiditySum": rng.choice([40.0 * count] * 9 + ["NaN"]),
            "humidityCount": count,
            "humidityAverage": 40.0,
        }
        return rng.choice(
            [fields["station"]] * 15 + [None, "Other"]
        ), serialize_with_corruption(fields)

    def make_log(size: int, make_record, extra_records: tuple = ()) -> list[tuple]:
        records = [(random_timestamp(), *make_record()) for _ in range(size)] + list(
            extra_records
        )
        records += rng.sample(records, size // 10)
        records.sort(key=lambda row: row[0] + timedelta(days=rng.choice([0] * 9 + [4])))
        return [
            ((i - size // 2) * 10**12 + rng.randrange(10**12), *row)
            for i, row in enumerate(records)
        ]

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.sample(rows, len(rows) // 10) + rows[:1] * 60

    def random_archive_record(offset: int) -> tuple:
        topic = rng.choice(["text-input", "weather-data", "clicks", "clicks", "Clicks"])
        value = {
            "text-input": rng.choice(TEXTS),
            "weather-data": random_weather_line(),
        }.get(topic, rng.choice(["click", "", None]))
        key, value = (
            text
            and text.encode()
            + rng.choice([b""] * 12 + [b"\xfe\xff", b"\xe2\x82", b"\xed\xa0\x80"])
            for text in (random_user(), value)
        )
        return (
            offset,
            topic,
            rng.choice([0, 0, 1, 2**40]),
            random_timestamp(),
            key,
            value,
        )

    burst = [
        (FIRST_DAY + timedelta(seconds=30 + 3 * n), "guest", "click") for n in range(90)
    ]
    borderline_burst = [
        (FIRST_DAY + timedelta(seconds=n * 60 / 19), "Bob", "click") for n in range(20)
    ]
    repeated_messages = [
        (FIRST_DAY + timedelta(hours=n), "guest", "Buy  now" + " " * n)
        for n in range(6)
    ]
    spam_chain = [
        (random_timestamp(), f"chain-{(n + 1) // 2}", f"spam {n // 2}")
        for n in range(40)
    ]
    return {
        "text_input": make_log(
            400,
            lambda: (random_user(), rng.choice(TEXTS)),
            (*repeated_messages, *spam_chain),
        ),
        "blocked_terms": list(enumerate(TERMS, -3)),
        "weather_lines": make_log(
            900, lambda: (rng.choice([None, "gateway"]), random_weather_line())
        ),
        "reading_json": make_log(200, random_reading),
        "average_updates": make_log(300, random_average_update),
        "click_log": make_log(
            900,
            lambda: (random_user(), rng.choice(CLICK_VALUES)),
            (*burst, *borderline_burst),
        ),
        "count_updates": make_log(
            500,
            lambda: (
                random_user(),
                rng.choice([rng.choice(COUNTS), *map(str, range(8, 12))]),
            ),
        ),
        "click_requests": with_duplicates(
            [
                (n, random_timestamp(), rng.choice([random_user()] * 5 + [" guest\t"]))
                for n in range(400)
            ]
        ),
        "count_lookups": with_duplicates(
            [
                (n, random_timestamp(), rng.choice(BY_USER), random_user())
                for n in range(200)
            ]
        ),
        "log_archive": with_duplicates(
            [random_archive_record(offset) for offset in range(-100, 700)]
        ),
        "commit_points": [
            (7, 0, None),
            (3, -(10**15), -(10**15)),
            (12, 2 * 10**14, -5),
            (9, None, 10**14),
        ],
    }

"""A small dataset covering every edge case allowed in the input tables.

All data is synthetic, including the deliberately corrupted markup, names and numbers.
"""

import math
import random
from datetime import date, datetime, timedelta
from urllib.parse import quote

from spindlecast.schemas import LEGACY_SIGNALS
from spindlecast.signals import SIGNALS

NAN, INF = math.nan, math.inf
# This wall-clock time does not exist in the test time zone because of daylight saving time.
DST_GAP_TIMESTAMP = datetime(2022, 3, 13, 2, 30, 5, 750000)

MACHINES = [
    ("m1", "Lathe", 1),
    ("m2", "Lathe", 1),
    ("M1", "lathe", 1),
    ("m3", "Lathe", 2**40),
    ("m4", None, 2**40),
    ("m5", "", 0),
    ("m6", ' Mill, bay "4" \\', 0),
    ("m7", "two\r\nlines\nand\rmore", 3),
    ("", "Фрезерный \\N", 3),
    ("#silent ", "null", 4),
]
# Covers every signal but the last, two tags with the same name and position, and names that clash with other columns.
TAGS = [
    (f"t{position}", name, position)
    for position, name in enumerate(SIGNALS[:-1], start=1)
] + [
    ("u7", "setup", 30),
    ("v7", "setup", 30),
    ("u2", "program_running", -1),
    ("case", "Setup", 31),
    ("key", "machine_id", 32),
    ("dot", "oil.temp `C`", 33),
    ("", "", 34),
]
_REPORTED_TAGS = [
    "t1",
    "t2",
    "u2",
    "t6",
    "t7",
    "u7",
    "v7",
    "t16",
    "t20",
    "case",
    "key",
    "dot",
    "",
]

MALFORMED_ITEMS = [
    "<item/>",
    '<item value="1"/>',
    '<item event_time="2022-02-30%2008%3A00%3A00.0" value="1"/>',
    '<item event_time="2022-02-01+08%3A00%3A00.0" value="1"/>',
    '<item event_time="2022-02-01%252008%3A00%3A00.0" value="1"/>',
    '<item event_time="2022-02-01%2008%3A00%3A00" value="1"/>',
    '<item event_time="2022-02-01%2008%3A00%3A00.1234567" value="1"/>',
    '<item event_time="2022-02-01%2024%3A00%3A00.0" value="1"/>',
    '<item event_time="2022-02-01%2023%3A59%3A60.0" value="1"/>',
    '<item event_time="2022-02-01%2008%3A00%3A00.0%0A" value="1"/>',
    '<item event_time="2022-02-01%2008%3G00%3A00.0" value="1"/>',
    '<item event_time="0000-02-01%2008%3A00%3A00.0" value="1"/>',
    *(
        f'<item event_time="2022-02-01%2008%3A00%3A00.0" {value}/>'
        for value in (
            "",
            'value=""',
            'value="1,5"',
            'value="NaN"',
            'value="1e999"',
            'value="1d"',
            'value="\t1"',
            'value="１"',
            "value=5 ",
            'raw-value="5"',
            """note="value='5'" """,
        )
    ),
]
ITEM_TEMPLATES = [
    '<item event_time="{time}" value="{value}"/>',
    "<ITEM Value = '{value}'\n\tEVENT_TIME\n=\n'{time}' >text</ITEM>",
    '<item raw_value="7" note="a > b" event_time="{time}" value=" {value}.e0 "/>',
    '<group><item event_time="{time}"value="{value}" value="1"></group>',
]
NON_ITEM_MARKUP = [
    '<items value="1">',
    '<item_info value="1"/>',
    "<item-x/>",
    "</item>",
    '<!-- <item value="1"/>\n -->',
]
INVALID_UTF8_NAMES = [
    b"\xff\xfeA",
    b"A\xe2\x82",
    b"\xed\xa0\x80",
    b"a\xef\xbf\xbd\xc0\xafb?",
    b"\xf6 \xe5",
    b"\xf4\x90\x80\x80",
]


def _random_timestamp(rng: random.Random) -> datetime:
    edge_cases = [
        DST_GAP_TIMESTAMP,
        datetime(2021, 1, 1),
        datetime(2020, 12, 31, 23, 59, 59, 999999),
    ]
    edge_cases += [datetime(2022, 12, 31, 23, 59, 59, 999999), datetime(2023, 1, 1)]
    if rng.random() < 0.15:
        return rng.choice(edge_cases)
    return datetime(2022, 12, 1, 8) + timedelta(
        days=rng.randrange(24), microseconds=rng.randrange(2_000_000)
    )


def _random_payload(rng: random.Random) -> str:
    def make_item() -> str:
        encoded_time = quote(_random_timestamp(rng).isoformat(" ", "microseconds"))
        return rng.choice(ITEM_TEMPLATES).format(
            time=encoded_time, value=rng.randrange(-2, 40) * 56250
        )

    parts = [
        rng.choice(
            [make_item(), make_item(), rng.choice(MALFORMED_ITEMS + NON_ITEM_MARKUP)]
        )
        for _ in range(rng.randrange(25))
    ]
    document = "<items>" + "".join(parts) + "</items>"
    return document[: rng.randrange(len(document))] if rng.random() < 0.25 else document


def responses(rng: random.Random) -> list[tuple]:
    rows = []
    for response_id in rng.sample(range(10_000), 400):
        key = rng.choice(
            [machine[0] for machine in MACHINES[:-1]] + ["unknown"]
        ), rng.choice(_REPORTED_TAGS + ["T1"])
        payload = rng.choice([_random_payload(rng)] * 5 + [None, ""])
        status = rng.choice([200] * 6 + [None, 399, 400, 503])
        rows.append(
            (
                response_id,
                *key,
                rng.randrange(7),
                datetime(2023, 1, 1, 3, 30),
                status,
                payload,
                None,
            )
        )
    return rows + rng.sample(rows, 40)


def readings(rng: random.Random) -> list[tuple]:
    rows = []
    for reading_id in rng.sample(range(-500, 100_000), 3000):
        machine_id = rng.choice(
            [machine[0] for machine in MACHINES[:-1]] + ["m1"] * 5 + ["unknown", None]
        )
        event_time = rng.choice([_random_timestamp(rng)] * 30 + [None])
        value = rng.choice(
            [rng.randrange(-2, 40) * 56250] * 20 + [0, 56250, 56250, None, 2**32]
        )
        received_at = datetime(2022, 12, 15) + timedelta(
            hours=rng.randrange(-300, 300) * rng.randrange(2)
        )
        rows.append(
            (
                reading_id,
                machine_id,
                rng.choice(_REPORTED_TAGS + ["T1", None]),
                event_time,
                value,
                received_at,
            )
        )
    return rows + rng.sample(rows, 200) + rows[:1] * 100


def signals_wide(rng: random.Random) -> list[dict]:
    def make_row(machine: str, plant: int, time: datetime, downtime_only: bool) -> dict:
        signals = {
            "setup": rng.randrange(1, 30) / 64,
            "cleaning": 0.25 if machine == "m3" else None,
        }
        if not downtime_only:
            signals["serial_production"] = rng.randrange(20, 40) / 64 - 0.25 * (
                time.weekday() > 4
            )
            signals["powered_on"] = (
                40 + rng.randrange(4) / 64
                if machine == "m7"
                else rng.randrange(1, 20) / 64
            )
            signals["warm_up"] = rng.choice(
                [None, NAN, INF, -INF, 0.0, 0.125, -1 / 64, 0.5]
            )
        signals |= {
            "repair": rng.choice([0.5] + [None] * 9),
            "clock_drift": rng.randrange(-9, 5) / 512,
        }
        dims = {
            "machine_id": machine,
            "machine_name": rng.choice(["A", None]),
            "plant_id": plant,
            "event_time": time,
        }
        return dims | signals | {"performance": 9.0}

    # (machine, plant, start day, number of days, downtime-only days). One machine appears in two plants.
    spans = [
        ("m1", 1, 0, 200, ()),
        ("m2", 1, 0, 200, ()),
        ("M1", 1, 190, 5, ()),
        ("m9", 1, 190, 5, ()),
    ]
    spans += [
        ("m3", 2**40, 0, 200, (0, 90, 91, 199)),
        ("m1", 0, 150, 30, (170,)),
        ("", 5, 100, 1, (100,)),
    ]
    rows = []
    for machine, plant, start_day, n_days, downtime_days in spans:
        for day in (
            day
            for day in range(start_day, start_day + n_days)
            if day in downtime_days or rng.random() < 0.9
        ):
            rows.append(
                make_row(
                    machine,
                    plant,
                    datetime(2022, 6, 10, 8) + timedelta(days=day),
                    day in downtime_days,
                )
            )
    # These rows yield only one complete day, which is not enough for training.
    rows += [
        make_row(
            "m7", 3, datetime(2022, 10, 1, 23, 59, 59) + timedelta(days=day), False
        )
        for day in range(61)
    ]
    return (
        rows
        + rng.sample(rows[:300], 30)
        + [make_row("m1", 1, DST_GAP_TIMESTAMP.replace(microsecond=0), False)]
    )


def legacy_sheets(rng: random.Random) -> list[tuple]:
    times = [
        "2020-07-01 08:00:00",
        " 2020-03-08 02:30:00 ",
        "2020-02-29",
        "2021-01-05 ",
    ] * 4
    times += [
        "2021-02-29",
        "2020-07-01T08:00:00",
        "2020-07-01 08:00",
        "2020-7-1",
        "2020-07-01\n",
        "Total",
        "",
        None,
    ]
    cells = ["0.5", " 1. ", "-.25", "+1E-2", "", " ", "NaN", " NaN", None] * 8
    cells += ["0,5", "nan", "1e999", "Infinity", "1f", "0x1p1", "1\n", ".", "٣"]
    names = INVALID_UTF8_NAMES + [None, b"", b"What?", " Фреза\n".encode()]
    return [
        (
            line,
            rng.randrange(3),
            rng.choice(times),
            rng.choice(names),
            *rng.choices(cells, k=len(LEGACY_SIGNALS)),
        )
        for line in range(300)
    ]


RUNS = [
    (1, datetime(2022, 10, 31, 23, 59, 59)),
    (2, datetime(2022, 11, 1)),
    (4, None),
    (5, datetime(2022, 11, 20, 4)),
    (6, datetime(2022, 11, 20, 4)),
    (7, datetime(2022, 11, 10, 4)),
    (8, datetime(2022, 11, 20, 11)),
    (9, datetime(2022, 11, 25)),
]


def _generate_forecast_rows(
    rng: random.Random, plant: int, start: date, n_days: int, repeats: int = 3
) -> list[tuple]:
    dates = [start + timedelta(days=offset) for offset in range(n_days)]
    values = (
        [rng.random() for _ in range(40)]
        + [0.0, -0.5, 1.5]
        + [NAN, INF] * bool(repeats)
    )
    return [
        (plant, day, rng.choice(values))
        for day in dates + rng.choices(dates, k=repeats)
    ]


def forecast_history(rng: random.Random) -> list[tuple]:
    """Generate forecast history rows.

    Runs 3 and 10 are missing from the run log, and the next published run will be assigned ID 10.
    """
    rows = [
        (run, *row)
        for run in (1, 2, 3, 4, 5, 6, 7, 8, 10)
        for plant in rng.sample([0, 1, 3, 2**40, 77], 4)
        for row in _generate_forecast_rows(
            rng,
            plant,
            date(2022, 11, run),
            60 if run == 2 else rng.choice([1, 59, 60, 60, 63]),
        )
    ]
    return [
        (row_id, *row)
        for row_id, row in zip(rng.sample(range(10**6), len(rows)), rows, strict=True)
    ]


def current_forecast(rng: random.Random) -> list[tuple]:
    horizons = {1: 70, 3: 5, 88: 60}
    rows = [
        row
        for plant, n_days in horizons.items()
        for row in _generate_forecast_rows(rng, plant, date(2022, 11, 5), n_days)
    ]
    return [
        (row_id, *row)
        for row_id, row in zip(rng.sample(range(10**6), len(rows)), rows, strict=True)
    ]


def forecast_batch(rng: random.Random) -> list[tuple]:
    day = date(2023, 1, 1)
    valid = [
        row
        for plant in (0, 1, 3, 5, 6, 88)
        for row in _generate_forecast_rows(rng, plant, day, 4, repeats=0)
    ]
    invalid = [
        (None, day, 0.5),
        (None, day, 0.5),
        (None, None, None),
        (3, None, 0.5),
        (5, day, NAN),
        (5, day, 0.5),
    ]
    return (
        valid
        + invalid
        + [(6, date(2023, 2, 1), None), (6, date(2023, 2, 2), -INF), valid[-1]]
    )


def forecast_requests(rng: random.Random) -> list[tuple]:
    params = [None, "1", "60", " 14 ", "0" * 30 + "7"]
    params += ["0", "61", "", " ", "-5", "+5", "7.0", "3０", "9" * 30, "5\n", "\t5"]
    times = [
        time + timedelta(microseconds=offset)
        for _, time in RUNS
        if time
        for offset in (-1, 0)
    ]
    times += [
        datetime(2022, 10, 25) + timedelta(hours=37 * step) for step in range(60)
    ] + [datetime(2036, 1, 1)]
    return [
        (
            n,
            rng.choice([0, 1, 1, 3, 2**40, 77, 99]),
            rng.choice(times),
            rng.choice(params),
        )
        for n in range(600)
    ]


def generate_tables(seed: int = 7) -> dict[str, list]:
    """Return the rows of every input table, keyed by table name."""
    generators = [responses, readings, signals_wide, legacy_sheets]
    generators += [
        forecast_history,
        current_forecast,
        forecast_batch,
        forecast_requests,
    ]
    holidays = [
        (date(2022, 11, 4), "public"),
        (date(2022, 11, 4),),
        (date(2022, 6, 12),),
        (date(2023, 1, 2), ""),
    ]
    static_tables = {
        "machines": MACHINES,
        "signal_tags": TAGS,
        "holidays": holidays,
        "forecast_runs": RUNS,
    }
    return static_tables | {
        generator.__name__: generator(random.Random(seed)) for generator in generators
    }

"""Test tables for a small turbine fleet, covering the edge cases the jobs must handle.

All data is synthetic, including the deliberately corrupted text.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone

from tests.tables import HEADER, INF, NAN, make_timestamp, hourly, make_reading

DENSE_TURBINE = 1
# The range spans the European daylight saving time transition on 31 March 2024.
DAYS = range(26, 35)

TURBINES = [
    (DENSE_TURBINE, 1, "Test", 2.0, 60, None),
    (2, 2, "Quill", 2.0, 3600, date(2020, 1, 1)),
    (3, 2, " quill ", 2.0, 3600, date(2024, 3, 30)),
    (4, 2, "QUILL", 3.0, 1800, None),
    (5, 2, "", 3.0, 3600, None),
    (6, 3, None, None, 3600, None),
    (7, 4, "Brayde", NAN, 0, None),
    (8, None, "Brayde", 0.0, None, None),
    (9, 99, "Brayde", INF, 100_000, None),
    (10, 5, "Brayde", 4.0, 7000, None),
    (11, 6, "Silent", 4.0, -5, date(2030, 1, 1)),
    (20, 1, "Test", 2.0, 3600, None),
]
GROUPS = [
    (1, "Test", "North", "Asia/Kathmandu"),
    (2, "Moor", "North", "Europe/London"),
    (3, "Moor", None, "europe/london"),
    (4, "Ås", "unknown", "+02:00"),
    (5, "Bay", "north", "Australia/Lord_Howe"),
    (6, "Idle", "South", None),
]
RULES = [
    (3, "physical", "power", "power_output", 0.0, None),
    (1, "physical", "direction", "wind_direction", 0.0, 360.0),
    (2, "physical", "speed", "wind_speed", 0.0, None),
    (4, "narrow", "speed", "wind_speed", 3.0, 9.5),
    (5, "narrow", "speed", "wind_direction", 10.5, INF),
    (6, "", "it's present", "power_output", None, None),
    (7, "wrong field", "id", "turbine_id", None, None),
    (8, "wrong field", "sql", "1`; --", 0.0, NAN),
]
BAD_TEXT = [
    *(
        "",
        " ",
        "ERR",
        "null",
        "n/a",
        "欠測",
        "x" * 3000,
        "7,40",
        "7.40 m/s",
        "1,5 MW",
        "2 mw",
    ),
    *(
        "120.0",
        " 120.0° ",
        "12.5",
        "120°",
        "WT-17",
        "3000000000",
        "7f",
        "0x10",
        "1_000",
    ),
    *(
        "2024",
        "12:30:00",
        "01/03/2024 01:02:03",
        "2024-02-30 00:00:00",
        "2024-03-01 24:00:00",
    ),
    *("NaN", "Infinity", "-Infinity", "007", "1e1", " 5 ", "+3", "-0"),
]


def build_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    typed_rows = _typed_readings(rng)
    raw_rows = _raw_readings(rng, typed_rows)
    return {
        "typed_readings": typed_rows,
        "raw_readings": raw_rows,
        "csv_files": _csv_files(raw_rows),
        "turbines": TURBINES,
        "turbine_groups": GROUPS,
        "service_visits": _visits(rng),
        "inspections": _inspections(rng),
        "quality_rules": RULES,
        "run_events": _run_events(rng),
        "events": _events(rng),
        "reading_checks": _reading_checks(rng, typed_rows),
    }


def _typed_readings(rng: random.Random) -> list[tuple]:
    def generate_reading(time: datetime, turbine: int, **overrides) -> tuple:
        delay_days = rng.choice([1] * 12 + [0, 2, 3, 6])
        values = {
            "power": rng.choice(
                [0.0, 9.0, *(round(rng.uniform(0.5, 2), 3) for _ in range(14))]
            ),
            "speed": round(rng.uniform(0, 26), 1),
            "direction": (rng.randrange(-40, 40) + 25 * (turbine == 5)) % 360,
            "ingested": make_timestamp(
                (time - make_timestamp()).days + delay_days,
                hours=10,
                minutes=rng.choice([15, 15, 45]),
            ),
            "file": f"{time:%d}/group_{turbine % 3}.csv",
        }
        return make_reading(time, turbine=turbine, **{**values, **overrides})

    rows = []
    for day in DAYS:
        for turbine in [2, 3, 4, 5, 6, 7, 8, 9, 10, 404]:
            outage = (
                range(6 - turbine, 16 - turbine)
                if day in (28, 31) and turbine < 6
                else ()
            )
            hours = [h for h in range(24) if rng.random() > 0.12 and h not in outage]
            stuck_sensor = (
                {"speed": 5.5} if (turbine, day) in [(2, 29), (2, 30), (6, 27)] else {}
            )
            idle = {"power": 0.0} if day == 33 and turbine != 2 else {}
            rows += [
                generate_reading(
                    make_timestamp(day, hours=h), turbine, **stuck_sensor, **idle
                )
                for h in hours
            ]
        offsets = [rng.uniform(0, 86_400) for _ in range(60)]
        offsets += [rng.uniform(-400, 400) for _ in range(40)]
        stuck_sensor = {"direction": 360} if day in (27, 28) else {}
        rows += [
            generate_reading(
                make_timestamp(day, seconds=s), DENSE_TURBINE, **stuck_sensor
            )
            for s in offsets
        ]

    faults = [{"direction": -1}, {"direction": 361}, {"speed": -0.1}, {"power": -999.0}]
    for time, turbine, *_ in rng.sample(rows, 120):
        rows.append(generate_reading(time, turbine, **rng.choice([{}, {}, *faults])))
    rows += [
        generate_reading(make_timestamp(rng.choice(DAYS), minutes=7), 3, **fault)
        for fault in faults * 2
    ]
    rows += rng.sample(rows, 80) + [rows[3]] * 30

    rows += hourly([1, NAN, 2], 26, turbine=20) + hourly([1, INF], 27, turbine=20)
    rows += hourly([0.1] * 7, 28, turbine=20) + hourly([-INF, 1, 2], 29, turbine=20)
    rows += hourly([1, 2], 30, turbine=20, speed=NAN) + hourly(
        [0.0, -0.0], 31, turbine=20
    )
    rows += hourly([NAN], 26, turbine=20, file="b.csv") + hourly(
        [3], 30, turbine=20, speed=INF
    )
    rows += hourly([2.0**-n for n in range(24)], 33, turbine=20, direction=0)
    rows += hourly([7.0**n for n in range(24)], 34, turbine=20, direction=180)
    rows += [
        make_reading(
            make_timestamp(32, microseconds=n), n + 2, 20, direction=90 * n % 360
        )
        for n in range(4)
    ]
    rows += [
        make_reading(make_timestamp(33, microseconds=-1), turbine=20),
        make_reading(make_timestamp(40), -1.0, turbine=21),
    ]
    clock_resets = [
        datetime(year, 1, 1, 3, tzinfo=timezone.utc) for year in (1969, 2000)
    ]
    rows += [make_reading(time, turbine=2) for time in clock_resets]
    rng.shuffle(rows)
    return rows


def _raw_readings(rng: random.Random, typed_rows: list[tuple]) -> list[tuple]:
    def format_timestamp(time: datetime) -> str:
        offset_time = time.astimezone(timezone(timedelta(hours=2)))
        naive_time = time.replace(tzinfo=None)
        variants = [
            f" {naive_time} ",
            f"{naive_time.isoformat()}Z",
            offset_time.isoformat(),
        ]
        return rng.choice([str(naive_time)] * 4 + variants)

    rows = []
    for time, turbine, speed, direction, power, ingested, file in rng.sample(
        typed_rows, 900
    ):
        time += timedelta(days=rng.choice([0, 0, 20]))
        power = rng.choice([power, power, 1.25])
        fields = [
            format_timestamp(time),
            str(turbine),
            str(speed),
            str(direction),
            str(power),
        ]
        for index in range(5):
            if rng.random() < (0.12 if "group_1" in file else 0.01):
                fields[index] = rng.choice([None] * 8 + BAD_TEXT)
        rows.append((*fields, ingested, file))
    rows.append((None, None, None, None, None, make_timestamp(1), "blank.csv"))
    rows.append(("2024-03-05", "2", "1", "1", "1", make_timestamp(1), "blank.csv"))
    return rows + rng.sample(rows, 60)


def _csv_files(raw_rows: list[tuple]) -> list[tuple]:
    def to_csv_line(row: tuple, quoted: bool = False) -> str:
        fields = ["" if field is None else field for field in row[:5]]
        return ",".join(
            f'"{field}"' if quoted or "," in field else field for field in fields
        )

    valid_line = "2024-03-01 00:00:00,1,8.5,120,2.4"
    ragged_lines = [
        valid_line + ",",
        valid_line + ",9,9",
        "2024-03-01 01:00:00,1",
        ",,,,",
        HEADER,
        " \t",
        valid_line,
    ]
    quoting_cases = [
        '"say ""hi""",1,"",""""," "',
        'a"b,2,c""d,3,4',
        "# a record",
        '"2024-03-01","1","7.',
    ]
    quoted_csv = "\r\n".join(
        [HEADER, *(to_csv_line(row, quoted=True) for row in raw_rows[400:700])]
    )
    reordered_header = "turbine_id,timestamp,power_output,wind_direction,wind_speed"
    extra_column_lines = [
        f'{HEADER},"temp, °C",note,temp',
        f'{valid_line},7,"a;b",',
        "",
        valid_line,
        f"{valid_line},,x,1,2",
        "",
    ]
    plain_csv = "\n".join([HEADER, *map(to_csv_line, raw_rows[:400])]) + "\n"
    contents = {
        "2024-03-01/group_1.csv": plain_csv,
        "2024-03-01/group_1_retry.csv": plain_csv,
        "2024-03-01/group_02_é\n.csv": plain_csv,
        "2024-03-01/group_2.csv": "\ufeff" + quoted_csv,
        "2024-03-02/group_2.csv": "\n \r\n"
        + "\n".join([HEADER, "", *ragged_lines, *quoting_cases]),
        "2024-03-02/group_77.csv": HEADER + "\n",
        "2024-03-03/group_3.csv": HEADER + "\n",
        "2024-03-03/group_99999999999999999999.csv": "",
        "2024-02-30/group_1.csv": "\ufeff\r\n\n",
        "2024-03-04/Group_1.csv": f"{HEADER.upper()}\n{valid_line}\n",
        "_hidden/.a b+c%41*.gz": "\n".join([HEADER, *map(to_csv_line, raw_rows[700:])]),
        "../outside.csv": f"{reordered_header}\n1,{valid_line}\n2",
        "extra.csv": "\r\n".join(extra_column_lines),
        "missing.csv": f" Timestamp ,wind_speed,wind_speed,\n{valid_line}\n,,\n",
        "quoted.csv": '"' + HEADER.replace(",", '","') + f'"\n{valid_line}\n',
    }
    deadline = make_timestamp(1, hours=10, minutes=15)
    return [
        (
            path,
            deadline + timedelta(microseconds=max(index - 1, 0) * 1_500_001),
            content,
        )
        for index, (path, content) in enumerate(contents.items())
    ]


def _visits(rng: random.Random) -> list[tuple]:
    visits = []
    for visit_id in range(120):
        opened_at = make_timestamp(rng.choice(DAYS), hours=rng.randrange(24))
        closed_at = opened_at + timedelta(hours=rng.choice([-3, 0, 1, 2, 5, 24, 100]))
        turbine = rng.choice([1, 1, 2, 3, 4, 20, 404, None])
        visit_type = rng.choice(["Repair", "repair", None])
        visits.append(
            (
                visit_id,
                turbine,
                opened_at,
                None if visit_id % 17 == 0 else closed_at,
                visit_type,
                None,
            )
        )
    pre_epoch = datetime(1960, 1, 1, tzinfo=timezone.utc)
    duplicates = [(1000 + visit[0], *visit[1:]) for visit in visits[:10]]
    return [*visits, *duplicates, (2000, 5, pre_epoch, make_timestamp(30), "Old", None)]


def _inspections(rng: random.Random) -> list[tuple]:
    return [
        (
            inspection_id,
            rng.choice([1, 2, 3, 6, 9, 404, 500]),
            make_timestamp(rng.choice(DAYS)).date(),
            outcome,
        )
        for inspection_id, outcome in enumerate([True, False, False, None] * 20)
    ]


def _reading_checks(rng: random.Random, typed_rows: list[tuple]) -> list[tuple]:
    """Generate checks, including repeats with mixed outcomes and one with no matching reading."""
    readings = [*rng.choices(typed_rows, k=2000), make_reading(make_timestamp(-5))]
    outcomes = [True, False, False, None]
    return [
        (n, row[1], row[0], rng.choice(outcomes), None)
        for n, row in enumerate(readings)
    ]


def _run_events(rng: random.Random) -> list[tuple]:
    rule = '{"name": "r", "passed": 7, "failed": 1}'
    details = [
        *(None, "", "[]", "7", "null", "{'status': 'FAILED'}"),
        '{"status": "FAILED", "input_rows": 5',
        '{"status": "FAILED"}',
        '{"status": "failed", "Input_rows": 3}',
        '{"status": 5, "input_rows": "7", "output_rows": 2}',
        '{"status": null, "input_rows": 7.5, "output_rows": true}',
        '{"status": "RUNNING", "input_rows": 5000000000, "output_rows": 1e3, "expectations": 4}',
        f'{{"status": "COMPLETED", "input_rows": 9, "expectations": [{rule}, {rule}]}}',
        '{"expectations": [{"name": "zero", "passed": 0, "failed": 0}, {"name": "r"}, 3]}',
        '{"expectations": [null, {"name": 1, "passed": 1, "failed": 1}]}',
        '{"expectations": [{"name": "R", "passed": 2, "failed": 2}, {"name": "r", "passed": 1}]}',
    ]
    events = [
        (
            event_id,
            rng.randrange(4),
            rng.choice(["dev", "Dev"]),
            make_timestamp(rng.choice([0, 1, 5]), milliseconds=rng.randrange(3)),
            rng.choice(["flow_progress"] * 6 + ["log", "Flow_progress"]),
            rng.choice(["cleansed", "validated", "validated", None]),
            None,
            rng.choice(details),
        )
        for event_id in range(400)
    ]
    return events + rng.sample(events, 50)


def _events(rng: random.Random) -> list[tuple]:
    # Covers the North American daylight saving time gap: 02:00 to 03:00 on 10 March 2024.
    times = [
        None,
        *(datetime(2024, 3, 10) + timedelta(minutes=20 * n) for n in range(-40, 60)),
    ]
    values = [None, -1.0, NAN, INF, 50.0, *(float(n) for n in range(10))]
    event_types = ["click", "Click", "", None]
    return [
        (n, rng.choice(times), rng.choice(event_types), rng.choice(values))
        for n in range(600)
    ]

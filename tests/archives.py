"""Small test archives of edge-case rows. All values, including the corrupt text, are synthetic."""

import datetime
import json
import math
import random

from emberline.operators.features import FEATURES
from emberline.sources.tables import SCHEMAS
from tests.support import at, write_table

HOT_SENSOR = "busy"
EDGE_CASE_SENSORS = [None, "", " ", "Busy", "busy ", "温度計", "a,b", "x" * 300]
CSV_EDGE_CASE_SENSORS = [
    'say "hi"',
    "two\nlines",
    "cr\r\nlf",
    "back\\slash",
    "#hash",
    "\\N",
    "null",
    '""',
]
EDGE_CASE_TEMPERATURES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    400.0,
    399.99,
    1e-9,
    -127.0,
    999.9,
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "no clock",
    "2025",
    "02.04.2025 10:00",
    "2025-02-30T00:00:00",
    "2025-04-01T27:00:00",
    "2025-04-01T10:00",
    "2025-04-02",
    " 2025-04-01 10:00:00.5 ",
    "2025-04-01T12:00:00+02:00",
    "2025-04-01T06:30:00-03:30",
    "2025-04-01T10:00:00Z",
    "2025-03-09T02:30:00",
    "1969-12-31T23:59:59.999999",
    "1970-01-01T00:00:14",
    "2036-02-07T06:28:16.000001",
]
EDGE_CASE_PAYLOADS = [
    None,
    b"",
    b"{}",
    b"null",
    b"7",
    b"heartbeat ok",
    b'[{"sensor_id": "busy", "temperature": 20}]',
    b'{"sensor_id": "busy", "temperature": 2',
    b'{"sensor_id": "\xff\xfe", "temperature": 20}',
    b'{"sensor_id": "busy"} trailing',
    b'{"sensor_id": "busy"}{"sensor_id": "busy"}',
    b"{'sensor_id': 'busy'}",
    b'{"sensor_id": "f\\u00fchler", "temperature": "21.5", "unit": "Celsius"}',
    b'{"sensor_id": "busy", "temperature": true, "timestamp": 5, "unit": "celsius"}',
    b'{"radio": {"temperature": 30}, "Temperature": 31, "sensor_id": "nested"}',
    b' {\n "unit": null,\n "temperature": 2.5e1,\n "sensor_id": "spaced"\n} ',
]
EDGE_CASE_CELLS = [
    "ERR",
    "NaN",
    "Infinity",
    "21 °C",
    "25f",
    " +2.5e1 ",
    ".5",
    "7.",
    "1e999",
]
EDGE_CASE_LINES = [
    "",
    "   ",
    "link lost; reconnecting",
    "busy,21.5",
    "busy,21.5,",
    ",,",
    "busy,21.5,2025-04-01T10:00:00,retry",
    '"a,b","22.5","2025-04-01T10:00:00"',
    '"",23,2025-04-01',
    "#tag,24,2025-04-01",
    *(f"busy,{cell},2025-04-01" for cell in EDGE_CASE_CELLS),
    "busy,20,2025-04-01," + "y" * 5000,
    "y" * 5000 + ",20,2025-04-01",
    '"a,b",20,2025-04-01' + "," * 30_000,
    *("," * n_commas for n_commas in (4094, 4095, 4096)),
]
EDGE_CASE_FILES = {
    "s0/g0/empty.json": "",
    "s0/g0/none.json": "[]",
    "s0/g0/cut.json": '[\n {"sensor_id": "busy", "temperature": 2',
    "s0/g1/lone.json": '{"sensor_id": "busy", "temperature": 20}',
    "s0/g1/upload.log": "upload restarted\n",
    "s0/g1/twice.json": '[{"temperature": 20}][{"temperature": 21}]',
    "s0/g1/mixed.json": '[{"temperature": 20}, 5]',
    "s0/g1/hole.json": '[{"temperature": 20}, null]',
    "top level.txt": '[{}, {"sensor_id": "busy", "temperature": "ERR", "temperature_celsius": 30, "record_id": 1.5}]',
    "größe/_a b/c:d%20/.hidden": '[{"temperature": 31, "temperature_celsius": 32, "humidity": [1], "location": "Süd"}]',
    "s1/g0/temperature_data_20250230_000000.json": '[{"sensor_id": "busy", "temperature": -127, "record_id": "3"}]',
    "s1/g0/temperature_data_20250401_000000.json": "to be replaced",
}


def write_edge_case_archive(archive_dir) -> str:
    """Write an archive whose tables are skewed toward one hot sensor and one of its timestamps."""
    dice = random.Random(7)
    _write_models(archive_dir, dice)
    for table_name, generate_rows in {
        "sensor_readings": _generate_readings,
        "csv_lines": _generate_csv_lines,
        "topic_messages": _generate_messages,
        "landed_files": _files,
        "upload_batches": _generate_uploads,
        "device_records": _generate_records,
        "fault_reports": _generate_faults,
    }.items():
        rows = generate_rows(dice)
        dice.shuffle(rows)
        write_table(archive_dir, table_name, rows)
    return str(archive_dir)


def write_empty_archive(archive_dir) -> str:
    """Write an archive that is empty except for the saved models."""
    for table_name in SCHEMAS:
        write_table(archive_dir, table_name, [])
    _write_models(archive_dir, random.Random(7))
    return str(archive_dir)


def write_threshold_model(archive_dir) -> str:
    """Save a single-tree model whose scores can be computed by hand. Features are scaled as ``(value - 20) / 10``.

    The raw score is -0.5 (HIGH) above 100 degrees, -0.25 (LOW) above 50, and -0.125 (OK) otherwise.
    """
    params = (
        1,
        at(days=-1),
        "IsolationForest",
        1,
        0.05,
        42,
        list(FEATURES),
        [20.0] * 5,
        [10.0] * 5,
        2,
        -0.22,
    )
    leaf = (-1, 0.0, -1, -1, 1)
    nodes = [(0, 8.0, 2, 1, 4), leaf, (0, 3.0, 4, 3, 3), leaf, (*leaf[:-1], 2)]
    write_table(archive_dir, "model_params", [params])
    write_table(archive_dir, "model_trees", [(1, 1, *zip(*nodes))])
    return str(archive_dir)


def payload(sensor_id, temperature, event_time) -> bytes:
    fields = {
        "sensor_id": sensor_id,
        "temperature": temperature,
        "timestamp": event_time.isoformat(),
    }
    return json.dumps(fields | {"unit": "Celsius"}).encode()


def _random_sensor(dice, edge_cases=EDGE_CASE_SENSORS):
    return dice.choice(
        [HOT_SENSOR, HOT_SENSOR, f"room-{dice.randrange(4)}", dice.choice(edge_cases)]
    )


def _random_temperature(dice) -> float:
    return round(
        dice.uniform(60, 300) if dice.random() < 0.03 else dice.gauss(25, 2), 2
    )


def _random_time(dice) -> datetime.datetime:
    """Return a time within a microsecond of a whole minute, so that many intervals fall exactly on a threshold."""
    return at(
        days=dice.randrange(4),
        minutes=dice.randrange(-30, 120),
        microseconds=dice.choice([0, 0, 0, 1, -1]),
    )


def _generate_readings(dice) -> list[tuple]:
    rows = []
    for _ in range(1100):
        event_time = _random_time(dice)
        temperature = (
            dice.choice(EDGE_CASE_TEMPERATURES)
            if dice.random() < 0.06
            else _random_temperature(dice)
        )
        raw_timestamp = (
            dice.choice(EDGE_CASE_TIMESTAMPS)
            if dice.random() < 0.06
            else event_time.isoformat()
        )
        load_date = event_time.date() + datetime.timedelta(
            dice.choice([0, 0, 0, 0, 1, 2, -1])
        )
        rows.append(
            (
                _random_sensor(dice, EDGE_CASE_SENSORS + CSV_EDGE_CASE_SENSORS),
                temperature,
                raw_timestamp,
                load_date,
            )
        )
    rows += [
        (
            HOT_SENSOR,
            _random_temperature(dice),
            at(days=1, minutes=15).isoformat(),
            at(days=1).date(),
        )
        for _ in range(250)
    ]
    rows += [(*row[:3], at(days=dice.randrange(6)).date()) for row in rows[:40]] + [
        rows[-1]
    ] * 120
    rows += [
        ("once", 21.0, at().isoformat(), at().date()),
        ("broken", None, None, at().date()),
    ]
    rows += [
        ("steady", 25.1, at(minutes=minute).isoformat(), at().date())
        for minute in range(7)
    ]
    for temperature, minutes in [
        (22.5, [*range(9), 8]),
        (23.5, [*range(10, 20), 15]),
        (22.5, range(20, 70)),
    ]:
        rows += [
            ("stuck", temperature, at(minutes=minute).isoformat(), at().date())
            for minute in minutes
        ]
    return [
        (reading_id, *row)
        for reading_id, row in zip(dice.sample(range(-1000, 10**12), len(rows)), rows)
    ]


def _generate_csv_lines(dice) -> list[tuple]:
    lines = []
    for _ in range(300):
        sensor_id = _random_sensor(dice) or ""
        raw_timestamp = (
            dice.choice(EDGE_CASE_TIMESTAMPS[1:])
            if dice.random() < 0.1
            else _random_time(dice).isoformat()
        )
        lines.append(
            ",".join(
                [
                    f'"{sensor_id}"' if "," in sensor_id else sensor_id,
                    str(_random_temperature(dice)),
                    raw_timestamp,
                ]
            )
        )
    lines += (
        EDGE_CASE_LINES
        + ["sensor_id,temperature,timestamp"] * 3
        + ["busy,25,2025-04-02T00:10:00"] * 150
    )
    return [
        (line_id, f"export{line_id % 3}.csv", line)
        for line_id, line in enumerate(lines)
    ]


def _generate_messages(dice) -> list[tuple]:
    messages = []
    for _ in range(900):
        event_time = _random_time(dice)
        delay = dice.choice(
            [0, 0, 0, 1, 60, 300, -300, 600, -600, 600.000001, -600.000001, 7200]
        )
        temperature = (
            dice.choice([None, 0, 400, -127.0])
            if dice.random() < 0.04
            else _random_temperature(dice)
        )
        messages.append(
            (
                event_time + datetime.timedelta(seconds=delay),
                payload(_random_sensor(dice), temperature, event_time),
            )
        )
    messages += [
        (
            at(days=1, minutes=16),
            payload(HOT_SENSOR, _random_temperature(dice), at(days=1, minutes=15)),
        )
        for _ in range(200)
    ]
    messages += [
        (_random_time(dice), raw_payload) for raw_payload in EDGE_CASE_PAYLOADS * 2
    ] + messages[:60]
    end_time = at(days=3, hours=6)
    for sensor_id, extra_micros in [("just-heard", 0), ("just-silent", 1)]:
        last_seen_at = end_time - datetime.timedelta(
            minutes=30, microseconds=extra_micros
        )
        messages.append((last_seen_at, payload(sensor_id, 20.0, last_seen_at)))
    # The final message has no sensor ID, but its timestamp pushes "just-silent" past the inactivity threshold.
    last_reading_at = end_time - datetime.timedelta(minutes=5)
    messages += [
        (last_reading_at, payload(HOT_SENSOR, 350.0, last_reading_at)),
        (end_time, None),
    ]
    messages.sort(key=lambda message: message[0])
    rows = [
        (dice.randrange(3), 2 * offset, *message)
        for offset, message in enumerate(messages)
    ]
    return rows + dice.choices(rows, k=80) + [rows[5]] * 50 + [(9, 0, at(), b"\x00")]


def _files(dice) -> list[tuple]:
    contents_by_path = dict(EDGE_CASE_FILES)
    for file_index in range(12):
        records = []
        for record_id in range(1, 200 if file_index == 0 else 20):
            record = {
                "record_id": record_id,
                "sensor_id": _random_sensor(dice),
                "timestamp": _random_time(dice).isoformat(),
            }
            if file_index % 2:
                record |= {
                    "temperature": _random_temperature(dice),
                    "humidity": dice.uniform(30, 90),
                }
            else:
                record |= {
                    "temperature_celsius": _random_temperature(dice),
                    "humidity_percent": 50,
                    "pressure_hpa": 1001.5,
                }
                record |= {
                    "location": dice.choice(['Hall "A", east', "hall", "Süd"]),
                    "device_status": "Active",
                }
            records.append(
                {name: value for name, value in record.items() if dice.random() > 0.03}
            )
        file_path = f"s{file_index % 3}/g{file_index % 2}/temperature_data_20250402_0000{file_index:02}.json"
        contents_by_path[file_path] = json.dumps(records, indent=2, ensure_ascii=False)
    contents_by_path["s2/copy.json"] = contents_by_path[file_path]
    return [(path, _random_time(dice), text) for path, text in contents_by_path.items()]


def _generate_uploads(dice) -> list[tuple]:
    rows = [
        (batch_id, f"s{batch_id % 3}/g{batch_id % 2}", _random_time(dice))
        for batch_id in range(8)
    ]
    rows += [
        (8, "s1/g0", at(microseconds=5)),
        (9, "s1/g0", at(microseconds=2)),
        (99, "größe/neu x", at()),
    ]
    return rows + [(10, "s0", at(days=1)), (11, "s0", at(days=1))]


def _generate_records(dice) -> list[tuple]:
    def sample_measurement(mean: float) -> float | None:
        edge_cases = [
            None,
            math.nan,
            math.inf,
            25.125,
            25.375,
            2.675,
            1.005,
            -0.001,
            1e15 + 0.125,
        ]
        return dice.choice(edge_cases) if dice.random() < 0.1 else dice.gauss(mean, 2)

    rows = []
    for batch_id in range(13):
        for record_id in range(1, 200 if batch_id == 0 else 25):
            measured_at = None if dice.random() < 0.05 else _random_time(dice)
            device_info = dice.choice([None, 'Hall "A", east', "Süd\n"]), dice.choice(
                [None, "Active", "standby"]
            )
            rows.append(
                (
                    batch_id,
                    record_id,
                    _random_sensor(dice),
                    *map(sample_measurement, (25, 50, 1000)),
                    measured_at,
                    *device_info,
                )
            )
    return rows + dice.choices(rows, k=30) + [rows[3]] * 100


def _generate_faults(dice) -> list[tuple]:
    rows = []
    for fault_id in range(60):
        started_at = _random_time(dice)
        minutes = dice.choice([None, -5, 0, 1, 5, 10])
        ended_at = (
            None
            if minutes is None
            else started_at + datetime.timedelta(minutes=minutes)
        )
        rows.append(
            (fault_id, _random_sensor(dice), started_at, ended_at, "overheat", None)
        )
    rows.append((60, "room-0", at(days=-30000), at(days=30000), "stuck_probe", ""))
    rows.append((61, "unknown", at(), at(days=1), None, ""))
    rows.append(
        (
            62,
            HOT_SENSOR,
            at(days=1, minutes=15),
            at(days=1, minutes=15),
            "oscillation",
            None,
        )
    )
    return rows + rows[:5]


def _write_models(archive_dir, dice) -> None:
    """Write three model versions. Two tie on ``trained_at``, and none is active for the earliest messages."""
    scaler = [26.0, 0.0, 26.0, 28.0, 24.0], [4.0, 6.0, 3.0, 5.0, 2.0]
    versions = [
        (5, at(hours=1), -0.64),
        (2, at(days=2, minutes=30), -0.61),
        (3, at(days=2, minutes=30), -0.53),
    ]
    settings = ("IsolationForest", 10, 0.05, 42, list(FEATURES))
    write_table(
        archive_dir,
        "model_params",
        [
            (version, trained_at, *settings, *scaler, 256, offset)
            for version, trained_at, offset in versions
        ],
    )
    trees = [
        (100 * version + i, version, *zip(*random_tree(dice)))
        for version, _, _ in versions
        for i in range(10)
    ]
    write_table(archive_dir, "model_trees", trees)


def random_tree(dice, leaf_prob: float = 0.1) -> list[list]:
    """Build a random tree of ``[feature, threshold, left, right, size]`` nodes.

    Split thresholds are arbitrary, so some leaves are unreachable.
    """
    nodes = []

    def build_subtree(depth: int, is_outlier: bool) -> int:
        node_id = len(nodes)
        nodes.append(
            [-1, 0.0, -1, -1, 1 if is_outlier else dice.choice([1, 2, 3, 40, 200])]
        )
        if depth == 0 or (
            depth < 8 and dice.random() > (8 * leaf_prob if is_outlier else leaf_prob)
        ):
            threshold = dice.uniform(-3, 3)
            nodes[node_id][:4] = (
                dice.randrange(5),
                threshold,
                build_subtree(depth + 1, threshold < -1),
                build_subtree(depth + 1, threshold > 1),
            )
        return node_id

    build_subtree(0, False)
    return nodes

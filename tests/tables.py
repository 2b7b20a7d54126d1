"""Small input tables covering edge cases. All people, readings and malformed lines are synthetic."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from dayloom.sources.tables import TABLE_SCHEMAS
from dayloom.study import MEASURES

NAN = float("nan")
FIRST_DAY = date(2024, 3, 20)
PEOPLE = (
    "ann",
    "Ann",
    "ann ",
    "",
    "all",
    'o"neil, jr',
    "zoë",
    "～",
    "\U0001f600",
    "two\nlines",
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}

# Pairs of raw CSV line and expected rejection reason (None if the line is valid).
EXPORT_LINES = (
    ('"1","p1","2024-03-31 02:30:00.000","mood",7', None),
    ("2,p1,2024-02-29T23:59:59.999999,screen,-1.5e-3", None),
    ('3,p1,2024-01-01T00:00:00,"appCat.news, local",.5', None),
    ("x, p1 ,2024-01-01 10:00:00.1,screen ,+5.", None),
    ("5,p1,2024-01-01 10:00:00,mood,", None),
    ('6,p1,2024-01-01 10:00:00,mood,""', None),
    ("7,p1,2024-01-01 10:00:00,mood,NA", None),
    ('8,p1,2024-01-01 10:00:00,mood,"NaN"', None),
    (',"back\\",2024-01-01 10:00:00,NA,"1"', None),
    ("#9,null,0001-01-01 00:00:00,é,1E2", None),
    ("", "bad_shape"),
    ("10,p1,2024-02", "bad_shape"),
    ("11,p1,2024-01-01 10:00:00,mood,7,retry", "bad_shape"),
    ('12,p"1,2024-01-01 10:00:00,mood,7', "bad_shape"),
    ('13,"p""1",2024-01-01 10:00:00,mood,7', "bad_shape"),
    ('14,"p1" ,2024-01-01 10:00:00,mood,7', "bad_shape"),
    ('15,p1,2024-01-01 10:00:00,mood,"7', "bad_shape"),
    (",,,,", "no_key"),
    ('16,"",never,mood,x', "no_key"),
    ("17,p1,2024-01-01 10:00:00,,7", "no_key"),
    (",id,time,variable,value", "bad_time"),
    ("18,p1,2023-02-29 10:00:00,mood,7", "bad_time"),
    ("19,p1,2024-01-01 24:00:00,mood,7", "bad_time"),
    ("20,p1,2024-01-01 23:59:60,mood,7", "bad_time"),
    ("21,p1,2024-01-01 10:00:00Z,mood,7", "bad_time"),
    ("22,p1,2024-01-01 10:00:00.1234567,mood,7", "bad_time"),
    ("23,p1,0000-01-01 10:00:00,mood,7", "bad_time"),
    ("24,p1,,mood,7", "bad_time"),
    ('25,p1,2024-01-01 10:00:00,mood,"12,5"', "bad_value"),
    ("26,p1,2024-01-01 10:00:00,mood,1e999", "bad_value"),
    ("27,p1,2024-01-01 10:00:00,mood,Infinity", "bad_value"),
    ("28,p1,2024-01-01 10:00:00,mood, 7", "bad_value"),
    ("29,p1,2024-01-01 10:00:00,mood,7d", "bad_value"),
    ("30,p1,2024-01-01 10:00:00,mood,7\r", "bad_value"),
    ("31,p1,2024-01-01 10:00:00,mood, ", "bad_value"),
    ("32,p1,2024-01-01 10:00:00,mood," + "9" * 50_000 + "x", "bad_value"),
)


def day(day_number: int) -> date:
    return FIRST_DAY + timedelta(days=day_number)


def moment(day_number: int, seconds: float = 43_200) -> datetime:
    return datetime.combine(day(day_number), datetime.min.time()) + timedelta(
        seconds=seconds
    )


def write_file(path: Path, table_name: str, rows) -> None:
    schema = pa.schema(
        {
            column: _ARROW_TYPES[dtype]
            for column, dtype in TABLE_SCHEMAS[table_name].items()
        }
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(data_dir: Path, **tables) -> str:
    """Write row tuples as Parquet input tables, using the study's ``variable_spec`` unless overridden."""
    spec = [
        (*measure.variables, measure.name, measure.rule, measure.cap, measure.composite)
        for measure in MEASURES
    ]
    for table_name, rows in {"variable_spec": spec, **tables}.items():
        write_file(Path(data_dir) / f"{table_name}.parquet", table_name, rows)
    return str(data_dir)


def make_log_rows(records) -> list[tuple]:
    """Add sequential IDs to (person, time, variable, reading[, arrival]) records; arrival defaults to event time."""
    return [
        (record_id, *record, record[1])[:6] for record_id, record in enumerate(records)
    ]


def _make_person_days(rng: random.Random):
    return [
        (person, day_number)
        for person in PEOPLE
        for day_number in range(24)
        if day_number != 15 and rng.random() < 0.93
    ]


def _make_sensor_log(rng: random.Random) -> list[tuple]:
    var_names = [measure.variables[0] for measure in MEASURES[1:]] + [
        "Mood",
        "screen ",
        "appCat",
        "appCat.é",
        "appcat.x",
    ]
    readings = [None, NAN, -3.0, -0.0, 0.0, 0.5, 1.0, 10800.0, 10800.5, 40000.0]
    records = []
    for person, day_number in _make_person_days(rng):
        observations = [
            ("mood", rng.choice([None, NAN, *map(float, range(4, 10))]))
            for _ in range(4)
        ]
        observations += [
            (rng.choice(var_names), rng.choice([*readings, rng.random() * 900]))
            for _ in range(8)
        ]
        for var_name, reading in observations:
            time = moment(
                day_number, rng.choice([0, 9000, 86_399.999999, rng.randrange(86_400)])
            )
            records.append(
                (
                    person,
                    time,
                    var_name,
                    reading,
                    time + timedelta(days=rng.choice([0, 0, 0, 1, 40])),
                )
            )
    records += [
        ("steady", moment(day_number), "mood", 7.1, moment(day_number))
        for day_number in range(8)
    ]
    records += [
        ("silent", moment(3), "never.read", None, moment(3)),
        ("silent", moment(3), "constant", 2.0, moment(3)),
        ("dropped", moment(40), "appCat.dropped", -1.0, moment(100)),
        ("ann", moment(2, 86_370), "appCat.game", 90.0, moment(3)),
        ("ann", moment(2), "appCat.huge", 3e11, moment(3)),
        ("ann", moment(2), "appCat.huge", -1e30, moment(3)),
    ]
    records += [("default", moment(4), "appCat.social", 2.5, moment(5))] * (
        len(records) // 2
    )
    rng.shuffle(records)
    return make_log_rows(records)


def _make_day_panel(rng: random.Random) -> list[tuple]:
    moods = [
        None,
        2.9,
        3.0,
        6.45,
        6.9,
        7.0,
        7.0,
        7.0,
        7.0,
        7.1,
        7.59,
        8.25,
        9.333333333333334,
        9.4,
    ]
    rows = []
    for person, day_number in _make_person_days(rng):
        means = [
            rng.choice([None, -1.0, 0.0, 0.5, 1.0]),
            rng.choice([None, 0.0, 1.0]),
            rng.random(),
        ]
        if person == "all" or rng.random() < 0.2:
            means[2] = None
        is_inactive = rng.random() < 0.35
        totals = [
            (
                0.0
                if is_inactive
                else rng.choice([0.0, round(rng.expovariate(1 / 5000), 3)])
            )
            for _ in range(14)
        ]
        rows.append((person, day(day_number), rng.choice(moods), *means, *totals, 0.0))
    return rows


def _make_feature_days(rng: random.Random) -> list[tuple]:
    rows = []
    for person, day_number in _make_person_days(rng):
        features = [
            rng.choice([0.0, 0.0, 1.0, rng.random()]) * 10**scale
            for scale in (0, 0, -3, 0, 1, 2, 3, 3, 4)
        ]
        rows.append(
            (
                person,
                day(day_number),
                rng.choice([None, 1, 2, 3, 5]),
                rng.randrange(10, 18) / 2,
                *features,
                3.0,
            )
        )
    return rows


def _make_forecasts(rng: random.Random, labels: list, predictions: list) -> list[tuple]:
    rows = [("lonely", "ann", day(0), "test", labels[-1], predictions[-1])]
    rows += [
        ("level", "ann", day(day_number), "test", labels[-1], predictions[-1])
        for day_number in range(3)
    ]
    rows += [
        ("level", "Ann", day(day_number), "train", labels[-1], predictions[1])
        for day_number in range(3)
    ]
    for person, day_number in _make_person_days(rng):
        label = rng.choice(labels)
        for model in rng.sample(["net", "Net", "forest/v=2", " é", "007", ""], 4):
            actual = label if rng.random() < 0.9 else rng.choice(labels)
            rows.append(
                (
                    model,
                    person,
                    day(day_number),
                    rng.choice(["train", "test"]),
                    actual,
                    rng.choice(predictions),
                )
            )
    return rows


def _make_network_weights(rng: random.Random) -> list[tuple]:
    rows = []
    for network, n_outputs in (("class_net", 5), ("value_net", 1)):
        shapes = {
            "lstm1_input": (60, 10),
            "lstm2_input": (60, 15),
            "dense_weight": (128, 15),
            "dense_bias": (128, 1),
        }
        shapes |= {"output_weight": (n_outputs, 128), "output_bias": (n_outputs, 1)}
        shapes |= {
            "lstm1_hidden": (60, 15),
            "lstm1_bias": (60, 1),
            "lstm2_hidden": (60, 15),
            "lstm2_bias": (60, 1),
        }
        rows += [
            (network, name, a, b, [rng.gauss(0, 0.5) for _ in range(a * b)])
            for name, (a, b) in shapes.items()
        ]
        rows += [
            (network, "input_min", 10, 1, [-1.0] * 10),
            (network, "input_max", 10, 1, [2.0] * 5 + [9e3] * 5),
        ]
    return rows


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with nulls, NaN, ties, boundary values, unusual names, duplicates and a hot key (1/3 of the log)."""
    rng = random.Random(7)
    lines = [
        ("a.csv", line_number, text)
        for line_number, (text, _) in enumerate(EXPORT_LINES, start=2)
    ]
    headers = [
        ("a.csv", 1, EXPORT_LINES[0][0]),
        *[("header only.csv", 1, ",id,time,variable,value")] * 2,
    ]
    event_types = [None, "view", "view", "click", "purchase", "signup", "error", "View"]
    values = [None, NAN, float("inf"), -5.0, 0.0, 12.5, 60.0, 150.0, 300.0]
    users = [None, 1, 2, 3]
    times = [None, *map(moment, range(14))]
    events = [
        tuple(map(rng.choice, (users, times, event_types, values))) for _ in range(600)
    ]
    scores = [
        None,
        [0.0] * 5,
        [0.2] * 5,
        [0.0, 0.5, 0.5, 0.0, 0.0],
        [0.1, 0.0, 0.0, 0.7, 0.1],
        [0, 0, 1.0, 0, 0],
    ]
    composite_mapping = {"attr1": "attr1", "attr3": "attr3", "attr4": "attr4"}
    spec = [
        (
            *measure.variables,
            measure.name,
            measure.rule,
            measure.cap and measure.cap / 2,
            composite_mapping.get(measure.composite),
        )
        for measure in reversed(MEASURES)
    ]
    return {
        "sensor_log": _make_sensor_log(rng),
        "export_lines": [
            *headers,
            *lines,
            *[("b.csv", *line[1:]) for line in lines[:4]],
            *lines[::3],
        ],
        "day_panel": _make_day_panel(rng),
        "feature_days": _make_feature_days(rng),
        "value_forecasts": _make_forecasts(
            rng, [None, 0.0, 6.5, 7.0], [None, 0.1, 6.55, 6.9, 7.1, 7.0]
        ),
        "class_forecasts": _make_forecasts(rng, [None, 1, 2, 5, 3], scores),
        "variable_spec": spec,
        "network_weights": _make_network_weights(rng),
        "events": events + events[:50],
        "newer_log": _make_sensor_log(rng),
    }

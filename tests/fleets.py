"""Small synthetic fleet datasets for tests, including deliberately corrupted values."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wearcast.schema import (
    CLASSES,
    COMPONENTS,
    ERROR_CODES,
    FEED_COLUMNS,
    MACHINE_MODELS,
)

NAN = float("nan")
HOUR = timedelta(hours=1)
TIME = pa.timestamp("us")
INT = pa.int64()
FLOAT = pa.float64()
TEXT = pa.string()
_ARROW_TYPES = {"timestamp": TIME, "int": INT, "float": FLOAT, "string": TEXT}

SCHEMAS = {
    feed: {name: _ARROW_TYPES[data_type] for name, data_type in columns.items()}
    | ({} if feed == "machines" else {"delivered": pa.date32()})
    for feed, columns in FEED_COLUMNS.items()
} | {
    "csv_files": dict(
        file_id=INT, feed=TEXT, file_name=TEXT, arrived_at=TIME, body=TEXT
    ),
    "score_log": dict(
        model_version=TEXT, machineid=INT, datetime=TIME, actual=TEXT, predicted=TEXT
    )
    | {f"p_{name}": FLOAT for name in CLASSES},
    "model_versions": dict(
        model_version=TEXT,
        run_name=TEXT,
        trained_at=TIME,
        baseline_version=TEXT,
        model_path=TEXT,
    ),
    "quality_gates": dict(
        gate_name=TEXT, metric=TEXT, class_name=TEXT, lower_bound=FLOAT
    ),
    "business_gates": dict(gate_name=TEXT, metric=TEXT, upper_bound=FLOAT)
    | dict(visit_cost=FLOAT, breakdown_cost=FLOAT),
    "stored_schema": dict(
        feed=TEXT, column_name=TEXT, data_type=TEXT, required=pa.bool_()
    )
    | dict(allowed=pa.list_(TEXT), min_value=FLOAT, max_value=FLOAT),
    "cv_folds": dict(fold=INT, train_end=TIME, test_start=TIME, test_end=TIME),
}

Tables = dict[str, list[tuple]]

# The last two strings sort differently by code point than by UTF-16 code unit.
EDGE_CASE_STRINGS = [
    None,
    "",
    "comp1 ",
    "COMP2",
    "kühler",
    "NA",
    'a, "b"',
    "none",
    "Ａ",
    "\U0001f527",
]

LANDED_FILES = [
    ("telemetry", ""),
    ("telemetry", "datetime,machineid,volt,rotate,pressure,vibration"),
    (
        "telemetry",
        '\N{BYTE ORDER MARK}"vibration","machineid","datetime","volt","rotate","pressure"\r\n'
        '"1.5","+2","2015-01-01 03:00:00","NA","","1e2"\r\n'
        "\r\n"
        ".5,2,2015-01-01 03:00:00,NaN,7.,-0.25E-1\r\n"
        "1,77,2016-02-29 23:59:59,9999,3,4",
    ),
    (
        "telemetry",
        "datetime,machineid,volt,Rotate,site\n"
        '2015-03-08 02:30:00,1,230,5,"Hall 2, east"\n'
        "datetime,machineid,volt,Rotate,site\n"
        "2015-02-29 00:00:00,1,230,5,x\n"
        "2015-02-28 24:00:00,1,230,5,x\n"
        "2015-02-28 23:59:60,1,230,5,x\n"
        "2015-2-28 01:00:00,1,230,5,x\n"
        "2015-02-28T01:00:00,1,230,5,x\n"
        "2015-02-28 01:00:00,9223372036854775808,230,5,x\n"
        "2015-02-28 01:00:00,-9223372036854775808,230,5,2015-02-28 01:00:00\n"
        "2015-02-28 01:00:00,1.0,230,5,x\n"
        "2015-02-28 01:00:00,1, 230,5,x\n"
        "2015-02-28 01:00:00,1,1e999,5,x\n"
        "2015-02-28 01:00:00,1,Infinity,5,x\n"
        "2015-02-28 01:00:00,1,5d,5.5,x\n"
        '2015-02-28 01:00:00,1,"23,5",5,x\n'
        "NA,1,oops,5,x\n"
        ",,,,\n"
        "2015-02-28 01:00:00,NA,230,5,x\n"
        "2015-02-28 01:00:00,1,230\n"
        "2015-02-28 01:00:00,1,230,5,x,\n"
        " \n",
    ),
    ("machine_errors", "errorid,machineid,datetime\nerror1,2,2015-01-02 00:00:00\n"),
    (
        "machine_errors",
        "datetime,machineid,errorid,volt\n2015-01-02 00:00:00,2, error1,oops\n",
    ),
    ("maint", "machineid,comp\n2,comp1\n"),
    (
        "maint",
        "datetime,machineid,comp\n2015-01-02 00:00:00,2,NA\n2015-01-02 00:00:00,2,kühler\n",
    ),
    ("failures", "datetime,machineid,failure\n\n2015-01-03 06:00:00,2,comp4\n\n"),
    (
        "machines",
        "machineid,model,age\n2,model4,9\n2,model1,10\n50,model2,\n3,model3,-1\n",
    ),
    ("machines", "age,machineid\n11,2\n,9\n"),
    ("machines", "Machineid,model,age\n2,model1,3\n"),
]


def write_tables(data_dir: Path, tables: Tables, part: int = 0) -> str:
    """Write one Parquet part file per table under ``data_dir``."""
    for name, rows in tables.items():
        records = [dict(zip(SCHEMAS[name], row, strict=True)) for row in rows]
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(records, pa.schema(SCHEMAS[name]))
        pq.write_table(table, table_dir / f"part-{part}.parquet")
    return str(data_dir)


def empty_tables() -> Tables:
    """Return populated configuration tables and empty data tables."""
    domains = {"errorid": ERROR_CODES, "comp": COMPONENTS, "failure": COMPONENTS}
    domains["model"] = MACHINE_MODELS
    bounds = {"volt": (0.0, 570.0), "rotate": (0.0, None), "age": (0.0, 60.0)}
    optional = ("volt", "pressure", "vibration", "age")
    rules = [
        (
            feed,
            name,
            data_type,
            name not in optional,
            domains.get(name),
            *bounds.get(name, (None, None)),
        )
        for feed, columns in FEED_COLUMNS.items()
        for name, data_type in columns.items()
    ]
    return {name: [] for name in SCHEMAS} | {
        "stored_schema": rules,
        "cv_folds": [
            (2, datetime(2015, 9, 30), datetime(2015, 10, 1), datetime(2015, 10, 4)),
            (
                1,
                datetime(2015, 7, 31, 1),
                datetime(2015, 8, 1, 1),
                datetime(2015, 9, 1, 1),
            ),
        ],
        "quality_gates": [
            ("accuracy", "accuracy", None, 0.6),
            ("recall", "recall", "comp1", 0.5),
        ],
        "business_gates": [("cost", "cost_per_failure", 5.0, 1.0, 10.0)],
    }


def _add_edge_case_machine(
    rng: random.Random, machine_id: int, start: datetime, tables: Tables
) -> None:
    def append_event(table: str, timestamp: datetime, *values) -> None:
        delivered = timestamp.date() + timedelta(days=rng.choice([1] * 12 + [3, 70]))
        tables[table] += [(timestamp, machine_id, *values, delivered)] * rng.choice(
            [1] * 8 + [2, 3]
        )

    def sample_reading() -> float | None:
        return rng.choice([None, NAN, 0.0, -999.0] + [round(rng.gauss(100, 9), 1)] * 40)

    for hour in range(12 * 24):
        timestamp = start + hour * HOUR
        if not (machine_id == 3 and 110 <= hour < 117):
            extra_readings = rng.choice([0, 0, 0, 1] if machine_id != 1 else [2, 9])
            for seconds in [
                0,
                *(rng.choice([0, 1, 600, 3599]) for _ in range(extra_readings)),
            ]:
                volt = 230.1 if machine_id == 7 else sample_reading()
                vibration = (
                    None if machine_id == 7 and not 5 < hour < 280 else sample_reading()
                )
                event_time = timestamp + timedelta(seconds=seconds)
                append_event(
                    "telemetry",
                    event_time,
                    volt,
                    sample_reading(),
                    sample_reading(),
                    vibration,
                )
        for table, valid_values, probability in [
            ("machine_errors", ERROR_CODES, 0.15),
            ("maint", COMPONENTS[:3], 0.04),
            ("failures", COMPONENTS, 0.06),
        ]:
            if rng.random() < probability:
                event_time = timestamp.replace(
                    minute=rng.choice([0, 0, 0, 0, timestamp.minute, 17])
                )
                for _ in range(rng.choice([1, 1, 3])):
                    append_event(
                        table,
                        event_time,
                        rng.choice([*valid_values] * 5 + EDGE_CASE_STRINGS),
                    )
    append_event("maint", start - 4000 * HOUR, "comp1")


def edge_case_tables() -> Tables:
    """Build tables with nulls, NaNs, duplicates, gaps, late rows and dirty strings near key dates."""
    rng, tables = random.Random(7), empty_tables()
    start_times = {
        1: datetime(2015, 1, 25),
        2: datetime(2014, 12, 27),
        3: datetime(2015, 7, 24),
        7: datetime(2015, 3, 2),
        -5: datetime(2015, 10, 26, 0, 20),
        2**40: datetime(2015, 9, 24),
    }
    for machine_id, start in start_times.items():
        _add_edge_case_machine(rng, machine_id, start, tables)
    base_time = datetime(2015, 8, 15, 3)
    tables["telemetry"].append((base_time, 8, None, NAN, None, NAN, base_time.date()))
    for name in ("machine_errors", "maint", "failures"):
        tables[name] += [(base_time, 9, "comp2", base_time.date())] * 2
    tables["machines"] = [
        (1, "model1", 4),
        (2, "", None),
        (3, "model3", -1),
        (7, "\U0001f527", 2015),
        (9, None, None),
        (2**40, "model.5`", 7),
    ]
    tables["csv_files"] = [
        (100 - index, feed, "sent.csv", datetime(2015, 5, 1 + index // 3), body)
        for index, (feed, body) in enumerate([*LANDED_FILES, LANDED_FILES[2]])
    ]

    labels = [*CLASSES, "none", "none", "other", None]
    for version, accuracy in [
        ("a1", 0.5),
        ("a2", 0.9),
        ("b1", 0.95),
        ("b2", 0.8),
        ("stray", 0.7),
    ]:
        for hour in range(120):
            actual = rng.choice(labels)
            predicted = actual if rng.random() < accuracy else rng.choice(labels[1:])
            scores = [
                round(rng.random() / 2 + (name == predicted) / 2, 1) for name in CLASSES
            ]
            scores = [rng.choice([score] * 30 + [None, NAN]) for score in scores]
            key = (version, hour % 3, base_time + hour * HOUR)
            tables["score_log"].append((*key, actual, predicted, *scores))
    tables["score_log"].append(("blank", 1, base_time, None, "none", *[0.2] * 5))
    tables["model_versions"] = [
        (
            version,
            version[0],
            base_time - (version == "b1") * HOUR,
            baseline,
            f"models/{version}",
        )
        for version, baseline in [
            ("a1", None),
            ("a2", None),
            ("b1", "a1"),
            ("b2", "gone"),
            ("blank", None),
            ("c1", "b1"),
        ]
    ]
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def learnable_tables() -> Tables:
    """Build a four-machine fleet whose failures can be predicted from its errors.

    A row has a failure label if and only if its lookback window contains two errors, one of which
    identifies the component. Failures are five days apart, so their errors never overlap.
    """
    rng, tables = random.Random(11), empty_tables()
    start = datetime(2015, 7, 1)
    for machine_id, model in enumerate(["model1", "model2", None, "model1"], start=1):
        tables["machines"].append((machine_id, model, 5))
        for hour in range(0, 40 * 24, 3):
            timestamp = start + hour * HOUR
            readings = [round(rng.gauss(100, 5), 1) for _ in range(4)]
            tables["telemetry"].append(
                (timestamp, machine_id, *readings, timestamp.date())
            )
            if hour % 120 == 6 * machine_id:
                component_index = (hour // 120 + machine_id) % 3
                tables["failures"].append(
                    (
                        timestamp,
                        machine_id,
                        COMPONENTS[component_index],
                        timestamp.date(),
                    )
                )
                for lead_hours, code in [
                    (72, ERROR_CODES[component_index]),
                    (24, "error5"),
                ]:
                    error = (
                        timestamp - lead_hours * HOUR,
                        machine_id,
                        code,
                        timestamp.date(),
                    )
                    tables["machine_errors"].append(error)
    tables["telemetry"].append((start + HOUR, 1, -999.0, 1.0, 1.0, 1.0, start.date()))
    tables["cv_folds"] = [
        (1, datetime(2015, 7, 2), datetime(2015, 7, 5), datetime(2015, 7, 12)),
        (2, datetime(2015, 7, 28), datetime(2015, 7, 29), datetime(2015, 9, 1)),
    ]
    return tables

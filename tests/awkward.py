"""Build a small edge-case dataset. All names, values and malformed records are synthetic."""

import json
import random
from datetime import timedelta, timezone

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import (
    utc_timestamp_at,
    naive_timestamp_at,
    generate_ecg,
    make_message,
)
from wardwave.sources.dataset import TABLES, table_path

NAN, INF = float("nan"), float("inf")
EDGE_CASE_NAMES = [
    "a",
    "A",
    "a ",
    " a",
    'say "hi"',
    "réa 再",
    "_x",
    ".y",
    "50%+1=z",
    "c:d/e\\f",
    "007",
    "[*?]{#}",
    "再+%" * 16 + "nn",
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "float": pa.float32(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}


def write_data_dir(data_dir, rows_by_table):
    """Write every table to ``data_dir`` as Parquet; tables missing from ``rows_by_table`` are written empty."""
    for name, ddl in TABLES.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[dtype])
            for column, dtype in map(str.split, ddl.split(", "))
        )
        rows = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        random.Random(0).shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, schema),
            table_path(data_dir, name),
            row_group_size=1000,
        )
    return str(data_dir)


def build_edge_case_tables():
    rng = random.Random(1)
    segments = _make_segments()
    return {
        "signal_samples": _make_samples(rng),
        "inst_hr": _make_heart_rates(rng),
        "ecg_messages": _make_messages(rng),
        "manifest_lines": list(
            enumerate(
                [
                    "a",
                    " a\t",
                    "",
                    "  ",
                    "A ",
                    "long",
                    "lost",
                    "n" * 51,
                    "x,y",
                    *EDGE_CASE_NAMES[4:],
                ]
            )
        ),
        "signal_lines": _make_signal_lines(),
        "metadata_files": _make_metadata_files(),
        "archive_lines": _make_archive_lines(),
        "record_headers": _make_headers(),
        "record_frames": [
            (name, idx, [0.1 * idx, -1e-9, 1 / 3, NAN, None, -INF, 1e22][: 3 + idx % 5])
            for name in [*EDGE_CASE_NAMES[:-2], "no header"]
            for idx in (-1, 0, 1, 2, 3, 9, 10)
        ],
        "lead_segments": segments,
        "beat_marks": _marks(rng, segments),
        "adverse_events": [
            (i, name, None if onset is None else naive_timestamp_at(onset), event_type)
            for i, (name, onset, event_type) in enumerate(
                [
                    ("long", -60 * m, "arrest")
                    for m in (0, 30, 30, 45.5, 120, 121, 360, 700, 5000)
                ]
                + [
                    ("a", 0, None),
                    ("a", None, "arrest"),
                    ("unknown", 0, "fall"),
                    ("a ", -1e-6, "fall"),
                ]
            )
        ],
    }


def _make_ecg_signal(seconds, fs=100):
    return np.round(
        generate_ecg(np.arange(0.4, seconds, 0.8), seconds, fs, noise=0.01), 3
    ).tolist()


def _make_samples(rng):
    rows = []
    for i, mv in enumerate(_make_ecg_signal(75)):
        if not (990 < i < 1010 or 2000 <= i < 3000 or i in (4000, 4100, 4101)):
            flatline_mv = (
                0.25
                if 3500 <= i < 5700
                or 900 <= i < 1200
                or 100 <= i <= 200
                or 300 <= i < 400
                else mv / 2
            )
            rows.append(
                (
                    "long",
                    -75 + i / 100,
                    mv,
                    NAN if i == 7000 else flatline_mv,
                    0.0 if i % 2 else -0.0,
                )
            )
    for n, name in enumerate(EDGE_CASE_NAMES):
        for i in range(n + 1):
            leads = [
                rng.choice([0.2, -2.5, 2.5, 2.6, NAN, INF, -INF, 1e-7, 3e38, 0.05])
                for _ in range(3)
            ]
            rows.append((name, -60.02 + i * 0.025 + i % 3 * 1e-6, *leads))
    rows += [
        ("edge", -10.01, 1, 1, 1),
        ("inside", -10.009999, 1, 1, 1),
        ("old", -86400 * 3, 1, 2, 3),
    ]
    return [
        (7 * i % 10007, 1 + i // 1500 % 3, name, naive_timestamp_at(t), *mv)
        for i, (name, t, *mv) in enumerate(rows)
    ]


def _make_heart_rates(rng):
    rows, rate = [], 80
    for minute in range(-800, 2):
        rate = (
            rng.choice([45, 50, 80, 100, 100.5, 110, 120, 121, 150])
            if rng.random() < 0.2
            else rate
        )
        if rng.random() < 0.93:
            leads = [
                rng.choice([rate] * 8 + [-1, rate + 10, rate + 10.5]) for _ in range(3)
            ]
            rows.append(
                (minute % 300, "long", 60 * minute + rng.choice([0, 0, 0, 30]), *leads)
            )
    for name in EDGE_CASE_NAMES[:8]:
        for t in (-7200, -180, -60.02, -60.02, -60, -2, -2, 0, 1e-6):
            rows.append(
                (
                    rng.randint(1, 3),
                    name,
                    t,
                    *[rng.choice([-1, -1, 59, 60, 130.5]) for _ in range(3)],
                )
            )
    rows += [
        (batch, name, t, 130, -1, 45) for batch, name, t, *_ in rng.sample(rows, 40)
    ] + rows[:1] * 300
    rows.append((1, "all failed", 0, -1, -1, -1))
    rng.shuffle(rows)
    return [
        (i, batch, name, naive_timestamp_at(t), *rates)
        for i, (batch, name, t, *rates) in enumerate(rows)
    ]


def _make_messages(rng):
    timestamp = "2024-11-03 01:00:00-05:00"
    lead_values = [
        "1.",
        ".5",
        "+1E+2",
        " 1\t",
        "-0",
        "1e-50",
        "1\r\n",
        "",
        ".",
        "nan",
        "Infinity",
        "1e40",
        "1f",
        "0x1",
        "١",
        "1 2",
    ]
    timestamp_values = [
        "2024-11-03 01:59:59.5-04:00",
        "2024-11-03 11:30:00.000001+05:30",
        "2024-11-03 05:30:00-00:30",
        "2024-11-04 00:00:00+18:00",
        "2024-11-04 00:00:00+18:01",
        "2024-02-30 01:00:00-05:00",
        "2024-11-03 24:00:00-05:00",
        "2024-11-03 01:00:60-05:00",
        "2024-11-03 01:00:00.1234567-05:00",
        "2024-11-03 01:00:00.-05:00",
        "2024-11-03T01:00:00-05:00",
        "2024-11-03 01:00:00Z",
        "2024-11-03 01:00:00",
        f"{timestamp}\n",
        f" {timestamp}",
    ]
    payloads = [
        None,
        "",
        ",",
        ",,,,",
        f"a,{timestamp},1,2",
        f"a,{timestamp},1,2,3,",
        f"a,{timestamp},1,2,{'9' * 5000}x",
    ]
    payloads += [
        f"lead{i},{timestamp},0,{lead},0" for i, lead in enumerate(lead_values)
    ]
    payloads += [f"time{i},{text},1,2,3" for i, text in enumerate(timestamp_values)]
    payloads += [
        f"{name},{timestamp},1,2,3"
        for name in [
            *EDGE_CASE_NAMES,
            "",
            "n" * 51,
            "😀" * 50,
            "two\nlines",
            "car\rriage",
        ]
    ]
    messages = [
        (rng.choice([-2, -1e-6, 0, 2, 4, 6.000001]), value) for value in payloads
    ]
    messages += [
        (-125, "junk comes first"),
        (5, make_message("old", -86400 * 3)),
        (-3, make_message("old", -86400 * 3)),
    ]
    for i, mv in enumerate(_make_ecg_signal(30)):
        t = -15 + i / 100
        messages.append(
            (
                round(t + rng.choice([0.1, 0.1, 0.5]), 1),
                make_message("long", t, mv, 2 * mv, mv / 10),
            )
        )
    new_york_timestamp = (
        utc_timestamp_at(1).astimezone(timezone(timedelta(hours=-5))).isoformat(" ")
    )
    messages += [(3, f"long,{new_york_timestamp},9,9,9")] * 900 + [
        (3, make_message("zero", 1, z, 0, 0)) for z in ("0", "-0.0")
    ]
    messages += [
        (10 + delay, make_message("a", -0.5 - i / 100))
        for i, delay in enumerate([0, 0, 0, 0, 1e-6, 5])
    ]
    messages += [(-14, make_message("ahead", 20 + i / 100)) for i in range(5)]
    message_ids = rng.sample(range(10 * len(messages)), len(messages))
    return [
        (message_id, message_id % 3, naive_timestamp_at(arrival), value)
        for message_id, (arrival, value) in zip(message_ids, messages)
    ]


def _make_signal_lines():
    dirty_lines = [
        "sample,I,II,III",
        "",
        "0,1,2",
        "0,1,2,3",
        "0,1,2,3",
        ",,,",
        "0, 1 ,nan,3,4",
        '"0,1",2,3',
        "0.1 0.2 0.3",
        "",
    ]
    files = {
        f"{name}_signals.txt": dirty_lines
        for name in [*EDGE_CASE_NAMES, "n" * 51, "x,y"]
    }
    files |= {
        f"a_signals.txt.{suffix}": dirty_lines[2:5]
        for suffix in ("0", "2", "02", "10", "old")
    }
    files |= {
        "only_signals.txt.1": dirty_lines,
        "notes.txt": dirty_lines,
        "lost_signals.txt": [""],
    }
    files["long_signals.txt"] = [
        f"{i},{mv},{2 * mv},0.1" for i, mv in enumerate(_make_ecg_signal(15))
    ]
    return [
        (name, i, line) for name, lines in files.items() for i, line in enumerate(lines)
    ]


def _make_metadata_files():
    valid_metadata = {
        "fs": 100,
        "n_sig": 3,
        "sig_len": 2**40,
        "units": ["mV", "a|b"],
        "sig_name": [],
        "diagnosis": "ŒDÈME",
    }
    contents = [
        '{"fs": "128", "n_sig": "-3", "sig_len": 1.5, "units": "mV", "sex": "F", "diagnosis": "œdème"}',
        '{"fs": 0, "n_sig": 99999999999, "age": 61, "sex": "f", "Sex": "M", "units": [1], "diagnosis": "all"}',
        '{"fs": 250} and more',
        '{"fs": 250}{"fs": 125}',
        '{\r\n "fs": 1.285e2,\r\n "age": "say \\"9\\u00e9\\"", "sex": "", '
        '"notes": {"fs": 1}, "diagnosis": null\r\n}\r\n',
        '{"fs": 250, "age": "cut',
        "",
        "[360]",
        "{'fs': 250}",
        '{"fs": "Infinity", "n_sig": true}',
        '{"fs": 250}] ',
        "{}",
    ]
    files = {
        f"{name}_metadata.txt": content
        for name, content in zip(EDGE_CASE_NAMES, contents)
    }
    return [
        *files.items(),
        ("long_metadata.txt", json.dumps(valid_metadata, indent=4)),
        ("readme.txt", '{"fs": 1}'),
    ]


def _make_archive_lines():
    header = "id,batchnum,signame,time,ecg1,ecg2,ecg3"
    valid_lines = [
        "1,1,old,2024-10-31 06:00:00.000000,9,9,9",
        "2,1,gone,2024-10-31 06:00:00,0.5,,1e40",
        '3,1,"say ""hi""",2024-11-03 05:58:59.980000,"1",2,""',
        '4,1,"x,y",2024-10-31 06:00:00,1,2,3',
        "5,1,gone ,2024-10-31 06:00:00,1,2,3",
    ]
    malformed_lines = [
        "",
        header,
        ",,,,,,",
        "6,1,gone,2024-10-3",
        "7,1,gone,2024-02-30 06:00:00,1,2,3",
        "8,1,gone,2024-10-31 06:00:01,1,#,3",
        "9,1,gone,2024-10-31 06:00:02,1,2,3,4",
        '10,1,"gone,2024-10-31 06:00:03,1,2,3',
        "1.5,1,gone,2024-10-31 06:00:04,1,2,3",
        " 12,1,gone,2024-10-31 06:00:05,1,2,3",
        "13,1,,2024-10-31 06:00:06,1,2,3",
    ]
    files = {
        "dump_1/00000.csv": [header, *valid_lines, *malformed_lines],
        "dump_1/00001.csv": [
            header,
            "20,2,gone,2024-10-31 06:00:00,7,7,7",
            *valid_lines,
        ],
        "dump_2/00000.csv": [header],
        "loose.csv": [valid_lines[1], valid_lines[0]],
    }
    return [
        (name, i, line) for name, lines in files.items() for i, line in enumerate(lines)
    ]


def _make_headers():
    comments = [
        ["<age>: 80 <sex>: F <diagnosis>: Aortic valve repair", "<ignored>: yes"],
        ["<a>: 1 <b>: x y <a>: 2"],
        ["no tags * here * at all", "<age>: 1"],
        [
            '<fs>: 250 <units>: u V <sig_len>: not known <Z>: \t1 <é>: "再\\ <😀>: 1 <～>: 2'
        ],
        ["<dx>: output <30 percent *urgent* <ward>: east"],
        ["<>: blank <empty>: <unfinished"],
        ["<"],
        [None, "<age>: 1"],
        [""],
        [],
        None,
    ]
    fields = [
        (360.0, 3, 10, ["mV"] * 3, ["I", None, "III"]),
        (128.5, None, None, None, []),
        (None, 0, 2**40, [None], None),
    ]
    return [
        (name, *fields[i % 3], comments[i % len(comments)])
        for i, name in enumerate(EDGE_CASE_NAMES)
    ]


def _make_segments():
    normal_ecg = _make_ecg_signal(8, 125)
    signals = [
        (125, normal_ecg),
        (125, normal_ecg),
        (128.5, _make_ecg_signal(6, 128.5)),
        (360, _make_ecg_signal(5, 360)),
        (90, _make_ecg_signal(6, 90)),
        (125, [*normal_ecg[:240], NAN, *normal_ecg[241:]]),
        (125, [*normal_ecg[:-1], -INF]),
        (100, [0.2] * 93),
        (100, [0.2, 0.05, -0.05, -0.06] * 100),
        (100, [-1.0] * 400),
        (2, [0.0, 1.0] * 10),
        (100, [0.3]),
        (100, [NAN]),
        (100, []),
    ]
    return [
        (i, EDGE_CASE_NAMES[i % 5], naive_timestamp_at(-30000 * i), "ecg1", fs, signal)
        for i, (fs, signal) in enumerate(signals)
    ]


def _marks(rng, segments):
    marks = [
        (99, 5, "N"),
        (0, -1, "N"),
        (0, 2**31 - 1, "V"),
        (0, -(2**31), None),
        (0, 70000, "N"),
    ] + [(0, 150, "N")] * 100
    for segment_id, *_, fs, signal in segments:
        beat_indices = [
            int(t * fs) + rng.randint(-2, 2)
            for t in np.arange(0.4, len(signal) / fs, 0.8)
        ]
        boundary_indices = [
            0,
            int(fs / 20),
            int(fs / 5),
            len(signal) - int(2 * fs / 5),
            len(signal) - 1,
            len(signal),
        ]
        extra_indices = (
            [beat_indices[1] + 1, beat_indices[2] + int(0.3 * fs), beat_indices[2]]
            if len(beat_indices) > 2
            else []
        )
        marks += [
            (segment_id, idx, rng.choice(["N", "N", "A", "V", None]))
            for idx in beat_indices + boundary_indices + extra_indices
        ]
    return marks

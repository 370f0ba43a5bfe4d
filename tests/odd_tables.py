"""Small tables of edge-case rows. All data, including the malformed text, is synthetic."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from quillmeter.plans.corpus_refresh import FILE_DROP_SCHEMA
from tests.support import RAW_SCHEMA, SEARCH_SCHEMA, ZONE_SCHEMA, make_trip

ARROW_TYPES = {
    "int": pa.int32(),
    "long": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

TEXTS = [
    "¡El NIÑO cantó una Canción!",
    "pingüino garçon très schön",
    "abc123 foo_bar 42 007 7 x² y",
    "don't re-use cafe\u0301s",
    "\u212aelvin \u0130stanbul ΟΔΟΣ",
    "\U0001d400abc def\U0001d400 \U0001d7d9x \U0001f600ok",
    "null\tNULL\u00a0nan\u2028\\N",
    "el sol el sol el sol el sol el sol el mar",
    "z" * 450,
    " \t ",
    "",
    None,
]

BOOK_LINES = [
    *[("a/libro.txt", 3 * i, text) for i, text in enumerate(TEXTS)],
    ("b/libro.txt", 1, "el niño"),
    ("b/libro.txt", 4_095, "canto, la la"),
    ("b/libro.txt", 4_096, "--"),
    ("b/libro.txt", 2**40, "la la sol"),
    ("b/c/don quijoté+1%20.txt", -5, "El mar y el sol"),
    ("b/c/don quijoté+1%20.txt", 0, "el sol"),
    ('it\'s, "quoted" [1] \\ #.TXT', 1, "sol ñu zorro el"),
    ("year=2026/x=1.txt", 1, "el mar"),
    ("a/no words.txt", 1, "1234 ..."),
    ("a/\U0001f600.txt", 1, "el sol"),
    ("a/\uff21.txt", 1, "el sol"),
    (None, 1, "el niño canto"),
    (None, 2, None),
]

NOON = datetime(2026, 3, 8, 12)
EVENING = datetime(2026, 3, 8, 20)
FILE_DROPS = [
    (1, "a/libro.txt", EVENING, "\ufeffEl sol\r\n\r\nnuevo\rfin"),
    (1, "a/libro.txt", EVENING, "\ufeffEl sol\r\n\r\nnuevo\rfin"),
    (2, "a/libro.txt", NOON, "viejo\n"),
    (3, "b/c/don quijoté+1%20.txt", NOON, "empate perdido"),
    (4, "b/c/don quijoté+1%20.txt", NOON, None),
    (5, "never/there.txt", NOON, None),
    (6, "a/_skip.txt", NOON, "oculto"),
    (7, "a/.hidden", NOON, "oculto"),
    (8, "a/_key=value", NOON, "oculto"),
    (9, "c/libro.txt", NOON, "sol\u2028luna\x0bsol\n\n"),
    (10, "c/empty.txt", NOON, ""),
    (11, "c/mark.txt", NOON, "\ufeff"),
    (12, "c/mark and break.txt", NOON, "\ufeff\n\ufeffdos"),
]

MAX_INT64 = 2**63 - 1
COUNT_LINES = [
    *[
        "sol\t2",
        "sol\t2",
        "Sol\t+3",
        "sol \t007",
        "\u00a0 luz\t \u2003-4 \t",
        "o\t1",
        "o\t-1",
    ],
    *[
        '"a"\t1',
        "\\N\t1",
        "\ufeffbom\t1",
        f"big\t{MAX_INT64}",
        f"big\t{MAX_INT64}",
        f"big\t-{MAX_INT64}",
    ],
    *[
        "mar\tx",
        "mar\t1.5",
        "mar\t1e3",
        "mar\t1,000",
        "mar\t٣",
        f"mar\t{MAX_INT64 + 1}",
        "luz\t1\t2",
    ],
    *["dos\t\t2", "notab", "key\t", "\t5", "", " ", None],
]
POSTING_LINES = [
    *[
        "sol\tb.txt",
        "sol\ta.txt",
        "sol\ta.txt",
        " sol\tÑ.txt\u3000",
        "sol\t a.txt",
        "sol \ta.txt",
    ],
    *["Sol\ta\tb", "'x'\t\"y\"", "notab", "key\t", "\tfile", "", None],
]

SEARCHES = [
    (1, "el sol", None),
    (2, "EL, SOL", "mar"),
    (3, "niño cantó", "..."),
    (4, "la la", None),
    (5, "sol sol", "sol"),
    (6, "¿?", "el"),
    (7, None, None),
    (8, "nino zorrro pinguno q xxxxxxxx", None),
    (9, "el sol", None),
    (10, "z" * 449, None),
]


def _make_trip_with_pickup(text: str | None, **columns) -> tuple:
    return make_trip(tpep_pickup_datetime=text, **columns)


RAW_TRIPS = [
    *[make_trip()] * 3,
    make_trip(delivery_date=date(2026, 2, 20)),
    make_trip(total_amount=-10.0),
    *[
        make_trip(vendorid=None, pulocationid=None, total_amount=amount)
        for amount in (7.0, -7.0, -7.0)
    ],
    make_trip("2026-01-05 18:10:00.9", tip_amount=0.0),
    make_trip("2026-01-05 18:10:00.9", tip_amount=-0.0),
    make_trip(
        "2026-01-05 18:20:00", total_amount=1.005, tip_amount=2.0, dolocationid=3
    ),
    make_trip("2026-01-05 18:30:01", trip_distance=2.675, dolocationid=1),
    make_trip(
        "2025-12-31 23:59:59", 20, pulocationid=2, dolocationid=3, payment_type=0
    ),
    make_trip(
        "2025-12-31 23:50:00", 10, pulocationid=3, dolocationid=999, payment_type=None
    ),
    make_trip(
        "2026-01-01 00:00:00",
        360,
        pulocationid=2,
        dolocationid=None,
        passenger_count=None,
    ),
    make_trip("2026-02-01 00:00:00", 361, tip_amount=-1.0),
    make_trip("2026-03-08 02:30:00", 1.2, tip_amount=3.0, pulocationid=77),
    make_trip("2026-03-02 02:30:00", 1, tip_amount=0.0, pulocationid=None),
    make_trip("2026-03-03 08:00:00", -5, fare_amount=None),
    make_trip("2000-12-31 23:59:59", tpep_dropoff_datetime=None),
    *[
        make_trip(minutes=5 + n % 4, total_amount=500.0, passenger_count=n or None)
        for n in range(12)
    ],
    *map(
        _make_trip_with_pickup,
        ["", "N/A", "2026-01-05 18:10:00", "\t123", "1.5", "١٢٣"],
    ),
    *map(_make_trip_with_pickup, [" +12 ", "-86401"]),
    *map(
        _make_trip_with_pickup,
        ["0", "1767636600", "1767636600123", "9" * 19, "1" * 20, None],
    ),
    *[make_trip(trip_distance=miles) for miles in (0.0, -1.0, None, 1e7)],
    *[
        make_trip(total_amount=amount, delivery_date=date(2026, 1, 1))
        for amount in (0.0, None)
    ],
]
REISSUED_TRIPS = [
    *[make_trip()] * 2,
    make_trip("2025-11-30 10:00:00", total_amount=3.33),
    make_trip("2026-02-10 10:00:00", trip_distance=0.0),
    _make_trip_with_pickup("N/A", total_amount=4.0),
    _make_trip_with_pickup("unreadable"),
]

FLEET_SCHEMA = (
    "provider long, started_at timestamp_ntz, ended_at timestamp_ntz, riders double, miles double, "
    "rate_code long, stored_flag string, start_zone long, end_zone long, pay_code long, "
    "fare double, extras double, tax double, tip double, tolls double, improvement double, "
    "charged double, congestion double, airport_fee double, hail_kind string"
)
FLEET_TRIPS = [
    (
        1,
        start,
        NOON,
        riders,
        1.5,
        rate,
        "N",
        1,
        2,
        1,
        *[1.0] * 6,
        12.5,
        None,
        0.0,
        "app",
    )
    for start, riders, rate in [
        (datetime(2026, 3, 8, 2, 30, 0, 900_000), 1.9, 2**31),
        (datetime(2000, 12, 31, 23, 59, 59, 999_999), -1.9, -(2**31)),
        (datetime(1969, 12, 31, 23, 59, 59, 500_000), 3e10, None),
        (None, None, 1),
    ]
]

TABLES = {
    "book_lines": ("file_path string, line_no long, line_text string", BOOK_LINES),
    "file_drops": (FILE_DROP_SCHEMA, FILE_DROPS),
    "count_pairs": (
        "shard_name string, pair_text string",
        [("s", text) for text in COUNT_LINES],
    ),
    "posting_pairs": (
        "shard_name string, pair_text string",
        [("s", text) for text in POSTING_LINES],
    ),
    "saved_searches": (SEARCH_SCHEMA, SEARCHES),
    "book_subjects": (
        "entry_id long, file_path string, subject string",
        [
            (1, "a/libro.txt", "tales"),
            (2, "a/libro.txt", "songs"),
            (3, "b/libro.txt", "songs"),
            (4, "b/libro.txt", None),
            (5, "year=2026/x=1.txt", "held out"),
            (6, "a/no words.txt", "unusable"),
            (7, "missing.txt", "unusable"),
        ],
    ),
    "documents": (
        "doc_id long, text string, lang string",
        [(n, text, ("es", "ES", None)[n % 3]) for n, text in enumerate(TEXTS + TEXTS)],
    ),
    "raw_trips": (RAW_SCHEMA, RAW_TRIPS),
    "reissued_trips": (RAW_SCHEMA, REISSUED_TRIPS),
    "fleet_trips": (FLEET_SCHEMA, FLEET_TRIPS),
    "taxi_zones": (
        ZONE_SCHEMA,
        [
            (1, "North", "Park", "core"),
            (2, "North", "Park", "outer"),
            (3, None, None, None),
        ],
    ),
}


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write each given table's rows to `folder` as Parquet, using its schema from `TABLES`."""
    for name, rows in tables.items():
        fields = [column.split() for column in TABLES[name][0].split(", ")]
        schema = pa.schema(
            [(field, ARROW_TYPES[type_name]) for field, type_name in fields]
        )
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def write_edge_case_tables(folder: Path, empty: bool = False) -> str:
    """Write every table to `folder` with its edge-case rows, or with no rows if `empty` is set."""
    tables = {name: [] if empty else rows for name, (_, rows) in TABLES.items()}
    return write_tables(folder, **tables)

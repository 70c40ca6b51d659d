"""Small synthetic extracts of the ``works`` database, covering the edge cases its schemas allow.

Values are sampled from short lists, so nulls, ties and duplicates are common. One hot key gets a third of
the changes, LSNs cross the sign bit, and timestamps fall into a daylight-saving gap.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from wakeline.queries.works import MAIN_LINES, MAIN_ROWS, NOW, SCHEMAS
from wakeline.runtime import as_schema
from wakeline.sources.extracts import SYSTEM_SCHEMAS

DST_GAP_TIME = datetime(2025, 3, 9, 2, 30, 0, 999_999)
HOT_ID = 7
IDS = [-(2**62), -65, -64, -1, 0, 63, 64, 2**53 + 1, 2**53 + 2, *range(1, 25)]
LSNS = [
    bytes.fromhex(f"0000{0x7F90 + 5 * index:04X}00FF80000001") for index in range(64)
]

TEXTS = [
    None,
    "",
    " ",
    "a",
    "a ",
    "A",
    "NULL",
    "é",
    "e\u0301",
    "\uff5e",
    "\U0001f600",
    'say "\\"\t\r\n\u2028',
]
NUMBERS = [None, 0.0, 0.1, -1.5, 1e-300, 1.7e308, 0.1 + 0.2]
TIMES = [
    None,
    DST_GAP_TIME,
    datetime(1969, 12, 31, 23, 59, 59, 999_500),
    datetime(1900, 1, 1),
    datetime.max,
]
COMMIT_TIMES = [
    DST_GAP_TIME,
    *(datetime(2025, 3, 23) + timedelta(hours=6 * step) for step in range(9)),
]
LINE_VALUES = [
    [None, -32768, 0, 32767],
    [
        None,
        *map(
            Decimal,
            [
                "0",
                "0.0001",
                "-922337203685477.5807",
                "100000000000000",
                "123456789012.3450",
            ],
        ),
    ],
    [None, 0.1, -3.4e38],
    [None, True, False],
    [None, date(1900, 1, 1), date.max],
    [None, "00:00:00.0000000", "23:59:59.9999999"],
    TIMES,
    [None, "2025-03-09 02:30:00.9999999 -08:00", "0001-01-01 00:00:00.1230000 -00:00"],
    [None, "", "6F9619FF-8B86-D011-B42D-00C04FC964FF"],
    [None, b"", b"\x00\xff\x80"],
    [*TEXTS, "long " * 4000],
]

# The columns of the two captured tables, with their type codes.
CAPTURED_COLUMNS = {
    "source_rows": {"id": 127, "time_created": 42, "str_field": 231, "float_field": 62},
    "wide_rows": {
        **{
            "id": 127,
            "line_no": 127,
            "qty": 52,
            "amount": 60,
            "ratio": 59,
            "is_open": 104,
            "due_date": 40,
        },
        **{
            "slot_time": 41,
            "edited_at": 42,
            "sent_at": 43,
            "row_guid": 36,
            "payload": 165,
            "note": 231,
        },
    },
}
COLUMN_NAMES = [
    "id",
    "ID",
    "İd",
    "id\n",
    "",
    "1st",
    "a b",
    "a,b:c",
    "Rn",
    "cdc_operation",
    "größe",
    "plain",
]


def make_edge_case_tables(seed):
    """Generate the rows of every extract, keyed by extract name."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_id():
        return HOT_ID if rng.random() < 1 / 3 else choice(IDS)

    def make_row(key):
        return key, choice(TIMES), choice(TEXTS), choice(NUMBERS)

    def make_wide_row(key, line_no):
        return key, line_no, *map(choice, LINE_VALUES)

    def add_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 5)
        return rng.sample(rows, len(rows))

    def make_cdc_metadata(count):
        return sorted(
            {
                (choice(LSNS), choice(LSNS[21:24]), choice([1, 2, 4]))
                for _ in range(count)
            }
        )

    def make_commit(txn):
        base_time = COMMIT_TIMES[txn // 6] + timedelta(
            microseconds=choice([0, 0, 3333])
        )
        end_time = choice([base_time] * 6 + [None, base_time - timedelta(days=1)])
        return (
            LSNS[txn],
            choice([None, base_time - timedelta(microseconds=choice([-1, 1500]))]),
            end_time,
        )

    def make_landing_row():
        merged_at = choice([None, None, *COMMIT_TIMES[:3]])
        return (
            choice([None, 1, 1, 2, 3, 4, 4, 4]),
            *make_row(random_id()),
            choice([None, *COMMIT_TIMES[:4] * 2]),
            merged_at,
        )

    source_rows = [make_row(key) for key in rng.sample(IDS, 20)]
    update_masks = [None, b"\x00", b"\x05", b"\x0e", b"\xff"]
    return {
        "source_rows": source_rows,
        "replica_rows": add_duplicates(
            source_rows[:10] + [make_row(random_id()) for _ in range(15)]
        ),
        "landing_rows": add_duplicates([make_landing_row() for _ in range(100)]),
        "change_log": add_duplicates(
            [
                (*metadata, choice(update_masks), *make_row(random_id()))
                for metadata in make_cdc_metadata(170)
            ]
        ),
        "wide_rows": [
            make_wide_row(key, line_no)
            for key in rng.sample(IDS, 10)
            for line_no in (1, 2)
        ],
        "wide_changes": add_duplicates(
            [
                (*metadata, *make_wide_row(random_id(), choice([1, 1, 2, 3])))
                for metadata in make_cdc_metadata(90)
            ]
        ),
        "commit_times": [make_commit(txn) for txn in range(2, 60) if txn % 11],
        "sync_control": _fixed_control_rows()
        + add_duplicates(_random_control_rows(rng)),
        **_make_catalog(rng),
    }


def make_empty_tables():
    """Generate extracts that are empty except for the catalog, the fixed control rows and one commit."""
    tables = make_edge_case_tables(0)
    catalog_only = {
        name: rows if name.startswith("catalog") else []
        for name, rows in tables.items()
    }
    return {
        **catalog_only,
        "sync_control": _fixed_control_rows(),
        "commit_times": [(LSNS[50], None, COMMIT_TIMES[1])],
    }


def write_extracts(tables, output_dir):
    """Write each table as ``<name>.parquet`` and return the output directory."""
    for name, declared_schema in {**SCHEMAS, **SYSTEM_SCHEMAS}.items():
        arrow_schema = to_arrow_schema(as_schema(declared_schema))
        records = [
            dict(zip(arrow_schema.names, row, strict=True)) for row in tables[name]
        ]
        pq.write_table(
            pa.Table.from_pylist(records, arrow_schema), output_dir / f"{name}.parquet"
        )
    return output_dir


def _fixed_control_rows():
    idle = (1, DST_GAP_TIME, DST_GAP_TIME)
    locked = (1, DST_GAP_TIME, None)
    never_run = (1, None, None)
    return [
        ("works", "source_rows", LSNS[44], MAIN_ROWS, *idle),
        ("works", "source_rows", LSNS[3], MAIN_ROWS, 0, None, None),
        ("works", "source_rows", None, "dw.fresh.source_rows", *never_run),
        ("works", "source_rows", LSNS[63], "dw.ahead/../*.Source Rows", *idle),
        ("works", "source_rows", LSNS[20], "", *locked),
        ("works", "wide_rows", LSNS[30], MAIN_LINES, *locked),
        ("works", "wide_rows", None, "dw.fresh.wide_rows", *idle),
    ]


def _random_control_rows(rng):
    sync_times = [
        None,
        DST_GAP_TIME,
        NOW - timedelta(hours=6),
        NOW - timedelta(hours=6, microseconds=1),
    ]
    column_values = [
        ["works", "works", "WORKS"],
        ["t1", "t2", "T1", "dropped"],
        [None, LSNS[0], LSNS[2], LSNS[11], LSNS[30], LSNS[59], LSNS[63]],
        [None, "dw.a.t", "dw.a.t_changes", "dw.b.t", "dw.c.t", "dw.d.t"],
        [1, 1, 1, 0, 2, None],
        sync_times,
        sync_times,
    ]
    return [tuple(map(rng.choice, column_values)) for _ in range(70)]


def _make_catalog(rng):
    tables, columns, index_columns = [], [], []
    for object_id, (name, type_codes) in enumerate(CAPTURED_COLUMNS.items()):
        tables.append((object_id, "dbo", name, True))
        columns += [
            (object_id, column_id, column, code, code)
            for column_id, (column, code) in enumerate(type_codes.items(), 1)
        ]
        index_columns += [
            (object_id, 1, True, column_id, column_id)
            for column_id in range(1, object_id + 2)
        ]
    for object_id in range(2, 40):
        tables.append(
            (
                object_id,
                rng.choice(["dbo", "dbo", "DBO"]),
                f"t{object_id // 2}",
                rng.random() < 0.8,
            )
        )
        for column_id in rng.sample(range(1, 6), rng.randrange(4)):
            type_codes = rng.choice(
                [(56, 56), (56, 56), (231, 256), (231, 999), (56, 256), (250, 250)]
            )
            columns.append(
                (object_id, column_id, rng.choice(COLUMN_NAMES), *type_codes)
            )
        for index_id in (1, 2):
            is_key = rng.random() < 0.6
            index_columns += [
                (object_id, index_id, is_key, column_id, rng.randrange(3))
                for column_id in rng.sample(range(6), 2)
            ]
    known_codes = {
        56,
        250,
        *(
            code
            for type_codes in CAPTURED_COLUMNS.values()
            for code in type_codes.values()
        ),
    }
    return {
        "catalog_tables": tables[:-1],
        "catalog_columns": columns,
        "catalog_index_columns": index_columns,
        "catalog_types": [
            (256, 231, "alias"),
            *((code, code, f"type {code}") for code in sorted(known_codes)),
        ],
    }

"""Small edge-case datasets. All data, including the malformed lines and payloads, is synthetic."""

import json
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.sources.datasets import SCHEMAS
from tests.support import at

MAX_LONG = 2**63 - 1
MIB = 1024 * 1024


def make_log_line(
    phone: str,
    up_flow: object,
    down_flow: object,
    time: object = 1715000000000,
    site: str = "news",
) -> str:
    return "\t".join(
        map(
            str,
            [
                time,
                phone,
                "ap",
                "10.0.0.1",
                "host",
                site,
                1,
                1,
                up_flow,
                down_flow,
                200,
            ],
        )
    )


def make_student(
    name: object,
    student_id: object = "1",
    class_name: object = "A",
    **overrides: object,
) -> dict:
    info = {"student_id": student_id, "class": class_name}
    return {
        "name": name,
        "info": info,
        "score": {"understanding": "70", "programming": "80"},
        **overrides,
    }


_LOG_LINES = [
    make_log_line("1", 10, 20),
    make_log_line("1", 10, 20),
    make_log_line("1", "+7", "007", time=1715003600000),
    make_log_line("1", -5, -6, time="171500000000"),
    make_log_line("", 1, 2, site='"quoted'),
    make_log_line("1 ", 3, 4, time="0000000000001", site=" padded "),
    make_log_line("😀", 1, 1),
    make_log_line("～", 1, 1),
    make_log_line("big", MAX_LONG, 0),
    make_log_line("big", 5, 0),
    make_log_line("big", -9, 0),
    make_log_line("2", MAX_LONG + 1, 0),
    make_log_line("2", " 1", 0),
    make_log_line("2", "1\u2028", 0),
    make_log_line("2", "١", 0),
    make_log_line("2", "1.0", 0),
    make_log_line("2", "", 3),
    make_log_line("3", 1, 2) + "\textra" * 30_000,
    "\t".join("abcdefgh") + "\t1\t2",
    "\t".join("abcdefgh") + "\t1\t\t\t",
    "#\tcomment\t\t\t\tnews",
    "\t" * 12,
    "",
]

_PAYLOADS = [
    None,
    "",
    "[]",
    " [ ]\n",
    "{}",
    "null",
    '"[]"',
    "[] trailing",
    "[],[]",
    "[]]",
    "['single']",
    json.dumps([make_student("Cut")])[:-2],
    json.dumps(make_student("Bare object")),
    json.dumps([None, "n/a", 5, [], {}, [make_student("Nested")], make_student("Ann")]),
    json.dumps(
        [json.dumps(make_student("Encoded twice")), make_student('{"brace', "2")]
    ),
    json.dumps(
        [
            make_student("Ann", "001", "B"),
            make_student("Ann", "1", "C"),
            make_student("ann ", 3, True),
        ],
        indent=1,
    ),
    json.dumps(
        [
            make_student(""),
            make_student(None),
            make_student("No class", class_name=None),
            make_student(17, "X9"),
        ]
    ),
    json.dumps(
        [
            make_student("Text family", info="{}"),
            make_student("List family", score=[]),
            make_student("Empty", info={}),
        ]
    ),
    json.dumps(
        [
            make_student("Zoë", "9" * 19, {"a": [1, None]}, housing={"room": "1"}),
            make_student("Zoe\u0308", "4", ""),
        ]
    ),
    '[{"name":"Twice","info":{"a":"1","":null,"a":"2"},"score":{"b":"\\u00e9\\n"}}]',
]

_NOON = at("2024-05-12 12:00")
_MUTATIONS = [
    ("Ann", "put", "info", "class", "A", 0),
    ("Ann", "put", "info", "class", "B", 0),
    ("Ann", "put", "info", "student_id", "001", 0),
    ("Ann", "put", "score", "understanding", "70", 0),
    ("Ann", "put", "score", "programming", "75", 0),
    ("Ann", "put", "score", "programming", "late and older", -48),
    ("Ann", "put", "score", "", None, 12),
    ("Ann", "put", "Score", "x", "undeclared", 0),
    ("Ann", "put", None, "x", "no family", 0),
    ("Ann", "put", "info", None, "no qualifier", 0),
    ("Bob", "put", "info", "class", "tied with the delete", 24),
    ("Bob", "put", "info", "note", "before the delete", 0),
    ("Bob", "delete", "info", "other", "ignored", 24),
    ("Bob", "delete", None, None, None, 24),
    ("Bob", "delete", None, None, None, -1),
    ("Bob", "put", "score", "understanding", "090", 25),
    ("Bob", "put", "score", "programming", "100", 25),
    ("Cy", "put", "score", "programming", "50", 0),
    ("Cy", "put", "score", "programming", None, 30),
    ("Cy", "put", "score", "understanding", "5", 0),
    ("Cy", "put", "score", "understanding", "5", 30),
    ("Cy", "put", "info", "student_id", None, 0),
    ("Cy", "put", "info", "class", "B", 0),
    ("Ghost", "delete", None, None, None, 0),
    ("", "put", "info", "student_id", "2", 0),
    ("😀", "put", "info", "student_id", "77", 0),
    ("～", "put", "info", 'q"\\', ' a,"b"\r\n\\N\r\\', 0),
    ("～", "put", "info", "class", "", 0),
    *(("Wide", "put", "score", f"quiz_{i}", str(i), i) for i in range(40)),
]

_TEXTS = [
    "",
    "   ",
    " lomi  tave  ",
    "lomi tave ul ul ul ek oth",
    "lomi tave ul ul ul ek oth",
    "Lomi\tvrano dorim kelu brani",
    "geek starts, ends geek",
    "a geeky word g geekeek gek GEEK",
    "é e\u0301 😀 ～ \u2028 \u00a0",
    "one",
    "one two",
    " ".join(f"w{i}" for i in range(700)),
]

_STORED_TEXTS = [
    "",
    "one two geek three",
    "one two geek ",
    "one two geeek three four",
    "  geek a b c geeek ",
    "geek a\tgeek b geeky g geekeek",
    "a b geek geek",
    "a b geek\u2028",
    f"a g{'e' * 256}k b g{'e' * 257}k gek 😀",
]

_TREE = [
    (1, None, "source", "data", None),
    (2, 1, "source", "src", None),
    (3, 2, "source", "a b%20[x].gz", b"not gzip"),
    (4, None, "source", ".hidden", b""),
    (5, None, "source", "_empty", None),
    (6, None, "source", "data.txt", b"same"),
    (7, None, "source", "blocked", None),
    (8, 7, "source", "inner", None),
    (9, 8, "source", "😀:*", b"x"),
    (10, None, "source", "was-dir", b"file now"),
    (11, None, "source", "～", b"abc"),
    (12, 999, "source", "orphan", None),
    (13, 12, "source", "below orphan", b"lost"),
    (14, None, "source", "line\nbreak", b"longer"),
    *((100 + i, 99 + i if i else None, "source", "d", None) for i in range(18)),
    (201, None, "target", "data.txt", b"same"),
    (202, None, "target", "blocked", b"a file"),
    (203, None, "target", "was-dir", None),
    (204, 203, "target", "old", b"old"),
    (205, None, "target", "～", b"abd"),
    (206, None, "target", "DATA", None),
    (207, None, "target", "line\nbreak", b"short"),
    (208, None, "target", "_empty", None),
]

_REQUESTS = [
    (1, "by.size", "MANAGED", "parquet", ["dt"], None, None),
    (2, "by.count", "MANAGED", None, ["dt"], [], 7),
    (3, "flat", "MANAGED", "orc", [], None, 4),
    (4, "external", "EXTERNAL", "hive", ["dt"], None, 3),
    (
        5,
        "selected",
        "MANAGED",
        "orc",
        ["dt"],
        [("dt", "1"), (None, "x"), ("zone", None), None],
        2,
    ),
    (6, "no.match", "MANAGED", "orc", ["dt"], [("dt", "")], 0),
    (7, "too.few", "MANAGED", "orc", ["dt"], None, 1000),
    (8, "too.many", "MANAGED", "orc", ["dt"], None, 2),
    (9, "no.files", "MANAGED", "orc", [], None, 1),
]
_FILE_SIZES = [
    0,
    0,
    128 * MIB,
    0,
    1,
    3000 * MIB,
    0,
    0,
    64 * MIB,
    64 * MIB,
    1,
    127 * MIB,
    2**60,
]

_TRANSACTIONS = [
    (1, 100, "2024-05-09 00:30", "2024-05-09 00:30", 1),
    (1, 101, "2024-05-09 03:10", "2024-05-09 03:10", 41),
    (1, 5000, "2024-05-09 04:00", "2024-05-09 04:00", 2),
    (1, 5000, "2024-05-09 04:00", "2024-05-09 04:00", 2),
    (2, -3, "2024-05-09 09:00:05", "2024-05-09 09:01", 40),
    (2, -4, "2024-05-09 08:59:59.999999", "2024-05-09 09:02", 42),
    (2, 0, "2024-05-09 04:10", "2024-05-09 09:02", 43),
    (2, 9, "2024-05-10 01:00", "2024-05-10 01:00", 44),
    (3, 2**62, "2024-03-10 02:30", "2024-03-10 02:30", 3),
    (3, 2**62 - 3, "2024-03-10 02:31", "2024-03-10 02:30", 3),
    (3, -MAX_LONG, "2024-03-10 09:31", "2024-03-10 09:31", 3),
    (4, 7, "1969-12-31 23:59:59.5", "2024-05-09 10:00", 4),
    (None, 1, "2024-05-20 00:00", "2024-05-09 00:00", 5),
    (5, None, "2024-05-09 01:00", "2024-05-09 01:00", 6),
    (5, 1, None, "2024-05-09 01:00", 1),
]

_MESSAGES = [
    (-3, "1,100,2024-03-10 00:30:00"),
    (-3, "+1,101,2024-03-10 02:10:00.5"),
    (-3, "2,50,2024-03-10 09:00:05"),
    (-3, "9,-7,1969-12-31 23:59:59.999"),
    (2, "1,999,2024-03-10 00:40:00"),
    (2, "1,7,2024-03-10 08:59:00"),
    (2, "2,51,2024-03-10 05:00:00"),
    (2, "2,1,2024-03-10 11:00:04.999"),
    (5, "only,broken,here"),
    (10, f"3,{MAX_LONG},2024-03-10 09:00:00"),
    (10, f"3,{MAX_LONG},2024-03-10 09:00:00"),
    (10, "3,1,2024-03-11 00:00:00"),
    (10, None),
    (10, ""),
    (10, " "),
    (10, "1,2"),
    (10, "1,2,2024-03-10 00:00:00,"),
    (10, f"1,{MAX_LONG + 1},2024-03-10 00:00:00"),
    (10, '"1",2,2024-03-10 00:00:00'),
    (10, "1,2,2023-02-29 00:00:00"),
    (10, "1,2,2024-03-10 24:00:00"),
    (10, "1,2,2024-03-10 23:59:60"),
    (10, "1,2,0000-01-01 00:00:00"),
    (10, "1,2,2024-03-10 00:00:00.1234"),
    (10, "1,2,2024-03-10 00:00:00."),
    (10, "1,2,2024-03-10T00:00:00"),
]

EDGE_CASE_ROWS = {
    "traffic_log": [
        (f"{'_.aB%é[ '[i % 8]}.log", 3 * i, line) for i, line in enumerate(_LOG_LINES)
    ],
    "students": [(1, "Ann"), (2, None), (3, "ann "), (0, ""), (5, "Ann"), (6, "Cy")],
    "name_requests": [
        (i, student_id, _NOON + timedelta(minutes=i))
        for i, student_id in [
            *enumerate([1, 2, 0, None, -1, 99, 99, *[1] * 20]),
            (5, 99),
            (0, 1),
            (3, None),
        ]
    ],
    "student_uploads": [
        (-i, _NOON + timedelta(hours=i % 2), payload)
        for i, payload in enumerate(_PAYLOADS)
    ],
    "cell_mutations": [
        (mutation_id, *mutation, _NOON + timedelta(hours=hours))
        for mutation_id, (*mutation, hours) in [
            *enumerate(_MUTATIONS),
            *enumerate(_MUTATIONS[:14]),
        ]
    ],
    "text_lines": [
        *(
            (file_id, 5 * i, text)
            for i, text in enumerate(_TEXTS)
            for file_id in (i % 3, 70_000 + i % 2)
        ),
        (-1, 1, "\ufefflomi Lomi vrano"),
        (9, 1, " "),
        (10, 1, "dorim"),
    ],
    "filler_lines": [
        *((i % 2 * 8, 7 * i, text) for i, text in enumerate(_STORED_TEXTS)),
        (1, 1, " "),
        (9, 1, "new"),
    ],
    "fs_entries": [
        *((*entry, content is None, content) for *entry, content in _TREE),
        (15, 1, "source", "null bytes", False, None),
    ],
    "catalog_tables": _REQUESTS,
    "table_files": [
        (table_id, path, name, size)
        for table_id in (*range(1, 9), 404)
        for path, count in (("dt=1", 13), ("dt=10", 3), ("", 3))
        for name, size in [
            ("_SUCCESS", 0),
            (".crc", 8),
            *((f"p{i:02d}", _FILE_SIZES[i]) for i in range(count)),
        ]
    ],
    "account_transactions": [
        (account_id, amount, event_time and at(event_time), at(received_at), load_id)
        for account_id, amount, event_time, received_at, load_id in _TRANSACTIONS
    ],
    "transaction_topic": [
        (offset, *message) for offset, message in enumerate(_MESSAGES)
    ],
}


def write_datasets(output_dir: Path, rows_by_dataset: dict[str, list[tuple]]) -> str:
    """Write one Parquet file per dataset; datasets missing from ``rows_by_dataset`` are written with no rows."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_dataset.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)

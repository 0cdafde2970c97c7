"""Random synthetic datasets with low-cardinality values, so that ties, duplicates and boundary cases are common."""

import json
from datetime import datetime, timedelta
from random import Random

from tests.odd_rows import MIB, make_log_line
from tests.support import at

_NAMES = ["Ann", "ann", "Ann ", "Bob", "Cy", "", "😀", "～", *"defghijk"]
_WORDS = [
    "lomi",
    "Lomi",
    "tave",
    "ul",
    "ul",
    "ek",
    "oth",
    "dorim",
    "kelu",
    "brani",
    "vrano",
    "",
    "geek",
    "geeek",
    "g",
]


def random_rows(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    requests = [
        (i, rng.choice([*range(-3, 22), None]), _random_timestamp(rng))
        for i in range(90)
    ]
    return {
        "traffic_log": _random_traffic_log(rng),
        "students": [
            (i, rng.choice([*_NAMES, None])) for i in rng.sample(range(-2, 20), 14)
        ],
        "name_requests": _shuffle_with_duplicates(rng, requests),
        "student_uploads": [
            (i, _random_timestamp(rng, hours=2), _random_payload(rng))
            for i in rng.sample(range(99), 30)
        ],
        "cell_mutations": _shuffle_with_duplicates(
            rng, [_random_mutation(rng, i) for i in range(400)]
        ),
        "text_lines": _random_lines(rng, range(25), 200),
        "filler_lines": _random_lines(rng, range(20, 30), 150),
        "fs_entries": _random_tree(rng, "source", 0)
        + _random_tree(rng, "target", 1000),
        "catalog_tables": [_random_compaction_request(rng, i) for i in range(40)],
        "table_files": _random_file_listing(rng),
        "account_transactions": _shuffle_with_duplicates(
            rng, [_random_transaction(rng) for _ in range(400)]
        ),
        "transaction_topic": [_random_message(rng, i) for i in range(200)],
    }


def _shuffle_with_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    return rng.sample(rows, len(rows))


def _random_timestamp(
    rng: Random, base_time: str = "2024-05-13", hours: int = 8
) -> datetime:
    return at(base_time) + timedelta(
        hours=rng.randint(-hours, hours),
        seconds=rng.choice([0, 0, 5, 4.999, 60, -0.001]),
    )


def _random_traffic_log(rng: Random) -> list[tuple]:
    flows = [0, 1, 1, 2, -1, "+2", "", "x"]
    timestamps = [1715040000000 + 1_800_000 * step for step in range(-12, 12)]
    lines = [
        make_log_line(
            rng.choice(_NAMES), *rng.choices(flows, k=2), rng.choice([*timestamps, ""])
        )
        for _ in range(250)
    ]
    return [
        (f"{rng.randrange(9)}.log", i, line)
        for i, line in enumerate(rng.choices(lines, k=400))
    ]


def _random_payload(rng: Random) -> str:
    def random_family(*qualifiers: str) -> dict | None:
        choices = [*map(str, range(25)), "07", 7, "", None]
        values = {
            qualifier: rng.choice(choices)
            for qualifier in qualifiers
            if rng.random() < 0.95
        }
        return values if rng.random() < 0.95 else None

    def random_element() -> object:
        record = {
            "name": rng.choice(_NAMES),
            "info": random_family("student_id", "class", "note"),
            "score": random_family("understanding", "programming"),
        }
        return record if rng.random() < 0.9 else rng.choice([None, "n/a", 3, [record]])

    payload = json.dumps([random_element() for _ in range(rng.randrange(6))])
    return payload if rng.random() < 0.9 else payload[:-1]


def _random_mutation(rng: Random, mutation_id: int) -> tuple:
    columns = [
        ("info", "class"),
        ("info", "student_id"),
        ("score", "understanding"),
        ("score", "programming"),
    ]
    column = rng.choice(
        [
            *columns,
            *columns,
            ("info", ""),
            ("score", "class"),
            ("Info", "class"),
            ("info", None),
        ]
    )
    value = rng.choice([*map(str, range(12)), "007", "1000", "", None])
    return (
        mutation_id,
        rng.choice(_NAMES),
        "delete" if rng.random() < 0.04 else "put",
        *column,
        value,
        _random_timestamp(rng, hours=2),
    )


def _random_lines(rng: Random, file_ids: range, count: int) -> list[tuple]:
    return [
        (rng.choice(file_ids), i, " ".join(rng.choices(_WORDS, k=rng.randrange(8))))
        for i in range(count)
    ]


def _random_tree(rng: Random, side: str, first_id: int) -> list[tuple]:
    entries, directory_ids = {}, [None, None]
    for entry_id in range(first_id, first_id + 120):
        parent_id = rng.choice(directory_ids)
        name = rng.choice(["a", "a.b", "a b", "A", ".a", "é"])
        is_dir = rng.random() < (0.9 if name == "a" else 0.3)
        if (parent_id, name) not in entries:
            entries[parent_id, name] = (
                entry_id,
                parent_id,
                side,
                name,
                is_dir,
                rng.choice([None, b"", b"x", b"y", b"xy"]),
            )
            directory_ids += [entry_id] * is_dir
    return list(entries.values())


def _random_compaction_request(rng: Random, table_id: int) -> tuple:
    partition_spec = rng.choice(
        [
            None,
            None,
            [],
            [("dt", "1")],
            [("dt", None), ("zone", "n")],
            [("dt", "1"), ("dt", "2")],
        ]
    )
    table_type = rng.choice(["MANAGED", "MANAGED", "MANAGED", "EXTERNAL"])
    return (
        table_id,
        f"t{table_id}",
        table_type,
        None,
        rng.choice([[], ["dt"]]),
        partition_spec,
        rng.choice([None, 0, 0, 0, *range(1, 24, 2)]),
    )


def _random_file_listing(rng: Random) -> list[tuple]:
    paths = ["", "dt=1", "dt=11", "dt=1/zone=n", "dt=2/zone=n", "dt=2/zone=N"]
    sizes = [0, 0, 1, 32 * MIB, 64 * MIB, 64 * MIB, 128 * MIB, 128 * MIB + 1]
    return [
        (
            rng.choice([0, rng.randrange(42), rng.randrange(42)]),
            rng.choice(paths),
            name,
            rng.choice(sizes),
        )
        for name in (f"{rng.choice('ppppP_.')}{i}" for i in range(1500))
    ]


def _random_transaction(rng: Random) -> tuple:
    amount = rng.choice([None, -7, -1, 0, 1, 1, 2, 3, 10, 11, 21, 2**33])
    event_time = _random_timestamp(rng, "2024-05-10", hours=20)
    received_at = event_time + timedelta(hours=rng.choice([0, 0, 0, 1, 6, 12]))
    return (
        rng.choice([*range(9), None]),
        amount,
        rng.choice([event_time] * 19 + [None]),
        received_at,
        rng.randint(34, 48),
    )


def _random_message(rng: Random, offset: int) -> tuple:
    batch_no = rng.randrange(4)
    event_time = _random_timestamp(rng, hours=3) + timedelta(hours=3 * batch_no)
    return (
        offset,
        batch_no,
        f"{rng.choice([*range(6), ''])},{rng.randint(-5, 9)},{event_time.isoformat(' ', 'milliseconds')}",
    )

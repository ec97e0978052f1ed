"""Small edge-case versions of all standard tables. All rows, including the malformed lines, are synthetic.

They cover nulls, duplicates, extreme ids, ties, timestamps on every window boundary, and a hot user and item.
"""

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from reelkin.sources.tables import SCHEMAS
from reelkin.sources.text import LINE_TABLE_SCHEMA

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}

USER_IDS = [*range(1, 37), 0, -4, 5_000_000_001, 2**63 - 1]
ITEM_IDS = [*range(1, 27), 100, 0, -3, 3_000_000_002, -(2**63)]
RATING_VALUES = [0.0, 0.5, 1.0, 2.5, 3.0, 3.25, 4.0, 4.0, 4.5, 5.0, -1.0, 10.0]
BOUNDARY_TIMESTAMPS = [
    datetime(2024, month, 1, tzinfo=timezone.utc) for month in (4, 7, 7, 10, 10, 11, 12)
]
TIME_OFFSETS = [
    timedelta(hours=hours, microseconds=micros)
    for hours in (0, 1, 3, 6, 24, -24)
    for micros in (0, 0, 1, -1)
]
EDGE_CASE_NUMBERS = [
    *["", " ", "007", "+7", " 7 ", "7\xa0", "12.0", "\\N"],
    *["NaN", "1e999", "4.", ".5", "25e-1", "9" * 21, "\u0663", "7d"],
]
TITLES = [
    *["Salt", "salt", " Padded ", "Salt, Pepper", "Part 2: Return", '"Quoted"'],
    *["Tab\there", "Caf\xe9", "Cafe\u0301", "null", "Two\u2028lines"],
]


def generate_tables(seed: int = 11) -> dict[str, list[tuple]]:
    """Generate the rows of every table, keyed by table name."""
    rng = random.Random(seed)

    def random_user():
        return 1 if rng.random() < 0.3 else rng.choice(USER_IDS)

    def random_item():
        return 2 if rng.random() < 0.3 else rng.choice(ITEM_IDS)

    def random_time():
        return rng.choice(BOUNDARY_TIMESTAMPS) + rng.choice(TIME_OFFSETS)

    def random_rating():
        return rng.choice(RATING_VALUES)

    def maybe_corrupt(value, *replacements):
        return value if rng.random() < 0.93 else rng.choice([None, *replacements])

    def add_duplicates(rows: list) -> list:
        rows = rows + rng.choices(rows, k=len(rows) // 8) + rows[:1] * 10
        return rng.sample(rows, len(rows))

    def fuzz_number(value) -> str:
        return str(value) if rng.random() < 0.96 else rng.choice(EDGE_CASE_NUMBERS)

    def random_rating_text() -> str:
        return fuzz_number(random_rating())[:7]

    def generate_lines(name: str, count: int, make_line) -> list[tuple]:
        prefixes = [""] * 4 + [" ", "\t", "\x01"]
        suffixes = [""] * 5 + [" ", ",", ",,", "\t", ":", ",x", "\tx", ":x", ", \tx"]
        lines = [
            rng.choice(prefixes) + make_line() + rng.choice(suffixes)
            for _ in range(count)
        ]
        lines = add_duplicates(
            [
                *lines,
                "",
                " \t ",
                "user,item,rating",
                "5",
                "5,",
                "5,,",
                "5,,x",
                "5, ,",
                "5\t",
                "1;2;3",
            ]
        )
        rows = [
            (3 * index + 1, f"{name}-{rng.randrange(3)}.txt", line)
            for index, line in enumerate(lines)
        ]
        return rng.sample(rows, len(rows))

    non_finite = (float("nan"), float("inf"))
    ratings = [
        (
            maybe_corrupt(random_user()),
            maybe_corrupt(random_item()),
            maybe_corrupt(random_rating(), *non_finite),
            maybe_corrupt(random_time()),
            random_time(),
        )
        for _ in range(520)
    ]
    chain_edges = [
        (200 + 2 * link + user_offset, 300 + link + item_offset)
        for link in range(6)
        for user_offset in (0, 1)
        for item_offset in (0, 1)
    ]
    similar_user_edges = [
        (user_id, item_id)
        for user_id in (400, 401, 402)
        for item_id in ITEM_IDS[: 12 + user_id // 402]
    ]
    ratings += [
        (*pair, 4.0, BOUNDARY_TIMESTAMPS[0], random_time())
        for pair in [*chain_edges, *similar_user_edges, (500, 501)]
    ]
    ratings += [
        (user_id, 600, 0.0, random_time(), random_time()) for user_id in (400, 401, 402)
    ]
    watch_events = [
        (
            maybe_corrupt(random_user(), 700),
            maybe_corrupt(random_item(), 701),
            maybe_corrupt(random_time()),
            random_time(),
        )
        for _ in range(600)
    ]
    change_types = ["set"] * 6 + ["remove"] * 4 + ["close", "SET", None]
    changes = [
        (
            change_id,
            maybe_corrupt(random_user()),
            maybe_corrupt(random_item()),
            rng.choice(change_types),
            maybe_corrupt(random_rating(), *non_finite),
            maybe_corrupt(random_time()),
        )
        for change_id in range(-5, 120)
    ]

    def random_history() -> str:
        return ",".join(
            f"{fuzz_number(random_item())}:{random_rating_text()}"
            for _ in range(rng.randrange(1, 7))
        )

    def random_matrix_line() -> str:
        item_a = random_item()
        return f"{fuzz_number(item_a)}:{fuzz_number(maybe_corrupt(random_item(), 800))}\t{fuzz_number(0 if item_a == 5 else rng.randrange(9))}"

    return {
        "ratings": add_duplicates(ratings),
        "watch_log": add_duplicates(
            [
                *watch_events,
                (702, None, None, random_time()),
                (None, 703, random_time(), random_time()),
            ]
        ),
        "rating_changes": add_duplicates(changes),
        "titles": [
            (item_id, rng.choice([None, *TITLES])) for item_id in [*ITEM_IDS[4:], 900]
        ],
        "rating_lines": generate_lines(
            "ratings",
            260,
            lambda: f"{fuzz_number(random_user())},{fuzz_number(random_item())},{random_rating_text()}",
        ),
        "request_lines": generate_lines(
            "requests",
            90,
            lambda: f"{fuzz_number(random_user())}\t{fuzz_number(maybe_corrupt(random_item(), 801))}\t{random_rating_text()}",
        ),
        "watch_lines": generate_lines(
            "watched",
            120,
            lambda: f"{fuzz_number(random_user())},{fuzz_number(random_item())}",
        ),
        "title_lines": generate_lines(
            "titles", 45, lambda: f"{fuzz_number(random_item())},{rng.choice(TITLES)}"
        ),
        "history_lines": generate_lines(
            "histories", 90, lambda: f"{fuzz_number(random_user())}\t{random_history()}"
        ),
        "matrix_lines": generate_lines("matrix", 420, random_matrix_line),
        "score_lines": generate_lines(
            "scores",
            260,
            lambda: f"{fuzz_number(random_user())}\t{fuzz_number(random_item())}:{fuzz_number(random_rating() / 7)}",
        ),
    }


def write_parquet_file(table_name: str, rows: list[tuple], path: Path) -> None:
    """Write rows of a standard table as one Parquet file."""
    fields = [
        column.split()
        for column in SCHEMAS.get(table_name, LINE_TABLE_SCHEMA).split(", ")
    ]
    columns = {
        name: pa.array([row[index] for row in rows], ARROW_TYPES[dtype])
        for index, (name, dtype) in enumerate(fields)
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def write(tables: dict[str, list[tuple]], data_dir: Path) -> str:
    """Write each table to ``data_dir`` as Parquet and return the directory path."""
    for table_name, rows in tables.items():
        write_parquet_file(table_name, rows, data_dir / f"{table_name}.parquet")
    return str(data_dir)

"""A small synthetic search log with nulls, duplicates, ties and malformed text."""

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfrank.schema import TABLES, Table
from shelfrank.sources.parquet import DELIVERIES_DDL

NAN = float("nan")

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_DDL = {
    **{table.name: table.ddl for table in TABLES},
    "delivered_files": DELIVERIES_DDL,
}
_DDL["withheld_clicks"] = _DDL["search_clicks"]

_ITEMS = [0, 999_999_999_999_999_999, *range(1, 15)]
_INVALID_IDS = [
    "",
    "NA",
    " 3",
    "4 ",
    "-5",
    "+6",
    "7x",
    "1.0",
    "\u0663",
    "8\n",
    "1234567890123456789",
]
_SEARCH_STRINGS = [
    *(
        "red,shoe",
        "red,shoe",
        "red,shoe",
        "shoe,red",
        "Red,shoe",
        "red, shoe",
        "red,red,shoe",
    ),
    *(
        "",
        ",",
        "red,",
        "NA",
        "caf\u00e9",
        "cafe\u0301",
        "hat",
        "red,hat,wool",
        'say "hi";\\',
    ),
    *("a,b,c,d,e,f,g", "a,b,c,d,e,f,g,h,i,j,k,l", "two\nlines", " padded "),
    None,
]
_DAYS = [
    *(date(2023, 12, 31), date(2024, 1, 1), date(2024, 1, 2), date(2024, 1, 8)),
    *(date(2024, 1, 9), date(2024, 2, 29), date(2024, 3, 1), None),
]
_BAD_CELLS = [
    "",
    "NA",
    "x",
    " 1",
    "1 ",
    "-1",
    "1.",
    ".5",
    "1e3",
    "true",
    "2023-02-29",
    "2024-1-1",
]


def make_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Return rows by table name, using low-cardinality values to force key collisions."""
    rng = random.Random(seed)
    tables = _make_logs(rng, searches=70)
    tables["delivered_files"] = _make_deliveries(rng, _make_logs(rng, searches=80))
    train_query_ids = {
        search[0] for search in tables["search_queries"] if search[-1] is False
    }
    clicks = _make_logs(rng, searches=70)["search_clicks"]
    tables["withheld_clicks"] = [
        click for click in clicks if click[0] not in train_query_ids
    ]
    return tables


def write_tables(
    output_dir: Path, tables: Mapping[str, Sequence[tuple]], part: str | None = None
) -> str:
    """Write each table as one Parquet file or, if `part` is set, a part file in its directory."""
    for name, rows in tables.items():
        fields = [column.split() for column in _DDL[name].split(", ")]
        schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
        path = output_dir / f"{name}.parquet"
        path = path / f"{part}.parquet" if part else path
        path.parent.mkdir(parents=True, exist_ok=True)
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(pa.Table.from_pylist(records, schema), path)
    return str(output_dir)


def _make_logs(rng: random.Random, searches: int) -> dict[str, list[tuple]]:
    pick = rng.choice
    sessions = [None, 0, 0, *range(1, 14)]
    users = [None, None, 0, 1, 2, 3]
    times = range(0, 50, 10)
    orders = [None, 1]
    flags = [False, False, False, True, None]

    def make_result_list() -> str | None:
        entries = [
            pick([*_INVALID_IDS, "007"]) if rng.random() < 0.15 else str(pick(_ITEMS))
            for _ in range(pick([0, 1, 1, 2, 3, 5, 6, 14]))
        ]
        return None if rng.random() < 0.05 else ",".join(entries)

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.sample(rows, len(rows) // 8)

    return {
        "search_queries": [
            (
                n,
                pick(sessions),
                pick([None, 0, 7, 900]),
                pick(_DAYS),
                pick(_SEARCH_STRINGS),
            )
            + (make_result_list(), pick(flags))
            for n in range(searches)
        ],
        "search_clicks": with_duplicates(
            [
                (rng.randrange(searches + 3), pick(times), pick(_ITEMS))
                for _ in range(260)
            ]
        ),
        "item_views": with_duplicates(
            [
                (
                    pick(sessions),
                    pick(users),
                    pick(_ITEMS[:-2]),
                    pick(times),
                    pick(_DAYS),
                )
                for _ in range(70)
            ]
        ),
        "purchases": with_duplicates(
            [
                (
                    pick(sessions),
                    pick(users),
                    pick(times),
                    pick(_DAYS),
                    pick(orders),
                    pick(_ITEMS),
                )
                for _ in range(40)
            ]
        ),
        "products": [
            (
                item,
                pick([None, NAN, 0.0, 0.0, -1.5, 3.0, 7.25, 9.0]),
                pick(_SEARCH_STRINGS),
            )
            for item in [*_ITEMS[:5], *_ITEMS[6:], *range(100, 160)]
        ],
        "product_categories": with_duplicates(
            [(pick(_ITEMS), pick([0, 1, 2, 3])) for _ in range(20)]
        ),
        "query_quality": [
            (n, pick([None, NAN, 0.0, 0.25, 0.5, 1.0]))
            for n in rng.sample(range(searches + 5), searches // 2)
        ],
    }


def _make_deliveries(rng: random.Random, logs: dict[str, list[tuple]]) -> list[tuple]:
    files = [("notes.txt", "queryId\n1")]
    for table in TABLES:
        contents = [
            _make_malformed_file(rng, table, rng.choices(logs[table.name], k=14))
            for _ in range(7)
        ]
        headers = table.separator.join(field.header for field in table.fields)
        contents += ["", "\n", headers, f"\n{contents[1]}", contents[0], contents[0]]
        files += [(table.file_name, content) for content in contents]
    rng.shuffle(files)
    return [
        (file_id, name, datetime(2024, 4, 1, rng.randrange(3)), content)
        for file_id, (name, content) in enumerate(files)
    ]


def _make_malformed_file(rng: random.Random, table: Table, rows: list[tuple]) -> str:
    """Render rows as delimited text with malformed lines and shuffled, extra or missing columns."""
    columns = [(field.header, index) for index, field in enumerate(table.fields)]
    rng.shuffle(columns)
    duplicate_header = (columns[0][0], columns[1][1])
    columns = rng.choice(
        [columns, columns[1:], [("extra", 0), *columns], [*columns, duplicate_header]]
    )

    def format_cell(value) -> str:
        if rng.random() < 0.05:
            return rng.choice(_BAD_CELLS)
        if value is None:
            return rng.choice(["", "NA"])
        return str(value).upper() if isinstance(value, bool) else str(value)

    header = table.separator.join(name for name, _ in columns)
    lines = [
        table.separator.join(format_cell(row[index]) for _, index in columns)
        for row in rows
    ]
    for malformed_line in ("", header, "1", lines[0] + table.separator):
        lines.insert(rng.randrange(len(lines)), malformed_line)
    line_end = rng.choice(["\n", "\r\n"])
    return line_end.join([header, *lines]) + rng.choice(["", line_end])

"""Generate a small edge-case dataset. All names, addresses and malformed lines are synthetic.

Values are sampled from small pools with a fixed seed, so duplicate keys, version ties and orphaned foreign keys
are common.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from spokehouse.entities import ENTITIES
from spokehouse.sources.dataset import SCHEMAS

NAN = float("nan")
LARGE_ID = 2**40 + 2**21

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

# The third timestamp falls in the North American DST gap; the last is also a change timestamp in the feeds.
_LOAD_TIMES = [
    datetime(2022, 3, 1),
    datetime(2023, 5, 31, 23, 59, 59, 999999),
    datetime(2024, 3, 10, 2, 30),
    datetime(2025, 1, 5, 12),
]
_DATE_STRINGS = [
    "2022-03-01",
    "2023-03-01",
    "2023-6-1",
    " 2024-03-11  ",
    "2024-03-10T08:00:00",
    "2024-06-30 23:59",
    "2024",
    "2024-7",
    "2024-12-24",
    "2023-02-30",
    "03/01/2023",
    "12024-01-01",
    "0000-01-01",
    "NULL",
    "",
    None,
]
_STRINGS = ["Ann", "ann", " Ann ", "Éva", "😀", "ﬁn", 'a "b", c', "", None]
_DATES = [date(2022, 3, 4), date(2023, 6, 1), date(2024, 3, 9), None]
_VALUE_POOLS = {
    "brand_id": [1, 2, 3, None],
    "category_id": [1, 2, 3, None],
    "store_id": [1, 2, 3, 4, None],
    "staff_id": [*range(1, 13), None],
    "manager_id": [*range(1, 15), None],
    "product_id": [*range(1, 13), -5, LARGE_ID, None],
    "customer_id": [*range(1, 25), LARGE_ID, None],
    "order_id": [*range(1, 60), 0, -1, LARGE_ID, None],
    "order_item_id": [1, 2, None],
    "message_id": list(range(30)),
    "stock_id": list(range(30)),
    "order_status": [1, 4, 9, None],
    "active": [0, 1, None],
    "model_year": [2020, 2024, None],
    "quantity": [1, 1, 2, 3, 0, -1, None],
    "list_price": [10.0, 10.0, 19.99, 250.5, 0.0, None],
    "discount": [0.0, 0.0, 0.1, 1.0, 1.5, -0.05, None],
    "email": [
        *(f"p{n}@shop.example" for n in range(14)),
        " P1@Shop.example ",
        "a@b@c",
        "x@",
        "none",
        "",
        None,
    ],
    "phone": [
        *(f"(555) 010-00{n:02}" for n in range(14)),
        "555-010-0001",
        "12345",
        "",
        None,
        None,
    ],
    "zip_code": ["00501", "501", None],
    "order_date": _DATE_STRINGS,
    "created_at": _DATE_STRINGS,
    "required_date": _DATES,
    "shipped_date": _DATES,
    "ingested_at": _LOAD_TIMES,
    "changed_at": [
        *_LOAD_TIMES[2:],
        _LOAD_TIMES[3] + timedelta(minutes=10),
        _LOAD_TIMES[3] - timedelta(microseconds=1),
        datetime(1969, 12, 31, 23, 30),
        None,
    ],
    "received_at": [
        datetime(2025, 1, day, hour) for day in (4, 7, 8) for hour in (0, 13)
    ],
}
_ROW_COUNTS = {
    "raw_brands": 5,
    "raw_categories": 5,
    "raw_stores": 6,
    "raw_staffs": 30,
    "raw_products": 35,
    "raw_customers": 90,
    "raw_orders": 160,
    "raw_order_items": 700,
    "raw_stocks": 120,
    "order_feed": 110,
    "stock_feed": 260,
}
_EXTRA_ROWS = {
    "raw_products": [
        (20, "priceless", 1, 1, 2024, price, _LOAD_TIMES[0]) for price in (NAN, 5.0)
    ],
    # A NaN price that is corrected by a later version must not affect the streaming aggregates.
    "raw_order_items": [
        (1, 20, 1, 1, NAN, 0.0, _LOAD_TIMES[0]),
        (1, 20, 1, 1, 7.0, 0.0, _LOAD_TIMES[3]),
    ],
    "raw_stocks": [
        (1, 20, 2**31 - 1, _LOAD_TIMES[0]),
        (1, 20, -(2**31), _LOAD_TIMES[1]),
    ],
}

_MALFORMED_CELLS = [
    "12x",
    "1d",
    " 7",
    "+7",
    "007",
    "1e3",
    ".5",
    "NaN",
    "99999999999",
    "2024-1-5",
    "2023-02-30",
    '""',
    "#",
]
_OTHER_FILES = {
    ("promotions", "promotions.csv"): [
        "ID,Big,Rate,Starts On,at.time,Flag,Empty,Mixed,Huge",
        "007,2147483648,1,2024-02-29,2024-03-10,TRUE,NULL,1,9223372036854775808",
        "-2147483648,1,NaN,NULL,2024-03-10 02:30:00,false,,2024-01-01,1",
        '+1,"2",0.5,2024-01-01,2024-03-10T02:30:00',
    ],
    ("promotions", "more 100%+[1].csv"): [
        "whatever",
        "x,3,y,2024-13-01,noon,yes,text,,2",
        "   ",
    ],
    ("Gift-Cards", "Gift-Cards.csv"): ["code,value"],
    ("notes", "no_opening_file.csv"): ["a,b", "1,2"],
    ("brands", "header_only.csv"): ["brand_id,brand_name"],
    ("brands", "collision.csv"): ["brand_id,brand_name,BRAND_ID", "1,x,1"],
    ("brands", "swapped.csv"): ['"brand_name",brand_id', "x,1"],
    ("brands", "extra.csv"): ["brand_id,brand_name,note", '4,"a\\",b'],
    ("brands", "padded.csv"): [
        "brand_id, brand_name",
        '5,"' + 'long ""name"", ' * 2000 + '"',
    ],
    ("brands", "extra_again.csv"): ["BRAND_ID,BRAND_NAME,NOTE", "", '4,"a\\",b'],
    ("customers", "moved.csv"): [
        "Email,Given Name,customer_id,phone,email",
        "a@shop.example,Al,78,555,b@shop.example",
    ],
    ("customers", "blank header+é.csv"): ["", "77,Bo", " "],
}


def write_edge_data(
    output_dir: Path, seed: int = 7, with_nan_sales: bool = False
) -> str:
    """Write all edge-case tables to `output_dir` and return its path."""
    rng = random.Random(seed)
    for table, row_count in _ROW_COUNTS.items():
        rows = _random_rows(
            rng, list(_schema(table).names), row_count
        ) + _EXTRA_ROWS.get(table, [])
        if with_nan_sales and table == "raw_order_items":
            rows += [
                (order_id, 20, 9, 1, NAN, 0.0, _LOAD_TIMES[1]) for order_id in (2, 3, 4)
            ]
        write_table(output_dir, table, rows + rng.sample(rows, row_count // 5))
    write_table(output_dir, "landing_lines", _make_landing_lines(rng))
    return str(output_dir)


def write_empty_data(output_dir: Path) -> str:
    """Write an empty version of every table to `output_dir` and return its path."""
    for table in SCHEMAS:
        write_table(output_dir, table, [])
    return str(output_dir)


def write_table(output_dir: Path, table: str, rows: list[tuple]) -> None:
    schema = _schema(table)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        output_dir / f"{table}.parquet",
    )


def _schema(table: str) -> pa.Schema:
    return pa.schema(
        (name, _ARROW_TYPES[dtype])
        for name, dtype in map(str.split, SCHEMAS[table].split(","))
    )


def _random_rows(rng: random.Random, columns: list[str], row_count: int) -> list[tuple]:
    return [
        tuple(rng.choice(_VALUE_POOLS.get(name, _STRINGS)) for name in columns)
        for _ in range(row_count)
    ]


def _make_landing_lines(rng: random.Random) -> list[tuple]:
    files = dict(_OTHER_FILES)
    for name, entity in ENTITIES.items():
        header = ",".join(entity.columns)
        for file_name in (f"{name}.csv", f"{name}_1.csv", f"{name}_2.csv"):
            rows = _random_rows(
                rng, list(entity.columns), _ROW_COUNTS[f"raw_{name}"] // 3
            )
            records = [_make_csv_line(rng, row) for row in rows]
            files[name, file_name] = [
                rng.choice([header, header.upper()]),
                *records,
                "",
                header,
                records[0],
            ]
    landing_rows = []
    for (entity, file_name), lines in files.items():
        landed_at = (
            _LOAD_TIMES[0] if file_name == f"{entity}.csv" else rng.choice(_LOAD_TIMES)
        )
        for i, line in enumerate(lines, start=1):
            landing_rows.append(
                (
                    entity,
                    file_name,
                    2 * i,
                    line,
                    landed_at + timedelta(days=len(lines) - i),
                )
            )
    rng.shuffle(landing_rows)
    return landing_rows


def _make_csv_line(rng: random.Random, row: tuple) -> str:
    cells = [rng.choice(["", "NULL"]) if value is None else str(value) for value in row]
    cells = [
        (
            '"' + cell.replace('"', '""') + '"'
            if "," in cell or rng.random() < 0.05
            else cell
        )
        for cell in cells
    ]
    corruption_draw = rng.random()
    if corruption_draw < 0.15:
        cells[rng.randrange(len(cells))] = rng.choice(_MALFORMED_CELLS)
    elif corruption_draw < 0.2:
        cells.pop()
    elif corruption_draw < 0.25:
        cells.append("surplus")
    return ",".join(cells)

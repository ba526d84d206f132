"""Small data folders and CSV files for tests. All records are synthetic, and many are deliberately malformed."""

from __future__ import annotations

import math
import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfcast.sources.tables import SCHEMAS, table_path

SALES_HEADER = "date,date_block_num,shop_id,item_id,item_price,item_cnt_day"
REQUESTS_HEADER = "ID,shop_id,item_id"
FIRST_DAY = datetime(2021, 1, 1)
BIG_ID = 2**53 + 1

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def sale(block, shop, item, units, price=10.0, day=None, date="01.01.2021") -> tuple:
    """Build a daily sales record arriving ``day`` days after ``FIRST_DAY``, by default at the end of its month."""
    arrival_time = FIRST_DAY + timedelta(
        days=30 * (block or 0) + 29 if day is None else day
    )
    return (date, block, shop, item, price, units, arrival_time)


def write_table(path: Path | str, name: str, rows: Iterable[Sequence]) -> None:
    """Write rows to a single Parquet file using the schema of the named input table."""
    columns = [column.split() for column in SCHEMAS[name].split(", ")]
    schema = pa.schema(
        (column, _ARROW_TYPES[data_type]) for column, data_type in columns
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_folder(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables to a data folder; omitted tables are written empty."""
    for name in SCHEMAS:
        write_table(table_path(str(folder), name), name, tables.get(name, []))
    return str(folder)


def write_lines(path: Path, *lines: str) -> str:
    """Write a text file and return its folder."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path.parent)


def make_archive_rows(file_id: int, *lines: str) -> list[tuple]:
    """Convert a file's lines to (file_id, line_no, line) archive rows."""
    return [(file_id, line_no, line) for line_no, line in enumerate(lines, start=1)]


def _make_edge_case_sales(rng: random.Random) -> list[tuple]:
    valid_sales = [
        sale(
            block,
            shop,
            item,
            rng.choice([1.0, 1.0, 2.0, 0.25, 7.0, -1.0]),
            round(rng.uniform(1, 900), 2),
        )
        for block in range(15)
        for shop in (1, 2, -3)
        for item in (10, 11, 12, BIG_ID, BIG_ID + 1)
        for _ in range(rng.choice([0, 0, 1, 3]))
        if block != 6
    ]
    prices = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        -1.0,
        0.0,
        -0.0,
        99_999.99,
        100_000.0,
    ]
    units = [None, math.nan, math.inf, -math.inf, 0.0, 999.0, -999.0, 1000.0, -1000.0]
    dates = [
        None,
        "",
        " 01.01.2021",
        "1.2.2021",
        "31.02.2021",
        "29.02.2020",
        "2021-01-01",
        "01.01.0000",
        "01.01.21",
    ]
    return [
        *valid_sales,
        *valid_sales[:20],
        *(sale(13, 4, 20 + n, 1.0, price) for n, price in enumerate(prices)),
        *(sale(14, 4, 20 + n, value) for n, value in enumerate(units)),
        *(
            sale(3, 1, 10, 1.0, date=date)
            for date in [*dates, "01.01.2021\n", "０１.01.2021", "word " * 900]
        ),
        *[
            sale(None, 1, 10, 1.0),
            sale(2, None, 10, 1.0),
            sale(2, 1, None, 1.0),
            sale(40, None, None, None, None),
        ],
        *[
            sale(-1, 1, 10, 3.0),
            sale(-14, 2, 11, 2.0, math.nan),
            sale(-14, 2, 11, 2.0),
            sale(-2, 5, 50, 1.0),
        ],
        *[
            sale(15, 1, 10, 1.0, -5.0),
            sale(5, 6, 60, -2.0),
            sale(4, 7, 70, 2.0),
            sale(4, 7, 70, -2.0, day=470),
        ],
        *[
            sale(1, 1, 10, 30.0, day=460),
            sale(9, 2, 12, 25.0),
            sale(9, 2, 12, -1.0, day=465),
        ],
    ]


def _make_edge_case_scores(rng: random.Random) -> list[tuple]:
    stage_scores = [
        (0.5, 2.0),
        (0.5, 2.0),
        (0.0, -0.25),
        (1.0, 26.5),
        (None, 1.0),
        (0.3, math.nan),
        (math.inf, 1.0),
    ]
    pairs = [
        (shop, item)
        for shop in (1, 2, -3, 4, 9)
        for item in (10, 11, 12, 24, 25, BIG_ID, BIG_ID + 1)
    ]
    return [
        (
            block,
            *pair,
            *rng.choice([*stage_scores, *[(rng.random(), rng.uniform(0, 9))] * 6]),
            baseline,
        )
        for block in range(12, 16)
        for pair in rng.sample(pairs, 31)
        for baseline in [
            rng.choice(
                [None, -math.inf, -1.0, 33.0, 1.0, rng.uniform(0, 5), rng.uniform(0, 5)]
            )
        ]
    ]


def _make_edge_case_sales_files(rng: random.Random) -> list[tuple]:
    valid_lines = [
        f"01.01.2021,{rng.randrange(5)},{rng.randrange(3)},{rng.randrange(4)},{rng.randrange(99)}.5,1"
        for _ in range(60)
    ]
    numbers = [
        "0012",
        "+2",
        " 3 ",
        "2.9",
        "-0.9",
        ".5",
        "4.",
        "1.5e0",
        "1E1",
        '"2"',
        '" 2 "',
        "1e999",
        "1e-999999999",
    ]
    invalid_numbers = [
        "",
        " ",
        "n/a",
        "NaN",
        "Infinity",
        "3d",
        "0x10",
        "1_0",
        "１２",
        "1.2.3",
        "-",
        "\t1",
        '"12,50"',
        '""',
        "1e",
    ]
    return [
        *make_archive_rows(
            1,
            SALES_HEADER,
            *valid_lines,
            "",
            "   ",
            "\t",
            SALES_HEADER,
            valid_lines[0],
            valid_lines[0],
        ),
        *make_archive_rows(
            -2,
            SALES_HEADER.replace(",", " , "),
            *(f"x,1,{text},1,5,1" for text in numbers + invalid_numbers),
            *(f"x,1,1,1,{text},{text}" for text in numbers + invalid_numbers),
        ),
        *make_archive_rows(
            3,
            SALES_HEADER,
            *[
                "x,1,1,1,5",
                "x,1,1,1,5,1,",
                "x,1,1,1,5,1,9",
                "x,1,1,1,5,1,,9",
                ",,,,,",
                "words, " * 30_000,
            ],
            *[
                ",1,1,1,5,1",
                '"",1,1,1,5,1',
                " x ,1,1,1,5,1",
                '"a,b",1,1,1,5,1',
                '"a""b",1,1,1,5,1',
                "a\\,1,1,1,5,1",
            ],
            *[
                '"a\\",1,1,1,5,1',
                "#x,1,1,1,5,1",
                "x,2147483648,1,1,5,1",
                "x,1,9223372036854775808,1,5,1",
            ],
            *[
                f"x,1,9223372036854775807,{BIG_ID}.9,5,1",
                "x,1,-9223372036854775808,1e18,5,1",
                "x,1,1,1e19,5,1",
            ],
            *[
                "x,1,1,1,-1,5000",
                "x,1,1,1,100000,1",
                "x,1,1,1,0,-1000",
                "x,1,1,1,0,-999",
            ],
        ),
        *make_archive_rows(4, SALES_HEADER),
    ]


def write_edge_case_folder(folder: Path) -> str:
    """Write data with nulls, NaN, infinities, duplicates, negative and missing months, 64-bit IDs, ties and late rows."""
    rng = random.Random(7)
    requested_pairs = [
        (1, 10),
        (1, 11),
        (2, 11),
        (2, 12),
        (-3, BIG_ID),
        (4, 24),
        (4, 25),
        (5, 50),
        (6, 60),
        (7, 70),
        (8, 80),
    ]
    requests = [(request_id, *pair) for request_id, pair in enumerate(requested_pairs)]
    request_lines = [
        "0,0,0",
        "1,1,1",
        "1,1,1",
        "2.7,2,3",
        ",2,2",
        "4,,1",
        "5,1,1,1",
        "x,1,1",
        "",
        "6,77,77",
        "7,2",
    ]
    return write_folder(
        folder,
        daily_sales=_make_edge_case_sales(rng),
        forecast_requests=[
            *requests,
            *requests[:2],
            (None, 2, 10),
            (None, 1, 10),
            (30, None, 10),
            (31, None, None),
        ],
        outside_scores=_make_edge_case_scores(rng),
        sales_csv=_make_edge_case_sales_files(rng),
        requests_csv=make_archive_rows(
            9, " ID , shop_id , item_id ", *request_lines, REQUESTS_HEADER
        ),
    )


def write_single_month_folder(folder: Path) -> str:
    """Write a folder with one sale, one request and one score, giving no training data and zero variance."""
    return write_folder(
        folder,
        daily_sales=[sale(0, 1, 10, 2.0)],
        forecast_requests=[(0, 1, 10)],
        outside_scores=[(0, 1, 10, 0.5, 2.0, 1.0)],
        sales_csv=make_archive_rows(1, SALES_HEADER, "01.01.2021,0,1,10,5,2"),
        requests_csv=make_archive_rows(2, REQUESTS_HEADER, "0,1,10"),
    )


def make_synthetic_demand(months: int = 24) -> tuple[list[tuple], list[tuple]]:
    """Generate sales and requests for 200 pairs: half sell about 8 units most months, the rest 1 unit occasionally."""
    rng = random.Random(11)
    pairs = [(shop, item) for shop in range(10) for item in range(20)]
    sales = [
        sale(
            block,
            shop,
            item,
            float(rng.randint(6, 10)) if item < 10 else 1.0,
            5.0 + item,
        )
        for block in range(months)
        for shop, item in pairs
        if rng.random() < (0.9 if item < 10 else 0.1)
    ]
    return sales, [(request_id, *pair) for request_id, pair in enumerate(pairs)]

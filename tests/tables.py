"""Helpers for building small test tables. All names and corrupted text are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starcask.sources.inline import create_inline_table
from starcask.sources.schemas import SOURCE_SCHEMAS

ts = datetime.fromisoformat


def make_df(spark: SparkSession, schema_ddl: str, rows) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema string."""
    return create_inline_table(spark, rows, StructType.fromDDL(schema_ddl))


def make_skewed_keys(spark: SparkSession, split_counts: dict) -> DataFrame | None:
    """Return skewed keys and their split counts as sampling would, or None if there are none."""
    return (
        make_df(spark, "value bigint, pieces int", split_counts.items())
        if split_counts
        else None
    )


def write_rows(path: Path, source: str, rows) -> None:
    """Write rows to a single Parquet file using the source's schema."""
    schema = to_arrow_schema(SOURCE_SCHEMAS[source])
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, **tables) -> str:
    """Write a staging folder and return its path. Omitted sources are written as empty tables."""
    for source in SOURCE_SCHEMAS:
        write_rows(folder / f"{source}.parquet", source, tables.get(source, []))
    return str(folder)


DATES = [
    *(
        "04/09/1981",
        "4-9-81",
        "1981/4/9",
        "19810409",
        "2/29/00",
        "12/31/49",
        "1/1/50",
        "6/1/1953",
    ),
    *(
        "2010-3-1",
        "1/1/2004",
        "02/30/1970",
        "4/9-1981",
        " 7/4/1976 ",
        "1x2/05/1980?",
        "",
        "  ",
    ),
    *(
        "01/01/1900",
        "01/01/0000",
        "3/3/1975\n",
        "x" * 100 + "1/1/1990",
        "٤/٩/١٩٨١",
        None,
    ),
]
NAMES = [
    *(
        "Weiß, Ana",
        "WEISS,ANA ",
        "Weis, Anna",
        "Ruiz,  Eva",
        " Ruiz Eva",
        "R2, D2",
        "",
        ",",
    ),
    *("Ruiz, Eva", "Ñu, 😀", "Ñu, ￮", 'Ho & "Sons" <x>', "Li\t", "n" * 256, None),
]
PLACES = ["Lima", "lima ", " Lima", "Gießen", "", "  ", "Lima\t", "c" * 51, None]
ZIPCODES = [12345, 12345, 54320, 99999, 4032, 77, 0, -1234, 123456, None]
TIMES = [
    *map(
        ts,
        (
            "2018-12-31 23:59:59",
            "2019-01-01",
            "2019-06-30",
            "2019-06-30 00:00:00.000001",
        ),
    ),
    *map(
        ts,
        (
            "2019-07-01 12:00",
            "2019-06-03 12:00",
            "2019-07-29 12:00",
            "2020-02-29 08:00",
        ),
    ),
    *map(ts, ("2020-03-08 02:30", "2020-07-01", "2021-02-01", "1989-12-31 10:00")),
    None,
]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate source tables dominated by nulls, duplicates, ties, boundary values and malformed text."""
    rng = random.Random(7)

    def generate_rows(count: int, *value_pools) -> list[tuple]:
        rows = [tuple(rng.choice(pool) for pool in value_pools) for _ in range(count)]
        return rows + rng.sample(rows, count // 8)

    customer_ids = [*range(1, 31), -1, 70, 130, None]
    employee_ids = [*range(1, 12), None]
    product_ids = [1, 1, 2, 3, 4, 5, 6, 7, 10, 99, None]
    quantities = [1, 2, 5, 10, 20, 40, 100, 0, -3, 32767, None]
    regions = ["North", "North  ", "NORTH", " North", "", "r" * 46, "r" * 91, None]
    billing_ids = [*range(100, 160), 237022, 2**62, None]
    legacy_billing_ids = [*range(70, 106), 237022, -5, None]
    legacy_headers = generate_rows(
        45, legacy_billing_ids, TIMES, customer_ids, employee_ids, regions
    )
    legacy_lines = generate_rows(200, legacy_headers, product_ids, quantities)
    legacy_rows = [
        (row_id, *header[:4], product_id, quantity, header[4])
        for row_id, (header, product_id, quantity) in enumerate(legacy_lines)
    ]
    reading_times = [
        ts("2019-06-25") + timedelta(hours=36 * step) for step in range(30)
    ]
    raw_timestamps = [
        f"{time:%m/%d/%Y %I:%M:%S} {'ap'[time.hour // 12]}.m." for time in reading_times
    ]
    raw_timestamps += [
        "07/01/2019",
        "02/30/2019 01:00:00 a.m.",
        "7/1/2019",
        "07/01/2019 13:00:00 p.m.",
        "",
    ]
    raw_timestamps += [
        "07/01/2019 01:00:60 a.m.",
        " 03/08/2020 02:30:00 a.m. ",
        "01/05/2022" + "!" * 41,
    ]
    region_zipcodes = ["12345", "54320 ", "04032", " 99999", "", None]
    return {
        "billing": generate_rows(
            70, billing_ids, regions, [1, 2, None], TIMES, customer_ids, employee_ids
        ),
        "billing_detail": generate_rows(300, billing_ids, product_ids, quantities),
        "billing_legacy": legacy_rows,
        "customers_retail": generate_rows(
            40, customer_ids, NAMES, DATES, PLACES, PLACES, ZIPCODES
        ),
        "customers_wholesale": generate_rows(
            20, customer_ids, NAMES, DATES, PLACES, PLACES, ZIPCODES
        ),
        "employees": generate_rows(
            40,
            [1.0, 2.0, 2.9, 3.0, 4.0, 5.0, 6.0, 10.0, -0.5, 1e30, None],
            NAMES,
            ["Clerk", "Clerk ", " Clerk", None],
            DATES,
            DATES,
            ["School", "Trade  School", None],
            ["F", "f", "M ", "", None],
        ),
        "stock": generate_rows(
            300,
            ["01", "1 ", "02", "3", "4", "10", "99", "x7", "", "1" * 19, None],
            [*raw_timestamps, None],
            ["5", " 50 ", "12", "0", "0", "-4", "999999999", "1.5", "+3", "", None],
        ),
        "products": [
            ("01  ", "Diet COLA Soda  ", "1 Liter"),
            ("1", "Zed Beer", "330 ml"),
            ("02", "Chocolate Milk", "1500 ml"),
            ("02", "Chocolate Milk", "1500 ml"),
            ("3", None, None),
            ("04", 'Água "€"', "12 LITER keg"),
            ("06", "Unpriced Juice", "670"),
            ("7", "energy drink " + "x" * 40, "330"),
            ("10", "", "750"),
            ("x", "Beer", "500"),
            (None, None, None),
        ],
        "prices": [
            (1, ts("2019-01-01"), 2.0),
            (1, ts("2019-07-01 12:00"), 2.5),
            (1, ts("2019-07-01 12:00"), 2.5),
            (1, ts("2019-07-01 12:00"), None),
            (1, ts("2019-07-01 12:00"), 1.0),
            (1, ts("2075-01-01"), 9.99),
            (2, ts("1980-01-01"), 0.1),
            (2, ts("2020-02-10"), None),
            (2, ts("2020-07-01"), 0.35),
            (3, ts("2019-06-30"), 1.0),
            (3, None, 7.0),
            (4, ts("2018-01-05"), 1 / 3),
            (4, ts("2019-06-26"), 1 / 3),
            (5, ts("2019-01-01"), 5.0),
            (7, None, 3.0),
            (10, ts("2019-01-01"), 0.0),
            (None, ts("2019-01-01"), 4.0),
        ],
        "discounts": [
            (1, ts("2019-01-01"), ts("2019-06-30"), 100.0, 10),
            (2, ts("2019-01-01"), None, 200.0, 5),
            (3, ts("2019-01-01"), None, 200.0, 5),
            (4, ts("2020-01-01"), ts("2090-01-01"), 200.0, 7),
            (5, ts("2020-07-01"), ts("2020-07-01"), 300.0, None),
            (6, None, ts("2021-01-01"), 1.0, 30),
            (7, ts("2019-01-01"), None, None, 25),
            (8, ts("2020-01-01"), ts("2019-01-01"), 1.0, 35),
            (9, ts("1985-01-01"), ts("2019-01-01"), -10.0, 1),
        ],
        "regions": generate_rows(
            16, ["N", "N ", "S", None], PLACES, PLACES, region_zipcodes
        ),
        "holidays": [
            (ts("2019-01-01"), "New Year"),
            (ts("2019-01-01 10:00"), 'Feast, "late"\nshift'),
            (ts("2020-03-08 02:30:00.000123"), None),
            (None, "h" * 256),
            (None, None),
        ],
    }

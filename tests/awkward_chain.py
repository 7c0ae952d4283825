"""Synthetic data for a small retail chain, covering every edge case allowed in the raw tables."""

import datetime
from collections.abc import Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import day
from tillcast.sources.inputs import SCHEMAS

N_DAYS = 300
LARGE_ITEM_NBR = 2**40
CONSTANT_ITEM = 6
ALWAYS_PROMOTED_ITEM = 7
NEVER_PROMOTED_ITEM = 8
UNCOUNTED_ITEM = 9
UNLISTED_ITEM = 99
NEW_STORE, SMALL_STORE, UNLISTED_STORE = 4, 5, 77

STORES = [
    (1, "Ávila, Alta", "North", "A", 1),
    (2, "avila ", "North", None, 1),
    (3, None, None, "B", 2),
    (NEW_STORE, "", "South", "a", 2),
    (SMALL_STORE, "Zed", "South", "B", 3),
    (6, "Idle", "Nowhere", "E", 9),
]

# The fourth family sorts after the fifth by code point, but before it by UTF-16 code unit.
PRODUCTS = [
    (1, "BREAD", 10, 1),
    (2, "BREAD", 10, 0),
    (3, 'bread, 12" ', None, 1),
    (4, "\N{BAGUETTE BREAD}", 11, 0),
    (LARGE_ITEM_NBR, "\N{FULLWIDTH LATIN CAPITAL LETTER A}", 11, 0),
    (5, None, None, 1),
    (CONSTANT_ITEM, "STAMPS", 12, 0),
    (ALWAYS_PROMOTED_ITEM, "BARGAIN\nBIN", 13, 0),
    (NEVER_PROMOTED_ITEM, "", 14, 0),
    (UNCOUNTED_ITEM, "SAMPLES", 15, 0),
    (10, "UNSOLD", 16, 1),
]

HOLIDAYS = [
    (day(-30), "Holiday", "National", "Land", "before any sale", False),
    (day(10), "Bridge", "National", "Land", 'a "long"\nweekend', False),
    (day(10), "Holiday", "Local", "Ávila, Alta", None, False),
    (day(20), "Holiday", "National", "Land", "moved", True),
    (day(21), "Transfer", "National", None, "observed", False),
    (day(40), "Holiday", "Local", "Ávila, Alta", "fair", False),
    (day(40), "Holiday", "Local", "Ávila, Alta", "fair", False),
    (day(40), "Holiday", "Regional", "North", "charter", False),
    (day(50), "Holiday", "Local", None, "nameless", False),
    (day(60), "Holiday", "Local", "North", "a city named like a state", False),
    (day(70), "Holiday", "national", "Land", "wrong case", False),
    (day(80), "Bridge", "Regional", "South", "moved", True),
    (day(280), "Work Day", "National", "Land", "made up for the bridge", False),
]

HEADER = "id,date,store_nbr,item_nbr,unit_sales,onpromotion"

# Synthetic CSV uploads, including deliberately malformed files.
UPLOADS = [
    (
        "plain.csv",
        f"{HEADER}\n1,{day(0)},1,1,5,True\n2,{day(0)},1,1,6.5,0\n3,{day(900)},1,{LARGE_ITEM_NBR},-2,\n",
    ),
    (
        "windows.csv",
        f"\N{ZERO WIDTH NO-BREAK SPACE}date,store_nbr,item_nbr,sales,onpromotion\r\n\r\n{day(1)},1,1,,1.0",
    ),
    (
        "both.csv",
        f"sales,unit_sales,onpromotion,item_nbr,store_nbr,date,date\nx,3,0.0,1,1,{day(1)},never\n",
    ),
    (
        "quoted.csv",
        f'"note",{HEADER}\n"a, ""b""",1,"{day(2)}","2","2","1.25",""\n12" pan,2,{day(2)},2,3,1,1\n',
    ),
    ("refused.csv", f"id,Date,store_nbr, item_nbr,sales\n1,{day(3)},1,1,5\n\n"),
    ("null.csv", None),
    ("empty.csv", ""),
    ("header.csv", HEADER),
    ("late_header.csv", f"\n{HEADER}\n1,{day(3)},1,1,5,True\n"),
    (
        "dirty.csv",
        "\n".join(
            [
                HEADER,
                HEADER,
                f"1,{day(4)},1,1,5",
                f"1,{day(4)},1,1,5,True,extra",
                "1,2021-02-29,1,1,5,True",
                "1,2020-1-6,1,1,5,True",
                "1,0000-01-01,1,1,5,True",
                f"1,{day(4)},,1,5,True",
                f"1,{day(4)},1.0,1,5,True",
                f"1,{day(4)},1,{2**63},5,True",
                f"1,{day(4)},1, 1,5,True",
                f"1,{day(4)},1,1,1e3,True",
                f"1,{day(4)},1,1,NaN,True",
                f'1,{day(4)},1,1,"1,5",True',
                f"1,{day(4)},1,1,5,true",
                " ",
                f"1,{day(4)},1,{2**63 - 1},.5,False",
            ]
        ),
    ),
]
UPLOADS += [
    UPLOADS[0],
    ("plain.csv", f"{HEADER}\n1,{day(0)},1,1,9,False\n"),
    ("copy.csv", UPLOADS[0][1]),
    UPLOADS[5],
]


def _generate_series(
    rng: np.random.Generator, store: int, item: int, days: Sequence[int]
) -> list[tuple]:
    base_sales = rng.uniform(2, 30)
    lift = rng.uniform(0.9, 2.2)
    rows = []
    for offset in days:
        promoted = {ALWAYS_PROMOTED_ITEM: True, NEVER_PROMOTED_ITEM: False}.get(
            item, bool(rng.random() < 0.25)
        )
        if item == CONSTANT_ITEM:
            rows.append((offset, store, item, 0.1, promoted))
            continue
        for _ in range(rng.choice([0, 1, 2, 3], p=[0.15, 0.8, 0.04, 0.01])):
            units = round(
                base_sales * (lift if promoted else 1) * rng.lognormal(0, 0.3),
                item % 2 * 3,
            )
            units = rng.choice(
                [units, -units, 0.0, None, 40 * units],
                p=[0.9, 0.03, 0.03, 0.035, 0.005],
            )
            promotion_flag = (
                None
                if item != ALWAYS_PROMOTED_ITEM and rng.random() < 0.06
                else promoted
            )
            rows.append(
                (
                    offset,
                    store,
                    item,
                    None if item == UNCOUNTED_ITEM else units,
                    promotion_flag,
                )
            )
    return rows


def build_edge_case_tables() -> dict[str, list[tuple]]:
    """Return the rows of every raw table, keyed by table name."""
    rng = np.random.default_rng(11)
    open_days = [offset for offset in range(N_DAYS) if offset != 100]
    days_by_store = {
        1: open_days,
        2: open_days[30:],
        3: open_days[:-20],
        UNLISTED_STORE: open_days[200:],
    }
    days_by_store |= {NEW_STORE: open_days[-40:], SMALL_STORE: open_days[-62:]}
    items = [*(item for item, *_ in PRODUCTS[:-1]), UNLISTED_ITEM]
    sales = [
        row
        for store, days in days_by_store.items()
        for item in items
        for row in _generate_series(rng, store, item, days)
    ]
    sales.sort(
        key=lambda row: row[0] + (rng.integers(180) if rng.random() < 0.03 else 0)
    )
    sales_with_ids = [
        (7 * index, day(offset), *rest) for index, (offset, *rest) in enumerate(sales)
    ]

    traffic_keys = [
        (offset, store)
        for store in (1, 2, NEW_STORE, 88)
        for offset in range(5, N_DAYS - 3)
        if rng.random() < 0.9
    ]
    traffic = [
        (day(offset), store, int(rng.integers(100, 900)))
        for offset, store in traffic_keys
    ]
    price_days = [
        offset
        for offset in range(3, N_DAYS + 5)
        if offset % 7 < 5 and not 101 <= offset <= 110
    ]
    null_price_days = {
        price_days[0],
        price_days[-1],
        *price_days[30:34],
        *price_days[50::17],
    }
    noon = datetime.datetime(2021, 1, 1, 12, tzinfo=datetime.timezone.utc)
    return {
        "daily_sales": [
            sales_with_ids[index] for index in rng.permutation(len(sales_with_ids))
        ],
        "stores": STORES,
        "products": PRODUCTS,
        "holiday_events": HOLIDAYS,
        "store_traffic": traffic + traffic[::50],
        "oil_prices": [
            (
                day(offset),
                None if offset in null_price_days else round(rng.uniform(40, 60), 2),
            )
            for offset in price_days[::-1]
        ],
        "sales_files": [
            (file_id, name, noon - datetime.timedelta(hours=file_id % 5 // 2), content)
            for file_id, (name, content) in enumerate(UPLOADS)
        ],
    }


def write_tables(output_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write the raw tables as Parquet files. Any table missing from ``tables`` is written empty."""
    for name, schema in SCHEMAS.items():
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        records = [
            dict(zip(arrow_schema.names, row, strict=True))
            for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, arrow_schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)

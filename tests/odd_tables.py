"""Generate synthetic versions of all input tables, covering the edge cases their schemas allow.

The data includes nulls, duplicate rows, duplicate keys, ties, zeros, gaps, padded and empty strings, and
markets that appear in only some of the tables.
"""

import itertools
import random
from datetime import datetime

from tests import builders
from tillscope.settings import MonthRange

MONTHS = MonthRange("2021-11", "2025-02").months
INDUSTRIES = ["Food", "Motor", "Other", "food", "Food ", 'Odds, "Ends"']
STATES = [
    "CA",
    "ca",
    " CA",
    "Texas",
    "TX",
    "Émile",
    "Ørn",
    "",
    *[f"S{i}" for i in range(6)],
]
REGIONS = ["West", "South", "Île", None]
RATES = [
    None,
    None,
    0.0,
    -0.0,
    2.0,
    2.0,
    2.0,
    0.1,
    0.2,
    -0.3,
    7.5,
    -4.25,
    -100.0,
    -100.5,
    300.0,
    300.5,
]
CODES = [
    None,
    "",
    "TOTAL",
    "44-45",
    "445",
    " 445",
    "4451",
    "44512",
    "445.0",
    "441, 445",
    "447",
    "99999452",
    "722",
]
CELLS = [
    None,
    "",
    "S",
    " S",
    "NaN",
    "1e999",
    "2d",
    "4,5",
    "+2.4",
    ".5",
    "7.",
    "1.2e1",
    "\u00a0-3\t",
    "8",
    "0",
]


def write_edge_case_tables(spark, output_dir, seed=7):
    """Write the tables to ``output_dir`` as Parquet. The rows are deterministic for a given seed."""
    rng = random.Random(seed)
    choice = rng.choice

    def add_duplicates(rows):
        return rows + [
            row
            for row in rows
            if rng.random() < 0.1
            for _ in range(choice([1, 1, 2, 12]))
        ]

    def make_level(market, month):
        return (
            market,
            month,
            choice(INDUSTRIES),
            choice([0.0, -5.0, 5.0, 5.0, 12.5, 40.0, 1e7]),
        )

    def make_rate(market, month):
        return (
            market,
            month,
            choice(STATES),
            choice(REGIONS),
            choice(INDUSTRIES[:2] * 4 + INDUSTRIES),
            choice(RATES),
        )

    def make_revisions(make_row):
        return add_duplicates(
            [
                builders.make_revision(
                    revision_id,
                    *make_row(
                        choice([1, 1, 2, 5]),
                        choice([MONTHS[0], *MONTHS[-3:], "2025-06"]),
                    ),
                    released=choice([0, 0, 60, 719, 720]),
                    received=720 + choice([15, 30, 31]) * rng.randrange(100),
                    withdrawn=rng.random() < 0.3,
                )
                for revision_id in rng.sample(range(1000), 200)
            ]
        )

    def make_sheet(year):
        labels = [
            f"Jan. {year}",
            f" FEB {year}",
            f"feb. {year}",
            f"Sept. {year}",
            f"Sum {year}",
            "Mar. 1999",
        ]
        data_rows = [
            [
                choice(CODES) or None,
                choice(["Shops", None]),
                *rng.choices(CELLS[2:], k=6),
            ]
            for _ in range(25)
        ]
        return [
            [choice(["Sales", "Sales", "Since January"])],
            [None, None, *labels],
            *data_rows,
        ]

    levels = [
        make_level(market, month)
        for market in (1, 2, 3)
        for month in MONTHS
        for _ in range(choice([0, 1, 9]))
    ]
    levels += [
        (2, month, "Clothing", 10.0 + i % 12) for i, month in enumerate(MONTHS[:-2])
    ]
    rates = [
        make_rate(market, month)
        for market in (1, 2, 4)
        for month in MONTHS
        for _ in range(choice([0, 1, 3, 40]))
    ]
    cells = builders.make_cell_rows([["No header here"]], market=3)
    for market in (1, 2):
        for year in range(2021, 2025):
            cells += builders.make_cell_rows(make_sheet(year), market, sheet=str(year))
    lookup = [(market, *state) for market in (1, 2) for state in builders.STATES]
    lookup += [
        (
            1,
            choice([*STATES, None]),
            choice([*STATES, None]),
            choice(REGIONS),
            None,
            "01",
        )
        for _ in range(12)
    ]
    selections = [None, [], [None], ["Food", "Food"], ["Motor", None, "Unknown"]]
    bounds = [None, None, "1990-01", "2030-12", *MONTHS[::7]]
    rows_by_table = {
        "national_levels": add_duplicates(levels),
        "state_rates": add_duplicates(rates),
        "level_revisions": make_revisions(make_level),
        "rate_revisions": make_revisions(make_rate),
        "industry_crosswalk": builders.RULES[::-1],
        "state_region_map": add_duplicates(lookup),
        "sheet_cells": cells,
        "level_files": builders.make_file_rows(
            (market, name, choice(["", "a", "b"]))
            for market in (1, 2)
            for name in ("_x", "B", "a", "é", "b")
        ),
        "rate_files": builders.make_file_rows([(1, "a", "a")]),
        "dashboard_views": [
            (
                view_id,
                choice([1, 2, 3, 4, 9]),
                choice(bounds),
                choice(bounds),
                choice(selections),
                choice([None, "Food", "Unknown"]),
            )
            for view_id in range(60)
        ],
    }
    amounts = [None, 0.0, -5.0, 8.0, 8.0, 1250.5]
    sales_keys = itertools.product(
        (1, 2, 7), (2021, 2023, 2024), STATES[1:], INDUSTRIES[:4]
    )
    sales_rng = random.Random(seed)
    rows_by_table["state_sales"] = [
        row
        for key in sales_keys
        for row in [(*key, sales_rng.choice(amounts))] * sales_rng.randrange(3)
    ]
    dfs = {
        name: builders.table(spark, name, rows) for name, rows in rows_by_table.items()
    }

    month_columns = ", ".join(f"yy{month.replace('-', '')} STRING" for month in MONTHS)
    dates = [
        None,
        *[
            datetime(year, month, 28)
            for year in range(1996, 2002)
            for month in (1, 2, 12)
        ],
    ]
    prices = [None, float("nan"), float("inf"), 0.0, 0.1, 19.99, 19.99, 250.004, -3.0]
    inline_schema_tables = {
        "wide_rates": (
            f"line_id BIGINT, market_id BIGINT, stateabbr STRING, naics STRING, {month_columns}",
            [
                (
                    line_id,
                    choice([1, 1, 2, 6]),
                    choice([*STATES, None]),
                    choice(CODES),
                    *rng.choices(CELLS, k=len(MONTHS)),
                )
                for line_id in range(120)
            ],
        ),
        "lineitem": (
            "l_orderkey BIGINT, l_partkey BIGINT, l_extendedprice DOUBLE",
            add_duplicates(
                [
                    (rng.randrange(210), choice([0, 1, 2, 3, None]), choice(prices))
                    for _ in range(1500)
                ]
            ),
        ),
        "orders": (
            "o_orderkey BIGINT, o_custkey BIGINT, o_orderdate TIMESTAMP_NTZ",
            [
                (order_key, choice([*range(10), None]), choice(dates))
                for order_key in range(200)
            ],
        ),
        "part": (
            "p_partkey BIGINT, p_type STRING",
            [(0, "Tin"), (1, "tin"), (2, None)],
        ),
        "customer": (
            "c_custkey BIGINT, c_nationkey INT",
            [(key, key or None) for key in range(9)],
        ),
        "nation": (
            "n_nationkey INT, n_name STRING, n_regionkey INT",
            [(n, f"N{n}", n % 2) for n in range(8)],
        ),
        "region": ("r_regionkey INT, r_name STRING", [(0, "North"), (1, "South")]),
    }
    dfs |= {
        name: spark.createDataFrame(rows, schema)
        for name, (schema, rows) in inline_schema_tables.items()
    }
    for name, df in dfs.items():
        df.coalesce(2).write.parquet(str(output_dir / f"{name}.parquet"))

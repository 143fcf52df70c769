"""Small edge-case tables. All rows are synthetic, and the malformed ones are intentional."""

from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = float("nan"), float("inf")
FIRST_SUNDAY = date(2020, 1, 5)
HUGE_KEY = 2**62 + 1
INVALID_DATES = (
    *(
        None,
        "",
        "N/A",
        " 1/7/2024",
        "1/7/2024 ",
        "1/7/2024\n",
        "1/7/2024 10:15",
        "1/7/24",
        "2024-01-07",
    ),
    *(
        "001/7/2024",
        "\uff11/7/2024",
        "02/30/2024",
        "2/31/2024",
        "2/29/2023",
        "13/1/2024",
        "0/1/2024",
    ),
)

_ARROW_TYPES = {
    "text": pa.string(),
    "int": pa.int32(),
    "long": pa.int64(),
    "real": pa.float64(),
    "date": pa.date32(),
    "time": pa.timestamp("us"),
    "list": pa.list_(pa.float64()),
    "beta": pa.struct(
        [(name, pa.float64()) for name in ("day", "month", "year", "random_number")]
    ),
}
TABLE_SCHEMAS = {
    "invoice_lines": "line_id:long date:text store_number:long store_name:text item_number:long units_sold:int "
    "unit_price:real sale_dollars:real remark:text loaded_at:time",
    "export_lines": "file_name:text line_no:int line:text",
    "store_weeks": "store_number:long date:date total_sales:real day:int month:int year:int random_number:real",
    "product_weeks": "unique_id:text date:date base_units:real day:int month:int year:int random_number:real",
    "forecast_log": "store_number:long origin_date:date date:date fc_base_units:real written_at:time",
    "model_settings": "setting_id:long store_number:long horizon:int d:int sd:int ar:list ma:list sar:list sma:list "
    "intercept:real beta:beta",
    "store_promotions": "promo_id:long store_number:long start_date:date end_date:date discount_pct:real",
    "store_directory": "store_number:long store_name:text city:text county:text",
    "product_catalog": "item_number:long item_description:text brand:text category:text pack:int list_price:real",
    "lineitem": "l_suppkey:long l_shipdate:time l_extendedprice:real",
}


def write_rows(path: Path, table: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the schema of `table`."""
    schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in (
                field.split(":") for field in TABLE_SCHEMAS[table].split()
            )
        ]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(output_dir: Path) -> str:
    """Write each table as two part files with rows in random order, and return the output directory."""
    factories = [
        invoice_lines,
        export_lines,
        store_weeks,
        product_weeks,
        forecast_log,
        model_settings,
    ]
    for factory in [
        *factories,
        store_promotions,
        store_directory,
        product_catalog,
        lineitem,
    ]:
        rows = factory()
        rows = [rows[i] for i in np.random.default_rng(0).permutation(len(rows))]
        for part in (0, 1):
            write_rows(
                output_dir / f"{factory.__name__}.parquet" / f"{part}.parquet",
                factory.__name__,
                rows[part::2],
            )
    return str(output_dir)


def week(number: int) -> date:
    """Return the Sunday `number` weeks after `FIRST_SUNDAY`."""
    return FIRST_SUNDAY + timedelta(weeks=number)


def make_panel_rows(
    key, values, start: date = FIRST_SUNDAY, seed: int = 0
) -> list[tuple]:
    """Return a series as panel rows with the standard regressors; zero-valued rows get a constant noise value."""
    noise = np.random.default_rng(seed + 1000).random(len(values))
    days = [start + timedelta(weeks=t) for t in range(len(values))]
    return [
        (
            key,
            day,
            round(float(value), 2),
            day.day,
            day.month,
            day.year,
            float(draw) if value else 0.3,
        )
        for day, value, draw in zip(days, values, noise)
    ]


def arma(n: int, ar=(), ma=(), seed: int = 0) -> np.ndarray:
    """Simulate an ARMA process with unit-variance innovations."""
    innovations = np.random.default_rng(seed).standard_normal(n + 600)
    values = np.zeros(n + 600)
    for t in range(max(len(ar), len(ma)), len(values)):
        lag_terms = np.dot(ar, values[t - len(ar) : t][::-1]) + np.dot(
            ma, innovations[t - len(ma) : t][::-1]
        )
        values[t] = lag_terms + innovations[t]
    return values[-n:]


def invoice_lines() -> list[tuple]:
    rng, rows = np.random.default_rng(1), []

    def add_line(
        date_str,
        store,
        amount,
        loaded_at,
        line_id=None,
        item=1,
        units=1,
        name="Shop",
        remark=None,
    ):
        line_id = len(rows) if line_id is None else line_id
        rows.append(
            (
                line_id,
                date_str,
                store,
                name,
                item,
                units,
                1.0,
                amount,
                remark,
                loaded_at,
            )
        )

    for _ in range(900):
        store = [7, 7, 7, 10, 20, 30, None, HUGE_KEY][rng.integers(8)]
        start_offset = 60 if store == 20 else 0
        end_offset = 110 if store == 30 else 203
        day = date(2023, 9, 1) + timedelta(
            days=int(rng.integers(start_offset, end_offset))
        )
        if store == 10 and date(2023, 11, 1) < day < date(2023, 12, 20):
            continue
        date_str = (
            f"{day:%m/%d/%Y}"
            if rng.random() < 0.5
            else f"{day.month}/{day.day}/{day.year}"
        )
        loaded_at = datetime(day.year, day.month, day.day, 3) + timedelta(
            days=int(rng.choice([1, 1, 1, 9, 16, 40]))
        )
        item = [1, 2, 3, 4, 5, 6, 99, None][rng.integers(8)]
        add_line(
            date_str,
            store,
            int(rng.integers(-500, 30000)) / 100,
            min(loaded_at, datetime(2024, 3, 22, 3)),
            item=item,
        )

    nightly_load_time = datetime(2024, 3, 19, 2)
    for date_str in INVALID_DATES:
        add_line(date_str, 7, 1.25, nightly_load_time)
        add_line(date_str, None, NAN, nightly_load_time)
    add_line("N/A", 99, 5.0, nightly_load_time)
    for item in (3, 5, 6, None):
        add_line("3/18/2024", 7, 1.0, nightly_load_time, item=item)
    for amount in (None, NAN, INF, -INF):
        add_line("3/18/2024", 40, amount, nightly_load_time, units=None)
    for amount in (1e15, 0.01, -1e15):
        add_line("2/29/2024", 40, amount, datetime(2024, 3, 1))
    # Sale gaps of 28 and 29 days, and a store that only the older panel counts as active.
    for date_str in ("1/1/2024", "1/29/2024", "2/27/2024", "3/11/2024"):
        add_line(date_str, 50, 2.0, datetime(2024, 3, 12))
    # Load times just before and exactly at the close of a week, before the sale date, and at the refresh boundary.
    for loaded_at in (
        datetime(2024, 1, 20, 23, 59, 59, 999999),
        datetime(2024, 1, 21),
        datetime(2023, 12, 1),
    ):
        add_line("1/7/2024", 60, 3.0, loaded_at)
    add_line("3/12/2024", 61, 4.0, datetime(2024, 3, 15, 3))
    # The same line ID redelivered with different amounts, stores and dates, and as late duplicates.
    for date_str, store, amount in [
        ("3/4/2024", 7, 5.0),
        ("3/4/2024", 7, NAN),
        ("03/04/2024", 7, 5.0),
        (None, None, 5.0),
    ]:
        add_line(date_str, store, amount, datetime(2024, 3, 5), line_id=5000)
        add_line(date_str, store, amount, datetime(2024, 3, 20), line_id=5000)
    add_line("2/5/2024", 70, 6.0, datetime(2024, 2, 6), line_id=5001)
    add_line("2/31/2024", 70, 6.0, datetime(2024, 2, 7), line_id=5001)
    add_line(
        "2/5/2024", 7, 7.0, datetime(2024, 2, 6), line_id=5002, name=None, remark="x"
    )
    add_line(
        "2/5/2024", 7, 7.0, datetime(2024, 2, 6), line_id=5002, name="x", remark=None
    )
    add_line(
        "2/6/2024", 7, 8.0, datetime(2024, 2, 7), remark='said "rush",\nthen 取消 \\'
    )
    return rows + rows[:40]


def export_lines() -> list[tuple]:
    body = [
        "1/7/2024,1,2.50",
        "1/7/2024,1,2.50",
        '"01/07/2024","007","-3"',
        "1/7/2024,,NA",
        '1/7/2024,"NA",""',
    ]
    body += ["", ","]
    body += [
        "1/7/2024,1",
        "1/7/2024,1,2,",
        '1/7/2024,1,"2',
        '1/7/2024,1,2"',
        '1/7/2024,"1"x,2',
        "1/7/2024,1,$1.50",
    ]
    body += [
        '1/7/2024,1,"1,204.50"',
        "1/7/2024,-1,2",
        "1/7/2024, 1,2",
        "1/7/2024,1,2.",
        f"1/7/2024,{'9' * 19},2",
    ]
    body += [
        f"1/7/2024,{'9' * 18},{'9' * 18}.5",
        "2/30/2024,1,2",
        "NA,1,2",
        ",x,2",
        "Date,Store Number,Sale (Dollars)",
    ]
    files = {
        "plain.csv": ["Date,Store Number,Sale (Dollars)", *body],
        "mixed up.csv": [
            '\ufeffSALE  (DOLLARS) ,"Note, ""long""",%, Store Number,"Date",Posted',
            '1,"' + 'a,""' * 9000 + '",,2,12/31/2023,2024-01-01',
            '2.5,"""",,3,12/31/2023,2024-02-29',
        ],
        "kinds.csv": [
            "a,b,c,d,e",
            f"1,2023-02-29,2024-01-01,{'1' * 19},1e3",
            "-2,2023-02-28,5,1,NA",
        ],
        "clash.csv": [
            "Date,DATE,Store Number,Sale (Dollars),%,#",
            "1/7/2024,1/7/2024,1,2,,",
        ],
        "broken.csv": ['"Date,Store Number,Sale (Dollars)', "1/7/2024,1,2"],
        "blank.csv": ["", "", "x", "x,y"],
        "alone.csv": ["date,store_number,sale_dollars"],
    }
    return [
        (file_name, line_no, line)
        for file_name, lines in files.items()
        for line_no, line in enumerate(
            lines, start=5 if file_name == "kinds.csv" else 1
        )
    ]


def store_weeks() -> list[tuple]:
    t = np.arange(230)
    series = {
        1: np.full(170, 1234.56),
        2: np.zeros(120),
        3: 1000 + 100 * arma(230, ar=[0.7], seed=3),
        4: 5000 + 900 * np.sin(2 * np.pi * t / 52) + 100 * arma(230, seed=4),
        5: 1000 + np.cumsum(5 + 40 * arma(230, seed=5)),
        6: np.cumsum(np.cumsum(arma(160, seed=6))),
        7: np.where(arma(157, seed=7) > 1.2, 300 + 50 * arma(157, seed=8), 0),
        8: np.r_[np.zeros(90), 400 + 60 * arma(66, ma=[0.5], seed=9)],
        9: 10 + 2.5 * t[:130],
        10: [100 + 3 * week(k).month for k in range(60)],
        11: np.tile(50 + 10 * arma(52, seed=10), 4),
        12: 1e9 + 1e7 * arma(300, ar=[0.5], ma=[0.3], seed=11),
        None: 200 + 150 * arma(140, seed=12),
        HUGE_KEY: 70 + 9 * arma(122, ma=[-0.6], seed=13),
    }
    lengths = (1, 2, 3, 4, 5, 6, 9, 10, 19, 20, 23, 24, 38, 53, 103, 104, 105)
    series |= {100 + n: 500 + 50 * arma(n, seed=n) for n in lengths}
    rows = [
        row
        for seed, (key, values) in enumerate(series.items())
        for row in make_panel_rows(key, values, seed=seed)
    ]
    gap_rows = make_panel_rows(
        13, 800 + 90 * arma(150, seed=14), start=date(2020, 1, 8)
    )
    return rows + gap_rows[:40] + gap_rows[47:]


def product_weeks() -> list[tuple]:
    def make_ar1_rows(key, n, seed, start=FIRST_SUNDAY):
        return make_panel_rows(
            key, 100 + 10 * arma(n, ar=[0.6], seed=seed), start, seed
        )

    rows = [
        row
        for n in (1, 2, 3, 5, 7, 8, 19, 51, 52)
        for row in make_ar1_rows(f"short {n}", n, n)
    ]
    for seed, key in enumerate(
        ["a", "A", "a ", "", "NA", None, 'é, "x"\nline', "long" * 100]
    ):
        rows += make_ar1_rows(key, 30 + 15 * seed, seed)
    rows += make_ar1_rows("saturdays", 60, 20, date(2020, 1, 4)) + make_panel_rows(
        "constant", np.full(40, 0.1)
    )
    gap_rows = make_ar1_rows("holes", 170, 21)
    flat_rows = make_panel_rows("flat with holes", np.full(30, 0.7))
    rows += (
        gap_rows[:1]
        + gap_rows[3:60]
        + gap_rows[61:100]
        + gap_rows[112:]
        + flat_rows[:10]
        + flat_rows[13:]
        + flat_rows[:3] * 2
    )
    dirty_rows = make_ar1_rows("dirty", 45, 22)
    rows += dirty_rows[:40] + dirty_rows[:2]
    rows += [
        ("dirty", week(3), 1.0, 26, 1, 2020, 1.5),
        ("dirty", week(5) + timedelta(days=3), 2.0, 2, 12, 2020, -0.1),
    ]
    rows += [
        ("dirty", week(41), NAN, 1, 1, 2020, NAN),
        ("dirty", week(42), None, None, None, None, None),
    ]
    rows += [
        ("dirty", week(43), INF, 1, 11, 2020, 0.2),
        dirty_rows[44],
        ("dirty", None, 3.0, 1, 1, 2020, 0.5),
    ]
    return rows + [
        ("undated", None, 1.0, 1, 1, 2020, 0.5),
        ("empty", week(0), None, None, 1, 2020, 0.5),
    ]


def forecast_log() -> list[tuple]:
    rng, rows = np.random.default_rng(2), []

    def add_run(store, origin, hour=0, steps=range(1, 19), overrides=()):
        written_at = datetime(2024, 1, 1) + timedelta(days=origin, hours=hour)
        for step in steps:
            value = dict(overrides).get(step, float(rng.normal(900, 500)))
            rows.append((store, week(origin), week(origin + step), value, written_at))

    for store in (2, 3, 4, None, HUGE_KEY, 999):
        for origin in (96, 100, 104):
            add_run(store, origin, overrides={9: 0.0} if origin == 96 else {})
    add_run(3, 100, hour=5)
    add_run(3, 108, steps=range(1, 7))
    add_run(4, 104, hour=5, overrides={1: None, 2: NAN, 3: INF})
    add_run(None, 104, hour=5, steps=range(1, 5))
    add_run(5, 100, steps=range(-1, 18))
    add_run(138, 10)
    add_run(1, 100, overrides=dict.fromkeys(range(1, 19), 1234.56))
    add_run(6, 100, steps=[1], overrides={1: 1 / 3 * 1e-7})
    return rows + rows[:25]


def model_settings() -> list[tuple]:
    beta = {"day": 1.5, "month": -4.0, "year": None, "random_number": NAN}
    settings = [
        (3, 18, 0, 0, [0.7], [], [], [], 1000.0, None),
        (3, None, 1, 0, [0.2, None, -0.1], [-0.4], [0.3], [0.2], None, beta),
        (3, 60, 1, 1, None, [-1.0], None, [-1.0], NAN, beta),
        (3, 5, 0, 0, [0.998], [1.3], [], [], 900.0, beta),
        (4, 8, 0, 1, [0.5, 0.0], [0.3, INF], [-0.4, -0.2], [0.7], 0.0, beta),
        (4, 8, 0, 0, [], [], [0.94], [], 5000.0, None),
        (4, 8, 0, 0, [], [], [0.96], [], 5000.0, None),
        (5, 13, 2, 0, [1.05], [], [], [], 0.0, beta),
        (5, 0, 1, 0, [], [], [], [], 0.0, None),
        (5, -1, 0, 0, [0.0], [0.0], [], [], 0.0, None),
        (5, 18, 3, 0, [], [0.995], [], [], 0.0, None),
        (5, 18, 0, 2, [], [], [], [], 0.0, None),
        (None, 3, 0, 0, [1.2, -0.5], [0.1, 0.2], [], [], 200.0, None),
        (1, 2, 1, 0, [], [0.5], [], [], 0.0, None),
        (101, 4, 0, 0, [], [0.5], [], [0.5], 100.0, None),
        (102, 4, 1, 0, [0.5], [], [], [], 0.0, None),
        (153, 4, 0, 1, [], [], [], [], 0.0, None),
        (153, 4, 1, 1, [], [], [], [], 0.0, None),
        (999, 4, 0, 0, [], [], [], [], 0.0, None),
    ]
    return [(setting_id, *setting) for setting_id, setting in enumerate(settings)]


def store_promotions() -> list[tuple]:
    promotions = [
        (3, week(k), week(k) + timedelta(days=10), 5.0 + k % 20)
        for k in range(4, 250, 13)
    ]
    promotions += [
        (3, week(4), week(4), 30.0),
        (3, week(4), week(4), 30.0),
        (4, week(228), date(9999, 12, 31), 10.0),
    ]
    promotions += [
        (5, week(9), week(8), 10.0),
        (5, None, week(8), 10.0),
        (5, week(8), None, 10.0),
    ]
    promotions += [
        (5, week(8), week(9), None),
        (5, week(8), week(9), NAN),
        (5, week(232), week(233), 20.0),
    ]
    promotions += [
        (6, week(8) + timedelta(days=1), week(9) - timedelta(days=1), 10.0),
        (6, week(20), week(20), -5.0),
    ]
    promotions += [
        (None, date(1900, 1, 1), week(2), 15.0),
        (13, week(38), week(50), 5.0),
        (999, week(1), week(5), 5.0),
    ]
    promotions += [(1, week(100), week(175), 25.0)]
    return [(promo_id, *promotion) for promo_id, promotion in enumerate(promotions)]


def store_directory() -> list[tuple]:
    counties = {1: "Elm", 2: "Elm", 3: "elm", 4: "Elm ", 5: None}
    return [(store, "Shop", None, county) for store, county in counties.items()]


def product_catalog() -> list[tuple]:
    items = [
        ("Oak", "Juice"),
        ("Oak", None),
        ("oak ", "juice"),
        (None, "Juice"),
        ("NA", ""),
        ("", "Tea"),
    ]
    return [
        (item, "Item", brand, category, 6, 1.0)
        for item, (brand, category) in enumerate(items, start=1)
    ]


def lineitem() -> list[tuple]:
    saturday_night = datetime(2024, 1, 6, 23, 59, 59)
    sunday = datetime(2024, 1, 21)
    rows = [
        (1, saturday_night, 1.005),
        (1, saturday_night, 1.005),
        (1, sunday, NAN),
        (None, sunday, -2.0),
    ]
    return rows + [(2, datetime(2023, 1, 1), 5.0), (3, None, 1.0), (4, sunday, None)]

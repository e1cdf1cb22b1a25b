"""Generate small input tables with many edge cases.

All data, including the malformed cells and files, is synthetic.
"""

import random
from datetime import datetime, time, timedelta

from tests.support.rows import (
    HEADER,
    make_calendar_rows,
    make_date_range,
    make_error_cost_row,
    make_plan_row,
    make_raw_row,
    make_history_row,
    write_table,
)
from tillcast.schemas import BUDGET_COLUMN, DATA_COLUMNS

SEED = 7
SPLIT_STARTS = {"train": "2024-08-20", "validation": "2024-09-09", "test": "2024-12-02"}
DATE_MISSING_FROM_CALENDAR = "2024-07-04"
COSTS = {1: (6, 2), 2: (None, 1), 3: (1, 1), 4: (3, 0), 5: (1, 2.5), 99: (4, 1)}

ACCEPTED_CELLS = {
    "promo": [
        "1",
        "1",
        "yes",
        " YES\t",
        "\N{NO-BREAK SPACE}1",
        "0\N{IDEOGRAPHIC SPACE}",
    ],
    BUDGET_COLUMN: ["0", "-0", "1e2", ".5", "7.", " 12.50 ", "", None, "N/A", "none"],
    "order_count": [
        "30",
        "140",
        "141",
        "0",
        "+85",
        "085",
        "-5",
        "12.5",
        "-1.5",
        " NaN",
        None,
    ],
    "visits": [
        "12.5",
        "1.2k",
        "",
        "1e30",
        "9007199254740993",
        "9223372036854775808",
        "-3",
    ],
    "revenue_pln": ["412,60", "null", "1e999", "123456789.25"],
}
REJECTED_CELLS = [
    *[("promo", text) for text in (None, "", "no", "1.0", " 3", "-1", "2147483648")],
    *[
        ("order_date", text)
        for text in (None, "2024-02-30", "2024-08-21\n", DATE_MISSING_FROM_CALENDAR)
    ],
    *[(BUDGET_COLUMN, text) for text in ("64d", "inf", "-0.01", "9" * 5000 + "x")],
    *[("order_count", text) for text in ("0x4F", "1e999", "closed")],
]
EDGE_CASE_FILES = [
    None,
    "",
    "\r\n\n",
    HEADER,
    "date;promo;orders\n2024-01-01;0;5\n",
    f"{HEADER}\n2024-01-01,0,1,2,3,4,5\n",
    f'{HEADER}\n2024-01-01,0,1,2,3,"4\n',
    f'\N{BYTE ORDER MARK}{HEADER}\r\n\r\n2024-01-01,1,"",7\r\n',
    f'note,orders,{HEADER}\n"a, ""b""\n\nc",9,2024-01-01,0,1,junk,3,4\n5" nail,8,2024-1-2,yes',
]


def write_edge_case_tables(data_dir):
    """Write each input table as three Parquet files and return the data directory."""
    rng = random.Random(SEED)
    history = _generate_history(rng)
    raw_rows = _generate_raw_rows(rng)
    calendar = [
        row
        for row in make_calendar_rows()
        if str(row["calendar_date"]) != DATE_MISSING_FROM_CALENDAR
    ]
    tables = {
        "daily_orders": history,
        "raw_daily_orders": raw_rows,
        "order_files": _generate_csv_files(raw_rows),
        "calendar_days": calendar,
        "raw_calendar": _generate_calendar_editions(calendar),
        "day_plans": _generate_plans(rng),
        "forecast_log": _generate_forecasts(rng, history),
        "metrics_ledger": _generate_ledger(rng),
        "control_totals": _generate_control_totals(rng, history),
        "spot_checks": _generate_spot_checks(rng, history),
        "error_costs": [
            make_error_cost_row(merchant, *costs) for merchant, costs in COSTS.items()
        ],
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        for part in range(3):
            write_table(data_dir, name, rows[part::3])
    return str(data_dir)


def _generate_history(rng):
    def generate_series(shop, merchant, days, **overrides):
        for day in days:
            promo = int(rng.random() < 0.3)
            budget = round(rng.uniform(0, 900), 2)
            orders = (
                20 + 9 * shop + 25 * promo + 30 * (day.weekday() == 5) + budget // 20
            )
            is_missing = rng.random() < 0.04 and shop != 1
            yield make_history_row(
                day,
                None if is_missing else orders + rng.randint(0, 12),
                shop=shop,
                merchant=merchant,
                budget=rng.choices([budget, None, 0], [20, 1, 1])[0],
                promo=promo,
                orders_invalid=int(is_missing and rng.random() < 0.5),
            ) | overrides

    year = make_date_range("2024-02-01", 350)
    autumn = make_date_range("2024-08-01", 140)
    return [
        *generate_series(
            1, 1, [day for day in year if str(day) != DATE_MISSING_FROM_CALENDAR]
        ),
        *generate_series(2, 1, year),
        *generate_series(3, 1, rng.sample(autumn, 90)),
        *generate_series(4, 2, autumn, promo=1, planned_ad_spend_pln=None),
        *generate_series(5, 3, autumn, order_count=None),
        *generate_series(6, 4, autumn, order_count=0, planned_ad_spend_pln=250),
        *generate_series(7, 5, make_date_range("2024-09-06", 171), promo=0),
        *generate_series(8, 5, make_date_range("2024-11-20", 30)),
        *generate_series(9, 6, make_date_range("2024-12-30", 4)),
        *generate_series(10, 7, make_date_range("2024-02-29", 1), order_count=41),
    ]


def _generate_raw_rows(rng):
    rows = []
    for shop in range(1, 41):
        for split, start in SPLIT_STARTS.items():
            for day in make_date_range(start, 15):
                received_at = datetime.combine(day, time(23, 30)) + timedelta(
                    rng.choice([0, 1, 9])
                )
                row = make_raw_row(day, shop=shop, split=split, received_at=received_at)
                row["merchant_id"] = shop % 3
                row[BUDGET_COLUMN] = f"{rng.uniform(100, 900):.2f}"
                row["order_count"] = str(rng.randint(20, 150))
                for column, texts in ACCEPTED_CELLS.items():
                    if rng.random() < (
                        0.02 if column in ("visits", "revenue_pln") else 0.3
                    ):
                        row[column] = rng.choice(texts)
                rows += [row] * rng.choice([1, 1, 1, 2, 3])
    for shop, (column, text) in enumerate(REJECTED_CELLS, start=20):
        rows += [make_raw_row("2024-08-01", shop=shop) | {column: text}] * 2
    return rows + [
        *[make_raw_row("2024-08-02", shop=2)] * 1500,
        make_raw_row("2024-08-03", shop=2, orders="85", budget=""),
        make_raw_row("2024-08-03", shop=2, orders="85.0", budget="NA"),
        *[make_raw_row(day, shop=11) for day in ("2024-08-03", "2024-8-3")],
        *[make_raw_row("2024-08-03", shop=12, promo=promo) for promo in ("1", "yes")],
        *[
            make_raw_row("2024-08-03", shop=13, visits=visits)
            for visits in ("a", "b", None)
        ],
        *[
            make_raw_row("2024-08-03", shop=14, budget=b, orders=n)
            for b, n in (("5", ""), ("", "5"))
        ],
        *[
            make_raw_row("2024-08-03", shop=15, budget=budget)
            for budget in ("5", "junk")
        ],
        make_raw_row("2024-08-21", shop=16, split="test"),
        make_raw_row("2024-09-10", shop=16, split="test", visits=None),
        make_raw_row("2024-12-20", shop=17, split="validation"),
        make_raw_row(None, shop=50, split="test", promo=None, budget=None, orders=None),
    ]


def _generate_csv_files(raw_rows):
    lines_by_dataset = {}
    for row in raw_rows:
        line = ",".join(f'"{row[column] or ""}"' for column in DATA_COLUMNS)
        lines_by_dataset.setdefault((row["shop_id"], row["split"]), [HEADER]).append(
            line
        )
    files = [(*key, "\n".join(lines)) for key, lines in lines_by_dataset.items()]
    files += [(60, "train", text) for text in EDGE_CASE_FILES]
    return [
        {"file_id": file_id, "shop_id": shop, "split": split, "csv_text": text}
        for file_id, (shop, split, text) in enumerate(files)
    ]


def _generate_calendar_editions(calendar):
    valid = [{name: str(value) for name, value in row.items()} for row in calendar]
    editions = {
        "sound": valid,
        "spelled": [
            *valid[1:],
            {**valid[0], "calendar_date": "2024-1-1", "day_of_week": " 0.0"},
        ],
        "holes": valid[::2],
        "repeats": [
            *valid,
            valid[230],
            valid[230],
            {**valid[240], "day_of_week": "Tue"},
        ],
        "out_of_range": [
            *valid[:250],
            {**valid[250], "day_of_week": "7"},
            *valid[251:],
        ],
        "undated": [{**valid[0], "calendar_date": None}],
    }
    return [{"edition": name, **row} for name, rows in editions.items() for row in rows]


def _generate_plans(rng):
    days = [
        "2024-12-02",
        "2024/12/2",
        "2024-12-7",
        "2024/12-07",
        "2024-12-08",
        "2024-13-01",
        None,
    ]
    rows = []
    for plan_id in range(150):
        shop = rng.randint(1, 12)
        plan_row = make_plan_row(
            plan_id,
            rng.choice(days),
            rng.choice([0, 0, 0, 1, 1, 2, None]),
            rng.choice([None, 0, -1, 250, 5000, round(rng.uniform(0, 900), 2)]),
            shop=shop,
            merchant_id=shop % 3,
            submitted_at=datetime(2024, 12, 1, rng.randint(18, 20)),
        )
        rows += [plan_row] * rng.choice([1, 1, 4])
    return rows


def _generate_forecasts(rng, history):
    rows = []
    for row in [*history, make_history_row("2024-10-01", shop=99)]:
        base_forecast = {
            "shop_id": row["shop_id"],
            "order_date": row["order_date"],
            "baseline_pred": 82.5,
            "tree_pred": rng.choice([0, 80.125, 80.375])
            + rng.choice([0, rng.random()]),
        }
        for run in ("original", "rerun", "trial"):
            if row["shop_id"] == 1 or rng.random() < 0.9:
                drift = (
                    rng.choice([0, 1e-9, 0.5])
                    if (run, row["shop_id"]) == ("rerun", 2)
                    else 0
                )
                rows.append(
                    {**base_forecast, "run_name": run, "baseline_pred": 82.5 + drift}
                )
    return rows


def _generate_ledger(rng):
    models = [("baseline", "median"), ("tree", "max_depth=3"), ("tree", "max_depth=5")]
    return [
        {
            "shop_id": shop,
            "model": model,
            "parameters": parameters,
            "split": split,
            "mae": rng.choice([None, 0, 11.5, 12.25, 17]),
            "evaluated_days": 84,
        }
        for shop in range(1, 13)
        for model, parameters in models
        for split in ("train", "validation", "test", "Test", None)
        for _ in range(rng.choice([0, 1, 1, 2]))
    ]


def _generate_control_totals(rng, history):
    weekly_counts = {(99, make_date_range("2024-01-01", 1)[0]): [1]}
    for row in history:
        week_start = row["order_date"] - timedelta(row["order_date"].weekday())
        non_null_counts = [] if row["order_count"] is None else [row["order_count"]]
        weekly_counts.setdefault((row["shop_id"], week_start), []).extend(
            non_null_counts
        )
    return [
        {
            "shop_id": shop,
            "week_start": week_start,
            "declared_days": rng.choices([len(counts), None, 9], [6, 1, 1])[0],
            "declared_orders": rng.choices([sum(counts), None, 1], [6, 1, 1])[0],
        }
        for (shop, week_start), counts in weekly_counts.items()
        if shop == 99 or rng.random() < 0.9
    ]


def _generate_spot_checks(rng, history):
    fields = ["row_count", "promo", "order_count", "orders_invalid", "Promo", None]
    return [
        {
            "check_id": check_id,
            "shop_id": rng.choice([row["shop_id"], row["shop_id"], 99]),
            "order_date": row["order_date"],
            "field_name": rng.choice(fields),
            "expected_value": rng.choice([0, 1, None, row["order_count"]]),
        }
        for check_id, row in enumerate(rng.sample(history, 200))
    ]

"""Row and table builders with defaults, so tests specify only the relevant fields."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillcast.execution import create_small_df
from tillcast.schemas import BUDGET_COLUMN, INPUT_TABLES

HEADER = "date,promo,planned_ad_spend_pln,orders,visits,revenue_pln"


def make_date_range(start_date, count):
    start = date.fromisoformat(start_date)
    return [start + timedelta(offset) for offset in range(count)]


def make_raw_row(
    day="2024-01-01", *, shop=1, split="train", budget="500", orders="80", **overrides
):
    return {
        "shop_id": shop,
        "merchant_id": 1,
        "split": split,
        "order_date": day if day is None else str(day),
        "promo": "0",
        BUDGET_COLUMN: budget,
        "order_count": orders,
        "visits": "900",
        "revenue_pln": "4000.50",
        "received_at": datetime(2024, 1, 2, 6),
        **overrides,
    }


def make_history_row(
    day="2024-01-01", orders=80, *, shop=1, merchant=1, budget=500, **overrides
):
    return {
        "shop_id": shop,
        "merchant_id": merchant,
        "order_date": date.fromisoformat(str(day)),
        "promo": 0,
        BUDGET_COLUMN: budget,
        "order_count": orders,
        "visits": 900,
        "revenue_pln": 4000.5,
        "orders_invalid": 0,
        **overrides,
    }


def make_plan_row(
    plan_id, day="2024-12-02", promo=0, budget=500, *, shop=1, **overrides
):
    return {
        "plan_id": plan_id,
        "shop_id": shop,
        "merchant_id": 1,
        "submitted_at": datetime(2024, 12, 1, 20),
        "plan_date": day,
        "promo": promo,
        BUDGET_COLUMN: budget,
        **overrides,
    }


def forecast(day, tree, baseline=80, *, shop=1, run="original"):
    return {
        "shop_id": shop,
        "order_date": date.fromisoformat(str(day)),
        "run_name": run,
        "baseline_pred": baseline,
        "tree_pred": tree,
    }


def make_error_cost_row(merchant, shortfall, surplus):
    return {
        "merchant_id": merchant,
        "shortfall_cost_pln": shortfall,
        "surplus_cost_pln": surplus,
    }


def csv_text(start_date, *order_counts):
    """Build CSV upload text with one daily row per order count and a promo on alternate days."""
    days = enumerate(zip(make_date_range(start_date, len(order_counts)), order_counts))
    return "\n".join(
        [HEADER, *[f"{day},{n % 2},500,{count},900,10.5" for n, (day, count) in days]]
    )


def make_calendar_rows(start_date="2024-01-01", count=430):
    return [
        {
            "calendar_date": day,
            "day_of_week": day.weekday(),
            "is_weekend": int(day.weekday() > 4),
        }
        for day in make_date_range(start_date, count)
    ]


def table(spark, table_name, rows):
    """Create a DataFrame from ``rows`` using the named input table's schema."""
    return create_small_df(spark, rows, INPUT_TABLES[table_name])


def write_table(data_dir, table_name, rows):
    """Append ``rows`` to the table as a new Parquet part file and return the table path."""
    table_path = Path(data_dir) / f"{table_name}.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    part_path = table_path / f"part-{len(list(table_path.iterdir())):03}.parquet"
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(INPUT_TABLES[table_name])), part_path
    )
    return str(table_path)


def read_table(data_dir, table_name):
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def values(df, *columns):
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    rows = [tuple(row) for row in df.select(*columns or df.columns).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])

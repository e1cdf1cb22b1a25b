"""Column names and schemas for the tables that the library reads and writes."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BUDGET_COLUMN = "planned_ad_spend_pln"
NUMERIC_COLUMNS = (BUDGET_COLUMN, "order_count", "visits", "revenue_pln")
DATA_COLUMNS = ("order_date", "promo", *NUMERIC_COLUMNS)

DATASET_KEY = ("shop_id", "split")
DAY_KEY = ("shop_id", "order_date")

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a flat schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``schema`` with the given columns appended."""
    return StructType([*schema, *build_schema(**columns)])


_RAW_COLUMN_TYPES = dict.fromkeys(DATA_COLUMNS, STRING)
_CLEAN_COLUMN_TYPES = {
    "order_date": DATE,
    "promo": INT,
    BUDGET_COLUMN: DOUBLE,
    "order_count": DOUBLE,
    "visits": LONG,
    "revenue_pln": DOUBLE,
    "orders_invalid": INT,
}

RAW_DAILY_ORDERS = build_schema(
    shop_id=LONG,
    merchant_id=LONG,
    split=STRING,
    **_RAW_COLUMN_TYPES,
    received_at=TIMESTAMP_NTZ
)
ORDER_FILES = build_schema(
    file_id=LONG, shop_id=LONG, split=STRING, received_at=TIMESTAMP_NTZ, csv_text=STRING
)
DAILY_ORDERS = build_schema(shop_id=LONG, merchant_id=LONG, **_CLEAN_COLUMN_TYPES)
CALENDAR_DAYS = build_schema(calendar_date=DATE, day_of_week=INT, is_weekend=INT)
RAW_CALENDAR = build_schema(
    edition=STRING, calendar_date=STRING, day_of_week=STRING, is_weekend=STRING
)
DAY_PLANS = build_schema(
    plan_id=LONG,
    shop_id=LONG,
    merchant_id=LONG,
    submitted_at=TIMESTAMP_NTZ,
    plan_date=STRING,
    promo=INT,
    planned_ad_spend_pln=DOUBLE,
)
FORECAST_LOG = build_schema(
    shop_id=LONG,
    order_date=DATE,
    run_name=STRING,
    baseline_pred=DOUBLE,
    tree_pred=DOUBLE,
)
METRICS_LEDGER = build_schema(
    shop_id=LONG,
    model=STRING,
    parameters=STRING,
    split=STRING,
    mae=DOUBLE,
    evaluated_days=LONG,
    data_version=STRING,
    fit_time_seconds=DOUBLE,
    predict_time_seconds=DOUBLE,
)
CONTROL_TOTALS = build_schema(
    shop_id=LONG, week_start=DATE, declared_days=LONG, declared_orders=DOUBLE
)
SPOT_CHECKS = build_schema(
    check_id=LONG,
    shop_id=LONG,
    order_date=DATE,
    field_name=STRING,
    expected_value=DOUBLE,
)
ERROR_COSTS = build_schema(
    merchant_id=LONG, shortfall_cost_pln=DOUBLE, surplus_cost_pln=DOUBLE
)

INPUT_TABLES = {
    "raw_daily_orders": RAW_DAILY_ORDERS,
    "order_files": ORDER_FILES,
    "daily_orders": DAILY_ORDERS,
    "calendar_days": CALENDAR_DAYS,
    "raw_calendar": RAW_CALENDAR,
    "day_plans": DAY_PLANS,
    "forecast_log": FORECAST_LOG,
    "metrics_ledger": METRICS_LEDGER,
    "control_totals": CONTROL_TOTALS,
    "spot_checks": SPOT_CHECKS,
    "error_costs": ERROR_COSTS,
}

RAW_DATASETS = build_schema(shop_id=LONG, split=STRING, **_RAW_COLUMN_TYPES)
CLEAN_DAYS = build_schema(shop_id=LONG, **_CLEAN_COLUMN_TYPES)

"""Load jobs for typed tables: full refreshes with key and not-null constraints, and upserts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast import schemas
from tillcast.execution import cached, run_concurrently, task_count
from tillcast.functions.shaping import first_matching_key
from tillcast.operators import cleaning
from tillcast.operators.calendar_editions import parse_calendar
from tillcast.operators.constraints import find_constraint_violations
from tillcast.plans.prepare import assessed
from tillcast.schemas import DATASET_KEY, DAY_KEY
from tillcast.sources.filing import Locations
from tillcast.sources.inputs import (
    read_calendar,
    read_deliveries,
    read_raw_for_cleaning,
)
from tillcast.sources.keyed_table import KeyedTable
from tillcast.sources.tables import read_parquet
from tillcast.sources.versions import Version, get_latest_version, publish

TRAINING_TABLE = "orders_train"
EDITIONS_TABLE = "calendar_editions"
REQUIRED_DAY_VALUES = ("promo", "visits", "revenue_pln", "orders_invalid")
_MERGED_HISTORY_SCHEMA = schemas.extend_schema(
    schemas.DAILY_ORDERS, outcome=schemas.STRING
)


def register_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Register the latest version of a published table as a temporary view and return it."""
    get_latest_version(spark, location).read(name).createOrReplaceTempView(name)
    return spark.table(name)


def get_history_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the stored copy of the history that serves as the merge target for deliveries.

    The ``outcome`` audit column records whether a row was ``updated`` or ``inserted`` by a merge,
    or ``kept`` from the original history. Merging the same values is idempotent.
    """
    return KeyedTable(spark, location, _MERGED_HISTORY_SCHEMA, DAY_KEY)


def load_training_table(
    spark: SparkSession, raw: Locations, calendar: str, output: str
) -> Version:
    """Overwrite the typed training table with prepared rows; loading is all-or-nothing per shop.

    Publishes ``orders_train``, also registered as a temporary view, and ``refused``, which lists
    the rejected shops with their cleaning faults or constraint violations.
    """
    raw_df = read_deliveries(spark, raw, calendar).filter(F.col("split") == "train")
    with cached(
        cleaning.validate_days(raw_df, read_calendar(spark, calendar), ["shop_id"])
    ) as days_df:
        fault_groups = days_df.dropna(subset="fault").groupBy(
            "shop_id", cleaning.fault_name().alias("rule")
        )
        faults_df = fault_groups.agg(F.sum("raw_rows").alias("faulty_rows"))
        cleaned_df = cleaning.select_accepted_days(days_df, ["shop_id"])
        violations_df = find_constraint_violations(
            cleaned_df, "shop_id", DAY_KEY, REQUIRED_DAY_VALUES
        )
        return _write_accepted_rows(
            cleaned_df, violations_df.unionByName(faults_df), output, TRAINING_TABLE
        )


def load_calendar_editions(
    spark: SparkSession, raw_calendar: str, output: str
) -> Version:
    """Overwrite the typed table of delivered calendars; loading is all-or-nothing per edition.

    Publishes ``calendar_editions``, also registered as a temporary view, and ``refused``.
    """
    calendar_df = parse_calendar(
        read_parquet(spark, raw_calendar, schemas.RAW_CALENDAR)
    )
    key_cols = ("edition", "calendar_date")
    required_cols = ("day_of_week", "is_weekend")
    return _write_accepted_rows(
        calendar_df,
        find_constraint_violations(calendar_df, "edition", key_cols, required_cols),
        output,
        EDITIONS_TABLE,
    )


def merge_deliveries(
    spark: SparkSession, raw: str, calendar: str, history: str, table: str, output: str
) -> Version:
    """Upsert prepared deliveries into a stored copy of the history.

    The target at ``table`` is initialised from ``history`` on the first run. After that, only
    delivered days are written. Publishes ``skipped_rows`` and ``rejected_datasets``.
    """
    raw_df = read_raw_for_cleaning(spark, raw)
    target = get_history_table(spark, table)
    with (
        assessed(raw_df, read_calendar(spark, calendar), carry=["merchant_id"]) as (
            days_df,
            rejected_df,
        ),
        publish(spark, output) as run,
    ):
        source_df = _with_skip_reason(
            cleaning.select_accepted_days(days_df, [*DATASET_KEY, "merchant_id"])
        )
        is_skipped = F.col("reason").isNotNull()

        def merge() -> None:
            if not target.exists():
                history_df = read_parquet(spark, history, schemas.DAILY_ORDERS)
                target.replace(history_df.withColumn("outcome", F.lit("kept")))
            num_partitions = task_count(spark, days_df.count() + target.rows_on_disk())
            target.upsert(
                _find_rows_to_upsert(
                    source_df.filter(~is_skipped), target.read(), num_partitions
                )
            )

        run_concurrently(
            spark,
            merge,
            lambda: run.write("skipped_rows", source_df.filter(is_skipped)),
            lambda: run.write("rejected_datasets", rejected_df),
        )
    return run


def _write_accepted_rows(
    df: DataFrame, violations_df: DataFrame, output: str, name: str
) -> Version:
    """Publish the violations and accepted rows, anti-joining on ``violations_df``'s first column."""
    with publish(df.sparkSession, output, main_table=name) as run:
        rejected_df = run.write("refused", violations_df)
        accepted_df = run.write(
            name, df.join(rejected_df, rejected_df.columns[0], "left_anti")
        )
    accepted_df.createOrReplaceTempView(name)
    return run


def _with_skip_reason(days_df: DataFrame) -> DataFrame:
    """Add a skip ``reason`` for missing visits or revenue, and for duplicate days across splits."""
    is_incomplete = F.col("visits").isNull() | F.col("revenue_pln").isNull()
    row_number = F.row_number().over(
        Window.partitionBy(*DAY_KEY).orderBy(is_incomplete, "split")
    )
    reasons = {
        "missing_visits_or_revenue": is_incomplete,
        "also_in_another_split": row_number > 1,
    }
    return days_df.withColumn("reason", first_matching_key(reasons))


def _find_rows_to_upsert(
    source_df: DataFrame, target_df: DataFrame, num_partitions: int
) -> DataFrame:
    """Return source rows not already merged with the same values, each with its ``outcome``.

    Updated rows keep the ``merchant_id`` stored in the target.
    """
    values = F.struct(
        *[name for name in schemas.CLEAN_DAYS.names if name not in DAY_KEY]
    )
    existing_df = target_df.repartition(num_partitions, *DAY_KEY).select(
        *DAY_KEY,
        F.col("merchant_id").alias("stored_merchant"),
        F.when(F.col("outcome") != "kept", values).alias("merged_values"),
    )
    outcome = F.when(F.col("stored_merchant").isNull(), "inserted").otherwise("updated")
    return (
        source_df.repartition(num_partitions, *DAY_KEY)
        .join(existing_df.hint("merge"), list(DAY_KEY), "left")
        .filter(~values.eqNullSafe(F.col("merged_values")))
        .withColumn("merchant_id", F.coalesce("stored_merchant", "merchant_id"))
        .select(*schemas.DAILY_ORDERS.names, outcome.alias("outcome"))
    )

"""Data quality gate that validates uploads before training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.errors import InputError
from tillcast.execution import cached
from tillcast.operators import calendar_joins, cleaning
from tillcast.operators.acceptance import (
    FULL_SIZE,
    RELEASED,
    SplitSizes,
    assign_file_statuses,
    with_unused_reason,
)
from tillcast.operators.ranking import MAX_EXAMPLES
from tillcast.plans.prepare import FILE_KEY, validate_files, rejected_files
from tillcast.sources.files import checkpoint_dataframe
from tillcast.sources.filing import Locations
from tillcast.sources.inputs import read_calendar, read_uploads
from tillcast.sources.versions import Version, publish


def gate_deliveries(
    spark: SparkSession,
    uploads: Locations,
    calendar: str,
    output: str,
    sizes: SplitSizes = FULL_SIZE,
    stop_on_fault: bool = False,
) -> Version:
    """Release a shop's uploads only if all three splits are valid, complete and chronological.

    Publishes ``files``, which lists every file with its ``status``, first ``fault`` and actual and
    expected sizes, and ``prepared``, the daily rows from released files for training and testing.
    If ``stop_on_fault`` is set, the run fails when any shop is not released.
    """
    uploads_df = read_uploads(spark, uploads)
    calendar_df = read_calendar(spark, calendar)
    files_df = checkpoint_dataframe(with_unused_reason(uploads_df.drop("csv_text")))
    latest_df = uploads_df.join(
        files_df.filter(F.col("reason").isNull()), "file_id", "left_semi"
    )
    with (
        publish(spark, output, main_table="prepared") as run,
        cached(validate_files(latest_df, calendar_df)) as days_df,
    ):
        days_df.count()
        prepared_df = cleaning.select_accepted_days(days_df, FILE_KEY)
        faults_df = rejected_files(latest_df, days_df).select(
            "file_id", "fault", "examples"
        )
        statuses_df = assign_file_statuses(files_df, prepared_df, sizes).join(
            faults_df, "file_id", "left"
        )
        statuses_df = run.write("files", statuses_df)
        released_df = statuses_df.filter(F.col("status") == RELEASED)
        if stop_on_fault:
            _require_no_blocked_files(
                statuses_df.join(released_df, "shop_id", "left_anti")
            )
        prepared_df = prepared_df.join(released_df, "file_id", "left_semi")
        run.write(
            "prepared", calendar_joins.with_weekday(prepared_df, calendar_df), "split"
        )
    return run


def _require_no_blocked_files(blocked_df: DataFrame) -> None:
    examples = blocked_df.orderBy("shop_id", "file_id").take(MAX_EXAMPLES)
    if examples:
        raise InputError(
            "; ".join(f"shop {f.shop_id}, {f.split}: {f.status}" for f in examples)
        )

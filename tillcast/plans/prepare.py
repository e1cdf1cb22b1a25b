"""Jobs that clean and validate raw input data."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.errors import InputError
from tillcast.execution import cached, run_concurrently
from tillcast.functions.periods import DEFAULT_PERIODS, Periods
from tillcast.operators import calendar_joins, cleaning
from tillcast.operators.acceptance import with_unused_reason
from tillcast.operators.lookups import join_narrow
from tillcast.operators.ranking import MAX_EXAMPLES
from tillcast.operators.splits import disordered_shops, with_split_order
from tillcast.schemas import DATASET_KEY
from tillcast.sources import csv_uploads
from tillcast.sources.filing import Locations
from tillcast.sources.inputs import (
    read_calendar,
    read_deliveries,
    read_history,
    read_uploads,
)
from tillcast.sources.tables import require_non_empty
from tillcast.sources.versions import Version, publish

FILE_KEY = ("file_id", "shop_id", "split")


def prepare_rows(raw: DataFrame, calendar: DataFrame) -> DataFrame:
    """Lazily build the rows that :func:`prepare_datasets` would write, without its reports."""
    cleaned_df = cleaning.select_accepted_days(cleaning.validate_days(raw, calendar))
    return calendar_joins.with_weekday(cleaned_df, calendar)


@contextmanager
def assessed(
    raw: DataFrame,
    calendar: DataFrame | None,
    keys: Sequence[str] = DATASET_KEY,
    rules: cleaning.CleaningRules = cleaning.STRICT_RULES,
    carry: Sequence[str] = (),
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Validate raw rows and yield the validated days and the rejected datasets.

    The validated days are cached for reuse across a job's outputs. Only datasets with an invalid
    cell are parsed a second time, to collect example values.
    """
    with cached(cleaning.validate_days(raw, calendar, keys, rules, carry)) as days_df:
        invalid_datasets_df = cleaning.find_datasets_with_faulty_cells(days_df, keys)
        cell_faults_df = cleaning.count_faulty_cells(
            join_narrow(raw, invalid_datasets_df, [*keys], "semi"), keys, rules
        )
        yield days_df, cleaning.rejected_datasets(cell_faults_df, days_df, keys)


def prepare_datasets(
    spark: SparkSession,
    raw: Locations,
    calendar: str,
    output: str,
    stop_on_fault: bool = False,
) -> Version:
    """Clean and validate every shop's train, validation and test data, and add the weekday.

    Publishes ``prepared`` (partitioned by split), ``rejected_datasets``, ``cleaning_counts`` and
    ``disordered_shops``. Shops with overlapping or out-of-order splits are kept and flagged by
    ``splits_in_order``. With ``stop_on_fault``, any such shop or rejected dataset fails the run.
    """
    raw_df = read_deliveries(spark, raw, calendar)
    _, calendar_df = run_concurrently(
        spark,
        lambda: require_non_empty(raw_df, raw),
        lambda: read_calendar(spark, calendar),
    )
    with (
        publish(spark, output, main_table="prepared") as run,
        assessed(raw_df, calendar_df) as (days_df, rejected_df),
    ):
        cleaned_df = cleaning.select_accepted_days(days_df)

        def write_prepared() -> None:
            enriched_df = calendar_joins.with_weekday(
                with_split_order(cleaned_df), calendar_df
            )
            prepared_df = run.write("prepared", enriched_df, "split")
            calendar_joins.require_same_totals(
                cleaned_df, prepared_df, "adding the weekday"
            )

        run_concurrently(
            spark,
            write_prepared,
            lambda: run.write("rejected_datasets", rejected_df),
            lambda: run.write("disordered_shops", disordered_shops(cleaned_df)),
            lambda: run.write("cleaning_counts", cleaning.cleaning_counts(days_df)),
        )
        if stop_on_fault:
            _require_no_faults(run)
    return run


def scan_uploads(spark: SparkSession, uploads: Locations, output: str) -> Version:
    """Parse uploaded CSV files by header name into string columns, without cleaning them.

    ``uploads`` is a Parquet table of files or a directory of CSV files. Publishes ``records`` and
    ``files_without_rows``.
    """
    files_df = read_uploads(spark, uploads)
    with publish(spark, output) as run:
        records_df = run.write("records", csv_uploads.read_records(files_df))
        run.write(
            "files_without_rows",
            csv_uploads.check_structure(_find_files_without_rows(files_df, records_df)),
        )
    return run


def prepare_uploads(
    spark: SparkSession,
    uploads: Locations,
    calendar: str,
    output: str,
    latest_only: bool = False,
) -> Version:
    """Prepare each uploaded CSV file as a separate dataset and write the result as CSV.

    ``uploads`` is a Parquet table of files, or CSV files. Publishes ``prepared`` (CSV partitioned
    by split), ``rejected_files`` and ``unused_files``. A file is unused if its shop or split is
    unknown or a later upload supersedes it. Downstream jobs skip unused files; with
    ``latest_only`` they are also excluded from preparation.
    """
    files_df = read_uploads(spark, uploads)
    calendar_df = read_calendar(spark, calendar)
    with publish(spark, output, main_table="prepared") as run:
        unused_df = with_unused_reason(files_df.drop("csv_text")).filter(
            F.col("reason").isNotNull()
        )
        unused_df = run.write("unused_files", unused_df)
        if latest_only:
            files_df = files_df.join(unused_df, "file_id", "left_anti")
        with cached(validate_files(files_df, calendar_df)) as days_df:
            prepared_df = calendar_joins.with_weekday(
                cleaning.select_accepted_days(days_df, FILE_KEY), calendar_df
            )
            run.export("prepared", prepared_df, "split")
            run.write("rejected_files", rejected_files(files_df, days_df))
    return run


def validate_files(files_df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Parse uploaded files and validate their days, treating each file as a dataset."""
    # Shuffling the compact CSV text once avoids two row-level shuffles during cleaning.
    records_df = csv_uploads.read_records(files_df.repartition("file_id"), FILE_KEY)
    return cleaning.validate_days(records_df, calendar, FILE_KEY)


def rejected_files(files_df: DataFrame, days_df: DataFrame) -> DataFrame:
    """Return the first structural or content error for each rejected file."""
    rejected_df = _find_files_without_rows(files_df, days_df.filter("accepted"))
    cell_faults_df = cleaning.count_faulty_cells(
        csv_uploads.read_records(rejected_df), ["file_id"]
    )
    content_faults_df = cleaning.rejected_datasets(cell_faults_df, days_df, ["file_id"])
    return (
        csv_uploads.check_structure(rejected_df)
        .join(content_faults_df, "file_id", "left")
        .withColumn("fault", F.coalesce(F.nullif("status", F.lit("ok")), "fault"))
        .drop("status", "data_rows", "extra_columns")
    )


def clean_training_leniently(
    spark: SparkSession, raw: Locations, output: str
) -> Version:
    """Clean training rows with lenient rules and no calendar, for initial data exploration.

    Any integer is a valid promo value, unparseable numbers become null, and only negative counts
    are flagged. Publishes ``cleaned`` (CSV), ``rejected_shops`` and ``cleaning_counts``.
    """
    raw_df = read_deliveries(spark, raw).filter(F.col("split") == "train")
    keys, rules = ["shop_id"], cleaning.LENIENT_RULES
    with (
        publish(spark, output) as run,
        assessed(raw_df, None, keys, rules) as (days_df, rejected_df),
    ):
        run_concurrently(
            spark,
            lambda: run.export(
                "cleaned", cleaning.select_accepted_days(days_df, keys, rules)
            ),
            lambda: run.write("rejected_shops", rejected_df),
            lambda: run.write(
                "cleaning_counts", cleaning.cleaning_counts(days_df, keys, rules)
            ),
        )
    return run


def add_weekday(
    spark: SparkSession, history: str, calendar: str, output: str
) -> Version:
    """Add the weekday to the stored history, rejecting shops that the calendar does not cover.

    Publishes ``enriched`` and ``refused_shops``.
    """
    days_df = read_history(spark, history)
    calendar_df = read_calendar(spark, calendar)
    with publish(spark, output, main_table="enriched") as run:
        rejected_df = run.write(
            "refused_shops",
            calendar_joins.find_shops_with_unmatched_days(days_df, calendar_df),
        )
        matched_df = days_df.join(rejected_df, "shop_id", "left_anti")
        enriched_df = run.write(
            "enriched", calendar_joins.with_weekday(matched_df, calendar_df)
        )
        calendar_joins.require_same_totals(
            matched_df, enriched_df, "adding the weekday"
        )
    return run


def split_history(
    spark: SparkSession, history: str, output: str, periods: Periods = DEFAULT_PERIODS
) -> Version:
    """Split the stored history chronologically. Publishes ``days``, partitioned by split."""
    days_df = _split_by_date(read_history(spark, history), periods)
    with publish(spark, output) as run:
        run.write("days", days_df, "split")
    return run


def export_history(
    spark: SparkSession, history: str, output: str, periods: Periods = DEFAULT_PERIODS
) -> Version:
    """Export the stored history as CSV with a header. Publishes ``days``, partitioned by split."""
    days_df = _split_by_date(read_history(spark, history), periods)
    with publish(spark, output) as run:
        run.export("days", days_df, "split")
    return run


def _split_by_date(days_df: DataFrame, periods: Periods) -> DataFrame:
    return days_df.drop("splits_in_order").withColumn("split", periods.split())


def _require_no_faults(run: Version) -> None:
    rejected_datasets = (
        run.read("rejected_datasets").orderBy(*DATASET_KEY).take(MAX_EXAMPLES)
    )
    unordered_shops = run.read("disordered_shops").orderBy("shop_id").take(MAX_EXAMPLES)
    errors = [
        f"shop {shop_id}, {split}: {fault} {examples}"
        for shop_id, split, fault, examples in rejected_datasets
    ]
    errors += [
        f"shop {row.shop_id}: splits overlap or are out of order"
        for row in unordered_shops
    ]
    if errors:
        raise InputError("; ".join(errors))


def _find_files_without_rows(files_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Return the files with no rows in ``records_df``, so only those are re-parsed for errors."""
    return files_df.join(
        records_df.select("file_id").distinct(), "file_id", "left_anti"
    )

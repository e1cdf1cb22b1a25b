"""Data quality audits for raw rows and uploaded files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators import cleaning, raw_audits, splits
from tillcast.plans.prepare import prepare_rows
from tillcast.sources.csv_uploads import check_structure
from tillcast.sources.inputs import read_raw_for_cleaning, read_raw_table, read_uploads
from tillcast.sources.tables import load_table, get_table_paths


def _read_raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_table(spark, get_table_paths(data_dir, "raw_daily_orders"))


def _read_raw_orders_for_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_for_cleaning(spark, get_table_paths(data_dir, "raw_daily_orders"))


def _load_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "calendar_days")


def table_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each uploaded file is readable, is not empty and has the required columns."""
    uploads_df = read_uploads(spark, *get_table_paths(data_dir, "order_files"))
    return check_structure(uploads_df.select("file_id", "csv_text"))


def dataset_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's validation status and its first error, if any."""
    raw_df = _read_raw_orders_for_cleaning(spark, data_dir)
    return cleaning.dataset_verdicts(raw_df, _load_calendar(spark, data_dir))


def cleaning_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the changes made by each cleaning rule in every dataset that passes cleaning."""
    return cleaning.cleaning_counts(
        cleaning.summarise_days(_read_raw_orders_for_cleaning(spark, data_dir))
    )


def before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare data quality counts for accepted datasets before and after cleaning."""
    days_df = cleaning.summarise_days(
        _read_raw_orders_for_cleaning(spark, data_dir), _load_calendar(spark, data_dir)
    )
    return raw_audits.compare_raw_and_clean(days_df)


def dedup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw rows and count the occurrences of each."""
    return raw_audits.deduplicate_rows(_read_raw_orders_for_cleaning(spark, data_dir))


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates with conflicting rows within a dataset."""
    return raw_audits.find_conflicting_days(
        _read_raw_orders_for_cleaning(spark, data_dir)
    )


def fatal_cell_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the cell values that cause cleaning to fail, and their sources."""
    return raw_audits.summarise_fatal_values(_read_raw_orders(spark, data_dir))


def repaired_cell_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the cell values that cleaning repairs, with their replacements and sources."""
    return raw_audits.summarise_repaired_values(_read_raw_orders(spark, data_dir))


def defect_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each of the five repairable defect types occurs."""
    return raw_audits.count_repairable_defects(
        _read_raw_orders_for_cleaning(spark, data_dir)
    )


def null_type_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile numeric columns per merchant for numbers, true nulls and null placeholder strings."""
    return raw_audits.profile_numeric_cells(_read_raw_orders(spark, data_dir))


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts with distinct key counts on both sides of the calendar join."""
    order_key_counts_df = raw_audits.count_keys(
        _read_raw_orders(spark, data_dir), "split", "order_date", "shop_id"
    )
    raw_calendar_df = load_table(spark, data_dir, "raw_calendar")
    calendar_key_counts_df = raw_audits.count_keys(
        raw_calendar_df, "edition", "calendar_date"
    )
    return order_key_counts_df.select(F.lit("orders").alias("source_name"), "*").union(
        calendar_key_counts_df.select(F.lit("calendar"), "*")
    )


def approx_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of shops and days per merchant."""
    return raw_audits.estimate_key_counts(_read_raw_orders(spark, data_dir))


def split_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each shop's train, validation and test splits are in chronological order."""
    return splits.check_split_gaps(
        splits.extract_split_days(_read_raw_orders(spark, data_dir))
    )


def split_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates that appear in more than one split for the same shop."""
    return splits.shared_days(
        splits.extract_split_days(_read_raw_orders(spark, data_dir))
    )


def split_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each shop's prepared splits and check them against the expected day counts."""
    prepared_df = prepare_rows(
        _read_raw_orders_for_cleaning(spark, data_dir), _load_calendar(spark, data_dir)
    )
    return splits.profile_splits(prepared_df, _read_raw_orders(spark, data_dir))

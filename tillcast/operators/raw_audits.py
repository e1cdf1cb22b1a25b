"""Data quality audits of raw deliveries, including those that cleaning would reject."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions import cells
from tillcast.functions.day_sets import day_block, day_mask
from tillcast.functions.measures import sum_columns
from tillcast.functions.shaping import first_matching_key, alias_columns, explode_rows
from tillcast.operators import cleaning
from tillcast.schemas import BUDGET_COLUMN, DATASET_KEY, NUMERIC_COLUMNS

# 2**14 buckets give a standard error of 0.8%; small sets are stored as lists and use little memory.
SKETCH_PRECISION = 14


def deduplicate_rows(raw_df: DataFrame) -> DataFrame:
    """Deduplicate rows, returning the raw date and promo, parsed numbers and a ``copies`` count."""
    return cleaning.drop_duplicates(cleaning.parse_cells(raw_df)).select(
        *DATASET_KEY,
        cleaning.sent("order_date").alias("order_date"),
        cleaning.sent("promo").alias("promo"),
        *NUMERIC_COLUMNS,
        "copies",
    )


def find_conflicting_days(raw_df: DataFrame) -> DataFrame:
    """Return dates with multiple distinct rows in a dataset, without resolving the conflicts."""
    days_df = (
        cleaning.drop_duplicates(cleaning.parse_cells(raw_df))
        .groupBy(*DATASET_KEY, "order_date")
        .agg(
            F.count("order_date").alias("versions"),
            F.sum("copies").alias("raw_rows"),
            F.min("order_count").alias("min_count"),
            F.max("order_count").alias("max_count"),
        )
    )
    return days_df.filter(F.col("versions") > 1)


def summarise_fatal_values(raw_df: DataFrame) -> DataFrame:
    """Count the rows and shops for each raw value that causes a dataset to be rejected."""
    faults_df = cleaning.count_faulty_cells(raw_df, ["shop_id"])
    return faults_df.groupBy(F.col("fault").alias("rule_name"), "cell_text").agg(
        F.sum("rows").alias("bad_rows"),
        F.count("*").alias("shops"),
        F.min("shop_id").alias("first_shop_id"),
    )


def summarise_repaired_values(raw_df: DataFrame) -> DataFrame:
    """Return each raw value that cleaning repairs, with its cleaned value and frequency.

    Repairs are silent, so use this report to spot recurring source issues or an incorrect rule.
    """
    date_text, promo_text = (
        F.col(name).cast("string") for name in ("order_date", "promo")
    )
    null_text = F.lit(None).cast("string")
    repairs = {
        "respelled_date": (
            "order_date",
            cleaning.sent("order_date") != date_text,
            date_text,
        ),
        "respelled_promo": ("promo", cleaning.sent("promo") != promo_text, promo_text),
        "missing_budget": (
            BUDGET_COLUMN,
            cleaning.is_missing(BUDGET_COLUMN),
            null_text,
        ),
        "missing_count": ("order_count", cleaning.is_missing("order_count"), null_text),
        "impossible_count": (
            "order_count",
            cleaning.STRICT_RULES.count_is_invalid(),
            null_text,
        ),
    }
    repair_cols = {
        rule: F.when(
            condition, F.struct(cleaning.sent(name).alias("old"), cleaned.alias("new"))
        )
        for rule, (name, condition, cleaned) in repairs.items()
    }
    old, new = F.col("hit.old"), F.col("hit.new")
    return (
        cleaning.parse_cells(raw_df)
        .withColumns(repair_cols)
        .unpivot("shop_id", list(repair_cols), "rule_name", "hit")
        .filter(old.isNotNull())
        .groupBy("rule_name", old.alias("cell_text"), new.alias("cleaned_text"))
        .agg(
            F.count("*").alias("repaired_rows"),
            F.count_distinct("shop_id").alias("shops"),
        )
    )


def count_repairable_defects(raw_df: DataFrame) -> DataFrame:
    """Count occurrences of each repairable defect per dataset and raw date string."""
    copies = F.col("copies")
    defect_counts = {
        "duplicate": copies - 1,
        "blank_budget": F.when(cleaning.is_missing(BUDGET_COLUMN), copies),
        "blank_orders": F.when(cleaning.is_missing("order_count"), copies),
        "negative_orders": F.when(F.col("order_count") < 0, copies),
        "text_promo": F.when(cells.is_yes(cleaning.sent("promo")), copies),
    }
    # Unlike unpivot, a generator lets Spark reuse the existing partitioning by shop.
    defects = explode_rows(
        {"defect": name, "hits": count} for name, count in defect_counts.items()
    )
    return (
        cleaning.drop_duplicates(cleaning.parse_cells(raw_df))
        .select(*DATASET_KEY, cleaning.sent("order_date").alias("order_date"), defects)
        .filter(F.col("hits") > 0)
        .groupBy(*DATASET_KEY, "order_date", "defect")
        .agg(*sum_columns("hits"))
    )


def profile_numeric_cells(raw_df: DataFrame, key: str = "merchant_id") -> DataFrame:
    """Count nulls, blanks, null placeholders, numbers and other text in each numeric column.

    ``is_clean`` is true if there are no null placeholders or other non-numeric, non-blank strings.
    """
    categories = ("real_nulls", "blank_cells", "null_words", "numbers", "other_text")
    cell = F.col("cell")
    conditions = {
        "real_nulls": cell.isNull(),
        "numbers": cells.as_number(cell).isNotNull(),
        "blank_cells": cells.is_blank(cell),
        "null_words": cells.is_missing(cell),
    }
    return (
        raw_df.unpivot(key, list(NUMERIC_COLUMNS), "column_name", "cell")
        .withColumn("kind", first_matching_key(conditions, "other_text"))
        .groupBy(key, "column_name")
        .agg(*[F.count_if(F.col("kind") == name).alias(name) for name in categories])
        .withColumn("is_clean", F.col("null_words") + F.col("other_text") == 0)
    )


def count_keys(
    df: DataFrame, scope_col: str, date_col: str, *other_keys: str
) -> DataFrame:
    """Count rows and distinct keys per ``scope_col``. Rows without a parseable date have no key."""
    blocks_df = (
        df.withColumn("day", cells.as_day(F.col(date_col)))
        .groupBy(F.col(scope_col).alias("scope_name"), *other_keys, day_block("day"))
        .agg(
            F.count("*").alias("total_rows"),
            F.count("day").alias("keyed_rows"),
            F.bit_count(day_mask("day")).alias("distinct_keys"),
        )
    )
    duplicates = F.col("keyed_rows") - F.col("distinct_keys")
    totals_df = blocks_df.groupBy("scope_name").agg(
        *sum_columns("total_rows", "keyed_rows", "distinct_keys")
    )
    return totals_df.withColumns(
        {"surplus_rows": duplicates, "is_unique": duplicates == 0}
    )


def compare_raw_and_clean(days_df: DataFrame) -> DataFrame:
    """Compare data quality counts of accepted datasets before and after cleaning, per split.

    ``days_df`` holds the daily summaries from cleaning. In an accepted dataset, all raw rows for a
    day are duplicates, so one pass is enough: "before" counts raw rows and "after" counts days.
    """
    order_count = F.col("order_count")
    is_invalid = cleaning.STRICT_RULES.count_is_invalid()
    always_false = F.lit(False)
    is_budget_missing = F.col(BUDGET_COLUMN).isNull()

    def count_before_after(before: Column, after: Column) -> tuple[Column, Column]:
        return F.sum(F.when(before, F.col("raw_rows")).otherwise(0)), F.count_if(after)

    metrics = {
        "rows": (F.sum("raw_rows"), F.count("*")),
        "distinct_days": (F.count("*"), F.count("*")),
        "valid_orders": count_before_after(
            order_count >= 0, order_count.isNotNull() & ~is_invalid
        ),
        "missing_orders": count_before_after(
            order_count.isNull(), order_count.isNull() | is_invalid
        ),
        "negative_orders": count_before_after(order_count < 0, always_false),
        "missing_budget": count_before_after(is_budget_missing, is_budget_missing),
        "text_promo": count_before_after(F.col("text_promo"), always_false),
    }
    agg_exprs = {
        f"{stage}_{metric}": expr
        for metric, pair in metrics.items()
        for stage, expr in zip(("before", "after"), pair)
    }
    datasets_df = cleaning.aggregate_accepted_datasets(
        days_df, *alias_columns(agg_exprs)
    )
    splits_df = datasets_df.groupBy("split").agg(*sum_columns(*agg_exprs))
    metric_rows = explode_rows(
        {
            "metric": metric,
            "before_cleaning": F.col(f"before_{metric}"),
            "after_cleaning": F.col(f"after_{metric}"),
        }
        for metric in metrics
    )
    return splits_df.select("split", metric_rows).withColumn(
        "difference", F.col("after_cleaning") - F.col("before_cleaning")
    )


def estimate_key_counts(raw_df: DataFrame) -> DataFrame:
    """Estimate distinct shops and shop days per merchant and split, including an ``all`` rollup.

    Only HyperLogLog sketches are shuffled, and ``all`` is the union of the per-split sketches.
    """
    day = F.col("day")
    shop_day_hash = F.when(day.isNotNull(), F.xxhash64("shop_id", day))
    sketches_df = (
        raw_df.withColumn("day", cells.as_day(F.col("order_date")))
        .groupBy("merchant_id", "split")
        .agg(
            F.count("*").alias("raw_rows"),
            F.hll_sketch_agg("shop_id", SKETCH_PRECISION).alias("approx_shops"),
            F.hll_sketch_agg(shop_day_hash, SKETCH_PRECISION).alias("approx_shop_days"),
        )
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("approx_shops", "approx_shop_days")
    ]
    return (
        sketches_df.withColumn("split", F.explode(F.array("split", F.lit("all"))))
        .groupBy("merchant_id", "split")
        .agg(*sum_columns("raw_rows"), *estimates)
    )


def count_defects_by_arrival(raw_df: DataFrame) -> DataFrame:
    """Count late-arriving and defective rows per merchant and UTC arrival date."""
    parsed_df = cleaning.parse_cells(raw_df).withColumn(
        "received_date", F.to_date("received_at")
    )
    failed_rule = first_matching_key(cleaning.STRICT_RULES.faults())
    return parsed_df.groupBy("merchant_id", "received_date").agg(
        F.count("*").alias("received_rows"),
        F.count_if(F.datediff("received_date", "order_date") > 1).alias("late_rows"),
        F.count(failed_rule).alias("fatal_rows"),
        F.count_if(cleaning.STRICT_RULES.count_is_invalid()).alias("invalid_orders"),
        F.count_if(cleaning.is_missing("order_count")).alias("missing_orders"),
        F.count_if(cleaning.is_missing(BUDGET_COLUMN)).alias("missing_budget"),
    )

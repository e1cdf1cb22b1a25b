"""Build metrics ledger entries and compare models from them.

The ledger has no primary key and may have been edited manually. MAE is therefore averaged over
all rows with the same shop, model, parameters and split, and names must match exactly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.measures import percent
from tillcast.functions.periods import SPLITS
from tillcast.schemas import METRICS_LEDGER

BASELINE_PARAMETERS = "median"
CHOSEN_DEPTH = 3
COMPARED_DEPTH = 5
DATA_VERSION = "v1"


def format_tree_parameters(depth: int) -> str:
    """Return the ledger's ``parameters`` value for a tree of the given depth."""
    return f"max_depth={depth}"


def build_saved_model_entries(
    mae_df: DataFrame,
    data_version: str = DATA_VERSION,
    depth: int = CHOSEN_DEPTH,
    predict_seconds: float | None = None,
) -> DataFrame:
    """Build ledger rows from saved models' errors. Fit time is zero, as they are not retrained.

    Input without a ``shop_id`` column is aggregated across all shops and gets a null ``shop_id``.
    """
    is_baseline = F.col("model") == "baseline"
    metadata_cols = {
        "parameters": F.when(is_baseline, BASELINE_PARAMETERS).otherwise(
            format_tree_parameters(depth)
        ),
        "data_version": F.lit(data_version),
        "fit_time_seconds": F.lit(0.0),
        "predict_time_seconds": F.lit(predict_seconds).cast("double"),
    }
    if "shop_id" not in mae_df.columns:
        metadata_cols["shop_id"] = F.lit(None).cast("long")
    return mae_df.withColumns(metadata_cols).select(METRICS_LEDGER.names)


def compute_improvement_over_baseline(
    ledger_df: DataFrame, depth: int = CHOSEN_DEPTH
) -> DataFrame:
    """Compute the tree's MAE improvement over the baseline, per shop and split with both MAEs."""
    mae_df = (
        ledger_df.filter(F.col("split").isin(*SPLITS))
        .groupBy("shop_id", "split")
        .agg(
            _baseline_error().alias("baseline_mae"),
            _tree_error(depth).alias("tree_mae"),
        )
    )
    gain = F.col("baseline_mae") - F.col("tree_mae")
    return mae_df.filter(gain.isNotNull()).withColumns(
        {"diff_mae": gain, "pct_improvement": percent(gain, F.col("baseline_mae"))}
    )


def compute_generalization_gaps(ledger_df: DataFrame) -> DataFrame:
    """Compute each model's MAE increase from training to validation and from validation to test."""
    mae_df = ledger_df.groupBy("shop_id", "model", "parameters").agg(
        *[
            _error_where(F.col("split") == split).alias(f"{split}_mae")
            for split in SPLITS
        ]
    )
    train_mae, validation_mae, test_mae = (F.col(f"{split}_mae") for split in SPLITS)
    return mae_df.withColumns(
        {
            "validation_gap": validation_mae - train_mae,
            "test_gap": test_mae - validation_mae,
            "test_gap_pct": percent(test_mae - validation_mae, validation_mae),
        }
    )


def compute_depth_gains(
    ledger_df: DataFrame,
    shallow_depth: int = CHOSEN_DEPTH,
    deep_depth: int = COMPARED_DEPTH,
) -> DataFrame:
    """Compute the deeper tree's validation MAE gain. Test rows are excluded from depth selection."""
    shallow_mae_col = f"depth{shallow_depth}_mae"
    deep_mae_col = f"depth{deep_depth}_mae"
    mae_df = (
        ledger_df.filter(F.col("split") == "validation")
        .groupBy("shop_id")
        .agg(
            _tree_error(shallow_depth).alias(shallow_mae_col),
            _tree_error(deep_depth).alias(deep_mae_col),
            _baseline_error().alias("baseline_mae"),
        )
    )
    gain = F.col(shallow_mae_col) - F.col(deep_mae_col)
    return mae_df.filter(gain.isNotNull()).select(
        "shop_id",
        shallow_mae_col,
        deep_mae_col,
        gain.alias("gain"),
        percent(gain, F.col(shallow_mae_col)).alias(
            f"gain_pct_of_depth{shallow_depth}"
        ),
        percent(gain, F.col("baseline_mae")).alias("gain_pct_of_baseline"),
    )


def _error_where(condition: Column) -> Column:
    return F.avg(F.when(condition, F.col("mae")))


def _model_error(model: str, parameters: str) -> Column:
    return _error_where((F.col("model") == model) & (F.col("parameters") == parameters))


def _baseline_error() -> Column:
    return _model_error("baseline", BASELINE_PARAMETERS)


def _tree_error(depth: int) -> Column:
    return _model_error("tree", format_tree_parameters(depth))

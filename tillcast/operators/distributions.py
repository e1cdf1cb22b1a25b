"""Distribution of daily order counts: summary statistics, outlier sensitivity and histograms."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.measures import percent
from tillcast.functions.shaping import explode_rows
from tillcast.operators.medians import compute_group_medians
from tillcast.operators.summaries import summarise


@dataclass(frozen=True)
class Bins:
    """Equal-width, left-closed bins from ``low`` to ``high``. The last also includes ``high``."""

    low: int = 30
    high: int = 140
    width: int = 10

    def __post_init__(self) -> None:
        if (
            self.width <= 0
            or self.high <= self.low
            or (self.high - self.low) % self.width
        ):
            raise ValueError("the bins must fill the range from low to high exactly")

    @property
    def lower_edges(self) -> range:
        return range(self.low, self.high, self.width)

    def lower_edge(self, value: Column) -> Column:
        """Return the lower edge of the value's bin, or null if the value is out of range."""
        edge = self.low + F.floor((value - self.low) / self.width) * self.width
        in_range = value.between(self.low, self.high)
        return F.when(in_range, F.least(edge, F.lit(self.lower_edges[-1])).cast("int"))


DEFAULT_BINS = Bins()


def describe_order_counts(daily_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute count, sum, mean and exact median of non-null order counts, per group or overall."""
    medians_df = compute_group_medians(daily_df, keys, "order_count").withColumnRenamed(
        "median", "median_orders"
    )
    stats_df = (
        summarise(daily_df, keys)
        .drop("total_days")
        .unionByName(medians_df, allowMissingColumns=True)
    )
    return stats_df.groupBy(*keys).agg(
        *[F.max(name).alias(name) for name in stats_df.columns[len(keys) :]]
    )


def outlier_sensitivity(daily_df: DataFrame, suspect: float | None = None) -> DataFrame:
    """Compute each shop's min, max, mean and median order count with and without outliers.

    Outliers are the days whose order count equals ``suspect``, by default the shop's maximum.
    """
    order_count = F.col("order_count")
    shop_max = F.max(order_count).over(Window.partitionBy("shop_id"))
    inlier_orders = F.when(
        order_count != (shop_max if suspect is None else suspect), order_count
    )
    inlier_col_name = "without_largest" if suspect is None else "without_suspect"
    metrics = {"min": F.min, "max": F.max, "mean": F.avg, "median": F.median}
    metric_rows = explode_rows(
        {
            "metric": name,
            "with_all": agg_func(order_count),
            inlier_col_name: agg_func("rest"),
        }
        for name, agg_func in metrics.items()
    )
    non_null_df = daily_df.filter(order_count.isNotNull()).withColumn(
        "rest", inlier_orders
    )
    return non_null_df.groupBy("shop_id").agg(metric_rows)


def compute_histogram(
    daily_df: DataFrame,
    keys: Sequence[str],
    bins: Bins = DEFAULT_BINS,
    central_range: tuple[float, float] = (70, 100),
) -> DataFrame:
    """Return one row per group and bin, including empty bins, with its share and a modal flag.

    ``central_days`` counts the group's days within ``central_range`` (upper bound exclusive).
    """
    order_count = F.col("order_count")
    is_central = (order_count >= central_range[0]) & (order_count < central_range[1])
    bin_counts = [F.count_if(F.col("edge") == edge) for edge in bins.lower_edges]
    histograms_df = (
        daily_df.withColumn("edge", bins.lower_edge(order_count))
        .groupBy(*keys)
        .agg(
            F.array(*bin_counts).alias("bins"),
            F.count("edge").alias("binned_days"),
            F.count_if(is_central).alias("central_days"),
        )
    )
    bin_low = bins.low + F.col("position") * bins.width
    bin_days = F.col("bin_days")
    return histograms_df.select(
        "*", F.posexplode("bins").alias("position", "bin_days")
    ).select(
        *keys,
        bin_low.alias("bin_low"),
        (bin_low + bins.width).alias("bin_high"),
        bin_days,
        percent(bin_days, F.col("binned_days")).alias("share_pct"),
        ((bin_days > 0) & (bin_days == F.array_max("bins"))).alias("is_modal"),
        "central_days",
    )

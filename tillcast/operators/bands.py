"""Exact column histograms with adaptive refinement.

Each scan returns a bounded number of ordered *bands* (bins), each with its exact minimum and
maximum. The next scan subdivides those that are still too coarse. There is no sampling, so the
result is deterministic.
"""

from collections.abc import Callable, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.arrays import constant_array, count_edges_below
from tillcast.functions.measures import sum_columns
from tillcast.functions.shaping import alias_columns

# Bands per factor of e in value on the first scan, which makes them 1.6% wide.
INITIAL_RESOLUTION = 2**6
MIN_PARTS, MAX_PARTS = 16, 4096
BANDS_PER_SCAN = 2**16

RefinementPredicate = Callable[[pd.DataFrame], pd.Series]


def log_band(value: Column, resolution: int) -> Column:
    """Return a monotonic log-scale band index that does not require knowing the value range."""
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * resolution)


def compute_refined_bands(
    df: DataFrame,
    predicates: Mapping[str, RefinementPredicate],
    totals: Mapping[str, Column],
) -> dict[str, pd.DataFrame]:
    """Return each column's bands, with ``low``, ``high`` and the sums of ``totals``.

    Bands selected by a column's predicate are subdivided until each holds one distinct value.
    All-null columns are omitted.
    """
    initial_bands = {
        name: log_band(F.col(name), INITIAL_RESOLUTION) for name in predicates
    }
    histograms = _count_bands(df, initial_bands, totals)
    while True:
        coarse = {
            name: predicates[name](b) & (b.low < b.high)
            for name, b in histograms.items()
        }
        sub_bands = {
            name: _sub_band_index(name, histograms[name][c])
            for name, c in coarse.items()
            if c.any()
        }
        if not sub_bands:
            return histograms
        for name, refined in _count_bands(df, sub_bands, totals).items():
            bands = pd.concat([histograms[name][~coarse[name]], refined])
            histograms[name] = bands.sort_values("low", ignore_index=True)


def holds_middle(bands: pd.DataFrame) -> pd.Series:
    """Return a mask for the band containing the median; all false if it falls between two bands."""
    cumulative = bands.rows.cumsum()
    half = bands.rows.sum() / 2
    return (cumulative - bands.rows < half) & (half < cumulative)


def median_from_bands(bands: pd.DataFrame) -> float:
    """Return the exact, interpolated median of bands refined with :func:`holds_middle`."""
    cumulative = bands.rows.cumsum()
    half = bands.rows.sum() / 2
    i = cumulative.searchsorted(half)
    return float(
        bands.low[i] if cumulative[i] > half else (bands.high[i] + bands.low[i + 1]) / 2
    )


def _sub_band_index(name: str, coarse: pd.DataFrame) -> Column:
    """Return a value's equal-width sub-band index, or null if it is outside the coarse bands."""
    value = F.col(name)
    num_buckets = max(MIN_PARTS, min(MAX_PARTS, BANDS_PER_SCAN // len(coarse)))

    def bucketize(band: Column) -> Column:
        low, high = (
            F.get(constant_array(bounds), band) for bounds in (coarse.low, coarse.high)
        )
        bucket = band * (num_buckets + 2) + F.width_bucket(
            value, low, high, num_buckets
        )
        return F.when(value.between(low, high), bucket)

    if len(coarse) == 1:
        return bucketize(F.lit(0))
    # Transforming a single-element array runs the search once, however often the band is used.
    return F.transform(F.array(count_edges_below(value, coarse.high)), bucketize)[0]


def _count_bands(
    df: DataFrame, bands: Mapping[str, Column], totals: Mapping[str, Column]
) -> dict[str, pd.DataFrame]:
    if not bands:
        return {}
    band_structs = {
        name: F.when(
            F.col(name).isNotNull(),
            F.struct(band.alias("band"), F.col(name).cast("double").alias("value")),
        )
        for name, band in bands.items()
    }
    band_stats = (
        df.select(*alias_columns(totals), *alias_columns(band_structs))
        .unpivot(list(totals), list(band_structs), "name", "cell")
        .select("name", "cell.*", *totals)
        .groupBy("name", "band")
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            *sum_columns(*totals)
        )
    )
    # Drop nulls on the driver: filtering in Spark would evaluate every band expression twice.
    stats_pdf = band_stats.toArrow().drop_null().to_pandas().sort_values("low")
    return {
        name: group.reset_index(drop=True) for name, group in stats_pdf.groupby("name")
    }

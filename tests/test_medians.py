"""Tests for exact medians, cumulative counts and the salted lookup join for skewed keys."""

import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from tests.support.rows import values
from tillcast.execution import create_small_df
from tillcast.operators.lookups import left_join_lookup
from tillcast.operators.medians import (
    ColumnStats,
    column_spreads,
    compute_group_medians,
    recounted_median,
    with_cumulative_weights,
)
from tillcast.schemas import DOUBLE, LONG, STRING, build_schema

_rng = random.Random(5)
SAMPLES = {
    "interpolated": [300.0, 900.0],
    "single": [0.0],
    "flat": [250.0] * 50,
    "ties": [1.0, 1.0, 2.0, 2.0, 2.0, 9.0],
    "signed": [-7.5, -0.0, 0.0, 1e-300, 3.0, 1e300],
    "wide": [_rng.lognormvariate(5, 3) for _ in range(1001)],
    "narrow": [500 + _rng.random() * 1e-9 for _ in range(1000)],
    "adjacent": [1.0, math.nextafter(1.0, 2), math.nextafter(1.0, 0), 1.001, 0.999],
}


@pytest.fixture(scope="module")
def amounts(spark):
    rows = [
        {"name": n, "amount": v}
        for n, sample in SAMPLES.items()
        for v in [*sample, None]
    ]
    rows.append({"name": "unknown", "amount": None})
    return create_small_df(
        spark, rows, build_schema(name=STRING, amount=DOUBLE)
    ).repartition(3)


def test_group_medians_are_exact(amounts):
    expected = {name: statistics.median(sample) for name, sample in SAMPLES.items()}
    assert (
        dict(compute_group_medians(amounts, ["name"], "amount").collect()) == expected
    )


def test_column_medians_are_exact(amounts):
    names = [*SAMPLES, "unknown"]
    wide_df = amounts.select(
        [F.when(amounts.name == n, amounts.amount).alias(n) for n in names]
    )
    expected = {
        n: ColumnStats(len(s), min(s), statistics.median(s), max(s))
        for n, s in SAMPLES.items()
    }
    assert column_spreads(wide_df, names) == expected | {"unknown": ColumnStats()}


def test_cumulative_counts_match_number_of_smaller_values(amounts):
    counts_df = amounts.dropna().groupBy("name", F.col("amount").alias("value")).count()
    for row in with_cumulative_weights(counts_df, ["name"], ["count"]).collect():
        sample = SAMPLES[row.name]
        assert row.count_before == sum(value < row.value for value in sample)
        assert row.count_total == len(sample)


def test_recounted_median_confirms_only_true_median(amounts):
    candidates = [600.0, 300.0, 900.0, 599.0, 5.0]
    median_exprs = [
        recounted_median(F.col("amount"), F.lit(candidate)) for candidate in candidates
    ]
    result = amounts.filter("name = 'interpolated'").agg(*median_exprs).first()
    assert list(result) == [600.0, 600.0, 600.0, 600.0, None]


def test_salted_join_matches_broadcast_join_and_reduces_skew(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.enabled", "false")
    skewed_key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 50)
    skewed_df = spark.range(4000).select(
        skewed_key.alias("merchant_id"), F.col("id").alias("shop_id")
    )
    lookup_rows = [
        {"merchant_id": merchant_id, "figure": merchant_id / 2}
        for merchant_id in range(30)
    ]
    lookup_df = create_small_df(
        spark, lookup_rows, build_schema(merchant_id=LONG, figure=DOUBLE)
    )

    salted_df = left_join_lookup(
        skewed_df, lookup_df, "merchant_id", max_broadcast_rows=0
    )

    assert values(salted_df) == values(
        left_join_lookup(skewed_df, lookup_df, "merchant_id")
    )
    partition_counts = (
        salted_df.groupBy(F.spark_partition_id()).agg(F.count("figure")).collect()
    )
    assert max(count for _, count in partition_counts) < 1000

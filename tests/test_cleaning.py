"""Tests for the individual cleaning rules. The invalid values are synthetic."""

from datetime import date

import pytest

from tests.support.rows import make_calendar_rows, make_raw_row, table, values
from tillcast.operators import cleaning
from tillcast.schemas import BUDGET_COLUMN

REJECTION_CASES = {
    "bad_promo": ({"promo": "no"}, "no"),
    "bad_date": ({"order_date": "soon"}, "soon"),
    "date_conflict": ({"order_date": "2024-1-1"}, "2024-01-01"),
    "budget_text": ({BUDGET_COLUMN: "a lot"}, "a lot"),
    "negative_budget": ({BUDGET_COLUMN: "-150"}, "-150"),
    "count_text": ({"order_count": "many"}, "many"),
    "uncovered_date": ({"order_date": "2030-01-01"}, "2030-01-01"),
}


def get_rejected_datasets(raw_df, validated_df):
    return cleaning.rejected_datasets(cleaning.count_faulty_cells(raw_df), validated_df)


@pytest.fixture
def assess(spark):
    def validate_rows(rows, rules=cleaning.STRICT_RULES):
        raw_df = table(spark, "raw_daily_orders", rows)
        calendar_df = table(spark, "calendar_days", make_calendar_rows(count=40))
        return raw_df, cleaning.validate_days(raw_df, calendar_df, rules=rules)

    return validate_rows


def test_invalid_counts_are_nulled_and_flagged_without_dropping_rows(assess):
    counts = ["80", "-5", "12.5", "-1.5", "", "0"]
    _, validated_df = assess(
        [make_raw_row(f"2024-01-0{n}", orders=text) for n, text in enumerate(counts, 1)]
    )
    cleaned_rows = values(
        cleaning.select_accepted_days(validated_df),
        "order_date",
        "order_count",
        "orders_invalid",
    )
    assert [row[1:] for row in cleaned_rows] == [
        (80, 0),
        *[(None, 1)] * 3,
        (None, 0),
        (0, 0),
    ]
    stats = cleaning.cleaning_counts(validated_df).first()
    assert (stats.negative_orders_modified, stats.fractional_orders_modified) == (2, 2)
    assert (stats.orders_invalid_count, stats.missing_orders) == (3, 4)


def test_invalid_row_rejects_only_its_own_dataset(assess):
    rows = [
        make_raw_row(shop=shop, split=split)
        for shop in range(7)
        for split in ("train", "test")
    ]
    rows += [
        make_raw_row("2024-01-02", shop=n) | overrides
        for n, (overrides, _) in enumerate(REJECTION_CASES.values())
    ]
    raw_df, validated_df = assess(rows)
    assert (
        values(cleaning.select_accepted_days(validated_df), "split") == [("test",)] * 7
    )
    assert values(get_rejected_datasets(raw_df, validated_df)) == [
        (shop, "train", reason, [example])
        for shop, (reason, (_, example)) in enumerate(REJECTION_CASES.items())
    ]


def test_reports_highest_priority_rejection_reason(spark, assess):
    rows = [make_raw_row(shop=shop) for shop in range(7)]
    for rank, (overrides, _) in enumerate(REJECTION_CASES.values()):
        rows += [
            make_raw_row(f"2024-01-1{rank}", shop=shop) | overrides
            for shop in range(rank + 1)
        ]
    raw_df, validated_df = assess(rows)
    calendar_df = table(spark, "calendar_days", make_calendar_rows())
    expected = list(enumerate(REJECTION_CASES))
    assert (
        values(cleaning.dataset_verdicts(raw_df, calendar_df), "shop_id", "verdict")
        == expected
    )
    assert (
        values(get_rejected_datasets(raw_df, validated_df), "shop_id", "fault")
        == expected
    )


def test_rejection_examples_are_deduplicated_and_limited_to_five(assess):
    promos = [None, "a", "a", "b", "c", "d", "e", "f"]
    raw_df, validated_df = assess(
        [make_raw_row(f"2024-01-1{n}", promo=text) for n, text in enumerate(promos)]
    )
    assert get_rejected_datasets(raw_df, validated_df).first().examples == [
        None,
        "a",
        "b",
        "c",
        "d",
    ]


def test_equal_numbers_are_deduplicated_but_different_promo_formats_conflict(assess):
    _, validated_df = assess(
        [
            make_raw_row(shop=1, orders="85", budget="0", visits="NA"),
            make_raw_row(shop=1, orders="85.0", budget="-0", visits=None),
            make_raw_row(shop=2, promo="1"),
            make_raw_row(shop=2, promo="yes"),
            make_raw_row(shop=3, budget="7", orders=None),
            make_raw_row(shop=3, budget=None, orders="7"),
        ]
    )
    cleaned_df = cleaning.select_accepted_days(validated_df)
    assert values(cleaned_df, "shop_id", "order_date", "order_count") == [
        (1, date(2024, 1, 1), 85)
    ]


def test_lenient_rules_accept_rows_that_fail_strict_rules(assess):
    rows = [
        make_raw_row("2024-01-01", promo="3", budget="-150", orders="12.5"),
        make_raw_row("2024-01-02", promo="YES", budget="a lot", orders="-5"),
    ]
    _, validated_df = assess(rows, cleaning.LENIENT_RULES)
    cleaned_df = cleaning.select_accepted_days(
        validated_df, rules=cleaning.LENIENT_RULES
    )
    assert values(
        cleaned_df, "promo", BUDGET_COLUMN, "order_count", "orders_invalid"
    ) == [
        (1, None, None, 1),
        (3, -150, 12.5, 0),
    ]

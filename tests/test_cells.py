"""Tests for parsing text cells. The malformed values are synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tillcast.execution import create_small_df
from tillcast.functions import cells
from tillcast.schemas import STRING, build_schema


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def read(request, spark, settings):
    settings("spark.sql.ansi.enabled", request.param)

    def apply_parser(parser, texts):
        df = create_small_df(
            spark, [{"cell": text} for text in texts], build_schema(cell=STRING)
        )
        return dict(df.repartition(1).select("cell", parser(F.col("cell"))).collect())

    return apply_parser


def test_as_number_parses_equivalent_formats(read):
    texts = [
        "85",
        "+85",
        "085",
        "85.0",
        "85.",
        "85e0",
        ".85E+2",
        "\t85 ",
        "\N{NO-BREAK SPACE}85",
    ]
    assert read(cells.as_number, texts) == dict.fromkeys(texts, 85.0)


def test_as_number_rejects_invalid_text_even_if_castable(read):
    texts = [
        "64d",
        "1f",
        "inf",
        "NaN",
        "0x4F",
        "0x1p3",
        "412,60",
        "1e999",
        "9" * 400,
        ".",
        "-",
        "",
    ]
    texts += [
        "1 2",
        "1e",
        "\N{FULLWIDTH DIGIT NINE}",
        "\x0185",
        "1" * 100_000 + "x",
        None,
    ]
    assert read(cells.as_number, texts) == dict.fromkeys(texts)


def test_is_missing_detects_nulls_blanks_and_null_tokens(read):
    missing = dict.fromkeys(
        [None, "", " \t", "\N{EM SPACE}", "NaN", " n/A ", "NULL", "None"], True
    )
    expected = missing | dict.fromkeys(["0", "nil", "n a", "nana"], False)
    assert read(cells.is_missing, expected) == expected


def test_as_day_requires_valid_date_without_extra_characters(read):
    valid = {"2024-03-05": date(2024, 3, 5), "2024-3-5": date(2024, 3, 5)}
    invalid = [
        "2023-02-29",
        " 2024-03-05",
        "2024-03-05\n",
        "2024-03-05 00:00:00",
        "24-03-05",
        "2024",
    ]
    expected = valid | dict.fromkeys([*invalid, "2024/03/05", "0000-01-01", None])
    assert read(cells.as_day, expected) == expected


def test_strict_and_lenient_promo_parsing(read):
    flags = {
        "0": 0,
        " 0": 0,
        "1\t": 1,
        "Yes ": 1,
        "no": None,
        "1.0": None,
        "": None,
        None: None,
    }
    codes = {"2": 2, " -1": -1, "+01": 1, "2147483647": 2**31 - 1, "2147483648": None}
    assert read(cells.as_promo_flag, flags | codes) == flags | dict.fromkeys(codes)
    assert read(cells.as_promo_code, flags | codes) == flags | codes


def test_as_long_preserves_64_bit_precision(read):
    expected = {
        "12": 12,
        "1.2e3": 1200,
        "12.5": None,
        "9007199254740993": 2**53 + 1,
        "9007199254740993.5": None,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        "1e18": 10**18,
        "1e300": None,
    }
    assert (
        read(lambda cell: cells.as_long(cell, cells.as_number(cell)), expected)
        == expected
    )

"""Test CSV upload parsing against a reference parser. The malformed files are synthetic."""

import random

import pytest

from tests.support.comparing import assert_same_rows, compute_expected_result
from tests.support.rows import (
    HEADER,
    make_raw_row,
    read_table,
    table,
    values,
    write_table,
)
from tillcast.queries import deliveries, preparation
from tillcast.schemas import DATA_COLUMNS
from tillcast.sources.csv_uploads import (
    REQUIRED_HEADERS,
    check_structure,
    read_records,
    read_upload_folder,
)
from tillcast.sources.inputs import read_uploads


def parse_csv(text):
    """Parse CSV text character by character and return its records, or None if unreadable."""
    text = text.removeprefix("\N{BYTE ORDER MARK}")
    records = []
    cells = [""]
    in_quotes = False
    at_cell_start = True
    in_record = False
    pos = 0
    while pos < len(text):
        token = (
            text[pos : pos + 2]
            if text.startswith('""' if in_quotes else "\r\n", pos)
            else text[pos]
        )
        pos += len(token)
        if not in_quotes and token.endswith("\n"):
            records += [cells] if in_record else []
            cells = [""]
            at_cell_start = True
            in_record = False
            continue
        if token == '"' and (in_quotes or at_cell_start):
            in_quotes = not in_quotes
        elif token == "," and not in_quotes:
            cells.append("")
        else:
            cells[-1] += token[0]
        at_cell_start = token == "," and not in_quotes
        in_record = True
    records += [cells] if in_record else []
    is_readable = (
        records and not in_quotes and max(map(len, records)) == len(records[0])
    )
    return records if is_readable else None


def expected_structure(file_id, text):
    records = None if text is None else parse_csv(text)
    if records is None:
        return file_id, "absent" if text is None else "unreadable", None, None, None
    header, *data = records
    missing_columns = [name for name in REQUIRED_HEADERS if name not in header]
    status = "empty" if not data else "missing_columns" if missing_columns else "ok"
    extra_column_count = sum(name not in REQUIRED_HEADERS for name in header)
    return file_id, status, len(data), ",".join(missing_columns), extra_column_count


def expected_records(files):
    for file in files:
        if expected_structure(file["file_id"], file["csv_text"])[1] == "ok":
            header, *data = parse_csv(file["csv_text"])
            for record in data:
                padded = record + [""] * len(header)
                yield file, [
                    padded[header.index(name)] or None for name in REQUIRED_HEADERS
                ]


def assert_matches_reference_reader(files, structure_df, records_df):
    statuses = [expected_structure(file["file_id"], file["csv_text"]) for file in files]
    assert values(structure_df) == sorted(statuses)
    expected = [(file["file_id"], *cells) for file, cells in expected_records(files)]
    assert sorted(values(records_df), key=repr) == sorted(expected, key=repr)


def test_fuzzed_csv_matches_reference_parser(spark):
    rng = random.Random(3)
    tokens = [
        '"',
        '""',
        ",",
        ",",
        "\n",
        "\r\n",
        "\r",
        " ",
        "a",
        "ż",
        '"x"',
        "\N{LINE SEPARATOR}",
    ]
    prefixes = [
        HEADER + "\n",
        '"orders",x,' + HEADER + "\r\n",
        "\N{BYTE ORDER MARK}\n" + HEADER,
        "",
    ]
    texts = [
        rng.choice(prefixes) + "".join(rng.choices(tokens, k=rng.randint(0, 14)))
        for _ in range(3000)
    ]
    files = [
        {"file_id": file_id, "csv_text": text} for file_id, text in enumerate(texts)
    ]
    uploads_df = (
        table(spark, "order_files", files).select("file_id", "csv_text").repartition(2)
    )
    assert_matches_reference_reader(
        files, check_structure(uploads_df), read_records(uploads_df)
    )


def test_stored_uploads_match_reference_parser(spark, data_dir):
    assert_matches_reference_reader(
        read_table(data_dir, "order_files"),
        deliveries.table_contract(spark, data_dir),
        preparation.csv_scan(spark, data_dir),
    )


def test_csv_preparation_matches_raw_dataset_preparation(spark, data_dir, tmp_path):
    rows = [
        make_raw_row(shop=file["file_id"], split=file["split"])
        | dict(zip(DATA_COLUMNS, cells))
        for file, cells in expected_records(read_table(data_dir, "order_files"))
    ]
    write_table(tmp_path, "raw_daily_orders", rows)
    for name in ("calendar_days", "raw_calendar"):
        write_table(tmp_path, name, read_table(data_dir, name))
    prepared_df = preparation.prepare_csv_deliveries(spark, data_dir)
    actual_df = prepared_df.drop("shop_id").withColumnRenamed("file_id", "shop_id")
    assert_same_rows(
        actual_df.toArrow(), compute_expected_result("prepare_datasets", tmp_path)
    )


def test_large_cells_and_files_are_not_truncated(spark):
    long_cell = 'say "hi",\n' * 50_000
    quoted = '"' + long_cell.replace('"', '""') + '"'
    text = "\n".join(
        [HEADER, *["2024-01-01,0,1,2,3,4"] * 50_000, f"last,0,1,2,3,{quoted}"]
    )
    records_df = read_records(
        table(spark, "order_files", [{"file_id": 1, "csv_text": text}])
    )
    assert records_df.count() == 50_001
    assert records_df.filter("order_date = 'last'").first().revenue_pln == long_cell


def test_infers_shop_and_split_from_file_paths(spark, tmp_path):
    texts = {
        "shop_id=7/orders_train_raw.csv": f"{HEADER}\n2024-01-01,0,żółć,2,3,4\n",
        "shop_id=8/split=test/latest upload.CSV": f"{HEADER}\n2024-12-02,1\n",
        "validation.csv": "date\n2024-09-09\n",
        "shop_id=9/test.csv": "",
        "notes.txt": "not an upload",
    }
    for name, text in texts.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text, "utf-8")
    uploads_df = read_upload_folder(spark, str(tmp_path))
    assert values(check_structure(uploads_df), "shop_id", "split", "status") == [
        (None, "validation", "missing_columns"),
        (7, "train", "ok"),
        (8, "test", "ok"),
        (9, "test", "unreadable"),
    ]
    assert values(read_records(uploads_df), "planned_ad_spend_pln") == [
        (None,),
        ("żółć",),
    ]


@pytest.mark.parametrize(
    ("names", "expected"),
    [
        (
            ["my_training.csv", "Orders_Test.csv", "x.csv"],
            [(0, None), (0, "test"), (0, "train")],
        ),
        (["north/test.csv", "south/train.csv"], [(None, "test"), (None, "train")]),
        (["north_test.csv", "south_test.csv"], [(None, "test")] * 2),
    ],
)
def test_defaults_to_single_shop_only_when_unambiguous(
    spark, tmp_path, names, expected
):
    for name in names:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(HEADER)
    assert (
        values(read_upload_folder(spark, str(tmp_path)), "shop_id", "split") == expected
    )


def test_accepts_explicit_shop_and_split_for_files_and_globs(spark, tmp_path):
    for name in ("test_negative.txt", "a.csv", "b.csv"):
        (tmp_path / name).write_text(HEADER)
    path_specs = [
        f"{tmp_path}/test_negative.txt@shop=7,split=train",
        f"{tmp_path}/*.csv@shop=8",
    ]
    uploads_df = read_uploads(spark, path_specs)
    assert values(uploads_df, "shop_id", "split") == [
        (7, "train"),
        (8, None),
        (8, None),
    ]


def test_missing_folder_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_upload_folder(spark, str(tmp_path / "nowhere"))

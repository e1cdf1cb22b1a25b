"""Tests for versioned output and keyed tables."""

import shutil
from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.support.rows import values
from tillcast.execution import default_setting, run_concurrently, create_small_df
from tillcast.schemas import DOUBLE, INT, STRING, build_schema
from tillcast.sources import files
from tillcast.sources.csv_export import read_csv, write_csv
from tillcast.sources.files import get_checkpoint_root, create_work_dir
from tillcast.sources.keyed_table import KeyedTable, compact
from tillcast.sources.versions import get_latest_version, publish, superseded

SCHEMA = build_schema(name=STRING, part=INT, amount=DOUBLE)


@pytest.fixture
def rows(spark):
    return lambda *records: create_small_df(
        spark, [dict(zip(SCHEMA.names, r)) for r in records], SCHEMA
    )


def test_interrupted_publish_keeps_previous_version_current(spark, tmp_path, rows):
    location = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        get_latest_version(spark, location)
    with publish(spark, location) as version:
        version.write("result", rows(("first", 1, 1.0)))
    with pytest.raises(KeyboardInterrupt), publish(spark, location) as version:
        version.write("result", rows(("unfinished", 1, 1.0)))
        raise KeyboardInterrupt
    assert values(get_latest_version(spark, location).read("result"), "name") == [
        ("first",)
    ]
    assert superseded(spark, location) == []

    with publish(spark, location) as version:
        version.write("result", rows(("second", 1, 1.0)))
    assert values(get_latest_version(spark, location).read("result"), "name") == [
        ("second",)
    ]
    assert [Path(path).name for path in superseded(spark, location)] == [
        "version=1",
        "version=2",
    ]


def test_publish_preserves_existing_files(spark, tmp_path, rows):
    (tmp_path / "precious.txt").write_text("keep me")
    for _ in range(11):
        with publish(spark, str(tmp_path)):
            pass
    assert get_latest_version(spark, str(tmp_path)).number == 11
    assert (tmp_path / "precious.txt").read_text() == "keep me"


def test_upsert_filesystem_calls_do_not_grow_with_version_count(
    spark, tmp_path, rows, monkeypatch
):
    def count_filesystem_calls(num_versions):
        for version_number in range(1, num_versions):
            (tmp_path / f"{num_versions}/version={version_number}").mkdir(parents=True)
            (tmp_path / f"{num_versions}/version={version_number}/_started").touch()
        table = KeyedTable(spark, str(tmp_path / str(num_versions)), SCHEMA, ("name",))
        table.upsert(rows(("a", 1, 1.0)), 0)
        with monkeypatch.context() as patch:
            patch.setattr(files, "matching", None)
            patch.setattr(files, "_locate", Mock(wraps=files._locate))
            table.upsert(table.lookup(rows(("a", 1, None))), table.last_batch() + 1)
            return files._locate.call_count

    assert count_filesystem_calls(3000) == count_filesystem_calls(10)


@pytest.mark.parametrize("pointer", ["", '{"claimed": 1, "committed": 0}'])
def test_latest_version_is_found_despite_truncated_or_stale_pointer(
    spark, tmp_path, pointer
):
    for _ in range(3):
        with publish(spark, str(tmp_path / "run")):
            pass
    # Simulate a bad pointer in a copy that has no checksum files.
    copy_dir = shutil.copytree(
        tmp_path / "run", tmp_path / "copy", ignore=shutil.ignore_patterns(".*")
    )
    (copy_dir / "_newest.json").write_text(pointer)
    assert get_latest_version(spark, str(copy_dir)).number == 3


def test_lookup_pushes_down_date_filter(spark, tmp_path, settings, capsys):
    settings("spark.sql.maxMetadataStringLength", "1000")
    days_df = spark.range(20).selectExpr(
        "date '2024-01-01' + int(id) AS day", "1 AS part"
    )
    table = KeyedTable(spark, str(tmp_path), days_df.schema, ("day", "part"), ("part",))
    table.upsert(days_df)
    matched_df = table.lookup(days_df.filter("day IN ('2024-01-05', '2024-01-07')"))
    matched_df.explain()
    assert (
        "GreaterThanOrEqual(day,2024-01-05)" in capsys.readouterr().out
        and matched_df.count() == 2
    )


@pytest.mark.parametrize("partition_by", [(), ("part",)])
def test_upserts_replace_rows_by_key_and_trigger_compaction(
    spark, tmp_path, rows, partition_by
):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ("name", "part"), partition_by, max_changes=4
    )
    assert values(table.read()) == []
    table.upsert(
        rows(("a", 1, 1.0), ("a", 1, 1.0), (None, 1, 2.0), ("b", 2, 3.0), ("b", 2, 4.0))
    )
    snapshot_df = table.read()
    table.upsert(rows(("b", 2, 5.0), (None, 1, 6.0)), batch_id=7)
    table.upsert(rows())
    table.upsert(rows(("b", 2, None), ("c", 3, 8.0)))
    expected = [(None, 1, 6), ("a", 1, 1), ("a", 1, 1), ("b", 2, None), ("c", 3, 8)]
    assert values(KeyedTable.open(spark, table.location).read()) == expected
    assert superseded(spark, table.location) == []

    table.upsert(rows(("d", 1, 9.0)))
    assert values(table.read()) == [*expected, ("d", 1, 9)]
    assert len(get_latest_version(spark, table.location).with_ancestors()) == 1
    assert (table.last_batch(), snapshot_df.count()) == (7, 5)


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ("name",), max_changes=2)
    table.replace(
        spark.range(50_000).selectExpr("md5(string(id)) name", "1 part", "id amount")
    )
    for amount in range(4):
        table.upsert(rows(("a", 1, float(amount))))
    assert get_latest_version(spark, table.location).with_ancestors()[0].number == 1
    assert values(table.lookup(rows(("a", 1, None)))) == [("a", 1, 3)]

    compact(spark, table.location)
    assert len(get_latest_version(spark, table.location).with_ancestors()) == 1
    assert table.read().count() == 50_001


def test_lookup_prunes_partitions(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ("name", "part"), ("part",))
    table.upsert(rows(("a", 1, 1.0), ("b", 1, 2.0), ("a", 2, 3.0)))
    table.upsert(rows(("a", 1, 4.0), ("a", 2, 5.0)))
    # Corrupt the other partition's files so that reading any of them would fail.
    for path in tmp_path.glob("*/rows/part=2/*.parquet"):
        path.write_text("damaged")
    assert values(table.lookup(rows(("a", 1, None), ("z", 1, None)))) == [("a", 1, 4)]


def test_csv_round_trip_preserves_nulls_and_numeric_precision(spark, tmp_path, rows):
    records = [("środa", None, None), ('a,"b"', 0, 0.1 + 0.2), ("c", 1, 123456789.125)]
    write_csv(rows(*records).coalesce(1), str(tmp_path / "out"))
    lines = next((tmp_path / "out").glob("*.csv")).read_text("utf-8").splitlines()
    assert lines[:2] == ["name,part,amount", "środa,,"]
    assert values(read_csv(spark, str(tmp_path / "out"), SCHEMA)) == sorted(records)


def test_work_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir, second_dir = (Path(create_work_dir(spark, "trial")) for _ in range(2))
    assert first_dir != second_dir
    assert first_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = Mock(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(Mock(conf={}, sparkContext=spark_context))


def test_default_setting_respects_user_config_and_resets_on_exit(spark):
    with default_setting(spark, "spark.sql.shuffle.partitions", "99"):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    with default_setting(spark, "spark.sql.files.maxRecordsPerFile", "99"):
        assert spark.conf.get("spark.sql.files.maxRecordsPerFile") == "99"
    assert spark.conf.get("spark.sql.files.maxRecordsPerFile") == "0"


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, lambda: "second") == [
        3,
        "second",
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)

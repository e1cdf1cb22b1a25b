"""Atomic, versioned publishing of job output.

Each run writes to a new directory, ``<location>/version=N``, and adds a small commit record once
all tables are written and all checks have passed. Readers use the latest committed version. An
interrupted run or failed check therefore leaves the previous output current, and a rerun replaces
it atomically. Data is never deleted or overwritten, even if a location is mistyped.

A pointer file next to the versions tracks the latest ones, so lookup cost does not grow with the
number of versions. It is only an optimization: without it, the directories are listed.
"""

import logging
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillcast.sources import files
from tillcast.sources.csv_export import read_csv, write_csv

log = logging.getLogger(__name__)

_STARTED_MARKER = "_started"
_COMMIT_FILE = "_committed.json"
_LATEST_POINTER_FILE = "_newest.json"


@dataclass
class Version:
    """A directory of named tables written by a single run."""

    spark: SparkSession
    location: str
    number: int

    @property
    def folder(self) -> str:
        return f"{self.location.rstrip('/')}/version={self.number}"

    @cached_property
    def record(self) -> dict[str, Any]:
        """The commit metadata, including each table's format and schema under ``tables``."""
        return files.read_json(self.spark, self.path(_COMMIT_FILE))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def write(self, name: str, df: DataFrame, *partition_by: str) -> DataFrame:
        """Write ``df`` as the Parquet table ``name`` and read it back.

        Using the result avoids recomputation and lets Spark plan joins with the actual table size.
        """
        df.write.partitionBy(*partition_by).parquet(self.path(name))
        self._note_table(name, "parquet", df.schema)
        return self.read(name)

    def export(self, name: str, df: DataFrame, *partition_by: str) -> None:
        """Write ``df`` as the CSV table ``name``, with a header."""
        write_csv(df, self.path(name), *partition_by)
        self._note_table(name, "csv", df.schema)

    def name_part(
        self, name: str, table: str, condition: str, columns: Sequence[str]
    ) -> None:
        """Register a named view over a subset of a written table's partitions and columns."""
        self.record["tables"][name] = {
            "part_of": table,
            "where": condition,
            "columns": columns,
        }

    def read(self, name: str) -> DataFrame:
        """Read a table with the schema it was written with, even if it is empty."""
        metadata = self.record["tables"].get(name)
        if metadata is None:
            raise FileNotFoundError(f"{self.folder} has no table {name}")
        if "part_of" in metadata:
            return (
                self.read(metadata["part_of"])
                .filter(metadata["where"])
                .select(*metadata["columns"])
            )
        schema = StructType.fromJson(metadata["schema"])
        if metadata["format"] == "csv":
            return read_csv(self.spark, self.path(name), schema)
        return (
            self.spark.read.schema(schema).parquet(self.path(name)).select(schema.names)
        )

    def with_ancestors(self) -> list["Version"]:
        """Return this version's ancestors, oldest first, followed by the version itself."""
        ancestor_numbers = self.record.get("builds_on", [])
        return [
            Version(self.spark, self.location, number) for number in ancestor_numbers
        ] + [self]

    def _note_table(self, name: str, file_format: str, schema: StructType) -> None:
        self.record["tables"][name] = {
            "format": file_format,
            "schema": schema.jsonValue(),
        }
        log.info("wrote %s", self.path(name))


def _numbers(spark: SparkSession, location: str, marker: str) -> list[int]:
    marker_paths = files.matching(spark, f"{location.rstrip('/')}/version=*/{marker}")
    return sorted(int(re.findall(r"version=(\d+)", path)[-1]) for path in marker_paths)


def _newest(spark: SparkSession, location: str) -> tuple[int, int]:
    """Return the latest claimed and committed version numbers, each 0 if there is none."""

    def has_marker(number: int, marker: str) -> bool:
        return files.is_file(spark, Version(spark, location, number).path(marker))

    pointer = files.read_json_hint(
        spark, f"{location.rstrip('/')}/{_LATEST_POINTER_FILE}"
    )
    if pointer is not None:
        claimed = pointer["claimed"]
        while has_marker(claimed + 1, _STARTED_MARKER):
            claimed += 1
        for number in range(claimed, pointer["committed"] - 1, -1):
            if number == 0 or has_marker(number, _COMMIT_FILE):
                return claimed, number
    return tuple(
        max(_numbers(spark, location, marker), default=0)
        for marker in (_STARTED_MARKER, _COMMIT_FILE)
    )


@contextmanager
def publish(spark: SparkSession, location: str, **notes: Any) -> Iterator[Version]:
    """Create the next version at ``location`` and commit it if the block exits without an error."""
    claimed, committed = _newest(spark, location)
    version = Version(spark, location, claimed + 1)
    if not files.create_marker(spark, version.path(_STARTED_MARKER)):
        raise FileExistsError(f"another run is writing {version.folder}")
    # Update the pointer first so that a crash cannot leave it behind a committed version.
    pointer = {"claimed": version.number, "committed": committed}
    files.write_json_hint(
        spark, f"{location.rstrip('/')}/{_LATEST_POINTER_FILE}", pointer
    )
    version.record = {**notes, "tables": {}}
    yield version
    files.write_json(spark, version.path(_COMMIT_FILE), version.record)
    log.info("committed %s", version.folder)


def find_latest_version(spark: SparkSession, location: str) -> Version | None:
    """Return the latest committed version, or None if there is none."""
    _, committed = _newest(spark, location)
    return Version(spark, location, committed) if committed else None


def get_latest_version(spark: SparkSession, location: str) -> Version:
    """Return the latest committed version, or raise ``FileNotFoundError`` if there is none."""
    version = find_latest_version(spark, location)
    if version is None:
        raise FileNotFoundError(f"no finished run at {location}")
    return version


def superseded(spark: SparkSession, location: str) -> list[str]:
    """Return older directories unused by the current version, for a retention policy to expire."""
    referenced = {
        version.number
        for version in get_latest_version(spark, location).with_ancestors()
    }
    return [
        Version(spark, location, number).folder
        for number in _numbers(spark, location, _STARTED_MARKER)
        if number < max(referenced) and number not in referenced
    ]

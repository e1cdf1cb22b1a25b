"""A merge-on-read table that supports upserts without a full rewrite."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.execution import create_small_df, task_count
from tillcast.schemas import DATE
from tillcast.sources.files import size_in_bytes
from tillcast.sources.versions import (
    Version,
    get_latest_version,
    find_latest_version,
    publish,
)

# For deltas up to this size, Spark chooses the join strategy and can broadcast their keys.
SMALL_CHANGE_BYTES = 8 * 2**20
_DATA_DIR = "rows"


@dataclass(frozen=True)
class KeyedTable:
    """A Parquet table in which newer rows replace all older rows with the same ``key``.

    An upsert writes only the changed rows as a delta version, so its cost scales with the change
    rather than the table. Small versions are compacted once there are more than ``max_changes``
    deltas. Concurrent writers are not supported. Use ``partition_by`` for low-cardinality key
    columns, such as a month.
    """

    spark: SparkSession
    location: str
    schema: StructType
    key: Sequence[str]
    partition_by: Sequence[str] = ()
    max_changes: int = 16

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "KeyedTable":
        """Open an existing table using the schema and key from its latest commit."""
        version = get_latest_version(spark, location)
        schema = version.read(_DATA_DIR).schema
        return cls(
            spark,
            location,
            schema,
            version.record["key"],
            version.record["partition_by"],
        )

    def exists(self) -> bool:
        return find_latest_version(self.spark, self.location) is not None

    def read(self) -> DataFrame:
        """Return the current snapshot, unaffected by later writes. A new table is empty."""
        return self._merged(self._versions())

    def rows_on_disk(self) -> int:
        """Return the number of rows that a read scans, including superseded rows."""
        versions = self._versions()
        return self._stacked(versions).count() if versions else 0

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows that match the non-null keys in ``keys_df``.

        The scan is pruned to the partitions in ``keys_df`` and to its date range within each.
        Files are written in date order, so Parquet statistics allow other dates to be skipped.
        """
        versions = self._versions()
        if not versions:
            return self._merged(versions)
        df = self._stacked(versions)
        if self.partition_by:
            date_ranges = [
                F.array(F.min(name), F.max(name)).alias(name) for name in self._dates
            ]
            partition_filters = [
                [F.col(name) == partition[name] for name in self.partition_by]
                + [F.col(name).between(*partition[name]) for name in self._dates]
                for partition in keys_df.groupBy(*self.partition_by)
                .agg(F.count("*"), *date_ranges)
                .collect()
            ]
            df = df.filter(
                reduce(
                    or_,
                    [reduce(and_, filters) for filters in partition_filters],
                    F.lit(False),
                )
            )
        return self._newest(df.join(keys_df, list(self.key), "left_semi"))

    def replace(self, df: DataFrame) -> None:
        """Replace the contents of the table with ``df``."""
        self._commit(df, [], self.last_batch())

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Replace the stored rows for every key in ``df`` and insert rows with new keys."""
        ancestors = self._versions()
        self._commit(df, ancestors, self.last_batch() if batch_id is None else batch_id)
        if len(ancestors) >= self.max_changes:
            self._fold()

    def last_batch(self) -> int:
        """Return the ID of the last committed micro-batch, or -1 if there is none."""
        version = find_latest_version(self.spark, self.location)
        return version.record["batch_id"] if version else -1

    @property
    def _dates(self) -> list[str]:
        return [name for name in self.key if self.schema[name].dataType == DATE]

    def _versions(self) -> list[Version]:
        version = find_latest_version(self.spark, self.location)
        return version.with_ancestors() if version else []

    def _merged(self, versions: Sequence[Version]) -> DataFrame:
        """Merge versions into a snapshot. The large base is only anti-joined, never ranked."""
        if not versions:
            return create_small_df(self.spark, [], self.schema)
        base, *deltas = versions
        base_df = base.read(_DATA_DIR)
        if not deltas:
            return base_df
        delta_df = self._stacked(deltas)
        if (
            sum(size_in_bytes(self.spark, delta.folder) for delta in deltas)
            <= SMALL_CHANGE_BYTES
        ):
            join_condition = [
                base_df[name].eqNullSafe(delta_df[name]) for name in self.key
            ]
            unchanged_df = base_df.join(delta_df, join_condition, "left_anti")
        else:
            num_partitions = task_count(self.spark, self._stacked(versions).count())
            unchanged_df = self._unchanged(base_df, delta_df, num_partitions)
            delta_df = (
                delta_df.repartition(num_partitions, *self.key)
                if len(deltas) > 1
                else delta_df
            )
        latest_df = (
            self._newest(delta_df) if len(deltas) > 1 else delta_df.drop("version")
        )
        return unchanged_df.unionByName(latest_df)

    def _unchanged(
        self, base_df: DataFrame, delta_df: DataFrame, num_partitions: int
    ) -> DataFrame:
        """Return rows whose key is not in ``delta_df``. A struct key makes the join null-safe."""
        join_key = F.struct(*self.key).alias("_key")
        keyed_df = base_df.select("*", join_key).repartition(num_partitions, "_key")
        delta_keys_df = delta_df.select(join_key).repartition(num_partitions, "_key")
        return keyed_df.join(delta_keys_df.hint("merge"), "_key", "left_anti").drop(
            "_key"
        )

    def _stacked(self, versions: Sequence[Version]) -> DataFrame:
        dfs = [
            version.read(_DATA_DIR).withColumn("version", F.lit(version.number))
            for version in versions
        ]
        return reduce(DataFrame.unionByName, dfs)

    def _newest(self, versioned_df: DataFrame) -> DataFrame:
        is_latest = F.col("version") == F.max("version").over(
            Window.partitionBy(*self.key)
        )
        return (
            versioned_df.withColumn("keep", is_latest)
            .filter("keep")
            .select(self.schema.names)
        )

    def _fold(self) -> None:
        """Compact the latest versions, stopping at one more than twice their combined size.

        A large version is therefore rewritten only once the deltas on top of it are also large.
        """
        versions = self._versions()
        sizes = [size_in_bytes(self.spark, version.folder) for version in versions]
        start = len(versions) - 2
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        self._commit(
            self._merged(versions[start:]), versions[:start], self.last_batch()
        )

    def _commit(
        self, df: DataFrame, ancestors: Sequence[Version], batch_id: int
    ) -> None:
        df = df.select(
            [F.col(field.name).cast(field.dataType) for field in self.schema]
        )
        if self.partition_by:
            df = df.sortWithinPartitions(*self.partition_by, *self._dates)
        metadata = {
            "builds_on": [version.number for version in ancestors],
            "batch_id": batch_id,
            "key": self.key,
            "partition_by": self.partition_by,
        }
        with publish(self.spark, self.location, **metadata) as version:
            version.write(_DATA_DIR, df, *self.partition_by)


def compact(spark: SparkSession, table: str) -> None:
    """Rewrite a keyed table as a single version, so that reads need no join."""
    keyed_table = KeyedTable.open(spark, table)
    keyed_table.replace(keyed_table.read())

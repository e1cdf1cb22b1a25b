"""Resolve the shop and split labels of CSV files.

Labels can be appended to any file, directory or glob: ``north@shop=7`` or
``q3.csv@shop=7,split=train``. Omitted labels are inferred from the path, unless that could merge
two shops. Unresolved labels are null, and the jobs report or reject those files.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from tillcast.errors import InputError
from tillcast.functions.periods import SPLITS
from tillcast.operators.ranking import MAX_EXAMPLES
from tillcast.sources.files import is_file, require_path_exists

Locations = str | Sequence[str]
"""One or more input paths, each with optional shop and split labels."""

DEFAULT_SHOP_ID = 0

_CSV_LISTING_OPTIONS = {"recursiveFileLookup": True, "pathGlobFilter": "*.[cC][sS][vV]"}
_LABELED_LOCATION_PATTERN = re.compile(
    r"(.+)@((?:shop|split)=[^,/]+(?:,(?:shop|split)=[^,/]+)?)"
)
_SPLIT_NAME_PATTERN = f"({'|'.join(SPLITS)})"


@dataclass(frozen=True)
class Source:
    """An input path with optional explicit labels that apply to all of its files."""

    path: str
    shop_id: int | None = None
    split: str | None = None

    @property
    def is_named(self) -> bool:
        """Whether the source has an explicit label, which also implies that its files are CSV."""
        return self.shop_id is not None or self.split is not None

    def reader(self, spark: SparkSession) -> DataFrameReader:
        """Return a reader for a single file with any name, or for all ``*.csv`` under the path."""
        require_path_exists(spark, self.path)
        return (
            spark.read
            if is_file(spark, self.path)
            else spark.read.options(**_CSV_LISTING_OPTIONS)
        )

    def shop_of_file(self) -> Column:
        """Return the explicit shop ID, or the one in a ``shop_id=N`` directory of ``file_path``."""
        from_dir = F.regexp_extract("file_path", r".*/shop_id=([0-9]+)/", 1).try_cast(
            "long"
        )
        return F.coalesce(F.lit(self.shop_id), from_dir)

    def split_of_file(self) -> Column:
        """Return the explicit split, or infer it from ``file_path``.

        A ``split=`` directory takes precedence over the last split name in the file name.
        """
        path = F.lower("file_path")
        from_dir = F.regexp_extract(path, rf".*/split={_SPLIT_NAME_PATTERN}/", 1)
        from_name = F.regexp_extract(
            path, rf".*(?<![a-z]){_SPLIT_NAME_PATTERN}(?:ing)?(?![a-z])[^/]*\z", 1
        )
        candidates = [F.nullif(match, F.lit("")) for match in (from_dir, from_name)]
        return F.coalesce(F.lit(self.split), *candidates)


def sources(locations: Locations) -> list[Source]:
    """Parse each location into a path and its optional shop and split labels."""
    parsed_sources = []
    for location in [locations] if isinstance(locations, str) else locations:
        match = _LABELED_LOCATION_PATTERN.fullmatch(location)
        labels = dict(pair.split("=") for pair in match[2].split(",")) if match else {}
        shop_id = int(labels["shop"]) if "shop" in labels else None
        parsed_sources.append(
            Source(match[1] if match else location, shop_id, labels.get("split"))
        )
    return parsed_sources


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``file_path`` of every input file, including empty files that the scan skips.

    Reuses the file listing from query planning without moving it out of the JVM.
    """
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    paths_ds = spark._jsparkSession.createDataset(
        paths, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    normalized_path = F.regexp_replace("value", "^([^/]+):///", "$1:/").alias(
        "file_path"
    )
    return DataFrame(paths_ds.toDF(), spark).select(normalized_path)


def build_label_columns(
    source: Source, files_df: DataFrame, is_only_source: bool
) -> dict[str, Column]:
    """Build the ``shop_id`` and ``split`` expressions for the files of a source.

    Files without a shop default to shop 0 only when that is unambiguous: they make up the entire
    input, share one directory, and have no duplicate splits.
    """
    shop_id = source.shop_of_file()
    split = source.split_of_file()
    if is_only_source and source.shop_id is None:
        dir_count = F.count_distinct(F.regexp_replace("file_path", "[^/]*$", ""))
        is_single_shop = (
            (F.count(shop_id) == 0)
            & (dir_count == 1)
            & (F.count(split) == F.count_distinct(split))
        )
        if files_df.agg(is_single_shop).first()[0]:
            shop_id = F.lit(DEFAULT_SHOP_ID).cast("long")
    return {"shop_id": shop_id, "split": split}


def require_file_labels(
    files_df: DataFrame, required: Sequence[str] = ("shop_id", "split")
) -> None:
    """Raise ``InputError`` if any file is missing a required label, listing up to five examples."""
    labels = F.array_compact(
        F.array(*[F.col(name).cast("string") for name in required])
    )
    unlabeled = (
        files_df.filter(F.size(labels) < len(required))
        .select("file_path")
        .take(MAX_EXAMPLES)
    )
    if unlabeled:
        raise InputError(
            f"cannot tell the shop and split of {', '.join(path for (path,) in unlabeled)}; "
            "name them after the location, as in orders.csv@shop=7,split=train"
        )

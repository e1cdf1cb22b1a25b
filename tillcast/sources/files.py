"""File utilities built on the Hadoop FileSystem API, so they work with any path Spark can read."""

import json
import tempfile
import uuid
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def _locate(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, path = _locate(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or []
    ]


def require_path_exists(spark: SparkSession, location: str) -> None:
    """Raise ``FileNotFoundError`` if the path or glob matches nothing."""
    file_system, path = _locate(spark, location)
    if not file_system.globStatus(path):
        raise FileNotFoundError(f"no data at {location}")


def contains_csv(spark: SparkSession, location: str) -> bool:
    """Return whether the first data file at or under the location is CSV rather than Parquet."""
    file_system, path = _locate(spark, location)
    for root in file_system.globStatus(path) or []:
        file_iterator = file_system.listFiles(root.getPath(), True)
        while file_iterator.hasNext():
            name = file_iterator.next().getPath().getName().lower()
            if name.endswith((".csv", ".parquet")):
                return name.endswith(".csv")
    return False


def size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the total size of the files at or under the location, which may be a glob."""
    file_system, path = _locate(spark, location)
    statuses = file_system.globStatus(path) or []
    return sum(
        file_system.getContentSummary(status.getPath()).getLength()
        for status in statuses
    )


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether a file exists at this exact path."""
    file_system, path = _locate(spark, location)
    return file_system.isFile(path)


def create_marker(spark: SparkSession, location: str) -> bool:
    """Create an empty marker file. Return True if it was created, False if it already existed."""
    file_system, path = _locate(spark, location)
    return file_system.createNewFile(path)


def write_json(spark: SparkSession, location: str, document: Any) -> None:
    """Write a new, small JSON file to a temporary path and rename it once complete."""
    file_system, path = _locate(spark, location)
    temp_path = path.suffix(".draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(json.dumps(document, indent=2).encode())
    finally:
        stream.close()
    if not file_system.rename(temp_path, path):
        raise OSError(f"could not write {location}")


def write_json_hint(spark: SparkSession, location: str, document: Any) -> None:
    """Overwrite a small JSON file in place. Readers must tolerate a missing or partial file."""
    file_system, path = _locate(spark, location)
    stream = file_system.create(path, True)
    try:
        stream.write(json.dumps(document).encode())
    finally:
        stream.close()


def read_json_hint(spark: SparkSession, location: str) -> Any:
    """Read a file written by :func:`write_json_hint`, or return None if missing or incomplete."""
    try:
        return read_json(spark, location)
    except (FileNotFoundError, ValueError, Py4JJavaError):
        return None


def read_json(spark: SparkSession, location: str) -> Any:
    """Read a file written by :func:`write_json`."""
    require_path_exists(spark, location)
    file_system, path = _locate(spark, location)
    stream = file_system.open(path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory configured for the session.

    Only local mode falls back to a temporary directory. On a cluster, that directory would not be
    shared between executors and would be lost with its node.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if root is None:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="tillcast-")
        file_system, path = _locate(spark, root)
        file_system.deleteOnExit(path)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so the data survives executor loss."""
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def create_work_dir(spark: SparkSession, purpose: str) -> str:
    """Create a unique directory under the checkpoint root that is deleted on application exit."""
    location = f"{get_checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"
    file_system, path = _locate(spark, location)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return location

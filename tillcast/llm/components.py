"""Connected components for graphs too large to fit on a single machine."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.joins import join_skewed
from tillcast.llm.staging import checkpoint_to_parquet

MAX_EDGES_IN_MEMORY = 500_000


def connected_components(
    edges_df: DataFrame, max_links_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component``.

    A component is identified by its smallest node id, which has no output row of its own. In each
    iteration, every task contracts its edges into stars rooted at their smallest ids, and then each
    node is linked to its grandparent (pointer jumping). Path lengths halve with each iteration, and
    the table never grows.
    """

    def contract_and_checkpoint(df: DataFrame) -> DataFrame:
        stars_df = df.mapInArrow(
            lambda batches: _contract_partition(batches, max_links_in_memory),
            "node long, parent long",
        )
        return checkpoint_to_parquet(stars_df, "forest")

    edges_df = checkpoint_to_parquet(edges_df.toDF("node", "parent"), "links")
    # Larger partitions let the first iteration contract more edges.
    forest_df = contract_and_checkpoint(
        edges_df.coalesce(max(1, math.ceil(edges_df.count() / max_links_in_memory)))
    )
    while True:
        grandparents_df = forest_df.select(
            F.col("node").alias("parent"), F.col("parent").alias("above")
        )
        endpoints_df = grandparents_df.unionByName(
            forest_df.select("parent"), allowMissingColumns=True
        )
        nodes_df = endpoints_df.groupBy("parent").agg(
            F.min("above").alias("above"),
            F.count("above").alias("parents"),
            F.count_if(F.col("above").isNull()).alias("children"),
        )
        inner_nodes_df = checkpoint_to_parquet(
            nodes_df.filter((F.col("children") > 0) | (F.col("parents") > 1)),
            "inner-nodes",
        )
        if inner_nodes_df.filter(F.col("parents") > 0).isEmpty():
            return forest_df.withColumnRenamed("parent", "component")
        reparented_df = join_skewed(
            forest_df, inner_nodes_df, "parent", "node", size="children"
        )
        reparented_df = reparented_df.select(
            "node", F.coalesce("above", "parent").alias("parent")
        )
        forest_df = contract_and_checkpoint(
            reparented_df.repartition("node").sortWithinPartitions("node")
        )


def _contract_partition(
    batches: Iterator[pa.RecordBatch], max_edges: int
) -> Iterator[pa.RecordBatch]:
    buffer = np.zeros((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, [batch["node"].to_numpy(), batch["parent"].to_numpy()]]
        )
        if buffer.shape[1] >= max_edges:
            stars = contract_edges(buffer)
            # Carry the last node over, so any parents in later batches merge with its current one.
            is_last_node = stars["node"].to_numpy() == buffer[0, -1]
            buffer = np.stack(
                [column.to_numpy()[is_last_node] for column in stars.columns]
            )
            yield stars.filter(~is_last_node)
    yield contract_edges(buffer)


def contract_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Link each non-root node in a ``(2, n)`` edge array to the smallest id in its component."""
    ids, indices = np.unique(edges.astype(np.int64), return_inverse=True)
    indices = indices.reshape(edges.shape)
    root = np.arange(len(ids))
    while np.any(root[indices[0]] != root[indices[1]]):
        np.minimum.at(root, root[indices].max(axis=0), root[indices].min(axis=0))
        while np.any(root[root] != root):
            root = root[root]
    is_child = ids[root] != ids
    return pa.record_batch({"node": ids[is_child], "parent": ids[root][is_child]})

"""Compare a group's outsiders to its members by exact Jaccard similarity, without a pairwise join.

Both sides are hash-partitioned into blocks of bounded size. Each task handles a tile (one block
from each side), computes all intersection sizes with a matrix product, and emits only the edges
needed to connect the matching components.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.components import contract_edges
from tillcast.llm.joins import join_skewed
from tillcast.llm.staging import checkpoint_to_parquet

BLOCK_SETS = 1024
_SHINGLES_PER_SET = 512
_COLUMNS_PER_PRODUCT = 2048


def find_cross_component_edges(
    members_df: DataFrame,
    sets_df: DataFrame,
    threshold_pct: int,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Return edges between components where an ``outsider`` is similar to a ``group`` member.

    ``members_df`` also has ``node``, ``component`` and ``size`` (of the node's set in ``sets_df``).
    """
    block_fraction = (
        F.greatest(F.col("size") / _SHINGLES_PER_SET, F.lit(1)) / block_sets
    )
    grids_df = members_df.groupBy("group").agg(
        F.ceil(F.sum(F.when(F.col("outsider"), block_fraction))).alias("rows"),
        F.ceil(F.sum(block_fraction)).alias("columns"),
        F.count("*").alias("members"),
    )
    grids_df = checkpoint_to_parquet(grids_df.dropna(), "grids")
    member_sets_df = join_skewed(
        members_df, grids_df, "group", "node", size="members"
    ).join(sets_df, "node")

    def assign_blocks(count_col: str, replicate: Column) -> Column:
        hashed_block = F.array(F.pmod(F.xxhash64("node"), count_col))
        return F.explode(
            F.when(replicate, F.sequence(F.lit(0), F.col(count_col) - 1)).otherwise(
                hashed_block
            )
        )

    tiles = (
        member_sets_df.withColumn(
            "asks", F.explode(F.array_distinct(F.array("outsider", F.lit(False))))
        )
        .withColumn("row", assign_blocks("rows", ~F.col("asks")))
        .withColumn("column", assign_blocks("columns", F.col("asks")))
        .select("group", "row", "column", "asks", "component", "shingles")
        .groupBy("group", "row", "column")
    )
    return tiles.applyInArrow(
        lambda tile: _find_tile_edges(tile, threshold_pct), "node long, parent long"
    )


def _find_tile_edges(tile: pa.Table, threshold_pct: int) -> pa.Table:
    queries = tile.filter(tile["asks"])
    candidates = tile.filter(pc.invert(tile["asks"]))
    sizes = [
        np.asarray(pc.list_value_length(side["shingles"]), int)
        for side in (queries, candidates)
    ]
    overlaps = _intersection_sizes(queries["shingles"], candidates["shingles"])
    row_idx, col_idx = np.nonzero(
        (100 + threshold_pct) * overlaps >= threshold_pct * np.add.outer(*sizes)
    )
    edges = np.stack(
        [
            queries["component"].to_numpy()[row_idx],
            candidates["component"].to_numpy()[col_idx],
        ]
    )
    return pa.table(contract_edges(edges))


def _intersection_sizes(*sides: pa.ChunkedArray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the sets of the two sides."""
    shingles = [pc.list_flatten(side).to_numpy() for side in sides]
    common = np.intersect1d(*shingles)
    sparse_indices = []
    for side, side_shingles in zip(sides, shingles):
        order = np.flatnonzero(np.isin(side_shingles, common))
        order = order[np.argsort(side_shingles[order])]
        row_idx = pc.list_parent_indices(side.combine_chunks()).to_numpy()
        sparse_indices.append(
            (row_idx[order], np.searchsorted(common, side_shingles[order]))
        )

    overlaps = np.zeros([len(side) for side in sides], np.int64)
    for start in range(0, len(common), _COLUMNS_PER_PRODUCT):
        width = min(_COLUMNS_PER_PRODUCT, len(common) - start)
        indicators = [np.zeros((len(side), width), np.float32) for side in sides]
        for matrix, (row_idx, col_idx) in zip(indicators, sparse_indices):
            chunk = slice(*np.searchsorted(col_idx, [start, start + width]))
            matrix[row_idx[chunk], col_idx[chunk] - start] = 1
        overlaps += (indicators[0] @ indicators[1].T).astype(np.int64)
    return overlaps

"""Approximate nearest neighbour search by inner product, with an adaptive dimension scan.

Vectors are assigned to inverted lists (IVF) by nearest centroid, then rotated and stored in
dimension-major order. A query probes its nearest lists, with the probe count calibrated on a sample
to reach the target recall. Within each list, hypothesis tests prune candidates early.

Lists are concatenated and split into equal-sized shards, so a large list spans many shards and
small lists share one. Each task scans one shard for one bounded batch of queries.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillcast.llm.batches import to_list_array, map_arrow_chunks, to_matrix
from tillcast.llm.dimension_scan import (
    REJECTION_THRESHOLD,
    TopKNeighbours,
    Vectors,
    normalise_vectors,
)
from tillcast.llm.staging import bounded_sample, create_empty_df, checkpoint_to_parquet
from tillcast.operators.lookups import join_narrow
from tillcast.operators.ranking import top_n_per_group

NEIGHBOURS = 20
TARGET_RECALL = 0.97
SAMPLE_ROWS = 32_768
SHARD_ROWS = 16_384
BATCH_QUERIES = 1024

_BLOCK_ROWS = 256
_SAMPLE_ROWS_PER_LIST = 20
_KMEANS_ITERATIONS = 8
_CALIBRATION_QUERIES = 400
_MAX_SCORES_IN_MEMORY = 2**22

_VECTOR_TYPE = pa.list_(pa.float64())
_ROUTING_FIELDS = {"vec_id": pa.int64(), "embedding": _VECTOR_TYPE, "shard": pa.int64()}
_ASSIGNMENTS_SCHEMA = pa.schema({**_ROUTING_FIELDS, "list": pa.int64()})
_REQUESTS_SCHEMA = pa.schema({**_ROUTING_FIELDS, "lists": pa.list_(pa.int64())})
_BLOCKS_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "list": pa.int64(),
        "ids": pa.list_(pa.int64()),
        "original": _VECTOR_TYPE,
        "lengths": _VECTOR_TYPE,
        "rotated": pa.list_(pa.float32()),
    }
)
_MATCHES_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index: the stored vector blocks and the small model that routes queries to them."""

    blocks: DataFrame
    rotation: np.ndarray
    centroids: np.ndarray
    list_sizes: np.ndarray
    probes: int
    shard_rows: int


def build_index(
    vectors: DataFrame,
    k: int = NEIGHBOURS,
    target_recall: float = TARGET_RECALL,
    sample_rows: int = SAMPLE_ROWS,
    shard_rows: int = SHARD_ROWS,
    seed: int = 0,
) -> VectorIndex:
    """Index every valid row of ``vectors`` (``vec_id``, ``embedding``).

    Centroids are fitted on at most ``sample_rows`` rows. A brute-force search on that sample then
    estimates how many lists to probe to reach ``target_recall`` for the ``k`` nearest neighbours.

    A row is skipped if its id is null, or if its vector is null, all zeros, not of the most common
    dimension, or has a null or non-finite component. Rows are deduplicated by id, keeping the
    lexicographically largest vector. Empty input returns an empty index.
    """
    dim_counts = (
        _filter_valid_vectors(vectors)
        .groupBy(F.size("embedding").alias("length"))
        .count()
    )
    most_common = dim_counts.orderBy(F.desc("count"), "length").first()
    if most_common is None:
        empty = np.zeros((0, 0))
        return VectorIndex(
            create_empty_df(vectors, _BLOCKS_SCHEMA), empty, empty, empty, 0, shard_rows
        )
    deduplicated = checkpoint_to_parquet(
        _deduplicate_vectors(vectors, most_common.length), "vectors"
    )
    sample = to_matrix(
        bounded_sample(deduplicated, "vec_id", sample_rows, seed).toArrow()["embedding"]
    )
    num_lists = max(
        1, min(math.isqrt(most_common["count"]), len(sample) // _SAMPLE_ROWS_PER_LIST)
    )
    centroids = _fit_centroids(normalise_vectors(sample)[0], num_lists)
    gaussian_matrix = np.random.default_rng(seed).normal(
        size=(most_common.length, most_common.length)
    )
    rotation = np.linalg.qr(gaussian_matrix).Q.astype(np.float32)

    list_sizes = _compute_list_sizes(deduplicated, centroids)
    blocks = _assign_lists_and_shards(
        deduplicated, centroids, list_sizes, shard_rows
    ).groupBy("shard")
    blocks = blocks.applyInArrow(
        lambda shard: _build_blocks(shard, rotation), from_arrow_schema(_BLOCKS_SCHEMA)
    )
    num_probes = _estimate_probe_count(sample, centroids, k, target_recall)
    return VectorIndex(
        checkpoint_to_parquet(blocks, "index"),
        rotation,
        centroids,
        list_sizes,
        num_probes,
        shard_rows,
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = NEIGHBOURS,
    rejection_threshold: float = REJECTION_THRESHOLD,
    batch_queries: int = BATCH_QUERIES,
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query, excluding its own id.

    The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the inner product of
    the original vectors in double precision. Ties go to the smaller id. If the index has fewer than
    ``k`` candidates, all are returned. Queries are validated and deduplicated like indexed rows.
    """
    matches = create_empty_df(queries, _MATCHES_SCHEMA)
    if index.probes:
        rotation = index.rotation
        requests = checkpoint_to_parquet(
            _route_queries(_deduplicate_vectors(queries, len(rotation)), index, k),
            "requests",
        )
        num_batches = F.ceil(F.count("*") / batch_queries).alias("batches")
        batches_per_shard = checkpoint_to_parquet(
            requests.groupBy("shard").agg(num_batches), "loads"
        )
        requests = join_narrow(requests, batches_per_shard, "shard", "inner")
        requests = requests.withColumn("batch", F.pmod(F.xxhash64("vec_id"), "batches"))
        blocks = join_narrow(index.blocks, batches_per_shard, "shard", "inner")
        blocks = blocks.withColumn(
            "batch", F.explode(F.sequence(F.lit(0), F.col("batches") - 1))
        )
        requests, blocks = (
            df.drop("batches").groupBy("shard", "batch") for df in (requests, blocks)
        )
        matches = requests.cogroup(blocks).applyInArrow(
            lambda shard_requests, shard_blocks: _scan_shard(
                shard_requests, shard_blocks, rotation, k, rejection_threshold
            ),
            from_arrow_schema(_MATCHES_SCHEMA),
        )
    top_k = top_n_per_group(matches, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_k.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_non_zero = F.exists("embedding", lambda value: value != 0)
    return df.where(F.col("vec_id").isNotNull() & is_finite & is_non_zero)


def _deduplicate_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    valid_vectors = _filter_valid_vectors(vectors).where(
        F.size("embedding") == dimensions
    )
    return valid_vectors.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _find_nearest_centroids(
    unit_vectors: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    chunks = np.array_split(
        unit_vectors,
        math.ceil(len(unit_vectors) * len(centroids) / _MAX_SCORES_IN_MEMORY),
    )
    return np.concatenate([(chunk @ centroids.T).argmax(axis=1) for chunk in chunks])


def _assign_chunk_to_lists(chunk: pa.RecordBatch, centroids: np.ndarray) -> np.ndarray:
    return _find_nearest_centroids(
        normalise_vectors(to_matrix(chunk["embedding"]))[0], centroids
    )


def _fit_centroids(unit_vectors: np.ndarray, num_lists: int) -> np.ndarray:
    """Run spherical k-means, initialised from the first rows of a randomly ordered sample."""
    centroids = unit_vectors[:num_lists]
    for _ in range(_KMEANS_ITERATIONS):
        # Give the previous centroid a small weight so that an empty cluster keeps its position.
        sums = centroids * 1e-3
        np.add.at(sums, _find_nearest_centroids(unit_vectors, centroids), unit_vectors)
        centroids = normalise_vectors(sums)[0]
    return centroids


def _estimate_probe_count(
    sample: np.ndarray, centroids: np.ndarray, k: int, target_recall: float
) -> int:
    """Estimate how many lists to probe to reach ``target_recall``, using sample rows as queries."""
    unit_vectors = normalise_vectors(sample)[0]
    list_ids = _find_nearest_centroids(unit_vectors, centroids)
    probe_depths = [np.ones(1, int)]
    k = min(k, len(sample) - 1)
    for query_idx, query in enumerate(unit_vectors[:_CALIBRATION_QUERIES]):
        scores = sample @ query
        scores[query_idx] = -np.inf
        list_ranks = np.argsort(np.argsort(-(centroids @ query), kind="stable")) + 1
        probe_depths.append(list_ranks[list_ids[np.argpartition(-scores, k)[:k]]])
    return int(
        np.quantile(np.concatenate(probe_depths), target_recall, method="higher")
    )


def _compute_list_sizes(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    schema = pa.schema({"list": pa.int64()})
    assignments = map_arrow_chunks(
        vectors,
        lambda chunk: {"list": _assign_chunk_to_lists(chunk, centroids)},
        schema,
    )
    counts = assignments.groupBy("list").count().toArrow()
    return np.bincount(counts["list"], counts["count"], len(centroids)).astype(np.int64)


def _assign_lists_and_shards(
    vectors: DataFrame, centroids: np.ndarray, list_sizes: np.ndarray, shard_rows: int
) -> DataFrame:
    """Add each vector's ``list`` and ``shard``, hashing its id to a position within the list."""
    list_starts = np.cumsum(list_sizes) - list_sizes

    def assign_chunk(chunk: pa.RecordBatch) -> dict:
        list_ids = _assign_chunk_to_lists(chunk, centroids)
        positions = list_starts[list_ids] + chunk["draw"].to_numpy() % np.maximum(
            list_sizes[list_ids], 1
        )
        columns = {name: chunk[name] for name in ("vec_id", "embedding")}
        return {**columns, "shard": positions // shard_rows, "list": list_ids}

    return map_arrow_chunks(
        vectors.withColumn("draw", F.xxhash64("vec_id")),
        assign_chunk,
        _ASSIGNMENTS_SCHEMA,
    )


def _build_blocks(shard: pa.Table, rotation: np.ndarray) -> pa.Table:
    shard = shard.sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    list_ids = shard["list"].to_numpy()
    embeddings = to_matrix(shard["embedding"])
    rows = []
    for list_id in np.unique(list_ids):
        member_indices = np.flatnonzero(list_ids == list_id)
        for block_indices in np.array_split(
            member_indices, math.ceil(len(member_indices) / _BLOCK_ROWS)
        ):
            block = Vectors.rotate(
                ids[block_indices], embeddings[block_indices], rotation
            )
            columns = {name: values.ravel() for name, values in vars(block).items()}
            rows.append(
                {"shard": shard["shard"][0].as_py(), "list": list_id, **columns}
            )
    return pa.Table.from_pylist(rows, _BLOCKS_SCHEMA)


def _route_queries(queries: DataFrame, index: VectorIndex, k: int) -> DataFrame:
    """Return one row per query and probed ``shard``, with the ``lists`` to scan in that shard."""
    centroids = index.centroids
    list_sizes = index.list_sizes
    num_probes = index.probes
    list_ends = np.cumsum(list_sizes)
    first_shard = (list_ends - list_sizes) // index.shard_rows
    last_shard = np.maximum(first_shard, (list_ends - 1) // index.shard_rows)

    def route_chunk(chunk: pa.RecordBatch) -> dict:
        row_indices, shards, lists_to_scan = [], [], []
        for row_idx, query in enumerate(
            normalise_vectors(to_matrix(chunk["embedding"]))[0]
        ):
            ranked_lists = np.argsort(-(centroids @ query), kind="stable")
            # If the lists are small, probe more of them to get k candidates besides the query.
            min_probes = np.searchsorted(np.cumsum(list_sizes[ranked_lists]), k + 1) + 1
            list_ids = np.sort(ranked_lists[: max(num_probes, min_probes)])
            shards_per_list = last_shard[list_ids] - first_shard[list_ids] + 1
            shard_ids = np.repeat(
                last_shard[list_ids] + 1 - np.cumsum(shards_per_list), shards_per_list
            )
            shard_ids, offsets = np.unique(
                shard_ids + np.arange(len(shard_ids)), return_index=True
            )
            row_indices += [row_idx] * len(shard_ids)
            shards += shard_ids.tolist()
            lists_to_scan += np.split(np.repeat(list_ids, shards_per_list), offsets[1:])
        columns = {
            name: chunk[name].take(row_indices) for name in ("vec_id", "embedding")
        }
        return {**columns, "shard": shards, "lists": to_list_array(lists_to_scan)}

    return map_arrow_chunks(
        queries, route_chunk, _REQUESTS_SCHEMA, fan_out=int(last_shard[-1]) + 1
    )


def _scan_shard(
    requests: pa.Table,
    blocks: pa.Table,
    rotation: np.ndarray,
    k: int,
    rejection_threshold: float,
) -> pa.Table:
    if not requests.num_rows:
        return _MATCHES_SCHEMA.empty_table()
    query_ids = requests["vec_id"].to_numpy()
    top_k = TopKNeighbours(
        Vectors.rotate(query_ids, to_matrix(requests["embedding"]), rotation), k
    )
    requested_lists = np.asarray(pc.list_flatten(requests["lists"]))
    query_indices = np.repeat(
        np.arange(len(query_ids)), pc.list_value_length(requests["lists"])
    )
    list_ids = blocks["list"].to_numpy()
    # Scan blocks in a fixed order so that pruning, and therefore the result, is deterministic.
    for block_idx in np.lexsort((pc.list_element(blocks["ids"], 0), list_ids)):
        ids, original, norms, rotated = (
            blocks[name][block_idx].values.to_numpy()
            for name in ("ids", "original", "lengths", "rotated")
        )
        block = Vectors(
            ids, original.reshape(len(ids), -1), norms, rotated.reshape(-1, len(ids))
        )
        top_k.scan(
            query_indices[requested_lists == list_ids[block_idx]],
            block,
            rejection_threshold,
        )
    has_match = top_k.scores > -np.inf
    columns = [
        query_ids[np.nonzero(has_match)[0]],
        top_k.ids[has_match],
        top_k.scores[has_match],
    ]
    return pa.table(columns, schema=_MATCHES_SCHEMA)

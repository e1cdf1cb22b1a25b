"""Near-duplicate detection using circulant MinHash LSH, verified by exact Jaccard similarity.

Documents with identical shingle sets are collapsed into one node. Nodes whose signatures match in a
band share a bucket, and each is compared only with the bucket's pivot to avoid an all-pairs
comparison. This resolves buckets of two, and buckets of any size whose members end up connected.

The remaining buckets mostly contain documents that only share a passage. Their members go through
a prefix filter with no false negatives: with shingles sorted by ascending frequency, two similar
sets must share a shingle early enough in both to reach the required overlap (Xiao et al., 2008).
Candidates are again compared with pivots first. Any that are still outside the pivot's component
are then compared with the rest in tiles.
"""

from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm import minhash
from tillcast.llm.batches import to_list_array, map_arrow_chunks
from tillcast.llm.components import connected_components
from tillcast.llm.joins import join_skewed
from tillcast.llm.set_tiles import find_cross_component_edges
from tillcast.llm.staging import checkpoint_to_parquet
from tillcast.llm.texts import select_id_and_text
from tillcast.operators.lookups import join_narrow

_HASHES_TYPE = pa.list_(pa.int64())
_SKETCHES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "set_hash": pa.binary(),
        "buckets": _HASHES_TYPE,
    }
)
_SHINGLE_SETS_SCHEMA = pa.schema({"node": pa.int64(), "shingles": _HASHES_TYPE})


@dataclass(frozen=True)
class SimilarityConfig:
    """The Jaccard similarity threshold and the LSH parameters for candidate generation.

    With the defaults, the probability that a pair shares no band is 5 in a million at the
    threshold, and 5 in a hundred million at 80% similarity.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 4
    seed: int = 0


def near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group the rows of ``docs`` (``doc_id``, ``text``) into components of near-duplicates.

    The result has ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the document's
    connected component) and ``kept`` (whether that equals ``doc_id``). Shingles are compared by
    their 64-bit hashes, and the similarity threshold is inclusive.

    Texts are never truncated. Rows with a null id, a null text or no words match nothing and are
    always kept. Each id is assumed to identify one text, and duplicate rows all get the same
    result. Empty input returns an empty result.
    """
    texts = select_id_and_text(docs)
    sketches = checkpoint_to_parquet(_compute_sketches(texts, config), "sketches")
    nodes = sketches.groupBy("set_hash").agg(
        F.min("doc_id").alias("node"),
        F.count("*").alias("copies"),
        F.first("buckets").alias("buckets"),
    )
    nodes = checkpoint_to_parquet(nodes, "distinct-sets")

    members = _find_candidate_buckets(nodes)
    shingle_sets = _compute_candidate_shingles(texts, members, config)
    components = connected_components(
        _verify_candidate_pairs(members.select("node", "pivot"), shingle_sets, config)
    )
    unresolved_nodes = _find_unresolved_nodes(members, components)
    if not unresolved_nodes.isEmpty():
        shingle_sets = join_narrow(shingle_sets, unresolved_nodes, "node", "left_semi")
        components = _merge_by_exact_similarity(shingle_sets, components, config)

    labels = nodes.select("set_hash", "node", "copies").filter(
        F.col("node").isNotNull()
    )
    labels = _with_component(labels, components)
    df = sketches.select("doc_id", "n_shingles", "set_hash")
    df = join_skewed(
        df,
        checkpoint_to_parquet(labels, "labels"),
        "set_hash",
        "doc_id",
        "left",
        size="copies",
    )
    is_matchable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    component = F.when(is_matchable, F.col("component")).otherwise(F.col("doc_id"))
    is_canonical = component.eqNullSafe(F.col("doc_id"))
    return df.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that :func:`near_duplicates` keeps, with all their columns."""
    duplicate_ids = (
        near_duplicates(docs, config).filter(~F.col("kept")).select("doc_id")
    )
    return join_narrow(
        docs, checkpoint_to_parquet(duplicate_ids, "near-copies"), "doc_id", "left_anti"
    ).to(docs.schema)


def _shingle_chunk(chunk: pa.RecordBatch, config: SimilarityConfig) -> list:
    texts = chunk["text"].cast(pa.binary()).to_pylist()
    return [minhash.hash_shingles(text, config.shingle_words) for text in texts]


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    permutations = minhash.generate_permutations(
        config.bands * config.band_size, config.seed
    )
    permutations_bc = texts.sparkSession.sparkContext.broadcast(permutations)

    def sketch_chunk(chunk: pa.RecordBatch) -> dict:
        shingle_sets = _shingle_chunk(chunk, config)
        keys = minhash.compute_band_keys(
            minhash.compute_signatures(shingle_sets, *permutations_bc.value),
            config.bands,
        )
        return {
            "doc_id": chunk["doc_id"],
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "set_hash": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            "buckets": to_list_array(list(keys)),
        }

    return map_arrow_chunks(texts, sketch_chunk, _SKETCHES_SCHEMA, "text")


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` of every ``bucket`` with multiple ``members``, plus its ``pivot``."""
    node_buckets = nodes.dropna(subset="node").select(
        "node", F.explode("buckets").alias("bucket")
    )
    buckets = node_buckets.groupBy("bucket").agg(
        F.count("*").alias("members"), F.min("node").alias("pivot")
    )
    buckets = checkpoint_to_parquet(buckets.filter(F.col("members") > 1), "buckets")
    return checkpoint_to_parquet(
        join_skewed(node_buckets, buckets, "bucket", "node", size="members"), "members"
    )


def _compute_candidate_shingles(
    texts: DataFrame, members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compute full shingle sets for candidates only, as all sets would be larger than the corpus."""

    def compute_shingles(chunk: pa.RecordBatch) -> dict:
        return {
            "node": chunk["node"],
            "shingles": to_list_array(_shingle_chunk(chunk, config)),
        }

    candidates = checkpoint_to_parquet(members.select("node").distinct(), "candidates")
    texts = join_narrow(
        texts.withColumnRenamed("doc_id", "node"), candidates, "node", "left_semi"
    )
    texts = texts.groupBy("node").agg(F.max("text").alias("text"))
    return checkpoint_to_parquet(
        map_arrow_chunks(texts, compute_shingles, _SHINGLE_SETS_SCHEMA, "text"),
        "shingle-sets",
    )


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the pairs that meet the Jaccard threshold. The second id column may be skewed."""
    pairs = pairs.toDF("node", "other").filter(F.col("node") != F.col("other"))
    pairs = checkpoint_to_parquet(pairs.distinct(), "candidate-pairs")
    joined = join_skewed(
        pairs, shingle_sets.toDF("other", "others"), "other", "node"
    ).join(shingle_sets, "node")
    overlap = F.size(F.array_intersect("shingles", "others")).cast("long")
    total_size = F.size("shingles").cast("long") + F.size("others")
    is_similar = (100 + config.percent) * overlap >= config.percent * total_size
    return joined.filter(is_similar).select("node", "other")


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _find_unresolved_nodes(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the nodes of buckets that may still contain an edge between two components."""
    members = members.filter(F.col("members") > 2)
    buckets = _with_component(members, components).groupBy("bucket")
    split_buckets = buckets.agg(
        F.count("*").alias("members"), _spans_multiple_components()
    ).filter("split")
    split_buckets = checkpoint_to_parquet(split_buckets, "split-buckets")
    unresolved_members = join_skewed(
        members, split_buckets, "bucket", "node", "left_semi", size="members"
    )
    return checkpoint_to_parquet(
        unresolved_members.select("node").distinct(), "unsettled"
    )


def _spans_multiple_components() -> Column:
    return (F.min("component") != F.max("component")).alias("split")


def _merge_by_exact_similarity(
    shingle_sets: DataFrame, components: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Merge all components that are connected by a similar pair in ``shingle_sets``."""

    def merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
        edges = checkpoint_to_parquet(edges, "new-links")
        return (
            components
            if edges.isEmpty()
            else connected_components(components.union(edges))
        )

    def join_pivots(prefixes: DataFrame, components: DataFrame) -> DataFrame:
        postings = _with_component(
            prefixes.select("shingle", "node", "size", "room"), components
        )
        postings = checkpoint_to_parquet(postings, "prefixes")
        pivots = postings.groupBy("shingle").agg(
            F.max_by(F.struct("node", "size", "room", "component"), "room").alias(
                "other"
            ),
            F.min("size").alias("smallest"),
            F.count("*").alias("holders"),
            _spans_multiple_components(),
        )
        pivots = checkpoint_to_parquet(pivots.filter("split"), "pivots")
        postings = join_skewed(postings, pivots, "shingle", "node", size="holders")
        passes_size_filter = (F.col("room") >= F.col("smallest")) & (
            F.col("size") <= F.col("other.room")
        )
        return checkpoint_to_parquet(postings.filter(passes_size_filter), "holders")

    outside_pivot_component = F.col("component") != F.col("other.component")
    postings = join_pivots(
        _get_prefix_shingles(shingle_sets, config.percent), components
    )
    pivot_within_size_limit = F.col("room") >= F.col("other.size")
    pairs = postings.filter(outside_pivot_component & pivot_within_size_limit).select(
        "node", "other.node"
    )
    updated_components = merge_components(
        components, _verify_candidate_pairs(pairs, shingle_sets, config)
    )
    if updated_components is not components:
        postings = join_pivots(postings, updated_components)
    # Any cross-component pair has at least one node outside the pivot's component.
    if postings.filter(outside_pivot_component).isEmpty():
        return updated_components
    group = F.col("other.node").alias("group")
    members = postings.select(
        group, "node", "size", "component", outside_pivot_component.alias("outsider")
    )
    members = checkpoint_to_parquet(members.distinct(), "last-groups")
    return merge_components(
        updated_components,
        find_cross_component_edges(members, shingle_sets, config.percent),
    )


def _get_prefix_shingles(shingle_sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return each ``shingle`` that could be the rarest one a ``node`` shares with a similar set.

    The overlap would then consist of that shingle and more frequent ones. ``room`` is the maximum
    size of the other set for which that overlap still meets the threshold.
    """
    size = F.size("shingles").cast("long").alias("size")
    postings = shingle_sets.select("node", size, "shingles").select(
        "node", "size", F.explode("shingles")
    )
    postings = postings.withColumnRenamed("col", "shingle")
    shared_shingles = checkpoint_to_parquet(
        postings.groupBy("shingle").count().filter(F.col("count") > 1),
        "shared-shingles",
    )
    postings = join_skewed(postings, shared_shingles, "shingle", "node", size="count")
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    postings = postings.withColumn(
        "overlap", F.row_number().over(frequency_window).cast("long")
    )
    max_match_size = F.floor(
        (100 + threshold_pct) * F.col("overlap") / threshold_pct
    ) - F.col("size")
    return postings.filter(
        100 * F.col("overlap") >= threshold_pct * F.col("size")
    ).withColumn("room", max_match_size)

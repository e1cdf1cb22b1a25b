"""Mix sources to target weights so that every output shard has the same source proportions.

The mix is allocated in blocks with a fixed word count. Sainte-Laguë apportionment first gives each
shard a whole number of blocks from each source. The seed then determines the block contents: each
source's documents are shuffled and concatenated, the resulting stream is repeated for additional
epochs and split into blocks, and each shard takes the next blocks up to its quota.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.errors import InputError
from tillcast.llm.apportionment import allocate_capped_shares, sainte_lague
from tillcast.llm.batches import map_arrow_chunks
from tillcast.llm.staging import checkpoint_to_parquet
from tillcast.llm.texts import select_id_and_text, word_count
from tillcast.operators.lookups import join_narrow

MAX_EPOCHS = 3
SHARD_WORDS = 2**24
MAX_BLOCK_WORDS = 2048
# Limits the error from rounding a target to whole blocks to about 0.25%.
MIN_BLOCKS_PER_SOURCE = 200
# Weights are configured per source, so a column with higher cardinality is not a source column.
MAX_SOURCES = 100_000

_BUCKET_BITS = 12
_RANGE_BIN_BITS = 16
_SOURCES_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "number": pa.int64(),
        "source_size": pa.int64(),
        "target": pa.float64(),
    }
)
_QUOTAS_SCHEMA = pa.schema(
    dict.fromkeys(["shard", "number", "first_block", "blocks"], pa.int64())
)


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix, per document and per shard."""

    block_words: int
    documents: DataFrame
    """``doc_id``, ``source`` and word counts ``size``, ``source_size``, ``target``, ``taken``."""
    quotas: DataFrame
    """The number of ``blocks`` per ``shard`` and ``source``, omitting zero quotas."""
    spans: DataFrame
    """Spans in each ``shard``: ``doc_id``, ``epoch``, ``first_word`` (0-based) and ``words``."""


def assign_weights_round_robin(
    docs_df: DataFrame, weights: Sequence[float]
) -> dict[str | None, float]:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    sources = _collect_source_stats(
        docs_df.select(F.col("source").cast("string")).distinct()
    )
    return dict(zip([row.source for row in sources], cycle(weights)))


def mix_sources(
    docs_df: DataFrame,
    weights: Mapping[str | None, float],
    total_words: int | None = None,
    max_epochs: int = MAX_EPOCHS,
    block_words: int | None = None,
    shard_words: int = SHARD_WORDS,
    seed: int = 0,
) -> MixPlan:
    """Build a mix plan for ``docs_df`` (``doc_id``, ``text``, ``source``).

    ``total_words`` defaults to the corpus size and is allocated to sources by weight. Each source
    is capped at ``max_epochs`` passes, and any shortfall is redistributed. ``block_words`` defaults
    to the largest size that still closely meets the smallest target. The plan depends on the rows
    and the seed, not on the input partitioning.

    Null is treated as a regular source, and sources without a weight are not sampled. Null and
    empty texts have size 0. Long texts can span multiple blocks and shards. Duplicate rows are
    separate documents. Rows with a null ID are not sampled and do not count towards their source's
    size. Apportionment ties go to the source that sorts first. Empty input yields an empty mix.
    """
    if max_epochs < 1 or not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError(
            "a mix needs at least one epoch, and finite weights of zero or more"
        )
    spark = docs_df.sparkSession
    row_id = F.monotonically_increasing_id().alias("row")
    sizes_df = select_id_and_text(docs_df, F.col("source").cast("string"))
    sizes_df = checkpoint_to_parquet(
        sizes_df.select(row_id, "doc_id", "source", word_count("text").alias("size")),
        "sizes",
    )
    is_eligible = F.col("doc_id").isNotNull() & (F.col("size") > 0)
    eligible_words = F.sum(F.when(is_eligible, F.col("size")).otherwise(0)).alias(
        "words"
    )
    source_stats = _collect_source_stats(sizes_df.groupBy("source").agg(eligible_words))

    source_names = [row.source for row in source_stats]
    source_sizes = [row.words for row in source_stats]
    targets = allocate_capped_shares(
        sum(source_sizes) if total_words is None else total_words,
        [weights.get(name, 0) for name in source_names],
        [max_epochs * size for size in source_sizes],
    )
    if block_words is None:
        min_target = min(filter(None, targets), default=0)
        block_words = max(1, min(MAX_BLOCK_WORDS, min_target // MIN_BLOCKS_PER_SOURCE))
    columns = [
        source_names,
        np.arange(len(source_names)),
        source_sizes,
        np.array(targets, float),
    ]
    sources_df = F.broadcast(
        spark.createDataFrame(pa.table(columns, schema=_SOURCES_SCHEMA))
    )
    sizes_df = sizes_df.join(
        sources_df, sizes_df.source.eqNullSafe(sources_df.source)
    ).drop(sources_df.source)

    quotas_df = _compute_shard_quotas(spark, targets, block_words, shard_words)
    spans_df = _compute_shard_spans(
        _assign_offsets(sizes_df.filter(is_eligible), seed),
        quotas_df,
        block_words,
        max_epochs,
    )
    spans_df = checkpoint_to_parquet(spans_df, "spans")
    sampled_words_df = spans_df.groupBy("row").agg(F.sum("words").alias("taken"))
    doc_stats_df = sizes_df.join(sampled_words_df, "row", "left").fillna(0, "taken")
    return MixPlan(
        block_words,
        doc_stats_df.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        ),
        quotas_df.join(sources_df, "number").select("shard", "source", "blocks"),
        spans_df.drop("row"),
    )


def apply_mix_plan(docs_df: DataFrame, plan: MixPlan) -> DataFrame:
    """Replicate each row of ``docs_df`` as many times as the plan samples it, keeping all columns.

    Texts are never truncated: the document in which a source's last block ends gets one more copy
    if at least half of it is sampled in that epoch.
    """
    copy_counts = (
        F.round(F.try_divide(F.sum("taken"), F.sum("size"))).cast("int").alias("copies")
    )
    copy_counts = (
        plan.documents.groupBy("doc_id").agg(copy_counts).filter(F.col("copies") > 0)
    )
    records_df = docs_df.select("doc_id", F.struct("*").alias("document"))
    records_df = join_narrow(
        records_df, checkpoint_to_parquet(copy_counts, "copies"), "doc_id", "inner"
    )
    return records_df.select(
        "document", F.explode(F.sequence(F.lit(1), "copies"))
    ).select("document.*")


def _collect_source_stats(stats_df: DataFrame) -> list[Row]:
    rows = stats_df.limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise InputError(f"a mix takes at most {MAX_SOURCES} sources; group them first")
    return sorted(rows, key=lambda row: (row.source is None, row.source))


def _compute_shard_quotas(
    spark: SparkSession, targets: list[Fraction], block_words: int, shard_words: int
) -> DataFrame:
    """Compute shard quotas from cumulative allocations, so rounding errors do not accumulate."""
    total_blocks = round(Fraction(sum(targets), block_words))
    blocks_per_shard = max(1, shard_words // block_words)

    def apportion(batch: pa.RecordBatch) -> dict:
        shards = batch["id"].to_pylist()
        start_blocks, end_blocks = (
            np.ravel(
                [
                    sainte_lague(
                        targets, min(total_blocks, (s + offset) * blocks_per_shard)
                    )
                    for s in shards
                ]
            )
            for offset in (0, 1)
        )
        return {
            "shard": np.repeat(shards, len(targets)),
            "number": np.tile(np.arange(len(targets)), len(shards)),
            "first_block": start_blocks,
            "blocks": end_blocks - start_blocks,
        }

    quotas_df = map_arrow_chunks(
        spark.range(math.ceil(total_blocks / blocks_per_shard)),
        apportion,
        _QUOTAS_SCHEMA,
    )
    return checkpoint_to_parquet(quotas_df.filter(F.col("blocks") > 0), "quotas")


def _assign_offsets(sizes_df: DataFrame, seed: int) -> DataFrame:
    """Add each document's word ``offset`` in its source's shuffled stream.

    Each source is bucketed by the leading bits of a seeded hash. Cumulative sums are computed
    within each bucket and over the bucket totals, so no task processes an entire source.
    """
    hashed_df = sizes_df.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))
    hashed_df = hashed_df.withColumn("lane", F.shiftright("draw", 64 - _BUCKET_BITS))
    buckets_df = hashed_df.groupBy("number", "lane").agg(F.sum("size").alias("size"))
    buckets_df = buckets_df.select(
        "number",
        "lane",
        _count_preceding_words(["number"], ["lane"]).alias("lane_offset"),
    )
    offset_in_bucket = _count_preceding_words(
        ["number", "lane"], ["draw", "doc_id", "size", "row"]
    )
    joined_df = hashed_df.join(buckets_df, ["number", "lane"])
    return joined_df.withColumn("offset", F.col("lane_offset") + offset_in_bucket)


def _count_preceding_words(partition_cols: list[str], order_cols: list[str]) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("size").over(window) - F.col("size")


def _compute_shard_spans(
    offsets_df: DataFrame, quotas_df: DataFrame, block_words: int, max_epochs: int
) -> DataFrame:
    """Compute where each document overlaps each shard's blocks, for every epoch.

    Both are ranges in a source's stream, so this is a range join, implemented as an equi-join on
    fixed-size bins. To avoid duplicates, each overlap is emitted only by the bin where it starts.
    """
    doc_epochs_df = offsets_df.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
    )
    doc_start = F.col("offset") + F.col("epoch") * F.col("source_size")
    doc_end = doc_start + F.col("size")
    quota_start = F.col("first_block") * block_words
    quota_end = quota_start + F.col("blocks") * block_words
    joined_df = doc_epochs_df.withColumn(
        "cell", _explode_range_bins(doc_start, doc_end)
    ).join(
        quotas_df.withColumn("cell", _explode_range_bins(quota_start, quota_end)),
        ["number", "cell"],
    )
    span_start = F.greatest(doc_start, quota_start)
    span_end = F.least(doc_end, quota_end)
    joined_df = joined_df.filter(
        (span_start < span_end)
        & (F.shiftright(span_start, _RANGE_BIN_BITS) == F.col("cell"))
    )
    span_cols = (span_start - doc_start).alias("first_word"), (
        span_end - span_start
    ).alias("words")
    return joined_df.select("row", "shard", "doc_id", "epoch", *span_cols)


def _explode_range_bins(start: Column, end: Column) -> Column:
    return F.explode(
        F.sequence(
            F.shiftright(start, _RANGE_BIN_BITS), F.shiftright(end - 1, _RANGE_BIN_BITS)
        )
    )

"""Extract the main text of web pages by removing boilerplate repeated across each host.

Each page is tokenised into tags and words. A host's token streams are concatenated, and a suffix
array finds long substrings that recur on distinct pages. Blocks covered by these repeats are
removed as the site's template; the unique text between them is kept.

Large hosts are split into partitions, each with its own suffix array. A substring that occurs on a
given fraction of a host's pages must reach that fraction in at least one partition, so candidates
from any partition are then counted in all of them. If duplicates or long pages leave a partition
with so few distinct pages that a single page meets the threshold, all of the host's substrings are
counted instead. In both cases the counts cover the whole host. All steps reuse one shuffle of the
parsed pages.

Repetition alone misses one-off comments and adverts, and would remove a paragraph quoted by two
articles. Markup is therefore also used where available: blocks marked as boilerplate are removed,
and text marked as the article counts as template only if it occurs on nearly all pages. If no
article is marked, unique text that follows the body in other layout containers is also removed.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillcast.llm import minhash
from tillcast.llm.batches import map_arrow_chunks
from tillcast.llm.html_blocks import (
    ARTICLE,
    FURNITURE,
    MAIN,
    UNMARKED,
    Block,
    parse_page,
)
from tillcast.llm.texts import valid_text
from tillcast.llm.token_streams import TokenStream
from tillcast.operators.lookups import left_join_lookup

_MARKUP_FIELDS = {
    "tags": pa.string(),
    "zone": pa.int8(),
    "headline": pa.bool_(),
    "box": pa.int32(),
    "box_kind": pa.int32(),
}
_PAGE_FIELDS = {"page_id": pa.int64(), "url": pa.string()}
_HOST_FIELDS = {"host": pa.string(), "parts": pa.int64()}
_PARTITION_FIELDS = {**_HOST_FIELDS, "part": pa.int64(), "key": pa.int64()}
_PAGE_SKETCH_SCHEMA = pa.schema(
    {**_PARTITION_FIELDS, "opening": pa.int64(), "sketch": pa.binary()}
)
_PARSED_SCHEMA = pa.schema(
    {
        **_PAGE_FIELDS,
        **_PARTITION_FIELDS,
        "opening": pa.int64(),
        "packed_text": pa.binary(),
    }
    | {name: pa.list_(dtype) for name, dtype in _MARKUP_FIELDS.items()}
)
_REPEATS_SCHEMA = pa.schema({**_HOST_FIELDS, "substring": pa.int64()})
# The row with a null substring holds the total page count.
_REPEAT_COUNTS_SCHEMA = pa.schema(
    [*_REPEATS_SCHEMA, ("pages", pa.int64()), ("in_host", pa.float64())]
)
_EXTRACTED_SCHEMA = pa.schema(
    {
        **_PAGE_FIELDS,
        "text": pa.string(),
        "n_blocks": pa.int64(),
        "n_repeated_blocks": pa.int64(),
    }
)
_PREFIX_LENGTH = 60
# Minimum Jaccard similarity for near-duplicate pages, over shingles of their full visible text.
_DUPLICATE_SIMILARITY_THRESHOLD = 0.75
_SHINGLE_WORDS = 3
_SKETCH_BYTES = 128
# Minimum fraction of a page's unique text that a marked zone needs to be accepted as the article.
_MARKED_CONTENT_FRACTION = 0.25


@dataclass(frozen=True)
class TemplateConfig:
    """Template detection thresholds and target partition sizes for each host."""

    repeat_tokens: int = 8
    """Minimum length of a repeat, in tokens (tags and words)."""
    covered_share: float = 0.6
    """A block is removed if repeats cover at least this fraction of its words."""
    min_pages: int = 2
    min_share: float = 0.03
    """Minimum number and fraction of distinct pages on which a repeat must occur."""
    min_pages_in_article: int = 5
    min_share_in_article: float = 0.8
    """The corresponding thresholds for text marked as the article or main content."""
    part_pages: int = 256
    part_bytes: int = 2**23
    """Target partition size, in pages and bytes. Does not affect the results."""


def extract_main_text(
    pages: DataFrame, template: TemplateConfig = TemplateConfig()
) -> DataFrame:
    """Extract the article text from each row of ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``url``, ``text``, its length ``n_chars``, the page's block count
    ``n_blocks`` and its template block count ``n_repeated_blocks``. Character references are
    decoded, whitespace within a block is collapsed, and blocks are separated by a blank line.

    Null or empty HTML yields empty text, and long pages are not truncated. Pages without a URL or
    host are grouped as one host. Duplicate rows and copies of an article under different URLs
    count as one page, and all keep their text. Null IDs are passed through. Empty input yields an
    empty result.
    """
    parsed_df = map_arrow_chunks(
        _assign_host_partitions(pages, template), _parse_pages, _PARSED_SCHEMA, "html"
    )
    partitions = parsed_df.groupBy("host", "part")

    def apply_per_partition(
        func: Callable, told: DataFrame, schema: pa.Schema
    ) -> DataFrame:
        def apply_to_group(group: pa.Table, side_input: pa.Table) -> pa.Table:
            return (
                func(_decompress_text(group), side_input, template)
                if len(group)
                else schema.empty_table()
            )

        # `told` is the per-partition side input: page keys, thresholds, candidates or counts.
        cogrouped = partitions.cogroup(told.groupBy("host", "part"))
        return cogrouped.applyInArrow(apply_to_group, from_arrow_schema(schema))

    # Count only one representative page from each group of near-duplicates.
    deduped_df = _deduplicate_pages(parsed_df)
    deduped_df = deduped_df.unionByName(
        _compute_repeat_thresholds(deduped_df, template), allowMissingColumns=True
    )
    candidates_df = apply_per_partition(
        _find_repeats, deduped_df, _REPEATS_SCHEMA
    ).distinct()
    side_input_df = _replicate_across_partitions(candidates_df).unionByName(
        deduped_df, allowMissingColumns=True
    )
    counts_df = apply_per_partition(_count_pages, side_input_df, _REPEAT_COUNTS_SCHEMA)
    counts_df = counts_df.groupBy(*_REPEATS_SCHEMA.names, "in_host").agg(
        F.sum("pages").alias("pages")
    )
    is_total_or_frequent = F.col("substring").isNull() | (
        F.col("pages") >= F.col("in_host")
    )
    counts_df = counts_df.where(is_total_or_frequent).drop("in_host")
    extracted_df = apply_per_partition(
        _strip_template, _replicate_across_partitions(counts_df), _EXTRACTED_SCHEMA
    )

    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted_df.select(
        "page_id", "url", "text", n_chars, "n_blocks", "n_repeated_blocks"
    )


def _assign_host_partitions(pages: DataFrame, template: TemplateConfig) -> DataFrame:
    pages = pages.select(
        F.col("page_id").cast("long"),
        valid_text("url").alias("url"),
        F.coalesce(valid_text("html"), F.lit("")).alias("html"),
    )
    host = F.coalesce(F.lower(F.regexp_extract("url", r"://([^/?#]*)", 1)), F.lit(""))
    pages = pages.withColumns(
        {"host": host, "key": F.xxhash64("page_id", "url", "html")}
    )
    required_partitions = (
        F.count("*") / template.part_pages,
        F.sum(F.octet_length("html")) / template.part_bytes,
    )
    partition_counts_df = pages.groupBy("host").agg(
        F.ceil(F.greatest(*required_partitions)).alias("parts")
    )
    pages = left_join_lookup(
        pages, partition_counts_df.where(F.col("parts") > 1), "host", "key"
    ).fillna(1, "parts")
    return pages.withColumn("part", F.pmod("key", "parts"))


def _compute_repeat_thresholds(
    deduped_df: DataFrame, template: TemplateConfig
) -> DataFrame:
    """Compute the page count thresholds ``in_host`` and ``in_part`` for each non-empty partition.

    The partition thresholds sum to the host threshold, so every repeat meets at least one. If a
    single page would meet one, no candidates can be pruned and ``count_all`` is set for the host.
    """
    host_window = Window.partitionBy("host")
    partition_pages = F.col("count")
    host_pages = F.sum(partition_pages).over(host_window)
    default_threshold = F.greatest(
        F.lit(template.min_pages), template.min_share * host_pages
    )
    article_threshold = F.greatest(
        F.lit(template.min_pages_in_article), template.min_share_in_article * host_pages
    )
    threshold = F.ceil(
        F.greatest(F.lit(2), F.least(default_threshold, article_threshold))
    ).cast("double")
    page_counts_df = deduped_df.groupBy("host", "part").agg(
        F.count("key").alias("count")
    )
    return page_counts_df.select(
        "host",
        "part",
        threshold.alias("in_host"),
        (threshold * partition_pages / host_pages).alias("in_part"),
        (threshold * F.min(partition_pages).over(host_window) <= host_pages).alias(
            "count_all"
        ),
    )


def _replicate_across_partitions(df: DataFrame) -> DataFrame:
    return df.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))


def _parse_pages(piece: pa.RecordBatch) -> dict:
    parsed_pages = [parse_page(page) for page in piece["html"].to_pylist()]
    columns = {name: piece[name] for name in (*_PAGE_FIELDS, *_PARTITION_FIELDS)}
    columns["opening"] = [
        _compute_blocking_key(title, blocks) for title, blocks in parsed_pages
    ]
    for name in _MARKUP_FIELDS:
        columns[name] = [
            [getattr(block, name) for block in blocks] for _, blocks in parsed_pages
        ]
    page_texts = (
        "".join(f"{block.text}\n" for block in blocks) for _, blocks in parsed_pages
    )
    columns["packed_text"] = [zstandard.compress(text.encode()) for text in page_texts]
    return columns


def _decompress_text(pages: pa.Table) -> pa.Table:
    """Decompress the block texts, which are pre-compressed to reduce shuffle size."""
    compressed = pages["packed_text"].to_pylist()
    block_texts = [zstandard.decompress(text).split(b"\n")[:-1] for text in compressed]
    return pages.append_column("text", pa.array(block_texts, pa.list_(pa.string())))


def _compute_blocking_key(title: str, blocks: list[Block]) -> int:
    """Hash the title and the prefixes of the headline and longest block to group likely duplicates.

    A site may use one title for all its pages, so if no headline appears in the title, the
    prefixes of all non-boilerplate blocks are used.
    """
    content_blocks = [block for block in blocks if block.zone != FURNITURE]
    key_blocks = [
        block for block in content_blocks if block.headline and block.text in title
    ]
    key_blocks = (
        [*key_blocks, max(content_blocks, key=lambda block: len(block.text))]
        if key_blocks
        else content_blocks
    )
    prefixes = [block.text[:_PREFIX_LENGTH] for block in key_blocks]
    return xxhash.xxh3_64_intdigest("\n".join([title, *prefixes]).encode()) >> 1


@cache
def _get_permutations() -> tuple[np.ndarray, np.ndarray]:
    """Generate identical permutations per worker; a broadcast would use disk on every executor."""
    return minhash.generate_permutations(_SKETCH_BYTES, seed=0)


def _deduplicate_pages(parsed_df: DataFrame) -> DataFrame:
    """Deduplicate pages that share a blocking key and have similar full visible text."""
    schema = from_arrow_schema(_PAGE_SKETCH_SCHEMA)

    def compute_sketches(group: pa.Table) -> pa.Table:
        shingle_sets = []
        for page in _decompress_text(group).select(["text", "zone"]).to_pylist():
            content = (
                text
                for text, zone in zip(page["text"], page["zone"])
                if zone != FURNITURE
            )
            shingle_sets.append(
                minhash.hash_shingles(" ".join(content).encode(), _SHINGLE_WORDS)
            )
        # The lowest byte of each MinHash value is enough to estimate similarity (b-bit MinHash).
        signatures = minhash.compute_signatures(
            shingle_sets, *_get_permutations()
        ).astype(np.uint8)
        return group.append_column(
            "sketch", [[row.tobytes() for row in signatures]]
        ).select(schema.names)

    sketches_df = parsed_df.groupBy("host", "part").applyInArrow(
        compute_sketches, schema
    )
    first_page = F.min(F.struct("key", "part")).alias("first")
    distinct_df = sketches_df.groupBy(*_HOST_FIELDS, "opening", "sketch").agg(
        first_page
    )
    bucket = F.pmod("opening", "parts").alias("pile")
    buckets = distinct_df.select(
        "host", bucket, "opening", "sketch", "first.*"
    ).groupBy("host", "pile")
    return buckets.applyInArrow(
        lambda group: _drop_similar_pages(group), "host string, key long, part long"
    )


def _drop_similar_pages(pages: pa.Table) -> pa.Table:
    """Scan pages in key order, dropping any similar to a kept page with the same blocking key."""
    pages = pages.sort_by("key")
    sketches = np.frombuffer(b"".join(pages["sketch"].to_pylist()), np.uint8)
    sketches = sketches.reshape(len(pages), _SKETCH_BYTES)
    representatives_by_key = {}
    for i, blocking_key in enumerate(pages["opening"].to_pylist()):
        representatives = representatives_by_key.setdefault(blocking_key, [])
        if not np.any(
            (sketches[representatives] == sketches[i]).mean(axis=1)
            >= _DUPLICATE_SIMILARITY_THRESHOLD
        ):
            representatives.append(i)
    indices = [i for group in representatives_by_key.values() for i in group]
    return pages.select(["host", "key", "part"]).take(indices)


def _build_voter_token_stream(
    pages: pa.Table, told: pa.Table, template: TemplateConfig
) -> tuple[TokenStream, int]:
    keys = told["key"].drop_null().combine_chunks()
    deduped_pages = pages.take(pc.index_in(keys, pages["key"].combine_chunks()))
    return TokenStream(deduped_pages, template.repeat_tokens), len(keys)


def _build_host_table(pages: pa.Table, schema: pa.Schema, *columns: list) -> pa.Table:
    host_columns = [pa.repeat(pages[name][0], len(columns[0])) for name in _HOST_FIELDS]
    return pa.table([*host_columns, *columns], schema=schema)


def _get_partition_parameter(told: pa.Table, name: str) -> float | bool | None:
    return pc.max(told[name]).as_py()


def _find_repeats(
    pages: pa.Table, told: pa.Table, template: TemplateConfig
) -> pa.Table:
    if _get_partition_parameter(told, "in_part") is None or _get_partition_parameter(
        told, "count_all"
    ):
        return _REPEATS_SCHEMA.empty_table()
    stream, _ = _build_voter_token_stream(pages, told, template)
    return _build_host_table(
        pages,
        _REPEATS_SCHEMA,
        stream.repeated(_get_partition_parameter(told, "in_part")),
    )


def _count_pages(pages: pa.Table, told: pa.Table, template: TemplateConfig) -> pa.Table:
    threshold = _get_partition_parameter(told, "in_host")
    if threshold is None:
        return _REPEAT_COUNTS_SCHEMA.empty_table()
    stream, n_pages = _build_voter_token_stream(pages, told, template)
    candidates = told["substring"].drop_null().to_numpy()
    substrings = (
        stream.repeated(1)
        if _get_partition_parameter(told, "count_all")
        else candidates
    )
    counts = [*stream.pages_with(substrings).tolist(), n_pages]
    return _build_host_table(
        pages,
        _REPEAT_COUNTS_SCHEMA,
        [*substrings.tolist(), None],
        counts,
        [threshold] * len(counts),
    )


def _strip_template(
    pages: pa.Table, told: pa.Table, template: TemplateConfig
) -> pa.Table:
    blocks = Block(*[pc.list_flatten(pages[name]).to_numpy() for name in Block._fields])
    host_pages = pc.max(told["pages"]).as_py()
    counts_table = told.drop_null()
    thresholds = np.where(
        blocks.zone > UNMARKED,
        max(template.min_pages_in_article, template.min_share_in_article * host_pages),
        max(template.min_pages, template.min_share * host_pages),
    )
    repeat_counts = (
        counts_table["substring"].to_numpy(),
        counts_table["pages"].to_numpy(),
    )
    coverage = TokenStream(pages, template.repeat_tokens).coverage(
        *repeat_counts, thresholds
    )
    is_repeated = coverage >= template.covered_share

    lengths = np.where(
        is_repeated | (blocks.zone == FURNITURE), 0, list(map(len, blocks.text))
    )
    n_blocks = np.asarray(pc.list_value_length(pages["text"]), np.int64)
    articles, n_repeated = [], []
    for start, end in pairwise(np.cumsum([0, *n_blocks])):
        page_blocks = Block(*[column[start:end] for column in blocks])
        articles.append(
            "\n\n".join(
                page_blocks.text[
                    _select_article_blocks(page_blocks, lengths[start:end])
                ]
            )
        )
        n_repeated.append(is_repeated[start:end].sum())
    columns = [pages["page_id"], pages["url"], articles, n_blocks, n_repeated]
    return pa.table(columns, schema=_EXTRACTED_SCHEMA)


def _select_article_blocks(blocks: Block, unique_lengths: np.ndarray) -> np.ndarray:
    """Return a mask of the page's unique blocks to keep. Each field of ``blocks`` is an array."""
    is_unique = unique_lengths > 0
    min_length = _MARKED_CONTENT_FRACTION * unique_lengths.sum()
    mask = is_unique & (blocks.zone == ARTICLE)
    if not (mask & blocks.headline).any() and unique_lengths[mask].sum() < min_length:
        is_main = is_unique & (blocks.zone >= MAIN)
        mask = is_main if unique_lengths[is_main].sum() >= min_length else is_unique
        mask = mask & _trim_after_body(blocks, unique_lengths * mask)
    return (
        mask if (mask & blocks.headline).any() else mask | (is_unique & blocks.headline)
    )


def _trim_after_body(blocks: Block, lengths: np.ndarray) -> np.ndarray:
    """Return a mask of the blocks up to the end of the last contiguous run containing body text.

    Body text is a headline or a block with the ``box_kind`` of the container with the most text.
    """
    in_largest_box = blocks.box == np.bincount(blocks.box, lengths).argmax()
    in_body = (lengths > 0) & (
        blocks.headline | (blocks.box_kind == blocks.box_kind[in_largest_box][0])
    )
    run_ids = np.cumsum(lengths == 0)
    return run_ids <= run_ids[in_body].max()

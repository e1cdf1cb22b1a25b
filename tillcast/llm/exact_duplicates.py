"""Exact deduplication using a 128-bit content hash, verified by byte comparison.

Only DataFrame functions are used. Ids and hashes are shuffled for all documents, but a text is
shuffled only if its hash occurs more than once, and then at most once per task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.joins import join_skewed
from tillcast.llm.staging import checkpoint_to_parquet
from tillcast.llm.texts import WHITESPACE_PATTERN, select_id_and_text
from tillcast.operators.lookups import join_narrow

HASH_BYTES = 16
# Matches any run of whitespace except a single space, which is already normalised.
_UNNORMALISED_WHITESPACE = rf"{WHITESPACE_PATTERN}{{2,}}|[\x09-\x0D]"


def exact_duplicates(docs_df: DataFrame, hash_bytes: int = HASH_BYTES) -> DataFrame:
    """Assign each row of ``docs_df`` (``doc_id``, ``text``) to a group of exact duplicates.

    Texts are compared after collapsing each run of ASCII whitespace to a single space. The result
    has ``doc_id``, ``keep_id`` (the smallest id with that text), ``group_size``, ``kept`` and
    ``text_sha256``. The content hash is the first ``hash_bytes`` bytes of that digest; a shorter
    hash requires more comparisons but gives the same result.

    Null text is treated as empty, and empty texts are duplicates of each other. Texts are compared
    in full, regardless of length. Duplicate rows are each returned and counted. A row with a null
    id forms its own group and is kept. Empty input produces an empty result.
    """
    content = (
        F.regexp_replace("text", _UNNORMALISED_WHITESPACE, " ")
        .cast("binary")
        .alias("content")
    )
    digest = F.sha2("content", 256).alias("text_sha256")
    content_hash = F.unhex(F.substring("text_sha256", 1, 2 * hash_bytes)).alias("hash")

    texts_df = select_id_and_text(docs_df)
    digests_df = checkpoint_to_parquet(
        texts_df.select("doc_id", content).select("doc_id", digest), "digests"
    )
    hashed_df = digests_df.filter(F.col("doc_id").isNotNull()).select("*", content_hash)
    duplicate_hashes_df = checkpoint_to_parquet(
        hashed_df.groupBy("hash").count().filter(F.col("count") > 1), "shared-hashes"
    )
    candidates_df = join_skewed(
        hashed_df, duplicate_hashes_df, "hash", "doc_id", "left_semi", size="count"
    )
    candidates_df = checkpoint_to_parquet(candidates_df.select("doc_id"), "suspects")

    contents_df = join_narrow(texts_df, candidates_df, "doc_id", "left_semi").select(
        "doc_id", content
    )
    grouped_df = _group_by_bytes(
        hashed_df, contents_df.select("*", digest).select("*", content_hash)
    )
    all_docs_df = grouped_df.unionByName(
        digests_df.filter(F.col("doc_id").isNull()), allowMissingColumns=True
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return all_docs_df.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs_df: DataFrame) -> DataFrame:
    """Return one copy of each row kept by :func:`exact_duplicates`, preserving all columns."""
    duplicates_df = checkpoint_to_parquet(
        exact_duplicates(docs_df).filter(F.col("group_size") > 1), "copies"
    )
    deduplicated_df = join_narrow(
        docs_df,
        duplicates_df.filter(~F.col("kept")).select("doc_id"),
        "doc_id",
        "left_anti",
    )
    repeated_ids_df = (
        duplicates_df.filter("kept")
        .groupBy("doc_id")
        .count()
        .filter(F.col("count") > 1)
    )
    if not repeated_ids_df.isEmpty():
        distinct_df = join_narrow(
            deduplicated_df, repeated_ids_df, "doc_id", "left_semi"
        ).dropDuplicates(["doc_id", "text"])
        deduplicated_df = join_narrow(
            deduplicated_df, repeated_ids_df, "doc_id", "left_anti"
        ).unionByName(distinct_df)
    return deduplicated_df.to(docs_df.schema)


def _group_by_bytes(hashed_df: DataFrame, contents_df: DataFrame) -> DataFrame:
    """Add ``keep_id`` and ``group_size`` to the ``hashed_df`` rows that appear in ``contents_df``.

    The hash is the join key when all rows with that hash have identical content. Rows affected by
    a hash collision are joined to their group on the content bytes instead.
    """
    group_aggs = F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    groups_df = checkpoint_to_parquet(
        contents_df.groupBy("hash", "content").agg(*group_aggs).drop("content"),
        "groups",
    )
    colliding_hashes_df = (
        groups_df.groupBy("hash").count().filter(F.col("count") > 1).select("hash")
    )
    if colliding_hashes_df.isEmpty():
        return join_skewed(
            hashed_df, groups_df, "hash", "doc_id", "left", size="group_size"
        )

    hashed_df, groups_df = (
        df.join(colliding_hashes_df, "hash", "left_anti")
        for df in (hashed_df, groups_df)
    )
    by_hash_df = join_skewed(
        hashed_df, groups_df, "hash", "doc_id", "left", size="group_size"
    )
    collisions_df = checkpoint_to_parquet(
        join_skewed(contents_df, colliding_hashes_df, "hash", "doc_id", "left_semi"),
        "collisions",
    )
    content_groups_df = collisions_df.groupBy("content").agg(*group_aggs)
    by_content_df = join_skewed(
        collisions_df, content_groups_df, "content", "doc_id", size="group_size"
    )
    return by_hash_df.unionByName(by_content_df.drop("content"))

"""Corpus preprocessing pipeline: quality filtering, deduplication, source mixing, tokenization.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the
input tables. Its output is written to Parquet and read by the next stage. All stages except the
last preserve every column of ``docs``, including extra columns of any name. Every stage processes
texts without truncation and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from tillcast.llm import bpe
from tillcast.llm.exact_duplicates import drop_exact_duplicates
from tillcast.llm.mixing import assign_weights_round_robin, mix_sources, apply_mix_plan
from tillcast.llm.near_duplicates import drop_near_duplicates
from tillcast.llm.quality import drop_low_quality
from tillcast.llm.queries import (
    SOURCE_WEIGHTS,
    read_corpus_table,
    get_tokenizer_path,
    with_digests,
)
from tillcast.llm.staging import checkpoint_to_parquet
from tillcast.sources.versions import get_latest_version, publish


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier co-trained on the labels in ``sf_dir``.

    Null and blank texts are dropped. A score of exactly 0.5 passes. Rows with a null id and
    duplicates of an accepted row are retained.
    """
    return drop_low_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping a single row with the smallest id.

    Null text is treated as an empty string. Rows with a null id are retained.
    """
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each cluster of similar texts.

    The similarity threshold is inclusive. Texts that are null or contain no words, rows with a
    null id, and duplicates of a kept row are retained.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to match its weight. Upsampled rows keep their id.

    Null is treated as a separate source, and apportionment ties go to the source that sorts first.
    Rows with no words or a null id are excluded. Duplicate rows count as separate documents.
    """
    return apply_mix_plan(
        docs, mix_sources(docs, assign_weights_round_robin(docs, SOURCE_WEIGHTS))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token ``ids`` and add digests of the ids and the decoded text.

    Null or empty text yields no tokens. Duplicate rows and rows with a null id are all encoded.
    """
    # Checkpoint between encoding and decoding so each task needs one Python worker instead of two.
    encoded_df = checkpoint_to_parquet(
        bpe.encode(docs, get_tokenizer_path()), "token-ids"
    )
    return with_digests(encoded_df, get_tokenizer_path())


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mix_sources", mix),
    ("bpe", tokenize),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    start_stage: str = STAGES[0][0],
) -> DataFrame:
    """Run the pipeline on the ``documents`` table in ``sf_dir`` and return the final output.

    Without ``output_dir``, stage outputs persist only for the lifetime of the Spark application.
    Otherwise, each is published as ``rows`` under ``<output_dir>/<stage>``, and ``start_stage``
    resumes the pipeline from the preceding stage's published output.
    """
    start_index = [name for name, _ in STAGES].index(start_stage)
    if start_index:
        docs = get_latest_version(
            spark, f"{output_dir}/{STAGES[start_index - 1][0]}"
        ).read("rows")
    else:
        docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES[start_index:]:
        if output_dir is None:
            docs = checkpoint_to_parquet(stage(spark, docs, sf_dir), name)
        else:
            with publish(spark, f"{output_dir}/{name}") as version:
                docs = version.write("rows", stage(spark, docs, sf_dir))
    return docs

"""Queries that run the corpus operators with production settings on ``<name>.parquet`` tables."""

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm import bpe
from tillcast.llm.exact_duplicates import exact_duplicates
from tillcast.llm.logistic import held_out
from tillcast.llm.main_text import extract_main_text
from tillcast.llm.mixing import assign_weights_round_robin, mix_sources
from tillcast.llm.near_duplicates import near_duplicates
from tillcast.llm.neighbours import build_index, search
from tillcast.llm.personal_data import replace_personal_data
from tillcast.llm.quality import score_quality
from tillcast.llm.toxicity import score_toxicity
from tillcast.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from tillcast.sources.tables import read_parquet, get_table_paths

QUERY_SAMPLE_INTERVAL = 20
SOURCE_WEIGHTS = (1, 2, 3)
SURROGATE_KEY_SETTING = "spark.tillcast.surrogates.secret"
# This key is public, so anyone can test guessed values against its surrogates. Set your own.
PUBLIC_SURROGATE_KEY = "tillcast example key"
TOKENIZER = "word_bpe_49k.json"
URL_RULES = (
    {"host": "com", "path": "/", "verdict": ALLOW},
    {"host": "example.com", "path": "/en/", "verdict": BLOCK},
    {"host": "www.example.com", "path": "/en/", "verdict": ALLOW},
    {"host": "net", "path": "/es/", "verdict": BLOCK},
    {"host": "net", "path": "/fr/", "verdict": BLOCK},
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    return read_parquet(spark, *get_table_paths(data_dir, table_name))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing its host's boilerplate."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized mix."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    return mix_sources(
        docs_df, assign_weights_round_robin(docs_df, SOURCE_WEIGHTS)
    ).documents


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    encoded_df = bpe.encode(
        read_corpus_table(spark, data_dir, "documents"), get_tokenizer_path()
    )
    return with_digests(encoded_df, get_tokenizer_path()).drop("ids")


def get_tokenizer_path(directory: str | None = None) -> str:
    """Return the production tokenizer's path. The directory defaults to ``TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], TOKENIZER)


def with_digests(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add the token count and the SHA-256 digests of ``ids`` and their decoded text."""

    # Spark runs this UDF in the same worker as the decoder, so texts are not sent back while ids
    # are still arriving. A socket that is full in both directions can deadlock.
    @F.arrow_udf("string")
    def sha256(texts: pa.Array) -> pa.Array:
        encoded_texts = texts.cast(pa.binary()).to_pylist()
        return pa.array(
            [hashlib.sha256(text).hexdigest() for text in encoded_texts], pa.string()
        )

    ids_as_text = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    token_cols = {
        "n_tokens": F.size("ids").cast("long"),
        "ids_sha256": F.sha2(ids_as_text, 256),
    }
    decoded_df = bpe.decode(encoded_df.withColumns(token_cols), tokenizer_path)
    return decoded_df.withColumn("decoded_sha256", sha256("text")).drop("text")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th vector, searching all vectors."""
    vectors_df = read_corpus_table(spark, data_dir, "embeddings")
    return search(
        build_index(vectors_df),
        vectors_df.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication keeps it."""
    return exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each text with surrogates, and report the replacement count and kinds."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, PUBLIC_SURROGATE_KEY).encode()
    replaced_df = replace_personal_data(
        read_corpus_table(spark, data_dir, "documents"), key
    )
    kinds = F.array_join(F.array_sort(F.array_distinct("spans.kind")), ",").alias(
        "kinds"
    )
    return replaced_df.select(
        "doc_id", "text", F.size("spans").alias("n_replaced"), kinds
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, holding out 20% for evaluation."""
    docs_df, labels_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return score_quality(docs_df, labels_df.filter(~held_out())).withColumn(
        "held_out", held_out()
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, toxic terms and nearest labelled example."""
    docs_df, labels_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    nearest = F.get("neighbours", 0)
    return score_toxicity(docs_df, labels_df.filter(~held_out())).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.array_join("terms", " ").alias("terms"),
        nearest["doc_id"].alias("nearest_example"),
        nearest["similarity"].alias("nearest_similarity"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and the matching rule for each page's URL."""
    rules_df = spark.createDataFrame(pa.Table.from_pylist(list(URL_RULES)))
    return apply_url_rules(read_corpus_table(spark, data_dir, "pages"), rules_df)


QUERIES = (
    main_texts,
    near_copies,
    source_mix,
    token_digests,
    nearest_vectors,
    exact_copies,
    surrogate_texts,
    quality_scores,
    toxicity_scores,
    url_verdicts,
)
